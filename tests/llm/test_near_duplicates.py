"""SimHash near-duplicate groups against an all-pairs reading of the same rows."""

import random

import xxhash
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carelake.llm import simhash
from carelake.llm.components import connected_components

DOCS = StructType(
    [StructField("doc_id", LongType()), StructField("text", StringType()), StructField("fp", StringType())]
)


def plain_fingerprint(text):
    words = [w for w in _split(text or "")]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _split(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w]


def plain_groups(rows):
    marked = [(d, plain_fingerprint(t)) for d, t, _ in rows]
    group = {f: f for _, f in marked}

    def root(f):
        while group[f] != f:
            f = group[f]
        return f

    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2:
                group[root(a)] = root(b)
    lowest = {}
    for d, f in marked:
        if d is not None:
            lowest[root(f)] = min(d, lowest.get(root(f), d))
    return sorted(((d, f"{f:016x}", lowest.get(root(f))) for d, f in marked), key=str)


def near_copies():
    """Made-up texts: near copies of long documents, repeated rows and odd cases."""
    dice = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(12):
        text = [dice.choice(words) for _ in range(400)]
        for copy in range(8):
            changed = list(text)
            for _ in range(copy // 3):
                changed[dice.randrange(400)] = "Other"
            rows.append((100 * base + copy, "\n".join(changed), "x"))
    rows += [(5000, None, None), (5001, "", "x"), (5002, " \t\n", "x"), (5003, "One word É", "x"), (5004, "a b", "x")]
    rows += [(None, rows[0][1], "x"), (7, rows[3][1], "x"), (7, rows[3][1], "x"), (5005, "word " * 70000, "x")]
    return rows


def test_groups_equal_all_pairs(spark):
    rows = near_copies()
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain_groups(rows)


def test_crowded_keys_keep_every_link(spark):
    """Hundreds of fingerprints around one value share their keys and form one group."""
    dice, rows = random.Random(3), {12345}
    while len(rows) < 300:
        rows.add(dice.choice(sorted(rows)) ^ (1 << dice.randrange(63)) ^ (1 << dice.randrange(63)))
    far = 12345 ^ ((1 << 40) - 1)
    edges = simhash.fingerprint_links(spark.createDataFrame([(r,) for r in [*rows, far]], "fp long"))
    pairs = edges.collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in pairs)
    assert {r.node: r.root for r in connected_components(edges).collect()} == {r: min(rows) for r in rows}


def test_one_document_of_each_group_stays(spark):
    rows = near_copies()
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "fp"]
    named = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(named) == sorted({c for d, _, c in plain_groups(rows) if d is not None})


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 201)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(chain).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 200: 200, 201: 200}
