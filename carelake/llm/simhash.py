"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Fingerprints within two bits of each other are linked, and the
connected documents form one group.

To find the links, a fingerprint is cut into three segments.  Two differing bits
leave at least one segment untouched, and the segment after it has at most two
errors, so the pair shares a key made of the untouched segment's bits and one of
the next segment's nearby Golay codeword indices (see ``golay``).  Fingerprints
that share a key are joined and verified.  A key shared by very many different
fingerprints would give a quadratic number of pairs; those fingerprints are
linked through their one-bit neighbours instead, which finds the same links with
65 rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import keep_by_id, stored
from carelake.llm.components import connected_components
from carelake.llm.golay import nearby_indices

HASH_SEED = 42
MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CROWDED_KEY = 32  # fingerprints per key up to which they are compared pair by pair
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of ``text`` as a signed 64-bit integer; 0 when it has no words.

    Letters A-Z are lower-cased and words are split at ASCII white space.  Texts
    with fewer words than a shingle count as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    set_bits = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : start + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (signed 64-bit fingerprint) of every row of ``docs``."""

    @F.pandas_udf("long")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fp"))


def segment_keys(fps: np.ndarray) -> list[np.ndarray]:
    """Join keys of each fingerprint; fingerprints within two bits share at least one."""
    bits = fps.astype(np.int64).view(np.uint64)
    parts = [((bits >> np.uint64(b)) & np.uint64((1 << w) - 1)).astype(np.int64) for b, w in SEGMENTS]
    columns = []
    for i, exact in enumerate(parts):
        after = (i + 1) % len(parts)
        near = nearby_indices(parts[after], SEGMENTS[after][1]).astype(np.int64)
        columns.append(np.where(near < 0, -1, (i << 40) | (exact[:, None] << 12) | near))
    keys = np.concatenate(columns, axis=1)
    return [row[row >= 0] for row in keys]


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect the distinct fingerprints ``fp`` within two bits.

    Every returned pair is within two bits.  Pairs that are not returned are
    still connected through a fingerprint near both, so components are exact.
    """

    @F.pandas_udf("array<long>")
    def keys(fps: pd.Series) -> pd.Series:
        return pd.Series(segment_keys(fps.to_numpy()))

    keyed = stored(distinct.select("fp", F.explode(keys("fp")).alias("key")), "simhash-keys")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(keyed.join(shared, "key"), "simhash-shared-keys")

    few = members.where(F.col("n") <= CROWDED_KEY)
    left = few.select("key", F.col("fp").alias("a"))
    right = few.select("key", F.col("fp").alias("b"))
    compared = left.join(right, "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    )

    crowded = members.where(F.col("n") > CROWDED_KEY).select("fp").distinct()
    neighbours = F.expr("concat(array(fp), transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i)))")
    around = (
        crowded.select("fp", F.explode(neighbours).alias("middle"))
        .groupBy("middle")
        .agg(F.sort_array(F.collect_list("fp")).alias("near"))  # at most 65 different fingerprints
        .where("size(near) > 1")
    )
    centred = around.select(F.col("near")[0].alias("a"), F.explode(F.expr("slice(near, 2, 65)")).alias("b"))
    return compared.select("a", "b").unionByName(centred).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group the documents whose fingerprints are connected by links of at most two bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` of the group.  Null and
    blank texts have fingerprint zero and are linked like any other.  A null
    ``doc_id`` keeps its row; a group without any id has a null ``component_id``.
    Other columns are ignored; an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fp")))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group.

    Columns stay as they are.  Rows repeating a ``doc_id`` count as one document;
    rows without one are reduced to one row per text.
    """
    groups = near_duplicate_groups(docs, shingle_words)
    return keep_by_id(docs, groups.where("doc_id = component_id").select("doc_id"))
