"""Repeated passages, source mixing, URL verdicts and the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline
from carelake.llm import lines, mixing, urls
from carelake.llm.jobs import URL_RULES

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, count: int) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefghij", k=6)) for _ in range(count))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], DOCS)


def test_repeated_passages_are_cut_from_all_but_the_first_document(spark):
    passage, short = _words(1, 60), _words(2, 10)
    rows = [
        (1, f"{_words(11, 20)}\n{passage}\n{short}\n{_words(12, 5)}", "a"),
        (2, f"{_words(13, 20)}\n  {passage.upper()} \n{_words(14, 5)}\n{short}", "a"),
        (3, passage, "a"),
        (4, None, "a"), (5, "", "a"), (None, _words(15, 80), "a"), (1, f"{_words(11, 20)}\n{passage}\n{short}\n{_words(12, 5)}", "a"),
    ]
    df = _docs(spark, rows)
    found = {(r.doc_id, r.first_doc_id, dict((i, t) for i, t, _ in rows[:3])[r.doc_id][r.start : r.stop].strip().lower()) for r in lines.repeated_passages(df).collect()}
    assert found == {(2, 1, passage), (3, 1, passage)}
    kept = defaultdict(list)
    for r in lines.remove_repeated_passages(df).collect():
        kept[r.doc_id].append(r.text)
    assert kept[1] == [rows[0][1]] * 2
    assert kept[2] == [f"{_words(13, 20)}\n{_words(14, 5)}\n{short}"]
    assert 3 not in kept and kept[4] == [None] and kept[5] == [""] and kept[None] == [rows[5][1]]
    assert lines.repeated_passages(df.limit(0)).count() == 0


def test_passages_are_found_wherever_they_start_and_end(spark):
    passage, other = _words(1, 60), _words(2, 50)
    middle = " ".join(passage.split()[15:45])  # in document 0 without the words around it
    texts = {
        0: f"{_words(10, 30)} {middle} {_words(11, 30)}",
        1: f"{_words(12, 20)} {passage} {_words(13, 20)}\n{_words(14, 9)} {other}",
        2: f"{_words(15, 7)} {passage.upper()} {_words(16, 8)}",
        3: f"{_words(17, 7)} {passage[:202]}\n{passage[203:]}\n{_words(18, 8)}",
        4: f"{other} {_words(19, 70)} {other} {_words(20, 3)}",
        5: f"{_words(21, 9)} {' '.join(passage.split()[:49])} {_words(22, 9)}",
        6: "again " * 130,
    }
    df = _docs(spark, [(i, t, "a") for i, t in texts.items()])
    found = {(r.doc_id, r.words, r.first_doc_id) for r in lines.repeated_passages(df).collect()}
    assert found == {(2, 60, 1), (3, 60, 1), (4, 50, 1), (6, 80, 6)}
    kept = {r.doc_id: r.text for r in lines.remove_repeated_passages(df).collect()}
    assert {i: kept[i] for i in (0, 1, 5)} == {i: texts[i] for i in (0, 1, 5)}
    assert kept[2] == f"{_words(15, 7)} {_words(16, 8)}"
    assert kept[3] == f"{_words(17, 7)} \n{_words(18, 8)}"
    assert kept[4] == f"{_words(19, 70)} {_words(20, 3)}"
    assert kept[6] == "again " * 50


def test_shares_stop_at_their_limit():
    targets = mixing.share_out({"a": 10, "b": 100, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 600)
    assert targets == {"a": 20.0, "b": 200.0, "c": 380.0}


def test_overlapping_sources_are_routed_without_needless_repetition():
    words = {("a",): 10, ("a", "b"): 50, ("b",): 40}
    flow = mixing.route_words(words, {"a": 60, "b": 40})
    taken = {p: sum(n for (q, _), n in flow.items() if q == p) for p in words}
    assert taken == words
    assert sum(n for (_, s), n in flow.items() if s == "a") == 60


def test_each_source_comes_near_its_target(spark):
    dice = random.Random(3)
    rows = [(i, _words(i, dice.randint(1, 60)), dice.choice(["x", "y", "z", None])) for i in range(3000)]
    rows += [(9000, None, "x"), (9001, "", "y"), (7, rows[7][1], rows[7][2])]
    from pyspark.sql import functions as F

    df = _docs(spark, rows)
    mixed, sizes, targets = mixing.mix_times(df, F.array("source"), (5, 2, 1), 1.5)
    taken = defaultdict(int)
    for r in mixed.collect():
        assert 0 <= r["__times"] <= 2
        taken[r.source] += r["__times"] * r["__size"]
    assert sum(sizes.values()) == sum(len((t or "").split()) for _, t, _ in rows)
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert mixing.mix_documents(df, (5, 2, 1), 1.5).columns == df.columns
    assert mixing.mix_documents(df.limit(0), (5, 2, 1), 1.5).count() == 0


def test_url_verdicts(spark):
    given = {
        "https://Sub.Example.COM/en/a?b=/x": ("sub.example.com", "/en/a", "example.com/en/", "block"),
        "http://www.example.com/en/1#f": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://example.com": ("example.com", "", None, None),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://a.net/es/x": ("a.net", "/es/x", "net/es/", "block"),
        "a.net/es/x": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, u) for i, u in enumerate(given)] + [(0, next(iter(given)))]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'clash' as host", "1 as suffix", "2 as rule")
    got = urls.judge_urls(pages, URL_RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = list(given.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in (urls.ALLOW, urls.BLOCK)
    assert urls.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    passage = _words(99, 70)
    rows = [(i, f"{_words(i, 200)}\n{passage}", "s" + str(i % 3)) for i in range(60)]
    rows += [(100 + i, rows[0][1], "s0") for i in range(5)] + [(200, None, None), (201, "12 34", "s1")]
    _docs(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == {i for i, _, _ in rows} - {200, 201}
    assert kept[1] == kept[2] == set(range(60))
    assert [r.doc_id for r in docs.collect() if passage in r.text] == [0]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    filled = defaultdict(list)
    for r in packed:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096


def test_trees_judge_held_out_urls_better_than_their_suffix_does(spark):
    # Made-up URLs: pages of digits and parameters are blocked, under every suffix at its own rate.
    dice, rows = random.Random(8), []
    for i in range(1500):
        suffix, rate = dice.choice([("com", 0.2), ("net", 0.6), ("org", 0.4)])
        blocked = dice.random() < rate
        name = "".join(dice.choices("abcdefgh", k=8))
        path = f"/{dice.randrange(10**9)}?a={i}&b=1" if blocked else f"/{name}/about"
        rows.append((f"https://{name}.{suffix}{path}", float(blocked), i % 4 == 0))
    urls_seen = spark.createDataFrame(rows, "url string, label double, held_out boolean")
    parts = urls.url_parts(urls_seen, "label", "held_out")
    model = urls.train(parts.where("not held_out"))
    held_out = urls.predict(model, parts.where("held_out")).select("label", "prediction", "f_suffix").collect()

    def balanced(guess):
        return sum(sum(guess(r) == r.label for r in held_out if r.label == x) / sum(r.label == x for r in held_out) for x in (0, 1)) / 2

    by_suffix = max(balanced(lambda r, cut=cut: float(r.f_suffix > cut)) for cut in (0.1, 0.3, 0.5))
    assert balanced(lambda r: r.prediction) > 0.95 > by_suffix + 0.1
    shares = {(r.suffix, r.part): r.f_suffix for r in model.suffixes.collect()}
    assert len(shares) == 3 * 6 and len(set(shares.values())) > 9
