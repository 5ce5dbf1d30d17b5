"""Ranked search against a plain reading that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from carelake.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, top):
    bags = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in docs]
    total, documents = sum(b.total() for _, b in bags), sum(bool(b) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    terms = {}
    for item_id, text in items:
        terms.setdefault(item_id, set()).update(TERM.findall((text or "").translate(UPPER)))
    found = set()
    for item_id, wanted in terms.items():
        scored = []
        for doc_id, bag in bags:
            score, m = 0, 50 + (50 * bag.total() * documents) // max(total, 1)
            for term in wanted & bag.keys():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                score += weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 20 * m))
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        found |= {(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:top])}
    return found


def ranking(spark, docs, items, top):
    found = search.rank_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, bag string").repartition(5),
        spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, score int"),
        top,
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("cells", [1 << 22, 40])
def test_ranking_equals_a_plain_one(spark, monkeypatch, cells):
    monkeypatch.setattr(search, "CELLS", cells)
    monkeypatch.setattr(search, "BAGS_PER_TASK", 60)
    # Made-up words with capitals, marks and letters beyond ASCII.
    dice, words = random.Random(5), ["the", "The", "of", "kidney", "Éa", "éa", "x1", "re-do", "don't", "zebra", "İ", "a_b", "１", "tab\tbed"]
    docs = [(i, " ".join(dice.choices(words, k=dice.randrange(12)))) for i in range(300)]
    docs += [(1000 - i, "zebra of kidney") for i in range(40)]  # copies, more than are returned
    docs += [(2000, None), (2001, ""), (2002, "... !"), (None, "zebra"), (5, "zebra zebra"), (5, "zebra zebra"), (2003, "zebra the " * 50_000)]
    items = [("a", "The zebra!"), ("b", "kidney of éa"), ("c", None), ("d", "unseen word"), ("e", "x1 re"), ("e", "do a"), (None, "bed")]
    assert ranking(spark, docs, items, 7) == plain_ranking(docs, items, 7)


def test_items_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEM_BYTES", 30)
    docs = [(i, f"word{i % 7} other{i % 3}") for i in range(40)]
    items = [(str(i), f"word{i} other{i}") for i in range(9)]
    assert ranking(spark, docs, items, 5) == plain_ranking(docs, items, 5)


def test_nothing_to_find(spark):
    assert ranking(spark, [], [("a", "word")], 5) == set()
    assert ranking(spark, [(1, "word")], [], 5) == set()
    assert ranking(spark, [(1, "word")], [("a", None)], 5) == set()
