"""Ranked lexical search: every item's best documents by the words they share.

Terms are runs of letters and digits, with A to Z in lower case.  A document's score for
an item adds up, over the item's terms that it holds, how rare the term is times
how often it occurs, damped by repetition and by the document's length.

Only terms of the items matter, so each document becomes a bag: its terms that any item
has, with their numbers of occurrences, and its length class.  Documents with equal
bags score alike everywhere.  They are found by hash and compared in full, each bag
is scored once, and its documents follow by ascending id.

Defined cases: null texts, and items without terms, have no terms and find nothing.  Rows
that share an ``item_id`` are one item with the terms of all.  Documents without a
``doc_id`` count in the statistics but aren't returned; repeated rows are documents
of their own.  Other columns are ignored, and an empty table on either side gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelake.llm.common import stored

ITEM_BYTES = 4 << 20  # text of the items that are searched for at once
CELLS = 1 << 17  # scores that a task works out at once, each from at most the terms of one item
BAGS_PER_TASK = 1 << 16  # at least: each task returns up to ``top`` documents for every item
# ASCII letters and digits stay, A to Z in lower case; other ASCII characters part terms.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_TERM_BYTES).split()


class _Items:
    """The terms of a block of items, and for each term the items that have it."""

    def __init__(self, rows: list):
        terms: dict = {}
        for item_id, text in rows:
            terms.setdefault(item_id, set()).update(terms_of((text or "").encode()))
        self.ids = list(terms)
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*terms.values())))}
        holders: list[list[int]] = [[] for _ in self.numbers]
        for i, item_id in enumerate(self.ids):
            for term in terms[item_id]:
                holders[self.numbers[term]].append(i)
        self.sizes = np.array([len(h) for h in holders], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.holders = np.array([i for h in holders for i in h], np.int64)


def _bags(docs: DataFrame, numbers) -> DataFrame:
    """``doc_id, n, bag``: number of terms, and the numbered ones as pairs of number and occurrences."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = numbers.value.get
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_buffer().to_pybytes()) if text.is_valid else []
                found = np.array([i for i in map(number_of, terms) if i is not None], np.uint32)
                lengths.append(len(terms))
                bags.append(np.stack(np.unique(found, return_counts=True), axis=1).astype("<u4").tobytes())
            yield pa.record_batch([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], names=["doc_id", "n", "bag"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n long, bag binary")


def _holding(bags: DataFrame) -> DataFrame:
    """``term, documents``: how many bags hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("bag").to_pylist()), "<u4")[::2], minlength=len(total))
            found[: len(total)] += total
            total = found
        terms = np.flatnonzero(total)
        yield pa.record_batch([pa.array(terms), pa.array(total[terms])], names=["term", "documents"])

    return bags.select("bag").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


def _classes(bags: DataFrame, documents: int, terms: int, top: int) -> DataFrame:
    """``m, bag, doc_ids``: the different bags with their length measure and first ``top`` documents."""
    measure = F.lit(50) + F.expr(f"(50L * n * {documents}L) div {max(terms, 1)}L")
    filled = bags.where("length(bag) > 0 and doc_id is not null").select("doc_id", "bag", measure.alias("m"))
    key = ["hash", "m", "bag"]
    in_order = Window.partitionBy(*key).orderBy("doc_id")
    first = filled.withColumn("hash", F.xxhash64("bag", "m")).withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= top)
    return first.groupBy(*key).agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids")).drop("hash")


def _first_of_each(items: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray, top: int) -> np.ndarray:
    """Indexes of each item's ``top`` best rows: highest score first, then lowest document."""
    order = np.lexsort((doc_ids, -scores, items))
    starts = np.flatnonzero(np.diff(items[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[place < top]


class _Best:
    """The best bags so far for each item."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items)  # a score that a bag must reach
        self.items, self.scores = np.zeros(0, np.int64), np.zeros(0)
        self.first_docs, self.doc_ids = np.zeros(0, np.int64), np.zeros(0, object)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray, first_docs: np.ndarray) -> None:
        """Take in a matrix of scores with a row for each bag and a column for each item."""
        if len(scores) > self.top:
            self.least = np.maximum(self.least, np.partition(scores, -self.top, axis=0)[-self.top])
        bags, items = np.nonzero(scores >= self.least)
        held_items, held_scores = np.append(self.items, items), np.append(self.scores, scores[bags, items])
        held_first, held_ids = np.append(self.first_docs, first_docs[bags]), np.append(self.doc_ids, doc_ids[bags])
        kept = _first_of_each(held_items, held_scores, held_first, self.top)
        self.items, self.scores = held_items[kept], held_scores[kept]
        self.first_docs, self.doc_ids = held_first[kept], held_ids[kept]
        full = np.flatnonzero(np.bincount(self.items, minlength=len(self.least)) == self.top)
        ends = np.searchsorted(self.items, full, "right") - 1
        self.least[full] = np.maximum(self.least[full], self.scores[ends])

    def documents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``item, doc_id, score`` of each item's best documents."""
        if not len(self.items):
            return self.items, self.first_docs, self.scores
        sizes = [len(d) for d in self.doc_ids]
        items, scores, doc_ids = np.repeat(self.items, sizes), np.repeat(self.scores, sizes), np.concatenate(self.doc_ids)
        kept = _first_of_each(items, scores, doc_ids, self.top)
        return items[kept], doc_ids[kept], scores[kept]


def _scores(items: _Items, weights: np.ndarray, measures: np.ndarray, bags: list[bytes]) -> np.ndarray:
    """Scores of some bags for all items.  They are whole numbers far below 2**53, so doubles add them up exactly."""
    terms, times = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64).T
    of_bag = np.repeat(np.arange(len(bags)), [len(bag) // 8 for bag in bags])
    gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * measures[of_bag]))
    sizes = items.sizes[terms]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    item = items.holders[np.repeat(items.starts[terms], sizes) + within]
    cells = np.repeat(of_bag * len(items.ids), sizes) + item
    return np.bincount(cells, np.repeat(gains, sizes), len(bags) * len(items.ids)).reshape(len(bags), -1)


def _search_block(docs: DataFrame, rows: list, item_type: str, top: int) -> DataFrame:
    """Each item's ``top`` best documents, as each task finds them among its own bags."""
    spark, items = docs.sparkSession, _Items(rows)
    bags = stored(_bags(docs, spark.sparkContext.broadcast(items.numbers)), "search-bags")
    documents, terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(items.numbers), 0, np.int64)
    for term, holding in _holding(bags).collect():  # the items' terms at most
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
    classes = stored(_classes(bags, documents, terms, top), "search-classes")
    shared = spark.sparkContext.broadcast((items, weights))
    id_type = to_arrow_type(spark.createDataFrame([], f"item_id {item_type}").schema[0].dataType)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best, step = _Best(len(items.ids), top), max(1, CELLS // len(items.ids))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                doc_ids = np.fromiter((np.array(d, np.int64) for d in part.column("doc_ids").to_pylist()), object, part.num_rows)
                found = _scores(items, weights, part.column("m").to_numpy(), part.column("bag").to_pylist())
                best.add(found, doc_ids, np.array([d[0] for d in doc_ids]))
        item, doc_id, scores = best.documents()
        item_ids = pa.array([items.ids[i] for i in item.tolist()], id_type)
        yield pa.record_batch([item_ids, pa.array(doc_id), pa.array(scores.astype(np.int64))], names=["item_id", "doc_id", "score"])

    tasks = classes.coalesce(classes.count() // BAGS_PER_TASK + 1)
    return tasks.select("m", "bag", "doc_ids").mapInArrow(score, f"item_id {item_type}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores above 0 for each item.

    Equal scores are ordered by ascending ``doc_id``.  ``items`` are searched for in
    blocks of about ``ITEM_BYTES`` of text, each of which reads ``docs`` once.
    """
    wanted = items.select("item_id", "text")
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, item_type = size // ITEM_BYTES + 1, wanted.schema["item_id"].dataType.simpleString()
    of_block = F.pmod(F.hash("item_id"), F.lit(blocks))
    found = (wanted.where(of_block == i).collect() for i in range(blocks))
    results = [_search_block(docs, rows, item_type, top) for rows in found if rows]
    if not results:
        return items.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
