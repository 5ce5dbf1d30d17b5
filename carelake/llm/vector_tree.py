"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted to a bounded sample and every vector is filed under one of its
leaves.  A query walks the tree best bin first: a priority queue holds the branches
not yet taken, nearest centre first, and gives the order in which the query would
visit the leaves.  How many leaves are visited is calibrated: some queries are also
answered by comparing all vectors, and the visits are widened until enough of their
true neighbours are found.  The search itself widens too: what the first leaves give
is what later ones must beat.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored
from carelake.llm.vectors import (
    answers,
    asked_vectors,
    best_rows,
    clean_vectors,
    distinct_vectors,
    improved,
    matrix,
    merged,
    nothing_found,
    sample_vectors,
    with_least,
)

TREE_SAMPLE = 100_000  # bound of the vectors that the tree is fitted to
LEAF_SAMPLE = 1024  # of them, at most so many per leaf
BRANCHES = 4
FIRST_LEAVES, WIDENING = 8, 8  # leaves of the first round, and how many times more each next one reaches
CALIBRATION_QUERIES = 400
WANTED_RECALL = 0.97
CELL_VECTORS = CELL_QUERIES = 8192
STEP = 512  # queries compared at once
FOUND = "query long, ids array<long>, score double"


@dataclass
class Tree:
    """Centres of all nodes, the children of each, and the leaves' numbers (-1 inside)."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector, always following the nearest centre."""
        at, found = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        waiting = np.arange(len(vectors))
        while len(waiting):
            for node in np.unique(at[waiting]):
                here = waiting[at[waiting] == node]
                if self.leaf[node] >= 0:
                    found[here] = self.leaf[node]
                    at[here] = -1
                else:
                    below = self.children[node]
                    at[here] = below[_distances(vectors[here], self.centres[below]).argmin(axis=1)]
            waiting = waiting[at[waiting] >= 0]
        return found

    def visits(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The first ``most`` leaves that each vector visits, best bin first."""
        found = np.full((len(vectors), most), -1, np.int32)
        for row, distance in enumerate(_distances(vectors, self.centres)):
            queue, count = [(0.0, 0)], 0
            while queue and count < most:
                _, node = heapq.heappop(queue)
                if self.leaf[node] >= 0:
                    found[row, count] = self.leaf[node]
                    count += 1
                for child in self.children[node].tolist():
                    heapq.heappush(queue, (distance[child], child))
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (b * b).sum(axis=1) - 2 * a @ b.T


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; their largest component is taken out first, so that squares stay finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def fit_tree(sample: np.ndarray, leaf_sample: int = LEAF_SAMPLE, branches: int = BRANCHES, seed: int = 1) -> Tree:
    """Split the sample by k-means, again and again, until no part is larger than a leaf."""
    dice, centres, children, leaf = np.random.default_rng(seed), [], [], []

    def grow(part: np.ndarray) -> int:
        node = len(centres)
        centres.append(part.mean(axis=0) if len(part) else np.zeros(sample.shape[1]))
        children.append(np.zeros(0, np.int64))
        leaf.append(-1)
        nearest = _k_means(part, branches, dice) if len(part) > leaf_sample else np.zeros(len(part), np.int64)
        groups = np.unique(nearest)
        if len(groups) > 1:
            children[node] = np.array([grow(part[nearest == g]) for g in groups])
        else:
            leaf[node] = max(leaf) + 1
        return node

    grow(sample)
    return Tree(np.array(centres), children, np.array(leaf))


def _k_means(part: np.ndarray, branches: int, dice: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Number of the nearest of ``branches`` centres for each vector."""
    centres = part[dice.choice(len(part), branches, replace=False)]
    for _ in range(rounds):
        nearest = _distances(part, centres).argmin(axis=1)
        for g in range(branches):
            if (nearest == g).any():
                centres[g] = part[nearest == g].mean(axis=0)
    return _distances(part, centres).argmin(axis=1)


def search_cell(
    asked: np.ndarray, held: np.ndarray, most: int, least: np.ndarray | None = None
) -> Iterator[tuple[int, int, float]]:
    """``(query row, vector row, cosine)`` of the ``most`` nearest vectors of each query, down to ``least``."""
    asked_unit, held_unit = unit(asked), unit(held)
    for start in range(0, len(asked), STEP):
        cosines = asked_unit[start : start + STEP] @ held_unit.T
        if least is not None:
            cosines[cosines < least[start : start + STEP, None] - 1e-12] = -np.inf
        i, j = best_rows(cosines, most, slack=1e-12)
        cosine = (asked_unit[start + i] * held_unit[j]).sum(axis=1)  # summed alike for every pair
        yield from zip((start + i).tolist(), j.tolist(), cosine.tolist(), strict=True)


def calibrate(tree: Tree, index: DataFrame, queries: np.ndarray, top: int, recall: float) -> int:
    """Number of leaves to visit so that ``recall`` of the queries' true neighbours are found.

    The queries, a bounded number, are compared with every vector of the index.
    """
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = pd.DataFrame(search_cell(shared.value, matrix(batch["vector"]), top + 1), columns=["query", "at", "score"])
                yield pd.DataFrame({"query": found["query"], "ids": [[x] for x in batch["first_id"].to_numpy()[found["at"]]],
                                    "score": found["score"]})

    near = merged(index.select("first_id", "vector").mapInPandas(compare, FOUND), top + 1)
    wanted = near.select("query", F.explode(F.slice("best", 2, top)).alias("b")).select("query", F.col("b.vec_id").alias("first_id"))
    true = wanted.join(index.select("first_id", "leaf"), "first_id").select("query", "leaf").toPandas()
    leaves = int(tree.leaf.max()) + 1
    if not len(true):
        return leaves
    order = tree.visits(unit(queries), leaves)
    place = np.argsort(order, axis=1)[true["query"], true["leaf"]]
    return int(np.sort(place)[min(len(place) - 1, int(np.ceil(recall * len(place))))]) + 1


def nearest_vectors(
    rows: DataFrame, every: int, top: int, recall: float = WANTED_RECALL, tree_sample: int = TREE_SAMPLE
) -> DataFrame:
    """The ``top`` rows with the largest cosine that the tree finds for each query.

    ``rows`` has ``vec_id`` and ``embedding``.  Queries are the rows whose id is
    divisible by ``every``; a query's own row is left out.  Returns ``query_id,
    rank, vec_id, score``, ties to the smaller id; with fewer candidates, all of
    them.  The tree is fitted to about ``tree_sample`` vectors and every vector is
    searched through it.  Vectors of zeros take no part; which others can be compared
    is told in ``vectors.clean_vectors``.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    spark = rows.sparkSession
    vectors = clean_vectors(rows.where(F.exists("embedding", lambda x: x != 0)), F.col("embedding"), "vectors")
    most = top + 1
    distinct = stored(distinct_vectors(vectors, most), "distinct-vectors")
    count = distinct.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(unit(sample_vectors(distinct, tree_sample, count)))
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf_of(batch: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaves_of(unit(matrix(batch))), dtype="int32") if len(batch) else pd.Series([], dtype="int32")

    index = stored(distinct.withColumn("leaf", leaf_of("vector")), "vector-index")
    asked = stored(asked_vectors(vectors, every), "queries")
    sample = sample_vectors(asked.withColumnRenamed("query", "first_id"), CALIBRATION_QUERIES, asked.count())
    visits = calibrate(tree, index, sample, top, recall) if len(sample) else int(tree.leaf.max()) + 1

    @F.pandas_udf("array<int>")
    def visited(batch: pd.Series) -> pd.Series:
        return pd.Series([v[v >= 0] for v in shared.value.visits(unit(matrix(batch)), visits)]) if len(batch) else pd.Series([], dtype=object)

    walks = stored(asked.select("query", "vector", F.posexplode(visited("vector")).alias("at", "leaf")), "leaf-visits")

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        pairs = ()
        if len(queries) and len(block):
            least = queries["least"].to_numpy(np.float64, na_value=-np.inf)
            pairs = search_cell(matrix(queries["vector"]), matrix(block["vector"]), most, least)
        names, ids = queries["query"].to_numpy(), block["ids"].to_list()
        return pd.DataFrame([(names[i], ids[j], s) for i, j, s in pairs], columns=["query", "ids", "score"])

    best, start, stop = nothing_found(spark), 0, FIRST_LEAVES
    while start < visits:
        now = with_least(walks.where((F.col("at") >= start) & (F.col("at") < stop)), best, most)
        best = stored(improved(best, _visit(now, index, search), most), "nearest")
        start, stop = stop, stop * WIDENING
    return answers(vectors, asked, best, every, top)


def _visit(walks: DataFrame, index: DataFrame, search: Callable) -> DataFrame:
    """Compare each leaf's queries with its vectors, both dealt to cells of bounded size."""
    # One row per leaf: how many cells its vectors and its queries are dealt to.
    held = index.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / CELL_VECTORS).alias("parts"))
    asking = walks.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / CELL_QUERIES).alias("groups"))
    cells = F.broadcast(held.join(asking, "leaf"))
    up_to = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    left = walks.join(cells, "leaf").select("leaf", dealt("query", "groups").alias("g"), up_to("parts").alias("p"), "query", "vector", "least")
    right = index.join(cells, "leaf").select("leaf", up_to("groups").alias("g"), dealt("first_id", "parts").alias("p"), "ids", "vector")
    keys = ("leaf", "g", "p")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)
