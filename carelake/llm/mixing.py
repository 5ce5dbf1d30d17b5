"""Mixing sources to target weights by a min-cost flow.

Documents may belong to several sources at once.  They are aggregated by the set
of sources they belong to, and the words of each set are routed to the sources'
targets.  Taking a set's words once costs nothing, and every further time costs
more, so documents are repeated only where a target cannot be met otherwise.  The
flow says how many words of each set the mix takes; seeded hashes then say which
documents those are.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.common import stored

CELL_DOCS = 256  # documents per hash cell; only one cell of a set is looked at one by one
MOST_TIMES = 2
WORDS = r"[^\x20\x09-\x0D]+"

Pattern = tuple  # the sources that a document belongs to, sorted


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: dict, total: float, most_times: float = MOST_TIMES) -> dict:
    """Split ``total`` by weight, at most ``most_times`` its size to each source.

    What a source cannot take is shared again among the others by weight, until
    none is above its limit.
    """
    targets, free, left = {}, {s for s in sizes if sizes[s] > 0}, float(total)
    while free:
        weight = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / weight >= most_times * sizes[s]}
        if not full:
            targets |= {s: left * weights[s] / weight for s in free}
            break
        targets |= {s: float(most_times * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def route_words(words: dict[Pattern, int], targets: dict, most_times: int = MOST_TIMES) -> dict[tuple, int]:
    """Words that each set of sources gives to each source, at the least cost of repetition.

    Successive cheapest paths: a source in need takes words of a set that it
    belongs to, or takes them from another source, which then looks elsewhere.
    Only the last set of such a path gives more than before, and the cost of that
    is the number of times its words are taken already.
    """
    flow: dict[tuple, int] = defaultdict(int)
    used = dict.fromkeys(words, 0)
    sets, takers = defaultdict(list), defaultdict(set)
    for pattern in words:
        for source in pattern:
            sets[source].append(pattern)
    for source, target in targets.items():
        need = round(target)
        while need > 0:
            best, came, waiting = None, {source: None}, deque([source])
            seen = set()
            while waiting:
                at = waiting.popleft()
                for pattern in sets[at]:
                    if pattern in seen:
                        continue
                    seen.add(pattern)
                    if used[pattern] < most_times * words[pattern]:
                        cost = used[pattern] // words[pattern]
                        if best is None or cost < best[0]:
                            best = (cost, pattern, at)
                    for other in takers[pattern]:
                        if other not in came:
                            came[other] = (pattern, at)
                            waiting.append(other)
            if best is None:
                break
            cost, pattern, at = best
            amount, steps = min(need, (cost + 1) * words[pattern] - used[pattern]), [(pattern, at, 1)]
            while came[at]:
                given, taker = came[at]
                amount = min(amount, flow[given, at])
                steps += [(given, at, -1), (given, taker, 1)]
                at = taker
            used[pattern] += amount
            for given, taker, sign in steps:
                flow[given, taker] += sign * amount
                (takers[given].add if flow[given, taker] else takers[given].discard)(taker)
            need -= amount
    return {k: v for k, v in flow.items() if v}


def _fitting(cell: pd.DataFrame) -> pd.DataFrame:
    """Documents that fit into what is left of a set's words, in seeded order."""
    cell = cell.sort_values("order")
    left, taken, missed = int(cell["left"].iloc[0]), [], None
    for order, size in zip(cell["order"].tolist(), cell["size"].tolist(), strict=True):
        if size <= left:
            taken.append(order)
            left -= size
        elif missed is None or size < missed[1]:
            missed = (order, size)
    if missed and missed[1] - left < left:  # nearer with it than without
        taken.append(missed[0])
    return pd.DataFrame({"p": cell["p"].iloc[0], "o": taken}, columns=["p", "o"]).astype({"o": "int64"})


def mix_times(
    docs: DataFrame, sources: Column, weights: tuple[float, ...], share: float, seed: int = 0
) -> tuple[DataFrame, dict, dict]:
    """How often the mix takes each document, with the sizes and targets of the sources.

    ``sources`` is an array of the sources a document belongs to.  Ordered by code
    point, null last, the sources weigh ``weights``, repeating; together they get
    ``share`` times all words.  The result is ``docs`` with the columns ``__size``
    (words) and ``__times`` (0 to 2).  A null source is a source of its own, and a
    null or empty array belongs to it.  Rows that repeat both ``doc_id`` and text are taken
    together.  Documents without words are never taken.  The sources and their
    combinations are listed on the driver; documents are not.
    """
    members = F.when(F.size(sources) > 0, F.sort_array(F.array_distinct(sources))).otherwise(F.array(F.lit(None).cast("string")))
    wrapped = F.to_json(F.transform(members, lambda s: F.struct(s.cast("string").alias("s"))))
    marked = docs.withColumns(
        {"__p": wrapped, "__size": word_count(F.col("text")), "__order": F.xxhash64("doc_id", "text", F.lit(seed))}
    )
    small = stored(marked.select(F.col("__p").alias("p"), F.col("__size").alias("size"), F.col("__order").alias("order")), "mix-sizes")

    totals = small.groupBy("p").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    patterns = {tuple(s.get("s") for s in json.loads(r.p)): r for r in totals}
    sizes: dict = defaultdict(int)
    for pattern, row in patterns.items():
        for source in pattern:
            sizes[source] += row.words
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    by_name = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    all_words = sum(r.words for r in totals)
    targets = share_out({s: sizes[s] for s in names}, by_name, share * all_words)
    taken: dict = defaultdict(int)
    for (pattern, _), amount in route_words({p: r.words for p, r in patterns.items() if r.words}, targets).items():
        taken[pattern] += amount

    plans = [
        (r.p, -(-r.n // CELL_DOCS), taken[p] // max(r.words, 1), taken[p] % max(r.words, 1)) for p, r in patterns.items()
    ]
    spark = docs.sparkSession
    # One row for each combination of sources, which the flow has handled in memory.
    plan = F.broadcast(spark.createDataFrame(plans, "p string, cells long, rounds int, rest long"))
    cell = F.pmod(F.shiftright("order", 8), F.col("cells"))
    celled = small.join(plan, "p").select("p", "size", "order", "rest", cell.alias("cell"))
    upto = Window.partitionBy("p").orderBy("cell")
    edge = (
        celled.groupBy("p", "cell", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", F.sum("size").over(upto) - F.col("size"))
        .where("before <= rest and rest < before + size")
        .select("p", F.col("cell").alias("edge"), (F.col("rest") - F.col("before")).alias("left"))
    )
    edges = {r.p: (r.edge, r.left) for r in edge.collect()}
    edged = [(*row, *edges.get(row[0], (0, 0))) for row in plans]
    plan = spark.createDataFrame(edged, "p string, cells long, rounds int, rest long, edge long, left long")
    inside = celled.drop("rest").join(F.broadcast(plan.select("p", "edge", "left")), "p").where("cell = edge and size > 0")
    chosen = inside.groupBy("p", "order", "left").agg(F.sum("size").alias("size")).groupBy("p").applyInPandas(_fitting, "p string, o long")
    chosen = stored(chosen, "mix-chosen")

    plan = plan.toDF(*(f"__{c}" for c in ("q", "cells", "rounds", "rest", "edge", "left")))
    placed = marked.join(F.broadcast(plan), F.col("__p") == F.col("__q"))
    placed = placed.join(chosen.toDF("__cp", "__co"), (F.col("__p") == F.col("__cp")) & (F.col("__order") == F.col("__co")), "left")
    once_more = (F.pmod(F.shiftright("__order", 8), F.col("__cells")) < F.col("__edge")) | F.col("__co").isNotNull()
    times = F.when(F.col("__size") > 0, F.col("__rounds") + once_more.cast("int")).otherwise(0)
    return placed.select(*docs.columns, "__size", times.alias("__times")), dict(sizes), targets


def mix_documents(docs: DataFrame, weights: tuple[float, ...], share: float, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, by its column ``source``."""
    mixed, _, _ = mix_times(docs, F.array("source"), weights, share, seed)
    return mixed.withColumn("__copy", F.explode(F.expr("sequence(1, greatest(__times, 1))"))).where("__times > 0").select(*docs.columns)
