"""Repeated passages by hashes of whole lines and of all stretches of words.

Two kinds of text count as repeated: a line that an earlier document has too, and
any stretch of ``min_words`` words that one has, wherever in a line it starts or
ends.  Repeated words next to each other form a run, and runs of enough words are
passages.  Short common lines between lines of a document's own, such as headings,
stay.

Stretches start at every word, which would be one row a word.  So those with the
same smallest hash of half their length, the anchor, are taken together as a pack.
Equal stretches have equal anchors.  A pack that an earlier document has too is
repeated as a whole, and only packs that differ under one anchor are compared
stretch by stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.common import stored

MIN_WORDS = 50
SPACES = np.array([chr(i).isspace() for i in range(0x3002)])  # no later character is white space
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)  # odd, so that they have inverses modulo 2**64
# Words from ``begin`` to ``end``, characters from ``start`` to ``stop``, lines from ``line`` to ``last``.
SPAN = "begin int, end int, start int, stop int, line int, last int"
UNIT = f"rank long, text_hash long, kind int, anchor long, digest long, {SPAN}"
NAMES = [c.split()[0] for c in UNIT.split(", ")]
LINE, PACK, STRETCH, AGAIN = range(4)  # AGAIN: repeats an earlier place of its own document
UNNAMED = (1 << 63) - 1  # rank of documents without an id


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _power_tables(count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of each base and of its inverse, up to ``count``."""
    return [(_powers(b, count), _powers(pow(b, -1, 1 << 64), count)) for b in BASES]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash, so that the order of hashes is as good as random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _joined(*parts: object) -> np.ndarray:
    return np.concatenate([np.atleast_1d(p) for p in parts])


def _changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return np.flatnonzero(new)


class Words:
    """The words of a text, with hashes of any stretch of them.

    Words that differ only in case and white space are equal.
    """

    common_powers = _power_tables(1 << 14)  # for most texts; longer ones have their own

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        spaces = SPACES[np.minimum(codes, len(SPACES) - 1)]
        begins = ~spaces
        begins[1:] &= spaces[:-1]
        starts = np.flatnonzero(begins)
        breaks = np.flatnonzero(codes == ord("\n"))
        digests = b"".join(map(xxhash.xxh3_128_digest, text.lower().split()))
        self.count = len(starts)
        is_long = self.count >= len(Words.common_powers[0][0])
        self.powers = _power_tables(self.count) if is_long else Words.common_powers
        lanes = np.frombuffer(digests, "<u8").reshape(-1, 2)
        self.sums = np.zeros((2, self.count + 1), np.uint64)
        for lane, (up, _) in enumerate(self.powers):
            np.cumsum(lanes[:, lane] * up[: self.count], out=self.sums[lane, 1:])
        of = np.searchsorted(breaks, starts)  # line breaks before each word
        self.heads = _changes(of)  # first word of each line that has words
        self.ends = np.empty_like(self.heads)
        self.ends[:-1], self.ends[-1:] = self.heads[1:], self.count
        self.line = np.repeat(np.arange(len(self.heads)), self.ends - self.heads)
        # A span from the first word of a line on takes the white space before it, and one up to
        # the last word takes the line break.
        bounds = _joined(0, breaks + 1, len(text))
        self.start, self.stop = starts.copy(), np.empty_like(starts)
        self.stop[:-1] = starts[1:]
        self.start[self.heads] = bounds[of[self.heads]]
        self.stop[self.ends - 1] = bounds[of[self.heads] + 1]

    def hashes(self, lane: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = self.sums[lane]
        return _mixed((sums[end] - sums[begin]) * self.powers[lane][1][begin])

    def units(self, kind: int, begin: np.ndarray, end: np.ndarray, anchor: np.ndarray, digest: np.ndarray) -> np.ndarray:
        """One row per span of words, as in ``UNIT`` without the document."""
        last = end - 1
        rows = np.empty((len(begin), len(NAMES) - 2), np.int64)
        columns = (anchor.view(np.int64), digest.view(np.int64), begin, end)
        places = (self.start[begin], self.stop[last], self.line[begin], self.line[last])
        for i, column in enumerate((kind, *columns, *places)):
            rows[:, i] = column
        return rows

    def lines(self) -> np.ndarray:
        begin, end = self.heads, self.ends
        found = self.units(LINE, begin, end, self.hashes(1, begin, end), self.hashes(0, begin, end))
        _, earliest, same = np.unique(found[:, 2], return_index=True, return_inverse=True)
        again = earliest[same] < np.arange(len(begin))
        return np.concatenate([found, self._again(begin[again], end[again])]) if again.any() else found

    def _again(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        nothing = np.zeros(len(begin), np.int64)
        return self.units(AGAIN, begin, end, nothing, nothing)

    def _anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Anchor of the stretch from each word on, and the first stretch of each pack."""
        half = (length + 1) // 2
        at = np.arange(self.count - half + 1)
        least, width, wanted = self.hashes(1, at, at + half), 1, length - half + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        return least, _changes(least)

    def packs(self, length: int) -> np.ndarray:
        """All packs of stretches of ``length`` words, and the stretches that the text itself repeats."""
        if self.count < length:
            return np.zeros((0, len(NAMES) - 2), np.int64)
        anchors, first = self._anchors(length)
        end = _joined(first[1:], len(anchors)) + length - 1
        at = np.arange(len(anchors))
        found = self.units(PACK, first, end, anchors[first], self.hashes(0, first, end))
        _, earliest, same = np.unique(self.hashes(0, at, at + length), return_index=True, return_inverse=True)
        again = np.flatnonzero(earliest[same] <= at - length)  # the first place must stay whole
        if not len(again):
            return found
        runs = _changes(again - np.arange(len(again)))
        last = again[_joined(runs[1:], len(again)) - 1]
        return np.concatenate([found, self._again(again[runs], last + length)])

    def stretches(self, length: int, packs: np.ndarray) -> np.ndarray:
        """Every stretch of the packs that begin at the words ``packs``."""
        anchors, first = self._anchors(length)
        at = np.flatnonzero(np.isin(first, packs)[np.searchsorted(first, np.arange(len(anchors)), "right") - 1])
        return self.units(STRETCH, at, at + length, anchors[at], self.hashes(0, at, at + length))


def _rows(batch: pd.DataFrame, found: list[np.ndarray]) -> pd.DataFrame:
    sizes = [len(f) for f in found]
    values = np.concatenate([np.zeros((0, len(NAMES) - 2), np.int64), *found])
    rows = pd.DataFrame(values, columns=NAMES[2:])
    rows.insert(0, "rank", np.repeat(batch["__rank"].to_numpy(), sizes))
    rows.insert(1, "text_hash", np.repeat(batch["__hash"].to_numpy(), sizes))
    return rows


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with its place in the order of documents and a hash to tell equal ids apart."""
    return docs.withColumns(
        {"__rank": F.coalesce(F.col("doc_id").cast("long"), F.lit(UNNAMED)), "__hash": F.xxhash64("text")}
    )


def _firsts(units: DataFrame) -> DataFrame:
    """First document of each unit, and how many rows have it."""
    return units.groupBy("anchor", "digest").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that occur earlier in the corpus.

    Every stretch of ``min_words`` words that an earlier document has is part of a
    passage, and so is every run of repeated lines with as many words.  Within a
    document, whatever it has said before counts as well.

    Returns one row per passage: ``doc_id``, ``start`` and ``stop`` (characters of
    the original text; whole lines include their line breaks), ``words``, ``lines``
    (that it touches), ``first_doc_id`` (a document that has the passage's beginning
    earlier) and ``text_hash``.  Rows that repeat a ``doc_id`` count as one document,
    and so do all rows without one, which come last in order.  Null and empty texts
    have no words, other columns are ignored, and an empty table gives an empty result.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [Words(text) for text in batch["text"]]
            yield _rows(batch, [np.concatenate([t.lines(), t.packs(min_words)]) for t in texts])

    def open_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = zip(batch["text"], batch["packs"], strict=True)
            yield _rows(batch, [Words(text).stretches(min_words, packs) for text, packs in pairs])

    texts = _keyed(docs.where("text is not null").select("doc_id", "text")).select("__rank", "__hash", "text")
    units = stored(texts.mapInPandas(split, UNIT), "lines-and-packs")
    # Tables of keys are stored, so that joins are dealt anew and a very common key can be split.
    firsts = stored(_firsts(units.where(F.col("kind") != AGAIN)), "first-places")
    differing = stored(firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("packs")).where("packs > 1"), "anchors")
    unsure = firsts.join(differing.select("anchor"), "anchor").select("anchor", "digest", "first", F.lit(True).alias("unsure"))
    common = firsts.where("n > 1").select("anchor", "digest", "first", F.lit(False).alias("unsure"))
    known = units.where(F.col("kind") != AGAIN).join(stored(common.unionByName(unsure), "known-places"), ["anchor", "digest"])
    known = stored(known.where("if(unsure, first = rank, first < rank)").select("rank", "text_hash", *NAMES[5:], "first", "unsure"), "known")

    packs = known.where("unsure").groupBy("rank", "text_hash").agg(F.collect_set("begin").alias("packs"))
    chosen = texts.join(packs, (F.col("__rank") == F.col("rank")) & (F.col("__hash") == F.col("text_hash")))
    stretches = stored(chosen.select("__rank", "__hash", "text", "packs").mapInPandas(open_up, UNIT), "stretches")
    shared = stored(_firsts(stretches).where("n > 1").drop("n"), "repeated-stretches")

    spans = ["rank", "text_hash", *NAMES[5:], "first"]
    repeated = (
        known.where("not unsure").select(spans)
        .unionByName(stretches.join(shared, ["anchor", "digest"]).where("first < rank").select(spans))
        .unionByName(units.where(F.col("kind") == AGAIN).withColumn("first", F.col("rank")).select(spans))
    )
    return _passages(repeated, min_words)


def _passages(repeated: DataFrame, min_words: int) -> DataFrame:
    """Runs of touching or overlapping spans that hold enough words."""
    distinct = repeated.groupBy("rank", "text_hash", *NAMES[5:]).agg(F.min("first").alias("first"))  # rows given twice
    document = Window.partitionBy("rank", "text_hash").orderBy("begin", "end")
    before = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    opens = distinct.withColumn("opens", F.when(F.col("begin") <= before, 0).otherwise(1))
    runs = opens.withColumn("run", F.sum("opens").over(document.rowsBetween(Window.unboundedPreceding, 0)))
    passages = runs.groupBy("rank", "text_hash", "run").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        (F.max("end") - F.min("begin")).cast("long").alias("words"),
        (F.max("last") - F.min("line") + 1).cast("long").alias("lines"),
        F.min(F.struct("begin", "first"))["first"].alias("first"),
    )
    named = [F.nullif(F.col(c), F.lit(UNNAMED)).alias(name) for c, name in (("rank", "doc_id"), ("first", "first_doc_id"))]
    return passages.where(F.col("words") >= min_words).select(
        named[0], "start", "stop", "words", "lines", named[1], "text_hash"
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without its repeated passages; columns stay as they are.

    The first occurrence of a passage stays in its document.  Where a passage starts
    within a line and ends in or after another, one line break stays.  Documents that
    consist of repeated passages only are dropped; other rows all stay.
    """
    cut = (
        repeated_passages(docs, min_words)
        .groupBy(F.coalesce("doc_id", F.lit(UNNAMED)).alias("__r"), F.col("text_hash").alias("__h"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("__cut"))
    )
    keyed = _keyed(docs)
    found = keyed.join(cut, (F.col("__rank") == F.col("__r")) & (F.col("__hash") == F.col("__h")), "left")
    # The kept parts lie between one passage's stop and the next one's start.
    kept = F.expr(
        r"""array_join(transform(sequence(0, size(__cut)), i -> concat(
             if(i > 0 and element_at(__cut, greatest(i, 1)).start > 0
                and substring(text, element_at(__cut, greatest(i, 1)).start, 1) != '\n'
                and contains(substring(text, element_at(__cut, greatest(i, 1)).start + 1,
                  element_at(__cut, greatest(i, 1)).stop - element_at(__cut, greatest(i, 1)).start), '\n'), '\n', ''),
             substring(text,
             if(i = 0, 0, element_at(__cut, greatest(i, 1)).stop) + 1,
             if(i = size(__cut), length(text), element_at(__cut, least(i + 1, size(__cut))).start)
               - if(i = 0, 0, element_at(__cut, greatest(i, 1)).stop)))), '')"""
    )
    changed = found.withColumn("text", F.when(F.col("__cut").isNull(), F.col("text")).otherwise(kept))
    return changed.where(F.col("__cut").isNull() | F.col("text").rlike(r"\S")).select(*docs.columns)
