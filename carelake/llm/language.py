"""Language identification by prediction with partial matching (PPM).

Every language has a context tree over bytes: how often each byte followed each
context of up to three bytes.  A byte seen in a context costs its share of that
context's counts; an unseen one costs the context's escape probability times its
probability in the next shorter context (escape method C, no exclusion).  Once
trained the counts are frozen, so the code length of a byte depends only on the
bytes before it.  The lengths of all runs that occur in training are worked out in
advance; the trees hold nothing else.  A text belongs to the language that codes it in
the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.samples import sample_by_class

ORDER = 3
UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 500  # bound of the training sample, and so of the trees
PIECE = 1 << 19  # bytes scored at once


class _Codes:
    """A sorted set of codes that finds the places of many codes at once.

    A table of hashes answers for nearly all; codes that share a hash are searched for.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes.astype(np.uint32)
        self.shift = np.uint32(32 - max(1, (4 * len(codes)).bit_length()))
        self.table = np.zeros(1 << 32 - int(self.shift), np.int32)
        self.table[self._hash(self.codes)] = np.arange(len(codes))

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        return codes * np.uint32(0x9E3779B1) >> self.shift

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each code, and whether it is in the set at all."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        at = self.table[self._hash(codes)].astype(np.int64)
        other = np.flatnonzero(self.codes[at] != codes)
        at[other] = np.minimum(np.searchsorted(self.codes, codes[other]), len(self.codes) - 1)
        return at, self.codes[at] == codes


@dataclass
class _Level:
    """What the trees say about contexts of one length.

    ``bits`` has the cost of each run of a context and a byte that any language has seen,
    ``escape`` the cost of leaving each context for the next shorter one.
    """

    runs: _Codes
    bits: np.ndarray
    contexts: _Codes
    escape: np.ndarray


@dataclass
class LanguageModel:
    """Frozen statistics of every language, the longest contexts first."""

    languages: list[str]
    levels: list[_Level]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text, over its whole length."""
        total = np.zeros((len(texts), len(self.languages)))
        held, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for start in range(0, len(text), PIECE):
                before = text[max(0, start - ORDER) : start].rjust(ORDER, b"\0")
                held.append(before + text[start : start + PIECE])
                owners.append(i)
                size += len(held[-1])
                if size >= PIECE:
                    self._add(total, held, owners)
                    held, owners, size = [], [], 0
        if held:
            self._add(total, held, owners)
        return total

    def _add(self, total: np.ndarray, held: list[bytes], owners: list[int]) -> None:
        ends = np.cumsum([len(h) for h in held]) - ORDER
        spans = np.stack([ends - [len(h) - ORDER for h in held], ends], axis=1).ravel()[:-1]
        cost = self._costs(_runs_of(b"".join(held)))
        np.add.at(total, owners, np.add.reduceat(cost, spans, axis=0, dtype=np.float64)[::2])

    def _costs(self, runs: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each run, for each language."""
        costs, rest = np.zeros((len(runs), len(self.languages)), np.float32), None
        for order, level in zip(range(ORDER, -1, -1), self.levels, strict=True):
            at, seen = level.runs.find(runs)
            if rest is None:
                costs[seen], rest = level.bits[at[seen]], np.flatnonzero(~seen)
            else:
                costs[rest[seen]] += level.bits[at[seen]]
                rest = rest[~seen]
            runs = runs[~seen]
            at, seen = level.contexts.find(runs >> np.uint32(8))
            costs[rest[seen]] += level.escape[at[seen]]
            runs = runs & np.uint32((1 << 8 * order) - 1)
        costs[rest] += 8  # any byte is as likely as another
        return costs


def _runs_of(text: bytes) -> np.ndarray:
    """Every run of ``ORDER`` + 1 bytes as an integer, first byte highest."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    return sum(raw[i : len(raw) - ORDER + i] << np.uint32(8 * (ORDER - i)) for i in range(ORDER + 1))


def count_grams(docs: DataFrame) -> pd.DataFrame:
    """How often each run of four bytes occurs per ``lang`` (the runs as integers)."""

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                gram, n = np.unique(_runs_of(b"\0" * ORDER + text.encode("utf-8", "replace")), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    counted = docs.where("text is not null and text <> ''").select("lang", "text")
    found = counted.mapInPandas(grams, "lang string, gram long, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()


def build_model(grams: pd.DataFrame) -> LanguageModel:
    """Work out the code lengths of all contexts in ``count_grams`` results."""
    languages = sorted(grams["lang"].unique())
    lang = np.searchsorted(languages, grams["lang"].to_numpy(str)) if languages else np.zeros(0, int)
    n, whole = grams["n"].to_numpy(np.float64), grams["gram"].to_numpy(np.int64)
    levels: list[_Level] = []
    for order in range(ORDER + 1):
        codes, of = np.unique(whole & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        counts = np.zeros((len(codes), len(languages)))
        np.add.at(counts, (of, lang), n)
        contexts, of = np.unique(codes >> 8, return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, counts)
        np.add.at(kinds, of, counts > 0)
        base = np.maximum(total + kinds, 1)
        escape = -np.log2(np.where(total > 0, kinds / base, 1))
        if levels:  # every run's end has been seen as a shorter run
            shorter = levels[0].bits[np.searchsorted(levels[0].runs.codes, codes & ((1 << 8 * order) - 1))]
        else:
            shorter = np.full(counts.shape, 8.0)
        bits = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / base[of]), escape[of] + shorter)
        levels.insert(0, _Level(_Codes(codes), bits.astype(np.float32), _Codes(contexts), escape.astype(np.float32)))
    return LanguageModel([str(x) for x in languages], levels)


def train(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of at most ``docs_per_language`` rows a language."""
    chosen = sample_by_class(docs.where("text is not null"), "lang", docs_per_language)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return build_model(count_grams(texts))


def language_column(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for a text column.

    ``score`` is the probability of the chosen language if all languages are
    equally likely beforehand.  Texts that are null or have no letter, and every
    text when nothing was learned, are ``und`` with score 0 and no bits.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in batch]
            result = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "bits_per_byte": np.nan}, index=batch.index)
            if known.languages and len(texts):
                bits = known.code_lengths(texts)
                best = bits.argmin(axis=1)
                least = bits[np.arange(len(texts)), best]
                result["lang_pred"] = np.array(known.languages, object)[best]
                result["score"] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                result["bits_per_byte"] = least / np.maximum([len(t) for t in texts], 1)
            yield result

    nothing = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte")
    )
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(nothing)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` of every row of ``docs``.

    Only ``text`` is read for the prediction.  Rows may repeat and ids may be
    null; an empty table gives an empty result.
    """
    found = docs.select("doc_id", language_column(docs.sparkSession, model, F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, max_bits_per_byte: float = 8.0
) -> DataFrame:
    """Keep the rows of ``docs`` that are written in one of the model's languages.

    Rows go when no language is found, when none is likelier than ``min_score``,
    or when even the best one needs more than ``max_bits_per_byte``: at 8, when it
    codes the text no better than plain bytes.  A null or empty text has no language.
    Repeated rows are judged alike, and all columns are kept.  Where the model has
    learned no language at all, every row stays.
    """
    if not model.languages:
        return docs
    found = docs.withColumn("__found", language_column(docs.sparkSession, model, F.col("text")))
    known = (F.col("__found.lang_pred") != UNDETERMINED) & (F.col("__found.score") >= min_score)
    return found.where(known & (F.col("__found.bits_per_byte") <= max_bits_per_byte)).drop("__found")
