"""Text quality by a support vector machine over naive Bayes features (NBSVM).

A text is described by which n-grams it has, not how often: its words, and runs
of one to three word shapes, where a shape tells letters, capitals, digits and
marks apart and a repeated word has a shape of its own.  Each indicator is scaled
by the log ratio of its frequency in good and bad training texts, and a linear
hinge-loss model is fitted to the scaled indicators by dual coordinate descent.
A logistic curve turns its margin into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.samples import sample_by_class

FEATURES = 1 << 18  # hashed n-grams; two of them may share a slot
DOCS_PER_CLASS = 3000  # bound of the training sample
PIECE_WORDS = 1 << 17
CACHED_WORDS = 1 << 18
SHAPES = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)


class _Codes(dict):
    """Hash of each word or shape, remembered between texts."""

    def __init__(self, code):
        super().__init__()
        self.code = code

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found = self.code(word)
        return found


def _shape_code(shape: bytes) -> int:
    runs = bytes(b for i, b in enumerate(shape) if i == 0 or b != shape[i - 1])
    return zlib.crc32(runs) | 1


_WORDS, _SHAPES = _Codes(zlib.crc32), _Codes(_shape_code)


def text_features(text: str | None) -> np.ndarray:
    """Sorted slots of the n-grams that ``text`` has; empty without words."""
    raw = (text or "").encode("utf-8", "replace")
    words, shapes = raw.lower().split(), raw.translate(SHAPES).split()
    found = []
    for start in range(0, len(words), PIECE_WORDS):
        part = words[max(0, start - 3) : start + PIECE_WORDS]
        codes = np.array([_WORDS[w] for w in part], np.uint64)
        kinds = np.array([_SHAPES[s] for s in shapes[max(0, start - 3) : start + PIECE_WORDS]], np.uint64)
        kinds[1:][np.fromiter(map(eq, part[1:], part), bool, len(part) - 1)] = 2
        pairs = kinds[1:] * np.uint64(0x9E3779B1) + kinds[:-1]
        triples = pairs[1:] * np.uint64(0x85EBCA6B) + kinds[:-2]
        mixed = np.concatenate([codes, kinds + np.uint64(1 << 33), pairs, triples]) * np.uint64(0x9E3779B97F4A7C15)
        found.append(np.unique(mixed >> np.uint64(46)))
    return np.unique(np.concatenate(found)).astype(np.int32) if found else np.zeros(0, np.int32)


@dataclass
class QualityModel:
    """Weight per n-gram slot, and the logistic curve over the margin."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        """Probability that a text with these n-grams is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * _margin(self.weights, features) + self.shift, -500, 500))))


def _margin(weights: np.ndarray, features: np.ndarray) -> float:
    return weights[features].sum(dtype=np.float64) / np.sqrt(max(1, len(features)))


def log_count_ratio(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's smoothed share of good and of bad texts."""
    shares = []
    for wanted in (True, False):
        slots = np.concatenate([t for t, g in zip(texts, good, strict=True) if g == wanted] or [np.zeros(0, np.int32)])
        counts = np.bincount(slots, minlength=FEATURES) + 1.0
        shares.append(counts / ((good == wanted).sum() + 2.0))
    return np.log(shares[0] / shares[1])


def hinge_weights(
    texts: list[np.ndarray], good: np.ndarray, penalty: float = 1.0, rounds: int = 20, seed: int = 1
) -> np.ndarray:
    """Fit the linear model by dual coordinate descent; returns a weight per n-gram slot."""
    ratio = log_count_ratio(texts, good)
    rows = [ratio[t] / np.sqrt(max(1, len(t))) for t in texts]
    sizes = np.array([max(float(r @ r), 1e-12) for r in rows])
    sign = np.where(good, 1.0, -1.0)
    dual, weights, order = np.zeros(len(texts)), np.zeros(FEATURES), np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(texts)):
            slope = sign[i] * (weights[texts[i]] @ rows[i]) - 1
            new = min(max(dual[i] - slope / sizes[i], 0.0), penalty)
            if new != dual[i]:
                weights[texts[i]] += (new - dual[i]) * sign[i] * rows[i]
                moved = max(moved, abs(new - dual[i]))
                dual[i] = new
        if moved < 1e-3 * penalty:
            break
    return weights * ratio


def fit(texts: list[np.ndarray], good: np.ndarray, good_share: float) -> QualityModel:
    """Fit the weights, and the probability curve on margins from the other half of the texts.

    ``good_share`` is the share of good texts among all labelled ones; it
    corrects the curve for a sample that holds both classes in other numbers.
    """
    if not len(texts) or good.all() or not good.any():
        even = min(max(good_share, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(FEATURES), 1.0, float(np.log(even / (1 - even))))
    margins = np.zeros(len(texts))
    half = np.arange(len(texts)) % 2 == 0
    for held in (half, ~half):
        weights = hinge_weights([t for t, h in zip(texts, held, strict=True) if not h], good[~held])
        margins[held] = [_margin(weights, t) for t, h in zip(texts, held, strict=True) if h]
    share = good.mean()
    importance = np.where(good, good_share / share, (1 - good_share) / (1 - share))
    slope, shift = _logistic(margins, good.astype(float), importance)
    return QualityModel(hinge_weights(texts, good), slope, shift)


def _logistic(margins: np.ndarray, target: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one variable, by damped Newton steps."""
    x = np.stack([margins, np.ones_like(margins)], axis=1)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (importance * (p - target)) + 1e-3 * at
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        at -= step / max(1.0, np.abs(step).max())
    return float(max(at[0], 0.0)), float(at[1])


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = DOCS_PER_CLASS) -> QualityModel:
    """Learn ``labels.quality`` (1 good, 0 bad) from at most ``docs_per_class`` texts a class."""
    marked = labels.where("quality in (0, 1)")
    chosen = sample_by_class(marked, "quality", docs_per_class)

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("doc_id", "quality", features("text").alias("slots")).toPandas().sort_values("doc_id")
    share = marked.agg(F.avg("quality")).first()[0]
    texts = [np.asarray(s, np.int32) for s in rows["slots"]]
    return fit(texts, rows["quality"].to_numpy() == 1, 0.5 if share is None else share)


def quality_column(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is good; texts without words get the model's base score."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(text_features(t)) for t in batch], dtype="float64")

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``; only ``text`` is read for the score.

    Null and empty texts are scored too, rows may repeat, and ids may be null.
    """
    return docs.select("doc_id", quality_column(docs.sparkSession, model, F.col("text")).alias("score"))
