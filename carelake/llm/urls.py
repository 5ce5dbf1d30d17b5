"""URL verdicts by host and path rules, and by boosted trees where no rule fits.

The trees read only what a URL looks like: its length and depth, the share of
digits, the entropy of its characters, the number of parameters, hyphens and host
labels, and how often labelled URLs of the same host suffix are blocked.  In training,
this share comes from the other parts of the labelled URLs, so that no URL finds its own
label in it.
Everything runs as Spark expressions and Spark's own tree learner.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
TRAINING_URLS = 20_000  # bound of the training sample
TREES, DEPTH = 10, 3
PARTS = 5  # of the labelled URLs, for the suffixes' shares
ALL = -1  # in place of a part: the share over all labelled URLs
PRIOR_URLS = 20  # weight of the overall share in a suffix's share of blocked URLs
FEATURES = ["f_length", "f_depth", "f_digits", "f_entropy", "f_parameters", "f_hyphens", "f_labels", "f_suffix"]

Rule = tuple[str, str]  # verdict, and the host with the start of the path: ("block", "example.com/en/")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(what)).otherwise(verdict)
    return rule, verdict


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """The features that need nothing but the URL."""
    text = F.coalesce(url, F.lit(""))
    length = F.length(text)
    shares = F.transform(
        F.array_distinct(F.split(text, "")), lambda c: (length - F.length(F.replace(text, c, F.lit("")))) / length
    )
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    count = lambda of, marks: F.length(of) - F.length(F.translate(of, marks, ""))
    return {
        "f_length": length.cast("double"),
        "f_depth": count(path, "/").cast("double"),
        "f_digits": F.when(length > 0, count(text, string.digits) / length).otherwise(0.0),
        "f_entropy": F.when(length > 0, entropy).otherwise(0.0),
        "f_parameters": count(text, "=").cast("double"),
        "f_hyphens": count(host, "-").cast("double"),
        "f_labels": count(host, ".").cast("double"),
    }


@dataclass
class UrlModel:
    """What labelled URLs teach: shares of blocked URLs by suffix and part, in all, and the trees."""

    suffixes: DataFrame
    share: float
    trees: GBTClassificationModel | None  # none if all labels are the same


def url_parts(pages: DataFrame, *keep: str) -> DataFrame:
    """``url, host, path, suffix`` and the columns ``keep`` of every row."""
    host, path = host_and_path(F.col("url"))
    parts = pages.select(*keep, "url", host.alias("host"), path.alias("path"))
    return parts.withColumn("suffix", F.substring_index("host", ".", -1))


def train(labelled: DataFrame, training_urls: int = TRAINING_URLS) -> UrlModel | None:
    """Learn from ``url_parts`` with a column ``label`` (1 for blocked); None without rows.

    About ``training_urls`` of them, chosen by a hash, train the trees; the suffixes'
    shares count all.
    """
    labelled = labelled.withColumn("part", F.pmod(F.xxhash64("url", F.lit("part")), F.lit(PARTS)).cast("int"))
    counted = labelled.groupBy("suffix", "part").agg(F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("n"))
    total = counted.agg(F.sum("blocked"), F.sum("n")).first()
    if not total[1]:
        return None
    share = total[0] / total[1]
    whole = counted.groupBy("suffix").agg(F.sum("blocked").alias("all_blocked"), F.sum("n").alias("all_n"))
    others = counted.join(whole, "suffix").select("suffix", "part", (F.col("all_blocked") - F.col("blocked")).alias("b"), (F.col("all_n") - F.col("n")).alias("n"))
    every = others.unionByName(whole.select("suffix", F.lit(ALL).alias("part"), F.col("all_blocked").alias("b"), F.col("all_n").alias("n")))
    suffixes = every.select("suffix", "part", ((F.col("b") + share * PRIOR_URLS) / (F.col("n") + PRIOR_URLS)).alias("f_suffix"))
    sampled = F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int(min(1.0, training_urls / total[1]) * (1 << 20))
    model = UrlModel(suffixes, share, None)
    model.trees = _fit(_with_features(labelled.where(sampled), model), share)
    return model


def predict(model: UrlModel, urls: DataFrame) -> DataFrame:
    """``urls`` (see ``url_parts``) with ``prediction`` (1 for blocked) and the suffix's share ``f_suffix``."""
    found = _with_features(urls.withColumn("part", F.lit(ALL)), model)
    return model.trees.transform(found) if model.trees else found.withColumn("prediction", F.lit(float(model.share > 0.5)))


def judge_urls(pages: DataFrame, rules: list[Rule], training_urls: int = TRAINING_URLS) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (allow or block) and ``blocked_share`` (how often labelled URLs of
    the host's suffix are blocked).  The URLs that a rule fits are the labelled
    ones, from which the trees learn that judge the rest.  Where the rules fit no URL
    at all, the rest is allowed.  Null and malformed URLs are judged by the trees,
    repeated rows are each judged, other columns are ignored, and an empty table
    gives an empty result.
    """
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = url_parts(pages, "page_id").select("*", rule.alias("rule"), verdict.alias("ruled"))
    labelled = ruled.where("ruled is not null").withColumn("label", (F.col("ruled") == BLOCK).cast("double"))
    model = train(labelled.drop("page_id", "rule", "ruled"), training_urls)
    if model is None:
        return ruled.select("page_id", "host", "path", "rule", F.lit(ALLOW).alias("verdict"), F.lit(0.0).alias("blocked_share"))
    by_trees = F.when(F.col("prediction") > 0, BLOCK).otherwise(ALLOW)
    return predict(model, ruled).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_trees).alias("verdict"), F.col("f_suffix").alias("blocked_share")
    )


def _with_features(urls: DataFrame, model: UrlModel) -> DataFrame:
    lexical = urls.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))
    found = lexical.join(model.suffixes, ["suffix", "part"], "left").fillna(model.share, ["f_suffix"])
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def _fit(rows: DataFrame, share: float) -> GBTClassificationModel | None:
    """The trees, both verdicts weighing the same in all; nothing if there is only one verdict."""
    weight = F.when(F.col("label") > 0, 1 - share).otherwise(share)
    weighted = rows.select("features", "label", weight.alias("weight"))
    if weighted.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, weightCol="weight", seed=1).fit(weighted)
