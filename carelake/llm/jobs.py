"""Runnable jobs ``job(spark, base_dir) -> DataFrame`` over the Parquet tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (
    alignment,
    inner_products,
    language,
    lines,
    mixing,
    packing,
    quality,
    search,
    simhash,
    token_files,
    urls,
    vector_tree,
)
from carelake.llm.common import bucket_of, new_folder
from carelake.llm.tokens import read_tokenizer
from carelake.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
URL_RULES = [
    (urls.ALLOW, "com/"),
    (urls.BLOCK, "example.com/en/"),
    (urls.ALLOW, "www.example.com/en/"),
    (urls.BLOCK, "net/es/"),
    (urls.BLOCK, "net/fr/"),
]
SOURCE_WEIGHTS = (5, 2, 1)  # in the order of the sources' names, repeating
MIX_SHARE = 1.5  # words of the mix for each word of the documents


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    held_out = bucket_of("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = bucket_of("doc_id", 5) == 0
    model = quality.train(docs, labels.where(~held_out))
    scored = quality.score_quality(docs, model)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of at most 4096 tokens."""
    packed = packing.pack_documents(
        read_table(spark, base_dir, "documents"), read_tokenizer(tokenizer_file("word_bpe_49k.json")), end_id=1
    )
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files and read back where each lies."""
    path = new_folder(spark, "token-files")
    tokenizer = read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer, end_id=0)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth embedding."""
    return vector_tree.nearest_vectors(read_table(spark, base_dir, "embeddings"), every=50, top=5)


def largest_embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty largest integer inner products of every twentieth embedding."""
    return inner_products.largest_products(read_table(spark, base_dir, "embeddings"), every=20, top=20)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too, with its place."""
    return lines.repeated_passages(read_table(spark, base_dir, "documents")).drop("text_hash")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source")
    mixed, sizes, targets = mixing.mix_times(docs, F.array("source"), SOURCE_WEIGHTS, MIX_SHARE)
    sources = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    found = mixed.select("doc_id", F.col("source").alias("of"), F.col("__size").alias("size"), "__times")
    return found.join(sources, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("__times")).alias("taken")
    )


def aligned_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    tokenizers = alignment.read_tokenizer_pair(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return alignment.align_documents(read_table(spark, base_dir, "documents"), tokenizers)[0]


def documents_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, rare words counting more."""
    return search.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), top=50)
