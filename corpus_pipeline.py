"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame.  ``run`` writes
every stage's result to the shared checkpoint folder and reads it again as the next
one's documents, so a lost executor repeats one stage at most.

All stages take null values in any column, texts of any length and repeated rows, keep
columns that they don't know, and return an empty table for an empty one.  What each
does with such rows is said below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import language, lines, mixing, packing, simhash
from carelake.llm.common import stored
from carelake.llm.jobs import MIX_SHARE, SOURCE_WEIGHTS, tokenizer_file
from carelake.llm.tokens import read_tokenizer
from carelake.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the documents themselves teach.

    Null and empty texts go.  If no document names its language, all stay.
    """
    return language.drop_unidentified(docs, language.train(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Rows that repeat an id are one document; rows without an id are told apart by text.
    """
    return simhash.drop_near_duplicates(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too; equal ids are ordered by text.

    A document goes when nothing of it is left.  Null and empty texts stay.
    """
    return lines.remove_repeated_passages(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for, at most twice.

    A null source is a source of its own.  Documents without words are left out.
    """
    return mixing.mix_documents(docs, SOURCE_WEIGHTS, MIX_SHARE)


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of at most 4096; a null text is an empty document."""
    return packing.pack_documents(docs, read_tokenizer(tokenizer_file("word_bpe_49k.json")), end_id=1)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
