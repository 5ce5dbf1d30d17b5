"""Preparing language-model training data: deduplication, language and quality
models, URL verdicts, source mixing, packing, token files and vector search.

``carelake.llm.jobs`` holds the runnable jobs over a folder of Parquet tables.
Nothing outside this package depends on it.
"""
