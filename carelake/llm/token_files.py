"""Token files: all documents' token ids in document order, compressed and checksummed.

A token file is a Parquet file whose rows are groups of whole documents.  A row
lists its documents with their numbers of ids and holds the ids in independently
coded blocks (see ``token_codec``), each with a CRC-32 of its ids.  ``part`` is the
place of the file in the order of all, and ``first`` counts the ids of the file
before the row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import token_codec
from carelake.llm.tokens import TextEncoder

GROUP_IDS = 1 << 23
FILE_ROW = (
    "part int, first long, doc_ids array<long>, n_tokens array<long>, symbols array<long>, frequencies array<int>, "
    "block_length int, block_bytes array<int>, block_crc32 array<long>, payload binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Write the ids of all ``docs`` to a new folder, in ascending ``doc_id`` order.

    Every document is its text's ids and ``end_id``.  Null texts count as empty, a
    null ``doc_id`` comes first, repeated ids are ordered by text, and other
    columns are ignored.  An empty table gives files without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, first = TextEncoder(shared.value).encode, TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                doc_ids.append(None if doc_id is pd.NA else doc_id)
                held.append(encode(text) + end)
                size += len(held[-1]) // 4
                if size >= GROUP_IDS:
                    yield _file_row(part, first, doc_ids, held)
                    first, doc_ids, held, size = first + size, [], [], 0
        if held:
            yield _file_row(part, first, doc_ids, held)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInPandas(code, FILE_ROW).write.option(
        "compression", "zstd"
    ).parquet(path)


def _file_row(part: int, first: int, doc_ids: list, held: list[bytes]) -> pd.DataFrame:
    lengths = [len(h) // 4 for h in held]
    group = token_codec.encode(np.frombuffer(b"".join(held), "<u4"))
    row = [part, first, doc_ids, lengths, group.symbols, group.frequencies, group.block_length]
    row += [group.block_bytes, group.block_crc32, group.payload]
    return pd.DataFrame([row], columns=[c.split()[0] for c in FILE_ROW.split(", ")])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a folder of token files.

    ``start`` counts the ids of all documents before it, and ``ids`` holds
    little-endian unsigned 32-bit integers.  A damaged block raises an error.
    """
    files = spark.read.schema(FILE_ROW).parquet(path)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths = np.asarray(row.n_tokens, np.int64)
                ends = np.cumsum(lengths)
                group = token_codec.CodedGroup(
                    row.symbols, row.frequencies, int(ends[-1]), row.block_length, row.block_bytes, row.block_crc32, row.payload
                )
                ids = memoryview(token_codec.decode(group).astype("<u4", copy=False)).cast("B")
                spans = zip((ends - lengths).tolist(), ends.tolist(), strict=True)
                yield pd.DataFrame(
                    {
                        "part": row.part,
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], "Int64"),
                        "start": row.first + ends - lengths,
                        "n_tokens": lengths,
                        "ids": [bytes(ids[4 * a : 4 * b]) for a, b in spans],
                    }
                )

    found = files.mapInPandas(read, "part int, doc_id long, start long, n_tokens long, ids binary")
    # One total per file: as many rows as the writing job had tasks.
    sizes = files.groupBy("part").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)")).alias("n")).collect()
    sizes = sorted((r.part, r.n) for r in sizes)
    before = dict(zip([p for p, _ in sizes], accumulate([0, *(n for _, n in sizes)]), strict=False))
    starts = spark.createDataFrame(list(before.items()), "part int, before long")
    placed = found.join(F.broadcast(starts), "part")
    return placed.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
