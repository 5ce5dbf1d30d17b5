"""Packing token sequences: few sequences of bounded length, checked by lower bounds.

Documents are cut only where they exceed a sequence.  The pieces are dealt to
partitions of bounded size, and each runs best-fit decreasing.  Dual-feasible
functions of the piece lengths give a number of sequences that no packing can go
below, for each partition and for all pieces together.  While the packing has more
than the latter, pieces are exchanged: those of partitions above their own bound
once, and those of sequences with gaps until this neither saves a sequence nor
leaves fewer partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored
from carelake.llm.tokens import TextEncoder

PIECES_PER_PARTITION = 100_000
DOCS_AT_ONCE = 1000  # whose ids a task holds before it hands them on
FULL_ENOUGH = 1 / 256  # share of a sequence that may stay free without an exchange
PLAN = "uid long, length int, sequence_id long, offset long, free int, certified boolean"


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Number of sequences that the pieces need at least.

    Takes the best of three families of dual-feasible functions: the plain sum,
    the sum that counts pieces over ``capacity - k`` as full and those under k as
    nothing, and the sum rounded to multiples of 1/k.
    """
    lengths, counts = lengths.astype(np.int64), counts.astype(np.int64)
    best = -(-int(lengths @ counts) // capacity)
    for k in np.unique(np.minimum(lengths, capacity - lengths)):
        if 0 < k <= capacity // 2:
            value = np.where(lengths > capacity - k, capacity, np.where(lengths < k, 0, lengths))
            best = max(best, -(-int(value @ counts) // capacity))
    for k in range(1, 101):
        whole = lengths * (k + 1) % capacity == 0
        value = np.where(whole, lengths * k, lengths * (k + 1) // capacity * capacity)
        best = max(best, -(-int(value @ counts) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the free room of each sequence.

    Every piece, longest first, goes to the sequence with the least room that
    still holds it.  A bit mask marks which amounts of room occur.
    """
    place, offset, free = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = having[room].pop()
            if not having[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(free)
            free.append(capacity)
        place[i], offset[i] = number, capacity - room
        free[number] = room - size
        if not having[room - size]:
            rooms |= 1 << (room - size)
        having[room - size].append(number)
    return place, offset, np.array(free, np.int64)


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every row of ``docs``, cut into pieces of at most ``capacity``.

    ``uid`` numbers the pieces, ``start`` counts the document's ids before a
    piece, and ``ids`` holds little-endian unsigned 32-bit integers, compressed, as
    they are written and shuffled before they are wanted (see ``unpacked``).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, compress = TextEncoder(shared.value).encode, zstandard.ZstdCompressor(level=1).compress
        for batch in (whole[at : at + DOCS_AT_ONCE] for whole in batches for at in range(0, len(whole), DOCS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, compress(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )
    return stored(pieces.select(F.monotonically_increasing_id().alias("uid"), "*"), "token-pieces")


def unpacked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with their ``ids`` as plain bytes."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in (whole.slice(at, DOCS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, DOCS_AT_ONCE)):
            ids = pa.array([decompress(packed.as_buffer()) for packed in batch.column("ids")], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", ids)

    return pieces.mapInArrow(unpack, pieces.schema)


def plan_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """``uid, sequence_id, offset`` for every row of ``pieces(uid, length)``."""
    sizes = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).toPandas()  # at most ``capacity`` rows
    bound = lower_bound(sizes["length"].to_numpy(), sizes["n"].to_numpy(), capacity)
    waiting, count, settled = pieces.select("uid", F.col("length").cast("int")), int(sizes["n"].sum()), []
    before, done, turn = count + 1, 0, 0
    while True:
        parts = -(-count // PIECES_PER_PARTITION) or 1
        planned = stored(_pack(waiting, parts, turn, capacity), "sequence-plan")
        sequences = planned.where("offset = 0").count()
        gained = sequences < before
        if sequences > before:  # the exchange did harm, so the plan before it stays
            planned, sequences = waiting, before
        if parts == 1 or done + sequences <= bound:
            return _joined([*settled, planned])
        again = F.col("free") > int(capacity * FULL_ENOUGH)
        if turn == 0:
            again |= ~F.col("certified")
        waiting = planned.where(again)
        left = waiting.agg(F.count(F.lit(1)).alias("pieces"), F.count_if(F.col("offset") == 0).alias("sequences")).first()
        if turn > 0 and not gained and -(-left["pieces"] // PIECES_PER_PARTITION) >= parts:
            return _joined([*settled, planned])
        settled.append(planned.where(~again))
        done += sequences - left["sequences"]
        count, before, turn = left["pieces"], left["sequences"], turn + 1


def _joined(parts: list[DataFrame]) -> DataFrame:
    plan = parts[0]
    for part in parts[1:]:
        plan = plan.unionByName(part)
    return plan.select("uid", "sequence_id", "offset")


def _pack(pieces: DataFrame, parts: int, turn: int, capacity: int) -> DataFrame:
    """One run of best-fit decreasing in each of ``parts`` partitions dealt by hash.

    ``certified`` tells whether a partition has as few sequences as its pieces allow.
    """

    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("uid")
        place, offset, free = best_fit_decreasing(batch["length"].to_numpy(), capacity)
        bound = lower_bound(*np.unique(batch["length"].to_numpy(), return_counts=True), capacity)
        first = (turn << 24 | int(batch["part"].iloc[0])) << 32
        return pd.DataFrame(
            {
                "uid": batch["uid"].to_numpy(),
                "length": batch["length"].to_numpy(),
                "sequence_id": first + place,
                "offset": offset,
                "free": free[place].astype(np.int32),
                "certified": len(free) <= bound,
            }
        )

    dealt = pieces.select("uid", "length", F.pmod(F.xxhash64("uid", F.lit(turn)), F.lit(parts)).alias("part"))
    return dealt.groupBy("part").applyInPandas(pack, PLAN)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Pack the token ids of all ``docs`` into sequences of at most ``capacity`` ids.

    Each document is its ids and ``end_id``; only longer ones are cut.  Returns
    one row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``,
    where offsets fill each sequence from 0 without gaps.  A null text is an empty
    document, repeated rows are packed each, a null ``doc_id`` stays null, other
    columns are ignored, and an empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer_json, end_id, capacity)
    # Written without the columns of the search, so that Spark sees how small it is beside the ids.
    plan = stored(plan_sequences(pieces.select("uid", "length"), capacity), "sequence-places")
    return unpacked(pieces.join(plan, "uid").drop("uid"))
