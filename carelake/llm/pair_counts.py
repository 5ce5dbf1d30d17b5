"""Counting in how many documents each pair of ids occurs, in bounded memory.

Tasks sort their (pair, document) records and write them as compressed runs, dealt
out by the first id's lowest bits (its radix).  Each run also sums up how many
documents hold each of its pairs.  Only these sums are merged across the corpus: a
heap of the runs' blocks gives all pairs in order, and since the order is by the
first id, the highest count among its partners is known once the next id comes.

The counts then go back to the documents.  The records stay in groups of chunks, each
of which meets a copy of the counts, one radix after the other, so that a pair that every
document holds makes no task longer than another.

A task holds a few chunks' records, or the blocks of at most ``FAN_IN`` runs.  Counts of
one radix are held at once: their number is bounded by the vocabularies, not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import stored

RADIX_BITS = 6
FIRST_BITS, SECOND_BITS, PLACE_BITS = 24, 22, 18  # of an id of each kind, and of a document's place in its chunk
CHUNK_RECORDS, CHUNK_DOCUMENTS = 1 << 21, 1 << 16  # a chunk ends with the document that reaches either
CHUNKS_PER_GROUP = 8
FAN_IN = 64
BLOCK_PAIRS = 1 << 17
RUN_FIELDS = "chunk long, radix int, place int, pairs binary, records binary"
DOCUMENTS = -1  # in place of a radix: rows that describe a chunk's documents

_PAIRS, _COUNTS, _RECORDS = ("<u8", "<u4"), ("<u8", "<u4", "u1"), ("<u4", "<u4")


def pair_code(first: int, second: int) -> int:
    """One number for a pair of ids; sorted, they are in order of radix, first and second id."""
    radix = first & ((1 << RADIX_BITS) - 1)
    return (radix << FIRST_BITS - RADIX_BITS | first >> RADIX_BITS) << SECOND_BITS | second


def _first_and_second(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes = codes.astype(np.int64)
    first, radix = codes >> SECOND_BITS, codes >> SECOND_BITS + FIRST_BITS - RADIX_BITS
    first = (first & ((1 << FIRST_BITS - RADIX_BITS) - 1)) << RADIX_BITS | radix
    return first, codes & ((1 << SECOND_BITS) - 1)


def _pack(columns: Iterable[np.ndarray], kinds: tuple[str, ...]) -> bytes:
    whole = b"".join(column.astype(kind, copy=False).tobytes() for column, kind in zip(columns, kinds, strict=True))
    return zstandard.compress(whole, 1)


def _unpack(packed, kinds: tuple[str, ...]) -> list[np.ndarray]:
    whole, columns, at = zstandard.decompress(packed), [], 0
    count = len(whole) // sum(np.dtype(kind).itemsize for kind in kinds)
    for kind in kinds:
        columns.append(np.frombuffer(whole, kind, count, at))
        at += columns[-1].nbytes
    return columns


def _pack_sorted(codes: np.ndarray, *more: np.ndarray, kinds: tuple[str, ...]) -> bytes:
    """As ``_pack``, with the ascending ``codes`` as steps from one to the next."""
    return _pack([np.diff(codes, prepend=np.uint64(0)), *more], kinds)


def _unpack_sorted(packed, kinds: tuple[str, ...]) -> list[np.ndarray]:
    steps, *more = _unpack(packed, kinds)
    return [np.cumsum(steps, dtype=np.uint64), *more]


def runs_of_chunk(links: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
    """``radix, pairs, records`` of a chunk, given the coded pairs of each of its documents, repeats included.

    ``pairs`` holds each pair with its number of documents, ``records`` the places of
    these documents and how often each has the pair.
    """
    keys = np.concatenate([codes << np.uint64(PLACE_BITS) | np.uint64(i) for i, codes in enumerate(links)])
    keys.sort()
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    times, keys = np.diff(starts, append=len(keys)), keys[starts]
    codes, places = keys >> np.uint64(PLACE_BITS), keys & np.uint64((1 << PLACE_BITS) - 1)
    firsts = np.flatnonzero(np.diff(codes, prepend=codes[:1] + np.uint64(1)))
    documents, codes = np.diff(firsts, append=len(codes)), codes[firsts]
    radixes = codes >> np.uint64(SECOND_BITS + FIRST_BITS - RADIX_BITS)
    cuts = [*np.flatnonzero(np.diff(radixes, prepend=radixes[:1] + np.uint64(1))).tolist(), len(codes)]
    ends = np.append(firsts, len(times))
    for a, b in zip(cuts, cuts[1:], strict=False):
        held = slice(ends[a], ends[b])
        pairs = _pack_sorted(codes[a:b], documents[a:b], kinds=_PAIRS)
        yield int(radixes[a]), pairs, _pack([places[held], times[held]], _RECORDS)


def merge_runs(runs: Iterable[Iterable[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of sorted runs with their summed counts, in order, in blocks.

    The heap yields the run whose current block ends first.  Up to there all runs'
    blocks are complete, so their pairs can be summed.
    """
    heap = []
    for i, run in enumerate(runs):
        blocks = iter(run)
        codes, counts = _unpack_sorted(next(blocks), _PAIRS)
        heap.append([int(codes[-1]), i, codes, counts, blocks])
    heapify(heap)
    while heap:
        last, taken = heap[0][0], []
        for entry in heap:
            cut = int(np.searchsorted(entry[2], np.uint64(last), "right"))
            taken.append((entry[2][:cut], entry[3][:cut]))
            entry[2], entry[3] = entry[2][cut:], entry[3][cut:]
        while heap and not len(heap[0][2]):
            _, i, _, _, blocks = heap[0]
            packed = next(blocks, None)
            if packed is None:
                heappop(heap)
            else:
                codes, counts = _unpack_sorted(packed, _PAIRS)
                heapreplace(heap, [int(codes[-1]), i, codes, counts, blocks])
        codes = np.concatenate([c for c, _ in taken])
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], np.concatenate([n for _, n in taken])[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(codes, prepend=codes[:1] + np.uint64(1)))
        yield codes[starts], np.add.reduceat(counts, starts)


def with_highest(blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of pairs and counts, and whether each count is the highest of its first id."""
    open_codes, open_counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def marked(codes: np.ndarray, counts: np.ndarray):
        firsts = codes >> np.uint64(SECOND_BITS)
        starts = np.flatnonzero(np.diff(firsts, prepend=firsts[:1] + np.uint64(1)))
        highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(codes)))
        return codes, counts, counts == highest

    for codes, counts in blocks:
        codes, counts = np.concatenate([open_codes, codes]), np.concatenate([open_counts, counts])
        # The last first id may have more partners in the next block.
        done = int(np.searchsorted(codes >> np.uint64(SECOND_BITS), codes[-1] >> np.uint64(SECOND_BITS)))
        if done:
            yield marked(codes[:done], counts[:done])
        open_codes, open_counts = codes[done:], counts[done:]
    if len(open_codes):
        yield marked(open_codes, open_counts)


def _in_blocks(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """The same rows in blocks of about ``BLOCK_PAIRS``."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= BLOCK_PAIRS:
            yield [np.concatenate(column) for column in zip(*held, strict=True)]
            held, size = [], 0
    if held:
        yield [np.concatenate(column) for column in zip(*held, strict=True)]


def _merge_level(runs: DataFrame, groups: int) -> DataFrame:
    """Merge the runs ``radix, run, block, pairs`` of each radix into ``groups`` runs; one run also gets its highest."""

    def merged(radix: int, run: int, held: dict[int, list[bytes]]) -> Iterator[pa.RecordBatch]:
        blocks, kinds = merge_runs(held.values()), _PAIRS
        if groups == 1:
            blocks, kinds = with_highest(blocks), _COUNTS
        for i, columns in enumerate(_in_blocks(blocks)):
            packed = _pack_sorted(*columns, kinds=kinds)
            yield pa.record_batch([[radix], [run], [i], [packed]], schema=schema)

    schema = pa.schema([("radix", pa.int32()), ("run", pa.int64()), ("block", pa.int32()), ("pairs", pa.binary())])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, {}
        for batch in batches:
            radixes, groups_, runs_ = (batch.column(i).to_pylist() for i in range(3))
            for i, found in enumerate(zip(radixes, groups_, strict=True)):
                if found != key and held:
                    yield from merged(*key, held)
                    held = {}
                key = found
                held.setdefault(runs_[i], []).append(batch.column("pairs")[i].as_py())
        if held:
            yield from merged(*key, held)

    dealt = runs.select("radix", F.pmod(F.hash("run"), F.lit(groups)).cast("long").alias("into"), "run", "block", "pairs")
    ordered = dealt.repartition("radix", "into").sortWithinPartitions("radix", "into", "run", "block")
    return ordered.mapInArrow(merge, "radix int, run long, block int, pairs binary")


def count_pairs(runs: DataFrame, chunks: int) -> DataFrame:
    """Sorted blocks ``radix, block, pairs`` of all pairs with their numbers of documents, from written runs."""
    found = runs.where(F.col("radix") != DOCUMENTS).select("radix", F.col("chunk").alias("run"), F.lit(0).alias("block"), "pairs")
    groups = max(1, -(-chunks // FAN_IN))
    while groups > 1:
        found, groups = _merge_level(found, groups), -(-groups // FAN_IN)
    found = _merge_level(found, 1)
    return stored(found.select("radix", "block", "pairs"), "pair-counts")


def pair_table(counts: DataFrame) -> DataFrame:
    """``first, second, documents, is_highest`` of every pair in the blocks of ``count_pairs``."""
    names = ["first", "second", "documents", "is_highest"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("pairs"):
                codes, documents, highest = _unpack_sorted(packed.as_buffer(), _COUNTS)
                columns = [*_first_and_second(codes), documents.astype(np.int64), highest.astype(bool)]
                yield pa.record_batch([pa.array(column) for column in columns], names=names)

    return counts.select("pairs").mapInArrow(read, "first long, second long, documents long, is_highest boolean")


class _Chunk:
    """A chunk's document rows and what their pairs' counts have added up to so far."""

    def __init__(self):
        self.rows: list[pa.RecordBatch] = []
        self.best = self.total = None

    def add(self, counts: list[np.ndarray], pairs, records) -> None:
        if self.best is None:
            size = sum(rows.num_rows for rows in self.rows)
            self.best, self.total = np.zeros(size, np.int64), np.zeros(size, np.int64)
        codes, documents = _unpack_sorted(pairs, _PAIRS)
        places, times = _unpack(records, _RECORDS)
        at = np.repeat(np.searchsorted(counts[0], codes), documents)
        np.add.at(self.total, places, counts[1][at].astype(np.int64) * times)
        np.add.at(self.best, places, counts[2][at].astype(np.int64) * times)

    def result(self) -> Iterator[pa.RecordBatch]:
        at = 0
        for rows in self.rows:
            span = slice(at, at := at + rows.num_rows)
            sums = [np.zeros(rows.num_rows, np.int64) if a is None else a[span] for a in (self.best, self.total)]
            yield pa.record_batch([*rows.columns, *map(pa.array, sums)], names=[*rows.schema.names, "n_best", "count_sum"])


def give_back_counts(runs: DataFrame, counts: DataFrame, chunks: int, fields: str) -> DataFrame:
    """The columns ``fields`` of all documents with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up the pairs' numbers of documents over all of a document's links,
    and ``n_best`` is the number of links whose pair has the highest of its first id.
    """
    groups = max(1, -(-chunks // CHUNKS_PER_GROUP))
    names = [field.split()[0] for field in fields.split(", ")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, radix, blocks, table = None, {}, None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)]).astype(np.int64)
            cuts = [*np.flatnonzero(np.any(np.diff(keys, prepend=keys[:, :1] - 1), axis=0)).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:], strict=False):
                of_group, of_radix, is_run, chunk = keys[:, a].tolist()
                if of_group != group:
                    for one in held.values():
                        yield from one.result()
                    group, held, radix = of_group, {}, None
                if of_radix == DOCUMENTS:
                    held.setdefault(chunk, _Chunk()).rows.append(batch.slice(a, b - a).select(names))
                    continue
                if of_radix != radix:
                    radix, blocks, table = of_radix, [], None
                for i in range(a, b):
                    pairs = batch.column("pairs")[i].as_buffer()
                    if not is_run:
                        blocks.append(_unpack_sorted(pairs, _COUNTS))
                        continue
                    table = table or [np.concatenate(column) for column in zip(*blocks, strict=True)]
                    held[chunk].add(table, pairs, batch.column("records")[i].as_buffer())
        for one in held.values():
            yield from one.result()

    parts = runs.select(
        F.pmod(F.hash("chunk"), F.lit(groups)).alias("group"), "radix", F.lit(1).alias("is_run"), "chunk", "place", "pairs", "records", *names
    )
    copies = counts.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
        "radix",
        F.lit(0).alias("is_run"),
        F.lit(0).cast("long").alias("chunk"),
        F.col("block").alias("place"),
        "pairs",
    )
    together = parts.unionByName(copies, allowMissingColumns=True).repartitionById(groups, "group")
    ordered = together.sortWithinPartitions("group", "radix", "is_run", "chunk", "place")
    return ordered.mapInArrow(add_up, f"{fields}, n_best long, count_sum long")
