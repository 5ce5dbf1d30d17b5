"""Alignment of two tokenizers' tokens of the same text.

Both tokenizers encode a space and the text.  Tokens whose byte ranges overlap are
linked, and byte offsets where a token of both ends cut the tokens into groups.  How
well an id of the first goes with an id of the second is the number of documents
that link them, counted over the whole corpus (see ``pair_counts``).

Both tokenizers cut a text where white space begins and after a word that white
space or a common mark follows.  The tokens and links of a text are therefore those
of its pieces, and pieces recur.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from carelake.llm import pair_counts
from carelake.llm.common import stored
from carelake.llm.tokens import LETTER, SPACE

_OTHER_SPACE = SPACE.replace("\t-\r ", "\t\x0b-\r")  # without blank and line feed
_PIECES = re.compile(
    f" ?[{LETTER}]++(?=[ \\n.,;:!?]|\\Z)|[{SPACE}]*[^{SPACE}]+(?:[{_OTHER_SPACE}][{SPACE}]*[^{SPACE}]*)*+|[{SPACE}]+"
)
_ACROSS = re.compile(f"[^{SPACE}][ \\n]|[{LETTER}][.,;:!?]")  # no token may hold such a cut
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
PIECE_MEMORY = 64 << 20  # bytes, roughly, of pieces remembered before the older ones are forgotten
_OVERHEAD = 350  # bytes of a remembered piece besides its texts


@dataclass(frozen=True)
class TokenizerPair:
    """The files of a byte-level tokenizer (JSON) and a piece model, sent to the tasks."""

    byte_level: str
    pieces: bytes


def read_tokenizer_pair(byte_level_path: str, piece_path: str) -> TokenizerPair:
    with open(byte_level_path, encoding="utf-8") as first, open(piece_path, "rb") as second:
        return TokenizerPair(first.read(), second.read())


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level tokenizers write for bytes: printable ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Aligned:
    """Tokens and links of one document; ``links`` are coded pairs of ids, one for each link."""

    n_a: int
    n_b: int
    n_groups: int
    groups_sha256: str
    links: np.ndarray


NOTHING = Aligned(0, 0, 0, "", np.zeros(0, np.uint64))


class Aligner(dict):
    """Maps pieces of text to their tokens' links, groups and numbers."""

    def __init__(self, pair: TokenizerPair):
        super().__init__()
        self._size = 0
        self._older: dict[str, tuple] = {}  # pieces met before the last ``PIECE_MEMORY``
        self._numbers: dict[bytes, bytes] = {}  # one object for equal numbers of tokens
        self._first = Tokenizer.from_str(pair.byte_level)
        self._first.encode_special_tokens = True  # such strings in a text are ordinary text
        model = sentencepiece_model_pb2.ModelProto.FromString(pair.pieces)
        as_bytes = _byte_characters()
        vocabulary = self._first.get_vocab(with_added_tokens=True)
        self._bytes_a = {i: bytes(as_bytes[c] for c in t) for t, i in vocabulary.items() if all(c in as_bytes for c in t)}
        self._bytes_b = {i: self._piece_bytes(p.piece) for i, p in enumerate(model.pieces)}
        if any(map(_ACROSS.search, (t.decode("latin-1") for t in self._bytes_a.values()))) or any(
            _ACROSS.search(p.piece.replace("▁", " ")) for p in model.pieces
        ):
            raise ValueError("these tokenizers join what a text is cut into here")
        self._whole = SentencePieceProcessor(model_proto=pair.pieces)
        model.normalizer_spec.add_dummy_prefix = False
        self._second = SentencePieceProcessor(model_proto=model.SerializeToString())

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        byte = _BYTE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def __missing__(self, piece: str) -> tuple[bytes, str, bytes] | None:
        found = self._older.get(piece) or self._align(piece, self._second.encode(piece))
        self._size += 4 * len(piece) + _OVERHEAD + (len(found[0]) + len(found[1]) if found else 0)
        if self._size > PIECE_MEMORY:
            self._older, self._size = dict(self), 0
            self.clear()
        self[piece] = found
        return found

    def _align(self, text: str, ids_b: list[int]) -> tuple[bytes, str, bytes] | None:
        """Links, groups and numbers of tokens and groups; None if the tokens' bytes aren't the text's."""
        ids_a = self._first.encode(text, add_special_tokens=False).ids
        of_a, of_b = [self._bytes_a[a] for a in ids_a], [self._bytes_b[b] for b in ids_b]
        whole = text.encode()
        if b"".join(of_a) != whole or b"".join(of_b) != whole:
            return None
        links, groups, n_a, n_b = [], [], len(ids_a), len(ids_b)
        i = j = first_a = first_b = end_a = end_b = 0
        while i < n_a:
            links.append(pair_counts.pair_code(ids_a[i], ids_b[j]))
            next_a, next_b = end_a + len(of_a[i]), end_b + len(of_b[j])
            if next_a <= next_b:
                i, end_a = i + 1, next_a
            if next_b <= next_a:
                j, end_b = j + 1, next_b
            if next_a == next_b:
                groups.append(f"{','.join(map(str, ids_a[first_a:i]))}|{','.join(map(str, ids_b[first_b:j]))}")
                first_a, first_b = i, j
        numbers = np.array([n_a, n_b, len(groups)], np.int64).tobytes()
        return np.array(links, np.uint64).tobytes(), ";".join(groups), self._numbers.setdefault(numbers, numbers)

    def align(self, text: str | None) -> Aligned:
        """The whole text's alignment; nothing for a null or empty text, or one that a tokenizer changes."""
        if not text:
            return NOTHING
        found = [self[piece] for piece in _PIECES.findall(" " + text)]
        if None in found:  # as a whole, the tokens might still make up the text
            found = [self._align(" " + text, self._whole.encode(text))]
            if None in found:
                return NOTHING
        links, groups, numbers = (map(itemgetter(k), found) for k in range(3))
        n_a, n_b, n_groups = np.frombuffer(b"".join(numbers), np.int64).reshape(-1, 3).sum(axis=0).tolist()
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        return Aligned(n_a, n_b, n_groups, digest, np.frombuffer(b"".join(links), np.uint64))


_FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_documents(docs: DataFrame, tokenizers: TokenizerPair) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers on every text of ``docs`` and count the linked pairs of ids.

    The first result has a row for each row of ``docs``: ``doc_id``, numbers of tokens
    (``n_a``, ``n_b``), groups and links, ``groups_sha256`` over the groups' ids, ``count_sum``
    (each link's pair's number of documents, added up) and ``n_best`` (links whose pair has
    the most documents of all pairs of its first id, ties included).  The second has
    ``first, second, documents, is_highest`` for every pair of ids.

    A text that is null or empty, or that a tokenizer changes, has no tokens: zeros and an
    empty digest.  Repeated rows count as documents of their own.  Other columns are
    ignored, and an empty table gives empty results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    ids = docs.select("doc_id")
    fields = f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, {_FIELDS}"
    row = f"{pair_counts.RUN_FIELDS}, {fields}"
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], row).schema)
    described = pa.schema(list(schema)[5:])

    def rows(chunk: int, radix: list[int], place: list[int], columns: dict[str, pa.Array]) -> pa.RecordBatch:
        found = {"chunk": pa.array([chunk] * len(radix)), "radix": pa.array(radix, pa.int32()), "place": pa.array(place, pa.int32())} | columns
        return pa.record_batch([found.get(f.name, pa.nulls(len(radix), f.type)) for f in schema], schema=schema)

    def chunk_rows(chunk: int, doc_ids: list, found: list[Aligned]) -> Iterator[pa.RecordBatch]:
        values = [doc_ids, *([getattr(a, n) for a in found] for n in ("n_a", "n_b", "n_groups")), [len(a.links) for a in found]]
        values.append([a.groups_sha256 for a in found])
        columns = {f.name: pa.array(v, f.type) for f, v in zip(described, values, strict=True)}
        yield rows(chunk, [pair_counts.DOCUMENTS] * len(found), list(range(len(found))), columns)
        if any(len(a.links) for a in found):
            for radix, pairs, records in pair_counts.runs_of_chunk([a.links for a in found]):
                yield rows(chunk, [radix], [0], {"pairs": pa.array([pairs]), "records": pa.array([records])})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = Aligner(shared.value), TaskContext.get().partitionId() << 32
        doc_ids, found, links = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                found.append(aligner.align(text.as_py()))
                links += len(found[-1].links)
                if links >= pair_counts.CHUNK_RECORDS or len(found) == pair_counts.CHUNK_DOCUMENTS:
                    yield from chunk_rows(chunk, doc_ids, found)
                    chunk, doc_ids, found, links = chunk + 1, [], [], 0
        if found:
            yield from chunk_rows(chunk, doc_ids, found)

    runs = stored(docs.select("doc_id", "text").mapInArrow(align, row), "aligned-runs")
    chunks = runs.where((F.col("radix") == pair_counts.DOCUMENTS) & (F.col("place") == 0)).count()
    counts = pair_counts.count_pairs(runs, chunks)
    return pair_counts.give_back_counts(runs, counts, chunks, fields), pair_counts.pair_table(counts)
