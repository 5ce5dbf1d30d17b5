"""Packed sequences: token ids, whole documents, gapless offsets and the certified number."""

import os
import random
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelake.llm import packing
from carelake.llm.tokens import TextEncoder, read_tokenizer


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizer_on_whole_texts(name):
    plain = Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = True
    ours = TextEncoder(read_tokenizer(tokenizer_path(name)))
    dice = random.Random(4)
    alphabet = list("ab'sTl9 .,!\n\t\r  ") + ["\xa0", "\u2028", "\u3000", "\x1c", "\x85", "\x00", "\u200b", "<|endoftext|>"]
    alphabet += ["\u00e9", "e\u0301", "\u0301", "\u03a3", "\u4e2d", "\U0001f642", "\u0130"]
    texts = ["".join(dice.choice(alphabet) for _ in range(dice.randrange(60))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def fewest(sizes, capacity):
    """Smallest number of sequences, by trying all assignments."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for j in {r: j for j, r in enumerate(rooms) if r >= sizes[i]}.values():
            place(i + 1, rooms[:j] + [rooms[j] - sizes[i]] + rooms[j + 1 :])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_optimum():
    for sizes in combinations_with_replacement([1, 3, 4, 5, 6, 7, 10], 5):
        bound = packing.lower_bound(np.array(sizes), np.ones(5), 10)
        assert bound <= fewest(sorted(sizes, reverse=True), 10) <= len(packing.best_fit_decreasing(np.array(sizes), 10)[2])
    assert packing.lower_bound(np.array([6]), np.array([7]), 10) == 7


def test_packed_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", 60)
    dice = random.Random(9)
    rows = [(i, " ".join(["word"] * dice.randrange(1, 70)), "x") for i in range(400)]
    rows += [(900, None, "x"), (901, "", None), (None, "three word text", "x"), (5, "again", "x"), (5, "again", "x"), (902, "long " * 9000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = packing.pack_documents(docs, read_tokenizer(tokenizer_path("word_bpe_49k.json")), 1, 128).collect()
    sequences = defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length and (r.piece == 0) == (r.start == 0)
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 128
    total = sum(len((t or "").split()) + 1 for _, t, _ in rows)
    assert sum(r.length for r in packed) == total
    assert len(sequences) <= -(-total // 128) + 1
    cut = sorted((r.piece, r.start, r.length) for r in packed if r.doc_id == 902)
    assert [s for _, s, _ in cut] == list(range(0, 9001, 128)) and all(n == 128 for _, _, n in cut[:-1])
    assert sum(r.piece == 0 for r in packed) == len(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, read_tokenizer(tokenizer_path("word_bpe_49k.json")), 1).count() == 0


def test_pieces_above_their_bound_are_dealt_anew(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_PARTITION", 50)
    pieces = spark.range(200).selectExpr("id as uid", "if(id % 2 = 0, 600, 300) as length")  # gaps in every sequence
    first = packing._pack(pieces, 4, 0, 1000).where("offset = 0").count()
    plan = packing.plan_sequences(pieces, 1000).collect()
    assert sorted(r.uid for r in plan) == list(range(200))
    assert 100 <= len({r.sequence_id for r in plan}) < first
