"""Token files: exact round trips, compression and damage detection."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelake.llm import token_codec, token_files
from carelake.llm.tokens import read_tokenizer

TOKENIZER = "byte_bpe_50k.json"


def test_coded_ids_round_trip():
    dice = np.random.default_rng(1)
    for count in (1, 2, 255, 257, 3000, 300_000):
        for kinds in (1, 2, 5000, 2**32 - 1):
            ids = dice.integers(0, kinds, count, dtype=np.uint32)
            assert np.array_equal(token_codec.decode(token_codec.encode(ids)), ids)
    every = dice.permutation(1 << 20).astype(np.uint32)
    assert np.array_equal(token_codec.decode(token_codec.encode(every)), every)


def test_predictions_stay_in_32_bits():
    """Wider numbers would make every step of coding slower."""
    mixture = token_codec._Mixture(3)
    symbol = np.array([5, 0, (1 << 20) - 1], np.uint32)
    for _ in range(6):
        mixture.predict()
        mixture.learn(symbol, symbol == mixture.guess2, symbol == mixture.guess1)
    seen = (mixture.guess1, mixture.w0, mixture.w1, mixture.w2, mixture.trust1, mixture.trust2, mixture.last)
    assert {a.dtype for a in seen} == {np.dtype(np.uint32)}
    assert mixture.guess2.tolist() == symbol.tolist()
    assert (mixture.w0 + mixture.w1 + mixture.w2 == 1 << token_codec.TRUST_BITS).all()


def test_repeated_phrases_need_few_bits():
    dice = random.Random(1)
    phrases = [[dice.randrange(50_000) for _ in range(12)] for _ in range(40)]
    ids = np.array([i for _ in range(20_000) for i in dice.choice(phrases)], np.uint32)
    group = token_codec.encode(ids)
    assert len(group.payload) * 8 < 4 * len(ids)
    damaged = bytearray(group.payload)
    damaged[len(damaged) // 2] ^= 1
    group.payload = bytes(damaged)
    with pytest.raises(ValueError, match="damaged"):
        token_codec.decode(group)


def test_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "GROUP_IDS", 500)
    dice = random.Random(7)
    rows = [(dice.randrange(10**6), "some words, é! " * dice.randrange(40), i) for i in range(300)]
    rows += [(None, "no id", 1), (5, None, 1), (6, "", 1), (7, "twice", 1), (7, "twice", 1), (8, "long text " * 50_000, 1)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    token_files.write_token_files(docs, f"{tmp_path}/files", read_tokenizer(path), 0)
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    plain, at = Tokenizer.from_file(path), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(found) == len(rows)
    for (doc_id, text, _), row in zip(ordered, found, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)


def test_no_documents(spark, tmp_path):
    path = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none", path, 0)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
