"""Two tokenizers' alignment: pieces against whole texts, and pair counts against a plain count."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carelake.llm import alignment, pair_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.read_tokenizer_pair(*FILES)


def plain_reader():
    """Tokens and links of a whole text, each link found by comparing all byte ranges."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    byte_of = alignment._byte_characters()

    def spans(tokens):
        at, found = 0, []
        for token_id, size in tokens:
            found.append((token_id, at, at := at + size))
        return found

    def read(text):
        if not text:
            return None
        encoded = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            return None
        a, b = spans((i, len(t)) for i, t in a), spans((i, len(t)) for i, t in b)
        links = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)))
            start = cut
        return len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links

    return read


# Made-up texts of letters, marks, white space of many kinds and strings that look like tokens.
PARTS = [*"ab'sTl9 .,!\n\t\r  ;{}", "\xa0", " ", "　", "\x1c", "\x85", "\x00", "<|endoftext|>", "</s>", "<0x0A>", "²", " the", " of"]
PARTS += ["é", "é", "Σ", "中", "\U0001f642", "İ"]


def made_up_texts(count, seed=4):
    dice = random.Random(seed)
    return ["".join(dice.choice(PARTS) for _ in range(dice.randrange(40))) for _ in range(count)] + ["a▁b", "▁"]


def test_pieces_align_as_whole_texts_do(tokenizers):
    aligner, read = alignment.Aligner(tokenizers), plain_reader()
    for text in made_up_texts(3000):
        found, plain = aligner.align(text), read(text)
        if plain is None:
            assert found is alignment.NOTHING, repr(text)
        else:
            links = sorted(pair_counts.pair_code(a, b) for a, b in plain[4])
            assert (found.n_a, found.n_b, found.n_groups, found.groups_sha256) == plain[:4], repr(text)
            assert sorted(found.links.tolist()) == links, repr(text)


def test_counts_equal_a_plain_count(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(pair_counts, "CHUNKS_PER_GROUP", 3)
    monkeypatch.setattr(pair_counts, "FAN_IN", 3)
    texts = made_up_texts(150, 7) + [None, "", "the same text", "the same text", "long words " * 20_000]
    rows = [(i if i % 50 else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(11)
    read, expected = plain_reader(), []
    seen, highest = Counter(), defaultdict(int)
    short = {"long words " * 20_000: read("long words " * 20)}  # the long one is compared by its pairs only
    plain = [(doc_id, short.get(text) or read(text)) for doc_id, text, _ in rows]
    for _, found in plain:
        seen.update(set(found[4]) if found else ())
    for (a, _), n in seen.items():
        highest[a] = max(highest[a], n)
    for doc_id, found in plain[:-1]:
        links = found[4] if found else []
        sums = len(links), sum(seen[x] == highest[x[0]] for x in links), sum(seen[x] for x in links)
        expected.append((doc_id, *(found[:4] if found else (0, 0, 0, "")), *sums))
    result, pairs = alignment.align_documents(docs, tokenizers)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    got = [tuple(r) for r in result.select(*columns).collect()]
    assert len(got) == len(rows) and Counter(expected) <= Counter(got)
    found = {(r["first"], r["second"]): (r.documents, r.is_highest) for r in pairs.collect()}
    assert found == {x: (n, n == highest[x[0]]) for x, n in seen.items()}


def test_runs_in_several_blocks_merge_in_order(monkeypatch):
    monkeypatch.setattr(pair_counts, "BLOCK_PAIRS", 5)
    dice, total, runs = random.Random(2), Counter(), []
    for _ in range(7):
        counts = Counter(pair_counts.pair_code(dice.randrange(9), dice.randrange(9)) for _ in range(60))
        total.update(counts)
        codes = np.array(sorted(counts), np.uint64)
        blocks = [codes[i : i + 4] for i in range(0, len(codes), 4)]
        runs.append([pair_counts._pack_sorted(b, np.array([counts[c] for c in b.tolist()]), kinds=pair_counts._PAIRS) for b in blocks])
    merged = [(int(c), int(n), bool(h)) for part in pair_counts.with_highest(pair_counts.merge_runs(runs)) for c, n, h in zip(*part, strict=True)]
    best = defaultdict(int)
    for code, n in total.items():
        best[code >> pair_counts.SECOND_BITS] = max(best[code >> pair_counts.SECOND_BITS], n)
    assert merged == [(c, n, n == best[c >> pair_counts.SECOND_BITS]) for c, n in sorted(total.items())]


def test_no_documents(spark, tokenizers):
    result, pairs = alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizers)
    assert result.count() == 0 and pairs.count() == 0
