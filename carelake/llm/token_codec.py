"""Adaptive range coder for token ids, mixing order-0 to order-2 predictions.

Ids are coded in blocks that know nothing of each other.  Within a block, the id
that last followed the previous two ids is one prediction, the id that last
followed the previous id another, and the table of id frequencies stands behind
both.  How far each is trusted is learned while coding, per level of past
success, and the mixture of the three drives a range coder with 32-bit output
words.  All blocks of a group advance together, one id at a time, so that each
step is a few array operations over hundreds of blocks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

TRUST_BITS = 12
FREQUENCY_BITS = 18  # of a group's total frequency; groups with very many different ids take more
MOST_FREQUENCY_BITS = 20  # with the bits of trust, what a 32-bit word can tell apart
CONTEXT_SLOTS = 9  # bits of the hashed contexts of a block
LEARNING_SHIFT = 4
BLOCK_IDS = 2048  # shorter blocks learn less before they end; longer ones leave fewer to advance together

_WORD, _LOW_WORD = np.uint64(32), np.uint64(0xFFFFFFFF)
_ONE, _TWO, _THREE, _HALF_WORD = np.uint32(1), np.uint32(2), np.uint32(3), np.uint32(16)
_SLOT, _SPREAD, _HIGH = np.uint32((1 << CONTEXT_SLOTS) - 1), np.uint32(0x9E3779B1), np.uint32(32 - CONTEXT_SLOTS)
_FULL_TRUST, _MOST_TRUST = np.uint32(1 << TRUST_BITS), np.uint32((1 << TRUST_BITS) - 4)
_LEARNING, _GAIN = np.uint32(LEARNING_SHIFT), np.uint32((1 << 16 - LEARNING_SHIFT) - 1)
_NOTHING = np.uint32(0xFFFFFFFC)  # a prediction that no symbol fulfils


@dataclass
class CodedGroup:
    """Coded blocks with what is needed to read them back."""

    symbols: np.ndarray  # the different ids, ascending
    frequencies: np.ndarray  # their shares of a power of two
    count: int
    block_length: int
    block_bytes: np.ndarray
    block_crc32: np.ndarray
    payload: bytes


class _Mixture:
    """The adaptive predictions of all blocks, as both directions of coding see them.

    All numbers are unsigned 32-bit ones, which array operations handle fastest.
    """

    def __init__(self, blocks: int):
        self.at = np.arange(blocks) << CONTEXT_SLOTS
        self.at16 = np.arange(blocks) << 4
        self.after1 = np.full(blocks << CONTEXT_SLOTS, _NOTHING, np.uint32)  # predicted symbol << 2 | successes
        self.after2 = np.full(blocks << CONTEXT_SLOTS, _NOTHING, np.uint32)
        self.trust2 = np.full(blocks << 4, 1 << 13, np.uint32)  # of 2**16, by the successes of both
        self.trust1 = np.full(blocks << 4, 1 << 13, np.uint32)
        self.last = np.zeros(blocks, np.uint32)
        self.before = np.zeros(blocks, np.uint32)

    def predict(self) -> None:
        """Look up both predictions and the shares ``w2``, ``w1`` and ``w0`` of 2**TRUST_BITS."""
        self.slot1 = self.at + (self.last & _SLOT)
        self.slot2 = self.at + ((self.last * _SPREAD + self.before >> _HIGH) & _SLOT)
        held1, held2 = self.after1.take(self.slot1, mode="clip"), self.after2.take(self.slot2, mode="clip")
        self.guess1, self.guess2 = held1 >> _TWO, held2 >> _TWO
        self.sure1, self.sure2 = held1 & _THREE, held2 & _THREE
        self.cell = self.at16 + (self.sure2 << _TWO | self.sure1)
        self.raw2, self.raw1 = self.trust2.take(self.cell, mode="clip"), self.trust1.take(self.cell, mode="clip")
        self.w2 = (self.raw2 * _MOST_TRUST >> _HALF_WORD) + _ONE
        rest = _FULL_TRUST - self.w2
        self.w1 = ((rest - _TWO) * self.raw1 >> _HALF_WORD) + _ONE
        self.w0 = rest - self.w1

    def learn(self, symbol: np.ndarray, hit2: np.ndarray, same1: np.ndarray) -> None:
        """Adjust predictions and trust to the symbol that came."""
        self.trust2[self.cell] = self.raw2 - (self.raw2 >> _LEARNING) + hit2 * _GAIN
        # The second prediction is only asked where the first fails.
        change = self.raw1 - (self.raw1 >> _LEARNING) + same1 * _GAIN
        self.trust1[self.cell] = np.where(hit2, self.raw1, change)
        fresh = symbol << _TWO
        self.after2[self.slot2] = fresh + np.minimum(self.sure2 + _ONE, _THREE) * hit2
        self.after1[self.slot1] = fresh + np.minimum(self.sure1 + _ONE, _THREE) * same1
        self.before, self.last = self.last, symbol


def _frequency_table(counts: np.ndarray) -> np.ndarray:
    """Shares of a power of two in proportion to the counts, at least 1 each."""
    whole = 1 << max(FREQUENCY_BITS, (len(counts) - 1).bit_length())
    if whole > 1 << MOST_FREQUENCY_BITS:
        raise ValueError(f"{len(counts)} different ids, more than any vocabulary has")
    shares = counts * (whole - len(counts)) // counts.sum() + 1
    shares[shares.argmax()] += whole - shares.sum()
    return shares


def _intervals(shares: np.ndarray) -> tuple[np.uint32, np.ndarray, np.ndarray]:
    """Bits of the total share, and where each symbol's share starts and how long it is."""
    ends = np.cumsum(shares)
    return np.uint32(int(ends[-1]).bit_length() - 1), (ends - shares).astype(np.uint32), shares.astype(np.uint32)


def encode(ids: np.ndarray) -> CodedGroup:
    """Code a non-empty array of unsigned 32-bit ids."""
    if ids.max() < 1 << 24:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        ranks, counts = (np.cumsum(counts > 0, dtype=np.int32) - 1)[ids], counts[symbols]
    else:
        symbols, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
    shares = _frequency_table(counts.astype(np.int64))
    bits, starts, widths = _intervals(shares)
    total_bits = np.uint64(TRUST_BITS + int(bits))
    length = min(len(ids), BLOCK_IDS)
    blocks = -(-len(ids) // length)
    padded = np.full(blocks * length, ranks[-1], np.uint32)
    padded[: len(ids)] = ranks
    steps = np.ascontiguousarray(padded.reshape(blocks, length).T)

    mixture = _Mixture(blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, filled = np.zeros((blocks, length + 2), "<u4"), np.zeros(blocks, np.int64)
    for symbol in steps:
        mixture.predict()
        hit2, same1 = symbol == mixture.guess2, symbol == mixture.guess1
        w2, w1, w0 = mixture.w2, mixture.w1, mixture.w0
        first1 = w2 << bits
        start = np.where(same1, first1, (w2 + w1 << bits) + w0 * starts.take(symbol, mode="clip")) * ~hit2
        share = np.where(hit2, first1, np.where(same1, w1 << bits, w0 * widths.take(symbol, mode="clip")))
        unit = width >> total_bits
        low += unit * start
        width = unit * share
        narrow = np.flatnonzero(width <= _LOW_WORD)
        if len(narrow):
            at = low[narrow]
            words[narrow, filled[narrow]] = at >> _WORD
            filled[narrow] += 1
            width[narrow] = np.minimum(width[narrow], (_LOW_WORD - (at & _LOW_WORD)) + np.uint64(1)) << _WORD
            low[narrow] = at << _WORD
        mixture.learn(symbol, hit2, same1)
    every = np.arange(blocks)
    words[every, filled], words[every, filled + 1] = low >> _WORD, low & _LOW_WORD
    sizes = filled + 2
    payload = b"".join(words[i, :n].tobytes() for i, n in enumerate(sizes.tolist()))
    whole = ids.astype("<u4").tobytes()
    crcs = [zlib.crc32(whole[i : i + 4 * length]) for i in range(0, len(whole), 4 * length)]
    return CodedGroup(symbols, shares, len(ids), length, sizes * 4, np.array(crcs), payload)


def decode(group: CodedGroup) -> np.ndarray:
    """The ids of a coded group; raises ``ValueError`` if a block's checksum does not fit."""
    shares = group.frequencies.astype(np.int64)
    bits, starts, widths = _intervals(shares)
    total_bits = np.uint64(TRUST_BITS + int(bits))
    by_share = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)
    blocks, length = len(group.block_bytes), group.block_length
    sizes = np.asarray(group.block_bytes, np.int64) // 4
    words = np.zeros((blocks, int(sizes.max()) + 2), "<u4")
    words[np.arange(words.shape[1]) < sizes[:, None]] = np.frombuffer(group.payload, "<u4")

    mixture = _Mixture(blocks)
    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    ahead = words[:, 0].astype(np.uint64) << _WORD | words[:, 1]  # the coded number less ``low``
    filled = np.full(blocks, 2, np.int64)
    steps = np.zeros((length, blocks), np.uint32)
    last = np.uint64((1 << TRUST_BITS + int(bits)) - 1)
    for t in range(length):
        mixture.predict()
        w2, w1, w0 = mixture.w2, mixture.w1, mixture.w0
        unit = width >> total_bits
        point = np.minimum(ahead // unit, last).astype(np.uint32)
        first1, first0 = w2 << bits, w2 + w1 << bits
        hit2, behind = point < first1, point >= first0
        symbol = by_share.take((point - first0) * behind // w0)
        start = np.where(behind, first0 + w0 * starts.take(symbol, mode="clip"), first1 * ~hit2)
        share = np.where(behind, w0 * widths.take(symbol, mode="clip"), np.where(hit2, first1, first0 - first1))
        symbol = np.where(behind, symbol, np.where(hit2, mixture.guess2, mixture.guess1))
        before = unit * start
        low += before
        ahead -= before
        width = unit * share
        narrow = np.flatnonzero(width <= _LOW_WORD)
        if len(narrow):
            at = low[narrow]
            width[narrow] = np.minimum(width[narrow], (_LOW_WORD - (at & _LOW_WORD)) + np.uint64(1)) << _WORD
            low[narrow] = at << _WORD
            ahead[narrow] = ahead[narrow] << _WORD | words[narrow, np.minimum(filled[narrow], words.shape[1] - 1)]
            filled[narrow] += 1
        steps[t] = symbol
        mixture.learn(symbol, hit2, symbol == mixture.guess1)
    symbols = np.asarray(group.symbols, "<u4")
    ids = symbols[np.clip(steps.T.reshape(-1)[: group.count], 0, len(symbols) - 1)]
    whole = ids.tobytes()
    for i, crc in enumerate(group.block_crc32):
        if zlib.crc32(whole[4 * length * i : 4 * length * (i + 1)]) != crc:
            raise ValueError(f"block {i} is damaged")
    return ids
