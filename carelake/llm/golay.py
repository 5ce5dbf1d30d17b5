"""Binary Golay code [23, 12, 7]: nearby codeword indices of short bit strings.

The code is perfect: every 23-bit word lies within three bits of exactly one
codeword.  A word's keys are the indices of the codewords that the word itself
and its one-bit neighbours decode to: one key when the word is within two bits
of its codeword, six otherwise.  Two words that differ in at most two bits have
a common one-bit neighbour, and so always share a key.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
CHECK_BITS = 11
WORD_BITS = 23


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 high bits, and the error pattern of each syndrome."""
    remainders = np.zeros(1 << (WORD_BITS - CHECK_BITS), np.int32)
    for message in range(len(remainders)):
        rest = message << CHECK_BITS
        for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - CHECK_BITS)
        remainders[message] = rest
    errors = np.zeros(1 << CHECK_BITS, np.int32)
    for weight in range(4):
        for bits in combinations(range(WORD_BITS), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainders[pattern >> CHECK_BITS] ^ (pattern & ((1 << CHECK_BITS) - 1))] = pattern
    return remainders, errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword nearest to each 23-bit word."""
    remainders, errors = _tables()
    syndrome = remainders[words >> CHECK_BITS] ^ (words & ((1 << CHECK_BITS) - 1))
    return (words ^ errors[syndrome]) >> CHECK_BITS


def nearby_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Codeword indices of each word and its one-bit neighbours, one row a word.

    ``width`` is the number of low bits in use.  Repeated indices of a row are -1.
    """
    flips = np.array([0] + [1 << b for b in range(width)], np.int32)
    found = np.sort(codeword_index(words.astype(np.int32)[:, None] ^ flips), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found
