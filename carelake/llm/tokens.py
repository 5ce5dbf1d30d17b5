"""Token ids of whole texts by a tokenizer file, with word-wise reuse of results.

The tokenizers used here split a text before they look for tokens: always where a
run of white space starts, and around a run of letters that ends at white space or
a common mark.  A text's ids are therefore those of such pieces, one after the
other.  Words recur, and looking a piece up is many times faster than encoding it.
"""

from __future__ import annotations

import re
from struct import pack

from tokenizers import Tokenizer

# White space by the Unicode standard, as the tokenizers' own split patterns see it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LETTER = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
_PIECES = re.compile(f" ?[{LETTER}]++(?=[ \\n.,;:!?]|\\Z)|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_WORD = re.compile(f" ?[{LETTER}]+")
REMEMBERED_PIECES = 250_000  # about 50 MB; then all are forgotten, and common ones soon known again
LONG_PIECE = 48  # longer ones are rarely seen again


class _Characters(dict):
    """Single characters as the tokenizer's model sees them, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        normalizer = self._tokenizer.normalizer
        seen = normalizer.normalize_str(chr(code)) if normalizer else chr(code)
        self[code] = "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(seen))
        return self[code]


class TextEncoder(dict):
    """Maps pieces of text to their ids as little-endian unsigned 32-bit integers.

    Made for one task, so that the remembered pieces' memory returns when it ends.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self._tokenize, self._characters = self._tokenizer.model.tokenize, _Characters(self._tokenizer)

    def __missing__(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):  # one unit for the model, so that the way there can be short
            found = [t.id for t in self._tokenize(piece.translate(self._characters))]
        else:
            found = self._tokenizer.encode(piece, add_special_tokens=False).ids
        ids = pack(f"<{len(found)}I", *found)
        if len(piece) <= LONG_PIECE:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; none for a null text."""
        return b"".join(map(self.__getitem__, _PIECES.findall(text or "")))


def read_tokenizer(path: str) -> str:
    """Text of a tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
