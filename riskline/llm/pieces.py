"""Split texts into the pieces that byte-level tokenizers encode one by one.

The rules are those of the public split patterns

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    's|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+

applied to a whole block of texts at once: a piece begins where the class of characters
changes, apart from the exceptions for spaces, contractions and digits.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from riskline.llm.hashing import hash_pieces
from riskline.llm.work import ragged

# The first of these patterns.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LETTER, NUMBER, SPACE, OTHER, EDGE = range(5)
# Unicode's White_Space property.
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[_SPACES] = SPACE
    return table


class Pieces:
    """All pieces of some texts: where they start and end, whose they are, and their hashes."""

    def __init__(self, texts: Sequence[str], spaced: bool = True):
        """``spaced``: white space belongs to pieces and numbers stay whole (the first pattern)."""
        self.text = "\0".join(texts) + "\0"
        codes = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        kinds = _classes()[codes]
        kinds[ends] = EDGE
        cut = np.ones(len(codes) + 1, bool)
        np.not_equal(kinds[1:], kinds[:-1], out=cut[1:-1])
        cut[ends] = cut[ends + 1] = True
        if spaced:
            # White space before a word: its last character stands alone, or goes with the word if it is a blank.
            last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != EDGE))
            cut[last] = True
            cut[last[codes[last] == 0x20] + 1] = False
        else:
            cut[:-1] |= kinds == NUMBER
        self._contractions(codes, kinds, cut)
        starts = np.flatnonzero(cut)
        starts, stops = starts[:-1], starts[1:]
        real = kinds[starts] != EDGE
        if not spaced:
            real &= kinds[starts] != SPACE
        self.starts, self.stops = starts[real], stops[real]
        self.owners = np.searchsorted(ends, self.starts)
        self._codes = codes
        self.hashes = hash_pieces(codes, self.starts, self.stops)

    @staticmethod
    def _contractions(codes: np.ndarray, kinds: np.ndarray, cut: np.ndarray) -> None:
        at = np.flatnonzero((codes == ord("'")) & cut[:-1])
        at = at[cut[at + 1]]
        at = at[kinds[at + 1] == LETTER]
        if not len(at):
            return
        first, second = codes[at + 1], codes[np.minimum(at + 2, len(codes) - 1)]
        short = np.isin(first, [ord(c) for c in "stmd"])
        long = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
        cut[at[short | long] + 1] = False
        cut[at[short] + 2] = True
        cut[at[long] + 3] = True

    def distinct(self) -> tuple[list[str], np.ndarray]:
        """The distinct pieces, and each piece's place among them.

        Pieces of equal hash are compared letter by letter, so that two different ones never
        count as one.
        """
        _, example, place = np.unique(self.hashes, return_index=True, return_inverse=True)
        lengths = self.stops - self.starts
        same = lengths == lengths[example][place]
        if same.all():
            letters = self._codes[ragged(self.starts, lengths)] == self._codes[ragged(self.starts[example][place], lengths)]
            same = letters if letters.all() else np.zeros(1, bool)
        if same.all():
            return self.strings(example), place
        places: dict[str, int] = {}
        each = self.strings(np.arange(len(self.starts)))
        place = np.fromiter((places.setdefault(piece, len(places)) for piece in each), np.int64, len(each))
        return list(places), place

    def strings(self, which: np.ndarray) -> list[str]:
        return [self.text[a:b] for a, b in zip(self.starts[which].tolist(), self.stops[which].tolist(), strict=True)]
