"""The pieces of text that a byte-level tokenizer encodes one by one, each remembered once encoded."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import regex

#: English endings, words, numbers, other signs and white space, each with the space before it:
#: the split that byte-level vocabularies of this family are made for.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts without the characters below, in Python's own terms, which are twice as fast.
COMMON_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
#: Numbers other than decimal digits, separators that only Python calls white space, and all
#: characters beyond the basic plane, where there are more of both.
UNCOMMON = re.compile("[\x1c-\x1f" + "".join(c for c in map(chr, range(1 << 16)) if unicodedata.category(c) in ("Nl", "No")) + "\U00010000-\U0010ffff]")


def pieces(text: str) -> list[str]:
    return (PIECES if UNCOMMON.search(text) else COMMON_PIECES).findall(text)


#: Pieces in each of the two halves of a process's memory, which take about 20 MB each when full.
REMEMBERED = 120_000
#: Characters above which a piece is not remembered.
LONG = 256


class Remembered(dict):
    """What ``make`` returns for each piece, in bounded memory.

    When the newer half is full, it becomes the older one, and pieces that occur again are taken
    over from there. So frequent pieces stay and rare ones are forgotten.
    """

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        made = self.older.get(piece)
        if made is None:
            made = self.make(piece)
        if len(piece) <= LONG:
            if len(self) >= REMEMBERED:
                self.older = self.copy()
                self.clear()
            self[piece] = made
        return made


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary: itself if printable, else from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = [], 256
    for byte in range(256):
        letters.append(chr(byte if byte in printable else spare))
        spare += byte not in printable
    return letters
