"""Words of a text: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_LOWER = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
_IN_WORD = [b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 for b in _LOWER]
#: Every byte that separates words becomes a blank, capital letters become small ones.
_SPACED = bytes(b if inside else 32 for b, inside in zip(_LOWER, _IN_WORD, strict=True))


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; null has none."""
    return text.translate(_SPACED).split() if text else []


_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def stretches(text: bytes, length: int = 1 << 20) -> Iterator[bytes]:
    """The text in pieces of about `length` bytes that end before a blank, so that few of its words are objects at once."""
    at = 0
    while at < len(text):
        blank = _BLANK.search(text, at + length)
        end = blank.start() if blank else len(text)
        yield text[at:end]
        at = end


def word_stretches(text: bytes | None) -> Iterator[list[bytes]]:
    """The text's words in lists of bounded size, in order."""
    return (part.split() for part in stretches((text or b"").translate(_SPACED)))


def mixed(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers whose bits all depend on all bits of the given ones."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return numbers ^ (numbers >> np.uint64(33))


_LONGEST = 256
_CODES = mixed(np.array(_LOWER, "uint64") + np.uint64(1)) * np.array(_IN_WORD, "uint64")
_PLACES = mixed(np.arange(_LONGEST, dtype="uint64") + np.uint64(1000)) | np.uint64(1)


def word_hashes(text: bytes | None, whole_up_to: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word, in order; the same in every process.

    Words of more than `whole_up_to` bytes, such as lines of a script without
    blanks, count as a row of single characters instead.
    """
    data = np.frombuffer(text or b"", "uint8")
    codes = _CODES[data]
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, "uint64")
    if whole_up_to is not None and (long := ends - starts > whole_up_to).any():
        steps = np.zeros(len(codes) + 1, "int8")
        steps[starts[long]], steps[ends[long]] = 1, -1
        # A character's later bytes are those that begin with the bits 10.
        characters = (np.cumsum(steps[:-1], dtype="int8") > 0) & (data & 0xC0 != 0x80)
        starts = np.union1d(starts, np.flatnonzero(characters))
    first = starts[0]
    place = np.arange(first, len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    # Separators have code 0, so a word's sum may run on to the next word's start.
    return mixed(np.add.reduceat(codes[first:] * _PLACES[np.minimum(place, _LONGEST - 1)], starts - first))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` words; a shorter text is one run, an empty one has none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, "uint64")
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - size + 1 + i]
    return mixed(total)
