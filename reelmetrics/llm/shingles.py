"""Hashed word shingles of whole texts."""

from __future__ import annotations

import re

import numpy as np
import xxhash

KEPT_WORDS = 1_000_000
# Words are runs of anything but space, tab, line ends, vertical tab and form feed.
_ODD_BLANK = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_WORD = re.compile("[^\x20\x09-\x0d]+")
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
# Odd 64-bit factors, one for each place in a shingle.
_PLACES = np.array([xxhash.xxh64_intdigest(b"place", i) | 1 for i in range(64)], np.uint64)


class _WordHashes(dict):
    """64-bit hashes by word, kept while there is room."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word.encode())
        if len(self) < KEPT_WORDS and len(word) < 64:
            self[word] = value
        return value


_hashes = _WordHashes()


def words(text: str) -> list[str]:
    """The words of a text, with A-Z in lower case."""
    text = text.lower() if text.isascii() else text.translate(_LOWER)
    # str.split() also splits at other blanks, so it serves only texts without them.
    return _WORD.findall(text) if _ODD_BLANK.search(text) else text.split()


def word_places(text: str) -> list[tuple[int, int]]:
    """Begin and end of each of words(text)."""
    return [m.span() for m in _WORD.finditer(text)]


def word_hashes(text: str) -> np.ndarray:
    """A hash of each of words(text)."""
    found = words(text)
    return np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def shingles(text: str, size: int) -> np.ndarray:
    """Distinct hashes of the runs of `size` words, sorted. With fewer words the whole sequence
    is one shingle; without words there is none."""
    values = word_hashes(text)
    if not len(values):
        return np.empty(0, np.uint64)
    span = min(size, len(values))
    total = np.full(len(values) - span + 1, span, np.uint64)
    for i in range(span):
        total += mixed(values[i:i + len(total)]) * _PLACES[i]
    return np.unique(mixed(total))
