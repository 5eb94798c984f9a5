"""Encode whole texts with a public tokenizer, word by word.

Tokenizers whose pre-tokenizer always breaks before a space that a non-blank character follows
give the same ids for the words of a text, each with its space, as for the whole text. Each
distinct word is then encoded once per worker, and long texts need no special care. A text with
blanks in a row, and any text under another kind of tokenizer, is cut only where that is safe,
or encoded in one piece.
"""

from __future__ import annotations

import json
import re
import struct
import zlib

import numpy as np

SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# A word with its punctuation, and the word on the next line if no space stands between.
_PLAIN = re.compile(rf"({_LETTERS})([.,;:!?]*)(?:\n({_LETTERS})([.,;:!?]*))?")
_SPACE = "\u0120"  # how byte-level tokenizers write a space
KEPT_WORDS = 600_000
KEPT_LENGTH = 60


def kind_of(spec: dict) -> str | None:
    """How a tokenizer definition treats spaces: "joined" to the word after them, "dropped",
    or None when it may treat them in another way."""
    pre = spec.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    norm = spec.get("normalizer") or {}
    norms = [n.get("type") for n in norm.get("normalizers", [norm]) if n]
    if any(t.get("lstrip") or t.get("rstrip") or t.get("normalized") or " " in t["content"]
           for t in spec.get("added_tokens", [])):
        return None
    if any(s.get("add_prefix_space") for s in steps):
        return None
    first = steps[0]
    if not norms and len(steps) == 1 and first.get("type") == "ByteLevel" \
            and first.get("use_regex"):
        return "joined"
    if (norms == ["NFC", "Replace", "Lowercase"] and first.get("type") == "Split"
            and first.get("behavior") == "Removed" and first.get("invert")
            and r"[\p{L}]+" in (first.get("pattern") or {}).get("Regex", "")
            and [s.get("type") for s in steps[1:]] == ["ByteLevel"]):
        return "dropped"
    return None


class _Words(dict):
    """Ids by word. Unknown words are encoded, and kept while there is room: the words met
    first are the frequent ones. Two words over a line end seldom meet again and are not kept."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str):
        ids = self._encode(word)
        if len(self) < KEPT_WORDS and len(word) <= KEPT_LENGTH and (len(word) < 2 or "\n" not in word):
            self[word] = ids
        return ids


class Encoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._kind = kind_of(json.loads(definition))
        self._model = self._tokenizer.model
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._units = _Words(self._unit)
        self._first = _Words(lambda word: self._word("", word))
        self._later = _Words(lambda word: self._word(" ", word))

    def whole(self, text: str) -> bytes:
        """Ids of one text or piece, by the library's own whole-text call."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids,
                        "<u4").tobytes()

    def _unit(self, unit: str) -> bytes:
        if not unit:
            return b""
        if unit.isascii() and unit != "\n":
            shown = unit.replace(" ", _SPACE)
        else:
            shown = self._as_bytes.pre_tokenize_str(unit)[0][0]
        ids = [t.id for t in self._model.tokenize(shown)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, space: str, word: str) -> bytes | None:
        found = _PLAIN.fullmatch(word)
        if found is None:
            if space and (not word or word[0].isspace()):
                return None  # blanks in a row: the text has to be cut with more care
            return self.whole(space + word)
        a, b, c, d = found.groups("")
        if not b and not c:
            return self._unit(a.lower() if self._kind == "dropped" else space + a)
        if self._kind == "dropped":
            parts = (a.lower(), b, c.lower(), d)
        else:
            parts = (space + a, b, "\n" if c else "", c, d)
        return b"".join(map(self._units.__getitem__, parts))

    def _text(self, text: str) -> bytes:
        if self._kind is None:
            return self.whole(text)
        first, *later = text.split(" ")
        try:
            return self._first[first] + b"".join(map(self._later.__getitem__, later))
        except TypeError:
            first, *later = SAFE_CUT.split(text)
            return self.whole(first) + b"".join(self._later[piece[1:]] for piece in later)

    def ids(self, texts: list[str]) -> list[bytes]:
        return [self._text(t) for t in texts]


_encoders: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """One encoder per worker process and tokenizer definition."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, read where the query is built and sent along with the tasks,
    so that executors need no copy of the file. These files hold a few megabytes."""
    with open(path, encoding="utf-8") as f:
        return f.read()
