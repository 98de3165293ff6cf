"""Token ids of whole texts, encoded by a ``tokenizers`` vocabulary inside Arrow batches.

Byte-level BPE never merges across the start of a word: a space between two visible characters always
opens a new piece. A text is therefore cut at such spaces, each distinct word is encoded by the library
once per worker, and the ids of the text are its words' ids in order. Where white space meets the cut on
both sides, the split pattern looks further than one word, so that text goes to the library whole.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import SparkSession

from .workers import ship_package

END_ID = 0
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
#: How they write bytes that have no visible character of their own: with the letters from U+0100 on, in order.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}
#: Words that one worker remembers; about 120 MB.
REMEMBERED_WORDS = 690_000

# Starts with the space itself, which is the fastest to look for.
_SPACES_MEET = re.compile(r" (?=\s|\Z)(?<=\s )")
_encoders: dict[int, TextEncoder] = {}


class Remembered(dict):
    """Ids of words as bytes; ``find`` gives those of a word that is met for the first time."""

    def __init__(self, find: Callable[[str], bytes]):
        self._find = find

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._find(word)
        return ids


class TextEncoder:
    """Encodes texts to little-endian ids of ``dtype``; remembers the words it has met."""

    def __init__(self, vocabulary_json: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._merges = self._tokenizer.model
        self.dtype = np.dtype(id_type(self._tokenizer.get_vocab_size()))
        self._by_word = _cuts_at_words(vocabulary_json)
        self._remembered = remembered
        self._spaced = Remembered(lambda word: self._find(word, " ", SPACE))
        self._first = Remembered(lambda word: self._find(word, "", ""))

    def _whole(self, text: str) -> bytes:
        """The library's ids of a text."""
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.dtype).tobytes()

    def _find(self, word: str, space: str, written: str) -> bytes:
        """The ids of a word behind ``space``, a space or nothing, which the vocabulary writes as ``written``.

        Byte-level vocabularies cut letters from punctuation behind them, so ``end.`` takes the ids of ``end``, which is
        often known, and those of the full stop. Letters alone are one piece, which goes straight to the merges. A line
        break between two visible characters is a piece as well.
        """
        known = self._spaced if space else self._first
        stem = word.rstrip(string.punctuation)
        if stem.isalpha():
            if len(stem) < len(word):
                return known[stem] + self._first[word[len(stem):]]
            piece = stem if stem.isascii() else stem.encode().decode("latin-1").translate(BYTE_LETTERS)
            return array(self.dtype.char, [t.id for t in self._merges.tokenize(written + piece)]).tobytes()
        line, end, rest = word.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():
            return known[line] + self._first[end] + self._first[rest]
        return self._whole(space + word)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as bytes."""
        for text in texts:
            if not self._by_word or _SPACES_MEET.search(text):
                yield self._whole(text)
                continue
            if len(self._spaced) + len(self._first) > self._remembered:
                self._spaced.clear()
                self._first.clear()
            first, *others = text.split(" ")
            yield self._first[first] + b"".join(map(self._spaced.__getitem__, others))


def id_type(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def _cuts_at_words(vocabulary_json: str) -> bool:
    """Whether the vocabulary splits texts as the module text says; others are encoded whole."""
    import json

    spec = json.loads(vocabulary_json)
    split = spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])) for t in spec.get("added_tokens", []))
    return plain and added and not spec.get("normalizer")


def load_vocabulary(path: str) -> str:
    """The vocabulary file's text, read once where the job starts, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def share(spark: SparkSession, vocabulary_json: str):
    """The vocabulary as a broadcast variable: a few megabytes, whatever the corpus."""
    ship_package(spark)
    return spark.sparkContext.broadcast(vocabulary_json)


def encoder(vocabulary) -> TextEncoder:
    """The worker's encoder for a shared vocabulary; built once per process."""
    key = hash(vocabulary.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary.value)
    return _encoders[key]
