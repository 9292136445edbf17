"""Encoding texts with public tokenizer files, at the speed of a table lookup for known words.

The `tokenizers` library first cuts a text into words and then encodes each
word by itself, so a word's ids can be kept. `WordTokenizer` keeps them in a
bounded table. Texts with characters on which Unicode versions or regular
expression engines may differ, or which could hold a special token, go through
the library whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from pyspark.sql import SparkSession

KEPT_WORDS = 1_000_000

#: Letters up to U+024F, without the dotted capital I, which lower-cases to two characters.
_LETTERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
#: How the byte-level pre-tokenizer and the lower-casing word tokenizer cut texts, for the characters let through below.
BYTE_LEVEL_WORDS = re.compile(rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
PLAIN_WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[0-9]|[^\s0-9{_LETTERS}]+")
#: All but these letters, ASCII and common punctuation: also the separators \x1c-\x1f, superscript digits and fractions.
UNSURE = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u012f\u0131-\u024f\u2010-\u2026]")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTES = byte_characters()


class WordTokenizer(dict):
    """Maps a word to its ids, packed as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(definition)
        self.model = self.library.model
        normal, before = str(self.library.normalizer), str(self.library.pre_tokenizer)
        self.lower = normal.startswith("Sequence(normalizers=[NFC(), Replace(") and normal.endswith(", Lowercase()])")
        self.pattern = None
        if before.startswith("ByteLevel(add_prefix_space=False") and self.library.normalizer is None:
            self.pattern = BYTE_LEVEL_WORDS
        elif self.lower and "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in before:
            self.pattern = PLAIN_WORDS

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        pieces = self.model.tokenize(word.encode().decode("latin-1").translate(_BYTES))
        ids = self[word] = array("I", [piece.id for piece in pieces]).tobytes()
        return ids

    def words(self, text: str) -> list[str] | None:
        """The words of a text, or None where only the library is sure to find them."""
        if self.pattern is None or "<|" in text or UNSURE.search(text):
            return None
        return self.pattern.findall(text.lower() if self.lower else text)

    def encode(self, text: str) -> bytes:
        """All ids of the text, as the library gives them without added special tokens."""
        words = self.words(text)
        if words is None:
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each worker process, so that its table outlives a task."""
    return WordTokenizer(definition)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_definition(spark: SparkSession, path: str):
    """Broadcast a tokenizer file (a few megabytes, whatever the data), so that executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
