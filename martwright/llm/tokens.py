"""Token ids of whole texts, encoded word by word with a cache.

The tokenizer splits texts at white space before it merges anything, so the
ids of a text are the ids of its words in order. Most words of a corpus are
repeats; a worker encodes a word once and looks it up afterwards, also in later
tasks. Where the tokenizer ignores case and separates letters from the marks
after them, as it does in "Word," and "word!", the same letters are encoded only once.
"""

from __future__ import annotations

import os
import string
import struct
from itertools import islice
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words a worker remembers, which bounds its memory to about 100 MB.
CACHED_WORDS = 500_000
#: Letters up to U+00FF, and the bytes that no other characters consist of.
_ALPHABET = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
_LETTERS = bytes(set(_ALPHABET.encode()))
#: The ASCII marks that may follow a word.
_MARKS = string.punctuation.encode()


def default_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _are_letters(word: bytes) -> bool:
    return bool(word) and not word.translate(None, _LETTERS)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """The ids of words as bytes, worked out when a word is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._model = tokenizer, tokenizer.model
        #: What the model is given for each letter, after the tokenizer's preparation of texts.
        self._prepared = {ord(c): self._prepare(c) for c in _ALPHABET}
        #: Whether letters are prepared one by one and stay together, so that the model alone can encode them.
        self._model_suffices = not any(
            t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values()) and all(
            self._by_tokenizer(w.encode()) == self._by_model(w.encode()) for w in (*_ALPHABET, _ALPHABET, _ALPHABET[::-1]))
        #: Whether the ids of letters and the marks after them are those of the lower-case letters and of the marks.
        self._in_parts = all(self._by_tokenizer(b"Word" + m) == self._by_tokenizer(b"word") + self._by_tokenizer(m)
                             for m in [b"", *(bytes([m]) for m in _MARKS)])

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(_MARKS)
        if self._in_parts and _are_letters(letters) and (lower := letters.lower()) != word:
            ids = self[lower] + self[word[len(letters):]]
        else:
            ids = self._encoded(word)
        self[word] = ids
        return ids

    def _encoded(self, word: bytes) -> bytes:
        return self._by_model(word) if self._model_suffices and _are_letters(word) else self._by_tokenizer(word)

    def _by_model(self, letters: bytes) -> bytes:
        """Encode letters without preparing them as a text, which takes most of the tokenizer's time."""
        return _packed([token.id for token in self._model.tokenize(letters.decode().translate(self._prepared))])

    def _by_tokenizer(self, word: bytes) -> bytes:
        return _packed(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def _prepare(self, text: str) -> str:
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        if self._tokenizer.pre_tokenizer:
            text = "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))
        return text


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._ids = _Words(Tokenizer.from_str(definition))

    @staticmethod
    def share(spark: SparkSession, path: str | None = None) -> Broadcast:
        """A tokenizer file's content, to be sent to the workers."""
        return spark.sparkContext.broadcast({"definition": Path(path or default_tokenizer()).read_text(encoding="utf-8")})

    @classmethod
    def of(cls, shared: Broadcast) -> WordEncoder:
        """The worker's encoder, which it keeps beside the definition from task to task."""
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = cls(held["definition"])
        return held["encoder"]

    def encode(self, text: bytes) -> bytes:
        if len(self._ids) > CACHED_WORDS:  # the words met first are the most frequent ones
            for word in list(islice(self._ids, CACHED_WORDS // 2, None)):
                del self._ids[word]
        return b"".join(map(self._ids.__getitem__, text.split()))
