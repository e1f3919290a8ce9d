"""Group the spelling variants of a vocabulary: words that one edit turns into a much more frequent word.

Comparing all words with each other is out of reach, and so is shuffling every
edit of every word. Instead, each task makes the edits of its own words and looks
them up in Bloom filters of the whole vocabulary, one for each word length. A
filter may claim words that don't exist, but misses none, so the few edits that
pass go to a join with the vocabulary, which settles them.

Two words one replacement apart are found from the one with the smaller letter,
two words one letter apart from the longer one, so every pair is found once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.common import in_batches, rows_of, stored, utf8

WORD = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST, LEAST_COUNT = 5, 3
#: A word is a variant of one that occurs so many times as often.
MORE_FREQUENT = 2
#: One of so many words of a document, picked by checksum, loses a letter, which plants known misspellings.
MISSPELT = 97
#: Words of the filters that tasks are sent at once, at 4 to 8 bytes each; a larger vocabulary takes several rounds.
FILTERED = 1 << 21
#: Words that a task counts before it passes them on.
HELD = 1 << 19

_RANDOM = np.random.default_rng(97)
#: A number for each code point of a word, what a place multiplies it by, and sets of 5 bits in a block.
_LETTERS = _RANDOM.integers(0, 1 << 63, 256, np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_BITS = np.bitwise_or.reduce(np.uint64(1) << _RANDOM.permuted(np.tile(np.arange(64, dtype=np.uint64), (4096, 1)), axis=1)[:, :5], 1)

WORDS = pa.schema([("word", pa.string()), ("n", pa.int64())])
MARKS = pa.schema([("size", pa.int32()), ("block", pa.int64()), ("bits", pa.int64())])
EDITS = pa.schema([("word", pa.string()), ("n", pa.int64()), ("other", pa.string())])


def words_in(doc_id: int | None, text: str, misspelt: int | None = MISSPELT) -> Iterator[tuple[str, int]]:
    """The words of a text, A-Z in lower case, and how often they occur; ``misspelt`` as MISSPELT, or None for no change."""
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in Counter(WORD.findall(text)).items():
        if misspelt:
            mark = crc32(word.encode(), start)
            if mark % misspelt == 0:
                at = mark % len(word)
                word = word[:at] + word[at + 1:]
        if len(word) >= SHORTEST:
            yield word, n


def vocabulary(docs: DataFrame, misspelt: int | None = MISSPELT) -> DataFrame:
    """The words of at least SHORTEST letters and LEAST_COUNT occurrences in all texts: word and n."""
    def counted(batches) -> Iterator[tuple[str, int]]:
        held: Counter = Counter()
        for doc, text in rows_of(batches):
            for word, n in words_in(doc, text.lower().decode(), misspelt):  # bytes have A-Z lower-cased only
                held[word] += n
            if len(held) >= HELD:
                yield from held.items()
                held.clear()
        yield from held.items()

    return docs.select("doc_id", utf8("text")).mapInArrow(
        lambda b: in_batches(counted(b), WORDS, 1 << 16), "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def by_size(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length together: the length, their places in the list, and their code points, a row each."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        points = np.frombuffer("".join(words[i] for i in at.tolist()).encode("latin-1"), np.uint8)
        yield size, at, points.reshape(len(at), size)


def places(size: int) -> np.ndarray:
    """What each place of a word multiplies its letter's number by."""
    return np.multiply.accumulate(np.full(size, _PLACE))


def block_and_bits(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a filter of so many 64-bit blocks, a power of two, keeps a word, and the bits that stand for it."""
    keys = (keys ^ keys >> np.uint64(32)) * _PLACE
    return (keys >> np.uint64(24) & np.uint64(blocks - 1)).astype(np.int64), _BITS[keys >> np.uint64(52)]


class Filters:
    """A Bloom filter for each word length, in 64-bit blocks, and the letters that words are made of."""

    def __init__(self, blocks: dict[int, np.ndarray], letters: str):
        self.blocks = blocks
        self.letters = np.frombuffer(letters.encode("latin-1"), np.uint8)

    def holds(self, size: int, keys: np.ndarray) -> np.ndarray:
        block, bits = block_and_bits(keys, len(self.blocks[size]))
        return self.blocks[size][block] & bits == bits

    def edits(self, words: list[str]) -> Iterator[tuple[int, str]]:
        """Edits that may be words: each one's place in the list, and the edit."""
        for size, at, points in by_size(words):
            numbers, factor = _LETTERS[points], places(size)
            terms = numbers * factor
            if size in self.blocks:
                whole = terms.sum(1, dtype=np.uint64)
                for place in range(size):
                    keys = (whole - terms[:, place])[:, None] + _LETTERS[self.letters] * factor[place]
                    later = self.letters > points[:, place, None]
                    for row, letter in zip(*np.nonzero(later & self.holds(size, keys))):
                        word = words[at[row]]
                        yield int(at[row]), word[:place] + chr(self.letters[letter]) + word[place + 1:]
            if size - 1 in self.blocks:
                before = np.cumsum(terms, 1, np.uint64) - terms
                moved = numbers[:, 1:] * factor[:-1]
                after = np.cumsum(moved[:, ::-1], 1, np.uint64)[:, ::-1]
                for place in range(size):
                    keys = before[:, place] + (after[:, place] if place < size - 1 else np.uint64(0))
                    found = self.holds(size - 1, keys)
                    if place:  # of a run of equal letters, any one may go, with the same result
                        found &= points[:, place] != points[:, place - 1]
                    for row in np.flatnonzero(found).tolist():
                        word = words[at[row]]
                        yield int(at[row]), word[:place] + word[place + 1:]


def filters(words: DataFrame, sizes: dict[int, int], letters: str) -> Filters:
    """The filters of these words; ``sizes`` has how many there are of each length, FILTERED in all."""
    blocks = {size: 1 << max(0, n.bit_length() - 1) for size, n in sizes.items()}

    def marked(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, points in by_size(batch.column(0).to_pylist()):
                block, bits = block_and_bits((_LETTERS[points] * places(size)).sum(1, dtype=np.uint64), blocks[size])
                yield pa.record_batch([np.full(len(at), size, np.int32), block, bits.view(np.int64)], schema=MARKS)

    marks = words.select("word").mapInArrow(marked, "size int, block long, bits long").groupBy("size", "block").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    found = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    kinds, at, bits = (marks[c].to_numpy() for c in ("size", "block", "bits"))
    for size in found:
        of = kinds == size
        found[size][at[of]] = bits[of].view(np.uint64)
    return Filters(found, letters)


def near_words(words: DataFrame) -> DataFrame:
    """The pairs of words that differ by one inserted, deleted or replaced letter, each pair once: word, n, other, other_n."""
    spark = words.sparkSession
    letters = "".join(sorted(r[0] for r in words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect() if r[0]))
    rounds = max(1, -(-words.count() // FILTERED))
    part = F.pmod(F.xxhash64("word"), F.lit(rounds))
    found = None
    for k in range(rounds):
        some = words.filter(part == k)
        sizes = {r["size"]: r["count"] for r in some.groupBy(F.length("word").alias("size")).count().collect()}
        held = spark.sparkContext.broadcast(filters(some, sizes, letters))

        def edited(batches, held=held) -> Iterator[tuple[str, int, str]]:
            for batch in batches:
                names, counts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for row, other in held.value.edits(names):
                    yield names[row], counts[row], other

        edits = words.select("word", "n").mapInArrow(lambda b, f=edited: in_batches(f(b), EDITS, 1 << 14), "word string, n long, other string")
        edits = stored(edits, "edits")
        found = found.union(edits) if found else edits
    return found.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def variants(docs: DataFrame, misspelt: int | None = MISSPELT) -> DataFrame:
    """Per word of the vocabulary: word, form, root, n, n_near and form_n.

    ``n_near`` counts the words that one edit leads to. The most frequent of
    them, the first in code-point order among equals, is the word's ``form`` if
    it occurs MORE_FREQUENT times as often, and ``root`` is where following the
    forms ends; a word without a form is its own root.

    Null and empty texts have no words. A document without an id is treated as
    one with an empty id, repeated rows count each, and other columns are
    ignored.
    """
    words = stored(vocabulary(docs, misspelt), "vocabulary")
    pairs = stored(near_words(words), "near-words")
    near = pairs.select("word", "n", "other", "other_n").union(pairs.select("other", "other_n", "word", "n"))
    best = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct(
        (-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best"))
    has_form = -F.col("best.n") >= MORE_FREQUENT * F.col("n")
    forms = stored(best.select("word", "n_near", F.when(has_form, F.col("best.word")).alias("form"),
                               F.when(has_form, -F.col("best.n")).alias("form_n")), "forms")
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how many forms have been followed
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        followed = stored(roots.join(onward, "root", "left").select("word", "root", "onward"), "roots")
        roots = followed.select("word", F.coalesce("onward", "root").alias("root"))
        if followed.filter("onward is not null").isEmpty():
            break
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def word_variants(spark: SparkSession, root: str) -> DataFrame:
    """Group the spelling variants in ``documents``."""
    return variants(spark.read.parquet(f"{root}/documents.parquet"))
