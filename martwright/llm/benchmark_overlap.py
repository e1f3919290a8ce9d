"""Find test items in training documents, also where they were edited.

Word n-grams of the test items are the seeds: all runs of SEED words, and shorter
ones that few items share. A passage with a long seed, or with several short ones
in place, may be a copy of the item, so it goes with the item to a Smith-Waterman
alignment of words, whose score tells a copy, edited or not, from a shared
phrase. How many documents hold a seed doesn't matter, so copies can't hide each other. A passage that has too few of an item's words to reach the least score
in any order isn't aligned, and one that many documents hold is aligned once a task.

Test items are taken in blocks of a fixed size, each of which meets every
document, so what the tasks hold is bounded however many items there are.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.common import in_batches, rows_of, stored, utf8, words

SEED = 4
#: Shorter seeds find copies in which few words in a row are left. They are rare: at most RARE items have one, or
#: more of them where items share most of their words.
SHORT, RARE = (2, 3), 3
BLOCK_WORDS = 2_000_000
#: Alignments that a task remembers.
REMEMBERED = 1 << 10
#: A copy scores at least this share of what the whole item would score.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's share of a perfect score, and where it ends in the passage."""
    best, end = 0, 0
    steps = np.arange(len(passage) + 1) * -GAP
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        row = np.maximum(np.maximum.accumulate(new + steps) - steps, 0)  # gaps in the passage
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best / max(1, MATCH * len(item)), end


class Items:
    """A block of test items as word numbers, and their seeds."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        self.ids = [item for item, _ in rows]
        self.numbers: dict[bytes, int] = {}
        number = lambda word: self.numbers.setdefault(word, len(self.numbers))
        self.words = [np.array([number(w) for w in text.lower().split()], np.int64) for _, text in rows]
        seeds = [self._seeds(SEED), *(self._rare(self._seeds(size, SEED + 1)) for size in SHORT)]
        self.sizes = sorted({size for found in seeds for size in found[0].tolist()})
        size, key, item, place = (np.concatenate(part) for part in zip(*seeds))
        order = np.argsort(key, kind="stable")
        self.long = (size >= np.minimum(SEED, [len(self.words[k]) for k in item.tolist()]))[order]
        self.keys, self.item, self.place = key[order], item[order], place[order]

    def _seeds(self, size: int, least: int = 1) -> tuple[np.ndarray, ...]:
        """Runs of ``size`` words of the items with ``least`` words or more: sizes, keys, items, places; shorter items are a seed each."""
        found = [(np.full(len(keys), run), keys, np.full(len(keys), k), np.arange(len(keys)))
                 for k, item in enumerate(self.words) if len(item) >= least
                 for run in [min(size, len(item))] for keys in [self.grams(item, run)]]
        return tuple(np.concatenate(part) for part in zip(_NONE, *found))

    def _rare(self, seeds: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        """The seeds that at most RARE items of different texts have, and at least the rarer half of each item's."""
        first = {item.tobytes(): k for k, item in reversed(list(enumerate(self.words)))}
        texts = np.array([first[item.tobytes()] for item in self.words], np.int64)
        held = np.unique(np.stack([seeds[1], texts[seeds[2]].astype(np.uint64)]), axis=1)[0]
        keys, items = np.unique(held, return_counts=True)
        shared = items[np.searchsorted(keys, seeds[1])]
        order = np.lexsort((shared, seeds[2]))  # each item's seeds from rare to frequent
        own, start, count = np.unique(seeds[2][order], return_index=True, return_counts=True)
        usual = shared[order][start + count // 2]
        kept = shared <= np.maximum(RARE, usual[np.searchsorted(own, seeds[2])])
        return tuple(part[kept] for part in seeds)

    @staticmethod
    def grams(numbers: np.ndarray, size: int) -> np.ndarray:
        """A 64-bit key for each run of ``size`` words."""
        count = max(0, len(numbers) - size + 1)
        keys = np.full(count, size, np.uint64)
        for k in range(size):
            keys = (keys ^ numbers[k:k + count].astype(np.uint64)) * _FACTOR
            keys ^= keys >> np.uint64(31)
        return keys

    def number(self, parts: list[bytes]) -> np.ndarray:
        """Words as numbers, -1 for words that no item has."""
        return np.fromiter(map(self.numbers.get, parts, repeat(-1)), np.int64, len(parts))

    def seeds_in(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which seeds a text holds, and where."""
        seeds, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        known = np.concatenate([[0], np.cumsum(numbers >= 0)])
        for size in self.sizes:
            at = np.flatnonzero(known[size:] - known[:-size] == size) if len(numbers) >= size else places[0]
            if len(at):
                keys = self.grams(numbers, size)[at]
                low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
                count = high - low
                first = np.repeat(low - (np.cumsum(count) - count), count)
                seeds.append(first + np.arange(len(first)))
                places.append(np.repeat(at, count))
        return np.concatenate(seeds), np.concatenate(places)

    def passages(self, text: bytes):
        """Stretches of a text that may hold an item: (item, first word, word numbers)."""
        parts = text.lower().split()
        numbers = self.number(parts)
        seeds, places = self.seeds_in(numbers)
        if not len(seeds):
            return
        items = self.item[seeds]
        sizes = np.array([len(self.words[k]) for k in items.tolist()])
        steps = np.maximum(sizes // 2, 8)
        cells = (places - self.place[seeds]) // steps
        order = np.lexsort((seeds, cells, items))
        starts = np.flatnonzero(np.concatenate([[1], np.diff(items[order]) | np.diff(cells[order])]))
        enough = np.add.reduceat(np.where(self.long[seeds[order]], 2, 1), starts) >= 2  # one long seed or two short ones
        for k in order[starts[enough]].tolist():
            spare = int(sizes[k]) // 4 + 2
            first = max(0, int(cells[k] * steps[k]) - spare)
            last = int((cells[k] + 1) * steps[k] + sizes[k]) + spare
            item, passage = int(items[k]), numbers[first:last]
            if np.isin(self.words[item], passage).mean() >= LEAST_SCORE:  # no alignment scores more than this
                yield item, first, passage


def _in_block(docs: DataFrame, rows: list[tuple[int, bytes]]) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(sorted(rows, key=lambda row: (row[0] is None, row)))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                        ("last_word", pa.int64())])

    def aligned(batches):
        items = Items(held.value)

        @lru_cache(REMEMBERED)
        def best(item: int, passage: bytes) -> tuple[float, int]:
            return align(items.words[item], np.frombuffer(passage, np.int64))

        for doc, text in rows_of(batches):
            for item, first, passage in items.passages(text):
                score, end = best(item, passage.tobytes())
                if score >= LEAST_SCORE:
                    yield doc, items.ids[item], score, first + end - 1

    return docs.select("doc_id", utf8("text")).mapInArrow(
        lambda b: in_batches(aligned(b), schema), "doc_id long, item_id long, score double, last_word long")


def overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold a test item: doc_id, item_id, score (0 to 1) and the copy's last word's number.

    A document has one row for each item, that of its best copy. Null and empty
    texts match nothing, on either side; repeated rows count once; other
    columns are ignored.
    """
    items = items.select("item_id", utf8("text").alias("text"), F.size(words(F.col("text"))).alias("n")).distinct()
    total = items.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_WORDS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for k in range(blocks):  # one block at a time is held, by the driver as by the tasks
        rows = [(r["item_id"], bytes(r["text"])) for r in items.filter(block == k).collect()]
        found.append(stored(_in_block(docs, rows), "overlaps"))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", "last_word")).alias("best")).select("doc_id", "item_id", "best.*")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Find the items of ``benchmark`` in ``documents``."""
    return overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
