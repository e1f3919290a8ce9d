"""Token ids of documents in grammar-compressed files.

Documents are dealt out by ranges of their id, encoded, and written in shards
of a few million ids. A shard's ids are compressed by Re-Pair: again and again,
frequent pairs of neighbouring symbols are replaced by a new symbol, whose rule
is kept. Pairs never reach across documents, and the file holds how many ids
each symbol expands to, so any stretch of any document can be decoded alone.

A file holds, in little-endian order: the mark ``RPG1``; the counts of
documents, rules and symbols, the width of a symbol in bytes and the first
rule's symbol (five 64-bit integers); the documents' ids, first symbols and
first ids (64-bit, the latter two with one closing entry); the rules' left and
right symbols and expansion lengths (32-bit); the symbols.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.common import in_batches, read_file, rows_of, stored, utf8, write_file
from martwright.llm.tokens import WordEncoder
from martwright.plans.workspace import run_folder

MARK = b"RPG1"
#: A shard is closed once it holds so many ids; a longer document has a shard of its own.
SHARD_IDS = 2_000_000
#: Pairs that occur less often in a shard aren't worth a rule.
LEAST_COUNT = 64
_BINS = 1 << 20
#: Stands for a missing document id in files.
NO_ID = -1 << 63

FILES = "file string, first_doc long, last_doc long, n_ids long, n_symbols long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


@dataclass
class Shard:
    """Documents' ids as grammar symbols; those without an id have NO_ID."""

    doc_ids: np.ndarray
    symbol_starts: np.ndarray
    id_starts: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    first_rule: int
    symbols: np.ndarray

    def to_bytes(self) -> list[bytes]:
        width = 2 if self.first_rule + len(self.rules) <= 1 << 16 else 4
        head = struct.pack("<5q", len(self.doc_ids), len(self.rules), len(self.symbols), width, self.first_rule)
        return [MARK, head, self.doc_ids.astype("<i8").tobytes(), self.symbol_starts.astype("<i8").tobytes(),
                self.id_starts.astype("<i8").tobytes(), self.rules.astype("<u4").tobytes(),
                self.lengths.astype("<u4").tobytes(), self.symbols.astype(f"<u{width}").tobytes()]

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        if data[:4] != MARK:
            raise ValueError("not a grammar file")
        docs, rules, symbols, width, first_rule = struct.unpack_from("<5q", data, 4)
        at, found = 44, []
        for kind, count in (("<i8", docs), ("<i8", docs + 1), ("<i8", docs + 1), ("<u4", 2 * rules),
                            ("<u4", rules), (f"<u{width}", symbols)):
            found.append(np.frombuffer(data, kind, count, at))
            at += found[-1].nbytes
        return cls(*found[:3], found[3].reshape(-1, 2), found[4], first_rule, found[5])

    def expansions(self) -> list[bytes]:
        """Each rule's ids; a rule refers only to earlier ones."""
        out: list[bytes] = []
        ids = lambda s: out[s - self.first_rule] if s >= self.first_rule else struct.pack("<I", s)
        for left, right in self.rules.tolist():
            out.append(ids(left) + ids(right))
        return out

    def documents(self) -> Iterator[tuple[int, int, bytes]]:
        """Each document's id, its first id's place in the file, and its ids."""
        # The ids of all symbols in one row: first those that stand for themselves, then what each rule expands to.
        table = np.concatenate([np.arange(self.first_rule, dtype="<u4"), np.frombuffer(b"".join(self.expansions()), "<u4")])
        sizes = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        places, symbols = np.cumsum(sizes) - sizes, self.symbols.astype(np.int64)
        counts = sizes[symbols]
        ids = table[np.repeat(places[symbols] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())].tobytes()
        bounds = self.id_starts.tolist()
        for doc, start, end in zip(self.doc_ids.tolist(), bounds, bounds[1:]):
            yield doc, start, ids[4 * start:4 * end]

    def decode(self, document: int, start: int, count: int) -> np.ndarray:
        """``count`` ids of the file's ``document``-th document from ``start`` on, without expanding the rest."""
        symbols = self.symbols[self.symbol_starts[document]:self.symbol_starts[document + 1]].astype(np.int64)
        is_rule = symbols >= self.first_rule
        sizes = np.ones(len(symbols), np.int64)
        sizes[is_rule] = self.lengths[symbols[is_rule] - self.first_rule]
        ends = np.cumsum(sizes)
        count = max(0, min(count, int(ends[-1]) - start if len(ends) else 0))
        if not count:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(ends, [start, start + count - 1], side="right")
        out, todo = [], symbols[first:last + 1][::-1].tolist()
        while todo:
            s = todo.pop()
            if s >= self.first_rule:
                todo += self.rules[s - self.first_rule].tolist()[::-1]
            else:
                out.append(s)
        skip = start - int(ends[first] - sizes[first])
        return np.array(out[skip:skip + count], np.uint32)


def _bins(pairs: np.ndarray) -> np.ndarray:
    return (pairs * 0x9E3779B97F4A7C1 >> 24) & _BINS - 1


def compress(documents: list[tuple[int, bytes]]) -> Shard:
    """Re-Pair over the ids of ``(doc_id, ids)``, many pairs in each round, until no pair occurs LEAST_COUNT times.

    The pairs of a round are chosen from the most frequent on, so that no
    symbol is the left one of a chosen pair and the right one of another;
    their occurrences then can't overlap, but for runs of one symbol, of which
    every other pair is taken. Only pairs that were frequent before or touch a
    new symbol can be frequent afterwards, so only these are counted again.
    """
    counts = np.array([len(ids) // 4 for _, ids in documents], np.int64)
    id_starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    symbols = np.frombuffer(b"".join(ids for _, ids in documents), "<u4").astype(np.uint32)
    last = np.zeros(len(symbols), bool)  # in its document
    last[id_starts[1:][counts > 0] - 1] = True
    first_rule = int(symbols.max(initial=0)) + 1
    rules: list[tuple[int, int]] = []
    lengths: list[int] = []
    again = np.ones(len(symbols), bool)
    while True:
        at = np.flatnonzero(again[:-1] & ~last[:-1])
        keys = symbols[at].astype(np.int64) << 32 | symbols[at + 1]
        bins = _bins(keys)
        often = np.flatnonzero((np.bincount(bins, minlength=_BINS) >= LEAST_COUNT)[bins])  # few pairs share a bin
        at, keys, bins = at[often], keys[often], bins[often]
        pairs, found = np.unique(keys, return_counts=True)
        pairs, found = pairs[found >= LEAST_COUNT], found[found >= LEAST_COUNT]
        if not len(pairs):
            break
        lefts, rights, chosen = set(), set(), []
        for pair in pairs[np.argsort(-found, kind="stable")].tolist():
            left, right = pair >> 32, pair & 0xFFFFFFFF
            if left not in rights and right not in lefts:
                lefts.add(left)
                rights.add(right)
                chosen.append(pair)
        names = np.array(sorted(chosen), np.int64)
        again[:] = False
        again[at] = True
        named = np.zeros(_BINS, bool)
        named[_bins(names)] = True
        hit = np.flatnonzero(named[bins])
        at, keys = at[hit], keys[hit]
        rank = np.minimum(np.searchsorted(names, keys), len(names) - 1)
        hit = names[rank] == keys
        at, rank = at[hit], rank[hit]
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
        at, rank = at[place % 2 == 0], rank[place % 2 == 0]
        size = lambda s: lengths[s - first_rule] if s >= first_rule else 1
        new = [(k >> 32, k & 0xFFFFFFFF) for k in names.tolist()]
        symbols[at] = first_rule + len(rules) + rank
        lengths += [size(a) + size(b) for a, b in new]
        rules += new
        last[at] = last[at + 1]
        again[at] = again[np.maximum(at - 1, 0)] = True
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last, again = symbols[keep], last[keep], again[keep]
    sizes = np.concatenate([np.ones(first_rule, np.int64), np.array(lengths, np.int64)])
    symbol_starts = np.searchsorted(np.cumsum(sizes[symbols]), id_starts, side="right")
    return Shard(np.array([d for d, _ in documents], np.int64), symbol_starts, id_starts,
                 np.array(rules, np.int64).reshape(-1, 2), np.array(lengths, np.int64), first_rule, symbols)


def write(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the documents' ids under ``folder`` in ascending order of ``doc_id``; return a row per file.

    Each document's ids are those of its whole text (null: none) and ``end_id``.
    Documents without an id come first. Other columns are ignored, and no
    documents give no files.
    """
    spark = docs.sparkSession
    definition = WordEncoder.share(spark, tokenizer)
    closing = struct.pack("<I", end_id)

    def shards(batches):
        encoder, held, size = WordEncoder.of(definition), [], 0

        def flush():
            shard = compress(held)
            name = write_file(folder, "ids", shard.to_bytes())
            return name, held[0][0], held[-1][0], int(shard.id_starts[-1]), len(shard.symbols)

        for doc, text in rows_of(batches):
            held.append((doc, encoder.encode(text) + closing))
            size += len(held[-1][1]) // 4
            if size >= SHARD_IDS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    schema = pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                        ("n_ids", pa.int64()), ("n_symbols", pa.int64())])
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), utf8("text").alias("text"))
               .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(lambda b: in_batches(shards(b), schema, 1), FILES), "id-files")


def read(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every document of the files: its id, the number of ids in all documents before it, and its ids."""
    before = Window.orderBy("first_doc", "last_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def documents(batches):
        for name, first in rows_of(batches):
            for doc, start, ids in Shard.from_bytes(read_file(folder, name)).documents():
                yield None if doc == NO_ID else doc, first + start, ids

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))  # given, as a few short rows stand for many ids
    return starts.repartition(partitions, "file").mapInArrow(
        lambda b: in_batches(documents(b), DOCUMENTS, 1024), "doc_id long, start long, ids binary")


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode ``documents``, write them as grammar files, read these back, and sum up each document's ids."""
    folder = run_folder(spark, "grammar-files")
    files = write(spark.read.parquet(f"{root}/documents.parquet"), folder)
    return read(spark, folder, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
