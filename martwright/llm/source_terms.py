"""Compare the wording of a language's sources: how far apart they are, and which terms each one favours.

Term counts come from an inverted index. Tasks index documents in memory until
a block of postings is full, and pass it on as a run in term order. Each hash
shard of terms then merges its runs with a heap, a bounded number of them at a
time, so that even a term of every document is a few postings where it meets the
last merge.

Two sources differ most simply by the shares that they give to absent terms. That
base is computed once for each pair; going through the index, only terms that a
source has correct it.
"""

from __future__ import annotations

import heapq
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.common import in_batches, rows_of, stored, utf8

#: A run of letters and characters beyond ASCII, whose UTF-8 bytes are all beyond it too.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: A term is kept if so many documents of its language have it.
LEAST_DOCUMENTS = 30
#: Each term counts as seen so many times more; shares are parts of WHOLE.
PRIOR, WHOLE = 5, 1_000_000_000
MOST_TERMS = 50
#: Postings that a task holds before it passes them on as a run, and runs and terms that are merged at once.
BLOCK, RUNS, SHARD = 1 << 19, 256, 1 << 20
#: Sums that a task holds before it passes them on.
SUMS = 1 << 20

RUN = "run long, term binary, docs long, postings binary"
TERMS = pa.schema([("run", pa.int64()), ("term", pa.binary()), ("docs", pa.int64()), ("postings", pa.binary())])
FREQUENCY = "lang string, term string, sources array<long>, counts array<long>"
FREQUENCIES = pa.schema([("lang", pa.string()), ("term", pa.string()), ("sources", pa.list_(pa.int64())),
                         ("counts", pa.list_(pa.int64()))])
CORRECTIONS = pa.schema([("lang", pa.string()), ("source", pa.int64()), ("other", pa.int64()), ("value", pa.int64())])


def indexed(rows: Iterable[tuple[str, str, bytes]], languages: dict[str, dict[str, int]]) -> Iterator[pa.RecordBatch]:
    """The terms of ``(lang, source, text)`` in sorted runs, each with its documents and its postings.

    A term is preceded by its language's number in four bytes. A posting is the
    source's number in the language and the term's count there, in 64 bits each.
    """
    prefixes = {lang: number.to_bytes(4, "big") for number, lang in enumerate(languages)}
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def run() -> Iterator[pa.RecordBatch]:
        number = uuid.uuid4().int >> 65
        for lang in sorted(documents, key=prefixes.get):
            names = sorted(documents[lang])
            place = {name: at for at, name in enumerate(names)}
            parts = [(source, found) for (of, source), found in counts.items() if of == lang]
            at = np.concatenate([np.fromiter(map(place.__getitem__, found), np.int64, len(found)) for _, found in parts])
            postings = np.stack([np.repeat([languages[lang][source] for source, _ in parts], [len(found) for _, found in parts]),
                                 np.concatenate([np.fromiter(found.values(), np.int64, len(found)) for _, found in parts])], 1)
            postings = postings[np.argsort(at, kind="stable")]
            ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(names)))])
            for first in range(0, len(names), 1 << 16):
                some = names[first:first + (1 << 16)]
                cuts = ends[first:first + len(some) + 1]
                blobs = pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(
                    (16 * (cuts - cuts[0])).astype(np.int32)), pa.py_buffer(postings[cuts[0]:cuts[-1]].tobytes())])
                yield pa.record_batch([np.full(len(some), number), pa.array([prefixes[lang] + name for name in some], pa.binary()),
                                       np.fromiter(map(documents[lang].__getitem__, some), np.int64, len(some)), blobs], schema=TERMS)
        counts.clear()
        documents.clear()

    held = 0
    for lang, source, text in rows:
        terms = TERM.findall(text.lower())
        seen, before = counts[lang, source], len(counts[lang, source])
        seen.update(terms)
        documents[lang].update(set(terms))
        held += len(seen) - before
        if held >= BLOCK:
            yield from run()
            held = 0
    yield from run()


def cells(column: pa.Array) -> list:
    """The values of a column without nulls, of numbers or bytes; several times faster than Arrow's own conversion."""
    if column.type != pa.binary():
        return column.to_numpy().tolist()
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].tolist()
    data = memoryview(data or b"")[ends[0]:ends[-1]].tobytes()
    return [data[start - ends[0]:end - ends[0]] for start, end in pairwise(ends)]


def rows_in(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of batches whose columns :func:`cells` can read."""
    for batch in batches:
        if len(batch):
            yield from zip(*map(cells, batch.columns), strict=True)


def merged(rows: Iterable[tuple]) -> Iterator[tuple[bytes, int, list[bytes]]]:
    """The terms of several runs in order, each once, with its documents and the postings of all runs."""
    runs = defaultdict(list)
    for run, term, docs, postings in rows:
        runs[run].append((term, docs, postings))
    for terms in runs.values():
        terms.sort()  # they come in order but for where a shuffle has cut them
    for term, same in groupby(heapq.merge(*runs.values()), itemgetter(0)):
        _, docs, postings = zip(*same)
        yield term, sum(docs), postings


def summed(postings: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sources of these postings, in order, and the count of each."""
    numbers, counts = np.frombuffer(b"".join(postings), np.int64).reshape(-1, 2).T
    sources, at = np.unique(numbers, return_inverse=True)
    total = np.zeros(len(sources), np.int64)
    np.add.at(total, at, counts)
    return sources, total


def frequencies(docs: DataFrame, languages: dict[str, dict[str, int]], least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Per language and term that ``least`` of its documents have: the numbers of its sources, and its count in each.

    ``docs`` has lang, source and text as bytes, none of them null.
    """
    runs = stored(docs.select("lang", "source", "text").mapInArrow(lambda b: indexed(rows_of(b), languages), RUN), "runs")
    while True:
        size, count = runs.agg(F.count("*"), F.count_distinct("run")).first()
        groups, shards = max(1, -(-count // RUNS)), max(1, -(-size // SHARD))
        # A shard of terms of one group of runs; random run numbers make the groups even.
        dealt = runs.withColumn("group", F.pmod("run", F.lit(groups))).repartition(shards, "group", "term")
        if groups == 1:
            break

        def shorter(batches) -> Iterator[tuple]:
            by_group = defaultdict(list)
            for *row, group in rows_in(batches):
                by_group[group].append(row)
            for group, rows in by_group.items():
                for term, documents, postings in merged(rows):
                    yield group, term, documents, np.stack(summed(postings), 1).tobytes()

        runs = stored(dealt.mapInArrow(lambda b: in_batches(shorter(b), TERMS, 1 << 14), RUN), "runs")

    names = list(languages)

    def kept(batches) -> Iterator[tuple]:
        for term, documents, postings in merged(rows_in(batches)):
            if documents >= least:
                yield names[int.from_bytes(term[:4], "big")], term[4:].decode(), *summed(postings)

    return stored(dealt.drop("group").mapInArrow(lambda b: in_batches(kept(b), FREQUENCIES), FREQUENCY), "frequencies")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(WHOLE * counts / totals), exactly, for counts up to the totals and these up to 10^15."""
    part, rest = np.zeros_like(counts), counts
    for _ in range(3):  # three decimal digits at a time, so no product overflows
        part, rest = part * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return part + 1


class Sources:
    """What a language's sources hold of its kept terms: the totals that shares refer to, and an absent term's share."""

    def __init__(self, totals: list[int]):
        self.totals = np.array(totals, np.int64)
        self.absent = shares(np.full(len(totals), PRIOR), self.totals)

    def corrections(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each source ``at`` that has a term, how much that changes its distance from every source, in halves.

        Where both sources have the term, each one's row holds one half of the change, else both.
        """
        own = self.absent.copy()
        own[at] = shares(counts + PRIOR, self.totals[at])
        change = np.abs(own[at, None] - own) - np.abs(self.absent[at, None] - self.absent)
        halves = np.full(len(own), 2)
        halves[at] = 1
        return change * halves


def _share(n: str, total: str, kept: str) -> Column:
    """The same as a column, for n occurrences among ``total`` ones of so many kept terms; null without kept terms."""
    return F.expr(f"1 + cast({WHOLE} as decimal(10, 0)) * ({n} + {PRIOR}) div nullif({total} + {PRIOR} * {kept}, 0)")


def divergence(docs: DataFrame) -> DataFrame:
    """How a language's sources differ: lang, source, part, item, value and rank.

    A term's share in a source is ``1 + floor(10^9 (n + 5) / (N + 5 V))`` for n
    occurrences there, N of all kept terms, and V kept terms of the language.
    In part ``pair``, item is another source of the language and value the sum
    of all differences of shares; in part ``term``, item is a term that the
    source uses more than the language as a whole does, and value by how much,
    for the MOST_TERMS largest ones. Ranks go from 1 by falling value, then by item.

    A null text, language or source is read as an empty one. Repeated rows count
    each; other columns are ignored. A language without kept terms has pairs
    of value 0.
    """
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")), utf8("text").alias("text"))
    # All tasks know the names of all sources, which are few wherever a result for every pair of them can be stored.
    languages = defaultdict(dict)
    for lang, source in texts.select("lang", "source").distinct().orderBy("lang", "source").collect():
        languages[lang][source] = len(languages[lang])
    terms = frequencies(texts, dict(languages))
    parts = terms.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("p")).select(
        "lang", "term", F.col("p.sources").alias("number"), F.col("p.counts").alias("n"))
    totals = {(r["lang"], r["number"]): r["n"] for r in parts.groupBy("lang", "number").agg(F.sum("n").alias("n")).collect()}
    kept = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    held = docs.sparkSession.sparkContext.broadcast({
        lang: [totals.get((lang, k), 0) + PRIOR * kept[lang] for k in range(len(names))]
        for lang, names in languages.items() if lang in kept})

    def corrected(batches) -> Iterator[pa.RecordBatch]:
        known = {lang: Sources(totals) for lang, totals in held.value.items()}
        sums: dict[tuple[str, int], np.ndarray] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), row in sums.items():
                at = np.flatnonzero(row)
                yield pa.record_batch([pa.array([lang] * len(at), pa.string()), np.full(len(at), source), at, row[at]],
                                      schema=CORRECTIONS)
            sums.clear()

        size = 0
        for lang, at, counts in rows_of(batches):
            for source, row in zip(at, known[lang].corrections(np.array(at), np.array(counts))):
                if (lang, source) in sums:
                    sums[lang, source] += row
                else:
                    sums[lang, source] = row.copy()
                    size += len(row)
            if size >= SUMS:
                yield from passed_on()
                size = 0
        yield from passed_on()

    rows = [(lang, source, k, totals.get((lang, k), 0), kept.get(lang, 0)) for lang, names in languages.items()
            for source, k in names.items()]
    sources = docs.sparkSession.createDataFrame(rows, "lang string, source string, number long, total long, kept long")
    sources = stored(sources.withColumn("absent", _share("0", "total", "kept")), "sources")
    side = lambda name, k: sources.select(
        "lang", "kept", F.col("source").alias(name), F.col("number").alias(f"number_{k}"), F.col("absent").alias(f"absent_{k}"))
    changes = terms.select("lang", "sources", "counts").mapInArrow(corrected, "lang string, source long, other long, value long")
    ways = F.array(F.struct("source", "other"), F.struct("other", "source").cast("struct<source:long,other:long>"))
    changes = changes.select("lang", F.explode(ways).alias("way"), "value").groupBy(
        "lang", F.col("way.source").alias("number_a"), F.col("way.other").alias("number_b")).agg(
        F.expr("sum(value) div 2").alias("change"))
    base = F.when(F.col("kept") > 0, F.col("kept") * F.abs(F.col("absent_a") - F.col("absent_b"))).otherwise(0)
    pairs = side("source", "a").join(side("item", "b").drop("kept"), "lang").filter("number_a != number_b").join(
        changes, ["lang", "number_a", "number_b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (base + F.coalesce("change", F.lit(0))).alias("value"))

    whole = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    in_lang = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    favoured = terms.select("lang", "term", in_lang.alias("lang_n"), F.explode(F.arrays_zip("sources", "counts")).alias("p")).select(
        "lang", "term", "lang_n", F.col("p.sources").alias("number"), F.col("p.counts").alias("n")).join(
        sources.join(whole, "lang"), ["lang", "number"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (_share("n", "total", "kept") - _share("lang_n", "lang_total", "kept")).alias("value")).filter("value > 0")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(favoured).filter(F.col("rank") <= MOST_TERMS))


def compared_sources(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of ``documents``."""
    return divergence(spark.read.parquet(f"{root}/documents.parquet"))
