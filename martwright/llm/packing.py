"""Pack documents into training sequences by cutting-stock column generation.

Documents are cut into pieces of at most one sequence. How many pieces there
are of each length class is all the planning needs: a linear program chooses
how often each pattern (so many pieces of these classes fill one sequence) is
used, and a knapsack by dynamic programming finds the pattern that would
improve it most, until none does. Whole uses are kept, what rounding leaves
over is placed first-fit, and the pieces, ranked within their class by Spark,
are dealt to the patterns' places. The plan's size depends on the number of
classes alone, not on the number of documents.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.common import in_batches, rows_of, stored, utf8
from martwright.llm.tokens import WordEncoder

SEQUENCE = 4096
#: Lengths are planned in steps of so many ids; half a step a piece is lost to padding on average.
STEP = 8
#: The plan is good enough once no pattern could save more than this share of all sequences.
TOLERANCE = 0.003


@dataclass
class Pattern:
    """``counts``: pieces by class in one sequence; ``copies``: sequences filled so."""

    counts: dict[int, int]
    copies: int


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1..capacity whose sum fits, and its value."""
    values = np.maximum(values, 0)
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        worth = values[:room] + best[room - 1::-1][:room]
        k = int(worth.argmax())
        best[room], taken[room] = worth[k], k + 1
    counts, room = np.zeros(capacity), capacity
    while room and best[room] > 0:
        counts[taken[room] - 1] += 1
        room -= taken[room]
    return float(best[capacity]), counts


def plan(demand: dict[int, int], capacity: int = SEQUENCE // STEP, tolerance: float = TOLERANCE) -> list[Pattern]:
    """Patterns that place every piece of ``demand`` (pieces by class 1..capacity) exactly once."""
    left = np.zeros(capacity, np.int64)
    for size, n in demand.items():
        left[size - 1] = n
    if not left.any():
        return []
    sizes = np.arange(1, capacity + 1)
    basis = np.diag((capacity // sizes).astype(float))
    inverse, uses, costs = np.diag(1 / np.diag(basis)), left / np.diag(basis), np.ones(capacity)
    for _ in range(40 * capacity):
        prices = costs @ inverse
        if prices.min() < -1e-9:  # more pieces than asked for may be placed
            column, cost = np.zeros(capacity), 0.0
            column[prices.argmin()] = -1
        else:
            value, column = _best_pattern(prices, capacity)
            cost = 1.0
            if value <= 1 + tolerance:
                break
        change = inverse @ column
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        uses = np.maximum(uses - ratios[out] * change, 0)
        uses[out] = ratios[out]
        inverse[out] /= change[out]
        change[out] = 0
        inverse -= np.outer(change, inverse[out])
        basis[:, out], costs[out] = column, cost
    patterns = []
    for k in np.flatnonzero((uses >= 1) & (costs > 0)):
        counts = basis[:, k].astype(np.int64)
        has = counts > 0
        copies = min(int(uses[k] + 1e-6), int((left[has] // counts[has]).min()))
        if copies:
            left -= copies * counts
            patterns.append(Pattern({int(c) + 1: int(counts[c]) for c in np.flatnonzero(has)}, copies))
    return patterns + _first_fit(left, capacity)


def _first_fit(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Fill sequences with the largest pieces that still fit, equal ones at once."""
    left, patterns = left.copy(), []
    while left.any():
        counts, room = {}, capacity
        for size in (np.flatnonzero(left) + 1)[::-1].tolist():
            if n := min(int(left[size - 1]), room // size):
                counts[size] = n
                room -= n * size
        copies = min(int(left[size - 1]) // n for size, n in counts.items())
        for size, n in counts.items():
            left[size - 1] -= copies * n
        patterns.append(Pattern(counts, copies))
    return patterns


def encode(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Each document's ids (null text: none) with ``end_id``: (doc_id, ids, n_ids)."""
    definition = WordEncoder.share(docs.sparkSession, tokenizer)
    closing = struct.pack("<I", end_id)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def encoded(batches):
        encoder = WordEncoder.of(definition)
        for doc, text in rows_of(batches):
            yield doc, encoder.encode(text) + closing

    rows = docs.select("doc_id", utf8("text").alias("text")).mapInArrow(
        lambda b: in_batches(encoded(b), schema, 1024), "doc_id long, ids binary")
    return rows.withColumn("n_ids", (F.octet_length("ids") / 4).cast("long"))


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each class from 0.

    A class may hold a large share of all pieces, so each is numbered in many
    buckets, and a bucket starts where the ones before it end.
    """
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("row", "start"), F.lit(buckets)))
    earlier = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("size", "bucket").count().select(
        "size", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("size", "bucket").orderBy("row", "start")
    return (pieces.withColumn("place", F.row_number().over(inside) - 1).join(starts, ["size", "bucket"])
            .withColumn("rank", F.col("before") + F.col("place")).drop("bucket", "before", "place"))


def pack(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """The pieces of all documents with their place in the packed sequences.

    Columns: doc_id, start (in its document), length, doc_tokens, sequence_id,
    offset (in its sequence) and ids (little-endian, 32 bits each). A null text
    is an empty one, which leaves its end id; repeated rows are packed each for
    itself; other columns are ignored; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    encoded = stored(encode(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), "ids")
    pieces = encoded.select(
        "row", F.col("n_ids").alias("doc_tokens"),
        F.explode(F.sequence(F.lit(0), F.expr(f"(n_ids - 1) div {SEQUENCE}"))).alias("part")).select(
        "row", "doc_tokens", (F.col("part") * SEQUENCE).alias("start"),
        F.least(F.lit(SEQUENCE), F.col("doc_tokens") - F.col("part") * SEQUENCE).alias("length")).withColumn(
        "size", F.ceil(F.col("length") / STEP).cast("int"))
    demand = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}  # a row a class
    places, filled, first = [], dict.fromkeys(demand, 0), 0
    for pattern in plan(demand):
        for size, n in pattern.counts.items():
            upto = filled[size] + n * pattern.copies
            places.append((size, filled[size], upto, first, pattern.copies))
            filled[size] = upto
        first += pattern.copies
    table = spark.createDataFrame(places, "size int, low long, high long, first long, copies long")
    inside = Window.partitionBy("sequence_id").orderBy("size", "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = (_ranked(pieces).join(F.broadcast(table), "size")  # a few rows a class, whatever the input
              .filter("rank >= low and rank < high")
              .withColumn("sequence_id", F.expr("first + (rank - low) % copies"))
              .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
              .select("row", "start", "length", "doc_tokens", "sequence_id", "offset"))
    return placed.join(encoded.select("row", "doc_id", "ids"), "row").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
        F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"))


def sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """The packed sequences: sequence_id, used (ids before padding) and ids, padded to a whole sequence."""
    whole = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("used"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    padding = F.unhex(F.repeat(F.lit(struct.pack("<I", pad_id).hex()), (SEQUENCE - F.col("used")).cast("int")))
    return whole.select("sequence_id", "used", F.concat(ids, padding).alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack ``documents`` and sum up each piece's ids."""
    return pack(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
