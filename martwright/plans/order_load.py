"""Load raw orders and order lines into clean tables that fit together.

Every raw row is stored once, in the folder of what became of it: accepted, or
the first reason against it. Date columns are stored as dates; rows that weren't
accepted also keep their date texts as they were delivered, in columns named
``<column>_TEXT``, so nothing of them is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.dates import parse_date
from martwright.schemas import LINEITEM, ORDERS, RawTable

KEYS = {ORDERS.name: ("O_ORDERKEY",), LINEITEM.name: ("L_ORDERKEY", "L_LINENUMBER")}
ACCEPTED = "accepted"


def loaded_schema(table: RawTable, rejected: bool = False) -> T.StructType:
    """The columns of the clean table, or of the rows that aren't in it."""
    fields = [T.StructField(name, T.DateType() if name in table.date_columns else kind) for name, kind in table.columns]
    texts = [T.StructField(f"{name}_TEXT", T.StringType()) for name in table.date_columns]
    return T.StructType([*fields, *texts, T.StructField("reason", T.StringType())] if rejected else fields)


def numbered(rows: DataFrame) -> DataFrame:
    """Rows of stored files with a number that names each of them, whichever task reads it."""
    return rows.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def key_troubles(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys that several rows have: whether these differ, and the number of the one that may stay.

    Rows are compared by 128 bits of hashes and combined before the shuffle, so
    each task sends a few numbers for a key, however many rows have it.
    """
    columns = [c for c in rows.columns if c != "_row"]
    nulls = [F.col(c).isNull() for c in columns]
    one, two = F.xxhash64(F.lit(1), *nulls, *columns), F.xxhash64(F.lit(2), *reversed(columns), *nulls)
    keyed = rows.where(~_incomplete(key)).select(*key, "_row", one.alias("_one"), two.alias("_two"))
    differ = (F.min("_one") != F.max("_one")) | (F.min("_two") != F.max("_two"))
    return keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"), differ.alias("_differ"), F.min("_row").alias("_first")).where(
        "_copies > 1").drop("_copies")


def _incomplete(key: Sequence[str]) -> Column:
    return reduce(or_, (F.col(k).isNull() for k in key))


def sort_out(rows: DataFrame, table: RawTable, folder: str, orders: DataFrame | None = None) -> None:
    """Store the rows of a raw table by what becomes of them, in ``folder``.

    ``rows`` comes from stored files and holds dates as text. The reasons, of which
    the first counts: ``no_key``, ``conflict`` (rows with one key that differ),
    ``repeat`` (all but one of identical rows), ``bad_date`` (a text that is no
    date), and ``no_order`` (a line of none of the accepted ``orders``). Keys in
    trouble are stored first; Spark then knows how few they are, and can split
    the rows of a very frequent key.
    """
    spark, key = rows.sparkSession, KEYS[table.name]
    rows = numbered(rows)
    key_troubles(rows, key).write.mode("error").parquet(f"{folder}/{table.name}-keys")
    rows = rows.join(spark.read.parquet(f"{folder}/{table.name}-keys"), list(key), "left")
    unreadable = [F.col(c).isNotNull() & parse_date(c).isNull() for c in table.date_columns]
    reason = F.when(_incomplete(key), "no_key").when(F.col("_differ"), "conflict").when(
        F.col("_row") != F.col("_first"), "repeat").when(reduce(or_, unreadable), "bad_date")
    if orders is not None:
        known = orders.select(F.col("O_ORDERKEY").alias(key[0]), F.lit(True).alias("_known"))
        rows = rows.join(known, key[0], "left")
        reason = reason.when(F.col("_known").isNull(), "no_order")
    judged = rows.withColumn("reason", reason.otherwise(ACCEPTED))
    texts = [F.when(F.col("reason") != ACCEPTED, F.col(c)).alias(f"{c}_TEXT") for c in table.date_columns]
    plain = [parse_date(c).alias(c) if c in table.date_columns else F.col(c) for c, _ in table.columns]
    judged.select(*plain, *texts, "reason").write.mode("error").partitionBy("reason").parquet(f"{folder}/{table.name}")


def clean(spark: SparkSession, folder: str, table: RawTable) -> DataFrame:
    """The accepted rows of a raw table."""
    return _sorted_out(spark, folder, table).where(F.col("reason") == ACCEPTED).select(*loaded_schema(table).names)


def rejected(spark: SparkSession, folder: str, table: RawTable) -> DataFrame:
    """All other rows of a raw table, whole, each with its reason."""
    return _sorted_out(spark, folder, table).where(F.col("reason") != ACCEPTED)


def _sorted_out(spark: SparkSession, folder: str, table: RawTable) -> DataFrame:
    return spark.read.schema(loaded_schema(table, rejected=True)).parquet(f"{folder}/{table.name}")


def clean_order_load(orders: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Sort out both tables into the new ``folder``; returns the number of rows per table and outcome.

    Nothing stored is ever overwritten, so a run after a stopped one takes another folder.
    """
    spark = orders.sparkSession
    sort_out(orders, ORDERS, folder)
    sort_out(lines, LINEITEM, folder, clean(spark, folder, ORDERS))
    counts = [_sorted_out(spark, folder, t).groupBy(F.lit(t.name).alias("source_table"), "reason").agg(F.count(F.lit(1)).alias("rows"))
              for t in (ORDERS, LINEITEM)]
    return counts[0].unionByName(counts[1])
