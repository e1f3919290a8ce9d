"""Data-quality profiles of the raw tables.

These jobs measure what the reports silently absorb: unreadable dates,
references to rows that do not exist, repeated keys and repeated rows, and
lines without an order key. Each profile is one aggregation pipeline per
table; fact tables are reduced to one row per distinct key (map-side
combined) before anything is shuffled against another table, so a key that
holds a large share of all rows collapses to a single row early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import is_padded_date, parse_date

# Raw date columns, per table, that are delivered as text.
DATE_COLUMNS = (
    ("raw_lineitem", ("L_SHIPDATE", "L_COMMITDATE", "L_RECEIPTDATE")),
    ("raw_orders", ("O_ORDERDATE",)),
)

# Foreign keys between the raw tables: child table, child column, parent table, parent column.
REFERENCES = (
    ("raw_lineitem", "L_ORDERKEY", "raw_orders", "O_ORDERKEY"),
    ("raw_lineitem", "L_PARTKEY", "raw_part", "P_PARTKEY"),
    ("raw_lineitem", "L_SUPPKEY", "raw_supplier", "S_SUPPKEY"),
    ("raw_orders", "O_CUSTKEY", "raw_customer", "C_CUSTKEY"),
    ("raw_customer", "C_NATIONKEY", "raw_nation", "N_NATIONKEY"),
    ("raw_supplier", "S_NATIONKEY", "raw_nation", "N_NATIONKEY"),
    ("raw_nation", "N_REGIONKEY", "raw_region", "R_REGIONKEY"),
    ("raw_partsupp", "PS_PARTKEY", "raw_part", "P_PARTKEY"),
    ("raw_partsupp", "PS_SUPPKEY", "raw_supplier", "S_SUPPKEY"),
)

def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def date_quality(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per date column: rows, nulls, unreadable texts and padded valid texts.

    One pass over the table computes every column's counts; the single result
    row is then turned into one row per column.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col.isNotNull() & parse_date(col).isNull()).alias(f"{c}__invalid"),
            F.count_if(is_padded_date(col)).alias(f"{c}__padded"),
        ]
    one = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"{c}__null").alias("null_rows"),
            F.col(f"{c}__invalid").alias("invalid_rows"),
            F.col(f"{c}__padded").alias("padded_rows"),
        )
        for c in columns
    ])
    return one.select(F.inline(per_column))


def bad_dates(tables: dict[str, DataFrame]) -> DataFrame:
    """Date defects of every raw date column; ``tables`` holds the unparsed scans."""
    return _union_all([date_quality(tables[t], t, cols) for t, cols in DATE_COLUMNS])


def orphan_counts(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
                  child_label: str, parent_label: str) -> DataFrame:
    """Rows of ``child``, how many have a null reference, and how many name no parent.

    The child is first reduced to one row per distinct reference with its row
    count, so even a reference held by a third of all rows moves as one row.
    The distinct parent keys are then matched against those counts; Spark
    broadcasts them only when their estimated size is under its threshold.
    """
    counts = child.groupBy(F.col(child_column).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    parents = (parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull())
               .distinct().withColumn("_found", F.lit(True)))
    marked = counts.join(parents, counts["_ref"] == parents["_key"], "left")
    ref, n = F.col("_ref"), F.col("_n")
    return marked.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(ref.isNull(), n)), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(ref.isNotNull() & F.col("_found").isNull(), n)), F.lit(0)).alias("orphan_rows"),
    ).select(
        F.lit(child_label).alias("child_column"),
        F.lit(parent_label).alias("parent_column"),
        "rows", "null_rows", "orphan_rows",
    )


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and dangling references for every foreign key between the raw tables."""
    return _union_all([
        orphan_counts(tables[ct], cc, tables[pt], pc, f"{ct}.{cc}", f"{pt}.{pc}")
        for ct, cc, pt, pc in REFERENCES
    ])


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Nulls, distinct and repeated keys, and exact repeated rows, of one table.

    Rows are compared by two 64-bit hashes of all their columns and of which of
    them are null, so a few bytes per row are shuffled, however wide the table.
    Copies are combined before the shuffle, then counted per key and summed.
    """
    nulls = [F.col(c).isNull() for c in df.columns]
    hashes = [F.xxhash64(F.lit(1), *nulls, *df.columns).alias("_one"),
              F.xxhash64(F.lit(2), *reversed(df.columns), *nulls).alias("_two")]
    copies = df.select(key, *hashes).groupBy(key, "_one", "_two").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(key).agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
    )
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
        F.count(k).alias("distinct_keys"),
        F.count_if(k.isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum("_repeats"), F.lit(0)).alias("repeated_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "rows", "null_keys", "distinct_keys", "repeated_keys", "repeated_rows",
    )


def repeated_keys(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Key and whole-row repetition profile of every table in ``keys`` (table -> key column)."""
    return _union_all([key_profile(tables[t], t, k) for t, k in keys.items()])


def missing_key_rows(lineitem: DataFrame) -> DataFrame:
    """Order lines without an order key: the rows the per-order report drops."""
    return lineitem.where(F.col("L_ORDERKEY").isNull())
