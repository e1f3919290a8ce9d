"""Activity breakdowns of orders, lines and offers.

Monthly delivery times and return flags, orders per buyer region and month,
and per-key statistics on the keys that concentrate activity (one buyer,
one supplier). All are single aggregations with map-side partial
aggregation: a hot key is combined inside each task before the shuffle, so
its share of rows never lands on one task. Distinct counts are planned by
Spark as an expand-and-aggregate, whose shuffle is keyed by the counted
value as well as the group, which spreads a hot group across tasks too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import days_between, month_label, month_start
from martwright.functions.measures import (
    count_equal,
    mean_from_parts,
    merge_total_parts,
    money_from_parts,
    money_mean,
    money_sum,
    money_total_parts,
)
from martwright.operators.enrich import attach_nation, attach_region, orders_enriched
from martwright.operators.reports import RETURN_FLAGS


def lineitem_delivery(lineitem: DataFrame) -> DataFrame:
    """Per order line: parsed ship and receipt dates and the delivery time in days."""
    return lineitem.select(
        "L_ORDERKEY", "L_LINENUMBER", "L_SUPPKEY", "L_SHIPDATE", "L_RECEIPTDATE",
        days_between("L_RECEIPTDATE", "L_SHIPDATE").alias("delivery_days"),
    )


def delivery_days_by_month(lineitem: DataFrame) -> DataFrame:
    """Per ship month and ship mode: lines, dated lines, mean/min/max delivery days."""
    days = days_between("L_RECEIPTDATE", "L_SHIPDATE")
    return lineitem.groupBy(month_start("L_SHIPDATE").alias("ship_month"), "L_SHIPMODE").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(days).alias("dated_lines"),
        F.avg(days).alias("mean_delivery_days"),
        F.min(days).alias("min_delivery_days"),
        F.max(days).alias("max_delivery_days"),
    ).withColumn("ship_month", month_label("ship_month"))


def return_flags_by_month(lineitem: DataFrame) -> DataFrame:
    """Per receipt month: lines, lines per exact return flag, and lines with any other flag."""
    flag = F.col("L_RETURNFLAG")
    known = F.coalesce(flag.isin(*RETURN_FLAGS), F.lit(False))
    return lineitem.groupBy(month_start("L_RECEIPTDATE").alias("receipt_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[count_equal(flag, v).alias(f"{v}_lines") for v in RETURN_FLAGS],
        F.count_if(~known).alias("other_lines"),
    ).withColumn("receipt_month", month_label("receipt_month"))


def late_lines_by_month(lineitem: DataFrame) -> DataFrame:
    """Per ship month and ship mode: lines received after their commit date.

    ``judged_lines`` have a valid commit and receipt date; ``late_lines`` of
    them arrived after the committed day; ``late_share`` is their fraction.
    """
    judged = F.col("L_COMMITDATE").isNotNull() & F.col("L_RECEIPTDATE").isNotNull()
    late = judged & (F.col("L_RECEIPTDATE") > F.col("L_COMMITDATE"))
    counts = lineitem.groupBy(month_start("L_SHIPDATE").alias("ship_month"), "L_SHIPMODE").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(judged).alias("judged_lines"),
        F.count_if(late).alias("late_lines"),
    ).withColumn("ship_month", month_label("ship_month"))
    return counts.withColumn(
        "late_share",
        F.when(F.col("judged_lines") > 0, F.col("late_lines").cast("double") / F.col("judged_lines")),
    )


def lines_by_supplier_nation(lineitem: DataFrame, supplier: DataFrame, nation: DataFrame, *,
                             scale: int | None = None) -> DataFrame:
    """Per supplier nation and ship month: lines and gross value of the lines supplied.

    Lines are matched to every supplier row with their supplier key and to
    that supplier's nation; lines without both are dropped. The lines are
    first reduced to one row per supplier key and month (combined map-side),
    so the join with suppliers moves a few rows per supplier instead of every
    line, and a supplier carrying a large share of all lines is a single row.
    """
    per_supplier = lineitem.groupBy("L_SUPPKEY", month_start("L_SHIPDATE").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("_lines"),
        *money_total_parts("L_EXTENDEDPRICE", scale, "_value"),
    )
    suppliers = attach_nation(supplier.select("S_SUPPKEY", "S_NATIONKEY"), "S_NATIONKEY", nation,
                              "inner").select("S_SUPPKEY", "N_NAME")
    joined = per_supplier.join(suppliers, per_supplier["L_SUPPKEY"] == suppliers["S_SUPPKEY"], "inner")
    merged = joined.groupBy("N_NAME", "ship_month").agg(
        F.sum("_lines").alias("_lines"), *merge_total_parts("_value", scale))
    return merged.select(
        "N_NAME",
        month_label("ship_month").alias("ship_month"),
        F.col("_lines").alias("lines"),
        money_from_parts("_value", scale).alias("sum_extendprice"),
    )


def delivery_by_supplier_nation(lineitem: DataFrame, supplier: DataFrame,
                                nation: DataFrame) -> DataFrame:
    """Per supplier nation and ship month: delivery times and lines late against their commit.

    ``dated_lines`` have valid ship and receipt dates and feed
    ``mean_delivery_days``; ``judged_lines`` have valid commit and receipt
    dates, and ``late_lines`` of them arrived after the committed day. Lines
    are matched to every supplier row with their key and to its nation, and
    are first reduced per supplier key and month, so the supplier join moves
    a few rows per supplier however many lines one supplier carries.
    """
    days = days_between("L_RECEIPTDATE", "L_SHIPDATE")
    judged = F.col("L_COMMITDATE").isNotNull() & F.col("L_RECEIPTDATE").isNotNull()
    late = judged & (F.col("L_RECEIPTDATE") > F.col("L_COMMITDATE"))
    per_supplier = lineitem.groupBy("L_SUPPKEY", month_start("L_SHIPDATE").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(days).alias("_dated"),
        F.sum(days.cast("bigint")).alias("_days"),
        F.count_if(judged).alias("_judged"),
        F.count_if(late).alias("_late"),
    )
    suppliers = attach_nation(supplier.select("S_SUPPKEY", "S_NATIONKEY"), "S_NATIONKEY", nation,
                              "inner").select("S_SUPPKEY", "N_NAME")
    joined = per_supplier.join(suppliers, per_supplier["L_SUPPKEY"] == suppliers["S_SUPPKEY"], "inner")
    merged = joined.groupBy("N_NAME", "ship_month").agg(
        *[F.sum(c).alias(c) for c in ("_lines", "_dated", "_days", "_judged", "_late")])
    return merged.select(
        "N_NAME",
        month_label("ship_month").alias("ship_month"),
        F.col("_lines").alias("lines"),
        F.col("_dated").alias("dated_lines"),
        mean_from_parts("_days", "_dated", None).alias("mean_delivery_days"),
        F.col("_judged").alias("judged_lines"),
        F.col("_late").alias("late_lines"),
    )


def orders_by_region_month(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                           region: DataFrame, *, scale: int | None = None) -> DataFrame:
    """Per order month and buyer region: orders and order value; unmatched orders under null."""
    enriched = attach_region(orders_enriched(orders, customer, nation), region, "left")
    return enriched.groupBy(month_start("O_ORDERDATE").alias("O_MONTH"), "R_NAME").agg(
        F.count("O_ORDERKEY").alias("orders_count"),
        money_sum("O_TOTALPRICE", scale).alias("sum_order_price"),
    ).withColumn("O_MONTH", month_label("O_MONTH"))


def orders_per_customer(orders: DataFrame, *, scale: int | None = None) -> DataFrame:
    """Per buyer key: orders, order value statistics, first and last valid order date."""
    return orders.where(F.col("O_CUSTKEY").isNotNull()).groupBy("O_CUSTKEY").agg(
        F.count("O_ORDERKEY").alias("orders_count"),
        money_sum("O_TOTALPRICE", scale).alias("sum_order_price"),
        money_mean("O_TOTALPRICE", scale).alias("avg_order_price"),
        F.min("O_TOTALPRICE").alias("min_order_price"),
        F.max("O_TOTALPRICE").alias("max_order_price"),
        F.min("O_ORDERDATE").alias("first_order_date"),
        F.max("O_ORDERDATE").alias("last_order_date"),
    )


def lines_per_supplier(lineitem: DataFrame, *, scale: int | None = None) -> DataFrame:
    """Per supplier key on order lines: lines, gross value, distinct orders and parts."""
    return lineitem.where(F.col("L_SUPPKEY").isNotNull()).groupBy("L_SUPPKEY").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("L_EXTENDEDPRICE", scale).alias("sum_extendprice"),
        F.count_distinct("L_ORDERKEY").alias("distinct_orders"),
        F.count_distinct("L_PARTKEY").alias("distinct_parts"),
    )


def offers_per_supplier(partsupp: DataFrame, *, scale: int | None = None) -> DataFrame:
    """Per supplier key on offers: offers, distinct parts, cost statistics, total quantity."""
    return partsupp.where(F.col("PS_SUPPKEY").isNotNull()).groupBy("PS_SUPPKEY").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("PS_PARTKEY").alias("distinct_parts"),
        money_mean("PS_SUPPLYCOST", scale).alias("avg_supplycost"),
        F.min("PS_SUPPLYCOST").alias("min_supplycost"),
        F.max("PS_SUPPLYCOST").alias("max_supplycost"),
        F.sum(F.col("PS_AVAILQTY").cast("bigint")).alias("total_availqty"),
    )
