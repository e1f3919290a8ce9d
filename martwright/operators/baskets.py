"""Parts that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_ORDERS = 2
#: An order with more parts than this is paired in several tasks.
SLICE = 1000


def parts_bought_together(lines: DataFrame, least: int = LEAST_ORDERS, slice_parts: int = SLICE) -> DataFrame:
    """Pairs of parts that ``least`` orders or more hold together, with the orders of each and the lift.

    A part in fewer orders can't be in such a pair, so it is dropped before any
    pairs are made. In an order with very many parts, one side of the pairs is cut
    into slices and the other goes to each of them, so no task makes all of them.
    """
    held = lines.where(F.col("L_ORDERKEY").isNotNull() & F.col("L_PARTKEY").isNotNull()).select("L_ORDERKEY", "L_PARTKEY").distinct()
    counts = held.groupBy("L_PARTKEY").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("n") >= least)
    size = F.count(F.lit(1)).over(Window.partitionBy("L_ORDERKEY"))
    parts = held.join(frequent, "L_PARTKEY").withColumn("slices", F.ceil(size / slice_parts))
    first = parts.select("L_ORDERKEY", F.pmod(F.hash("L_PARTKEY"), "slices").alias("slice"),
                         F.col("L_PARTKEY").alias("part_a"), F.col("n").alias("orders_a"))
    second = parts.select("L_ORDERKEY", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
                          F.col("L_PARTKEY").alias("part_b"), F.col("n").alias("orders_b"))
    pairs = first.join(second, ["L_ORDERKEY", "slice"]).where("part_a < part_b").groupBy(
        "part_a", "part_b", "orders_a", "orders_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= least)
    everything = held.agg(F.count_distinct("L_ORDERKEY").alias("all_orders"))
    lift = F.col("orders") * F.col("all_orders") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.join(F.broadcast(everything)).select(  # one row
        "part_a", "part_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
