"""Offers whose stock doesn't last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFER = ("PS_PARTKEY", "PS_SUPPKEY")


def stock_run_out(partsupp: DataFrame, lines: DataFrame) -> DataFrame:
    """The offers from which more has shipped by some day than was in stock, and the first such day.

    Lines are reduced to a quantity per offer and day before they meet the offers,
    so the running total of an offer passes over its days, however many lines it
    has. Repeated offers count once, with their greatest quantity.
    """
    stock = partsupp.where(F.col("PS_AVAILQTY").isNotNull()).groupBy(*OFFER).agg(
        F.max("PS_AVAILQTY").cast("bigint").alias("stock"))
    drawn = lines.where(F.col("L_QUANTITY").isNotNull() & F.col("L_SHIPDATE").isNotNull()).groupBy(
        F.col("L_PARTKEY").alias("PS_PARTKEY"), F.col("L_SUPPKEY").alias("PS_SUPPKEY"), "L_SHIPDATE").agg(
        F.sum("L_QUANTITY").alias("quantity"))
    so_far = Window.partitionBy(*OFFER).orderBy("L_SHIPDATE")
    days = drawn.join(stock, list(OFFER)).withColumn("total", F.sum("quantity").over(so_far))
    return days.groupBy(*OFFER, "stock").agg(
        F.sum("quantity").alias("shipped"),
        F.min(F.when(F.col("total") > F.col("stock"), F.col("L_SHIPDATE"))).alias("runs_out_on"),
    ).where(F.col("runs_out_on").isNotNull()).select(*OFFER, "stock", "shipped", "runs_out_on")
