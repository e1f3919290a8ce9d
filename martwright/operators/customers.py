"""Customers over time: their latest records, how these changed, and how often buyers return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_label, month_start

#: Record numbers are cut into stretches of this length, each ordered in a task of its own.
STRETCH = 1_000_000


def current_customers(log: DataFrame) -> DataFrame:
    """The latest record of each customer, taken whole; records without a key are left out."""
    record = F.struct("C_NATIONKEY", "C_ACCTBAL", "C_MKTSEGMENT")
    return (log.where(F.col("C_CUSTKEY").isNotNull()).groupBy("C_CUSTKEY")
            .agg(F.max_by(record, "CL_RECORDNO").alias("record")).select("C_CUSTKEY", "record.*"))


def customer_history(log: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """The periods during which a customer's nation and segment stayed the same.

    A customer may have any number of records, so no task orders all of them:
    each orders one stretch of record numbers, and what lies beyond a stretch's
    ends comes from one summary row for each customer and stretch.
    """
    part = ["C_CUSTKEY", "stretch"]
    inside = Window.partitionBy(*part).orderBy("CL_RECORDNO")
    stretches = Window.partitionBy("C_CUSTKEY").orderBy("stretch")
    state = F.struct("C_NATIONKEY", "C_MKTSEGMENT")

    records = log.where(F.col("C_CUSTKEY").isNotNull()).select(
        "C_CUSTKEY", F.floor(F.col("CL_RECORDNO") / stretch).alias("stretch"), "CL_RECORDNO", "CL_LOADDATE",
        state.alias("state"))
    ends = records.groupBy(*part).agg(F.max_by("state", "CL_RECORDNO").alias("last"), F.count("*").alias("n"))
    ends = ends.select(
        *part, F.lag("last").over(stretches).alias("state_before"),
        F.coalesce(F.sum("n").over(stretches.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_before"),
        F.sum("n").over(Window.partitionBy("C_CUSTKEY")).alias("n_all"))
    before = F.coalesce(F.lag("state").over(inside), "state_before")
    starts = (records.join(ends, part)
              .withColumn("place", F.col("n_before") + F.row_number().over(inside) - 1)
              .withColumn("before", before)
              .where(F.col("before").isNull() | (F.col("state") != F.col("before"))))

    begin = F.struct("place", "CL_LOADDATE")
    firsts = starts.groupBy(*part).agg(F.min_by(begin, "CL_RECORDNO").alias("first")).select(
        *part, F.lead("first").over(stretches).alias("next_stretch"))
    periods = starts.join(firsts, part).withColumn("next", F.coalesce(F.lead(begin).over(inside), "next_stretch"))
    return periods.select(
        "C_CUSTKEY", F.col("CL_RECORDNO").alias("first_recordno"), "state.C_NATIONKEY", "state.C_MKTSEGMENT",
        F.col("CL_LOADDATE").alias("valid_from"), F.col("next.CL_LOADDATE").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        (F.coalesce("next.place", "n_all") - F.col("place")).alias("records"))


def buyer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first orders: how many of its buyers order again, by months passed since.

    Orders are reduced to the months in which each buyer ordered before any
    window is formed, so a buyer's window holds at most one row a month.
    """
    active = orders.where(F.col("O_CUSTKEY").isNotNull() & F.col("O_ORDERDATE").isNotNull()).select(
        "O_CUSTKEY", month_start("O_ORDERDATE").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("O_CUSTKEY"))
    months = lambda d: F.year(d) * 12 + F.month(d)
    returned = active.withColumn("first", first).groupBy(
        "first", (months("month") - months("first")).cast("bigint").alias("months_later")).agg(
        F.count("*").alias("buyers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    return returned.withColumn("cohort_buyers", everyone).select(
        month_label("first").alias("first_month"), "months_later", "buyers", "cohort_buyers",
        (F.col("buyers") / F.col("cohort_buyers")).alias("share"))
