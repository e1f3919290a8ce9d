"""Distinct buyers of any range of months, from one small stored summary for each month.

A distinct count of a range can't be added up from its months, as a buyer may
order in several of them. Each month therefore keeps a HyperLogLog sketch of its
buyers, at most tens of kilobytes however many orders it had, and sketches can be
merged. A month that gets new orders needs only its own summary anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_label, month_start

#: Each sketch has 2^16 registers, which keeps its standard error at 0.4%.
REGISTERS_LOG2 = 16


def monthly_buyers(orders: DataFrame) -> DataFrame:
    """Per month: ``month`` as YYYY-MM, ``orders`` with a buyer and a valid date, and a sketch of the ``buyers``."""
    dated = orders.where(F.col("O_CUSTKEY").isNotNull() & F.col("O_ORDERDATE").isNotNull())
    months = dated.groupBy(month_start("O_ORDERDATE").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("O_CUSTKEY", F.lit(REGISTERS_LOG2)).alias("buyers"))
    return months.withColumn("month", month_label("month"))


def buyers_between(summaries: DataFrame, from_month: str, to_month: str) -> DataFrame:
    """One range of months, both ends included: exact ``orders`` and estimated distinct ``buyers``."""
    return summaries.where(F.col("month").between(from_month, to_month)).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("double").alias("buyers"))


def buyers_in_any_period(summaries: DataFrame) -> DataFrame:
    """Every range of months that both have orders: from_month, to_month, exact orders and estimated distinct buyers.

    Merging a sketch twice changes nothing, so any range is the union of two
    overlapping runs of months whose length is a power of two. These runs are
    built by doubling, and each range then takes one merge, however long it is.
    """
    everything = Window.orderBy("month")  # one row a month
    months = summaries.select(
        "month", (F.row_number().over(everything) - 1).alias("at"), "buyers",
        F.sum("orders").over(everything.rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"), "orders")
    count = summaries.count()

    def next_to(length: int) -> Column:
        return F.lead("buyers", length).over(Window.orderBy("at"))

    run = months.select("at", "buyers")
    runs = run.withColumn("length", F.lit(1))
    length = 1
    while 2 * length <= count:
        run = run.withColumn("more", next_to(length)).where(F.col("more").isNotNull()).select(
            "at", F.hll_union("buyers", "more").alias("buyers"))
        length *= 2
        runs = runs.union(run.withColumn("length", F.lit(length)))

    starts = months.select("at", F.col("month").alias("from_month"), (F.col("up_to") - F.col("orders")).alias("before"))
    ends = months.select(F.col("at").alias("last"), F.col("month").alias("to_month"), "up_to")
    span = F.col("last") - F.col("at") + 1
    ranges = starts.withColumn("last", F.explode(F.sequence("at", F.lit(count - 1)))).withColumn(
        "length", F.pow(F.lit(2), F.floor(F.log2(span))).cast("int")).withColumn(
        "second", F.col("last") - F.col("length") + 1).join(ends, "last")
    second = runs.select(F.col("at").alias("second"), "length", F.col("buyers").alias("more"))
    return ranges.join(runs, ["at", "length"]).join(second, ["second", "length"]).select(
        "from_month", "to_month", (F.col("up_to") - F.col("before")).alias("orders"),
        F.hll_sketch_estimate(F.hll_union("buyers", "more")).cast("double").alias("buyers"))
