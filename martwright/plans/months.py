"""Keep the stored monthly order report up to date by rebuilding only the months that new orders touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.operators.reports import orders_report
from martwright.schemas import REPORT_SCHEMAS

MONTH = "O_MONTH"


def touched_months(arrived: DataFrame) -> list:
    """The first days of the months in which these orders lie; None stands for orders without a valid date."""
    return [r[0] for r in arrived.select(month_start("O_ORDERDATE")).distinct().collect()]


def in_months(months: list) -> Column:
    """Whether an order lies in one of these months."""
    start = month_start("O_ORDERDATE")
    return F.when(start.isNull(), F.lit(None in months)).otherwise(start.isin([m for m in months if m is not None]))


def refresh_changed_months(orders: DataFrame, arrived: DataFrame, customer: DataFrame, nation: DataFrame, folder: str,
                           scale: int | None = None) -> list:
    """Rebuild the months of the report in ``folder`` that the ``arrived`` orders touch; returns these months.

    ``orders`` has all orders, those that arrived included. The report is stored
    with a folder for each month. Touched months are replaced whole, so late
    orders reach their months and a rerun, also after a failed run, changes
    nothing more; files of other months stay as they are. Where nothing is stored
    yet, passing the same orders twice builds the whole report.
    """
    months = touched_months(arrived)
    report = orders_report(orders.where(in_months(months)), customer, nation, scale=scale, order=False)
    # The report has a row per month, nation and priority, so a month fits into one file.
    (report.repartition(MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(folder))
    return months


def stored_months(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report, all months together."""
    schema = REPORT_SCHEMAS["orders"]
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
