"""Reports that stay current while raw files keep arriving.

Each runs the batch report over a stream of files, so both give the same rows. Spark's
state holds one row of totals for each row of the report, whatever the number of
files, and late rows simply add to their group. For the line report, whose state
grows with the orders, choose the RocksDB state store and a long trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.operators import reports as R
from martwright.schemas import LINEITEM, ORDERS, PARTSUPP, REPORT_SCHEMAS
from martwright.streaming.upkeep import arriving_table, keep_current


def start_lineitems_stream(spark: SparkSession, inbox: str, store: str, database: str, *, scale: int | None = 2,
                           max_files: int | None = None, **trigger) -> StreamingQuery:
    """Keep table ``lineitems`` current from order-line files arriving in ``inbox``."""
    report = R.lineitems_report(arriving_table(spark, inbox, LINEITEM, max_files), scale=scale, order=False)
    return keep_current(report, lambda rows: rows.sortWithinPartitions(*R.LINEITEMS_ORDER), REPORT_SCHEMAS["lineitems"],
                        store, database, "lineitems", **trigger)


def start_orders_stream(spark: SparkSession, inbox: str, customer: DataFrame, nation: DataFrame, store: str, database: str, *,
                        scale: int | None = 2, max_files: int | None = None, **trigger) -> StreamingQuery:
    """Keep table ``orders`` current from arriving orders; customers and nations are fixed tables."""
    orders = arriving_table(spark, inbox, ORDERS, max_files)
    return keep_current(R.orders_report(orders, customer, nation, scale=scale, order=False),
                        lambda rows: R.sort_by(rows, R.ORDERS_ORDER), REPORT_SCHEMAS["orders"], store, database, "orders", **trigger)


def start_parts_stream(spark: SparkSession, inbox: str, part: DataFrame, supplier: DataFrame, nation: DataFrame, store: str,
                       database: str, *, scale: int | None = 2, max_files: int | None = None, **trigger) -> StreamingQuery:
    """Keep table ``parts`` current from arriving offers; parts, suppliers and nations are fixed tables."""
    offers = arriving_table(spark, inbox, PARTSUPP, max_files)
    return keep_current(R.parts_report(part, offers, supplier, nation, scale=scale, order=False),
                        lambda rows: R.sort_by(rows, R.PARTS_ORDER), REPORT_SCHEMAS["parts"], store, database, "parts", **trigger)
