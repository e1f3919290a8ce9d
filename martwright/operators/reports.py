"""The five reports (data marts) built from the typed raw tables.

Each report is a lazy function from DataFrames to a DataFrame: it runs no
action, creates no session and changes no setting. Each is one aggregation over (at most) a few
joins, so Spark plans a map-side partial aggregate, one hash exchange on the
group keys and a final aggregate; with ``order`` it adds a range exchange for
the global sort. No Python runs per row.

Options shared by the reports:

``scale``
    ``None`` sums and averages plain doubles. ``2`` accumulates money and
    rates exactly in cents (see :mod:`martwright.functions.measures`).
``center_how``
    ``"mean"`` (default), ``"median"`` (exact) or ``"approx_median"`` for the
    ``mean_*`` columns.
``distinct``
    ``False`` counts every row with a key, ``True`` counts distinct keys,
    ``"approx"`` estimates distinct keys with a fixed-size sketch.
``order``
    Sort the result by the report's keys (nulls first). ``False`` skips the
    global sort for callers that only store the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import days_between, month_label, month_start
from martwright.functions.measures import category_counts, center, key_count, money_mean, money_sum
from martwright.operators.enrich import (
    customers_enriched,
    offers_enriched,
    orders_enriched,
    suppliers_enriched,
)

# Return flags counted per order: accepted, returned, not yet returned.
RETURN_FLAGS = ("A", "R", "N")
# Order statuses counted per group: fulfilled, open, partly fulfilled.
ORDER_STATUSES = ("F", "O", "P")

LINEITEMS_ORDER = ("L_ORDERKEY",)
ORDERS_ORDER = ("N_NAME", "O_ORDERPRIORITY", "O_MONTH")
CUSTOMERS_ORDER = ("N_NAME", "C_MKTSEGMENT", "R_NAME")
SUPPLIERS_ORDER = ("R_NAME", "N_NAME")
SUPPLIERS_NATION_FIRST = ("N_NAME", "R_NAME")
PARTS_ORDER = ("N_NAME", "P_TYPE", "P_CONTAINER")

PREVIEW_ROWS = 100


def sort_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort, nulls first, texts by code point."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]) if keys else df


def _ordered(df: DataFrame, order: bool | Sequence[str], default: Sequence[str]) -> DataFrame:
    if order is False:
        return df
    return sort_by(df, default if order is True else order)


def preview(report: DataFrame, keys: Sequence[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of a report under its sort keys.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` smallest rows, so no global sort of the whole report is needed.
    """
    return sort_by(report, keys).limit(n)


def lineitems_report(lineitem: DataFrame, *, center_how: str = "mean", scale: int | None = None,
                     order: bool = True) -> DataFrame:
    """Per order: lines, gross value, mean discount and tax, delivery days, lines per flag.

    Lines without an order key are dropped (the filter reaches the Parquet
    scan). ``delivery_days`` averages receipt minus ship date over lines
    where both dates are valid. Flag counts match the flag text exactly.
    """
    lines = lineitem.where(F.col("L_ORDERKEY").isNotNull())
    report = lines.groupBy("L_ORDERKEY").agg(
        F.count("L_ORDERKEY").alias("count"),
        money_sum("L_EXTENDEDPRICE", scale).alias("sum_extendprice"),
        center("L_DISCOUNT", center_how, scale).alias("mean_discount"),
        money_mean("L_TAX", scale).alias("mean_tax"),
        F.avg(days_between("L_RECEIPTDATE", "L_SHIPDATE")).alias("delivery_days"),
        *category_counts("L_RETURNFLAG", RETURN_FLAGS, [f"{v}_return_flags" for v in RETURN_FLAGS]),
    )
    return _ordered(report, order, LINEITEMS_ORDER)


def first_keys_bound(df: DataFrame, key: str, n: int = PREVIEW_ROWS):
    """The ``n``-th smallest distinct non-null key, or the largest key if there are fewer; None without keys.

    Only the key column is read, and each task passes on the rows of its own
    ``n`` smallest keys alone.
    """
    place = F.dense_rank().over(Window.orderBy(key))
    first = df.select(key).where(F.col(key).isNotNull()).withColumn("place", place).where(F.col("place") <= n)
    return first.agg(F.max(key)).first()[0]


def rows_with_first_keys(df: DataFrame, key: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Rows whose ``key`` is among the ``n`` smallest distinct non-null keys.

    The keys are bounded first (see :func:`first_keys_bound`); the rows are
    then selected with a plain comparison on the key, which reaches the
    Parquet reader, so wide rows outside the bound are skipped or filtered
    before anything else is computed or shuffled.
    """
    bound = first_keys_bound(df, key, n)
    if bound is None:
        return df.where(F.lit(False))
    return df.where(F.col(key).isNotNull() & (F.col(key) <= F.lit(bound)))


def lineitems_preview(lineitem: DataFrame, n: int = PREVIEW_ROWS, **options) -> DataFrame:
    """The first ``n`` rows of the per-order line report, in order-key order.

    Only the lines of the ``n`` smallest order keys are aggregated, so the
    report's wide rows are never shuffled.
    """
    wanted = rows_with_first_keys(lineitem, "L_ORDERKEY", n)
    return sort_by(lineitems_report(wanted, order=False, **options), LINEITEMS_ORDER)


def _grouped(df: DataFrame, keys: Sequence[str], measures: Sequence[Column], medians: dict[str, str]) -> DataFrame:
    """Measures per group; each column that ``medians`` names gets the exact median of a value.

    Equal values are counted across tasks first, so the task that finds a
    group's median gets one row a value instead of one a row.
    """
    report = df.groupBy(*keys).agg(*measures)
    for name, value in medians.items():
        counts = df.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        found = counts.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
            F.percentile("_value", 0.5, F.col("_n")).alias("_median"))
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        report = report.join(found, same, "left").withColumn(name, F.col("_median")).select(*report.columns)
    return report


def _price_stats(price: str, prefix: str, how: str, scale: int | None) -> list[Column]:
    middle = F.lit(None).cast("double") if how == "median" else center(price, how, scale)  # see _grouped
    return [
        middle.alias(f"mean_{prefix}"),
        F.min(price).alias(f"min_{prefix}"),
        F.max(price).alias(f"max_{prefix}"),
    ]


def orders_report(orders: DataFrame, customer: DataFrame, nation: DataFrame, *,
                  scale: int | None = None, order: bool = True) -> DataFrame:
    """Per order month, buyer nation and priority: order count, price statistics, statuses.

    Orders keep their row when the buyer or the buyer's nation is unknown
    (null nation). The month is the order date as ``YYYY-MM``; invalid dates
    group under a null month. Rows are grouped on the month's first day and
    labelled after aggregation, so text is formatted once per group.
    """
    enriched = orders_enriched(orders, customer, nation)
    report = (
        enriched.groupBy(month_start("O_ORDERDATE").alias("O_MONTH"), "N_NAME", "O_ORDERPRIORITY")
        .agg(
            F.count("O_ORDERKEY").alias("orders_count"),
            money_mean("O_TOTALPRICE", scale).alias("avg_order_price"),
            money_sum("O_TOTALPRICE", scale).alias("sum_order_price"),
            F.min("O_TOTALPRICE").alias("min_order_price"),
            F.max("O_TOTALPRICE").alias("max_order_price"),
            *category_counts("O_ORDERSTATUS", ORDER_STATUSES,
                             [f"{v.lower()}_order_status" for v in ORDER_STATUSES]),
        )
        .withColumn("O_MONTH", month_label("O_MONTH"))
    )
    return _ordered(report, order, ORDERS_ORDER)


def _balance_report(df: DataFrame, keys: Sequence[str], key: str, count_name: str, balance: str,
                    center_how: str, distinct: bool | str, scale: int | None) -> DataFrame:
    return _grouped(df, keys, [
        key_count(key, distinct).alias(count_name),
        money_mean(balance, scale).alias("avg_acctbal"),
        *_price_stats(balance, "acctbal", center_how, scale),
    ], {"mean_acctbal": balance} if center_how == "median" else {})


def customers_report(customer: DataFrame, nation: DataFrame, region: DataFrame, *,
                     center_how: str = "mean", distinct: bool | str = False,
                     scale: int | None = None, order: bool | Sequence[str] = True) -> DataFrame:
    """Per region, nation and market segment: customer count and balance statistics.

    Customers without a nation or region stay, under null names. Texts are
    grouped exactly as stored, so a padded segment is its own group.
    """
    enriched = customers_enriched(customer, nation, region, how="left")
    report = _balance_report(enriched, ("R_NAME", "N_NAME", "C_MKTSEGMENT"), "C_CUSTKEY",
                             "unique_customers_count", "C_ACCTBAL", center_how, distinct, scale)
    return _ordered(report, order, CUSTOMERS_ORDER)


def suppliers_report(supplier: DataFrame, nation: DataFrame, region: DataFrame, *,
                     center_how: str = "mean", distinct: bool | str = False,
                     scale: int | None = None, order: bool | Sequence[str] = True) -> DataFrame:
    """Per region and nation: supplier count and balance statistics.

    Only suppliers whose nation and region both exist are counted. The count
    column keeps its published spelling, ``unique_supplers_count``.
    """
    enriched = suppliers_enriched(supplier, nation, region, how="inner")
    report = _balance_report(enriched, ("R_NAME", "N_NAME"), "S_SUPPKEY", "unique_supplers_count",
                             "S_ACCTBAL", center_how, distinct, scale)
    return _ordered(report, order, SUPPLIERS_ORDER)


def parts_report(part: DataFrame, partsupp: DataFrame, supplier: DataFrame, nation: DataFrame, *,
                 center_how: str = "mean", scale: int | None = None,
                 order: bool = True) -> DataFrame:
    """Per supplier nation, part type and container: offers, size, price and cost statistics.

    Every measure runs over offers (part, offer, supplier, nation matched by
    inner joins), so a part counts once per offer.
    """
    offers = offers_enriched(part, partsupp, supplier, nation)
    medians = {"mean_retailprice": "P_RETAILPRICE", "mean_supplycost": "PS_SUPPLYCOST"}
    report = _grouped(offers, PARTS_ORDER, [
        F.count("P_PARTKEY").alias("parts_count"),
        money_mean("P_RETAILPRICE", scale).alias("avg_retailprice"),
        F.sum("P_SIZE").alias("size"),
        *_price_stats("P_RETAILPRICE", "retailprice", center_how, scale),
        money_mean("PS_SUPPLYCOST", scale).alias("avg_supplycost"),
        *_price_stats("PS_SUPPLYCOST", "supplycost", center_how, scale),
    ], medians if center_how == "median" else {})
    return _ordered(report, order, PARTS_ORDER)
