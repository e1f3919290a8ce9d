"""Runnable jobs: each takes a session and the root folder (or URI) of the raw tables.

Every job returns a DataFrame. Jobs that store or publish reports write under
``target_root`` and into catalog database ``database``; when these are not
given, a fresh folder under the session's shared checkpoint folder and a
fresh database are used, so repeated runs never collide.

The jobs sum money and rates exactly in cents (``MONEY_SCALE``), and what
further decimals a value has beside them; see :mod:`martwright.functions.measures`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import activity, asof, baskets, customers, enrich, flows, periods, quality, reconcile, stock, trade
from martwright.operators import reports as R
from martwright.plans import dependence, order_load, publish, supplier_changes, versions
from martwright.plans.workspace import run_database, run_folder
from martwright.schemas import LINEITEM, RAW_TABLES
from martwright.sources import scan as S

# Decimal places of raw money and rate columns.
MONEY_SCALE = 2


class Tables:
    """Lazily scanned raw tables under one root; each table is scanned once per job.

    Unless ``strict``, optional columns of an unreadable type are left out, and
    only jobs that use them fail.
    """

    def __init__(self, spark: SparkSession, root: str, parse_dates: bool = True, strict: bool = False):
        self.spark, self.root, self.options = spark, root, {"parse_dates": parse_dates, "strict": strict}
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = S.scan(self.spark, self.root, name, **self.options)
        return self._cache[name]

    def load(self, *names: str) -> Tables:
        """Scan several tables at once; each scan reads its footers in a Spark job of its own."""
        missing = [n for n in names if n not in self._cache]
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(missing)))) as pool:
            scans = list(pool.map(
                lambda n: S.scan(self.spark, self.root, n, **self.options), missing))
        self._cache.update(zip(missing, scans))
        return self


# Report builders over the raw tables -------------------------------------------------

def build_lineitems(t: Tables, **opts) -> DataFrame:
    return R.lineitems_report(t["raw_lineitem"], scale=MONEY_SCALE, **opts)


def build_orders(t: Tables, **opts) -> DataFrame:
    return R.orders_report(t["raw_orders"], t["raw_customer"], t["raw_nation"], scale=MONEY_SCALE, **opts)


def build_customers(t: Tables, **opts) -> DataFrame:
    return R.customers_report(t["raw_customer"], t["raw_nation"], t["raw_region"],
                              scale=MONEY_SCALE, **opts)


def build_suppliers(t: Tables, **opts) -> DataFrame:
    return R.suppliers_report(t["raw_supplier"], t["raw_nation"], t["raw_region"],
                              scale=MONEY_SCALE, **opts)


def build_parts(t: Tables, **opts) -> DataFrame:
    return R.parts_report(t["raw_part"], t["raw_partsupp"], t["raw_supplier"], t["raw_nation"],
                          scale=MONEY_SCALE, **opts)


def report_specs(t: Tables, suppliers_order: tuple[str, ...] = R.SUPPLIERS_ORDER
                 ) -> dict[str, publish.ReportSpec]:
    """The five reports with their published names and sort keys.

    Stored reports are written sorted by their keys, so readers can skip row
    groups by key range. The four small reports are sorted globally. The line
    report has one row per order and grows with the data, so each task sorts
    only its own output: every file is ordered, and the whole report is never
    range-shuffled just to be stored.
    """
    return {
        "lineitems": publish.ReportSpec(
            "lineitems",
            lambda: build_lineitems(t, order=False).sortWithinPartitions(*R.LINEITEMS_ORDER),
            R.LINEITEMS_ORDER),
        "orders": publish.ReportSpec("orders", lambda: build_orders(t), R.ORDERS_ORDER),
        "customers": publish.ReportSpec("customers", lambda: build_customers(t), R.CUSTOMERS_ORDER),
        "suppliers": publish.ReportSpec(
            "suppliers", lambda: build_suppliers(t, order=suppliers_order), suppliers_order),
        "parts": publish.ReportSpec("parts", lambda: build_parts(t), R.PARTS_ORDER),
    }


def _targets(spark: SparkSession, target_root: str | None, database: str | None) -> tuple[str, str]:
    target_root = target_root or run_folder(spark, "reports")
    database = database or run_database("marts")
    publish.ensure_database(spark, database, f"{target_root.rstrip('/')}/_database")
    return target_root, database


def _store_one(spark: SparkSession, root: str, table: str, target_root: str | None,
               database: str | None, preview: bool,
               suppliers_order: tuple[str, ...] = R.SUPPLIERS_ORDER) -> DataFrame:
    target_root, database = _targets(spark, target_root, database)
    spec = report_specs(Tables(spark, root), suppliers_order)[table]
    stored = publish.store_and_publish(spark, spec, target_root, database, preview)
    return R.sort_by(stored, spec.sort_keys)


# The five report jobs: build, preview, store, publish; return the published table sorted.

def lineitems_report(spark: SparkSession, root: str, target_root: str | None = None,
                     database: str | None = None, preview: bool = True) -> DataFrame:
    """Per-order line report, stored in ``lineitems_report`` and published as ``lineitems``."""
    return _store_one(spark, root, "lineitems", target_root, database, preview)


def orders_report(spark: SparkSession, root: str, target_root: str | None = None,
                  database: str | None = None, preview: bool = True) -> DataFrame:
    """Monthly order report, stored in ``orders_report`` and published as ``orders``."""
    return _store_one(spark, root, "orders", target_root, database, preview)


def customers_report(spark: SparkSession, root: str, target_root: str | None = None,
                     database: str | None = None, preview: bool = True) -> DataFrame:
    """Customer report, stored in ``customers_report`` and published as ``customers``."""
    return _store_one(spark, root, "customers", target_root, database, preview)


def customers_report_current(spark: SparkSession, root: str, target_root: str | None = None,
                             database: str | None = None) -> DataFrame:
    """Customer report over the latest record of each customer, stored and published as ``customers``."""
    target_root, database = _targets(spark, target_root, database)
    t = Tables(spark, root)
    spec = publish.ReportSpec("customers", lambda: R.customers_report(
        customers.current_customers(t["raw_customer_log"]), t["raw_nation"], t["raw_region"], scale=MONEY_SCALE),
        R.CUSTOMERS_ORDER)
    return R.sort_by(publish.store_and_publish(spark, spec, target_root, database, False), R.CUSTOMERS_ORDER)


def suppliers_report(spark: SparkSession, root: str, target_root: str | None = None,
                     database: str | None = None, preview: bool = True) -> DataFrame:
    """Supplier report, stored in ``suppliers_report`` and published as ``suppliers``."""
    return _store_one(spark, root, "suppliers", target_root, database, preview)


def parts_report(spark: SparkSession, root: str, target_root: str | None = None,
                 database: str | None = None, preview: bool = True) -> DataFrame:
    """Parts report, stored in ``parts_report`` and published as ``parts``."""
    return _store_one(spark, root, "parts", target_root, database, preview)


def suppliers_report_nation_first(spark: SparkSession, root: str, target_root: str | None = None,
                                  database: str | None = None, preview: bool = True) -> DataFrame:
    """Supplier report sorted by nation, then region, stored and published in that order."""
    return _store_one(spark, root, "suppliers", target_root, database, preview,
                      suppliers_order=R.SUPPLIERS_NATION_FIRST)


# Publishing reports that are already stored: no report file is written, changed or deleted.

def publish_lineitems(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Expose a stored line report as table ``lineitems``; returns the table."""
    return publish.publish_named(spark, database, "lineitems", folder)


def publish_orders(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Expose a stored monthly order report as table ``orders``; returns the table."""
    return publish.publish_named(spark, database, "orders", folder)


def publish_customers(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Expose a stored customer report as table ``customers``; returns the table."""
    return publish.publish_named(spark, database, "customers", folder)


def publish_suppliers(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Expose a stored supplier report as table ``suppliers``; returns the table."""
    return publish.publish_named(spark, database, "suppliers", folder)


def publish_parts(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Expose a stored parts report as table ``parts``; returns the table."""
    return publish.publish_named(spark, database, "parts", folder)


def publish_reports(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Expose all five reports stored under ``folder``; returns each table's row count."""
    return publish.publish_stored(spark, folder, database)


def write_orders_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the monthly order report in ``path``, replacing its contents; return it read back."""
    path = path or f"{run_folder(spark, 'reports')}/orders_report"
    publish.write_report(build_orders(Tables(spark, root), order=False), path)
    return spark.read.parquet(path)


def unpublish_orders(spark: SparkSession, database: str, folder: str) -> DataFrame:
    """Drop table ``orders`` from ``database`` if present, keeping the files in ``folder``.

    Returns the state after the drop: whether the table exists and how many
    rows the folder still holds.
    """
    publish.unpublish_report(spark, database, "orders")
    exists = publish.table_exists(spark, database, "orders")
    return spark.read.parquet(folder).groupBy().count().select(
        F.lit("orders").alias("table_name"),
        F.lit(exists).alias("table_exists"),
        F.col("count").alias("stored_rows"),
    )


def refresh_reports(spark: SparkSession, root: str, target_root: str | None = None,
                    database: str | None = None, preview: bool = True) -> DataFrame:
    """Rebuild, store and publish all five reports; one row per table with its row count."""
    target_root, database = _targets(spark, target_root, database)
    return publish.refresh_reports(spark, report_specs(Tables(spark, root)), target_root, database,
                                   preview)


def publish_version(spark: SparkSession, root: str, target_root: str | None = None,
                    database: str | None = None) -> DataFrame:
    """Rebuild all five reports in new folders and switch each table once its report is complete."""
    target_root, database = _targets(spark, target_root, database)
    return versions.publish_version(spark, report_specs(Tables(spark, root)), target_root, database)


# Report variants ----------------------------------------------------------------------

def lineitems_report_median(spark: SparkSession, root: str) -> DataFrame:
    """Per-order line report with the median discount in ``mean_discount``."""
    return build_lineitems(Tables(spark, root), center_how="median")


def customers_report_median(spark: SparkSession, root: str) -> DataFrame:
    """Customer report with the median balance in ``mean_acctbal``."""
    return build_customers(Tables(spark, root), center_how="median")


def suppliers_report_median(spark: SparkSession, root: str) -> DataFrame:
    """Supplier report with the median balance in ``mean_acctbal``."""
    return build_suppliers(Tables(spark, root), center_how="median")


def parts_report_median(spark: SparkSession, root: str) -> DataFrame:
    """Parts report with median retail price and supply cost in the ``mean_*`` columns."""
    return build_parts(Tables(spark, root), center_how="median")


def customers_report_approx_median(spark: SparkSession, root: str) -> DataFrame:
    """Customer report with a sketch-based median balance, for very large groups."""
    return build_customers(Tables(spark, root), center_how="approx_median")


def suppliers_report_approx_median(spark: SparkSession, root: str) -> DataFrame:
    """Supplier report with a sketch-based median balance, for very large groups."""
    return build_suppliers(Tables(spark, root), center_how="approx_median")


def parts_report_approx_median(spark: SparkSession, root: str) -> DataFrame:
    """Parts report with sketch-based medians of retail price and supply cost."""
    return build_parts(Tables(spark, root), center_how="approx_median")


def customers_report_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Customer report counting distinct customer keys per group."""
    return build_customers(Tables(spark, root), distinct=True)


def customers_report_approx_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Customer report estimating distinct customer keys per group with a sketch."""
    return build_customers(Tables(spark, root), distinct="approx")


def suppliers_report_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Supplier report counting distinct supplier keys per group."""
    return build_suppliers(Tables(spark, root), distinct=True)


def customers_report_as_specified(spark: SparkSession, root: str) -> DataFrame:
    """Customer report with distinct customer counts and median balances."""
    return build_customers(Tables(spark, root), distinct=True, center_how="median")


def suppliers_report_as_specified(spark: SparkSession, root: str) -> DataFrame:
    """Supplier report with distinct counts, median balances and nation-first order."""
    return build_suppliers(Tables(spark, root), distinct=True, center_how="median",
                           order=R.SUPPLIERS_NATION_FIRST)


def preview_lineitems_report(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 rows of the per-order line report, by order key.

    The lines of the first order keys are picked before date texts are
    parsed, so parsing runs only on the lines that are kept.
    """
    text_dates = S.scan(spark, root, "raw_lineitem", parse_dates=False)
    lines = S.typed(R.rows_with_first_keys(text_dates, "L_ORDERKEY"), LINEITEM)
    return R.lineitems_report(lines, scale=MONEY_SCALE)


def preview_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 rows of the monthly order report by nation, priority and month."""
    return R.preview(build_orders(Tables(spark, root), order=False), R.ORDERS_ORDER)


# Scans --------------------------------------------------------------------------------

def scan_lineitem(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_lineitem(spark, root)


def scan_orders(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_orders(spark, root)


def scan_customer(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_customer(spark, root)


def scan_supplier(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_supplier(spark, root)


def scan_part(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_part(spark, root)


def scan_partsupp(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_partsupp(spark, root)


def scan_nation(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_nation(spark, root)


def scan_region(spark: SparkSession, root: str) -> DataFrame:
    return S.scan_region(spark, root)


def as_uri(root: str) -> str:
    """A root given as a plain local path turned into a ``file://`` URI; URIs pass through."""
    return root if "://" in root or root.startswith("file:") else Path(root).resolve().as_uri()


def scan_lake_uri(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders read through a URI root, typed as the ordinary orders scan."""
    return S.scan_lake_uri(spark, as_uri(root), "raw_orders")


def input_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Presence and stored type of every column the reports need."""
    return S.required_columns_report(spark, root)


# Joined views -------------------------------------------------------------------------

def orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich.orders_enriched(t["raw_orders"], t["raw_customer"], t["raw_nation"])


def customers_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich.customers_enriched(t["raw_customer"], t["raw_nation"], t["raw_region"])


def suppliers_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich.suppliers_enriched(t["raw_supplier"], t["raw_nation"], t["raw_region"])


def offers_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich.offers_enriched(t["raw_part"], t["raw_partsupp"], t["raw_supplier"],
                                  t["raw_nation"])


# Data quality ---------------------------------------------------------------------------

def lineitem_delivery(spark: SparkSession, root: str) -> DataFrame:
    return activity.lineitem_delivery(S.scan_lineitem(spark, root))


def lineitem_rejects(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write order lines without an order key to a quarantine folder; return them read back."""
    quarantine = quarantine or f"{run_folder(spark, 'quarantine')}/lineitem_rejects"
    rejects = quality.missing_key_rows(S.scan(spark, root, "raw_lineitem", parse_dates=False))
    publish.write_report(rejects, quarantine)
    return spark.read.parquet(quarantine)


def _all_tables(spark: SparkSession, root: str, *names: str) -> Tables:
    return Tables(spark, root, parse_dates=False, strict=True).load(*(names or [t.name for t in RAW_TABLES]))


def bad_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.bad_dates(_all_tables(spark, root, "raw_lineitem", "raw_orders"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_all_tables(spark, root))


def repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    keys = {t.name: t.key for t in RAW_TABLES}
    return quality.repeated_keys(_all_tables(spark, root), keys)


def reports_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and money of the five reports beside those of their raw tables."""
    t = Tables(spark, root)
    reports = {"lineitems": build_lineitems(t, order=False), "orders": build_orders(t, order=False),
               "customers": build_customers(t, order=False), "suppliers": build_suppliers(t, order=False),
               "parts": build_parts(t, order=False)}
    return reconcile.reports_reconcile(t, reports, scale=MONEY_SCALE)


def clean_order_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store accepted orders and lines, and all others with their reason, in the new ``folder``; returns the counts."""
    t = Tables(spark, root, parse_dates=False, strict=True)
    return order_load.clean_order_load(t["raw_orders"], t["raw_lineitem"], folder or run_folder(spark, "order-load"))


def apply_supplier_changes(spark: SparkSession, root: str, target_root: str | None = None,
                           database: str | None = None) -> DataFrame:
    """Apply the supplier log under ``root`` to the stored suppliers; returns these."""
    target_root = target_root or run_folder(spark, "suppliers")
    database = database or run_database("suppliers")
    publish.ensure_database(spark, database, f"{target_root}/_database")
    supplier_changes.apply_changes(S.scan(spark, root, "raw_supplier_log", parse_dates=False), target_root, database)
    return supplier_changes.current_suppliers(spark, database)


# Activity -------------------------------------------------------------------------------

def delivery_days_by_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.delivery_days_by_month(S.scan_lineitem(spark, root))


def return_flags_by_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.return_flags_by_month(S.scan_lineitem(spark, root))


def late_lines_by_month(spark: SparkSession, root: str) -> DataFrame:
    return activity.late_lines_by_month(S.scan_lineitem(spark, root))


def lines_by_supplier_nation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.lines_by_supplier_nation(t["raw_lineitem"], t["raw_supplier"], t["raw_nation"],
                                             scale=MONEY_SCALE)


def delivery_by_supplier_nation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.delivery_by_supplier_nation(t["raw_lineitem"], t["raw_supplier"], t["raw_nation"])


def orders_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.orders_by_region_month(t["raw_orders"], t["raw_customer"], t["raw_nation"],
                                           t["raw_region"], scale=MONEY_SCALE)


def orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return activity.orders_per_customer(S.scan_orders(spark, root), scale=MONEY_SCALE)


def lines_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    return activity.lines_per_supplier(S.scan_lineitem(spark, root), scale=MONEY_SCALE)


def offers_per_supplier(spark: SparkSession, root: str) -> DataFrame:
    return activity.offers_per_supplier(S.scan_partsupp(spark, root), scale=MONEY_SCALE)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_history(S.scan(spark, root, "raw_customer_log"))


def orders_as_of_customer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return asof.orders_as_of_customer(t["raw_orders"], t["raw_customer_log"])


def buyers_in_any_period(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store a summary of each month's buyers in ``folder``, and answer every range of months from these."""
    folder = folder or run_folder(spark, "monthly-buyers")
    periods.monthly_buyers(S.scan_orders(spark, root)).write.mode("overwrite").parquet(folder)
    return periods.buyers_in_any_period(spark.read.parquet(folder))


def lines_in_transit(spark: SparkSession, root: str) -> DataFrame:
    return flows.lines_in_transit(S.scan_lineitem(spark, root), scale=MONEY_SCALE)


def event_funnel(spark: SparkSession, root: str) -> DataFrame:
    return flows.event_funnel(S.read_stored(spark, root, "events"))


def parts_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.parts_bought_together(S.scan(spark, root, "raw_lineitem", parse_dates=False))


def stock_run_out(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stock.stock_run_out(t["raw_partsupp"], t["raw_lineitem"])


def supplier_dependence(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rank suppliers by how much the part network relies on them; work is stored in the new ``folder``."""
    return dependence.supplier_dependence(S.scan_partsupp(spark, root), folder or run_folder(spark, "dependence"))


def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.buyer_retention(S.scan_orders(spark, root))


def revenue_by_nation_pair(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trade.revenue_by_nation_pair(t["raw_lineitem"], t["raw_orders"], t["raw_customer"], t["raw_supplier"],
                                        t["raw_nation"], scale=MONEY_SCALE)


def cheapest_suppliers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return trade.cheapest_suppliers(t["raw_part"], t["raw_partsupp"], t["raw_supplier"], t["raw_nation"],
                                    t["raw_region"])
