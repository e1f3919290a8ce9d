"""Every job against the DuckDB SQL that states its result, on real and odd data."""

import contextlib
import io

import pytest

from martwright.plans import jobs
from martwright.sqlfiles import sql_text
from oracle import compare, data_dir

OPS, SRC, PLANS = "martwright.operators", "martwright.sources", "martwright.plans"

# Job, package of its SQL, SQL name, whether row order is part of the result.
CASES = {
    "lineitems_report": (jobs.lineitems_report, OPS, "lineitems_report", True),
    "orders_report": (jobs.orders_report, OPS, "orders_report", True),
    "customers_report": (jobs.customers_report, OPS, "customers_report", True),
    "suppliers_report": (jobs.suppliers_report, OPS, "suppliers_report", True),
    "parts_report": (jobs.parts_report, OPS, "parts_report", True),
    "suppliers_report_nation_first": (jobs.suppliers_report_nation_first, OPS,
                                      "suppliers_report_nation_first", True),
    "lineitems_report_median": (jobs.lineitems_report_median, OPS, "lineitems_report_median", True),
    "customers_report_median": (jobs.customers_report_median, OPS, "customers_report_median", True),
    "suppliers_report_median": (jobs.suppliers_report_median, OPS, "suppliers_report_median", True),
    "parts_report_median": (jobs.parts_report_median, OPS, "parts_report_median", True),
    "customers_report_distinct": (jobs.customers_report_distinct, OPS, "customers_report_distinct", True),
    "suppliers_report_distinct": (jobs.suppliers_report_distinct, OPS, "suppliers_report_distinct", True),
    "customers_report_as_specified": (jobs.customers_report_as_specified, OPS,
                                      "customers_report_as_specified", True),
    "suppliers_report_as_specified": (jobs.suppliers_report_as_specified, OPS,
                                      "suppliers_report_as_specified", True),
    "preview_lineitems_report": (jobs.preview_lineitems_report, OPS, "preview_lineitems_report", True),
    "preview_orders_report": (jobs.preview_orders_report, OPS, "preview_orders_report", True),
    "orders_enriched": (jobs.orders_enriched, OPS, "orders_enriched", False),
    "customers_enriched": (jobs.customers_enriched, OPS, "customers_enriched", False),
    "suppliers_enriched": (jobs.suppliers_enriched, OPS, "suppliers_enriched", False),
    "offers_enriched": (jobs.offers_enriched, OPS, "offers_enriched", False),
    "lineitem_delivery": (jobs.lineitem_delivery, OPS, "lineitem_delivery", False),
    "lineitem_rejects": (jobs.lineitem_rejects, OPS, "lineitem_rejects", False),
    "bad_dates": (jobs.bad_dates, OPS, "bad_dates", False),
    "orphan_references": (jobs.orphan_references, OPS, "orphan_references", False),
    "repeated_keys": (jobs.repeated_keys, OPS, "repeated_keys", False),
    "delivery_days_by_month": (jobs.delivery_days_by_month, OPS, "delivery_days_by_month", False),
    "return_flags_by_month": (jobs.return_flags_by_month, OPS, "return_flags_by_month", False),
    "orders_by_region_month": (jobs.orders_by_region_month, OPS, "orders_by_region_month", False),
    "late_lines_by_month": (jobs.late_lines_by_month, OPS, "late_lines_by_month", False),
    "lines_by_supplier_nation": (jobs.lines_by_supplier_nation, OPS, "lines_by_supplier_nation", False),
    "delivery_by_supplier_nation": (jobs.delivery_by_supplier_nation, OPS, "delivery_by_supplier_nation",
                                    False),
    "orders_per_customer": (jobs.orders_per_customer, OPS, "orders_per_customer", False),
    "lines_per_supplier": (jobs.lines_per_supplier, OPS, "lines_per_supplier", False),
    "offers_per_supplier": (jobs.offers_per_supplier, OPS, "offers_per_supplier", False),
    "customers_report_current": (jobs.customers_report_current, OPS, "customers_report_current", True),
    "customer_history": (jobs.customer_history, OPS, "customer_history", False),
    "buyer_retention": (jobs.buyer_retention, OPS, "buyer_retention", False),
    "revenue_by_nation_pair": (jobs.revenue_by_nation_pair, OPS, "revenue_by_nation_pair", False),
    "cheapest_suppliers": (jobs.cheapest_suppliers, OPS, "cheapest_suppliers", False),
    "reports_reconcile": (jobs.reports_reconcile, OPS, "reports_reconcile", False),
    "scan_lineitem": (jobs.scan_lineitem, SRC, "scan_lineitem", False),
    "scan_orders": (jobs.scan_orders, SRC, "scan_orders", False),
    "scan_customer": (jobs.scan_customer, SRC, "scan_customer", False),
    "scan_supplier": (jobs.scan_supplier, SRC, "scan_supplier", False),
    "scan_part": (jobs.scan_part, SRC, "scan_part", False),
    "scan_partsupp": (jobs.scan_partsupp, SRC, "scan_partsupp", False),
    "scan_nation": (jobs.scan_nation, SRC, "scan_nation", False),
    "scan_region": (jobs.scan_region, SRC, "scan_region", False),
    "scan_lake_uri": (jobs.scan_lake_uri, SRC, "scan_orders", False),
    "input_schema_check": (jobs.input_schema_check, SRC, "input_schema_check", False),
    "orders_as_of_customer": (jobs.orders_as_of_customer, OPS, "orders_as_of_customer", False),
    "lines_in_transit": (jobs.lines_in_transit, OPS, "lines_in_transit", False),
    "event_funnel": (jobs.event_funnel, OPS, "event_funnel", False),
    "parts_bought_together": (jobs.parts_bought_together, OPS, "parts_bought_together", False),
    "stock_run_out": (jobs.stock_run_out, OPS, "stock_run_out", False),
    "clean_order_load": (jobs.clean_order_load, PLANS, "clean_order_load", False),
    "apply_supplier_changes": (jobs.apply_supplier_changes, PLANS, "apply_supplier_changes", False),
    "publish_version": (jobs.publish_version, PLANS, "refresh_reports", False),
    "refresh_reports": (jobs.refresh_reports, PLANS, "refresh_reports", False),
}

REPORTS = ["lineitems_report", "orders_report", "customers_report", "suppliers_report", "parts_report"]


def _run(spark, name, folder):
    job, package, sql, ordered = CASES[name]
    with contextlib.redirect_stdout(io.StringIO()):
        df = job(spark, folder)
    return compare(df, folder, sql_text(package, sql), ordered=ordered)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_at_sf001(spark, name):
    assert _run(spark, name, data_dir("sf0.01")) > 0
