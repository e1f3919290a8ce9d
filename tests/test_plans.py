"""Physical plans: pruned and filtered scans, checked broadcasts, no Python rows, no cross products."""

import contextlib
import io

import pytest

from martwright.operators import enrich
from martwright.plans import jobs
from oracle import data_dir

LAZY_JOBS = [
    jobs.orders_enriched, jobs.customers_enriched, jobs.suppliers_enriched, jobs.offers_enriched,
    jobs.lineitem_delivery, jobs.bad_dates, jobs.orphan_references, jobs.repeated_keys,
    jobs.delivery_days_by_month, jobs.return_flags_by_month, jobs.orders_by_region_month,
    jobs.orders_per_customer, jobs.lines_per_supplier, jobs.offers_per_supplier,
    jobs.lineitems_report_median, jobs.customers_report_as_specified, jobs.parts_report_median,
    jobs.customers_report_approx_distinct, jobs.parts_report_approx_median,
    jobs.preview_lineitems_report, jobs.preview_orders_report,
]


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_line_report_scan_is_pruned_and_filtered(spark):
    t = jobs.Tables(spark, data_dir("sf0.01"))
    text = plan(jobs.build_lineitems(t))
    assert "PushedFilters: [IsNotNull(L_ORDERKEY)]" in text
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for used in ("L_ORDERKEY", "L_EXTENDEDPRICE", "L_DISCOUNT", "L_TAX", "L_RETURNFLAG", "L_SHIPDATE",
                 "L_RECEIPTDATE"):
        assert used in read
    for unused in ("L_COMMENT", "L_SHIPMODE", "L_COMMITDATE", "L_PARTKEY"):
        assert unused not in read


def test_small_dimensions_are_broadcast(spark):
    t = jobs.Tables(spark, data_dir("sf0.01"))
    for df in (jobs.build_customers(t), jobs.build_suppliers(t), jobs.build_orders(t)):
        assert "BroadcastHashJoin" in plan(df)


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cross_products(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_aggregations_combine_before_the_shuffle(spark):
    text = plan(jobs.lines_per_supplier(spark, data_dir("sf0.01")))
    assert "partial_count" in text
    assert "Expand" in text


def test_a_buyer_with_very_many_orders_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "40",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        t = jobs.Tables(spark, data_dir("sf0.1"))
        orders = enrich.orders_enriched(t["raw_orders"].repartition(8), t["raw_customer"], t["raw_nation"])
        orders.collect()
        assert "SortMergeJoin(skew=true)" in plan(orders, "simple")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_lines_are_reduced_per_supplier_before_the_supplier_join(spark):
    for job in (jobs.lines_by_supplier_nation, jobs.delivery_by_supplier_nation):
        text = plan(job(spark, data_dir("sf0.01")), "simple")
        join_at = min(i for i in (text.find("BroadcastHashJoin"), text.find("SortMergeJoin")) if i >= 0)
        first_scan = text.find("FileScan parquet [L_")
        partial = text.rfind("HashAggregate", 0, first_scan)
        assert join_at < partial, "the line aggregation should sit below the join"


def test_stored_line_report_is_sorted_per_file_without_a_range_shuffle(spark):
    t = jobs.Tables(spark, data_dir("sf0.01"))
    stored = jobs.report_specs(t)["lineitems"].build()
    text = plan(stored, "simple")
    assert "rangepartitioning" not in text
    assert "Sort [L_ORDERKEY" in text
    small = plan(jobs.report_specs(t)["orders"].build(), "simple")
    assert "rangepartitioning" in small


def test_exact_medians_count_equal_values_first(spark):
    plan = jobs.customers_report_median(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    median = next(line for line in plan.splitlines() if "percentile(_value" in line)
    assert "_n" in median
    assert "C_ACCTBAL" in next(line for line in plan.splitlines() if "hashpartitioning" in line and "C_ACCTBAL" in line)
