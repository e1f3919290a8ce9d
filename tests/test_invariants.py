"""Invariants that hold for any input: counts add up, and exact results ignore partitioning."""

import pytest
from pyspark.sql import functions as F

from martwright.operators import quality
from martwright.operators import reports as R
from martwright.plans.jobs import MONEY_SCALE, Tables
from martwright.sources.scan import scan
from oracle import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_line_counts_plus_rejects_equal_all_lines(spark, folder):
    root = data_dir(folder)
    lines = scan(spark, root, "raw_lineitem")
    report = R.lineitems_report(lines, scale=MONEY_SCALE, order=False)
    counted = report.agg(F.sum("count")).first()[0]
    rejected = quality.missing_key_rows(scan(spark, root, "raw_lineitem", parse_dates=False)).count()
    assert counted + rejected == lines.count()
    flags = report.agg(*[F.sum(f"{v}_return_flags") for v in R.RETURN_FLAGS]).first()
    exact = lines.where(F.col("L_ORDERKEY").isNotNull() & F.col("L_RETURNFLAG").isin(*R.RETURN_FLAGS)).count()
    assert sum(flags) == exact


def test_order_counts_add_up_with_unique_dimension_keys(spark):
    t = Tables(spark, data_dir("odd"))
    customers = t["raw_customer"].dropDuplicates(["C_CUSTKEY"])
    report = R.orders_report(t["raw_orders"], customers, t["raw_nation"], scale=MONEY_SCALE, order=False)
    assert report.agg(F.sum("orders_count")).first()[0] == t["raw_orders"].where("O_ORDERKEY is not null").count()


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_exact_reports_do_not_depend_on_partitioning(spark, parts):
    t = Tables(spark, data_dir("odd"))
    base = sorted(map(repr, R.parts_report(t["raw_part"], t["raw_partsupp"], t["raw_supplier"],
                                           t["raw_nation"], scale=MONEY_SCALE, order=False).collect()))
    shuffled = R.parts_report(t["raw_part"].repartition(parts), t["raw_partsupp"].repartition(parts),
                              t["raw_supplier"], t["raw_nation"], scale=MONEY_SCALE, order=False)
    assert sorted(map(repr, shuffled.collect())) == base
    lines = t["raw_lineitem"]
    a = R.lineitems_report(lines, scale=MONEY_SCALE, order=False)
    b = R.lineitems_report(lines.repartition(parts, "L_SUPPKEY"), scale=MONEY_SCALE, order=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
