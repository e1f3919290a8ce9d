"""Published reports that are replaced whole or not at all, and months that are rebuilt alone."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fixture_tables import write_tables
from martwright.plans import jobs, months, publish, versions
from martwright.schemas import REPORT_SCHEMAS
from oracle import data_dir


def shown(spark, database, table):
    return sorted(map(repr, spark.table(f"{database}.{table}").collect()))


def files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_a_failing_report_keeps_its_earlier_version(spark, scratch):
    old, new = write_tables(spark, f"{scratch}/raw"), data_dir("odd")
    database = jobs.run_database("versions")
    jobs.publish_version(spark, old, f"{scratch}/marts", database)
    before, stored = {t: shown(spark, database, t) for t in ("orders", "parts")}, files(f"{scratch}/marts")
    specs = jobs.report_specs(jobs.Tables(spark, new))

    def breaks_while_writing():
        fails = F.when(F.col("orders_count") > 0, F.raise_error(F.lit("made-up failure"))).cast("double")
        return specs["orders"].build().withColumn("sum_order_price", fails)

    broken = specs | {
        "orders": publish.ReportSpec("orders", breaks_while_writing, ()),
        "parts": publish.ReportSpec("parts", lambda: specs["parts"].build().drop("size"), ())}
    with pytest.raises(publish.RefreshFailed, match="orders.*parts"):
        versions.publish_version(spark, broken, f"{scratch}/marts", database)
    assert {t: shown(spark, database, t) for t in before} == before
    assert shown(spark, database, "customers") == sorted(map(repr, specs["customers"].build().collect()))
    assert stored.items() <= files(f"{scratch}/marts").items()  # earlier files are neither changed nor gone

    counts = {r.table_name: r.row_count for r in jobs.publish_version(spark, new, f"{scratch}/marts", database).collect()}
    assert shown(spark, database, "orders") == sorted(map(repr, specs["orders"].build().collect()))
    assert counts["orders"] == specs["orders"].build().count()


def test_tables_that_cannot_be_switched_in_one_step_are_refused(spark, scratch):
    database, root = jobs.run_database("versions"), write_tables(spark, f"{scratch}/raw")
    publish.ensure_database(spark, database, f"{scratch}/db")
    publish.write_report(jobs.build_orders(jobs.Tables(spark, root)), f"{scratch}/orders")
    spark.range(2).write.parquet(f"{scratch}/ids")
    spark.sql(f"CREATE TABLE {database}.orders (id bigint) USING parquet LOCATION '{scratch}/ids'")
    with pytest.raises(publish.PublishRefused, match="other columns"):
        versions.switch_table(spark, database, "orders", f"{scratch}/orders", REPORT_SCHEMAS["orders"])
    assert spark.table(f"{database}.orders").count() == 2


@pytest.mark.parametrize("late", ["false", "O_ORDERDATE >= '2025-06-01' or O_ORDERDATE = '2020-02-03'", "O_ORDERDATE is null", "true"])
def test_only_touched_months_are_rebuilt(spark, scratch, late):
    t = jobs.Tables(spark, data_dir("odd"))
    orders, customer, nation = t["raw_orders"], t["raw_customer"], t["raw_nation"]
    arrived = F.coalesce(F.expr(late), F.lit(False))
    months.refresh_changed_months(orders.where(~arrived), orders.where(~arrived), customer, nation, scratch, scale=2)
    before = files(scratch)
    for _ in range(2):
        touched = months.refresh_changed_months(orders, orders.where(arrived), customer, nation, scratch, scale=2)
        names = {f"O_MONTH={m:%Y-%m}" if m else "O_MONTH=__HIVE_DEFAULT_PARTITION__" for m in touched}
        untouched = {p: at for p, at in before.items() if p.parent.name not in names}
        assert untouched.items() <= files(scratch).items()
        assert sorted(map(repr, months.stored_months(spark, scratch).collect())) == sorted(
            map(repr, jobs.build_orders(t).collect()))
    assert untouched or late == "true"
