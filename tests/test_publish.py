"""Storing and publishing: overwrite, refusal of bad schemas and managed tables, independent refresh."""

import contextlib
import io
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fixture_tables import write_tables
from martwright.plans import jobs, publish
from martwright.schemas import REPORT_SCHEMAS
from oracle import data_dir


@pytest.fixture(scope="module")
def raw_root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("raw")))


def test_overwrite_replaces_whole_folder(spark, scratch, raw_root):
    folder = f"{scratch}/orders_report"
    t = jobs.Tables(spark, raw_root)
    publish.write_report(jobs.build_lineitems(t).union(jobs.build_lineitems(t)), folder)
    first = jobs.write_orders_report(spark, raw_root, folder).collect()
    second = jobs.write_orders_report(spark, raw_root, folder).collect()
    expected = jobs.build_orders(t).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second)) == sorted(map(repr, expected))
    assert spark.read.parquet(folder).schema == REPORT_SCHEMAS["orders"]


def test_publish_drop_and_files_kept(spark, scratch, raw_root):
    database = "publish_test_db"
    publish.ensure_database(spark, database, f"{scratch}/db")
    table = jobs.orders_report(spark, raw_root, scratch, database, preview=False)
    assert table.count() == 4
    assert spark.table(f"{database}.orders").schema == REPORT_SCHEMAS["orders"]
    state = jobs.unpublish_orders(spark, database, f"{scratch}/orders_report").first()
    assert (state["table_name"], state["table_exists"], state["stored_rows"]) == ("orders", False, 4)
    assert publish.unpublish_report(spark, database, "orders") is False


def test_publish_refuses_wrong_stored_schema(spark, scratch):
    folder = f"{scratch}/bad"
    spark.range(3).select(F.col("id").alias("L_ORDERKEY"), F.lit(1).alias("count")).write.parquet(folder)
    publish.ensure_database(spark, "refuse_db", f"{scratch}/db")
    with pytest.raises(publish.PublishRefused, match="count is stored as int"):
        publish.publish_named(spark, "refuse_db", "lineitems", folder)
    assert not publish.table_exists(spark, "refuse_db", "lineitems")


def test_managed_table_is_not_dropped(spark, scratch):
    publish.ensure_database(spark, "managed_db", f"{scratch}/managed")
    spark.range(2).write.saveAsTable("managed_db.orders")
    with pytest.raises(publish.PublishRefused, match="owns its files"):
        publish.unpublish_report(spark, "managed_db", "orders")
    assert spark.table("managed_db.orders").count() == 2


def test_refresh_publishes_the_rest_when_one_report_fails(spark, scratch, raw_root):
    database = "refresh_fail_db"
    publish.ensure_database(spark, database, f"{scratch}/db")
    specs = jobs.report_specs(jobs.Tables(spark, raw_root))

    def broken():
        raise ValueError("made-up failure")

    specs["orders"] = publish.ReportSpec("orders", broken, specs["orders"].sort_keys)
    with pytest.raises(publish.RefreshFailed, match="orders"):
        publish.refresh_reports(spark, specs, scratch, database, preview=False)
    for table in ("lineitems", "customers", "suppliers", "parts"):
        assert publish.table_exists(spark, database, table)
    assert not publish.table_exists(spark, database, "orders")


def test_refresh_twice_gives_the_same_tables(spark, scratch, raw_root):
    database = "refresh_twice_db"
    with contextlib.redirect_stdout(io.StringIO()) as out:
        first = {r[0]: r[1] for r in jobs.refresh_reports(spark, raw_root, scratch, database).collect()}
    assert "L_ORDERKEY" in out.getvalue()
    second = {r[0]: r[1] for r in jobs.refresh_reports(spark, raw_root, scratch, database,
                                                       preview=False).collect()}
    assert first == second == {"lineitems": 2, "orders": 4, "customers": 4, "suppliers": 1, "parts": 3}


def test_refresh_after_a_stopped_run_leaves_a_clean_state(spark, scratch, raw_root):
    database = "restart_db"
    publish.ensure_database(spark, database, f"{scratch}/db")
    t = jobs.Tables(spark, raw_root)
    # The remains of a stopped run: another report's rows where the line report belongs,
    # unfinished task output in the parts folder, and a stale customers table definition.
    publish.write_report(jobs.build_orders(t, order=False), f"{scratch}/lineitems_report")
    publish.write_report(jobs.build_suppliers(t, order=False), f"{scratch}/parts_report")
    spark.createDataFrame([("unfinished",)], "v string").write.text(f"{scratch}/parts_report/_temporary/0")
    publish.write_report(jobs.build_suppliers(t, order=False), f"{scratch}/old")
    spark.sql(f"CREATE TABLE {database}.customers (R_NAME string) USING parquet LOCATION '{scratch}/old'")
    counts = {r[0]: r[1] for r in jobs.refresh_reports(spark, raw_root, scratch, database,
                                                       preview=False).collect()}
    assert counts == {"lineitems": 2, "orders": 4, "customers": 4, "suppliers": 1, "parts": 3}
    for table in ("lineitems", "orders", "customers", "suppliers", "parts"):
        assert spark.table(f"{database}.{table}").schema == REPORT_SCHEMAS[table]
    expected = sorted(map(repr, jobs.build_parts(t).collect()))
    assert sorted(map(repr, spark.table(f"{database}.parts").collect())) == expected


def test_refresh_over_empty_tables_publishes_empty_reports(spark, scratch):
    from fixture_tables import DDL

    root = f"{scratch}/raw"
    for name, ddl in DDL.items():
        spark.createDataFrame([], ddl).write.parquet(f"{root}/{name}.parquet")
    counts = {r[0]: r[1] for r in jobs.refresh_reports(spark, root, f"{scratch}/marts", "empty_db",
                                                       preview=False).collect()}
    assert counts == {"lineitems": 0, "orders": 0, "customers": 0, "suppliers": 0, "parts": 0}
    assert spark.table("empty_db.orders").schema == REPORT_SCHEMAS["orders"]
    assert [r["rows"] for r in jobs.bad_dates(spark, root).collect()] == [0, 0, 0, 0]


def test_preview_rows_equal_a_full_sort(spark, scratch):
    from oracle import data_dir

    t = jobs.Tables(spark, data_dir("odd"))
    folder = f"{scratch}/lineitems_report"
    publish.write_report(jobs.report_specs(t)["lineitems"].build(), folder)
    stored = spark.read.parquet(folder)
    fast = publish.preview_rows(stored, ("L_ORDERKEY",), 100).collect()
    full = stored.orderBy("L_ORDERKEY").limit(100).collect()
    assert fast == full
    orders = jobs.build_orders(t, order=False)
    keys = ("N_NAME", "O_ORDERPRIORITY", "O_MONTH")
    assert publish.preview_rows(orders, keys, 7).collect() == orders.orderBy(
        *[F.col(k).asc_nulls_first() for k in keys]).limit(7).collect()
    # Made-up rows with a null key, which sorts first.
    few = spark.createDataFrame([(None, 1), (5, 2), (3, 3)], "k long, v int")
    assert [r["k"] for r in publish.preview_rows(few, ("k",), 2).collect()] == [None, 3]


def test_publish_into_folders_with_quotes_in_their_names(spark, scratch, raw_root):
    target = f"{scratch}/it's a folder"
    table = jobs.orders_report(spark, raw_root, target, "quoted_db", preview=False)
    assert table.count() == 4
    assert spark.read.parquet(f"{target}/orders_report").count() == 4


def test_publishing_stored_reports_leaves_their_files_alone(spark, scratch):
    database = jobs.run_database("stored")
    publish.ensure_database(spark, database, f"{scratch}/db")
    specs = jobs.report_specs(jobs.Tables(spark, data_dir("odd")))
    for spec in specs.values():
        publish.write_report(spec.build(), f"{scratch}/{spec.folder}")
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(scratch).glob("*_report/*")}
    before = files()
    for _ in range(2):
        rows = {r.table_name: r.row_count for r in jobs.publish_reports(spark, scratch, database).collect()}
        assert rows == {t: spark.read.parquet(f"{scratch}/{s.folder}").count() for t, s in specs.items()}
    assert jobs.publish_orders(spark, f"{scratch}/orders_report", database).count() == rows["orders"]
    assert files() == before
    publish.write_report(spark.range(3), f"{scratch}/parts_report")
    with pytest.raises(publish.RefreshFailed, match="parts"):
        jobs.publish_reports(spark, scratch, database)
    assert spark.table(f"{database}.suppliers").count() == rows["suppliers"]
