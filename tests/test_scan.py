"""Typed scans: strict dates, required columns, stored types and name matching."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.functions.dates import parse_date
from martwright.operators import quality
from martwright.plans import jobs
from martwright.schemas import LINEITEM, ORDERS
from martwright.sources import scan as S
from martwright.sources.scan import SchemaMismatch, scan, table_location, typed
from oracle import data_dir


def _orders_rows():
    # Made-up orders with every kind of date text the raw data can hold.
    return [
        (1, 10, "F", 10.5, "2021-02-28", "1-URGENT", "c", 0, "x"),
        (2, 11, "O", 20.0, " 2021-03-01 ", "2-HIGH", "c", 0, "x"),
        (3, None, "P", None, "2021-02-30", None, None, None, None),
        (None, 12, "f", 1.0, "31.12.2022", "3-normal", "c", 0, "x"),
        (5, 12, "X", 2.0, "", "5-LOW", "c", 0, "x"),
        (5, 12, "X", 2.0, "", "5-LOW", "c", 0, "x"),
        (6, 13, None, 3.0, None, "5-LOW", "c", 0, "x"),
        (7, 13, "O", 4.0, "2021-13-01", "5-LOW", "c", 0, "x"),
        (8, 13, "O", 4.0, "0000-00-00", "5-LOW", "c", 0, "x"),
        (9, 13, "O", 4.0, "2021-1-5", "5-LOW", "c", 0, "x"),
    ]


ORDERS_DDL = ("O_ORDERKEY bigint, O_CUSTKEY bigint, O_ORDERSTATUS string, O_TOTALPRICE double, "
              "O_ORDERDATE string, O_ORDERPRIORITY string, O_CLERK string, O_SHIPPRIORITY int, "
              "O_COMMENT string")


def test_dates_are_strict_and_never_fail(spark):
    df = spark.createDataFrame(_orders_rows(), ORDERS_DDL)
    got = [r[0] for r in df.select(parse_date("O_ORDERDATE")).collect()]
    assert got == [dt.date(2021, 2, 28), dt.date(2021, 3, 1)] + [None] * 8


def test_scan_keeps_every_row_and_text(spark, scratch):
    spark.createDataFrame(_orders_rows(), ORDERS_DDL).write.parquet(f"{scratch}/raw_orders")
    df = scan(spark, scratch, "raw_orders")
    assert df.count() == 10
    assert [f.dataType for f in df.schema.fields][4] == T.DateType()
    assert sorted(r[0] for r in df.select("O_ORDERPRIORITY").distinct().collect() if r[0]) == [
        "1-URGENT", "2-HIGH", "3-normal", "5-LOW"]


def test_table_as_file_or_folder(spark, scratch):
    rows = spark.createDataFrame(_orders_rows(), ORDERS_DDL)
    rows.coalesce(1).write.parquet(f"{scratch}/a/raw_orders")
    assert table_location(spark, f"{scratch}/a", "raw_orders").endswith("/raw_orders")
    with pytest.raises(FileNotFoundError):
        table_location(spark, f"{scratch}/missing", "raw_orders")


def test_missing_required_column_fails_before_reading(spark):
    df = spark.createDataFrame(_orders_rows(), ORDERS_DDL).drop("O_TOTALPRICE")
    with pytest.raises(SchemaMismatch, match="O_TOTALPRICE is missing"):
        typed(df, ORDERS)


def test_mistyped_required_column_fails(spark):
    df = spark.createDataFrame(_orders_rows(), ORDERS_DDL).withColumn(
        "O_ORDERKEY", F.col("O_ORDERKEY").cast("string"))
    with pytest.raises(SchemaMismatch, match="O_ORDERKEY is stored as string"):
        typed(df, ORDERS)


def test_lower_case_names_narrow_ints_and_timestamp_dates(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4, 5, 1.0, 0.1, 0.0, "R", "O", dt.datetime(2021, 5, 6, 0, 0), None,
          dt.datetime(2021, 5, 9, 0, 0), "x", "AIR", "c")],
        "l_orderkey int, l_partkey int, l_suppkey int, l_linenumber int, l_quantity int, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz, l_commitdate string, l_receiptdate timestamp_ntz, "
        "l_shipinstruct string, l_shipmode string, l_comment string")
    out = typed(df, LINEITEM)
    assert out.columns == [c for c, _ in LINEITEM.columns]
    row = out.first()
    assert row["L_ORDERKEY"] == 1 and out.schema["L_ORDERKEY"].dataType == T.LongType()
    assert row["L_SHIPDATE"] == dt.date(2021, 5, 6) and row["L_RECEIPTDATE"] == dt.date(2021, 5, 9)


def test_absent_optional_column_reads_as_typed_null(spark):
    df = spark.createDataFrame(_orders_rows(), ORDERS_DDL).drop("O_CLERK", "O_COMMENT")
    out = typed(df, ORDERS)
    assert out.schema["O_CLERK"].dataType == T.StringType()
    assert out.where("O_CLERK is not null").count() == 0


def test_required_columns_report_flags_missing_columns(spark, scratch):
    from fixture_tables import DDL, ROWS
    from martwright.sources.scan import required_columns_report

    for name, rows in ROWS.items():
        df = spark.createDataFrame(rows, DDL[name])
        if name == "raw_part":
            df = df.drop("P_CONTAINER")
        if name == "raw_orders":
            df = df.withColumnRenamed("O_TOTALPRICE", "o_totalprice")
        if name != "raw_region":
            df.write.parquet(f"{scratch}/{name}")
    rows = {(r[0], r[1]): (r[2], r[3]) for r in required_columns_report(spark, scratch).collect()}
    assert len(rows) == 33
    assert rows[("raw_part", "P_CONTAINER")] == (False, None)
    assert rows[("raw_orders", "O_TOTALPRICE")] == (True, "double")
    assert rows[("raw_region", "R_NAME")] == (False, None)
    assert rows[("raw_lineitem", "L_SHIPDATE")] == (True, "string")
    with pytest.raises(SchemaMismatch, match="P_CONTAINER is missing"):
        scan(spark, scratch, "raw_part")


def test_required_column_full_of_nulls_is_not_a_failure(spark, scratch):
    from fixture_tables import DDL, ROWS

    df = spark.createDataFrame(ROWS["raw_part"], DDL["raw_part"]).withColumn("P_CONTAINER", F.lit(None))
    df.write.parquet(f"{scratch}/raw_part")
    out = scan(spark, scratch, "raw_part")
    assert out.schema["P_CONTAINER"].dataType == T.StringType()
    assert out.where("P_CONTAINER is not null").count() == 0 and out.count() == 2


def test_a_report_ignores_the_type_of_columns_it_does_not_use(spark, scratch):
    lines = S.read_stored(spark, data_dir("odd"), "raw_lineitem")
    lines.withColumn("L_QUANTITY", F.col("L_QUANTITY").cast("decimal(15,2)")).write.parquet(f"{scratch}/a/raw_lineitem")
    same = lambda df: sorted(repr(r) for r in df.collect())
    assert same(jobs.build_lineitems(jobs.Tables(spark, f"{scratch}/a"))) == same(
        jobs.build_lineitems(jobs.Tables(spark, data_dir("odd"))))
    lines.withColumn("L_TAX", F.lit("much")).write.parquet(f"{scratch}/b/raw_lineitem")
    with pytest.raises(S.SchemaMismatch, match="L_TAX"):
        jobs.build_lineitems(jobs.Tables(spark, f"{scratch}/b"))


def test_rows_that_differ_in_where_a_null_stands_are_no_repeats(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, None, None), (None, "a", "a")]
    got = quality.key_profile(spark.createDataFrame(rows, "k long, x string, y string"), "t", "k").first()
    assert (got.rows, got.null_keys, got.distinct_keys, got.repeated_keys, got.repeated_rows) == (5, 1, 2, 1, 1)
