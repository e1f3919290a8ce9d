"""Profiles, joined views and breakdowns of the small hand-made tables, with rows worked out by hand."""

import datetime as dt

import pytest

from fixture_tables import write_tables
from martwright.operators.customers import current_customers, customer_history
from martwright.plans import jobs

JAN, FEB = "2021-01", "2021-02"

# Job: the columns to compare (None: all) and their rows.
EXPECTED = {
    "orders_enriched": (["O_ORDERKEY", "C_ACCTBAL", "N_NAME"], [
        (10, 100.10, "BRAZIL"), (10, 300.30, "BRAZIL"), (11, None, None), (12, None, None), (None, -50.0, "FRANCE")]),
    "customers_enriched": (["C_CUSTKEY", "N_NAME", "R_NAME"], [
        (1, "BRAZIL", "AMERICA"), (1, "BRAZIL", "AMERICA"), (2, "FRANCE", "EUROPE"), (3, "ATLANTIS", None),
        (4, None, None), (None, "BRAZIL", "AMERICA")]),
    "suppliers_enriched": (["S_SUPPKEY", "S_ACCTBAL", "N_NAME", "R_NAME"], [
        (7, 10.0, "BRAZIL", "AMERICA"), (7, 20.0, "BRAZIL", "AMERICA")]),
    "offers_enriched": (["P_PARTKEY", "PS_SUPPKEY", "PS_SUPPLYCOST", "N_NAME"], [
        (1, 7, 2.0, "BRAZIL"), (1, 7, 2.0, "BRAZIL"), (1, 8, 4.0, "ATLANTIS"), (2, 7, None, "BRAZIL"),
        (2, 7, None, "BRAZIL")]),
    "lineitem_delivery": (["L_ORDERKEY", "delivery_days"], [(10, 3), (10, -1), (10, -1), (11, None), (None, 4)]),
    "bad_dates": (None, [
        ("raw_lineitem", "L_SHIPDATE", 5, 0, 1, 0), ("raw_lineitem", "L_COMMITDATE", 5, 2, 0, 0),
        ("raw_lineitem", "L_RECEIPTDATE", 5, 0, 0, 0), ("raw_orders", "O_ORDERDATE", 4, 0, 1, 1)]),
    "orphan_references": (["child_column", "rows", "null_rows", "orphan_rows"], [
        ("raw_lineitem.L_ORDERKEY", 5, 1, 0), ("raw_lineitem.L_PARTKEY", 5, 0, 0), ("raw_lineitem.L_SUPPKEY", 5, 0, 0),
        ("raw_orders.O_CUSTKEY", 4, 1, 0), ("raw_customer.C_NATIONKEY", 6, 0, 1),
        ("raw_supplier.S_NATIONKEY", 4, 1, 0), ("raw_nation.N_REGIONKEY", 3, 0, 1),
        ("raw_partsupp.PS_PARTKEY", 4, 0, 1), ("raw_partsupp.PS_SUPPKEY", 4, 0, 0)]),
    "repeated_keys": (["table_name", "rows", "null_keys", "distinct_keys", "repeated_keys", "repeated_rows"], [
        ("raw_lineitem", 5, 1, 2, 1, 1), ("raw_orders", 4, 1, 3, 0, 0), ("raw_customer", 6, 1, 4, 1, 0),
        ("raw_supplier", 4, 0, 3, 1, 0), ("raw_part", 2, 0, 2, 0, 0), ("raw_partsupp", 4, 0, 3, 1, 0),
        ("raw_nation", 3, 0, 3, 0, 0), ("raw_region", 2, 0, 2, 0, 0)]),
    "delivery_days_by_month": (None, [
        (JAN, "AIR", 3, 3, 1 / 3, -1, 3), (JAN, "SHIP", 1, 1, 4.0, 4, 4), (None, "SHIP", 1, 0, None, None, None)]),
    "return_flags_by_month": (["receipt_month", "lines", "A_lines", "R_lines", "N_lines", "other_lines"], [
        (JAN, 4, 1, 0, 1, 2), (FEB, 1, 0, 1, 0, 0)]),
    "orders_by_region_month": (None, [
        (JAN, "AMERICA", 2, 200.0), (JAN, None, 1, 50.0), (FEB, None, 1, 25.0), (None, "EUROPE", 0, 10.0)]),
    "late_lines_by_month": (None, [
        (JAN, "AIR", 3, 3, 1, 1 / 3), (JAN, "SHIP", 1, 0, 0, None), (None, "SHIP", 1, 0, 0, None)]),
    "lines_by_supplier_nation": (None, [
        ("BRAZIL", JAN, 6, 100.0), ("ATLANTIS", None, 1, None), ("ATLANTIS", JAN, 1, 5.0)]),
    "delivery_by_supplier_nation": (None, [
        ("BRAZIL", JAN, 6, 6, 1 / 3, 6, 2), ("ATLANTIS", None, 1, 0, None, 0, 0), ("ATLANTIS", JAN, 1, 1, 4.0, 0, 0)]),
    "orders_per_customer": (["O_CUSTKEY", "orders_count", "sum_order_price", "first_order_date"], [
        (1, 1, 100.0, dt.date(2021, 1, 5)), (4, 1, 50.0, dt.date(2021, 1, 31)), (2, 0, 10.0, None)]),
    "lines_per_supplier": (None, [(7, 3, 50.0, 1, 2), (8, 2, 5.0, 1, 1)]),
    "offers_per_supplier": (None, [(7, 3, 3, 1.5, 1.0, 2.0, 160), (8, 1, 1, 4.0, 4.0, 4.0, 100)]),
    "buyer_retention": (None, [(JAN, 0, 2, 2, 1.0)]),
    "cheapest_suppliers": (None, [(1, "AMERICA", "BRAZIL", 7, 2.0)]),
    "revenue_by_nation_pair": (None, [
        (JAN, "BRAZIL", "BRAZIL", 3, 45.5), (JAN, "ATLANTIS", None, 1, None), (None, "ATLANTIS", None, 1, 5.0)]),
    "reports_reconcile": (None, [
        ("lineitems_report", "raw_lineitem", 5, 4, 1, 0, 55.0, 50.0),
        ("orders_report", "raw_orders", 4, 4, 1, 1, 185.0, 285.0),
        ("customers_report", "raw_customer", 6, 5, 1, 0, None, None),
        ("suppliers_report", "raw_supplier", 4, 2, 2, 0, None, None),
        ("parts_report", "raw_partsupp", 4, 5, 1, 2, None, None)]),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")))


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rows(spark, tables, name):
    columns, rows = EXPECTED[name]
    found = getattr(jobs, name)(spark, tables)
    found = found.select(*columns) if columns else found
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, rows))


LOG = "CL_RECORDNO long, CL_LOADDATE date, C_CUSTKEY long, C_NATIONKEY long, C_MKTSEGMENT string, C_ACCTBAL double"


def _day(n):
    return dt.date(2021, 1, n)


@pytest.mark.parametrize("stretch", [1, 2, 3, 1000])
def test_history_does_not_depend_on_how_records_are_cut(spark, stretch):
    log = spark.createDataFrame([
        (1, _day(1), 5, 1, None, 1.0), (2, _day(2), 5, 1, None, 2.0), (3, None, 5, None, None, 3.0),
        (5, _day(5), 5, None, "", 4.0), (6, _day(6), 5, 1, None, 5.0), (7, _day(7), 5, 1, None, None),
        (4, _day(4), 6, 1, "A", 1.0), (8, _day(8), None, 1, "A", 1.0)], LOG)
    assert sorted(map(tuple, customer_history(log, stretch).collect())) == [
        (5, 1, 1, None, _day(1), None, False, 2), (5, 3, None, None, None, _day(5), False, 1),
        (5, 5, None, "", _day(5), _day(6), False, 1), (5, 6, 1, None, _day(6), None, True, 2),
        (6, 4, 1, "A", _day(4), None, True, 1)]
    assert sorted(map(tuple, current_customers(log).collect())) == [(5, 1, None, None), (6, 1, 1.0, "A")]
    assert customer_history(log.limit(0), stretch).count() == 0
