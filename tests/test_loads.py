"""Clean loads of orders and lines, and supplier changes in any order and portions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fixture_tables import DDL, write_tables
from martwright.plans import jobs, order_load, publish, supplier_changes
from martwright.schemas import LINEITEM, ORDERS, SUPPLIER_LOG
from oracle import data_dir


def test_every_row_is_stored_once_and_whole(spark, scratch):
    root = data_dir("odd")
    jobs.clean_order_load(spark, root, f"{scratch}/load")
    for table in (ORDERS, LINEITEM):
        raw = jobs.S.scan(spark, root, table.name, parse_dates=False)
        clean, rejected = order_load.clean(spark, f"{scratch}/load", table), order_load.rejected(spark, f"{scratch}/load", table)
        delivered = rejected.select(*(F.col(f"{c}_TEXT").alias(c) if c in table.date_columns else c for c in raw.columns))
        assert delivered.exceptAll(raw).count() == 0
        assert clean.count() + rejected.count() == raw.count()
        key = list(order_load.KEYS[table.name])
        assert clean.count() == clean.dropna(subset=key).select(*key).distinct().count()
        assert all(clean.schema[c].dataType.typeName() == "date" for c in table.date_columns)
    lines, orders = (order_load.clean(spark, f"{scratch}/load", t) for t in (LINEITEM, ORDERS))
    assert lines.join(orders, lines.L_ORDERKEY == orders.O_ORDERKEY, "left_anti").count() == 0


def test_first_reason_counts(spark, scratch):
    # Orders made up for the test: each key shows one outcome.
    order = lambda key, date, buyer=1: (key, buyer, "F", 1.0, date, "p", "c", 0, None)
    orders = [order(None, "bad"), order(1, "2021-01-05"), order(1, "2021-01-05"), order(2, "bad"), order(2, "bad"),
              order(3, "2021-01-05"), order(3, "2021-01-05", None), order(3, "2021-01-05"), order(4, None), order(5, " 2021-01-05 ")]
    write_tables(spark, f"{scratch}/raw")
    spark.createDataFrame(orders, DDL["raw_orders"]).repartition(4).write.parquet(f"{scratch}/orders/raw_orders")
    rows = jobs.S.scan(spark, f"{scratch}/orders", "raw_orders", parse_dates=False)
    lines = jobs.S.scan(spark, f"{scratch}/raw", "raw_lineitem", parse_dates=False)
    counts = {(r[0], r[1]): r[2] for r in order_load.clean_order_load(rows, lines, f"{scratch}/load").collect()}
    assert {reason: n for (table, reason), n in counts.items() if table == "raw_orders"} == {
        "no_key": 1, "conflict": 3, "repeat": 2, "bad_date": 1, "accepted": 3}
    assert {reason: n for (table, reason), n in counts.items() if table == "raw_lineitem"} == {
        "no_key": 1, "repeat": 1, "bad_date": 1, "no_order": 2}
    clean = {r.O_ORDERKEY: r.O_ORDERDATE for r in order_load.clean(spark, f"{scratch}/load", ORDERS).collect()}
    assert clean == {1: dt.date(2021, 1, 5), 4: None, 5: dt.date(2021, 1, 5)}


def suppliers(spark, database):
    return sorted(map(repr, supplier_changes.current_suppliers(spark, database).collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_portions_in_any_order_give_the_same_suppliers(spark, scratch, seed):
    log = jobs.S.scan(spark, data_dir("odd"), "raw_supplier_log", parse_dates=False)
    database = jobs.run_database("suppliers")
    whole = sorted(map(repr, jobs.apply_supplier_changes(spark, data_dir("odd")).collect()))
    publish.ensure_database(spark, database, f"{scratch}/db")
    portions = [log.where(F.pmod(F.hash("SL_RECORDNO"), F.lit(3)) == k) for k in (0, 1, 2, 1)]
    random.Random(seed).shuffle(portions)
    for portion in portions:
        supplier_changes.apply_changes(portion, scratch, database)
    assert suppliers(spark, database) == whole
    aside = log.where("S_SUPPKEY is null or SL_VERSION is null")
    assert sorted(map(repr, supplier_changes.set_aside(spark, database).collect())) == sorted(map(repr, aside.collect()))


def test_a_late_change_does_not_bring_a_deleted_supplier_back(spark, scratch):
    database = jobs.run_database("suppliers")
    publish.ensure_database(spark, database, f"{scratch}/db")
    schema = ", ".join(f"{c} {kind.simpleString()}" for c, kind in SUPPLIER_LOG.columns)
    change = lambda record, version, kind, key, name: (record, "2024-01-01", version, kind, key, name, None, None, None, None, None)
    steps = [([change(5, 2, "D", 1, None), change(1, 1, "I", 2, "b")], {2: "b"}), ([change(6, 1, "I", 1, "a")], {2: "b"}),
             ([change(7, 3, "I", 1, "again"), change(8, 1, "U", 2, None)], {1: "again", 2: None}), ([], {1: "again", 2: None})]
    for rows, wanted in steps:
        supplier_changes.apply_changes(spark.createDataFrame(rows, schema), scratch, database)
        assert {r.S_SUPPKEY: r.S_NAME for r in supplier_changes.current_suppliers(spark, database).collect()} == wanted
