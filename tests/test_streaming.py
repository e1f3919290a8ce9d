"""Tables kept current over arriving files equal the batch results, across restarts and failures."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.plans import jobs, publish
from martwright.sqlfiles import sql_text
from martwright.streaming import activity, reports, upkeep
from oracle import compare, data_dir


@pytest.fixture
def database(spark, scratch):
    name = jobs.run_database("streams")
    publish.ensure_database(spark, name, f"{scratch}/database")
    return name


def split(df, folder, files):
    df.repartition(files).write.parquet(folder)
    return sorted(Path(folder).glob("part-*.parquet"))


def deliver(files, inbox):
    Path(inbox).mkdir(parents=True, exist_ok=True)
    for f in files:
        shutil.copy(f, Path(inbox) / f.name)


def bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("table", ["lineitems", "orders", "parts"])
def test_report_streams_equal_the_batch_reports_after_restarts_and_a_failure(spark, scratch, database, monkeypatch, table):
    root = data_dir("odd")
    t = jobs.Tables(spark, root)
    raw, fixed, start, expected = {
        "lineitems": ("raw_lineitem", (), reports.start_lineitems_stream, jobs.build_lineitems),
        "orders": ("raw_orders", (t["raw_customer"], t["raw_nation"]), reports.start_orders_stream, jobs.build_orders),
        "parts": ("raw_partsupp", (t["raw_part"], t["raw_supplier"], t["raw_nation"]), reports.start_parts_stream, jobs.build_parts),
    }[table]
    files = split(jobs.S.read_stored(spark, root, raw), f"{scratch}/staging", 4)
    inbox, store = f"{scratch}/in box", f"{scratch}/store"
    run = lambda: start(spark, inbox, *fixed, store, database, max_files=1, available_now=True).awaitTermination()
    deliver(files[:2], inbox)
    run()
    before = bag(spark.table(f"{database}.{table}"))
    deliver(files[2:3], inbox)

    def fails(*_):
        raise RuntimeError("made-up failure after a batch was stored")

    with monkeypatch.context() as broken:
        broken.setattr(upkeep, "switch_table", fails)
        with pytest.raises(Exception, match="made-up failure"):
            run()
    assert bag(spark.table(f"{database}.{table}")) == before  # readers keep the last complete report
    deliver(files[3:], inbox)
    run()
    run()
    assert bag(spark.table(f"{database}.{table}")) == bag(expected(t))


def test_file_without_a_required_column_stops_the_stream(spark, scratch, database):
    lines = jobs.S.read_stored(spark, data_dir("odd"), "raw_lineitem")
    lines.drop("L_EXTENDEDPRICE").coalesce(1).write.parquet(f"{scratch}/inbox")
    with pytest.raises(Exception, match="L_EXTENDEDPRICE is missing"):
        reports.start_lineitems_stream(spark, f"{scratch}/inbox", f"{scratch}/store", database, available_now=True)


def test_stream_reads_dates_stored_as_dates(spark, scratch, database):
    jobs.S.scan_lineitem(spark, data_dir("odd")).coalesce(2).write.parquet(f"{scratch}/inbox")
    reports.start_lineitems_stream(spark, f"{scratch}/inbox", f"{scratch}/store", database, available_now=True).awaitTermination()
    assert bag(spark.table(f"{database}.lineitems")) == bag(jobs.build_lineitems(jobs.Tables(spark, data_dir("odd"))))


def sessions_by_hand(events):
    found, by_user = [], {}
    for event, user, ts in {(e.event_id, e.user_id, e.ts) for e in events if e.user_id is not None and e.ts is not None}:
        by_user.setdefault(user, []).append(ts)
    for user, times in by_user.items():
        run = []
        for ts in sorted(times):
            if run and ts - run[-1] > timedelta(minutes=30):
                found.append((user, run[0], run[-1], len(run)))
                run = []
            run.append(ts)
        found.append((user, run[0], run[-1], len(run)))
    return sorted(found)


def test_sessions_take_late_and_repeated_events(spark, scratch, database):
    events = spark.read.parquet(f"{data_dir('odd')}/events.parquet").select(*activity.EVENTS.fieldNames())
    exact = [(9_000_000 + k, f"2024-03-01 {t}", 777_777, "view", None, None) for k, t in enumerate(
        ["10:00:00", "10:30:00", "11:00:00.000001", "11:45:00", "11:29:00", "11:29:00", "23:50:00"])]  # gaps around the limit
    made_up = spark.createDataFrame([*exact, exact[0]], "event_id long, ts string, user_id long, event_type string, value double, props string")
    events = events.union(made_up.withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    files = split(events, f"{scratch}/staging", 5)
    inbox, store = f"{scratch}/inbox", f"{scratch}/store"
    for part in (files[3:], [*files[:1], files[4]], files[1:3]):
        deliver(part, inbox)
        activity.start_sessions_stream(spark, inbox, store, database, max_files=2, available_now=True).awaitTermination()
    assert sorted(map(tuple, spark.table(f"{database}.sessions").collect())) == sessions_by_hand(events.collect())


def test_orders_without_lines_are_reported_whatever_comes_first(spark, scratch, database):
    root = data_dir("odd")
    orders = split(jobs.S.read_stored(spark, root, "raw_orders"), f"{scratch}/orders", 3)
    lines = split(jobs.S.read_stored(spark, root, "raw_lineitem"), f"{scratch}/lines", 3)
    run = lambda: activity.start_unshipped_stream(
        spark, f"{scratch}/in/orders", f"{scratch}/in/lines", f"{scratch}/store", database, max_files=1, available_now=True).awaitTermination()
    deliver(orders[:2], f"{scratch}/in/orders")
    deliver(lines[:1], f"{scratch}/in/lines")
    run()
    early = spark.table(f"{database}.unshipped").count()
    deliver(lines[1:], f"{scratch}/in/lines")
    deliver(orders[2:], f"{scratch}/in/orders")
    run()
    found = spark.table(f"{database}.unshipped")
    assert compare(found, root, sql_text("martwright.streaming", "orders_without_lines")) != early
