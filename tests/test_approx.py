"""Sketch-based medians and distinct counts stay within their stated bands (checked by brute force)."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martwright.operators import periods
from martwright.plans import jobs
from oracle import data_dir


def _band_ok(value, values):
    xs = sorted(values)
    n = len(xs)
    if n == 0:
        return value is None
    slack = 0.01 * n + 1
    return any(x == value and abs((r + 1) - n / 2) <= slack for r, x in enumerate(xs))


def _group_values(df, keys, value):
    groups = defaultdict(list)
    for r in df.select(*keys, value).collect():
        if r[value] is not None:
            groups[tuple(r[k] for k in keys)].append(r[value])
    return groups


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_median_customers(spark, folder):
    root = data_dir(folder)
    keys = ("R_NAME", "N_NAME", "C_MKTSEGMENT")
    values = _group_values(jobs.customers_enriched(spark, root), keys, "C_ACCTBAL")
    approx = jobs.customers_report_approx_median(spark, root).collect()
    exact = {tuple(r[k] for k in keys): r for r in jobs.customers_report(spark, root, preview=False).collect()}
    assert len(approx) == len(exact)
    for r in approx:
        key = tuple(r[k] for k in keys)
        assert _band_ok(r["mean_acctbal"], values.get(key, [])), key
        assert r["avg_acctbal"] == exact[key]["avg_acctbal"]


def test_approx_median_suppliers_and_parts(spark):
    root = data_dir("odd")
    sup = _group_values(jobs.suppliers_enriched(spark, root), ("R_NAME", "N_NAME"), "S_ACCTBAL")
    for r in jobs.suppliers_report_approx_median(spark, root).collect():
        assert _band_ok(r["mean_acctbal"], sup.get((r["R_NAME"], r["N_NAME"]), []))
    offers = jobs.offers_enriched(spark, root)
    keys = ("N_NAME", "P_TYPE", "P_CONTAINER")
    price = _group_values(offers, keys, "P_RETAILPRICE")
    cost = _group_values(offers, keys, "PS_SUPPLYCOST")
    for r in jobs.parts_report_approx_median(spark, root).collect():
        key = tuple(r[k] for k in keys)
        assert _band_ok(r["mean_retailprice"], price.get(key, []))
        assert _band_ok(r["mean_supplycost"], cost.get(key, []))


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approx_distinct_customers(spark, folder):
    root = data_dir(folder)
    keys = ("R_NAME", "N_NAME", "C_MKTSEGMENT")
    exact = {tuple(r[k] for k in keys): r["unique_customers_count"]
             for r in jobs.customers_report_distinct(spark, root).collect()}
    for r in jobs.customers_report_approx_distinct(spark, root).collect():
        truth = exact[tuple(r[k] for k in keys)]
        assert abs(r["unique_customers_count"] - truth) <= math.ceil(0.05 * truth)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_buyers_of_any_period_stay_within_five_percent(spark, folder):
    days = defaultdict(list)
    for r in jobs.scan_orders(spark, data_dir(folder)).select("O_CUSTKEY", "O_ORDERDATE").collect():
        if r.O_CUSTKEY is not None and r.O_ORDERDATE is not None:
            days[f"{r.O_ORDERDATE:%Y-%m}"].append(r.O_CUSTKEY)
    got = {(r.from_month, r.to_month): r for r in jobs.buyers_in_any_period(spark, data_dir(folder)).collect()}
    months = sorted(days)
    assert len(got) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        buyers, orders = set(), 0
        for last in months[i:]:
            buyers |= set(days[last])
            orders += len(days[last])
            assert got[first, last].orders == orders
            assert abs(got[first, last].buyers - len(buyers)) <= 0.05 * len(buyers)


def test_a_new_range_is_answered_from_the_summaries_alone(spark):
    rows = [(k % 50, f"2021-0{1 + k % 3}-05") for k in range(300)] + [(None, "2021-01-01"), (1, None)]
    orders = spark.createDataFrame(rows, "O_CUSTKEY long, O_ORDERDATE string").withColumn("O_ORDERDATE", F.to_date("O_ORDERDATE"))
    summaries = periods.monthly_buyers(orders)
    for first, last, want in (("2021-01", "2021-02", (200, 50)), ("2021-03", "2021-09", (100, 50)), ("2022-01", "2022-02", (0, 0))):
        got = periods.buyers_between(summaries, first, last).first()
        assert (got.orders, round(got.buyers)) == want
