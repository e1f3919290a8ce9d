"""Exact money measures against exact decimal arithmetic; category counts; medians."""

import random
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pytest
from pyspark.sql import functions as F

from martwright.functions import measures as M
from martwright.functions.measures import category_counts, key_count, median as median_of
from martwright.functions.measures import money_mean, money_sum


def _groups():
    rng = random.Random(7)
    rows = []
    for g in range(40):
        for _ in range(rng.randint(1, 60)):
            cents = rng.randint(-99999, 999999)
            value = None if rng.random() < 0.05 else float(Decimal(cents) / 100)
            rows.append((g, value))
    rows.append((99, None))  # a group without any value
    return rows


def test_exact_sum_and_mean_equal_decimal_arithmetic(spark):
    rows = _groups()
    df = spark.createDataFrame(rows, "g int, x double").repartition(5)
    got = {r["g"]: (r["s"], r["m"]) for r in df.groupBy("g").agg(
        money_sum("x", 2).alias("s"), money_mean("x", 2).alias("m")).collect()}
    for g in {r[0] for r in rows}:
        values = [Fraction(Decimal(str(v))) for gg, v in rows if gg == g and v is not None]
        if not values:
            assert got[g] == (None, None)
            continue
        assert got[g][0] == float(sum(values))
        assert got[g][1] == float(sum(values) / len(values))


def test_exact_sum_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_groups(), "g int, x double")
    a = df.repartition(1).groupBy("g").agg(money_sum("x", 2).alias("s")).collect()
    b = df.repartition(13).groupBy("g").agg(money_sum("x", 2).alias("s")).collect()
    assert sorted(a) == sorted(b)


def test_median_is_midpoint_for_even_counts(spark):
    rows = _groups()
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(median_of("x").alias("m")).collect()}
    for g in {r[0] for r in rows}:
        values = [v for gg, v in rows if gg == g and v is not None]
        if values:
            assert abs(got[g] - median(values)) <= 1e-9 * max(1.0, abs(median(values)))
        else:
            assert got[g] is None


def test_category_counts_match_exact_text(spark):
    # Made-up return flags, including case and spacing variants that must not count.
    df = spark.createDataFrame([("A",), ("a",), (" A",), ("R",), (None,), ("X",), ("N",), ("N",)], "f string")
    row = df.agg(*category_counts("f", ["A", "R", "N"], ["a", "r", "n"])).first()
    assert (row["a"], row["r"], row["n"]) == (1, 1, 2)


def test_key_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    row = df.agg(key_count("k").alias("plain"), key_count("k", True).alias("distinct"),
                 key_count("k", "approx").alias("approx")).first()
    assert (row["plain"], row["distinct"], row["approx"]) == (3, 2, 2)


def test_empty_input_gives_null_measures(spark):
    df = spark.createDataFrame([], "x double")
    row = df.agg(money_sum("x", 2).alias("s"), money_mean("x", 2).alias("m"),
                 F.count("x").alias("n")).first()
    assert (row["s"], row["m"], row["n"]) == (None, None, 0)


def test_exact_sums_do_not_overflow_past_64_bits(spark):
    # Made-up amounts: 2000 whole amounts near 9 * 10^13, each exact in cents as a double,
    # add up to more than 2^63 cents in one group.
    values = [float(9 * 10**13 + i) for i in range(2000)] + [-1e13, None]
    df = spark.createDataFrame([(1, v) for v in values], "g int, x double").repartition(7)
    row = df.groupBy("g").agg(money_sum("x", 2).alias("s"), money_mean("x", 2).alias("m")).first()
    exact = [Fraction(v) for v in values if v is not None]
    assert sum(exact) * 100 > 2**63
    # Beyond 2^53 cents the exact total is rounded to a double before the division by 100.
    assert abs(row["s"] - float(sum(exact))) <= 1e-15 * float(sum(exact))
    assert abs(row["m"] - float(sum(exact) / len(exact))) <= 1e-15 * float(sum(exact) / len(exact))


def test_part_sums_merge_like_one_sum(spark):
    from martwright.functions.measures import merge_total_parts, money_from_parts, money_total_parts

    rows = _groups()
    df = spark.createDataFrame(rows, "g int, x double")
    partial = df.repartition(5).groupBy("g", (F.spark_partition_id()).alias("p")).agg(
        *money_total_parts("x", 2, "t"))
    merged = partial.groupBy("g").agg(*merge_total_parts("t", 2)).select(
        "g", money_from_parts("t", 2).alias("s"))
    direct = df.groupBy("g").agg(money_sum("x", 2).alias("s"))
    assert sorted(merged.collect()) == sorted(direct.collect())


def test_further_decimals_and_odd_values_are_not_lost(spark):
    cases = {"rate": [0.045] * 3, "price": [1.005] * 3, "nan": [1.0, float("nan")], "huge": [1e19, 1e19], "mixed": [0.25, 0.125, None]}
    df = spark.createDataFrame([(k, v) for k, values in cases.items() for v in values], "k string, v double")
    parts = df.groupBy("k").agg(*M.money_total_parts("v", 2, "t"), F.count("v").alias("n"))
    direct = df.groupBy("k").agg(M.money_sum("v", 2).alias("total"), M.money_mean("v", 2).alias("mean"))
    merged = parts.select("k", M.money_from_parts("t", 2).alias("total"), M.mean_from_money_parts("t", "n", 2).alias("mean"))
    for result in (direct, merged):
        got = {r["k"]: (r["total"], r["mean"]) for r in result.collect()}
        for k, values in cases.items():
            known = [v for v in values if v is not None]
            assert got[k] == pytest.approx((sum(known), sum(known) / len(known)), rel=1e-12, nan_ok=True)
