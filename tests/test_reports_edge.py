"""The reports on a hand-made set of raw tables, checked against values worked out by hand."""

import pytest

from fixture_tables import write_tables
from martwright.operators import reports as R
from martwright.plans.jobs import Tables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(spark, write_tables(spark, str(tmp_path_factory.mktemp("edge"))))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_lineitems_report(tables):
    got = _rows(R.lineitems_report(tables["raw_lineitem"], scale=2))
    assert got == [
        # 3 lines (one exact repeat counted twice); delivery 3, -1, -1 days; 'a' is not 'A'.
        (10, 3, 50.0, 0.25 / 3, 0.05 / 3, 1 / 3, 1, 0, 0),
        # price and discount null; ship date unreadable, so no delivery time.
        (11, 1, None, None, 0.03, None, 0, 1, 0),
    ]


def test_lineitems_report_median(tables):
    got = _rows(R.lineitems_report(tables["raw_lineitem"], scale=2, center_how="median"))
    assert [r[3] for r in got] == [0.10, None]


def test_orders_report_keeps_unmatched_orders(tables):
    got = _rows(R.orders_report(tables["raw_orders"], tables["raw_customer"], tables["raw_nation"], scale=2))
    assert got == [
        # buyer 4 has no nation; the padded date of order 12 still reads as February.
        ("2021-01", None, "1-URGENT", 1, 50.0, 50.0, 50.0, 50.0, 0, 1, 0),
        ("2021-02", None, "2-HIGH", 1, 25.0, 25.0, 25.0, 25.0, 0, 0, 0),
        # buyer 1 appears twice in the customers, so order 10 counts twice.
        ("2021-01", "BRAZIL", "1-URGENT", 2, 100.0, 200.0, 100.0, 100.0, 2, 0, 0),
        # the invalid date groups under a null month; the order key is null, so no count.
        (None, "FRANCE", "2-HIGH", 0, 10.0, 10.0, 10.0, 10.0, 0, 0, 1),
    ]


def test_customers_report_groups_and_counts(tables):
    args = (tables["raw_customer"], tables["raw_nation"], tables["raw_region"])
    got = _rows(R.customers_report(*args, scale=2))
    assert got == [
        (None, None, "RETAIL", 1, None, None, None, None),
        (None, "ATLANTIS", "RETAIL", 1, 10.0, 10.0, 10.0, 10.0),
        ("AMERICA", "BRAZIL", "RETAIL", 2, 140.13333333333333, 140.13333333333333, 20.0, 300.3),
        ("EUROPE", "FRANCE", " RETAIL ", 1, -50.0, -50.0, -50.0, -50.0),
    ]
    distinct = _rows(R.customers_report(*args, scale=2, distinct=True, center_how="median"))
    brazil = [r for r in distinct if r[1] == "BRAZIL"][0]
    assert brazil[3] == 1 and brazil[5] == 100.1


def test_suppliers_report_drops_unmatched(tables):
    args = (tables["raw_supplier"], tables["raw_nation"], tables["raw_region"])
    assert _rows(R.suppliers_report(*args, scale=2)) == [("AMERICA", "BRAZIL", 2, 15.0, 15.0, 10.0, 20.0)]
    assert _rows(R.suppliers_report(*args, scale=2, distinct=True))[0][2] == 1


def test_parts_report_counts_offers(tables):
    got = _rows(R.parts_report(tables["raw_part"], tables["raw_partsupp"], tables["raw_supplier"],
                               tables["raw_nation"], scale=2))
    # Supplier 7 is stored twice, so each of its offers counts twice; supplier 8 has no region
    # but the parts report needs only its nation.
    assert got == [
        ("ATLANTIS", "SMALL TIN", "SM BOX", 1, 10.0, 5, 10.0, 10.0, 10.0, 4.0, 4.0, 4.0, 4.0),
        ("BRAZIL", "SMALL TIN", None, 2, 30.0, 14, 30.0, 30.0, 30.0, None, None, None, None),
        ("BRAZIL", "SMALL TIN", "SM BOX", 2, 10.0, 10, 10.0, 10.0, 10.0, 2.0, 2.0, 2.0, 2.0),
    ]


def test_preview_is_a_top_k(tables):
    df = R.preview(R.lineitems_report(tables["raw_lineitem"], scale=2, order=False), R.LINEITEMS_ORDER, 1)
    assert [r[0] for r in df.collect()] == [10]


def test_first_keys_bound_looks_past_repeats(spark):
    from pyspark.sql import functions as F

    # Made-up keys: key 1 repeated 5,000 times, then keys 2..300 once each, and nulls.
    df = spark.range(5300).select(
        F.when(F.col("id") < 5000, F.lit(1)).when(F.col("id") < 5299, F.col("id") - 4998)
        .otherwise(F.lit(None)).alias("k"))
    keys = sorted({r[0] for r in df.collect() if r[0] is not None})
    assert R.first_keys_bound(df, "k", 100) == keys[99]
    assert R.first_keys_bound(df, "k", 1000) == keys[-1]
    assert R.first_keys_bound(df.where("k is null"), "k", 100) is None
    assert R.rows_with_first_keys(df, "k", 3).groupBy("k").count().count() == 3
