"""Funnels with repeated, simultaneous and out-of-order events, and orders with very many parts."""

from itertools import combinations

import pytest

from martwright.operators import baskets, flows


@pytest.mark.parametrize("events, reached", [
    ([("view", "10:00"), ("click", "11:00"), ("signup", "12:00"), ("purchase", "13:00")], 4),
    ([("view", "10:00"), ("click", "10:00"), ("signup", "12:00")], 1),  # at the same time
    ([("click", "09:00"), ("view", "10:00"), ("purchase", "11:00"), ("signup", "12:00")], 1),  # out of order
    ([("view", "2 10:00"), ("view", "3 09:00"), ("click", "3 10:00"), ("click", "3 10:00"), ("signup", "4 09:00"), ("purchase", "4 09:01")], 3),
    ([("view", "2 10:00"), ("click", "3 10:00")], 2),  # exactly 24 hours
    ([("view", "2 10:00"), ("error", "2 11:00"), ("click", "3 10:01")], 1),
    ([("click", "10:00")], 0)])
def test_funnel_step_of_one_user(spark, events, reached):
    rows = [(7, kind, f"2024-01-0{at if ' ' in at else '2 ' + at}:00") for kind, at in events] + [(None, "view", "2024-01-02 10:00:00"), (8, None, None)]
    table = spark.createDataFrame(rows, "user_id long, event_type string, ts string").selectExpr(
        "user_id", "event_type", "cast(ts as timestamp_ntz) ts")
    got = flows.event_funnel(table).collect()
    assert [(r.step, r.event_type, r.users) for r in got] == [(k + 1, name, int(k < reached)) for k, name in enumerate(flows.FUNNEL)]
    assert [r.share for r in got] == ([float(k < reached) for k in range(4)] if reached else [None] * 4)


def test_an_order_with_many_parts_is_paired_in_slices(spark):
    rows = [(order, part) for order in (1, 2) for part in range(60)] + [(3, 5), (3, 6), (3, 6), (4, 99), (None, 5), (5, None)]
    lines = spark.createDataFrame(rows, "L_ORDERKEY long, L_PARTKEY long")
    got = {(r.part_a, r.part_b): (r.orders, r.lift) for r in baskets.parts_bought_together(lines, slice_parts=7).collect()}
    assert set(got) == set(combinations(range(60), 2))
    assert got[5, 6] == (3, 3 * 4 / 9) and got[0, 1] == (2, 2 * 4 / 4)
