"""Supplier scores against a direct solution of their equations."""

import numpy as np
import pytest

from martwright.plans import dependence, jobs
from oracle import data_dir


def solved(rows):
    """Scores by solving for all suppliers at once."""
    weight = {}
    for part, supplier, quantity in rows:
        if part is not None and supplier is not None and (quantity or 0) > 0:
            weight[part, supplier] = max(weight.get((part, supplier), 0), quantity)
    parts, suppliers = sorted({p for p, _ in weight}), sorted({s for _, s in weight})
    w = np.zeros((len(parts), len(suppliers)))
    for (p, s), quantity in weight.items():
        w[parts.index(p), suppliers.index(s)] = quantity
    linked = w > 0
    passes = (w / w.sum(axis=1, keepdims=True)).T @ (linked / linked.sum(axis=0))
    n = len(suppliers)
    scores = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n)) if n else []
    return {s: (int(linked[:, k].sum()), scores[k]) for k, s in enumerate(suppliers)}


def check(offers, folder):
    rows = [tuple(r) for r in offers.select("PS_PARTKEY", "PS_SUPPKEY", "PS_AVAILQTY").collect()]
    got, wanted = dependence.supplier_dependence(offers, folder).collect(), solved(rows)
    assert {r.PS_SUPPKEY: r.parts for r in got} == {s: n for s, (n, _) in wanted.items()}
    for r in got:
        assert r.score == pytest.approx(wanted[r.PS_SUPPKEY][1], rel=1e-3)
    assert [r.score for r in got] == sorted((r.score for r in got), reverse=True)
    return got


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_scores_of_stored_offers(spark, scratch, data):
    assert sum(r.score for r in check(jobs.S.scan_partsupp(spark, data_dir(data)), f"{scratch}/run")) == pytest.approx(1, rel=1e-3)


@pytest.mark.parametrize("rows", [
    [],
    [(1, 1, 5), (1, 1, 9), (1, 2, 3), (2, 2, None), (2, 3, 0), (None, 4, 5), (3, None, 5)],
    [(part, supplier, 1 + part * supplier % 7) for part in range(40) for supplier in {0, part, part + 1}],  # a chain and a hub
    [(1, 1, 5), (2, 2, 5), (2, 3, 5)]])  # separate groups
def test_small_networks(spark, scratch, rows):
    check(spark.createDataFrame(rows, "PS_PARTKEY long, PS_SUPPKEY long, PS_AVAILQTY int"), f"{scratch}/run")
