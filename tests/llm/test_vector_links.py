"""Linked vectors against a comparison of all pairs."""

import numpy as np
import pytest

from martwright.llm import vector_links

VECTORS = "vec_id long, embedding array<float>, label int, n_links string, key string"


def near_groups(seed: int, groups: int, size: int, width: int = 16) -> np.ndarray:
    """Vectors in groups whose members' cosines lie around the limit."""
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(size=(groups, width)), size, axis=0)
    return (centres + rng.normal(size=centres.shape) * rng.uniform(0.1, 0.35, (len(centres), 1))).astype(np.float32)


def brute(rows):
    """n_links and component_id of each usable row, by the definition."""
    usable = [(i, np.array(r[1], float)) for i, r in enumerate(rows)
              if r[1] and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    root = list(range(len(rows)))
    links = [0] * len(rows)
    find = lambda i: i if root[i] == i else find(root[i])
    for k, (i, x) in enumerate(usable):
        for j, y in usable[:k]:
            if rows[i][2] == rows[j][2] and len(x) == len(y) and x @ y / np.sqrt(x @ x * (y @ y)) >= 0.93:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    ids = {i: [rows[j][0] for j in range(len(rows)) if find(j) == find(i) and rows[j][0] is not None] for i in range(len(rows))}
    return sorted([(rows[i][0], links[i], min(ids[i], default=None)) for i in range(len(rows))], key=str)


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 60)  # several tiles for each label
    monkeypatch.setattr(vector_links, "STRIP", 16)
    vectors = near_groups(1, 40, 8)
    rows = [(1000 - i, v.tolist(), i % 8 % 3, "x", None) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[0].tolist(), 0, "x", None) for i in range(30)] + [rows[5], rows[5]]
    one = vectors[1].tolist()
    rows += [(3000, None, 1, "", ""), (3001, one, None, "", ""), (3002, [0.0] * 16, 1, "", ""), (3003, [], 1, "", ""),
             (3004, [float("nan"), *one[1:]], 1, "", ""), (3005, [None, *one[1:]], 1, "", ""),
             (3006, [float("inf"), *one[1:]], 1, "", ""), (3007, one[:3], 1, "", ""), (None, one, 1, "", ""),
             (3008, [x * 1e-30 for x in one], 1, "", "")]
    got = vector_links.links(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    assert sorted([(r.vec_id, r.n_links, r.component_id) for r in got], key=str) == brute(rows)
    assert all(r.kept == (r.vec_id is not None and r.vec_id == r.component_id) for r in got)
    assert max(r.n_links for r in got) >= 30


def test_no_vectors_give_no_rows(spark):
    assert vector_links.links(spark.createDataFrame([], VECTORS)).collect() == []


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_codes_stay_within_their_error(width):
    vectors = near_groups(2, 20, 4, width).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes, scale, error = vector_links.codes(vectors)
    about = (codes * scale[:, None]) @ (codes * scale[:, None]).T
    assert np.all(np.abs(about - vectors @ vectors.T) <= error[:, None] + error + 1e-12)
