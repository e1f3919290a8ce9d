"""The covariance search against a plain one that tries many random starts."""

import numpy as np
import pytest

from martwright.llm import outliers


def refined(x, centre, root):
    """One step: estimates from the documents closest to the earlier ones, and the logarithm of their determinant."""
    distance = (((x - centre) @ root.T) ** 2).sum(axis=1)
    core = x[distance <= np.sort(distance)[int(np.ceil(outliers.CORE * len(x))) - 1]]
    spread = np.diag(np.array(list(outliers.SPREAD.values())) ** 2)
    covariance = (len(core) * np.cov(core.T, bias=True) + outliers.PRIOR * spread) / (len(core) + outliers.PRIOR)
    return core.mean(axis=0), np.linalg.inv(np.linalg.cholesky(covariance)), np.linalg.slogdet(covariance)[1]


def smallest(x, random, starts=200):
    found = []
    for _ in range(starts):
        few = x[random.choice(len(x), 8, replace=False)]
        centre, root, determinant = few.mean(axis=0), np.diag(1 / (few.std(axis=0) + 0.05)), np.inf
        while True:
            centre, root, new = refined(x, centre, root)
            if new > determinant - 1e-9:
                break
            determinant = new
        found.append(determinant)
    return min(found)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_no_random_start_leads_to_a_much_smaller_determinant(spark, seed):
    random = np.random.default_rng(seed)
    size = len(outliers.STATISTICS)
    usual = random.normal(0, 1, (260, size)) @ random.normal(0, 0.4, (size, size))
    x = np.concatenate([usual, random.normal(4, 0.5, (140, size))])  # a third of the documents lie elsewhere
    columns = [*outliers.GROUP, *outliers.STATISTICS, "steady"]
    rows = spark.createDataFrame([("en", "web", *map(float, row), 1.0) for row in x], columns)
    got = outliers.estimates(rows).collect()
    assert len(got) == 1
    determinant = -2 * sum(np.log(got[0][f"w{i}{i}"]) for i in range(size))
    assert determinant <= smallest(x, random) + 0.15
    centre = np.array([got[0][f"at_{s}"] for s in outliers.STATISTICS])
    assert np.abs(centre - usual.mean(axis=0)).max() < 0.4
