"""Customer segments on landed customers made up for the test."""

import datetime as dt

import numpy as np
import pytest

from lakesmith.operators import segments
from lakesmith.operators.segments import customer_segments
from lakesmith.tables import CUSTOMER_ROWS_SCHEMA


def landed(spark, people):
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 5)
    rows = [("s3a://a/raw/customers/2024-01-01/customers_a_try1.csv", day, at, i, str(i), "x", str(a), "c", str(s), None) for i, (a, s) in enumerate(people)]
    return spark.createDataFrame(rows, CUSTOMER_ROWS_SCHEMA)


def cost(points, segment):
    return sum(((points[segment == s] - points[segment == s].mean(axis=0)) ** 2).sum() for s in np.unique(segment))


def plain_best(points, k, rng):
    best = np.inf
    for _ in range(40):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[own == s].mean(axis=0) if (own == s).any() else centres[s] for s in range(k)])
        best = min(best, cost(points, own))
    return best


@pytest.mark.parametrize("clumps", [1, 5, 9])
def test_segments_are_tight(spark, clumps):
    rng = np.random.default_rng(clumps)
    middle = rng.uniform([20, 9], [80, 12], (clumps, 2))[rng.integers(0, clumps, 900)]
    age, pay = np.clip(middle[:, 0] + rng.normal(0, 4, 900), 0, 120).round(), np.exp(middle[:, 1] + rng.normal(0, 0.2, 900)).round()
    people = [*zip(age, pay), (-3, 500), (130, 500), ("n/a", 500), (40, 0), (40, 2_000_000)]
    got = {r.id: r.segment for r in customer_segments(landed(spark, people)).collect()}
    assert sorted(got) == list(range(900)) and set(got.values()) == set(range(5))
    points = np.stack([age, np.log(pay)], axis=1)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment = np.array([got[i] for i in range(900)])
    centres = np.array([points[segment == s].mean(axis=0) for s in range(5)])
    far = np.sqrt(((points[:, None] - centres) ** 2).sum(axis=2))
    assert (far[np.arange(900), segment] <= 1.02 * far.min(axis=1) + 1e-9).all()
    assert cost(points, segment) <= 1.05 * plain_best(points, 5, rng)


def test_few_customers(spark):
    assert customer_segments(landed(spark, [(30, 100)] * 3)).select("segment").distinct().count() == 1
    assert customer_segments(landed(spark, [(None, 100)])).count() == 0


def test_few_points_are_few_tasks(spark, monkeypatch):
    """Each search makes hundreds of passes, which would be slow over many small parts."""
    parts, fit = [], segments.KMeans.fit
    monkeypatch.setattr(segments.KMeans, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    customer_segments(landed(spark, [(20 + i % 50, 100 + i) for i in range(300)]))
    assert set(parts) == {1}
