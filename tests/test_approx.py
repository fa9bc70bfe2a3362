"""The sketch-based reports against exact answers computed by DuckDB, within
the error each one states."""

import math

import pytest

from lakesmith.plans import landing
from lakesmith.plans.sql_parts import city_key, customer_id, number
from tests.compare import duck_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_customers_within_five_percent(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    _, exact = duck_rows(
        f"""SELECT {city_key()} AS city, count(DISTINCT cid) FROM
            (SELECT city, {customer_id()} AS cid FROM customer_rows) WHERE cid IS NOT NULL GROUP BY 1""",
        tables_dir,
    )
    want = dict(exact)
    got = {r.city: r.customers for r in landing.approx_distinct_customers_by_city(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for city, n in want.items():
        assert abs(got[city] - n) <= 0.05 * n, (city, got[city], n)


@pytest.mark.parametrize("scale", SCALES)
def test_salary_quantiles_within_rank_error(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    _, values = duck_rows(
        f"SELECT {city_key()} AS city, {number('salary')} AS v FROM customer_rows WHERE {number('salary')} IS NOT NULL",
        tables_dir,
    )
    by_city: dict = {}
    for city, v in values:
        by_city.setdefault(city, []).append(v)
    got = {r.city: r for r in landing.approx_salary_quantiles_by_city(spark, tables_dir).collect()}
    assert set(got) == set(by_city)
    for city, vs in by_city.items():
        vs.sort()
        n = len(vs)
        r = got[city]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = sum(1 for v in vs if v < est) + 1
            hi = sum(1 for v in vs if v <= est)
            assert est in vs
            assert min(abs(rank - target) for rank in range(lo, hi + 1)) <= 0.01 * n, (city, q, est, lo, hi, target)


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_categories(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    _, total = duck_rows("SELECT count(*) FROM input_records", tables_dir)
    n = total[0][0]
    _, counts = duck_rows(
        "SELECT category, count(*) FROM input_records WHERE category IS NOT NULL AND category <> '' GROUP BY 1",
        tables_dir,
    )
    exact = dict(counts)
    got = {r.category: r["count"] for r in landing.approx_top_categories(spark, tables_dir).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n for c in got)
    assert all(abs(got[c] - exact[c]) <= 0.001 * n for c in got)
