"""Properties of the statistics over generated landings: group counts sum to
the row count, min <= avg <= max, and results do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakesmith.operators.aggregates import city_stats
from lakesmith.operators.cities import city_name_variants
from lakesmith.operators.customers import current_rows
from lakesmith.operators.enrich import enrich_customers
from lakesmith.tables import CUSTOMER_ROWS_SCHEMA

texts = st.one_of(st.none(), st.sampled_from(["", " ", "n/a", "41,300", "NaN", "-1"]), st.integers(-10, 200000).map(str))
cities = st.one_of(st.none(), st.sampled_from(["Bangkok", " bangkok ", "BANGKOK", "Ćelarovo", "Ćelarovo", "", "a/b"]))
ids = st.one_of(st.none(), st.sampled_from(["1", "001", " 2 ", "x"]), st.integers(0, 30).map(str))
line = st.tuples(ids, st.just("N"), texts, cities, texts, st.none())


def _frame(spark, lines, parts):
    day = dt.date(2024, 5, 1)
    t = dt.datetime(2024, 5, 1, 3, tzinfo=dt.UTC)
    key = "s3a://b/raw/customers/2024-05-01/customers_1_try1.csv"
    rows = [(key, day, t, i + 1, *f) for i, f in enumerate(lines)]
    return spark.createDataFrame(rows, CUSTOMER_ROWS_SCHEMA).repartition(parts)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=40), parts=st.integers(1, 5))
def test_statistics_properties(spark, lines, parts):
    df = _frame(spark, lines, parts)
    stats = city_stats(enrich_customers(df, "2024-05-02 00:00:00")).collect()
    assert sum(r.customer_count for r in stats) == len(lines)
    for r in stats:
        if r.avg_salary is not None:
            assert r.min_salary <= r.avg_salary + 1e-9 and r.avg_salary <= r.max_salary + 1e-9
    again = city_stats(enrich_customers(_frame(spark, lines, 1), "2024-05-02 00:00:00")).collect()
    assert sorted(map(tuple, stats), key=str) == sorted(map(tuple, again), key=str)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=40), parts=st.integers(1, 5))
def test_keys_and_current_rows(spark, lines, parts):
    df = _frame(spark, lines, parts)
    variants = city_name_variants(df).collect()
    non_blank = sum(1 for f in lines if f[3] is not None and f[3].strip() != "")
    assert sum(r.rows for r in variants) == non_blank
    cur = current_rows(df)
    assert cur.count() == cur.select("cid").distinct().count()
    assert sum(r.row_count for r in cur.collect()) == sum(
        1 for f in lines if f[0] is not None and f[0].strip().isdigit() and f[0].strip().isascii()
    )


def _py_number(text):
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return float(t) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t) else None


def _py_id(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return int(t) if t and t.isascii() and t.isdigit() and int(t) < 2**63 else None


number_texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t-.0123456789,eE+aN٣", max_size=8),
    st.from_regex(r"\s{0,2}-?[0-9]{1,6}(\.[0-9]{1,3})?\s{0,2}", fullmatch=True),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(number_texts, min_size=1, max_size=60))
def test_parsing_matches_a_plain_python_rule(spark, values):
    from pyspark.sql import functions as F

    from lakesmith.functions import parse_id, parse_number

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_number(F.col("v")).alias("n"), parse_id(F.col("v")).alias("i")).collect()
    assert [r.n for r in got] == [_py_number(v) for v in values]
    assert [r.i for r in got] == [_py_id(v) for v in values]
