"""The generated sample customers and their statistics, directly and after a
CSV round trip with type inference; the notebook's inline rows."""

import pytest

from lakesmith.operators.aggregates import city_stats
from lakesmith.operators.enrich import enrich_customers
from lakesmith.sinks import write_csv, write_table
from lakesmith.sources import from_rows, generate_customers, read_csv, read_table

# Statistics of customers 1..1000 per (city, age band): count, mean, min, max salary.
EXPECTED = {
    ("Bangkok", "Young"): (67, 78726.8657, 30100, 130000),
    ("Bangkok", "Middle"): (134, 79450.0, 31000, 127900),
    ("Bangkok", "Senior"): (133, 81321.0526, 33100, 129700),
    ("Chiang Mai", "Young"): (67, 78213.4328, 30200, 125900),
    ("Chiang Mai", "Middle"): (133, 79321.0526, 31100, 127700),
    ("Chiang Mai", "Senior"): (133, 81578.9474, 33200, 129800),
    ("Phuket", "Young"): (66, 78409.0909, 30300, 125700),
    ("Phuket", "Middle"): (133, 79578.9474, 31200, 127800),
    ("Phuket", "Senior"): (134, 81450.0, 33000, 129900),
}


def _check(stats):
    got = {(r.city, r.age_category): r for r in stats.collect()}
    assert set(got) == set(EXPECTED)
    for key, (n, avg, lo, hi) in EXPECTED.items():
        r = got[key]
        assert r.customer_count == n and r.min_salary == lo and r.max_salary == hi
        assert r.avg_salary == pytest.approx(avg, abs=1e-4)


def test_generated_customers(spark):
    df = generate_customers(spark, 1000)
    first = df.orderBy("id").first()
    assert tuple(first) == (1, "Customer_1", 21, "Bangkok", 30100)
    assert df.agg({"salary": "sum"}).first()[0] == 80_050_000
    _check(city_stats(enrich_customers(df, "2024-01-15 12:00:00")))


def test_generated_customers_after_csv_round_trip(spark, scratch):
    write_csv(generate_customers(spark, 1000), f"{scratch}/raw")
    back = read_csv(spark, f"{scratch}/raw", infer_schema=True)
    assert dict(back.dtypes) == {"id": "int", "name": "string", "age": "int", "city": "string", "salary": "int"}
    _check(city_stats(enrich_customers(back, "2024-01-15 12:00:00")))


def test_generator_does_not_overflow_at_large_ids(spark):
    row = generate_customers(spark, 30_000_000).filter("id = 30000000").first()
    assert row.salary == 30000 + 100 * 30_000_000


def test_inline_rows_round_trip(spark, scratch):
    df = from_rows(spark, [(1, "Alice", 25), (2, "Bob", 30), (3, "Charlie", 35)], ["id", "name", "age"])
    assert df.dtypes == [("id", "bigint"), ("name", "string"), ("age", "bigint")]
    write_table(df, f"{scratch}/sample-data")
    write_table(df, f"{scratch}/sample-data")
    assert sorted(tuple(r) for r in read_table(spark, f"{scratch}/sample-data").collect()) == [
        (1, "Alice", 25), (2, "Bob", 30), (3, "Charlie", 35)
    ]


def test_inline_rows_with_a_schema_and_empty_input(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    assert from_rows(spark, [], schema).count() == 0
    assert from_rows(spark, [(1, None)], schema).first()["name"] is None
    with pytest.raises(ValueError):
        from_rows(spark, [], ["id", "name"])


def test_preview_of_a_small_table_returns_all_rows(spark):
    from lakesmith.operators.quality import preview

    df = generate_customers(spark, 4)
    got = preview(df, 10, ["id"])
    assert got.columns == df.columns and [r.id for r in got.collect()] == [1, 2, 3, 4]
