"""Column rules: number and id parsing, bands, city keys, stamps, lake paths."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from lakesmith.functions import (
    age_category,
    band,
    city_key,
    drop_key,
    object_uri,
    parse_id,
    parse_number,
    run_stamp,
    salary_category,
    tier_key,
    try_number,
    utc_month,
    zone,
)


def _one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_band_edges_are_strict_and_null_takes_last(spark):
    rows = [(1, 29, 39999), (2, 30, 40000), (3, 49, 69999), (4, 50, 70000), (5, None, None), (6, -1, -1)]
    df = spark.createDataFrame(rows, "id int, age int, salary int")
    got = df.select(
        "id",
        band(F.col("age"), (30, 50), ("Young", "Middle", "Senior")).alias("a"),
        band(F.col("salary"), (40000, 70000), ("Low", "Medium", "High")).alias("s"),
    ).orderBy("id").collect()
    assert [(r.a, r.s) for r in got] == [
        ("Young", "Low"), ("Middle", "Medium"), ("Middle", "Medium"),
        ("Senior", "High"), ("Senior", "High"), ("Young", "Low"),
    ]


def test_number_text_rules(spark):
    values = ["41", " 41 ", "41.0", "-3", "\t52000.50\t", "41,300", "n/a", "NaN", "", None, "1e3", "4.", ".5", "+5"]
    assert _one_col(spark, values, parse_number) == [
        41.0, 41.0, 41.0, -3.0, 52000.5, None, None, None, None, None, None, None, None, None,
    ]


def test_bands_of_landed_text(spark):
    ages = ["29", "30", "49.9", "50", "n/a", "", None, "-1", " 212 "]
    assert _one_col(spark, ages, age_category) == [
        "Young", "Middle", "Middle", "Senior", "Senior", "Senior", "Senior", "Young", "Senior",
    ]
    salaries = ["39999", "40000", "69999.99", "70000", "41,300", None, "-5"]
    assert _one_col(spark, salaries, salary_category) == ["Low", "Medium", "Medium", "High", "High", "High", "Low"]


def test_customer_ids(spark):
    values = ["00123", " 7 ", "007", "N/A", "#REF!", "12e3", "", None, "99999999999999999999999", "-4"]
    assert _one_col(spark, values, parse_id) == [123, 7, 7, None, None, None, None, None, None, None]


def test_city_key_folds_case_space_and_composition(spark):
    # Made-up city spellings: one composed, one decomposed, padded and upper-cased.
    composed = "Île-de-Varenne"
    decomposed = unicodedata.normalize("NFD", composed)
    values = [composed, decomposed, f"  {decomposed.upper()}\t", "Nord/Süd Kreuz", "Hobb's End", "  ", "", None]
    got = _one_col(spark, values, city_key)
    assert got[0] == got[1] == got[2] == "île-de-varenne"
    assert got[3] == "nord/süd kreuz" and got[4] == "hobb's end"
    assert got[5:] == [None, None, None]


def test_tier_key(spark):
    assert _one_col(spark, ["Gold", " gold ", "SILVER", "", None], tier_key) == ["gold", "gold", "silver", None, None]


def test_fixed_stamp_and_utc_month(spark):
    df = spark.range(3).select(run_stamp("2024-01-31 23:30:00").alias("t"))
    got = df.select("t", utc_month("t").alias("m")).distinct().collect()
    assert len(got) == 1 and got[0].m == "2024-01"
    assert got[0].t.replace(tzinfo=None) == dt.datetime(2024, 1, 31, 23, 30)


def test_utc_month_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
        got = spark.range(1).select(utc_month(run_stamp("2024-01-31 20:00:00")).alias("m")).first().m
        assert got == "2024-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_lake_paths(spark):
    keys = [
        "s3a://b/raw/customers/2024-01-02/customers_0000007_try1.csv",
        "s3a://b/raw/customers/2024-01-02/customers_0000007_try12.csv",
        "s3a://b/raw/customers/2024-01-02/plain.csv",
    ]
    assert len(set(_one_col(spark, keys[:2], drop_key))) == 1
    assert _one_col(spark, keys, try_number) == [1, 12, 1]
    df = spark.createDataFrame([("b", "raw/x.csv"), ("b", "toplevel")], "bucket string, key string")
    got = df.select(object_uri("bucket", "key"), zone("key")).collect()
    assert [tuple(r) for r in got] == [("s3a://b/raw/x.csv", "raw"), ("s3a://b/toplevel", "toplevel")]


def test_s3a_settings_take_credentials_from_the_caller():
    import pytest

    from lakesmith.sources import delta_settings, s3a_settings

    settings = s3a_settings("http://store:9000", "key", "secret")
    assert settings["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert settings["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert s3a_settings("https://s", "k", "s", path_style_access=False, ssl_enabled=True)[
        "spark.hadoop.fs.s3a.connection.ssl.enabled"
    ] == "true"
    with pytest.raises(ValueError):
        s3a_settings("http://store:9000", "", "")
    assert "spark.sql.extensions" in delta_settings()


def test_object_store_report(spark, data_root):
    from lakesmith.plans.storage import object_store_io

    rows = object_store_io(spark, f"{data_root}/sf0.001").collect()
    assert rows and all(r.detail_uri == f"s3a://{r.bucket}/processed/customers_processed/" for r in rows)


def test_month_bounds_roll_over_the_year():
    from lakesmith.functions.stamps import month_bounds

    assert month_bounds("2024-12") == (dt.date(2024, 12, 1), dt.date(2025, 1, 1))
    assert month_bounds("2024-02") == (dt.date(2024, 2, 1), dt.date(2024, 3, 1))


def test_object_store_report_shows_session_settings(spark, data_root):
    from lakesmith.plans.storage import object_store_io

    # Made-up endpoint for the test.
    key = "spark.hadoop.fs.s3a.endpoint"
    old = spark.conf.get(key, None)
    try:
        spark.conf.set(key, "http://store.example:9000")
        row = object_store_io(spark, f"{data_root}/sf0.001").first()
        assert row.endpoint == "http://store.example:9000"
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
