"""Streaming jobs over a landing folder filled in waves, with restarts."""

import datetime as dt
import glob
import os
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.sources import read_table
from lakesmith.streaming import read_daily_counts, start_city_stats, start_corrected_city_stats, start_daily_counts, start_drop_ingest
from lakesmith.tables import CUSTOMER_ROWS_SCHEMA


def _wave(spark, day, hour, n, offset=0):
    landed = dt.datetime.combine(day, dt.time(hour), tzinfo=dt.UTC)
    key = f"s3a://b/raw/customers/{day.isoformat()}/customers_1_try1.csv"
    rows = [(key, day, landed, offset + i + 1, str(i), "N", str(20 + i), "X" if i % 2 else "", str(30000 + i), None) for i in range(n)]
    return spark.createDataFrame(rows, CUSTOMER_ROWS_SCHEMA)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_survives_restarts_without_repeats(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/detail", f"{scratch}/ckpt"
    _wave(spark, dt.date(2024, 1, 1), 2, 5).write.mode("append").parquet(landing)
    _run(start_drop_ingest(spark, landing, out, ckpt))
    _run(start_drop_ingest(spark, landing, out, ckpt))
    _wave(spark, dt.date(2024, 1, 2), 2, 3).write.mode("append").parquet(landing)
    _run(start_drop_ingest(spark, landing, out, ckpt, max_files_per_trigger=1))
    schema = T.StructType([*CUSTOMER_ROWS_SCHEMA.fields, T.StructField("year_month", T.StringType())])
    back = read_table(spark, out, schema=schema)
    assert back.count() == 8
    assert back.select("object_key", "line_no").distinct().count() == 8


def test_a_batch_adds_one_file_to_a_small_partition(spark, scratch):
    wave = _wave(spark, dt.date(2024, 1, 1), 2, 40)
    wave = wave.withColumn("object_key", F.concat("object_key", (F.col("line_no") % 10).cast("string")))
    wave.write.parquet(f"{scratch}/landing")
    _run(start_drop_ingest(spark, f"{scratch}/landing", f"{scratch}/detail", f"{scratch}/ckpt"))
    assert len(glob.glob(f"{scratch}/detail/city=X/year_month=2024-01/*.parquet")) == 1


def test_city_stats_stream_counts_each_file_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/stats", f"{scratch}/ckpt"
    _wave(spark, dt.date(2024, 1, 1), 2, 4).write.mode("append").parquet(landing)
    _run(start_city_stats(spark, landing, out, ckpt))
    _wave(spark, dt.date(2024, 1, 2), 2, 4).write.mode("append").parquet(landing)
    _run(start_city_stats(spark, landing, out, ckpt))
    _run(start_city_stats(spark, landing, out, ckpt))
    assert sum(r.customer_count for r in read_table(spark, out).collect()) == 8


def test_retried_drops_replace_their_figures(spark, scratch):
    """After every file the table equals one computed anew from the highest tries so far."""
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/stats", f"{scratch}/ckpt"
    # Landings made up for the test: (drop day, try, rows as city, age, salary).
    files = [
        (1, 1, [("Oslo", "25", "10"), ("Oslo", "25", "90"), ("", "40", "n/a"), ("Rome", "70", "5")]),
        (2, 2, [("Oslo", "29", "50"), (None, None, None)]),
        (1, 3, [("Oslo", "25", "40")]),
        (1, 2, [("Oslo", "25", "999"), ("Bern", "25", "1")]),
        (2, 1, [("Rome", "70", "7")]),
    ]
    landed = {}
    for day, attempt, people in files:
        key, date = f"s3a://b/raw/customers/2024-01-0{day}/customers_1_try{attempt}.csv", dt.date(2024, 1, day)
        rows = [(key, date, dt.datetime(2024, 1, day, 5, tzinfo=dt.UTC), n, str(n), "N", age, city, salary, None) for n, (city, age, salary) in enumerate(people, 1)]
        spark.createDataFrame(rows, CUSTOMER_ROWS_SCHEMA).repartition(2).write.mode("append").parquet(landing)
        _run(start_corrected_city_stats(spark, landing, out, ckpt, max_files_per_trigger=1))
        landed[day] = max(landed.get(day, (0, [])), (attempt, people))
        groups = {}
        for city, age, salary in (person for _, kept in landed.values() for person in kept):
            band = "Young" if age and int(age) < 30 else "Middle" if age and int(age) < 50 else "Senior"
            groups.setdefault((city or None, band), []).append(float(salary) if salary and salary.isdigit() else None)
        want = {}
        for group, salaries in groups.items():
            known = [s for s in salaries if s is not None]
            want[group] = (len(salaries), sum(known) / len(known), min(known), max(known)) if known else (len(salaries), None, None, None)
        assert {(r[0], r[1]): tuple(r[2:]) for r in read_table(spark, out).collect()} == want
    _run(start_corrected_city_stats(spark, landing, out, ckpt))
    assert {(r[0], r[1]): tuple(r[2:]) for r in read_table(spark, out).collect()} == want


def test_daily_counts_close_days_and_drop_late_files(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/daily", f"{scratch}/ckpt"
    waves = [
        _wave(spark, dt.date(2024, 1, 1), 2, 3),
        _wave(spark, dt.date(2024, 1, 2), 2, 2),
        _wave(spark, dt.date(2024, 1, 6), 2, 1),
        _wave(spark, dt.date(2024, 1, 10), 2, 1),
    ]
    for w in waves:
        w.write.mode("append").parquet(landing)
        _run(start_daily_counts(spark, landing, out, ckpt))
    # A file for 1 January landing on the 10th: that day closed on the 4th.
    from pyspark.sql import functions as F

    late = _wave(spark, dt.date(2024, 1, 1), 2, 4, offset=10).withColumn(
        "landed_at", F.lit(dt.datetime(2024, 1, 10, 5, tzinfo=dt.UTC)).cast("timestamp")
    ).withColumn("object_key", F.lit("s3a://b/raw/customers/2024-01-01/customers_1_try2.csv"))
    late.write.mode("append").parquet(landing)
    _run(start_daily_counts(spark, landing, out, ckpt))
    _wave(spark, dt.date(2024, 1, 20), 2, 1).write.mode("append").parquet(landing)
    _run(start_daily_counts(spark, landing, out, ckpt))
    _run(start_daily_counts(spark, landing, out, ckpt))
    got = {r.drop_date: r.rows for r in read_daily_counts(spark, out).collect()}
    assert got[dt.date(2024, 1, 1)] == 3
    assert got[dt.date(2024, 1, 2)] == 2
    assert dt.date(2024, 1, 20) not in got


def _land_csv(folder, day, lines):
    import os

    os.makedirs(f"{folder}/{day}", exist_ok=True)
    with open(f"{folder}/{day}/customers_1_try1.csv", "w", encoding="utf-8") as f:
        f.write("id,name,age,city,salary\n" + "\n".join(lines) + "\n")


def test_csv_landings_stream_into_the_detail_table(spark, scratch):
    # Made-up customer lines landed as two daily CSV drops.
    landing, out, ckpt = f"{scratch}/raw/customers", f"{scratch}/detail", f"{scratch}/ckpt"
    _land_csv(landing, "2024-01-31", ["1,Ann,25,X,30100", '2,"Lee, Bo",,X,'])
    _run(start_drop_ingest(spark, landing, out, ckpt, fmt="csv"))
    _land_csv(landing, "2024-02-01", ["3,Cy,51,Y,70000"])
    _run(start_drop_ingest(spark, landing, out, ckpt, fmt="csv"))
    _run(start_drop_ingest(spark, landing, out, ckpt, fmt="csv"))
    got = sorted(
        (r.id, r.name, r.age_category, r.salary_category, r.year_month, r.object_key.endswith("customers_1_try1.csv"))
        for r in read_table(spark, out).collect()
    )
    assert got == [
        ("1", "Ann", "Young", "Low", "2024-01", True),
        ("2", "Lee, Bo", "Senior", "High", "2024-01", True),
        ("3", "Cy", "Senior", "High", "2024-02", True),
    ]


def test_order_and_batches_do_not_change_daily_counts(spark, scratch):
    day, landing, out, ckpt = dt.date(2024, 1, 1), f"{scratch}/landing", f"{scratch}/daily", f"{scratch}/ckpt"
    for hour, n in ((20, 4), (2, 3)):
        _wave(spark, day, hour, n).write.mode("append").parquet(landing)
        _run(start_daily_counts(spark, landing, out, ckpt))
    # In one batch: a row of 1 January that lands after the day closed, and a later day.
    late = _wave(spark, day, 2, 5).withColumn("landed_at", F.lit(dt.datetime(2024, 1, 4, 0, tzinfo=dt.UTC)).cast("timestamp"))
    late.unionByName(_wave(spark, dt.date(2024, 1, 5), 2, 1)).write.mode("append").parquet(landing)
    _run(start_daily_counts(spark, landing, out, ckpt))
    assert {r.drop_date: r.rows for r in read_daily_counts(spark, out).collect()} == {day: 7}


def test_files_with_old_modification_times_are_ingested(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/detail", f"{scratch}/ckpt"
    _wave(spark, dt.date(2024, 1, 2), 2, 2).coalesce(1).write.mode("append").parquet(landing)
    _run(start_drop_ingest(spark, landing, out, ckpt))
    known = set(glob.glob(f"{landing}/*.parquet"))
    _wave(spark, dt.date(2024, 1, 1), 2, 3).coalesce(1).write.mode("append").parquet(landing)
    for path in set(glob.glob(f"{landing}/*.parquet")) - known:
        os.utime(path, (time.time() - 10 * 86_400,) * 2)
    _run(start_drop_ingest(spark, landing, out, ckpt))
    assert read_table(spark, out, schema=CUSTOMER_ROWS_SCHEMA).count() == 5
