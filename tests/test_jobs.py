"""The customer ETL job, the keyed upsert and the change history on small
made-up landings."""

import datetime as dt
import os
import pathlib

import pytest
from pyspark.sql import functions as F

from lakesmith.operators.customers import customer_versions, merge_state, snapshot_from_state
from lakesmith.operators.drops import retry_consistency
from lakesmith.operators.quality import OutputCheckFailed, require_passed
from lakesmith.plans.customer_etl import customer_etl, main, read_detail
from lakesmith.plans.snapshots import upsert_batch
from lakesmith.sinks import SchemaConflict
from lakesmith.tables import CUSTOMER_ROWS_SCHEMA

# Made-up landed customers, including junk ages, a NULL city and a repeat.
LINES = [
    "id,name,age,city,salary",
    "1,Ann,25,Bangkok,30100",
    "2,\"Lee, Bo\",30,Bangkok,45000",
    "3,Cy,n/a,Phuket,",
    "3,Cy,n/a,Phuket,",
    "4,Di,52,,70000",
    "5,Ed,41.0,007,52000.50",
]


def _land(folder, lines, name="customers.csv"):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_etl_publishes_stats_and_detail(spark, scratch):
    _land(f"{scratch}/raw", LINES)
    res = customer_etl(spark, f"{scratch}/raw", f"{scratch}/processed/customers_processed", run_ts="2024-01-15 12:00:00")
    stats = {(r.city, r.age_category): (r.customer_count, r.avg_salary, r.min_salary, r.max_salary) for r in res.stats.collect()}
    assert stats == {
        ("Bangkok", "Young"): (1, 30100.0, 30100.0, 30100.0),
        ("Bangkok", "Middle"): (1, 45000.0, 45000.0, 45000.0),
        ("Phuket", "Senior"): (2, None, None, None),
        (None, "Senior"): (1, 70000.0, 70000.0, 70000.0),
        ("007", "Middle"): (1, 52000.5, 52000.5, 52000.5),
    }
    assert res.stats_path.endswith("/processed/city_statistics")
    detail = read_detail(spark, res.detail_path)
    assert detail.count() == 6 and res.detail_rows == 6
    assert {r.year_month for r in detail.collect()} == {"2024-01"}
    assert {r.salary_category for r in detail.filter(F.col("id") == "3").collect()} == {"High"}


def test_later_month_replaces_earlier_and_new_column_is_added(spark, scratch):
    _land(f"{scratch}/jan", LINES)
    _land(f"{scratch}/feb", [LINES[0] + ",tier", "9,Zu,33,Bangkok,41000,gold"])
    detail, stats = f"{scratch}/d", f"{scratch}/s"
    customer_etl(spark, f"{scratch}/jan", detail, stats, run_ts="2024-01-31 23:00:00")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["id", "name", "age", "city", "salary", "tier"]])
    res = customer_etl(spark, f"{scratch}/feb", detail, stats, run_ts="2024-02-01 01:00:00", schema=schema)
    back = read_detail(spark, detail, schema)
    assert [(r.id, r.tier, r.year_month) for r in back.collect()] == [("9", "gold", "2024-02")]
    assert res.stats.count() == 1


def test_etl_rejects_overlapping_paths_and_stats_schema_change(spark, scratch):
    _land(f"{scratch}/raw", LINES)
    with pytest.raises(ValueError):
        customer_etl(spark, f"{scratch}/raw", f"{scratch}/raw/out")
    with pytest.raises(ValueError):
        customer_etl(spark, f"{scratch}/raw", f"{scratch}/d", f"{scratch}/d")
    spark.createDataFrame([(1,)], "city long").write.parquet(f"{scratch}/s")
    with pytest.raises(SchemaConflict):
        customer_etl(spark, f"{scratch}/raw", f"{scratch}/d", f"{scratch}/s")
    assert not os.path.exists(f"{scratch}/d")


def test_cli_exit_codes(spark, scratch):
    _land(f"{scratch}/raw", LINES)
    assert main(["--input-path", f"{scratch}/raw", "--output-path", f"{scratch}/raw"]) == 1


def _landed(spark, rows):
    out = []
    for key, day, hour, line, fields in rows:
        landed = dt.datetime.combine(day, dt.time(hour), tzinfo=dt.UTC)
        out.append((key, day, landed, line, *fields))
    return spark.createDataFrame(out, CUSTOMER_ROWS_SCHEMA)


D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
K1 = "s3a://b/raw/customers/2024-03-01/customers_1_try1.csv"
K1B = "s3a://b/raw/customers/2024-03-01/customers_1_try2.csv"
K2 = "s3a://b/raw/customers/2024-03-02/customers_1_try1.csv"


def _state_rows(spark):
    # Made-up landings: a drop retried under try2, a later drop, a junk id.
    return _landed(spark, [
        (K1, D1, 2, 1, ("7", "Ann", "30", "X", "100", None)),
        (K1, D1, 2, 2, ("8", "Bo", "40", "Y", "200", None)),
        (K1B, D1, 3, 1, ("7", "Ann", "30", "X", "100", None)),
        (K1B, D1, 3, 2, ("8", "Bo", "40", "Y", "200", None)),
        (K2, D2, 1, 1, ("007", "Ann", "31", "X", "150", "gold")),
        (K2, D2, 1, 2, ("N/A", "Junk", None, None, None, None)),
    ])


def _snapshot(state):
    return sorted((r.id, r.age, r.row_count) for r in snapshot_from_state(state).collect())


def test_upsert_is_order_free_and_idempotent(spark):
    rows = _state_rows(spark)
    one_go = _snapshot(merge_state(None, rows))
    assert one_go == [(7, "31", 2), (8, "40", 1)]
    d2, d1 = rows.filter(F.col("drop_date") == D2), rows.filter(F.col("drop_date") == D1)
    try2, try1 = d1.filter(F.col("object_key") == K1B), d1.filter(F.col("object_key") == K1)
    state = merge_state(None, d2)
    state = merge_state(state, try2)
    state = merge_state(state, try1)
    state = merge_state(state, d2)
    assert _snapshot(state) == one_go


def test_versions_fold_repeats(spark):
    rows = _landed(spark, [
        (K1, D1, 2, 1, ("7", "Ann", "30", "X", "100", None)),
        (K1, D1, 2, 2, ("7", "Ann", "30", "X", "100", None)),
        (K2, D2, 1, 1, ("7", "Ann", "30", "X", "120", None)),
        (K2, D2, 1, 2, ("7", "Ann", "30", "X", "100", None)),
    ])
    got = [(r.version_no, r.salary, r.valid_from, r.valid_to, r.is_current)
           for r in customer_versions(rows).orderBy("version_no").collect()]
    assert got == [(1, "100", D1, D2, False), (2, "120", D2, D2, False), (3, "100", D2, None, True)]


def test_versions_of_a_customer_in_thousands_of_files(spark):
    # One made-up customer whose salary changes with every second file.
    n = F.col("id")
    rows = spark.range(4000).select(
        F.concat(F.lit("s3a://b/raw/customers/x/customers_"), n, F.lit("_try1.csv")).alias("object_key"),
        F.date_add(F.lit(D1), n.cast("int")).alias("drop_date"),
        F.timestamp_seconds(n * 86_400).alias("landed_at"),
        F.lit(1).alias("line_no"),
        F.lit("7").alias("cid_text"),
        *[F.lit("x").alias(c) for c in ("name", "age", "city", "tier")],
        F.floor(n / 2).cast("string").alias("salary"),
    ).withColumnRenamed("cid_text", "id")
    got = customer_versions(rows).orderBy("version_no").collect()
    assert [r.version_no for r in got] == list(range(1, 2001))
    assert all(a.valid_to == b.valid_from for a, b in zip(got[:-1], got[1:])) and got[-1].is_current


def test_versions_within_one_file(spark):
    rows = _landed(spark, [
        (K1, D1, 2, 1, ("7", "Ann", "30", "X", "100", None)),
        (K1, D1, 2, 2, ("7", "Ann", "30", "X", "200", None)),
        (K1, D1, 2, 3, ("7", "Ann", "30", "X", "200", None)),
        (K2, D2, 1, 1, ("7", "Ann", "30", "X", "200", None)),
        (K2, D2, 1, 2, ("7", "Ann", "30", "X", "100", None)),
    ])
    got = [(r.version_no, r.salary, r.valid_from, r.valid_to, r.is_current)
           for r in customer_versions(rows).orderBy("version_no").collect()]
    assert got == [(1, "100", D1, D1, False), (2, "200", D1, D2, False), (3, "100", D2, None, True)]


def test_rerun_with_same_stamp_gives_same_tables(spark, scratch):
    _land(f"{scratch}/raw", LINES)
    detail, stats = f"{scratch}/d", f"{scratch}/s"
    first = customer_etl(spark, f"{scratch}/raw", detail, stats, run_ts="2024-01-15 12:00:00")
    stats1 = sorted(map(tuple, first.stats.collect()), key=str)
    detail1 = sorted(map(tuple, read_detail(spark, detail).collect()), key=str)
    second = customer_etl(spark, f"{scratch}/raw", detail, stats, run_ts="2024-01-15 12:00:00")
    assert sorted(map(tuple, second.stats.collect()), key=str) == stats1
    assert sorted(map(tuple, read_detail(spark, detail).collect()), key=str) == detail1


def test_clock_stamp_is_one_value_per_write(spark, scratch):
    _land(f"{scratch}/raw", LINES)
    customer_etl(spark, f"{scratch}/raw", f"{scratch}/d")
    detail = read_detail(spark, f"{scratch}/d")
    assert detail.select("processed_date").distinct().count() == 1
    assert detail.select("year_month").distinct().count() == 1


def test_higher_try_drops_customers_it_no_longer_holds(spark):
    rows = _landed(spark, [
        (K1, D1, 2, 1, ("7", "Ann", "30", "X", "100", None)),
        (K1, D1, 2, 2, ("8", "Bo", "40", "Y", "200", None)),
        (K1B, D1, 3, 1, ("7", "Ann", "30", "X", "100", None)),
    ])
    one_go = _snapshot(merge_state(None, rows))
    assert one_go == [(7, "30", 1)]
    try1, try2 = rows.filter(F.col("object_key") == K1), rows.filter(F.col("object_key") == K1B)
    assert _snapshot(merge_state(merge_state(None, try1), try2)) == one_go
    assert _snapshot(merge_state(merge_state(None, try2), try1)) == one_go


def test_upsert_job_matches_one_merge_in_any_order(spark, scratch):
    from lakesmith.plans.snapshots import upsert_batch

    rows = _landed(spark, [
        (K1, D1, 2, 1, ("7", "Ann", "30", "X", "100", None)),
        (K1, D1, 2, 2, ("8", "Bo", "40", "Y", "200", None)),
        (K1B, D1, 3, 1, ("7", "Ann", "30", "X", "100", None)),
        (K2, D2, 1, 1, ("9", "Cy", "50", "Z", "300", None)),
    ])
    want = sorted((r.id, r.row_count) for r in snapshot_from_state(merge_state(None, rows)).collect())
    for order in ([K1, K2, K1B, K1], [K1B, K1, K2]):
        root = f"{scratch}/{len(order)}"
        for key in order:
            snap = upsert_batch(spark, rows.filter(F.col("object_key") == key), f"{root}/state", f"{root}/snap")
        assert sorted((r.id, r.row_count) for r in snap.collect()) == want == [(7, 1), (9, 1)]


def test_try_without_valid_ids_still_supersedes(spark):
    # Made-up retry whose lines all carry junk ids.
    rows = _landed(spark, [
        (K1, D1, 2, 1, ("7", "Ann", "30", "X", "100", None)),
        (K1B, D1, 3, 1, ("N/A", "Ann", "30", "X", "100", None)),
        (K2, D2, 1, 1, ("9", "Cy", "50", "Z", "300", None)),
    ])
    try1, try2, other = (rows.filter(F.col("object_key") == k) for k in (K1, K1B, K2))
    want = [(9, "50", 1)]
    assert _snapshot(merge_state(None, rows)) == want
    assert _snapshot(merge_state(merge_state(merge_state(None, try1), other), try2)) == want
    assert _snapshot(merge_state(merge_state(None, try2), try1)) == []


def test_daily_and_monthly_command_lines(spark, scratch):
    from lakesmith.plans import daily_run, monthly_refresh
    from lakesmith.sources import read_table

    rows = _state_rows(spark)
    rows.write.parquet(f"{scratch}/rows")
    assert daily_run.main(["--rows-path", f"{scratch}/rows", "--drop-date", "2024-03-01",
                           "--lake-root", f"{scratch}/lake", "--run-ts", "2024-03-02 06:00:00"]) == 0
    assert daily_run.main(["--rows-path", f"{scratch}/rows", "--drop-date", "2024-03-09",
                           "--lake-root", f"{scratch}/lake"]) == 1
    assert monthly_refresh.main(["--rows-path", f"{scratch}/rows", "--detail-path", f"{scratch}/detail",
                                 "--month", "2024-03", "--month", "2024-03"]) == 0
    assert read_table(spark, f"{scratch}/detail").count() == 6


def test_daily_rerun_gives_same_report_and_tables(spark, scratch):
    from lakesmith.plans.daily_run import lake_paths, run_day
    from lakesmith.sources import read_table

    rows = _state_rows(spark)
    lake = f"{scratch}/lake"
    paths = lake_paths(lake, D1)

    def snapshot():
        detail = sorted(map(tuple, read_detail(spark, paths["detail"]).drop("processed_date").collect()), key=str)
        stats = sorted(map(tuple, read_table(spark, paths["stats"]).collect()), key=str)
        return detail, stats

    first = tuple(run_day(spark, rows, D1, "2024-03-02 06:00:00", lake).first())
    tables_first = snapshot()
    second = tuple(run_day(spark, rows, D1, "2024-03-02 06:00:00", lake).first())
    assert first == second == (D1, 1, 2, 2, 2, True)
    assert snapshot() == tables_first


def test_columns_follow_the_header(spark, scratch):
    # Customer files made up for the test: another order, a new column, a missing one.
    os.makedirs(f"{scratch}/in/a b")
    for name, text in {
        "a b/1.csv": "id,name,age,city,salary\n1,Ann,25,X,30000\n",
        "2.csv": 'salary,city,age,name,id,tier,segment\n50000,X,41,"Lee, Bo",2,gold,s9\n',
    }.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    assert main(["--input-path", f"{scratch}/in", "--output-path", f"{scratch}/out/detail"]) == 0
    rows = read_detail(spark, f"{scratch}/out/detail").orderBy("id").collect()
    assert [(r.id, r.name, r.age, r.salary, r.tier, r.segment, r.age_category) for r in rows] == [
        ("1", "Ann", "25", "30000", None, None, "Young"), ("2", "Lee, Bo", "41", "50000", "gold", "s9", "Middle")]


def test_daily_run_rejects_line_breaks_and_keeps_tables(spark, scratch):
    from lakesmith.plans.daily_run import run_day

    rows = _landed(spark, [(K1, D1, 2, 1, ("7", "Ann", "30", "X", "100", None)), (K2, D2, 2, 1, ("8", "B\nC", "30", "X", "100", None))])
    run_day(spark, rows, D1, "2024-03-02 06:00:00", f"{scratch}/lake")
    with pytest.raises(ValueError):
        run_day(spark, rows, D2, "2024-03-02 06:00:00", f"{scratch}/lake")
    with pytest.raises(OutputCheckFailed):
        run_day(spark, rows, dt.date(2030, 1, 1), "2024-03-02 06:00:00", f"{scratch}/lake")
    assert read_detail(spark, f"{scratch}/lake/processed/customers_processed").count() == 1


def test_upsert_rebuilds_a_lost_snapshot_and_keeps_rejected_rows(spark, scratch):
    rows = _landed(spark, [(K1, D1, 2, 1, ("1", "A", "30", "X", "1", None)), (K1, D1, 2, 2, ("?", "B", "30", "X", "1", None)),
                           (K2, D1, 3, 1, ("2", "C", "30", "X", "1", None)), (K2, D1, 3, 2, ("!", "D", "30", "X", "1", None))])
    first, second = (rows.where(F.col("object_key") == k) for k in (K1, K2))
    upsert_batch(spark, first, f"{scratch}/state", f"{scratch}/now", f"{scratch}/rejected")
    got = upsert_batch(spark, second, f"{scratch}/state", f"{scratch}/another", f"{scratch}/rejected")
    assert sorted(r.id for r in got.collect()) == [1, 2]
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/rejected").collect()) == ["!", "?"]


def test_a_file_merged_again_unchanged_writes_nothing(spark, scratch):
    rows = _state_rows(spark)
    first = upsert_batch(spark, rows, f"{scratch}/state", f"{scratch}/now")
    again = upsert_batch(spark, rows.where(F.col("drop_date") == D1), f"{scratch}/state", f"{scratch}/now")
    assert again.inputFiles() == first.inputFiles()
    assert sorted((r.id, r.age, r.row_count) for r in again.collect()) == [(7, "31", 2), (8, "40", 1)]


def test_upsert_of_a_file_that_arrives_in_parts(spark, scratch):
    rows = _landed(spark, [(K1, D1, 2, n, (i, "A", "30", "X", "1", None)) for n, i in enumerate(("1", "2", "1", "3"), 1)])
    for part in (F.col("line_no") < 3, F.col("line_no") > 2, F.col("line_no") < 3):
        got = upsert_batch(spark, rows.where(part), f"{scratch}/state", f"{scratch}/now")
    assert sorted((r.id, r.row_count) for r in got.collect()) == [(1, 2), (2, 1), (3, 1)]


def test_retries_that_move_a_value_are_told_apart(spark):
    again = K1.replace("_try1", "_try2")
    rows = _landed(spark, [(K1, D1, 2, 1, ("1", "A", None, "X", "1", None)), (again, D1, 3, 1, ("1", None, "A", "X", "1", None))])
    assert [r.consistent for r in retry_consistency(rows).collect()] == [False]


def test_landed_files_are_read_once(spark, scratch):
    from lakesmith.sources.csv import landed_by_header

    # Made-up files: other column order, a quoted header, short, long and blank lines, no data lines.
    files = {
        "a.csv": "id,name,age\n1,\"Ann, A\",30\n2,Bo\n\n3,Cy,40,more\n",
        "b.csv": "\ufeffage,\"id\",note\r\n50,4,\"say \"\"hi\"\"\"\r\n",
        "c.csv": "id,name\n",
    }
    for name, text in files.items():
        (pathlib.Path(scratch) / name).write_text(text, encoding="utf-8", newline="")
    with landed_by_header(spark, scratch, ("id", "name")) as rows:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        got = sorted(tuple(r) for r in rows.collect())
        assert rows.columns == ["id", "name", "age", "note"]
    assert got == [("1", "Ann, A", "30", None), ("2", "Bo", None, None), ("3", "Cy", "40", None), ("4", None, "50", 'say "hi"')]
    # The lines come from the one scan that was kept; nothing scans the files as CSV again.
    assert "InMemoryTableScan" in plan and "FileScan csv" not in plan


def test_stores_need_credentials(monkeypatch):
    from lakesmith.session import store_settings

    monkeypatch.delenv("AWS_ACCESS_KEY_ID", raising=False)
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "made-up")
    assert store_settings(None) == {}
    with pytest.raises(RuntimeError, match="AWS_ACCESS_KEY_ID"):
        store_settings("http://store.example:9000")


def test_failed_buckets_are_counted(spark):
    report = spark.createDataFrame([(f"b{i:03}", i == 0) for i in range(131)], "bucket string, passed boolean")
    with pytest.raises(OutputCheckFailed, match="b001, .*b100, and 30 more"):
        require_passed(report)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo", "UTC"])
def test_days_close_by_utc(spark, zone):
    from lakesmith.streaming.watermark import count_on_time

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # The day of 10 March 2024 (a clock change in New York) closes at midnight UTC after 12 March.
        rows = spark.sql("select date'2024-03-10' as drop_date, timestamp'2024-03-12 23:59:59Z' + make_dt_interval(0, 0, 0, s) as landed_at from values (0), (1), (2) as t(s)")
        assert count_on_time(rows).first()["rows"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
