"""Table writes: overwrite, schema merge and enforcement, partition round
trips, path overlap, CSV dialect."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.sinks import SchemaConflict, check_disjoint, write_csv, write_table
from lakesmith.sources import CUSTOMER_CSV_SCHEMA, read_csv, read_landed_csv, read_table


def test_overwrite_replaces_everything(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(10), path)
    write_table(spark.range(3), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [0, 1, 2]


def test_merge_adds_columns_and_keeps_missing_ones(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1, "a")], "id long, name string"), path)
    write_table(spark.createDataFrame([(2, "gold")], "id long, tier string"), path, schema_mode="merge")
    back = read_table(spark, path)
    assert back.columns == ["id", "name", "tier"]
    assert [tuple(r) for r in back.collect()] == [(2, None, "gold")]


def test_type_change_rejected_before_writing(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1, "a")], "id long, name string"), path)
    for mode in ("merge", "enforce"):
        with pytest.raises(SchemaConflict):
            write_table(spark.createDataFrame([("x", "b")], "id string, name string"), path, schema_mode=mode)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(1, "a")]


def test_enforce_rejects_new_columns(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1, "a")], "id long, name string"), path, schema_mode="enforce")
    with pytest.raises(SchemaConflict):
        write_table(spark.createDataFrame([(1, "a", 3)], "id long, name string, x int"), path, schema_mode="enforce")
    write_table(spark.createDataFrame([(5,)], "id long"), path, schema_mode="enforce")
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(5, None)]


def test_partitioned_round_trip_keeps_text_with_known_schema(spark, scratch):
    path = f"{scratch}/t"
    cities = ["Chiang Mai", "a/b", "007", "", None, " Pad\t", "Ćelarovo"]
    df = spark.createDataFrame([(i, c, "2024-01") for i, c in enumerate(cities)], "id long, city string, year_month string")
    write_table(df, path, partition_by=("city", "year_month"))
    back = read_table(spark, path, schema=df.schema, columns=df.columns)
    got = {r.id: r.city for r in back.collect()}
    assert got == {0: "Chiang Mai", 1: "a/b", 2: "007", 3: None, 4: None, 5: " Pad\t", 6: "Ćelarovo"}


def test_static_overwrite_drops_earlier_months_dynamic_keeps_them(spark, scratch):
    jan = spark.createDataFrame([(1, "X", "2024-01")], "id long, city string, year_month string")
    feb = spark.createDataFrame([(2, "X", "2024-02")], "id long, city string, year_month string")
    static, dynamic = f"{scratch}/s", f"{scratch}/d"
    for path, mode in ((static, "static"), (dynamic, "dynamic")):
        write_table(jan, path, partition_by=("city", "year_month"), partition_overwrite=mode)
        write_table(feb, path, partition_by=("city", "year_month"), partition_overwrite=mode)
    assert sorted(r.id for r in read_table(spark, static).collect()) == [2]
    assert sorted(r.id for r in read_table(spark, dynamic).collect()) == [1, 2]


def test_overlapping_paths_rejected():
    with pytest.raises(ValueError):
        check_disjoint(["/lake/processed/t"], ["/lake/processed/t/"])
    with pytest.raises(ValueError):
        check_disjoint(["/lake/out", "/lake/out/stats"])
    with pytest.raises(ValueError):
        check_disjoint(["file:/lake/in/sub"], ["/lake/in"])
    check_disjoint(["/lake/out", "/lake/out2"], ["/lake/in"])


def test_write_rejects_output_overlapping_input(spark, scratch):
    src = f"{scratch}/in"
    write_table(spark.range(3), src)
    with pytest.raises(ValueError):
        write_table(read_table(spark, src), src, inputs=[src])
    assert read_table(spark, src).count() == 3


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up names with commas, quotes, padding and non-ASCII letters.
    names = ['Doe, Jane', 'Say "hi"', '  padded  ', 'Łucja Núñez', "O'Brien", "tab\there", "x" * 5000]
    df = spark.createDataFrame(
        [(str(i), n, "40", "  Chiang Mai", None, "") for i, n in enumerate(names)], CUSTOMER_CSV_SCHEMA
    )
    path = f"{scratch}/csv"
    write_csv(df, path)
    write_csv(df, path)
    back = read_landed_csv(spark, path, source_column=None, recursive=False)
    got = sorted((r.id, r.name, r.city, r.salary, r.tier) for r in back.collect())
    assert got == sorted((str(i), n, "  Chiang Mai", None, None) for i, n in enumerate(names))


def test_short_and_long_lines_and_inference(spark, scratch):
    path = f"{scratch}/ragged.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,name,age,city,salary\n1,A,30,X,100\n2,B,n/a,Y\n3,C,41,Z,200,extra\n")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["id", "name", "age", "city", "salary"]])
    got = sorted(tuple(r) for r in read_csv(spark, path, schema=schema).collect())
    assert got == [("1", "A", "30", "X", "100"), ("2", "B", "n/a", "Y", None), ("3", "C", "41", "Z", "200")]
    inferred = read_csv(spark, path, infer_schema=True)
    assert dict(inferred.dtypes)["id"] == "int"


def test_header_only_csv_gives_no_rows(spark, scratch):
    os.makedirs(f"{scratch}/h")
    with open(f"{scratch}/h/empty.csv", "w") as f:
        f.write("id,name,age,city,salary\n")
    assert read_landed_csv(spark, f"{scratch}/h").count() == 0


def test_delta_without_its_jars_fails_loudly(spark, scratch):
    with pytest.raises(Exception, match="(?i)delta"):
        write_table(spark.range(1), f"{scratch}/d", fmt="delta", schema_mode="merge")


def test_folder_inventory_lists_data_files(spark, scratch):
    from lakesmith.sources import folder_inventory

    df = spark.range(12).withColumn("city", (F.col("id") % 3).cast("string"))
    write_table(df, f"{scratch}/t", partition_by=("city",))
    objects, total_bytes, data_files = tuple(folder_inventory(spark, f"{scratch}/t").first())
    assert objects == data_files == 3 and total_bytes > 0


def test_line_numbers_across_file_splits(spark, scratch):
    from lakesmith.sources.csv import with_line_numbers

    path = f"{scratch}/big.csv"
    n = 20000
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,name,age,city,salary\n")
        for i in range(1, n + 1):
            f.write(f"{i},name {i},{i % 90},City {i % 7},{30000 + i}\n")
    with open(f"{scratch}/small.csv", "w", encoding="utf-8") as f:
        f.write("id,name,age,city,salary\n1,a,1,X,1\n2,b,2,Y,2\n")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["id", "name", "age", "city", "salary"]])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        df = with_line_numbers(read_csv(spark, [path, f"{scratch}/small.csv"], schema=schema))
        assert df.rdd.getNumPartitions() > 1
        got = df.select("source_file", "id", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = [r for r in got if r.source_file.endswith("big.csv")]
    assert len(big) == n and all(int(r.id) == r.line_no for r in big)
    small = sorted((r.id, r.line_no) for r in got if r.source_file.endswith("small.csv"))
    assert small == [("1", 1), ("2", 2)]
