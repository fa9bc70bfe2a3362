"""Keyed customer tables: the upserted current-state table, the change history
and the validated/quarantined split of landed rows.

The upsert compares arriving rows with the stored current rows. A new version of the
keyed table is written beside the old one and notes which files it holds, so a file
that comes again unchanged costs nothing. The landed rows are kept too: when a later
try replaces a merged file, the customers of that file are derived from them anew.
Merging is order-free and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith import tables
from lakesmith.functions.paths import drop_key, try_number
from lakesmith.functions.stamps import month_bounds, month_label
from lakesmith.operators.customers import changes_by_month
from lakesmith.operators.customers import customer_versions as versions_of
from lakesmith.operators.customers import (
    ORDER,
    PAYLOAD,
    invalid_id_rows,
    merge_current,
    merge_deletions,
    one_each,
    with_customer_id,
    without_deleted,
)
from lakesmith.operators.customers import current_rows as current_customers
from lakesmith.operators.drops import best_tries, file_contents, latest_tries
from lakesmith.operators.joins import join_checked
from lakesmith.operators.quality import split_valid, validate_rows
from lakesmith.plans.sql_parts import current_rows, customer_id, kept_rows, rejection_reason
from lakesmith.session import ensure_checkpoint_dir, new_run_dir
from lakesmith.sinks.tables import stored_schema, write_table
from lakesmith.sinks.versions import notes_path, replace_files, version_folders
from lakesmith.sources.parquet import read_table
from lakesmith.tables import CUSTOMER_FIELDS

# The note of a keyed table's version that lists the files merged into it.
MERGED_FILES = "merged-files"


def upsert_batch(
    spark: SparkSession,
    batch_rows: DataFrame,
    state_path: str,
    snapshot_path: str,
    rejected_path: str | None = None,
) -> DataFrame:
    """Merge one batch of landed rows into the keyed table; returns the snapshot.

    ``state_path`` collects the rows of the merged files, and the keyed table at
    ``snapshot_path`` has versions (see ``sinks.versions``), so a job that stops leaves
    the table as it was and can be run again. Rows without a valid id are
    written aside to ``rejected_path``, replacing those that the same files set aside before.
    """
    ensure_checkpoint_dir(spark)
    if rejected_path:
        _set_aside(spark, batch_rows, rejected_path)
    rows = batch_rows.select(*ORDER, *CUSTOMER_FIELDS)
    folder = version_folders(spark, snapshot_path)[0]
    notes, earlier = notes_path(folder, MERGED_FILES), stored_schema(spark, state_path) is not None
    if stored_schema(spark, notes) is None:
        rows.write.mode("append").parquet(state_path)
        # No keyed table yet, or one that was lost: the collected rows hold every customer.
        if earlier:
            rows = _collected(spark, state_path, rows.schema)
        return _publish(spark, current_customers(rows), snapshot_path, best_tries(_files(rows)))

    known = read_table(spark, notes)
    arrived = join_checked(_files(rows), known, known.columns, "left_anti").select(*known.columns)
    files = known.withColumn("new", F.lit(False)).unionByName(arrived.withColumn("new", F.lit(True)))
    files = best_tries(files).checkpoint()
    new = files.where("new").drop("new")
    if new.isEmpty():
        return _keyed(spark, folder)
    taken = join_checked(rows, new.select("object_key"), "object_key", "left_semi")
    taken.select(*rows.columns).write.mode("append").parquet(state_path)
    # Merged files that came again with other rows, or that a later try replaces.
    changed = known.join(files.where("not new"), "object_key", "left_anti").unionByName(known.join(new, "object_key", "left_semi"))
    changed = changed.select("object_key").distinct().checkpoint()
    current = read_table(spark, folder)
    arriving = one_each(taken)
    if not changed.isEmpty():
        state = _collected(spark, state_path, rows.schema)
        again = with_customer_id(join_checked(state, changed, "object_key", "left_semi")).select("cid").distinct().checkpoint()
        current, arriving = (join_checked(x, again, "cid", "left_anti") for x in (current, arriving))
        current = current.unionByName(join_checked(one_each(latest_tries(state)), again, "cid", "left_semi"))
    return _publish(spark, merge_current(current.unionByName(arriving)), snapshot_path, files.drop("new").dropDuplicates(["object_key"]))


def _files(rows: DataFrame) -> DataFrame:
    return file_contents(rows).withColumns({"drop": drop_key("object_key"), "try": try_number("object_key")})


def _collected(spark: SparkSession, state_path: str, schema: T.StructType) -> DataFrame:
    """The rows of all merged files; those of a file that came more than once count once."""
    return read_table(spark, state_path, schema=schema).dropDuplicates(["object_key", "line_no"])


def _publish(spark: SparkSession, current: DataFrame, path: str, files: DataFrame) -> DataFrame:
    return _keyed(spark, replace_files(current, path, notes={MERGED_FILES: files}))


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder).select(F.col("cid").alias("id"), *PAYLOAD, "drop_date", "landed_at", "row_count")


def _set_aside(spark: SparkSession, batch_rows: DataFrame, path: str) -> None:
    rejected = invalid_id_rows(batch_rows)
    if stored_schema(spark, path) is not None:
        # Other files of these drop dates keep the rows they set aside.
        days = [r[0] for r in batch_rows.select("drop_date").distinct().collect()]
        held = read_table(spark, path, schema=rejected.schema).filter(F.col("drop_date").isin(days))
        others = held.join(batch_rows.select("object_key").distinct(), "object_key", "left_anti")
        rejected = rejected.unionByName(others.select(*rejected.columns).checkpoint())
    write_table(rejected, path, partition_by=("drop_date",), partition_overwrite="dynamic")


def customer_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed rows quarter by quarter in a scrambled order, then merge
    one quarter again; the final keyed table equals one merge of everything."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    root = new_run_dir(spark, "snapshot-upsert")
    months = sorted(r[0] for r in rows.select(month_label("drop_date")).distinct().collect())
    quarters = [months[i : i + 3] for i in range(0, len(months), 3)]
    sequence = quarters[::-1][::2] + quarters[::-1][1::2] + quarters[:1]
    snapshot = None
    for quarter in sequence:
        start, _ = month_bounds(quarter[0])
        _, end = month_bounds(quarter[-1])
        batch = rows.filter((F.col("drop_date") >= F.lit(start)) & (F.col("drop_date") < F.lit(end)))
        snapshot = upsert_batch(spark, batch, f"{root}/state", f"{root}/customers", f"{root}/rejected")
    return snapshot


def delete_batch(spark: SparkSession, markers: DataFrame, marks_path: str, rejected_path: str) -> DataFrame:
    """Merge landed deletion lines into the table of deletion marks; returns the marks.

    Only the drop dates of the batch are rewritten. Lines without a valid id are written
    aside, replacing those that the same files set aside before.
    """
    ensure_checkpoint_dir(spark)
    days = [r[0] for r in markers.select("drop_date").distinct().collect()]
    held = None
    if stored_schema(spark, marks_path) is not None:
        held = read_table(spark, marks_path).where(F.col("drop_date").isin(days)).checkpoint()
    write_table(merge_deletions(held, markers), marks_path, partition_by=("drop_date",), partition_overwrite="dynamic")
    rejected = invalid_id_rows(markers)
    if stored_schema(spark, rejected_path) is not None:
        others = read_table(spark, rejected_path, schema=rejected.schema).where(F.col("drop_date").isin(days))
        others = others.join(markers.select("object_key").distinct(), "object_key", "left_anti")
        rejected = rejected.unionByName(others.select(*rejected.columns).checkpoint())
    write_table(rejected, rejected_path, partition_by=("drop_date",), partition_overwrite="dynamic")
    return read_table(spark, marks_path)


def upsert_with_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table without deleted customers. Later files are merged before
    earlier ones, and the deletions twice; neither changes the result."""
    root = new_run_dir(spark, "upsert-with-deletes")
    rows, markers = (tables.load(spark, tables_dir, t) for t in (tables.CUSTOMER_ROWS, tables.CUSTOMER_DELETES))
    half = F.col("drop_date") >= F.lit("2024-07-01").cast("date")
    for part in (half, ~half):
        current = upsert_batch(spark, rows.where(part), f"{root}/state", f"{root}/customers", f"{root}/rejected")
    for batch in (markers.where(half), markers, markers.where(half)):
        marks = delete_batch(spark, batch, f"{root}/deletions", f"{root}/rejected-deletions")
    write_table(without_deleted(current, marks), f"{root}/active")
    return read_table(spark, f"{root}/active")


def customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the change history, store it keyed by (id, version_no) and read it back."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    path = new_run_dir(spark, "customer-versions")
    write_table(versions_of(rows), path)
    return read_table(spark, path)


def customer_changes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers first seen, customers whose details changed, and versions
    opened, per month, from the change history."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    return changes_by_month(versions_of(rows))


def raw_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark every landed row valid or give its first failing check; failing
    rows go to a quarantine table with their reason, the others unchanged to a
    table of valid rows beside it."""
    rows = tables.load(spark, tables_dir, tables.CUSTOMER_ROWS)
    root = new_run_dir(spark, "validation")
    valid, failed = split_valid(rows)
    write_table(valid, f"{root}/valid", partition_by=("drop_date",))
    write_table(failed, f"{root}/quarantine", partition_by=("drop_date",))
    checked = validate_rows(rows)
    return checked.select("object_key", "line_no", "valid", "reason")


# Reference SQL (DuckDB, over the landed rows) stating the keyed tables.
CUSTOMER_SNAPSHOT_UPSERT_SQL = f"""SELECT c.cid AS id, c.name, c.age, c.city, c.salary, c.tier, c.drop_date, c.landed_at, n.row_count
FROM {current_rows()} c
JOIN (SELECT {customer_id()} AS cid, count(*) AS row_count FROM {kept_rows()} GROUP BY 1) n USING (cid)"""
UPSERT_WITH_DELETES_SQL = f"""SELECT c.cid AS id, c.name, c.age, c.city, c.salary, c.tier, c.drop_date
FROM {current_rows()} c
LEFT JOIN (SELECT {customer_id()} AS cid, max(drop_date) AS deleted_on FROM {kept_rows('customer_deletes')} GROUP BY 1) d USING (cid)
WHERE d.deleted_on IS NULL OR d.deleted_on < c.drop_date"""
CUSTOMER_VERSIONS_SQL = f"""SELECT cid AS id, CAST(version_no AS INT) AS version_no, name, age, city, salary, tier,
       drop_date AS valid_from,
       lead(drop_date) OVER (PARTITION BY cid ORDER BY version_no) AS valid_to,
       lead(drop_date) OVER (PARTITION BY cid ORDER BY version_no) IS NULL AS is_current
FROM (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY cid ORDER BY drop_date, landed_at, object_key, line_no
                                          ROWS UNBOUNDED PRECEDING) AS version_no
  FROM (
    SELECT *, COALESCE(lag(name) OVER w IS DISTINCT FROM name OR lag(age) OVER w IS DISTINCT FROM age
                       OR lag(city) OVER w IS DISTINCT FROM city OR lag(salary) OVER w IS DISTINCT FROM salary
                       OR lag(tier) OVER w IS DISTINCT FROM tier, true)
              OR row_number() OVER w = 1 AS opens
    FROM (SELECT *, {customer_id()} AS cid FROM {kept_rows()}) WHERE cid IS NOT NULL
    WINDOW w AS (PARTITION BY cid ORDER BY drop_date, landed_at, object_key, line_no)
  )
) WHERE opens"""
VERSION_AT_DELETION_SQL = f"""SELECT d.object_key, d.line_no, d.cid AS id, d.drop_date AS deleted_on, v.version_no, v.valid_from,
       v.name, v.age, v.city, v.salary, v.tier
FROM (SELECT *, {customer_id()} AS cid FROM {kept_rows('customer_deletes')}) d
LEFT JOIN ({CUSTOMER_VERSIONS_SQL}) v
  ON v.id = d.cid AND v.valid_from <= d.drop_date AND (v.valid_to IS NULL OR v.valid_to > d.drop_date)
WHERE d.cid IS NOT NULL"""
CUSTOMER_CHANGES_BY_MONTH_SQL = f"""SELECT strftime(valid_from, '%Y-%m') AS year_month,
       count(*) FILTER (WHERE version_no = 1) AS new_customers,
       count(DISTINCT CASE WHEN version_no > 1 THEN id END) AS changed_customers,
       count(*) AS versions
FROM ({CUSTOMER_VERSIONS_SQL}) GROUP BY 1"""
RAW_ROW_VALIDATION_SQL = f"""SELECT object_key, line_no, reason IS NULL AS valid, reason
FROM (SELECT object_key, line_no, {rejection_reason()} AS reason FROM customer_rows)"""
