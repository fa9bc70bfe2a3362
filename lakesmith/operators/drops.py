"""Operators over landed customer rows (one row per data line of a landed file).

Retried landings put the same lines under a higher ``_tryN``; only the highest
try of a drop counts. The kept-file list has one row per file, so it is built
by aggregating file keys and joined back with a size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.functions.numbers import parse_id
from lakesmith.functions.paths import drop_key, try_number
from lakesmith.functions.stamps import month_label, utc_date
from lakesmith.functions.text import tier_key
from lakesmith.operators.dealing import deal_out
from lakesmith.operators.joins import join_checked
from lakesmith.tables import CUSTOMER_FIELDS


def best_tries(files: DataFrame) -> DataFrame:
    """Of files with their ``drop`` and ``try``, those with the highest try of their drop."""
    best = F.max("try").over(Window.partitionBy("drop"))
    return files.withColumn("best", best).where("try = best").drop("best")


def landed_files(rows: DataFrame) -> DataFrame:
    """One row per landed file: ``object_key``, its drop key and try number."""
    return (
        rows.select("object_key")
        .distinct()
        .withColumns({"drop": drop_key("object_key"), "try": try_number("object_key")})
    )


def kept_files(rows: DataFrame) -> DataFrame:
    """The files that count: for each drop, the one with the highest try.

    The choice is made on the one-row-per-file table (a window over the few
    tries of each drop), so the key parsing runs once per file, not per row.
    """
    return best_tries(landed_files(rows)).select("object_key")


def superseded_files(rows: DataFrame) -> DataFrame:
    """Files replaced by a later try of the same drop (only retried drops have any)."""
    files = landed_files(rows)
    best = F.max("try").over(Window.partitionBy("drop"))
    return files.withColumn("best", best).filter(F.col("try") < F.col("best")).select("object_key")


def latest_tries(rows: DataFrame) -> DataFrame:
    """Rows of the highest try of each drop; earlier tries are dropped.

    The filter is an anti join with the superseded files, a list far shorter
    than the kept files (only retried drops contribute), so it is broadcast in
    all but extreme cases; beyond the bound it is a shuffle join.
    """
    return join_checked(rows, superseded_files(rows), "object_key", "left_anti")


def dedup_lines(rows: DataFrame) -> DataFrame:
    """Within each file, lines with equal text fields (NULL equal to NULL) count
    once; the lowest ``line_no`` stays. Equal lines of different files stay.

    Few lines are repeated, so they are dealt out before they are grouped: otherwise each
    task would hold nearly all the lines that it reads.
    """
    file_cols = [c for c in ("object_key", "drop_date", "landed_at") if c in rows.columns]
    fields = [c for c in CUSTOMER_FIELDS if c in rows.columns]
    return deal_out(rows, (*file_cols, *fields), rows.count()).groupBy(*file_cols, *fields).agg(F.min("line_no").alias("line_no"))


def drop_dedup(rows: DataFrame) -> DataFrame:
    """Highest tries only, then repeated lines collapsed."""
    return dedup_lines(latest_tries(rows)).select("object_key", "line_no", *CUSTOMER_FIELDS)


def drop_row_counts(rows: DataFrame) -> DataFrame:
    """Per landed file: its drop date, data rows and greatest line number."""
    return rows.groupBy("object_key").agg(
        F.max("drop_date").alias("drop_date"),
        F.count(F.lit(1)).alias("rows"),
        F.max("line_no").alias("max_line_no"),
    )


def late_drops(rows: DataFrame) -> DataFrame:
    """Files whose landing (UTC date) is after their drop date, with days late."""
    files = rows.groupBy("object_key").agg(
        F.max("drop_date").alias("drop_date"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    days = F.datediff(utc_date("landed_at"), F.col("drop_date"))
    return (
        files.withColumn("days_late", days.cast("int"))
        .filter(F.col("days_late") > 0)
        .select("object_key", "drop_date", "landed_at", "days_late", "rows")
    )


def daily_landing_volume(rows: DataFrame) -> DataFrame:
    """Per drop date: files, retried files, rows and distinct valid customer ids.

    Files and rows come from a per-file aggregate and customers from a
    per-(date, id) aggregate, instead of several distinct counts over the raw
    rows (which Spark would expand once per distinct column).
    """
    per_file = rows.groupBy("drop_date", "object_key").agg(F.count(F.lit(1)).alias("rows"))
    files = per_file.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(try_number("object_key") > 1, True)).alias("retried_files"),
        F.sum("rows").cast("bigint").alias("rows"),
    )
    ids = (
        rows.select("drop_date", parse_id("id").alias("cid"))
        .filter(F.col("cid").isNotNull())
        .distinct()
        .groupBy("drop_date")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return (
        files.join(ids, "drop_date", "left")
        .select("drop_date", "files", "retried_files", "rows", F.coalesce("customers", F.lit(0)).alias("customers"))
    )


# Files carry the loyalty tier column from this drop date on.
TIER_SINCE = dt.date(2024, 7, 1)


def tier_mix_by_month(rows: DataFrame, since: dt.date = TIER_SINCE) -> DataFrame:
    """Rows per (drop month, normalised tier) from ``since`` on, highest tries only."""
    recent = rows.filter(F.col("drop_date") >= F.lit(since))
    return (
        latest_tries(recent)
        .groupBy(month_label("drop_date").alias("year_month"), tier_key("tier").alias("tier"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _line_fingerprint():
    # A hash passes over NULLs, so where they stand is hashed too.
    return F.xxhash64("line_no", *[F.col(c).isNull() for c in CUSTOMER_FIELDS], *[F.col(c) for c in CUSTOMER_FIELDS])


def file_contents(rows: DataFrame) -> DataFrame:
    """Per landed file: its dates, rows and an order-free fingerprint (XOR of per-line
    hashes), by which a file that is sent again unchanged is known."""
    return rows.groupBy("object_key").agg(
        F.max("drop_date").alias("drop_date"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.bit_xor(_line_fingerprint()).alias("fp"),
    )


def retry_consistency(rows: DataFrame) -> DataFrame:
    """Drops landed more than once: how many tries, their row counts, and
    whether every try holds the same lines (line numbers and text) in the same
    places. A retry should re-send the file unchanged; a mismatch means the
    highest try silently differs from what was first delivered.

    Each file is reduced to its row count and fingerprint before the per-drop comparison.
    """
    per_drop = file_contents(rows).groupBy(drop_key("object_key").alias("drop")).agg(
        F.max("drop_date").alias("drop_date"),
        F.count(F.lit(1)).alias("tries"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
        F.count_distinct("rows", "fp").alias("versions"),
    )
    return per_drop.filter(F.col("tries") > 1).select(
        "drop", "drop_date", "tries", "min_rows", "max_rows", (F.col("versions") == 1).alias("consistent")
    )


def repeated_lines_by_file(rows: DataFrame) -> DataFrame:
    """Files holding repeated lines (equal text fields, NULL equal to NULL):
    rows, distinct lines and the repeats that de-duplication removes."""
    fields = [c for c in CUSTOMER_FIELDS if c in rows.columns]
    # Dealt out before they are grouped, as in ``dedup_lines``.
    per_line = deal_out(rows, ("object_key", *fields), rows.count()).groupBy("object_key", *fields).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("object_key").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_file.withColumn("repeated_lines", F.col("rows") - F.col("distinct_lines")).filter(
        F.col("repeated_lines") > 0
    )


def missing_drop_days(rows: DataFrame, until: dt.date) -> DataFrame:
    """Unbroken runs of days on which a feed (a bucket) landed no file, from its first
    drop date to ``until``: bucket, gap_start, gap_end and the number of days."""
    feed = F.regexp_extract("object_key", "^s3a://([^/]+)/", 1).alias("bucket")
    landed = rows.select(feed, "drop_date").where(F.col("drop_date") <= F.lit(until)).distinct()
    following = F.lead("drop_date", 1, until + dt.timedelta(days=1)).over(Window.partitionBy("bucket").orderBy("drop_date"))
    gaps = landed.withColumn("following", following).withColumn("days", F.datediff("following", "drop_date") - 1).where("days > 0")
    return gaps.select("bucket", F.date_add("drop_date", 1).alias("gap_start"), F.date_sub("following", 1).alias("gap_end"), "days")
