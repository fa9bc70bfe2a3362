"""Customer state derived from landed rows: the current row per customer, a
point-in-time snapshot, a keyed upsert state and the change history.

The current row of a customer is the one with the latest drop date, then the
later landing, the greater object key and the greater line number. It is picked
with ``max`` over a struct whose leading fields are that order. Spark sorts rows for
such a maximum, so they are dealt out by customer first: otherwise each task would
sort all rows that it reads. A customer with very many rows is reduced in parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.functions.numbers import parse_id
from lakesmith.functions.paths import drop_key, try_number
from lakesmith.functions.stamps import parse_run_ts, run_stamp
from lakesmith.operators.dealing import deal_out
from lakesmith.operators.drops import latest_tries
from lakesmith.operators.joins import join_checked

ORDER = ("drop_date", "landed_at", "object_key", "line_no")
PAYLOAD = ("name", "age", "city", "salary", "tier")
#: Rows from which on a customer is reduced in parts, and how many parts.
BUSY_ROWS, BUSY_PARTS = 1_000_000, 256


def with_customer_id(rows: DataFrame, out: str = "cid") -> DataFrame:
    """Rows with a valid id, the id parsed to a bigint in ``out``."""
    return rows.withColumn(out, parse_id("id")).filter(F.col(out).isNotNull())


def invalid_id_rows(rows: DataFrame) -> DataFrame:
    """Rows whose id is not a customer number; they are set aside."""
    return rows.filter(parse_id("id").isNull())


def _winner(payload: tuple[str, ...] = PAYLOAD) -> Column:
    return F.max(F.struct(*[F.col(c) for c in (*ORDER, *payload)])).alias("w")


def current_rows(rows: DataFrame, payload: tuple[str, ...] = PAYLOAD) -> DataFrame:
    """The current row per valid customer id among the highest tries.

    Columns: ``cid`` and the winner's order and ``payload`` fields, plus
    ``row_count`` (counted rows of that id). Only these fields are read and shuffled.
    """
    return merge_current(one_each(latest_tries(rows), payload), payload)


def one_each(rows: DataFrame, payload: tuple[str, ...] = PAYLOAD) -> DataFrame:
    """Each row with a valid id as the current row of a customer who has no other."""
    return with_customer_id(rows).select("cid", *ORDER, *payload, F.lit(1).cast("bigint").alias("row_count"))


def merge_current(current: DataFrame, payload: tuple[str, ...] = PAYLOAD) -> DataFrame:
    """One current row per customer out of those found in separate sets of files."""
    total, busy = customer_load(current)
    if busy:
        part = F.pmod(F.xxhash64("object_key", "line_no"), F.lit(BUSY_PARTS))
        reduced = _pick(current.where(F.col("cid").isin(busy)).withColumn("part", part), ("cid", "part"), payload, total)
        current = current.where(~F.col("cid").isin(busy)).unionByName(reduced.drop("part"))
    return _pick(current, ("cid",), payload, total)


def _pick(current: DataFrame, keys: tuple[str, ...], payload: tuple[str, ...], total: int) -> DataFrame:
    picked = deal_out(current, keys, total).groupBy(*keys).agg(_winner(payload), F.sum("row_count").alias("row_count"))
    return picked.select(*keys, *[F.col(f"w.{c}").alias(c) for c in (*ORDER, *payload)], "row_count")


def customer_load(rows: DataFrame) -> tuple[int, list[int]]:
    """The number of rows, and the customers with over ``BUSY_ROWS`` of them, found by a
    sketch in the same scan."""
    found = rows.agg(F.count(F.lit(1)).alias("rows"), F.expr("approx_top_k(cid, 100, 10000)").alias("top")).first()
    return found["rows"], [t["item"] for t in found["top"] or [] if t["count"] > BUSY_ROWS]


def busy_customers(rows: DataFrame) -> list[int]:
    """Customers with over ``BUSY_ROWS`` rows."""
    return customer_load(rows)[1]


def snapshot_as_of(rows: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The current-customer table as it stood at ``as_of``: only files landed by
    then count, even when a later landing is for an earlier drop."""
    cutoff = run_stamp(parse_run_ts(as_of))
    cur = current_rows(rows.filter(F.col("landed_at") <= cutoff))
    return cur.select(F.col("cid").alias("id"), *PAYLOAD, "drop_date")


# Upsert state: one row per (customer, drop) holding that drop's highest try
# seen so far, its row count for the customer and the customer's best row in
# it, plus one marker row per (drop, try) with a NULL customer, so that a try
# whose rows all lack a valid id still supersedes the tries before it.
STATE_COLUMNS = ("cid", "drop", "try", "rows", "w", "drop_date")


def drop_contributions(rows: DataFrame) -> DataFrame:
    """A batch of landed rows as upsert state rows; invalid ids are left out."""
    keyed = rows.withColumns({"drop": drop_key("object_key"), "try": try_number("object_key")})
    per_try = with_customer_id(keyed).groupBy("cid", "drop", "try").agg(F.count(F.lit(1)).alias("rows"), _winner())
    per_try = per_try.withColumn("drop_date", F.col("w.drop_date"))
    markers = keyed.groupBy("drop", "try").agg(F.max("drop_date").alias("drop_date")).select(
        F.lit(None).cast("bigint").alias("cid"),
        "drop",
        "try",
        F.lit(0).cast("bigint").alias("rows"),
        F.lit(None).cast(per_try.schema["w"].dataType).alias("w"),
        "drop_date",
    )
    return keep_highest_try(per_try.select(*STATE_COLUMNS).unionByName(markers))


def keep_highest_try(state: DataFrame) -> DataFrame:
    """Keep only each drop's highest try (whichever customers it holds), then
    one state row per (customer, drop).

    The per-drop maximum is one row per drop, joined back with a size-checked
    broadcast; a customer present only in a superseded try loses that drop.
    """
    best = state.groupBy("drop").agg(F.max("try").alias("try"))
    top = join_checked(state, best, ["drop", "try"], "left_semi")
    one = top.groupBy("cid", "drop").agg(
        F.max(F.struct("try", "rows", "w")).alias("b"), F.max("drop_date").alias("drop_date")
    )
    return one.select(
        "cid", "drop", F.col("b.try").alias("try"), F.col("b.rows").alias("rows"), F.col("b.w").alias("w"), "drop_date"
    )


def merge_state(state: DataFrame | None, batch_rows: DataFrame) -> DataFrame:
    """Upsert a batch of landed rows into the state.

    Merging is order-free and idempotent: a drop's higher try replaces its
    lower one whichever arrives first (all of it, including customers the
    higher try no longer holds), and merging the same files again gives the
    same state.
    """
    incoming = drop_contributions(batch_rows)
    if state is None:
        return incoming
    return keep_highest_try(state.select(*STATE_COLUMNS).unionByName(incoming))


def deletion_marks(markers: DataFrame) -> DataFrame:
    """Landed deletion lines as (cid, drop, try, drop_date), each once. Lines without a
    valid id keep a NULL ``cid``, so that their file still replaces earlier tries."""
    return markers.select(
        parse_id("id").alias("cid"), drop_key("object_key").alias("drop"), try_number("object_key").alias("try"), "drop_date"
    ).distinct()


def merge_deletions(stored: DataFrame | None, markers: DataFrame) -> DataFrame:
    """Deletion marks of the highest try of each drop; merging is order-free and idempotent."""
    marks = deletion_marks(markers)
    if stored is not None:
        marks = stored.select(*marks.columns).unionByName(marks).distinct()
    best = marks.groupBy("drop").agg(F.max("try").alias("try"))
    return join_checked(marks, best, ["drop", "try"], "left_semi").select("cid", "drop", "try", "drop_date")


def without_deleted(current: DataFrame, marks: DataFrame) -> DataFrame:
    """Current customers but those deleted on or after their row's drop date."""
    last = marks.where("cid is not null").groupBy(F.col("cid").alias("id")).agg(F.max("drop_date").alias("deleted_on"))
    kept = current.join(last, "id", "left").where("deleted_on is null or deleted_on < drop_date")
    return kept.select("id", *PAYLOAD, "drop_date")


def snapshot_from_state(state: DataFrame) -> DataFrame:
    """The keyed current-customer table: one row per id with the winner's text
    fields, drop date and landing time, and the counted rows of that id."""
    per_id = state.filter(F.col("cid").isNotNull()).groupBy("cid").agg(F.max("w").alias("w"), F.sum("rows").cast("bigint").alias("row_count"))
    return per_id.select(
        F.col("cid").alias("id"),
        *[F.col(f"w.{c}").alias(c) for c in PAYLOAD],
        F.col("w.drop_date").alias("drop_date"),
        F.col("w.landed_at").alias("landed_at"),
        "row_count",
    )


def _history_input(rows: DataFrame) -> DataFrame:
    valid = with_customer_id(latest_tries(rows))
    return valid.select("cid", *ORDER, F.struct(*[F.col(c) for c in PAYLOAD]).alias("v"))


def _versions_by_file(seq: DataFrame) -> DataFrame:
    """Versions of all customers, without ordering all rows of one in one task.

    All rows of one landed file share its drop date and landing time, so a
    customer's sequence is its files in order, each file's lines by line_no.
    Lines are compared within each (customer, file) first; a per-file summary
    (first and last version text, openings inside the file) then carries the
    comparison, the numbering and the end dates across files.
    """
    in_file = Window.partitionBy("cid", "object_key").orderBy("line_no")
    prev = F.lag("v").over(in_file)
    lines = seq.withColumns(
        {"first": prev.isNull(), "opens_in": F.when(prev.isNull(), F.lit(False)).otherwise(~prev.eqNullSafe(F.col("v")))}
    )
    lines = lines.withColumn(
        "local_no", F.sum(F.col("opens_in").cast("int")).over(in_file.rowsBetween(Window.unboundedPreceding, 0))
    )
    files = lines.groupBy("cid", "object_key").agg(
        F.max("drop_date").alias("drop_date"),
        F.max("landed_at").alias("landed_at"),
        F.min_by("v", "line_no").alias("first_v"),
        F.max_by("v", "line_no").alias("last_v"),
        F.sum(F.col("opens_in").cast("int")).alias("n_in"),
    )
    across = Window.partitionBy("cid").orderBy("drop_date", "landed_at", "object_key")
    back = Window.partitionBy("cid").orderBy(F.desc("drop_date"), F.desc("landed_at"), F.desc("object_key"))
    files = files.withColumn(
        "first_opens", ~F.lag("last_v").over(across).eqNullSafe(F.col("first_v"))
    ).withColumn("opens_file", F.col("first_opens").cast("int") + F.col("n_in"))
    files = files.withColumns(
        {
            "before": F.coalesce(F.sum("opens_file").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            # Looking back in reverse order costs one step a file; looking ahead would cost all later files.
            "next_open": F.last(F.when(F.col("opens_file") > 0, F.col("drop_date")), ignorenulls=True).over(
                back.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    joined = lines.join(
        files.select("cid", "object_key", "first_opens", "opens_file", "before", "next_open"), ["cid", "object_key"]
    )
    opens = F.when(F.col("first"), F.col("first_opens")).otherwise(F.col("opens_in"))
    index_in_file = F.col("first_opens").cast("int") + F.col("local_no")
    return joined.filter(opens).select(
        "cid",
        (F.col("before") + index_in_file).alias("version_no"),
        "v",
        F.col("drop_date").alias("valid_from"),
        F.when(index_in_file < F.col("opens_file"), F.col("drop_date")).otherwise(F.col("next_open")).alias("valid_to"),
    )


def customer_versions(rows: DataFrame) -> DataFrame:
    """Each customer's successive distinct versions with their validity dates.

    A row opens a new version when its text fields differ from the previous
    row's (NULL equal to NULL); repeated lines fold into the current version.
    """
    versions = _versions_by_file(_history_input(rows))
    return versions.select(
        F.col("cid").alias("id"),
        F.col("version_no").cast("int").alias("version_no"),
        *[F.col(f"v.{c}").alias(c) for c in PAYLOAD],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def version_at_deletion(rows: DataFrame, markers: DataFrame) -> DataFrame:
    """For each landed deletion line with a valid id, the customer's version in force on
    its drop date; NULLs when the customer came later or never. Deletions don't
    interrupt the history. Versions replaced on the day they began were never in force.
    """
    versions = customer_versions(rows).where("valid_to is null or valid_to > valid_from").drop("is_current").alias("v")
    deletions = with_customer_id(latest_tries(markers)).alias("d")
    in_force = F.col("deleted_on").between(F.col("valid_from"), F.coalesce(F.date_sub("valid_to", 1), F.col("deleted_on")))
    deletions = deletions.select("object_key", "line_no", F.col("cid").alias("customer"), F.col("drop_date").alias("deleted_on"))
    joined = deletions.join(versions, (F.col("customer") == F.col("v.id")) & in_force, "left")
    return joined.select("object_key", "line_no", F.col("customer").alias("id"), "deleted_on", "version_no", "valid_from", *PAYLOAD)


__all__ = [
    "changes_by_month",
    "current_rows",
    "customer_versions",
    "deletion_marks",
    "drop_contributions",
    "invalid_id_rows",
    "keep_highest_try",
    "merge_current",
    "merge_deletions",
    "merge_state",
    "one_each",
    "snapshot_as_of",
    "snapshot_from_state",
    "version_at_deletion",
    "with_customer_id",
    "without_deleted",
]


def changes_by_month(versions: DataFrame) -> DataFrame:
    """Per month of ``valid_from``: customers first seen, customers whose
    details changed (a version after their first) and versions opened."""
    month = F.date_format("valid_from", "yyyy-MM")
    return versions.groupBy(month.alias("year_month")).agg(
        F.count(F.when(F.col("version_no") == 1, True)).alias("new_customers"),
        F.count_distinct(F.when(F.col("version_no") > 1, F.col("id"))).alias("changed_customers"),
        F.count(F.lit(1)).alias("versions"),
    )
