"""CSV landing: a table written as a folder of CSV part files with a header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakesmith.sources.csv import CSV_DIALECT


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    files: int | None = None,
    sort_within: Sequence[str] = (),
) -> None:
    """Replace the folder at ``path`` with ``df`` as CSV, a header in every file.

    Quotes inside fields are doubled and white space is written as it is, so
    reading the folder back with the same schema gives the same text (empty
    text reads back as NULL). ``files`` sets the number of files per folder;
    by default each task writes its own part. ``sort_within`` orders the lines
    inside each file.
    """
    if files is not None:
        df = df.repartition(files, *partition_by) if partition_by else df.repartition(files)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite").options(**CSV_DIALECT).option("quoteAll", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
