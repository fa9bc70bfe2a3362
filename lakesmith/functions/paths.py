"""Helpers for object keys of the lake.

Landed files are named ``.../raw/customers/YYYY-MM-DD/customers_FEED_tryN.csv``;
a failed landing is retried under a higher try number, so the files of one drop
share their key up to ``_try``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmith.functions.text import _col

_TRY_PATTERN = "_try([0-9]+)\\.csv$"


def drop_key(object_key: Column | str) -> Column:
    """The key up to ``_try``: equal for every try of one drop."""
    return F.regexp_replace(_col(object_key), _TRY_PATTERN, "")


def try_number(object_key: Column | str) -> Column:
    """The try number before ``.csv`` (1 when the key has none)."""
    k = _col(object_key)
    n = F.regexp_extract(k, _TRY_PATTERN, 1)
    return F.when(n != "", n.try_cast("int")).otherwise(F.lit(1))


def object_uri(bucket: Column | str, key: Column | str) -> Column:
    """``s3a://bucket/key`` for a listed object."""
    return F.concat(F.lit("s3a://"), _col(bucket), F.lit("/"), _col(key))


def zone(key: Column | str) -> Column:
    """The top-level zone of a key: the text up to its first '/', or the whole key."""
    return F.substring_index(_col(key), "/", 1)
