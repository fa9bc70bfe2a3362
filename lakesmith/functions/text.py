"""Text cleaning for landed fields.

Landed cities and tiers differ in case, surrounding white space and Unicode
composition. The keys built here make those spellings compare equal while
keeping inner spaces, '/' and apostrophes significant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters treated as white space when trimming landed text:
# space, tab, line feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else is kept as it is."""
    c = _col(c)
    return F.when(c != "", c)


def nfc(c: Column | str) -> Column:
    """Unicode canonical composition (NFC) of a string column.

    Spark has no normalisation function, but it ships ICU4J for collations, so
    the composition runs in the JVM through ``reflect``. Pure ASCII text is
    already composed and skips the call; NULL stays NULL.
    """
    c = _col(c)
    composed = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(c, F.lit("")), F.lit(False)
    )
    return F.when(c.rlike("^[\\x00-\\x7F]*$"), c).when(c.isNotNull(), composed)


def city_key(c: Column | str) -> Column:
    """Normalised city: NFC, trimmed of white space, lower-cased; empty is NULL."""
    return blank_to_null(F.lower(strip_ws(nfc(c))))


def tier_key(c: Column | str) -> Column:
    """Normalised loyalty tier: trimmed, lower-cased; empty is NULL."""
    return blank_to_null(F.lower(strip_ws(c)))
