"""Parsing of numbers and customer ids from landed text.

Landed ages and salaries are text. A number is trimmed text made of an optional
minus, digits and an optional dot followed by digits; anything else (junk,
grouped '41,300', 'NaN', empty text, NULL) is NULL. A customer id is trimmed
text of ASCII digits only, so '007' and '7' are the same customer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmith.functions.text import _col, strip_ws

# A number: optional minus, ASCII digits, optional fraction of ASCII digits.
NUMBER_PATTERN = "^-?[0-9]+(\\.[0-9]+)?$"
# A customer id: ASCII digits only.
ID_PATTERN = "^[0-9]+$"


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a number; NULL input gives NULL."""
    return strip_ws(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """The trimmed text as a double when it is a number, else NULL."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_valid_id(c: Column | str) -> Column:
    """True when the trimmed text is only ASCII digits and fits a 64-bit integer."""
    return parse_id(c).isNotNull()


def parse_id(c: Column | str) -> Column:
    """The id as a bigint when the trimmed text is only ASCII digits, else NULL."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(ID_PATTERN), t.try_cast("bigint"))
