"""Value bands: a first-match CASE over strict upper bounds with a default.

Bounds are strict (age 30 is Middle), there is no lower bound (negatives take
the first band) and NULL falls through to the last band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmith.functions.numbers import parse_number
from lakesmith.functions.text import _col

# Age bands: under 30 Young, under 50 Middle, anything else Senior.
AGE_BOUNDS = (30, 50)
AGE_LABELS = ("Young", "Middle", "Senior")
# Salary bands: under 40000 Low, under 70000 Medium, anything else High.
SALARY_BOUNDS = (40000, 70000)
SALARY_LABELS = ("Low", "Medium", "High")


def band(c: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a numeric column: ``labels[i]`` for the first ``c < bounds[i]``, else the last label."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs exactly one more label than bounds")
    if list(bounds) != sorted(bounds):
        raise ValueError("band bounds must be ascending")
    c = _col(c)
    expr = None
    for bound, label in zip(bounds, labels[:-1], strict=True):
        expr = F.when(c < bound, label) if expr is None else expr.when(c < bound, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def age_category(age_text: Column | str) -> Column:
    """Age band of a landed age text."""
    return band(parse_number(age_text), AGE_BOUNDS, AGE_LABELS)


def salary_category(salary_text: Column | str) -> Column:
    """Salary band of a landed salary text."""
    return band(parse_number(salary_text), SALARY_BOUNDS, SALARY_LABELS)
