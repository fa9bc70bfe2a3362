"""Comparing published statistics with the table that they were computed from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.operators.aggregates import city_stats

TOLERANCE = 1e-9


class StatsDisagree(RuntimeError):
    """Published statistics don't match the detail table; ``groups`` says where."""

    def __init__(self, groups: DataFrame, count: int):
        super().__init__(f"the published statistics of {count} groups disagree with the detail table")
        self.groups = groups


def disagreeing_groups(detail: DataFrame, published: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Groups (city, age_category) that only one side has, or whose count, minimum,
    maximum or mean differ (means by more than a relative ``tolerance``), with both
    counts, 0 where missing. NULL equals NULL."""
    fresh, old = city_stats(detail).alias("d"), published.alias("s")
    keys = ["city", "age_category"]
    same_group = F.col("d.city").eqNullSafe(F.col("s.city")) & F.col("d.age_category").eqNullSafe(F.col("s.age_category"))
    equal = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("customer_count", "min_salary", "max_salary")]
    a, b = F.col("d.avg_salary"), F.col("s.avg_salary")
    close = a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    joined = fresh.join(old, same_group, "full").where(~(equal[0] & equal[1] & equal[2] & close))
    counts = [F.coalesce(f"{side}.customer_count", F.lit(0)).alias(name) for side, name in (("d", "detail_count"), ("s", "stats_count"))]
    return joined.select(*[F.coalesce(f"d.{k}", f"s.{k}").alias(k) for k in keys], *counts)


def require_agreement(detail: DataFrame, published: DataFrame) -> None:
    """Raise ``StatsDisagree`` unless the statistics are those of the detail table."""
    groups = disagreeing_groups(detail, published)
    count = groups.count()
    if count:
        raise StatsDisagree(groups, count)
