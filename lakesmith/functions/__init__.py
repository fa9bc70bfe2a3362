"""Column expressions shared by every operator: text cleaning, number parsing,
bands, stamps and lake path helpers. All are built-in Spark expressions."""

from lakesmith.functions.bands import (
    AGE_BOUNDS,
    AGE_LABELS,
    SALARY_BOUNDS,
    SALARY_LABELS,
    age_category,
    band,
    salary_category,
)
from lakesmith.functions.numbers import (
    is_number_text,
    is_valid_id,
    parse_id,
    parse_number,
)
from lakesmith.functions.paths import (
    drop_key,
    object_uri,
    try_number,
    zone,
)
from lakesmith.functions.stamps import in_month, month_bounds, month_label, run_stamp, utc_date, utc_month
from lakesmith.functions.text import blank_to_null, city_key, nfc, strip_ws, tier_key

__all__ = [
    "AGE_BOUNDS",
    "AGE_LABELS",
    "SALARY_BOUNDS",
    "SALARY_LABELS",
    "age_category",
    "band",
    "blank_to_null",
    "city_key",
    "drop_key",
    "in_month",
    "is_number_text",
    "is_valid_id",
    "month_bounds",
    "month_label",
    "nfc",
    "object_uri",
    "parse_id",
    "parse_number",
    "run_stamp",
    "salary_category",
    "strip_ws",
    "tier_key",
    "try_number",
    "utc_date",
    "utc_month",
    "zone",
]
