"""Fragments of DuckDB SQL used by the reference queries that the reports are
tested against. Each function returns SQL text for one rule of the reports, so
the reference queries read like the rules they check."""

from __future__ import annotations

# White space trimmed from landed text: space, tab, LF, CR, FF, VT.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
NUMBER_RE = r"'-?[0-9]+(\.[0-9]+)?'"
ID_RE = "'[0-9]+'"


def trimmed(c: str) -> str:
    return f"trim({c}, {WS})"


def number(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({trimmed(c)}, {NUMBER_RE}) THEN CAST({trimmed(c)} AS DOUBLE) END)"


def customer_id(c: str = "id") -> str:
    return f"(CASE WHEN regexp_full_match({trimmed(c)}, {ID_RE}) THEN TRY_CAST({trimmed(c)} AS BIGINT) END)"


def rejection_reason() -> str:
    """The first failing check of a landed row, NULL when it passes."""
    t_id, t_age, t_sal = trimmed("id"), trimmed("age"), trimmed("salary")
    return f"""(CASE WHEN NOT COALESCE(regexp_full_match({t_id}, {ID_RE}), false) THEN 'bad_id'
     WHEN {t_age} <> '' AND NOT regexp_full_match({t_age}, {NUMBER_RE}) THEN 'bad_age'
     WHEN {t_sal} <> '' AND NOT regexp_full_match({t_sal}, {NUMBER_RE}) THEN 'bad_salary' END)"""


def age_band(c: str = "age") -> str:
    n = number(c)
    return f"(CASE WHEN {n} < 30 THEN 'Young' WHEN {n} < 50 THEN 'Middle' ELSE 'Senior' END)"


def salary_band(c: str = "salary") -> str:
    n = number(c)
    return f"(CASE WHEN {n} < 40000 THEN 'Low' WHEN {n} < 70000 THEN 'Medium' ELSE 'High' END)"


def city_key(c: str = "city") -> str:
    return f"NULLIF(lower(trim(nfc_normalize({c}), {WS})), '')"


def utc_date(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


DROP_KEY = r"regexp_replace(object_key, '_try[0-9]+\.csv$', '')"
TRY_NO = r"COALESCE(TRY_CAST(NULLIF(regexp_extract(object_key, '_try([0-9]+)\.csv$', 1), '') AS INT), 1)"


def kept_rows(source: str = "customer_rows") -> str:
    """Rows of the highest try of each drop."""
    return f"""(SELECT r.* FROM {source} r JOIN (
        SELECT object_key FROM (
          SELECT object_key, {TRY_NO} AS t, max({TRY_NO}) OVER (PARTITION BY {DROP_KEY}) AS best
          FROM (SELECT DISTINCT object_key FROM {source})
        ) WHERE t = best
      ) k USING (object_key))"""


def current_rows(source: str = "customer_rows") -> str:
    """The current row per valid id among the highest tries, with ``cid``."""
    return f"""(SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cid ORDER BY drop_date DESC, landed_at DESC,
                                     object_key DESC, line_no DESC) AS rn
        FROM (SELECT *, {customer_id()} AS cid FROM {kept_rows(source)}) WHERE cid IS NOT NULL
      ) WHERE rn = 1)"""


def city_stats_sql(source: str = "customer_rows") -> str:
    return f"""SELECT NULLIF(city, '') AS city, {age_band()} AS age_category,
       count(*) AS customer_count, avg({number('salary')}) AS avg_salary,
       min({number('salary')}) AS min_salary, max({number('salary')}) AS max_salary
FROM {source} GROUP BY 1, 2"""
