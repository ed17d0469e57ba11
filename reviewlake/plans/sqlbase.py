"""Shared SQL text for the statements that state each answer and test the DataFrame plans.

Each plan module keeps, beside its code, SQL that states what a query returns; the SQL runs on
DuckDB over the stored tables registered as views under their own names. `ENTITY_CTE` is the
common first step: it reads every raw field the way the library does (null as '', trimmed of
U+0000 to U+0020) and derives the entity kind, valid stars and valid review date.
"""

from __future__ import annotations

from reviewlake.schema import FIELDS


def trim_sql(expr: str) -> str:
    """DuckDB expression: `expr` with null read as '' and U+0000 to U+0020 trimmed."""
    return rf"regexp_replace(coalesce({expr}, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _entity_cte() -> str:
    trimmed = ",\n    ".join(f"{trim_sql(f)} AS t_{f}" for f in FIELDS)
    return f"""e AS (
  SELECT *,
    lower(coalesce(type, '')) AS kind,
    {trimmed},
    CASE WHEN {trim_sql('stars')} IN ('1', '2', '3', '4', '5')
         THEN CAST({trim_sql('stars')} AS INTEGER) END AS star,
    CASE WHEN regexp_full_match({trim_sql('review_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime({trim_sql('review_date')}, '%Y-%m-%d') AS DATE) END AS rdate
  FROM entities
)"""


# Trimmed entity rows; valid reviews; and each business's latest details.
ENTITY_CTE = _entity_cte()

VALID_REVIEWS_CTE = """vr AS (
  SELECT * FROM e WHERE kind = 'review' AND t_business_id <> '' AND star IS NOT NULL
)"""

DETAILS_CTE = """d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY t_business_id
      ORDER BY loaded_at DESC, t_full_address DESC, t_categories DESC, t_city DESC,
               t_name DESC, t_state DESC, t_latitude DESC, t_longitude DESC,
               t_is_open DESC) AS rn
    FROM e WHERE kind = 'business') x
  WHERE rn = 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
