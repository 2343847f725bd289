"""DuckDB reference SQL for the value-by-value check of staging."""

from __future__ import annotations

from airtrack.plans.sql_fragments import NEWEST_DELIVERY_CTE, missing, parse_date, q
from airtrack.plans.staging import DATE_COLUMNS, NUMBER_COLUMNS
from airtrack.plans.staging_sql import STAGING_REFRESH_SQL
from airtrack.sources.deliveries import DELIVERED_COLUMNS


def _same(c: str) -> str:
    if c in DATE_COLUMNS:
        return f"{parse_date('d.' + q(c))} = s.{q(c)}"
    if c in NUMBER_COLUMNS:
        return f"try_cast(replace(d.{q(c)}, ',', '') AS DECIMAL(38,15)) = s.{q(c)}"
    return f"d.{q(c)} = s.{q(c)}"


def _column(c: str) -> str:
    given, held = missing(f"d.{q(c)}"), f"s.{q(c)}"
    return f"""SELECT '{c}' AS column_name, count(fate)::BIGINT AS delivered,
  count(*) FILTER (WHERE fate = 3)::BIGINT AS held_back, count(*) FILTER (WHERE fate = 2)::BIGINT AS lost,
  count(*) FILTER (WHERE fate = 1)::BIGINT AS altered, count(*) FILTER (WHERE fate = 0)::BIGINT AS unchanged,
  count(*) FILTER (WHERE extra)::BIGINT AS "foreign"
FROM (
  SELECT max(CASE WHEN {given} IS NULL THEN NULL WHEN s.line_no IS NULL THEN 3 WHEN {held} IS NULL THEN 2
                  WHEN ({_same(c)}) THEN 0 ELSE 1 END) AS fate,
         bool_or({given} IS NULL AND {held} IS NOT NULL) AS extra
  FROM newest d FULL JOIN staged s USING (source_file, line_no) GROUP BY source_file, line_no
)"""


LOAD_CONTENT_CHECK_SQL = (
    f"WITH {NEWEST_DELIVERY_CTE}, staged AS MATERIALIZED (SELECT * FROM ({STAGING_REFRESH_SQL}))\n"
    + "\nUNION ALL\n".join(_column(c) for c in DELIVERED_COLUMNS)
)
