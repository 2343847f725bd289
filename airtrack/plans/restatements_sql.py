"""DuckDB reference SQL for the comparison of deliveries and the review of daily totals."""

from __future__ import annotations

from airtrack.plans.checks_sql import DAILY_TOTALS_SQL
from airtrack.plans.sql_fragments import file_date, missing, parse_date, parse_number, q
from airtrack.plans.staging import DATE_COLUMNS, NUMBER_COLUMNS
from airtrack.sources.deliveries import DELIVERED_COLUMNS


def _value(c: str) -> str:
    return parse_date(q(c)) if c in DATE_COLUMNS else parse_number(q(c)) if c in NUMBER_COLUMNS else missing(q(c))


# Lines are compared as sorted lists of whole rows.
DELIVERY_RESTATEMENTS_SQL = f"""WITH files AS (
  SELECT source_file, row_number() OVER (ORDER BY {file_date('source_file')}, source_file) AS place
  FROM (SELECT DISTINCT source_file FROM airing_log) WHERE {file_date('source_file')} IS NOT NULL
), keys AS (
  SELECT place, {missing('omd_id')} AS k, count(*) AS n, sum({parse_number('spot_rate')}) AS spend,
         list_sort(list(CAST(row({', '.join(_value(c) for c in DELIVERED_COLUMNS)}) AS VARCHAR))) AS lines
  FROM airing_log JOIN files USING (source_file) GROUP BY ALL
)
SELECT f.source_file, coalesce(b.k, a.k) AS omd_id,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'dropped' ELSE 'changed' END AS change,
       coalesce(a.n, 0)::BIGINT AS lines_before, coalesce(b.n, 0)::BIGINT AS lines_after,
       a.spend::DECIMAL(25,5) AS spend_before, b.spend::DECIMAL(25,5) AS spend_after
FROM (SELECT * REPLACE (place + 1 AS place) FROM keys) a
FULL JOIN (SELECT * FROM keys WHERE place > 1) b ON a.place = b.place AND a.k IS NOT DISTINCT FROM b.k
JOIN files f ON f.place = coalesce(a.place, b.place)
WHERE a.lines IS DISTINCT FROM b.lines"""

_NEAR = " AND ".join(
    f"t.{total} BETWEEN u.{usual} / 2 AND u.{usual} * 2"
    for total, usual in (("number_spots", "usual_spots"), ("total_imps_000", "usual_imps_000"), ("total_spot_rate", "usual_spot_rate"))
)

DAILY_TOTALS_REVIEW_SQL = f"""WITH totals AS ({DAILY_TOTALS_SQL}),
latest AS (SELECT * FROM totals ORDER BY calendar_spotdate DESC LIMIT 10),
usual AS (
  SELECT l.calendar_spotdate, median(e.number_spots::DOUBLE) AS usual_spots,
         median(e.total_imps_000::DOUBLE) AS usual_imps_000, median(e.total_spot_rate::DOUBLE) AS usual_spot_rate
  FROM latest l JOIN totals e
    ON l.calendar_spotdate - e.calendar_spotdate BETWEEN 7 AND 56 AND (l.calendar_spotdate - e.calendar_spotdate) % 7 = 0
  GROUP BY 1
)
SELECT t.*, u.usual_spots, u.usual_imps_000, u.usual_spot_rate, coalesce({_NEAR}, false) AS accepted
FROM latest t LEFT JOIN usual u USING (calendar_spotdate)"""
