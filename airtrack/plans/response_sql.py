"""DuckDB reference SQL for the web response to single airings: every airing is joined to the visits around it."""

from __future__ import annotations

from airtrack.plans.master_sql import BUILD_MASTER_SQL
from airtrack.plans.outcomes_sql import QUALIFIED_VISITS_SQL

AIRING_RESPONSE_SQL = f"""WITH airings AS (
  SELECT row_number, agency_dsc, omd_id,
         CASE WHEN regexp_full_match(trim(spot_starttime, ' '), '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN calendar_spotdate + CAST(lpad(trim(spot_starttime, ' '), 8, '0') AS TIME) END AS airing_at
  FROM ({BUILD_MASTER_SQL})
), visits AS ({QUALIFIED_VISITS_SQL}),
near AS (
  SELECT row_number, count(*) FILTER (WHERE servertimemst < airing_at) AS before,
         count(*) FILTER (WHERE servertimemst >= airing_at) AS after
  FROM airings JOIN visits
    ON servertimemst >= airing_at - INTERVAL 10 MINUTE AND servertimemst < airing_at + INTERVAL 10 MINUTE
  GROUP BY 1
)
SELECT row_number, agency_dsc, omd_id, airing_at,
       CASE WHEN airing_at IS NOT NULL THEN coalesce(before, 0) END::BIGINT AS visits_before,
       CASE WHEN airing_at IS NOT NULL THEN coalesce(after, 0) END::BIGINT AS visits_after,
       CASE WHEN airing_at IS NOT NULL THEN coalesce(after, 0) - coalesce(before, 0) END::BIGINT AS extra_visits
FROM airings LEFT JOIN near USING (row_number)"""
