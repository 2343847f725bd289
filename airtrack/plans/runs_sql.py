"""DuckDB reference SQL for the publishing jobs' one-row summaries (``runs.py``)."""

from __future__ import annotations

from airtrack.plans.checks_sql import PUBLISH_GATE_SQL
from airtrack.plans.master_sql import MASTER_CTES
from airtrack.plans.outcomes_sql import MONTHLY_VISITS_SQL
from airtrack.plans.reports_sql import WEEKLY_GRID_SQL
from airtrack.plans.sql_fragments import current_rule_counts, earlier_rule_counts, file_date_text, missing

_SURPLUS = "(SELECT coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT {key} AS k, count(*) AS n FROM {src} GROUP BY 1))"


_WEEKLY_BODY = WEEKLY_GRID_SQL[len(f"WITH {MASTER_CTES}\n"):].replace("ORDER BY calendar_week", "")

_RUN_CTES = f"""{MASTER_CTES},
gate AS ({PUBLISH_GATE_SQL}),
weekly AS ({_WEEKLY_BODY}),
monthly AS (SELECT month_of FROM ({MONTHLY_VISITS_SQL}) WHERE month_of IS NOT NULL),
newest_file AS (SELECT min(source_file) AS source_file FROM newest)"""

REPORT_BUNDLE_SQL = f"""WITH {_RUN_CTES},
folder AS (SELECT replace({file_date_text('source_file')}, '-', '_') AS folder FROM newest_file)
SELECT 'master' AS name, folder, (SELECT count(*) FROM numbered)::BIGINT AS rows FROM folder
UNION ALL SELECT 'weekly', folder, (SELECT count(*) FROM weekly)::BIGINT FROM folder
UNION ALL SELECT 'monthly', folder, (SELECT count(*) FROM monthly)::BIGINT FROM folder"""

ATTRIBUTED_DELIVERY_RUN_SQL = f"""WITH {_RUN_CTES},
errs AS ({current_rule_counts('newest')}),
g AS (SELECT gate.* FROM gate JOIN newest_file USING (source_file))
SELECT g.source_file,
  {_SURPLUS.format(key=missing('omd_id'), src='newest')} AS repeated_keys,
  {_SURPLUS.format(key=missing('omd_id'), src='attribution')} AS attribution_repeated_keys,
  (SELECT sum(errors) FROM errs)::BIGINT AS format_errors,
  g.latest_spot_date, g.passed,
  CASE WHEN g.passed THEN (SELECT count(*) FROM staging)::BIGINT END AS staged_rows,
  CASE WHEN g.passed THEN (SELECT count(*) FROM numbered)::BIGINT END AS master_rows,
  CASE WHEN g.passed THEN (SELECT count(*) FROM weekly)::BIGINT END AS weekly_rows,
  CASE WHEN g.passed THEN (SELECT count(*) FROM monthly)::BIGINT END AS monthly_rows
FROM g"""

REKEYED_DELIVERY_RUN_SQL = f"""WITH {_RUN_CTES},
errs AS ({earlier_rule_counts('newest')}),
g AS (SELECT gate.* FROM gate JOIN newest_file USING (source_file))
SELECT g.source_file,
  {_SURPLUS.format(key=missing('omd_id'), src='newest')} AS repeated_keys,
  (SELECT sum(errors) FROM errs)::BIGINT AS format_errors,
  g.latest_spot_date, g.passed,
  CASE WHEN g.passed THEN (SELECT count(*) FROM newest)::BIGINT END AS rekeyed_rows,
  CASE WHEN g.passed THEN (SELECT count(*) FROM numbered)::BIGINT END AS exported_rows
FROM g"""
