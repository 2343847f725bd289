"""DuckDB reference SQL for the delivery checks in ``checks.py``.

Views carry the stored tables' names (``airing_log``, ``attribution``).
"""

from __future__ import annotations

from airtrack.plans.sql_fragments import (
    CURRENT_PATTERNS,
    NEWEST_DELIVERY_CTE,
    current_rule_counts,
    earlier_rule_counts,
    file_date,
    file_date_text,
    missing,
    parse_date,
    parse_number,
    q,
    rule_error,
    rule_counts_sql,
)
from airtrack.plans.staging import DATE_COLUMNS, NUMBER_COLUMNS
from airtrack.sources.deliveries import DELIVERED_COLUMNS

DUPLICATE_KEYS_SQL = f"""
SELECT source_file, k AS omd_id, count(*)::BIGINT AS occurrences, (count(*) - 1)::BIGINT AS surplus
FROM (SELECT source_file, {missing('omd_id')} AS k FROM airing_log)
GROUP BY source_file, k
HAVING count(*) > 1
"""

ATTRIBUTION_DUPLICATE_KEYS_SQL = f"""
SELECT k AS omd_id, count(*)::BIGINT AS occurrences, (count(*) - 1)::BIGINT AS surplus
FROM (SELECT {missing('omd_id')} AS k FROM attribution)
GROUP BY k
HAVING count(*) > 1
"""

_SAME_CONTENT = " AND ".join(f"r.{q(c)} IS NOT DISTINCT FROM fr.{q(c)}" for c in DELIVERED_COLUMNS)

DUPLICATE_LINES_SQL = f"""
WITH r AS (SELECT *, {missing('omd_id')} AS k FROM airing_log),
f AS (SELECT source_file AS f_file, k AS f_key, min(line_no) AS first_line_no FROM r GROUP BY 1, 2),
fr AS (
  SELECT r.*, f.first_line_no FROM r
  JOIN f ON r.source_file = f.f_file AND r.k IS NOT DISTINCT FROM f.f_key AND r.line_no = f.first_line_no
)
SELECT r.source_file, r.line_no, r.k AS omd_id, fr.first_line_no, ({_SAME_CONTENT}) AS identical
FROM r JOIN fr ON r.source_file = fr.source_file AND r.k IS NOT DISTINCT FROM fr.k
WHERE r.line_no > fr.first_line_no
"""

RULE_SUITE_V2_SQL = f"""
WITH {NEWEST_DELIVERY_CTE}
{current_rule_counts('newest')}
"""

RULE_SUITE_V1_SQL = f"""
WITH {NEWEST_DELIVERY_CTE}
{earlier_rule_counts('newest')}
"""

FORMAT_CHECK_SQL = f"""
WITH {NEWEST_DELIVERY_CTE}
{rule_counts_sql({'spotlength': '(:30|:15|:20|:60)'}, 'newest')}
"""

_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT line_no, '{column}' AS column_name, rank_0 AS position, {q(column)} AS value "
    f"FROM pos WHERE {rule_error(column, pattern)}"
    for column, pattern in CURRENT_PATTERNS.items()
)

FORMAT_VIOLATIONS_SQL = f"""
WITH {NEWEST_DELIVERY_CTE},
pos AS (SELECT *, (row_number() OVER (ORDER BY line_no, source_file) - 1)::BIGINT AS rank_0 FROM newest)
{_VIOLATIONS}
"""

LATEST_SPOT_DATE_SQL = f"""
SELECT source_file, max({parse_date('spot_date')}) AS latest_spot_date FROM airing_log GROUP BY source_file
"""

_DAILY = f"""
WITH {NEWEST_DELIVERY_CTE},
t AS (
  SELECT {parse_date('calendar_spotdate')} AS d, {missing('omd_id')} AS id,
         {parse_number('imps_000')} AS imps, {parse_number('spot_rate')} AS rate
  FROM newest
)
SELECT d AS calendar_spotdate, count(id)::BIGINT AS number_spots,
       CAST(coalesce(sum(imps), 0) AS DECIMAL(25,5)) AS total_imps_000,
       CAST(coalesce(sum(rate), 0) AS DECIMAL(25,5)) AS total_spot_rate
FROM t WHERE d IS NOT NULL GROUP BY d
"""

DAILY_TOTALS_SQL = _DAILY

RECENT_DAYS_SQL = f"""
SELECT * FROM ({_DAILY} ORDER BY calendar_spotdate DESC LIMIT 10) ORDER BY calendar_spotdate
"""

ATTRIBUTION_COVERAGE_SQL = f"""
WITH {NEWEST_DELIVERY_CTE},
l AS (SELECT {missing('omd_id')} AS k FROM newest),
r AS (SELECT {missing('omd_id')} AS k FROM attribution)
SELECT
  (SELECT count(*) FROM l)::BIGINT AS airing_rows,
  (SELECT count(*) FROM l WHERE EXISTS (SELECT 1 FROM r WHERE r.k IS NOT DISTINCT FROM l.k))::BIGINT AS matched_rows,
  (SELECT count(*) FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.k IS NOT DISTINCT FROM r.k))::BIGINT
      AS unmatched_attribution_rows,
  (SELECT count(*) FROM l LEFT JOIN r ON l.k IS NOT DISTINCT FROM r.k)::BIGINT AS joined_rows
"""

DELIVERY_CATALOG_SQL = f"""
WITH files AS (
  SELECT 'airing_log' AS source_table, source_file, count(*)::BIGINT AS rows, min(landed_at) AS landed_at
  FROM airing_log GROUP BY source_file
  UNION ALL
  SELECT 'attribution', source_file, count(*)::BIGINT, CAST(NULL AS TIMESTAMP)
  FROM attribution GROUP BY source_file
),
d AS (
  SELECT *, {file_date('source_file')} AS file_date,
         replace({file_date_text('source_file')}, '-', '_') AS tag
  FROM files
)
SELECT source_table, source_file, file_date, tag, rows, landed_at,
       coalesce(file_date = max(file_date) OVER (PARTITION BY source_table), false) AS is_latest
FROM d
"""

ATTRIBUTION_SCAN_SQL = f"""
SELECT {missing('omd_id')} AS omd_id,
       {parse_number('lift_total')} AS lift_total,
       {parse_number('lift_acom')} AS lift_acom,
       {parse_number('lift_dna')} AS lift_dna,
       {missing(q('Outlier'))} AS outlier,
       {missing(q('Outlier_Category'))} AS outlier_category
FROM attribution
"""

PARSE_DELIVERY_DATES_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"{parse_date(q(c))} AS {q(c)}" for c in DATE_COLUMNS
) + " FROM airing_log"

DATE_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, line_no, '{c}' AS column_name, omd_id, {q(c)} AS value FROM airing_log "
    f"WHERE {missing(q(c))} IS NOT NULL AND {parse_date(q(c))} IS NULL"
    for c in DATE_COLUMNS
)

PARSE_DELIVERY_NUMBERS_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"{parse_number(q(c))} AS {q(c)}" for c in NUMBER_COLUMNS
) + " FROM airing_log"

REPAIR_ENCODING_SQL = "\nUNION ALL\n".join(
    f"SELECT source_file, line_no, '{c}' AS column_name, replace({q(c)}, chr(65533), '^') AS value "
    f"FROM airing_log WHERE contains({q(c)}, chr(65533))"
    for c in DELIVERED_COLUMNS
)


def _clean_title(c: str) -> str:
    return missing(f"replace(replace(replace({q(c)}, chr(39), ''), '^', ''), chr(65533), '')")


CLEAN_TITLES_SQL = f"""
SELECT source_file, line_no, {_clean_title('creative_title')} AS creative_title,
       {_clean_title('creative_title_uniform')} AS creative_title_uniform
FROM airing_log
"""

SURROGATE_KEY_SQL = f"""
WITH {NEWEST_DELIVERY_CTE}
SELECT row_number() OVER (ORDER BY line_no, source_file)::BIGINT AS omd_id, line_no,
       {missing('omd_id')} AS original_id
FROM newest
"""

PUBLISH_GATE_SQL = f"""
WITH counts AS ({current_rule_counts('airing_log', ['source_file'])}),
worst AS (
  SELECT source_file, max(coalesce(errors::DOUBLE / nullif(rows, 0)::DOUBLE, 0.0)) AS worst_error_share
  FROM counts GROUP BY source_file
),
latest AS (SELECT source_file, max({parse_date('spot_date')}) AS latest_spot_date FROM airing_log GROUP BY 1),
keys AS (
  SELECT source_file, sum(n - 1)::BIGINT AS repeated_keys
  FROM (SELECT source_file, {missing('omd_id')} AS k, count(*) AS n FROM airing_log GROUP BY 1, 2)
  GROUP BY source_file
)
SELECT l.source_file, {file_date('l.source_file')} AS file_date, l.latest_spot_date, k.repeated_keys,
       w.worst_error_share,
       coalesce(k.repeated_keys <= 0 AND w.worst_error_share <= 0.01
                AND l.latest_spot_date >= {file_date('l.source_file')} - 7
                AND l.latest_spot_date <= {file_date('l.source_file')}, false) AS passed
FROM latest l JOIN keys k USING (source_file) JOIN worst w USING (source_file)
"""
