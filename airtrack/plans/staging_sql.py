"""DuckDB reference SQL for staging (``staging.py``) and the checks built on it."""

from __future__ import annotations

from airtrack.plans.sql_fragments import NEWEST_DELIVERY_CTE, missing, parse_date, parse_number, q
from airtrack.plans.staging import DATE_COLUMNS, NUMBER_COLUMNS, TITLE_COLUMNS
from airtrack.sources.deliveries import DELIVERED_COLUMNS


def _typed(c: str) -> str:
    col = f"k.{q(c)}"
    if c in DATE_COLUMNS:
        return f"{parse_date(col)} AS {q(c)}"
    if c in NUMBER_COLUMNS:
        return f"{parse_number(col)} AS {q(c)}"
    if c in TITLE_COLUMNS:
        return f"replace(replace({missing(col)}, chr(39), ''), chr(65533), '^') AS {q(c)}"
    return f"replace({missing(col)}, chr(65533), '^') AS {q(c)}"


_BAD_DATE = " OR ".join(f"({missing(q(c))} IS NOT NULL AND {parse_date(q(c))} IS NULL)" for c in DATE_COLUMNS)

# CTEs ``newest``, ``kept``, ``lift`` and ``staging`` (the staged rows).
STAGING_CTES = f"""{NEWEST_DELIVERY_CTE},
kept AS (SELECT * FROM newest WHERE NOT ({_BAD_DATE})),
lift AS (
  SELECT {missing('omd_id')} AS r_key, {parse_number('lift_total')} AS lift_total,
         {parse_number('lift_acom')} AS lift_acom, {parse_number('lift_dna')} AS lift_dna,
         {missing(q('Outlier'))} AS outlier, {missing(q('Outlier_Category'))} AS outlier_category
  FROM attribution
),
staging AS (
  SELECT {', '.join(_typed(c) for c in DELIVERED_COLUMNS)},
         lift.lift_total, lift.lift_acom, lift.lift_dna, lift.outlier, lift.outlier_category,
         k.source_file, k.line_no
  FROM kept k LEFT JOIN lift ON {missing('k.omd_id')} IS NOT DISTINCT FROM lift.r_key
)"""

STAGING_REFRESH_SQL = f"WITH {STAGING_CTES}\nSELECT * FROM staging"

OUTLIER_SPOTS_SQL = f"""WITH {STAGING_CTES}
SELECT omd_id, network, calendar_spotdate, spot_rate, lift_total, lift_acom, lift_dna, outlier_category
FROM staging WHERE outlier = 'Y'"""

ATTACH_ATTRIBUTION_SQL = f"""WITH {STAGING_CTES}
SELECT n.line_no, {missing('n.omd_id')} AS omd_id, lift.lift_total, lift.lift_acom, lift.lift_dna,
       lift.outlier, lift.outlier_category
FROM newest n LEFT JOIN lift ON {missing('n.omd_id')} IS NOT DISTINCT FROM lift.r_key"""

LOAD_RECONCILE_SQL = f"""WITH {STAGING_CTES},
f AS (SELECT max({parse_date('spot_date')}) AS file_latest FROM newest),
t AS (SELECT max(spot_date) AS table_latest FROM staging)
SELECT f.file_latest, t.table_latest, (f.file_latest IS NOT DISTINCT FROM t.table_latest) AS matches
FROM f, t"""
