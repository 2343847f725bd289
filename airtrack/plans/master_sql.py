"""DuckDB reference SQL for the master table (``master.py``)."""

from __future__ import annotations

from airtrack.plans.master import (
    CURRENT_AGENCY,
    CURRENT_SOURCES,
    EXPORT_COLUMNS,
    LEGACY_AGENCY,
    LEGACY_SOURCES,
    MASTER_COLUMNS,
    MASTER_NAMES,
)
from airtrack.plans.sql_fragments import missing, q
from airtrack.plans.staging_sql import STAGING_CTES


def _arm(agency: str, renames: dict, source: str, truncate: bool) -> str:
    cols = []
    for name, dtype, max_len in MASTER_COLUMNS:
        if name == "agency_dsc":
            cols.append(f"'{agency}' AS agency_dsc")
            continue
        src = renames.get(name, name)
        sql_type = {"string": "VARCHAR", "date": "DATE"}.get(dtype, "DECIMAL(15,5)")
        if src is None:
            cols.append(f"CAST(NULL AS {sql_type}) AS {q(name)}")
        elif dtype == "string" and truncate and max_len:
            cols.append(f"substring(CAST({q(src)} AS VARCHAR), 1, {max_len}) AS {q(name)}")
        else:
            cols.append(f"CAST({q(src)} AS {sql_type}) AS {q(name)}")
    return f"SELECT {', '.join(cols)} FROM {source}"


def _title(c: str) -> str:
    marks = f"replace(replace({c}, '^', ''), chr(65533), '')"
    return f"CASE WHEN agency_dsc = '{LEGACY_AGENCY}' THEN {marks} ELSE {missing(marks)} END"


_REST = [n for n in MASTER_NAMES if n not in ("spot_date", "agency_dsc", "omd_id")]
_ORDER = ", ".join(f"{q(c)} ASC NULLS LAST" for c in ("spot_date", "agency_dsc", "omd_id", *_REST))

# CTEs up to ``master`` (64 columns) and ``numbered`` (with row_number).
MASTER_CTES = f"""{STAGING_CTES},
legacy_arm AS ({_arm(LEGACY_AGENCY, LEGACY_SOURCES, 'legacy_log', True)}),
current_arm AS ({_arm(CURRENT_AGENCY, CURRENT_SOURCES, 'staging', False)}),
unioned AS (SELECT * FROM legacy_arm UNION ALL SELECT * FROM current_arm),
master AS (
  SELECT * REPLACE (
    CASE WHEN agency_dsc = '{LEGACY_AGENCY}' THEN imps_000 ELSE imps_000_best_available END AS imps_000_best_available,
    {_title('creative_title')} AS creative_title,
    {_title('creative_title_uniform')} AS creative_title_uniform
  ) FROM unioned
),
numbered AS (SELECT *, row_number() OVER (ORDER BY {_ORDER})::BIGINT AS row_number FROM master)"""

CONFORM_CURRENT_SQL = f"WITH {STAGING_CTES}\n{_arm(CURRENT_AGENCY, CURRENT_SOURCES, 'staging', False)}"

CONFORM_LEGACY_SQL = _arm(LEGACY_AGENCY, LEGACY_SOURCES, "legacy_log", True)

BUILD_MASTER_SQL = f"WITH {MASTER_CTES}\nSELECT * FROM numbered"

BEST_AVAILABLE_BACKFILL_SQL = f"""WITH {MASTER_CTES}
SELECT agency_dsc, omd_id, imps_000, imps_000_best_available FROM master"""

CHRONOLOGICAL_NUMBER_SQL = f"""WITH {MASTER_CTES}
SELECT row_number, agency_dsc, omd_id, spot_date FROM numbered"""

MASTER_EXPORT_SQL = f"""WITH {MASTER_CTES}
SELECT {', '.join(q(c) for c in EXPORT_COLUMNS)} FROM numbered ORDER BY row_number"""

BUY_SEGMENT_SQL = f"""WITH {MASTER_CTES}
SELECT row_number, agency_dsc, omd_id,
  CASE
    WHEN (lower(buy_type_category) = 'fixed' AND c_b_s = 'National Cable')
      OR (lower(buy_type_category) IN ('fixed', 'dr') AND c_b_s IN ('National Broadcast', 'Syndication')) THEN 'NTV'
    WHEN buy_type_category = 'DR' AND c_b_s = 'National Cable' THEN 'DRTV'
    ELSE 'NONE'
  END AS segment
FROM numbered"""
