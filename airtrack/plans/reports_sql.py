"""DuckDB reference SQL for the spend reports (``reports.py``)."""

from __future__ import annotations

from airtrack.plans.master_sql import MASTER_CTES

_NTV = ("((lower(buy_type_category) = 'fixed' AND c_b_s = 'National Cable') OR "
        "(lower(buy_type_category) IN ('fixed', 'dr') AND c_b_s IN ('National Broadcast', 'Syndication')))")
_DRTV = "(buy_type_category = 'DR' AND c_b_s = 'National Cable')"


def _dec(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(25,5))"


_WEEKLY = f"""
SELECT CAST(date_trunc('week', calendar_spotdate) AS DATE) AS calendar_week,
  {_dec('sum(net_rate)')} AS total_tv_spend,
  {_dec('sum(imps_000)')} AS total_imps,
  {_dec(f'sum(CASE WHEN {_NTV} THEN net_rate END)')} AS ntv_spend,
  {_dec(f'sum(CASE WHEN {_DRTV} THEN net_rate END)')} AS drtv_spend,
  {_dec(f'sum(CASE WHEN {_NTV} THEN imps_000 END)')} AS ntv_imps,
  {_dec(f'sum(CASE WHEN {_DRTV} THEN imps_000 END)')} AS drtv_imps
FROM master WHERE calendar_spotdate >= DATE '2017-09-01'
GROUP BY 1"""

WEEKLY_GRID_SQL = f"WITH {MASTER_CTES}\n{_WEEKLY}\nORDER BY calendar_week"


def pct_change_sql(order_col: str, columns, source: str) -> str:
    """Forward-fill each column, then divide by the previous row's filled value, minus one."""
    fills = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        f" AS ff_{c}" for c in columns
    )
    changes = ", ".join(
        f"CAST(ff_{c} AS DOUBLE) / nullif(CAST(lag(ff_{c}) OVER (ORDER BY {order_col}) AS DOUBLE), 0) - 1"
        f" AS {c}_pct_change" for c in columns
    )
    return f"SELECT * EXCLUDE ({', '.join('ff_' + c for c in columns)}), {changes} FROM (SELECT *, {fills} FROM {source})"


WEEKLY_GRID_CHANGES_SQL = f"""WITH {MASTER_CTES},
grid AS ({_WEEKLY})
{pct_change_sql('calendar_week', ['ntv_spend', 'drtv_spend', 'ntv_imps', 'drtv_imps'], 'grid')}
ORDER BY calendar_week"""

_MONTHLY_SPEND = f"""
SELECT CAST(date_trunc('month', calendar_spotdate) AS DATE) AS month_of,
  {_dec('sum(net_rate)')} AS tv_spend,
  {_dec('sum(imps_000)')} AS total_imps,
  {_dec("sum(CASE WHEN message = 'ACOM' THEN net_rate END)")} AS acom_spend,
  {_dec("sum(CASE WHEN message = 'ACOM' THEN imps_000 END)")} AS acom_imps,
  {_dec("sum(CASE WHEN message = 'DNA' THEN net_rate END)")} AS dna_spend,
  {_dec("sum(CASE WHEN message = 'DNA' THEN imps_000 END)")} AS dna_imps,
  {_dec("sum(CASE WHEN message = 'DUAL' THEN net_rate END)")} AS dual_spend,
  {_dec("sum(CASE WHEN message = 'DUAL' THEN imps_000 END)")} AS dual_imps,
  {_dec("sum(CASE WHEN lower(buy_type_category) = 'fixed' THEN net_rate END)")} AS ntv_spend,
  {_dec("sum(CASE WHEN buy_type_category = 'DR' THEN net_rate END)")} AS drtv_spend,
  {_dec("sum(CASE WHEN lower(buy_type_category) = 'fixed' THEN imps_000 END)")} AS ntv_imps,
  {_dec("sum(CASE WHEN buy_type_category = 'DR' THEN imps_000 END)")} AS drtv_imps
FROM master GROUP BY 1"""

MONTHLY_SPEND_SQL = f"WITH {MASTER_CTES}\n{_MONTHLY_SPEND}"

WEEKLY_LIFT_SQL = f"""WITH {MASTER_CTES}
SELECT calendar_week, tv_spend, lift_total, lift_acom, lift_dna,
       CAST(tv_spend AS DOUBLE) / nullif(CAST(lift_total AS DOUBLE), 0) AS spend_per_lift
FROM (
  SELECT CAST(date_trunc('week', calendar_spotdate) AS DATE) AS calendar_week,
    {_dec('sum(net_rate)')} AS tv_spend, {_dec('sum(lift_total)')} AS lift_total,
    {_dec('sum(lift_acom)')} AS lift_acom, {_dec('sum(lift_dna)')} AS lift_dna
  FROM master WHERE calendar_spotdate IS NOT NULL GROUP BY 1
)"""

NETWORK_WEEKLY_SPEND_SQL = f"""WITH {MASTER_CTES}
SELECT uniform_network, CAST(date_trunc('week', calendar_spotdate) AS DATE) AS calendar_week,
  count(*)::BIGINT AS spots, {_dec('sum(net_rate)')} AS spend, {_dec('sum(imps_000)')} AS imps
FROM master WHERE calendar_spotdate IS NOT NULL GROUP BY 1, 2"""

CREATIVE_PERFORMANCE_SQL = f"""WITH {MASTER_CTES}
SELECT creative_title, month_of, spots, tv_spend, total_imps, lift_total,
       CAST(tv_spend AS DOUBLE) / nullif(CAST(lift_total AS DOUBLE), 0) AS spend_per_lift
FROM (
  SELECT creative_title, CAST(date_trunc('month', calendar_spotdate) AS DATE) AS month_of,
         count(*)::BIGINT AS spots, {_dec('sum(net_rate)')} AS tv_spend, {_dec('sum(imps_000)')} AS total_imps,
         {_dec('sum(lift_total)')} AS lift_total
  FROM master GROUP BY 1, 2
)"""

DAYPART_SPEND_SQL = f"""WITH {MASTER_CTES},
g AS (
  SELECT CASE WHEN upper(trim(dp)) <> '' THEN upper(trim(dp)) END AS daypart_code,
         CAST(date_trunc('week', calendar_spotdate) AS DATE) AS calendar_week,
         count(*)::BIGINT AS spots, {_dec('sum(net_rate)')} AS spend, {_dec('sum(imps_000)')} AS imps,
         {_dec('sum(lift_total)')} AS lift_total
  FROM master WHERE calendar_spotdate IS NOT NULL GROUP BY 1, 2
)
SELECT daypart_code, calendar_week, spots, spend, imps, lift_total,
       CAST(spend AS DOUBLE) / nullif(CAST(lift_total AS DOUBLE), 0) AS spend_per_lift,
       CAST(spend AS DOUBLE) / nullif(sum(CAST(spend AS DOUBLE)) OVER (PARTITION BY calendar_week), 0) AS spend_share
FROM g"""
