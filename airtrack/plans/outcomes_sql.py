"""DuckDB reference SQL for the web-outcome reports (``outcomes.py``)."""

from __future__ import annotations

from airtrack.plans.master_sql import MASTER_CTES

_TV = "('Unknown', 'Paid Search – Brand', 'Direct', 'Paid Search Brand')"
_TV_SIGNUP = "('Unknown', 'Paid Search – Brand', 'Direct', 'Paid Search Brand', 'Web Property')"
_TV_VISIT = ("visitorid IS NOT NULL AND bouncedvisit = 0 AND entryusertypeid IN (0, 5, 6, 7, 8, 10, 11) "
             "AND visittraffictype IN ({types})")

VALID_VISITS_SQL = """
SELECT * FROM visit_log
WHERE visitnumber <> 0 AND spidervisit = 0 AND servertimemst >= TIMESTAMP '2016-01-01 00:00:00'
"""

_REPORTABLE_VISITS = """
SELECT v.*, p.subchannel FROM visit_log v JOIN promotions p ON v.firstpromotionid = p.promotionid
WHERE v.siteid = 3713 AND v.servertimemst >= TIMESTAMP '2016-01-01 00:00:00'
  AND v.visitnumber <> 0 AND v.spidervisit = 0
  AND v.useragentstring IS NOT NULL AND v.entrypagenameid IS NOT NULL AND v.entryusertypeid IS NOT NULL
"""

_MONTHLY_VISITS = f"""
SELECT CAST(date_trunc('month', servertimemst) AS DATE) AS month_of,
  count(*) FILTER (WHERE {_TV_VISIT.format(types="'core brand', 'dna brand'")})::BIGINT AS nmuv_tv_visits,
  count(*) FILTER (WHERE {_TV_VISIT.format(types="'core brand'")})::BIGINT AS nmuv_tv_acom_visits,
  count(*) FILTER (WHERE {_TV_VISIT.format(types="'dna brand'")})::BIGINT AS nmuv_tv_dna_visits
FROM ({_REPORTABLE_VISITS}) GROUP BY 1"""

MONTHLY_VISITS_SQL = _MONTHLY_VISITS

QUALIFIED_VISITS_SQL = f"""
SELECT CAST(date_trunc('month', servertimemst) AS DATE) AS month_of, servertimemst, visitorid,
       entryusertypeid, visittraffictype, subchannel
FROM ({_REPORTABLE_VISITS})
WHERE {_TV_VISIT.format(types="'core brand', 'dna brand'")}
"""

TV_SUBCHANNELS_SQL = f"""
SELECT promotionid, subchannel, coalesce(subchannel IN {_TV}, false) AS tv_outcome,
       coalesce(subchannel IN {_TV_SIGNUP}, false) AS tv_signup
FROM promotions
"""

_MONTHLY_REGISTRATIONS = f"""
SELECT CAST(date_trunc('month', r.registrationdate) AS DATE) AS month_of,
  count(CASE WHEN p.subchannel IN {_TV} THEN r.prospectid END)::BIGINT AS tv_registrations
FROM registrations r JOIN promotions p ON r.externalregistrantpromotionid = p.promotionid
WHERE r.registrationsiteid = 3713
GROUP BY 1"""

MONTHLY_REGISTRATIONS_SQL = _MONTHLY_REGISTRATIONS

_NEW_US_SIGNUPS = """
SELECT s.*, p.subchannel FROM subscriptions s
JOIN program_groups g ON s.programinid = g.programinid AND g.programinparentdescription = 'New'
JOIN promotions p ON s.promotionid = p.promotionid
JOIN countries c ON s.countryid = c.countryid AND c.countrysubregiondescription = 'US'
WHERE s.subscriptiontypeid IS NOT NULL
"""

_MONTHLY_SIGNUPS = f"""
SELECT CAST(date_trunc('month', signupcreatedate) AS DATE) AS month_of,
  CAST(sum(CASE WHEN subchannel IN {_TV_SIGNUP} THEN signupquantity END) AS BIGINT) AS tv_signups,
  CAST(sum(CASE WHEN subchannel IN {_TV_SIGNUP} AND netbillthroughquantity > 0 THEN signupquantity END) AS BIGINT)
    AS tv_subscriptions
FROM ({_NEW_US_SIGNUPS}) GROUP BY 1"""

MONTHLY_SIGNUPS_SQL = _MONTHLY_SIGNUPS

QUALIFIED_SIGNUPS_SQL = f"""
SELECT CAST(date_trunc('month', signupcreatedate) AS DATE) AS month_of, signupcreatedate, signupquantity,
       netbillthroughquantity, promotionid, subchannel, coalesce(subchannel IN {_TV_SIGNUP}, false) AS tv_signup,
       coalesce(netbillthroughquantity > 0, false) AS billed
FROM ({_NEW_US_SIGNUPS})
"""

_KIT_ROWS = """
SELECT n.*, pr.sku, p.subchannel FROM net_sales n
JOIN promotions p ON n.promotionid = p.promotionid
JOIN products pr ON n.productid = pr.productid
JOIN reportable_skus k ON pr.sku = k.sku
WHERE n.siteid = 3713
"""

_MONTHLY_KITS = f"""
SELECT CAST(date_trunc('month', ordercreatedate) AS DATE) AS month_of,
  CAST(sum(CASE WHEN subchannel IN {_TV} THEN netsalesquantity END) AS BIGINT) AS tv_kits_sold
FROM ({_KIT_ROWS}) GROUP BY 1"""

MONTHLY_KITS_SQL = _MONTHLY_KITS

KIT_SALES_SQL = f"""
SELECT CAST(date_trunc('month', ordercreatedate) AS DATE) AS month_of, ordercreatedate, productid, sku,
       promotionid, subchannel, netsalesquantity, coalesce(subchannel IN {_TV}, false) AS tv_kit
FROM ({_KIT_ROWS})
"""

WEEKLY_OUTCOMES_SQL = f"""WITH {MASTER_CTES},
v AS (
  SELECT CAST(date_trunc('week', servertimemst) AS DATE) AS calendar_week,
         count(*) FILTER (WHERE {_TV_VISIT.format(types="'core brand', 'dna brand'")})::BIGINT AS nmuv_tv_visits
  FROM ({_REPORTABLE_VISITS}) GROUP BY 1
),
sp AS (
  SELECT CAST(date_trunc('week', calendar_spotdate) AS DATE) AS calendar_week,
         CAST(sum(net_rate) AS DECIMAL(25,5)) AS tv_spend, CAST(sum(imps_000) AS DECIMAL(25,5)) AS total_imps
  FROM master GROUP BY 1
),
r AS (
  SELECT CAST(date_trunc('week', r.registrationdate) AS DATE) AS calendar_week,
         count(CASE WHEN p.subchannel IN {_TV} THEN r.prospectid END)::BIGINT AS tv_registrations
  FROM registrations r JOIN promotions p ON r.externalregistrantpromotionid = p.promotionid
  WHERE r.registrationsiteid = 3713 GROUP BY 1
),
s AS (
  SELECT CAST(date_trunc('week', signupcreatedate) AS DATE) AS calendar_week,
         CAST(sum(CASE WHEN subchannel IN {_TV_SIGNUP} THEN signupquantity END) AS BIGINT) AS tv_signups
  FROM ({_NEW_US_SIGNUPS}) GROUP BY 1
),
k AS (
  SELECT CAST(date_trunc('week', ordercreatedate) AS DATE) AS calendar_week,
         CAST(sum(CASE WHEN subchannel IN {_TV} THEN netsalesquantity END) AS BIGINT) AS tv_kits_sold
  FROM ({_KIT_ROWS}) GROUP BY 1
)
SELECT v.calendar_week, sp.tv_spend, sp.total_imps, v.nmuv_tv_visits, r.tv_registrations, s.tv_signups,
       k.tv_kits_sold,
       CAST(sp.tv_spend AS DOUBLE) / nullif(CAST(v.nmuv_tv_visits AS DOUBLE), 0) AS cost_per_visit,
       CAST(sp.tv_spend AS DOUBLE) / nullif(CAST(k.tv_kits_sold AS DOUBLE), 0) AS cpk,
       CAST(sp.tv_spend AS DOUBLE) / nullif(CAST(s.tv_signups AS DOUBLE), 0) AS cps
FROM v
LEFT JOIN sp USING (calendar_week) LEFT JOIN r USING (calendar_week)
LEFT JOIN s USING (calendar_week) LEFT JOIN k USING (calendar_week)
WHERE v.calendar_week IS NOT NULL
ORDER BY calendar_week"""
