"""The monthly grid against rows put together in plain Python from the monthly totals of its parts."""

import pytest
from compare import _norm, duck_connection

from airtrack.plans import outcomes, outcomes_sql, reports_sql

COLUMNS = """month_of tv_spend total_imps tv_kits_sold tv_signups total_orders cpo cpk cps nmuv_tv_visits
nmuv_tv_acom_visits nmuv_tv_dna_visits acom_spend acom_imps dna_spend dna_imps dual_spend dual_imps
tv_registrations tv_subscriptions""".split()
CHANGES = "tv_spend total_imps tv_kits_sold tv_signups cpk cps nmuv_tv_visits".split()


def _by_month(con, sql):
    found = con.sql(sql)
    rows = [dict(zip(found.columns, r)) for r in found.fetchall()]
    return {r["month_of"]: r for r in rows}


def _ratio(spend, units):
    return None if spend is None or not units else float(spend) / units


def _expected(con):
    visits = _by_month(con, outcomes_sql.MONTHLY_VISITS_SQL)
    others = [_by_month(con, sql) for sql in (
        reports_sql.MONTHLY_SPEND_SQL, outcomes_sql.MONTHLY_KITS_SQL, outcomes_sql.MONTHLY_SIGNUPS_SQL,
        outcomes_sql.MONTHLY_REGISTRATIONS_SQL,
    )]
    grid = []
    for month in sorted(m for m in visits if m is not None):
        row = dict.fromkeys(COLUMNS) | visits[month]
        for part in others:
            row |= part.get(month, {})
        kits, signups = row["tv_kits_sold"], row["tv_signups"]
        row["total_orders"] = None if kits is None or signups is None else kits + signups
        for name, units in (("cpo", "total_orders"), ("cpk", "tv_kits_sold"), ("cps", "tv_signups")):
            row[name] = _ratio(row["tv_spend"], row[units])
        grid.append(row)
    for name in CHANGES:
        last = None
        for row in grid:
            now = last if row[name] is None else row[name]
            row[f"{name}_pct_change"] = None if now is None or not last else float(now) / float(last) - 1
            last = now
    return grid


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_grid_puts_the_monthly_totals_side_by_side(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    expected = _expected(duck_connection(path))
    assert len(expected) > 2
    for query, columns in (
        (outcomes.monthly_grid, COLUMNS),
        (outcomes.monthly_grid_changes, COLUMNS + [f"{c}_pct_change" for c in CHANGES]),
    ):
        found = query(spark, path)
        assert found.columns == columns
        assert [[_norm(v) for v in r] for r in found.collect()] == [[_norm(r[c]) for c in columns] for r in expected]
