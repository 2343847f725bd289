"""Every query with an exact answer equals its DuckDB reference SQL on the stored tables."""

import pytest

from compare import compare, duck_connection

from airtrack.plans import (
    checks,
    checks_sql,
    loading,
    loading_sql,
    master,
    master_sql,
    outcomes,
    outcomes_sql,
    reports,
    reports_sql,
    response,
    response_sql,
    restatements,
    restatements_sql,
    staging,
    staging_sql,
)

CASES = {
    "duplicate_keys": (checks.duplicate_keys, checks_sql.DUPLICATE_KEYS_SQL),
    "attribution_duplicate_keys": (checks.attribution_duplicate_keys, checks_sql.ATTRIBUTION_DUPLICATE_KEYS_SQL),
    "duplicate_lines": (checks.duplicate_lines, checks_sql.DUPLICATE_LINES_SQL),
    "rule_suite_v2": (checks.rule_suite_v2, checks_sql.RULE_SUITE_V2_SQL),
    "rule_suite_v1": (checks.rule_suite_v1, checks_sql.RULE_SUITE_V1_SQL),
    "format_violations": (checks.format_violations, checks_sql.FORMAT_VIOLATIONS_SQL),
    "latest_spot_date": (checks.latest_spot_date, checks_sql.LATEST_SPOT_DATE_SQL),
    "daily_totals": (checks.daily_totals, checks_sql.DAILY_TOTALS_SQL),
    "recent_days": (checks.recent_days, checks_sql.RECENT_DAYS_SQL),
    "attribution_coverage": (checks.attribution_coverage, checks_sql.ATTRIBUTION_COVERAGE_SQL),
    "format_check": (checks.format_check, checks_sql.FORMAT_CHECK_SQL),
    "delivery_catalog": (checks.delivery_catalog, checks_sql.DELIVERY_CATALOG_SQL),
    "attribution_scan": (checks.attribution_scan, checks_sql.ATTRIBUTION_SCAN_SQL),
    "parse_delivery_dates": (checks.parse_delivery_dates, checks_sql.PARSE_DELIVERY_DATES_SQL),
    "date_rejects": (checks.date_rejects, checks_sql.DATE_REJECTS_SQL),
    "parse_delivery_numbers": (checks.parse_delivery_numbers, checks_sql.PARSE_DELIVERY_NUMBERS_SQL),
    "repair_encoding": (checks.repair_encoding, checks_sql.REPAIR_ENCODING_SQL),
    "clean_titles": (checks.clean_titles, checks_sql.CLEAN_TITLES_SQL),
    "surrogate_key": (checks.surrogate_key, checks_sql.SURROGATE_KEY_SQL),
    "publish_gate": (checks.publish_gate, checks_sql.PUBLISH_GATE_SQL),
    "load_reconcile": (checks.load_reconcile, staging_sql.LOAD_RECONCILE_SQL),
    "attach_attribution": (checks.attach_attribution, staging_sql.ATTACH_ATTRIBUTION_SQL),
    "outlier_spots": (checks.outlier_spots, staging_sql.OUTLIER_SPOTS_SQL),
    "staging_refresh": (staging.staging_refresh, staging_sql.STAGING_REFRESH_SQL),
    "conform_current": (master.conform_current, master_sql.CONFORM_CURRENT_SQL),
    "conform_legacy": (master.conform_legacy, master_sql.CONFORM_LEGACY_SQL),
    "build_master": (master.build_master, master_sql.BUILD_MASTER_SQL),
    "best_available_backfill": (master.best_available_backfill, master_sql.BEST_AVAILABLE_BACKFILL_SQL),
    "chronological_number": (master.chronological_number, master_sql.CHRONOLOGICAL_NUMBER_SQL),
    "master_export": (master.master_export, master_sql.MASTER_EXPORT_SQL),
    "buy_segment": (master.buy_segment, master_sql.BUY_SEGMENT_SQL),
    "weekly_grid": (reports.weekly_grid, reports_sql.WEEKLY_GRID_SQL),
    "weekly_grid_changes": (reports.weekly_grid_changes, reports_sql.WEEKLY_GRID_CHANGES_SQL),
    "monthly_spend": (reports.monthly_spend, reports_sql.MONTHLY_SPEND_SQL),
    "weekly_lift": (reports.weekly_lift, reports_sql.WEEKLY_LIFT_SQL),
    "network_weekly_spend": (reports.network_weekly_spend, reports_sql.NETWORK_WEEKLY_SPEND_SQL),
    "creative_performance": (reports.creative_performance, reports_sql.CREATIVE_PERFORMANCE_SQL),
    "daypart_spend": (reports.daypart_spend, reports_sql.DAYPART_SPEND_SQL),
    "valid_visits": (outcomes.valid_visits, outcomes_sql.VALID_VISITS_SQL),
    "tv_subchannels": (outcomes.tv_subchannels, outcomes_sql.TV_SUBCHANNELS_SQL),
    "qualified_visits": (outcomes.qualified_visits, outcomes_sql.QUALIFIED_VISITS_SQL),
    "qualified_signups": (outcomes.qualified_signups, outcomes_sql.QUALIFIED_SIGNUPS_SQL),
    "kit_sales": (outcomes.kit_sales, outcomes_sql.KIT_SALES_SQL),
    "monthly_visits": (outcomes.monthly_visits, outcomes_sql.MONTHLY_VISITS_SQL),
    "monthly_registrations": (outcomes.monthly_registrations, outcomes_sql.MONTHLY_REGISTRATIONS_SQL),
    "monthly_signups": (outcomes.monthly_signups, outcomes_sql.MONTHLY_SIGNUPS_SQL),
    "monthly_kits": (outcomes.monthly_kits, outcomes_sql.MONTHLY_KITS_SQL),
    "weekly_outcomes": (outcomes.weekly_outcomes, outcomes_sql.WEEKLY_OUTCOMES_SQL),
    "airing_response": (response.airing_response, response_sql.AIRING_RESPONSE_SQL),
    "load_content_check": (loading.load_content_check, loading_sql.LOAD_CONTENT_CHECK_SQL),
    "delivery_restatements": (restatements.delivery_restatements, restatements_sql.DELIVERY_RESTATEMENTS_SQL),
    "daily_totals_review": (checks.daily_totals_review, restatements_sql.DAILY_TOTALS_REVIEW_SQL),
}

# Queries whose rows come in a defined order.
ORDERED = {"master_export", "weekly_grid", "weekly_grid_changes", "recent_days", "weekly_outcomes"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck_connection(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    path, con = tables
    query, sql = CASES[name]
    ok, message = compare(query(spark, path), con, sql, ordered=name in ORDERED)
    assert ok, message
