"""Every ready-made query that SQL can state returns what its statement does."""

from __future__ import annotations

import pytest

from revledger.queries import (
    estimates,
    estimates_sql,
    gmv,
    gmv_sql,
    history,
    history_sql,
    monitoring,
    monitoring_sql,
    purchases,
    purchases_sql,
    quality,
    quality_sql,
    rankings,
    rankings_sql,
    reports,
    reports_sql,
    restatements,
    restatements_sql,
    snapshots,
    snapshots_sql,
)
from tests.compare import compare_concurrently, fetch_sql_rows
from tests.made_up import force_hot_key_detection

REFERENCE_SQL = {
    gmv.gmv_daily_series: gmv_sql.DAILY_SERIES,
    gmv.gmv_from_bucketed_logs: gmv_sql.DAILY_SERIES,
    gmv.gmv_daily_job: gmv_sql.SNAPSHOT_WITH_METADATA,
    gmv.gmv_history_load: gmv_sql.HISTORY_OF_THREE_LOADS,
    gmv.gmv_snapshot_as_of: gmv_sql.SNAPSHOT_AS_OF,
    gmv.gmv_backfill_missed_days: gmv_sql.BACKFILLED_SNAPSHOTS,
    gmv.gmv_history_rebuild: gmv_sql.REBUILT_HISTORY,
    gmv.gmv_incremental_refresh: gmv_sql.REFRESHED_SERIES,
    gmv.gmv_matched: gmv_sql.MATCHED_GMV,
    gmv.producer_gmv_daily: gmv_sql.PRODUCER_SERIES,
    gmv.unreleased_backlog: gmv_sql.UNRELEASED_BACKLOG,
    rankings.top_producers: rankings_sql.TOP_PRODUCERS,
    rankings.top_products_per_producer: rankings_sql.TOP_PRODUCTS,
    rankings.top_producers_by_subsidiary: rankings_sql.TOP_PRODUCERS_BY_SUBSIDIARY,
    rankings.producer_rank_shift: rankings_sql.RANK_SHIFT,
    rankings.revenue_rule_reconciliation: rankings_sql.REVENUE_BY_RULE,
    reports.report_current_daily: reports_sql.CURRENT_DAILY,
    reports.report_monthly: reports_sql.MONTHLY,
    reports.report_subsidiary_totals: reports_sql.SUBSIDIARY_TOTALS,
    reports.report_period_as_of: reports_sql.PERIOD_AS_OF,
    reports.report_compare_views: reports_sql.COMPARED_VIEWS,
    reports.report_record_versions: reports_sql.RECORD_VERSIONS,
    reports.report_monthly_running: reports_sql.MONTHLY_RUNNING,
    reports.report_top_days: reports_sql.TOP_DAYS,
    reports.report_executive_summary: reports_sql.EXECUTIVE_SUMMARY,
    reports.gmv_month_end_views: reports_sql.MONTH_END_VIEWS,
    reports.gmv_first_vs_current: reports_sql.FIRST_AND_CURRENT,
    purchases.cdc_latest_state: purchases_sql.LATEST_STATE,
    purchases.cdc_latest_non_null: purchases_sql.LATEST_NON_NULL,
    purchases.cdc_field_changes: purchases_sql.FIELD_CHANGES,
    purchases.cdc_log_compaction: purchases_sql.COMPACTED_LOG,
    purchases.purchase_consolidate: purchases_sql.CONSOLIDATED,
    purchases.purchase_version_history: purchases_sql.VERSION_HISTORY,
    purchases.purchase_timeline: purchases_sql.TIMELINE,
    purchases.item_value_at_order: purchases_sql.VALUE_AT_ORDER,
    history.scd2_merge_preview: history_sql.MERGE_PREVIEW,
    history.scd2_merge_changed: history_sql.MERGED_WHERE_CHANGED,
    history.scd2_merge_always: history_sql.MERGED_ALWAYS,
    history.scd2_catch_up: history_sql.CATCH_UP_HISTORY,
    history.history_concurrent_commit: history_sql.CATCH_UP_HISTORY,
    history.history_repair: history_sql.REPAIRED_HISTORY,
    history.history_rollback: history_sql.ROLLED_BACK_HISTORY,
    history.history_retention: history_sql.RETAINED_HISTORY,
    history.history_clustered_partitions: history_sql.FULL_HISTORY,
    history.history_table_create: history_sql.PARTITION_SUMMARY,
    snapshots.scd2_from_snapshots: snapshots_sql.INTERVALS,
    snapshots.snapshot_change_feed: snapshots_sql.CHANGE_FEED,
    snapshots.snapshot_time_travel: snapshots_sql.TIME_TRAVEL,
    snapshots.snapshot_partition_overwrite: snapshots_sql.SAVED_AFTER_RETRY,
    quality.check_duplicate_current: quality_sql.DUPLICATE_CURRENT,
    quality.check_surrogate_keys: quality_sql.DUPLICATE_SURROGATE_KEYS,
    quality.check_scd2_intervals: quality_sql.INTERVAL_VIOLATIONS,
    quality.check_accumulated: quality_sql.RUNNING_TOTAL_MISMATCHES,
    quality.history_reconcile_logs: quality_sql.RECONCILIATION,
    quality.check_log_rules: quality_sql.RULE_FAILURES,
    quality.check_subsidiary_spellings: quality_sql.MISSPELT_SUBSIDIARIES,
    quality.cdc_duplicate_profile: quality_sql.DUPLICATE_PROFILE,
    quality.pending_arrivals: quality_sql.PENDING_ARRIVALS,
    quality.orphan_records: quality_sql.ORPHAN_RECORDS,
    monitoring.load_freshness: monitoring_sql.FRESHNESS,
    monitoring.volume_anomalies: monitoring_sql.VOLUME_ANOMALIES,
    monitoring.arrival_lag_histogram: monitoring_sql.ARRIVAL_LAGS,
    monitoring.run_health: monitoring_sql.RUN_HEALTH,
    restatements.gmv_late_restatement: restatements_sql.RESTATED_DAYS,
    restatements.restatement_causes: restatements_sql.RESTATEMENT_CAUSES,
    restatements.gmv_monthly_bookings: restatements_sql.MONTHLY_BOOKINGS,
    restatements.gmv_settlement_curve: restatements_sql.SETTLEMENT_CURVE,
    restatements.gmv_restatement_bridge: restatements_sql.BRIDGE,
    estimates.approx_heavy_keys: estimates_sql.HEAVY_HITTERS,
    estimates.gmv_late_data_estimate: estimates_sql.LATE_DATA_ESTIMATE,
}

SORT_COLUMNS = {
    rankings.top_products_per_producer: ["producer_id", "total_revenue"],
    reports.report_current_daily: ["reference_date", "subsidiary"],
    reports.report_monthly: ["year_month", "subsidiary"],
    reports.report_subsidiary_totals: ["gmv_total"],
    reports.report_period_as_of: ["reference_date", "subsidiary"],
    reports.report_compare_views: ["reference_date", "subsidiary"],
    reports.report_record_versions: ["valid_from"],
    reports.report_monthly_running: ["subsidiary", "year_month"],
    reports.report_top_days: ["subsidiary", "ranking"],
    reports.report_executive_summary: ["category", "gmv_total"],
}


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def comparisons(request, spark):
    """The selected queries compared on one folder of tables. The odd ones have hot keys, which get salted."""
    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.function is test_same_rows
        and item.callspec.params["comparisons"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "odd_tables":
            force_hot_key_detection(patch)
        statements = {query: REFERENCE_SQL[query] for query in selected}
        return compare_concurrently(
            spark, request.getfixturevalue(request.param), statements
        )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_same_rows(comparisons, query):
    comparisons[query].result()


def test_odd_tables_give_every_statement_rows(odd_tables):
    assert [
        query.__name__
        for query, statement in REFERENCE_SQL.items()
        if not fetch_sql_rows(odd_tables, statement)
    ] == []


@pytest.mark.parametrize("query", SORT_COLUMNS, ids=lambda query: query.__name__)
def test_order_of_sorted_reports(spark, odd_tables, query):
    result = query(spark, odd_tables)
    positions = [result.columns.index(name) for name in SORT_COLUMNS[query]]

    def order(rows):
        return [[row[position] for position in positions] for row in rows]

    assert order(result.collect()) == order(
        fetch_sql_rows(odd_tables, REFERENCE_SQL[query])
    )
