"""Compare every query that has an exact result with its DuckDB reference SQL, on edge-case and empty feeds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_table, run_sql
from tillhouse.queries import (
    analytics,
    analytics_sql,
    audits,
    audits_sql,
    cleaning,
    cleaning_sql,
    forecasting,
    forecasting_sql,
    ingestion,
    ingestion_sql,
    inventory,
    inventory_sql,
    maintenance,
    maintenance_sql,
    monitoring,
    monitoring_sql,
    runs,
    runs_sql,
    sales_streams,
    sales_streams_sql,
)

STATEMENTS = {
    runs.daily_run: runs_sql.DAILY_JOB_KPIS,
    runs.daily_run_resume: runs_sql.RESUMED_TASKS,
    runs.daily_refresh: runs_sql.DAILY_JOB_KPIS,
    runs.fact_rolling_refresh: runs_sql.STALE_DAYS,
    runs.lakehouse_health: runs_sql.HEALTH_AFTER_DAILY_JOB,
    runs.vendor_daily_run: runs_sql.VENDOR_JOB_KPIS,
    ingestion.lakehouse_setup: ingestion_sql.BRONZE_COLUMNS,
    ingestion.bronze_sales_ingest: ingestion_sql.LOADED_SALES,
    ingestion.bronze_sales_reprocess: ingestion_sql.RELOADED_SALES_FILES,
    ingestion.bronze_sales_schema_evolution: ingestion_sql.SALES_COLUMN_HISTORY,
    ingestion.bronze_weather_ingest: ingestion_sql.LOADED_WEATHER,
    ingestion.bronze_vendor_ingest: ingestion_sql.LOADED_VENDOR_REPORTS,
    ingestion.bronze_stock_ingest: ingestion_sql.LOADED_STOCK_LINES,
    ingestion.bronze_stock_typed_ingest: ingestion_sql.LOADED_TYPED_STOCK,
    ingestion.bronze_typed_evolution: ingestion_sql.EVOLVED_COLUMNS,
    ingestion.stock_schema_inference: ingestion_sql.STOCK_FIELD_PROFILE,
    ingestion.bronze_stock_log_ingest: ingestion_sql.DECODED_LOG,
    ingestion.bronze_stock_log_tail: ingestion_sql.LOG_TAIL,
    ingestion.stock_broker_subscription: ingestion_sql.DECODED_LOG,
    cleaning.sales_typed: cleaning_sql.TYPED_SALES,
    cleaning.sales_latest_per_order: cleaning_sql.ORDER_HISTORY,
    cleaning.silver_sales: cleaning_sql.VALID_ORDERS,
    cleaning.silver_sales_gate_only: cleaning_sql.VALID_LINES,
    cleaning.silver_weather: cleaning_sql.VALID_WEATHER,
    cleaning.silver_sales_weather: cleaning_sql.ENRICHED_SALES,
    cleaning.silver_vendor_revenue: cleaning_sql.VALID_VENDOR_REPORTS,
    cleaning.vendor_reports_flagged: cleaning_sql.FLAGGED_VENDOR_REPORTS,
    cleaning.sales_quarantine: cleaning_sql.REJECTED_ORDERS,
    cleaning.weather_quarantine: cleaning_sql.REJECTED_WEATHER,
    cleaning.sales_without_weather: cleaning_sql.SALES_WITHOUT_WEATHER,
    cleaning.vendor_quarantine: cleaning_sql.REJECTED_VENDOR_REPORTS,
    cleaning.quarantine_unified: cleaning_sql.ALL_QUARANTINED_ROWS,
    analytics.gold_dim_product: analytics_sql.PRODUCT_DIMENSION,
    analytics.gold_dim_calendar: analytics_sql.CALENDAR_DIMENSION,
    analytics.gold_dim_region: analytics_sql.REGION_DIMENSION,
    analytics.gold_fact_sales: analytics_sql.SALES_FACT,
    analytics.gold_fact_vendor: analytics_sql.VENDOR_FACT,
    analytics.gold_kpi_daily: analytics_sql.DAILY_KPIS,
    analytics.gold_kpi_product: analytics_sql.PRODUCT_KPIS,
    analytics.gold_kpi_daily_distinct: analytics_sql.DISTINCT_DAILY_KPIS,
    analytics.gold_kpi_product_category: analytics_sql.CATEGORY_KPIS,
    analytics.dashboard_revenue: analytics_sql.REVENUE_LINE,
    analytics.star_monthly_revenue: analytics_sql.MONTHLY_REVENUE,
    analytics.rain_effect_by_category: analytics_sql.RAIN_EFFECT,
    analytics.region_revenue_ranking: analytics_sql.REGION_RANKING,
    monitoring.ingest_audit: monitoring_sql.LOAD_AUDIT,
    monitoring.layer_row_counts: monitoring_sql.LAYER_ROW_COUNTS,
    monitoring.region_spellings: monitoring_sql.REGION_SPELLINGS,
    monitoring.sales_unreadable_values: monitoring_sql.UNREADABLE_VALUES,
    monitoring.quarantine_by_reason: monitoring_sql.REASON_RANKING,
    monitoring.freshness_alert: monitoring_sql.KPI_FRESHNESS,
    monitoring.order_key_uniqueness: monitoring_sql.KEY_UNIQUENESS,
    monitoring.fact_fanout_check: monitoring_sql.FACT_FAN_OUT,
    monitoring.kpi_fact_reconciliation: monitoring_sql.KPI_RECONCILIATION,
    monitoring.source_file_quality: monitoring_sql.FILE_OUTCOMES,
    monitoring.weather_gaps: monitoring_sql.WEATHER_GAPS,
    audits.stored_order_faults: audits_sql.ORDER_DISCREPANCIES,
    audits.stored_kpi_faults: audits_sql.KPI_DISCREPANCIES,
    audits.stored_dimension_faults: audits_sql.DIMENSION_DISCREPANCIES,
    maintenance.silver_sales_incremental: maintenance_sql.APPENDED_ORDERS,
    maintenance.silver_sales_upsert: maintenance_sql.MERGED_ORDERS,
    maintenance.kpi_daily_incremental: maintenance_sql.UPDATED_DAILY_KPIS,
    maintenance.late_weather_replay: maintenance_sql.RELEASED_SALES,
    maintenance.gold_fact_replace_recent: maintenance_sql.PARTLY_REFRESHED_FACT,
    maintenance.revenue_constraint_write: maintenance_sql.FILE_VALIDATION_RESULTS,
    maintenance.table_constraint_enforce: maintenance_sql.CONSTRAINT_DRILL,
    maintenance.gold_fact_history: maintenance_sql.FACT_HISTORY,
    maintenance.sales_csv_export: maintenance_sql.EXPORT_TOTALS,
    sales_streams.declared_sales_flow: sales_streams_sql.DECLARED_KPIS,
    sales_streams.declared_silver_sales: sales_streams_sql.EXPECTED_LINES,
    sales_streams.expectation_metrics: sales_streams_sql.EXPECTATION_TOTALS,
    sales_streams.sales_weather_stream: sales_streams_sql.LIVE_TOTALS,
    inventory.stock_windows_stream: inventory_sql.CLOSED_WINDOWS,
    inventory.stock_files_to_windows: inventory_sql.CLOSED_FILE_WINDOWS,
    inventory.stock_windows_restart: inventory_sql.WINDOWS_BY_RUN,
    inventory.stock_windows_rebuild: inventory_sql.REBUILT_WINDOWS,
    inventory.stock_late_events: inventory_sql.LATE_EVENTS,
    inventory.stock_latest_windows: inventory_sql.LATEST_WINDOWS,
    inventory.stock_running_balance: inventory_sql.RUNNING_BALANCE,
    inventory.stock_outflow_vs_sales: inventory_sql.OUTFLOW_VS_SALES,
    inventory.silver_stock_events: inventory_sql.CLEAN_STOCK_EVENTS,
    inventory.stock_log_dead_letters: inventory_sql.DEAD_LETTERS,
    inventory.store_events_dedup_stream: inventory_sql.DEDUPLICATED_STORE_EVENTS,
    inventory.store_windows_stream: inventory_sql.CLOSED_STORE_WINDOWS,
    inventory.store_stock_level_stream: inventory_sql.STOCK_LEVELS,
    forecasting.demand_features: forecasting_sql.REVENUE_FEATURES,
    forecasting.demand_training_matrix: forecasting_sql.TRAINING_MATRIX,
    forecasting.demand_baseline_errors: forecasting_sql.BASELINE_ERRORS,
    forecasting.product_demand_features: forecasting_sql.PRODUCT_FEATURES,
}


@pytest.fixture(scope="module")
def folders(odd_archive, empty_archive):
    return {"odd": odd_archive, "empty": empty_archive}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Queries run concurrently because small jobs leave most cores idle."""

    def run_query(query, archive):
        return query(spark, folders[archive]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["archive"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["odd", "empty"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folders, query, archive):
    assert_same_table(
        results[query, archive].result(), run_sql(folders[archive], STATEMENTS[query])
    )
