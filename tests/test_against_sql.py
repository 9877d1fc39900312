"""Each query compared with a DuckDB statement of the same result over the same tables."""

import pytest

from millrace import jobs
from millrace.plans import lineage, monitoring, profiling, run_analytics, runlog, shop
from tests.conftest import data_dir, duck, same_rows

CASES = [
    (jobs.customer_mart_build, shop.DIM_CUSTOMERS_SQL),
    (jobs.dim_customers_job, shop.DIM_CUSTOMERS_SQL),
    (jobs.stg_customers_job, shop.STG_CUSTOMERS_SQL),
    (jobs.stg_orders_job, shop.STG_ORDERS_SQL),
    (jobs.stg_payments_job, shop.STG_PAYMENTS_SQL),
    (jobs.customer_orders_job, shop.CUSTOMER_ORDERS_SQL),
    (jobs.payment_amounts_dollars_job, shop.PAYMENT_AMOUNTS_DOLLARS_SQL),
    (jobs.fct_orders_job, shop.FCT_ORDERS_SQL),
    (jobs.customer_metrics_job, shop.CUSTOMER_METRICS_SQL),
    (jobs.payments_mart_build, shop.CUSTOMER_METRICS_SQL),
    (jobs.orders_enriched_job, shop.ORDERS_ENRICHED_SQL),
    (jobs.status_display_lookup_job, shop.STATUS_DISPLAY_LOOKUP_SQL),
    (jobs.orders_tier_as_of_job, shop.ORDERS_TIER_AS_OF_SQL),
    (jobs.orders_full_refresh, shop.CURRENT_ORDERS_SQL),
    (jobs.source_scan_job, shop.SOURCE_SCAN_ORDERS_SQL),
    (jobs.orders_unique_check, shop.ORDERS_UNIQUE_CHECK_SQL),
    (jobs.orders_not_null_check, shop.ORDERS_NOT_NULL_CHECK_SQL),
    (jobs.order_status_accepted_check, shop.ORDER_STATUS_ACCEPTED_CHECK_SQL),
    (jobs.orders_customer_relationship_check, shop.ORDERS_CUSTOMER_RELATIONSHIP_CHECK_SQL),
    (jobs.payment_total_check, shop.PAYMENT_TOTAL_CHECK_SQL),
    (jobs.run_results_unique_check, shop.RUN_RESULTS_UNIQUE_CHECK_SQL),
    (jobs.shop_data_tests, shop.SHOP_DATA_TESTS_SQL),
    (jobs.model_row_counts, shop.MODEL_ROW_COUNTS_SQL),
    (jobs.tier_snapshot_scd2, shop.TIER_SNAPSHOT_SCD2_SQL),
    (jobs.query_metrics, runlog.QUERY_METRICS_SQL),
    (jobs.run_result_summary, runlog.RUN_RESULT_SUMMARY_SQL),
    (jobs.execution_type_map, runlog.EXECUTION_TYPE_MAP_SQL),
    (jobs.dependency_map, runlog.DEPENDENCY_MAP_SQL),
    (jobs.model_dependencies, runlog.DEPENDENCY_MAP_SQL),
    (jobs.execution_log_build, runlog.EXECUTION_LOG_SQL),
    (jobs.clustered_log_write, runlog.EXECUTION_LOG_SQL),
    (jobs.log_model_failure, runlog.LOG_MODEL_FAILURE_SQL),
    (jobs.log_model_start, runlog.LOG_MODEL_START_SQL),
    (jobs.log_model_success, runlog.LOG_MODEL_SUCCESS_SQL),
    (jobs.log_job_end, runlog.LOG_JOB_END_SQL),
    (jobs.job_summary, runlog.JOB_SUMMARY_SQL),
    (jobs.job_records, runlog.JOB_RECORDS_SQL),
    (jobs.job_records_job_first, runlog.JOB_RECORDS_JOB_FIRST_SQL),
    (jobs.job_models, runlog.JOB_MODELS_SQL),
    (jobs.failed_models, runlog.FAILED_MODELS_SQL),
    (jobs.job_with_models, runlog.JOB_WITH_MODELS_SQL),
    (jobs.rows_affected_rollup, runlog.ROWS_AFFECTED_ROLLUP_SQL),
    (jobs.model_costs, runlog.MODEL_COSTS_SQL),
    (jobs.model_cost_rollup, runlog.MODEL_COST_ROLLUP_SQL),
    (jobs.single_record_models, runlog.SINGLE_RECORD_MODELS_SQL),
    (jobs.single_record_failures, runlog.SINGLE_RECORD_FAILURES_SQL),
    (jobs.job_durations, runlog.JOB_DURATIONS_SQL),
    (jobs.model_lineage, runlog.MODEL_LINEAGE_SQL),
    (jobs.dependency_type_counts, runlog.DEPENDENCY_TYPE_COUNTS_SQL),
    (jobs.models_using_seeds, runlog.MODELS_USING_SEEDS_SQL),
    (jobs.models_using_snapshots, runlog.MODELS_USING_SNAPSHOTS_SQL),
    (jobs.distinct_sources, runlog.DISTINCT_SOURCES_SQL),
    (jobs.source_dependents, runlog.SOURCE_DEPENDENTS_SQL),
    (jobs.job_progress, runlog.JOB_PROGRESS_SQL),
    (jobs.job_timeline, runlog.JOB_TIMELINE_SQL),
    (jobs.interrupted_runs, runlog.INTERRUPTED_RUNS_SQL),
    (jobs.model_run_stats, run_analytics.MODEL_RUN_STATS_SQL),
    (jobs.recent_queries, monitoring.RECENT_QUERIES_SQL),
    (jobs.storage_usage, monitoring.STORAGE_USAGE_SQL),
    (jobs.credit_usage, monitoring.CREDIT_USAGE_SQL),
    (jobs.warehouse_daily_credits, monitoring.WAREHOUSE_DAILY_CREDITS_SQL),
    (jobs.storage_growth, monitoring.STORAGE_GROWTH_SQL),
    (jobs.order_status_history, shop.ORDER_STATUS_HISTORY_SQL),
    (jobs.orders_quality_gate, shop.ORDERS_QUALITY_GATE_SQL),
    (jobs.payments_reconciliation, shop.PAYMENTS_RECONCILIATION_SQL),
    (jobs.customer_cohort_retention, shop.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.project_catalog, lineage.PROJECT_CATALOG_SQL),
    (jobs.stale_models, lineage.STALE_MODELS_SQL),
    (jobs.warehouse_utilization, monitoring.WAREHOUSE_UTILIZATION_SQL),
    (jobs.recurring_errors, monitoring.RECURRING_ERRORS_SQL),
    (jobs.source_profile, profiling.SOURCE_PROFILE_SQL),
    (jobs.model_row_count_changes, run_analytics.MODEL_ROW_COUNT_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    got = job(spark, root).collect()
    want = duck(root).execute(sql).fetchall()
    assert same_rows(got, want)
