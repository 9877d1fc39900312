"""Physical plan checks: no Python UDFs, no cartesian products, no window
without a partition key, and scans that read only the columns they need."""

import re

import pytest

from millrace import jobs
from millrace.plans import reports
from tests.conftest import data_dir

JOBS = [
    jobs.dim_customers_job, jobs.fct_orders_job, jobs.customer_metrics_job, jobs.orders_enriched_job,
    jobs.orders_tier_as_of_job, jobs.shop_data_tests, jobs.execution_log_build, jobs.job_records,
    jobs.job_progress, jobs.job_timeline, jobs.model_costs, jobs.log_single_record, jobs.log_nested_sources,
    jobs.source_counts, jobs.rows_affected_rollup, jobs.model_run_stats, jobs.model_runtime_percentiles,
    jobs.interrupted_runs, jobs.job_error_details, jobs.recent_queries, jobs.run_failure_risk,
    jobs.model_runtime_forecast, jobs.downstream_impact,
]


def plan_text(spark, df, mode: str = "formatted") -> str:
    utils = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), mode)


def window_partition_specs(text: str) -> list[str]:
    """Partition lists of the Window operators of a plan in simple format."""
    return re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    text = plan_text(spark, job(spark, data_dir("sf0.001")), "simple")
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert banned not in text, banned
    for spec in window_partition_specs(text):
        assert spec.strip(), "window without partition key"


def test_window_check_sees_windows(spark):
    text = plan_text(spark, jobs.job_progress(spark, data_dir("sf0.001")), "simple")
    specs = window_partition_specs(text)
    assert specs and all("process_step_id" in s for s in specs)


def test_scans_are_pruned_and_filtered(spark):
    text = plan_text(spark, jobs.orders_not_null_check(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(id)]" in text
    text = plan_text(spark, jobs.dependency_map(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "message" not in schema and "row_count" not in schema and "depends_on" in schema


def test_a_stored_log_is_filtered_in_the_scan(spark):
    jobs.clustered_log_write(spark, data_dir("sf0.001"))
    text = plan_text(spark, reports.job_records(jobs.stored_log(spark, job="JOB_x")))
    assert "EqualTo(process_step_id,JOB_x)" in text
