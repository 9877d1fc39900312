"""Data tests of the execution log itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import wall_micros
from millrace.operators import quality
from millrace.plans.runlog import LOG_KEY


def log_data_tests(log: DataFrame) -> DataFrame:
    """Failures and status of five tests on a log that may hold repeated rows.

    Keys occur once; every MODEL record has its job; no model is open in a closed job;
    completed records have an end, and it isn't before the start.  The tests
    across records need one aggregate per job and no join.
    """
    is_job, closed = F.col("record_type") == "JOB", F.col("execution_completed_ind") == "Y"
    is_model, still_open = F.col("record_type") == "MODEL", F.col("execution_status_name") == "RUNNING"
    per_job = log.groupBy("process_step_id").agg(
        F.count_if(is_job).alias("jobs"), F.count_if(is_job & closed).alias("closed_jobs"),
        F.count_if(is_model).alias("models"), F.count_if(is_model & still_open).alias("open_models"))
    start, end = F.col("execution_start_tmstp"), F.col("execution_end_tmstp")
    return quality.quality_report([
        quality.failure_count("log_key_unique", quality.check_unique(log, LOG_KEY, nulls_equal=True)),
        quality.failure_count("log_model_has_job", per_job.where("jobs = 0"), F.col("models")),
        quality.failure_count("log_closed_job_has_no_open_model", per_job.where("closed_jobs > 0"), F.col("open_models")),
        quality.row_check_counts(log, {
            "log_completed_has_end": closed & end.isNull(),
            "log_end_not_before_start": wall_micros(end) < wall_micros(start),
        }),
    ])
