"""Reports over the execution log and its other layouts.

Every report answers for all jobs at once and keeps ``process_step_id`` in its
output; filtering to one job is a ``where`` the caller adds, which Parquet
pushes into the scan of a stored log.  Ordered reports state a total order, so
results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import source_key_number


def _models(log: DataFrame) -> DataFrame:
    return log.where(F.col("record_type") == "MODEL")


def _jobs(log: DataFrame) -> DataFrame:
    return log.where(F.col("record_type") == "JOB")


RECORD_COLUMNS = [
    "process_step_id", "record_type", "model_name", "execution_status_name", "execution_type_name",
    "execution_start_tmstp", "execution_end_tmstp", "row_count",
]


def job_records(log: DataFrame) -> DataFrame:
    """All records of every job; MODEL records sort before the JOB record."""
    return log.select(*RECORD_COLUMNS).orderBy(
        F.col("process_step_id").asc(), F.col("record_type").desc(),
        F.col("execution_start_tmstp").asc_nulls_first(), F.col("model_name").asc_nulls_first())


def job_records_job_first(log: DataFrame) -> DataFrame:
    """All records of every job; the JOB record first, then models by start time."""
    return log.select(*RECORD_COLUMNS).orderBy(
        F.col("process_step_id").asc(),
        F.when(F.col("record_type") == "JOB", F.lit(0)).otherwise(F.lit(1)),
        F.col("execution_start_tmstp").asc_nulls_first(), F.col("model_name").asc_nulls_first())


def job_models(log: DataFrame) -> DataFrame:
    """MODEL records with their destination, by job and start time."""
    return _models(log).select(
        "process_step_id", "model_name", "execution_status_name", "execution_type_name",
        "execution_start_tmstp", "execution_end_tmstp", "row_count",
        F.col("destination_obj.database").alias("database"),
        F.col("destination_obj.schema").alias("schema"),
        F.col("destination_obj.table").alias("table"),
    ).orderBy("process_step_id", "execution_start_tmstp", "model_name")


def job_summary(log: DataFrame) -> DataFrame:
    """One row per JOB record: status, times, total rows and model counts."""
    done = F.col("execution_status_name") != "RUNNING"
    return _jobs(log).select(
        "process_step_id", "execution_status_name", "execution_start_tmstp", "execution_end_tmstp",
        F.col("row_count").alias("total_rows"),
        F.when(done, F.col("execution_status_name")).alias("job_status"),
        F.when(done, F.col("total_models")).alias("total_models"),
        F.when(done, F.col("successful_models")).alias("successful"),
        F.when(done, F.col("failed_models")).alias("failed"),
    )


def model_lineage(dependencies: DataFrame) -> DataFrame:
    return dependencies.select("process_step_id", "model_name", "source_type", "source_name", "node_id")


def model_dependencies(dependencies: DataFrame) -> DataFrame:
    return dependencies.orderBy("process_step_id", "model_name", source_key_number("source_key"))


def model_timeline(log: DataFrame) -> DataFrame:
    """The timeline events of every MODEL record, in step order."""
    return _models(log).select(
        "process_step_id", "model_name", F.inline("step_execution_obj.execution_timeline"),
    ).select(
        "process_step_id", "model_name", "step_number", "timestamp", "level", "step_type", "title",
        "query_id", "query_result",
    ).orderBy("process_step_id", "model_name", "step_number")


def exported_events(documents: DataFrame) -> DataFrame:
    """The timeline events of exported log documents, with the metrics of completed models and the error of failed ones."""
    events = documents.select("process_step_id", "record_type", "model_name", "error_message", F.inline("step_execution_obj.execution_timeline"))
    return events.select(
        "process_step_id", "record_type", "model_name", "step_number", "timestamp", "level", "step_type", "title", "query_id", "metrics",
        F.when(F.col("step_type") == "MODEL_FAILED", F.col("error_message")).alias("error_message"))


def failed_models(log: DataFrame) -> DataFrame:
    """FAILED MODEL records of all jobs, newest first."""
    return _models(log).where(F.col("execution_status_name") == "FAILED").select(
        "process_step_id", "model_name", F.col("destination_obj.full_name").alias("table"),
        "execution_start_tmstp", "execution_end_tmstp", "error_message",
    ).orderBy(F.col("execution_start_tmstp").desc(), "process_step_id", "model_name")


def job_with_models(log: DataFrame) -> DataFrame:
    """Each JOB record beside each of its MODEL records; a job without models keeps one row.

    An equi-join on the job id: every job meets only its own models.
    """
    jobs = _jobs(log).select(
        "process_step_id",
        F.col("execution_status_name").alias("job_status"),
        F.col("execution_start_tmstp").alias("job_start"),
        F.col("execution_end_tmstp").alias("job_end"),
    )
    models = _models(log).select(
        "process_step_id", "model_name",
        F.col("execution_status_name").alias("model_status"),
        F.col("execution_type_name").alias("model_execution_type"),
        F.col("execution_start_tmstp").alias("model_start"),
        F.col("execution_end_tmstp").alias("model_end"),
    )
    return jobs.join(models, "process_step_id", "left").orderBy(
        "process_step_id", F.col("model_start").asc_nulls_first(), F.col("model_name").asc_nulls_first())


def dependency_type_counts(dependencies: DataFrame) -> DataFrame:
    return (
        dependencies.groupBy("process_step_id", "source_type")
        .agg(F.count(F.lit(1)).alias("dependency_count"))
        .orderBy("process_step_id", F.col("dependency_count").desc(), "source_type")
    )


def models_using(dependencies: DataFrame, source_type: str, name_column: str) -> DataFrame:
    """Models with a dependency of exactly ``source_type``, with that dependency's name."""
    return dependencies.where(F.col("source_type") == source_type).select(
        "process_step_id", "model_name", F.col("source_name").alias(name_column))


# --- nested lineage layout -------------------------------------------------


def nested_model_sources(nested: DataFrame) -> DataFrame:
    """One row per (job, model) of the nested layout with the model's dependency map."""
    return nested.select("process_step_id", F.explode("sources").alias("model_name", "sources"))


def source_counts(nested: DataFrame) -> DataFrame:
    """Per (job, model): dependency keys in numeric order and their number."""
    per_model = nested_model_sources(nested)
    keyed = F.transform(F.map_keys("sources"), lambda k: F.struct(source_key_number(k).alias("n"), k.alias("k")))
    return per_model.select(
        "process_step_id", "model_name",
        F.transform(F.array_sort(keyed), lambda s: s["k"]).alias("source_keys"),
        F.size("sources").cast("int").alias("source_count"),
    )


def _nested_entries(nested: DataFrame) -> DataFrame:
    return nested_model_sources(nested).select(
        "process_step_id", "model_name", F.explode("sources").alias("source_key", "entry"),
    ).select(
        "process_step_id", "model_name", "source_key",
        F.col("entry.type").alias("source_type"), F.col("entry.name").alias("source_name"),
        F.col("entry.node_id").alias("node_id"),
    )


def distinct_sources(nested: DataFrame) -> DataFrame:
    cols = ["process_step_id", "source_type", "source_name", "node_id"]
    return _nested_entries(nested).select(*cols).distinct().orderBy(
        *[F.col(c).asc_nulls_first() for c in cols])


def source_dependents(nested: DataFrame, pattern: str) -> DataFrame:
    """Dependency entries whose name matches a SQL LIKE pattern, case-sensitively."""
    return _nested_entries(nested).where(F.col("source_name").like(pattern)).select(
        "process_step_id", "model_name", "source_type", "source_name")


# --- single-record layout --------------------------------------------------


def single_record_models(single: DataFrame) -> DataFrame:
    """The per-run model lists flattened to typed rows, in list order."""
    return single.select("process_step_id", F.posexplode("models").alias("_pos", "m")).select(
        "process_step_id", "_pos",
        F.col("m.model_name").alias("model_name"), F.col("m.status").alias("status"),
        F.col("m.start_time").alias("start_time"), F.col("m.end_time").alias("end_time"),
        F.col("m.duration_seconds").alias("duration_seconds"),
    ).orderBy("process_step_id", "_pos").drop("_pos")


def job_durations(single: DataFrame) -> DataFrame:
    return single.select(
        "process_step_id", "execution_start_tmstp", "total_duration_seconds", "total_models",
        F.col("success").alias("successful"), "failed", "skipped",
    ).orderBy(F.col("execution_start_tmstp").desc(), "process_step_id")


def single_record_failures(single: DataFrame) -> DataFrame:
    return single.select("process_step_id", F.explode("models").alias("m")).where(
        F.col("m.status") == "FAILED").select(
        "process_step_id", F.col("m.model_name").alias("model_name"), F.col("m.error").alias("error"),
        F.col("m.execution_time_seconds").alias("execution_time_seconds"))


# --- cross-record views ------------------------------------------------------


def rows_affected_rollup(log: DataFrame) -> DataFrame:
    """Rows inserted, updated and deleted per model record, per job and overall."""
    rolled = _models(log).rollup("process_step_id", "model_name").agg(
        F.grouping_id().alias("_g"),
        F.sum("rows_inserted").alias("rows_inserted"),
        F.sum("rows_updated").alias("rows_updated"),
        F.sum("rows_deleted").alias("rows_deleted"),
    )
    level = F.when(F.col("_g") == 0, F.lit("model")).when(F.col("_g") == 1, F.lit("job")).otherwise(F.lit("all"))
    return rolled.select(level.alias("level"), "process_step_id", "model_name",
                         "rows_inserted", "rows_updated", "rows_deleted")


def job_timeline(log: DataFrame) -> DataFrame:
    """One ordered event list per job: job start, every model event, job end.

    The window is per job, and a job holds at most its project's models.
    """
    jobs = _jobs(log)
    job_start = jobs.select(
        "process_step_id", F.col("execution_start_tmstp").alias("event_time"), F.lit("JOB_START").alias("step_type"),
        F.lit(None).cast("string").alias("model_name"), F.lit("Job Started").alias("title"),
        F.lit(0).alias("_rank"), F.lit(0).alias("step_number"))
    job_end = jobs.where(F.col("execution_end_tmstp").isNotNull()).select(
        "process_step_id", F.col("execution_end_tmstp").alias("event_time"), F.lit("JOB_COMPLETE").alias("step_type"),
        F.lit(None).cast("string").alias("model_name"), F.lit("Job Completed").alias("title"),
        F.lit(2).alias("_rank"), F.lit(0).alias("step_number"))
    model_events = _models(log).select(
        "process_step_id", "model_name", "execution_start_tmstp", "execution_end_tmstp",
        F.explode("step_execution_obj.execution_timeline").alias("e"),
    ).select(
        "process_step_id",
        F.when(F.col("e.step_number") == 1, F.col("execution_start_tmstp"))
        .otherwise(F.col("execution_end_tmstp")).alias("event_time"),
        F.col("e.step_type").alias("step_type"), "model_name", F.col("e.title").alias("title"),
        F.lit(1).alias("_rank"), F.col("e.step_number").alias("step_number"))
    events = job_start.unionByName(job_end).unionByName(model_events)
    order = Window.partitionBy("process_step_id").orderBy(
        F.col("event_time").asc_nulls_first(), "_rank", F.col("model_name").asc_nulls_first(), "step_number")
    return events.select(
        "process_step_id", F.row_number().over(order).cast("long").alias("seq"),
        "event_time", "step_type", "model_name", "title")
