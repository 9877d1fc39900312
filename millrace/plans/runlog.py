"""The execution audit log, built from append-only run facts.

A build run writes one JOB record and one MODEL record per started model.  The
records move through states (RUNNING, then SUCCESS or FAILED) as the run goes
on.  Rather than replaying those updates one statement at a time, every
record's current state is computed from the facts in one set-based pass: the
results are joined once to their runs and once to the query metrics, and every
column is a ``when`` over the joined row.  The step operators below
(``log_job_start``, ``log_model_success``, ...) are the same computation seen
at one step, so a report on any step agrees with the log.

Inputs (see ``millrace.schemas``): ``run_jobs`` (one row per run),
``run_models`` (one row per node result), ``session_history`` and
``account_history`` (per-query row metrics).  Repeated deliveries of a fact
count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace import schemas
from millrace.functions.columns import (
    clean_error_message,
    dependency_entries,
    event_timestamp,
    execution_type,
    result_status,
    round_half_up,
    timeline_append,
    whole_seconds_between,
)
from millrace.operators.keyed import latest_per_key

# Label of the load type on JOB records.
JOB_EXECUTION_TYPE = "DBT_JOB_RUN"
# Error type recorded for a model that failed.
MODEL_FAILURE_TYPE = "MODEL_EXECUTION_FAILED"

COUNTERS = ["rows_produced", "rows_inserted", "rows_updated", "rows_deleted", "rows_written_to_result"]
MODEL_COUNTS = ["total_models", "successful_models", "failed_models", "skipped_models"]
LOG_KEY = ["process_step_id", "record_type", "model_name"]

# The flat columns of the log, in order.
LOG_COLUMNS = [
    "process_step_id", "record_type", "model_name", "execution_status_name", "execution_completed_ind",
    "execution_start_tmstp", "execution_end_tmstp", "processing_time_sec", "execution_type_name",
    *COUNTERS, *MODEL_COUNTS, "error_message", "deleted_ind",
]

SOURCE_MAP = T.MapType(T.StringType(), schemas.SOURCE_ENTRY)
TIMELINE = T.ArrayType(schemas.TIMELINE_EVENT)


def step_id(invocation_id: str | Column = "invocation_id") -> Column:
    col = F.col(invocation_id) if isinstance(invocation_id, str) else invocation_id
    return F.concat(F.lit("JOB_"), col)


@dataclass
class RunFacts:
    """Run facts with repeated deliveries removed."""

    jobs: DataFrame
    results: DataFrame
    session_history: DataFrame
    account_history: DataFrame

    @classmethod
    def of(cls, run_jobs: DataFrame, run_models: DataFrame,
           session_history: DataFrame, account_history: DataFrame) -> RunFacts:
        return cls(
            jobs=run_jobs.dropDuplicates(["invocation_id"]),
            results=run_models.dropDuplicates(["invocation_id", "unique_id"]),
            session_history=session_history,
            account_history=account_history,
        )


# ---------------------------------------------------------------------------
# Step operators


def log_job_start(jobs: DataFrame) -> DataFrame:
    """One RUNNING JOB record per run with its configuration and a start event."""
    start_event = F.struct(
        F.lit(1).alias("step_number"),
        event_timestamp("started_at").alias("timestamp"),
        F.lit("Info").alias("level"),
        F.lit("JOB_START").alias("step_type"),
        F.lit("Job Started").alias("title"),
        F.create_map(
            F.lit("invocation_id"), F.col("invocation_id"),
            F.lit("project"), F.col("project_name"),
            F.lit("target"), F.col("target_name"),
        ).alias("content"),
    )
    return jobs.select(
        step_id().alias("process_step_id"),
        F.lit("JOB").alias("record_type"),
        F.lit(None).cast("string").alias("model_name"),
        F.lit("RUNNING").alias("execution_status_name"),
        F.lit("N").alias("execution_completed_ind"),
        F.col("started_at").alias("execution_start_tmstp"),
        F.lit(None).cast("timestamp_ntz").alias("execution_end_tmstp"),
        "project_name", "target_name", "tool_version", "which", "full_refresh",
        "target_database", "target_schema", "warehouse", "threads",
        F.lit("JOB_STARTED").alias("current_step"),
        F.array(start_event).alias("timeline"),
    )


def run_result_summary(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Per run: result counts by outcome and the run's status.

    Only ``error`` fails a run; other statuses count in the total alone.  The
    counts are a partial aggregate per run, joined one-to-one to the runs.
    """
    counts = results.groupBy("invocation_id").agg(
        F.count(F.lit(1)).alias("total_models"),
        F.count_if(F.col("status") == "success").alias("successful_models"),
        F.count_if(F.col("status") == "error").alias("failed_models"),
        F.count_if(F.col("status") == "skipped").alias("skipped_models"),
    )
    zero = F.lit(0).cast("long")
    return (
        jobs.select("invocation_id").join(counts, "invocation_id", "left")
        .select(
            "invocation_id",
            *[F.coalesce(F.col(c), zero).alias(c) for c in MODEL_COUNTS],
        )
        .withColumn("job_status", F.when(F.col("failed_models") > 0, F.lit("FAILED")).otherwise(F.lit("SUCCESS")))
    )


def query_metrics(session_history: DataFrame, account_history: DataFrame) -> DataFrame:
    """One metrics row per query id: the session history's row if it has one
    (three counters reported as 0), else the account history's latest row
    (ties to the greater rows_produced, then rows_inserted).

    Both feeds are unioned and reduced with one keyed aggregate.
    """
    zero = F.lit(0).cast("long")
    session = session_history.select(
        "query_id", F.lit("session").alias("source"), F.lit(1).alias("_priority"), "start_time",
        "rows_produced", "rows_inserted",
        zero.alias("rows_updated"), zero.alias("rows_deleted"), zero.alias("rows_written_to_result"),
    )
    account = account_history.select(
        "query_id", F.lit("account").alias("source"), F.lit(0).alias("_priority"), "start_time",
        *COUNTERS,
    )
    both = session.unionByName(account).where(F.col("query_id").isNotNull())
    best = latest_per_key(both, ["query_id"], ["_priority", "start_time", "rows_produced", "rows_inserted"])
    return best.select("query_id", "source", *COUNTERS)


def execution_type_map(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Per distinct (run, model): the load type from materialization and full refresh."""
    flags = jobs.select("invocation_id", "full_refresh")
    per_model = results.dropDuplicates(["invocation_id", "model_name"])
    return (
        per_model.join(flags, "invocation_id", "left")
        .select(
            "invocation_id", "model_name", "materialization",
            F.coalesce(F.col("full_refresh"), F.lit(False)).alias("full_refresh"),
        )
        .withColumn("execution_type", execution_type("materialization", "full_refresh"))
    )


def dependency_map(results: DataFrame) -> DataFrame:
    """One row per dependency entry of each started model."""
    started = results.where(F.col("started_at").isNotNull())
    return started.select(
        step_id().alias("process_step_id"), "model_name",
        F.inline(dependency_entries("depends_on")),
    ).select(
        "process_step_id", "model_name", "source_key",
        F.col("type").alias("source_type"), F.col("name").alias("source_name"), "node_id",
    )


# ---------------------------------------------------------------------------
# Record states


def _model_facts(facts: RunFacts) -> DataFrame:
    """Started results joined to their run (start, end and full-refresh flag).

    A run holds at most one result per node of its project, so no run key can
    grow with the data: the join needs no salting, and adaptive execution
    broadcasts the run side when it measures small.
    """
    runs = facts.jobs.select(
        F.col("invocation_id").alias("_rid"),
        F.col("started_at").alias("_run_started_at"),
        F.col("ended_at").alias("_run_ended_at"),
        F.col("full_refresh").alias("_full_refresh"),
    )
    started = facts.results.where(F.col("started_at").isNotNull())
    return started.join(runs, F.col("invocation_id") == F.col("_rid"), "left").drop("_rid")


def join_key_or_unique(key: Column, *unique: str) -> Column:
    """``key`` where it can match, else a value that matches nothing.

    Rows that cannot match (a NULL key) would all hash to one shuffle
    partition; giving each a distinct non-matching key (a NUL prefix no real
    id carries, plus the row's own identity) spreads them evenly instead.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), *[F.coalesce(F.col(c), F.lit("")) for c in unique]))


def _with_metrics(model_facts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Attach query metrics of ``query_id_end`` to successful results, in one left join."""
    wants = F.when(F.col("status") == "success", F.col("query_id_end"))
    m = metrics.select(F.col("query_id").alias("_qid"), *[F.col(c).alias(f"_m_{c}") for c in COUNTERS])
    keyed = model_facts.withColumn("_mkey", join_key_or_unique(wants, "invocation_id", "unique_id"))
    return keyed.join(m, F.col("_mkey") == F.col("_qid"), "left").drop("_mkey", "_qid")


def _model_state(model_facts: DataFrame) -> DataFrame:
    """Columns of every MODEL record in its current state."""
    status = (
        F.when(F.col("status") == "success", F.lit("SUCCESS"))
        .when((F.col("status") == "error") & F.col("_run_ended_at").isNotNull(), F.lit("FAILED"))
        .otherwise(F.lit("RUNNING"))
    )
    df = model_facts.withColumn("execution_status_name", status)
    st = F.col("execution_status_name")
    end = (
        F.when(st == "SUCCESS", F.col("ended_at"))
        .when(st == "FAILED", F.coalesce(F.col("ended_at"), F.col("_run_ended_at")))
    )
    exec_type = execution_type("materialization", F.coalesce(F.col("_full_refresh"), F.lit(False)))
    zero = F.lit(0).cast("long")
    cols = {
        "process_step_id": step_id(),
        "record_type": F.lit("MODEL"),
        "execution_completed_ind": F.when(st == "RUNNING", F.lit("N")).otherwise(F.lit("Y")),
        "execution_start_tmstp": F.col("started_at"),
        "execution_end_tmstp": end,
        "execution_type_name": exec_type,
        "error_message": F.when(st == "FAILED", clean_error_message("message")),
        "deleted_ind": F.lit("N"),
        "current_step": (
            F.when(st == "SUCCESS", F.lit("MODEL_COMPLETED"))
            .when(st == "FAILED", F.lit("MODEL_FAILED"))
            .otherwise(F.lit("MODEL_STARTED"))
        ),
    }
    for c in COUNTERS:
        cols[c] = F.when(st == "SUCCESS", F.coalesce(F.col(f"_m_{c}"), zero)).otherwise(zero)
    for c in MODEL_COUNTS:
        cols[c] = F.lit(None).cast("long")
    df = df.withColumns(cols)
    return df.withColumn(
        "processing_time_sec", whole_seconds_between("execution_start_tmstp", "execution_end_tmstp"))


def _model_events(df: DataFrame) -> Column:
    """The timeline of a MODEL record: start, then completion or failure."""
    name = F.col("model_name")
    st = F.col("execution_status_name")
    start = F.struct(
        F.lit(1).alias("step_number"),
        event_timestamp("execution_start_tmstp").alias("timestamp"),
        F.lit("Info").alias("level"),
        F.lit("MODEL_START").alias("step_type"),
        F.concat(F.lit("Model Started: "), name).alias("title"),
        F.create_map(
            F.lit("model"), name,
            F.lit("materialization"), F.col("materialization"),
            F.lit("execution_type"), F.col("execution_type_name"),
            F.lit("database"), F.col("database"),
            F.lit("schema"), F.col("schema"),
            F.lit("table"), F.col("identifier"),
        ).alias("content"),
        F.col("query_id_start").alias("query_id"),
        F.lit(None).cast(schemas.QUERY_RESULT).alias("query_result"),
        F.lit(None).cast(schemas.ROW_METRICS).alias("metrics"),
    )
    complete = F.struct(
        F.lit(2).alias("step_number"),
        event_timestamp("execution_end_tmstp").alias("timestamp"),
        F.lit("Info").alias("level"),
        F.lit("MODEL_COMPLETE").alias("step_type"),
        F.concat(F.lit("Model Completed: "), name).alias("title"),
        F.create_map(
            F.lit("model"), name,
            F.lit("status"), F.lit("SUCCESS"),
            F.lit("rows_processed"), F.col("row_count").cast("string"),
            F.lit("destination_table"), F.concat_ws(".", "database", "schema", "identifier"),
        ).alias("content"),
        F.col("query_id_end").alias("query_id"),
        F.struct(
            F.col("row_count").alias("rows_in_destination"),
            F.lit("SUCCESS").alias("execution_status"),
        ).alias("query_result"),
        F.struct(F.col("row_count").alias("rows_total"), *[F.col(c) for c in COUNTERS]).alias("metrics"),
    )
    failed = F.struct(
        F.lit(2).alias("step_number"),
        event_timestamp("execution_end_tmstp").alias("timestamp"),
        F.lit("Error").alias("level"),
        F.lit("MODEL_FAILED").alias("step_type"),
        F.concat(F.lit("Model Failed: "), name).alias("title"),
        F.create_map(
            F.lit("model"), name,
            F.lit("status"), F.lit("FAILED"),
            F.lit("error"), F.col("error_message"),
        ).alias("content"),
        F.lit(None).cast("string").alias("query_id"),
        F.lit(None).cast(schemas.QUERY_RESULT).alias("query_result"),
        F.lit(None).cast(schemas.ROW_METRICS).alias("metrics"),
    )
    opened = F.array(start)
    return (
        F.when(st == "SUCCESS", timeline_append(opened, start, complete))
        .when(st == "FAILED", timeline_append(opened, start, failed))
        .otherwise(opened)
    )


def model_records(facts: RunFacts, metrics: DataFrame | None = None) -> DataFrame:
    """Every MODEL record in its current state, flat and nested columns."""
    if metrics is None:
        metrics = query_metrics(facts.session_history, facts.account_history)
    df = _model_state(_with_metrics(_model_facts(facts), metrics))
    entries = dependency_entries("depends_on")
    source_obj = F.map_from_entries(F.transform(
        entries, lambda e: F.struct(
            e["source_key"],
            F.struct(e["type"].alias("type"), e["name"].alias("name"), e["node_id"].alias("node_id")))))
    st = F.col("execution_status_name")
    nested = {
        "source_obj": source_obj,
        "source_data_cnt": F.size(F.col("depends_on")).cast("long"),
        "destination_obj": F.struct(
            F.col("database").alias("database"),
            F.col("schema").alias("schema"),
            F.col("identifier").alias("table"),
            F.col("materialization").alias("materialization"),
            F.col("execution_type_name").alias("execution_type"),
            F.concat_ws(".", "database", "schema", "identifier").alias("full_name"),
        ),
        "error_message_obj": F.when(st == "FAILED", F.struct(
            F.lit(MODEL_FAILURE_TYPE).alias("error_type"),
            F.col("error_message").alias("error_message"),
            F.lit("FAILED").alias("status"),
            F.lit(None).cast("long").alias("error_count"),
        )),
        "query_id_start": F.col("query_id_start"),
        "query_id_end": F.when(st == "SUCCESS", F.col("query_id_end")),
        "row_count": F.when(st == "SUCCESS", F.col("row_count")),
        "timeline": _model_events(df),
    }
    return df.withColumns(nested)


def job_records(facts: RunFacts, per_run: DataFrame | None = None) -> DataFrame:
    """Every JOB record in its current state, flat and nested columns.

    ``per_run`` is ``run_aggregates`` of the results, computed once by the caller
    when it also needs the per-run sums.
    """
    if per_run is None:
        per_run = run_aggregates(facts.results)
    zero = F.lit(0).cast("long")
    df = facts.jobs.join(per_run, "invocation_id", "left").withColumns(
        {c: F.coalesce(F.col(c), zero) for c in MODEL_COUNTS})
    df = df.withColumn(
        "job_status", F.when(F.col("failed_models") > 0, F.lit("FAILED")).otherwise(F.lit("SUCCESS")))
    ended = F.col("ended_at").isNotNull()
    status = F.when(~ended, F.lit("RUNNING")).otherwise(F.col("job_status"))
    df = df.withColumn("execution_status_name", status)
    st = F.col("execution_status_name")
    start_event = F.struct(
        F.lit(1).alias("step_number"),
        event_timestamp("started_at").alias("timestamp"),
        F.lit("Info").alias("level"),
        F.lit("JOB_START").alias("step_type"),
        F.lit("Job Started").alias("title"),
        F.create_map(
            F.lit("invocation_id"), F.col("invocation_id"),
            F.lit("project"), F.col("project_name"),
            F.lit("target"), F.col("target_name"),
        ).alias("content"),
        F.lit(None).cast("string").alias("query_id"),
        F.lit(None).cast(schemas.QUERY_RESULT).alias("query_result"),
        F.lit(None).cast(schemas.ROW_METRICS).alias("metrics"),
    )
    end_event = F.struct(
        F.lit(2).alias("step_number"),
        event_timestamp("ended_at").alias("timestamp"),
        F.lit("Info").alias("level"),
        F.lit("JOB_COMPLETE").alias("step_type"),
        F.lit("Job Completed").alias("title"),
        F.create_map(
            F.lit("invocation_id"), F.col("invocation_id"),
            F.lit("status"), F.col("job_status"),
        ).alias("content"),
        F.lit(None).cast("string").alias("query_id"),
        F.lit(None).cast(schemas.QUERY_RESULT).alias("query_result"),
        F.lit(None).cast(schemas.ROW_METRICS).alias("metrics"),
    )
    null_long = F.lit(None).cast("long")
    cols = {
        "process_step_id": step_id(),
        "record_type": F.lit("JOB"),
        "model_name": F.lit(None).cast("string"),
        "execution_completed_ind": F.when(ended, F.lit("Y")).otherwise(F.lit("N")),
        "execution_start_tmstp": F.col("started_at"),
        "execution_end_tmstp": F.col("ended_at"),
        "processing_time_sec": whole_seconds_between("started_at", "ended_at"),
        "execution_type_name": F.lit(JOB_EXECUTION_TYPE),
        "error_message": F.lit(None).cast("string"),
        "deleted_ind": F.lit("N"),
        "current_step": F.when(ended, F.lit("JOB_COMPLETED")).otherwise(F.lit("JOB_STARTED")),
        "timeline": F.when(ended, timeline_append(F.array(start_event), start_event, end_event))
        .otherwise(F.array(start_event)),
        "error_message_obj": F.when(st == "FAILED", F.struct(
            F.lit(None).cast("string").alias("error_type"),
            F.lit(None).cast("string").alias("error_message"),
            F.lit("FAILED").alias("status"),
            F.col("failed_models").alias("error_count"),
        )),
        "source_obj": F.lit(None).cast(SOURCE_MAP),
        "query_id_start": F.lit(None).cast("string"),
        "query_id_end": F.lit(None).cast("string"),
        "row_count": F.lit(None).cast("long"),
    }
    for c in COUNTERS:
        cols[c] = null_long
    for c in MODEL_COUNTS:
        cols[c] = F.when(ended, F.col(c))
    return df.withColumns(cols)


# Nested columns kept in the stored log beside the flat ones.
NESTED_COLUMNS = [
    "source_obj", "source_data_cnt", "destination_obj", "process_config_obj", "error_message_obj",
    "step_execution_obj", "insert_tmstp", "update_tmstp", "unique_id", "run_date", "destination_data_cnt_obj",
]

# Counts of what a record's step delivered: rows in the destination for a
# model, model counts by outcome for a job (NULL while it runs).
DESTINATION_COUNTS = (
    "struct<rows_in_destination:bigint,total_models:bigint,successful_models:bigint,"
    "failed_models:bigint,skipped_models:bigint>"
)


def _config(df: DataFrame, is_job: bool) -> Column:
    def pick(name: str, job_value: Column, model_value: Column) -> Column:
        return (job_value if is_job else model_value).alias(name)

    null_s = F.lit(None).cast("string")
    return F.struct(
        pick("invocation_id", F.col("invocation_id"), F.col("invocation_id")),
        pick("project_name", F.col("project_name"), null_s),
        pick("target_name", F.col("target_name"), null_s),
        pick("tool_version", F.col("tool_version"), null_s),
        pick("run_started_at", F.col("started_at"), F.lit(None).cast("timestamp_ntz")),
        pick("which", F.col("which"), null_s),
        pick("full_refresh", F.col("full_refresh"), F.coalesce(F.col("_full_refresh"), F.lit(False))),
        pick("target_database", F.col("target_database"), null_s),
        pick("target_schema", F.col("target_schema"), null_s),
        pick("warehouse", F.col("warehouse"), null_s),
        pick("threads", F.col("threads"), F.lit(None).cast("int")),
        pick("model_name", null_s, F.col("model_name")),
        pick("materialization", null_s, F.col("materialization")),
        pick("execution_type", null_s, F.col("execution_type_name")),
    )


def _step_obj(is_job: bool) -> Column:
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("long")
    job = is_job
    return F.struct(
        F.col("current_step").alias("current_step"),
        (null_s if job else F.col("model_name")).alias("model_name"),
        F.col("query_id_start").alias("query_id_start"),
        F.col("query_id_end").alias("query_id_end"),
        F.col("execution_status_name").alias("status"),
        (F.col("execution_status_name") if job else null_s).alias("job_status"),
        *[(F.col(c) if job else null_l).alias(c) for c in MODEL_COUNTS],
        F.col("timeline").alias("execution_timeline"),
    )


def run_aggregates(results: DataFrame) -> DataFrame:
    """Per run, in one aggregate: result counts by outcome, the number of
    dependency entries of started models and the rows of successful ones."""
    started = F.col("started_at").isNotNull()
    ok = started & (F.col("status") == "success")
    return results.groupBy("invocation_id").agg(
        F.count(F.lit(1)).alias("total_models"),
        F.count_if(F.col("status") == "success").alias("successful_models"),
        F.count_if(F.col("status") == "error").alias("failed_models"),
        F.count_if(F.col("status") == "skipped").alias("skipped_models"),
        F.sum(F.when(started, F.size("depends_on"))).cast("long").alias("_sources"),
        F.sum(F.when(ok, F.col("row_count"))).alias("_rows"),
    )


def _destination_counts(is_job: bool) -> Column:
    null_l = F.lit(None).cast("long")
    if is_job:
        return F.when(F.col("execution_status_name") != "RUNNING", F.struct(
            null_l.alias("rows_in_destination"), *[F.col(c).alias(c) for c in MODEL_COUNTS]))
    return F.when(F.col("execution_status_name") == "SUCCESS", F.struct(
        F.col("row_count").alias("rows_in_destination"), *[null_l.alias(c) for c in MODEL_COUNTS]))


def execution_log(facts: RunFacts, metrics: DataFrame | None = None) -> DataFrame:
    """The whole log for any number of runs: JOB and MODEL records, one per key.

    The stored form keeps the flat columns of ``LOG_COLUMNS`` plus the nested
    lineage, destination, configuration, error and step objects.
    """
    models = model_records(facts, metrics)
    jobs = job_records(facts)

    def finish(df: DataFrame, is_job: bool) -> DataFrame:
        extra = {
            "process_config_obj": _config(df, is_job),
            "step_execution_obj": _step_obj(is_job),
            "insert_tmstp": F.col("execution_start_tmstp"),
            "update_tmstp": F.coalesce(F.col("execution_end_tmstp"), F.col("execution_start_tmstp")),
            "run_date": F.to_date(F.col("started_at") if is_job
                                  else F.coalesce(F.col("_run_started_at"), F.col("started_at"))),
            "destination_data_cnt_obj": _destination_counts(is_job),
        }
        if is_job:
            extra["source_data_cnt"] = F.col("_sources")
            extra["destination_obj"] = F.lit(None).cast(
                "struct<database:string,schema:string,table:string,materialization:string,"
                "execution_type:string,full_name:string>")
            extra["row_count"] = F.col("_rows")
            extra["unique_id"] = F.lit(None).cast("string")
        return df.withColumns(extra).select(*LOG_COLUMNS, *NESTED_COLUMNS, "row_count")

    return finish(models, False).unionByName(finish(jobs, True))


def select_records(log: DataFrame, job: str | None = None, model: str | None = None) -> DataFrame:
    """The records of one job (its ``process_step_id``), of one model, or of both; all without either.

    On a stored log both are filters of the scan.
    """
    if job is not None:
        log = log.where(F.col("process_step_id") == job)
    if model is not None:
        log = log.where(F.col("model_name") == model)
    return log


def flat_log(log: DataFrame) -> DataFrame:
    return log.select(*LOG_COLUMNS)


# ---------------------------------------------------------------------------
# Views of single steps, as the step would have written them


def log_model_start(facts: RunFacts) -> DataFrame:
    """The MODEL records as opened: RUNNING, destination, load type, lineage size, zero counters."""
    df = _model_facts(facts)
    exec_type = execution_type("materialization", F.coalesce(F.col("_full_refresh"), F.lit(False)))
    zero = F.lit(0).cast("long")
    return df.select(
        step_id().alias("process_step_id"),
        F.lit("MODEL").alias("record_type"),
        "model_name",
        F.lit("RUNNING").alias("execution_status_name"),
        F.lit("N").alias("execution_completed_ind"),
        F.col("started_at").alias("execution_start_tmstp"),
        exec_type.alias("execution_type_name"),
        F.col("database").alias("destination_database"),
        F.col("schema").alias("destination_schema"),
        F.col("identifier").alias("destination_table"),
        F.col("materialization").alias("destination_materialization"),
        F.concat_ws(".", "database", "schema", "identifier").alias("destination_full_name"),
        F.size("depends_on").cast("int").alias("source_count"),
        *[zero.alias(c) for c in COUNTERS],
        F.lit("MODEL_STARTED").alias("current_step"),
        "query_id_start",
    )


def _last_step(timeline: str = "timeline") -> list[Column]:
    last = F.element_at(F.col(timeline), -1)
    return [last["step_number"].alias("last_step_number"), last["step_type"].alias("last_step_type")]


def log_model_success(facts: RunFacts, metrics: DataFrame | None = None) -> DataFrame:
    """Successful MODEL records as closed: end, elapsed seconds, metrics, completion event."""
    models = model_records(facts, metrics).where(F.col("execution_status_name") == "SUCCESS")
    return models.select(
        "process_step_id", "model_name", "execution_status_name", "execution_completed_ind",
        "execution_end_tmstp", "processing_time_sec", *COUNTERS, "query_id_end", "current_step",
        *_last_step(),
    )


def log_model_failure(facts: RunFacts) -> DataFrame:
    """Errored MODEL records of ended runs as closed at run end, with the cleaned error."""
    empty_metrics = facts.session_history.sparkSession.createDataFrame(
        [], "query_id string, " + ", ".join(f"{c} long" for c in COUNTERS))
    models = model_records(facts, empty_metrics).where(F.col("execution_status_name") == "FAILED")
    return models.select(
        "process_step_id", "model_name", "execution_status_name", "execution_completed_ind",
        "execution_end_tmstp", "processing_time_sec",
        F.lit(MODEL_FAILURE_TYPE).alias("error_type"), "error_message", "query_id_start",
        "current_step", *_last_step(),
    )


def log_job_end(facts: RunFacts) -> DataFrame:
    """JOB records of ended runs as closed: status, end, elapsed seconds, counts, end event."""
    jobs = job_records(facts).where(F.col("ended_at").isNotNull())
    return jobs.select(
        "process_step_id", "execution_status_name", "execution_completed_ind", "execution_end_tmstp",
        "processing_time_sec", *MODEL_COUNTS,
        F.when(F.col("execution_status_name") == "FAILED", F.col("failed_models")).alias("error_count"),
        "current_step", *_last_step(),
    )


def log_latest_record(versions: DataFrame) -> DataFrame:
    """The newest version of each log record (NULL model_name is one key value).

    Newest means the greatest ``coalesce(update_tmstp, insert_tmstp)``, then the
    greatest ``insert_tmstp``, then a closed status before RUNNING.
    """
    return latest_per_key(
        versions, LOG_KEY,
        [F.coalesce(F.col("update_tmstp"), F.col("insert_tmstp")), F.col("insert_tmstp"),
         F.col("execution_status_name") != "RUNNING"],
    )


# ---------------------------------------------------------------------------
# Other layouts of the log


SINGLE_MODEL = (
    "struct<model_name:string,database:string,schema:string,status:string,start_time:timestamp_ntz,"
    "end_time:timestamp_ntz,duration_seconds:bigint,execution_time_seconds:double,error:string>"
)


def log_single_record(facts: RunFacts) -> DataFrame:
    """One row per run with its ordered list of model results and summary counts.

    A run's results are collected into one list; a run holds at most its
    project's models, so the list is bounded by project size, not data size.
    """
    st = result_status("status")
    entry = F.struct(
        F.col("started_at").isNull().alias("_k1"),
        F.col("started_at").alias("_k2"),
        F.col("model_name").alias("_k3"),
        F.struct(
            F.col("model_name").alias("model_name"),
            F.col("database").alias("database"),
            F.col("schema").alias("schema"),
            st.alias("status"),
            F.col("started_at").alias("start_time"),
            F.col("ended_at").alias("end_time"),
            whole_seconds_between("started_at", "ended_at").alias("duration_seconds"),
            round_half_up("execution_time", 2).alias("execution_time_seconds"),
            F.when(st == "FAILED", clean_error_message("message")).alias("error"),
        ).alias("_v"),
    )
    lists = facts.results.groupBy("invocation_id").agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    summary = run_result_summary(facts.jobs, facts.results)
    df = facts.jobs.join(summary, "invocation_id", "left").join(lists, "invocation_id", "left")
    ended = F.col("ended_at").isNotNull()
    return df.select(
        step_id().alias("process_step_id"),
        F.when(ended, F.col("job_status")).otherwise(F.lit("RUNNING")).alias("job_status"),
        F.col("started_at").alias("execution_start_tmstp"),
        F.col("ended_at").alias("execution_end_tmstp"),
        whole_seconds_between("started_at", "ended_at").alias("total_duration_seconds"),
        "total_models",
        F.col("successful_models").alias("success"),
        F.col("failed_models").alias("failed"),
        F.col("skipped_models").alias("skipped"),
        F.coalesce(
            F.transform("_entries", lambda e: e["_v"]),
            F.array().cast(f"array<{SINGLE_MODEL}>"),
        ).alias("models"),
    )


NESTED_SOURCES = T.MapType(T.StringType(), SOURCE_MAP)


def log_nested_sources(facts: RunFacts) -> DataFrame:
    """One row per run: model name to that model's dependency map."""
    entries = dependency_entries("depends_on")
    per_model = facts.results.where(F.col("started_at").isNotNull()).select(
        "invocation_id",
        F.struct(
            F.col("model_name"),
            F.map_from_entries(F.transform(entries, lambda e: F.struct(
                e["source_key"],
                F.struct(e["type"].alias("type"), e["name"].alias("name"), e["node_id"].alias("node_id"))))),
        ).alias("_pair"),
    )
    per_run = per_model.groupBy("invocation_id").agg(
        F.map_from_entries(F.collect_list("_pair")).alias("_sources"))
    return facts.jobs.select("invocation_id").join(per_run, "invocation_id", "left").select(
        step_id().alias("process_step_id"),
        F.coalesce(F.col("_sources"), F.create_map().cast(NESTED_SOURCES)).alias("sources"),
    )


def job_progress(log: DataFrame) -> DataFrame:
    """Running model counts after each model start or finish within a job.

    The window is per job, and a job holds at most two events per node of its
    project, so no window partition grows with the data.
    """
    from pyspark.sql import Window

    models = log.where(F.col("record_type") == "MODEL")
    starts = models.select(
        "process_step_id", F.col("execution_start_tmstp").alias("event_time"), "model_name",
        F.lit("start").alias("event_type"), F.lit(0).alias("_order"), F.lit(None).cast("string").alias("_status"))
    ends = models.where(F.col("execution_end_tmstp").isNotNull()).select(
        "process_step_id", F.col("execution_end_tmstp").alias("event_time"), "model_name",
        F.lit("end").alias("event_type"), F.lit(1).alias("_order"), F.col("execution_status_name").alias("_status"))
    events = starts.unionByName(ends)
    ordered = Window.partitionBy("process_step_id").orderBy("event_time", "_order", "model_name")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_start = (F.col("event_type") == "start").cast("long")
    is_end = (F.col("event_type") == "end").cast("long")
    return events.select(
        "process_step_id",
        F.row_number().over(ordered).cast("long").alias("event_seq"),
        "event_time", "model_name", "event_type",
        F.sum(is_start).over(running).alias("total_models"),
        F.sum(F.when(F.col("_status") == "SUCCESS", is_end).otherwise(F.lit(0).cast("long")))
        .over(running).alias("completed"),
        F.sum(F.when(F.col("_status") == "FAILED", is_end).otherwise(F.lit(0).cast("long")))
        .over(running).alias("failed"),
        (F.sum(is_start).over(running) - F.sum(is_end).over(running)).alias("running"),
    )


# ---------------------------------------------------------------------------
# Evolving and advancing a stored log

_FLAT_TYPES = {
    "processing_time_sec": "long", "total_models": "long", "successful_models": "long",
    "failed_models": "long", "skipped_models": "long",
    "execution_start_tmstp": "timestamp_ntz", "execution_end_tmstp": "timestamp_ntz",
    **{c: "long" for c in COUNTERS},
}


def log_migrate(old_log: DataFrame) -> DataFrame:
    """Bring a log of an older layout up to the current flat columns.

    Missing columns are added as NULL without rewriting present values; a row
    with no (or a NULL) ``record_type`` becomes a JOB record with NULL
    ``model_name``.  Applying it to its own output changes nothing.
    """
    present = set(old_log.columns)
    cols = {}
    for name in LOG_COLUMNS:
        if name not in present:
            cols[name] = F.lit(None).cast(_FLAT_TYPES.get(name, "string"))
    df = old_log.withColumns(cols) if cols else old_log
    was_untyped = F.col("record_type").isNull()
    df = df.withColumns({
        "model_name": F.when(was_untyped, F.lit(None).cast("string")).otherwise(F.col("model_name")),
        "record_type": F.coalesce(F.col("record_type"), F.lit("JOB")),
    })
    return df.select(*LOG_COLUMNS, *[c for c in old_log.columns if c not in LOG_COLUMNS])


def advance_log(existing: DataFrame, batch: RunFacts, metrics: DataFrame | None = None) -> DataFrame:
    """Merge the records computed from a batch of run facts into a stored log.

    A batch carries every fact of the runs it mentions (new runs, and repeated
    deliveries of runs that were still open), so the batch's record of a key
    is that key's full current state: it replaces the stored record, new keys
    are added and all other records stay.  Keys compare null-safely.  Columns that
    the stored log lacks, as one brought up by ``log_migrate`` does, are NULL in its records.
    """
    from millrace.operators.keyed import merge_upsert

    fresh = execution_log(batch, metrics)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in fresh.schema if f.name not in existing.columns}
    return merge_upsert(existing.withColumns(missing).select(*fresh.columns), fresh, LOG_KEY)


# ---------------------------------------------------------------------------
# DuckDB statements that state the same results over the raw run facts, used
# as independent checks of the DataFrame plans.

_DISTINCT_FACTS_SQL = """
jobs AS (SELECT DISTINCT ON (invocation_id) * FROM run_jobs),
res AS (SELECT DISTINCT ON (invocation_id, unique_id) * FROM run_models)
"""

QUERY_METRICS_SQL = """
SELECT query_id, source, rows_produced, rows_inserted, rows_updated, rows_deleted, rows_written_to_result FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY prio DESC, start_time DESC NULLS LAST,
         rows_produced DESC NULLS LAST, rows_inserted DESC NULLS LAST) AS rn FROM (
    SELECT query_id, 'session' AS source, 1 AS prio, start_time, rows_produced, rows_inserted,
           0::BIGINT AS rows_updated, 0::BIGINT AS rows_deleted, 0::BIGINT AS rows_written_to_result
    FROM session_history
    UNION ALL
    SELECT query_id, 'account', 0, start_time, rows_produced, rows_inserted, rows_updated, rows_deleted,
           rows_written_to_result
    FROM account_history) WHERE query_id IS NOT NULL) WHERE rn = 1
"""

RUN_RESULT_SUMMARY_SQL = f"""
WITH {_DISTINCT_FACTS_SQL}
SELECT j.invocation_id, count(r.invocation_id) AS total_models,
       count(*) FILTER (WHERE r.status = 'success') AS successful_models,
       count(*) FILTER (WHERE r.status = 'error') AS failed_models,
       count(*) FILTER (WHERE r.status = 'skipped') AS skipped_models,
       CASE WHEN count(*) FILTER (WHERE r.status = 'error') > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS job_status
FROM jobs j LEFT JOIN res r USING (invocation_id) GROUP BY j.invocation_id
"""

_EXEC_TYPE_SQL = """CASE WHEN {m} IS NULL OR {m} = 'view' THEN 'VIEW_REFRESH'
  WHEN {m} = 'incremental' THEN CASE WHEN {fr} THEN 'TRUNCATE_FULL_LOAD' ELSE 'INCREMENTAL_LOAD' END
  WHEN {m} = 'table' THEN 'TRUNCATE_FULL_LOAD' WHEN {m} = 'ephemeral' THEN 'CTE_EPHEMERAL'
  ELSE 'FULL_LOAD' END"""

EXECUTION_TYPE_MAP_SQL = f"""
WITH res AS (SELECT DISTINCT ON (invocation_id, model_name) * FROM run_models),
jobs AS (SELECT DISTINCT ON (invocation_id) * FROM run_jobs)
SELECT r.invocation_id, r.model_name, r.materialization, coalesce(j.full_refresh, false) AS full_refresh,
       {_EXEC_TYPE_SQL.format(m='r.materialization', fr='coalesce(j.full_refresh, false)')} AS execution_type
FROM res r LEFT JOIN jobs j USING (invocation_id)
"""

DEPENDENCY_MAP_SQL = f"""
WITH {_DISTINCT_FACTS_SQL},
e AS (SELECT invocation_id, model_name, i, depends_on[i] AS node, str_split(depends_on[i], '.') AS parts
      FROM (SELECT *, unnest(generate_series(1, len(depends_on))) AS i FROM res WHERE started_at IS NOT NULL))
SELECT 'JOB_' || invocation_id AS process_step_id, model_name, 'source_' || i AS source_key,
       CASE WHEN parts[1] = 'model' THEN 'ref'
            WHEN parts[1] IN ('source', 'seed', 'snapshot', 'test', 'analysis', 'exposure') THEN parts[1]
            ELSE 'unknown_' || parts[1] END AS source_type,
       CASE WHEN parts[1] = 'source' THEN CASE WHEN len(parts) >= 4 THEN parts[3] || '.' || parts[4] END
            ELSE CASE WHEN len(parts) >= 3 THEN parts[3] END END AS source_name,
       node AS node_id
FROM e
"""

_CLEAN_SQL = "left(replace(replace(coalesce({m}, 'Unknown error'), chr(13), ''), chr(10), ' '), 500)"

EXECUTION_LOG_SQL = f"""
WITH {_DISTINCT_FACTS_SQL},
summary AS ({RUN_RESULT_SUMMARY_SQL.replace('WITH ' + _DISTINCT_FACTS_SQL, '')}),
metrics AS ({QUERY_METRICS_SQL}),
m0 AS (
  SELECT r.*, j.ended_at AS run_ended_at, coalesce(j.full_refresh, false) AS fr,
         CASE WHEN r.status = 'success' THEN 'SUCCESS'
              WHEN r.status = 'error' AND j.ended_at IS NOT NULL THEN 'FAILED' ELSE 'RUNNING' END AS st
  FROM res r LEFT JOIN jobs j USING (invocation_id) WHERE r.started_at IS NOT NULL),
m AS (
  SELECT *, CASE WHEN st = 'SUCCESS' THEN ended_at WHEN st = 'FAILED' THEN coalesce(ended_at, run_ended_at) END
         AS end_ts FROM m0)
SELECT 'JOB_' || m.invocation_id AS process_step_id, 'MODEL' AS record_type, m.model_name,
       st AS execution_status_name, CASE WHEN st = 'RUNNING' THEN 'N' ELSE 'Y' END AS execution_completed_ind,
       m.started_at AS execution_start_tmstp, end_ts AS execution_end_tmstp,
       date_diff('second', date_trunc('second', m.started_at), date_trunc('second', end_ts)) AS processing_time_sec,
       {_EXEC_TYPE_SQL.format(m='m.materialization', fr='m.fr')} AS execution_type_name,
       CASE WHEN st = 'SUCCESS' THEN coalesce(q.rows_produced, 0) ELSE 0 END AS rows_produced,
       CASE WHEN st = 'SUCCESS' THEN coalesce(q.rows_inserted, 0) ELSE 0 END AS rows_inserted,
       CASE WHEN st = 'SUCCESS' THEN coalesce(q.rows_updated, 0) ELSE 0 END AS rows_updated,
       CASE WHEN st = 'SUCCESS' THEN coalesce(q.rows_deleted, 0) ELSE 0 END AS rows_deleted,
       CASE WHEN st = 'SUCCESS' THEN coalesce(q.rows_written_to_result, 0) ELSE 0 END AS rows_written_to_result,
       NULL::BIGINT AS total_models, NULL::BIGINT AS successful_models, NULL::BIGINT AS failed_models,
       NULL::BIGINT AS skipped_models,
       CASE WHEN st = 'FAILED' THEN {_CLEAN_SQL.format(m='m.message')} END AS error_message,
       'N' AS deleted_ind
FROM m LEFT JOIN metrics q ON m.st = 'SUCCESS' AND q.query_id = m.query_id_end
UNION ALL
SELECT 'JOB_' || j.invocation_id, 'JOB', NULL,
       CASE WHEN j.ended_at IS NULL THEN 'RUNNING' ELSE s.job_status END,
       CASE WHEN j.ended_at IS NULL THEN 'N' ELSE 'Y' END,
       j.started_at, j.ended_at,
       date_diff('second', date_trunc('second', j.started_at), date_trunc('second', j.ended_at)),
       'DBT_JOB_RUN', NULL, NULL, NULL, NULL, NULL,
       CASE WHEN j.ended_at IS NOT NULL THEN s.total_models END,
       CASE WHEN j.ended_at IS NOT NULL THEN s.successful_models END,
       CASE WHEN j.ended_at IS NOT NULL THEN s.failed_models END,
       CASE WHEN j.ended_at IS NOT NULL THEN s.skipped_models END,
       NULL, 'N'
FROM jobs j LEFT JOIN summary s USING (invocation_id)
"""

LOG_MODEL_FAILURE_SQL = f"""
WITH log AS ({EXECUTION_LOG_SQL}), {_DISTINCT_FACTS_SQL}
SELECT l.process_step_id, l.model_name, l.execution_status_name, l.execution_completed_ind,
       l.execution_end_tmstp, l.processing_time_sec, 'MODEL_EXECUTION_FAILED' AS error_type, l.error_message,
       r.query_id_start, 'MODEL_FAILED' AS current_step, 2 AS last_step_number, 'MODEL_FAILED' AS last_step_type
FROM log l JOIN res r ON l.process_step_id = 'JOB_' || r.invocation_id AND l.model_name = r.model_name
WHERE l.record_type = 'MODEL' AND l.execution_status_name = 'FAILED'
"""

JOB_SUMMARY_SQL = f"""
WITH log AS ({EXECUTION_LOG_SQL}), {_DISTINCT_FACTS_SQL},
rows AS (SELECT 'JOB_' || invocation_id AS process_step_id, sum(row_count) AS total_rows
         FROM res WHERE status = 'success' AND started_at IS NOT NULL GROUP BY 1)
SELECT l.process_step_id, l.execution_status_name, l.execution_start_tmstp, l.execution_end_tmstp,
       rows.total_rows,
       CASE WHEN l.execution_status_name <> 'RUNNING' THEN l.execution_status_name END AS job_status,
       l.total_models, l.successful_models AS successful, l.failed_models AS failed
FROM log l LEFT JOIN rows USING (process_step_id) WHERE l.record_type = 'JOB'
"""

INTERRUPTED_RUNS_SQL = f"""
WITH {_DISTINCT_FACTS_SQL},
p AS (SELECT invocation_id, count(ended_at) AS models_finished,
             arg_max(model_name, (started_at, model_name)) FILTER (WHERE started_at IS NOT NULL AND ended_at IS NULL)
               AS cut_off_model,
             arg_max(model_name, (ended_at, model_name)) FILTER (WHERE ended_at IS NOT NULL) AS last_finished_model,
             max(ended_at) AS last_finished_at
      FROM res GROUP BY invocation_id)
SELECT 'JOB_' || j.invocation_id AS process_step_id, j.started_at, coalesce(p.models_finished, 0) AS models_finished,
       p.cut_off_model, p.last_finished_model, p.last_finished_at
FROM jobs j LEFT JOIN p USING (invocation_id) WHERE j.ended_at IS NULL
"""

# The log with each record's row count, destination and query ids.
LOG_DETAIL_SQL = f"""
WITH log AS ({EXECUTION_LOG_SQL}), {_DISTINCT_FACTS_SQL},
d AS (SELECT 'JOB_' || invocation_id AS process_step_id, model_name, unique_id, database, schema, identifier,
             query_id_start, query_id_end, status, row_count, depends_on
      FROM res WHERE started_at IS NOT NULL),
jr AS (SELECT process_step_id, sum(row_count) FILTER (WHERE status = 'success') AS rc FROM d GROUP BY 1)
SELECT l.*, d.unique_id, d.database, d.schema, d.identifier,
       d.database || '.' || d.schema || '.' || d.identifier AS full_name, d.query_id_start,
       CASE WHEN l.execution_status_name = 'SUCCESS' THEN d.query_id_end END AS query_id_end,
       CASE WHEN l.record_type = 'JOB' THEN jr.rc
            WHEN l.execution_status_name = 'SUCCESS' THEN d.row_count END AS row_count
FROM log l
LEFT JOIN d ON l.record_type = 'MODEL' AND d.process_step_id = l.process_step_id AND d.model_name = l.model_name
LEFT JOIN jr ON l.record_type = 'JOB' AND jr.process_step_id = l.process_step_id
"""

_RECORDS_SQL = f"""
SELECT process_step_id, record_type, model_name, execution_status_name, execution_type_name,
       execution_start_tmstp, execution_end_tmstp, row_count FROM ({LOG_DETAIL_SQL})
"""
JOB_RECORDS_SQL = _RECORDS_SQL
JOB_RECORDS_JOB_FIRST_SQL = _RECORDS_SQL

JOB_MODELS_SQL = f"""
SELECT process_step_id, model_name, execution_status_name, execution_type_name, execution_start_tmstp,
       execution_end_tmstp, row_count, database, schema, identifier AS "table"
FROM ({LOG_DETAIL_SQL}) WHERE record_type = 'MODEL'
"""

FAILED_MODELS_SQL = f"""
SELECT process_step_id, model_name, full_name AS "table", execution_start_tmstp, execution_end_tmstp, error_message
FROM ({LOG_DETAIL_SQL}) WHERE record_type = 'MODEL' AND execution_status_name = 'FAILED'
"""

JOB_WITH_MODELS_SQL = f"""
WITH log AS ({EXECUTION_LOG_SQL})
SELECT j.process_step_id, j.execution_status_name AS job_status, j.execution_start_tmstp AS job_start,
       j.execution_end_tmstp AS job_end, m.model_name, m.execution_status_name AS model_status,
       m.execution_type_name AS model_execution_type, m.execution_start_tmstp AS model_start,
       m.execution_end_tmstp AS model_end
FROM (SELECT * FROM log WHERE record_type = 'JOB') j
LEFT JOIN (SELECT * FROM log WHERE record_type = 'MODEL') m USING (process_step_id)
"""

LOG_MODEL_START_SQL = f"""
WITH {_DISTINCT_FACTS_SQL}
SELECT 'JOB_' || r.invocation_id AS process_step_id, 'MODEL' AS record_type, r.model_name,
       'RUNNING' AS execution_status_name, 'N' AS execution_completed_ind, r.started_at AS execution_start_tmstp,
       {_EXEC_TYPE_SQL.format(m='r.materialization', fr='coalesce(j.full_refresh, false)')} AS execution_type_name,
       r.database AS destination_database, r.schema AS destination_schema, r.identifier AS destination_table,
       r.materialization AS destination_materialization,
       r.database || '.' || r.schema || '.' || r.identifier AS destination_full_name,
       len(r.depends_on)::INTEGER AS source_count, 0::BIGINT AS rows_produced, 0::BIGINT AS rows_inserted,
       0::BIGINT AS rows_updated, 0::BIGINT AS rows_deleted, 0::BIGINT AS rows_written_to_result,
       'MODEL_STARTED' AS current_step, r.query_id_start
FROM res r LEFT JOIN jobs j USING (invocation_id) WHERE r.started_at IS NOT NULL
"""

LOG_MODEL_SUCCESS_SQL = f"""
SELECT process_step_id, model_name, execution_status_name, execution_completed_ind, execution_end_tmstp,
       processing_time_sec, rows_produced, rows_inserted, rows_updated, rows_deleted, rows_written_to_result,
       query_id_end, 'MODEL_COMPLETED' AS current_step, 2 AS last_step_number, 'MODEL_COMPLETE' AS last_step_type
FROM ({LOG_DETAIL_SQL}) WHERE record_type = 'MODEL' AND execution_status_name = 'SUCCESS'
"""

LOG_JOB_END_SQL = f"""
SELECT process_step_id, execution_status_name, execution_completed_ind, execution_end_tmstp, processing_time_sec,
       total_models, successful_models, failed_models, skipped_models,
       CASE WHEN execution_status_name = 'FAILED' THEN failed_models END AS error_count,
       'JOB_COMPLETED' AS current_step, 2 AS last_step_number, 'JOB_COMPLETE' AS last_step_type
FROM ({EXECUTION_LOG_SQL}) WHERE record_type = 'JOB' AND execution_end_tmstp IS NOT NULL
"""

ROWS_AFFECTED_ROLLUP_SQL = f"""
SELECT CASE grouping(process_step_id, model_name) WHEN 0 THEN 'model' WHEN 1 THEN 'job' ELSE 'all' END AS level,
       process_step_id, model_name, sum(rows_inserted) AS rows_inserted, sum(rows_updated) AS rows_updated,
       sum(rows_deleted) AS rows_deleted
FROM ({EXECUTION_LOG_SQL}) WHERE record_type = 'MODEL' GROUP BY ROLLUP (process_step_id, model_name)
"""

MODEL_COSTS_SQL = f"""
WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY start_time DESC NULLS LAST,
                 credits_used DESC NULLS LAST) AS rn FROM account_history WHERE query_id IS NOT NULL) WHERE rn = 1)
SELECT l.process_step_id, l.model_name, l.query_id_end, b.warehouse_name, b.warehouse_size, b.credits_used,
       b.compilation_ms, b.execution_ms
FROM ({LOG_DETAIL_SQL}) l LEFT JOIN best b ON b.query_id = l.query_id_end
WHERE l.record_type = 'MODEL' AND l.execution_status_name = 'SUCCESS'
"""

MODEL_COST_ROLLUP_SQL = f"""
WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY start_time DESC NULLS LAST,
                 credits_used DESC NULLS LAST) AS rn FROM account_history WHERE query_id IS NOT NULL) WHERE rn = 1)
SELECT split_part(l.unique_id, '.', 2) AS project_name, l.model_name, count(*) AS matched_runs,
       sum(b.credits_used) AS total_credits, sum(b.execution_ms) AS total_execution_ms,
       sum(b.credits_used) / count(*) AS avg_credits
FROM ({LOG_DETAIL_SQL}) l JOIN best b ON b.query_id = l.query_id_end
WHERE l.record_type = 'MODEL' AND l.execution_status_name = 'SUCCESS' AND b.warehouse_name IS NOT NULL
GROUP BY 1, 2
"""

_SINGLE_STATUS_SQL = """CASE WHEN r.status = 'success' THEN 'SUCCESS' WHEN r.status = 'error' THEN 'FAILED'
  WHEN r.status = 'skipped' THEN 'SKIPPED' ELSE upper(r.status) END"""

SINGLE_RECORD_MODELS_SQL = f"""
WITH {_DISTINCT_FACTS_SQL}
SELECT 'JOB_' || r.invocation_id AS process_step_id, r.model_name, {_SINGLE_STATUS_SQL} AS status,
       r.started_at AS start_time, r.ended_at AS end_time,
       date_diff('second', date_trunc('second', r.started_at), date_trunc('second', r.ended_at)) AS duration_seconds
FROM res r JOIN jobs j USING (invocation_id)
"""

SINGLE_RECORD_FAILURES_SQL = f"""
WITH {_DISTINCT_FACTS_SQL}
SELECT 'JOB_' || r.invocation_id AS process_step_id, r.model_name, {_CLEAN_SQL.format(m='r.message')} AS error,
       round(r.execution_time::DECIMAL(38, 12), 2)::DOUBLE AS execution_time_seconds
FROM res r JOIN jobs j USING (invocation_id) WHERE r.status = 'error'
"""

JOB_DURATIONS_SQL = f"""
WITH {_DISTINCT_FACTS_SQL}, summary AS ({RUN_RESULT_SUMMARY_SQL.replace('WITH ' + _DISTINCT_FACTS_SQL, '')})
SELECT 'JOB_' || j.invocation_id AS process_step_id, j.started_at AS execution_start_tmstp,
       date_diff('second', date_trunc('second', j.started_at), date_trunc('second', j.ended_at))
         AS total_duration_seconds,
       s.total_models, s.successful_models AS successful, s.failed_models AS failed, s.skipped_models AS skipped
FROM jobs j LEFT JOIN summary s USING (invocation_id)
"""

MODEL_LINEAGE_SQL = f"""
SELECT process_step_id, model_name, source_type, source_name, node_id FROM ({DEPENDENCY_MAP_SQL})
"""

DEPENDENCY_TYPE_COUNTS_SQL = f"""
SELECT process_step_id, source_type, count(*) AS dependency_count FROM ({DEPENDENCY_MAP_SQL}) GROUP BY 1, 2
"""

MODELS_USING_SEEDS_SQL = f"""
SELECT process_step_id, model_name, source_name AS seed_name FROM ({DEPENDENCY_MAP_SQL}) WHERE source_type = 'seed'
"""

MODELS_USING_SNAPSHOTS_SQL = f"""
SELECT process_step_id, model_name, source_name AS snapshot_name FROM ({DEPENDENCY_MAP_SQL})
WHERE source_type = 'snapshot'
"""

DISTINCT_SOURCES_SQL = f"""
SELECT DISTINCT m.process_step_id, m.source_type, m.source_name, m.node_id
FROM ({DEPENDENCY_MAP_SQL}) m JOIN (SELECT DISTINCT 'JOB_' || invocation_id AS process_step_id FROM run_jobs) j
  USING (process_step_id)
"""

SOURCE_DEPENDENTS_SQL = f"""
SELECT m.process_step_id, m.model_name, m.source_type, m.source_name
FROM ({DEPENDENCY_MAP_SQL}) m JOIN (SELECT DISTINCT 'JOB_' || invocation_id AS process_step_id FROM run_jobs) j
  USING (process_step_id)
WHERE m.source_name LIKE '%orders%'
"""

JOB_PROGRESS_SQL = f"""
WITH log AS ({EXECUTION_LOG_SQL}),
ev AS (
  SELECT process_step_id, execution_start_tmstp AS event_time, model_name, 'start' AS event_type, 0 AS o,
         NULL AS st FROM log WHERE record_type = 'MODEL'
  UNION ALL
  SELECT process_step_id, execution_end_tmstp, model_name, 'end', 1, execution_status_name FROM log
  WHERE record_type = 'MODEL' AND execution_end_tmstp IS NOT NULL),
w AS (SELECT *, row_number() OVER win AS event_seq,
             count(*) FILTER (WHERE event_type = 'start') OVER run AS total_models,
             count(*) FILTER (WHERE event_type = 'end' AND st = 'SUCCESS') OVER run AS completed,
             count(*) FILTER (WHERE event_type = 'end' AND st = 'FAILED') OVER run AS failed,
             count(*) FILTER (WHERE event_type = 'end') OVER run AS ends
      FROM ev
      WINDOW win AS (PARTITION BY process_step_id ORDER BY event_time, o, model_name),
             run AS (PARTITION BY process_step_id ORDER BY event_time, o, model_name
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT process_step_id, event_seq, event_time, model_name, event_type, total_models, completed, failed,
       total_models - ends AS running
FROM w
"""

JOB_TIMELINE_SQL = f"""
WITH log AS ({EXECUTION_LOG_SQL}),
ev AS (
  SELECT process_step_id, execution_start_tmstp AS event_time, 'JOB_START' AS step_type, NULL AS model_name,
         'Job Started' AS title, 0 AS rk, 0 AS step_number FROM log WHERE record_type = 'JOB'
  UNION ALL
  SELECT process_step_id, execution_end_tmstp, 'JOB_COMPLETE', NULL, 'Job Completed', 2, 0 FROM log
  WHERE record_type = 'JOB' AND execution_end_tmstp IS NOT NULL
  UNION ALL
  SELECT process_step_id, execution_start_tmstp, 'MODEL_START', model_name, 'Model Started: ' || model_name, 1, 1
  FROM log WHERE record_type = 'MODEL'
  UNION ALL
  SELECT process_step_id, execution_end_tmstp,
         CASE WHEN execution_status_name = 'SUCCESS' THEN 'MODEL_COMPLETE' ELSE 'MODEL_FAILED' END, model_name,
         CASE WHEN execution_status_name = 'SUCCESS' THEN 'Model Completed: ' ELSE 'Model Failed: ' END || model_name,
         1, 2
  FROM log WHERE record_type = 'MODEL' AND execution_status_name IN ('SUCCESS', 'FAILED'))
SELECT process_step_id,
       row_number() OVER (PARTITION BY process_step_id ORDER BY event_time NULLS FIRST, rk, model_name NULLS FIRST,
                          step_number) AS seq,
       event_time, step_type, model_name, title
FROM ev
"""
