"""Cross-run statistics of models: outcomes, runtimes, interrupted runs,
runtime forecasts and failure risk.

All of these are grouped aggregates (partial aggregation before the shuffle),
so a model that ran millions of times is reduced on the map side; no model's
history is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import project_of, wall_time
from millrace.operators.ordered import previous_value
from millrace.plans.runlog import RunFacts, step_id


def model_runtime_percentiles(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per project and model: successful runs and approximate p50 and p95 runtime.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with rank
    error at most ``runs / accuracy``, and always returns one of the values.
    """
    ok = results.where((F.col("status") == "success") & F.col("execution_time").isNotNull())
    return ok.groupBy(project_of("unique_id").alias("project_name"), "model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("execution_time", [0.5, 0.95], accuracy).alias("_p"),
    ).select("project_name", "model_name", "runs",
             F.col("_p")[0].alias("p50_seconds"), F.col("_p")[1].alias("p95_seconds"))


def model_run_stats(results: DataFrame) -> DataFrame:
    """Per project and model: outcome counts, first and last start, runtime of
    successes, and the status of the latest started result."""
    success = F.col("status") == "success"
    latest_key = F.when(F.col("started_at").isNotNull(), F.struct("started_at", "invocation_id"))
    return results.groupBy(project_of("unique_id").alias("project_name"), "model_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(success).alias("successes"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(F.col("status") == "skipped").alias("skips"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
        F.avg(F.when(success, F.col("execution_time"))).alias("avg_success_seconds"),
        F.max(F.when(success, F.col("execution_time"))).alias("max_success_seconds"),
        F.max_by("status", latest_key).alias("last_status"),
    )


def interrupted_runs(facts: RunFacts) -> DataFrame:
    """For each run without an end: progress, the model cut off and the last finished model."""
    open_runs = facts.jobs.where(F.col("ended_at").isNull()).select("invocation_id", "started_at")
    results = facts.results.join(open_runs.select("invocation_id"), "invocation_id", "left_semi")
    cut_off = F.when(F.col("started_at").isNotNull() & F.col("ended_at").isNull(),
                     F.struct("started_at", "model_name"))
    finished = F.when(F.col("ended_at").isNotNull(), F.struct("ended_at", "model_name"))
    progress = results.groupBy("invocation_id").agg(
        F.count("ended_at").alias("models_finished"),
        F.max_by("model_name", cut_off).alias("cut_off_model"),
        F.max_by(F.struct("model_name", "ended_at"), finished).alias("_last"),
    )
    return open_runs.join(progress, "invocation_id", "left").select(
        step_id().alias("process_step_id"), "started_at",
        F.coalesce(F.col("models_finished"), F.lit(0).cast("long")).alias("models_finished"),
        "cut_off_model",
        F.col("_last.model_name").alias("last_finished_model"),
        F.col("_last.ended_at").alias("last_finished_at"),
    )


def model_runtime_forecast(facts: RunFacts, before: object | None = None, prior_runs: float = 20.0) -> DataFrame:
    """Forecast each model's next execution time on each warehouse setup it has run on.

    Runtimes depend on the model and on the run's setup (warehouse and thread
    count), so the forecast factors them:

    * ``setup_median_seconds``: the median runtime of all successful models on
      one (warehouse, threads) setup;
    * a model's *relative size*: the median of its runtimes divided by their
      setups' medians (robust to the heavy right tail of runtimes), shrunk
      toward 1 with ``prior_runs`` pseudo-runs so a model with few runs is
      forecast like a typical model on the setup;
    * ``forecast_seconds`` = relative size x setup median, and ``p90_seconds``
      the same with the model's 90th-percentile relative size, an upper
      planning bound.

    One row per (project, model, warehouse, threads) the model has run on,
    with the number of runs there.  All statistics are mergeable sketches
    (``percentile_approx``) over grouped data, joined one row per group.
    ``before`` restricts the history to results started before that time.
    """
    ok = facts.results.where((F.col("status") == "success") & F.col("execution_time").isNotNull()
                             & F.col("started_at").isNotNull())
    if before is not None:
        ok = ok.where(F.col("started_at") < wall_time(before))
    setup = facts.jobs.select(F.col("invocation_id").alias("_rid"), "warehouse", "threads")
    runs = ok.join(setup, F.col("invocation_id") == F.col("_rid")).select(
        project_of("unique_id").alias("project_name"), "model_name", "warehouse", "threads",
        "started_at", "execution_time")
    setups = runs.groupBy("warehouse", "threads").agg(
        F.percentile_approx("execution_time", [0.5, 0.9], 10000).alias("_q")).select(
        "warehouse", "threads", F.col("_q")[0].alias("setup_median_seconds"),
        (F.col("_q")[1] / F.greatest(F.col("_q")[0], F.lit(1e-9))).alias("_setup_p90_ratio"))
    relative = runs.join(setups, ["warehouse", "threads"]).withColumn(
        "_rel", F.col("execution_time") / F.greatest(F.col("setup_median_seconds"), F.lit(1e-9)))
    keys = ["project_name", "model_name"]
    size = relative.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("started_at").alias("last_started"),
        F.percentile_approx("_rel", 0.5, 10000).alias("_rel50"),
        F.percentile_approx("_rel", 0.9, 10000).alias("_rel90"),
    )
    seen = relative.groupBy(*keys, "warehouse", "threads").agg(F.count(F.lit(1)).alias("runs_on_setup"))
    n = F.col("runs").cast("double")
    k = F.lit(prior_runs)
    shrunk = (n * F.col("_rel50") + k) / (n + k)
    shrunk90 = (n * F.col("_rel90") + k * F.col("_setup_p90_ratio")) / (n + k)
    return seen.join(size, keys).join(setups, ["warehouse", "threads"]).select(
        *keys, "warehouse", "threads", "runs", "runs_on_setup", "last_started", "setup_median_seconds",
        shrunk.alias("relative_size"),
        (shrunk * F.col("setup_median_seconds")).alias("forecast_seconds"),
        (shrunk90 * F.col("setup_median_seconds")).alias("p90_seconds"),
    )


def run_failure_risk(facts: RunFacts, prior_strength: float = 400.0, before: object | None = None) -> DataFrame:
    """Score each model's risk of erroring in its next run.

    Error rates differ by kind of model (seeds hardly fail; models with more
    dependencies fail more often), so each model's own record is shrunk toward
    the rate of its *segment*: its materialization and its number of
    dependencies, as of its latest result.  ``risk_score`` is
    ``(errors + k * segment_rate) / (runs + k)`` with ``k = prior_strength``
    pseudo-runs, so a model with few runs is not scored 0 or 1 on luck.
    A segment's rate is itself shrunk toward the rate of all results, so that a
    segment with a handful of runs says little.  Errors are rare (a few percent of
    results), so a model's own record needs hundreds of runs to outweigh its
    segment; the default strength was chosen by back-testing on later runs.
    ``before`` restricts training to results started before that time, for
    back-testing on later runs.
    """
    res = facts.results.where(F.col("started_at").isNotNull() & F.col("status").isin("success", "error"))
    if before is not None:
        res = res.where(F.col("started_at") < wall_time(before))
    res = res.select(
        project_of("unique_id").alias("project_name"), "model_name", "invocation_id", "started_at", "status",
        F.coalesce(F.col("materialization"), F.lit("view")).alias("_mat"),
        F.size("depends_on").alias("_deps"),
        (F.col("status") == "error").cast("long").alias("_err"))
    keys = ["project_name", "model_name"]
    latest = F.struct("started_at", "invocation_id")
    per_model = res.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("_err").alias("errors"),
        F.max_by("status", latest).alias("last_status"),
        F.max_by("_mat", latest).alias("materialization"),
        F.max_by("_deps", latest).alias("dependency_count"),
    )
    k, overall = F.lit(prior_strength), res.agg(F.avg("_err")).scalar()
    segments = res.groupBy(F.col("_mat").alias("materialization"), F.col("_deps").alias("dependency_count")).agg(
        ((F.sum("_err") + k * overall) / (F.count(F.lit(1)) + k)).alias("segment_error_rate"))
    return per_model.join(segments, ["materialization", "dependency_count"], "left").select(
        *keys, "runs", "errors", "last_status", "materialization", "dependency_count", "segment_error_rate",
        ((F.col("errors") + k * F.col("segment_error_rate")) / (F.col("runs") + k)).alias("risk_score"),
    )


def model_row_count_changes(results: DataFrame) -> DataFrame:
    """For every successful build of a relation: its rows, and those of the build before.

    Builds are compared in order of their start, whichever run they belong to.
    """
    relation = ["database", "schema", "identifier"]
    builds = results.where("status = 'success' AND started_at IS NOT NULL AND row_count IS NOT NULL").select(
        *relation, "started_at", "invocation_id", "unique_id", F.col("row_count").alias("rows_after"))
    day = F.date_trunc("day", F.col("started_at")).cast("timestamp_ntz")
    compared = previous_value(builds, relation, ["started_at", "invocation_id", "unique_id"], "rows_after", day, "rows_before")
    return compared.select(
        step_id().alias("process_step_id"), "unique_id", F.concat_ws(".", *relation).alias("relation_name"), "started_at",
        "rows_before", "rows_after", (F.col("rows_after") - F.col("rows_before")).alias("row_change"))


# DuckDB statements that state the same results over the raw run facts.
MODEL_ROW_COUNT_CHANGES_SQL = """
WITH builds AS (
  SELECT DISTINCT ON (invocation_id, unique_id) *, concat_ws('.', database, schema, identifier) AS relation_name FROM run_models
  WHERE status = 'success' AND started_at IS NOT NULL AND row_count IS NOT NULL),
compared AS (
  SELECT *, lag(row_count) OVER (PARTITION BY database, schema, identifier ORDER BY started_at, invocation_id, unique_id) AS rows_before
  FROM builds)
SELECT 'JOB_' || invocation_id AS process_step_id, unique_id, relation_name, started_at, rows_before, row_count AS rows_after,
       row_count - rows_before AS row_change
FROM compared
"""

MODEL_RUN_STATS_SQL = """
WITH res AS (SELECT DISTINCT ON (invocation_id, unique_id) * FROM run_models)
SELECT split_part(unique_id, '.', 2) AS project_name, model_name, count(*) AS results,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'skipped') AS skips,
       min(started_at) AS first_started, max(started_at) AS last_started,
       avg(execution_time) FILTER (WHERE status = 'success') AS avg_success_seconds,
       max(execution_time) FILTER (WHERE status = 'success') AS max_success_seconds,
       arg_max_null(status, (started_at, invocation_id)) FILTER (WHERE started_at IS NOT NULL) AS last_status
FROM res GROUP BY 1, 2
"""
