"""Lineage across runs: ancestors of every node, and the blast radius of a failure.

The dependency graph is the union of all runs' declared edges, so it grows
with the number of distinct nodes in the projects, not with the number of runs.
Its closure is computed once and then joined to the per-run results by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import project_of, wall_micros
from millrace.operators.graph import transitive_closure
from millrace.operators.paths import heaviest_paths
from millrace.plans.runlog import step_id


def dependency_edges(results: DataFrame) -> DataFrame:
    """Distinct edges ``unique_id -> dependency`` over all runs."""
    return results.select(
        F.col("unique_id").alias("child"), F.explode("depends_on").alias("parent"),
    ).distinct()


def upstream_lineage(results: DataFrame) -> DataFrame:
    """Every ``(unique_id, ancestor_id)`` reachable along one or more edges, with least depth."""
    closure = transitive_closure(dependency_edges(results))
    return closure.select(
        F.col("node").alias("unique_id"), F.col("ancestor").alias("ancestor_id"),
        F.col("depth").cast("int").alias("depth"))


def downstream_impact(results: DataFrame, lineage: DataFrame) -> DataFrame:
    """For each errored result, the other results of its run that depend on it.

    Joins stay on keys: the failure to its descendants through the closure,
    then to the run's results on ``(invocation_id, unique_id)``.
    """
    failed = results.where(F.col("status") == "error").select(
        "invocation_id", F.col("unique_id").alias("_failed_uid"), F.col("model_name").alias("failed_model"))
    reached = failed.join(lineage, F.col("_failed_uid") == F.col("ancestor_id")).select(
        "invocation_id", "failed_model", "_failed_uid", F.col("unique_id").alias("_uid"), "depth")
    run_results = results.select(
        "invocation_id", F.col("unique_id").alias("_uid"),
        F.col("model_name").alias("impacted_model"), F.col("status").alias("impacted_status"))
    return reached.join(run_results, ["invocation_id", "_uid"]).where(
        F.col("_uid") != F.col("_failed_uid")
    ).select(step_id().alias("process_step_id"), "failed_model", "impacted_model", "depth", "impacted_status")


def skip_root_cause(results: DataFrame, lineage: DataFrame) -> DataFrame:
    """For each skipped result, the errored results of its run among its ancestors.

    A skipped result without one keeps a single row with NULL root.
    """
    skipped = results.where(F.col("status") == "skipped").select(
        "invocation_id", F.col("unique_id").alias("_skipped_uid"), F.col("model_name").alias("skipped_model"))
    errors = results.where(F.col("status") == "error").select(
        "invocation_id", F.col("unique_id").alias("_err_uid"), F.col("model_name").alias("root_model"))
    ancestors = skipped.join(lineage, F.col("_skipped_uid") == F.col("unique_id")).select(
        "invocation_id", "_skipped_uid", F.col("ancestor_id").alias("_err_uid"), "depth")
    roots = ancestors.join(errors, ["invocation_id", "_err_uid"]).select(
        "invocation_id", "_skipped_uid", "root_model", "depth")
    return skipped.join(roots, ["invocation_id", "_skipped_uid"], "left").select(
        step_id().alias("process_step_id"), "skipped_model", "root_model", "depth")


def _milliseconds(start: str, end: str) -> Column:
    """Whole milliseconds from start to end, 0 if the end comes first."""
    return F.greatest(F.floor((wall_micros(end) - wall_micros(start)) / 1000), F.lit(0)).cast("long")


def run_critical_path(jobs: DataFrame, results: DataFrame) -> DataFrame:
    """Per finished run: the chain of dependent models whose runtimes add up to most.

    More threads can't make a run shorter than ``critical_path_ms``.  ``busy_ms``
    sums the runtimes of all timed models, ``run_ms`` is the run's own time.  Both
    path columns are NULL where a run's models depend on each other in a circle.
    """
    timed = results.where("started_at IS NOT NULL AND ended_at IS NOT NULL").select(
        "invocation_id", F.col("unique_id").alias("id"), F.col("model_name").alias("name"),
        _milliseconds("started_at", "ended_at").alias("weight"), F.col("depends_on").alias("parents"))
    busy = timed.groupBy("invocation_id").agg(F.sum("weight").alias("busy_ms"))
    paths = heaviest_paths(timed, "invocation_id")
    runs = jobs.where("ended_at IS NOT NULL").join(busy, "invocation_id", "left").join(paths, "invocation_id", "left")
    untimed = F.col("busy_ms").isNull()
    return runs.select(
        step_id().alias("process_step_id"), "threads", _milliseconds("started_at", "ended_at").alias("run_ms"),
        F.coalesce("busy_ms", F.lit(0)).cast("long").alias("busy_ms"),
        F.when(untimed, 0).otherwise(F.col("weight")).cast("long").alias("critical_path_ms"),
        F.when(untimed, F.array().cast("array<string>")).otherwise(F.col("path")).alias("critical_path"))


def project_catalog(jobs: DataFrame, results: DataFrame, target: str = "prod") -> DataFrame:
    """Every node that a result or a dependency names, with its degree in the lineage and its last good build.

    ``parents`` and ``children`` count distinct neighbours over all runs.  The last
    build is the successful one that started latest in a run on ``target``; sources
    and nodes never built there have NULL in its columns.
    """
    edges = results.select(F.col("unique_id").alias("child"), F.explode("depends_on").alias("parent")).where("parent IS NOT NULL").distinct()
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("child").alias("node_id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("parent").alias("node_id"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    runs = jobs.where(F.col("target_name") == target).select("invocation_id", F.lit(True).alias("on_target"))
    built = F.col("on_target") & (F.col("status") == "success") & F.col("started_at").isNotNull()
    relation = F.when(~F.col("materialization").eqNullSafe("ephemeral"), F.concat_ws(".", "database", "schema", "identifier"))
    build = F.struct("started_at", "invocation_id", "materialization", relation.alias("relation_name"), "row_count", F.col("ended_at").alias("last_built_at"))
    nodes = results.join(runs, "invocation_id", "left").select(F.col("unique_id").alias("node_id"), F.when(built, build).alias("build"))
    per_node = nodes.unionByName(ends, allowMissingColumns=True).groupBy("node_id").agg(
        F.coalesce(F.sum("up"), F.lit(0)).alias("parents"), F.coalesce(F.sum("down"), F.lit(0)).alias("children"),
        F.max_by("build", F.struct("build.started_at", "build.invocation_id")).alias("build"))
    return per_node.select(
        "node_id", F.split_part("node_id", F.lit("."), F.lit(1)).alias("node_type"), project_of("node_id").alias("project_name"), "parents", "children",
        "build.materialization", "build.relation_name", "build.row_count", "build.last_built_at")


# DuckDB statement that states the same result over the raw run facts.
PROJECT_CATALOG_SQL = """
WITH edges AS (SELECT DISTINCT unique_id AS child, unnest(depends_on) AS parent FROM run_models),
nodes AS (SELECT unique_id AS node_id FROM run_models UNION SELECT parent FROM edges WHERE parent IS NOT NULL),
builds AS (
  SELECT DISTINCT ON (m.unique_id) m.* FROM run_models m JOIN run_jobs j USING (invocation_id)
  WHERE m.status = 'success' AND m.started_at IS NOT NULL AND j.target_name = 'prod'
  ORDER BY m.unique_id, m.started_at DESC, m.invocation_id DESC)
SELECT node_id, split_part(node_id, '.', 1) AS node_type, split_part(node_id, '.', 2) AS project_name,
       (SELECT count(*) FROM edges WHERE child = node_id AND parent IS NOT NULL) AS parents,
       (SELECT count(*) FROM edges WHERE parent = node_id) AS children,
       b.materialization,
       CASE WHEN b.unique_id IS NOT NULL AND b.materialization IS DISTINCT FROM 'ephemeral'
            THEN concat_ws('.', b.database, b.schema, b.identifier) END AS relation_name,
       b.row_count, b.ended_at AS last_built_at
FROM nodes LEFT JOIN builds b ON b.unique_id = node_id
"""


#: Materializations that hold data of their own.
STORED = ["table", "incremental", "snapshot", "seed"]


def stale_models(jobs: DataFrame, results: DataFrame, lineage: DataFrame, target: str = "prod") -> DataFrame:
    """Every stored table with its stored ancestors that were built after its own last build began.

    ``lineage`` has every node's ancestors, also those behind views.  Builds on other
    targets don't count, nor do failed ones.
    """
    runs = jobs.where(F.col("target_name") == target).select("invocation_id").distinct()
    builds = results.where("status = 'success' AND started_at IS NOT NULL").join(runs, "invocation_id", "left_semi")
    last = builds.groupBy("unique_id").agg(F.max(F.struct("started_at", "invocation_id", "materialization", "ended_at")).alias("last"))
    stored = last.where(F.col("last.materialization").isin(STORED)).select(
        "unique_id", F.col("last.started_at").alias("last_started_at"), F.col("last.ended_at").alias("ended_at"))
    above = stored.select(F.col("unique_id").alias("ancestor_id"), F.col("ended_at").alias("built_at"))
    newer = stored.join(lineage, "unique_id").join(above, "ancestor_id").where("built_at > last_started_at AND ancestor_id != unique_id")
    newer = newer.groupBy("unique_id").agg(F.sort_array(F.collect_set("ancestor_id")).alias("newer_upstream"))
    return stored.join(newer, "unique_id", "left").select(
        "unique_id", "last_started_at", F.col("newer_upstream").isNotNull().alias("stale"),
        F.coalesce("newer_upstream", F.array().cast("array<string>")).alias("newer_upstream"))


STALE_MODELS_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT unique_id AS child, unnest(depends_on) AS parent FROM run_models),
up AS (SELECT child, parent FROM edges UNION SELECT up.child, e.parent FROM up JOIN edges e ON e.child = up.parent),
builds AS (
  SELECT DISTINCT ON (unique_id) unique_id, started_at, ended_at, materialization FROM run_models
  WHERE status = 'success' AND started_at IS NOT NULL AND invocation_id IN (SELECT invocation_id FROM run_jobs WHERE target_name = 'prod')
  ORDER BY unique_id, started_at DESC, invocation_id DESC),
stored AS (SELECT * FROM builds WHERE materialization IN ('table', 'incremental', 'snapshot', 'seed')),
newer AS (
  SELECT s.unique_id, list(a.unique_id ORDER BY a.unique_id) AS ids FROM stored s JOIN up ON up.child = s.unique_id
  JOIN stored a ON a.unique_id = up.parent AND a.unique_id != s.unique_id AND a.ended_at > s.started_at GROUP BY 1)
SELECT s.unique_id, s.started_at AS last_started_at, n.ids IS NOT NULL AS stale, coalesce(n.ids, []) AS newer_upstream
FROM stored s LEFT JOIN newer n USING (unique_id)
"""
