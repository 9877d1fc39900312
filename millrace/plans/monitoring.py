"""Warehouse monitoring and cost views over the query, storage and metering
histories, joined to the execution log where a model's query is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import clean_error_message, project_of, round_half_up, wall_micros
from millrace.operators.keyed import latest_per_key
from millrace.plans.runlog import MODEL_FAILURE_TYPE, RunFacts, join_key_or_unique, step_id


def recent_queries(history: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest queries, newest first; ties to the smaller query id,
    then the later end time.  A top-k: each task keeps its own best ``n``."""
    return history.orderBy(
        F.col("start_time").desc_nulls_last(), F.col("query_id").asc_nulls_last(),
        F.col("end_time").desc_nulls_last()).limit(n)


def storage_usage(storage: DataFrame) -> DataFrame:
    return storage.orderBy(F.col("usage_date").desc(), F.col("database_name").asc())


def credit_usage(metering: DataFrame) -> DataFrame:
    return metering.orderBy(F.col("start_time").desc(), F.col("warehouse_name").asc())


def job_error_details(facts: RunFacts) -> DataFrame:
    """Per ended run with errors: the error count and the ordered list of errors.

    The list of one run is bounded by the run's model count.
    """
    ended = facts.jobs.where(F.col("ended_at").isNotNull()).select("invocation_id")
    errors = facts.results.where(F.col("status") == "error").join(ended, "invocation_id", "left_semi")
    entry = F.struct(
        F.col("started_at").isNull().alias("_k1"),
        F.col("started_at").alias("_k2"),
        F.col("model_name").alias("_k3"),
        F.struct(
            F.col("model_name").alias("model"),
            F.lit(MODEL_FAILURE_TYPE).alias("error_type"),
            clean_error_message("message").alias("message"),
            round_half_up(F.coalesce(F.col("execution_time"), F.lit(0.0)), 2).alias("execution_time_seconds"),
            F.col("started_at").alias("started_at"),
        ).alias("_v"),
    )
    return errors.groupBy("invocation_id").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.array_sort(F.collect_list(entry)).alias("_errors"),
    ).select(
        step_id().alias("process_step_id"), "error_count",
        F.transform("_errors", lambda e: e["_v"]).alias("errors"),
    )


def model_costs(log: DataFrame, account_history: DataFrame) -> DataFrame:
    """Per successful model record: the cost of its final query (``query_id_end``).

    Among account-history rows of one query the latest start wins, ties to the
    greater credits.  Records without a query id (ephemeral models) get a
    distinct key that matches nothing, so they do not crowd one partition.
    """
    best = latest_per_key(
        account_history.where(F.col("query_id").isNotNull()).select(
            "query_id", "start_time", "warehouse_name", "warehouse_size", "credits_used",
            "compilation_ms", "execution_ms"),
        ["query_id"], ["start_time", "credits_used"],
    ).drop("start_time")
    success = log.where((F.col("record_type") == "MODEL") & (F.col("execution_status_name") == "SUCCESS")).select(
        "process_step_id", "model_name", "unique_id", F.col("step_execution_obj.query_id_end").alias("query_id_end"))
    keyed = success.withColumn(
        "_qkey", join_key_or_unique(F.col("query_id_end"), "process_step_id", "model_name"))
    return keyed.join(best, F.col("_qkey") == F.col("query_id"), "left").drop("_qkey", "query_id")


MODEL_COST_COLUMNS = ["process_step_id", "model_name", "query_id_end", "warehouse_name", "warehouse_size",
                      "credits_used", "compilation_ms", "execution_ms"]


def model_cost_rollup(costs: DataFrame) -> DataFrame:
    """Per project and model: credits and execution time over matched runs."""
    matched = costs.where(F.col("warehouse_name").isNotNull())
    return matched.groupBy(project_of("unique_id").alias("project_name"), "model_name").agg(
        F.count(F.lit(1)).alias("matched_runs"),
        F.sum("credits_used").alias("total_credits"),
        F.sum("execution_ms").alias("total_execution_ms"),
    ).withColumn("avg_credits", F.col("total_credits") / F.col("matched_runs"))


# DuckDB statements that state the same results, used as independent checks.
RECENT_QUERIES_SQL = """
SELECT * FROM account_history
ORDER BY start_time DESC NULLS LAST, query_id ASC NULLS LAST, end_time DESC NULLS LAST LIMIT 100
"""

STORAGE_USAGE_SQL = "SELECT * FROM storage_daily"

CREDIT_USAGE_SQL = "SELECT * FROM warehouse_metering"


def warehouse_daily_credits(metering: DataFrame, account_history: DataFrame, results: DataFrame) -> DataFrame:
    """Per warehouse and day: metered credits (exact decimals, with the compute
    and cloud-services parts and the number of active hours) beside the
    credits of the final queries of successful model runs on that warehouse,
    and the share of metered credits those queries used.

    A model query is counted once, with its latest account-history row; both
    sides are aggregated to one row per (warehouse, day) before the full
    outer join, so days with metering and no model query (or the reverse)
    keep their row.
    """
    metered = metering.dropDuplicates(["start_time", "warehouse_name"]).groupBy(
        "warehouse_name", F.to_date("start_time").alias("usage_date")).agg(
        F.sum("credits_used").alias("metered_credits"),
        F.sum("credits_used_compute").alias("compute_credits"),
        F.sum("credits_used_cloud_services").alias("cloud_services_credits"),
        F.count(F.lit(1)).alias("active_hours"),
    )
    model_queries = results.where((F.col("status") == "success") & F.col("query_id_end").isNotNull()).select(
        F.col("query_id_end").alias("query_id")).distinct()
    best = latest_per_key(
        account_history.where(F.col("query_id").isNotNull()).select(
            "query_id", "start_time", "credits_used", "warehouse_name"),
        ["query_id"], ["start_time", "credits_used"])
    used = best.join(model_queries, "query_id", "left_semi").groupBy(
        "warehouse_name", F.to_date("start_time").alias("usage_date")).agg(
        F.sum("credits_used").alias("model_query_credits"),
        F.count(F.lit(1)).alias("model_queries"),
    )
    joined = metered.join(used, ["warehouse_name", "usage_date"], "full_outer")
    return joined.select(
        "warehouse_name", "usage_date", "metered_credits", "compute_credits", "cloud_services_credits",
        F.coalesce(F.col("active_hours"), F.lit(0).cast("long")).alias("active_hours"),
        F.coalesce(F.col("model_queries"), F.lit(0).cast("long")).alias("model_queries"),
        F.coalesce(F.col("model_query_credits"), F.lit(0.0)).alias("model_query_credits"),
        F.when(F.col("metered_credits") > 0,
               F.coalesce(F.col("model_query_credits"), F.lit(0.0)) / F.col("metered_credits").cast("double"))
        .alias("model_share"),
    )


def storage_growth(storage: DataFrame) -> DataFrame:
    """Per database and day: bytes, the previous recorded day and the change since it.

    Missing days stay visible as ``days_since_previous`` above 1.  The window
    is per database, which holds one row per day, so its size is bounded by
    the history's length, not by data volume.
    """
    days = storage.dropDuplicates(["database_name", "usage_date"])
    w = Window.partitionBy("database_name").orderBy("usage_date")
    prev_date = F.lag("usage_date").over(w)
    prev_bytes = F.lag("average_database_bytes").over(w)
    return days.select(
        "database_name", "usage_date", "average_database_bytes",
        prev_date.alias("previous_usage_date"),
        (F.col("average_database_bytes") - prev_bytes).alias("bytes_change"),
        F.datediff("usage_date", prev_date).alias("days_since_previous"),
    )


WAREHOUSE_DAILY_CREDITS_SQL = """
WITH m AS (
  SELECT warehouse_name, CAST(start_time AS DATE) AS usage_date, sum(credits_used) AS metered_credits,
         sum(credits_used_compute) AS compute_credits, sum(credits_used_cloud_services) AS cloud_services_credits,
         count(*) AS active_hours
  FROM (SELECT DISTINCT ON (start_time, warehouse_name) * FROM warehouse_metering) GROUP BY 1, 2),
q AS (SELECT DISTINCT query_id_end AS query_id FROM run_models WHERE status = 'success' AND query_id_end IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY start_time DESC NULLS LAST,
        credits_used DESC NULLS LAST) AS rn FROM account_history WHERE query_id IS NOT NULL) WHERE rn = 1),
u AS (SELECT warehouse_name, CAST(start_time AS DATE) AS usage_date, sum(credits_used) AS model_query_credits,
             count(*) AS model_queries
      FROM b WHERE query_id IN (SELECT query_id FROM q) GROUP BY 1, 2)
SELECT coalesce(m.warehouse_name, u.warehouse_name) AS warehouse_name, coalesce(m.usage_date, u.usage_date) AS usage_date,
       m.metered_credits, m.compute_credits, m.cloud_services_credits, coalesce(m.active_hours, 0) AS active_hours,
       coalesce(u.model_queries, 0) AS model_queries, coalesce(u.model_query_credits, 0.0) AS model_query_credits,
       CASE WHEN m.metered_credits > 0 THEN coalesce(u.model_query_credits, 0.0) / m.metered_credits::DOUBLE END
         AS model_share
FROM m FULL OUTER JOIN u ON m.warehouse_name = u.warehouse_name AND m.usage_date = u.usage_date
"""

STORAGE_GROWTH_SQL = """
WITH d AS (SELECT DISTINCT ON (database_name, usage_date) * FROM storage_daily)
SELECT database_name, usage_date, average_database_bytes,
       lag(usage_date) OVER w AS previous_usage_date,
       average_database_bytes - lag(average_database_bytes) OVER w AS bytes_change,
       date_diff('day', lag(usage_date) OVER w, usage_date)::INTEGER AS days_since_previous
FROM d WINDOW w AS (PARTITION BY database_name ORDER BY usage_date)
"""


def warehouse_utilization(account_history: DataFrame, metering: DataFrame) -> DataFrame:
    """Per warehouse and hour: queries that ran, time with at least one running, most at once, and credits charged.

    Executions are cut at full hours, so a window holds the starts and ends within one
    hour of one warehouse, added up per moment before they are shuffled.  An execution
    doesn't run at its ``end_time`` any more; rows that end before they run are left out.
    """
    hour = F.date_trunc("hour", F.col("start_time")).cast("timestamp_ntz")
    last = F.date_trunc("hour", F.col("end_time") - F.expr("INTERVAL '0.000001' SECOND")).cast("timestamp_ntz")
    per_hour = account_history.where("end_time > start_time").select(
        "warehouse_name", "start_time", "end_time", F.explode(F.sequence(hour, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    begins = F.greatest("start_time", "hour_start")
    ends = F.least("end_time", F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))
    moments = per_hour.select("warehouse_name", "hour_start", F.inline(F.array(
        F.struct(wall_micros(begins).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("query")),
        F.struct(wall_micros(ends).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("query")))))
    moments = moments.groupBy("warehouse_name", "hour_start", "at").agg(F.sum("change").alias("change"), F.sum("query").alias("queries"))
    in_order = Window.partitionBy("warehouse_name", "hour_start").orderBy("at")
    running = moments.select(
        "warehouse_name", "hour_start", "queries", F.sum("change").over(in_order).alias("running"), (F.lead("at").over(in_order) - F.col("at")).alias("lasts"))
    used = running.groupBy("warehouse_name", "hour_start").agg(
        F.sum("queries").alias("queries"), F.sum(F.when(F.col("running") > 0, F.col("lasts"))).alias("busy"), F.max("running").alias("peak"))
    charged = metering.where("start_time IS NOT NULL").select("warehouse_name", hour.alias("hour_start"), "credits_used")
    count = [F.coalesce(F.sum(x), F.lit(0)).cast("long") for x in ("queries", "busy", "peak")]
    return used.unionByName(charged, allowMissingColumns=True).groupBy("warehouse_name", "hour_start").agg(
        count[0].alias("queries"), F.floor(count[1] / 1000).cast("long").alias("busy_ms"), count[2].alias("peak_queries"),
        F.sum("credits_used").cast("decimal(38,9)").alias("credits_used"))


WAREHOUSE_UTILIZATION_SQL = """
WITH runs AS (
  SELECT row_number() OVER () AS n, warehouse_name, start_time AS s, end_time AS e FROM account_history WHERE end_time > start_time),
parts AS (
  SELECT n, warehouse_name, h AS hour_start, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM runs)),
-- A run adds to the busy time what lies after the ends of all that began before it.
added AS (
  SELECT *, max(e) OVER (PARTITION BY warehouse_name, hour_start ORDER BY s, n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM parts),
busy AS (
  SELECT warehouse_name, hour_start, count(*) AS queries,
         sum(greatest(epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(seen), 0)), 0)) // 1000 AS busy_ms
  FROM added GROUP BY ALL),
-- The most run at once when one of them begins.
peak AS (
  SELECT warehouse_name, hour_start, max(c) AS peak_queries FROM (
    SELECT a.warehouse_name, a.hour_start, a.n, count(*) AS c FROM parts a JOIN parts b
    ON a.warehouse_name IS NOT DISTINCT FROM b.warehouse_name AND a.hour_start = b.hour_start AND b.s <= a.s AND b.e > a.s GROUP BY ALL) GROUP BY ALL),
credits AS (
  SELECT warehouse_name, date_trunc('hour', start_time) AS hour_start, sum(credits_used) AS credits_used
  FROM warehouse_metering WHERE start_time IS NOT NULL GROUP BY ALL),
keys AS (SELECT warehouse_name, hour_start FROM busy UNION SELECT warehouse_name, hour_start FROM credits)
SELECT k.warehouse_name, k.hour_start, coalesce(b.queries, 0) AS queries, coalesce(b.busy_ms, 0)::BIGINT AS busy_ms,
       coalesce(p.peak_queries, 0) AS peak_queries, c.credits_used
FROM keys k
LEFT JOIN busy b ON k.warehouse_name IS NOT DISTINCT FROM b.warehouse_name AND k.hour_start = b.hour_start
LEFT JOIN peak p ON k.warehouse_name IS NOT DISTINCT FROM p.warehouse_name AND k.hour_start = p.hour_start
LEFT JOIN credits c ON k.warehouse_name IS NOT DISTINCT FROM c.warehouse_name AND k.hour_start = c.hour_start
"""


def recurring_errors(results: DataFrame) -> DataFrame:
    """Errors of all runs by type and code, with how many results, models and runs they hit.

    The type is the message's first line up to `` in model ``; the code is its first
    six-digit number before `` (``.  Both are NULL without a message.
    """
    errors = results.where("status = 'error'").distinct()
    code = F.regexp_extract("message", r"(?<![0-9])([0-9]{6}) \(", 1)
    return errors.groupBy(
        F.trim(F.substring_index(F.regexp_extract("message", r"\A[^\r\n]*", 0), " in model ", 1)).alias("error_type"),
        F.nullif(code, F.lit("")).alias("error_code"),
    ).agg(
        F.count("*").alias("errors"), F.countDistinct("unique_id").alias("models"), F.countDistinct("invocation_id").alias("runs"),
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"))


RECURRING_ERRORS_SQL = r"""
SELECT trim(split_part(regexp_extract(message, '^[^\r\n]*'), ' in model ', 1), ' ') AS error_type,
       nullif(regexp_extract(message, '(?:^|[^0-9])([0-9]{6}) \(', 1), '') AS error_code,
       count(*) AS errors, count(DISTINCT unique_id) AS models, count(DISTINCT invocation_id) AS runs,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM (SELECT DISTINCT * FROM run_models WHERE status = 'error') GROUP BY 1, 2
"""
