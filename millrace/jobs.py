"""Runnable jobs: each reads the tables of a warehouse folder, runs one plan
and returns its result as a DataFrame.  Jobs that publish tables write them as
new versions under the shared working folder (``spark.checkpoint.dir``) and
return the stored rows.

Every job has the signature ``job(spark, root)`` with ``root`` the folder that
holds ``<table>.parquet`` for each input table.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config import table_dir, work_dir
from millrace.operators import quality
from millrace.operators.history import delivered_history, snapshot_scd2
from millrace.plans import lineage, masking, monitoring, profiling, project, reports, run_analytics, runlog, shop
from millrace.sources import sinks
from millrace.sources.catalog import SOURCE_LOADED_AT, SOURCES, Tables, source_scan
from millrace.sources.keyed_table import KeyedTable

# Default parameters of the parameterised jobs.
FRESHNESS_NOW = dt.datetime(2027, 1, 10, 0, 0, 0)
ORDERS_CUTOFF = dt.datetime(2026, 10, 1, 0, 0, 0)
TIER_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)
LOG_CUTOFF = dt.datetime(2026, 10, 1, 0, 0, 0)
LINEAGE_PATTERN = "%orders%"
RECENT_QUERIES = 100

# Table that holds the execution log laid out for reports.
CLUSTERED_LOG = "execution_log_clustered"


# --- shop models -------------------------------------------------------------


def _staged(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return shop.stg_customers(t.shop_customers), shop.stg_orders(t.shop_orders)


def stg_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers, published as a view."""
    return sinks.materialize_view(shop.stg_customers(Tables(spark, root).shop_customers), "stg_customers")


def stg_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders, published as a view."""
    return sinks.materialize_view(shop.stg_orders(Tables(spark, root).shop_orders), "stg_orders")


def stg_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments (amounts in cents), published as a view."""
    return sinks.materialize_view(shop.stg_payments(Tables(spark, root).shop_payments), "stg_payments")


def customer_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: first and latest order date and number of order rows."""
    return shop.customer_orders(shop.stg_orders(Tables(spark, root).shop_orders))


def dim_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every staged customer row with its order dates and count."""
    customers, orders = _staged(spark, root)
    return shop.dim_customers(customers, orders)


def customer_mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Full shop build: read raw tables, publish staged views, rebuild the dimension table."""
    customers = sinks.materialize_view(
        shop.stg_customers(source_scan(spark, root, "shop", "customers")), "stg_customers")
    orders = sinks.materialize_view(
        shop.stg_orders(source_scan(spark, root, "shop", "orders")), "stg_orders")
    return sinks.materialize_table(shop.dim_customers(customers, orders), table_dir(spark, "dim_customers"))


def payment_amounts_dollars_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment amounts in exact decimal dollars."""
    return shop.payment_amounts_dollars(Tables(spark, root).shop_payments)


def _fct_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return shop.fct_orders(shop.current_orders(shop.stg_orders(t.shop_orders)), shop.stg_payments(t.shop_payments))


def fct_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per current order with its paid amount in dollars."""
    return _fct_orders(spark, root)


def customer_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer metrics stored as a precomputed table."""
    return sinks.materialize_table(shop.customer_metrics(_fct_orders(spark, root)),
                                   table_dir(spark, "customer_metrics"))


def payments_mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments as a view, the order fact and the customer metrics as tables."""
    t = Tables(spark, root)
    payments = sinks.materialize_view(shop.stg_payments(t.shop_payments), "stg_payments")
    orders = shop.current_orders(shop.stg_orders(t.shop_orders))
    fct = sinks.materialize_table(shop.fct_orders(orders, payments), table_dir(spark, "fct_orders"))
    return sinks.materialize_table(shop.customer_metrics(fct), table_dir(spark, "customer_metrics"))


def log_table(spark: SparkSession) -> KeyedTable:
    """The stored execution log."""
    return KeyedTable(spark, table_dir(spark, "execution_log"), runlog.LOG_KEY)


def shop_project_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole shop project, add the run to the stored execution log and return its records."""
    t = Tables(spark, root)
    sources = {name: getattr(t, name) for name in ("shop_customers", "shop_orders", "shop_payments")}
    run_id, facts = project.run_project(spark, "shop", sources, project.SHOP_PROJECT)
    return project.run_records(log_table(spark).upsert(runlog.execution_log(facts)), run_id)


def payments_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What was paid per order beside what the order fact counts."""
    return shop.payments_reconciliation(_fct_orders(spark, root), shop.stg_payments(Tables(spark, root).shop_payments))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the month of their first order, and how many order again in later months."""
    return shop.customer_cohort_retention(shop.current_orders(shop.stg_orders(Tables(spark, root).shop_orders)))


def orders_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders with customer name, status display name and every historical tier."""
    t = Tables(spark, root)
    customers, orders = _staged(spark, root)
    return shop.orders_enriched(orders, customers, t.status_codes, t.tier_history)


def status_display_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order row with its status display name and sort order from the seed."""
    t = Tables(spark, root)
    return shop.status_display_lookup(shop.stg_orders(t.shop_orders), t.status_codes)


def orders_tier_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Each current order with the tier valid on its order date."""
    t = Tables(spark, root)
    return shop.orders_tier_as_of(shop.current_orders(shop.stg_orders(t.shop_orders)), t.tier_history)


def model_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each built shop model, counted in one job over a union of counts."""
    t = Tables(spark, root)
    customers, orders = _staged(spark, root)
    payments = shop.stg_payments(t.shop_payments)
    fct = shop.fct_orders(shop.current_orders(orders), payments)
    models = [
        ("stg_customers", customers), ("stg_orders", orders), ("stg_payments", payments),
        ("customer_orders", shop.customer_orders(orders)),
        ("dim_customers", shop.dim_customers(customers, orders)),
        ("fct_orders", fct), ("customer_metrics", shop.customer_metrics(fct)),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model_name"), "row_count")
             for name, df in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- data tests ----------------------------------------------------------------


def orders_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Order ids found in more than one staged row."""
    return quality.check_unique(shop.stg_orders(Tables(spark, root).shop_orders), ["order_id"])


def orders_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Staged order rows with a NULL order id."""
    return quality.check_not_null(shop.stg_orders(Tables(spark, root).shop_orders), "order_id")


def order_status_accepted_check(spark: SparkSession, root: str) -> DataFrame:
    """Order statuses outside the accepted list, with their counts."""
    return quality.check_accepted_values(
        shop.stg_orders(Tables(spark, root).shop_orders), "order_status", shop.ACCEPTED_ORDER_STATUSES)


def orders_customer_relationship_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer does not exist."""
    customers, orders = _staged(spark, root)
    return quality.check_relationships(orders, "customer_id", customers, "customer_id").select(
        "order_id", "customer_id")


def payment_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments sum below zero."""
    return quality.check_negative_total(shop.stg_payments(Tables(spark, root).shop_payments), "order_id", "amount")


def run_results_unique_check(spark: SparkSession, root: str) -> DataFrame:
    """Model results delivered more than once for one run."""
    return quality.check_unique(Tables(spark, root).run_models, ["invocation_id", "model_name"])


def shop_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """The declared test suite on the staged models: one row per test with its failures.

    Row-level tests of one table (NULL keys, statuses outside the accepted
    list) are counted together in one scan; the key tests need their own
    aggregate or anti join.  All counts are unioned into one job.
    """
    t = Tables(spark, root)
    customers, orders = _staged(spark, root)
    payments = shop.stg_payments(t.shop_payments)
    status = F.col("order_status")
    order_rows = quality.row_check_counts(orders, {
        "orders_order_id_not_null": F.col("order_id").isNull(),
        "orders_order_status_accepted": status.isNotNull() & ~status.isin(shop.ACCEPTED_ORDER_STATUSES),
    })
    customer_rows = quality.row_check_counts(customers, {
        "customers_customer_id_not_null": F.col("customer_id").isNull(),
    })
    counts = [
        quality.failure_count("customers_customer_id_unique", quality.check_unique(customers, ["customer_id"])),
        customer_rows,
        quality.failure_count("orders_order_id_unique", quality.check_unique(orders, ["order_id"])),
        order_rows,
        quality.failure_count(
            "orders_customer_id_relationship",
            quality.check_relationships(orders, "customer_id", customers, "customer_id")),
        quality.failure_count(
            "payments_total_not_negative", quality.check_negative_total(payments, "order_id", "amount")),
    ]
    return quality.quality_report(counts)


def orders_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Split delivered orders into a clean and a quarantine table; return the rows of both.

    The tests run once: tagged rows are stored by outcome, and each table takes its part.
    """
    customers, orders = _staged(spark, root)
    tagged, folder = shop.orders_quality_gate(orders, customers), work_dir(spark, "orders_quality_gate")
    tagged.write.partitionBy("accepted").parquet(folder)
    tagged = spark.read.schema(tagged.schema).parquet(folder)
    clean = sinks.materialize_table(tagged.where("accepted").select(*orders.columns), table_dir(spark, "orders_clean"))
    rejected = sinks.materialize_table(
        tagged.where("NOT accepted").select(*orders.columns, "failed_tests"), table_dir(spark, "orders_quarantine"))
    none = F.array().cast("array<string>")
    return clean.select("*", F.lit(True).alias("accepted"), none.alias("failed_tests")).unionByName(
        rejected.withColumn("accepted", F.lit(False)))


def source_freshness(spark: SparkSession, root: str, now: dt.datetime = FRESHNESS_NOW) -> DataFrame:
    """Staleness of each shop source against its warn and error limits."""
    names = {("shop", "orders"): "orders", ("payments", "payment"): "payments", ("shop", "customers"): "customers"}
    tables = [(names[key], source_scan(spark, root, *key), SOURCE_LOADED_AT[key]) for key in SOURCES]
    return quality.source_freshness(tables, now)


def source_scan_job(spark: SparkSession, root: str, source: str = "shop", table: str = "orders") -> DataFrame:
    """A declared raw source table by (source, table), all columns."""
    return source_scan(spark, root, source, table)


# --- incremental loads and history ---------------------------------------------


def orders_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The current-state orders table rebuilt from every staged row."""
    return merge_orders(shop.stg_orders(Tables(spark, root).shop_orders), work_dir(spark, "orders_current"),
                        full_refresh=True)


def merge_orders(batch: DataFrame, table_path: str, full_refresh: bool = False) -> DataFrame:
    """Merge a batch of staged order rows into the current-state orders table.

    The batch is reduced to one winner per order_id, then merged with the
    stored rows by the version rule, which rewrites the buckets that hold them;
    ``full_refresh`` rebuilds the table from the batch alone.
    """
    staged, table = batch.where(F.col("order_id").isNotNull()), KeyedTable(batch.sparkSession, table_path, ["order_id"])
    return (table.replace if full_refresh else table.upsert)(staged, shop.ORDER_VERSION_ORDER)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """The type 2 history of every order's status, from all versions ever delivered."""
    return delivered_history(shop.stg_orders(Tables(spark, root).shop_orders), "order_id", "order_status", "_etl_loaded_at")


def tier_snapshot_scd2(spark: SparkSession, root: str, as_of: dt.datetime = TIER_AS_OF) -> DataFrame:
    """The tier history after applying the extract as of ``as_of``, stored as a new version."""
    t = Tables(spark, root)
    history = snapshot_scd2(t.tier_history, t.customer_tiers, "customer_id", "tier", "extracted_at", as_of)
    return sinks.materialize_table(history, table_dir(spark, "tier_history"))


# --- execution log ------------------------------------------------------------------


def run_facts(spark: SparkSession, root: str) -> runlog.RunFacts:
    """The run facts of a folder, with repeated deliveries removed."""
    t = Tables(spark, root)
    return runlog.RunFacts.of(t.run_jobs, t.run_models, t.session_history, t.account_history)


def build_log(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the execution log; return the stored rows (all columns)."""
    return log_table(spark).replace(runlog.execution_log(run_facts(spark, root)))


def execution_log_build(spark: SparkSession, root: str) -> DataFrame:
    return runlog.flat_log(build_log(spark, root))


def clustered_log_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the log partitioned by run date and sorted by job id; return it read back.

    The log is built and stored once, then laid out from the stored rows:
    range partitioning samples its input, and sampling stored Parquet is far
    cheaper than recomputing the log's joins.  The run date of every record
    (its run's start date) is computed while the log is built, so the layout
    needs no extra join.  The table keeps the nested columns, so reports can
    read it through ``stored_log``.
    """
    path = sinks.clustered_write(build_log(spark, root), table_dir(spark, CLUSTERED_LOG), "run_date",
                                 ["process_step_id", "record_type", "model_name"])
    return runlog.flat_log(spark.read.parquet(path))


def stored_log(spark: SparkSession, job: str | None = None, model: str | None = None) -> DataFrame:
    """The newest log that ``clustered_log_write`` stored, or its records of one job or model.

    Every report of ``plans.reports`` that takes a log takes this one.
    """
    log = sinks.read_latest(spark, table_dir(spark, CLUSTERED_LOG))
    if log is None:
        raise FileNotFoundError("no log is stored yet: run clustered_log_write first")
    return runlog.select_records(log, job, model)


def log_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document per log record, and return the timeline events that the documents hold."""
    log, folder = _log(spark, root), work_dir(spark, "log_json_export")
    log.write.json(folder)
    return reports.exported_events(spark.read.schema(log.schema).json(folder))


def log_job_start(spark: SparkSession, root: str) -> DataFrame:
    """JOB records as opened at run start."""
    return runlog.log_job_start(run_facts(spark, root).jobs)


def execution_type_map(spark: SparkSession, root: str) -> DataFrame:
    """Load type of each model result."""
    f = run_facts(spark, root)
    return runlog.execution_type_map(f.jobs, f.results)


def dependency_map(spark: SparkSession, root: str) -> DataFrame:
    """Numbered, typed lineage entries of each started model."""
    return runlog.dependency_map(run_facts(spark, root).results)


def log_model_start(spark: SparkSession, root: str) -> DataFrame:
    """MODEL records as opened when each model starts."""
    return runlog.log_model_start(run_facts(spark, root))


def query_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row-metrics record per query from the two histories."""
    t = Tables(spark, root)
    return runlog.query_metrics(t.session_history, t.account_history)


def log_model_success(spark: SparkSession, root: str) -> DataFrame:
    """Successful MODEL records as closed."""
    return runlog.log_model_success(run_facts(spark, root))


def run_result_summary(spark: SparkSession, root: str) -> DataFrame:
    """Result counts by outcome and the status of each run."""
    f = run_facts(spark, root)
    return runlog.run_result_summary(f.jobs, f.results)


def log_model_failure(spark: SparkSession, root: str) -> DataFrame:
    """Errored MODEL records as closed at run end."""
    return runlog.log_model_failure(run_facts(spark, root))


def log_job_end(spark: SparkSession, root: str) -> DataFrame:
    """JOB records as closed at run end."""
    return runlog.log_job_end(run_facts(spark, root))


def log_single_record(spark: SparkSession, root: str) -> DataFrame:
    """One row per run with its ordered list of model results."""
    return runlog.log_single_record(run_facts(spark, root))


def log_nested_sources(spark: SparkSession, root: str) -> DataFrame:
    """One row per run mapping each logged model to its lineage entries."""
    return runlog.log_nested_sources(run_facts(spark, root))


def _log(spark: SparkSession, root: str) -> DataFrame:
    return runlog.execution_log(run_facts(spark, root))


def job_progress(spark: SparkSession, root: str) -> DataFrame:
    """Running model counts after each model event of each job."""
    return runlog.job_progress(_log(spark, root))


# --- reports ----------------------------------------------------------------------


def job_records(spark: SparkSession, root: str) -> DataFrame:
    """All log records, MODEL records before the JOB record."""
    return reports.job_records(_log(spark, root))


def job_records_job_first(spark: SparkSession, root: str) -> DataFrame:
    """All log records, the JOB record first."""
    return reports.job_records_job_first(_log(spark, root))


def job_models(spark: SparkSession, root: str) -> DataFrame:
    """MODEL records with destination, by job and start time."""
    return reports.job_models(_log(spark, root))


def job_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per job."""
    return reports.job_summary(_log(spark, root))


def model_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Dependencies of every logged model."""
    return reports.model_lineage(runlog.dependency_map(run_facts(spark, root).results))


def model_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Numbered dependency entries of every logged model, in key order."""
    return reports.model_dependencies(runlog.dependency_map(run_facts(spark, root).results))


def dependency_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dependency entries per job and type, largest first."""
    return reports.dependency_type_counts(runlog.dependency_map(run_facts(spark, root).results))


def models_using_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Logged models that depend on a seed."""
    return reports.models_using(runlog.dependency_map(run_facts(spark, root).results), "seed", "seed_name")


def models_using_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Logged models that depend on a snapshot."""
    return reports.models_using(runlog.dependency_map(run_facts(spark, root).results), "snapshot", "snapshot_name")


def model_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Timeline events of every logged model, in step order."""
    return reports.model_timeline(_log(spark, root))


def failed_models(spark: SparkSession, root: str) -> DataFrame:
    """Failed MODEL records, newest first."""
    return reports.failed_models(_log(spark, root))


def job_with_models(spark: SparkSession, root: str) -> DataFrame:
    """Each JOB record beside each of its MODEL records."""
    return reports.job_with_models(_log(spark, root))


def _nested(spark: SparkSession, root: str) -> DataFrame:
    return runlog.log_nested_sources(run_facts(spark, root))


def nested_model_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each (run, model) dependency map of the nested layout."""
    return reports.nested_model_sources(_nested(spark, root))


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dependency keys per (run, model) in numeric order, and their number."""
    return reports.source_counts(_nested(spark, root))


def distinct_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dependencies per run, sorted."""
    return reports.distinct_sources(_nested(spark, root))


def source_dependents(spark: SparkSession, root: str, pattern: str = LINEAGE_PATTERN) -> DataFrame:
    """Models whose dependency names match a LIKE pattern."""
    return reports.source_dependents(_nested(spark, root), pattern)


def _single(spark: SparkSession, root: str) -> DataFrame:
    return runlog.log_single_record(run_facts(spark, root))


def single_record_models(spark: SparkSession, root: str) -> DataFrame:
    """The per-run model lists of the single-record layout, flattened."""
    return reports.single_record_models(_single(spark, root))


def job_durations(spark: SparkSession, root: str) -> DataFrame:
    """Duration and model counts per run, newest first."""
    return reports.job_durations(_single(spark, root))


def single_record_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed entries of the single-record layout."""
    return reports.single_record_failures(_single(spark, root))


def rows_affected_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted, updated and deleted per model record, per job and overall."""
    return reports.rows_affected_rollup(_log(spark, root))


def job_timeline(spark: SparkSession, root: str) -> DataFrame:
    """One ordered event list per job."""
    return reports.job_timeline(_log(spark, root))


# --- monitoring ------------------------------------------------------------------


def recent_queries(spark: SparkSession, root: str, n: int = RECENT_QUERIES) -> DataFrame:
    """The newest ``n`` queries of the account history."""
    return monitoring.recent_queries(Tables(spark, root).account_history, n)


def storage_usage(spark: SparkSession, root: str) -> DataFrame:
    """The storage history, newest day first."""
    return monitoring.storage_usage(Tables(spark, root).storage_daily)


def credit_usage(spark: SparkSession, root: str) -> DataFrame:
    """The hourly credit history, newest first."""
    return monitoring.credit_usage(Tables(spark, root).warehouse_metering)


def job_error_details(spark: SparkSession, root: str) -> DataFrame:
    """Error count and error list per ended run with errors."""
    return monitoring.job_error_details(run_facts(spark, root))


def _model_costs(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.model_costs(_log(spark, root), Tables(spark, root).account_history)


def model_costs(spark: SparkSession, root: str) -> DataFrame:
    """Cost of the final query of each successful model run."""
    return _model_costs(spark, root).select(*monitoring.MODEL_COST_COLUMNS)


def model_cost_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Credits and execution time per project and model."""
    return monitoring.model_cost_rollup(_model_costs(spark, root))


# --- lineage and cross-run analysis ----------------------------------------------


def upstream_lineage(spark: SparkSession, root: str) -> DataFrame:
    """All transitive ancestors of every node, with least depth."""
    return lineage.upstream_lineage(Tables(spark, root).run_models)


def downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    """Models of each run that depend on one of its failed models."""
    results = run_facts(spark, root).results
    return lineage.downstream_impact(results, lineage.upstream_lineage(results))


def skip_root_cause(spark: SparkSession, root: str) -> DataFrame:
    """The failed ancestors of each skipped model of a run."""
    results = run_facts(spark, root).results
    return lineage.skip_root_cause(results, lineage.upstream_lineage(results))


def run_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """The chain of dependent models that bounds each finished run's duration."""
    facts = run_facts(spark, root)
    return lineage.run_critical_path(facts.jobs, facts.results)


def project_catalog(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    """Every node with its type, its degree in the lineage and its last good build on ``target``."""
    facts = run_facts(spark, root)
    return lineage.project_catalog(facts.jobs, facts.results, target)


def model_row_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every successful build beside those of the relation's build before."""
    return run_analytics.model_row_count_changes(run_facts(spark, root).results)


def model_runtime_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Runs and approximate median and 95th-percentile runtime per model."""
    return run_analytics.model_runtime_percentiles(run_facts(spark, root).results)


def model_run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts, start range, runtimes and last status per model."""
    return run_analytics.model_run_stats(run_facts(spark, root).results)


def interrupted_runs(spark: SparkSession, root: str) -> DataFrame:
    """How far each stopped run got, to plan a restart."""
    return run_analytics.interrupted_runs(run_facts(spark, root))


def model_runtime_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast runtime of each model on each warehouse setup it ran on."""
    return run_analytics.model_runtime_forecast(run_facts(spark, root))


def run_failure_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk that each model errors in its next run."""
    return run_analytics.run_failure_risk(run_facts(spark, root))


def warehouse_daily_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits per warehouse and day beside those of model queries."""
    t = Tables(spark, root)
    return monitoring.warehouse_daily_credits(t.warehouse_metering, t.account_history, run_facts(spark, root).results)


def storage_growth(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per database and day, and the change since the previous day."""
    return monitoring.storage_growth(Tables(spark, root).storage_daily)


def warehouse_utilization(spark: SparkSession, root: str) -> DataFrame:
    """How busy each warehouse was in every hour, beside the credits charged."""
    t = Tables(spark, root)
    return monitoring.warehouse_utilization(t.account_history, t.warehouse_metering)


def recurring_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors of all runs by type and code."""
    return monitoring.recurring_errors(Tables(spark, root).run_models)


def stale_models(spark: SparkSession, root: str, target: str = "prod") -> DataFrame:
    """Stored tables whose upstream tables have been rebuilt since."""
    t = Tables(spark, root)
    return lineage.stale_models(t.run_jobs, t.run_models, lineage.upstream_lineage(t.run_models), target)


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every column of the raw shop tables."""
    t = Tables(spark, root)
    return profiling.source_profile({x: getattr(t, x) for x in ("shop_customers", "shop_orders", "shop_payments")})


def masked_dev_copy(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write masked copies of the shop tables and return the customer dimension built from them.

    The same secret gives the same copy.  Without one, a random secret is used once and forgotten.
    """
    t, secret = Tables(spark, root), secret or secrets.token_hex(32)
    copies = {
        "shop_customers": masking.masked_customers(t.shop_customers, secret),
        "shop_orders": masking.masked_column(t.shop_orders, "user_id", secret),
        "shop_payments": t.shop_payments,
    }
    stored = {name: sinks.materialize_table(copy, table_dir(spark, f"masked/{name}")) for name, copy in copies.items()}
    return shop.dim_customers(shop.stg_customers(stored["shop_customers"]), shop.stg_orders(stored["shop_orders"]))
