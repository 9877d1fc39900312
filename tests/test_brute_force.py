"""Queries without a SQL statement, checked against a brute-force computation
in plain Python over the same sample tables, or by an exact round trip."""

import collections
import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from millrace import jobs, schemas
from millrace.sources.csv_ingest import CSV_OPTIONS, ingest_csv
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


def _results(spark, root):
    rows = spark.read.parquet(os.path.join(root, "run_models.parquet")).collect()
    return list({(r.invocation_id, r.unique_id): r for r in rows}.values())


def _bfs_closure(results):
    edges = collections.defaultdict(set)
    for r in results:
        for d in r.depends_on or []:
            if r.unique_id is not None and d is not None:
                edges[r.unique_id].add(d)
    out = {}
    for start in list(edges):
        seen = {}
        frontier = {start}
        depth = 0
        while frontier:
            depth += 1
            nxt = set()
            for n in frontier:
                for p in edges.get(n, ()):
                    if p not in seen:
                        seen[p] = depth
                        nxt.add(p)
            frontier = nxt
        for anc, d in seen.items():
            out[(start, anc)] = d
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_upstream_lineage_matches_bfs(spark, scale):
    root = data_dir(scale)
    want = _bfs_closure(_results(spark, root))
    got = {(r.unique_id, r.ancestor_id): r.depth for r in jobs.upstream_lineage(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_downstream_and_skip_root_cause(spark, scale):
    root = data_dir(scale)
    results = _results(spark, root)
    closure = _bfs_closure(results)
    by_run = collections.defaultdict(list)
    for r in results:
        by_run[r.invocation_id].append(r)
    want_down, want_skip = {}, {}
    for inv, rs in by_run.items():
        for f in rs:
            if f.status != "error":
                continue
            for o in rs:
                if o.unique_id != f.unique_id and (o.unique_id, f.unique_id) in closure:
                    want_down[("JOB_" + inv, f.model_name, o.model_name)] = (closure[(o.unique_id, f.unique_id)],
                                                                            o.status)
        for s in rs:
            if s.status != "skipped":
                continue
            roots = [(e.model_name, closure[(s.unique_id, e.unique_id)]) for e in rs
                     if e.status == "error" and (s.unique_id, e.unique_id) in closure]
            for name, d in roots or [(None, None)]:
                want_skip[("JOB_" + inv, s.model_name, name)] = d
    got_down = {(r.process_step_id, r.failed_model, r.impacted_model): (r.depth, r.impacted_status)
                for r in jobs.downstream_impact(spark, root).collect()}
    got_skip = {(r.process_step_id, r.skipped_model, r.root_model): r.depth
                for r in jobs.skip_root_cause(spark, root).collect()}
    assert got_down == want_down
    assert got_skip == want_skip


@pytest.mark.parametrize("scale", SCALES)
def test_runtime_percentiles_within_rank_tolerance(spark, scale):
    root = data_dir(scale)
    groups = collections.defaultdict(list)
    for r in _results(spark, root):
        if r.status == "success" and r.execution_time is not None:
            groups[(r.unique_id.split(".")[1], r.model_name)].append(r.execution_time)
    got = {(r.project_name, r.model_name): r for r in jobs.model_runtime_percentiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        tol = max(1, math.floor(0.01 * n))
        row = got[key]
        assert row.runs == n
        for p, v in [(0.5, row.p50_seconds), (0.95, row.p95_seconds)]:
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rk - exact) <= tol for rk in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_single_record_and_nested_layouts(spark, scale):
    root = data_dir(scale)
    results = _results(spark, root)
    runs = {r.invocation_id: r for r in spark.read.parquet(os.path.join(root, "run_jobs.parquet")).collect()}
    single = {r.process_step_id: r for r in jobs.log_single_record(spark, root).collect()}
    nested = {r.process_step_id: r for r in jobs.log_nested_sources(spark, root).collect()}
    assert set(single) == {"JOB_" + i for i in runs} == set(nested)
    per_run = collections.defaultdict(list)
    for r in results:
        per_run[r.invocation_id].append(r)
    for inv in runs:
        rows = per_run.get(inv, [])
        entry = single["JOB_" + inv]
        assert entry.total_models == len(rows)
        order = sorted(rows, key=lambda r: (r.started_at is None, r.started_at or dt.datetime.min, r.model_name))
        assert [m.model_name for m in entry.models] == [r.model_name for r in order]
        started = {r.model_name: r for r in rows if r.started_at is not None}
        sources = nested["JOB_" + inv].sources
        assert set(sources) == set(started)
        for name, r in started.items():
            assert [sources[name][f"source_{i + 1}"].node_id for i in range(len(r.depends_on))] == list(r.depends_on)


@pytest.mark.parametrize("scale", SCALES)
def test_job_error_details_and_start_records(spark, scale):
    root = data_dir(scale)
    results = _results(spark, root)
    runs = {r.invocation_id: r for r in spark.read.parquet(os.path.join(root, "run_jobs.parquet")).collect()}
    want = collections.Counter(r.invocation_id for r in results
                               if r.status == "error" and runs.get(r.invocation_id) and runs[r.invocation_id].ended_at)
    got = {r.process_step_id: r for r in jobs.job_error_details(spark, root).collect()}
    assert {k: v.error_count for k, v in got.items()} == {"JOB_" + k: v for k, v in want.items()}
    for row in got.values():
        assert len(row.errors) == row.error_count
    starts = jobs.log_job_start(spark, root).collect()
    assert len(starts) == len(runs)
    for s in starts:
        assert [e.step_type for e in s.timeline] == ["JOB_START"]
        assert s.timeline[0].content["invocation_id"] == s.process_step_id[len("JOB_"):]


def test_csv_ingest_round_trip_and_failfast(spark):
    base = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up orders with a leading blank, NULLs, an embedded quote, comma and line break, and accents.
    rows = [(1, 7, dt.date(2025, 1, 2), " shipped"), (2, None, None, None), (3, 8, dt.date(2025, 3, 4), 'a,"b"\nc'),
            (4, 9, dt.date(2025, 5, 6), "Ünïcode")]
    src = spark.createDataFrame(rows, schemas.SHOP_ORDERS_CSV).select(
        "id", "user_id", F.date_format("order_date", "yyyy-MM-dd").alias("order_date"), "status")
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    src.coalesce(1).write.options(**opts).csv(f"{base}/good")
    load = dt.datetime(2027, 1, 10, 6, 0, 0)
    got = ingest_csv(spark, f"{base}/good", schemas.SHOP_ORDERS_CSV, f"{base}/raw", load).collect()
    assert sorted((r.id, r.user_id, r.order_date, r.status) for r in got) == sorted(rows, key=lambda r: r[0])
    assert {r._etl_loaded_at for r in got} == {load}
    # A made-up file with a deliberately unparseable id on its second data line.
    bad = f"{base}/bad"
    os.makedirs(bad)
    with open(f"{bad}/part.csv", "w") as fh:
        fh.write("id,user_id,order_date,status\n1,2,2025-01-01,placed\nx,2,2025-01-01,placed\n")
    with pytest.raises(Exception):
        ingest_csv(spark, bad, schemas.SHOP_ORDERS_CSV, f"{base}/raw", load, load_id="bad").collect()
    assert not os.path.exists(f"{base}/raw/load=bad/_SUCCESS")


def _split(spark, root, cut):
    from millrace.functions.columns import project_of

    facts = jobs.run_facts(spark, root)
    res = facts.results.withColumn("project_name", project_of("unique_id"))
    early = F.col("started_at") < F.lit(cut).cast("timestamp_ntz")
    return facts, res.where(early), res.where(~early & F.col("started_at").isNotNull())


def test_runtime_forecast_beats_project_mean_on_later_runs(spark):
    from millrace.plans import run_analytics

    cut = dt.datetime(2026, 11, 15)
    facts, train, test = _split(spark, data_dir("sf0.01"), cut)
    forecast = run_analytics.model_runtime_forecast(facts, before=cut)
    setup = facts.jobs.select("invocation_id", "warehouse", "threads")
    later = test.where((F.col("status") == "success") & F.col("execution_time").isNotNull()).join(setup, "invocation_id")
    baseline = train.where(F.col("status") == "success").groupBy("project_name").agg(F.avg("execution_time").alias("m"))
    scored = later.join(forecast, ["project_name", "model_name", "warehouse", "threads"]).join(baseline, "project_name")
    r = scored.agg(F.avg(F.abs(F.col("execution_time") - F.col("forecast_seconds"))).alias("mae"),
                   F.avg(F.abs(F.col("execution_time") - F.col("m"))).alias("base"), F.count(F.lit(1)).alias("n")).first()
    assert r.n > 100 and r.mae < r.base


def test_failure_risk_is_calibrated_on_later_runs(spark):
    from millrace.plans import run_analytics

    cut = dt.datetime(2026, 11, 15)
    facts, train, test = _split(spark, data_dir("sf0.01"), cut)
    risk = run_analytics.run_failure_risk(facts, before=cut)
    y = (F.col("status") == "error").cast("double")
    later = test.where(F.col("status").isin("success", "error")).withColumn("y", y)
    base = train.where(F.col("status").isin("success", "error")).groupBy("project_name").agg(F.avg(y).alias("p0"))
    scored = later.join(risk, ["project_name", "model_name"], "left").join(base, "project_name", "left")
    r = scored.agg(F.avg(F.pow(F.col("y") - F.coalesce("risk_score", "p0"), 2)).alias("brier"),
                   F.avg(F.pow(F.col("y") - F.col("p0"), 2)).alias("base"), F.avg("y").alias("rate"),
                   F.avg(F.coalesce("risk_score", "p0")).alias("mean_score")).first()
    assert r.brier <= r.base * 1.02
    assert abs(r.mean_score - r.rate) < 0.03
    seeds = risk.where(F.col("materialization") == "seed").agg(F.max("risk_score")).first()[0]
    others = risk.where(F.col("materialization") != "seed").agg(F.avg("risk_score")).first()[0]
    assert seeds is None or seeds < others


@pytest.mark.parametrize("scale", SCALES)
def test_stored_log_counts_objects(spark, scale):
    log = jobs.build_log(spark, data_dir(scale))
    bad_jobs = log.where("record_type = 'JOB' AND execution_status_name <> 'RUNNING' AND "
                         "destination_data_cnt_obj.total_models <> total_models").count()
    bad_models = log.where("record_type = 'MODEL' AND execution_status_name = 'SUCCESS' AND "
                           "NOT (destination_data_cnt_obj.rows_in_destination <=> row_count)").count()
    running = log.where("execution_status_name = 'RUNNING' AND destination_data_cnt_obj IS NOT NULL").count()
    assert (bad_jobs, bad_models, running) == (0, 0, 0)
    dup = log.groupBy("process_step_id", "record_type", "model_name").count().where("count > 1").count()
    assert dup == 0


@pytest.mark.parametrize("scale", SCALES)
def test_salted_customer_join_equals_plain_join(spark, scale):
    from millrace.operators.skew import hot_keys, skew_aware_join
    from millrace.plans import shop
    from millrace.sources.catalog import Tables

    t = Tables(spark, data_dir(scale))
    orders = shop.stg_orders(t.shop_orders)
    tiers = t.tier_history.select(F.col("customer_id").alias("_tid"), "tier")
    hot = hot_keys(orders, "customer_id", rows_per_task=50).collect()
    assert any(r._hot_key == 1 and r._salts > 1 for r in hot)
    for how in ["left", "left_anti"]:
        plain = orders.join(tiers, F.col("customer_id") == F.col("_tid"), how)
        salted = skew_aware_join(orders, tiers, "customer_id", "_tid", how, rows_per_task=50)
        assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.collect()))
