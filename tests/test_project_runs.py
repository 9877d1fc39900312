"""Whole project runs, their graphs and the log's own tests. Runs and failures are made up for the tests."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from millrace import jobs, schemas
from millrace.config import table_dir
from millrace.operators.ordered import previous_value
from millrace.operators.paths import heaviest_path
from millrace.plans import lineage, project, runlog
from millrace.plans.log_tests import log_data_tests
from millrace.sources import sinks
from tests.conftest import data_dir

T0 = dt.datetime(2026, 9, 1, 12)


def all_paths(nodes: dict[str, tuple[int, list[str]]]) -> dict[tuple, int]:
    """Every path of a small graph, by trying all of its orders."""
    return {
        path: sum(nodes[x][0] for x in path)
        for n in range(1, len(nodes) + 1)
        for path in itertools.permutations(nodes, n)
        if all(a in nodes[b][1] for a, b in zip(path, path[1:], strict=False))
    }


GRAPHS = [
    {"a": (5, []), "b": (1, ["a", "gone"]), "c": (9, []), "d": (2, ["b", "c"]), "e": (0, ["d", "a"])},
    {"a": (0, ["b"]), "b": (0, []), "c": (0, ["a", "b"])},
    {"e": (3, ["d", "d"]), "d": (3, ["c"]), "c": (3, ["b", "a"]), "b": (2, []), "a": (2, [])},
]


@pytest.mark.parametrize("graph", GRAPHS)
def test_heaviest_path(graph):
    total, path = heaviest_path([{"id": k, "name": k, "weight": w, "parents": p} for k, (w, p) in graph.items()])
    paths = all_paths(graph)
    assert total == max(paths.values()) == paths[tuple(path)]


def test_heaviest_path_of_odd_graphs():
    node = {"id": "a", "name": "a", "weight": 4, "parents": None}
    assert heaviest_path([]) == (0, [])
    assert heaviest_path([node]) == (4, ["a"])
    assert heaviest_path([{**node, "parents": ["a"]}]) is None
    assert heaviest_path([{**node, "parents": ["b"]}, {**node, "id": "b", "parents": ["a"]}, {**node, "id": "c"}]) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_critical_path_of_every_run(spark, scale):
    facts = jobs.run_facts(spark, data_dir(scale))
    span = lambda r: max(0, (r.ended_at - r.started_at) // dt.timedelta(milliseconds=1))
    timed, want = {}, {}
    for r in facts.results.collect():
        if r.started_at and r.ended_at:
            timed.setdefault(r.invocation_id, {})[r.unique_id] = r
    for job in facts.jobs.where("ended_at IS NOT NULL").collect():
        nodes, memo = timed.get(job.invocation_id, {}), {}

        def longest(i):
            if i not in memo:
                memo[i] = span(nodes[i]) + max([longest(p) for p in nodes[i].depends_on or [] if p in nodes], default=0)
            return memo[i]

        want[f"JOB_{job.invocation_id}"] = (job.threads, span(job), sum(map(span, nodes.values())), max(map(longest, nodes), default=0))
    got = jobs.run_critical_path(spark, data_dir(scale)).collect()
    assert {r.process_step_id: (r.threads, r.run_ms, r.busy_ms, r.critical_path_ms) for r in got} == want
    for r in got:
        runtimes = {x.model_name: span(x) for x in timed.get(r.process_step_id[4:], {}).values()}
        assert sum(runtimes[x] for x in r.critical_path) == r.critical_path_ms


def test_critical_path_of_a_circle_and_of_nothing(spark):
    def run(i):
        return {"invocation_id": i, "threads": 4, "started_at": T0, "ended_at": T0 + dt.timedelta(seconds=9)}

    def model(run_id, name, parents):
        return {"invocation_id": run_id, "unique_id": name, "model_name": name, "depends_on": parents, "started_at": T0, "ended_at": T0 + dt.timedelta(seconds=1)}

    def table(rows, schema):
        return spark.createDataFrame([tuple(r.get(x) for x in schema.names) for r in rows], schema)

    results = table([model("r", "a", ["b"]), model("r", "b", ["a"])], schemas.RUN_MODELS)
    got = lineage.run_critical_path(table([run("r"), run("s")], schemas.RUN_JOBS), results)
    assert sorted(map(tuple, got.collect())) == [("JOB_r", 4, 9000, 2000, None, None), ("JOB_s", 4, 9000, 0, 0, [])]


def test_previous_value_across_chunks(spark):
    rows = [(g, i * i % 97, i) for g in ("a", None) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = previous_value(df, ["g"], ["o", "v"], "v", F.floor(F.col("o") / 10), "before").collect()
    for g in ("a", None):
        own = sorted((r.o, r.v, r.before) for r in got if r.g == g)
        assert [x[2] for x in own] == [None, *(x[1] for x in own[:-1])]
        assert len(own) == 60


def test_shop_project_is_built_published_and_logged(spark):
    root = data_dir("odd")
    before = None if jobs.log_table(spark).read() is None else jobs.log_table(spark).read().count()
    got = jobs.shop_project_build(spark, root).collect()
    models = {r.model_name: r for r in got if r.record_type == "MODEL"}
    job = next(r for r in got if r.record_type == "JOB")
    assert len(got) == 7 and {r.execution_status_name for r in got} == {"SUCCESS"} and {r.execution_completed_ind for r in got} == {"Y"}
    assert {k: r.materialization for k, r in models.items()} == {
        "stg_customers": "view", "stg_orders": "view", "stg_payments": "view", "dim_customers": "table", "fct_orders": "table", "customer_metrics": "table"}
    assert (job.total_models, job.successful_models, job.failed_models, job.row_count) == (6, 6, 0, sum(r.row_count for r in models.values()))
    counts = {r.model_name: r.row_count for r in jobs.model_row_counts(spark, root).collect()}
    assert {k: r.row_count for k, r in models.items()} == {k: counts[k] for k in models}
    for model, reads in {"dim_customers": ["stg_customers", "stg_orders"], "fct_orders": ["stg_orders", "stg_payments"], "customer_metrics": ["fct_orders"]}.items():
        assert all(models[x].execution_end_tmstp <= models[model].execution_start_tmstp for x in reads)
    assert job.execution_start_tmstp <= min(r.execution_start_tmstp for r in models.values())
    assert job.execution_end_tmstp >= max(r.execution_end_tmstp for r in models.values())
    assert sorted(map(str, spark.table("dim_customers").collect())) == sorted(map(str, jobs.dim_customers_job(spark, root).collect()))
    assert not spark.catalog.tableExists("customer_orders")
    version = sinks.latest_version_path(spark, table_dir(spark, "fct_orders"))
    jobs.shop_project_build(spark, root)
    assert sinks.latest_version_path(spark, table_dir(spark, "fct_orders")) > version
    assert jobs.log_table(spark).read().count() == (before or 0) + 14


def test_models_below_a_failure_are_skipped(spark):
    def fail(*_):
        raise RuntimeError("made-up failure")

    def same(df, *_):
        return df

    models = [
        project.Model("last", "table", ["part"], same), project.Model("part", "ephemeral", ["bad"], same), project.Model("bad", "table", ["good"], fail),
        project.Model("good", "view", ["raw"], same), project.Model("aside", "table", ["good", "raw"], same), project.Model("after_last", "view", ["last", "raw"], same),
    ]
    run_id, facts = project.run_project(spark, "demo", {"raw": spark.range(3)}, models)
    results = {r.model_name: r for r in facts.results.collect()}
    assert {k: r.status for k, r in results.items()} == {"good": "success", "bad": "error", "aside": "success", "last": "skipped", "after_last": "skipped"}
    assert results["last"].depends_on == ["model.demo.bad"] and results["good"].depends_on == ["source.demo.raw"]
    got = {r.model_name: r for r in project.run_records(runlog.execution_log(facts), run_id).collect()}
    assert {k: r.execution_status_name for k, r in got.items()} == {None: "FAILED", "good": "SUCCESS", "bad": "FAILED", "aside": "SUCCESS"}
    assert (got[None].failed_models, got[None].total_models, got["aside"].row_count) == (1, 5, 3)


def test_log_data_tests_find_planted_faults(spark):
    later = T0 + dt.timedelta(seconds=5)
    rows = [
        ("1", "JOB", None, "SUCCESS", "Y", T0, later), ("1", "JOB", None, "SUCCESS", "Y", T0, later),
        ("1", "MODEL", "open", "RUNNING", "N", T0, None), ("1", "MODEL", "m", "SUCCESS", "Y", T0, None),
        ("2", "MODEL", "orphan", "SUCCESS", "Y", later, T0), ("2", "MODEL", "other", "SUCCESS", "Y", T0, T0),
        ("3", "JOB", None, "RUNNING", "N", T0, None), ("3", "MODEL", "open", "RUNNING", "N", T0, None),
    ]
    log = spark.createDataFrame(
        rows, "process_step_id string, record_type string, model_name string, execution_status_name string, execution_completed_ind string, "
        "execution_start_tmstp timestamp_ntz, execution_end_tmstp timestamp_ntz")
    got = {r.test_name: (r.failures, r.status) for r in log_data_tests(log).collect()}
    assert got == {
        "log_key_unique": (1, "fail"), "log_model_has_job": (2, "fail"), "log_closed_job_has_no_open_model": (1, "fail"),
        "log_completed_has_end": (1, "fail"), "log_end_not_before_start": (1, "fail")}
    assert {r.status for r in log_data_tests(log.where("process_step_id = '3'")).collect()} == {"pass"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exported_documents_hold_every_event(spark, scale):
    root = data_dir(scale)
    log = runlog.execution_log(jobs.run_facts(spark, root))
    got = jobs.log_json_export(spark, root)
    names = ["process_step_id", "model_name", "step_number", "timestamp", "level", "step_type", "title", "query_id"]
    models = got.where("record_type = 'MODEL'").select(*names).collect()
    assert sorted(map(str, models)) == sorted(map(str, jobs.model_timeline(spark, root).select(*names).collect()))
    records = {(r.process_step_id, r.model_name): r for r in log.collect()}
    for r in got.collect():
        record = records[r.process_step_id, r.model_name]
        assert r.error_message == (record.error_message if r.step_type == "MODEL_FAILED" else None)
        counters = (record.row_count, *(record[c] for c in runlog.COUNTERS))
        assert (r.metrics and tuple(r.metrics)) == (counters if r.step_type == "MODEL_COMPLETE" else None)
        assert (r.title == "Job Completed") == (r.record_type == "JOB" and r.step_number == 2)


def test_quality_gate_tables_hold_every_row_once(spark):
    root = data_dir("odd")
    both = jobs.orders_quality_gate(spark, root)
    clean, rejected = (sinks.read_latest(spark, table_dir(spark, x)) for x in ("orders_clean", "orders_quarantine"))
    orders = spark.read.parquet(os.path.join(root, "shop_orders.parquet")).count()
    assert both.count() == clean.count() + rejected.count() == orders
    failures = {r.test_name: r.failures for r in jobs.shop_data_tests(spark, root).collect()}
    found = {r[0]: r[1] for r in rejected.select(F.explode("failed_tests").alias("t")).groupBy("t").count().collect()}
    assert found and found == {k: failures[k] for k in found}

