"""Hand-built inputs for the rules the samples rarely exercise."""

import datetime as dt
import os
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace import jobs, schemas
from millrace.config import table_dir, work_dir
from millrace.functions.columns import (
    cents_to_dollars, clean_error_message, execution_type, whole_seconds_between,
)
from millrace.operators import quality
from millrace.operators.graph import transitive_closure
from millrace.operators.history import snapshot_scd2
from millrace.operators.keyed import latest_per_key, merge_upsert
from millrace.plans import reports, runlog, shop
from millrace.sources import sinks
from tests.conftest import data_dir

T0 = dt.datetime(2026, 7, 1, 0, 0, 0)


def _orders(spark, rows):
    return spark.createDataFrame(rows, schemas.SHOP_ORDERS)


def test_dim_customers_without_orders_and_null_order_id(spark):
    # Made-up customers: a repeated row, a NULL id, and a customer without orders.
    customers = spark.createDataFrame(
        [(1, "Ann", "A."), (2, "Bo", "B."), (None, "Cy", "C."), (1, "Ann", "A.")], schemas.SHOP_CUSTOMERS)
    orders = _orders(spark, [
        (10, 1, dt.date(2025, 1, 2), "placed", T0),
        (None, 1, dt.date(2024, 12, 31), "placed", T0),
        (11, 3, dt.date(2025, 5, 5), "shipped", T0),
        (12, None, dt.date(2025, 6, 6), "completed", T0),
    ])
    out = shop.dim_customers(shop.stg_customers(customers), shop.stg_orders(orders)).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.customer_id, []).append(r)
    assert len(out) == 4
    ann = by_id[1][0]
    assert (ann.first_order_date, ann.most_recent_order_date, ann.number_of_orders) == (
        dt.date(2024, 12, 31), dt.date(2025, 1, 2), 1)
    assert len(by_id[1]) == 2
    assert by_id[2][0].number_of_orders == 0 and by_id[2][0].first_order_date is None
    assert by_id[None][0].number_of_orders == 0


def test_cents_to_dollars(spark):
    df = spark.createDataFrame([(1999,), (-1999,), (1950,), (None,)], "c long")
    got = df.select(cents_to_dollars("c").alias("d"), cents_to_dollars("c", 0).alias("d0")).collect()
    assert [r.d for r in got] == [Decimal("19.99"), Decimal("-19.99"), Decimal("19.50"), None]
    assert got[2].d0 == Decimal("20")
    assert got[1].d0 == Decimal("-20")


def test_negative_payment_totals(spark):
    pay = spark.createDataFrame([(1, -1), (2, 0), (3, None), (None, -5), (None, 2)], "order_id long, amount long")
    got = {(r.order_id, r.total_amount) for r in quality.check_negative_total(pay, "order_id", "amount").collect()}
    assert got == {(1, -1), (None, -3)}


def test_execution_type_mapping(spark):
    rows = [(m, fr) for m in ["incremental", "table", "view", None, "ephemeral", "seed", "snapshot",
                              "materialized_view", "Table"] for fr in [True, False, None]]
    df = spark.createDataFrame(rows, "m string, fr boolean")
    got = {(r.m, r.fr): r.t for r in df.select("m", "fr", execution_type("m", "fr").alias("t")).collect()}
    assert got[("incremental", True)] == "TRUNCATE_FULL_LOAD"
    assert got[("incremental", False)] == "INCREMENTAL_LOAD"
    assert got[("incremental", None)] == "INCREMENTAL_LOAD"
    assert got[("table", False)] == "TRUNCATE_FULL_LOAD"
    assert got[("view", True)] == "VIEW_REFRESH" and got[(None, False)] == "VIEW_REFRESH"
    assert got[("ephemeral", False)] == "CTE_EPHEMERAL"
    for m in ["seed", "snapshot", "materialized_view", "Table"]:
        assert got[(m, True)] == "FULL_LOAD"


def _results(spark, rows):
    """Run results with the given (invocation_id, unique_id, status, depends_on,
    started_at, ended_at, message, query_id_end, row_count); other columns fixed."""
    full = []
    for inv, uid, status, deps, start, end, msg, qend, rc in rows:
        name = uid.split(".")[-1]
        full.append((inv, uid, name, name, "db", "sch", "table", status, deps, start, end,
                     1.005 if start else 0.0, msg, f"s-{name}" if start else None, qend, rc))
    return spark.createDataFrame(full, schemas.RUN_MODELS)


def _jobs(spark, rows):
    full = [(inv, "shop", "dev", "1.0", "run", False, "db", "sch", "wh", 4, start, end) for inv, start, end in rows]
    return spark.createDataFrame(full, schemas.RUN_JOBS)


def _histories(spark, session_rows=(), account_rows=()):
    s = spark.createDataFrame(list(session_rows), schemas.SESSION_HISTORY)
    a = spark.createDataFrame(list(account_rows), schemas.ACCOUNT_HISTORY)
    return s, a


def test_dependency_entries(spark):
    deps = ["source.p.raw.orders", "model.p.stg_orders", "seed.p.codes", "snapshot.p.snap", "test.p.t",
            "weird.p.x", "source.p", "model"]
    res = _results(spark, [("r1", "model.p.m", "success", deps, T0, T0, None, None, 1),
                           ("r1", "model.p.n", "success", [], T0, T0, None, None, 1)])
    got = {r.source_key: r for r in runlog.dependency_map(res).collect()}
    assert len(got) == len(deps)
    assert (got["source_1"].source_type, got["source_1"].source_name) == ("source", "raw.orders")
    assert (got["source_2"].source_type, got["source_2"].source_name) == ("ref", "stg_orders")
    assert (got["source_3"].source_type, got["source_4"].source_type) == ("seed", "snapshot")
    assert got["source_5"].source_type == "test"
    assert (got["source_6"].source_type, got["source_6"].source_name) == ("unknown_weird", "x")
    assert got["source_7"].source_name is None and got["source_8"].source_name is None


def test_query_metrics_prefers_session(spark):
    t1 = T0 + dt.timedelta(seconds=5)
    s, a = _histories(
        spark,
        [("q1", T0, 10, 1)],
        [("q1", t1, None, "wh", "S", 99, 9, 3, 2, 1, 0.1, 1, 1),
         ("q2", T0, None, "wh", "S", 5, 5, 1, 1, 1, 0.1, 1, 1),
         ("q2", t1, None, "wh", "S", 7, 7, 2, 2, 2, 0.1, 1, 1)])
    got = {r.query_id: r for r in runlog.query_metrics(s, a).collect()}
    assert (got["q1"].source, got["q1"].rows_produced, got["q1"].rows_updated) == ("session", 10, 0)
    assert (got["q2"].source, got["q2"].rows_produced) == ("account", 7)


def test_success_seconds_and_missing_history(spark):
    start = dt.datetime(2026, 7, 1, 0, 0, 0, 900000)
    end = dt.datetime(2026, 7, 1, 0, 0, 1, 100000)
    res = _results(spark, [("r1", "model.p.m", "success", [], start, end, None, "q-none", 7)])
    jobs_df = _jobs(spark, [("r1", T0, end)])
    s, a = _histories(spark)
    facts = runlog.RunFacts(jobs_df, res, s, a)
    row = runlog.log_model_success(facts).collect()[0]
    assert row.processing_time_sec == 1
    assert row.execution_status_name == "SUCCESS"
    assert (row.rows_produced, row.rows_inserted, row.rows_written_to_result) == (0, 0, 0)
    assert (row.last_step_number, row.last_step_type) == (2, "MODEL_COMPLETE")


def test_failure_message_cleaning(spark):
    # Made-up error text for the test: quotes, CR, LF and more than 500 characters.
    msg = 'Database Error\r\nrelation "x" can\'t be read ' + "y" * 600
    df = spark.createDataFrame([(msg,), (None,)], "m string")
    got = [r.c for r in df.select(clean_error_message("m").alias("c")).collect()]
    assert len(got[0]) == 500 and "\n" not in got[0] and "\r" not in got[0]
    assert got[0].startswith('Database Error relation "x" can\'t')
    assert got[1] == "Unknown error"


def test_run_summary_and_run_without_results(spark):
    res = _results(spark, [
        ("r1", "model.p.a", "success", [], T0, T0, None, None, 1),
        ("r1", "model.p.b", "error", [], T0, T0, "boom", None, None),
        ("r1", "model.p.c", "skipped", [], None, None, None, None, None),
        ("r1", "model.p.d", "warn", [], T0, T0, None, None, None),
    ])
    jobs_df = _jobs(spark, [("r1", T0, T0 + dt.timedelta(seconds=3)), ("r2", T0, T0 + dt.timedelta(seconds=1))])
    got = {r.invocation_id: r for r in runlog.run_result_summary(jobs_df, res).collect()}
    assert (got["r1"].total_models, got["r1"].successful_models, got["r1"].failed_models,
            got["r1"].skipped_models, got["r1"].job_status) == (4, 1, 1, 1, "FAILED")
    assert (got["r2"].total_models, got["r2"].job_status) == (0, "SUCCESS")
    s, a = _histories(spark)
    log = runlog.execution_log(runlog.RunFacts(jobs_df, res, s, a))
    jwm = {(r.process_step_id, r.model_name) for r in reports.job_with_models(log).collect()}
    assert ("JOB_r2", None) in jwm
    end = {r.process_step_id: r for r in runlog.log_job_end(runlog.RunFacts(jobs_df, res, s, a)).collect()}
    assert (end["JOB_r2"].execution_status_name, end["JOB_r2"].total_models, end["JOB_r2"].error_count) == (
        "SUCCESS", 0, None)
    assert end["JOB_r1"].error_count == 1


def test_latest_record_prefers_later_update(spark):
    rows = [("k", "MODEL", "m", "RUNNING", T0, None),
            ("k", "MODEL", "m", "SUCCESS", T0, T0 + dt.timedelta(seconds=1)),
            ("j", "JOB", None, "RUNNING", T0, None),
            ("j", "JOB", None, "FAILED", T0, T0)]
    df = spark.createDataFrame(rows, "process_step_id string, record_type string, model_name string, "
                                     "execution_status_name string, insert_tmstp timestamp_ntz, "
                                     "update_tmstp timestamp_ntz")
    got = {(r.process_step_id, r.model_name): r.execution_status_name
           for r in runlog.log_latest_record(df).collect()}
    assert got == {("k", "m"): "SUCCESS", ("j", None): "FAILED"}


def test_log_migrate_is_idempotent(spark):
    old = spark.createDataFrame([("JOB_a", "SUCCESS"), ("JOB_b", "RUNNING")],
                                "process_step_id string, execution_status_name string")
    once = runlog.log_migrate(old)
    twice = runlog.log_migrate(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.record_type for r in once.collect()} == {"JOB"}
    assert once.columns == runlog.LOG_COLUMNS


def test_migrated_log_can_be_advanced(spark):
    # Made-up log of an older layout that mixes MODEL records with records that have no type.
    old = spark.createDataFrame([("JOB_a", None, "x", "SUCCESS"), ("JOB_a", "MODEL", "m", "FAILED")],
                                "process_step_id string, record_type string, model_name string, execution_status_name string")
    batch = jobs.run_facts(spark, data_dir("sf0.001"))
    fresh = runlog.execution_log(batch).count()
    advanced = runlog.advance_log(runlog.log_migrate(old), batch)
    assert advanced.count() == fresh + 2
    kept = advanced.where("process_step_id = 'JOB_a'").collect()
    assert {(r.record_type, r.model_name, r.execution_status_name) for r in kept} == {
        ("JOB", None, "SUCCESS"), ("MODEL", "m", "FAILED")}


def test_stored_log_serves_reports_for_one_job_or_model(spark):
    root = data_dir("sf0.001")
    jobs.clustered_log_write(spark, root)
    whole = jobs.job_models(spark, root).collect()
    assert sorted(map(str, reports.job_models(jobs.stored_log(spark)).collect())) == sorted(map(str, whole))
    one = whole[0]
    of_job = reports.job_models(jobs.stored_log(spark, job=one.process_step_id)).collect()
    assert of_job == [r for r in whole if r.process_step_id == one.process_step_id]
    of_model = reports.job_models(jobs.stored_log(spark, model=one.model_name)).collect()
    assert len(of_model) == sum(r.model_name == one.model_name for r in whole)


def test_each_build_adds_a_version_to_the_same_table(spark):
    root, folder = data_dir("sf0.001"), table_dir(spark, "dim_customers")
    first = jobs.customer_mart_build(spark, root)
    before = sinks.latest_version_path(spark, folder)
    second = jobs.customer_mart_build(spark, root)
    after = sinks.latest_version_path(spark, folder)
    assert before < after
    assert first.count() == second.count() == sinks.read_latest(spark, folder).count()


def test_upsert_keeps_newest_version_and_is_idempotent(spark):
    target = shop.current_orders(shop.stg_orders(_orders(spark, [
        (1, 5, dt.date(2025, 1, 1), "shipped", T0 + dt.timedelta(days=2)),
        (2, 5, dt.date(2025, 1, 1), "placed", T0),
    ])))
    batch = shop.current_orders(shop.stg_orders(_orders(spark, [
        (1, 5, dt.date(2025, 1, 1), "placed", T0),  # late, older version
        (2, 5, dt.date(2025, 1, 1), "completed", T0 + dt.timedelta(days=3)),
        (3, 6, dt.date(2025, 2, 1), "placed", None),
        (None, 6, dt.date(2025, 2, 1), "placed", T0),
    ])))
    merged = merge_upsert(target, batch, ["order_id"], shop.ORDER_VERSION_ORDER)
    got = {r.order_id: r.order_status for r in merged.collect()}
    assert got == {1: "shipped", 2: "completed", 3: "placed"}
    again = merge_upsert(merged, batch, ["order_id"], shop.ORDER_VERSION_ORDER)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_winner_breaks_ties_with_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, 2, None), (1, 2, "a")], "k long, t long, s string")
    got = latest_per_key(df, ["k"], ["t", "s"]).collect()
    assert [(r.t, r.s) for r in got] == [(2, "a")]


def test_scd2_closes_and_opens_and_is_idempotent(spark):
    hist = spark.createDataFrame([
        (1, "gold", T0 - dt.timedelta(days=9), T0 - dt.timedelta(days=5)),
        (1, "silver", T0 - dt.timedelta(days=5), None),
        (2, "bronze", T0 - dt.timedelta(days=5), None),
        (3, "gold", T0 - dt.timedelta(days=5), None),
    ], schemas.TIER_HISTORY)
    extract = spark.createDataFrame([
        (1, "platinum", T0 - dt.timedelta(days=1)),
        (1, "Gold", T0 - dt.timedelta(days=2)),
        (2, "bronze", T0 - dt.timedelta(days=1)),
        (4, None, T0 - dt.timedelta(days=1)),
        (3, "silver", T0 + dt.timedelta(days=1)),  # after as_of: ignored
    ], schemas.CUSTOMER_TIERS)
    once = snapshot_scd2(hist, extract, "customer_id", "tier", "extracted_at", T0)
    rows = sorted(map(tuple, once.collect()), key=repr)
    assert (1, "silver", T0 - dt.timedelta(days=5), T0) in rows
    assert (1, "platinum", T0, None) in rows
    assert (2, "bronze", T0 - dt.timedelta(days=5), None) in rows
    assert (3, "gold", T0 - dt.timedelta(days=5), None) in rows
    assert (4, None, T0, None) in rows
    assert len(rows) == 6
    twice = snapshot_scd2(once, extract, "customer_id", "tier", "extracted_at", T0)
    assert sorted(map(tuple, twice.collect()), key=repr) == rows


def test_closure_of_diamond_and_cycle(spark):
    edges = spark.createDataFrame(
        [("d", "b"), ("d", "c"), ("b", "a"), ("c", "a"), ("a", "x"), ("x", "y"), ("y", "x")],
        "child string, parent string")
    got = {(r.node, r.ancestor): r.depth for r in transitive_closure(edges).collect()}
    assert got[("d", "a")] == 2 and got[("d", "x")] == 3 and got[("d", "y")] == 4
    assert got[("x", "x")] == 2 and got[("y", "y")] == 2
    assert ("a", "d") not in got
    assert len(got) == len(set(got))


def test_whole_seconds_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, 900000), dt.datetime(2026, 1, 1, 0, 0, 1, 100000))],
                               "s timestamp_ntz, e timestamp_ntz")
    assert df.select(whole_seconds_between("s", "e").alias("d")).first().d == 1


def test_freshness_limits(spark):
    newest = dt.datetime(2027, 1, 9, 23, 0, 0)
    orders = _orders(spark, [(1, 1, dt.date(2027, 1, 1), "placed", newest), (2, 1, dt.date(2027, 1, 1), "placed", None)])
    empty = _orders(spark, [(1, 1, dt.date(2027, 1, 1), "placed", None)])
    statuses = []
    for hours in [1, 6, 7, 12, 13]:
        out = quality.source_freshness(
            [("orders", orders, "_etl_loaded_at"), ("empty", empty, "_etl_loaded_at"), ("customers", orders, None)],
            newest + dt.timedelta(hours=hours)).collect()
        got = {r.source_table: r for r in out}
        statuses.append(got["orders"].status)
        assert got["empty"].status == "error" and got["empty"].max_loaded_at is None
        assert got["customers"].status == "skipped" and got["customers"].age_seconds is None
    assert statuses == ["pass", "pass", "warn", "warn", "error"]


def test_row_count_audit_counts(spark):
    schema = "order_id long, v string"
    before = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], schema)
    after = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], schema)
    r = quality.row_count_audit(before, after, ["order_id"]).first()
    assert (r.rows_before, r.rows_after, r.rows_inserted, r.rows_updated, r.rows_deleted) == (3, 3, 1, 1, 1)


def test_skew_aware_join_equals_plain_join(spark):
    from millrace.operators.skew import skew_aware_join

    big = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)] + [(None, -1)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (7, "d"), (None, "e")], "sk long, w string")
    for how in ["left", "inner", "left_semi", "left_anti"]:
        want = sorted(map(tuple, big.join(small, big.k == small.sk, how).collect()), key=repr)
        got = sorted(map(tuple, skew_aware_join(big, small, "k", "sk", how, rows_per_task=10).collect()), key=repr)
        assert got == want, how


def test_timeline_append_handles_missing_and_empty(spark):
    from millrace.functions.columns import timeline_append

    event = "struct<step_number:int,step_type:string>"
    df = spark.createDataFrame(
        [(None,), ([],), ([(1, "MODEL_START")],)], f"t array<{event}>")
    start = F.struct(F.lit(1).alias("step_number"), F.lit("MODEL_START").alias("step_type"))
    done = F.struct(F.lit(0).alias("step_number"), F.lit("MODEL_COMPLETE").alias("step_type"))
    got = [[(e.step_number, e.step_type) for e in r.t]
           for r in df.select(timeline_append("t", start, done).alias("t")).collect()]
    assert got == [[(1, "MODEL_START"), (2, "MODEL_COMPLETE")]] * 3


def test_table_write_counts_rows_while_writing(spark):
    from millrace.config import work_dir
    from millrace.sources.sinks import materialize_table_counted, read_latest

    df = spark.range(0, 1234).withColumn("v", F.col("id") % 7)
    path = work_dir(spark, "counted")
    stored, n = materialize_table_counted(df, path)
    assert n == 1234 and stored.count() == 1234
    again, _ = materialize_table_counted(df.where("v = 0"), path)
    assert read_latest(spark, path).count() == again.count() == 177


def test_scale_conf_bounds():
    from millrace.config import scale_conf

    small = scale_conf(10 * 1024 ** 2, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = scale_conf(100 * 1024 ** 4, 8000)
    assert huge["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))


def test_merge_upsert_compares_versions_with_nulls_lowest(spark):
    schema = "k long, t timestamp_ntz, s string"
    target = spark.createDataFrame([(1, None, "a"), (2, T0, "b"), (None, T0, "n"), (4, T0, "d")], schema)
    batch = spark.createDataFrame([(1, T0, "x"), (2, None, "y"), (None, T0 + dt.timedelta(1), "m"),
                                   (3, None, "z"), (4, T0, "c"), (4, T0, "e")], schema)
    got = {r.k: r.s for r in merge_upsert(target, batch, ["k"], ["t", "s"]).collect()}
    assert got == {1: "x", 2: "b", None: "m", 3: "z", 4: "e"}


def test_undeclared_source_is_an_error(spark):
    import pytest

    from millrace.sources.catalog import source_scan

    with pytest.raises(KeyError):
        source_scan(spark, "/nonexistent", "shop", "payments")


def test_every_hot_key_is_split_and_null_keys_are_spread(spark):
    from millrace.operators.skew import hot_keys, skew_aware_join

    big = spark.sql("SELECT CASE WHEN id % 3 = 0 THEN 1 WHEN id % 3 = 1 THEN NULL ELSE id END k, id v FROM range(3000)")
    assert [r[0] for r in hot_keys(big, "k").collect()] == [1]
    small = spark.createDataFrame([(1, "a"), (2, "b")], "sk long, s string")
    got = skew_aware_join(big, small, "k", "sk").select("k", "v", "s")
    want = big.join(small, big.k == small.sk, "left").select("k", "v", "s")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_dependency_count_is_not_clipped(spark):
    from types import SimpleNamespace

    from millrace.plans.run_analytics import run_failure_risk

    results = spark.createDataFrame(
        [("r", "model.p.m", "m", T0, "success", "table", [f"model.p.{i}" for i in range(12)])],
        "invocation_id string, unique_id string, model_name string, started_at timestamp_ntz, status string, "
        "materialization string, depends_on array<string>")
    assert run_failure_risk(SimpleNamespace(results=results)).first().dependency_count == 12


def test_unique_check_can_take_nulls_for_equal(spark):
    from millrace.operators.quality import check_unique

    rows = spark.createDataFrame([("run", None), ("run", None), ("run", "m")], "job string, model string")
    assert check_unique(rows, ["job", "model"]).count() == 0
    assert check_unique(rows, ["job", "model"], nulls_equal=True).first().n_records == 2


def test_csv_keeps_empty_strings_and_a_failed_load_can_be_repeated(spark, tmp_path):
    from millrace.sources.csv_ingest import ingest_csv

    schema = "id long, status string, day date"
    kind = spark.createDataFrame([], schema).schema
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    good.write_text('id,status,day\n1,"",2026-01-02\n2,,2026-01-03\n')
    table = str(tmp_path / "raw")
    for line in ("1,a", "1,a,2026-01-02,x", "1,a,someday"):  # deliberately malformed
        bad.write_text(f"id,status,day\n{line}\n")
        with pytest.raises(Exception):
            ingest_csv(spark, str(bad), kind, table, T0, load_id="one")
    rows = ingest_csv(spark, str(good), kind, table, T0, load_id="one").orderBy("id").collect()
    assert [(r.id, r.status, r._etl_loaded_at) for r in rows] == [(1, "", T0), (2, None, T0)]
    with pytest.raises(Exception):
        ingest_csv(spark, str(good), kind, table, T0, load_id="one")


def test_times_do_not_depend_on_the_machine_or_session_zone():
    code = """
import datetime as dt
from pyspark.sql import SparkSession
from millrace.config import checkpoint_root
from millrace.functions.columns import wall_time, whole_seconds_between
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "America/New_York").getOrCreate())
row = spark.range(1).select(
    wall_time(dt.datetime(2026, 3, 8, 6)).cast("string"),
    whole_seconds_between(wall_time(dt.datetime(2026, 3, 8, 1, 59, 59)), wall_time(dt.datetime(2026, 3, 8, 2, 30)))).first()
checkpoint_root(spark)
spark.range(3).checkpoint()
print("RESULT", *row)
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": root},
                          capture_output=True, text=True, timeout=120)
    assert "RESULT 2026-03-08 06:00:00 1801" in done.stdout, done.stderr[-2000:]


def test_csv_files_are_split_only_where_records_are_lines(spark, tmp_path):
    from millrace.sources.csv_ingest import read_csv_strict, splits_at_lines

    texts = {
        "lines": 'id,s\n1,"a, ""b"""\n2,c\n', "breaks": 'id,s\n1,"a\nb"\n2,c\n', "pairs": 'id,s\n1,"a""\n""b"\n2,c\n',
        "returns": 'id,s\r\n1,a\r\n2,c\r\n', "inner": 'id,s\n1,"a\rb"\n2,c\n',
    }
    want = {"lines": 'a, "b"', "breaks": "a\nb", "pairs": 'a"\n"b', "returns": "a", "inner": "a\rb"}
    kind = schemas.T.StructType([schemas.T.StructField("id", schemas.T.LongType()), schemas.T.StructField("s", schemas.T.StringType())])
    for name, text in texts.items():
        path = tmp_path / f"{name}.csv"
        path.write_bytes(text.encode())
        assert splits_at_lines(spark, str(path)) == (name == "lines")
        assert sorted(map(tuple, read_csv_strict(spark, str(path), kind).collect())) == [(1, want[name]), (2, "c")]


def test_a_session_removes_only_its_own_older_versions(spark):
    folder = work_dir(spark, "versions")
    spark.range(1).write.parquet(f"{folder}/v=00000001")  # as another session left it
    paths = [sinks.write_version(spark.range(n), folder) for n in range(2, 6)]
    assert [spark.read.parquet(x).count() for x in (f"{folder}/v=00000001", *paths[2:])] == [1, 4, 5]
    assert not any(os.path.exists(x) for x in paths[:2])
    assert sinks.superseded_versions(spark, folder) == [f"{folder}/v=00000001", paths[2]]


def test_failure_risk_of_a_model_with_one_run_stays_near_the_common_rate(spark):
    from types import SimpleNamespace

    from millrace.plans.run_analytics import run_failure_risk

    # Made-up results: one model with many runs and few errors, another with one good run and more dependencies.
    rows = [(f"r{i}", "model.p.old", "old", "table", "error" if i % 50 == 0 else "success", ["a"], T0) for i in range(400)]
    rows.append(("r1", "model.p.new", "new", "table", "success", ["a"] * 12, T0))
    results = spark.createDataFrame(rows, "invocation_id string, unique_id string, model_name string, materialization string, status string, depends_on array<string>, started_at timestamp_ntz")
    risk = {r.model_name: r.risk_score for r in run_failure_risk(SimpleNamespace(results=results)).collect()}
    assert abs(risk["new"] - 0.02) < 0.001 and abs(risk["old"] - 0.02) < 0.001
