"""Running a whole project: every model after the models it reads, and a record of the run.

A model is a function of the relations it reads.  Views and tables are published
under the model's own name; an ephemeral model is only a part of those that read it.
When a model fails, the ones that read it are skipped and all others still run.
The outcome is kept as run facts, from which the execution log is built like that
of any other run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.config import table_dir
from millrace.plans import runlog, shop
from millrace.sources import sinks


@dataclass(frozen=True)
class Model:
    """One model: how it is stored (``view``, ``table`` or ``ephemeral``), what it reads, and how it is built.

    ``build`` takes the relations named in ``reads``, in that order.  A name that is
    no model's is a source.
    """

    name: str
    materialization: str
    reads: Sequence[str]
    build: Callable[..., DataFrame]


SHOP_PROJECT = [
    Model("stg_customers", "view", ["shop_customers"], shop.stg_customers),
    Model("stg_orders", "view", ["shop_orders"], shop.stg_orders),
    Model("stg_payments", "view", ["shop_payments"], shop.stg_payments),
    Model("customer_orders", "ephemeral", ["stg_orders"], shop.customer_orders),
    Model("dim_customers", "table", ["stg_customers", "customer_orders"], shop.with_customer_orders),
    Model("current_orders", "ephemeral", ["stg_orders"], shop.current_orders),
    Model("fct_orders", "table", ["current_orders", "stg_payments"], shop.fct_orders),
    Model("customer_metrics", "table", ["fct_orders"], shop.customer_metrics),
]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _publish(spark: SparkSession, model: Model, rows: DataFrame) -> tuple[DataFrame, int]:
    """Store a view or a table under the model's name; return it and its number of rows."""
    if model.materialization == "view":
        view = sinks.materialize_view(rows, model.name)
        return view, view.count()
    stored, count = sinks.materialize_table_counted(rows, table_dir(spark, model.name))
    return sinks.materialize_view(stored, model.name), count


def run_project(spark: SparkSession, name: str, sources: dict[str, DataFrame], models: Sequence[Model]) -> tuple[str, runlog.RunFacts]:
    """Build all ``models`` and return the run's id and facts.

    A new version of a table is written beside the old one and published whole, and
    its name leads to the new version from then on.  ``depends_on`` of a result names
    what the model reads, through ephemeral models to what is stored.
    """
    run_id, by_name, started = uuid.uuid4().hex, {m.name: m for m in models}, _now()
    published, failed, results = dict(sources), set(), []

    def is_part(read: str) -> bool:
        return read in by_name and by_name[read].materialization == "ephemeral"

    def relation(read: str) -> DataFrame:
        return by_name[read].build(*map(relation, by_name[read].reads)) if is_part(read) else published[read]

    def stored(reads: Sequence[str]) -> list[str]:
        return list(dict.fromkeys(x for read in reads for x in (stored(by_name[read].reads) if is_part(read) else [read])))

    order = TopologicalSorter({m.name: [r for r in m.reads if r in by_name] for m in models}).static_order()
    for model in (by_name[x] for x in order if not is_part(x)):
        reads, begun, ended, status, message, count = stored(model.reads), None, None, "skipped", None, None
        if failed & set(reads):
            failed.add(model.name)
        else:
            begun, status = _now(), "success"
            try:
                published[model.name], count = _publish(spark, model, model.build(*map(relation, model.reads)))
            except Exception as error:  # a model's failure is a result of the run, not its end
                failed.add(model.name)
                status, message = "error", str(error)
            ended = _now()
        results.append({
            "invocation_id": run_id, "unique_id": f"model.{name}.{model.name}", "model_name": model.name, "identifier": model.name,
            "database": "spark", "schema": name, "materialization": model.materialization, "status": status,
            "depends_on": [f"{'model' if x in by_name else 'source'}.{name}.{x}" for x in reads], "started_at": begun, "ended_at": ended,
            "execution_time": (ended - begun).total_seconds() if begun else 0.0, "message": message, "row_count": count})
    job = {
        "invocation_id": run_id, "project_name": name, "target_name": "spark", "tool_version": spark.version, "which": "build",
        "full_refresh": True, "target_database": "spark", "target_schema": name, "threads": 1, "started_at": started, "ended_at": _now()}

    def table(rows: list[dict], schema) -> DataFrame:
        return spark.createDataFrame([tuple(row.get(x) for x in schema.names) for row in rows], schema)

    return run_id, runlog.RunFacts.of(
        table([job], schemas.RUN_JOBS), table(results, schemas.RUN_MODELS), table([], schemas.SESSION_HISTORY), table([], schemas.ACCOUNT_HISTORY))


def run_records(log: DataFrame, run_id: str) -> DataFrame:
    """The records of one run, with what each model's relation is and holds."""
    return runlog.select_records(log, f"JOB_{run_id}").select(
        "process_step_id", "record_type", "model_name", "destination_obj.materialization", "execution_status_name", "execution_completed_ind",
        "execution_start_tmstp", "execution_end_tmstp", "row_count", "total_models", "successful_models", "failed_models")
