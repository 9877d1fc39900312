"""Ordered reports come back in their stated order (row sets are checked elsewhere)."""

import datetime as dt

import pytest

from millrace import jobs
from tests.conftest import data_dir

LOW = dt.datetime.min
HIGH = dt.datetime.max


def _asc(v, nulls_first=True):
    """Sort key for one ascending value with NULLs first or last."""
    return (0 if nulls_first else 1, v) if v is None else (1 if nulls_first else 0, v)


class _Desc:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def _num(key):
    return int(key.split("_")[-1])


ORDERS = {
    "job_records": lambda r: (r.process_step_id, _Desc(r.record_type), _asc(r.execution_start_tmstp),
                              _asc(r.model_name)),
    "job_records_job_first": lambda r: (r.process_step_id, 0 if r.record_type == "JOB" else 1,
                                        _asc(r.execution_start_tmstp), _asc(r.model_name)),
    "job_models": lambda r: (r.process_step_id, _asc(r.execution_start_tmstp), _asc(r.model_name)),
    "failed_models": lambda r: (_Desc(r.execution_start_tmstp), r.process_step_id, r.model_name),
    "job_with_models": lambda r: (r.process_step_id, _asc(r.model_start), _asc(r.model_name)),
    "model_dependencies": lambda r: (r.process_step_id, r.model_name, _num(r.source_key)),
    "dependency_type_counts": lambda r: (r.process_step_id, _Desc(r.dependency_count), r.source_type),
    "distinct_sources": lambda r: (r.process_step_id, _asc(r.source_type), _asc(r.source_name), _asc(r.node_id)),
    "model_timeline": lambda r: (r.process_step_id, r.model_name, r.step_number),
    "job_durations": lambda r: (_Desc(r.execution_start_tmstp), r.process_step_id),
    "recent_queries": lambda r: (_Desc(r.start_time), r.query_id, _Desc(r.end_time)),
    "storage_usage": lambda r: (_Desc(r.usage_date), r.database_name),
    "credit_usage": lambda r: (_Desc(r.start_time), r.warehouse_name),
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_report_order(spark, name):
    job = getattr(jobs, name)
    rows = job(spark, data_dir("sf0.001")).collect()
    assert len(rows) > 1
    keys = [ORDERS[name](r) for r in rows]
    assert all(not (b < a) for a, b in zip(keys, keys[1:]))


def test_single_record_models_follow_list_order(spark):
    rows = jobs.single_record_models(spark, data_dir("sf0.001")).collect()
    keys = [(r.process_step_id, r.start_time is None, r.start_time or LOW, r.model_name) for r in rows]
    assert keys == sorted(keys)


def test_source_keys_in_numeric_order(spark):
    for r in jobs.source_counts(spark, data_dir("sf0.001")).collect():
        assert [_num(k) for k in r.source_keys] == sorted(_num(k) for k in r.source_keys)
        assert r.source_count == len(r.source_keys)
