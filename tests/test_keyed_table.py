"""Merges by touched buckets. All rows are made up for the tests."""

import os

import pytest

from millrace.config import work_dir
from millrace.sources.keyed_table import KeyedTable

ROWS = "k long, t long, v string"


def files(path: str) -> dict[str, float]:
    found = [os.path.join(folder, x) for folder, _, names in os.walk(f"{path}/data") for x in names if x.endswith(".parquet")]
    return {x: os.stat(x).st_mtime_ns for x in found}


def values(df) -> dict:
    rows = df.collect()
    assert len({r.k for r in rows}) == len(rows)
    return {r.k: r.v for r in rows}


def test_a_merge_writes_touched_buckets_only(spark):
    table = KeyedTable(spark, work_dir(spark, "keyed"), ["k"], buckets=8)
    assert table.read() is None
    table.replace(spark.createDataFrame([(i, 0, "old") for i in range(200)], ROWS))
    before, old = files(table.path), table.manifest()
    merged = table.upsert(spark.createDataFrame([(7, 1, "new")], ROWS))
    after, new = files(table.path), table.manifest()
    changed = [b for b in old.folders if old.folders[b] != new.folders[b]]
    assert len(changed) == 1 and len(new.folders) == 8
    assert {x: t for x, t in after.items() if x in before} == before  # nothing is written again
    assert all(f"/{new.folders[changed[0]]}/" in x for x in after.keys() - before.keys())
    assert values(merged) == values(table.read()) == {i: "new" if i == 7 else "old" for i in range(200)}


def test_late_and_repeated_rows_never_win(spark):
    table = KeyedTable(spark, work_dir(spark, "keyed"), ["k"])
    first = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, None, "c"), (None, 1, "d")], ROWS)
    late = spark.createDataFrame([(1, 6, "x"), (2, 0, "y"), (None, 1, "d"), (3, None, None)], ROWS)
    want = {1: "b", 2: "y", None: "d", 3: None}
    assert values(table.upsert(first, ["t", "v"])) == {1: "b", 2: "c", None: "d"}
    for batch in (late, late, first):
        assert values(table.upsert(batch, ["t", "v"])) == want
    assert values(table.upsert(spark.createDataFrame([], ROWS))) == want


def test_superseded_folders_of_the_same_run_are_removed(spark):
    path = work_dir(spark, "keyed")
    earlier = KeyedTable(spark, path, ["k"], buckets=1)
    earlier.replace(spark.createDataFrame([(0, 0, "0")], ROWS))
    table = KeyedTable(spark, path, ["k"])
    for i in range(1, 5):
        held = table.read()
        table.upsert(spark.createDataFrame([(i, i, str(i))], ROWS))
        assert len(values(held)) == i  # the version before stays readable
    assert len(values(table.read())) == 5
    assert len(files(path)) == 3  # of the earlier session, and the last two versions


def test_new_columns_and_other_keys(spark):
    path = work_dir(spark, "keyed")
    table = KeyedTable(spark, path, ["k"])
    table.replace(spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], ROWS))
    got = table.upsert(spark.createDataFrame([(2, "n"), (3, "m")], "k int, extra string"))
    assert {tuple(r) for r in got.collect()} == {(1, 0, "a", None), (2, None, None, "n"), (3, None, None, "m")}
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, path, ["v"]).upsert(spark.createDataFrame([(1, 0, "a")], ROWS))


def test_an_unfinished_merge_is_not_seen(spark):
    table = KeyedTable(spark, work_dir(spark, "keyed"), ["k"])
    table.replace(spark.createDataFrame([(1, 0, "a")], ROWS))
    table._store(spark.createDataFrame([(1, 9, "half")], ROWS), 16)  # stopped before its manifest
    assert values(table.read()) == {1: "a"}
