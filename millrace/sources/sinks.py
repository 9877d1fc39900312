"""Publishing models: views, full-rebuild tables and versioned tables.

Tables that grow by merges are in ``millrace.sources.keyed_table``.

Plain Parquet folders cannot be updated in place, and a folder must not be
overwritten while a plan still reads it.  A *versioned table* is therefore a
folder of numbered version folders (``v=00000001``, ...).  A writer always
writes a new version; the Parquet committer writes ``_SUCCESS`` only after all
files of the version are in place, and readers take the newest version that has
it.  So readers see the old or the new version, never a mix, and a writer that
stops half-way leaves an incomplete folder that is never read and never reused.

A session keeps the newest two versions that it wrote of each table and removes its
own older ones when it publishes the next.  So a reader has until then to finish with
a version.  Versions of other sessions are never removed; ``superseded_versions``
lists them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")

#: Versions of a table that a session keeps of those it wrote.
KEPT_VERSIONS = 2

# Folders of the versions that this session wrote and still keeps, by table.
_WRITTEN: dict[str, list[str]] = {}


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view: the plan is stored, no rows are."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder has finished."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath.suffix("/_SUCCESS"))


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, bool]]:
    fs, hpath = _fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if match and status.isDirectory():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(match.group(1)), done))
    return sorted(out)


def latest_version_path(spark: SparkSession, table_path: str) -> str | None:
    complete = [v for v, done in _versions(spark, table_path) if done]
    if not complete:
        return None
    return f"{table_path.rstrip('/')}/v={complete[-1]:08d}"


def write_version(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a versioned table; return its folder."""
    spark = df.sparkSession
    versions = _versions(spark, table_path)
    number = (versions[-1][0] + 1) if versions else 1
    path = f"{table_path.rstrip('/')}/v={number:08d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = _WRITTEN.setdefault(table_path.rstrip("/"), [])
    written.append(path)
    while len(written) > KEPT_VERSIONS:
        fs, hpath = _fs(spark, written.pop(0))
        fs.delete(hpath, True)
    return path


def superseded_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of all versions but the newest complete one, which may be removed when no reader needs them."""
    newest = latest_version_path(spark, table_path)
    paths = [f"{table_path.rstrip('/')}/v={number:08d}" for number, _ in _versions(spark, table_path)]
    return [path for path in paths if newest is not None and path < newest]


def read_latest(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """The newest complete version of a versioned table, or None if there is none."""
    path = latest_version_path(spark, table_path)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild a table in full as a new version and return the stored rows."""
    path = write_version(df, table_path, partition_by)
    return df.sparkSession.read.parquet(path)


def materialize_table_counted(df: DataFrame, table_path: str,
                              partition_by: list[str] | None = None) -> tuple[DataFrame, int]:
    """Rebuild a table like ``materialize_table`` and return its row count too.

    The count is gathered by an ``Observation`` while the rows are written, so
    recording how many rows a model produced costs no second scan.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    observation = Observation("destination_rows")
    path = write_version(df.observe(observation, F.count(F.lit(1)).alias("rows")), table_path, partition_by)
    return df.sparkSession.read.parquet(path), int(observation.get["rows"])


def clustered_write(df: DataFrame, table_path: str, partition_col: str, sort_cols: list[str]) -> str:
    """Write a table partitioned by ``partition_col`` and sorted by ``sort_cols`` inside each file.

    Rows are range-partitioned on (partition column, sort columns) so each task
    writes a contiguous slice of few partition folders, and each file is sorted,
    giving tight Parquet min/max statistics for selective reads on the sort key.
    Partitioning by a low-cardinality column (a date) rather than the key keeps
    the number of folders and files small.
    """
    laid_out = (
        df.repartitionByRange(partition_col, *sort_cols)
        .sortWithinPartitions(partition_col, *sort_cols)
    )
    return write_version(laid_out, table_path, [partition_col])
