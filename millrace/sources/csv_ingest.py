"""Bulk loading of raw CSV files into an append-only raw table.

Files are read with the declared schema, by position (header names are not
trusted), skipping one header line.  ``FAILFAST`` makes one malformed line (a
wrong field count, an unparseable number or date) fail the read; because the
load is a single write job, a failed job commits no file, so nothing is
appended.  Each load lands in its own folder ``load=<id>`` under the table, so
the rows of one load can be read back and a load can be retried by id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import wall_time
from millrace.sources.sinks import is_complete

# Stands for a quoted empty string while a file is read, to tell it from NULL.
EMPTY = "\ue000empty\ue000"

# How raw CSV files are written: comma-separated, one header line, NULL as an
# empty unquoted field, quotes inside a value doubled, values kept verbatim.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def splits_at_lines(spark: SparkSession, paths: str | list[str]) -> bool:
    """Whether every record of the files is one line, so that a file can be read by many tasks.

    A line break inside a quoted value leaves a line with an odd number of quotes.
    Lines that end in a carriage return are left to the reader of whole files.
    """
    lines = spark.read.option("lineSep", "\n").text(paths)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.where((quotes % 2 == 1) | F.col("value").contains("\r")).isEmpty()


def read_csv_strict(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                    delimiter: str = ",", header: bool = True) -> DataFrame:
    """Read CSV files with ``schema``; any malformed line fails the read.

    Large files are read in parts, unless a value in them holds a line break.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST")
    reader = reader.option("sep", delimiter).option("header", "true" if header else "false")
    reader = reader.option("emptyValue", EMPTY).option("enforceSchema", "true")
    reader = reader.option("lineSep", "\n") if splits_at_lines(spark, paths) else reader.option("multiLine", "true")
    rows = reader.csv(paths)
    texts = {f.name: F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)) for f in schema.fields if f.dataType == T.StringType()}
    return rows.withColumns(texts)


def stamp_load_time(df: DataFrame, column: str, load_time: dt.datetime) -> DataFrame:
    """Fill the audit column a file load leaves out with the load time."""
    return df.withColumn(column, wall_time(load_time))


def ingest_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType, table_path: str,
               load_time: dt.datetime, loaded_at_column: str = "_etl_loaded_at",
               load_id: str | None = None) -> DataFrame:
    """Append the rows of ``paths`` to the raw table at ``table_path``, stamped with ``load_time``.

    Returns the appended rows.  The whole load succeeds or nothing is written.
    A load that failed may be repeated under its ``load_id``; one that succeeded may not.
    """
    load_id = load_id or uuid.uuid4().hex
    rows = stamp_load_time(read_csv_strict(spark, paths, schema), loaded_at_column, load_time)
    target = f"{table_path.rstrip('/')}/load={load_id}"
    # A failed load leaves a folder without rows and without the mark of success.
    rows.write.mode("errorifexists" if is_complete(spark, target) else "append").parquet(target)
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(loaded_at_column, T.TimestampNTZType())])
                             ).parquet(target)
