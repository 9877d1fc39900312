"""Data tests: each returns the offending rows (empty means pass), plus a
report that runs a suite of them and counts failures per test.

Every test is a lazy DataFrame; the report unions their counts so the whole
suite runs as one Spark job and no violation row leaves the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import wall_micros, wall_time
from millrace.operators.skew import skew_aware_join


def check_unique(df: DataFrame, columns: Sequence[str], nulls_equal: bool = False) -> DataFrame:
    """Key values seen in more than one row, with ``n_records``.

    A key with a NULL part is reported only with ``nulls_equal``, which takes
    NULL for a value of its own, as the key of the execution log needs.  The count combines map-side, so
    a hot key costs one partial count per task, not a single huge group.
    """
    not_null = F.lit(True)
    for c in columns:
        not_null = not_null & (F.lit(nulls_equal) | F.col(c).isNotNull())
    return (
        df.where(not_null)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact match), with ``n_records``."""
    col = F.col(column)
    return (
        df.where(col.isNotNull() & ~col.isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` equals no ``field`` of ``parent``.

    The parent side is reduced to distinct keys first, so repeated parent ids
    change nothing; the anti join is salted for hot child keys.
    """
    parent_keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("_parent_key")).distinct()
    return skew_aware_join(child.where(F.col(column).isNotNull()), parent_keys, column, "_parent_key", "left_anti")


def check_negative_total(df: DataFrame, group: str, amount: str, total_name: str = "total_amount") -> DataFrame:
    """Groups (NULL is one group) whose sum of non-null ``amount`` is below 0.

    Zero totals and all-NULL totals pass.
    """
    return (
        df.groupBy(group)
        .agg(F.sum(amount).alias(total_name))
        .where(F.col(total_name) < 0)
    )


def source_freshness(tables: Sequence[tuple[str, DataFrame | None, str | None]], now: dt.datetime,
                     warn_after: dt.timedelta = dt.timedelta(hours=6),
                     error_after: dt.timedelta = dt.timedelta(hours=12)) -> DataFrame:
    """Staleness of each source table: ``(source_table, max_loaded_at, age_seconds, status)``.

    ``tables`` holds ``(name, df, loaded_at_column)``; a None column opts the
    table out (status ``skipped``).  Status is ``error`` when the age is strictly
    above ``error_after``, ``warn`` when strictly above ``warn_after``, else
    ``pass``; a table without any load time is ``error``.
    """
    parts = []
    spark = None
    for name, df, loaded_at in tables:
        if loaded_at is None:
            continue
        spark = df.sparkSession
        parts.append(df.agg(F.max(loaded_at).alias("max_loaded_at")).select(
            F.lit(name).alias("source_table"), "max_loaded_at"))
    skipped = [name for name, _, loaded_at in tables if loaded_at is None]
    if spark is None:
        raise ValueError("no table with a load-time column")
    newest = parts[0]
    for p in parts[1:]:
        newest = newest.unionByName(p)
    if skipped:
        opted_out = spark.createDataFrame([(n,) for n in skipped], "source_table string").select(
            "source_table", F.lit(None).cast("timestamp_ntz").alias("max_loaded_at"))
        newest = newest.unionByName(opted_out)
    age_micros = wall_micros(wall_time(now)) - wall_micros("max_loaded_at")
    warn_us = int(warn_after.total_seconds() * 1_000_000)
    error_us = int(error_after.total_seconds() * 1_000_000)
    status = (
        F.when(F.col("source_table").isin(skipped), F.lit("skipped"))
        .when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(age_micros > error_us, F.lit("error"))
        .when(age_micros > warn_us, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.select(
        "source_table",
        "max_loaded_at",
        F.floor(age_micros / F.lit(1_000_000)).cast("long").alias("age_seconds"),
        status.alias("status"),
    )


def row_check_counts(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Failure counts of several row-level tests in one scan of ``df``.

    ``checks`` maps a test name to a condition that is true on a failing row
    (a NULL key, a status outside the accepted list, ...).  All conditions are
    counted in a single aggregate, so a table is read once however many
    row-level tests it has; the result has one ``(test_name, failures)`` row
    per test.
    """
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}")
                      for i, cond in enumerate(checks.values())])
    stack = ", ".join(f"'{name}', _c{i}" for i, name in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (test_name, failures)").select(
        "test_name", F.col("failures").cast("long").alias("failures"))


def failure_count(name: str, violations: DataFrame, weight: Column | None = None) -> DataFrame:
    """One row ``(test_name, failures)``: rows of ``violations``, or the sum of ``weight``."""
    measure = F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))
    return violations.agg(measure.cast("long").alias("failures")).select(
        F.lit(name).alias("test_name"), "failures")


def quality_report(counts: Sequence[DataFrame]) -> DataFrame:
    """Union per-test failure counts and add ``status`` (pass when 0, else fail)."""
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def row_count_audit(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows before and after a load, and keys inserted, updated and deleted.

    One full outer join on the keys; a row is updated when any other column
    differs, NULL equal to NULL.  All five counts come from one aggregate.
    """
    others = [c for c in before.columns if c not in keys]
    b = before.select(*keys, F.struct(*others).alias("_b"), F.lit(1).alias("_in_b"))
    a = after.select(*keys, F.struct(*others).alias("_a"), F.lit(1).alias("_in_a"))
    joined = b.join(a, list(keys), "full_outer")
    in_b = F.col("_in_b").isNotNull()
    in_a = F.col("_in_a").isNotNull()
    return joined.agg(
        F.count_if(in_b).alias("rows_before"),
        F.count_if(in_a).alias("rows_after"),
        F.count_if(in_a & ~in_b).alias("rows_inserted"),
        F.count_if(in_a & in_b & ~F.col("_a").eqNullSafe(F.col("_b"))).alias("rows_updated"),
        F.count_if(in_b & ~in_a).alias("rows_deleted"),
    )
