"""Column expressions shared by the shop models and the execution log.

All of these are built from ``pyspark.sql.functions`` so they compile into
whole-stage generated code; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cents_to_dollars(column: str | Column, precision: int = 2) -> Column:
    """Integer cents to exact decimal dollars with ``precision`` decimals.

    Dividing a decimal by 100 is exact; the cast rounds half away from zero.
    """
    col = F.col(column) if isinstance(column, str) else column
    return (col.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(T.DecimalType(16, precision))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds between two timestamps, both truncated to the second first.

    So 00.900 to 01.100 counts one second, as a boundary-counting
    ``datediff('second', ...)`` does.  NULL if either side is NULL.
    """
    return F.floor(wall_micros(end) / 1_000_000) - F.floor(wall_micros(start) / 1_000_000)


def wall_micros(time: str | Column) -> Column:
    """Microseconds of a wall time since 1970-01-01 00:00, whatever the session's zone."""
    col = F.col(time) if isinstance(time, str) else time
    since = col.cast("timestamp_ntz") - wall_time(dt.datetime(1970, 1, 1))
    days, hours, minutes, seconds = (F.extract(F.lit(part), since) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = (days.cast("long") * 24 + hours) * 60 + minutes
    return whole * 60_000_000 + (seconds * 1_000_000).cast("long")


def wall_time(value: dt.datetime) -> Column:
    """A zone-less time as a literal.

    ``F.lit`` would take it for a time of the machine's own zone and shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def event_timestamp(ts: str | Column) -> Column:
    """Timestamp text with milliseconds, truncated: ``yyyy-MM-dd HH:mm:ss.SSS``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSS")


def clean_error_message(message: str | Column, limit: int = 500) -> Column:
    """Error text for the log: a default for NULL, one line, at most ``limit`` characters.

    Line feeds become spaces and carriage returns are dropped before the cut,
    and quotes are kept as they are (the log stores typed text, not SQL).
    """
    col = F.col(message) if isinstance(message, str) else message
    text = F.coalesce(col, F.lit("Unknown error"))
    one_line = F.replace(F.replace(text, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(" "))
    return F.substring(one_line, 1, limit)


def round_half_up(column: str | Column, scale: int = 2) -> Column:
    """Round a double half away from zero, through an exact decimal."""
    col = F.col(column) if isinstance(column, str) else column
    return F.round(col.cast(T.DecimalType(38, 12)), scale).cast("double")


def result_status(status: str | Column) -> Column:
    """Run-result status as the log spells it: success, error and skipped map
    to SUCCESS, FAILED and SKIPPED; anything else is upper-cased; NULL stays."""
    col = F.col(status) if isinstance(status, str) else status
    return (
        F.when(col == "success", F.lit("SUCCESS"))
        .when(col == "error", F.lit("FAILED"))
        .when(col == "skipped", F.lit("SKIPPED"))
        .otherwise(F.upper(col))
    )


def execution_type(materialization: str | Column, full_refresh: str | Column) -> Column:
    """Load type of a model from its materialization and the run's full-refresh flag."""
    m = F.col(materialization) if isinstance(materialization, str) else materialization
    fr = F.col(full_refresh) if isinstance(full_refresh, str) else full_refresh
    return (
        F.when(m.isNull() | (m == "view"), F.lit("VIEW_REFRESH"))
        .when(m == "incremental",
              F.when(F.coalesce(fr, F.lit(False)), F.lit("TRUNCATE_FULL_LOAD"))
              .otherwise(F.lit("INCREMENTAL_LOAD")))
        .when(m == "table", F.lit("TRUNCATE_FULL_LOAD"))
        .when(m == "ephemeral", F.lit("CTE_EPHEMERAL"))
        .otherwise(F.lit("FULL_LOAD"))
    )


# Node-id prefixes whose lineage type is the prefix itself; 'model' is a ref.
KEPT_NODE_TYPES = ["source", "seed", "snapshot", "test", "analysis", "exposure"]


def node_type(node_id: Column) -> Column:
    prefix = F.split_part(node_id, F.lit("."), F.lit(1))
    return (
        F.when(prefix == "model", F.lit("ref"))
        .when(prefix.isin(KEPT_NODE_TYPES), prefix)
        .otherwise(F.concat(F.lit("unknown_"), prefix))
    )


def node_name(node_id: Column) -> Column:
    """Name of a dependency: ``<source>.<table>`` for sources, else the third part."""
    parts = F.split(node_id, r"\.")
    third = F.get(parts, 2)
    fourth = F.get(parts, 3)
    return F.when(
        F.split_part(node_id, F.lit("."), F.lit(1)) == "source",
        F.when(third.isNotNull() & fourth.isNotNull(), F.concat_ws(".", third, fourth)),
    ).otherwise(third)


def dependency_entries(depends_on: str | Column) -> Column:
    """``array<struct<source_key, type, name, node_id>>`` for a list of node ids.

    ``source_key`` is ``source_<i>`` with ``i`` the 1-based list position.
    """
    col = F.col(depends_on) if isinstance(depends_on, str) else depends_on
    return F.transform(
        col,
        lambda node, i: F.struct(
            F.concat(F.lit("source_"), (i + 1).cast("string")).alias("source_key"),
            node_type(node).alias("type"),
            node_name(node).alias("name"),
            node.alias("node_id"),
        ),
    )


def source_key_number(source_key: str | Column) -> Column:
    col = F.col(source_key) if isinstance(source_key, str) else source_key
    return F.substring_index(col, "_", -1).cast("int")


def project_of(unique_id: str | Column) -> Column:
    col = F.col(unique_id) if isinstance(unique_id, str) else unique_id
    return F.split_part(col, F.lit("."), F.lit(2))


def timeline_append(timeline: str | Column, fallback_start: Column, event: Column) -> Column:
    """Append ``event`` to a timeline, numbering it one past the current size.

    A NULL or empty timeline is first replaced by ``[fallback_start]`` (a
    synthetic start event), so the appended event is always at least step 2.
    ``event`` must have the timeline's element type; its ``step_number`` is
    overwritten.
    """
    col = F.col(timeline) if isinstance(timeline, str) else timeline
    base = F.when(F.coalesce(F.array_size(col), F.lit(0)) > 0, col).otherwise(F.array(fallback_start))
    return F.array_append(base, event.withField("step_number", (F.array_size(base) + 1).cast("int")))
