"""The previous row of an ordered group, for groups that grow with the data.

A window over a whole group sorts it in one task.  Here each group is cut into
chunks of time, which are sorted on their own; only the last row of every chunk is
then ordered across the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, chunk: Column, name: str) -> DataFrame:
    """``df`` with the ``value`` of the row before as ``name``, NULL for the first of each ``group``.

    Rows are ordered by the columns ``order``, which must separate the rows of a
    group.  ``chunk`` is not NULL and never falls along that order.
    """
    chunked = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(*group, "_chunk").orderBy(*order)
    last = chunked.groupBy(*group, "_chunk").agg(F.max_by(F.struct(value), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*group).orderBy("_chunk")
    last = last.withColumn("_before", F.lag("_last").over(across)).drop("_last")
    rows = chunked.withColumns({"_first": F.row_number().over(inside) == 1, "_inner": F.lag(value).over(inside)})
    same = [F.col(f"r.{x}").eqNullSafe(F.col(f"l.{x}")) for x in (*group, "_chunk")]
    joined = rows.alias("r").join(last.alias("l"), same, "left")
    found = F.when(F.col("r._first"), F.col(f"l._before.{value}")).otherwise(F.col("r._inner"))
    return joined.select(*[F.col(f"r.{x}") for x in df.columns], found.alias(name))
