"""Keyed row selection and merging: the building blocks of incremental loads.

``latest_per_key`` picks one winning row per key with an aggregate rather than
a window: ``max_by`` combines partially on each map task before the shuffle, so
a key holding a third of all rows is reduced where it lies instead of being
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULL is one group): the row whose
    ``order_by`` tuple is greatest, NULL ordering lowest in each position.

    Rows tied on the whole tuple are interchangeable for the caller (the tuple
    must separate rows that differ).
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[_as_col(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, "_w.*").select(*df.columns)


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """``merge_winners`` for a batch that, with ``order_by``, may hold a key several times."""
    return merge_winners(target, latest_per_key(batch, keys, order_by) if order_by else batch, keys, order_by)


def merge_winners(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Upsert ``batch``, which holds each key once, into ``target`` on ``keys`` (NULL keys equal NULL).

    With ``order_by`` a single full outer join pairs each target row with its key's batch row
    and keeps the greater ``order_by`` tuple (the target on ties), so late or
    repeated rows never overwrite a newer version and the target is shuffled
    once.  Without ``order_by`` a batch row always replaces the target row,
    and target rows of other keys pass through a left-anti join.
    """
    batch = batch.select(*target.columns)
    if order_by is None:
        batch_keys = batch.select(*keys).distinct()
        cond = [target[k].eqNullSafe(batch_keys[k]) for k in keys]
        return target.join(batch_keys, cond, "left_anti").unionByName(batch)

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            *[F.col(k).alias(f"_{tag}k{i}") for i, k in enumerate(keys)],
            F.struct(*[F.col(c) for c in target.columns]).alias(f"_{tag}"),
            F.struct(*[_as_col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]).alias(f"_{tag}o"),
        )

    t = side(target, "t")
    b = side(batch, "b")
    cond = None
    for i in range(len(keys)):
        eq = F.col(f"_tk{i}").eqNullSafe(F.col(f"_bk{i}"))
        cond = eq if cond is None else cond & eq
    winner = (
        F.when(F.col("_b").isNull(), F.col("_t"))
        .when(F.col("_t").isNull(), F.col("_b"))
        .when(F.col("_bo") > F.col("_to"), F.col("_b"))
        .otherwise(F.col("_t"))
    )
    return t.join(b, cond, "full_outer").select(winner.alias("_w")).select("_w.*")
