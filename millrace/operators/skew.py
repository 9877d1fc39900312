"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a third
of the big side makes one task do a third of the work.  ``skew_aware_join``
splits such keys explicitly:

1. A key is hot if it has more rows than an even share of the big side for each
   shuffle partition.  So there are fewer hot keys than partitions: a proven
   bound, safe to broadcast.
2. Each hot key gets ``ceil(rows / rows_per_task)`` salts.  Big-side rows of a
   hot key take a salt from a hash of the row (deterministic, so a retried task
   sends every row to the same place); other rows take salt 0.
3. Small-side rows of a hot key are repeated once per salt; others once.
4. The join runs on (key, salt), so a hot key is spread over many tasks.

The result equals the plain join: each big-side row meets exactly the
small-side rows of its key, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str, rows_per_task: int | None = None) -> DataFrame:
    """The keys with more than ``rows_per_task`` rows, and their salt counts.

    The default is an even share of all rows for each shuffle partition.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    share = F.lit(rows_per_task)
    if rows_per_task is None:
        share = counts.agg(F.sum("_n") / _partitions(df)).scalar()
    return counts.where(F.col("_n") > share).select(
        F.col(key).alias("_hot_key"), F.ceil(F.col("_n") / share).cast("int").alias("_salts"))


def skew_aware_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left",
                    extra: Column | None = None, rows_per_task: int | None = None,
                    salt_by: list[str] | None = None) -> DataFrame:
    """``big.join(small, big[big_key] == small[small_key] [& extra], how)`` with hot keys salted.

    ``how`` is one of inner, left, left_semi, left_anti (the big side is kept
    whole).  Column names of the two sides must not clash; ``extra`` may refer
    to columns of both.  ``salt_by`` names the big-side columns hashed for
    the salt (all of them by default); naming only columns the caller reads
    anyway keeps the scan narrow.
    """
    hot = F.broadcast(hot_keys(big, big_key, rows_per_task))
    tagged = big.join(hot, F.col(big_key) == F.col("_hot_key"), "left")
    salts = F.when(F.col(big_key).isNull(), _partitions(big)).otherwise(F.col("_salts"))
    salted_big = tagged.withColumn(
        "_salt",
        F.when(salts.isNotNull(), F.pmod(F.xxhash64(*(salt_by or big.columns)), salts))
        .otherwise(F.lit(0).cast("long")),
    ).drop("_hot_key", "_salts")
    small_tagged = small.join(hot, F.col(small_key) == F.col("_hot_key"), "left")
    salted_small = small_tagged.withColumn(
        "_salt_r",
        F.explode(F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0).cast("long"),
                                                                 (F.col("_salts") - 1).cast("long")))
                  .otherwise(F.array(F.lit(0).cast("long")))),
    ).drop("_hot_key", "_salts")
    cond = (F.col(big_key) == F.col(small_key)) & (F.col("_salt") == F.col("_salt_r"))
    if extra is not None:
        cond = cond & extra
    joined = salted_big.join(salted_small, cond, how)
    drop = ["_salt"] if how in ("left_semi", "left_anti") else ["_salt", "_salt_r"]
    return joined.drop(*drop)
