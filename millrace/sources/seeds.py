"""Seeds: small reference tables (status codes and the like) joined to facts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def seed_lookup(df: DataFrame, seed: DataFrame, on: str | list[str]) -> DataFrame:
    """Attach seed columns to ``df`` with a left join on ``on``; unmatched rows keep NULLs.

    Spark broadcasts the seed if its measured size allows it.
    """
    return df.join(seed, on, "left")
