"""Type 2 history: from a snapshot of current values, or from all values ever delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import wall_time
from millrace.operators.keyed import latest_per_key


def snapshot_scd2(history: DataFrame, extract: DataFrame, key: str, tracked: str,
                  extracted_at: str, as_of: dt.datetime,
                  valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The history after applying the extract as of ``as_of``.

    The current value per key is the extract row with the greatest
    ``extracted_at`` not after ``as_of`` (ties to the greatest value, NULL
    lowest).  An open version whose current value differs (null-safely) is
    closed at ``as_of``, and a new open version starts at ``as_of`` for every
    key whose current value differs from its open version or that has none.
    Keys absent from the extract keep their open version.  Applying the same
    ``as_of`` again changes nothing.
    """
    as_of_col = wall_time(as_of)
    current = (
        latest_per_key(
            extract.where(F.col(extracted_at) <= as_of_col).select(key, tracked, extracted_at),
            [key], [extracted_at, tracked])
        .select(F.col(key), F.col(tracked).alias("_current"), F.lit(True).alias("_has_current"))
    )
    marked = history.join(current, key, "left")
    is_open = F.col(valid_to).isNull()
    changed = is_open & F.col("_has_current") & ~F.col(tracked).eqNullSafe(F.col("_current"))
    kept = marked.select(
        key, tracked, valid_from,
        F.when(changed, as_of_col).otherwise(F.col(valid_to)).alias(valid_to),
    )
    still_current = (
        marked.where(is_open & F.col("_has_current") & F.col(tracked).eqNullSafe(F.col("_current")))
        .select(key).distinct()
    )
    opened = current.join(still_current, key, "left_anti").select(
        key,
        F.col("_current").alias(tracked),
        as_of_col.alias(valid_from),
        F.lit(None).cast("timestamp_ntz").alias(valid_to),
    )
    return kept.unionByName(opened).select(*history.columns)


def delivered_history(deliveries: DataFrame, key: str, tracked: str, delivered_at: str) -> DataFrame:
    """The versions that a sequence of deliveries makes: ``key``, ``tracked``, ``valid_from``, ``valid_to``.

    A delivery opens a version if it is the key's first or its value differs from the
    delivery before, NULL equal to NULL; a value that comes back is a new version.
    Deliveries of one key at the same time count as one, with the greatest value.
    Rows without a key or a time are left out.
    """
    known = deliveries.where(F.col(key).isNotNull() & F.col(delivered_at).isNotNull())
    once = known.groupBy(key, F.col(delivered_at).alias("valid_from")).agg(F.max(tracked).alias(tracked))
    ordered = Window.partitionBy(key).orderBy("valid_from")
    opens = (F.row_number().over(ordered) == 1) | ~F.col(tracked).eqNullSafe(F.lag(tracked).over(ordered))
    opened = once.withColumn("_opens", opens).where("_opens")
    return opened.select(key, tracked, "valid_from", F.lead("valid_from").over(ordered).alias("valid_to"))
