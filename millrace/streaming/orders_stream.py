"""Keeping the current-state orders table up to date from the raw order feed.

The feed is read with Structured Streaming.  Each micro-batch is reduced to
one winner per order id and merged with the table by the version rule (latest
load time, then status, date and customer), so a late row never overwrites a
newer version no matter when it arrives.  Each merge rewrites the buckets that
hold its orders and publishes a new table version; the stream checkpoint makes
a restart resume after the last finished batch.  A replayed batch merges to the same rows, because the merge
picks winners by value, not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas
from millrace.plans import shop
from millrace.sources.keyed_table import KeyedTable


def _table(spark: SparkSession, work: str) -> KeyedTable:
    return KeyedTable(spark, f"{work.rstrip('/')}/orders", ["order_id"])


class OrdersMerger:
    def __init__(self, table: KeyedTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        staged = shop.stg_orders(batch).where("order_id IS NOT NULL")
        self.table.upsert(staged, shop.ORDER_VERSION_ORDER)


def run_orders_stream(spark: SparkSession, feed_dir: str, work: str, max_files_per_trigger: int = 1000,
                      available_now: bool = True):
    """Start (or resume) the orders stream from raw order files in ``feed_dir``.

    A micro-batch takes all waiting files, up to ``max_files_per_trigger``.
    """
    work = work.rstrip("/")
    feed = spark.readStream.schema(schemas.SHOP_ORDERS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        feed_dir)
    writer = feed.writeStream.foreachBatch(OrdersMerger(_table(spark, work))).option(
        "checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_orders(spark: SparkSession, work: str) -> DataFrame | None:
    return _table(spark, work).read()
