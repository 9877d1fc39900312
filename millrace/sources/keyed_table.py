"""Tables that a merge rewrites only where it has to.

Rows are dealt to buckets by a hash of their key.  A *manifest* names, for one
version of the table, the folder of every bucket.  A merge reads and rewrites the
buckets that its batch touches, and the next manifest takes over the folders of all
others, so the cost of a merge follows the batch and not the table.

A manifest is published when its own write is complete.  Readers see the old or the
new version, never a mix, and a merge that stops half-way leaves files that no manifest
names.  One writer at a time: of two that publish the same version, the second fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.config import checkpoint_root
from millrace.operators.keyed import latest_per_key, merge_winners
from millrace.sources import sinks

#: Buckets of a new table.  A table keeps its number; choose it so that a bucket fits one task.
BUCKETS = 16


@dataclass
class Manifest:
    """What one version of a table consists of."""

    keys: list[str]
    buckets: int
    schema: StructType
    folders: dict[int, str]


class KeyedTable:
    """A table under ``path`` with one row for each value of its key columns.

    NULL is a value of a key.  ``keep`` versions stay readable: once a newer one is
    published, bucket folders that this object wrote and that none of the last
    ``keep`` versions name are removed.  Files of earlier sessions are never removed.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = BUCKETS, keep: int = 2):
        self.spark, self.path, self.keys, self.buckets, self.keep = spark, path.rstrip("/"), list(keys), buckets, keep
        self._made: set[str] = set()
        self._published: list[set[str]] = []

    def manifest(self) -> Manifest | None:
        """The newest complete version, or None."""
        stored = sinks.read_latest(self.spark, f"{self.path}/manifests", "content string")
        if stored is None:
            return None
        found = json.loads(stored.first().content)
        return Manifest(found["keys"], found["buckets"], StructType.fromJson(found["schema"]), {int(k): v for k, v in found["folders"].items()})

    def read(self) -> DataFrame | None:
        """The rows of the newest version, or None before the first write."""
        found = self.manifest()
        return None if found is None else self._rows(found, found.folders)

    def _rows(self, manifest: Manifest, buckets) -> DataFrame:
        folders = [f"{self.path}/{manifest.folders[x]}" for x in buckets if x in manifest.folders]
        if not folders:
            return self.spark.createDataFrame([], manifest.schema)
        return self.spark.read.schema(manifest.schema).parquet(*folders)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")

    def _store(self, rows: DataFrame, buckets: int) -> dict[int, str]:
        """Write rows to new bucket folders; a task writes whole buckets, or a part of a large one."""
        folder = f"data/{uuid.uuid4().hex}"
        dealt = rows.withColumn("_bucket", self._bucket(buckets)).hint("rebalance", "_bucket")
        dealt.write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
        fs, place = sinks._fs(self.spark, f"{self.path}/{folder}")
        names = [x.getPath().getName() for x in fs.listStatus(place) if x.isDirectory()]
        made = {int(name.split("=")[1]): f"{folder}/{name}" for name in names}
        self._made |= set(made.values())
        return made

    def _publish(self, manifest: Manifest) -> DataFrame:
        content = json.dumps({"keys": manifest.keys, "buckets": manifest.buckets, "schema": manifest.schema.jsonValue(), "folders": manifest.folders})
        sinks.write_version(self.spark.createDataFrame([(content,)], "content string").coalesce(1), f"{self.path}/manifests")
        self._published = [*self._published, set(manifest.folders.values())][-self.keep :]
        if len(self._published) == self.keep:
            for folder in self._made - set().union(*self._published):
                fs, place = sinks._fs(self.spark, f"{self.path}/{folder}")
                fs.delete(place, True)
                self._made.remove(folder)
        return self._rows(manifest, manifest.folders)

    def replace(self, rows: DataFrame, order_by: Sequence[str | Column] | None = None) -> DataFrame:
        """Rebuild the table from ``rows`` alone and return it.

        With ``order_by`` the greatest row of each key stays; without it, each key must occur once.
        """
        found = self.manifest()
        buckets = found.buckets if found else self.buckets
        winners = latest_per_key(rows, self.keys, order_by) if order_by else rows
        return self._publish(Manifest(self.keys, buckets, rows.schema, self._store(winners, buckets)))

    def upsert(self, batch: DataFrame, order_by: Sequence[str | Column] | None = None) -> DataFrame:
        """Merge ``batch`` into the table and return it.

        With ``order_by`` a stored row gives way to a greater one only, so late and
        repeated rows never win.  Without it the batch holds each key once and always
        wins.  An empty batch changes nothing.  Columns that one side lacks are NULL there.
        """
        found = self.manifest()
        if found is None:
            return self.replace(batch, order_by)
        if found.keys != self.keys:
            raise ValueError(f"the table is keyed by {found.keys}, not by {self.keys}")
        added = [f for f in batch.schema if f.name not in found.schema.names]
        schema = StructType([*found.schema.fields, *added])
        missing = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in batch.columns}
        batch = batch.withColumns(missing).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        winners = latest_per_key(batch, self.keys, order_by) if order_by else batch
        checkpoint_root(self.spark)
        winners = winners.checkpoint()  # read twice: for its buckets, and to merge it
        touched = [x[0] for x in winners.select(self._bucket(found.buckets)).distinct().collect()]  # as many as buckets, at most
        if not touched:
            return self._rows(found, found.folders)
        current = self._rows(Manifest(found.keys, found.buckets, schema, found.folders), touched)
        merged = merge_winners(current, winners, self.keys, order_by)
        folders = {k: v for k, v in found.folders.items() if k not in touched} | self._store(merged, found.buckets)
        return self._publish(Manifest(found.keys, found.buckets, schema, folders))
