"""Reading declared tables from a folder of Parquet tables.

A warehouse folder holds one Parquet table per name (``<root>/<name>.parquet``).
Tables are read with their declared schema, so the scan reads only the columns
a plan asks for and Parquet filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas

# Declared raw sources, addressed by (source, table) as models name them.
SOURCES = {
    ("shop", "customers"): "shop_customers",
    ("shop", "orders"): "shop_orders",
    ("payments", "payment"): "shop_payments",
}

# The load-time column of each declared source; None opts a source out of
# freshness checks.
SOURCE_LOADED_AT = {
    ("shop", "orders"): "_etl_loaded_at",
    ("payments", "payment"): "_batched_at",
    ("shop", "customers"): None,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``root`` with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def source_scan(spark: SparkSession, root: str, source: str, table: str) -> DataFrame:
    """Every row and column of a declared raw source table.

    An undeclared (source, table) pair is an error rather than an empty result,
    so a misspelt reference fails the build instead of producing a silent gap.
    """
    name = SOURCES.get((source, table))
    if name is None:
        raise KeyError(f"undeclared source ({source!r}, {table!r})")
    return read_table(spark, root, name)


class Tables:
    """Lazy access to the tables of one warehouse folder: ``Tables(spark, root).shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
