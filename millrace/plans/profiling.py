"""Column profiles of raw tables, for choosing types and data tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType, TimestampType


def _comparable(column: str, kind: DataType) -> Column:
    """The value as text, after a number that orders integers; NULL stays NULL."""
    number = F.col(column).cast("long") if isinstance(kind, IntegralType) else F.lit(None).cast("long")
    text = F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(kind, TimestampType | TimestampNTZType) else F.col(column).cast("string")
    return F.when(F.col(column).isNotNull(), F.struct(number.alias("number"), text.alias("text")))


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: gaps, distinct values, range and most frequent value.

    Each table is read once.  Its values are counted before they are shuffled, so a
    frequent value costs one row per task.  Columns must be integers, text, dates or
    timestamps.  An empty table has a row for each column too.
    """
    counted = []
    for name, table in tables.items():
        kinds = {x.name: x.dataType for x in table.schema}
        cells = F.inline(F.array(*[F.struct(F.lit(x).alias("column_name"), _comparable(x, kind).alias("value")) for x, kind in kinds.items()]))
        columns = F.explode(F.array(*[F.lit(x) for x in kinds])).alias("column_name")
        found = table.select(cells).groupBy("column_name", "value").agg(F.count("*").alias("n"))
        none = table.sparkSession.range(1).select(columns, F.lit(0).cast("long").alias("n"))
        counted.append(found.unionByName(none, allowMissingColumns=True).select(F.lit(name).alias("table_name"), "*"))
    known = F.col("value").isNotNull()
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "value")))
    return reduce(DataFrame.unionByName, counted).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
        F.min("value")["text"].alias("min_value"), F.max("value")["text"].alias("max_value"),
        top["value"]["text"].alias("top_value"), F.coalesce(-top["less"], F.lit(0)).cast("long").alias("top_count"))


def profile_sql(tables: dict[str, list[str]]) -> str:
    """DuckDB statement that states the same profile, column by column."""
    one = """SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
       count(DISTINCT {c}) AS distinct_count, {low} AS min_value, {high} AS max_value,
       (SELECT {text} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_value,
       coalesce((SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY n DESC LIMIT 1), 0) AS top_count
FROM {t}"""

    def text(column: str, value: str) -> str:
        return f"strftime({value}, '%Y-%m-%d %H:%M:%S.%f')" if column.endswith("_at") else f"CAST({value} AS VARCHAR)"

    return "\nUNION ALL\n".join(
        one.format(t=t, c=c, text=text(c, c), low=text(c, f"min({c})"), high=text(c, f"max({c})")) for t, columns in tables.items() for c in columns)


SOURCE_PROFILE_SQL = profile_sql({
    "shop_customers": ["id", "first_name", "last_name"],
    "shop_orders": ["id", "user_id", "order_date", "status", "_etl_loaded_at"],
    "shop_payments": ["id", "orderid", "paymentmethod", "status", "amount", "created", "_batched_at"],
})
