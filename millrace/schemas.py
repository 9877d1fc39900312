"""Declared schemas of the raw tables and run facts.

Raw tables are read with these schemas rather than inferred ones, so a file
whose columns drift fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("_etl_loaded_at", T.TimestampNTZType()),
])

# The columns of a raw order CSV file, in file order (no load time).
SHOP_ORDERS_CSV = T.StructType(SHOP_ORDERS.fields[:4])

SHOP_PAYMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("orderid", T.LongType()),
    T.StructField("paymentmethod", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("created", T.DateType()),
    T.StructField("_batched_at", T.TimestampNTZType()),
])

STATUS_CODES = T.StructType([
    T.StructField("status_code", T.StringType()),
    T.StructField("status_display_name", T.StringType()),
    T.StructField("sort_order", T.IntegerType()),
])

CUSTOMER_TIERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("tier", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

TIER_HISTORY = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("tier", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

RUN_JOBS = T.StructType([
    T.StructField("invocation_id", T.StringType()),
    T.StructField("project_name", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("tool_version", T.StringType()),
    T.StructField("which", T.StringType()),
    T.StructField("full_refresh", T.BooleanType()),
    T.StructField("target_database", T.StringType()),
    T.StructField("target_schema", T.StringType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("threads", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
])

RUN_MODELS = T.StructType([
    T.StructField("invocation_id", T.StringType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("database", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("materialization", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("depends_on", T.ArrayType(T.StringType())),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("execution_time", T.DoubleType()),
    T.StructField("message", T.StringType()),
    T.StructField("query_id_start", T.StringType()),
    T.StructField("query_id_end", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

SESSION_HISTORY = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("rows_produced", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
])

ACCOUNT_HISTORY = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("warehouse_size", T.StringType()),
    T.StructField("rows_produced", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("rows_deleted", T.LongType()),
    T.StructField("rows_written_to_result", T.LongType()),
    T.StructField("credits_used", T.DoubleType()),
    T.StructField("compilation_ms", T.LongType()),
    T.StructField("execution_ms", T.LongType()),
])

STORAGE_DAILY = T.StructType([
    T.StructField("usage_date", T.DateType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("average_database_bytes", T.LongType()),
    T.StructField("average_failsafe_bytes", T.LongType()),
])

WAREHOUSE_METERING = T.StructType([
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("credits_used", T.DecimalType(38, 9)),
    T.StructField("credits_used_compute", T.DecimalType(38, 9)),
    T.StructField("credits_used_cloud_services", T.DecimalType(38, 9)),
])

TABLES = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "shop_payments": SHOP_PAYMENTS,
    "status_codes": STATUS_CODES,
    "customer_tiers": CUSTOMER_TIERS,
    "tier_history": TIER_HISTORY,
    "run_jobs": RUN_JOBS,
    "run_models": RUN_MODELS,
    "session_history": SESSION_HISTORY,
    "account_history": ACCOUNT_HISTORY,
    "storage_daily": STORAGE_DAILY,
    "warehouse_metering": WAREHOUSE_METERING,
}

# One entry of a model's lineage: its type, its name and the node id.
SOURCE_ENTRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("node_id", T.StringType()),
])

# What a model's final query wrote, as recorded on a completion event.
QUERY_RESULT = T.StructType([
    T.StructField("rows_in_destination", T.LongType()),
    T.StructField("execution_status", T.StringType()),
])

# Row counts of a completed model, as recorded on its completion event.
ROW_METRICS = T.StructType([T.StructField(name, T.LongType()) for name in (
    "rows_total", "rows_produced", "rows_inserted", "rows_updated", "rows_deleted", "rows_written_to_result")])

# One timeline event as stored in the log.  Job and model events share this
# type so that they can live in one array column and be merged per job.
TIMELINE_EVENT = T.StructType([
    T.StructField("step_number", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("step_type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.MapType(T.StringType(), T.StringType())),
    T.StructField("query_id", T.StringType()),
    T.StructField("query_result", QUERY_RESULT),
    T.StructField("metrics", ROW_METRICS),
])
