"""The shop warehouse: staged models, the customer dimension and the payment marts.

Staged models only rename columns: no row is filtered, trimmed, recased, cast
or deduplicated, so every data problem stays visible to the data tests.  Marts
aggregate before they join (orders per customer, payments per order), so the
big tables are reduced map-side before any shuffle and a customer holding a
large share of the orders costs one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import cents_to_dollars
from millrace.operators.keyed import latest_per_key
from millrace.operators.skew import skew_aware_join
from millrace.sources.seeds import seed_lookup

ACCEPTED_ORDER_STATUSES = ["placed", "shipped", "completed", "return_pending", "returned"]


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(F.col("id").alias("customer_id"), "first_name", "last_name")


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        "order_date",
        F.col("status").alias("order_status"),
        "_etl_loaded_at",
    )


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Staged payments; ``amount`` stays in integer cents."""
    return raw_payments.select(
        F.col("id").alias("payment_id"),
        F.col("orderid").alias("order_id"),
        F.col("paymentmethod").alias("payment_method"),
        F.col("status").alias("payment_status"),
        "amount",
        F.col("created").alias("created_at"),
        "_batched_at",
    )


def customer_orders(orders: DataFrame) -> DataFrame:
    """Per customer (NULL is one group): first and latest order date and the
    number of rows with a non-null order id.  All statuses count."""
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("order_id").alias("number_of_orders"),
    )


def dim_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every staged customer row with its order dates and count (0 without orders).

    Orders are aggregated to one row per customer before the join, so the join
    is one-to-one on the aggregate side and cannot be skewed by a hot customer.
    """
    return with_customer_orders(customers, customer_orders(orders.where(F.col("customer_id").isNotNull())))


def with_customer_orders(customers: DataFrame, per_customer: DataFrame) -> DataFrame:
    """Every staged customer row with its row of ``customer_orders``."""
    return (
        customers.join(per_customer, "customer_id", "left")
        .select(
            "customer_id", "first_name", "last_name", "first_order_date", "most_recent_order_date",
            F.coalesce(F.col("number_of_orders"), F.lit(0).cast("long")).alias("number_of_orders"),
        )
    )


# Winner among versions of one order: latest load time, then the greatest
# status, order date and customer id; NULL lowest in each position.
ORDER_VERSION_ORDER = ["_etl_loaded_at", "order_status", "order_date", "customer_id"]


def current_orders(orders: DataFrame) -> DataFrame:
    """One current row per non-null order_id (the full-refresh state)."""
    return latest_per_key(orders.where(F.col("order_id").isNotNull()), ["order_id"], ORDER_VERSION_ORDER)


def payment_amounts_dollars(raw_payments: DataFrame, precision: int = 2) -> DataFrame:
    return raw_payments.select(
        F.col("id").alias("payment_id"),
        cents_to_dollars("amount", precision).alias("amount_dollars"),
    )


def fct_orders(orders_current: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per current order with the sum of its payments in dollars (0 if none).

    Payments are summed per order in cents first (partial aggregation), then
    joined one-to-one; payments of unknown orders drop out of the left join.
    """
    paid = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("_cents"))
    )
    return (
        orders_current.join(paid, "order_id", "left")
        .select(
            "order_id", "customer_id", "order_date",
            cents_to_dollars(F.coalesce(F.col("_cents"), F.lit(0))).alias("amount"),
        )
    )


def customer_metrics(fct: DataFrame) -> DataFrame:
    """Per customer (NULL is one group): distinct orders and exact total spent.

    The order fact has one row per order_id, so counting non-null ids is the
    distinct count without a second aggregation pass.
    """
    return fct.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("amount").alias("total_spent"),
    )


def status_display_lookup(orders: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Each order row with the display name and sort order of its exact status.

    ``status_codes`` is a seed; Spark broadcasts it if it measures small.
    """
    codes = status_codes.select(
        F.col("status_code").alias("order_status"), "status_display_name", "sort_order")
    return seed_lookup(orders, codes, "order_status").select(
        "order_id", "order_status", "status_display_name", "sort_order")


def orders_enriched(orders: DataFrame, customers: DataFrame, status_codes: DataFrame,
                    tier_history: DataFrame) -> DataFrame:
    """Orders with customer name, status display name and every historical tier.

    The tier join ignores validity, so an order repeats once per tier version
    of its customer (and once per repeated customer row); unmatched orders keep
    one row with NULLs.  Names and tiers are first combined per customer (a
    full outer join of two per-customer tables), so the orders meet them in a
    single join on customer_id, which is salted for hot customers.
    """
    names = customers.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_cid"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"))
    tiers = tier_history.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_tid"), F.col("tier").alias("historical_tier"))
    per_customer = names.join(tiers, F.col("_cid") == F.col("_tid"), "full_outer").select(
        F.coalesce(F.col("_cid"), F.col("_tid")).alias("_ckey"), "customer_name", "historical_tier")
    codes = status_codes.select(F.col("status_code").alias("_code"), "status_display_name")
    return (
        skew_aware_join(orders, per_customer, "customer_id", "_ckey", "left",
                        salt_by=["order_id", "order_date", "order_status"])
        .join(codes, F.col("order_status") == F.col("_code"), "left")
        .select("order_id", "customer_id", "order_date", "order_status", "customer_name",
                "status_display_name", "historical_tier")
    )


def orders_tier_as_of(orders_current: DataFrame, tier_history: DataFrame) -> DataFrame:
    """Each current order with the tier valid at midnight of its order date.

    An equi-join on customer_id (salted for hot customers) with the validity
    interval as a join filter; when several versions match, the latest
    ``valid_from`` wins.
    """
    midnight = F.col("order_date").cast("timestamp_ntz")
    tiers = tier_history.select(
        F.col("customer_id").alias("_tid"), F.col("tier").alias("_tier"),
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    matched = skew_aware_join(
        orders_current, tiers, "customer_id", "_tid", "left",
        extra=(F.col("_from") <= midnight) & (F.col("_to").isNull() | (F.col("_to") > midnight)),
    )
    return matched.groupBy("order_id", "customer_id", "order_date").agg(
        F.max_by("_tier", F.struct("_from", "_tier")).alias("tier"))


def orders_quality_gate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every delivered order row with the names of the declared tests it fails.

    ``failed_tests`` is in alphabetical order and empty for ``accepted`` rows.  Each
    row is kept once: customers are reduced to their distinct ids before the join,
    which is salted for customers with a large share of the orders.
    """
    known = customers.where("customer_id IS NOT NULL").select(F.col("customer_id").alias("_known")).distinct()
    joined = skew_aware_join(orders, known, "customer_id", "_known", "left")
    status = F.col("order_status")
    tests = {
        "orders_customer_id_relationship": F.col("customer_id").isNotNull() & F.col("_known").isNull(),
        "orders_order_id_not_null": F.col("order_id").isNull(),
        "orders_order_status_accepted": status.isNotNull() & ~status.isin(ACCEPTED_ORDER_STATUSES),
    }
    failed = F.array_compact(F.array(*[F.when(fails, name) for name, fails in tests.items()]))
    return joined.select(*orders.columns, (F.size(failed) == 0).alias("accepted"), failed.alias("failed_tests"))


def payments_reconciliation(fct: DataFrame, payments: DataFrame) -> DataFrame:
    """What was paid per order beside what the order fact counts.

    The fact counts a payment as often as it was delivered, ``paid`` counts each
    payment id once, so ``difference`` shows repeated deliveries and payments that have
    no order.
    """
    once = payments.groupBy("order_id", "payment_id").agg(F.max("amount").alias("amount"))
    paid = once.groupBy("order_id").agg(F.count("payment_id").alias("payments"), F.sum("amount").alias("_cents"))
    counted = fct.select("order_id", F.lit(True).alias("in_orders"), F.col("amount").alias("fact_amount"))
    dollars = cents_to_dollars(F.coalesce(F.col("_cents"), F.lit(0)))
    return counted.join(paid, "order_id", "full_outer").select(
        "order_id", F.coalesce("in_orders", F.lit(False)).alias("in_orders"), F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        dollars.alias("paid"), "fact_amount",
        (dollars - F.coalesce(F.col("fact_amount"), F.lit(0).cast("decimal(16,2)"))).cast("decimal(16,2)").alias("difference"))


def customer_cohort_retention(orders_current: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many order again in each later month.

    A customer is reduced to the set of months with an order, which the calendar
    bounds, so a customer with a large share of the orders costs no more than others.
    """
    placed = orders_current.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    months = placed.groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    counts = active.groupBy("cohort_month", number).agg(F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


# DuckDB statements that state the same results over the raw tables, used as
# independent checks of the DataFrame plans.
STG_CUSTOMERS_SQL = "SELECT id AS customer_id, first_name, last_name FROM shop_customers"

STG_ORDERS_SQL = (
    "SELECT id AS order_id, user_id AS customer_id, order_date, status AS order_status, _etl_loaded_at "
    "FROM shop_orders"
)

STG_PAYMENTS_SQL = (
    "SELECT id AS payment_id, orderid AS order_id, paymentmethod AS payment_method, "
    "status AS payment_status, amount, created AS created_at, _batched_at FROM shop_payments"
)

CUSTOMER_ORDERS_SQL = """
SELECT user_id AS customer_id, min(order_date) AS first_order_date,
       max(order_date) AS most_recent_order_date, count(id) AS number_of_orders
FROM shop_orders GROUP BY user_id
"""

DIM_CUSTOMERS_SQL = """
WITH co AS (
  SELECT user_id AS customer_id, min(order_date) AS first_order_date,
         max(order_date) AS most_recent_order_date, count(id) AS number_of_orders
  FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT c.id AS customer_id, c.first_name, c.last_name, co.first_order_date, co.most_recent_order_date,
       coalesce(co.number_of_orders, 0) AS number_of_orders
FROM shop_customers c LEFT JOIN co ON c.id = co.customer_id
"""

PAYMENT_AMOUNTS_DOLLARS_SQL = (
    "SELECT id AS payment_id, CAST(amount * 0.01 AS DECIMAL(16,2)) AS amount_dollars FROM shop_payments"
)

CURRENT_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, order_status, _etl_loaded_at FROM (
  SELECT id AS order_id, user_id AS customer_id, order_date, status AS order_status, _etl_loaded_at,
         row_number() OVER (PARTITION BY id ORDER BY _etl_loaded_at DESC NULLS LAST,
           status DESC NULLS LAST, order_date DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM shop_orders WHERE id IS NOT NULL) WHERE rn = 1
"""

FCT_ORDERS_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}),
p AS (SELECT orderid, sum(amount) AS cents FROM shop_payments GROUP BY orderid)
SELECT o.order_id, o.customer_id, o.order_date,
       CAST(coalesce(p.cents, 0) * 0.01 AS DECIMAL(16,2)) AS amount
FROM o LEFT JOIN p ON p.orderid = o.order_id
"""

CUSTOMER_METRICS_SQL = f"""
WITH f AS ({FCT_ORDERS_SQL})
SELECT customer_id, count(DISTINCT order_id) AS total_orders,
       CAST(sum(amount) AS DECIMAL(26,2)) AS total_spent
FROM f GROUP BY customer_id
"""

STATUS_DISPLAY_LOOKUP_SQL = """
SELECT o.id AS order_id, o.status AS order_status, s.status_display_name, s.sort_order
FROM shop_orders o LEFT JOIN status_codes s ON s.status_code = o.status
"""

ORDERS_ENRICHED_SQL = """
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status AS order_status,
       c.first_name || ' ' || c.last_name AS customer_name, s.status_display_name,
       t.tier AS historical_tier
FROM shop_orders o
LEFT JOIN status_codes s ON s.status_code = o.status
LEFT JOIN shop_customers c ON c.id = o.user_id
LEFT JOIN tier_history t ON t.customer_id = o.user_id
"""

ORDERS_TIER_AS_OF_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}),
m AS (
  SELECT o.order_id, o.customer_id, o.order_date, t.tier,
         row_number() OVER (PARTITION BY o.order_id ORDER BY t.valid_from DESC NULLS LAST, t.tier DESC NULLS LAST) rn
  FROM o LEFT JOIN tier_history t ON t.customer_id = o.customer_id
    AND t.valid_from <= CAST(o.order_date AS TIMESTAMP)
    AND (t.valid_to IS NULL OR t.valid_to > CAST(o.order_date AS TIMESTAMP)))
SELECT order_id, customer_id, order_date, tier FROM m WHERE rn = 1
"""

ORDERS_UNIQUE_CHECK_SQL = """
SELECT id AS order_id, count(*) AS n_records FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

ORDERS_NOT_NULL_CHECK_SQL = f"SELECT * FROM ({STG_ORDERS_SQL}) WHERE order_id IS NULL"

ORDER_STATUS_ACCEPTED_CHECK_SQL = """
SELECT status AS order_status, count(*) AS n_records FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
GROUP BY status
"""

ORDERS_CUSTOMER_RELATIONSHIP_CHECK_SQL = """
SELECT o.id AS order_id, o.user_id AS customer_id FROM shop_orders o
WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.user_id)
"""

PAYMENT_TOTAL_CHECK_SQL = """
SELECT orderid AS order_id, sum(amount) AS total_amount FROM shop_payments GROUP BY orderid HAVING sum(amount) < 0
"""

RUN_RESULTS_UNIQUE_CHECK_SQL = """
SELECT invocation_id, model_name, count(*) AS n_records FROM run_models
WHERE invocation_id IS NOT NULL AND model_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

SHOP_DATA_TESTS_SQL = f"""
WITH t AS (
  SELECT 'customers_customer_id_unique' AS test_name,
         (SELECT count(*) FROM (SELECT id FROM shop_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
           AS failures
  UNION ALL SELECT 'customers_customer_id_not_null', (SELECT count(*) FROM shop_customers WHERE id IS NULL)
  UNION ALL SELECT 'orders_order_id_unique', (SELECT count(*) FROM ({ORDERS_UNIQUE_CHECK_SQL}))
  UNION ALL SELECT 'orders_order_id_not_null', (SELECT count(*) FROM shop_orders WHERE id IS NULL)
  UNION ALL SELECT 'orders_order_status_accepted',
    (SELECT coalesce(sum(n_records), 0) FROM ({ORDER_STATUS_ACCEPTED_CHECK_SQL}))
  UNION ALL SELECT 'orders_customer_id_relationship', (SELECT count(*) FROM ({ORDERS_CUSTOMER_RELATIONSHIP_CHECK_SQL}))
  UNION ALL SELECT 'payments_total_not_negative', (SELECT count(*) FROM ({PAYMENT_TOTAL_CHECK_SQL})))
SELECT test_name, failures::BIGINT AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
"""

SOURCE_SCAN_ORDERS_SQL = "SELECT * FROM shop_orders"

MODEL_ROW_COUNTS_SQL = f"""
SELECT 'stg_customers' AS model_name, (SELECT count(*) FROM shop_customers) AS row_count
UNION ALL SELECT 'stg_orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'stg_payments', (SELECT count(*) FROM shop_payments)
UNION ALL SELECT 'customer_orders', (SELECT count(*) FROM ({CUSTOMER_ORDERS_SQL}))
UNION ALL SELECT 'dim_customers', (SELECT count(*) FROM shop_customers)
UNION ALL SELECT 'fct_orders', (SELECT count(*) FROM ({CURRENT_ORDERS_SQL}))
UNION ALL SELECT 'customer_metrics', (SELECT count(*) FROM ({CUSTOMER_METRICS_SQL}))
"""

_WINNER_ORDER_SQL = ("_etl_loaded_at DESC NULLS LAST, order_status DESC NULLS LAST, order_date DESC NULLS LAST, "
                     "customer_id DESC NULLS LAST")

# Counts of an incremental orders load with the cutoff 2026-10-01: the target
# holds rows loaded before it, the result equals a full refresh.
ROW_COUNT_AUDIT_SQL = f"""
WITH s AS (SELECT id AS order_id, user_id AS customer_id, order_date, status AS order_status, _etl_loaded_at
           FROM shop_orders WHERE id IS NOT NULL),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_WINNER_ORDER_SQL})
        AS rn FROM s WHERE _etl_loaded_at < TIMESTAMP '2026-10-01 00:00:00') WHERE rn = 1),
a AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_WINNER_ORDER_SQL})
        AS rn FROM s) WHERE rn = 1)
SELECT (SELECT count(*) FROM b) AS rows_before, (SELECT count(*) FROM a) AS rows_after,
       (SELECT count(*) FROM a WHERE order_id NOT IN (SELECT order_id FROM b)) AS rows_inserted,
       (SELECT count(*) FROM a JOIN b USING (order_id)
        WHERE a.customer_id IS DISTINCT FROM b.customer_id OR a.order_date IS DISTINCT FROM b.order_date
           OR a.order_status IS DISTINCT FROM b.order_status
           OR a._etl_loaded_at IS DISTINCT FROM b._etl_loaded_at) AS rows_updated,
       (SELECT count(*) FROM b WHERE order_id NOT IN (SELECT order_id FROM a)) AS rows_deleted
"""

# The tier history after applying the extract as of 2027-01-01.
TIER_SNAPSHOT_SCD2_SQL = """
WITH cur AS (
  SELECT customer_id, tier AS cur FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC, tier DESC NULLS LAST) AS rn
    FROM customer_tiers WHERE extracted_at <= TIMESTAMP '2027-01-01 00:00:00') WHERE rn = 1),
h AS (SELECT h.*, c.customer_id IS NOT NULL AS has_cur, c.cur FROM tier_history h LEFT JOIN cur c USING (customer_id))
SELECT customer_id, tier, valid_from,
       CASE WHEN valid_to IS NULL AND has_cur AND tier IS DISTINCT FROM cur THEN TIMESTAMP '2027-01-01 00:00:00'
            ELSE valid_to END AS valid_to
FROM h
UNION ALL
SELECT customer_id, cur, TIMESTAMP '2027-01-01 00:00:00', NULL FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM tier_history t WHERE t.customer_id = c.customer_id AND t.valid_to IS NULL
                  AND t.tier IS NOT DISTINCT FROM c.cur)
"""

ORDERS_QUALITY_GATE_SQL = """
WITH tested AS (
  SELECT *, list_filter([
      CASE WHEN user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.user_id)
           THEN 'orders_customer_id_relationship' END,
      CASE WHEN id IS NULL THEN 'orders_order_id_not_null' END,
      CASE WHEN status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
           THEN 'orders_order_status_accepted' END], lambda x: x IS NOT NULL) AS failed_tests
  FROM shop_orders o)
SELECT id AS order_id, user_id AS customer_id, order_date, status AS order_status, _etl_loaded_at,
       len(failed_tests) = 0 AS accepted, failed_tests
FROM tested
"""

ORDER_STATUS_HISTORY_SQL = """
WITH deliveries AS (
  SELECT id, _etl_loaded_at AS loaded, max(status) AS status FROM shop_orders
  WHERE id IS NOT NULL AND _etl_loaded_at IS NOT NULL GROUP BY id, _etl_loaded_at),
marked AS (
  SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS opens
  FROM deliveries WINDOW w AS (PARTITION BY id ORDER BY loaded))
SELECT id AS order_id, status AS order_status, loaded AS valid_from, lead(loaded) OVER (PARTITION BY id ORDER BY loaded) AS valid_to
FROM marked WHERE opens
"""

PAYMENTS_RECONCILIATION_SQL = f"""
WITH fct AS ({FCT_ORDERS_SQL}),
once AS (SELECT DISTINCT ON (orderid, id) orderid, id, amount FROM shop_payments),
paid AS (SELECT orderid, count(*) AS payments, coalesce(sum(amount), 0) AS cents FROM once GROUP BY orderid)
SELECT coalesce(f.order_id, p.orderid) AS order_id, f.order_id IS NOT NULL AS in_orders, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.cents, 0) * 0.01 AS DECIMAL(16,2)) AS paid, f.amount AS fact_amount,
       CAST(coalesce(p.cents, 0) * 0.01 - coalesce(f.amount, 0) AS DECIMAL(16,2)) AS difference
FROM fct f FULL JOIN paid p ON f.order_id = p.orderid
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM ({CURRENT_ORDERS_SQL})
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort_month, CAST(date_diff('month', f.cohort, a.month) AS INT) AS month_number,
       count(*) AS active_customers, any_value(s.n) AS cohort_size, count(*) / any_value(s.n) AS retention
FROM active a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort = f.cohort
GROUP BY 1, 2
"""
