"""When couriers work and when orders come in: retention, shifts, silences and feed outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.periods import period_label, ts_literal

SHIFT_BREAK_HOURS = 3
USUAL_ORDERS = 10
SILENT_AFTER = "7 days"


def courier_retention(staged: DataFrame) -> DataFrame:
    """Couriers by the month of their first order, and how many of them have orders in each later month."""
    months = staged.where(F.col("courier_id").isNotNull() & F.col("order_ts").isNotNull()).groupBy(
        "courier_id", period_label(F.col("order_ts")).alias("month")).agg(F.lit(1).alias("active"))
    first = months.groupBy("courier_id").agg(F.min("month").alias("cohort"))
    active = months.join(first, "courier_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_couriers"))
    size = F.first("active_couriers").over(Window.partitionBy("cohort").orderBy("month"))
    return active.select("cohort", "month", size.alias("cohort_size"), "active_couriers")


def _joined_shifts(pieces: DataFrame, *within: str) -> DataFrame:
    """Joins pieces of shifts that follow each other without a long break, within each value of ``within``."""
    in_order = Window.partitionBy("courier_id", *within).orderBy("shift_start", "last_order")
    long_break = F.col("shift_start") > F.lag("last_order").over(in_order) + F.expr(f"INTERVAL {SHIFT_BREAK_HOURS} HOURS")
    numbered = pieces.withColumn("starts", F.coalesce(long_break, F.lit(True)).cast("int")).withColumn(
        "shift", F.sum("starts").over(in_order))
    return numbered.groupBy("courier_id", *within, "shift").agg(
        F.min("shift_start").alias("shift_start"), F.max("last_order").alias("last_order"),
        F.max("shift_end").alias("shift_end"), F.sum("orders_count").alias("orders_count"))


def courier_shifts(facts: DataFrame) -> DataFrame:
    """Each courier's shifts: orders that follow each other with breaks of three hours at most.

    Orders are joined within each day first and the days' pieces then, so a
    courier with many orders is spread over as many tasks as there are days,
    and only a few pieces a day meet in one.
    """
    orders = facts.where(F.col("courier_id_dwh").isNotNull() & F.col("order_ts").isNotNull()).groupBy(
        F.col("courier_id_dwh").alias("courier_id"), F.to_date("order_ts").alias("day"), F.col("order_ts").alias("shift_start")).agg(
        F.greatest(F.col("order_ts"), F.max("delivery_ts")).alias("shift_end"), F.count(F.lit(1)).alias("orders_count"))
    by_day = _joined_shifts(orders.withColumn("last_order", F.col("shift_start")), "day")
    return _joined_shifts(by_day.drop("day", "shift")).select("courier_id", "shift_start", "shift_end", "orders_count")


def busy_spans(facts: DataFrame) -> DataFrame:
    """Spans of time in which a courier's orders follow each other without a silence.

    ``facts`` may be a stream.  A span stands for all orders in it, so later
    ones can be added to spans in any order with the same result.
    """
    orders = facts.where(F.col("courier_id_dwh").isNotNull() & F.col("order_ts").isNotNull())
    return orders.groupBy(F.col("courier_id_dwh").alias("courier_id"), F.session_window("order_ts", SILENT_AFTER)).agg(
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts")).drop("session_window")


def courier_silences(spans: DataFrame) -> DataFrame:
    """Times of more than seven days between an order of a courier and their next one.

    Where none follows, the latest order of any courier is taken as the present
    time, and ``returned_ts`` is NULL.
    """
    now = spans.agg(F.max("last_order_ts").alias("now"))
    returned = F.lead("first_order_ts").over(Window.partitionBy("courier_id").orderBy("first_order_ts"))
    silent = F.coalesce("returned_ts", "now") > F.col("last_order_ts") + F.expr(f"INTERVAL {SILENT_AFTER}")
    return spans.withColumn("returned_ts", returned).join(F.broadcast(now)).where(silent).select(
        "courier_id", "last_order_ts", "returned_ts")


def feed_outage_hours(staged: DataFrame, start: str, end: str) -> DataFrame:
    """Hours from ``start`` to before ``end`` without an order, though that hour of other days usually has many.

    What is usual is the median over all other days, also those without rows.
    """
    first, last = ts_literal(start), ts_literal(end)
    seen = staged.where((F.col("order_ts") >= first) & (F.col("order_ts") < last) & F.col("order_id").isNotNull()).groupBy(
        F.date_trunc("hour", "order_ts").cast("timestamp_ntz").alias("hour_start")).agg(F.countDistinct("order_id").alias("orders"))
    hours = staged.sparkSession.range(1).select(F.explode(F.sequence(
        first, last - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    counts = hours.join(seen, "hour_start", "left").select(
        "hour_start", F.hour("hour_start").alias("hour"), F.coalesce("orders", F.lit(0)).alias("orders"))
    # An hour without orders is the first of its hour's sorted counts, so the others are the rest.
    others = counts.groupBy("hour").agg(F.array_sort(F.collect_list("orders")).alias("all")).select(
        "hour", F.expr("slice(all, 2, size(all) - 1)").alias("others"))
    n = F.size("others")
    usual = (F.get("others", ((n - 1) / 2).cast("int")) + F.get("others", (n / 2).cast("int"))) / 2
    return counts.where("orders = 0").join(others.select("hour", usual.alias("usual_orders")), "hour").where(
        F.col("usual_orders") >= USUAL_ORDERS).select("hour_start", F.col("usual_orders").cast("double").alias("usual_orders"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the reports return, used by tests.

COURIER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT courier_id, strftime(order_ts, '%Y-%m') AS month FROM stg_deliveries
           WHERE courier_id IS NOT NULL AND order_ts IS NOT NULL),
c AS (SELECT courier_id, min(month) AS cohort FROM m GROUP BY 1)
SELECT cohort, month, (SELECT count(*) FROM c d WHERE d.cohort = c.cohort) AS cohort_size, count(*) AS active_couriers
FROM m JOIN c USING (courier_id) GROUP BY cohort, month
"""

COURIER_SHIFTS_SQL = """
WITH f AS (SELECT courier_id_dwh AS courier_id, order_ts, greatest(order_ts, coalesce(delivery_ts, order_ts)) AS ended,
             lag(order_ts) OVER (PARTITION BY courier_id_dwh ORDER BY order_ts) AS before
           FROM fct_deliveries WHERE courier_id_dwh IS NOT NULL AND order_ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR order_ts > before + INTERVAL 3 HOURS THEN 1 ELSE 0 END)
             OVER (PARTITION BY courier_id ORDER BY order_ts) AS shift FROM f)
SELECT courier_id, min(order_ts) AS shift_start, max(ended) AS shift_end, count(*) AS orders_count
FROM s GROUP BY courier_id, shift
"""

FEED_OUTAGE_HOURS_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMP '2027-01-01', TIMESTAMP '2027-03-14 23:00:00', INTERVAL 1 HOUR)) AS hour_start),
n AS (SELECT hour_start, (SELECT count(DISTINCT order_id) FROM stg_deliveries_2027 s
                          WHERE date_trunc('hour', s.order_ts) = hour_start) AS orders FROM h)
SELECT a.hour_start, median(b.orders)::DOUBLE AS usual_orders
FROM n a JOIN n b ON hour(a.hour_start) = hour(b.hour_start) AND a.hour_start <> b.hour_start
WHERE a.orders = 0 GROUP BY 1 HAVING median(b.orders) >= 10
"""

COURIER_SILENCES_SQL = """
WITH o AS (SELECT courier_id_dwh AS courier_id, order_ts AS last_order_ts,
                  lead(order_ts) OVER (PARTITION BY courier_id_dwh ORDER BY order_ts) AS returned_ts,
                  max(order_ts) OVER () AS now
           FROM fct_deliveries WHERE courier_id_dwh IS NOT NULL AND order_ts IS NOT NULL)
SELECT courier_id, last_order_ts, returned_ts FROM o WHERE coalesce(returned_ts, now) > last_order_ts + INTERVAL 7 DAY
"""
