"""Approximate monthly statistics over the whole fact table, for dashboards.

Distinct couriers use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries.  Both are partial aggregates: each task builds a small sketch of
its rows and only the sketches are shuffled, so the cost stays one scan of
the fact columns involved, however many orders a month or a courier holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; keeps estimates well
# inside a 5% error.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/ACCURACY of the month's rows.
QUANTILE_ACCURACY = 10000


def _month(df: DataFrame) -> list:
    return [F.year("order_ts").alias("settlement_year"), F.month("order_ts").alias("settlement_month")]


def approx_active_couriers_by_month(facts: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL courier keys per calendar month of the order time."""
    return facts.where(F.col("order_ts").isNotNull()).groupBy(*_month(facts)).agg(
        F.approx_count_distinct("courier_id_dwh", DISTINCT_RSD).cast("double").alias("active_couriers"))


def order_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month, with the exact count."""
    rows = facts.where(F.col("order_ts").isNotNull() & F.col("total_sum").isNotNull())
    q = F.percentile_approx(F.col("total_sum").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy(*_month(rows)).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "settlement_year", "settlement_month", "orders",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def delivery_duration_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of order-to-delivery minutes per month.

    Deliveries stamped before their order are counted exactly and left out of
    the quantiles.
    """
    rows = facts.where(F.col("order_ts").isNotNull() & F.col("delivery_ts").isNotNull())
    # The difference of two zone-less times has no daylight saving in it.
    parts = [F.extract(F.lit(unit), F.col("delivery_ts") - F.col("order_ts")) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")]
    minutes = (parts[0] * 1440 + parts[1] * 60 + parts[2]).cast("double") + parts[3].cast("double") / 60
    on_time = F.when(F.col("delivery_ts") >= F.col("order_ts"), minutes)
    q = F.percentile_approx(on_time, [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy(*_month(rows)).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delivery_ts") < F.col("order_ts")).alias("early_deliveries"),
        q.alias("_q"),
    ).select("settlement_year", "settlement_month", "deliveries", "early_deliveries",
             F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))
