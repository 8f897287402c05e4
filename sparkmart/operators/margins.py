"""What each order leaves the company once its part of the courier's payout is paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.payout import cents, monthly_payout, processing_fee, tier_minimum, tier_share
from sparkmart.functions.periods import with_period
from sparkmart.operators.keys import rank_within_groups
from sparkmart.operators.ledger import PERIOD, _minimum, _share, monthly_totals


def _attach(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Joins ``found`` on ``keys``, NULL to NULL."""
    renamed = found.withColumnsRenamed({k: f"of_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return rows.join(renamed, same).drop(*[f"of_{k}" for k in keys])


def order_margins(facts: DataFrame) -> DataFrame:
    """One row per fact: its processing fee, its part of the monthly payout, and the difference.

    An order's part is its total times the tier's share, or the tier's minimum
    where the month is paid by minimum.  Parts are rounded down to cents; the
    cents then missing from the month's payout go to the largest remainders,
    ties to the smaller order key.  Remainders are counted first: only orders
    with the one remainder at which a month's cents run out have to be ranked,
    so a courier with a large share of all orders is never sorted as a whole.
    A month without a rating has no payout, and its parts are NULL; so are
    the fee and margin of an order without a total.
    """
    totals = monthly_totals(facts)
    total, count, rate_avg = F.col("total"), F.col("orders_count"), F.col("rate_avg")
    months = totals.select(
        *PERIOD, (cents(monthly_payout(total, count, rate_avg)) * 100).cast("bigint").alias("owed"),
        F.when(total * tier_share(rate_avg) > count * tier_minimum(rate_avg), tier_share(rate_avg)).alias("share"),
        tier_minimum(rate_avg).alias("minimum"))
    orders = with_period(facts.select("order_id_dwh", F.col("courier_id_dwh").alias("courier_id"), "order_ts",
                                      "total_sum")).drop("order_ts")
    # Parts in hundredths of a cent are whole numbers.
    exact = F.when(F.col("share").isNull(), F.col("minimum")).otherwise(
        F.coalesce("total_sum", F.lit(0)) * F.col("share"))
    parts = _attach(orders, months, PERIOD).withColumn("exact", (exact * 10000).cast("bigint")).withColumn(
        "rest", F.pmod("exact", F.lit(100))).withColumn("down", F.expr("(exact - rest) div 100"))

    month = Window.partitionBy(*PERIOD)
    larger = month.orderBy(F.desc("rest")).rowsBetween(Window.unboundedPreceding, -1)
    rests = parts.groupBy(*PERIOD, "rest").agg(F.count(F.lit(1)).alias("rows"), F.sum("down").alias("paid"), F.first("owed").alias("owed"))
    cents_for = rests.select(*PERIOD, "rest", "rows", (
        F.col("owed") - F.sum("paid").over(month) - F.coalesce(F.sum("rows").over(larger), F.lit(0))).alias("left"))

    placed = _attach(parts, cents_for, [*PERIOD, "rest"])
    runs_out = F.coalesce((F.col("left") > 0) & (F.col("left") < F.col("rows")), F.lit(False))
    ranked = rank_within_groups(placed.filter(runs_out), PERIOD, ["order_id_dwh", "total_sum"], "place")
    paid = placed.filter(~runs_out).withColumn("place", F.lit(1).cast("bigint")).unionByName(ranked)
    part = ((F.col("down") + (F.col("place") <= F.col("left")).cast("int")) * F.lit("0.01").cast("decimal(3,2)")).cast(
        "decimal(14,2)")
    return paid.select("order_id_dwh", *PERIOD, processing_fee(F.col("total_sum")).cast("decimal(18,4)").alias("processing_fee"),
                       part.alias("payout_part")).withColumn(
        "margin", (F.col("processing_fee") - F.col("payout_part")).cast("decimal(18,4)"))


# What order_margins returns, as a DuckDB statement for tests.
ORDER_MARGINS_SQL = """
WITH f AS (
  SELECT order_id_dwh, courier_id_dwh AS courier_id, CAST(year(order_ts) AS INTEGER) AS settlement_year,
         CAST(month(order_ts) AS INTEGER) AS settlement_month, total_sum, rate
  FROM fct_deliveries
), g AS (
  SELECT courier_id, settlement_year, settlement_month, count(*) AS n,
         CAST(sum(total_sum) AS DECIMAL(18,2)) AS total, avg(rate) AS rate_avg
  FROM f GROUP BY 1, 2, 3
), p AS (
  SELECT f.*, round(greatest(total * {share}, n * {minimum}), 2) * 100 AS owed,
         100 * CASE WHEN total * {share} > n * {minimum} THEN coalesce(total_sum, 0) * {share} ELSE {minimum} END AS part
  FROM f JOIN g ON f.courier_id IS NOT DISTINCT FROM g.courier_id
    AND f.settlement_year IS NOT DISTINCT FROM g.settlement_year
    AND f.settlement_month IS NOT DISTINCT FROM g.settlement_month
), d AS (
  SELECT *, owed - sum(floor(part)) OVER (PARTITION BY courier_id, settlement_year, settlement_month) AS missing,
         row_number() OVER (PARTITION BY courier_id, settlement_year, settlement_month
                            ORDER BY part - floor(part) DESC, order_id_dwh, total_sum) AS place
  FROM p
), e AS (
  SELECT *, CAST((CAST(floor(part) AS BIGINT) + CASE WHEN place <= missing THEN 1 ELSE 0 END) * 0.01 AS DECIMAL(14,2))
         AS payout_part FROM d
)
SELECT order_id_dwh, courier_id, settlement_year, settlement_month,
       CAST(total_sum * 0.25 AS DECIMAL(18,4)) AS processing_fee, payout_part,
       CAST(total_sum * 0.25 - payout_part AS DECIMAL(18,4)) AS margin
FROM e
""".replace("{share}", _share("rate_avg")).replace("{minimum}", _minimum("rate_avg"))
