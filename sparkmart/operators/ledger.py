"""The monthly courier payout ledger and the analytics built on it.

Facts are aggregated per courier key and calendar month of the order time
before anything else happens.  Count, sum and mean all combine map-side, so
even a courier holding a third of all orders sends only one partial row per
month and task through the shuffle; courier names are joined afterwards onto
the (much smaller) aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.payout import (
    TIERS, cents, monthly_payout, per_order_payout_sum, processing_fee, reward, tier,
    tier_minimum, tier_share,
)
from sparkmart.functions.periods import month_start, period_index, trailing_months, with_period
from sparkmart.schemas import LEDGER_COLUMNS, MONEY

PERIOD = ["courier_id", "settlement_year", "settlement_month"]


def monthly_totals(facts: DataFrame, per_order: bool = False) -> DataFrame:
    """Per courier key (NULL pooled), year and month: count, total, mean rating, tips."""
    aggs = [
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total_sum").alias("total"),
        F.avg("rate").alias("rate_avg"),
        F.sum("tip_sum").alias("tips"),
    ]
    if per_order:
        for number, (_, share, minimum) in enumerate(TIERS, start=1):
            aggs.append(per_order_payout_sum(F.col("total_sum"), share, minimum).alias(f"tier{number}_payout"))
    return (
        with_period(facts.select("courier_id_dwh", "order_ts", "rate", "tip_sum", "total_sum"))
        .groupBy(F.col("courier_id_dwh").alias("courier_id"), "settlement_year", "settlement_month")
        .agg(*aggs)
    )


def attach_courier_name(df: DataFrame, couriers: DataFrame) -> DataFrame:
    """Adds ``courier_name`` by surrogate key; rows without a courier keep a NULL name."""
    names = couriers.select(F.col("courier_id_dwh").alias("courier_id"), F.col("name").alias("courier_name"))
    return df.join(names, "courier_id", "left")


def price_totals(totals: DataFrame, floor: str = "month") -> DataFrame:
    """Fee, payout and reward from monthly totals.

    ``floor="month"`` pays the tier minimum times the order count when that
    beats the share of the monthly total; ``floor="order"`` applies the
    minimum to each order (precomputed per tier during aggregation).
    """
    total, count, rate_avg, tips = F.col("total"), F.col("orders_count"), F.col("rate_avg"), F.col("tips")
    if floor == "month":
        payout = monthly_payout(total, count, rate_avg)
    elif floor == "order":
        number = tier(rate_avg)
        payout = None
        for n in range(1, len(TIERS) + 1):
            payout = (F.when(number == n, F.col(f"tier{n}_payout")) if payout is None
                      else payout.when(number == n, F.col(f"tier{n}_payout")))
    else:
        raise ValueError(f"floor must be 'month' or 'order', not {floor!r}")
    return totals.select(
        *PERIOD, "courier_name",
        count.cast("bigint").alias("orders_count"),
        total.cast(MONEY).alias("orders_total_sum"),
        rate_avg.cast("double").alias("rate_avg"),
        processing_fee(total).cast("decimal(18,4)").alias("order_processing_fee"),
        cents(payout).alias("courier_order_sum"),
        tips.cast(MONEY).alias("courier_tips_sum"),
        cents(reward(payout, tips)).alias("courier_reward_sum"),
    )


def courier_ledger(facts: DataFrame, couriers: DataFrame, as_of=None, months: int = 2,
                   floor: str = "month", partition_col: str | None = None) -> DataFrame:
    """Monthly payout per courier for the current month and ``months`` before it.

    With ``as_of=None`` the whole fact history is used.  ``partition_col``
    names the fact table's month partition column so the window also prunes
    partitions.
    """
    if as_of is not None:
        facts = trailing_months(facts, as_of, months, "order_ts", partition_col)
    totals = attach_courier_name(monthly_totals(facts, per_order=(floor == "order")), couriers)
    priced = price_totals(totals, floor)
    if floor == "order":
        return priced.select(*[c for c in LEDGER_COLUMNS if c != "order_processing_fee"])
    return priced.select(*LEDGER_COLUMNS)


def courier_ledger_history(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """The payout ledger over all facts, with no month window."""
    return courier_ledger(facts, couriers, as_of=None)


def per_order_payout(facts: DataFrame, couriers: DataFrame, as_of, months: int = 2) -> DataFrame:
    """The documented rule: the tier minimum applies to each order, not to the month."""
    return courier_ledger(facts, couriers, as_of, months, floor="order")


def monthly_fee_summary(ledger: DataFrame) -> DataFrame:
    """Company totals per settlement month from ledger rows (the pooled courier counts once)."""
    return ledger.groupBy("settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("couriers"),
        F.sum("orders_count").cast("bigint").alias("orders"),
        F.sum("orders_total_sum").cast("decimal(24,2)").alias("orders_total_sum"),
        F.sum("order_processing_fee").cast("decimal(28,4)").alias("order_processing_fee"),
        F.sum("courier_order_sum").cast("decimal(24,2)").alias("courier_order_sum"),
        F.sum("courier_tips_sum").cast("decimal(24,2)").alias("courier_tips_sum"),
        F.sum("courier_reward_sum").cast("decimal(24,2)").alias("courier_reward_sum"),
    )


def payout_tier_mix(ledger: DataFrame) -> DataFrame:
    """Per month and rating tier: courier-months, how many are paid the minimum, and the payout."""
    rate_avg = F.col("rate_avg")
    at_min = (
        F.col("orders_count") * tier_minimum(rate_avg) >= F.col("orders_total_sum") * tier_share(rate_avg)
    ) | F.col("orders_total_sum").isNull()
    return (
        ledger.withColumn("tier", tier(rate_avg))
        .withColumn("_at_min", F.col("tier").isNotNull() & at_min)
        .groupBy("settlement_year", "settlement_month", "tier")
        .agg(
            F.count(F.lit(1)).alias("courier_months"),
            F.count_if(F.col("_at_min")).alias("at_minimum"),
            F.sum("courier_order_sum").cast("decimal(24,2)").alias("payout"),
        )
    )


def courier_tier_changes(ledger: DataFrame) -> DataFrame:
    """Couriers whose payout tier changed from one settlement month to the next.

    Works on ledger rows (one per courier and month), so the window per
    courier holds one row per month, however many orders the courier has.
    Unknown couriers (NULL key) and months without a rating are left out.
    """
    rated = ledger.where(F.col("courier_id").isNotNull() & F.col("rate_avg").isNotNull()).select(
        "courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
        tier(F.col("rate_avg")).alias("tier"))
    by_month = Window.partitionBy("courier_id").orderBy("settlement_year", "settlement_month")
    prior = rated.select(
        "*",
        F.lag("tier").over(by_month).alias("previous_tier"),
        F.lag("settlement_year").over(by_month).alias("previous_year"),
        F.lag("settlement_month").over(by_month).alias("previous_month"),
    )
    consecutive = (period_index(F.col("settlement_year"), F.col("settlement_month"))
                   - period_index(F.col("previous_year"), F.col("previous_month"))) == 1
    return prior.where(consecutive & (F.col("tier") != F.col("previous_tier"))).select(
        "courier_id", "courier_name", "settlement_year", "settlement_month", "previous_tier", "tier",
        (F.col("tier") - F.col("previous_tier")).alias("change"), "orders_count")


def courier_monthly_activity(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """Per courier and month: orders, days with an order, and share of the month's orders.

    Facts are aggregated per courier-month first (map-side combined); the
    month totals are a second, tiny aggregate joined onto that result, so no
    task ever holds one courier's orders.  Unknown couriers are pooled under
    a NULL key; facts without an order time are left out.
    """
    dated = facts.where(F.col("order_ts").isNotNull()).select(
        F.col("courier_id_dwh").alias("courier_id"), F.year("order_ts").alias("settlement_year"),
        F.month("order_ts").alias("settlement_month"), F.to_date("order_ts").alias("day"))
    per_courier = dated.groupBy("courier_id", "settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("day").alias("active_days"))
    per_month = per_courier.groupBy("settlement_year", "settlement_month").agg(
        F.sum("orders").alias("_month_orders"))
    joined = attach_courier_name(per_courier.join(per_month, ["settlement_year", "settlement_month"]), couriers)
    return joined.select(
        "courier_id", "courier_name", "settlement_year", "settlement_month", "orders",
        F.col("active_days").cast("bigint").alias("active_days"),
        (F.col("orders") / F.col("_month_orders")).alias("share_of_month"))


def mart_rule_audit(mart: DataFrame) -> DataFrame:
    """Stored mart rows whose fee, payout or reward disagree with their own totals."""
    total, count, rate_avg, tips = (F.col("orders_total_sum"), F.col("orders_count"),
                                    F.col("rate_avg"), F.col("courier_tips_sum"))
    payout = monthly_payout(total, count, rate_avg)
    expected = {
        "order_processing_fee": processing_fee(total),
        "courier_order_sum": cents(payout),
        "courier_reward_sum": cents(reward(payout, tips)),
    }
    checks = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("decimal(18,4)").alias("stored"),
            value.cast("decimal(18,4)").alias("expected"),
        )
        for name, value in expected.items()
    ])
    return (
        mart.select("id", F.inline(checks))
        .where(~F.col("stored").eqNullSafe(F.col("expected")))
    )


def mart_duplicate_periods(mart: DataFrame) -> DataFrame:
    """Courier-month periods stored more than once, whether the copies agree, and the id to keep."""
    others = [c for c in mart.columns if c not in ("id", *PERIOD)]
    return (
        mart.groupBy(*PERIOD)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct(F.struct(*others)) == 1).alias("identical"),
            F.max("id").alias("keep_id"),
        )
        .where(F.col("copies") > 1)
    )


def latest_periods(mart: DataFrame) -> DataFrame:
    """One stored row per period: the one with the largest id."""
    cols = [c for c in mart.columns if c not in PERIOD]
    return mart.groupBy(*PERIOD).agg(
        F.max_by(F.struct(*cols), F.col("id")).alias("_row")
    ).select(*PERIOD, "_row.*")


def ledger_reconciliation(fresh: DataFrame, mart: DataFrame, first_month) -> DataFrame:
    """Periods from ``first_month`` where the stored mart and a fresh ledger differ.

    Periods stored more than once count by their newest row.  Courier keys
    match NULL to NULL (the pooled unknown couriers).
    """
    first = month_start(first_month, 0)
    stored = latest_periods(
        mart.where(period_index(F.col("settlement_year"), F.col("settlement_month"))
                   >= F.lit(first.year * 12 + first.month))
    )
    compared = ["orders_count", "orders_total_sum", "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]
    s = stored.select(*PERIOD, *[F.col(c).alias(f"s_{c}") for c in compared], F.lit(True).alias("s_here"))
    f = fresh.select(*[F.col(c).alias(f"f_{c}") for c in PERIOD],
                     *[F.col(c).alias(f"f_{c}") for c in compared], F.lit(True).alias("f_here"))
    cond = (
        s.courier_id.eqNullSafe(f.f_courier_id)
        & (s.settlement_year == f.f_settlement_year)
        & (s.settlement_month == f.f_settlement_month)
    )
    joined = s.join(f, cond, "full")
    differs = None
    for c in compared:
        d = ~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
        differs = d if differs is None else differs | d
    status = (
        F.when(F.col("s_here").isNull(), F.lit("missing"))
        .when(F.col("f_here").isNull(), F.lit("extra"))
        .otherwise(F.lit("changed"))
    )
    return joined.where(F.col("s_here").isNull() | F.col("f_here").isNull() | differs).select(
        F.when(F.col("s_here").isNull(), F.col("f_courier_id")).otherwise(F.col("courier_id")).alias("courier_id"),
        F.coalesce("settlement_year", "f_settlement_year").alias("settlement_year"),
        F.coalesce("settlement_month", "f_settlement_month").alias("settlement_month"),
        status.alias("status"),
        F.col("s_orders_count").alias("stored_orders"),
        F.col("f_orders_count").alias("fresh_orders"),
        F.col("s_courier_reward_sum").alias("stored_reward"),
        F.col("f_courier_reward_sum").alias("fresh_reward"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the ledger queries return, used by tests.
# Bounds are filled in with str.format: {start} is the window's first timestamp.

_TIER_CASE = """CASE WHEN {r} < 4 THEN {a} WHEN {r} < 4.5 THEN {b} WHEN {r} < 4.9 THEN {c}
                 WHEN {r} IS NOT NULL THEN {d} END"""


def _share(r):
    return _TIER_CASE.format(r=r, a="0.05", b="0.07", c="0.08", d="0.10")


def _minimum(r):
    return _TIER_CASE.format(r=r, a="100", b="150", c="175", d="200")


LEDGER_SQL_TEMPLATE = """
WITH t AS (
  SELECT courier_id_dwh AS courier_id,
         CAST(year(order_ts) AS INTEGER) AS settlement_year,
         CAST(month(order_ts) AS INTEGER) AS settlement_month,
         count(*) AS orders_count,
         CAST(sum(total_sum) AS DECIMAL(18,2)) AS total,
         avg(rate) AS rate_avg,
         CAST(sum(tip_sum) AS DECIMAL(18,2)) AS tips
  FROM fct_deliveries {where}
  GROUP BY 1, 2, 3
), p AS (
  SELECT t.*, greatest(total * {share}, orders_count * {minimum}) AS payout FROM t
)
SELECT p.courier_id, c.name AS courier_name, settlement_year, settlement_month,
       CAST(orders_count AS BIGINT) AS orders_count,
       CAST(total AS DECIMAL(14,2)) AS orders_total_sum,
       rate_avg,
       CAST(total * 0.25 AS DECIMAL(18,4)) AS order_processing_fee,
       CAST(round(payout, 2) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(round(payout + tips * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM p LEFT JOIN dm_couriers c ON c.courier_id_dwh = p.courier_id
""".replace("{share}", _share("rate_avg")).replace("{minimum}", _minimum("rate_avg"))

COURIER_LEDGER_SQL = LEDGER_SQL_TEMPLATE.replace(
    "{where}", "WHERE order_ts >= TIMESTAMP '2026-10-01 00:00:00'")
COURIER_LEDGER_HISTORY_SQL = LEDGER_SQL_TEMPLATE.replace("{where}", "")

PER_ORDER_PAYOUT_SQL = """
WITH t AS (
  SELECT courier_id_dwh AS courier_id,
         CAST(year(order_ts) AS INTEGER) AS settlement_year,
         CAST(month(order_ts) AS INTEGER) AS settlement_month,
         count(*) AS orders_count,
         CAST(sum(total_sum) AS DECIMAL(18,2)) AS total,
         avg(rate) AS rate_avg,
         CAST(sum(tip_sum) AS DECIMAL(18,2)) AS tips,
         sum(greatest(total_sum * 0.05, 100)) AS p1,
         sum(greatest(total_sum * 0.07, 150)) AS p2,
         sum(greatest(total_sum * 0.08, 175)) AS p3,
         sum(greatest(total_sum * 0.10, 200)) AS p4
  FROM fct_deliveries WHERE order_ts >= TIMESTAMP '2026-10-01 00:00:00'
  GROUP BY 1, 2, 3
), p AS (
  SELECT t.*, """ + _TIER_CASE.format(r="rate_avg", a="p1", b="p2", c="p3", d="p4") + """ AS payout FROM t
)
SELECT p.courier_id, c.name AS courier_name, settlement_year, settlement_month,
       CAST(orders_count AS BIGINT) AS orders_count,
       CAST(total AS DECIMAL(14,2)) AS orders_total_sum,
       rate_avg,
       CAST(round(payout, 2) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(round(payout + tips * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM p LEFT JOIN dm_couriers c ON c.courier_id_dwh = p.courier_id
"""

MONTHLY_FEE_SUMMARY_SQL = """
WITH l AS (""" + COURIER_LEDGER_HISTORY_SQL + """)
SELECT settlement_year, settlement_month,
       CAST(count(*) AS BIGINT) AS couriers,
       CAST(sum(orders_count) AS BIGINT) AS orders,
       CAST(sum(orders_total_sum) AS DECIMAL(24,2)) AS orders_total_sum,
       CAST(sum(order_processing_fee) AS DECIMAL(28,4)) AS order_processing_fee,
       CAST(sum(courier_order_sum) AS DECIMAL(24,2)) AS courier_order_sum,
       CAST(sum(courier_tips_sum) AS DECIMAL(24,2)) AS courier_tips_sum,
       CAST(sum(courier_reward_sum) AS DECIMAL(24,2)) AS courier_reward_sum
FROM l GROUP BY 1, 2
"""

PAYOUT_TIER_MIX_SQL = """
WITH l AS (""" + COURIER_LEDGER_HISTORY_SQL + """)
SELECT settlement_year, settlement_month,
       CAST(""" + _TIER_CASE.format(r="rate_avg", a="1", b="2", c="3", d="4") + """ AS INTEGER) AS tier,
       CAST(count(*) AS BIGINT) AS courier_months,
       CAST(count(*) FILTER (WHERE rate_avg IS NOT NULL AND (orders_total_sum IS NULL OR
            orders_count * """ + _minimum("rate_avg") + """ >= orders_total_sum * """ + _share("rate_avg") + """))
            AS BIGINT) AS at_minimum,
       CAST(sum(courier_order_sum) AS DECIMAL(24,2)) AS payout
FROM l GROUP BY 1, 2, 3
"""

MART_RULE_AUDIT_SQL = """
WITH e AS (
  SELECT id, order_processing_fee, courier_order_sum, courier_reward_sum,
         orders_total_sum * 0.25 AS e_fee,
         greatest(orders_total_sum * """ + _share("rate_avg") + """,
                  orders_count * """ + _minimum("rate_avg") + """) AS payout,
         courier_tips_sum
  FROM dm_courier_ledger
), u AS (
  SELECT id, 'order_processing_fee' AS column_name, CAST(order_processing_fee AS DECIMAL(18,4)) AS stored,
         CAST(e_fee AS DECIMAL(18,4)) AS expected FROM e
  UNION ALL
  SELECT id, 'courier_order_sum', CAST(courier_order_sum AS DECIMAL(18,4)),
         CAST(round(payout, 2) AS DECIMAL(18,4)) FROM e
  UNION ALL
  SELECT id, 'courier_reward_sum', CAST(courier_reward_sum AS DECIMAL(18,4)),
         CAST(round(payout + courier_tips_sum * 0.95, 2) AS DECIMAL(18,4)) FROM e
)
SELECT * FROM u WHERE stored IS DISTINCT FROM expected
"""

MART_DUPLICATE_PERIODS_SQL = """
SELECT courier_id, settlement_year, settlement_month,
       CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (courier_name, orders_count, orders_total_sum, rate_avg, order_processing_fee,
                       courier_order_sum, courier_tips_sum, courier_reward_sum)) = 1 AS identical,
       max(id) AS keep_id
FROM dm_courier_ledger GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LEDGER_RECONCILIATION_SQL = """
WITH fresh AS (""" + COURIER_LEDGER_SQL + """),
stored AS (
  SELECT * FROM dm_courier_ledger
  WHERE settlement_year * 12 + settlement_month >= 2026 * 12 + 10
  QUALIFY row_number() OVER (PARTITION BY courier_id, settlement_year, settlement_month ORDER BY id DESC) = 1
)
SELECT coalesce(s.courier_id, f.courier_id) AS courier_id,
       coalesce(s.settlement_year, f.settlement_year) AS settlement_year,
       coalesce(s.settlement_month, f.settlement_month) AS settlement_month,
       CASE WHEN s.id IS NULL THEN 'missing' WHEN f.settlement_year IS NULL THEN 'extra' ELSE 'changed' END AS status,
       s.orders_count AS stored_orders, f.orders_count AS fresh_orders,
       s.courier_reward_sum AS stored_reward, f.courier_reward_sum AS fresh_reward
FROM stored s FULL JOIN fresh f
  ON s.courier_id IS NOT DISTINCT FROM f.courier_id
 AND s.settlement_year = f.settlement_year AND s.settlement_month = f.settlement_month
WHERE s.id IS NULL OR f.settlement_year IS NULL
   OR s.orders_count IS DISTINCT FROM f.orders_count
   OR s.orders_total_sum IS DISTINCT FROM f.orders_total_sum
   OR s.courier_order_sum IS DISTINCT FROM f.courier_order_sum
   OR s.courier_tips_sum IS DISTINCT FROM f.courier_tips_sum
   OR s.courier_reward_sum IS DISTINCT FROM f.courier_reward_sum
"""

COURIER_TIER_CHANGES_SQL = """
WITH l AS (""" + COURIER_LEDGER_HISTORY_SQL + """),
t AS (
  SELECT courier_id, courier_name, settlement_year, settlement_month, orders_count,
         CAST(""" + _TIER_CASE.format(r="rate_avg", a="1", b="2", c="3", d="4") + """ AS INTEGER) AS tier
  FROM l WHERE courier_id IS NOT NULL AND rate_avg IS NOT NULL),
p AS (
  SELECT *, lag(tier) OVER w AS previous_tier, lag(settlement_year * 12 + settlement_month) OVER w AS previous_period
  FROM t WINDOW w AS (PARTITION BY courier_id ORDER BY settlement_year, settlement_month))
SELECT courier_id, courier_name, settlement_year, settlement_month, previous_tier, tier,
       tier - previous_tier AS change, orders_count
FROM p WHERE settlement_year * 12 + settlement_month - previous_period = 1 AND tier <> previous_tier
"""

COURIER_MONTHLY_ACTIVITY_SQL = """
WITH c AS (
  SELECT courier_id_dwh AS courier_id, CAST(year(order_ts) AS INTEGER) AS settlement_year,
         CAST(month(order_ts) AS INTEGER) AS settlement_month, CAST(count(*) AS BIGINT) AS orders,
         CAST(count(DISTINCT CAST(order_ts AS DATE)) AS BIGINT) AS active_days
  FROM fct_deliveries WHERE order_ts IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT settlement_year, settlement_month, sum(orders) AS n FROM c GROUP BY 1, 2)
SELECT c.courier_id, d.name AS courier_name, c.settlement_year, c.settlement_month, c.orders, c.active_days,
       CAST(c.orders AS DOUBLE) / m.n AS share_of_month
FROM c JOIN m USING (settlement_year, settlement_month)
LEFT JOIN dm_couriers d ON d.courier_id_dwh = c.courier_id
"""
