"""Reports that compare layers and mart snapshots, and the history of courier names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.periods import with_period

PERIOD = ["courier_id", "settlement_year", "settlement_month"]
COMPARED = ["courier_name", "courier_order_sum", "courier_reward_sum", "courier_tips_sum", "order_processing_fee",
            "orders_count", "orders_total_sum", "rate_avg"]
TOTAL = "decimal(24,2)"


def latest_per_period(mart: DataFrame, row_id: str, columns: list[str]) -> DataFrame:
    """One row per courier-month: where it is stored more than once, the one written last."""
    return mart.groupBy(*PERIOD).agg(F.max_by(F.struct(*columns), F.col(row_id)).alias("row")).select(*PERIOD, "row.*")


def mart_snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Courier-months added, removed or changed between the two latest snapshots of the payout mart."""
    taken = [r[0] for r in snapshots.select("taken_at").distinct().orderBy(F.desc("taken_at")).limit(2).collect()]
    new, old = (latest_per_period(snapshots.where(F.col("taken_at") == F.lit(t).cast("timestamp_ntz")), "row_id", COMPARED)
                .withColumn("held", F.lit(True)) if t is not None else None for t in [*taken, None, None][:2])
    new = new if new is not None else latest_per_period(snapshots, "row_id", COMPARED).withColumn("held", F.lit(True))
    old = old if old is not None else new.limit(0)
    n, o = new.alias("n"), old.alias("o")
    same_period = F.lit(True)
    for c in PERIOD:
        same_period &= F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    both = n.join(o, same_period, "full")
    status = F.when(F.col("o.held").isNull(), "added").when(F.col("n.held").isNull(), "removed").otherwise("changed")
    differing = F.filter(F.array(*[F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in COMPARED]),
                         lambda c: c.isNotNull())
    columns = F.when(status == "changed", differing).otherwise(F.array().cast("array<string>"))
    return both.select(
        *[F.coalesce(f"n.{c}", f"o.{c}").alias(c) for c in PERIOD], status.alias("status"), columns.alias("changed_columns"),
        F.col("o.orders_count").alias("old_orders"), F.col("n.orders_count").alias("new_orders"),
        F.col("o.courier_reward_sum").alias("old_reward"), F.col("n.courier_reward_sum").alias("new_reward"),
    ).where((F.col("status") != "changed") | (F.size("changed_columns") > 0))


def layer_control_totals(staged: DataFrame, facts: DataFrame, mart: DataFrame) -> DataFrame:
    """Orders, amounts and tips per month in staging, fact and mart, to show where money is lost between them.

    ``staged`` holds one clean row per order.  Each layer is totalled on its own
    and only the monthly totals are brought together.
    """
    stored = latest_per_period(mart, "id", ["orders_count", "orders_total_sum", "courier_tips_sum"])
    layers = {
        "staged": (with_period(staged), F.count(F.lit(1)), "sum", "tip_sum"),
        "fact": (with_period(facts), F.count(F.lit(1)), "total_sum", "tip_sum"),
        "mart": (stored, F.sum("orders_count"), "orders_total_sum", "courier_tips_sum"),
    }
    parts = None
    for name, (rows, orders, amount, tips) in layers.items():
        totals = rows.groupBy("settlement_year", "settlement_month").agg(
            orders.alias(f"{name}_orders"), F.sum(amount).alias(f"{name}_amount"), F.sum(tips).alias(f"{name}_tips"))
        parts = totals if parts is None else parts.unionByName(totals, allowMissingColumns=True)
    return parts.groupBy("settlement_year", "settlement_month").agg(
        *[F.coalesce(F.max(f"{n}_orders"), F.lit(0)).cast("bigint").alias(f"{n}_orders") for n in layers],
        *[F.max(f"{n}_{what}").cast(TOTAL).alias(f"{n}_{what}") for what in ("amount", "tips") for n in layers])


def name_starts(couriers: DataFrame) -> DataFrame:
    """Staged rows that begin a new name of their courier: courier_id, name, from_id.

    A courier sent without any name has one row, with a NULL name.
    """
    sent = couriers.where(F.col("courier_id").isNotNull())
    in_order = Window.partitionBy("courier_id").orderBy("id")
    named = sent.where(F.col("name").isNotNull()).withColumn("before", F.lag("name").over(in_order))
    starts = named.where(F.col("before").isNull() | (F.col("before") != F.col("name"))).select(
        "courier_id", "name", F.col("id").alias("from_id"))
    nameless = sent.groupBy("courier_id").agg(F.max("name").alias("name"), F.min("id").alias("from_id")).where(
        F.col("name").isNull())
    return starts.unionByName(nameless)


def name_history(starts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Numbered versions of every courier's name, from the rows that begin them."""
    in_order = Window.partitionBy("courier_id").orderBy("from_id")
    has_name = F.max(F.col("name").isNotNull()).over(Window.partitionBy("courier_id"))
    # A courier that was first sent without a name loses that version once it has one.
    kept = starts.withColumn("has_name", has_name).where(F.col("name").isNotNull() | ~F.col("has_name"))
    numbered = kept.select("courier_id", F.row_number().over(in_order).alias("version"), "name", "from_id",
                           F.lead("from_id").over(in_order).alias("to_id"))
    keys = dimension.groupBy(F.col("courier_id_source").alias("courier_id")).agg(F.min("courier_id_dwh").alias("courier_id_dwh"))
    return numbered.join(keys, "courier_id", "left").select(
        "courier_id", "version", "courier_id_dwh", "name", "from_id", "to_id", F.col("to_id").isNull().alias("is_current"))


# ---------------------------------------------------------------------------
# DuckDB statements of what the reports return, used by tests.

_CHANGED = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in COMPARED)
_SAME = " AND ".join(f"n.{c} IS NOT DISTINCT FROM o.{c}" for c in PERIOD)
MART_SNAPSHOT_DIFF_SQL = f"""
WITH t AS (SELECT taken_at, row_number() OVER (ORDER BY taken_at DESC) AS k FROM (SELECT DISTINCT taken_at FROM mart_snapshots)),
s AS (SELECT m.*, t.k FROM mart_snapshots m JOIN t USING (taken_at) WHERE t.k <= 2
      QUALIFY row_number() OVER (PARTITION BY t.k, {', '.join(PERIOD)} ORDER BY row_id DESC) = 1),
d AS (SELECT {', '.join(f'coalesce(n.{c}, o.{c}) AS {c}' for c in PERIOD)},
      CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
      list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS differing,
      o.orders_count AS old_orders, n.orders_count AS new_orders,
      o.courier_reward_sum AS old_reward, n.courier_reward_sum AS new_reward
      FROM (SELECT * FROM s WHERE k = 1) n FULL JOIN (SELECT * FROM s WHERE k = 2) o ON {_SAME})
SELECT {', '.join(PERIOD)}, status, CASE WHEN status = 'changed' THEN differing ELSE [] END AS changed_columns,
       old_orders, new_orders, old_reward, new_reward
FROM d WHERE status <> 'changed' OR len(differing) > 0
"""

COURIER_DIMENSION_HISTORY_SQL = """
WITH n AS (SELECT courier_id, name, id, lag(name) OVER (PARTITION BY courier_id ORDER BY id) AS b
           FROM stg_couriers WHERE courier_id IS NOT NULL AND name IS NOT NULL),
v AS (SELECT courier_id, name, id AS from_id FROM n WHERE b IS NULL OR b <> name
      UNION ALL SELECT courier_id, NULL, min(id) FROM stg_couriers WHERE courier_id IS NOT NULL
      GROUP BY courier_id HAVING max(name) IS NULL),
k AS (SELECT courier_id_source AS courier_id, min(courier_id_dwh) AS courier_id_dwh FROM dm_couriers GROUP BY 1)
SELECT courier_id, row_number() OVER w AS version, courier_id_dwh, name, from_id, lead(from_id) OVER w AS to_id,
       lead(from_id) OVER w IS NULL AS is_current
FROM v LEFT JOIN k USING (courier_id) WINDOW w AS (PARTITION BY courier_id ORDER BY from_id)
"""
