"""The grain of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that identify one fact row when staged rows are summed to the fact grain.
FACT_GRAIN = ["order_id_dwh", "delivery_id_dwh", "courier_id_dwh", "order_ts", "delivery_ts", "address", "rate"]


def fact_grain(resolved: DataFrame) -> DataFrame:
    """Staged rows with resolved keys summed to the fact grain: tips and order amounts added up.

    Rows that share the three keys, both times, address and rating become
    one fact whose ``tip_sum`` and ``total_sum`` are the sums of theirs.
    """
    return resolved.groupBy(*FACT_GRAIN).agg(
        F.sum("tip_sum").cast("decimal(14,2)").alias("tip_sum"),
        F.sum("sum").cast("decimal(14,2)").alias("total_sum"),
        F.count(F.lit(1)).alias("staged_rows"),
    )


def staged_fact_sums(staged: DataFrame, orders: DataFrame, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """All staged deliveries summed to the fact grain, with the number of staged rows behind each sum.

    More than one row means that a feed sent an order again; its sums then
    exceed the stored fact's, which counts every order once.
    """
    for dimension, name in ((orders, "order_id"), (deliveries, "delivery_id"), (couriers, "courier_id")):
        keys = dimension.select(F.col(f"{name}_source").alias(name), f"{name}_dwh")
        staged = staged.join(keys, name, "left")
    return fact_grain(staged)


# DuckDB statement of what the sums are, used by tests.
STAGED_FACT_SUMS_SQL = """
SELECT o.order_id_dwh, d.delivery_id_dwh, c.courier_id_dwh, order_ts, delivery_ts, address, rate,
       sum(tip_sum) AS tip_sum, sum("sum") AS total_sum, count(*) AS staged_rows
FROM stg_deliveries s LEFT JOIN dm_orders o ON o.order_id_source = s.order_id
LEFT JOIN dm_deliveries d ON d.delivery_id_source = s.delivery_id
LEFT JOIN dm_couriers c ON c.courier_id_source = s.courier_id GROUP BY ALL
"""
