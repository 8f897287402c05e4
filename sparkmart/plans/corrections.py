"""Corrections to facts that are already loaded, carried through to the payout mart.

Each correction appends the facts it changes to ``fact_changes`` and then has
the mart recompute their months.  Changes are numbered, and the mart notes the
last one it has taken in, so a run that stopped between the two writes is
completed by the next, which finds nothing left to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.values import too_long
from sparkmart.plans import loads, mart
from sparkmart.sources import feeds
from sparkmart.sources.tables import Warehouse

# Columns of a fact that a later reading of its order may change, and the feed's field of each.
RESTATED = {"address": "address", "delivery_ts": "delivery_ts", "rate": "rate", "tip_sum": "tip_sum", "total_sum": "sum"}


def change_facts(wh: Warehouse, facts: DataFrame) -> None:
    """Let ``facts`` take the place of the stored ones with the same order keys."""
    change = wh.max_key("fact_changes", "change") + 1
    wh.append(facts.withColumn("change", F.lit(change)), "fact_changes")
    wh.record_key("fact_changes", "change", change)


def _latest_readings(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Each order as last read; objects that do not convert are quarantined, once."""
    read = feeds.typed_deliveries(feeds.page_objects(feeds.read_requests(pages, feeds.DELIVERIES), feeds.DELIVERIES))
    read = read.withColumn("reason", loads.refusal()).checkpoint()
    known = wh.read("feed_quarantine").where(F.col("endpoint") == feeds.DELIVERIES).select("page_id", "position")
    refused = read.where(F.col("reason").isNotNull()).join(known, ["page_id", "position"], "left_anti")
    wh.append(refused.select("page_id", "position", F.lit(feeds.DELIVERIES).alias("endpoint"), "reason",
                             F.lit(None).cast("string").alias("detail"), F.lit(None).cast("bigint").alias("run_id")),
              "feed_quarantine")
    return read.where(F.col("reason").isNull() & F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max_by(F.struct(*[F.col(field).alias(f"new_{column}") for column, field in RESTATED.items()]),
                 F.struct("fetched_at", "page_id", "position")).alias("new")).select("order_id", "new.*")


def restate_facts(wh: Warehouse, pages: DataFrame, stop_after: str | None = None) -> DataFrame:
    """Correct facts from a later reading of their orders; returns the changed ones.

    ``pages`` are landed pages of the later reading.  A request that failed
    gives nothing, and orders without a fact are left to the fact load.
    ``stop_after='facts'`` ends the run before the mart, as a stopped job would.
    """
    new = _latest_readings(wh, pages)
    orders = wh.read("dm_orders").select(F.col("order_id_source").alias("order_id"), "order_id_dwh").join(new, "order_id")
    found = wh.facts().join(orders, "order_id_dwh")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in sorted(RESTATED)]))
    # Frozen, since the facts it is compared with are about to change.
    changed = found.withColumn("changed_columns", differing).where(F.size("changed_columns") > 0).select(
        "order_id_dwh", "delivery_id_dwh", "courier_id_dwh", "order_ts", *[F.col(f"new_{c}").alias(c) for c in RESTATED],
        "changed_columns").checkpoint()
    if not changed.isEmpty():
        change_facts(wh, changed)
    if stop_after != "facts":
        mart.settle_changed_months(wh)
    return changed.select("order_id_dwh", "delivery_ts", "address", "rate", "tip_sum", "total_sum", "changed_columns")


def repair_unknown_couriers(wh: Warehouse, pages: DataFrame, stop_after: str | None = None) -> DataFrame:
    """Give facts without a courier the one their order was staged with, once a feed knows that courier.

    A courier that the dimension lacks is added first.  Orders staged with
    more than one courier stay as they are.  ``stop_after`` ('couriers' or
    'facts') ends the run there, as a stopped job would.
    """
    orders = wh.read("dm_orders").select("order_id_dwh", F.col("order_id_source").alias("order_id"))
    pooled = wh.facts().where(F.col("courier_id_dwh").isNull()).drop("courier_id_dwh").join(orders, "order_id_dwh")
    staged = wh.read("stg_deliveries").join(pooled.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.min("courier_id").alias("courier_id"), F.max("courier_id").alias("other")).where("courier_id = other").drop("other")
    # Couriers of the feed come after all staged ones, in the order they were read.
    read = feeds.courier_feed_scan(pages).select(
        F.struct(F.lit(1).alias("later"), "request_id", "page_offset", "position").alias("place"), "courier_id", "name")
    sent = wh.read("stg_couriers").select(
        F.struct(F.lit(0).alias("later"), F.col("id").alias("request_id"), F.lit(0).cast("bigint").alias("page_offset"),
                 F.lit(0).alias("position")).alias("place"), "courier_id", "name").unionByName(read)
    known = sent.where(F.col("courier_id").isNotNull() & ~too_long(F.col("courier_id"))).join(
        staged, "courier_id", "left_semi").groupBy("courier_id").agg(
        F.min("place").alias("place"), F.min_by("name", F.struct(F.col("name").isNull(), "place")).alias("name"))
    before = wh.read("dm_couriers").select(F.col("courier_id_source").alias("courier_id")).distinct().withColumn(
        "stored", F.lit(True))
    # Frozen, since the dimension and the facts are about to change.
    repaired = pooled.join(staged, "order_id").join(known, "courier_id").join(before, "courier_id", "left").withColumn(
        "courier_added", F.col("stored").isNull()).checkpoint()
    if not repaired.isEmpty():
        loads.add_couriers(wh, repaired.select("courier_id", "name", F.col("place").alias("id")))
        if stop_after == "couriers":
            return repaired.limit(0)
        keys = wh.read("dm_couriers").groupBy(F.col("courier_id_source").alias("courier_id")).agg(
            F.min("courier_id_dwh").alias("courier_id_dwh"))
        repaired = repaired.join(keys, "courier_id").checkpoint()
        change_facts(wh, repaired)
    else:
        repaired = repaired.withColumn("courier_id_dwh", F.lit(None).cast("bigint"))
    if stop_after != "facts":
        mart.settle_changed_months(wh)
    return repaired.select("order_id_dwh", F.col("courier_id").alias("courier_id_source"), "courier_id_dwh", "courier_added")
