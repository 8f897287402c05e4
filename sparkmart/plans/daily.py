"""The daily warehouse run and the multi-run procedures built from the loads.

``warehouse_load`` is one day's data flow: create missing tables, stage the
landed pages, grow the dimensions and append facts for every staged order
without one, then refresh the mart.  It chooses its fact batch by staging id
(everything staged after the last run it completed, within the first load's
reach), so rows staged late are still loaded, unlike a time mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.marks import ts_text
from sparkmart.functions.periods import as_date, midnight_before, ts_literal
from sparkmart.functions.values import too_long
from sparkmart.operators import incremental
from sparkmart.plans import loads
from sparkmart.plans.mart import refresh_ledger
from sparkmart.schemas import DELIVERY_FIELDS
from sparkmart.sources.feeds import DELIVERIES
from sparkmart.sources.tables import Warehouse


def warehouse_load(wh: Warehouse, as_of, reach: str, pages: DataFrame | None = None,
                   months: int = 2) -> DataFrame:
    """One daily run; returns the whole fact table by source ids afterwards.

    ``reach`` is the earliest order time the star schema covers (exclusive).
    ``pages`` restricts staging to some landed pages (default: all new ones).
    Staged rows with a NULL or over-long order id cannot become facts; they
    are set aside in ``row_quarantine``.  Conflicting rows for one order,
    counting the rows the new pages would stage, reject the run before any
    write.
    """
    loads.create_layers(wh)
    marks = incremental.read_marks(wh.read("wf_settings"))
    staged_mark = marks.get(loads.STAGED_ID_MARK)
    usable = F.col("order_id").isNotNull() & ~too_long(F.col("order_id"))

    def in_reach(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("order_ts") > F.lit(reach).cast("timestamp_ntz"))
        return rows if staged_mark is None else rows.where(F.col("id").isNull() | (F.col("id") > F.lit(staged_mark)))

    # Reject conflicting orders before any write, staging included: check the
    # staged rows together with those the new pages would add.
    parsed = loads.parse_new_pages(wh, DELIVERIES, pages)
    probe = in_reach(wh.read("stg_deliveries").select("id", *DELIVERY_FIELDS)
                     .unionByName(loads.pending_deliveries(parsed))).where(usable)
    orders = loads.check_batch(probe)
    # These rows become the batch, and are not checked again, unless staging
    # adds those of a stopped run.
    checked = None if loads.staging_was_stopped(wh, DELIVERIES) else orders

    loads.stage_courier_feed(wh, pages)
    loads.stage_delivery_feed(wh, pages, parsed)
    reached = in_reach(wh.read("stg_deliveries"))
    batch = reached.where(usable)
    couriers = wh.read("stg_couriers")
    written, written_top = loads.load_facts(wh, batch, couriers, checked=checked)
    set_aside = reached.where(~usable).select(
        "id", "order_id",
        F.when(F.col("order_id").isNull(), F.lit("null_order_id")).otherwise(F.lit("long_order_id")).alias("reason"),
        F.lit(None).cast("bigint").alias("run_id"))
    wh.append(set_aside, "row_quarantine")

    loaded = F.when(usable, F.col("order_ts")), F.when(usable, F.col("delivery_ts"))
    top = reached.agg(F.max("id").alias("id"), ts_text(F.max(loaded[0])).alias("orders"),
                      ts_text(F.max(loaded[1])).alias("deliveries")).first()
    courier_top = couriers.agg(F.max("id")).first()[0]
    loads._save(wh, [
        loads.advanced_mark(wh, "dds_fct_deliveries", written_top),
        loads.advanced_mark(wh, "dds_dm_orders", top.orders),
        loads.advanced_mark(wh, "dds_dm_deliveries", top.deliveries),
        loads.id_mark(loads.STAGED_ID_MARK, "last_load_id", top.id),
        loads.id_mark("dds_dm_couriers", "last_load_id", courier_top),
    ])
    refresh_ledger(wh, as_of, months)
    return loads.facts_by_source(wh)


def initial_dds_load(wh: Warehouse, as_of, lookback_days: int = loads.STAR_LOOKBACK_DAYS) -> DataFrame:
    """First star-schema load into empty dimensions and fact; saves the four star-schema marks."""
    loads.create_layers(wh)
    reach = midnight_before(as_of, lookback_days)
    batch = incremental.since(wh.read("stg_deliveries"), "order_ts", reach)
    couriers = wh.read("stg_couriers")
    written, written_top = loads.load_facts(wh, batch, couriers)
    loads._save(wh, [
        loads.ts_mark("dds_dm_orders", loads._max_ts_text(batch, "order_ts")),
        loads.ts_mark("dds_dm_deliveries", loads._max_ts_text(batch, "delivery_ts")),
        loads.id_mark("dds_dm_couriers", "last_load_id", couriers.agg(F.max("id")).first()[0]),
        loads.ts_mark("dds_fct_deliveries", written_top),
    ])
    return loads.facts_by_source(wh)


def resume_after_stop(wh: Warehouse, as_of, stop_after: str = "facts") -> DataFrame:
    """A fact load stopped before saving its marks, then run again; returns all facts by source ids."""
    loads.load_fact_deliveries(wh, as_of, stop_after=stop_after)
    loads.load_fact_deliveries(wh, as_of)
    return loads.facts_by_source(wh)


def daily_backfill(wh: Warehouse, first_day, last_day, as_of=None) -> DataFrame:
    """Run the fact load once per order day, each run taking rows ordered before the next midnight.

    Returns the facts the runs appended, by source ids.
    """
    day, end = as_date(first_day), as_date(last_day)
    # The fact mark only advances, so what all runs take lies between it and
    # the last midnight: staging is read once.
    marks = incremental.read_marks(wh.read("wf_settings"))
    staged = loads.fact_batch(
        wh.read("stg_deliveries"), marks, as_of or day, f"{end + dt.timedelta(days=1)} 00:00:00").cache()
    appended = []
    try:
        while day <= end:
            until = f"{day + dt.timedelta(days=1)} 00:00:00"
            appended.append(loads.load_fact_deliveries(wh, as_of or day, until=until, staged=staged))
            day += dt.timedelta(days=1)
    finally:
        staged.unpersist()
    out = appended[0]
    for part in appended[1:]:
        out = out.unionByName(part)
    return out


def replay_landed_runs(wh: Warehouse, days: list, reach: str) -> DataFrame:
    """Daily runs over the pages landed on each day, in order; returns the fact table afterwards."""
    result = None
    for day in days:
        d = as_date(day)
        pages = wh.read("feed_pages").where(
            (F.col("fetched_at") >= ts_literal(f"{d} 00:00:00"))
            & (F.col("fetched_at") < ts_literal(f"{d + dt.timedelta(days=1)} 00:00:00")))
        result = warehouse_load(wh, d, reach, pages)
    return result
