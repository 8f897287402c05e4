"""Streaming loads over the warehouse's Parquet folders.

Sources are file streams over table folders, so a new file of landed pages
or staged rows is picked up by the next micro-batch.  Progress lives in each
query's checkpoint folder; a restarted query resumes from the last committed
micro-batch.  Writes that go through ``foreachBatch`` are idempotent (pages
already in the page log, orders already with a fact and periods already
current are skipped), so a micro-batch replayed after a failure adds
nothing twice.  Row validation writes to file sinks, which commit each
micro-batch exactly once.

No query uses a watermark: late rows must still become facts, and the
ledger updates any month whenever its facts arrive.  The only state is the
ledger's per courier-month aggregate and the spans in which couriers were
busy, which grow with couriers × months, not with facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmart.functions.values import too_long
from sparkmart.operators.activity import busy_spans, courier_silences
from sparkmart.operators.ledger import attach_courier_name, price_totals
from sparkmart.plans import loads
from sparkmart.plans.mart import update_ledger
from sparkmart.schemas import LEDGER_COLUMNS
from sparkmart.sources.feeds import COURIERS, DELIVERIES
from sparkmart.sources.tables import MART, Warehouse


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stage_feed_stream(wh: Warehouse, endpoint: str, checkpoint: str, max_files: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Stage landed pages of one endpoint as they arrive in the warehouse's feed_pages folder."""
    pages = wh.stream("feed_pages", max_files)

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        loads.stage_pages(wh, endpoint, batch)

    return _run(pages.writeStream.foreachBatch(stage_batch), checkpoint, available_now)


def stage_couriers_stream(wh: Warehouse, checkpoint: str, **kw) -> StreamingQuery:
    return stage_feed_stream(wh, COURIERS, checkpoint, **kw)


def stage_deliveries_stream(wh: Warehouse, checkpoint: str, **kw) -> StreamingQuery:
    return stage_feed_stream(wh, DELIVERIES, checkpoint, **kw)


def load_fact_stream(wh: Warehouse, reach: str, checkpoint: str, max_files: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Turn staged deliveries into facts as they are staged; late rows are loaded too.

    Each micro-batch grows the order and delivery dimensions from its own
    rows and the courier dimension from all staged couriers, then appends a
    fact for every order that has none.  Conflicting rows for one order fail
    the micro-batch before it writes, which stops the query.
    """
    staged = wh.stream("stg_deliveries", max_files)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("order_id").isNotNull() & ~too_long(F.col("order_id"))
                           & (F.col("order_ts") > F.lit(reach).cast("timestamp_ntz")))
        loads.load_facts(wh, rows.checkpoint(eager=True), wh.read("stg_couriers"))

    return _run(staged.writeStream.foreachBatch(load_batch), checkpoint, available_now)


def ledger_stream(wh: Warehouse, checkpoint: str, max_files: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the payout mart current from the fact table read as a stream.

    A stateful aggregation keeps count, sums and mean rating per courier key
    and month; in update mode each micro-batch receives only the periods
    that changed.  Those are priced, named and put into the mart, where only
    their months are replaced.  A micro-batch that is repeated replaces them
    with the same rows.
    """
    wh.create(MART)
    facts = wh.stream("fct_deliveries", max_files)
    totals = facts.groupBy(
        F.col("courier_id_dwh").alias("courier_id"),
        F.year("order_ts").alias("settlement_year"),
        F.month("order_ts").alias("settlement_month"),
    ).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total_sum").alias("total"),
        F.avg("rate").alias("rate_avg"),
        F.sum("tip_sum").alias("tips"),
    )

    def apply_changes(changed: DataFrame, batch_id: int) -> None:
        changed = changed.checkpoint(eager=True)
        if not changed.isEmpty():
            update_ledger(wh, price_totals(attach_courier_name(changed, wh.read("dm_couriers"))).select(*LEDGER_COLUMNS))

    writer = totals.writeStream.outputMode("update").foreachBatch(apply_changes)
    return _run(writer, checkpoint, available_now)


# Merges the spans of a courier within each task before they are shuffled.
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def silent_courier_stream(wh: Warehouse, checkpoint: str, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Raise, close and withdraw alerts on silent couriers from the fact table read as a stream.

    Each micro-batch compares all silences with the current alerts and appends
    only what differs to ``silence_alerts``: a silence that began because time
    went on, one that ended, and one that a late fact disproves.  A
    micro-batch that is repeated finds nothing left to append.
    """
    spans = busy_spans(wh.stream("fct_deliveries", max_files))

    def update_alerts(all_spans: DataFrame, batch_id: int) -> None:
        silences, alerts = courier_silences(all_spans.checkpoint(eager=True)), current_alerts(wh)
        same = (silences["courier_id"] == alerts["courier_id"]) & (silences["last_order_ts"] == alerts["last_order_ts"])
        news = silences.join(alerts, same & silences["returned_ts"].eqNullSafe(alerts["returned_ts"]), "left_anti").withColumn(
            "withdrawn", F.lit(False))
        wrong = alerts.join(silences, same, "left_anti").withColumn("withdrawn", F.lit(True))
        last = wh.read("silence_alerts").agg(F.max("change")).first()[0] or 0
        wh.append(news.unionByName(wrong).withColumn("change", F.lit(last + 1)), "silence_alerts")

    # A query keeps the settings it was started with.
    before = wh.spark.conf.get(MERGE_EARLY)
    wh.spark.conf.set(MERGE_EARLY, "true")
    try:
        return _run(spans.writeStream.outputMode("complete").foreachBatch(update_alerts), checkpoint, available_now)
    finally:
        wh.spark.conf.set(MERGE_EARLY, before)


def current_alerts(wh: Warehouse) -> DataFrame:
    """Every silence known now, one row per courier and last order before it."""
    latest = wh.read("silence_alerts").groupBy("courier_id", "last_order_ts").agg(
        F.max_by(F.struct("returned_ts", "withdrawn"), "change").alias("alert"))
    return latest.where(~F.col("alert.withdrawn")).select("courier_id", "last_order_ts", "alert.returned_ts")


def quarantine_rules() -> list:
    """Row rules for staged deliveries, first match wins."""
    return [
        ("null_order_id", F.col("order_id").isNull()),
        ("long_id", too_long(F.col("order_id")) | too_long(F.col("delivery_id")) | too_long(F.col("courier_id"))),
        ("null_order_ts", F.col("order_ts").isNull()),
    ]


def quarantine_reason():
    reason = None
    for name, cond in quarantine_rules():
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


def quarantine_stream(wh: Warehouse, clean_path: str, quarantine_path: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Split staged deliveries into clean rows and quarantined ``(id, reason)`` rows.

    Two map-only queries over the same stream, each with its own checkpoint
    and an exactly-once Parquet file sink.
    """
    staged = wh.stream("stg_deliveries", max_files)
    flagged = staged.withColumn("reason", quarantine_reason())
    bad = flagged.where(F.col("reason").isNotNull()).select("id", "reason")
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    q1 = _run(bad.writeStream.format("parquet").option("path", quarantine_path), f"{checkpoint}/quarantine", available_now)
    q2 = _run(good.writeStream.format("parquet").option("path", clean_path), f"{checkpoint}/clean", available_now)
    return q1, q2


# ---------------------------------------------------------------------------
# DuckDB statements of the streams' final results, used by tests.

QUARANTINE_SQL = """
SELECT id, CASE WHEN order_id IS NULL THEN 'null_order_id'
                WHEN length(order_id) > 30 OR length(delivery_id) > 30 OR length(courier_id) > 30 THEN 'long_id'
                WHEN order_ts IS NULL THEN 'null_order_ts' END AS reason
FROM stg_deliveries
WHERE order_id IS NULL OR length(order_id) > 30 OR length(delivery_id) > 30 OR length(courier_id) > 30
   OR order_ts IS NULL
"""

STREAM_LOAD_FACT_SQL = """
WITH b AS (SELECT DISTINCT order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, "sum", tip_sum
           FROM stg_deliveries
           WHERE order_id IS NOT NULL AND length(order_id) <= 30 AND order_ts > TIMESTAMP '2026-07-24 00:00:00'),
done AS (SELECT o.order_id_source FROM dm_orders o JOIN fct_deliveries f USING (order_id_dwh)),
cour AS (SELECT courier_id_source AS cid FROM dm_couriers WHERE courier_id_source IS NOT NULL
         UNION SELECT courier_id FROM stg_couriers WHERE courier_id IS NOT NULL)
SELECT order_id AS order_id_source, delivery_id AS delivery_id_source,
       CASE WHEN courier_id IN (SELECT cid FROM cour) THEN courier_id END AS courier_id_source,
       order_ts, delivery_ts, address, rate, tip_sum, "sum" AS total_sum
FROM b WHERE order_id NOT IN (SELECT order_id_source FROM done)
"""
