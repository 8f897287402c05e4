"""Ready-to-run jobs over a folder of warehouse tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``{name}.parquet``, and returns a DataFrame.  Read-only reports read the
folder directly.  Jobs that write copy the tables they change into a fresh
warehouse below the session's shared folder (``spark.checkpoint.dir``) and
run there, so the given folder is never modified.

The dates are those of the daily schedule this warehouse was last run on:
the mart is settled as of 2026-12-02 and the next daily load is 2026-12-05.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators import activity, checks, control, incremental, ledger, margins, staging, star, stats
from sparkmart.operators.keys import assign_keys, max_key
from sparkmart.plans import corrections, daily, loads, mart
from sparkmart.schemas import LEDGER_COLUMNS
from sparkmart.session import new_work_folder
from sparkmart.sources import feeds
from sparkmart.sources.tables import LAYER_TABLES, Warehouse, read_input
from sparkmart.streaming import jobs as streams

LEDGER_AS_OF = "2026-12-02"
LEDGER_MONTHS = 2


def _facts_and_couriers(spark, folder):
    return read_input(spark, folder, "fct_deliveries"), read_input(spark, folder, "dm_couriers")


def run_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    facts, couriers = _facts_and_couriers(spark, folder)
    return ledger.courier_ledger(facts, couriers, LEDGER_AS_OF, LEDGER_MONTHS)


def run_courier_ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    facts, couriers = _facts_and_couriers(spark, folder)
    return ledger.courier_ledger_history(facts, couriers)


def run_per_order_payout(spark: SparkSession, folder: str) -> DataFrame:
    facts, couriers = _facts_and_couriers(spark, folder)
    return ledger.per_order_payout(facts, couriers, LEDGER_AS_OF, LEDGER_MONTHS)


def run_monthly_fee_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.monthly_fee_summary(run_courier_ledger_history(spark, folder))


def run_payout_tier_mix(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.payout_tier_mix(run_courier_ledger_history(spark, folder))


def run_courier_tier_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.courier_tier_changes(run_courier_ledger_history(spark, folder))


def run_courier_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    facts, couriers = _facts_and_couriers(spark, folder)
    return ledger.courier_monthly_activity(facts, couriers)


def run_order_margins(spark: SparkSession, folder: str) -> DataFrame:
    return margins.order_margins(read_input(spark, folder, "fct_deliveries"))


def run_mart_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.mart_rule_audit(read_input(spark, folder, "dm_courier_ledger"))


def run_mart_duplicate_periods(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.mart_duplicate_periods(read_input(spark, folder, "dm_courier_ledger"))


def run_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    fresh = run_courier_ledger(spark, folder)
    first = ledger.month_start(LEDGER_AS_OF, LEDGER_MONTHS)
    return ledger.ledger_reconciliation(fresh, read_input(spark, folder, "dm_courier_ledger"), first)


# -- integrity checks and staging reports ---------------------------------------

FIRST_LOAD_REACH = "2026-07-24 00:00:00"
EXTRACTION_AS_OF = "2026-12-01"


def _tables(spark, folder):
    return lambda name: read_input(spark, folder, name)


def run_check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(_tables(spark, folder))


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(_tables(spark, folder))


def run_check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(_tables(spark, folder))


def run_check_domains(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_domains(_tables(spark, folder))


def run_dds_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return checks.dds_integrity_report(_tables(spark, folder))


def run_staging_boundary_copies(spark: SparkSession, folder: str) -> DataFrame:
    return staging.staging_boundary_copies(read_input(spark, folder, "stg_deliveries"))


def run_conflicting_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return staging.conflicting_order_rows(read_input(spark, folder, "stg_deliveries"))


def run_deduplicate_staged_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows per order; conflicting and invalid orders go to the warehouse's row quarantine."""
    wh = seeded_warehouse(spark, folder, ["stg_deliveries"], "dedupe")
    clean, set_aside = staging.split_staged_orders(wh.read("stg_deliveries"))
    wh.append(set_aside.withColumn("run_id", F.lit(None).cast("bigint")), "row_quarantine")
    return clean


def run_late_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    mark = incremental.read_mark(t("wf_settings"), "dds_fct_deliveries")
    return staging.late_staged_rows(t("stg_deliveries"), t("dm_orders"), t("fct_deliveries"),
                                    FIRST_LOAD_REACH, F.lit(mark).cast("timestamp_ntz"))


def run_unknown_courier_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return staging.unknown_courier_deliveries(t("stg_deliveries"), t("stg_couriers"))


def run_courier_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    return staging.courier_name_drift(read_input(spark, folder, "stg_couriers"))


def run_missing_delivery_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return staging.missing_delivery_keys(t("fct_deliveries"), t("dm_orders"), t("dm_deliveries"), t("stg_deliveries"))


# -- marks and incremental batches -------------------------------------------------

def run_checkpoint_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.checkpoint_lookup(read_input(spark, folder, "wf_settings"), LEDGER_AS_OF)


def run_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return incremental.high_water_mark(t("wf_settings"), t("stg_deliveries"), t("stg_couriers"))


def run_since_order_ts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    mark = incremental.read_mark(t("wf_settings"), "dds_dm_orders")
    return incremental.since(t("stg_deliveries"), "order_ts", mark).select("id", "order_id", "order_ts")


def run_since_delivery_ts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    mark = incremental.read_mark(t("wf_settings"), "dds_dm_deliveries")
    return incremental.since(t("stg_deliveries"), "delivery_ts", mark).select("id", "delivery_id", "delivery_ts")


def run_since_serial_id(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    mark = incremental.read_mark(t("wf_settings"), "dds_dm_couriers", 0)
    return incremental.since(t("stg_couriers"), "id", mark)


def run_extraction_window(spark: SparkSession, folder: str) -> DataFrame:
    from sparkmart.functions.periods import extraction_window
    return extraction_window(read_input(spark, folder, "stg_deliveries"), EXTRACTION_AS_OF)


def run_checkpoint_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return incremental.checkpoint_drift(t("wf_settings"), t("stg_deliveries"), t("stg_couriers"), t("dm_orders"),
                                        t("dm_deliveries"), t("dm_couriers"), t("fct_deliveries"))


def run_resolve_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return incremental.resolve_dimension_keys(t("stg_deliveries"), t("dm_orders"), t("dm_deliveries"), t("dm_couriers"))


def run_fact_grain_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Staged deliveries summed by the columns that identify a fact, to find amounts that repeated rows would inflate."""
    t = _tables(spark, folder)
    return star.staged_fact_sums(t("stg_deliveries"), t("dm_orders"), t("dm_deliveries"), t("dm_couriers"))


# -- couriers' work and gaps in the feed -------------------------------------------------

# The months that the mart settles next, up to the end of the day before.
OUTAGES_FROM, OUTAGES_UNTIL = "2027-01-01 00:00:00", "2027-03-15 00:00:00"


def run_courier_retention(spark: SparkSession, folder: str) -> DataFrame:
    return activity.courier_retention(read_input(spark, folder, "stg_deliveries"))


def run_courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.courier_shifts(read_input(spark, folder, "fct_deliveries"))


def run_feed_outage_hours(spark: SparkSession, folder: str) -> DataFrame:
    return activity.feed_outage_hours(read_input(spark, folder, "stg_deliveries_2027"), OUTAGES_FROM, OUTAGES_UNTIL)


# -- comparing layers and snapshots ---------------------------------------------------

def run_mart_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Courier-months that the latest refresh of the payout mart added, removed or changed."""
    return control.mart_snapshot_diff(spark.read.parquet(f"{folder}/mart_snapshots.parquet"))


def run_layer_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, amounts and tips in staging, fact and mart, side by side."""
    t = _tables(spark, folder)
    return control.layer_control_totals(staging.deduplicate_staged_deliveries(t("stg_deliveries")), t("fct_deliveries"),
                                        t("dm_courier_ledger"))


def run_courier_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name a courier was sent under, in order, kept in a table of its own."""
    wh = seeded_warehouse(spark, folder, ["stg_couriers", "dm_couriers"], "courier-history")
    return loads.load_courier_history(wh)


# -- landed feed pages ---------------------------------------------------------------

def run_feed_page_errors(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_page_errors(read_input(spark, folder, "feed_pages"))


def run_courier_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.courier_feed_scan(read_input(spark, folder, "feed_pages"))


def run_delivery_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.delivery_feed_scan(read_input(spark, folder, "feed_pages"))


def run_json_pages_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.json_pages_to_rows(read_input(spark, folder, "feed_pages"))


def run_feed_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined pages and objects per landed day, feed and reason, with the requests to repeat."""
    return feeds.quarantine_report(read_input(spark, folder, "feed_pages"))


def run_plan_feed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stages the landed pages, then lists the requests the next feed run must send."""
    wh = seeded_warehouse(spark, folder, ["feed_pages", "wf_settings"], "plan-requests")
    loads.create_layers(wh)
    loads.stage_courier_feed(wh)
    loads.stage_delivery_feed(wh)
    return loads.plan_feed_requests(wh, DAILY_AS_OF)


# -- jobs that write: each runs in a fresh warehouse seeded from the folder --------------

DAILY_AS_OF = "2026-12-05"
BACKFILL_FIRST, BACKFILL_LAST = "2026-11-20", "2026-12-01"
LANDED_RUN_DAYS = ["2026-12-02", "2026-12-03", "2026-12-04"]
ALL_TABLES = [*LAYER_TABLES, "feed_pages"]


def seeded_warehouse(spark: SparkSession, folder: str, names: list[str], label: str,
                     may_lack: bool = False) -> Warehouse:
    """A new warehouse below the shared folder that starts from ``folder``'s tables.

    The folder is read, never written: the warehouse's own appends and mart
    snapshots go to its root.  Only the tables in ``names`` are taken from
    the folder; the others start empty.  One that is missing is an error
    unless ``may_lack`` is set.
    """
    return Warehouse(spark, new_work_folder(spark, label), base=folder, base_tables=names, may_lack=may_lack)


def run_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, LAYER_TABLES, "layers", may_lack=True)
    return loads.create_layers(wh)


def run_keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["wf_settings"], "upsert")
    marks = incremental.high_water_mark(wh.read("wf_settings"), read_input(spark, folder, "stg_deliveries"),
                                        read_input(spark, folder, "stg_couriers"))
    updates = incremental.encode_marks(marks).unionByName(spark.createDataFrame(
        [("cdm_dm_courier_ledger", '{"last_as_of": "' + LEDGER_AS_OF + '"}')],
        "workflow_key string, workflow_settings string"))
    loads.save_marks(wh, updates)
    return incremental.settings_state(wh.read("wf_settings"))


def run_stage_courier_feed(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["feed_pages", "stg_couriers", "wf_settings"], "stage-couriers")
    loads.create_layers(wh)
    return loads.stage_courier_feed(wh)


def run_stage_delivery_feed(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["feed_pages", "stg_deliveries", "wf_settings"], "stage-deliveries")
    loads.create_layers(wh)
    return loads.stage_delivery_feed(wh)


def run_load_dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["stg_deliveries", "dm_orders", "wf_settings"], "dim-orders")
    return loads.load_dim_orders(wh, LEDGER_AS_OF)


def run_load_dim_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["stg_deliveries", "dm_deliveries", "wf_settings"], "dim-deliveries")
    return loads.load_dim_deliveries(wh, LEDGER_AS_OF)


def run_load_dim_couriers(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["stg_couriers", "dm_couriers", "wf_settings"], "dim-couriers")
    return loads.load_dim_couriers(wh)


FACT_LOAD_TABLES = ["stg_deliveries", "stg_couriers", "dm_orders", "dm_deliveries", "dm_couriers",
                    "fct_deliveries", "wf_settings"]


def run_load_fact_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, FACT_LOAD_TABLES, "fact")
    return loads.load_fact_deliveries(wh, LEDGER_AS_OF)


def run_resume_failed_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, FACT_LOAD_TABLES, "resume")
    return daily.resume_after_stop(wh, LEDGER_AS_OF, stop_after="facts")


def run_daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, FACT_LOAD_TABLES, "backfill")
    return daily.daily_backfill(wh, BACKFILL_FIRST, BACKFILL_LAST, as_of=LEDGER_AS_OF)


def run_initial_dds_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["stg_deliveries", "stg_couriers"], "initial")
    return daily.initial_dds_load(wh, LEDGER_AS_OF)


def run_refresh_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["fct_deliveries", "dm_couriers", "dm_courier_ledger"], "refresh")
    return mart.refresh_ledger(wh, LEDGER_AS_OF, LEDGER_MONTHS)


def run_rebuild_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["fct_deliveries", "dm_couriers", "dm_courier_ledger"], "rebuild")
    return mart.rebuild_ledger(wh)


def run_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ALL_TABLES, "daily")
    return daily.warehouse_load(wh, DAILY_AS_OF, FIRST_LOAD_REACH)


def run_replay_landed_runs(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ALL_TABLES, "replay")
    return daily.replay_landed_runs(wh, LANDED_RUN_DAYS, FIRST_LOAD_REACH)


CORRECTED_TABLES = ["fct_deliveries", "dm_orders", "dm_couriers", "dm_courier_ledger"]


def run_restate_reread_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Corrects stored facts from a later reading of past orders, and the mart's months they are in."""
    wh = seeded_warehouse(spark, folder, CORRECTED_TABLES, "restate")
    return corrections.restate_facts(wh, read_input(spark, folder, "reread_pages"))


def run_repair_unknown_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Gives facts without a courier theirs once a feed knows it, and recomputes the mart's months they are in."""
    wh = seeded_warehouse(spark, folder, [*CORRECTED_TABLES, "stg_deliveries", "stg_couriers"], "repair")
    return corrections.repair_unknown_couriers(wh, read_input(spark, folder, "reread_pages"))


def run_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys for every staged order id not yet in dm_orders, after the largest key, in staging order."""
    stg = read_input(spark, folder, "stg_deliveries")
    orders = read_input(spark, folder, "dm_orders")
    firsts = stg.where(F.col("order_id").isNotNull() & (F.length("order_id") <= 30)).groupBy("order_id").agg(
        F.min("id").alias("first_id"))
    known = orders.select(F.col("order_id_source").alias("order_id"))
    new = firsts.join(known, "order_id", "left_anti")
    keyed = assign_keys(new, ["first_id"], max_key(orders, "order_id_dwh"), "order_id_dwh")
    return keyed.select(F.col("order_id").alias("order_id_source"), "order_id_dwh", "first_id")


# DuckDB statement of what surrogate_keys returns, used by tests.
SURROGATE_KEYS_SQL = """
WITH f AS (SELECT order_id, min(id) AS first_id FROM stg_deliveries
           WHERE order_id IS NOT NULL AND length(order_id) <= 30 GROUP BY 1)
SELECT order_id AS order_id_source,
       (SELECT max(order_id_dwh) FROM dm_orders) + row_number() OVER (ORDER BY first_id) AS order_id_dwh, first_id
FROM f WHERE order_id NOT IN (SELECT order_id_source FROM dm_orders)
"""


# -- approximate dashboard statistics ---------------------------------------------------


def run_approx_active_couriers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_active_couriers_by_month(read_input(spark, folder, "fct_deliveries"))


def run_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.order_amount_quantiles(read_input(spark, folder, "fct_deliveries"))


def run_delivery_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.delivery_duration_quantiles(read_input(spark, folder, "fct_deliveries"))


# -- streaming forms -------------------------------------------------------------------------

def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_stream_stage_couriers(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["feed_pages", "stg_couriers", "wf_settings"], "stream-couriers")
    loads.create_layers(wh)
    start = max_key(wh.read("stg_couriers"), "id")
    _await(streams.stage_couriers_stream(wh, f"{wh.root}/_checkpoints/stage_couriers"))
    return wh.read("stg_couriers").where(F.col("id") > F.lit(start))


def run_stream_stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["feed_pages", "stg_deliveries", "wf_settings"], "stream-deliveries")
    loads.create_layers(wh)
    start = max_key(wh.read("stg_deliveries"), "id")
    _await(streams.stage_deliveries_stream(wh, f"{wh.root}/_checkpoints/stage_deliveries"))
    return wh.read("stg_deliveries").where(F.col("id") > F.lit(start))


def run_stream_load_fact(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, FACT_LOAD_TABLES, "stream-facts")
    loads.create_layers(wh)
    _await(streams.load_fact_stream(wh, FIRST_LOAD_REACH, f"{wh.root}/_checkpoints/facts"))
    return loads.facts_by_source(wh, wh.added("fct_deliveries"))


def run_stream_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["fct_deliveries", "dm_couriers"], "stream-ledger")
    _await(streams.ledger_stream(wh, f"{wh.root}/_checkpoints/ledger"))
    return wh.mart().select(*LEDGER_COLUMNS)


def run_stream_silent_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on couriers without an order for more than seven days, kept current by a stream of facts."""
    wh = seeded_warehouse(spark, folder, ["fct_deliveries"], "stream-silences")
    _await(streams.silent_courier_stream(wh, f"{wh.root}/_checkpoints/silences"))
    return streams.current_alerts(wh)


def run_stream_quarantine_staging(spark: SparkSession, folder: str) -> DataFrame:
    wh = seeded_warehouse(spark, folder, ["stg_deliveries"], "stream-quarantine")
    quarantine, clean = f"{wh.root}/stg_deliveries_quarantine", f"{wh.root}/stg_deliveries_clean"
    _await(*streams.quarantine_stream(wh, clean, quarantine, f"{wh.root}/_checkpoints/quarantine"))
    return spark.read.parquet(quarantine)
