"""Loads that write the warehouse: staging landed pages, growing the
dimensions, appending facts, and saving each mark after its data.

Every load is safe to repeat.  Pages already handled are listed in the page
log; dimension rows are added only for source ids not yet present; facts
only for orders without one.  Marks are appended to the checkpoint log only
after the data they describe has been written, so a run stopped anywhere is
completed by running it again.  Checks that would reject a batch (conflicting
orders, missing or over-long ids, dangling keys) run before the first write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions import marks as M
from sparkmart.functions.periods import day_bounds, midnight_before
from sparkmart.functions.values import content_hash, too_long
from sparkmart.operators import control, incremental
from sparkmart.operators.keys import assign_keys
from sparkmart.schemas import DELIVERY_FIELDS
from sparkmart.sources import feeds
from sparkmart.sources.tables import LAYER_TABLES, Warehouse

STAR_LOOKBACK_DAYS = incremental.STAR_LOOKBACK_DAYS
FIRST_EXTRACTION_DAYS = 7
# Mark of the daily load: the largest staging id it has turned into facts.
STAGED_ID_MARK = "dds_fct_staged_id"
# Up to so many ids are sent to every executor, so that tables are scanned for them, not shuffled.
FEW_IDS = 100_000
# Where a courier staging run notes the feed mark it will save.
COURIERS_READ = ("wf_settings", "last_courier_id")


class LoadError(RuntimeError):
    """A batch breaks a declared rule; nothing of it was written."""


def _narrowed(rows: DataFrame, ids: DataFrame, count: int | None) -> DataFrame:
    """``rows`` without those that match none of up to ``count`` ids, or all rows if these are or may be many.

    This only spares the join that follows from shuffling rows it would drop.
    """
    return rows.join(F.broadcast(ids), ids.columns, "left_semi") if count is not None and count <= FEW_IDS else rows


# -- layers and marks ----------------------------------------------------------------

def create_layers(wh: Warehouse) -> DataFrame:
    """Create missing staging, star-schema and mart tables; report every table's columns as they are stored."""
    for name in LAYER_TABLES:
        wh.create(name)
    rows = []
    for name in LAYER_TABLES:
        for ordinal, field in enumerate(wh.stored_schema(name).fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString(), ordinal))
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, data_type string, ordinal int")


def save_marks(wh: Warehouse, updates) -> int:
    """Append the ``(workflow_key, workflow_settings)`` updates that change the current state.

    ``updates`` is a list of pairs or a DataFrame of them; either way it holds
    at most one row per workflow key, as does the current state, so both are
    compared on the Spark driver.  New rows get run ids above every existing
    one.  Returns the number of rows appended; unchanged marks add nothing.
    """
    if isinstance(updates, DataFrame):
        updates = [(r.workflow_key, r.workflow_settings) for r in updates.collect()]
    current, top = incremental.read_state(wh.read("wf_settings"))
    changed = sorted((k, v) for k, v in dict(updates).items() if current.get(k) != v)
    if changed:
        rows = [(top + n, k, v) for n, (k, v) in enumerate(changed, start=1)]
        wh.append(wh.spark.createDataFrame(rows, "run_id bigint, workflow_key string, workflow_settings string"),
                  "wf_settings")
    return len(changed)


def ts_mark(key: str, value: str | None) -> tuple[str, str] | None:
    return None if value is None else (key, '{"last_load_date": "' + value + '"}')


def id_mark(key: str, json_key: str, value: int | None) -> tuple[str, str] | None:
    return None if value is None else (key, '{"' + json_key + '": "' + str(int(value)) + '"}')


def _save(wh: Warehouse, pairs) -> int:
    pairs = [p for p in pairs if p is not None]
    if not pairs:
        return 0
    return save_marks(wh, pairs)


def _max_ts_text(df: DataFrame, col: str) -> str | None:
    return df.agg(M.ts_text(F.max(col)).alias("m")).first().m


def _fail_if_any(df: DataFrame, message: str) -> None:
    bad = df.limit(5).collect()
    if bad:
        raise LoadError(f"{message}: {[tuple(r) for r in bad]}")


def _fail_on_counts(df: DataFrame, rules: dict, **extra):
    """Count every rule's offending rows in one pass; raise naming the rules broken.

    ``extra`` aggregates ride along in the same pass; the first one's value is returned.
    """
    aggs = [F.count_if(cond).alias(f"r{i}") for i, cond in enumerate(rules.values())]
    aggs += [expr.alias(name) for name, expr in extra.items()]
    counts = df.agg(*aggs).first()
    broken = [f"{name} ({counts[i]})" for i, name in enumerate(rules) if counts[i]]
    if broken:
        raise LoadError("batch rejected: " + ", ".join(broken))
    return counts[len(rules)] if extra else None


# -- staging landed pages --------------------------------------------------------------

def _new_pages(wh: Warehouse, endpoint: str, pages: DataFrame | None) -> DataFrame:
    pages = wh.read("feed_pages") if pages is None else pages
    handled = wh.read("feed_page_log").where(F.col("endpoint") == endpoint).select("page_id")
    return pages.where(F.col("endpoint") == endpoint).join(handled, "page_id", "left_anti")


def _quarantine_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    reason = F.when(F.col("http_status") != 200, F.lit("status")).otherwise(F.lit("body"))
    return pages.where(~F.col("_usable")).select(
        "page_id", F.lit(None).cast("int").alias("position"), "endpoint", reason.alias("reason"),
        F.col("body").alias("detail"))


def stage_courier_feed(wh: Warehouse, pages: DataFrame | None = None) -> DataFrame:
    """Stage new /couriers pages: one staging row per object, bad pages and objects quarantined."""
    return _stage(wh, feeds.COURIERS, pages)


def stage_delivery_feed(wh: Warehouse, pages: DataFrame | None = None,
                        parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Stage new /deliveries pages into typed rows, bad pages and objects quarantined.

    ``parsed`` hands over what ``parse_new_pages`` made of the same pages.
    """
    return _stage(wh, feeds.DELIVERIES, pages, parsed=parsed)


def stage_pages(wh: Warehouse, endpoint: str, pages: DataFrame) -> DataFrame:
    """Stage the given landed pages of one endpoint (pages already handled are skipped)."""
    return _stage(wh, endpoint, pages)


def refusal() -> Column:
    """Why a typed delivery object goes to quarantine; NULL for those that are staged."""
    return (F.when(F.size("long_ids") > 0, F.concat(F.lit("too_long:"), F.array_join("long_ids", ",")))
            .when(F.size("bad_fields") > 0, F.concat(F.lit("bad_value:"), F.array_join("bad_fields", ","))))


def _parse(pages: DataFrame, endpoint: str) -> DataFrame:
    """Objects of usable pages as staging rows, with ``_reason`` set for those to quarantine."""
    objects = feeds.page_objects(pages, endpoint)
    if endpoint == feeds.COURIERS:
        rows = objects.select("page_id", "position", F.col("_id").alias("courier_id"), "name")
        reason = F.when(too_long(F.col("courier_id")), F.lit("too_long:_id"))
    else:
        rows, reason = feeds.typed_deliveries(objects), refusal()
    return rows.withColumn("_reason", reason)


def _staging_table(endpoint: str) -> str:
    return "stg_couriers" if endpoint == feeds.COURIERS else "stg_deliveries"


def parse_new_pages(wh: Warehouse, endpoint: str, pages: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The endpoint's new pages and their objects, each cached, so that JSON is parsed once however often they are read."""
    new_pages = _new_pages(wh, endpoint, pages).withColumn("_usable", feeds.is_usable(endpoint)).cache()
    return new_pages, _parse(new_pages.where("_usable"), endpoint).cache()


def _stage(wh: Warehouse, endpoint: str, pages: DataFrame | None, stop_after: str | None = None,
           parsed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Stage new pages of one endpoint.

    Order of writes: quarantine, then the page log with each page's reserved
    id block, then the rows, then the feed mark, and the key mark last.  A run
    stopped after the log leaves blocks above the recorded key mark.  The next
    run stages those without rows again into the same ids and saves the feed
    mark, so no page is lost or staged twice and the marks end up as if the
    run had not stopped.  ``stop_after`` ('log', 'rows' or 'mark') ends the
    run there, as a stopped job would.
    """
    table = _staging_table(endpoint)
    _restage_missing_blocks(wh, endpoint)
    new_pages, rows = parsed or parse_new_pages(wh, endpoint, pages)
    good = rows.where(F.col("_reason").isNull())
    stats = good.agg(F.count(F.lit(1)).alias("n"),
                     *([M.ts_text(F.max("order_ts")).alias("top")] if endpoint == feeds.DELIVERIES else [])).first()
    start = wh.max_key(table, "id")
    staged = None
    blocks = wh.spark.createDataFrame([], "page_id bigint, first_id bigint, rows bigint")
    if stats.n:
        # Frozen, so the log's id blocks and the written rows agree.
        staged = assign_keys(good, ["page_id", "position"], start, "id").checkpoint(eager=True)
        blocks = staged.groupBy("page_id").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("rows"))

    bad_objects = rows.where(F.col("_reason").isNotNull()).select(
        "page_id", "position", F.lit(endpoint).alias("endpoint"), F.col("_reason").alias("reason"),
        F.lit(None).cast("string").alias("detail"))
    quarantine = _quarantine_pages(new_pages, endpoint).unionByName(bad_objects)
    wh.append(quarantine.withColumn("run_id", F.lit(None).cast("bigint")), "feed_quarantine")
    log = new_pages.join(blocks, "page_id", "left").select(
        "page_id", "endpoint",
        F.when(F.col("_usable"), F.lit("staged")).otherwise(F.lit("quarantined")).alias("outcome"),
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("bigint").alias("run_id"),
        "first_id", F.coalesce("rows", F.lit(0)).alias("rows"))
    if staged is not None and endpoint == feeds.COURIERS:
        read = incremental.read_marks(wh.read("wf_settings")).get("stg_couriers", 0) + stats.n
        wh.record_key(*COURIERS_READ, read)
    wh.append(log, "feed_page_log")
    rows.unpersist()
    new_pages.unpersist()
    if stop_after == "log":
        return wh.read(table).limit(0)

    if staged is not None:
        wh.append(staged, table)
        if stop_after == "rows":
            return wh.read(table).limit(0)
        _save_feed_mark(wh, endpoint, start)
        if stop_after == "mark":
            return wh.read(table).limit(0)
        wh.record_key(table, "id", start + stats.n)
    return wh.read(table).where(F.col("id") > F.lit(start))


def _save_feed_mark(wh: Warehouse, endpoint: str, above: int) -> None:
    """Advance the feed's mark over the rows staged with ids ``above`` the given one.

    The courier mark counts rows read; it was planned before the rows were
    written, so saving it again after a stop does not count them twice.
    """
    if endpoint == feeds.COURIERS:
        _save(wh, [id_mark("stg_couriers", "last_courier_id", wh.recorded_keys().get(COURIERS_READ))])
        return
    top = _max_ts_text(wh.read("stg_deliveries").where(F.col("id") > F.lit(above)), "order_ts")
    _save(wh, [advanced_mark(wh, "stg_deliveries", top)])


def advanced_mark(wh: Warehouse, key: str, top: str | None) -> tuple[str, str] | None:
    """The time mark ``key`` at ``top``, or None if the saved one is as late."""
    saved = incremental.read_marks(wh.read("wf_settings")).get(key)
    return ts_mark(key, top) if top is not None and (saved is None or _ts_after(wh, top, saved)) else None


def pending_deliveries(parsed: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The delivery rows staging would add from parsed pages, without writing anything (ids NULL)."""
    return parsed[1].where(F.col("_reason").isNull()).select(F.lit(None).cast("bigint").alias("id"), *DELIVERY_FIELDS)


def _unconfirmed_blocks(wh: Warehouse, endpoint: str) -> tuple[DataFrame, int | None]:
    """Logged pages whose id block lies above the recorded key mark, and the lowest of these ids."""
    table = _staging_table(endpoint)
    recorded = wh.read("key_marks").where(
        (F.col("table_name") == table) & (F.col("column_name") == "id")).agg(F.max("max_key")).first()[0]
    pending = wh.read("feed_page_log").where(
        (F.col("endpoint") == endpoint) & (F.col("rows") > 0) & (F.col("first_id") > F.lit(recorded or 0)))
    return pending, pending.agg(F.min("first_id")).first()[0]


def staging_was_stopped(wh: Warehouse, endpoint: str) -> bool:
    """Whether the next staging run has to make up for one that stopped."""
    return _unconfirmed_blocks(wh, endpoint)[1] is not None


def _restage_missing_blocks(wh: Warehouse, endpoint: str) -> None:
    """Stage again the logged pages whose reserved id block never reached the table."""
    table = _staging_table(endpoint)
    pending, lowest = _unconfirmed_blocks(wh, endpoint)
    if lowest is None:
        return
    present = wh.read(table).where(F.col("id") >= F.lit(lowest)).select(F.col("id").alias("first_id"))
    missing = pending.join(present, "first_id", "left_anti").select("page_id", "first_id").cache()
    if missing.count():
        pages = wh.read("feed_pages").join(missing, "page_id")
        good = _parse(pages.drop("first_id"), endpoint).where(F.col("_reason").isNull()).join(missing, "page_id")
        in_page = Window.partitionBy("page_id").orderBy("position")
        restaged = good.withColumn("id", (F.col("first_id") + F.row_number().over(in_page) - 1).cast("bigint"))
        wh.append(restaged, table)
    top = pending.agg(F.max(F.col("first_id") + F.col("rows") - 1)).first()[0]
    _save_feed_mark(wh, endpoint, lowest - 1)
    wh.record_key(table, "id", int(top))
    missing.unpersist()


def _ts_after(wh: Warehouse, a: str, b: str) -> bool:
    return wh.spark.range(1).select(
        (F.lit(a).cast("timestamp_ntz") > F.lit(b).cast("timestamp_ntz")).alias("x")).first().x


def plan_feed_requests(wh: Warehouse, as_of) -> DataFrame:
    """The requests the next feed run sends: onward from the saved marks, and again where none succeeded.

    Delivery requests run from the saved time to the last second before ``as_of``;
    without one they reach back a week.
    """
    marks = incremental.read_marks(wh.read("wf_settings"))
    first, last = day_bounds(as_of, FIRST_EXTRACTION_DAYS)
    onward = wh.spark.createDataFrame([
        (feeds.COURIERS, "next", None, None, marks.get("stg_couriers", 0)),
        (feeds.DELIVERIES, "next", (marks.get("stg_deliveries") or first)[:19], last, 0),
    ], "endpoint string, reason string, request_from string, request_to string, start_offset bigint")
    bounds = ["request_from", "request_to"]
    failed = feeds.request_outcomes(wh.read("feed_pages"), feeds.DELIVERIES).groupBy(*bounds).agg(
        F.max("succeeded").alias("succeeded")).where(~F.col("succeeded"))
    return onward.unionByName(failed.select(
        F.lit(feeds.DELIVERIES).alias("endpoint"), F.lit("repeat").alias("reason"), *bounds,
        F.lit(0).cast("bigint").alias("start_offset")))


# -- dimensions ---------------------------------------------------------------------------

def load_dim_orders(wh: Warehouse, as_of) -> DataFrame:
    settings = wh.read("wf_settings")
    mark = incremental.read_mark(settings, "dds_dm_orders", midnight_before(as_of, STAR_LOOKBACK_DAYS))
    batch = incremental.since(wh.read("stg_deliveries"), "order_ts", mark).select("id", "order_id", "order_ts").cache()
    _fail_if_any(batch.where(F.col("order_id").isNull() | too_long(F.col("order_id"))),
                 "NULL or over-long order ids in the batch")
    new = _grow(wh, "dm_orders", batch, "order_id", "order_id_dwh")
    _save(wh, [ts_mark("dds_dm_orders", _max_ts_text(batch, "order_ts"))])
    batch.unpersist()
    return new.select("order_id_source", "order_id_dwh")


def load_dim_deliveries(wh: Warehouse, as_of) -> DataFrame:
    settings = wh.read("wf_settings")
    mark = incremental.read_mark(settings, "dds_dm_deliveries", midnight_before(as_of, STAR_LOOKBACK_DAYS))
    batch = incremental.since(wh.read("stg_deliveries"), "delivery_ts", mark).select(
        "id", "delivery_id", "delivery_ts").cache()
    _fail_if_any(batch.where(too_long(F.col("delivery_id"))), "over-long delivery ids in the batch")
    new = _grow(wh, "dm_deliveries", batch, "delivery_id", "delivery_id_dwh")
    _save(wh, [ts_mark("dds_dm_deliveries", _max_ts_text(batch, "delivery_ts"))])
    batch.unpersist()
    return new.select("delivery_id_source", "delivery_id_dwh")


def load_dim_couriers(wh: Warehouse) -> DataFrame:
    settings = wh.read("wf_settings")
    mark = incremental.read_mark(settings, "dds_dm_couriers", 0)
    batch = incremental.since(wh.read("stg_couriers"), "id", mark).cache()
    _fail_if_any(batch.where(too_long(F.col("courier_id"))), "over-long courier ids in the batch")
    new = _grow(wh, "dm_couriers", batch, "courier_id", "courier_id_dwh", {"name": "name"})
    top = batch.agg(F.max("id").alias("m")).first().m
    _save(wh, [id_mark("dds_dm_couriers", "last_load_id", top)])
    batch.unpersist()
    return new.select("courier_id_source", "courier_id_dwh", "name")


def add_couriers(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Add those couriers of ``batch`` (courier_id, name and id, their order) that the dimension lacks."""
    return _grow(wh, "dm_couriers", batch, "courier_id", "courier_id_dwh", {"name": "name"})


def _grow(wh: Warehouse, dim: str, batch: DataFrame, id_col: str, key: str, attrs: dict | None = None,
          at_most: int | None = None, keys_written: list | None = None, recorded: dict | None = None) -> DataFrame:
    """Add the batch's distinct, non-NULL ids that ``dim`` lacks; returns the new rows.

    ``batch`` has ``id_col`` and ``id`` (staging id).  New keys follow the
    largest existing key in order of each id's smallest staging id; ``attrs``
    maps dimension columns to staging columns taken from that row.  A daily
    batch is small next to a dimension that grows with the facts: if it has
    ``at_most`` a few ids, the dimension is scanned for them, not shuffled.
    The new largest key is recorded, or added to ``keys_written`` for the
    caller to record together with others in one append.
    """
    source_col = f"{id_col}_source"
    attrs = attrs or {}
    firsts = batch.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min("id").alias("first_id"),
        *[F.min_by(F.col(c), F.col("id")).alias(out) for out, c in attrs.items()],
    )
    existing = wh.read(dim)
    known = _narrowed(existing.select(F.col(source_col).alias(id_col)), firsts.select(id_col), at_most)
    # Deterministic given the inputs, so a cached copy lost with an executor is
    # recomputed to the same rows.
    new = firsts.join(known, id_col, "left_anti").cache()
    count = new.count()
    if count == 0:
        new.unpersist()
        return existing.limit(0)
    start = wh.max_key(dim, key, recorded)
    keyed = assign_keys(new, ["first_id"], start, key)
    wh.append(keyed.select(F.col(id_col).alias(source_col), key, *attrs.keys()), dim)
    if keys_written is None:
        wh.record_key(dim, key, start + count)
    else:
        keys_written.append((dim, key, start + count))
    new.unpersist()
    return wh.read(dim).where(F.col(key) > F.lit(start))


def load_courier_history(wh: Warehouse) -> DataFrame:
    """Add newly staged courier names to their history; returns all versions.

    The table keeps only the rows that begin a version, so it is appended to and
    never rewritten; a rerun adds nothing.
    """
    known = wh.read("dm_courier_names").select("courier_id", "from_id")
    new = control.name_starts(wh.read("stg_couriers")).join(known, ["courier_id", "from_id"], "left_anti")
    wh.append(new, "dm_courier_names")
    return control.name_history(wh.read("dm_courier_names"), wh.read("dm_couriers"))


# -- facts ----------------------------------------------------------------------------------

def distinct_contents(batch: DataFrame) -> DataFrame:
    """The batch's rows without copies, with each one's smallest staging id."""
    return batch.groupBy(*DELIVERY_FIELDS).agg(F.min("id").alias("first_id"))


def orders_without_facts(wh: Warehouse, batch: DataFrame, count: int) -> DataFrame:
    """The ids of those of the batch's ``count`` orders that have no fact yet."""
    staged = batch.select("order_id").distinct()
    known = _narrowed(wh.read("dm_orders").select(F.col("order_id_source").alias("order_id"), "order_id_dwh"), staged, count)
    facts = _narrowed(wh.facts().select("order_id_dwh"), known.select("order_id_dwh"), count)
    with_fact = known.join(facts, "order_id_dwh", "left_semi")
    return staged.join(with_fact, "order_id", "left_anti")


def check_batch(batch: DataFrame) -> int:
    """Fail before any write on NULL or over-long order ids, over-long delivery ids, or conflicting orders.

    Returns the number of orders.

    All rows of the batch count, also those of orders that have a fact.  Rows
    are compared by a hash of their nine fields and of which are NULL, so one
    narrow row per order is shuffled.
    """
    content = content_hash(DELIVERY_FIELDS)
    per_order = batch.groupBy("order_id").agg(
        F.min(content).alias("lowest"), F.max(content).alias("highest"),
        F.max(too_long(F.col("delivery_id"))).alias("long_other"))
    return _fail_on_counts(per_order, {
        "NULL order id": F.col("order_id").isNull(),
        "order id over 30 characters": too_long(F.col("order_id")),
        "delivery id over 30 characters": F.col("long_other"),
        "order staged with conflicting contents": F.col("lowest") != F.col("highest"),
    }, orders=F.count(F.lit(1)))


def resolve_facts(wh: Warehouse, candidates: DataFrame, count: int) -> DataFrame:
    """Facts with surrogate keys for ``count`` checked candidate rows (one per order)."""
    orders = _narrowed(wh.read("dm_orders").select(F.col("order_id_source").alias("order_id"), "order_id_dwh"),
                       candidates.select("order_id"), count)
    deliveries = _narrowed(wh.read("dm_deliveries").select(
        F.col("delivery_id_source").alias("delivery_id"), "delivery_id_dwh"), candidates.select("delivery_id"), count)
    couriers = wh.read("dm_couriers").where(F.col("courier_id_source").isNotNull()).select(
        F.col("courier_id_source").alias("courier_id"), "courier_id_dwh")
    return (
        candidates.join(orders, "order_id", "left").join(deliveries, "delivery_id", "left")
        .join(couriers, "courier_id", "left")
        .select(
            "order_id_dwh", "delivery_id_dwh", "courier_id_dwh", "order_ts", "delivery_ts", "address", "rate",
            "tip_sum", F.col("sum").alias("total_sum"),
            F.col("order_id").alias("order_id_source"), F.col("delivery_id").alias("delivery_id_source"),
            F.when(F.col("courier_id_dwh").isNotNull(), F.col("courier_id")).alias("courier_id_source"),
        )
    )


def check_facts(facts: DataFrame) -> str | None:
    """Unique, non-NULL order keys and resolvable delivery keys before the facts are written.

    Returns the largest order time among the facts (the next fact mark).
    """
    per_key = facts.groupBy("order_id_dwh").agg(
        F.count(F.lit(1)).alias("n"), F.max("order_ts").alias("latest"),
        F.max(F.col("delivery_id_dwh").isNull() & F.col("delivery_id_source").isNotNull()).alias("lost"))
    return _fail_on_counts(per_key, {
        "order without a key": F.col("order_id_dwh").isNull(),
        "delivery without a key": F.col("lost"),
        "order key repeated": F.col("n") > 1,
    }, latest=M.ts_text(F.max("latest")))


def load_facts(wh: Warehouse, batch: DataFrame, courier_batch: DataFrame,
               stop_after: str | None = None, checked: int | None = None) -> tuple[DataFrame, str | None]:
    """Grow the three dimensions from one batch, then append one fact per new order.

    Returns the appended facts by source ids (a checkpointed snapshot, so it
    stays valid after the tables change) and their largest order time (the
    next fact mark; None when nothing was appended).  ``stop_after``
    ('dimensions' or 'facts') ends the run early without saving marks, as a
    stopped job would.  ``checked`` is what ``check_batch`` returned, if it
    has passed these very rows.
    """
    count = check_batch(batch) if checked is None else checked
    # Most orders of a whole staging table have facts: full rows are taken only
    # of the others, and shuffled only if these are many.
    new_orders = orders_without_facts(wh, batch, count).cache()
    new_count = new_orders.count()
    of_new = F.broadcast(new_orders) if new_count <= FEW_IDS else new_orders
    candidates = distinct_contents(batch.join(of_new, "order_id", "left_semi")).cache()
    growth = [
        ("dm_orders", candidates.select(F.col("first_id").alias("id"), "order_id"),
         "order_id", "order_id_dwh", None, new_count),
        ("dm_deliveries", batch.select("id", "delivery_id").where(F.col("delivery_id").isNotNull()),
         "delivery_id", "delivery_id_dwh", None, count),
        ("dm_couriers", courier_batch, "courier_id", "courier_id_dwh", {"name": "name"}, None),
    ]
    keys_written: list = []
    recorded = wh.recorded_keys()
    # The dimensions do not depend on each other, and each is a folder of its own.
    with ThreadPoolExecutor(len(growth)) as pool:
        loads = [pool.submit(inheritable_thread_target(wh.spark)(_grow), wh, *args, keys_written, recorded) for args in growth]
    for load in loads:
        load.result()
    if keys_written:
        wh.record_keys(keys_written)
    if stop_after == "dimensions":
        candidates.unpersist()
        new_orders.unpersist()
        return candidates.limit(0), None
    # A frozen copy: the result must not be recomputed after the facts change.
    facts = resolve_facts(wh, candidates, new_count).checkpoint(eager=True)
    candidates.unpersist()
    new_orders.unpersist()
    latest = check_facts(facts)
    wh.append(facts, "fct_deliveries")
    return facts.select(
        "order_id_source", "delivery_id_source", "courier_id_source", "order_ts", "delivery_ts", "address",
        "rate", "tip_sum", "total_sum"), latest


def fact_batch(staged: DataFrame, marks: dict, as_of, until: str | None = None) -> DataFrame:
    """Staged rows after the fact mark and before ``until``."""
    mark = marks.get("dds_fct_deliveries", midnight_before(as_of, STAR_LOOKBACK_DAYS))
    batch = incremental.since(staged, "order_ts", mark)
    return batch if until is None else batch.where(F.col("order_ts") < F.lit(until).cast("timestamp_ntz"))


def load_fact_deliveries(wh: Warehouse, as_of, stop_after: str | None = None, until: str | None = None,
                         staged: DataFrame | None = None) -> DataFrame:
    """The fact load: staged rows after the fact mark become facts; the mark advances after them.

    ``until`` (exclusive order time) limits the batch, for replaying day by day.
    ``staged`` is a part of staging that holds the whole batch, if the caller has one at hand.
    """
    marks = incremental.read_marks(wh.read("wf_settings"))
    # The batch is read several times, and staging does not change during the load.
    batch = fact_batch(wh.read("stg_deliveries") if staged is None else staged, marks, as_of, until).cache()
    courier_batch = incremental.since(wh.read("stg_couriers"), "id", marks.get("dds_dm_couriers", 0))
    try:
        written, latest = load_facts(wh, batch, courier_batch, stop_after)
    finally:
        batch.unpersist()
    if stop_after is None:
        _save(wh, [ts_mark("dds_fct_deliveries", latest)])
    return written


def facts_by_source(wh: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """The fact table, or the given part of it, with source ids in place of surrogate keys."""
    facts = wh.facts() if facts is None else facts
    orders = wh.read("dm_orders").select("order_id_dwh", "order_id_source")
    deliveries = wh.read("dm_deliveries").select("delivery_id_dwh", "delivery_id_source")
    couriers = wh.read("dm_couriers").select("courier_id_dwh", "courier_id_source")
    return (
        facts.join(orders, "order_id_dwh", "left").join(deliveries, "delivery_id_dwh", "left")
        .join(couriers, "courier_id_dwh", "left")
        .select("order_id_source", "delivery_id_source", "courier_id_source", "order_ts", "delivery_ts",
                "address", "rate", "tip_sum", "total_sum")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the loads return over the tables as given, used by tests.

_CUR = "(SELECT workflow_key, arg_max(workflow_settings, run_id) AS p FROM wf_settings GROUP BY 1)"


def _mark(key: str, kind: str = "TIMESTAMP") -> str:
    return f"(SELECT CAST(json_extract_string(p, '$.*')[1] AS {kind}) FROM {_CUR} c WHERE c.workflow_key = '{key}')"


_NINE = 'order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, "sum", tip_sum'

LOAD_DIM_ORDERS_SQL = f"""
WITH f AS (SELECT order_id, min(id) AS first_id FROM stg_deliveries
           WHERE order_ts > {_mark('dds_dm_orders')} AND order_id IS NOT NULL GROUP BY 1)
SELECT order_id AS order_id_source,
       (SELECT max(order_id_dwh) FROM dm_orders) + row_number() OVER (ORDER BY first_id) AS order_id_dwh
FROM f WHERE order_id NOT IN (SELECT order_id_source FROM dm_orders)
"""

LOAD_DIM_DELIVERIES_SQL = f"""
WITH f AS (SELECT delivery_id, min(id) AS first_id FROM stg_deliveries
           WHERE delivery_ts > {_mark('dds_dm_deliveries')} AND delivery_id IS NOT NULL GROUP BY 1)
SELECT delivery_id AS delivery_id_source,
       (SELECT max(delivery_id_dwh) FROM dm_deliveries) + row_number() OVER (ORDER BY first_id) AS delivery_id_dwh
FROM f WHERE delivery_id NOT IN (SELECT delivery_id_source FROM dm_deliveries WHERE delivery_id_source IS NOT NULL)
"""

LOAD_DIM_COURIERS_SQL = f"""
WITH f AS (SELECT courier_id, min(id) AS first_id, arg_min(name, id) AS name FROM stg_couriers
           WHERE id > {_mark('dds_dm_couriers', 'BIGINT')} AND courier_id IS NOT NULL GROUP BY 1)
SELECT courier_id AS courier_id_source,
       (SELECT max(courier_id_dwh) FROM dm_couriers) + row_number() OVER (ORDER BY first_id) AS courier_id_dwh, name
FROM f WHERE courier_id NOT IN (SELECT courier_id_source FROM dm_couriers WHERE courier_id_source IS NOT NULL)
"""

_NEW_FACTS = f"""
WITH b AS (SELECT DISTINCT {_NINE} FROM stg_deliveries WHERE order_ts > {_mark('dds_fct_deliveries')} {{until}}),
done AS (SELECT o.order_id_source FROM dm_orders o JOIN fct_deliveries f USING (order_id_dwh)),
cour AS (SELECT courier_id_source AS cid FROM dm_couriers WHERE courier_id_source IS NOT NULL
         UNION SELECT courier_id FROM stg_couriers
               WHERE id > {_mark('dds_dm_couriers', 'BIGINT')} AND courier_id IS NOT NULL)
SELECT order_id AS order_id_source, delivery_id AS delivery_id_source,
       CASE WHEN courier_id IN (SELECT cid FROM cour) THEN courier_id END AS courier_id_source,
       order_ts, delivery_ts, address, rate, tip_sum, "sum" AS total_sum
FROM b WHERE order_id NOT IN (SELECT order_id_source FROM done)
"""

LOAD_FACT_DELIVERIES_SQL = _NEW_FACTS.replace("{until}", "")

DAILY_BACKFILL_SQL = _NEW_FACTS.replace("{until}", "AND order_ts < TIMESTAMP '2026-12-02 00:00:00'")

FACTS_BY_SOURCE_SQL = """
SELECT o.order_id_source, d.delivery_id_source, c.courier_id_source, f.order_ts, f.delivery_ts, f.address,
       f.rate, f.tip_sum, f.total_sum
FROM fct_deliveries f LEFT JOIN dm_orders o USING (order_id_dwh)
LEFT JOIN dm_deliveries d USING (delivery_id_dwh) LEFT JOIN dm_couriers c USING (courier_id_dwh)
"""

RESUME_FAILED_LOAD_SQL = FACTS_BY_SOURCE_SQL + "\nUNION ALL\nSELECT * FROM (" + LOAD_FACT_DELIVERIES_SQL + ")"

INITIAL_DDS_LOAD_SQL = f"""
WITH b AS (SELECT DISTINCT {_NINE} FROM stg_deliveries WHERE order_ts > TIMESTAMP '2026-08-24 00:00:00')
SELECT order_id AS order_id_source, delivery_id AS delivery_id_source,
       CASE WHEN courier_id IN (SELECT courier_id FROM stg_couriers WHERE courier_id IS NOT NULL)
            THEN courier_id END AS courier_id_source,
       order_ts, delivery_ts, address, rate, tip_sum, "sum" AS total_sum
FROM b
"""
