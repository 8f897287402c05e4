"""Incremental loading state: the checkpoint log, marks and newer-than-mark batches.

The checkpoint table is an append-only log ``(run_id, workflow_key,
workflow_settings)``; a key's current payload is the one with the largest
``run_id``.  Saving a mark appends a row, so a crash never leaves a key
half-written, and marks are only appended after their data is written.

A mark is read once into a literal on the Spark driver (one value per key),
which lets the newer-than-mark filter reach the Parquet scan as a pushed
predicate instead of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions import marks as M
from sparkmart.functions.periods import midnight_before

# First-run defaults: the feed looks back 7 days, the star-schema loads 100.
FEED_LOOKBACK_DAYS = 7
STAR_LOOKBACK_DAYS = 100


def current_payloads(settings: DataFrame) -> DataFrame:
    """Current payload per workflow key (from the row with the largest run_id)."""
    return settings.groupBy("workflow_key").agg(
        F.max_by("workflow_settings", "run_id").alias("workflow_settings"),
        F.max("run_id").alias("run_id"),
    )


def decoded_marks(settings: DataFrame) -> DataFrame:
    """Current mark per key decoded as ``mark_ts`` (timestamp keys) or ``mark_id`` (the others)."""
    cur = current_payloads(settings)
    is_ts = F.col("workflow_key").isin(*sorted(M.TIMESTAMP_MARKS))
    return cur.select(
        "workflow_key",
        F.when(is_ts, M.decode_ts(F.col("workflow_settings"))).alias("mark_ts"),
        F.when(~is_ts, M.decode_id(F.col("workflow_settings"))).alias("mark_id"),
    )


def default_marks(spark, as_of) -> DataFrame:
    """First-run default of each loader's mark."""
    feed = midnight_before(as_of, FEED_LOOKBACK_DAYS)
    star = midnight_before(as_of, STAR_LOOKBACK_DAYS)
    rows = [
        ("stg_couriers", None, 0), ("stg_deliveries", feed, None), ("dds_dm_orders", star, None),
        ("dds_dm_deliveries", star, None), ("dds_fct_deliveries", star, None), ("dds_dm_couriers", None, 0),
    ]
    df = spark.createDataFrame(rows, "workflow_key string, default_ts string, default_id bigint")
    return df.withColumn("default_ts", F.col("default_ts").cast("timestamp_ntz"))


def checkpoint_lookup(settings: DataFrame, as_of) -> DataFrame:
    """Current mark of each loader, or its first-run default where none is saved."""
    defaults = default_marks(settings.sparkSession, as_of)
    saved = decoded_marks(settings)
    joined = defaults.join(saved, "workflow_key", "left")
    found = F.col("mark_ts").isNotNull() | F.col("mark_id").isNotNull()
    return joined.select(
        "workflow_key",
        F.when(found, F.col("mark_ts")).otherwise(F.col("default_ts")).alias("mark_ts"),
        F.when(found, F.col("mark_id")).otherwise(F.col("default_id")).alias("mark_id"),
        (~found).alias("is_default"),
    )


def read_marks(settings: DataFrame) -> dict:
    """Every key's current mark, as text (timestamps) or int, in one small job.

    The log holds one row per key per run, so the current state is a handful
    of rows; only those reach the Spark driver.
    """
    rows = decoded_marks(settings).select(
        "workflow_key", M.ts_text(F.col("mark_ts")).alias("ts"), "mark_id").collect()
    out = {}
    for r in rows:
        if r.workflow_key in M.TIMESTAMP_MARKS:
            out[r.workflow_key] = r.ts
        elif r.mark_id is not None:
            out[r.workflow_key] = int(r.mark_id)
    return {k: v for k, v in out.items() if v is not None}


def read_state(settings: DataFrame) -> tuple[dict, int]:
    """Current payload text per workflow key and the largest run id, in one small job."""
    rows = current_payloads(settings).collect()
    payloads = {r.workflow_key: r.workflow_settings for r in rows}
    return payloads, max((int(r.run_id) for r in rows), default=0)


def read_mark(settings: DataFrame, key: str, default=None):
    """The current mark of one key as text (timestamps) or int; ``default`` when none is saved."""
    return read_marks(settings.where(F.col("workflow_key") == key)).get(key, default)


def since(df: DataFrame, cursor: str, mark) -> DataFrame:
    """Rows whose cursor is strictly greater than the mark; NULL cursors never qualify."""
    if mark is None:
        return df.where(F.col(cursor).isNotNull())
    if isinstance(mark, str):
        return df.where(F.col(cursor) > F.lit(mark).cast("timestamp_ntz"))
    return df.where(F.col(cursor) > F.lit(int(mark)))


def high_water_mark(settings: DataFrame, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """The mark each loader would save after taking everything staged now."""
    d = deliveries.agg(F.max("order_ts").alias("o"), F.max("delivery_ts").alias("d"))
    c = couriers.agg(F.max("id").alias("i"))
    maxima = (
        d.select(F.lit("stg_deliveries").alias("workflow_key"), F.col("o").alias("max_ts"), F.lit(None).cast("bigint").alias("max_id"))
        .unionByName(d.select(F.lit("dds_dm_orders").alias("workflow_key"), F.col("o").alias("max_ts"), F.lit(None).cast("bigint").alias("max_id")))
        .unionByName(d.select(F.lit("dds_fct_deliveries").alias("workflow_key"), F.col("o").alias("max_ts"), F.lit(None).cast("bigint").alias("max_id")))
        .unionByName(d.select(F.lit("dds_dm_deliveries").alias("workflow_key"), F.col("d").alias("max_ts"), F.lit(None).cast("bigint").alias("max_id")))
        .unionByName(c.select(F.lit("dds_dm_couriers").alias("workflow_key"), F.lit(None).cast("timestamp_ntz").alias("max_ts"), F.col("i").alias("max_id")))
    )
    return maxima.join(decoded_marks(settings), "workflow_key", "left").select(
        "workflow_key",
        F.greatest("mark_ts", "max_ts").alias("mark_ts"),
        F.when(F.col("workflow_key") == "dds_dm_couriers", F.greatest("mark_id", "max_id")).cast("bigint").alias("mark_id"),
    )


def encode_marks(marks: DataFrame) -> DataFrame:
    """``(workflow_key, mark_ts, mark_id)`` rows as checkpoint payloads."""
    return marks.select(
        "workflow_key",
        F.when(F.col("mark_ts").isNotNull(),
               M.encode_ts("last_load_date", F.col("mark_ts")))
        .otherwise(M.encode_id("last_load_id", F.col("mark_id"))).alias("workflow_settings"),
    )


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not updated, plus all updates (one row per key)."""
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def settings_state(settings: DataFrame) -> DataFrame:
    return current_payloads(settings).select("workflow_key", "workflow_settings")


def checkpoint_drift(settings: DataFrame, stg: DataFrame, stg_couriers: DataFrame, orders: DataFrame,
                     deliveries: DataFrame, couriers: DataFrame, facts: DataFrame) -> DataFrame:
    """Saved marks compared with what their tables say was loaded."""
    staged_orders = stg.join(orders.select(F.col("order_id_source").alias("order_id")), "order_id", "left_semi")
    staged_deliveries = stg.join(deliveries.select(F.col("delivery_id_source").alias("delivery_id")),
                                 "delivery_id", "left_semi")
    loaded_couriers = stg_couriers.join(couriers.select(F.col("courier_id_source").alias("courier_id")),
                                        "courier_id", "left_semi")
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_id = F.lit(None).cast("bigint")
    loaded = (
        stg.agg(F.max("order_ts").alias("ts")).select(F.lit("stg_deliveries").alias("workflow_key"), "ts", none_id.alias("id"))
        .unionByName(staged_orders.agg(F.max("order_ts").alias("ts")).select(F.lit("dds_dm_orders").alias("workflow_key"), "ts", none_id.alias("id")))
        .unionByName(staged_deliveries.agg(F.max("delivery_ts").alias("ts")).select(F.lit("dds_dm_deliveries").alias("workflow_key"), "ts", none_id.alias("id")))
        .unionByName(loaded_couriers.agg(F.max("id").alias("id")).select(F.lit("dds_dm_couriers").alias("workflow_key"), none_ts.alias("ts"), "id"))
        .unionByName(facts.agg(F.max("order_ts").alias("ts")).select(F.lit("dds_fct_deliveries").alias("workflow_key"), "ts", none_id.alias("id")))
    )
    joined = loaded.join(decoded_marks(settings), "workflow_key", "left")
    is_id = F.col("workflow_key") == "dds_dm_couriers"
    ahead = F.when(is_id, F.col("mark_id") > F.col("id")).otherwise(F.col("mark_ts") > F.col("ts"))
    behind = F.when(is_id, F.col("mark_id") < F.col("id")).otherwise(F.col("mark_ts") < F.col("ts"))
    return joined.select(
        "workflow_key",
        F.when(~is_id, F.col("mark_ts")).alias("saved_ts"),
        F.when(~is_id, F.col("ts")).alias("loaded_ts"),
        F.when(is_id, F.col("mark_id")).alias("saved_id"),
        F.when(is_id, F.col("id")).alias("loaded_id"),
        F.when(ahead, F.lit("ahead")).when(behind, F.lit("behind")).otherwise(F.lit("equal")).alias("state"),
    )


def resolve_dimension_keys(stg: DataFrame, orders: DataFrame, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Surrogate keys of each staged row's order, delivery and courier ids (NULL when unknown)."""
    o = orders.select(F.col("order_id_source").alias("order_id"), "order_id_dwh")
    d = deliveries.select(F.col("delivery_id_source").alias("delivery_id"), "delivery_id_dwh")
    c = couriers.where(F.col("courier_id_source").isNotNull()).select(
        F.col("courier_id_source").alias("courier_id"), "courier_id_dwh")
    return (
        stg.select("id", "order_id", "delivery_id", "courier_id")
        .join(o, "order_id", "left").join(d, "delivery_id", "left").join(c, "courier_id", "left")
        .select("id", "order_id_dwh", "delivery_id_dwh", "courier_id_dwh")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the queries return, used by tests.

_CURRENT = """(SELECT workflow_key, arg_max(workflow_settings, run_id) AS payload FROM wf_settings GROUP BY 1)"""


def _mark_sql(key: str, kind: str) -> str:
    value = f"(SELECT json_extract_string(payload, '$.*')[1] FROM {_CURRENT} c WHERE c.workflow_key = '{key}')"
    return f"CAST({value} AS {'TIMESTAMP' if kind == 'ts' else 'BIGINT'})"


SINCE_ORDER_TS_SQL = f"SELECT id, order_id, order_ts FROM stg_deliveries WHERE order_ts > {_mark_sql('dds_dm_orders', 'ts')}"
SINCE_DELIVERY_TS_SQL = f"SELECT id, delivery_id, delivery_ts FROM stg_deliveries WHERE delivery_ts > {_mark_sql('dds_dm_deliveries', 'ts')}"
SINCE_SERIAL_ID_SQL = f"SELECT id, courier_id, name FROM stg_couriers WHERE id > {_mark_sql('dds_dm_couriers', 'id')}"

CHECKPOINT_LOOKUP_SQL = """
WITH d(workflow_key, default_ts, default_id) AS (VALUES
  ('stg_couriers', NULL::TIMESTAMP, 0::BIGINT),
  ('stg_deliveries', TIMESTAMP '2026-11-25 00:00:00', NULL::BIGINT),
  ('dds_dm_orders', TIMESTAMP '2026-08-24 00:00:00', NULL::BIGINT),
  ('dds_dm_deliveries', TIMESTAMP '2026-08-24 00:00:00', NULL::BIGINT),
  ('dds_fct_deliveries', TIMESTAMP '2026-08-24 00:00:00', NULL::BIGINT),
  ('dds_dm_couriers', NULL::TIMESTAMP, 0::BIGINT)),
c AS """ + _CURRENT + """,
v AS (SELECT workflow_key, json_extract_string(payload, '$.*')[1] AS val FROM c)
SELECT d.workflow_key,
  CASE WHEN v.val IS NULL THEN d.default_ts WHEN d.default_ts IS NOT NULL THEN CAST(v.val AS TIMESTAMP) END AS mark_ts,
  CASE WHEN v.val IS NULL THEN d.default_id WHEN d.default_id IS NOT NULL THEN CAST(v.val AS BIGINT) END AS mark_id,
  v.val IS NULL AS is_default
FROM d LEFT JOIN v USING (workflow_key)
"""

HIGH_WATER_MARK_SQL = f"""
SELECT 'stg_deliveries' AS workflow_key, greatest({_mark_sql('stg_deliveries', 'ts')}, (SELECT max(order_ts) FROM stg_deliveries)) AS mark_ts, NULL::BIGINT AS mark_id
UNION ALL SELECT 'dds_dm_orders', greatest({_mark_sql('dds_dm_orders', 'ts')}, (SELECT max(order_ts) FROM stg_deliveries)), NULL
UNION ALL SELECT 'dds_fct_deliveries', greatest({_mark_sql('dds_fct_deliveries', 'ts')}, (SELECT max(order_ts) FROM stg_deliveries)), NULL
UNION ALL SELECT 'dds_dm_deliveries', greatest({_mark_sql('dds_dm_deliveries', 'ts')}, (SELECT max(delivery_ts) FROM stg_deliveries)), NULL
UNION ALL SELECT 'dds_dm_couriers', NULL, greatest({_mark_sql('dds_dm_couriers', 'id')}, (SELECT max(id) FROM stg_couriers))
"""

RESOLVE_DIMENSION_KEYS_SQL = """
SELECT s.id, o.order_id_dwh, d.delivery_id_dwh, c.courier_id_dwh
FROM stg_deliveries s
LEFT JOIN dm_orders o ON o.order_id_source = s.order_id
LEFT JOIN dm_deliveries d ON d.delivery_id_source = s.delivery_id
LEFT JOIN dm_couriers c ON c.courier_id_source = s.courier_id
"""

CHECKPOINT_DRIFT_SQL = f"""
WITH l AS (
  SELECT 'stg_deliveries' AS workflow_key, (SELECT max(order_ts) FROM stg_deliveries) AS ts, NULL::BIGINT AS id,
         {_mark_sql('stg_deliveries', 'ts')} AS sts, NULL::BIGINT AS sid
  UNION ALL SELECT 'dds_dm_orders', (SELECT max(order_ts) FROM stg_deliveries WHERE order_id IN (SELECT order_id_source FROM dm_orders)), NULL,
         {_mark_sql('dds_dm_orders', 'ts')}, NULL
  UNION ALL SELECT 'dds_dm_deliveries', (SELECT max(delivery_ts) FROM stg_deliveries WHERE delivery_id IN (SELECT delivery_id_source FROM dm_deliveries)), NULL,
         {_mark_sql('dds_dm_deliveries', 'ts')}, NULL
  UNION ALL SELECT 'dds_dm_couriers', NULL, (SELECT max(id) FROM stg_couriers WHERE courier_id IN (SELECT courier_id_source FROM dm_couriers)),
         NULL, {_mark_sql('dds_dm_couriers', 'id')}
  UNION ALL SELECT 'dds_fct_deliveries', (SELECT max(order_ts) FROM fct_deliveries), NULL,
         {_mark_sql('dds_fct_deliveries', 'ts')}, NULL)
SELECT workflow_key, sts AS saved_ts, ts AS loaded_ts, sid AS saved_id, id AS loaded_id,
  CASE WHEN coalesce(sts > ts, sid > id) THEN 'ahead' WHEN coalesce(sts < ts, sid < id) THEN 'behind' ELSE 'equal' END AS state
FROM l
"""

EXTRACTION_WINDOW_SQL = """
SELECT * FROM stg_deliveries
WHERE order_ts >= TIMESTAMP '2026-11-24 00:00:00' AND order_ts < TIMESTAMP '2026-12-01 00:00:00'
"""
