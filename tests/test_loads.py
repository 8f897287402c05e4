import pytest
from pyspark.sql import functions as F

from sparkmart.operators.ledger import courier_ledger, courier_ledger_history
from sparkmart.operators import incremental
from sparkmart.plans import daily, jobs, loads, mart
from sparkmart.sources.tables import read_input
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck

SQL_CASES = [
    ("load_dim_orders", loads.LOAD_DIM_ORDERS_SQL),
    ("load_dim_deliveries", loads.LOAD_DIM_DELIVERIES_SQL),
    ("load_dim_couriers", loads.LOAD_DIM_COURIERS_SQL),
    ("load_fact_deliveries", loads.LOAD_FACT_DELIVERIES_SQL),
    ("resume_failed_load", loads.RESUME_FAILED_LOAD_SQL),
    ("daily_backfill", loads.DAILY_BACKFILL_SQL),
    ("initial_dds_load", loads.INITIAL_DDS_LOAD_SQL),
]


@pytest.mark.parametrize("name, sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_loads_match_duckdb_statement(spark, sf01, name, sql):
    got = getattr(jobs, f"run_{name}")(spark, sf01)
    assert_same_rows(got, duck(sf01, sql))


def test_surrogate_keys(spark, sf01):
    assert_same_rows(jobs.run_surrogate_keys(spark, sf01), duck(sf01, jobs.SURROGATE_KEYS_SQL))


def test_dimension_load_rerun_adds_nothing(spark, sf01):
    wh = jobs.seeded_warehouse(spark, sf01, ["stg_deliveries", "dm_orders", "wf_settings"], "t-dim")
    first = loads.load_dim_orders(wh, "2026-12-02").count()
    assert first > 0
    assert loads.load_dim_orders(wh, "2026-12-02").count() == 0
    dim = wh.read("dm_orders")
    assert dim.count() == dim.select("order_id_source").distinct().count() == dim.select("order_id_dwh").distinct().count()


def test_fact_load_stopped_after_dimensions_resumes(spark, sf01):
    wh = jobs.seeded_warehouse(spark, sf01, jobs.FACT_LOAD_TABLES, "t-stop")
    got = daily.resume_after_stop(wh, "2026-12-02", stop_after="dimensions")
    assert_same_rows(got, duck(sf01, loads.RESUME_FAILED_LOAD_SQL))
    for dim, source in [("dm_orders", "order_id_source"), ("dm_deliveries", "delivery_id_source")]:
        d = wh.read(dim)
        assert d.count() == d.select(source).distinct().count()


def test_refresh_keeps_old_months_and_is_repeatable(spark, sf01):
    wh = jobs.seeded_warehouse(spark, sf01, ["fct_deliveries", "dm_couriers", "dm_courier_ledger"], "t-refresh")
    before = read_input(spark, sf01, "dm_courier_ledger")
    old_max = before.agg(F.max("id")).first()[0]
    once = mart.refresh_ledger(wh, "2026-12-02")
    older = "settlement_year * 12 + settlement_month < 2026 * 12 + 10"
    assert sorted(rows_of_spark(once.where(older), once.columns)) == sorted(rows_of_spark(before.where(older), once.columns))
    window = once.where(f"NOT ({older})")
    fresh = courier_ledger(read_input(spark, sf01, "fct_deliveries"), read_input(spark, sf01, "dm_couriers"), "2026-12-02")
    cols = fresh.columns
    assert sorted(rows_of_spark(window, cols), key=repr) == sorted(rows_of_spark(fresh, cols), key=repr)
    assert window.where(F.col("id") <= old_max).count() == 0
    assert once.select("id").distinct().count() == once.count()
    twice = mart.refresh_ledger(wh, "2026-12-02")
    assert sorted(rows_of_spark(twice.where(f"NOT ({older})"), cols), key=repr) == sorted(rows_of_spark(fresh, cols), key=repr)
    assert twice.count() == once.count()


def test_rebuild_equals_history(spark, sf01):
    wh = jobs.seeded_warehouse(spark, sf01, ["fct_deliveries", "dm_couriers", "dm_courier_ledger"], "t-rebuild")
    old_max = read_input(spark, sf01, "dm_courier_ledger").agg(F.max("id")).first()[0]
    rebuilt = mart.rebuild_ledger(wh)
    history = courier_ledger_history(read_input(spark, sf01, "fct_deliveries"), read_input(spark, sf01, "dm_couriers"))
    cols = history.columns
    assert sorted(rows_of_spark(rebuilt, cols), key=repr) == sorted(rows_of_spark(history, cols), key=repr)
    assert rebuilt.where(F.col("id") <= old_max).count() == 0


def test_warehouse_load_laws(spark, sf01):
    wh = jobs.seeded_warehouse(spark, sf01, jobs.ALL_TABLES, "t-daily")
    first = daily.warehouse_load(wh, "2026-12-05", jobs.FIRST_LOAD_REACH)
    cols = first.columns
    rows = sorted(rows_of_spark(first, cols), key=repr)
    # existing facts are unchanged
    given = duck(sf01, loads.FACTS_BY_SOURCE_SQL)
    from tests.compare import rows_of_pandas
    assert set(rows_of_pandas(given, cols)) <= set(rows)
    # one fact per order
    assert first.count() == first.select("order_id_source").distinct().count()
    # every new fact has the values staged for its order
    known = {r.courier_id for r in wh.read("stg_couriers").collect()}
    staged = {r.order_id: (r.order_id, r.delivery_id, r.courier_id if r.courier_id in known else None, r.order_ts,
                           r.delivery_ts, r.address, r.rate, r.tip_sum, r["sum"])
              for r in wh.read("stg_deliveries").where(F.col("order_ts") > F.lit(jobs.FIRST_LOAD_REACH).cast("timestamp_ntz")).collect()
              if r.order_id is not None and len(r.order_id) <= 30}
    old = {r.order_id_source for r in given.itertuples()}
    new = {r.order_id_source: tuple(r) for r in first.collect() if r.order_id_source not in old}
    assert new == {k: v for k, v in staged.items() if k not in old}
    # the marks are the latest times staged
    saved = incremental.read_marks(wh.read("wf_settings"))
    assert saved["dds_dm_orders"] == saved["stg_deliveries"] == loads._max_ts_text(wh.read("stg_deliveries"), "order_ts")
    assert saved["dds_dm_deliveries"] == loads._max_ts_text(wh.read("stg_deliveries"), "delivery_ts")
    marks = wh.read("wf_settings").count()
    stg = wh.read("stg_deliveries").count()
    mart_rows = sorted(rows_of_spark(wh.mart().drop("id"), wh.mart().drop("id").columns), key=repr)
    # a second run with the same as_of changes nothing
    second = daily.warehouse_load(wh, "2026-12-05", jobs.FIRST_LOAD_REACH)
    assert sorted(rows_of_spark(second, cols), key=repr) == rows
    assert wh.read("wf_settings").count() == marks
    assert wh.read("stg_deliveries").count() == stg
    assert sorted(rows_of_spark(wh.mart().drop("id"), wh.mart().drop("id").columns), key=repr) == mart_rows
    # day-by-day replay of the landed runs ends in the same facts
    replay = jobs.run_replay_landed_runs(spark, sf01)
    assert sorted(rows_of_spark(replay, cols), key=repr) == rows


def test_staging_jobs(spark, sf01):
    staged = jobs.run_stage_delivery_feed(spark, sf01)
    decoded = jobs.run_json_pages_to_rows(spark, sf01)
    clean = decoded.where((F.size("bad_fields") == 0)
                          & ~((F.length("order_id") > 30) | (F.length("delivery_id") > 30) | (F.length("courier_id") > 30)))
    fields = ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]
    assert sorted(rows_of_spark(staged, fields), key=repr) == sorted(rows_of_spark(clean, fields), key=repr)
    max_id = read_input(spark, sf01, "stg_deliveries").agg(F.max("id")).first()[0]
    ids = [r.id for r in staged.select("id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > max_id
    couriers = jobs.run_stage_courier_feed(spark, sf01)
    expected = duck(sf01, """
        SELECT json_extract_string(o, '$._id') AS courier_id, json_extract_string(o, '$.name') AS name, page_id, i
        FROM (SELECT page_id, unnest(CAST(body AS JSON[])) AS o, generate_subscripts(CAST(body AS JSON[]), 1) AS i
              FROM feed_pages WHERE endpoint = '/couriers' AND http_status = 200 AND json_valid(body)
                    AND json_type(CAST(body AS JSON)) = 'ARRAY')
        ORDER BY page_id, i""")
    got = couriers.orderBy("id").collect()
    assert [(r.courier_id, r.name) for r in got] == list(zip(expected.courier_id, expected.name))


def test_keyed_upsert_is_idempotent(spark, sf01):
    state = jobs.run_keyed_upsert(spark, sf01)
    assert state.count() == state.select("workflow_key").distinct().count()
    assert state.where("workflow_key = 'cdm_dm_courier_ledger'").first().workflow_settings == '{"last_as_of": "2026-12-02"}'
    wh = jobs.seeded_warehouse(spark, sf01, ["wf_settings"], "t-upsert")
    updates = spark.createDataFrame([("dds_dm_couriers", '{"last_load_id": "7"}'), ("new_key", '{"x": "1"}')],
                                    "workflow_key string, workflow_settings string")
    assert loads.save_marks(wh, updates) == 2
    assert loads.save_marks(wh, updates) == 0


def test_layer_tables(spark, sf01):
    got = {(r.table_name, r.column_name): (r.data_type, r.ordinal) for r in jobs.run_layer_tables(spark, sf01).collect()}
    for name in ["stg_couriers", "stg_deliveries", "wf_settings", "dm_orders", "dm_deliveries", "dm_couriers",
                 "fct_deliveries", "dm_courier_ledger"]:
        schema = read_input(spark, sf01, name).schema
        for i, f in enumerate(schema.fields, start=1):
            assert got[(name, f.name)] == (f.dataType.simpleString(), i)
    assert len(got) == 44


def test_staging_stopped_after_page_log_resumes_into_same_ids(spark, sf01):
    whole = jobs.seeded_warehouse(spark, sf01, ["feed_pages", "stg_deliveries", "wf_settings"], "t-stage-whole")
    expected = loads.stage_delivery_feed(whole)
    cols = expected.columns
    stopped = jobs.seeded_warehouse(spark, sf01, ["feed_pages", "stg_deliveries", "wf_settings"], "t-stage-stop")
    start = stopped.max_key("stg_deliveries", "id")
    loads._stage(stopped, "/deliveries", None, stop_after="log")
    assert stopped.read("stg_deliveries").where(F.col("id") > start).count() == 0
    loads.stage_delivery_feed(stopped)
    loads.stage_delivery_feed(stopped)
    got = stopped.read("stg_deliveries").where(F.col("id") > start)
    assert sorted(rows_of_spark(got, cols), key=repr) == sorted(rows_of_spark(expected, cols), key=repr)


def test_upsert_replaces_known_keys_and_adds_new_ones(spark):
    from sparkmart.operators.incremental import upsert
    target = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    updates = spark.createDataFrame([("b", "20"), ("c", "30")], "k string, v string")
    got = sorted(tuple(r) for r in upsert(target, updates, ["k"]).collect())
    assert got == [("a", "1"), ("b", "20"), ("c", "30")]


def test_conflicting_orders_reject_the_daily_load_before_any_write(spark, odd):
    wh = jobs.seeded_warehouse(spark, odd, jobs.ALL_TABLES, "t-odd-daily")
    sizes = {t: wh.read(t).count() for t in ["dm_orders", "dm_deliveries", "dm_couriers", "fct_deliveries",
                                             "stg_deliveries", "stg_couriers"]}
    marks = wh.read("wf_settings").where("workflow_key LIKE 'dds%'").count()
    with pytest.raises(loads.LoadError, match="conflicting"):
        daily.warehouse_load(wh, "2026-12-05", jobs.FIRST_LOAD_REACH)
    assert {t: wh.read(t).count() for t in sizes} == sizes
    assert wh.read("wf_settings").where("workflow_key LIKE 'dds%'").count() == marks
