"""Marks after a stopped run, whole checks of a batch, and values kept as written."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkmart.functions.values import parse_amount
from sparkmart.operators import incremental
from sparkmart.plans import daily, jobs, loads, mart
from sparkmart.schemas import FEED_PAGES, TABLES
from sparkmart.session import new_work_folder
from sparkmart.sources import feeds
from sparkmart.sources.tables import Warehouse


def page(page_id, endpoint, body, status=200, offset=0):
    return (page_id, 1, endpoint, None, None, "_id", offset, 50, status, dt.datetime(2026, 12, 2), body)


@pytest.mark.parametrize("stop", ["log", "rows", "mark"])
@pytest.mark.parametrize("endpoint", [feeds.COURIERS, feeds.DELIVERIES])
def test_marks_after_a_stop_equal_an_unbroken_run(spark, sf001, endpoint, stop):
    tables = ["feed_pages", "stg_couriers", "stg_deliveries", "wf_settings"]
    whole, stopped = (jobs.seeded_warehouse(spark, sf001, tables, "t-marks") for _ in range(2))
    loads._stage(whole, endpoint, None)
    loads._stage(stopped, endpoint, None, stop_after=stop)
    loads._stage(stopped, endpoint, None)
    loads._stage(stopped, endpoint, None)
    table = loads._staging_table(endpoint)
    assert incremental.read_marks(stopped.read("wf_settings")) == incremental.read_marks(whole.read("wf_settings"))
    assert stopped.read(table).exceptAll(whole.read(table)).count() == 0
    assert stopped.read(table).count() == whole.read(table).count()


def test_pages_of_both_feeds_may_share_ids(spark):
    wh = Warehouse(spark, new_work_folder(spark, "t-shared-ids"))
    wh.append(spark.createDataFrame([
        page(1, feeds.COURIERS, '[{"_id": "c", "name": "n"}]'), page(1, feeds.DELIVERIES, '[{"order_id": "o", "sum": 1}]'),
    ], FEED_PAGES), "feed_pages")
    assert loads.stage_courier_feed(wh).count() == 1
    assert loads.stage_delivery_feed(wh).count() == 1


def test_numbers_are_read_as_written(spark):
    written = ["1.50", "12345678.25", "1e3", "-0.10", "1300.5000"]
    objects = ", ".join(f'{{"order_id": "a-1 \\"2.0\\" {n}", "sum": {n}, "rate": 5}}' for n in written)
    pages = spark.createDataFrame([page(1, feeds.DELIVERIES, f"[{objects}]"), page(2, feeds.DELIVERIES, "[]", offset=50)], FEED_PAGES)
    rows = feeds.delivery_feed_scan(pages).orderBy("position").collect()
    assert [r["sum"] for r in rows] == written
    assert [r.order_id for r in rows] == [f'a-1 "2.0" {n}' for n in written]


def test_amounts_are_rounded_once(spark):
    texts = {"1.004999999": "1.00", "1.005": "1.01", "-1.005": "-1.01", "1.0049999999999999999999999999": "1.00",
             "130050e-2": "1300.50", "1.3005E3": "1300.50", "1e13": None}
    value, _ = parse_amount(F.col("t"))
    found = {r.t: r.v for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", value.alias("v")).collect()}
    assert found == {t: v and Decimal(v) for t, v in texts.items()}


def test_a_missing_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError, match="fct_deliveries"):
        jobs.run_rebuild_courier_ledger(spark, new_work_folder(spark, "t-empty"))


def test_a_refresh_keeps_undated_rows(spark):
    wh = Warehouse(spark, new_work_folder(spark, "t-undated"))
    day = dt.datetime(2026, 11, 5)
    wh.append(spark.createDataFrame([
        (1, None, 7, day, day, "a", 5, Decimal(1), Decimal(100)), (2, None, 7, None, day, "a", 5, Decimal(1), Decimal(50)),
    ], TABLES["fct_deliveries"]), "fct_deliveries")
    wh.append(spark.createDataFrame([(7, "c7", "n")], TABLES["dm_couriers"]), "dm_couriers")
    rebuilt = {(r.settlement_month, r.orders_total_sum) for r in mart.rebuild_ledger(wh).collect()}
    refreshed = {(r.settlement_month, r.orders_total_sum) for r in mart.refresh_ledger(wh, "2026-12-02").collect()}
    assert rebuilt == refreshed == {(11, Decimal(100)), (None, Decimal(50))}


def staged(order_id, address, day, row_id, courier_id="c"):
    return (row_id, order_id, day, f"d{order_id}", courier_id, address, day, 5, Decimal(10), Decimal(1))


def test_a_conflict_with_a_loaded_order_fails_the_fact_load(spark):
    wh = Warehouse(spark, new_work_folder(spark, "t-conflict"))
    day = dt.datetime(2026, 12, 1)
    long_courier = "c" * 31
    wh.append(spark.createDataFrame([staged("o1", "a", day, 1), staged("o2", "a", day, 2, long_courier)], TABLES["stg_deliveries"]),
              "stg_deliveries")
    first = loads.load_fact_deliveries(wh, "2026-12-02", until="2026-12-03 00:00:00").collect()
    assert {r.order_id_source: r.courier_id_source for r in first} == {"o1": None, "o2": None}
    later = dt.datetime(2026, 12, 3)
    wh.append(spark.createDataFrame([staged("o1", "b", later, 3), staged("o1", "c", later, 4)], TABLES["stg_deliveries"]),
              "stg_deliveries")
    before = wh.read("dm_deliveries").count()
    with pytest.raises(loads.LoadError, match="conflicting"):
        loads.load_fact_deliveries(wh, "2026-12-02")
    assert wh.read("dm_deliveries").count() == before


def daily_warehouse(spark, rows):
    """A warehouse with these staged rows, of which the first is a fact, and a landed page with order o9."""
    wh = Warehouse(spark, new_work_folder(spark, "t-daily-check"))
    wh.append(spark.createDataFrame(rows[:1], TABLES["stg_deliveries"]), "stg_deliveries")
    loads.load_fact_deliveries(wh, "2026-12-02")
    wh.append(spark.createDataFrame(rows[1:], TABLES["stg_deliveries"]), "stg_deliveries")
    # Made up for the test.
    body = ('[{"order_id": "o9", "order_ts": "2026-12-01 10:00:00", "delivery_id": "d9", "courier_id": "c", "address": "a",'
            ' "delivery_ts": "2026-12-01 11:00:00", "rate": 5, "sum": 10, "tip_sum": 1}]')
    wh.append(spark.createDataFrame([page(1, feeds.DELIVERIES, body)], FEED_PAGES), "feed_pages")
    return wh


@pytest.mark.parametrize("few", [0, 100])
def test_a_daily_load_checks_its_rows_once(spark, monkeypatch, few):
    day = dt.datetime(2026, 12, 1)
    wh = daily_warehouse(spark, [staged("o1", "a", day, 1), staged("o1", "a", day, 2), staged("o2", "b", day, 3),
                                 staged("o2", "b", day, 4)])
    check, checks = loads.check_batch, []
    monkeypatch.setattr(loads, "check_batch", lambda batch: checks.append(1) or check(batch))
    monkeypatch.setattr(loads, "FEW_IDS", few)
    facts = daily.warehouse_load(wh, "2026-12-05", "2026-07-24 00:00:00").collect()
    assert sorted((r.order_id_source, r.delivery_id_source, r.address) for r in facts) == [
        ("o1", "do1", "a"), ("o2", "do2", "b"), ("o9", "d9", "a")]
    assert len(checks) == 1


def test_a_daily_load_checks_rows_of_a_stopped_staging_run(spark):
    day = dt.datetime(2026, 12, 1)
    wh = daily_warehouse(spark, [staged("o1", "a", day, 1), staged("o9", "other", day, 2)])
    loads._stage(wh, feeds.DELIVERIES, None, stop_after="log")
    with pytest.raises(loads.LoadError, match="conflicting"):
        daily.warehouse_load(wh, "2026-12-05", "2026-07-24 00:00:00")
    assert wh.facts().count() == 1


def test_a_backfill_reads_staging_once(spark, monkeypatch):
    wh = Warehouse(spark, new_work_folder(spark, "t-backfill"))
    days = [dt.datetime(2026, 12, d, 9) for d in (1, 2, 3, 4)]
    rows = [staged(f"o{n}", "a", day, n) for n, day in enumerate(days, start=1)]
    wh.append(spark.createDataFrame([*rows, (9, *rows[1][1:])], TABLES["stg_deliveries"]), "stg_deliveries")
    read, names = wh.read, []
    monkeypatch.setattr(wh, "read", lambda name: names.append(name) or read(name))
    added = daily.daily_backfill(wh, "2026-12-01", "2026-12-03").collect()
    assert sorted(r.order_id_source for r in added) == ["o1", "o2", "o3"]
    assert names.count("stg_deliveries") == 1


def test_layer_tables_report_stored_columns(spark):
    folder = new_work_folder(spark, "t-columns")
    spark.createDataFrame([("x", 1.5)], "courier_id string, id double").write.parquet(f"{folder}/stg_couriers.parquet")
    found = [(r.column_name, r.data_type) for r in jobs.run_layer_tables(spark, folder).where(
        "table_name = 'stg_couriers'").orderBy("ordinal").collect()]
    assert found == [("courier_id", "string"), ("id", "double")]
