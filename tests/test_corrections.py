"""Corrections of loaded facts against plain Python, after stops and on made-up pages; feed bodies that are not one array."""

import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from sparkmart.operators import activity, star
from sparkmart.operators.ledger import courier_ledger_history
from sparkmart.plans import corrections, jobs, loads
from sparkmart.schemas import FEED_PAGES, LEDGER_COLUMNS
from sparkmart.session import new_work_folder
from sparkmart.sources import feeds
from sparkmart.sources.tables import Warehouse, read_input
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck
from tests.test_recovery import page

TABLES = [*jobs.CORRECTED_TABLES, "stg_deliveries", "stg_couriers"]


def objects_read(folder, endpoint):
    """Objects of all requests that succeeded, in the order they were read."""
    pages = pd.read_parquet(os.path.join(folder, "reread_pages.parquet"))
    found = []
    for _, request in pages[pages.endpoint == endpoint].sort_values("page_offset").groupby("request_id"):
        read = []
        for p in request.itertuples():
            if p.http_status == 400 or p.body == "[]":
                break
            if p.http_status != 200:
                read = []
                break
            read += [((p.fetched_at, p.page_id, i), o) for i, o in enumerate(json.loads(p.body, parse_float=str, parse_int=str))]
        found += read
    return found


def cents(value):
    return None if value is None else Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def mart_months(wh, months):
    return sorted((r for r in rows_of_spark(wh.mart(), LEDGER_COLUMNS) if (r[2], r[3]) in months), key=repr)


def check_mart(wh, folder, spark, changed_keys):
    """Months with changed facts hold a fresh ledger, the others what was stored."""
    facts = wh.facts().where(facts_in(changed_keys)).selectExpr("year(order_ts) y", "month(order_ts) m").distinct().collect()
    months = {(r.y, r.m) for r in facts}
    fresh = courier_ledger_history(wh.facts(), wh.read("dm_couriers"))
    assert mart_months(wh, months) == sorted((r for r in rows_of_spark(fresh, LEDGER_COLUMNS) if (r[2], r[3]) in months), key=repr)
    stored = read_input(spark, folder, "dm_courier_ledger")
    others = [r for r in rows_of_spark(stored, LEDGER_COLUMNS) if (r[2], r[3]) not in months]
    assert sorted(others, key=repr) == sorted(
        (r for r in rows_of_spark(wh.mart(), LEDGER_COLUMNS) if (r[2], r[3]) not in months), key=repr)


def facts_in(keys):
    return f"order_id_dwh IN ({', '.join(map(str, keys))})"


@pytest.mark.parametrize("stop", [None, "facts"])
def test_restated_facts(spark, sf01, stop):
    wh, pages = jobs.seeded_warehouse(spark, sf01, TABLES, "t-restate"), read_input(spark, sf01, "reread_pages")
    latest = {}
    for place, o in sorted(objects_read(sf01, feeds.DELIVERIES), key=lambda x: x[0]):
        bad = any(o.get(k) is not None and len(o[k]) > 30 for k in ("order_id", "delivery_id", "courier_id"))
        if not bad and not any(o.get(k) is not None and abs(Decimal(o[k])) >= 10 ** 12 for k in ("sum", "tip_sum")):
            latest[o.get("order_id")] = o
    stored = duck(sf01, "SELECT f.*, o.order_id_source FROM fct_deliveries f JOIN dm_orders o USING (order_id_dwh)")
    expected = {}
    for f in stored.astype(object).where(stored.notna(), None).itertuples():
        if o := latest.get(f.order_id_source):
            new = {"address": o.get("address"), "delivery_ts": o.get("delivery_ts") and pd.Timestamp(o["delivery_ts"]),
                   "rate": o.get("rate") and int(o["rate"]), "tip_sum": cents(o.get("tip_sum")), "total_sum": cents(o.get("sum"))}
            if differing := [c for c in sorted(new) if getattr(f, c) != new[c]]:
                expected[f.order_id_dwh] = (new["delivery_ts"], new["address"], new["rate"], new["tip_sum"], new["total_sum"], differing)
    found = corrections.restate_facts(wh, pages, stop_after=stop)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert expected
    quarantined = wh.read("feed_quarantine").count()
    assert corrections.restate_facts(wh, pages).count() == 0
    assert wh.read("feed_quarantine").count() == quarantined > 0
    after = wh.facts().where(facts_in(expected)).collect()
    assert {r.order_id_dwh: (r.delivery_ts, r.address, r.rate, r.tip_sum, r.total_sum) for r in after} == {
        k: v[:5] for k, v in expected.items()}
    assert wh.facts().count() == len(stored)
    check_mart(wh, sf01, spark, expected)


@pytest.mark.parametrize("stop", [None, "couriers", "facts"])
def test_repaired_couriers(spark, sf01, stop):
    wh, pages = jobs.seeded_warehouse(spark, sf01, TABLES, "t-repair"), read_input(spark, sf01, "reread_pages")
    known = {o.get("_id") for _, o in objects_read(sf01, feeds.COURIERS)} | set(duck(sf01, "FROM stg_couriers").courier_id)
    pooled = duck(sf01, """
        SELECT f.order_id_dwh, min(s.courier_id) AS courier FROM fct_deliveries f JOIN dm_orders o USING (order_id_dwh)
        JOIN stg_deliveries s ON s.order_id = o.order_id_source WHERE f.courier_id_dwh IS NULL
        GROUP BY 1 HAVING count(DISTINCT s.courier_id) = 1""")
    before = set(duck(sf01, "FROM dm_couriers").courier_id_source)
    expected = {(r.order_id_dwh, r.courier, r.courier not in before) for r in pooled.itertuples()
                if r.courier in known and len(r.courier) <= 30}
    found = corrections.repair_unknown_couriers(wh, pages, stop_after=stop).collect()
    if stop != "couriers":
        assert {(r.order_id_dwh, r.courier_id_source, r.courier_added) for r in found} == expected
    corrections.repair_unknown_couriers(wh, pages)
    assert corrections.repair_unknown_couriers(wh, pages).count() == 0
    keys = {r.courier_id_source: r.courier_id_dwh for r in wh.read("dm_couriers").collect()}
    after = wh.facts().where(facts_in(k for k, *_ in expected)).collect()
    assert {r.order_id_dwh: r.courier_id_dwh for r in after} == {k: keys[c] for k, c, _ in expected}
    assert wh.read("dm_couriers").count() == len(duck(sf01, "FROM dm_couriers")) + len({c for _, c, new in expected if new})
    check_mart(wh, sf01, spark, [k for k, *_ in expected])


# Made-up bodies: an array with something before or after it, and values that are no array of objects.
BAD_BODIES = ['[{"_id": "a"}] x', '[{"_id": "a"}][{"_id": "b"}]', "[],[]", '[],"x":[{}]', '[{"_id": "a"}]] x', '[{"_id": "a"}]} x',
              '{"_id": "a"}', "[1]", "[] x", "", "null", '[{"_id": "a"']


def test_bodies_that_are_not_one_array_are_quarantined(spark):
    bodies = [*BAD_BODIES, '[{"_id": "a"}]', " [ ] "]
    wh = Warehouse(spark, new_work_folder(spark, "t-bodies"))
    wh.append(spark.createDataFrame([page(i, feeds.COURIERS, b, offset=50 * i) for i, b in enumerate(bodies)], FEED_PAGES), "feed_pages")
    assert loads.stage_courier_feed(wh).count() == 1
    refused = {r.page_id for r in wh.read("feed_quarantine").where("reason = 'body'").collect()}
    assert refused == set(range(len(BAD_BODIES)))
    errors = feeds.feed_page_errors(wh.read("feed_pages")).where("problem = 'body'")
    assert {r.page_id for r in errors.collect()} == refused


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", [
    ("courier_retention", activity.COURIER_RETENTION_SQL), ("courier_shifts", activity.COURIER_SHIFTS_SQL),
    ("feed_outage_hours", activity.FEED_OUTAGE_HOURS_SQL), ("fact_grain_sums", star.STAGED_FACT_SUMS_SQL)])
def test_activity_matches_duckdb_statement(spark, scale, name, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(getattr(jobs, f"run_{name}")(spark, folder), duck(folder, sql))
