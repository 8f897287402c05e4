import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from sparkmart.plans import catch_up, loads
from sparkmart.session import new_work_folder
from sparkmart.sources.http_feed import send_requests
from sparkmart.sources.tables import Warehouse
from tests import fake_api

# Python workers cannot import the test modules, so they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(fake_api)

AS_OF = "2026-12-02"


def sender(fetch, **options):
    return lambda requests: send_requests(requests, "http://api", fetch=fetch, **options)


def fails_at_third_page(url, params, headers):
    if int(params["offset"]) == 100:
        return 500, json.dumps({"message": "Internal Server Error"})
    return fake_api.fetch(url, params, headers)


def empty_warehouse(spark):
    wh = Warehouse(spark, new_work_folder(spark, "t-catch-up"))
    loads.create_layers(wh)
    return wh


def test_planned_requests_are_read_and_staged(spark):
    for fetch, options in ((fake_api.fetch, {}), (fake_api.fetch_ending_400, {"page_size": 7, "lanes": 3})):
        wh = empty_warehouse(spark)
        rows = catch_up.catch_up_deliveries(wh, AS_OF, sender(fetch, **options)).collect()
        assert {(r.reason, r.request_from, r.request_to) for r in rows} == {
            ("next", "2026-11-25 00:00:00", "2026-12-01 23:59:59")}
        assert sorted(r.order_id for r in rows) == sorted(d["order_id"] for d in fake_api.DELIVERIES)
        staged = wh.read("stg_deliveries")
        assert staged.count() == staged.select("id").distinct().count() == len(rows)
        mark = [r.workflow_settings for r in wh.read("wf_settings").collect() if r.workflow_key == "stg_deliveries"]
        assert [json.loads(m)["last_load_date"] for m in mark] == [max(d["order_ts"] for d in fake_api.DELIVERIES)]


def test_failed_request_is_reported_and_repeated(spark):
    wh = empty_warehouse(spark)
    assert catch_up.catch_up_deliveries(wh, AS_OF, sender(fails_at_third_page)).count() == 0
    assert wh.read("stg_deliveries").count() == 0
    assert [r.reason for r in wh.read("feed_quarantine").collect()] == ["status"]
    assert wh.read("feed_pages").select("page_offset", "http_status").collect() == [(100, 500)]
    # A later run asks again for the time of the failed request.
    rows = catch_up.catch_up_deliveries(wh, "2026-12-20", sender(fake_api.fetch))
    repeated = rows.where(F.col("reason") == "repeat")
    assert repeated.select("request_from", "request_to").distinct().collect() == [
        ("2026-11-25 00:00:00", "2026-12-01 23:59:59")]
    assert repeated.count() == len(fake_api.DELIVERIES)
    assert loads.plan_feed_requests(wh, "2026-12-21").where("reason = 'repeat'").count() == 0


def test_requests_without_an_end_or_without_pages_fail(spark):
    for kept in ("body != '[]'", "false"):
        wh = empty_warehouse(spark)
        cut = sender(fake_api.fetch)
        assert catch_up.catch_up_deliveries(wh, AS_OF, lambda requests: cut(requests).where(kept)).count() == 0
        assert [r.http_status for r in wh.read("feed_pages").collect()] == [0]
        assert loads.plan_feed_requests(wh, AS_OF).where("reason = 'repeat'").count() == 1


def test_stop_between_landing_and_staging(spark, monkeypatch):
    wh = empty_warehouse(spark)
    with monkeypatch.context() as stopped:
        stopped.setattr(loads, "stage_pages", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
        try:
            catch_up.catch_up_deliveries(wh, AS_OF, sender(fake_api.fetch))
        except KeyboardInterrupt:
            pass
    assert wh.read("stg_deliveries").count() == 0
    catch_up.catch_up_deliveries(wh, AS_OF, sender(fake_api.fetch)).count()
    # The second run stages what had landed and asks only for what comes after it.
    last = max(d["order_ts"] for d in fake_api.DELIVERIES)[:19]
    again = [d for d in fake_api.DELIVERIES if d["order_ts"][:19] >= last]
    assert wh.read("stg_deliveries").count() == len(fake_api.DELIVERIES) + len(again)
