import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from sparkmart.sources import feeds
from sparkmart.sources.http_feed import FeedDataSource, FeedReader
from tests import fake_api


# Python workers cannot import the test modules, so they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(fake_api)


class FakeFeed(FeedDataSource):
    @classmethod
    def name(cls):
        return "fake_feed"

    def reader(self, schema):
        return FeedReader(self.options, fetch=fake_api.fetch)


def test_couriers_read_in_parallel_stripes(spark):
    spark.dataSource.register(FakeFeed)
    pages = spark.read.format("fake_feed").option("url", "http://api").option("endpoint", "/couriers") \
        .option("slices", 3).load()
    rows = feeds.page_objects(pages, feeds.COURIERS).select("_id", "name").collect()
    assert sorted(r._id for r in rows) == sorted(c["_id"] for c in fake_api.COURIERS)


def test_deliveries_read_by_time_slices(spark):
    spark.dataSource.register(FakeFeed)
    pages = (spark.read.format("fake_feed").option("url", "http://api").option("endpoint", "/deliveries")
             .option("start", "2026-12-01 00:00:00").option("end", "2026-12-01 23:59:59").option("slices", 5).load())
    assert pages.select("request_id").distinct().count() == 5
    objs = feeds.page_objects(pages, feeds.DELIVERIES).select("order_id").distinct().collect()
    assert sorted(r.order_id for r in objs) == sorted(d["order_id"] for d in fake_api.DELIVERIES)
    assert pages.where(F.col("http_status") != 200).count() == 0


class EndsWith400(FeedDataSource):
    @classmethod
    def name(cls):
        return "fake_feed_400"

    def reader(self, schema):
        return FeedReader(self.options, fetch=fake_api.fetch_ending_400)


class Failing(FeedDataSource):
    @classmethod
    def name(cls):
        return "fake_feed_500"

    def reader(self, schema):
        return FeedReader(self.options, fetch=fake_api.fetch_failing)


def test_status_400_ends_a_request_only_when_allowed(spark):
    spark.dataSource.register(EndsWith400)
    reader = (spark.read.format("fake_feed_400").option("url", "http://api").option("endpoint", "/deliveries")
              .option("start", "2026-12-01 00:00:00").option("end", "2026-12-01 23:59:59").option("slices", 2))
    pages = reader.option("empty_on_400", "true").load()
    objs = feeds.page_objects(pages, feeds.DELIVERIES).select("order_id").distinct().count()
    assert objs == len(fake_api.DELIVERIES)
    assert pages.where("http_status = 400").count() == 2
    try:
        reader.option("empty_on_400", "false").load().count()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_server_error_fails_the_read(spark):
    spark.dataSource.register(Failing)
    reader = spark.read.format("fake_feed_500").option("url", "http://api").option("endpoint", "/couriers")
    try:
        reader.option("slices", 2).load().count()
        raised = False
    except Exception:
        raised = True
    assert raised
