from pyspark.sql import functions as F

from sparkmart.operators.activity import COURIER_SILENCES_SQL
from sparkmart.operators.ledger import COURIER_LEDGER_HISTORY_SQL
from sparkmart.plans import jobs, loads
from sparkmart.schemas import LEDGER_COLUMNS
from sparkmart.session import new_work_folder
from sparkmart.sources.tables import Warehouse, read_input
from sparkmart.streaming import jobs as streams
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck

FIELDS = ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]


def halves(df, col):
    cut = df.approxQuantile(col, [0.5], 0.0)[0]
    return df.where(F.col(col) <= cut), df.where(F.col(col) > cut)


def test_stage_stream_restart_equals_batch(spark, sf01):
    batch_rows = jobs.run_stage_delivery_feed(spark, sf01)
    wh = Warehouse(spark, new_work_folder(spark, "t-stream-stage"))
    wh.copy_from(sf01, ["stg_deliveries", "wf_settings"])
    loads.create_layers(wh)
    start = wh.read("stg_deliveries").agg(F.max("id")).first()[0]
    first, second = halves(read_input(spark, sf01, "feed_pages"), "page_id")
    checkpoint = f"{wh.root}/_checkpoints/stage"
    wh.append(first, "feed_pages")
    streams.stage_deliveries_stream(wh, checkpoint).awaitTermination()
    wh.append(second, "feed_pages")
    streams.stage_deliveries_stream(wh, checkpoint, max_files=1).awaitTermination()
    streams.stage_deliveries_stream(wh, checkpoint).awaitTermination()
    got = wh.read("stg_deliveries").where(F.col("id") > start)
    assert sorted(rows_of_spark(got, FIELDS), key=repr) == sorted(rows_of_spark(batch_rows, FIELDS), key=repr)
    assert got.select("id").distinct().count() == got.count()


def test_stream_stage_couriers_equals_batch(spark, sf01):
    assert sorted(rows_of_spark(jobs.run_stream_stage_couriers(spark, sf01), ["courier_id", "name"])) == \
        sorted(rows_of_spark(jobs.run_stage_courier_feed(spark, sf01), ["courier_id", "name"]))


def test_stream_load_fact(spark, sf01):
    assert_same_rows(jobs.run_stream_load_fact(spark, sf01), duck(sf01, streams.STREAM_LOAD_FACT_SQL))


def test_ledger_stream_restart_equals_history(spark, sf01):
    wh = Warehouse(spark, new_work_folder(spark, "t-stream-ledger"))
    wh.copy_from(sf01, ["dm_couriers"])
    first, second = halves(read_input(spark, sf01, "fct_deliveries"), "order_id_dwh")
    checkpoint = f"{wh.root}/_checkpoints/ledger"
    wh.append(first, "fct_deliveries")
    streams.ledger_stream(wh, checkpoint).awaitTermination()
    wh.append(second, "fct_deliveries")
    streams.ledger_stream(wh, checkpoint).awaitTermination()
    streams.ledger_stream(wh, checkpoint).awaitTermination()
    loads.create_layers(wh)
    assert_same_rows(wh.mart().select(*LEDGER_COLUMNS), duck(sf01, COURIER_LEDGER_HISTORY_SQL))
    assert wh.mart().select("id").distinct().count() == wh.mart().count()
    # One more order changes its month only.
    before = wh.read("mart_months").agg(F.max("change")).first()[0]
    late = wh.facts().where(F.col("order_ts").isNotNull()).limit(1).checkpoint()
    wh.append(late, "fct_deliveries")
    streams.ledger_stream(wh, checkpoint).awaitTermination()
    months = wh.read("mart_months").where(F.col("change") > before).select("settlement_year", "settlement_month").distinct()
    assert months.collect() == late.select(F.year("order_ts"), F.month("order_ts")).collect()
    assert wh.mart().agg(F.sum("orders_count")).first()[0] == wh.facts().count()


def test_quarantine_stream(spark, odd):
    assert_same_rows(jobs.run_stream_quarantine_staging(spark, odd), duck(odd, streams.QUARANTINE_SQL))


def test_silent_couriers(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same_rows(jobs.run_stream_silent_couriers(spark, folder), duck(folder, COURIER_SILENCES_SQL))


def test_silence_alerts_follow_late_facts_and_restarts(spark):
    wh = Warehouse(spark, new_work_folder(spark, "t-silences"))

    def alerts_after(*orders):
        # Made-up facts: a courier and the time of an order in January 2026.
        facts = spark.createDataFrame(orders, "courier_id_dwh bigint, day string").select(
            "*", F.concat(F.lit("2026-01-"), "day").cast("timestamp_ntz").alias("order_ts"))
        missing = [f for f in wh.read("fct_deliveries").columns if f not in facts.columns]
        wh.append(facts.select("*", *[F.lit(None).alias(c) for c in missing]), "fct_deliveries")
        streams.silent_courier_stream(wh, f"{wh.root}/_checkpoints/silences").awaitTermination()
        return sorted((r.courier_id, r.last_order_ts.day, r.returned_ts and r.returned_ts.day)
                      for r in streams.current_alerts(wh).collect())

    assert alerts_after((1, "01 00:00:00"), (2, "08 00:00:00"), (None, "30 00:00:00"), (3, None)) == []
    # Another courier's order lets the time pass that makes the first one silent.
    assert alerts_after((2, "08 00:00:00.000001")) == [(1, 1, None)]
    assert alerts_after((1, "20 00:00:00"), (2, "15 00:00:00.000001")) == [(1, 1, 20)]
    # Late facts split a silence, shorten it and remove it.
    assert alerts_after((1, "10 00:00:00")) == [(1, 1, 10), (1, 10, 20)]
    assert alerts_after((1, "12 00:00:00")) == [(1, 1, 10), (1, 12, 20)]
    assert alerts_after((1, "05 00:00:00"), (1, "14 00:00:00")) == []
    changes = wh.read("silence_alerts").count()
    streams.silent_courier_stream(wh, f"{wh.root}/_checkpoints/silences").awaitTermination()
    assert wh.read("silence_alerts").count() == changes
