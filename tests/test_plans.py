"""Physical-plan checks: pruning and pushdown reach the scan, no Python in the
payout query, and large key assignment never funnels rows into one partition."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from sparkmart.operators.checks import duplicate_keys
from sparkmart.operators.keys import assign_keys
from sparkmart.operators.ledger import courier_ledger
from sparkmart.session import new_work_folder
from sparkmart.sources.tables import FACT_PARTITION, Warehouse


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_ledger_prunes_months_and_stays_in_the_jvm(spark, sf01):
    wh = Warehouse(spark, new_work_folder(spark, "t-plan")).copy_from(sf01, ["fct_deliveries", "dm_couriers"])
    ledger = courier_ledger(wh.facts(with_partition=True), wh.read("dm_couriers"), "2026-12-02",
                            partition_col=FACT_PARTITION)
    plan = plan_of(ledger)
    assert re.search(r"PartitionFilters: \[isnotnull\(order_month#\d+\), \(order_month#\d+ >= 2026-10-01\)\]", plan)
    assert "GreaterThanOrEqual(order_ts,2026-10-01T00:00)" in plan
    assert "ReadSchema: struct<courier_id_dwh:bigint,order_ts:timestamp_ntz,rate:int,tip_sum:decimal(14,2),total_sum:decimal(14,2)>" in plan
    assert "EvalPython" not in plan
    assert "partial_count" in plan and "partial_sum" in plan


def test_large_key_assignment_keeps_rows_spread(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("first_id"))
    keyed = assign_keys(rows, ["first_id"], 100, "key")
    spread = keyed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(spread) > 1 and max(r["count"] for r in spread) < 5000
    keys = [r.key for r in keyed.orderBy("first_id").collect()]
    assert keys == list(range(101, 5101))


def test_unique_keys_are_dealt_out_before_they_are_counted(spark, tmp_path):
    spark.range(100).unionByName(spark.range(3)).write.parquet(f"{tmp_path}/keys")
    repeated = duplicate_keys(spark.read.parquet(f"{tmp_path}/keys"), ["id"])
    tree = plan_of(repeated).split("(1)")[0]
    # The tree begins with the last step; nothing but reading and filtering comes before the exchange.
    assert tree.count("Exchange") == 1 and "Aggregate" not in tree.split("Exchange")[1]
    assert sorted(map(tuple, repeated.collect())) == [(0, 2), (1, 2), (2, 2)]
