import datetime as dt
from decimal import Decimal as D

import pytest

from sparkmart.operators import ledger
from sparkmart.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck

FACT = ("order_id_dwh bigint, delivery_id_dwh bigint, courier_id_dwh bigint, order_ts timestamp_ntz, "
        "delivery_ts timestamp_ntz, address string, rate int, tip_sum decimal(14,2), total_sum decimal(14,2)")
COURIERS = "courier_id_dwh bigint, courier_id_source string, name string"


def facts_of(spark, orders):
    """orders: (courier, timestamp, rate, sum, tip) tuples, made up for the test."""
    rows = []
    for n, (courier, ts, rate, amount, tip) in enumerate(orders, start=1):
        rows.append((n, n, courier, ts, ts, "addr", rate,
                     None if tip is None else D(str(tip)), None if amount is None else D(str(amount))))
    return spark.createDataFrame(rows, FACT)


FEB = dt.datetime(2023, 2, 10, 12, 0)

# (case, orders as (rate, sum, tip), expected count, total, fee, payout, tips, reward)
GOLDEN = [
    ("lowest tier, minimum wins", [(3, 1000, 10), (4, 500, 0)], 2, "1500.00", "375.0000", "200.00", "10.00", "209.50"),
    ("exactly 4.0, share wins", [(4, 5000, 100)], 1, "5000.00", "1250.0000", "350.00", "100.00", "445.00"),
    ("exactly 4.5", [(4, 100, 0), (5, 10000, 0)], 2, "10100.00", "2525.0000", "808.00", "0.00", "808.00"),
    ("exactly 4.9", [(5, 1000, 1)] * 9 + [(4, 1000, 1)], 10, "10000.00", "2500.0000", "2000.00", "10.00", "2009.50"),
    ("round once", [(5, "2000.05", "0.10")], 1, "2000.05", "500.0125", "200.01", "0.10", "200.10"),
    ("no rating", [(None, 1000, 5)], 1, "1000.00", "250.0000", None, "5.00", None),
    ("no tips", [(5, 3000, None)], 1, "3000.00", "750.0000", "300.00", None, None),
    ("no amount", [(5, None, 0)], 1, None, None, "200.00", "0.00", "200.00"),
]


@pytest.mark.parametrize("case", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_cases(spark, case):
    _, orders, count, total, fee, payout, tips, reward = case
    facts = facts_of(spark, [(7, FEB, r, s, t) for r, s, t in orders])
    couriers = spark.createDataFrame([(7, "c7", "Test Courier")], COURIERS)
    row = ledger.courier_ledger(facts, couriers, "2023-03-15").collect()
    assert len(row) == 1
    r = row[0]
    dec = lambda v: None if v is None else D(v)
    assert (r.courier_id, r.courier_name, r.settlement_year, r.settlement_month) == (7, "Test Courier", 2023, 2)
    assert r.orders_count == count
    assert r.orders_total_sum == dec(total)
    assert r.order_processing_fee == dec(fee)
    assert r.courier_order_sum == dec(payout)
    assert r.courier_tips_sum == dec(tips)
    assert r.courier_reward_sum == dec(reward)


def test_window_edge_and_pooled_unknown(spark):
    facts = facts_of(spark, [
        (7, dt.datetime(2022, 12, 31, 23, 59, 59, 999999), 1, 9000, 0),
        (7, dt.datetime(2023, 1, 1), 3, 4000, 0),
        (None, FEB, 5, 1000, 0),
        (None, FEB, 3, 1000, 0),
    ])
    couriers = spark.createDataFrame([(7, "c7", "A")], COURIERS)
    rows = {(r.courier_id, r.settlement_month): r for r in ledger.courier_ledger(facts, couriers, "2023-03-15").collect()}
    assert set(rows) == {(7, 1), (None, 2)}
    assert rows[(7, 1)].courier_order_sum == D("200.00")
    pooled = rows[(None, 2)]
    assert (pooled.orders_count, pooled.rate_avg, pooled.courier_order_sum) == (2, 4.0, D("300.00"))
    assert pooled.courier_name is None


def test_average_stays_below_tier_edge(spark):
    # 1,001 fours and 9,008 fives average 4.89999..., which is still the 8% tier.
    orders = [(7, FEB, 4, 10, 0)] * 1001 + [(7, FEB, 5, 10, 0)] * 9008
    facts = facts_of(spark, orders)
    couriers = spark.createDataFrame([(7, "c7", "A")], COURIERS)
    r = ledger.courier_ledger(facts, couriers, "2023-03-15").collect()[0]
    assert r.rate_avg < 4.9
    assert r.courier_order_sum == D(10009 * 175)


def test_per_order_floor_pays_each_order(spark):
    facts = facts_of(spark, [(7, FEB, 4, 100, 0), (7, FEB, 5, 10000, 0)])
    couriers = spark.createDataFrame([(7, "c7", "A")], COURIERS)
    r = ledger.per_order_payout(facts, couriers, "2023-03-15").collect()[0]
    assert r.courier_order_sum == D("975.00")


@pytest.mark.parametrize("name, sql", [
    ("courier_ledger", ledger.COURIER_LEDGER_SQL),
    ("courier_ledger_history", ledger.COURIER_LEDGER_HISTORY_SQL),
    ("per_order_payout", ledger.PER_ORDER_PAYOUT_SQL),
    ("monthly_fee_summary", ledger.MONTHLY_FEE_SUMMARY_SQL),
    ("payout_tier_mix", ledger.PAYOUT_TIER_MIX_SQL),
    ("mart_rule_audit", ledger.MART_RULE_AUDIT_SQL),
    ("mart_duplicate_periods", ledger.MART_DUPLICATE_PERIODS_SQL),
    ("ledger_reconciliation", ledger.LEDGER_RECONCILIATION_SQL),
    ("courier_tier_changes", ledger.COURIER_TIER_CHANGES_SQL),
    ("courier_monthly_activity", ledger.COURIER_MONTHLY_ACTIVITY_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, name, sql, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = getattr(jobs, f"run_{name}")(spark, folder)
    assert_same_rows(got, duck(folder, sql))


def test_per_order_never_below_monthly(spark, sf01):
    monthly = jobs.run_courier_ledger(spark, sf01).alias("m")
    per_order = jobs.run_per_order_payout(spark, sf01).alias("o")
    worse = monthly.join(per_order, ["courier_id", "settlement_year", "settlement_month"]).where(
        "o.courier_order_sum < m.courier_order_sum")
    assert worse.count() == 0


def test_fact_grain_sums_rows_of_one_grain(spark):
    from sparkmart.operators.star import fact_grain
    ts = dt.datetime(2026, 11, 1, 10, 0)
    rows = [(1, 10, 7, ts, ts, "a", 5, D("1.00"), D("100.00")),
            (1, 10, 7, ts, ts, "a", 5, D("2.00"), D("50.00")),
            (2, None, None, ts, None, None, None, None, D("10.00"))]
    df = spark.createDataFrame(rows, "order_id_dwh bigint, delivery_id_dwh bigint, courier_id_dwh bigint, "
                               "order_ts timestamp_ntz, delivery_ts timestamp_ntz, address string, rate int, "
                               "tip_sum decimal(14,2), sum decimal(14,2)")
    got = {r.order_id_dwh: (r.tip_sum, r.total_sum) for r in fact_grain(df).collect()}
    assert got == {1: (D("3.00"), D("150.00")), 2: (None, D("10.00"))}


def test_tier_changes_skip_gaps(spark):
    couriers = spark.createDataFrame([(7, "c7", "A")], COURIERS)
    facts = facts_of(spark, [(7, dt.datetime(2026, 1, 5), 5, 100, 0), (7, dt.datetime(2026, 2, 5), 3, 100, 0),
                             (7, dt.datetime(2026, 4, 5), 5, 100, 0), (None, dt.datetime(2026, 2, 5), 1, 10, 0)])
    got = [(r.settlement_month, r.previous_tier, r.tier) for r in
           ledger.courier_tier_changes(ledger.courier_ledger_history(facts, couriers)).collect()]
    assert got == [(2, 4, 1)]
