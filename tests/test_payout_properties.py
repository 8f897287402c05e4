"""The payout rules checked against an independent plain-Python computation."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmart.operators import ledger

FACT = ("order_id_dwh bigint, delivery_id_dwh bigint, courier_id_dwh bigint, order_ts timestamp_ntz, "
        "delivery_ts timestamp_ntz, address string, rate int, tip_sum decimal(14,2), total_sum decimal(14,2)")
COURIERS = "courier_id_dwh bigint, courier_id_source string, name string"
TIERS = [(4.0, Decimal("0.05"), Decimal(100)), (4.5, Decimal("0.07"), Decimal(150)),
         (4.9, Decimal("0.08"), Decimal(175)), (None, Decimal("0.10"), Decimal(200))]

money = st.one_of(st.none(), st.decimals(min_value=0, max_value=20000, places=2, allow_nan=False, allow_infinity=False))
order = st.tuples(st.one_of(st.none(), st.integers(1, 5)), money, money)
courier = st.lists(order, min_size=1, max_size=12)


def expected(orders, per_order):
    total = sum((s for _, s, _ in orders if s is not None), Decimal(0)) if any(s is not None for _, s, _ in orders) else None
    tips = sum((t for _, _, t in orders if t is not None), Decimal(0)) if any(t is not None for _, _, t in orders) else None
    rates = [r for r, _, _ in orders if r is not None]
    if not rates:
        return None, None
    avg = sum(rates) / len(rates)
    share, minimum = next((s, m) for upper, s, m in TIERS if upper is None or avg < upper)
    if per_order:
        payout = sum((max(s * share, minimum) if s is not None else minimum) for _, s, _ in orders)
    else:
        candidates = [len(orders) * minimum] + ([total * share] if total is not None else [])
        payout = max(candidates)
    reward = None if tips is None else payout + tips * Decimal("0.95")
    cents = lambda v: None if v is None else v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return cents(payout), cents(reward)


@settings(max_examples=12, deadline=None)
@given(st.lists(courier, min_size=1, max_size=25))
def test_ledger_matches_plain_python(spark, couriers):
    rows, n = [], 0
    for c, orders in enumerate(couriers, start=1):
        for rate, amount, tip in orders:
            n += 1
            ts = dt.datetime(2026, 11, 1 + n % 28, 10, 0)
            rows.append((n, n, c, ts, ts, "addr", rate, tip, amount))
    spark_facts = spark.createDataFrame(rows, FACT)
    names = spark.createDataFrame([(c, f"c{c}", f"courier {c}") for c in range(1, len(couriers) + 1)], COURIERS)
    for per_order in (False, True):
        got = {r.courier_id: (r.courier_order_sum, r.courier_reward_sum) for r in
               (ledger.per_order_payout if per_order else ledger.courier_ledger)(
                   spark_facts, names, "2026-12-02").collect()}
        for c, orders in enumerate(couriers, start=1):
            assert got[c] == expected(orders, per_order), (c, orders, per_order)
