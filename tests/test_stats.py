"""Approximate statistics checked against exact values within their stated error."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from sparkmart.plans import jobs


def facts(scale):
    return pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "fct_deliveries.parquet"))


def exact_quantile(sorted_values, q):
    """Smallest v with at least q of the values at or below it."""
    n = len(sorted_values)
    k = max(1, math.ceil(q * n))
    return sorted_values[k - 1]


def within(values, q, got):
    lo = exact_quantile(values, max(0.0, q - 0.01))
    hi = exact_quantile(values, min(1.0, q + 0.01))
    return lo - 1e-9 <= got <= hi + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_active_couriers(spark, scale):
    f = facts(scale).dropna(subset=["order_ts"])
    exact = f.groupby([f.order_ts.dt.year, f.order_ts.dt.month]).courier_id_dwh.nunique()
    got = {(r.settlement_year, r.settlement_month): r.active_couriers
           for r in jobs.run_approx_active_couriers_by_month(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()}
    assert set(got) == set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_amount_quantiles(spark, scale):
    f = facts(scale).dropna(subset=["order_ts", "total_sum"])
    rows = jobs.run_order_amount_quantiles(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()
    groups = {k: np.sort(g.total_sum.astype(float).values) for k, g in f.groupby([f.order_ts.dt.year, f.order_ts.dt.month])}
    assert {(r.settlement_year, r.settlement_month) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r.settlement_year, r.settlement_month)]
        assert r.orders == len(values)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert within(values, q, got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_duration_quantiles(spark, scale):
    f = facts(scale).dropna(subset=["order_ts", "delivery_ts"])
    f = f.assign(minutes=(f.delivery_ts - f.order_ts).dt.total_seconds() / 60)
    rows = jobs.run_delivery_duration_quantiles(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()
    groups = dict(list(f.groupby([f.order_ts.dt.year, f.order_ts.dt.month])))
    assert {(r.settlement_year, r.settlement_month) for r in rows} == set(groups)
    for r in rows:
        g = groups[(r.settlement_year, r.settlement_month)]
        assert r.deliveries == len(g)
        assert r.early_deliveries == int((g.delivery_ts < g.order_ts).sum())
        values = np.sort(g.minutes[g.delivery_ts >= g.order_ts].values)
        for q, got in [(0.5, r.p50_minutes), (0.9, r.p90_minutes)]:
            assert within(values, q, got)
