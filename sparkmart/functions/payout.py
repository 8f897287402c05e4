"""The courier payout rules, as decimal column expressions.

Money stays in exact decimals throughout; only the payout and the reward are
rounded, half away from zero to cents, after all arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payout tiers by the month's mean rating: (upper bound, exclusive; share of the
# order total; minimum roubles per order).  The last tier has no upper bound.
TIERS = [
    (4.0, "0.05", 100),
    (4.5, "0.07", 150),
    (4.9, "0.08", 175),
    (None, "0.10", 200),
]
# Company processing fee: a quarter of the order total.
FEE_SHARE = "0.25"
# Share of tips passed on to the courier.
TIP_SHARE = "0.95"


def dec(text: str) -> Column:
    """An exact decimal literal."""
    digits = text.replace("-", "").replace(".", "")
    scale = len(text.split(".")[1]) if "." in text else 0
    return F.lit(text).cast(f"decimal({max(len(digits), scale + 1)},{scale})")


def tier(rate_avg: Column) -> Column:
    """Tier number 1-4 of a mean rating; NULL when there is no rating."""
    expr = None
    for number, (upper, _, _) in enumerate(TIERS, start=1):
        cond = rate_avg < F.lit(upper) if upper is not None else rate_avg.isNotNull()
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def _by_tier(rate_avg: Column, pick) -> Column:
    expr = None
    for upper, share, minimum in TIERS:
        cond = rate_avg < F.lit(upper) if upper is not None else rate_avg.isNotNull()
        value = pick(share, minimum)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def tier_share(rate_avg: Column) -> Column:
    return _by_tier(rate_avg, lambda share, minimum: dec(share))


def tier_minimum(rate_avg: Column) -> Column:
    return _by_tier(rate_avg, lambda share, minimum: dec(str(minimum)))


def processing_fee(total: Column) -> Column:
    """The company's fee, unrounded (exact at four places)."""
    return total * dec(FEE_SHARE)


def monthly_payout(total: Column, count: Column, rate_avg: Column) -> Column:
    """The larger of the tier's share of the total and its minimum times the order count.

    ``greatest`` skips NULLs, so a NULL total still pays the minimum; no
    rating at all leaves both sides NULL.
    """
    return F.greatest(total * tier_share(rate_avg), count * tier_minimum(rate_avg))


def per_order_payout_sum(total: Column, share: str, minimum: int) -> Column:
    """Aggregate: sum over orders of the larger of total × share and the minimum."""
    return F.sum(F.greatest(total * dec(share), dec(str(minimum))))


def reward(payout: Column, tips: Column) -> Column:
    """Payout plus the couriers' share of tips; NULL if either is NULL."""
    return payout + tips * dec(TIP_SHARE)


def cents(value: Column) -> Column:
    """Round half away from zero to cents."""
    return F.round(value, 2).cast("decimal(14,2)")
