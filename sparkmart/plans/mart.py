"""Maintaining the stored payout mart.

A refresh recomputes the window months and keeps older stored months as
they are; a rebuild recomputes everything.  Both write a new mart snapshot
(``Warehouse.write_mart``), so stale months in the window disappear even when
they no longer have facts, and running the same refresh twice gives the
same rows.  New rows get ids above every id the mart held before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.periods import month_start, periods_before
from sparkmart.operators.keys import assign_keys, max_key
from sparkmart.operators.ledger import courier_ledger, courier_ledger_history
from sparkmart.sources.tables import FACT_PARTITION, Warehouse, same_month

# Where the last change of facts is noted that the mart has taken in.
SETTLED = ("fact_changes", "settled")
ID_ORDER = ["settlement_year", "settlement_month", "courier_id"]


def _with_ids(rows: DataFrame, start: int) -> DataFrame:
    """Ids above ``start`` for ledger rows (one per courier-month, far fewer than facts)."""
    return assign_keys(rows, ID_ORDER, start, "id")


def refresh_ledger(wh: Warehouse, as_of, months: int = 2) -> DataFrame:
    """Replace the mart's months from ``months`` before ``as_of`` with a fresh ledger.

    Older months stay, and so do rows without a month, which hold undated facts.
    """
    stored = wh.mart()
    cutoff = month_start(as_of, months)
    kept = periods_before(stored, cutoff)
    fresh = courier_ledger(wh.facts(with_partition=True), wh.read("dm_couriers"), as_of, months,
                           partition_col=FACT_PARTITION)
    fresh = _with_ids(fresh, max_key(stored, "id"))
    wh.write_mart(kept.unionByName(fresh))
    return wh.mart()


def update_ledger(wh: Warehouse, changed: DataFrame) -> None:
    """Put ``changed`` courier-months into the mart, replacing only the months they are in."""
    stored = wh.mart()
    periods = changed.select("courier_id", "settlement_year", "settlement_month")
    months = periods.select("settlement_year", "settlement_month").distinct()
    kept = stored.join(months, same_month(stored, months), "left_semi")
    kept = kept.join(periods, same_month(kept, periods) & kept["courier_id"].eqNullSafe(periods["courier_id"]), "left_anti")
    wh.replace_mart_months(kept.unionByName(_with_ids(changed, max_key(stored, "id"))))


def settle_changed_months(wh: Warehouse) -> None:
    """Recompute the mart's months whose facts changed since this was last done; other months stay.

    The change up to which the mart is settled is recorded last, so a run that
    stopped before is made up for by the next one.
    """
    settled = wh.recorded_keys().get(SETTLED, 0)
    pending = wh.read("fact_changes").where(F.col("change") > settled)
    top = pending.agg(F.max("change")).first()[0]
    if top is None:
        return
    # As many values as there are months.
    months = [r[0] for r in pending.select(F.trunc("order_ts", "MM")).distinct().collect()]
    month = F.col(FACT_PARTITION)
    changed = month.isin([m for m in months if m is not None]) | (month.isNull() if None in months else F.lit(False))
    fresh = courier_ledger_history(wh.facts(with_partition=True).where(changed), wh.read("dm_couriers"))
    wh.replace_mart_months(_with_ids(fresh, max_key(wh.mart(), "id")))
    wh.record_key(*SETTLED, top)


def rebuild_ledger(wh: Warehouse) -> DataFrame:
    """Replace the whole mart with the ledger over all facts."""
    stored = wh.mart()
    fresh = _with_ids(courier_ledger_history(wh.facts(), wh.read("dm_couriers")), max_key(stored, "id"))
    wh.write_mart(fresh)
    return wh.mart()
