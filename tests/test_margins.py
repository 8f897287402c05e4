import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import ledger, margins
from sparkmart.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.test_ledger import COURIERS, FEB, facts_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(jobs.run_order_margins(spark, folder), duck(folder, margins.ORDER_MARGINS_SQL))


def test_missing_cents_go_to_the_largest_remainders(spark):
    # At 10%: 300.005, 300.005, 300.009 and 0; the payout of 900.019 is 900.02.
    facts = facts_of(spark, [(7, FEB, 5, "3000.05", 0), (7, FEB, 5, "3000.05", 0), (7, FEB, 5, "3000.09", 0),
                             (7, FEB, None, None, 0)])
    got = {r.order_id_dwh: (r.payout_part, r.margin) for r in margins.order_margins(facts).collect()}
    assert got == {1: (D("300.01"), D("450.0025")), 2: (D("300.00"), D("450.0125")),
                   3: (D("300.01"), D("450.0125")), 4: (D("0.00"), None)}


def test_minimum_and_months_without_rating(spark):
    march = dt.datetime(2023, 3, 1)
    facts = facts_of(spark, [(None, FEB, 5, 100, 0), (None, FEB, 5, None, 0), (7, march, None, 100, 0)])
    got = {r.order_id_dwh: (r.processing_fee, r.payout_part, r.margin) for r in margins.order_margins(facts).collect()}
    assert got == {1: (D("25.0000"), D("200.00"), D("-175.0000")), 2: (None, D("200.00"), None),
                   3: (D("25.0000"), None, None)}


def test_parts_add_up_to_the_ledger(spark, sf01):
    paid = jobs.run_order_margins(spark, sf01).groupBy(*ledger.PERIOD).agg(F.sum("payout_part").alias("paid"))
    owed = ledger.courier_ledger_history(jobs.read_input(spark, sf01, "fct_deliveries"), spark.createDataFrame([], COURIERS))
    assert_same_rows(paid.select(*ledger.PERIOD, F.col("paid").cast("decimal(14,2)")),
                     owed.select(*ledger.PERIOD, F.col("courier_order_sum").alias("paid")).toPandas())
