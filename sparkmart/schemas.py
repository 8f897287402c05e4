"""Declared column types of every warehouse table (Spark DDL strings)."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Names of the nine fields a delivery object carries, in staging column order.
DELIVERY_FIELDS = [
    "order_id", "order_ts", "delivery_id", "courier_id", "address",
    "delivery_ts", "rate", "sum", "tip_sum",
]
# Source ids limited to 30 characters by the staging column type varchar(30).
ID_MAX_LENGTH = 30
MONEY = "decimal(14,2)"

TABLES = {
    "stg_couriers": "id bigint, courier_id string, name string",
    "stg_deliveries": (
        "id bigint, order_id string, order_ts timestamp_ntz, delivery_id string, "
        "courier_id string, address string, delivery_ts timestamp_ntz, rate int, "
        "sum decimal(14,2), tip_sum decimal(14,2)"
    ),
    "wf_settings": "run_id bigint, workflow_key string, workflow_settings string",
    "dm_orders": "order_id_dwh bigint, order_id_source string",
    "dm_deliveries": "delivery_id_dwh bigint, delivery_id_source string",
    "dm_couriers": "courier_id_dwh bigint, courier_id_source string, name string",
    "fct_deliveries": (
        "order_id_dwh bigint, delivery_id_dwh bigint, courier_id_dwh bigint, "
        "order_ts timestamp_ntz, delivery_ts timestamp_ntz, address string, rate int, "
        "tip_sum decimal(14,2), total_sum decimal(14,2)"
    ),
    "dm_courier_ledger": (
        "id bigint, courier_id bigint, courier_name string, settlement_year int, "
        "settlement_month int, orders_count bigint, orders_total_sum decimal(14,2), "
        "rate_avg double, order_processing_fee decimal(18,4), courier_order_sum decimal(14,2), "
        "courier_tips_sum decimal(14,2), courier_reward_sum decimal(14,2)"
    ),
}

FEED_PAGES = (
    "page_id bigint, request_id bigint, endpoint string, request_from string, request_to string, "
    "sort_field string, page_offset bigint, page_limit int, http_status int, "
    "fetched_at timestamp_ntz, body string"
)

# Record of every landed page a staging job has handled, so reruns skip it, with
# the block of staging ids reserved for its rows (first_id, rows).
FEED_PAGE_LOG = (
    "page_id bigint, endpoint string, outcome string, reason string, run_id bigint, first_id bigint, rows bigint"
)

# Pages and objects a staging job refused, with the reason.
FEED_QUARANTINE = (
    "page_id bigint, position int, endpoint string, reason string, detail string, run_id bigint"
)

# Largest key written to a table, appended after each write that adds keys.
KEY_MARKS = "table_name string, column_name string, max_key bigint"

# Staged rows a load refused (conflicting or invalid orders), with the reason.
ROW_QUARANTINE = "id bigint, order_id string, reason string, run_id bigint"

# Whole months that replace those of a mart snapshot; of each month the last change holds.
MART_MONTHS = "snapshot bigint, change bigint, " + TABLES["dm_courier_ledger"].strip()

# Facts that take the place of stored ones; of each fact the last change holds.
FACT_CHANGES = "change bigint, " + TABLES["fct_deliveries"].strip()

# Alerts on silent couriers; of each courier and last order the last change holds.
SILENCE_ALERTS = "change bigint, courier_id bigint, last_order_ts timestamp_ntz, returned_ts timestamp_ntz, withdrawn boolean"

# Staged courier rows that begin a new name.
COURIER_NAMES = "courier_id string, name string, from_id bigint"

LEDGER_COLUMNS = [
    "courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
    "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum",
    "courier_tips_sum", "courier_reward_sum",
]


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
