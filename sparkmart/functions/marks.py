"""Load marks: the one-key JSON payloads of the checkpoint log.

A payload looks like ``{"last_load_date": "2026-11-19 23:59:45.363286"}`` or
``{"last_load_id": "100"}``: one key whose value is text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Workflow keys of the loaders and the JSON key each one saves.
MARK_KEYS = {
    "stg_couriers": "last_courier_id",
    "stg_deliveries": "last_load_date",
    "dds_dm_orders": "last_load_date",
    "dds_dm_deliveries": "last_load_date",
    "dds_dm_couriers": "last_load_id",
    "dds_fct_deliveries": "last_load_date",
}
# Which marks are timestamps; the others are whole numbers held as decimal text.
TIMESTAMP_MARKS = {"stg_deliveries", "dds_dm_orders", "dds_dm_deliveries", "dds_fct_deliveries"}


def payload_value(payload: Column) -> Column:
    """The text value of the payload's single key, whatever the key is called."""
    values = F.map_values(F.from_json(payload, "map<string,string>"))
    return F.when(F.size(values) >= 1, F.element_at(values, 1))


def decode_ts(payload: Column) -> Column:
    return payload_value(payload).try_cast("timestamp_ntz")


def decode_id(payload: Column) -> Column:
    return payload_value(payload).try_cast("bigint")


def ts_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS.ffffff', dropping the fraction when it is zero."""
    # A cast, unlike a format, never passes through the session's time zone.
    text = ts.cast("string")
    return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(text)


def encode(json_key: str, text: Column) -> Column:
    """A one-key payload with a text value, written like ``{"key": "value"}``."""
    return F.concat(F.lit('{"' + json_key + '": "'), text, F.lit('"}'))


def encode_ts(json_key: str, ts: Column) -> Column:
    return encode(json_key, ts_text(ts))


def encode_id(json_key: str, value: Column) -> Column:
    return encode(json_key, value.cast("string"))
