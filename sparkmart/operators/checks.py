"""Integrity checks: keys that repeat, required values that are missing,
fact keys without a dimension row, and values outside their declared domain.

Each check returns the offending rows (empty when all is well), so a loader
can refuse to write and a report can count them.  Anti-joins are split by
adaptive execution.  Keys that should be unique are dealt out before they are
counted, so no task holds more than its share of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.values import content_hash, parse_amount, parse_integer, parse_timestamp, too_long
from sparkmart.schemas import DELIVERY_FIELDS, ID_MAX_LENGTH
from sparkmart.session import shuffle_partitions
from sparkmart.sources.feeds import COURIERS, DELIVERIES, page_objects

Tables = Callable[[str], DataFrame]

# Columns declared unique (primary keys and unique source ids).
UNIQUE_COLUMNS = [
    ("stg_couriers", "id"), ("stg_deliveries", "id"), ("wf_settings", "run_id"),
    ("dm_orders", "order_id_dwh"), ("dm_orders", "order_id_source"),
    ("dm_deliveries", "delivery_id_dwh"), ("dm_deliveries", "delivery_id_source"),
    ("dm_couriers", "courier_id_dwh"), ("dm_couriers", "courier_id_source"),
    ("fct_deliveries", "order_id_dwh"), ("dm_courier_ledger", "id"),
]
# Columns declared NOT NULL, and the staged order ids the order dimension comes from.
REQUIRED_COLUMNS = [
    ("stg_couriers", "id"), ("stg_deliveries", "id"), ("stg_deliveries", "order_id"),
    ("wf_settings", "run_id"), ("wf_settings", "workflow_key"), ("wf_settings", "workflow_settings"),
    ("dm_orders", "order_id_dwh"), ("dm_orders", "order_id_source"), ("dm_deliveries", "delivery_id_dwh"),
    ("dm_couriers", "courier_id_dwh"), ("fct_deliveries", "order_id_dwh"), ("dm_courier_ledger", "id"),
]
# Fact key columns and the dimension key each must match.
FOREIGN_KEYS = [
    ("order_id_dwh", "dm_orders"), ("delivery_id_dwh", "dm_deliveries"), ("courier_id_dwh", "dm_couriers"),
]
# Source id columns limited to 30 characters.
SOURCE_ID_COLUMNS = [
    ("dm_orders", "order_id_source"), ("dm_deliveries", "delivery_id_source"),
    ("dm_couriers", "courier_id_source"),
]


def _dealt(df: DataFrame, cols: list[str]) -> DataFrame:
    """The rows spread by key over all shuffle partitions.

    Nearly every key occurs once, so counting keys where they are read would
    save nothing and hold all keys of a file in memory.  A key that repeats
    very often meets in one task, which holds only its count.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *cols)


def duplicate_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values occurring more than once; NULL is never a duplicate."""
    return _dealt(df.dropna(subset=cols), cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def null_violations(df: DataFrame, col: str, row_key: str) -> DataFrame:
    return df.where(F.col(col).isNull()).select(F.col(row_key).cast("bigint").alias("row_key"))


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose non-NULL ``key`` is missing from the dimension."""
    return fact.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")


def conflicting_orders(stg: DataFrame) -> DataFrame:
    """Order ids staged with more than one distinct content, and how many.

    Rows equal in all nine feed columns count once.  A narrow hash of each row
    finds the few orders whose rows differ; only these are compared in full.
    """
    hashed = stg.where(F.col("order_id").isNotNull()).select("order_id", content_hash(DELIVERY_FIELDS).alias("_hash"))
    differing = _dealt(hashed, ["order_id"]).groupBy("order_id").agg(
        F.min("_hash").alias("lowest"), F.max("_hash").alias("highest")).where("lowest != highest").select("order_id")
    contents = stg.select(*DELIVERY_FIELDS).join(differing, "order_id", "left_semi").dropDuplicates()
    return contents.groupBy("order_id").agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def check_unique(tables: Tables) -> DataFrame:
    parts = []
    for table, col in UNIQUE_COLUMNS:
        dups = duplicate_keys(tables(table).select(col), [col])
        parts.append(dups.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                 F.col(col).cast("string").alias("key_value"), "occurrences"))
    grain = conflicting_orders(tables("stg_deliveries"))
    parts.append(grain.select(F.lit("stg_deliveries").alias("table_name"), F.lit("order_id").alias("column_name"),
                              F.col("order_id").alias("key_value"), "occurrences"))
    return _union(parts)


def check_not_null(tables: Tables) -> DataFrame:
    parts = []
    for table, col in REQUIRED_COLUMNS:
        df = tables(table)
        parts.append(null_violations(df, col, df.columns[0]).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "row_key"))
    return _union(parts)


def check_foreign_keys(tables: Tables) -> DataFrame:
    fact = tables("fct_deliveries")
    parts = []
    for key, dim in FOREIGN_KEYS:
        missing = orphans(fact.select("order_id_dwh", *([key] if key != "order_id_dwh" else [])),
                          tables(dim), key)
        parts.append(missing.select(F.lit(key).alias("column_name"), "order_id_dwh",
                                    F.col(key).alias("missing_key")))
    return _union(parts)


def _violation(column_name: str, value: Column, rule: Column) -> Column:
    return F.struct(F.lit(column_name).alias("column_name"), value.alias("value"), rule.alias("rule"))


def _id_rule(value: Column) -> Column:
    return F.when(too_long(value), F.lit("too_long"))


def check_domains(tables: Tables) -> DataFrame:
    """Ids over 30 characters, unconvertible page values and amounts beyond decimal(14,2)."""
    parts = []
    table_ids = [("stg_couriers", ["courier_id"]), ("stg_deliveries", ["order_id", "delivery_id", "courier_id"])]
    for table, cols in table_ids:
        df = tables(table)
        checks = F.array(*[_violation(c, F.col(c), _id_rule(F.col(c))) for c in cols])
        parts.append(df.select(F.lit(table).alias("source"), F.col("id").alias("row_key"),
                               F.lit(None).cast("int").alias("position"), F.inline(checks)))
    pages = tables("feed_pages")
    deliveries = page_objects(pages, DELIVERIES)
    rules = []
    for c in DELIVERY_FIELDS:
        v = F.col(c)
        if c in ("order_id", "delivery_id", "courier_id"):
            rule = _id_rule(v)
        elif c in ("order_ts", "delivery_ts"):
            rule = parse_timestamp(v)[1]
        elif c == "rate":
            rule = parse_integer(v)[1]
        elif c in ("sum", "tip_sum"):
            rule = parse_amount(v)[1]
        else:
            continue
        rules.append(_violation(c, v, rule))
    parts.append(deliveries.select(F.lit("feed_pages").alias("source"), F.col("page_id").alias("row_key"),
                                   "position", F.inline(F.array(*rules))))
    couriers = page_objects(pages, COURIERS)
    parts.append(couriers.select(F.lit("feed_pages").alias("source"), F.col("page_id").alias("row_key"),
                                 "position", F.inline(F.array(_violation("_id", F.col("_id"), _id_rule(F.col("_id")))))))
    return _union(parts).where(F.col("rule").isNotNull())


def dds_integrity_report(tables: Tables) -> DataFrame:
    """Counts per check of the star schema; every check has a row, zero included."""
    rows = []
    unique = [("dm_orders", "order_id_dwh"), ("dm_orders", "order_id_source"),
              ("dm_deliveries", "delivery_id_dwh"), ("dm_deliveries", "delivery_id_source"),
              ("dm_couriers", "courier_id_dwh"), ("dm_couriers", "courier_id_source"),
              ("fct_deliveries", "order_id_dwh")]
    for table, col in unique:
        n = duplicate_keys(tables(table).select(col), [col]).agg(F.count(F.lit(1)).alias("v"))
        rows.append(_report_row(n, "unique", table, col))
    not_null = [("dm_orders", "order_id_source"), ("dm_orders", "order_id_dwh"),
                ("dm_deliveries", "delivery_id_dwh"), ("dm_couriers", "courier_id_dwh"),
                ("fct_deliveries", "order_id_dwh")]
    for table, col in not_null:
        n = tables(table).agg(F.count_if(F.col(col).isNull()).alias("v"))
        rows.append(_report_row(n, "not_null", table, col))
    fact = tables("fct_deliveries")
    for key, dim in FOREIGN_KEYS:
        n = orphans(fact.select(key), tables(dim), key).agg(F.count(F.lit(1)).alias("v"))
        rows.append(_report_row(n, "foreign_key", "fct_deliveries", key))
    for table, col in SOURCE_ID_COLUMNS:
        n = tables(table).agg(F.count_if(F.length(col) > ID_MAX_LENGTH).alias("v"))
        rows.append(_report_row(n, "domain", table, col))
    return _union(rows)


def _report_row(counted: DataFrame, check: str, table: str, col: str) -> DataFrame:
    return counted.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                          F.lit(col).alias("column_name"), F.col("v").cast("bigint").alias("violations"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# DuckDB statements of what the checks return, used by tests.

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"""
     for t, c in UNIQUE_COLUMNS]
    + ["""SELECT 'stg_deliveries', 'order_id', order_id, CAST(count(*) AS BIGINT)
       FROM (SELECT DISTINCT order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, "sum", tip_sum
             FROM stg_deliveries) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""]
)

_FIRST_COLUMN = {"stg_couriers": "id", "stg_deliveries": "id", "wf_settings": "run_id",
                 "dm_orders": "order_id_dwh", "dm_deliveries": "delivery_id_dwh", "dm_couriers": "courier_id_dwh",
                 "fct_deliveries": "order_id_dwh", "dm_courier_ledger": "id"}

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_FIRST_COLUMN[t]} AS BIGINT) AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t, c in REQUIRED_COLUMNS
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS column_name, f.order_id_dwh, f.{k} AS missing_key FROM fct_deliveries f "
    f"WHERE f.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{k})"
    for k, d in FOREIGN_KEYS
)

DDS_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'unique' AS check_name, '{t}' AS table_name, '{c}' AS column_name, "
     f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS violations"
     for t, c in [("dm_orders", "order_id_dwh"), ("dm_orders", "order_id_source"),
                  ("dm_deliveries", "delivery_id_dwh"), ("dm_deliveries", "delivery_id_source"),
                  ("dm_couriers", "courier_id_dwh"), ("dm_couriers", "courier_id_source"),
                  ("fct_deliveries", "order_id_dwh")]]
    + [f"SELECT 'not_null', '{t}', '{c}', (SELECT CAST(count(*) AS BIGINT) FROM {t} WHERE {c} IS NULL)"
       for t, c in [("dm_orders", "order_id_source"), ("dm_orders", "order_id_dwh"),
                    ("dm_deliveries", "delivery_id_dwh"), ("dm_couriers", "courier_id_dwh"),
                    ("fct_deliveries", "order_id_dwh")]]
    + [f"SELECT 'foreign_key', 'fct_deliveries', '{k}', (SELECT CAST(count(*) AS BIGINT) FROM fct_deliveries f "
       f"WHERE f.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{k}))"
       for k, d in FOREIGN_KEYS]
    + [f"SELECT 'domain', '{t}', '{c}', (SELECT CAST(count(*) AS BIGINT) FROM {t} WHERE length({c}) > 30)"
       for t, c in SOURCE_ID_COLUMNS]
)
