"""The warehouse's tables: Parquet folders under one root.

* Staging, checkpoint, dimension and fact tables are append-only.  A load adds
  files; nothing is rewritten, so a failed job leaves earlier data intact and
  a rerun only has to skip what is already there.
* The fact table is partitioned by ``order_month`` (first day of the order's
  month), so month-window reads prune whole partitions.
* Corrected facts are appended to ``fact_changes``, partitioned alike, and
  readers take the last one of each fact in place of the stored row.
* The payout mart is kept as numbered snapshots (``version=N`` folders).  A
  refresh writes the next snapshot and readers take the newest, so replacing
  months never deletes files and a crashed refresh leaves the last good
  snapshot current.  Old snapshots remain for audit until an operator clears
  them.  Between snapshots, single months are replaced by rows in
  ``mart_months``, which readers take in place of the snapshot's.
* A warehouse may start from a read-only snapshot folder (``base``) holding
  tables as ``{name}.parquet``.  Reads see the snapshot's rows plus the
  warehouse's own appends; writes only ever go to the warehouse's root.  This
  runs the loads against published tables without copying them first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from sparkmart.schemas import (
    COURIER_NAMES, FACT_CHANGES, FEED_PAGE_LOG, FEED_PAGES, FEED_QUARANTINE, KEY_MARKS, MART_MONTHS, ROW_QUARANTINE,
    SILENCE_ALERTS, TABLES, struct,
)

FACT_PARTITION = "order_month"
# Errors that mean a table is not there; any other one is reported.
ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
MART = "dm_courier_ledger"
LAYER_TABLES = [
    "stg_couriers", "stg_deliveries", "wf_settings", "dm_orders", "dm_deliveries",
    "dm_couriers", "fct_deliveries", "dm_courier_ledger",
]
EXTRA_TABLES = {
    "feed_pages": FEED_PAGES,
    "feed_page_log": FEED_PAGE_LOG,
    "feed_quarantine": FEED_QUARANTINE,
    "row_quarantine": ROW_QUARANTINE,
    "key_marks": KEY_MARKS,
    "dm_courier_names": COURIER_NAMES,
    "mart_months": MART_MONTHS,
    "fact_changes": FACT_CHANGES,
    "silence_alerts": SILENCE_ALERTS,
}
# Tables partitioned by the month of their orders.
BY_MONTH = ("fct_deliveries", "fact_changes")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``{folder}/{name}.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_ddl(name: str) -> str:
    return TABLES.get(name) or EXTRA_TABLES[name]


def _has_files(spark: SparkSession, path: str) -> bool:
    try:
        # With columns given, no file has to be opened to find them.
        return bool(spark.read.schema("found int").parquet(path).inputFiles())
    except AnalysisException as error:
        if error.getCondition() not in ABSENT:
            raise
        return False


class Warehouse:
    """Tables of one warehouse, each a Parquet folder ``{root}/{name}.parquet``.

    ``base`` optionally names a read-only folder whose tables form the
    starting rows of each table; ``base_tables`` limits which of its tables
    are used (the others start empty), and each of these must be there
    unless ``may_lack`` is set.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None,
                 base_tables: list[str] | None = None, may_lack: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.base_tables = set(base_tables) if base_tables is not None else None
        self._seen: set[str] = set()
        self._base_tables: dict[str, bool] = {}
        missing = [] if may_lack else [name for name in base_tables or [] if not self._in_base(name)]
        if missing:
            raise FileNotFoundError(f"{base} has no table {', '.join(missing)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def base_path(self, name: str) -> str | None:
        return f"{self.base}/{name}.parquet" if self.base else None

    # -- existence and creation ------------------------------------------------
    def _own(self, name: str) -> bool:
        if name not in self._seen and _has_files(self.spark, self.path(name)):
            self._seen.add(name)
        return name in self._seen

    def _in_base(self, name: str) -> bool:
        if not self.base or (self.base_tables is not None and name not in self.base_tables):
            return False
        if name not in self._base_tables:
            self._base_tables[name] = _has_files(self.spark, self.base_path(name))
        return self._base_tables[name]

    def exists(self, name: str) -> bool:
        return self._own(name) or self._in_base(name)

    def create(self, name: str) -> bool:
        """Create the table empty with its declared columns if it is absent."""
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], struct(table_ddl(name)))
        if name == MART:
            empty.write.parquet(f"{self.path(name)}/version=1")
            self.record_key(MART, "version", 1)
        elif name == "fct_deliveries":
            # An empty partitioned write leaves no folder behind, so the table
            # starts with one empty file in the NULL-month partition.
            empty.write.parquet(f"{self.path(name)}/{FACT_PARTITION}=__HIVE_DEFAULT_PARTITION__")
        else:
            empty.write.parquet(self.path(name))
        return True

    # -- reads -------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        if name == MART:
            return self.mart()
        if name == "fct_deliveries":
            return self.facts()
        schema = struct(table_ddl(name))
        parts = []
        if self._in_base(name):
            parts.append(self.spark.read.schema(schema).parquet(self.base_path(name)))
        if self._own(name):
            parts.append(self.spark.read.schema(schema).parquet(self.path(name)))
        return _union_all(parts) if parts else self.spark.createDataFrame([], schema)

    def stored_schema(self, name: str) -> StructType:
        """The table's columns and types as its files have them."""
        if name == MART and (version := self.mart_version()):
            path = f"{self.path(name)}/version={version}"
        else:
            path = self.path(name) if self._own(name) else self.base_path(name)
        stored = self.spark.read.parquet(path)
        return stored.drop(FACT_PARTITION).schema if name == "fct_deliveries" else stored.schema

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """The table's rows as a stream: those of the snapshot folder and all that are added to the warehouse."""
        schema = struct(table_ddl(name))
        reader = self.spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if not self._own(name):
            # A stream's folders must exist from its first start on.
            self.append(self.spark.createDataFrame([], schema), name)
        own = reader.option("recursiveFileLookup", "true").parquet(self.path(name))
        return reader.parquet(self.base_path(name)).unionByName(own) if self._in_base(name) else own

    def added(self, name: str) -> DataFrame:
        """The rows written to this warehouse, without those of the snapshot folder."""
        if not self._own(name):
            return self.spark.createDataFrame([], struct(table_ddl(name)))
        return self.spark.read.schema(struct(table_ddl(name))).parquet(self.path(name))

    def facts(self, with_partition: bool = False) -> DataFrame:
        declared = struct(TABLES["fct_deliveries"])
        parts = []
        if self._in_base("fct_deliveries"):
            parts.append(self.spark.read.schema(declared).parquet(self.base_path("fct_deliveries"))
                         .withColumn(FACT_PARTITION, F.trunc(F.col("order_ts"), "MM")))
        if self._own("fct_deliveries"):
            schema = struct(TABLES["fct_deliveries"]).add(FACT_PARTITION, "date")
            parts.append(self.spark.read.schema(schema).parquet(self.path("fct_deliveries")))
        df = _union_all(parts) if parts else self.spark.createDataFrame(
            [], declared.add(FACT_PARTITION, "date"))
        if self._own("fact_changes"):
            df = self._changed(df)
        return df if with_partition else df.drop(FACT_PARTITION)

    def _changed(self, facts: DataFrame) -> DataFrame:
        """``facts`` with the changed ones in place of the stored; a bound on the month prunes both."""
        changes = self.spark.read.schema(struct(FACT_CHANGES).add(FACT_PARTITION, "date")).parquet(self.path("fact_changes"))
        latest = changes.groupBy("order_id_dwh", FACT_PARTITION).agg(
            F.max_by(F.struct(*facts.columns), "change").alias("fact")).select("fact.*")
        same = (facts["order_id_dwh"] == latest["order_id_dwh"]) & facts[FACT_PARTITION].eqNullSafe(latest[FACT_PARTITION])
        return facts.join(latest, same, "left_anti").unionByName(latest)

    def mart_version(self) -> int:
        """Number of the newest mart snapshot in the root (0 when there is none).

        Each write records its number in ``key_marks``; from there only the
        next folders are probed (a write may have landed after its mark was
        missed), so the lookup does not list every file of every snapshot.
        """
        recorded = self.read("key_marks").where(
            (F.col("table_name") == MART) & (F.col("column_name") == "version")).agg(F.max("max_key")).first()[0]
        if recorded is None:
            try:
                files = self.spark.read.parquet(self.path(MART)).inputFiles()
            except AnalysisException:
                return 0
            found = [int(m.group(1)) for f in files if (m := re.search(r"/version=(\d+)/", f))]
            return max(found, default=0)
        version = int(recorded)
        while _has_files(self.spark, f"{self.path(MART)}/version={version + 1}"):
            version += 1
        return version

    def mart(self) -> DataFrame:
        version = self.mart_version()
        stored = self._mart_snapshot(version)
        if not self._own("mart_months"):
            return stored
        months = self.read("mart_months").where(F.col("snapshot") == version)
        latest = months.groupBy("settlement_year", "settlement_month").agg(F.max("change").alias("change"))
        current = months.join(latest, same_month(months, latest) & (months["change"] == latest["change"]), "left_semi")
        kept = stored.join(latest, same_month(stored, latest), "left_anti")
        return kept.unionByName(current.select(*stored.columns))

    def _mart_snapshot(self, version: int) -> DataFrame:
        schema = struct(TABLES[MART])
        if version == 0:
            if self._in_base(MART):
                return self.spark.read.schema(schema).parquet(self.base_path(MART))
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(MART)}/version={version}")

    # -- writes ------------------------------------------------------------------
    def append(self, df: DataFrame, name: str) -> None:
        """Append rows with the table's declared columns, in declared order and types."""
        schema = struct(table_ddl(name))
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if name in BY_MONTH:
            out = out.withColumn(FACT_PARTITION, F.trunc(F.col("order_ts"), "MM"))
            out.write.mode("append").partitionBy(FACT_PARTITION).parquet(self.path(name))
        elif name == MART:
            raise ValueError("the mart is replaced with write_mart, never appended to")
        else:
            out.write.mode("append").parquet(self.path(name))
        self._seen.add(name)

    def write_mart(self, df: DataFrame) -> int:
        """Write ``df`` as the next mart snapshot and return its number.

        ``df`` may read the current snapshot: the new one goes to a new folder.
        """
        schema = struct(TABLES[MART])
        version = self.mart_version() + 1
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        out.write.mode("errorifexists").parquet(f"{self.path(MART)}/version={version}")
        self.record_key(MART, "version", version)
        return version

    def replace_mart_months(self, df: DataFrame) -> None:
        """Let ``df``, all rows of some months, take the place of these months in the mart.

        ``df`` may read the current mart.  Other months are neither read nor written.
        """
        version = self.mart_version()
        last = self.read("mart_months").where(F.col("snapshot") == version).agg(F.max("change")).first()[0] or 0
        self.append(df.withColumns({"snapshot": F.lit(version), "change": F.lit(last + 1)}), "mart_months")

    def recorded_keys(self) -> dict:
        """Every recorded key high-water mark, ``{(table, column): max}`` (one row per table and column)."""
        rows = self.read("key_marks").groupBy("table_name", "column_name").agg(F.max("max_key").alias("m")).collect()
        return {(r.table_name, r.column_name): int(r.m) for r in rows if r.m is not None}

    def max_key(self, name: str, col: str, recorded: dict | None = None) -> int:
        """Largest value of a key column, 0 for an empty table.

        The recorded high-water mark (see :meth:`record_key`) bounds the
        search: only rows above it are read, and Parquet statistics skip
        every row group below it, so the key column is not scanned whole.
        A mark that fell behind (a crash after a write) is corrected here.
        """
        if recorded is None:
            recorded = self.recorded_keys()
        recorded = recorded.get((name, col))
        df = self.read(name)
        if recorded is not None:
            df = df.where(F.col(col) > F.lit(recorded))
        top = df.agg(F.max(col)).first()[0]
        return int(max(recorded or 0, top or 0))

    def record_key(self, name: str, col: str, value: int) -> None:
        """Remember the largest key written to ``name`` (after the rows are written)."""
        self.record_keys([(name, col, value)])

    def record_keys(self, marks: list[tuple[str, str, int]]) -> None:
        rows = self.spark.createDataFrame([(n, c, int(v)) for n, c, v in marks], KEY_MARKS)
        self.append(rows, "key_marks")

    def copy_from(self, folder: str, names: list[str]) -> "Warehouse":
        """Load tables stored as ``{folder}/{name}.parquet`` into this warehouse."""
        for name in names:
            src = read_input(self.spark, folder, name)
            if name == MART:
                self.write_mart(src)
            else:
                self.append(src, name)
        return self


def same_month(left: DataFrame, right: DataFrame) -> Column:
    """Whether two ledger rows are of one settlement month; undated rows share one."""
    return (left["settlement_year"].eqNullSafe(right["settlement_year"])
            & left["settlement_month"].eqNullSafe(right["settlement_month"]))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
