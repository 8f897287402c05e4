"""Surrogate keys and ranks within groups, without funnelling rows into one task.

A global ``row_number()`` runs in a single partition, and a window per group
puts a whole group into one task, which fails when one group holds a large
share of the rows.  Instead rows are range-partitioned on (group, order), so
Spark's sampled range bounds split a hot group over many partitions.  Each
row's position inside its partition comes from ``monotonically_increasing_id``
(partition index in the upper 31 bits, row number in the lower 33).  A small
table of per-(partition, group) counts gives each piece its offset, so
``rank = rows of the group in earlier partitions + position in this piece + 1``.

The order columns must be unique within a group, which makes the order total,
so the ranks never depend on how the input was spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.session import shared_dir, shuffle_partitions

_ROW_BITS = 33


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Adds ``out``: 1, 2, 3, ... within each group in ``order_cols`` order (NULL groups included)."""
    n = partitions or shuffle_partitions(df.sparkSession)
    keys = [*group_cols, *order_cols]
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Range bounds are sampled per execution; a reliable checkpoint (in the
    # session's shared checkpoint folder) fixes one placement for both uses below.
    shared_dir(df.sparkSession)
    placed = placed.checkpoint(eager=True).withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    pieces = placed.groupBy("_part", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    cond = _null_safe_equal(placed, pieces, ["_part", *group_cols])
    joined = placed.join(pieces.select("_part", *group_cols, "_first", "_before")
                         .toDF("_part_r", *[f"_g_{c}" for c in group_cols], "_first", "_before"), cond)
    ranked = joined.withColumn(out, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
    return ranked.drop("_mid", "_part", "_part_r", "_first", "_before", *[f"_g_{c}" for c in group_cols])


def _null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        rc = "_part_r" if c == "_part" else f"_g_{c}"
        term = (left[c] == F.col(rc)) if c == "_part" else left[c].eqNullSafe(F.col(rc))
        cond = term if cond is None else cond & term
    return cond


def assign_keys(df: DataFrame, order_cols: list[str], start, out: str) -> DataFrame:
    """Consecutive integer keys ``start + 1, start + 2, ...`` in ``order_cols`` order.

    ``start`` is the table's largest existing key (a Python int or a
    one-value Column); the loaders assume a single writer per table.
    """
    base = start if isinstance(start, Column) else F.lit(int(start or 0))
    return rank_within_groups(df, [], order_cols, out).withColumn(out, (F.col(out) + base).cast("bigint"))


def max_key(df: DataFrame, col: str) -> int:
    """Largest value of a key column, 0 for an empty table (one number reaches the Spark driver)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)
