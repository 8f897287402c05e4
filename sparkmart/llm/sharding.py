"""Shards of nearly equal bytes, cut from a sorted key by sampled splitters.

Documents are ordered by a hash of their text, then by one of their id, so
equal texts lie side by side.  Keys are sampled in proportion to document
size, and quantiles of the sample cut the key space into many ranges.  The
exact rows and bytes of every range are then counted over all documents, and a
range that holds too many of either is cut again from a sample of its own.  Whole ranges, in
order, fill the shards.  A cut falls between texts; only a text whose copies
alone overfill a range is divided among its copies.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.session import shared_dir

RANGES_PER_SHARD = 64
# The most bytes of text a range is meant to hold, so that ordering one stays light.
RANGE_BYTES = 1 << 32
SAMPLES_PER_RANGE = 32
_LOWEST = -(1 << 63)


def _numbers(values) -> Column:
    """A constant array of integers, built in one step however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _row_hash(doc_id: Column) -> Column:
    return F.xxhash64(doc_id, F.lit(0))


def _range_of(cuts: list[tuple[int, int]], text_hash: Column, row_hash: Column) -> Column:
    """How many of the sorted ``cuts`` are at or below a row's key: a binary search inside one expression."""
    if not cuts:
        return F.lit(0)
    texts, rows = _numbers(c[0] for c in cuts), _numbers(c[1] for c in cuts)

    def step(at: Column, width: Column) -> Column:
        probe = F.least(at + width, F.lit(len(cuts)))
        text, row = F.element_at(texts, probe), F.element_at(rows, probe)
        below = (text < text_hash) | ((text == text_hash) & (row <= row_hash))
        return F.when((at + width <= len(cuts)) & below, at + width).otherwise(at)

    widths = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(F.array(*[F.lit(w) for w in widths]), F.lit(0), step)


def _keys() -> tuple[Column, Column]:
    return F.col("text_hash"), F.col("row_hash")


def _quantile_cuts(sample: list[tuple[int, int, float]], step: float) -> list[tuple[int, int]]:
    """Keys that cut the weighted sample into pieces that weigh about ``step``."""
    by_text = Counter()
    for text, _, weight in sample:
        by_text[text] += weight
    cuts, held = [], 0.0
    for text, row, weight in sorted(sample):
        if held >= step:
            cuts.append((text, row if by_text[text] > step else _LOWEST))
            held = 0.0
        held += weight
    return cuts


def _splitters(keyed: DataFrame, shards: int) -> tuple[list[tuple[int, int]], list]:
    """Cuts, and the rows and bytes counted in each range between them."""
    cuts: list[tuple[int, int]] = []
    counted = keyed.agg(F.lit(0).alias("range"), F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).collect()
    total = counted[0]["bytes"] or 0
    # Each row weighs its size and the mean size, so that neither bytes nor rows pile up in a range.
    mean = total / max(counted[0]["rows"], 1)
    ranges = 2 * max(shards * RANGES_PER_SHARD, total // RANGE_BYTES)
    step = max(2 * total / ranges, 1.0)
    keyed = keyed.withColumn("weight", F.col("size") + F.lit(float(mean)))

    def weight(r) -> float:
        return (r["bytes"] or 0) + mean * r["rows"]

    while full := [r for r in counted if weight(r) > 1.5 * step and r["rows"] > 1]:
        # A key is drawn with a chance in proportion to its weight; a document
        # that is sure to be drawn counts with its own weight, others equally.
        unit = sum(map(weight, full)) / (ranges * SAMPLES_PER_RANGE)
        in_full = F.array_contains(_numbers(r["range"] for r in full), F.col("range").cast("bigint"))
        drawn = keyed.withColumn("range", _range_of(cuts, *_keys())).filter(in_full & (
            F.pmod(F.xxhash64("row_hash", F.lit(len(cuts))), F.lit(1 << 30)) < F.col("weight") / F.lit(unit) * (1 << 30)))
        sample = [(r[0], r[1], max(float(r[2]), unit)) for r in drawn.select("text_hash", "row_hash", "weight").collect()]
        more = set(_quantile_cuts(sample, step)) - set(cuts)
        if not more:
            break
        cuts = sorted({*cuts, *more})
        counted = keyed.groupBy(_range_of(cuts, *_keys()).alias("range")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).collect()
    return cuts, sorted(counted, key=lambda r: r["range"])


def _plan(docs: DataFrame, id_col: str, text_col: str, shards: int) -> tuple[DataFrame, list, Column, Column]:
    """The documents' keys, the cuts, and constant arrays of each range's shard and first slot."""
    shared_dir(docs.sparkSession)
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(
        F.col(id_col).alias("doc_id"), _text_hash(F.col(text_col)).alias("text_hash"),
        _row_hash(F.col(id_col)).alias("row_hash"), (F.octet_length(data) + 1).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32")).checkpoint()
    cuts, counted = _splitters(keyed, shards)
    total = sum(r["bytes"] or 0 for r in counted)
    places, before, used = {}, 0, Counter()
    for r in counted:
        shard = min(shards - 1, int((before + (r["bytes"] or 0) / 2) * shards / max(total, 1)))
        places[r["range"]] = (shard, used[shard])
        used[shard] += r["rows"]
        before += r["bytes"] or 0
    shard_of, first_slot = (_numbers(places.get(i, (0, 0))[k] for i in range(len(cuts) + 1)) for k in range(2))
    return keyed, cuts, shard_of, first_slot


def shard_by_bytes(docs: DataFrame, id_col: str, text_col: str, shards: int) -> DataFrame:
    """Puts every row of ``docs`` into one of ``shards`` shards of nearly equal size.

    Columns: doc_id, text_hash, size (UTF-8 bytes of the text plus one, 1 for a
    null text), text_crc32, shard, and slot, which numbers a shard's rows from
    0 without gaps.  Repeated rows each get a slot.  Sizes differ by less than
    a range, or by one document where documents are larger than that.
    """
    keyed, cuts, shard_of, first_slot = _plan(docs, id_col, text_col, shards)
    at = F.col("range") + 1
    within = F.row_number().over(Window.partitionBy("range").orderBy("text_hash", "row_hash", "doc_id"))
    return keyed.withColumn("range", _range_of(cuts, *_keys())).select(
        "doc_id", "text_hash", "size", "text_crc32", F.element_at(shard_of, at).cast("int").alias("shard"),
        (F.element_at(first_slot, at) + within - 1).cast("bigint").alias("slot"))


def with_shards(docs: DataFrame, id_col: str, text_col: str, shards: int, out: str = "shard") -> DataFrame:
    """``docs``, all columns, with the shard ``shard_by_bytes`` gives each row.  Texts are not shuffled.

    A column that is already called ``out`` stays, with underscores added to its name.
    """
    given = out
    while given in docs.columns:
        given += "_"
    docs = docs.withColumnRenamed(out, given)
    _, cuts, shard_of, _ = _plan(docs, id_col, text_col, shards)
    found = _range_of(cuts, _text_hash(docs[text_col]), _row_hash(docs[id_col]))
    return docs.withColumn(out, F.element_at(shard_of, found + 1).cast("int"))
