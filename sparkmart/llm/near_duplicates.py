"""Near-duplicate documents by SimHash, with pigeonring filtering.

A document's fingerprint has a bit set where more than half of the 64-bit
hashes of its word shingles have it set.  Documents whose fingerprints differ
in at most ``MOST_BITS`` bits are linked, and linked documents form groups.

A fingerprint is a ring of four 16-bit segments.  If two fingerprints differ
in at most three bits in all, then from some segment on, the differences
summed over the first one, two and three segments are at most 0, 1 and 2 (the
running share of the budget).  So candidates share a segment exactly, and one
half of the segment after it, which makes a 24-bit key; a chain that exceeds
its share is dropped before the full distance is taken.

Equal fingerprints are merged first.  Rows of a key are compared in blocks of
bounded size; a key with more rows is spread over pairs of blocks, so every two
rows still meet.  A block returns only the links that hold its groups together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.session import shared_dir, shuffle_partitions

HASH_SEED = 42
MOST_BITS = 3
SEGMENTS, SEGMENT_BITS = 4, 16
# Rows of one key that a task compares with each other at once.
BLOCK = 2048
_AT_ONCE = 1 << 16


def simhash(text: bytes | None, width: int) -> int:
    """The fingerprint of a UTF-8 text, lower-cased in A-Z; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    n = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _AT_ONCE):
        part = hashes[at:at + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """doc_id, text_hash and fingerprint of every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, width) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id bigint, text_hash bigint, fingerprint bigint")


def _ring_keys(fingerprint: Column) -> Column:
    """Eight keys: a whole segment with either half of the next one, from each start on the ring."""
    def bits(at: int, n: int) -> Column:
        return F.shiftrightunsigned(fingerprint, at % 64).bitwiseAND(F.lit((1 << n) - 1))

    half = SEGMENT_BITS // 2
    keys = []
    for start in range(SEGMENTS):
        for side in range(2):
            own, after = bits(start * SEGMENT_BITS, SEGMENT_BITS), bits((start + 1) * SEGMENT_BITS + side * half, half)
            keys.append(F.lit((2 * start + side) << 24).bitwiseOR(F.shiftleft(own, half)).bitwiseOR(after))
    return F.array(*keys)


def _chain_masks(start: int) -> list[np.uint64]:
    """Bits of the first two, three and four segments from ``start`` on the ring."""
    segment = [((1 << SEGMENT_BITS) - 1) << ((start + i) % SEGMENTS * SEGMENT_BITS) for i in range(SEGMENTS)]
    return [np.uint64(sum(segment[:n])) for n in range(2, SEGMENTS + 1)]


def _near(one: np.uint64, others: np.ndarray, masks: list[np.uint64]) -> np.ndarray:
    """Positions in ``others`` whose chain of differences from ``one`` stays within its share throughout."""
    differing = others ^ one
    left = np.arange(len(others))
    for n, mask in enumerate(masks, 2):
        left = left[np.bitwise_count(differing[left] & mask) <= n * MOST_BITS // SEGMENTS]
    return left


def _links(prints: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Enough links between ``prints`` to keep each group among them connected."""
    masks, links = _chain_masks(start), []
    left = np.unique(prints)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _near(one, left, masks)
            if len(near):
                links += [(one, other) for other in left[near]]
                reached += list(left[near])
                left = np.delete(left, near)
    return links


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each run of rows with one key and pair of blocks; a run may span batches."""
    held = None
    for batch in _with_end(batches):
        rows = batch if held is None else pd.concat([held, batch]) if batch is not None else held
        if rows is None:
            return
        groups = rows[["key", "block", "other"]].to_numpy()
        cuts = np.flatnonzero((groups[1:] != groups[:-1]).any(axis=1)) + 1
        ends = [0, *cuts, len(rows)]
        last = len(ends) - 1 if batch is None else len(ends) - 2
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        links = [x for a, b in zip(ends[:last], ends[1:last + 1], strict=True) if b - a > 1
                 for x in _links(prints[a:b], int(groups[a, 0]) >> 25)]
        held = rows.iloc[ends[last]:] if batch is not None else None
        found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        yield pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that hold all groups together."""
    keyed = prints.select("fingerprint", F.explode(_ring_keys(F.col("fingerprint"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = keyed.join(sizes, "key").withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
    met = placed.select("key", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"))
    pairs = met.select("key", F.least("own", "met").alias("block"), F.greatest("own", "met").alias("other"), "fingerprint")
    n = shuffle_partitions(prints.sparkSession)
    return pairs.repartition(n, "key", "block", "other").sortWithinPartitions("key", "block", "other").mapInPandas(
        _compare, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns node and root.

    Each round ties every node's larger neighbours to its smallest one, then
    every node and its smaller neighbours to the smallest of these.  Groups
    become stars in a number of rounds that grows with the logarithm of their
    size.  Rounds are checkpointed, and only a count and a checksum reach the
    Spark driver.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(root, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        pairs = small.unionByName(root.select("a", F.col("root").alias("b"))).distinct().checkpoint()


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, width: int = 3) -> DataFrame:
    """Groups near-duplicates; one row per row of ``docs``.

    Columns: doc_id, text_hash, fingerprint (bigint), root, a fingerprint that
    names the group, and component_id, the smallest doc_id among all documents
    reachable over links, itself included.
    Texts without words, null ones too, have fingerprint 0 and are linked like
    any other.  A text shorter than a shingle is one shingle.
    """
    shared_dir(docs.sparkSession)
    printed = fingerprints(docs, id_col, text_col, width).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = components(linked_fingerprints(distinct))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return printed.join(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id")
