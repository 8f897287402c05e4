"""Benchmark passages in documents, by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, item-sized
where the item is shorter.  A window is the set of its short word shingles,
and a document holds the window only if it holds all of them.  So one shingle
per window is enough to join on: with shingles ordered by how often they occur
in all documents, the rarest.  Where it occurs, its place in the window says
where the window would begin; that must lie within the document, and the words
there must be the window's, one by one.

Documents are read twice, once to count shingles and once to find the rare
ones.  A fixed-size bit table of the wanted shingles keeps all others from
being shuffled.  It only saves work: however many benchmark items there are,
the joins decide.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.session import shared_dir

SHINGLE = 3
TABLE_BITS = 24
_BASE = 0x9E3779B97F4A7C15
# Bytes as they count in words: A-Z lower-cased, blanks for all that no word has.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters a-z, digits and non-ASCII characters, lower-cased in A-Z."""
    return (text or b"").translate(_FOLD).split()


class SpanHasher:
    """64-bit hashes of every run of ``width`` words, from sums over the bytes of the text.

    The sum of byte * BASE**position over a run, divided by BASE**start, does
    not depend on where the run stands; BASE is odd, so division is exact
    modulo 2**64.
    """

    def __init__(self) -> None:
        self._powers, self._inverse = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            n = 2 * n
            steps = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            for s in steps:
                s[0] = 1
            self._powers, self._inverse = (np.cumprod(s, dtype=np.uint64) for s in steps)

    def __call__(self, words: list[bytes], width: int) -> np.ndarray:
        if len(words) < width:
            return np.zeros(0, np.uint64)
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[:len(data)], out=sums[1:])
        ends = np.flatnonzero(data == 32) + 1
        starts = np.concatenate([[0], ends[:-1]])[:len(words) - width + 1]
        value = (sums[ends[width - 1:]] - sums[starts]) * self._inverse[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(_BASE)
        return value ^ (value >> np.uint64(29))


def _windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """item_id, words (joined) and the shingles of each window, with their places in it."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = SpanHasher()
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                words = words_of(text)
                n = min(size, len(words))
                width = min(SHINGLE, n)
                hashes = hasher(words, width).view(np.int64) if n else ()
                for at in range(len(words) - n + 1 if n else 0):
                    rows.append((item, b" ".join(words[at:at + n]).decode("utf-8", "replace"), n, width,
                                 hashes[at:at + n - width + 1]))
            yield pd.DataFrame(rows, columns=["item_id", "words", "n", "width", "shingles"])

    rows = benchmark.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(cut, "item_id string, words string, n int, width int, shingles array<bigint>")


def _bit_table(shingles: DataFrame) -> np.ndarray:
    """A table of 2**TABLE_BITS bits, one set for every value of ``shingle``: 2 MB at any number of rows."""
    parts = shingles.select(F.shiftrightunsigned("shingle", 64 - TABLE_BITS).alias("bit")).groupBy(
        F.shiftright("bit", 6).cast("int").alias("part")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))")).collect()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for part, bits in parts:
        table[part] = bits
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _scanner(docs: DataFrame, shingles: DataFrame, keep: Callable, emit: Callable, schema: str) -> DataFrame:
    """Looks up every shingle of every document in the bit table of the wanted ``shingles``.

    ``keep(words, positions, hashes)`` says what to hold on to of a document,
    and ``emit(batch, kept)`` makes rows of that.
    """
    widths = [r[0] for r in shingles.select("width").distinct().collect()]
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(_bit_table(shingles)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hasher = np.unpackbits(packed.value).astype(bool), SpanHasher()

        def hits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for width in widths:
                hashes = hasher(words, width)
                at = np.flatnonzero(table[hashes >> np.uint64(64 - TABLE_BITS)])
                places.append(at)
                found.append(hashes[at])
            return np.concatenate(places), np.concatenate(found).view(np.int64)

        for batch in batches:
            yield emit(batch, [keep(words, *hits(words)) for words in map(words_of, batch.column("text").to_pylist())])

    return docs.mapInArrow(scan, schema)


def _counts(batch: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
    shingles, n = np.unique(np.concatenate(found), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(n)], ["shingle", "n"])


def _occurrences(size: int) -> Callable:
    """Keeps of a document its length and, per wanted shingle, the words around it that a window could cover.

    Equal surroundings are kept once with all their positions, so a text that
    repeats a passage over and over needs little more memory than the text.
    """
    def keep(words: list[bytes], positions: np.ndarray, hashes: np.ndarray) -> tuple[int, list[dict]]:
        found = defaultdict(lambda: array("q"))
        for p, h in zip(positions.tolist(), hashes.tolist(), strict=True):
            first = max(0, p - size + 1)
            found[h, p - first, b" ".join(words[first:p + size])].append(p)
        return len(words), [{"shingle": h, "before": before, "around": around.decode("utf-8", "replace"), "positions": at}
                            for (h, before, around), at in found.items()]

    return keep


def _document_rows(batch: pa.RecordBatch, kept: list[tuple[int, list[dict]]]) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("before", pa.int64()), ("around", pa.string()),
                               ("positions", pa.list_(pa.int64()))]))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text_hash"), pa.array([n for n, _ in kept], pa.int64()),
         pa.array([hits for _, hits in kept], kind)], ["doc_id", "text_hash", "n_words", "hits"])


def find_passages(docs: DataFrame, id_col: str, text_col: str, benchmark: DataFrame, item_col: str,
                  item_text_col: str, window: int = 13) -> DataFrame:
    """How much of each document stands in benchmark passages; one row per row of ``docs``.

    Columns: doc_id, text_hash, n_words, n_hit (words inside any occurrence of
    a window) and items (sorted distinct ids, as strings, of the items with
    such windows).  A null or wordless text has no words and no hits; an item
    without words has no windows; items without an id count as hits but are not
    listed.  Repeated items and documents do not count twice.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).cast("binary").alias("text"))
    windows = _windows(benchmark, item_col, item_text_col, window).checkpoint()
    distinct = windows.dropDuplicates(["words"])
    shingles = distinct.select("words", "n", "width", F.posexplode("shingles").alias("place", "shingle")).checkpoint()
    counts = _scanner(texts.select("text"), shingles, lambda words, at, found: found, _counts,
                      "shingle bigint, n bigint").groupBy("shingle").agg(
        F.sum("n").alias("seen"))
    # A window with a shingle that no document has can be nowhere.
    rarest = shingles.join(counts, "shingle", "left").groupBy("words", "n", "width").agg(
        F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "shingle", "place")).alias("rare")).filter(
        "rare.seen > 0").select("words", "n", "width", "rare.shingle", "rare.place").checkpoint()
    scanned = _scanner(texts, rarest, _occurrences(window), _document_rows,
                       "doc_id bigint, text_hash bigint, n_words bigint, "
                       "hits array<struct<shingle: bigint, before: bigint, around: string, positions: array<bigint>>>").checkpoint()
    hits = scanned.select("doc_id", "text_hash", "n_words", F.inline("hits"))
    found = hits.join(rarest, "shingle").filter(F.col("before") >= F.col("place")).filter(
        F.array_join(F.slice(F.split("around", " "), (F.col("before") - F.col("place") + 1).cast("int"), F.col("n")), " ")
        == F.col("words")).withColumn("position", F.explode("positions")).withColumn(
        "start", F.col("position") - F.col("place")).select("doc_id", "text_hash", "start", (F.col("start") + F.col("n")).alias("end"), "words")
    found = found.distinct().checkpoint()
    key = ["doc_id", "text_hash"]
    before = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = found.select(*key, "start", "end").distinct().withColumn(
        "reached", F.coalesce(F.max("end").over(before), F.lit(0))).groupBy(*key).agg(
        F.sum(F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"))
    items = found.select(*key, "words").distinct().join(windows.select("words", "item_id").distinct(), "words").groupBy(
        *key).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    items = items.withColumnsRenamed({"doc_id": "hit_id", "text_hash": "hit_text"})
    result = covered.join(items, covered["doc_id"].eqNullSafe(items["hit_id"]) & (
        covered["text_hash"] == items["hit_text"])).select("hit_id", "hit_text", "n_hit", "items")
    return scanned.join(result, scanned["doc_id"].eqNullSafe(result["hit_id"]) & (
        scanned["text_hash"] == result["hit_text"]), "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_hit, n_words):
    """The rule for leaving a document out: at least one word in twenty stands in benchmark passages."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
