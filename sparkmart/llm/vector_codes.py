"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and every part position has a codebook that
is improved in rounds: parts go to their nearest entry, and entries move to the
mean of their parts.  Components are integers, so results are exact and do not
depend on how rows are spread.

Most distances need not be computed.  The parts of each block of vectors form
a metric tree of nested balls that cache the sum and count of what they hold.
It is built from the middle out: some anchors are spread over the points, each
far from those before; the points of an anchor form a tree of their own, and
the anchors are merged by twos above it.  From the root down, a ball inherits
the entries that may be nearest to some point of the ball around it and strikes
off those that another entry beats everywhere in it.  A ball with one entry left
is that entry's as a whole, and its cached sum is all that a round needs.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.session import shared_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Vectors whose parts share a tree, and the most points of a ball that is not divided.
BLOCK, LEAF = 4096, 32
# Squared distances between scaled vectors stay exact below this size of a component.
LARGEST = 1 << 26

# A tree: its points in order, and per ball the centre, radius, sum of points, first and last point, and two inner balls.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def spread_anchors(points: np.ndarray, n: int) -> list[np.ndarray]:
    """Deals points to up to ``n`` anchors, every next one being the point farthest from its anchor."""
    anchors, owner = [points[0]], np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(anchors) < n and away.max() > 0:
        new = points[away.argmax()]
        gaps = np.sqrt(((np.array(anchors) - new) ** 2).sum(axis=1))
        # A point within half the gap of its own anchor cannot be nearer to the new one.
        near = np.flatnonzero(away >= gaps[owner] / 2)
        to_new = np.sqrt(((points[near] - new) ** 2).sum(axis=1))
        won = to_new < away[near]
        owner[near[won]], away[near[won]] = len(anchors), to_new[won]
        anchors.append(new)
    return [np.flatnonzero(owner == i) for i in range(len(anchors))]


def plant(points: np.ndarray) -> Tree:
    """The metric tree over integer ``points``."""
    balls: list[tuple] = []
    real = points.astype(np.float64)

    def ball(rows: np.ndarray, inner: tuple[int, int]) -> int:
        centre = real[rows].mean(axis=0)
        radius = np.sqrt(((real[rows] - centre) ** 2).sum(axis=1).max())
        balls.append((centre, radius, points[rows].sum(axis=0), rows, inner))
        return len(balls) - 1

    def grow(rows: np.ndarray) -> int:
        groups = [rows[g] for g in spread_anchors(real[rows], int(len(rows) ** 0.5))] if len(rows) > LEAF else []
        if len(groups) < 2:
            return ball(rows, (-1, -1))
        tops = [grow(g) for g in groups]
        centres, radii = (np.array([balls[t][i] for t in tops]) for i in (0, 1))
        # Twice the radius that a ball around both would have.
        span = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + radii[:, None] + radii
        np.fill_diagonal(span, np.inf)
        for _ in range(len(tops) - 1):
            a, b = divmod(int(span.argmin()), len(tops))
            tops[a] = ball(np.concatenate([balls[tops[a]][3], balls[tops[b]][3]]), (tops[a], tops[b]))
            centres[a], radii[a] = balls[tops[a]][:2]
            span[b], span[:, b] = np.inf, np.inf
            left = np.isfinite(span[a])
            span[a, left] = span[left, a] = np.sqrt(((centres[left] - centres[a]) ** 2).sum(axis=1)) + radii[left] + radii[a]
        return tops[a]

    root = grow(np.arange(len(points)))
    order, first = balls[root][3], {root: 0}
    for at in range(root, -1, -1):
        one, other = balls[at][4]
        if one >= 0:
            first[one], first[other] = first[at], first[at] + len(balls[one][3])
    spans = np.array([(first[i], first[i] + len(b[3])) for i, b in enumerate(balls)])
    return (order, points[order], *(np.array([b[i] for b in balls]) for i in (0, 1, 2)), spans, np.array([b[4] for b in balls]))


def nearest(tree: Tree, book: np.ndarray, each: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gives the tree's points to the nearest of the entries in ``book``; the lowest number wins a tie.

    Returns how many points each entry has, their sum and, if ``each`` is set,
    the entry of every point.
    """
    order, points, centres, radii, sums, spans, inner = tree
    counts, totals = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
    codes = np.zeros(len(points), np.int64)
    real = book.astype(np.float64)
    gaps = np.sqrt(((real[:, None] - real) ** 2).sum(axis=2))
    # Of equal entries only the first ever gets a point.
    allowed = np.zeros((1, len(book)), bool)
    allowed[0, np.unique(book, axis=0, return_index=True)[1]] = True
    # Sums of products are exact in real numbers up to 2**53, which are multiplied faster.
    largest = max(np.abs(points).max(initial=0), np.abs(book).max(initial=0))
    exact = points.astype(np.float64 if 4 * book.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64)
    squares = (book ** 2).sum(axis=1)
    balls = np.array([len(radii) - 1])
    while len(balls):
        away = ((centres[balls, None] - real) ** 2).sum(axis=2)
        away[~allowed] = np.inf
        best = away.argmin(axis=1)
        least = away[np.arange(len(balls)), best][:, None]
        # Moving by the radius changes the difference of two squared distances by so much at most.
        reach = 2 * radii[balls, None] * gaps[best]
        allowed &= away - least <= reach + 1e-6 * (1 + reach + least)
        whole = allowed.sum(axis=1) == 1
        np.add.at(totals, best[whole], sums[balls[whole]])
        np.add.at(counts, best[whole], spans[balls[whole], 1] - spans[balls[whole], 0])
        if each:
            for entry, (start, end) in zip(best[whole], spans[balls[whole]], strict=True):
                codes[order[start:end]] = entry
        leaf = ~whole & (inner[balls, 0] < 0)
        if leaf.any():
            rows = np.concatenate([np.arange(start, end) for start, end in spans[balls[leaf]]])
            away = squares - 2 * (exact[rows] @ book.T.astype(exact.dtype))
            away[~np.repeat(allowed[leaf], spans[balls[leaf], 1] - spans[balls[leaf], 0], axis=0)] = away.max() + 1
            chosen = away.argmin(axis=1)
            np.add.at(totals, chosen, points[rows])
            counts += np.bincount(chosen, minlength=len(book))
            codes[order[rows]] = chosen
        further = ~whole & ~leaf
        balls, allowed = inner[balls[further]].ravel(), np.repeat(allowed[further], 2, axis=0)
    return counts, totals, codes


def _plant_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            block = batch.slice(at, BLOCK)
            vectors = scaled(block.column("vector").to_pylist())
            trees = [pickle.dumps(plant(part)) for part in np.split(vectors, PARTS, axis=1)]
            whole = pa.array([0, len(block)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(whole, block.column("vec_id")), pa.ListArray.from_arrays(whole, block.column("label")),
                 pa.array([trees], pa.list_(pa.binary()))], ["vec_ids", "labels", "trees"])


def scaled(vectors: list[list[float]]) -> np.ndarray:
    """Vectors as integers, each component times ``SCALE`` and rounded down."""
    if len({len(v) for v in vectors}) > 1 or vectors and len(vectors[0]) % PARTS:
        raise ValueError(f"vectors must have one length that {PARTS} divides")
    values = np.floor(np.array(vectors, np.float64) * SCALE)
    if np.abs(values).max(initial=0) >= LARGEST:
        raise ValueError(f"vectors must have components below {LARGEST // SCALE}")
    return values.astype(np.int64)


def plant_trees(vectors: DataFrame) -> DataFrame:
    """Blocks of ``vectors`` (vec_id, vector, label): vec_ids, labels and one tree for each part."""
    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(_plant_blocks, f"vec_ids array<bigint>, labels array<{kind}>, trees array<binary>")


def improve(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: each entry moves to the mean of the parts nearest to it, rounded down; one without parts stays.

    What reaches the Spark driver is one row for each entry.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for trees in batch.column("trees").to_pylist():
                for part, tree in enumerate(trees):
                    n, total, _ = nearest(pickle.loads(tree), books[part], each=False)
                    counts[part] += n
                    totals[part] += total
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"])

    found = trees.select("trees").mapInArrow(count, "part bigint, entry bigint, n bigint, total array<bigint>").groupBy(
        "part", "entry").agg(F.sum("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(books.shape[2])))).collect()
    books = books.copy()
    for part, entry, n, total in found:
        books[part, entry] = np.array(total) // n
    return books


def assign(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code and error of every vector in ``trees``."""
    kind = trees.schema["labels"].dataType.elementType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                codes, error = [], 0
                for part, tree in enumerate(batch.column("trees")[row].as_py()):
                    tree = pickle.loads(tree)
                    codes.append(nearest(tree, books[part], each=True)[2])
                    error += ((tree[1] - books[part][codes[-1][tree[0]]]) ** 2).sum(axis=1)[np.argsort(tree[0])]
                text = [bytes(c).hex() for c in np.column_stack(codes).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_ids")[row].values, batch.column("labels")[row].values, pa.array(text), pa.array(error)],
                    ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(code, f"vec_id bigint, label {kind}, code string, error bigint")


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components, comma-joined by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def _whole(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))


def compress(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x components) that they refer to.

    Codebooks start as the vectors with the smallest ids, those without an id
    last.  A vector that is null or has a null or non-finite component is left
    out; repeated rows all count and all come back.  With fewer vectors than
    ``ENTRIES``, codebooks are as short; without any, they are empty.
    """
    shared_dir(vectors.sparkSession)
    kept = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"),
                          F.col(label_col).alias("label")).filter(_whole(F.col("vector")))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").collect()
    books = np.stack(np.split(scaled([r.vector for r in first]), PARTS, axis=1)) if first else np.zeros((PARTS, 0, 0), np.int64)
    trees = plant_trees(kept).checkpoint()
    for _ in range(ROUNDS if first else 0):
        books = improve(trees, books)
    return assign(trees, books), books
