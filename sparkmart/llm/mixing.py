"""Mixing sources to target weights by hash thresholds.

Every document gets a fixed pseudo-random place from a hash of its id and
text.  Per source, a budget of words becomes a threshold on that place, so
taking documents is a plain filter: no sort, no random state, the same answer
on every run, and a smaller budget always takes a subset of a larger one.

A threshold is found from histograms of words by source and hash bucket.
Only the bucket in which the budget runs out is looked at again, with the
next bits of the hash, until it is down to one document.  The words
that document is too large for go, by a second threshold, to documents after
it that are small enough; it is taken only if that still comes nearer the
budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.keys import rank_within_groups
from sparkmart.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
# So many sources at most are broadcast to their documents; more are joined by shuffle.
BROADCAST_SOURCES = 20_000
_LEVEL_BITS = 12
_LEVELS = 5
_PLACE_BITS = _LEVEL_BITS * _LEVELS


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``sources`` with a ``weight`` dealt from ``weights`` in turn by source name, a null name last."""
    ordered = rank_within_groups(sources.withColumn("_last", F.col("source").isNull()), [], ["_last", "source"], "_rank")
    turn = (F.col("_rank") - 1) % len(weights)
    return ordered.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (turn + 1).cast("int"))).drop("_last", "_rank")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target``: ``share`` of all words, split by ``weight``, none above ``most`` times its source's size.

    What a full source cannot take is shared among the others by weight until
    none is above its limit.  Each pass is one aggregate over the sources, and
    sources only ever become full, so the passes end.
    """
    limit, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    level, full = None, -1
    while True:
        is_full = F.lit(False) if level is None else weight * F.lit(level) >= limit
        total, taken, open_weight, n_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, weight)),
            F.count(F.when(is_full, 1))).first()
        if n_full == full or not open_weight:
            break
        level, full = (share * (total or 0) - (taken or 0.0)) / open_weight, n_full
    return sources.withColumn("target", F.least(weight * F.lit(level or 0.0), limit))


def _to_documents(sources: DataFrame) -> DataFrame:
    """``sources`` as the side of a join with documents, which a large source must not gather in one task."""
    few = sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return F.broadcast(sources) if few else sources


def _thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: ``place``, below which documents fit ``budget``, and ``left``, what they leave of it.

    ``docs``: source_key, size, place.  ``budgets``: source_key, budget.
    """
    found = budgets.select("source_key", F.col("budget").alias("left"), F.lit(0).cast("bigint").alias("floor"))
    for level in range(_LEVELS):
        rest = _PLACE_BITS - _LEVEL_BITS * (level + 1)
        inside = docs.join(_to_documents(found), "source_key").filter(
            F.shiftright("place", rest + _LEVEL_BITS) == F.shiftright("floor", rest + _LEVEL_BITS))
        buckets = inside.groupBy("source_key", "left", F.shiftright("place", rest).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("place").alias("first"), F.max("place").alias("last"))
        upto = F.sum("size").over(Window.partitionBy("source_key").orderBy("bucket"))
        # The first bucket that does not fit holds the threshold; a source
        # that fits altogether has its threshold above all places.
        fits = buckets.withColumn("upto", upto).groupBy("source_key").agg(
            F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))).alias("used"),
            F.min(F.when(F.col("upto") > F.col("left"), F.struct("bucket", "first", "last"))).alias("open"))
        found = found.join(fits, "source_key", "left").select(
            "source_key", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"),
            F.coalesce("open.first", F.lit(1 << _PLACE_BITS)).alias("floor"),
            (F.col("open.first") < F.col("open.last")).alias("shared")).checkpoint()
        if not found.filter("shared").take(1):
            break
    return found.select("source_key", "left", F.col("floor").alias("threshold"))


def _place(doc_id: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - _PLACE_BITS)


def _source_key(source: Column) -> Column:
    return F.struct(source.isNull().alias("none"), F.coalesce(source, F.lit("")).alias("name"))


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def mix_rules(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Per source, what decides how often its documents are taken.

    ``sized``: source, source_key, size, place.  A source whose target exceeds
    its size is taken ``whole`` times, and once more up to the thresholds.
    """
    sources = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(sources, weights).checkpoint(), share, most).withColumn(
        "whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()
    places = sized.select("source_key", "size", "place")
    first = _thresholds(places, targets)
    # What the document at the threshold was too large for goes to later ones that are small enough.
    small = places.join(_to_documents(first), "source_key").filter(
        (F.col("place") > F.col("threshold")) & (F.col("size") <= F.col("left")))
    second = _thresholds(small.select("source_key", "size", "place"), first.withColumnRenamed("left", "budget"))
    return targets.drop("source", "weight", "budget").join(first, "source_key").join(second.select(
        "source_key", F.col("threshold").alias("small_threshold"), F.col("left").alias("unfilled")),
        "source_key").withColumn("most", F.ceil(F.lit(float(most)))).checkpoint()


def _copies(rule: Column, size: Column, place: Column) -> Column:
    """How often a source's rule takes a document."""
    once_more = (place < rule["threshold"]) | (
        (place > rule["threshold"]) & (size <= rule["left"]) & (place < rule["small_threshold"])) | (
        (place == rule["threshold"]) & (size < 2 * rule["unfilled"]))
    return F.least(rule["whole"] + once_more.cast("int"), rule["most"]).cast("int")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(source_col).alias("source"),
        _words(text).alias("size"), _place(F.col(id_col), text).alias("place"),
        _source_key(F.col(source_col)).alias("source_key")).checkpoint()


def mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[int, ...] = (3, 1, 2),
        share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Decides how often a mix takes each document; one row per row of ``docs``.

    The mix has ``share`` times all words, split among sources by ``weights``.
    Columns: doc_id, text_hash, size (words), source_size, target, copies (how
    often the document is taken) and taken (words).  A null text has no words;
    a null source is a source; repeated rows share one decision.  Documents
    without words cost nothing and follow their place like others.
    """
    shared_dir(docs.sparkSession)
    sized = _sized(docs, id_col, text_col, source_col)
    rules = mix_rules(sized, weights, share, most).select("source_key", F.struct("*").alias("rule"))
    return sized.join(_to_documents(rules), "source_key").withColumn(
        "copies", _copies(F.col("rule"), F.col("size"), F.col("place"))).select(
        "doc_id", "text_hash", "size", F.col("rule.source_size").alias("source_size"),
        F.col("rule.target").alias("target"), "copies", (F.col("copies") * F.col("size")).cast("bigint").alias("taken"))


def take_mix(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[int, ...] = (3, 1, 2),
             share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, all columns, each as often as ``mix`` takes it.  Texts are not shuffled."""
    shared_dir(docs.sparkSession)
    rules = mix_rules(_sized(docs, id_col, text_col, source_col), weights, share, most).select(
        F.col("source_key").alias("_mix_key"), F.struct("*").alias("_mix_rule"))
    text = F.coalesce(docs[text_col], F.lit(""))
    taken = docs.join(_to_documents(rules), _source_key(docs[source_col]) == F.col("_mix_key")).withColumn(
        "_mix_copies", _copies(F.col("_mix_rule"), _words(text), _place(docs[id_col], text))).filter("_mix_copies > 0")
    return taken.select(*[docs[c] for c in docs.columns], F.explode(F.expr("sequence(1, _mix_copies)")).alias("_mix_copy")
                        ).drop("_mix_copy")
