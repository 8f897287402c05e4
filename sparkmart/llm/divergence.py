"""How the word use of sources of one language differs, from an index built in a single pass.

Each task reads its documents once and counts terms in a block in memory.
When the block is full it leaves as a run sorted by term, and the next block
begins.  Runs are dealt into shards by a hash of the term, where Spark's
external sort merges them, so that a term's counts meet in turn and are added
up as they pass.  Only terms in enough documents of their language stay.

Every kept term has a share of the words of each source, smoothed so that a term
which the source lacks has a share too.  Two sources differ by the sum, over all
kept terms, of (p - q)**2 / (p + q).  Most terms are missing from most sources,
so the sum starts as if all terms were missing from both.  Corrections are then
streamed from the terms that occur: one for each source that has a term, made
for all sources at once, and one for each two sources that share it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.session import shared_dir, shuffle_partitions

# Bytes of text that fill a block, and documents that are added to it at once.
BLOCK_BYTES, _AT_ONCE = 1 << 24, 256
MIN_DOCUMENTS, TOP = 10, 10
SHARE = 1_000_000_000
# Terms by sources whose shares are compared at once.
_CELLS = 1 << 20
# Bytes as they count in terms: A-Z lower-cased, blanks for all that no term has.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _postings(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The terms of some texts in order; per text and term of it, the text, the term's place and how often it occurs."""
    words = pc.split_pattern(pa.array([t.translate(_FOLD) for t in texts.to_pylist()], pa.large_binary()), b" ")
    text = np.repeat(np.arange(len(texts)), np.diff(np.asarray(words.offsets)))
    found = words.flatten().dictionary_encode()
    order = pc.array_sort_indices(found.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    named, n = np.unique(text * len(order) + place[found.indices.to_numpy()], return_counts=True)
    return found.dictionary.take(pa.array(order)), *np.divmod(named, max(len(order), 1)), n


def _run(block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block's counts by term, language and source, in this order; each source also has an empty term."""
    rows = pa.Table.from_batches(block).combine_chunks()
    if not len(rows):
        return
    terms, text, term, n = _postings(rows["text"].chunk(0))
    langs, sources = (rows[c].chunk(0).dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    groups, group = np.unique(group, return_inverse=True)
    # Blanks side by side have empty words between them, which are none.
    filled = term > 0 if terms[0].as_py() == b"" else np.ones(len(term), bool)
    key = term[filled] * len(groups) + group[text[filled]]
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    term, group = np.divmod(key[order][starts], len(groups))
    none = np.zeros(len(groups), np.int64)
    group = groups[np.concatenate([np.arange(len(groups)), group])]
    run = pa.RecordBatch.from_arrays(
        [pa.concat_arrays([pa.array([b""] * len(groups), pa.binary()), terms.take(pa.array(term)).cast(pa.binary())]),
         langs.dictionary.take(pa.array(group // len(sources.dictionary))),
         sources.dictionary.take(pa.array(group % len(sources.dictionary))),
         pa.array(np.concatenate([none, np.add.reduceat(n[filled][order], starts) if len(starts) else starts])),
         pa.array(np.concatenate([none, np.diff(starts, append=len(order))]))],
        ["term", "lang", "source", "n", "documents"])
    for at in range(0, len(run), 1 << 16):
        yield run.slice(at, 1 << 16)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of counts, one for each block of documents that fills the memory meant for it."""
    block, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), _AT_ONCE):
            block.append(batch.slice(at, _AT_ONCE))
            size += pc.sum(pc.binary_length(block[-1].column("text"))).as_py()
            if size >= BLOCK_BYTES:
                yield from _run(block)
                block, size = [], 0
    if block:
        yield from _run(block)


def _starts(rows: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    """Where the values of ``keys`` change in sorted rows."""
    changed = np.zeros(len(rows), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= pc.not_equal(rows[key].slice(1), rows[key].slice(0, max(len(rows) - 1, 0))).to_numpy()
    return np.flatnonzero(changed)


def _summed(rows: pa.Table) -> pa.Table:
    """Sorted rows with the counts of equal terms, languages and sources added up."""
    starts = _starts(rows, ("term", "lang", "source"))
    if len(starts) == len(rows):
        return rows
    first = rows.take(pa.array(starts))
    for name in ("n", "documents"):
        first = first.set_column(first.schema.get_field_index(name), name, pa.array(np.add.reduceat(rows[name].to_numpy(), starts)))
    return first


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the sorted runs; keeps the terms that are in enough documents, and the empty ones."""
    held = None
    for batch in _with_end(batches):
        parts = [held] if held is not None else []
        if batch is not None:
            parts.append(pa.Table.from_batches([batch]))
        if not parts:
            return
        rows = _summed(pa.concat_tables(parts).combine_chunks())
        starts = _starts(rows, ("term", "lang"))
        # The last term may go on in the next batch.
        whole = len(rows) if batch is None or not len(rows) else starts[-1]
        held, rows, starts = rows.slice(whole), rows.slice(0, whole), starts[starts < whole]
        if len(rows):
            length = np.diff(starts, append=len(rows))
            documents, total = (np.repeat(np.add.reduceat(rows[c].to_numpy(), starts), length) for c in ("documents", "n"))
            kept = (documents >= MIN_DOCUMENTS) | pc.equal(rows["term"], b"").to_numpy()
            found = rows.append_column("lang_n", pa.array(total)).filter(pa.array(kept)).drop_columns("documents")
            yield from found.set_column(0, "term", found["term"].cast(pa.string())).to_batches()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def term_counts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """term, lang, source, n and lang_n (all sources' n) of each term kept; an empty term stands for each source.

    Null texts, languages and sources count as empty ones.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    runs = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _index, "term binary, lang string, source string, n bigint, documents bigint")
    return runs.repartition(shuffle_partitions(docs.sparkSession), "term", "lang").sortWithinPartitions(
        "term", "lang", "source").mapInArrow(_merge, "term string, lang string, source string, n bigint, lang_n bigint")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SHARE * (count + 2) / (total + 2 * terms)), in decimals, which do not overflow."""
    return F.lit(1) + F.call_function("div", (count + 2).cast("decimal(19,0)") * F.lit(SHARE).cast("decimal(10,0)"),
                                      (total + 2 * terms).cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each two sources that share terms differ by, beyond what every source was corrected for alone."""
    sums: dict[tuple[str, str, str], int] = defaultdict(int)
    held = None
    for batch in _with_end(batches):
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None], schema=_SHARES).combine_chunks()
        starts = _starts(rows, ("lang", "term"))
        whole = len(rows) if batch is None or not len(rows) else starts[-1]
        held = rows.slice(whole).combine_chunks().to_batches()[0] if whole < len(rows) else None
        for at in _starts(rows.slice(0, whole), ("lang",)):
            lang = rows["lang"][at].as_py()
            own = rows.slice(0, whole).filter(pc.equal(rows["lang"].slice(0, whole), lang))
            _add_corrections(lang, own, sums)
    lang, source, item = ([k[i] for k in sums] for i in range(3))
    yield pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.string()) for c in (lang, source, item)), pa.array(list(sums.values()), pa.int64())],
        ["lang", "source", "item", "value"])


_SHARES = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("p", pa.int64()), ("missing", pa.int64())])


def _add_corrections(lang: str, rows: pa.Table, sums: dict[tuple[str, str, str], int]) -> None:
    """Adds the corrections of whole terms of a language, with a row for each source that has the term."""
    sources = rows["source"].combine_chunks().dictionary_encode()
    names, source = sources.dictionary.to_pylist(), sources.indices.to_numpy()
    missing = np.zeros(len(names), np.int64)
    missing[source] = rows["missing"].to_numpy()
    term = np.cumsum(np.isin(np.arange(len(rows)), _starts(rows, ("term",)))) - 1

    def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) ** 2 // (a + b)

    for first in range(0, int(term[-1]) + 1, max(1, _CELLS // len(names))):
        mine = (term >= first) & (term < first + max(1, _CELLS // len(names)))
        # A source that lacks a term is corrected by nothing.
        p = np.tile(missing, (int(term[mine][-1]) - first + 1, 1))
        p[term[mine] - first, source[mine]] = rows["p"].to_numpy()[mine]
        alone = np.array([apart(p, m).sum(axis=0) for m in missing]).T
        for i, one in enumerate(names):
            change = apart(p[:, i, None], p).sum(axis=0) - alone[i] - alone[:, i] + len(p) * apart(missing[i], missing)
            for other, value in zip(names, change.tolist(), strict=True):
                sums[lang, one, other] += value


def _ranked(found: DataFrame, part: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))


def source_shares(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals of every source, and the share of each term that a source has.

    Totals: lang, source, terms (kept in its language), missing (the share of a
    term that the source lacks).  Shares: lang, source, term, p, missing and q,
    the term's share in the whole language.
    """
    entries, sources = counts.filter("term <> ''"), counts.filter("term = ''").select("lang", "source")
    langs = entries.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_words"))
    totals = sources.join(entries.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left").join(
        langs, "lang", "left").fillna(0, ["words", "terms", "lang_words"]).withColumn(
        "missing", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("words"), F.col("terms")))).checkpoint()
    shares = entries.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("words"), F.col("terms")).alias("p"), "missing",
        _share(F.col("lang_n"), F.col("lang_words"), F.col("terms")).alias("q"))
    return totals.select("lang", "source", "terms", "missing"), shares


def source_differences(totals: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, for all two sources of a language."""
    others = totals.select("lang", F.col("source").alias("item"), F.col("missing").alias("item_missing"))
    from_missing = _difference(F.col("missing"), F.col("item_missing"))
    as_if_missing = totals.join(others, "lang").filter("source <> item").select(
        "lang", "source", "item", F.when(F.col("terms") > 0, F.col("terms") * from_missing).otherwise(0).alias("value"))
    # Terms with equal counts in a source need the same correction.
    alone = shares.groupBy("lang", "source", "p", "missing").count().join(others, "lang").filter("source <> item").select(
        "lang", "source", "item", (F.col("count") * (_difference(F.col("p"), F.col("item_missing")) - from_missing)).alias("value"))
    shared = shares.select("lang", "term", "source", "p", "missing").repartition("lang", "term").sortWithinPartitions(
        "lang", "term").mapInArrow(_pair_corrections, "lang string, source string, item string, value bigint").filter("source <> item")
    alone = alone.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    turned = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return as_if_missing.unionByName(alone).unionByName(turned).unionByName(shared).groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source apart within its language.

    Part ``pair`` has every other source of the language by how much it differs,
    and part ``term`` the ``TOP`` terms that the source uses more than its
    language does.  Terms count if at least ``MIN_DOCUMENTS`` documents of the
    language have them.  Nulls count as empty strings, repeated rows as rows;
    without documents there are no rows.
    """
    shared_dir(docs.sparkSession)
    counts = term_counts(docs, text_col, lang_col, source_col).checkpoint()
    totals, shares = source_shares(counts)
    terms = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"),
                                          _difference(F.col("p"), F.col("q")).alias("value"))
    return _ranked(source_differences(totals, shares), "pair").unionByName(
        _ranked(terms, "term").filter(F.col("rank") <= TOP))
