"""The corpus pipeline: from raw documents to the shards of a training mix.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, the
documents that the step before it kept and the folder with the other tables,
and returns the documents it keeps, with all their columns.  The last one adds
the shard of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.llm import contamination, mixing, near_duplicates, quality, queries, sharding
from sparkmart.session import new_work_folder

# So many documents at most are named to all tasks at once; more are joined by shuffle.
BROADCAST_DOCUMENTS = 1_000_000


def _key(docs: DataFrame) -> list[Column]:
    """Names a document by id and text, also where ids are null or repeat."""
    return [F.xxhash64(docs["doc_id"], F.xxhash64(docs["text"])), F.xxhash64(docs["text"])]


def _is(docs: DataFrame, found: DataFrame) -> Column:
    row, text = _key(docs)
    return (row == found["_row"]) & (text == found["_text"])


def _named(found: DataFrame) -> DataFrame:
    return found.select(F.xxhash64("doc_id", "text_hash").alias("_row"), F.col("text_hash").alias("_text")).distinct()


def _free_name(docs: DataFrame) -> str:
    return "_" * (1 + max(map(len, docs.columns)))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that score as poor in quality; null and empty texts are scored like any other."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality.score_column(docs["text"], model) >= quality.CUT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id.

    Texts without words are one group, null ones too.  A document without an id
    is kept only if its whole group has none; of rows that repeat id and text,
    one stays.
    """
    found = near_duplicates.near_duplicates(docs, "doc_id", "text").checkpoint()
    first = found.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")).select("first.*")
    copies = _named(found.join(first, found["doc_id"].eqNullSafe(first["doc_id"]) & (
        found["text_hash"] == first["text_hash"]), "left_semi").groupBy("doc_id", "text_hash").count().filter("count > 1"))
    first = _named(first)
    kept = docs.join(first, _is(docs, first), "left_semi")
    # Only the few rows that repeat a kept document in id and text have to meet.
    repeated, number = kept.join(copies, _is(kept, copies), "left_semi"), _free_name(docs)
    one = repeated.withColumn(number, F.row_number().over(Window.partitionBy(*_key(repeated)).orderBy(F.lit(0))))
    return kept.join(copies, _is(kept, copies), "left_anti").unionByName(one.filter(F.col(number) == 1).drop(number))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which at least one word in twenty stands in benchmark passages.

    Texts without words stay, and so do all documents if there are no benchmark items.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination.find_passages(docs, "doc_id", "text", benchmark, "item_id", "text")
    bad = _named(found.filter(contamination.is_contaminated(F.col("n_hit"), F.col("n_words")))).checkpoint()
    few = bad.limit(BROADCAST_DOCUMENTS + 1).count() <= BROADCAST_DOCUMENTS
    return docs.join(F.broadcast(bad) if few else bad, _is(docs, bad), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents, some of them twice, until each source has its share of the mix.

    A null source is a source of its own.
    """
    return mixing.take_mix(docs, "doc_id", "text", "source")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the shard of each document, null and repeated ones too; shards have nearly equal bytes.

    A column ``shard`` that was there before is called ``shard_``.
    """
    return sharding.with_shards(docs, "doc_id", "text", queries.SHARDS)


STAGES = [
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``{folder}/documents.parquet``; each result is written and read again by the next."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
