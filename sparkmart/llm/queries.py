"""Ready-to-run text jobs: each function takes (spark, folder) and reads ``{folder}/{table}.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import (contamination, divergence, extraction, language, mixing, near_duplicates, quality, sharding,
                           tokens, vector_codes, warc)
from sparkmart.session import new_work_folder

SHARDS = 8
# The pages come without a crawl time; their archives carry this one.
CRAWLED = "2026-01-01 00:00:00"


def _fold(doc_id: Column, folds: int) -> Column:
    """Deals documents into folds by a checksum of their id; those without one go into none (-1)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from each document, sources weighing 3, 1, 2 in turn."""
    mixed = mixing.mix(_table(spark, folder, "documents"), "doc_id", "text", "source")
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), "doc_id", "text", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and the group of near-duplicates it is in."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in passages of benchmark items, by windows of 13 words."""
    found = contamination.find_passages(_table(spark, folder, "documents"), "doc_id", "text",
                                        _table(spark, folder, "benchmark"), "item_id", "text")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 3) == 1
    model = language.fit(docs, "doc_id", "text", "lang", ~held_out)
    return language.identify(docs, "doc_id", "text", model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    """The quality model of the corpus, learned from four fifths of the labels."""
    return quality.fit(docs, "doc_id", "text", labels, "quality", _fold(F.col("doc_id"), 5) != 0)


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    model = quality_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                         quality.score_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extraction.extract_text(_table(spark, folder, "pages"), "page_id", "url", "html")


def run_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages into WARC archives and lists what these hold, read back in order of URL and time."""
    archives = f"{new_work_folder(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, folder, "pages"), archives, "page_id", "url", "html", F.lit(CRAWLED).cast("timestamp"))
    return warc.merged_index(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "range", "place")


def run_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How much each source's word use differs from that of others in its language, and by which terms."""
    return divergence.audit_sources(_table(spark, folder, "documents"), "text", "lang", "source")


def run_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Length and checksum of each document's token ids, and of the text decoded from them.

    ``tokenizer`` is a vocabulary file, by default the byte-level one in the folder that TOKENIZER_DIR names.
    """
    vocabulary = tokens.read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = tokens.encode(_table(spark, folder, "documents"), "doc_id", "text", vocabulary)
    return tokens.decode(encoded, "ids", vocabulary).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for each embedding, and how far it is from the vector, also in sum per label."""
    coded, books = vector_codes.compress(_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    coded = coded.checkpoint()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, coded["label"].eqNullSafe(labels["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))
