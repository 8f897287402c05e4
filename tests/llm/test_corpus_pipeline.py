"""Each stage of the corpus pipeline on small tables with nulls, repeats, shared ids and clashing column names."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id bigint, text string, source string, _id string, shard int, `_` int"


def prose(seed, n=60):
    """Made-up text in which no three words in a row are those of another seed."""
    return " ".join(f"word{seed}x{i}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("b1", prose("bench", 20)), (None, None)], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet")
    labels = [(i, i % 2) for i in range(40)] + [(1, 1), (None, 1), (2, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(*r, "s", "clash", 7, i) for i, r in enumerate(rows)], SCHEMA)


def test_poor_documents_go(spark, folder):
    rows = [(i, prose(i) + "." if i % 2 else "$$$ ### 12 " * 40) for i in range(60)] + [(None, None), (61, "")]
    kept = corpus_pipeline.drop_poor(spark, documents(spark, rows), folder)
    assert kept.columns == ["doc_id", "text", "source", "_id", "shard", "_"]
    assert {r.doc_id for r in kept.collect()} >= {i for i in range(60) if i % 2}
    assert not {r.doc_id for r in kept.collect()} & {i for i in range(60) if i % 2 == 0}


def test_one_of_each_group_stays(spark, folder):
    rows = [(1, prose(1)), (1, prose(2)), (2, prose(1)), (3, prose(2)), (4, prose(4)), (4, prose(4)), (None, prose(5)),
            (None, prose(5)), (None, prose(4)), (8, None), (9, ""), (10, " ")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), folder).collect()
    # Both texts of document 1 stay, since neither repeats the other.
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(1, prose(1)), (1, prose(2)), (4, prose(4)), (None, prose(5)), (8, None)], key=str)


def test_contaminated_documents_go(spark, folder):
    rows = [(1, prose(1)), (1, prose("bench", 20)), (2, prose(2) + " " + prose("bench", 20)), (3, None), (3, None), (None, prose(3)),
            (None, prose("bench", 20)), (4, prose(4, 2000) + " " + prose("bench", 20))]
    kept = corpus_pipeline.drop_contaminated(spark, documents(spark, rows), folder).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(1, prose(1)), (3, None), (3, None), (None, prose(3)), rows[-1]], key=str)


def test_mix_and_shards_keep_columns_and_rows(spark, folder):
    rows = [(i % 50, prose(i % 70, 20)) for i in range(100)] + [(None, None)] * 50
    docs = documents(spark, rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert mixed.columns == docs.columns and abs(words - 3000) <= 40
    placed = corpus_pipeline.assign_shards(spark, docs, folder)
    assert placed.columns == ["doc_id", "text", "source", "_id", "shard_", "_", "shard"]
    assert placed.count() == 150 and {r.shard_ for r in placed.collect()} == {7}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0
