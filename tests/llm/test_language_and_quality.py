"""Held-out accuracy of the trained models, and defined results for odd rows."""

import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmart.llm import language, quality, queries

# Made up for these tests: a few stock words per language, shuffled into texts.
WORDS = {
    "en": "the house and with water that under morning light should never through".split(),
    "de": "das haus und mit wasser dass unter morgen licht sollte niemals durch".split(),
    "fr": "la maison et avec eau que sous matin lumiere devrait jamais travers".split(),
}


def made_up_texts(n, seed):
    random = np.random.default_rng(seed)
    return [(" ".join(random.choice(WORDS[lang], 12)), lang) for lang in WORDS for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, text, lang, "x") for i, (text, lang) in enumerate(made_up_texts(60, 1))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, lang_pred string")


def test_language_of_unseen_texts(spark, texts):
    model = language.fit(texts, "doc_id", "text", "lang", F.lit(True))
    unseen = [(i, t, lang) for i, (t, lang) in enumerate(made_up_texts(20, 2))]
    found = language.identify(spark.createDataFrame(unseen, "doc_id bigint, text string, lang string"),
                              "doc_id", "text", model).collect()
    expected = {i: lang for i, _, lang in unseen}
    assert np.mean([r.lang_pred == expected[r.doc_id] for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark, texts):
    model = language.fit(texts, "doc_id", "text", "lang", F.lit(True))
    odd = [(1, None), (2, ""), (3, "12 34 !!"), (4, "the water " * 50_000), (5, "the house"), (5, "the house"), (None, "x")]
    found = language.identify(spark.createDataFrame(odd, "doc_id bigint, text string"), "doc_id", "text", model).collect()
    assert len(found) == len(odd)
    assert {r.doc_id: (r.lang_pred, r.score) for r in found if r.doc_id in (1, 2, 3)} == dict.fromkeys((1, 2, 3), ("und", 0.0))
    assert {r.lang_pred for r in found if r.doc_id in (4, 5)} == {"en"}


def test_no_labels_give_no_model(spark, texts):
    assert language.fit(texts, "doc_id", "text", "lang", F.lit(False)) is None
    assert {r.lang_pred for r in language.identify(texts, "doc_id", "text", None).collect()} == {"und"}
    none = quality.fit(texts, "doc_id", "text", spark.createDataFrame([], "doc_id bigint, quality int"), "quality", F.lit(True))
    assert none is None
    assert texts.select(quality.score_column(F.col("text"), None)).distinct().collect()[0][0] == 1.0


def test_quality_of_held_out_documents(spark, sf01):
    scored = queries.run_quality(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    held = scored.filter("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held > 0.95


def test_quality_learns_from_every_label(spark):
    """Made-up texts, more than fit a small sample, of which a few long ones must count too."""
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("word "), F.repeat(F.lit("$1 A "), (F.col("id") % 97).cast("int"))).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 97 < 40).cast("int").alias("quality"))
    model = quality.fit(docs, "doc_id", "text", labels, "quality", F.lit(True))
    rows = np.array([quality.features(b"word " + b"$1 A " * (i % 97)) for i in range(12_000)])
    assert np.allclose(model.mean, rows.mean(axis=0), atol=1e-8)
    assert ((model.score(rows) >= quality.CUT) == (np.arange(12_000) % 97 < 40)).mean() > 0.97


def test_quality_scores_any_text(spark):
    # Made up: ordinary sentences against repeated and shouted ones.
    good = [f"The {w} stood near the river, and nobody asked why it was there." for w in WORDS["en"] * 3]
    poor = [f"{w} {w} {w} {w} {w} {w} {w} {w} !!!! $$$$ WIN" for w in WORDS["en"] * 3]
    rows = np.array([quality.features(t.encode()) for t in good + poor])
    model = quality.train(rows, np.array([1] * len(good) + [0] * len(poor)))
    assert (model.score(rows[:len(good)]) >= quality.CUT).all() and (model.score(rows[len(good):]) < quality.CUT).all()
    df = spark.createDataFrame([(None,), ("",), ("word " * 100_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in df.select(quality.score_column(F.col("text"), model)).collect())


def test_numbers_are_no_letters():
    assert not len(language.subwords("½ ² Ⅷ 3 _"))
    assert len(language.subwords("½ cup"))


def test_models_reach_tasks_without_the_package(spark):
    """What is broadcast must not need this package's classes to be read."""
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else "de") for i, t in enumerate(["der die das", "the of and"] * 20)],
                                 "id int, text string, lang string")
    model = language.fit(docs, "id", "text", "lang", docs["id"] >= 0)
    assert b"sparkmart" not in pickle.dumps(tuple(vars(model).values()))
    assert language.identify(docs, "id", "text", model).filter("lang_pred = 'und'").count() == 0
