"""Source audit against plain Python, token ids against the tokenizer itself, vector codes against brute force."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkmart.llm import divergence, queries, tokens, vector_codes

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def audited(rows, least):
    """All rows of the audit, with every term looked up in every source."""
    counts, documents, found = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source in sources:
            pairs = [(-sum(apart(p[source][t], p[s][t]) for t in kept), s) for s in sources if s != source]
            terms = [(-apart(p[source][t], q[t]), t) for t in kept if sources[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found += [(lang, source, part, item, -value, i) for i, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_audit_of_made_up_sources(spark, monkeypatch):
    rows = [("Some words here, some there", "en", "a"), ("words words été", "en", "b"), (None, "en", "c"),
            ("some été", None, None), ("été some", None, "b"), ("1 2 3", "xx", "a"), ("words here", "en", "a")] * 4
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int")
    # A tiny block makes every document a run of its own.
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 1)
    monkeypatch.setattr(divergence, "_AT_ONCE", 1)
    assert sorted(map(tuple, divergence.audit_sources(docs, "text", "lang", "source").collect())) == audited(rows, 10)
    assert divergence.audit_sources(docs.limit(0), "text", "lang", "source").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_of_stored_documents(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, queries.run_source_audit(spark, folder).collect())) == audited(rows, 10)


def test_share_of_a_huge_count(spark):
    n = 8 * 10 ** 12
    share = divergence._share(*(divergence.F.lit(x).cast("bigint") for x in (n, 3 * n, 5)))
    assert spark.range(1).select(share).first()[0] == 1 + 10 ** 9 * (n + 2) // (3 * n + 10)


# Texts made up to have white space, special tokens and marks in unusual places.
ODD_TEXTS = ["", None, " ", "a  b", "\t x\n\n y ", "a\x1cb !\x1c! x", "x\xa0 y\xa0\n", "a  <|endoftext|>  b<|endoftext|>",
             "é 日本 語　 x", "!\x85! a᠎ b", "don't  'll", "\x00 a\x00", "\n" * 5 + "a", "x" * 50_000, "x   y", " a"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("block_bytes", [1, 1 << 23])
def test_token_ids_equal_the_tokenizers(spark, vocabulary, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", block_bytes)
    stored = str(tmp_path / "docs")
    rows = [(i, t, "x", "y") for i, t in enumerate(ODD_TEXTS * 3)]
    spark.createDataFrame(rows, "key int, body string, ids string, word string").write.parquet(stored)
    tokenizer = Tokenizer.from_str(vocabulary)
    encoded = tokens.encode(spark.read.parquet(stored), "key", "body", vocabulary)
    found = {r.doc_id: r for r in tokens.decode(encoded, "ids", vocabulary).collect()}
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[key].ids, "<u4").tolist() == ids, repr(text)
        assert found[key].text == (text or "")


def test_ids_cut_within_a_character(spark, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    ids = [tokenizer.encode("語語").ids[:n] for n in (1, 2, 3)]
    rows = spark.createDataFrame([(bytearray(np.array(i, "<u4").tobytes()),) for i in ids] + [(None,)], "packed binary")
    assert [r.text for r in tokens.decode(rows, "packed", vocabulary).collect()] == [
        *(tokenizer.decode(i, skip_special_tokens=False) for i in ids), ""]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_trees_give_every_point_to_its_nearest_entry():
    random = np.random.default_rng(3)
    for case in range(60):
        n, width, most = random.integers(1, 900), random.integers(1, 17), random.integers(1, 200)
        points = random.integers(-most, most + 1, (n, width))
        if case % 3 == 0:
            points = np.repeat(points[:n // 7 + 1], 7, axis=0)
        book = points[random.integers(0, len(points), random.integers(1, 257))] + case % 2
        expected = ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
        counts, totals, codes = vector_codes.nearest(vector_codes.plant(points), book, each=True)
        assert (codes == expected).all()
        assert (counts == np.bincount(expected, minlength=len(book))).all()
        assert all((totals[e] == points[expected == e].sum(axis=0)).all() for e in range(len(book)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vector_codes_equal_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    rows.sort(key=lambda r: (r.vec_id is None, r.vec_id, r.embedding))
    parts = np.stack(np.split(np.floor(np.array([r.embedding for r in rows]) * 1024).astype(int), 4, axis=1))
    books = parts[:, :256].copy()

    def assigned():
        return np.array([((p[:, None] - b) ** 2).sum(axis=2).argmin(axis=1) for p, b in zip(parts, books, strict=True)])

    for _ in range(4):
        codes = assigned()
        for part, entry in {(i, int(c)) for i in range(4) for c in codes[i]}:
            mine = parts[part][codes[part] == entry]
            books[part, entry] = mine.sum(axis=0) // len(mine)
    codes = assigned()
    errors = sum(((parts[i] - books[i][codes[i]]) ** 2).sum(axis=1) for i in range(4))
    by_label = Counter()
    for r, error in zip(rows, errors.tolist(), strict=True):
        by_label[r.label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = [(r.vec_id, bytes(codes[:, i].tolist()).hex(), int(errors[i]), by_label[r.label], digest)
                for i, r in enumerate(rows)]
    found = [tuple(r) for r in queries.run_vector_codes(spark, folder).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_few_and_bad_vectors(spark):
    schema = "id long, v array<double>, label string, code string"
    rows = [(1, [0.5] * 8, None, "a"), (None, [0.25] * 8, "x", None), (2, None, "x", None), (3, [None] * 8, "x", None),
            (4, [float("nan")] * 8, "x", None), (5, [float("-inf")] * 8, "x", None), (1, [0.5] * 8, None, "b")]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, schema), "id", "v", "label")
    assert sorted(map(tuple, coded.collect()), key=repr) == [
        (1, None, "00000000", 0), (1, None, "00000000", 0), (None, "x", "02020202", 0)]
    assert books.shape == (4, 3, 2)
    coded, _ = vector_codes.compress(spark.createDataFrame([], schema), "id", "v", "label")
    assert coded.count() == 0
