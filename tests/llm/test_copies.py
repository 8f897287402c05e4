"""Near-duplicates, fingerprints and benchmark passages against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparkmart.llm import contamination, fingerprints, near_duplicates

SCHEMA = "doc_id bigint, text string, fingerprint string, words int"


def made_up(n, seed, size=60):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(size)) for _ in range(n)]


def brute_print(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    groups = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if bin(prints[i] ^ prints[j]).count("1") <= 3 and groups[j] < groups[i]:
                    groups[i], changed = groups[j], True
    return groups


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    base = made_up(6, 1, 400)
    rows = [None, "", " \t", "Two words", "two WORDS", *base, base[0], base[0] + " end", "start " + base[0],
            *[base[1].replace(w, "z", 1) for w in base[1].split()[:20]]]
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(rows)], SCHEMA)
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(df, "doc_id", "text").collect()}
    prints = {i: brute_print(t) for i, t in enumerate(rows)}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == brute_groups(prints)


def test_every_pair_within_three_bits_is_linked(spark, monkeypatch):
    rng = random.Random(3)
    prints = []
    for _ in range(40):
        one = rng.getrandbits(64)
        prints += [one, one ^ sum(1 << b for b in rng.sample(range(64), 3))]
    # Small blocks, so that a shared key is spread over several of them.
    chain = [0]
    for bit in range(0, 60, 3):
        chain.append(chain[-1] | 7 << bit)
    prints = list(dict.fromkeys(prints + chain))
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint bigint")
    roots = {r.node % (1 << 64): r.root for r in near_duplicates.components(near_duplicates.linked_fingerprints(df)).collect()}
    groups = brute_groups(dict(enumerate(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            root_a, root_b = roots.get(a, a), roots.get(b, b)
            same = root_a % (1 << 64) == root_b % (1 << 64)
            assert same == (groups[i] == groups[j]), (hex(a), hex(b))


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA), "doc_id", "text").count() == 0


def test_likeness_estimates_weighted_jaccard(spark):
    a, b = made_up(2, 5, 600)
    mixed = " ".join(a.split()[:300] + b.split()[:300])
    df = spark.createDataFrame([(1, a, "", 0), (2, mixed, "", 0), (3, a, "", 0), (4, None, "", 0), (5, " ", "", 0)], SCHEMA)
    found = fingerprints.fingerprint(df, ["doc_id"], "text")
    wide = found.groupBy().pivot("doc_id", [1, 2, 3, 4, 5]).agg(F.first("fingerprint"))
    likeness = fingerprints.likeness
    near, same, empty, apart = wide.select(
        likeness(F.col("1"), F.col("2")), likeness(F.col("1"), F.col("3")), likeness(F.col("4"), F.col("5")),
        likeness(F.col("1"), F.col("4"))).first()
    x, y = set(a.split()), set(mixed.split())
    expected = sum(map(len, x & y)) / sum(map(len, x | y))
    assert (same, empty, apart) == (1.0, 1.0, 0.0)
    assert abs(near - expected) < 0.2


def test_likeness_counts_repeated_words(spark):
    rng = random.Random(11)
    pairs = []
    for i in range(20):
        few = made_up(1, 20 + i, 12)[0].split()
        text = rng.choices(few, [1 / (n + 1) for n in range(len(few))], k=400)
        # The later half gives way to other words, or the whole is said twice.
        pairs.append((text, text[:200] + made_up(1, 50 + i, 200)[0].split() if i % 2 else text * 2))
    rows = [(2 * i + j, " ".join(words)) for i, pair in enumerate(pairs) for j, words in enumerate(pair)]
    # A copy of a row changes nothing.
    df = spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string")
    found = fingerprints.fingerprint(df, ["doc_id"], "text").withColumn("pair", F.expr("doc_id div 2"))
    near = found.groupBy("pair").agg(F.min_by("fingerprint", "doc_id").alias("a"), F.max_by("fingerprint", "doc_id").alias("b"))
    errors = []
    for r in near.select("pair", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect():
        a, b = (Counter(words) for words in pairs[r.pair])
        expected = sum(len(w) * n for w, n in (a & b).items()) / sum(len(w) * n for w, n in (a | b).items())
        errors.append(r.near - expected)
    assert max(map(abs, errors)) < 0.25
    assert abs(sum(errors) / len(errors)) < 0.05


def brute_hits(text, items, size=13):
    words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, named = np.zeros(len(words), bool), set()
    for item, passage in items:
        wanted = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), passage or ""))
        n = min(size, len(wanted))
        for at in range(len(wanted) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == wanted[at:at + n]:
                    hit[i:i + n] = True
                    named.add(str(item))
    return len(words), int(hit.sum()), sorted(named)


def test_passages_equal_brute_force(spark):
    items = [(i, t) for i, t in enumerate(made_up(5, 7, 30))] + [
        (10, "Short-one"), (11, "two words"), (12, None), (13, "!!"), (0, made_up(5, 7, 30)[0]), (14, "É accent ß"),
        (15, "of of of of of of of of of of of of of of of")]
    passage = items[0][1].split()
    texts = [None, "", "nothing here", " ".join(passage[:12]), " ".join(passage[:13]).upper(), " ".join(passage[3:20]) + " tail",
             "x, short ONE; two\nwords", "of " * 40, "é accent ß", *[a + " " + items[2][1] + " " + b for a, b in
                                                                   zip(made_up(4, 8), made_up(4, 9), strict=True)]]
    texts += [texts[5], items[1][1] + " " + items[1][1]]
    docs = spark.createDataFrame([(i, t, "clash", 9) for i, t in enumerate(texts)] + [(5, texts[5], "clash", 9)], SCHEMA)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    found = contamination.find_passages(docs, "doc_id", "text", bench, "item_id", "text").collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == brute_hits(texts[r.doc_id], items), texts[r.doc_id]


def test_passages_in_documents_without_an_id(spark):
    passage, other = made_up(2, 7, 30)
    docs = spark.createDataFrame([(None, passage, "", 0), (None, other, "", 0), (1, passage, "", 0)], SCHEMA)
    bench = spark.createDataFrame([(5, passage)], "item_id bigint, text string")
    found = contamination.find_passages(docs, "doc_id", "text", bench, "item_id", "text").collect()
    assert sorted((str(r.doc_id), r.n_hit, r["items"]) for r in found) == [
        ("1", 30, ["5"]), ("None", 0, []), ("None", 30, ["5"])]


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b", "", 0)], [])])
def test_passages_with_an_empty_table(spark, docs, items):
    found = contamination.find_passages(spark.createDataFrame(docs, SCHEMA), "doc_id", "text",
                                        spark.createDataFrame(items, "item_id bigint, text string"), "item_id", "text")
    assert [r.n_hit for r in found.collect()] == [0] * len(docs)
