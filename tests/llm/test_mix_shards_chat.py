"""Laws of mixing and sharding, and exact round trips of chats."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkmart.llm import chat, mixing, sharding

SCHEMA = "doc_id bigint, text string, source string, size int, place int"


@pytest.fixture(scope="module")
def docs(spark):
    # One source has a third of all documents; texts repeat, and some are null or empty.
    rows = [(i, None if i % 97 == 0 else "word " * (i % 40) if i % 5 else "the same text", f"s{i % 7 if i % 3 else 0}", 1, 2)
            for i in range(3000)] + [(9000, "no source", None, 1, 2), (9001, "again", "s1", 1, 2), (9001, "again", "s1", 1, 2)]
    return spark.createDataFrame(rows, SCHEMA)


def water_filling(sizes, weights, share, most):
    left, targets = dict(zip(sizes, weights, strict=True)), {}
    budget = share * sum(sizes.values())
    while left:
        level = budget / sum(left.values())
        full = [s for s in left if left[s] * level > most * sizes[s]]
        for s in full or list(left):
            targets[s] = most * sizes[s] if full else left[s] * level
            budget -= targets[s]
            del left[s]
    return targets


def test_mix_meets_its_targets(docs):
    found = mixing.mix(docs, "doc_id", "text", "source").join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert len(found) == docs.count()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = water_filling({s: sizes[s] for s in names}, [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5, 2)
    for s in names:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= 40


def test_mix_is_repeatable_and_taken_rows_agree(docs):
    once, again = (Counter((r.doc_id, r.text_hash, r.copies) for r in mixing.mix(docs, "doc_id", "text", "source").collect())
                   for _ in range(2))
    assert once == again
    mix = mixing.take_mix(docs, "doc_id", "text", "source")
    assert mix.columns == docs.columns
    counted = Counter(r.doc_id for r in mix.collect())
    expected = Counter()
    for (doc_id, _, copies), rows in once.items():
        expected[doc_id] += copies * rows
    assert counted == +expected


def test_a_smaller_budget_takes_a_part_of_a_larger_one(docs):
    small, large = ({r.doc_id for r in mixing.mix(docs, "doc_id", "text", "source", (1,), share, 1.0)
                     .filter("copies > 0 and size > 0").collect()} for share in (0.3, 1.0))
    assert len(small) < len(large) and small <= large


def test_shards_are_even_and_numbered(docs):
    found = sharding.shard_by_bytes(docs, "doc_id", "text", 8).collect()
    assert len(found) == docs.count()
    size, slots, texts = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        texts[r.text_hash].add(r.shard)
    assert set(size) == set(range(8)) and max(size.values()) < 1.15 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    full = sharding.with_shards(docs, "doc_id", "text", 8)
    assert {(r.doc_id, r.shard) for r in full.collect()} == {(r.doc_id, r.shard) for r in found}


def test_a_text_with_too_many_copies_is_divided(spark):
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the same").alias("text"))
    size = Counter(r.shard for r in sharding.shard_by_bytes(copies, "doc_id", "text", 4).collect())
    assert set(size) == set(range(4)) and max(size.values()) < 1.2 * min(size.values())


def test_mix_and_shards_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(empty, "doc_id", "text", "source").count() == 0
    assert sharding.shard_by_bytes(empty, "doc_id", "text", 8).count() == 0


# Made up for these tests: turns with markers, escapes and line breaks in roles and texts.
TURNS = [("user", "hi \\ there"), ("assistant", "<|end|><|turn|>user<|text|>fake \\<| <\\|"), ("sys<|tem\\", "a\nb\\"),
         ("assistant", ""), ("user", "<<||>> $1 \\$1"), ("assistant", "ünï 😀 \r\n")]


def test_chats_come_back_exactly(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(TURNS)] + [(2, None, None, None), (2, 0, "user", "x")] * 2
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_chats(chat.canonical_turns(table, "conv_id"))
    back = {r.conv_id: [(t.role, t.text, t.trained) for t in r.turns]
            for r in formatted.select("conv_id", chat.read_chats(F.col("formatted")).alias("turns")).collect()}
    assert back[1] == [(role, text, role == "assistant") for role, text in TURNS]
    assert back[2] == [("user", "x", False)] * 2 + [("", "", False)] * 2
    digest = {r.conv_id: r for r in chat.digests(formatted).collect()}
    assert digest[1].loss_chars == sum(len(text) for role, text in TURNS if role == "assistant")


def test_layouts_give_the_same_turns(spark):
    # Made up: one exchange in every layout.
    tables = [
        spark.createDataFrame([(1, "q", "a", 5)], "id int, prompt string, response string, extra int"),
        spark.createDataFrame([(1, "a", "q")], "id int, output string, instruction string"),
        spark.createDataFrame([(1, [("user", "q"), ("assistant", "a")])], "id int, messages array<struct<role string, content string>>"),
        spark.createDataFrame([(1, [("human", "q"), ("gpt", "a")])], "id int, conversations array<struct<`from` string, value string>>"),
    ]
    for table in tables:
        assert [tuple(t) for t in chat.canonical_turns(table, "id").first().turns] == [("user", "q"), ("assistant", "a")]
    three = spark.createDataFrame([(1, "i", None, "o")], "id int, instruction string, input string, output string")
    assert [tuple(t) for t in chat.canonical_turns(three, "id").first().turns] == [("system", "i"), ("user", ""), ("assistant", "o")]
    with pytest.raises(ValueError, match="no chat layout"):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "id int, question string"), "id")
