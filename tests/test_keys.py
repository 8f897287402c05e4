"""Ranks within groups and surrogate keys, checked against plain Python."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sparkmart.operators.keys import assign_keys, rank_within_groups


def test_hot_and_null_groups_are_ranked_exactly_across_partitions(spark):
    rng = random.Random(7)
    # Made-up rows: about 40% fall in one hot group, some in a NULL group.
    rows = [(None if rng.random() < 0.05 else ("hot" if rng.random() < 0.4 else f"g{rng.randint(0, 50)}"), i)
            for i in rng.sample(range(10**6), 4000)]
    df = spark.createDataFrame(rows, "g string, id long")
    ranked = rank_within_groups(df, ["g"], ["id"], "rk", partitions=8)
    by_group = defaultdict(list)
    for g, i in rows:
        by_group[g].append(i)
    expected = {(g, i): n + 1 for g, ids in by_group.items() for n, i in enumerate(sorted(ids))}
    assert {(r.g, r.id): r.rk for r in ranked.collect()} == expected


def test_keys_follow_the_order_and_the_start(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 100003).alias("first_id"))
    keys = {r.first_id: r.k for r in assign_keys(df, ["first_id"], 41, "k").collect()}
    assert keys == {first: 42 + n for n, first in enumerate(sorted(keys))}
