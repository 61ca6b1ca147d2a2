"""Operators that choose, repeat and place documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidewatch.llm import mixing, quality, sharding


def test_shards_are_even_and_slots_gapless(docs, rows):
    found = sharding.shard_documents(docs, 7)
    assert set(found.columns) == set(docs.columns) | {"shard", "slot", "home_shard"}
    placed = found.select("doc_id", "shard", "slot").collect()
    assert sorted(r.doc_id for r in placed) == [r[0] for r in rows]
    slots = {shard: sorted(r.slot for r in placed if r.shard == shard) for shard in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_another_shard_moves_few_rows(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before, after = (sharding.shard_documents(docs, n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (24, 25))
    assert before.join(after, "doc_id").where("s24 != s25").count() < 0.4 * 20_000


def test_quotas_are_those_of_the_highest_quotients(spark):
    r = random.Random(1)
    for seats in (0, 1, 7, 1000):
        weights = [r.randrange(0, 50) for _ in range(12)] + [3, 3]
        parties = spark.createDataFrame([(i, float(w), seats) for i, w in enumerate(weights)], "party int, weight double, seats long")
        quota = {row.party: row.quota for row in mixing.apportion(parties, [], "party", "weight", "seats").collect()}
        ranked = sorted(((-w / (2 * s - 1), i) for i, w in enumerate(weights) for s in range(1, seats + 1) if w))[:seats]
        assert quota == {i: sum(1 for _, j in ranked if j == i) for i in range(len(weights))}


def test_mix_meets_its_targets(docs, rows):
    mixed = mixing.mix(docs, mixing.word_count(F.col("text"))).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    assert sorted(r.doc_id for r in mixed) == [r[0] for r in rows]
    assert {r.doc_id: r.size for r in mixed} == {i: len([w for w in (t or "").replace("\x1f", "_").split()]) for i, t, *_ in rows}
    assert all(0 <= r.taken <= 2 * r.size for r in mixed)
    sources = {r.source: r for r in mixed}
    total = sum(r.size for r in mixed)
    assert abs(sum(r.target for r in sources.values()) - 1.5 * total) < 1e-6 * total
    order = sorted((s for s in sources if s is not None)) + [None]
    free = {r.target / mixing.WEIGHTS[order.index(s) % 3] for s, r in sources.items() if r.target < 2 * r.source_size - 1e-6}
    assert max(free, default=0) - min(free, default=0) < 1e-6 * total
    for source, r in sources.items():
        taken = sum(x.taken for x in mixed if x.source == source)
        assert abs(taken - r.target) <= 0.01 * r.target + 12 * mixing.BLOCK_WORDS
    whole = mixing.mixed_documents(docs)
    assert whole.columns == docs.columns and whole.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_quality_on_labels_not_learned_from(spark):
    r = random.Random(6)
    good = lambda: " ".join(r.choice(["the", "of", "and", "house", "tree", "walks", "sees", "river"]) + r.choice(["", "", "."]) for _ in range(60))
    bad = lambda: " ".join(r.choice(["BUY", "NOW", "the", "FREE"]) + "!!" for _ in range(60))
    docs = spark.createDataFrame([(i, good() if i % 3 else bad()) for i in range(600)] + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 if i % 3 else 0) for i in range(600)] + [(601, None), (None, 1)], "doc_id long, quality int")
    kept = {row.doc_id for row in quality.without_low_quality(docs, labels).collect()}
    assert np.mean([(i in kept) == bool(i % 3) for i in range(600)]) > 0.97


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sharding.shard_documents(no_docs, 3).collect() == []
    assert mixing.mixed_documents(no_docs).collect() == []
    assert quality.without_low_quality(no_docs, labels).collect() == []
