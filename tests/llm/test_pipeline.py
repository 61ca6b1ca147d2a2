"""The corpus pipeline from quality to shards, on invented tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewatch.llm import near_duplicates

DOCUMENTS = "doc_id long, text string, lang string, source string, row int, shard string, _dropped int"
r = random.Random(9)
WORDS = ["the", "of", "and", "house", "tree", "walks", "sees", "river", "stone", "light", "under", "before"]
GOOD = [" ".join(r.choice(WORDS) + r.choice(["", "", "."]) for _ in range(60)) for _ in range(150)]
BAD = [" ".join(r.choice(["BUY", "NOW", "the", "FREE"]) + "!!" for _ in range(60)) for _ in range(150)]
PASSAGE = " ".join(f"question{i}" for i in range(12))


def written(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_take_effect_one_after_another(spark, tmp_path):
    texts = {i: t for i, t in enumerate(GOOD + BAD)} | {300: GOOD[1], 301: f"{GOOD[2]} {PASSAGE}"}
    documents = [(i, t, None, (None, "a", "b")[i % 3], 1, "x", None) for i, t in texts.items()]
    documents += [(None, GOOD[3] + " once more", None, "a", None, None, None), (302, None, None, None, None, None, None), (303, "", None, "a", None, None, None)]
    documents += documents[5:6]  # a repeated row
    folder = written(spark, tmp_path, documents, [(i, int(i < 150)) for i in range(300)] + [(None, 1), (5, None)], [("q", PASSAGE), (None, None)])
    found = corpus_pipeline.run(spark, folder)
    assert set(found.columns) == {"doc_id", "text", "lang", "source", "row", "shard", "_dropped", "slot", "home_shard"}
    rows = found.collect()
    ids = {row.doc_id for row in rows}
    assert len(ids & set(range(150))) > 100 and len(ids & set(range(150, 300))) < 8
    assert not ids & {300, 301}
    sizes = [sum(row.shard == shard for row in rows) for shard in range(24)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("documents", [[], [(None,) * 7] * 3])
def test_tables_without_content(spark, tmp_path, documents):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, documents, [], [])).count() <= 2 * len(documents)


def test_rows_without_id_are_kept_and_repeated_rows_stay_together(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    kept = near_duplicates.without_near_duplicates(docs).select(F.coalesce("doc_id", F.lit(-1))).collect()
    assert sorted(row[0] for row in kept) == [-1, -1, 2]
