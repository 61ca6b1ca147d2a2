"""Token files, differences between sources, and the audit of filters, against plain versions and reference SQL."""

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.sqlcheck import assert_same_rows
from tidewatch.llm import filter_audit, source_divergence, token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("by_piece", [True, False])
def test_token_files_hold_every_id(spark, docs, rows, tmp_path, by_piece):
    odd = [(1000 + i, t, None, None) for i, t in enumerate(
        ["it's 'RE' don'tx", "a<|endoftext|>b <|ENDOFTEXT|>", "é*x ×*y É*", "x…!a 12,5 z", "ǅİ ..'s"])]
    table = spark.createDataFrame([(r[0], r[1]) for r in rows + odd], "doc_id long, text string")
    files = token_files.write_tokens(table, str(tmp_path), TOKENIZER, by_piece, length=16, batch=8)
    found = sorted(token_files.read_documents(spark, str(tmp_path), files).collect())
    plain, start, everything = Tokenizer.from_file(TOKENIZER), 0, []
    for row, (doc_id, text, *_) in zip(found, sorted(rows + odd, key=lambda r: r[0]), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert row == (doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
        everything += ids
    read = [token_files.TokenFile(str(tmp_path / name)) for name, _ in files]
    sequences = [file[i] for file in read[::-1] for i in reversed(range(len(file)))][::-1]
    assert all(len(ids) == len(mask) == 16 for ids, mask in sequences)
    assert [i for ids, mask in sequences for i in ids.filter(mask).to_pylist()] == everything


def test_no_documents_give_no_files(spark, no_docs, tmp_path):
    files = token_files.write_tokens(no_docs, str(tmp_path), TOKENIZER)
    assert files == [] and token_files.read_documents(spark, str(tmp_path), files).collect() == []


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_differences_between_sources(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(source_divergence.source_divergence(spark, folder), folder, source_divergence.SOURCE_DIVERGENCE_SQL,
                     ["lang", "source", "part", "item"])


def test_long_and_rare_terms(spark, docs, no_docs):
    long = [(i, " ".join(["a" * 8, "a" * 9, "b" * 16, "b" * 17, "c" * 17, "é" * 9][i % 3:]) + " z" * i, "x", "s" if i % 2 else None) for i in range(12)]
    found = source_divergence.divergence(spark.createDataFrame(long, "doc_id int, text string, lang string, source string"), 4)
    terms = {r.item for r in found.where("part = 'term'").collect()}
    assert terms and terms <= {"a" * 8, "a" * 9, "b" * 16, "b" * 17, "c" * 17, "é" * 9, "z"}
    counted = {r.term: (r.n, r.docs) for r in source_divergence.count_terms(spark.createDataFrame(long, "doc_id int, text string, lang string, source string")
                                                                             .fillna("")).groupBy("term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).collect()}
    assert counted["a" * 8] == (4, 4) and counted["c" * 17] == (12, 12) and counted["z"] == (66, 11)
    assert {r.value for r in source_divergence.divergence(docs, 10 ** 6).collect()} == {0}
    assert source_divergence.divergence(no_docs).collect() == []


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_filter_interactions(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(filter_audit.filter_interactions(spark, folder), folder, filter_audit.FILTER_INTERACTIONS_SQL,
                     ["part", "filter_order", "step"])


def test_filters_with_repeated_and_missing_ids(spark, no_docs):
    docs = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (2, "x", None), (None, "x", "a"), (3, None, "a"), (4, "", "a")], "doc_id int, text string, source string")
    labels = spark.createDataFrame([(2, 1, None), (2, 0, 1), (None, 1, 1)], "doc_id int, quality int, toxic int")
    found = {r.part: r for r in filter_audit.audit(filter_audit.failure_counts(docs, labels)).where("filter_order = 'EABCD' and step = 1").collect()}
    assert (found[""].removed, found[""].good_lost, found[""].toxic_lost, found[""].kept) == (1, 1, 1, 0)
    assert (found["a"].removed, found["a"].kept, found["a"].good_lost) == (1, 4, 0)
    assert filter_audit.audit(filter_audit.failure_counts(no_docs, labels)).collect() == []
