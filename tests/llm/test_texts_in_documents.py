"""Operators that say something about each text, against plain versions over small tables."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tidewatch.llm import decontamination, exact_duplicates, hidden_markov, languages, near_duplicates, repeated_passages, secrets
from tidewatch.llm.components import components
from tidewatch.llm.texts import PrefixHash

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def test_exact_duplicates_keep_the_largest_id(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    found = {r.doc_id: r for r in exact_duplicates.exact_duplicates(docs).collect()}
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for doc_id in ids:
            assert found[doc_id][1:] == (max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())


def test_exact_duplicates_against_a_separate_history(spark):
    old = spark.createDataFrame([(5, "a"), (1, "b"), (1, "b"), (None, "c")], "doc_id long, text string")
    new = spark.createDataFrame([(3, "A"), (9, "B"), (4, "d"), (6, "D"), (None, "e")], "doc_id long, text string")
    found = exact_duplicates.exact_duplicates(new, old).collect()
    assert sorted((r.text_sha256[:6], r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found) == sorted(
        (hashlib.sha256(t.encode()).hexdigest()[:6], i, k, n, kept) for t, i, k, n, kept in [
            ("a", 5, 5, 2, True), ("a", 3, 5, 2, False), ("b", 1, 9, 3, False), ("b", 1, 9, 3, False), ("b", 9, 9, 3, True),
            ("c", 0, None, 1, True), ("d", 4, 6, 2, False), ("d", 6, 6, 2, True), ("e", 0, None, 1, True)])


def test_perfect_hash_gives_each_digest_its_own_slot():
    words_ = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    slots = exact_duplicates.PerfectHash.build(words_).slots(words_)
    assert sorted(slots.tolist()) == list(range(5000))


def brute_fingerprint(text):
    tokens = words(text)
    hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + 3]).encode(), 42) for i in range(max(1, len(tokens) - 2))] if tokens else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(docs, rows):
    prints = {doc_id: brute_fingerprint(text) for doc_id, text, *_ in rows}
    group = {doc_id: doc_id for doc_id in prints}
    for _ in range(5):
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_index_search_finds_exactly_the_near_pairs():
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 20).astype(np.uint64)
    prints = np.unique(centres[random.integers(0, 20, 600)] ^ (np.uint64(1) << random.integers(0, 9, 600).astype(np.uint64)) ^ (np.uint64(1) << random.integers(0, 9, 600).astype(np.uint64)))
    groups = np.sort(random.integers(0, 3, len(prints)))
    order = np.lexsort((near_duplicates.gray_rank(prints), groups))
    prints, groups = prints[order], groups[order]
    found = set(zip(*(x.tolist() for x in near_duplicates.search(groups, prints, 2, at_once=100))))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    assert found == {(a, b) for a, b in zip(*np.nonzero(near & (groups[:, None] == groups[None]))) if a > b}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_benchmark_passages_against_all_windows(spark, docs, rows, monkeypatch):
    texts = {i: words(t, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for i, t, *_ in rows}
    items = [(1, " ".join(texts[0][:30])), (2, "new " + ", ".join(texts[1][5:19])), (3, texts[2][0]), (4, None), (5, " ?! "), (6, "never seen anywhere"), (None, texts[3][0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        tokens = words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        for i in range(max(1, len(tokens) - 9) if tokens else 0):
            windows.setdefault(tuple(tokens[i:i + 10]), set()).add(item)
    expected = {}
    for doc_id, tokens in texts.items():
        hit, named = set(), set()
        for window, owners in windows.items():
            for i in range(len(tokens) - len(window) + 1):
                if tuple(tokens[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    named |= owners
        expected[doc_id] = (len(tokens), len(hit), sorted(str(i) for i in named - {None}))
    for limit in (decontamination.PASS_BYTES, 100):  # one pass, and several
        monkeypatch.setattr(decontamination, "PASS_BYTES", limit)
        found = decontamination.find_passages(docs, benchmark).collect()
        assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    clean = decontamination.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[1]}


def test_words_in_repeated_passages_too_short_to_be_removed(spark, docs, rows):
    n = repeated_passages.PASSAGE_WORDS
    short = " ".join(f"{i:02d}" for i in range(n))  # invented: 149 bytes
    more = [(1000, "one " + short + " two"), (1001, short.replace(" ", "\n")), (1002, short[3:])]
    added = spark.createDataFrame(more, "doc_id long, text string")
    all_docs = docs.select("doc_id", "text").unionAll(added)
    texts = {i: words(t) for i, t, *_ in [*rows, *more]}
    seen = Counter(tuple(w[k:k + n]) for w in texts.values() for k in range(len(w) - n + 1))
    want = {i: len({k + j for k in range(len(w) - n + 1) if seen[tuple(w[k:k + n])] > 1 for j in range(n)}) for i, w in texts.items()}
    assert (want[1000], want[1001], want[1002]) == (n, n, 0)
    found = all_docs.join(repeated_passages.repeated_words(all_docs), F.xxhash64("text") == F.col("key"), "left")
    assert {r.doc_id: r.n_words or 0 for r in found.select("doc_id", "n_words").collect()} == want


def test_repeated_passages_against_all_strings(spark, docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    kept = {}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept[doc_id] = np.frombuffer(text, np.uint8)[~gone].tobytes().decode("utf-8", "ignore")
    found = repeated_passages.without_repeats(docs)
    assert found.columns == docs.columns
    assert {r.doc_id: r.text for r in found.collect()} == kept


def test_a_common_passage_fills_no_bucket():
    random = np.random.default_rng(5)
    letters = lambda n: random.integers(97, 123, n).astype(np.uint8).tobytes()
    passage, length, buckets = letters(600), 400, 50
    hashed = PrefixHash(np.frombuffer(passage, np.uint8))
    common = np.sort(hashed.between(np.arange(585), np.arange(585) + 16))
    dealer = repeated_passages.Dealer(length, buckets, common)
    entries, found = Counter(), 0
    for part in range(4):
        texts = [letters(300) + passage + letters(300) for _ in range(100)]
        of, numbers = np.repeat(np.arange(100), 801), np.tile(np.arange(801), 100)
        for batch in dealer.deal(pa.array(texts), np.arange(100) + 100 * part, numbers, of, of * 1200 + numbers):
            for row in batch.to_pylist():
                entries[row["bucket"]] += (len(row["strings"]) + len(row["repeated"])) // 8
                sizes = np.frombuffer(row["sizes"], np.int32)
                found -= sizes[sizes < 0].sum()
    assert 400 * 201 <= found < 400 * 205  # a few more, as letters beside the passage agree by chance
    assert 400 * 801 - found < sum(entries.values()) < 400 * 801 - found + 500
    assert max(entries.values()) < 2 * 400 * 600 / buckets


def test_cover_has_every_difference():
    places = repeated_passages.COVER
    assert {(a - b) % repeated_passages.PERIOD for a in places for b in places} == set(range(repeated_passages.PERIOD))


def test_likelihoods(docs, rows):
    held_out = F.col("doc_id") % 4 == 1
    found = {r.doc_id: r for r in hidden_markov.score_texts(docs, held_out).collect()}
    tokens = {i: words(t) + [None] for i, t, *_ in rows}
    counts = Counter(t for i, ts in tokens.items() if i % 4 != 1 for t in ts)
    total = sum(counts.values())
    for doc_id, ts in tokens.items():
        r = found[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(counts[t] > 0 for t in ts), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts))
        assert r.score < 0


def test_forward_recursion_sums_over_all_paths():
    from itertools import product
    model = hidden_markov.Model(np.full(5, 0.2))
    tokens = np.array([0, 3, 1, 4], np.uint16)
    total = sum(model.start[p[0]] * model.emit[0, p[0]] * np.prod([model.moves[a, b] * model.emit[t, b] for a, b, t in zip(p, p[1:], tokens[1:])])
                for p in product(range(hidden_markov.STATES), repeat=4))
    scales = [float(scale[0]) for _, scale in model.forward(tokens, np.array([0]), np.ones(4, np.int64))]
    assert np.prod(scales) == pytest.approx(total, rel=1e-4)


def test_languages_are_told_apart(spark):
    english, german = "the cat and the dog went with their thing to that other place ", "der hund und die katze gingen mit ihrem ding zu einem anderen platz "
    learn = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (None, "en"), ("x", None)], "text string, lang string")
    texts = spark.createDataFrame([(1, english[:40]), (2, german[:40]), (3, None), (4, ""), (5, "123 !?"), (6, english * 3000)], "doc_id long, text string")
    told = {r.doc_id: r.told for r in texts.select("doc_id", languages.identify(texts, learn).alias("told")).collect()}
    assert [told[i].lang for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= t.score <= 1 for t in told.values())


def test_languages_of_one_script_are_told_apart(spark):
    """Two made-up languages with the same shapes of words, in letters beyond a to z that the other one lacks."""
    first, second = "бвг дежз икл мноп ", "рст уфхц чшщ ъыьэ "
    learn = spark.createDataFrame([(first * 9, "one"), (second * 9, "two")], "text string, lang string")
    texts = spark.createDataFrame([(1, "дежз бвг"), (2, "уфхц рст"), (2, "уфхц рст")], "doc_id long, text string")
    told = texts.select("doc_id", languages.identify(texts, learn).alias("told")).select("doc_id", "told.lang").collect()
    assert sorted(map(tuple, told)) == [(1, "one"), (2, "two"), (2, "two")]


def test_held_out_languages(spark, sf_small):
    """The job over documents, judged by those whose language it did not learn."""
    docs = pd.read_parquet(f"{sf_small}/documents.parquet").set_index("doc_id")
    told = languages.text_languages(spark, sf_small).toPandas().set_index("doc_id").loc[docs.index]
    assert len(told) == len(docs)
    assert (told.held_out == [crc32(str(i).encode()) % 4 == 2 for i in docs.index]).all()
    unknown = ~docs.text.fillna("").map(lambda text: any(c.isalpha() for c in text))
    assert (told.lang_pred[unknown] == languages.UNKNOWN).all()
    judged = told.held_out & ~unknown & docs.lang.notna()
    assert (told.lang_pred == docs.lang)[judged].mean() > 0.97


def test_secrets(spark):
    # All credentials here are made up for the test.
    key, loose = "AKIA" + "Q7Z2" * 4, "k9Xq2LmZ7vTb4RwY8sNc1JdH6gPf3UaE"
    texts = [f"\U0001F600 password = 'abcd1234' and {key}; token:short TOKEN==longenough", "f" * 31 + " " + "0a" * 16, None, "", f"see {loose} there", "thisisonlyalongword and-some-words-with-dashes-1"]
    import random
    r = random.Random(2)
    alphabet = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    texts += ["".join(r.choice(alphabet) for _ in range(32)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: [(s.name, texts[r.row.doc_id][s.start:s.end]) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found[0] == [("assign", "password = 'abcd1234"), ("access", key), ("assign", "TOKEN==longenough")]
    assert found[1] == [("hex", "0a" * 16)]
    assert found[2] == found[3] == found[5] == []
    assert found[4] == [("random", loose)]


def test_a_random_key_is_found_without_others_of_its_length(spark):
    # All keys here are made up for the test.
    r = np.random.default_rng(8)
    letters = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
    keys = ["".join(r.choice(letters, round(20 * 2 ** (i / 2)) + 1)) for i in range(10)]  # each in a length class of its own
    docs = spark.createDataFrame([(i, f"see {key} there") for i, key in enumerate(keys)], "doc_id long, text string")
    found = {r.row.doc_id: [(s.name, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [("random", 4, 4 + len(key))] for i, key in enumerate(keys)}


def test_random_keys_without_digits_are_found(spark):
    # All keys here are made up for the test.
    r = np.random.default_rng(10)
    keys = ["".join(r.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"), n)) for n in (20, 40, 60)]
    words_ = ["internationalization-and-localization", "Donaudampfschifffahrtsgesellschaft", "home/user/documents/reports/summary"]
    docs = spark.createDataFrame([(i, f"see {value} there") for i, value in enumerate(keys + words_)], "doc_id long, text string")
    found = {r.row.doc_id: [(s.name, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [("random", 4, 4 + len(key))] for i, key in enumerate(keys)} | {i: [] for i in range(3, 6)}


def test_random_strings_are_found_however_few():
    r = np.random.default_rng(9)
    for n in (1, 5, 10, 1000):
        draws = [r.random(n) for _ in range(300)]
        limits = [secrets.least_percent(np.bincount((p * 100).astype(int), minlength=100).tolist()) / 100 for p in draws]
        assert np.mean([(p >= limit).mean() for p, limit in zip(draws, limits)]) > 0.95
    assert secrets.least_percent([0] + [20] * 49 + [1] * 50) == 50


def test_empty_tables_give_empty_results(spark, no_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (exact_duplicates.exact_duplicates(no_docs), near_duplicates.near_duplicates(no_docs), decontamination.find_passages(no_docs, benchmark),
                   repeated_passages.without_repeats(no_docs), hidden_markov.score_texts(no_docs, F.lit(False)), secrets.find_secrets(no_docs),
                   no_docs.select(languages.identify(no_docs, no_docs))):
        assert result.collect() == []


def test_a_very_long_key_is_found(spark):
    key = "".join(np.random.default_rng(7).choice(list(secrets.UPPER + secrets.LOWER + secrets.DIGITS), 300_000))  # made up for the test
    found = secrets.find_secrets(spark.createDataFrame([(1, f"x {key} y"), (1, f"x {key} y")], "row int, text string")).collect()
    assert [[(s.name, s.start, s.end) for s in r.spans] for r in found] == [[("random", 2, 300_002)]] * 2
