"""Secrets, personal data, quality and benchmark passages on made-up rows."""

from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lendlake.llm.decontaminate import find_leaks, without_leaks
from lendlake.llm.personal_data import find_personal_data, generalised
from lendlake.llm.quality_rules import fit_accuracies, judge_quality
from lendlake.llm.secret_scan import find_secrets, outside, random_strings

SHAPE = "doc_id long, text string"
PROSE = "The quick brown fox jumps over the lazy dog while configuration_management_helpers wait in line"


def spans(frame):
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in frame.collect()}


def test_secrets_by_form_and_by_randomness(spark):
    # All credentials here are made up for this test.
    rng = random.Random(1)
    noise = "".join(rng.choices(string.ascii_letters + string.digits, k=40))
    rows = [(1, 'é Password = "hunter22"'), (2, "token: abc"), (3, "id AKIA" + "Q7" * 8), (4, f"see {noise} here"), (5, None), (6, ""),
            (7, "0123456789abcdef01234567"), (8, "ſecret=abcdefgh")] + [(100 + i, PROSE) for i in range(50)]
    found = spans(find_secrets(spark.createDataFrame(rows, SHAPE)))
    assert found[1] == [("assign", 2, 22)]
    assert found[3] == [("access", 3, 23)]
    assert found[4] == [("random", 4, 44)]
    assert found[7] == [("hex", 0, 24)]
    assert not any(found[i] for i in (2, 5, 6, 8, *range(100, 150)))


def test_short_random_strings_are_secrets_too(spark):
    # The passwords are made up for this test.
    rng = random.Random(3)
    rows = [(i, f"é log in with {''.join(rng.choices(string.ascii_letters + string.digits, k=15 + i % 5))} today") for i in range(40)]
    rows += [(100 + i, PROSE) for i in range(2_000)]
    found = spans(find_secrets(spark.createDataFrame(rows, SHAPE)))
    # Some strings consist mostly of frequent letters by chance.
    assert sum(found[i] == [("random", 14, 29 + i % 5)] for i in range(40)) >= 36
    assert not any(found[100 + i] for i in range(2_000))


def test_places_of_many_strings_in_a_long_text():
    text = "😀é " + "aaaaaaaaaaaaaaaaaaaaa é " * 100_000
    found = random_strings(pa.array([None, "é", text, text[1:]]), np.ones((67, 67)), 1.0)
    assert found == [(2, 3 + 24 * i, 24 + 24 * i) for i in range(100_000)] + [(3, 2 + 24 * i, 23 + 24 * i) for i in range(100_000)]


def test_ranges_outside_known_spans():
    known = [("hex", 10, 20), ("assign", 2, 30), ("access", 40, 45)]
    assert outside([(0, 2), (0, 3), (25, 28), (30, 40), (44, 50), (45, 50)], known) == [(0, 2), (30, 40), (45, 50)]
    assert outside([(1, 2)], []) == [(1, 2)]


def test_personal_data_by_form(spark):
    # Addresses and numbers are made up for this test.
    rows = [(1, "😀 a@b.c_d@e.f 1.2.3.4.5.0.0.0"), (2, "+1 (234) 567-8901, 4111 1111 1111 1111 or 4111-1111-1111-1112"),
            (3, None), (4, "x" * 50_000 + " a@" + "b." * 9_000 + "c"), (5, "300.1.1.1 +12 34")]
    found = spans(find_personal_data(spark.createDataFrame(rows, SHAPE)))
    assert found[1] == [("email", 2, 7), ("email", 7, 13), ("ip", 14, 21), ("ip", 22, 29)]
    assert found[2] == [("card", 19, 38), ("phone", 0, 17)]
    assert found[3] == found[5] == []
    assert found[4] == [("email", 50_001, 50_001 + 2 + 18_001)]


def test_terms_that_reveal_a_value_are_reported(spark):
    # The person, town and addresses are made up for this test.
    rows = [(i, f"note {w} Zamboni writes kim@x.org about it") for i, w in enumerate(["first", "second", "third", "fourth"])]
    rows += [(10 + i, "a note that someone writes about it from elsewhere") for i in range(20)]
    found = find_personal_data(spark.createDataFrame(rows, SHAPE)).where("doc_id = 0").join(spark.createDataFrame(rows, SHAPE), "doc_id")
    row = found.select(F.col("spans.value").alias("v"), generalised(F.col("text"), F.col("spans")).alias("t")).first()
    assert row.v == ["kim@x.org", "zamboni"]
    assert row.t == "note first [term] writes [email] about it"


def test_revealing_terms_are_found_in_the_whole_document(spark):
    # The people and addresses are made up for this test.
    far = " and so on" * 20
    rows = [(i, f"{w} Kim said{far} to ask@x.org{far} with KIM {w}") for i, w in enumerate(["first", "second", "third", "fourth"])]
    rows += [(10 + i, f"{w}王小明说{far} a@y.org") for i, w in enumerate(["一", "二", "三", "四"])]
    rows += [(20 + i, f"someone said{far} to ask with first second third fourth 说") for i in range(20)]
    found = {r.doc_id: [(s.value, s.start) for s in r.spans if s.kind == "term"] for r in find_personal_data(spark.createDataFrame(rows, SHAPE)).collect()}
    assert found[0] == [("kim", 6), ("kim", rows[0][1].index("KIM"))]
    assert found[10] == [("王小明说", 1)]
    assert not any(found[20 + i] for i in range(20))


def test_a_page_of_many_addresses(spark):
    # The directory, its people and their addresses are made up for this test.
    page = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)} a{i}@x.org" for i in range(5_000))
    gap = "and so on " * 8
    rows = [(i, f"{w} Zamboni of {w} {gap}{page} ends") for i, w in enumerate(["first", "second", "third"])] + [(10, f"of {gap} ends")] * 4
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, SHAPE)).collect()}
    terms = [{s.value for s in found[i] if s.kind == "term"} for i in range(3)]
    assert all(sum(s.kind == "email" for s in found[i]) == 5_000 for i in range(3))
    # Words inside the page have the same neighbours on every copy, which is no evidence.
    assert terms == [{"zamboni"}] * 3 and found[10] == []


def test_quality_votes_separate_junk_from_prose(spark):
    rng = random.Random(2)
    prose = [(i, " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(120))) for i in range(60)]
    junk = [(100 + i, " ".join("".join(rng.choices("aeinrst", k=4)) + "$$$" for _ in range(120))) for i in range(20)]
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame([*prose, *junk, (500, None)], SHAPE)).collect()}
    assert all(found[i].p_good > 0.5 for i, _ in prose)
    assert all(found[i].p_good < 0.5 for i, _ in junk)
    assert found[500].n_words == 0


def test_accuracies_are_learnt_from_agreement():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.7
    votes = np.stack([np.where(rng.random(20_000) < right, truth, ~truth) * 2 - 1 for right in (0.9, 0.85, 0.8, 0.55)], axis=1)
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert ((fit_accuracies(patterns, counts)[back.reshape(-1)] > 0.5) == truth).mean() > 0.9


def test_reordered_benchmark_passages_are_found(spark):
    words = [f"q{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "too short"), (3, None), (4, "none of these words is anywhere")], "item_id long, text string")
    rows = [(1, "Lead. " + " ".join(words[20:]).upper() + " gap " + ", ".join(words[:20])), (2, " ".join(words[:25])), (3, None), (4, "too short"),
            (5, " ".join(words) * 1), (5, " ".join(words))]
    docs = spark.createDataFrame(rows, SHAPE)
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in find_leaks(docs, items).collect()) == [(1, 1, 1.0), (5, 1, 1.0), (5, 1, 1.0)]
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [2, 3, 4]
    assert without_leaks(docs, items.limit(0)).count() == len(rows)


def test_long_passages_of_longer_items_are_found(spark):
    words = [f"q{i}" for i in range(500)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Lead. " + " ".join(words[100:450])), (2, " ".join(words[:49])), (3, " ".join(words[:50]))], SHAPE)
    assert sorted((r.doc_id, r.coverage) for r in find_leaks(docs, items).collect()) == [(1, 0.7), (3, 0.1)]
    assert [r.doc_id for r in without_leaks(docs, items).collect()] == [2]


def test_wording_that_many_items_share(spark):
    common = " ".join(f"common{i}" for i in range(30))
    items = [(i, f"{common} " + " ".join(f"own{i}x{j}" for j in range(20))) for i in range(10_000)]
    rows = [(1, f"{common} and " * 2_000), (2, items[7][1]), (3, f"{common} " * 500 + items[8][1].upper())]
    found = find_leaks(spark.createDataFrame(rows, SHAPE), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found.collect()) == [(2, 7, 1.0), (3, 8, 1.0)]


def test_every_block_of_a_benchmark_is_searched(spark, monkeypatch):
    monkeypatch.setattr("lendlake.llm.decontaminate.BLOCK_BYTES", 100)
    items = [(i, " ".join(f"own{i}x{j}" for j in range(8))) for i in range(40)]
    docs, items = spark.createDataFrame([*items, (99, "clean text")], SHAPE), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(i, i) for i in range(40)]
    assert [r.doc_id for r in without_leaks(docs, items).collect()] == [99]
