"""The corpus pipeline on a few made-up documents, and token segments with many different ids."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np

from lendlake.llm.range_coder import BLOCK, Frequencies, decode, encode


def test_a_segment_may_hold_any_number_of_ids():
    draw = np.random.default_rng(1)
    for ids in (draw.permutation(100_000), np.append(draw.permutation(70_000), np.zeros(50_000, np.int64)), np.arange(65_536), np.full(9, 3)):
        table = Frequencies.of(ids)
        kind = Frequencies.stored_as(len(table.ids))
        stored = Frequencies(table.ids, table.counts.astype(kind).astype(np.int64))
        assert list(decode(*encode(ids, table), len(ids), stored)) == list(ids)
    assert BLOCK < 70_000


def test_stages_keep_all_columns_and_drop_what_they_should(spark, tmp_path):
    draw = random.Random(1)
    words = {lang: ["".join(draw.choices(letters, k=6)) for _ in range(80)] for lang, letters in (("en", "abcdefgh"), ("fr", "mnopéèrs"))}
    item = " ".join(draw.choices(words["en"], k=40))
    texts = [(" ".join(draw.choices(words[lang], k=120)), lang) for lang in ("en", "fr") for _ in range(30)]
    texts += [(texts[0][0], "en"), (texts[1][0] + " " + item, "en"), ("12 34 56", "en"), (None, "en")]
    rows = [(i, text, lang, f"s{i % 2}", 0.5 + i, -i) for i, (text, lang) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, lang_pred int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, step in corpus_pipeline.STAGES[:3]:
        docs = step(spark, docs, str(tmp_path))
        found = {tuple(r) for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "score", "lang_pred"] and found <= set(rows), name
        kept.append({r[0] for r in found})
    assert kept[0] == set(range(62)) and kept[1] == kept[0] - {60} and kept[2] == kept[1] - {61}
    mixed = corpus_pipeline.STAGES[3][1](spark, docs, str(tmp_path))
    assert {tuple(r) for r in mixed.collect()} <= set(rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
