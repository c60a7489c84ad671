"""Token files, token counts, languages and source mixing."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendlake.llm.language_id import identify_languages
from lendlake.llm.range_coder import BLOCK, Frequencies, decode, encode
from lendlake.llm.source_mix import mix_sources, share_out, take_mix
from lendlake.llm.token_counts import section_tokens
from lendlake.llm.token_files import read_token_files, write_token_files
from lendlake.session import new_output_dir

SHAPE = "doc_id long, text string"
FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = ["Hello  world\n\nnew line ", "", None, "é x 　y  z", "a" * 500 + "\t b\r\n", "it's 12 don't!! <|endoftext|> ok", " lead", "x\n\n\n y\n"]


@pytest.mark.parametrize("size", [1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 5])
@pytest.mark.parametrize("kinds", [1, 3, 40_000])
def test_range_coder_round_trip(size, kinds):
    ids = np.random.default_rng(size).integers(0, kinds, size)
    table = Frequencies.of(ids)
    words, used, sums = encode(ids, table)
    assert (decode(words, used, sums, size, table) == ids).all()
    with pytest.raises(ValueError):
        decode(words, used, sums + np.uint32(1), size, table)


def expected_ids() -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_token_files_round_trip(spark):
    path = new_output_dir(spark, "test-tokens")
    write_token_files(spark.createDataFrame([*enumerate(TEXTS)][::-1], SHAPE), path, FILE)
    at = 0
    for row, ids in zip(sorted(read_token_files(spark, path).collect()), expected_ids(), strict=True):
        assert (row.start, row.n_tokens, row.ids) == (at, len(ids) + 1, [*ids, 0])
        at += len(ids) + 1


def test_tokens_by_line_add_up(spark):
    for rule in ("first", "last", "largest"):
        found = sorted(section_tokens(spark.createDataFrame([*enumerate(TEXTS)], SHAPE), FILE, rule=rule).collect())
        assert [r.n_tokens for r in found] == [len(ids) for ids in expected_ids()]
        assert all(sum(r.section_tokens) == r.n_tokens and len(r.section_tokens) == r.n_sections for r in found)
        # The last text has four lines; one token holds the second and third break.
        assert found[7].n_sections == 4 and found[0].n_sections == 3


def test_languages_on_held_out_texts(spark):
    # Two made-up languages that share their letters but not their syllables.
    rng = random.Random(4)
    syllables = {"aa": ["tor", "lin", "eka", "mus"], "bb": ["rot", "nil", "ake", "sum"]}
    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(40))
    known = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    docs = spark.createDataFrame([(lang, text(lang)) for lang in syllables for _ in range(20)] + [(None, None), (None, "12 — 3"), ("?", "é")], "lang string, text string")
    found = identify_languages(docs, known).collect()
    assert all(r.lang_pred == r.lang for r in found[:40]) and all(0 <= r.score <= 1 for r in found)
    assert [(r.lang_pred, r.score) for r in found[40:42]] == [("und", 0.0)] * 2
    assert found[42].lang_pred in syllables
    assert {r.lang_pred for r in identify_languages(docs, known.limit(0)).collect()} == {"und"}


def test_targets_share_out_everything_below_the_bound():
    assert share_out([100, 100, 1], [5, 2, 1]) == pytest.approx([198 * 5 / 7, 198 * 2 / 7, 3])
    assert share_out([0, 10], [5, 1]) == [0, 10]


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", None]), "w " * rng.randint(0, 300)) for i in range(400)] + [(1, "a", "w w")] * 3 + [(900, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mix_sources(docs).collect()
    taken = defaultdict(int)
    for r in found:
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    assert len(found) == len(rows)
    assert all(abs(taken[r.source] - r.target) <= 0.01 * r.target + 5 for r in found)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted((r.key, r.copies) for r in found) == sorted((r.key, r.copies) for r in again)
    assert take_mix(docs).count() == sum(r.copies for r in found)
    assert mix_sources(docs.limit(0)).count() == 0


def test_more_languages_than_one_word_has_bits(spark):
    # The languages are made up for this test: each has words of its own.
    rng = random.Random(5)
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)] for i in range(130)}
    known = spark.createDataFrame([(" ".join(rng.choices(own, k=100)), lang) for lang, own in words.items()], "text string, lang string")
    docs = spark.createDataFrame([(lang, " ".join(rng.choices(own, k=30))) for lang, own in words.items()], "doc_id string, text string")
    assert all(r.lang_pred == r.doc_id and r.score > 0.3 for r in identify_languages(docs, known).collect())


def test_one_labelled_text_is_enough_for_a_rare_language(spark):
    # The languages are made up for this test: each has words of its own, which its one text holds once.
    rng = random.Random(6)
    words = {lang: ["".join(rng.choices(letters, k=7)) for _ in range(60)] for lang, letters in (("aa", "abcdefghijkl"), ("bb", "cdefghijklmn"))}
    known = spark.createDataFrame([(" ".join(words["aa"]), "aa")] + [(" ".join(words["bb"]), "bb")] * 50, "text string, lang string")
    docs = spark.createDataFrame([("aa", " ".join(rng.sample(words["aa"], 30))) for _ in range(20)], "doc_id string, text string")
    assert all(r.lang_pred == "aa" and r.score > 0.3 for r in identify_languages(docs, known).collect())
