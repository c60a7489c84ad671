"""Phrases against a plain count of all n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lendlake.llm.phrases import mine_phrases, transform


def plain_phrases(rows, least, inside, top):
    """All n-grams by counting; rows are (text, lang)."""
    times, total = {}, Counter()
    for text, lang in rows:
        held = times.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                held.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in times.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = [b for other, b in f.items() if len(other) == 3 and len(phrase) == 2 and b >= least and phrase in (other[:2], other[1:])]
            if any(100 * b >= inside * a for b in longer):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard", [200, 8 << 20])
def test_phrases_equal_a_plain_count(spark, shard):
    draw = random.Random(5)
    rows = []
    for lang in ("en", "fr", None):
        for _ in range(60):
            words = draw.choices(["a", "A", "b", "New", "york", "city", "é", "x" * 300, "-"], [9, 2, 5, 3, 3, 3, 2, 1, 1], k=draw.randrange(40))
            rows.append((" ".join(w + draw.choice(["", "", "", ".", ",\n", " \t"]) for w in words), lang))
    rows += [(None, "en"), ("", "en"), ("a a a a a a a a a a a a a", "de"), ("one.two", "und"), (" . ", "es"), ("new york city " * 400, "fr")] + rows[:20]
    made = spark.createDataFrame([(*row, 1, "n") for row in rows], "text string, lang string, a int, phrase string").repartition(5)
    for top in (3, 2000) if shard == 200 else (2000,):
        got = mine_phrases(made, least=4, inside=50, top=top, shard_bytes=shard)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain_phrases(rows, 4, 50, top)


def test_the_transform_does_not_depend_on_how_large_symbols_are():
    text = np.append(0, np.random.default_rng(1).permutation(900) + 1)
    assert list(transform(text, 901)) == list(transform(text, 1 << 22)) == list(np.roll(text, 1)[np.argsort(text)])


def test_no_texts_have_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert mine_phrases(empty).collect() == []
    assert mine_phrases(spark.createDataFrame([(None, "en"), ("..", "en")], "text string, lang string")).collect() == []
