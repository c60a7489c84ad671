"""Repeated passages and near-duplicates against brute force over small made-up texts."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from lendlake.llm import near_dedup, substring_dedup
from lendlake.llm.components import connected_components
from lendlake.llm.near_dedup import keep_one_of_each_group, near_duplicate_groups
from lendlake.llm.substring_dedup import remove_repeated_passages

SHAPE = "doc_id long, text string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "Ünder-wegs", "x" * 300]
    prose = [rng.choices(words, k=n) for n in (3, 34, 35, 36, 60, 90, 200, 400)]
    texts = [" ".join(p) for p in prose]
    shared = prose[6][40:90]
    texts += ["\t".join(shared), "lead " + "\n ".join(shared) + " tail", " ".join(shared[:35]), " ".join(shared[1:35])]
    texts += [texts[5], texts[5].replace("w1 ", "v1 ").upper(), " ".join(prose[5][:-2]), "same " * 100, ""]
    return [*enumerate(texts), (70, None), (71, "   \n"), (5, texts[5]), (None, texts[4]), (None, None), (72, "a b"), (73, "A  b")]


def without_repeats(rows, window):
    words = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def test_repeated_passages_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, SHAPE)
    for window in (35, 8):
        assert Counter(map(tuple, remove_repeated_passages(docs, window=window).collect())) == Counter(without_repeats(rows, window))


def test_buckets_that_no_text_asks(spark, monkeypatch):
    rows = made_up_texts()
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 8)  # many more buckets than texts, as in a large corpus
    found = remove_repeated_passages(spark.createDataFrame(rows, SHAPE)).collect()
    assert Counter(map(tuple, found)) == Counter(without_repeats(rows, 35))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups_by_all_pairs(rows, percent):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return Counter((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))


def groups_found(spark, rows, percent):
    found = near_duplicate_groups(spark.createDataFrame(rows, SHAPE), similarity=percent / 100)
    return Counter(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect()))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups_match_all_pairs(spark, percent):
    rows = [r for r in made_up_texts() if r[0] is not None]
    base = made_up_texts()[7][1].split()
    rows += [(100 + i, " ".join(base[: 380 - 8 * i])) for i in range(8)]  # a chain in which only neighbours are alike
    assert groups_found(spark, rows, percent) == groups_by_all_pairs(rows, percent)


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 32)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):
        # Most texts are close to the first one; each eighth goes on from an earlier such text, and may be close to that one only.
        source = rows[rng.randrange(i // 8 * 8)][1].split() if i % 8 == 7 and i > 8 else base
        start = rng.randrange(270)
        rows.append((i, " ".join(source[:start] + [f"v{i}"] * rng.randint(1, 30) + source[start + 20 :])))
    # Texts that look much like the others, but are linked only with each other.
    other = base[:250] + [f"u{i}" for i in range(50)]
    rows += [(1000 + i, " ".join(other[i:])) for i in range(60)]
    want = groups_by_all_pairs(rows, 85)
    assert len({group for _, _, group in want}) > 1
    assert groups_found(spark, rows, 85) == want


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    rows = [(1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (2, "A b c d e f", "y"), (3, None, None), (4, "other", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    assert sorted(r.doc_id for r in keep_one_of_each_group(docs).collect()) == [1, 3, 4]
    assert keep_one_of_each_group(docs).columns == docs.columns


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SHAPE)
    assert remove_repeated_passages(docs).count() == 0
    assert near_duplicate_groups(docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}
