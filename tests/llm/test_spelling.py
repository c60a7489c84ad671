"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from lendlake.llm.spelling import border_nodes, group_spellings, number_nodes


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(rows, letters=7, least=2, times=10, drop=31):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            mark = zlib.crc32(f"{doc_id}:{word}".encode())
            if mark % drop == 0:
                word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out)


def test_groups_equal_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    base = ["aaaaaaa", "abababab", "Bookshelf", "étagères", "librarian", "catalogue", "ÀÉ×÷ßÿÀÉ", "aaaaaaab", "z" * 3000]
    rows = []
    for i in range(150):
        words = []
        for word in draw.choices(base, [4, 3, 20, 9, 30, 12, 3, 3, 1], k=40):
            for _ in range(draw.choice([0, 0, 0, 0, 0, 0, 1, 1, 2])):
                at, kind = draw.randrange(len(word)), draw.randrange(3)
                word = word[:at] + draw.choice(["a", "b", "é"]) * (kind > 0) + word[at + (kind < 2) :]
            words.append(word)
        rows.append((i, draw.choice([" ", "-", "1"]).join(words)))
    rows += [(200, None), (201, ""), (202, "short"), (203, "unusual unusual")] + rows[:3]
    made = spark.createDataFrame([(*row, "n", 1) for row in rows], "doc_id long, text string, word string, n int").repartition(4)
    got = sorted(map(tuple, group_spellings(made).collect()))
    assert got == plain_groups(rows)
    assert sum(row[1] is not None and row[1] != row[2] for row in got) > 0


def test_no_texts_have_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("parts", [1, 2, 7, 40])
def test_nodes_have_one_number_however_words_are_dealt_out(parts):
    draw = random.Random(parts)
    words = sorted({"".join(draw.choices("ab", k=draw.randrange(1, 9))) for _ in range(120)})
    size = -(-len(words) // parts)
    dealt = [(i, words[at : at + size]) for i, at in enumerate(range(0, len(words), size))]
    borders = border_nodes([(i, own[0], own[-1]) for i, own in dealt])
    names, numbers = {}, {}
    for i, own in dealt:
        for word, nodes in zip(own, number_nodes(own, i, *borders[i]), strict=True):
            assert len(nodes) == len(word)
            for d, node in enumerate(nodes, 1):
                assert names.setdefault(node, word[:d]) == word[:d] and numbers.setdefault(word[:d], node) == node


