"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

All words form a trie, and all words read backwards form another.  Each node
of either has a number, so the number of a node stands for a beginning or an
ending.  A word of n letters goes into a dictionary of node pairs:

- for each of its letters, the beginning before and the ending after it,
- for each place between letters, the beginning before and the ending after it.

Two words that share a pair of the first kind differ by one replaced letter.
If a pair of the first kind meets one of the second, a letter was inserted; of
equal letters in a row only the first one counts, so each pair of words
meets once.  A pair belongs to one letter more than the alphabet has at most, which
bounds the groups that are compared.

Nodes are numbered in parts of the sorted words.  A node that reaches over the
border of two parts gets its number from the borders alone, so that parts are
numbered side by side.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.session import stage

#: Words that are numbered in one part.
PART = 100_000
#: Different words that a task counts before it hands them on.
HELD = 500_000
_LETTERS = "a-zA-ZÀ-ÿ"


def count_words(docs: DataFrame, *, letters: int = 7, least: int = 2, drop: int = 31) -> DataFrame:
    """``word`` and ``n`` of words with ``letters`` letters or more that occur ``least`` times or more.

    Words are runs of Latin letters, with A-Z in lower case.  To have misspelt
    words, one letter is left out where ``drop`` divides the CRC-32 of
    ``<doc_id>:<word>``; with 0 none is.  Null texts have no words.
    """
    runs = re.compile(f"[{_LETTERS}]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for name, text in zip(batch.column("id").to_pylist(), pc.ascii_lower(batch.column("text")), strict=True):
                own = zlib.crc32(f"{name}:".encode())
                for word, n in Counter(runs.findall(text.as_py())).items():
                    mark = zlib.crc32(word.encode(), own)
                    if drop and mark % drop == 0:
                        at = mark % len(word)
                        word = word[:at] + word[at + 1 :]
                    held[word] += n
                if len(held) > HELD:
                    yield emptied(held)
        yield emptied(held)

    def emptied(held: Counter[str]) -> pa.RecordBatch:
        out = pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
        held.clear()
        return out

    texts = docs.where("text is not null").select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    counted = texts.mapInArrow(count, "word string, n long").where(F.char_length("word") >= letters)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def shared(a: str, b: str) -> int:
    """How many letters two words have in common from their start."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def border_nodes(ends: list[tuple[int, str, str]]) -> dict[int, tuple[list[int], str, list[int]]]:
    """For each part, given with its first and last word, the numbers of nodes that it shares.

    These are the nodes of its first word that the part before it has too,
    its last word, and the nodes of that word that the next part has too.
    """
    found, made, head = {}, 0, []
    for i, (part, first, last) in enumerate(ends):
        tail = head[: shared(first, last)]  # nodes that reach through the whole part keep their numbers
        reach = shared(last, ends[i + 1][1]) if i + 1 < len(ends) else 0
        tail = tail[:reach] + [made + d for d in range(1, reach - len(tail) + 1)]
        made = max([made, *tail])
        found[part] = (head, last, tail)
        head = tail
    return found


def number_nodes(words: list[str], part: int, head: list[int], last: str, tail: list[int]) -> Iterator[list[int]]:
    """The trie nodes of each of the sorted ``words``, from its first letter to its last."""
    made = (part + 1) << 40
    before, nodes = words[0][: len(head)], head
    for word in words:
        known = shared(before, word)
        new = len(word) - known
        nodes = nodes[:known] + list(range(made, made + new))
        made += new
        border = shared(word, last[: len(tail)])
        if border > known:
            nodes[known:border] = tail[known:border]
        yield nodes
        before = word


def trie_nodes(words: DataFrame, spelt: Column, name: str) -> DataFrame:
    """``word`` and the numbers of its trie nodes when written as ``spelt``, from the root (0) on."""
    total = words.count()
    ordered = words.select("word", spelt.alias("spelt")).repartitionByRange(max(1, -(-total // PART)), "spelt")
    parts = stage(ordered.withColumn("part", F.spark_partition_id()), "trie_parts")
    ends = parts.groupBy("part").agg(F.min("spelt"), F.max("spelt")).orderBy("part").collect()
    shared_nodes = parts.sparkSession.sparkContext.broadcast(border_nodes([tuple(row) for row in ends]))

    def number(group: pa.Table) -> pa.Table:
        group = group.sort_by("spelt")
        part = group.column("part")[0].as_py()
        nodes = number_nodes(group.column("spelt").to_pylist(), part, *shared_nodes.value[part])
        return pa.table({"word": group.column("word"), name: pa.array(([0, *x] for x in nodes), pa.list_(pa.int64()))})

    return parts.groupBy("part").applyInArrow(number, f"word string, {name} array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """For every one of the ``words`` with a near one: how many, and the most frequent of them (``best``)."""
    starts = trie_nodes(words, F.col("word"), "starts")
    ends = trie_nodes(words, F.reverse("word"), "ends")
    spelt = words.join(starts, "word").join(ends, "word").withColumn("letters", F.split("word", "")).withColumn("size", F.char_length("word"))

    def pair(i: Column, *, gap: bool) -> Column:
        own = F.lit(True) if gap else (i == 0) | (F.get("letters", i) != F.get("letters", i - 1))
        return F.struct(
            F.get("starts", i).alias("start"), F.get("ends", F.col("size") - i - (0 if gap else 1)).alias("end"),
            F.lit(gap).alias("gap"), F.coalesce(own, F.lit(True)).alias("first"))

    places = F.sequence(F.lit(0), F.col("size") - 1)
    pairs = F.concat(F.transform(places, lambda i: pair(i, gap=False)), F.transform(F.sequence(F.lit(0), F.col("size")), lambda i: pair(i, gap=True)))
    entries = spelt.select("word", "n", F.explode(pairs).alias("pair")).select("word", "n", "pair.*")
    groups = entries.groupBy("start", "end").agg(F.collect_list(F.struct("word", "n", "gap", "first")).alias("all")).where(F.size("all") > 1)
    near = F.filter("all", lambda x: F.when(x["gap"] | F.col("one.gap"), (x["gap"] != F.col("one.gap")) & x["first"] & F.col("one.first")).otherwise(
        x["word"] != F.col("one.word")))
    found = groups.select("all", F.explode("all").alias("one")).select(F.col("one.word").alias("word"), near.alias("near")).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["n"]).alias("less"), x["word"].alias("form"))))
    return found.select("word", F.size("near").alias("n"), best.alias("best")).groupBy("word").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for words with a ``form``.

    Each round doubles the steps taken; every step leads to a more frequent word.
    """
    now = stage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not now.where("moved").isEmpty():
        on = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = stage(now.drop("moved").join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return now.drop("moved")


def group_spellings(docs: DataFrame, *, times: int = 10, letters: int = 7, least: int = 2, drop: int = 31) -> DataFrame:
    """Every word with its usual form: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    The form is the most frequent near word (of several the first one by its
    letters), if it is ``times`` as frequent as the word.  ``root`` is where
    the forms lead to in the end.  Repeated rows count as often as they occur;
    extra columns are ignored.
    """
    words = stage(count_words(docs, letters=letters, least=least, drop=drop), "words")
    usual = -F.col("best.less") >= times * F.col("n")
    forms = stage(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
