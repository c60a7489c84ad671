"""Phrases of two and three words that stand together more often than chance, by language.

Texts are cut into shards, and every shard gets an FM-index over word ids: the
Burrows-Wheeler transform of its words and that of its words in reverse order,
both sorted by as many words as the longest phrase has, less one.  A phrase is
an interval in each of them.  The interval of a word in the first transform
lists the words to its left, which gives all pairs with their counts and their
intervals in the second one.  Those list the words to the right, which gives
all phrases of three.  Counts of the shards add up to those of the corpus.

A phrase can only be frequent if every pair in it is.  The shards therefore
first count pairs by hash.  Those that may be frequent go into a filter of
fixed size, and only they are extended to the right.  Phrases of three are counted
and filtered likewise, so that words are listed only for what may be frequent.  Word ids are
hashes of language and word; two frequent words of a corpus would have to share
all 64 bits to be taken for one.

Words are lower-cased (A-Z) and parted by blanks and tabs.  The marks
``.,;:!?`` and line breaks end a piece; phrases never cross them.  Null and
empty texts have no words, null languages count as ``und``, repeated rows count
as often as they occur, and extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.grouping import top_k_per_group
from lendlake.llm.hash_filter import build_filter, may_hold
from lendlake.llm.text_arrays import LOWER, byte_class, find_words, mix, pieces, spread, utf8
from lendlake.session import stage

UNKNOWN = "und"
#: Bytes of text in one shard; a longer text has a shard of its own.
SHARD_BYTES = 8 << 20
_BREAKS = byte_class(b".,;:!?\n\x0b\x0c\r")
_WORDS = ~(_BREAKS | byte_class(b" \t"))
#: Parquet settings that put few shards into a row group, so that tasks read few at once.
_FEW_ROWS = {"parquet.block.size": SHARD_BYTES, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
_INDEX = "langs array<string>, words array<string>, ids binary, times binary, left binary, right binary"


def transform(text: np.ndarray, size: int) -> np.ndarray:
    """The symbol before each place of ``text``, places in the order of the two symbols that begin there.

    All symbols are below ``size``.
    """
    two, before = text * size + np.roll(text, -1), np.roll(text, 1)
    bits = size.bit_length()
    if 3 * bits < 64:  # all three fit into one number, which sorts faster
        return np.sort(two << bits | before) & (1 << bits) - 1
    return before[np.argsort(two)]


def build_index(texts: pa.Array, langs: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """The FM-index of one shard.

    Symbol 0 ends a piece, symbol i is the i-th of ``words``, ``langs`` and
    ``ids`` from 1, and occurs ``times[i]`` times.  ``left`` holds the symbol before each
    place in the order of the text, ``right`` the one after it in the order of the reversed text.
    """
    data, bounds = utf8(texts)
    data = LOWER[data]
    words = find_words(data, bounds, _WORDS)
    coded = langs.dictionary_encode()
    names = coded.dictionary
    salts = np.array([hash_of(name) for name in names.to_pylist()], np.uint64)
    lang = coded.indices.to_numpy()[words.owner]
    symbols, ids = pd.factorize(mix(words.hashes, salts[lang] if len(lang) else words.hashes))
    times, first = np.bincount(symbols, minlength=len(ids)), np.flatnonzero(np.diff(np.maximum.accumulate(symbols), prepend=-1))
    breaks_before = np.searchsorted(np.flatnonzero(_BREAKS[data]), words.starts)
    new = (np.diff(breaks_before, prepend=-1) != 0) | (np.diff(words.owner, prepend=-1) != 0)
    text = np.append(np.insert(symbols.astype(np.int64) + 1, np.flatnonzero(new), 0), 0)
    lengths = words.ends[first] - words.starts[first]
    spelt = pa.LargeStringArray.from_buffers(
        len(first), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)), pa.py_buffer(data[spread(words.starts[first], lengths)]))
    size = len(ids) + 1
    return {
        "langs": names.take(pa.array(lang[first])), "words": spelt.cast(pa.string()), "ids": ids.view(np.int64),
        "times": np.append(len(text) - len(symbols), times), "left": transform(text, size), "right": transform(text[::-1], size)}


def hash_of(name: str) -> int:
    """A 64-bit hash of a language's name."""
    data = np.frombuffer(name.encode(), np.uint8)
    return int(find_words(data, np.array([0, len(data)]), np.ones(256, bool)).hashes[0]) if len(data) else 1


def extend_left(times: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of words: first and second symbol, and their intervals in the reversed text's order."""
    size = len(times)
    second = np.repeat(np.arange(size), times)
    keys = np.sort(second * size + left)  # the intervals lie in order of their word already
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    ends = np.append(begins[1:], len(keys))
    first, second = keys[begins] % size, keys[begins] // size
    full = (first > 0) & (second > 0)
    return first[full], second[full], begins[full], ends[full]


def extend_right(right: np.ndarray, begins: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words that follow the phrases of some intervals: the phrase's position, the word and how often."""
    lengths = ends - begins
    after = right[spread(begins, lengths)]
    keys, times = np.unique((np.repeat(np.arange(len(begins)), lengths) * size + after)[after > 0], return_counts=True)
    return keys // size, keys % size, times


def _index_shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, size=size):
        index = build_index(piece.column("text"), piece.column("lang"))
        if len(index["ids"]):
            columns = [
                pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) if isinstance(x, pa.Array)
                else pa.array([x.astype("<i8" if name == "ids" else "<i4").tobytes()], pa.binary()) for name, x in index.items()]
            yield pa.RecordBatch.from_arrays(columns, names=list(index))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: np.frombuffer(batch.column(name)[i].as_buffer(), "<i8" if name == "ids" else "<i4").astype(np.int64)
                   for name in batch.schema.names}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            columns = [batch.column(name)[i].values for name in ("langs", "words")]
            ids, times = (np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in (("ids", "<i8"), ("times", "<i4")))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids), pa.array(times[1:].astype(np.int64))], names=["lang", "word", "id", "n"])


def _hashes(ids: np.ndarray, *symbols: np.ndarray) -> np.ndarray:
    """32 bits for each phrase, given by its first words, its second words and so on."""
    known = ids.view(np.uint64)
    hashed = known[symbols[0] - 1]
    for more in symbols[1:]:
        hashed = mix(hashed, known[more - 1])
    return (hashed >> np.uint64(32)).astype(np.int64)


def _frequent_phrases(shard: dict[str, np.ndarray], pairs: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Pairs that may be frequent, and phrases of three made of such pairs: their words, then how often they occur."""
    ids = shard["ids"]
    first, second, begins, ends = extend_left(shard["times"], shard["left"])
    held = may_hold(pairs, _hashes(ids, first, second))
    first, second, begins, ends = first[held], second[held], begins[held], ends[held]
    at, third, times = extend_right(shard["right"], begins, ends, len(shard["times"]))
    held = may_hold(pairs, _hashes(ids, second[at], third))
    at, third, times = at[held], third[held], times[held]
    return (first, second, ends - begins), (first[at], second[at], third, times)


def _count_hashes(batches: Iterator[pa.RecordBatch], pairs: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """Counts of pairs by hash or, once the pairs that may be frequent are known, those of phrases of three."""
    for shard in _shards(batches):
        if pairs is None:
            first, second, begins, ends = extend_left(shard["times"], shard["left"])
            symbols, times = (first, second), ends - begins
        else:
            *symbols, times = _frequent_phrases(shard, pairs.value)[1]
        hashed = _hashes(shard["ids"], *symbols).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_pydict({"phrase": pa.array(hashed), "n": pa.array(times.astype(np.int32))})


def _count_phrases(batches: Iterator[pa.RecordBatch], pairs: Broadcast, triples: Broadcast) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        ids = shard["ids"]
        two, three = _frequent_phrases(shard, pairs.value)
        held = may_hold(triples.value, _hashes(ids, *three[:3]))
        w1, w2, w3, times = (x[held] for x in three)
        last = pa.array(np.append(np.zeros(len(two[0]), np.int64), ids[w3 - 1]), mask=np.arange(len(two[0]) + len(w1)) < len(two[0]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(ids[two[0] - 1], ids[w1 - 1])), pa.array(np.append(ids[two[1] - 1], ids[w2 - 1])), last, pa.array(np.append(two[2], times))],
            names=["w1", "w2", "w3", "a"])


def count_phrases(docs: DataFrame, *, least: int = 10, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, DataFrame]:
    """The words of all texts with their counts, and all phrases that occur ``least`` times or more.

    Words have ``lang``, ``word``, ``id`` and ``n``; phrases have the ids of
    their words ``w1`` to ``w3`` (the last one null for a pair) and their count ``a``.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN)).cast("string").alias("lang")
    index = stage(docs.where("text is not null").select("text", lang).mapInArrow(partial(_index_shards, size=shard_bytes), _INDEX), "phrase_index", **_FEW_ROWS)
    words = stage(
        index.select("langs", "words", "ids", "times").mapInArrow(_count_words, "lang string, word string, id long, n long")
        .groupBy("lang", "word").agg(F.first("id").alias("id"), F.sum("n").alias("n")), "words")

    def filter_of(counted: DataFrame) -> Broadcast:
        return build_filter(counted.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), F.col("phrase"))

    pairs = filter_of(index.select("ids", "times", "left").mapInArrow(_count_hashes, "phrase int, n int"))
    both = index.select("ids", "times", "left", "right")
    triples = filter_of(both.mapInArrow(partial(_count_hashes, pairs=pairs), "phrase int, n int"))
    found = (
        both.mapInArrow(partial(_count_phrases, pairs=pairs, triples=triples), "w1 long, w2 long, w3 long, a long")
        .groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a")).where(F.col("a") >= least))
    return words, stage(found, "phrases")


def mine_phrases(docs: DataFrame, *, least: int = 10, inside: int = 50, top: int = 2000, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and
    ``r`` times; it scores the millionths of ``a * a / (l * r)``, rounded down,
    at the cut that gives the least (the first one of several).  ``n`` counts
    the language's words.  A pair is left out if it lies in a phrase of three
    that occurs at least ``inside`` percent as often.  Ties go to the more
    frequent phrase, then to the first one by its bytes.
    """
    words, phrases = count_phrases(docs, least=least, shard_bytes=shard_bytes)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)
    pairs, triples = phrases.where("w3 is null").drop("w3"), phrases.where("w3 is not null")
    longer = F.explode(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a")))
    around = triples.select(longer.alias("x")).select("x.*").groupBy("w1", "w2").agg(F.max("a").alias("most"))
    kept = pairs.join(around, ["w1", "w2"], "left").where(F.col("most").isNull() | (100 * F.col("most") < inside * F.col("a")))

    def with_word(rows: DataFrame, n: int, *more: str) -> DataFrame:
        names = [F.col(x).alias(x if x == "lang" else f"{x}{n}") for x in ("word", "n", *more)]
        return rows.join(frequent.select(F.col("id").alias(f"w{n}"), *names), f"w{n}")

    def cut(left: str, right: str) -> Column:
        whole, parts = (F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(19,0)") for x, y in (("a", "a"), (left, right)))
        score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * whole.cast("decimal(31,0)"), parts)
        return F.struct(score.alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    two = with_word(with_word(kept, 1, "lang"), 2).select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", cut("n1", "n2").alias("cut"))
    ends = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("n23"))
    starts = pairs.select("w1", "w2", F.col("a").alias("n12"))
    three = with_word(with_word(with_word(triples.join(starts, ["w1", "w2"]).join(ends, ["w2", "w3"]), 1, "lang"), 2), 3)
    early, late = cut("n1", "n23"), cut("n12", "n3")
    three = three.select(
        "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.when(late["score"] < early["score"], late).otherwise(early).alias("cut"))
    scored = two.unionByName(three).select("lang", "phrase", "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = top_k_per_group(scored, ["lang"], order, top, split_col="phrase")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
