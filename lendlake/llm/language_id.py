"""Language identification by n-gram filters that hold a set of languages.

All languages share one Bloom filter whose slots are bit masks, one bit for
each language, in as many words as the languages need.  The masks found for an n-gram, taken together, name every
language that has it.  A text's language is the one that has most of its
n-grams, after the share expected from false positives is taken off.

The filter learns from labelled texts.  It takes about ``sample`` of them for
each language, drawn by a hash of the text, which bounds the training; all
texts are then classified as a whole.  An n-gram belongs to a language if the
sample holds it ``seen`` times or more.  A language with little text needs
fewer: one occurrence, and one more for every ``SEEN_BYTES`` of its sample.

Texts that are null or have no letter get ``und`` and the score 0, as do all
texts if nothing was labelled.  Ties go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lendlake.llm.text_arrays import LOWER, pieces, run_hashes, utf8

UNKNOWN = "und"
GRAM = 5
SLOT_BITS = 20
SLOTS_PER_GRAM = 2
SEEN_BYTES = 100_000
#: Languages in one word of a slot; the sign bit stays free.
WORD_BITS = 63
#: Letters in lower case, all else but multi-byte characters as blanks.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def gram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``GRAM`` bytes of the texts, each between blanks, and each text's first."""
    blank = " " * (GRAM - 1)
    data, bounds = utf8(pc.binary_join_element_wise(blank, texts.fill_null(""), blank, ""))
    hashes = run_hashes(_CODES[_LETTERS[data]], GRAM) if len(data) else np.zeros(0, np.uint64)
    return hashes, bounds


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return [((hashes >> np.uint64(SLOT_BITS * i + 4)) & mask).astype(np.int64) for i in range(SLOTS_PER_GRAM)]


def learn_filter(labelled: DataFrame, *, sample: int = 1500, seen: int = 3) -> tuple[list[str], np.ndarray]:
    """The languages by name, and the filter's slots by word, from rows of ``text`` and ``lang``."""
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r for r in labelled.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()}
    names = sorted(sizes)
    shares = {name: min(1.0, sample / sizes[name]["n"]) for name in names}
    needs = {name: min(seen, 1 + int(shares[name] * sizes[name]["bytes"]) // SEEN_BYTES) for name in names}
    masks = np.zeros((-(-len(names) // WORD_BITS), 1 << SLOT_BITS), np.int64)
    if not names:
        return names, masks
    share, least = (F.element_at(F.create_map(*[F.lit(x) for item in table.items() for x in item]), F.col("lang")) for table in (shares, needs))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            langs = np.array(piece.column("lang").to_pylist())
            hashes, bounds = gram_hashes(piece.column("text"))
            owner = np.repeat(langs, np.diff(bounds))[: len(hashes)]
            for lang in np.unique(langs):
                grams, times = np.unique(hashes[owner == lang], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([str(lang)] * len(grams)), "gram": pa.array(grams.view(np.int64)), "n": pa.array(times, pa.int64())})

    grams = drawn.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.element_at(F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, i)]), F.col("lang"))
    size = 1 << SLOT_BITS
    slots = F.array(*[F.shiftrightunsigned("gram", SLOT_BITS * i + 4).bitwiseAND(F.lit(size - 1)) for i in range(SLOTS_PER_GRAM)])
    table = grams.where(F.col("n") >= least).select(place.alias("place"), F.explode(slots).alias("slot")).groupBy(
        F.floor(F.col("place") / WORD_BITS).alias("word"), "slot").agg(F.bit_or(F.expr(f"shiftleft(1L, place % {WORD_BITS})")).alias("mask"))
    found = table.toPandas()
    masks[found["word"].to_numpy(np.int64), found["slot"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64)
    return names, masks


def language_scores(texts: pa.Array, names: list[str], masks: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The language of each text and its corrected share of known n-grams."""
    best, scores = np.zeros(len(texts), np.int64), np.full(len(texts), -np.inf)
    if names and len(texts):
        hashes, bounds = gram_hashes(texts)
        slots, total = _slots(hashes), np.diff(bounds)
        for i in range(len(names)):
            word, bit = masks[i // WORD_BITS], masks.dtype.type(1 << i % WORD_BITS)
            if i % WORD_BITS == 0:
                held = np.bitwise_and.reduce([word[s] for s in slots])
            by_chance = np.mean((word & bit) != 0) ** SLOTS_PER_GRAM
            hits = np.add.reduceat(((held & bit) != 0).astype(np.int32), bounds[:-1])
            score = (hits / total - by_chance) / (1 - by_chance)
            better = score > scores
            best[better], scores[better] = i, score[better]
    lettered = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
    known = lettered & bool(names)
    found = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
    return found, np.where(known, np.clip(scores, 0, 1), 0.0)


def identify_languages(docs: DataFrame, labelled: DataFrame, *, columns: tuple[str, str] = ("lang_pred", "score"), **training) -> DataFrame:
    """The rows of ``docs`` with their language and its score (0 to 1); only their text is looked at.

    The two new columns are called ``columns`` and take the place of columns that are called so.
    Repeated rows all stay.
    """
    names, masks = learn_filter(labelled, **training)
    masks = masks.astype(np.min_scalar_type(1 << min(len(names), WORD_BITS)))
    held = docs.sparkSession.sparkContext.broadcast((names, masks))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, scores = language_scores(piece.column("text"), *held.value)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=[*piece.schema.names, *columns])

    own = docs.drop(*columns)
    return own.mapInArrow(classify, StructType([*own.schema.fields, StructField(columns[0], StringType()), StructField(columns[1], DoubleType())]))
