"""Text quality by rules that vote, weighed by how accurate they turn out to be.

Each rule says good, bad or nothing about a text.  No rule has to be right:
expectation-maximisation estimates, from how the rules agree over all
documents, how often each one is right on good and on bad texts.  A text's
posterior probability of being good then replaces the usual demand that every
rule be passed.

The estimation works on counts of vote patterns, which all documents enter and
whose number is bounded by three to the power of the number of rules.

Null and empty texts have no words; every rule that needs words abstains.
Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.text_arrays import WORD_BYTES, Words, byte_class, covered, find_words, mix, pieces, utf8
from lendlake.session import stage

SYMBOLS = byte_class(b"#*$%&|<>")
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_symbol_words")
_LINE = ~byte_class(b"\n")
_BEGINS_CHARACTER = np.array([not 0x80 <= b < 0xC0 for b in range(256)])


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _again(words: Words, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs at ``at``: whether their text has them more than once, and whether each is the first."""
    keys, first, back, times = np.unique(
        mix(words.owner[at].astype(np.uint64), hashes), return_index=True, return_inverse=True, return_counts=True)
    return times[back] > 1, first[back] == np.arange(len(at))


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text; see :data:`FEATURES`.

    ``word_chars`` counts characters in words, ``n_symbol_words`` words with a
    symbol in them, ``n_dup_lines`` lines with a word that equal an earlier one,
    ``n_repeat_words`` words that lie in a run of three words which the text has
    twice or more.
    """
    data, bounds = utf8(texts)
    words = find_words(data, bounds)
    lines = find_words(data, bounds, _LINE)
    filled = np.flatnonzero(np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts))
    _, first = _again(lines, filled, lines.hashes[filled])
    at, hashes = words.ngrams(3)
    repeated, _ = _again(words, at, hashes)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    later = np.zeros(len(lines.starts), bool)
    later[filled[~first]] = True
    return {
        "n_words": words.counts, "word_chars": _sums(WORD_BYTES[data] & _BEGINS_CHARACTER[data], bounds),
        "n_symbols": np.diff(symbols[bounds]),
        "n_symbol_words": _sums(symbols[words.ends] > symbols[words.starts], words.first),
        "n_dup_lines": _sums(later, lines.first),
        "n_repeat_words": _sums(covered(at[repeated], 3, len(words.starts)), words.first)}


def rule_votes() -> dict[str, tuple]:
    """For each rule, when it says bad and when it says good, in terms of the features."""
    n = F.greatest("n_words", F.lit(1))
    length, symbols, marked = F.col("word_chars") / n, F.col("n_symbols"), F.col("n_symbol_words") / n
    lines, repeats = F.col("n_dup_lines") / n * 100, F.col("n_repeat_words") / n
    return {
        "long enough": (F.col("n_words") < 50, F.col("n_words") >= 80),
        "words of usual length": (~length.between(2.5, 12), length.between(3.5, 9)),
        "few symbols a word": (symbols / n > 0.2, symbols / n < 0.05),
        "few symbols a character": (symbols > 0.05 * F.col("word_chars"), symbols <= 0.01 * F.col("word_chars")),
        "few words with symbols": (marked > 0.15, marked < 0.05),
        "lines not repeated": (lines > 2, lines == 0),
        "phrases not repeated": (repeats > 0.4, repeats < 0.2),
    }


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of good for each pattern of votes (1 good, -1 bad, 0 none).

    Starts from rules that are right in four of five cases, and keeps that
    belief with the weight of a hundredth of the documents, so that good and
    bad cannot change places.
    """
    good, bad = patterns == 1, patterns == -1
    right, wrong, prior = np.full(patterns.shape[1], 0.8), np.full(patterns.shape[1], 0.2), 0.8
    weight = 1 + 0.01 * counts.sum()
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + good @ np.log(right / wrong) + bad @ np.log((1 - right) / (1 - wrong))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        of_good, of_bad = counts * posterior, counts * (1 - posterior)
        right = (of_good @ good + 0.8 * weight) / (of_good @ (good | bad) + weight)
        wrong = (of_bad @ good + 0.2 * weight) / (of_bad @ (good | bad) + weight)
        prior = (of_good.sum() + 0.8 * weight) / (counts.sum() + weight)
    return posterior


def judge_quality(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, its features, and ``p_good``, the probability that it is a good text."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = text_features(piece.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id")} | {f: pa.array(found[f], pa.int64()) for f in FEATURES})

    shape = ", ".join([f"doc_id {doc_id}", *(f"{f} long" for f in FEATURES)])
    votes = [F.when(bad, -1).when(good, 1).otherwise(0) for bad, good in rule_votes().values()]
    held = stage(docs.select("doc_id", "text").mapInArrow(measure, shape).withColumn("votes", F.concat_ws(" ", *votes)), "votes")
    rows = held.groupBy("votes").count().collect()
    if not rows:
        return held.drop("votes").withColumn("p_good", F.lit(0.0))
    patterns = np.array([[int(v) for v in r["votes"].split()] for r in rows])
    posterior = fit_accuracies(patterns, np.array([r["count"] for r in rows], float))
    table = F.create_map(*[F.lit(x) for r, p in zip(rows, posterior, strict=True) for x in (r["votes"], float(p))])
    return held.withColumn("p_good", F.element_at(table, F.col("votes"))).drop("votes")
