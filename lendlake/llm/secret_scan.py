"""Secrets in text: known forms, and strings that look random.

Three known forms are found by pattern: assignments to names such as
``password`` or ``api_key``, cloud access keys, and long hexadecimal runs.
Other secrets are told from ordinary identifiers by two character Markov
models.  One is trained on the strings that the patterns label as secret, the
other on all remaining identifiers of the corpus.  An identifier is reported
when its log-likelihood ratio, per character, passes ``threshold``.  One of
fewer than ``LONG`` characters needs as much evidence in total as one of that
length, so the ratio asked for grows as strings get shorter.

Spans are in code points with an exclusive end.  Nulls and empty texts have
no spans; repeated rows are scanned one by one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.text_arrays import byte_class, find_words, pieces, utf8

#: Kinds of spans, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = 20
_ALPHABET = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_SIZE = len(_ALPHABET)
_CODE = np.zeros(256, np.int64)
_CODE[list(_ALPHABET)] = np.arange(_SIZE)
_MEMBERS = byte_class(_ALPHABET)
SPAN = "struct<kind:string,start:long,end:long>"


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Spans of the three known forms; a failing match is dropped and not tried again."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


def pair_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often one identifier character follows another, inside identifiers of the texts."""
    words = find_words(data, bounds, _MEMBERS)
    inside = _MEMBERS[data]
    follows = inside[1:] & inside[:-1]
    starts = words.starts[words.starts > 0]
    follows[starts - 1] = False
    code = _CODE[data]
    return np.bincount((code[:-1] * _SIZE + code[1:])[follows], minlength=_SIZE * _SIZE)


def log_ratio(secret: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character pair: random strings against ordinary identifiers.

    The random model starts from an even spread over letters, digits and signs,
    so it does not depend on many samples.  The ordinary one falls back on how
    frequent each character is, with a weight that a few rare strings don't move.
    """
    def rates(counts: np.ndarray, start: np.ndarray | float) -> np.ndarray:
        table = counts + start
        return np.log(table / table.sum(axis=1, keepdims=True))

    ordinary = np.maximum(every - secret, 0).reshape(_SIZE, _SIZE)
    single = ordinary.sum(axis=0) + 1
    return rates(secret.reshape(_SIZE, _SIZE), 50.0) - rates(ordinary, 1000.0 * single / single.sum())


def random_strings(texts: pa.Array, ratio: np.ndarray, threshold: float) -> list[tuple[int, int, int]]:
    """Text, start and end of every identifier that is more likely random than ordinary."""
    data, bounds = utf8(texts)
    words = find_words(data, bounds, _MEMBERS)
    if not len(words.starts):
        return []
    code = _CODE[data]
    total = np.append(0.0, np.cumsum(ratio[code[:-1], code[1:]]))
    pairs = words.ends - words.starts - 1
    chosen = np.flatnonzero((pairs > 0) & (total[words.ends - 1] - total[words.starts] >= threshold * np.maximum(pairs, LONG - 1)))
    before = np.append(0, np.cumsum(data & 0xC0 != 0x80))  # characters, not bytes, that begin before a place
    text = words.owner[chosen]
    start = before[words.starts[chosen]] - before[bounds[text]]
    return list(zip(text.tolist(), start.tolist(), (start + pairs[chosen] + 1).tolist(), strict=True))


def outside(found: list[tuple[int, int]], known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The ranges of ``found`` that overlap none of the ``known`` spans."""
    if not known:
        return found
    known = sorted((start, end) for _, start, end in known)
    starts, ends = [a for a, _ in known], list(accumulate((b for _, b in known), max))
    out = []
    for start, end in found:
        earlier = bisect_left(starts, end)
        if not earlier or ends[earlier - 1] <= start:
            out.append((start, end))
    return out


def find_secrets(docs: DataFrame, *, threshold: float = 1.0) -> DataFrame:
    """Each row's ``doc_id`` and ``spans``: an array of kind, start and end, by start, then kind."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _SIZE * _SIZE, np.int64)
        for piece in pieces(batches):
            secrets = [text[a:b] for text in piece.column("text").to_pylist() if text for _, a, b in known_forms(text)]
            counts += np.concatenate([pair_counts(*utf8(pa.array(secrets, pa.string()))), pair_counts(*utf8(piece.column("text")))])
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(held, pa.int64()), "n": pa.array(counts[held], pa.int64())})

    counts = np.zeros(2 * _SIZE * _SIZE)
    for pair, n in docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    ratio = log_ratio(counts[: _SIZE * _SIZE], counts[_SIZE * _SIZE :])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            spans = [known_forms(text or "") for text in piece.column("text").to_pylist()]
            for i, found in groupby(random_strings(piece.column("text"), ratio, threshold), key=lambda s: s[0]):
                spans[i] += [("random", start, end) for start, end in outside([s[1:] for s in found], spans[i])]
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))] for found in spans]
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"),
                "spans": pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))})

    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {doc_id}, spans array<{SPAN}>")
