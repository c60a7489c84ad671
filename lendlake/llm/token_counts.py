"""Token counts for the sections of documents.

Encoding each section by itself gives other tokens than encoding the whole
text, so the counts would not add up.  Here every document is encoded once.
The byte span of each token then decides which section it counts for.

A token that crosses a border counts for one section, by ``rule``: ``first``
(the section of its first byte), ``last`` (of its last byte) or ``largest``
(the one with most of its bytes, the earlier on a tie; a token that crosses
several borders is judged by the sections of its two ends).

Sections are the lines of a text, each with its line break.  Nulls and empty
texts have no section and no token.  Repeated rows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendlake.llm.text_arrays import pieces, utf8
from lendlake.llm.token_units import encoder

RULES = ("first", "last", "largest")


def _section_of(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Each token's section among those that begin at ``borders``, and whether it crosses into another."""
    low = np.searchsorted(borders, starts, side="right") - 1
    high = np.searchsorted(borders, ends - 1, side="right") - 1
    crossing = low != high
    if rule == "first":
        return low, crossing
    if rule == "last":
        return high, crossing
    before = np.append(borders, ends[-1:])[low + 1] - starts
    after = ends - borders[high]
    return np.where(after > before, high, low), crossing


def section_tokens(docs: DataFrame, tokenizer_file: str, *, rule: str = "first") -> DataFrame:
    """Each row's ``doc_id``, ``n_tokens``, ``n_sections``, ``n_crossing`` and ``section_tokens``, in order."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer_file)
        for piece in pieces(batches):
            data, bounds = utf8(piece.column("text"))
            ids, first = coder.encode(piece.column("text"))
            ends = np.cumsum(coder.token_bytes[ids])
            breaks = np.flatnonzero(data == 10) + 1
            borders = np.union1d(breaks[breaks < len(data)], bounds[:-1][np.diff(bounds) > 0])
            owner = np.searchsorted(borders, bounds)
            if len(ids):
                section, crossing = _section_of(ends - coder.token_bytes[ids], ends, borders, rule)
            else:
                section, crossing = np.zeros(0, np.int64), np.zeros(0, bool)
            tokens = np.bincount(section, minlength=len(borders))
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"), "n_tokens": pa.array(np.diff(first), pa.int64()),
                "n_sections": pa.array(np.diff(owner), pa.int64()),
                "n_crossing": pa.array(np.diff(np.concatenate([[0], np.cumsum(crossing)])[first]), pa.int64()),
                "section_tokens": pa.ListArray.from_arrays(pa.array(owner, pa.int32()), pa.array(tokens, pa.int64()))})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {doc_id}, n_tokens long, n_sections long, n_crossing long, section_tokens array<long>")
