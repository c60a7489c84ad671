"""Token files: a corpus as one long row of token ids, in order of ``doc_id``.

Every text is encoded and gets an end id.  The ids go into segments of whole
documents, which are coded in independent, checksummed blocks (see
``range_coder``).  A file holds the segments of one range of ids as Parquet
rows, so that any Spark job can read, skip and retry them on shared storage.

A null text has only its end id.  Rows with one ``doc_id`` are ordered by a
hash of their text; rows without an id come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lendlake.llm.range_coder import Frequencies, decode, encode
from lendlake.llm.text_arrays import pieces
from lendlake.llm.token_units import encoder

#: Ids that one segment gathers before it is written; a longer document has a segment of its own.
SEGMENT = 2_000_000
CODED = "ids binary, counts binary, words binary, used binary, sums binary"


def _segment(part: int, number: int, docs: list[pa.Array], sizes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    sizes, ids = np.concatenate(sizes), np.concatenate(ids)
    table = Frequencies.of(ids)
    words, used, sums = encode(ids, table)
    coded = (table.ids.astype("<u4"), table.counts.astype(Frequencies.stored_as(len(table.ids))), words, used.astype("<u2"), sums)
    doc_ids = pa.concat_arrays(docs)
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()),
         pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids), pa.array([sizes.tolist()], pa.list_(pa.int64())),
         *(pa.array([x.tobytes()], pa.binary()) for x in coded)],
        names=["part", "number", "n_ids", "doc_ids", "sizes", "ids", "counts", "words", "used", "sums"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0) -> None:
    """Write the texts of ``docs`` to new token files below ``path``; fails if it exists."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        names, sizes, held, n = [], [], [], 0
        for piece in pieces(batches):
            ids, first = coder.encode(piece.column("text"))
            names.append(piece.column("doc_id"))
            sizes.append(np.diff(first) + 1)
            held.append(np.insert(ids, first[1:], end_id))
            n += len(held[-1])
            if n >= SEGMENT:
                yield _segment(part, number, names, sizes, held)
                names, sizes, held, n, number = [], [], [], 0, number + 1
        if n:
            yield _segment(part, number, names, sizes, held)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(
        code, f"part int, number int, n_ids long, doc_ids array<{doc_id}>, sizes array<long>, {CODED}").write.parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the number of ids before each."""
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).select("part", "before")
    inside = files.select("part", "number", "n_ids").withColumn(
        "start", F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids"))
    starts = inside.join(parts, "part").select("part", "number", (F.col("start") + F.col("before")).alias("start"))
    return files.join(starts, ["part", "number"])


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, int]]:
    """Document ids, borders and token ids of each segment, and the ids before it."""
    for i in range(batch.num_rows):
        coded = {name: batch.column(name)[i].as_py() for name in ("ids", "counts", "words", "used", "sums")}
        names = np.frombuffer(coded["ids"], "<u4").astype(np.int64)
        counts = np.frombuffer(coded["counts"], Frequencies.stored_as(len(names))).astype(np.int64)
        ids = decode(np.frombuffer(coded["words"], "<u4"), np.frombuffer(coded["used"], "<u2").astype(np.int64),
                     np.frombuffer(coded["sums"], "<u4"), batch.column("n_ids")[i].as_py(), Frequencies(names, counts))
        sizes = batch.column("sizes")[i].values.to_numpy()
        yield batch.column("doc_ids")[i].values, np.concatenate([[0], np.cumsum(sizes)]), ids.astype("<u4"), batch.column("start")[i].as_py()


def read_token_files(spark: SparkSession, path: str, *, checksums: bool = False) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    With ``checksums``, ``ids_crc32`` takes the place of ``ids``: the CRC-32 of
    the ids as little-endian 32-bit numbers.
    """
    segments = _segments(spark, path)
    kind = segments.schema["doc_ids"].dataType.elementType
    last = "ids_crc32 long" if checksums else "ids array<int>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, at, ids, start in _documents(batch):
                if checksums:
                    own = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.int64())
                else:
                    own = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.view("<i4"), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [names.cast(to_arrow_type(kind)), pa.array(at[:-1] + start, pa.int64()), pa.array(np.diff(at), pa.int64()), own],
                    names=["doc_id", "start", "n_tokens", last.split()[0]])

    return segments.select("start", "n_ids", "doc_ids", "sizes", "ids", "counts", "words", "used", "sums").mapInArrow(
        read, f"doc_id {kind.simpleString()}, start long, n_tokens long, {last}")
