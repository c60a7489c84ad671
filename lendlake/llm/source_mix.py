"""Mixing the sources of a corpus to target weights by cube-method sampling.

Every source gets a target number of words.  A source below its target is
repeated, one above it is sampled: each document is wanted ``target / size``
times, of which the whole part is certain.  For the fraction, inclusion
probabilities are moved along directions that leave two totals of the source
unchanged, its words and its documents, until they are 0 or 1.  Only a few
documents keep a fraction, and those are settled for the smallest error.

The walk runs in blocks of documents in parallel, since a source may hold a
third of all rows.  What the blocks leave over meets in a next, far smaller
round, where every combination of the last documents is tried.

Equal rows (same id, source and text) are taken or left together.  A null text
has no words; null is a source of its own.  Draws depend on the rows alone, so
reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.session import stage

#: Documents that one task moves at a time.
BLOCK = 4_000
#: Documents of all sizes that a block leaves open, to even out the total at the end.
SPARED = 12
#: No source is taken more often than this.
MOST = 3
WORDS = r"[^\x20\x09-\x0D]+"


def share_out(sizes: list[int], weights: list[float], most: int = MOST) -> list[float]:
    """Targets in proportion to ``weights`` with the sum of ``sizes``, none above ``most`` times its size."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def walk(p: list[float], size: list[float], rows: list[float], order: list[int], draws: np.ndarray) -> list[int]:
    """Move ``p`` in place until at most two of ``order`` are neither 0 nor 1; returns their positions.

    Three open probabilities at a time have a direction that keeps both totals.
    The step is drawn so that each probability keeps its expected value.
    """
    held: list[int] = []
    for new in order:
        held.append(new)
        while len(held) == 3:
            i, j, k = held
            u = (size[j] * rows[k] - size[k] * rows[j], size[k] * rows[i] - size[i] * rows[k], size[i] * rows[j] - size[j] * rows[i])
            if not any(u):
                u = (rows[j], -rows[i], 0.0)
            up = min((1 - p[a]) / b if b > 0 else p[a] / -b for a, b in zip(held, u, strict=True) if b)
            down = min(p[a] / b if b > 0 else (1 - p[a]) / -b for a, b in zip(held, u, strict=True) if b)
            step = up if draws[new] * (up + down) < down else -down
            for a, b in zip(held, u, strict=True):
                p[a] += step * b
                if p[a] < 1e-9 or p[a] > 1 - 1e-9:
                    p[a] = float(round(p[a]))
            held = [a for a in held if 0 < p[a] < 1]
    return held


def land(p: list[float], size: list[float], held: list[int]) -> None:
    """Settle the last fractions by the choice that changes the total of words least."""
    choice = np.arange(1 << len(held))[:, None] >> np.arange(len(held)) & 1
    off = np.abs((choice - np.array([p[i] for i in held])) @ np.array([size[i] for i in held]))
    for i, v in zip(held, choice[off.argmin()], strict=True):
        p[i] = float(v)


def _move(group: pa.Table) -> pa.Table:
    group = group.combine_chunks().sort_by([("words", "descending"), ("key", "ascending")])
    p, size, rows = (group.column(c).to_pylist() for c in ("p", "words", "rows"))
    draws = np.random.default_rng(abs(group.column("key")[0].as_py())).random(len(p))
    spared = sorted({round(i) for i in np.linspace(0, len(p) - 1, min(SPARED, len(p)))})
    held = walk(p, size, rows, sorted(set(range(len(p))) - set(spared)), draws)
    if group.column("last")[0].as_py():
        land(p, size, held + spared)
    return group.drop(["block", "last"]).set_column(group.schema.get_field_index("p"), "p", pa.array(p, pa.float64()))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Each row's ``doc_id``, ``source``, ``key``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``key`` is the hash of ``doc_id``, ``source`` and ``text``.  Sources, in the
    order of their code points with null last, weigh ``weights``, repeating.
    """
    spark = docs.sparkSession
    sized = stage(docs.select(
        "doc_id", "source", F.xxhash64("doc_id", "source", "text").alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = share_out([totals[s] for s in names], [weights[i % len(weights)] for i in range(len(names))])
    source = sized.schema["source"].dataType.simpleString()
    goals = spark.createDataFrame(
        [(s, i, totals[s], t) for i, (s, t) in enumerate(zip(names, targets, strict=True))],
        f"name {source}, number int, source_size long, target double")
    goals = F.broadcast(goals) if len(names) < 100_000 else goals
    aimed = sized.join(goals, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = aimed.groupBy("number", "key").agg(
        F.sum("size").cast("double").alias("words"), F.count("*").cast("double").alias("rows"), F.first(wanted).alias("wanted"))
    whole = F.floor(F.col("wanted") + 1e-9)
    units = units.select("number", "key", "words", "rows", whole.alias("whole"), F.greatest(F.lit(0.0), F.col("wanted") - whole).alias("p"))
    settled, left = units.where("p < 1e-9"), units.where("p >= 1e-9")
    while True:
        n = left.groupBy("number").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        most = n.agg(F.max("blocks")).first()[0]
        if most is None:
            break
        blocks = left.join(F.broadcast(n) if len(names) < 100_000 else n, "number").select(
            *left.columns, F.xxhash64("number", F.pmod(F.xxhash64("key"), "blocks")).alias("block"), (F.col("blocks") == 1).alias("last"))
        moved = stage(blocks.groupBy("block").applyInArrow(_move, left.schema), "moved")
        settled, left = settled.unionByName(moved.where("p in (0, 1)")), moved.where("p > 0 and p < 1")
    copies = settled.select("key", (F.col("whole") + F.when(F.col("p") == 1, 1).otherwise(0)).cast("int").alias("copies"))
    return aimed.join(copies, "key").select("doc_id", "source", "key", "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    copies = mix_sources(docs, weights).where("copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    keyed = docs.select(F.xxhash64("doc_id", "source", "text").alias("mix_key"), F.struct(*docs.columns).alias("row"))
    return keyed.join(copies, F.col("mix_key") == F.col("key")).select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
