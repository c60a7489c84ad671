"""From raw documents to token files: five stages, each on all rows that the one before it kept.

Every stage takes the session, the documents so far and the folder of tables.
Its result is written as Parquet below the shared folder and read again as the
next stage's documents, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.decontaminate import without_leaks
from lendlake.llm.language_id import UNKNOWN, identify_languages
from lendlake.llm.near_dedup import keep_one_of_each_group
from lendlake.llm.queries import documents, tokenizer_file
from lendlake.llm.source_mix import take_mix
from lendlake.llm.token_files import read_token_files, write_token_files
from lendlake.session import new_output_dir, stage

#: Share of a text's n-grams that its language must know.
LEAST_SCORE = 0.3
#: Share of their five-word shingles that two texts have in common if they count as copies.
LEAST_OVERLAP = 0.8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is known; the others are rejected."""
    labelled = documents(spark, sf_dir).select("text", "lang")
    own = "".join(docs.columns)  # no column of the documents has a longer name, so none is replaced
    lang, score = f"lang_{own}", f"score_{own}"
    found = identify_languages(docs, labelled, columns=(lang, score))
    return found.where((F.col(f"`{lang}`") != UNKNOWN) & (F.col(f"`{score}`") >= LEAST_SCORE)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs, similarity=LEAST_OVERLAP)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files; returns where each document lies in them, with a checksum."""
    path = new_output_dir(spark, "tokens")
    write_token_files(docs, path, tokenizer_file())
    return read_token_files(spark, path, checksums=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark text", no_benchmark_text),
    ("source mix", target_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage, from the ``documents`` table."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
