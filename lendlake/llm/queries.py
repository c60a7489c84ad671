"""One job per operator of this package, over the whole ``documents`` table.

Each job takes the session and the folder of tables, applies its operator with
production parameters, and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.decontaminate import find_leaks
from lendlake.llm.language_id import identify_languages
from lendlake.llm.near_dedup import near_duplicate_groups
from lendlake.llm.nearest import top_matches
from lendlake.llm.personal_data import find_personal_data
from lendlake.llm.phrases import mine_phrases
from lendlake.llm.quality_rules import FEATURES, judge_quality
from lendlake.llm.secret_scan import find_secrets
from lendlake.llm.source_mix import mix_sources
from lendlake.llm.spelling import group_spellings
from lendlake.llm.substring_dedup import remove_repeated_passages
from lendlake.llm.token_counts import section_tokens
from lendlake.llm.token_files import read_token_files, write_token_files
from lendlake.session import new_output_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses to passages of 35 words or more that occur elsewhere."""
    found = remove_repeated_passages(documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 % or more; the smallest id is kept."""
    groups = near_duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def joined_spans(spans: str = "spans") -> Column:
    """A list of spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, by known form and by how random a string looks."""
    base = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [count_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    found = find_secrets(documents(spark, tables_dir)).withColumn("base", base)
    return found.select("doc_id", *counts, F.sha2(joined_spans("base"), 256).alias("base_sha256"), joined_spans().alias("spans"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)))
    found = identify_languages(docs.select("doc_id", "text", "held_out"), docs.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def tokens_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document and of each of its lines, by one encoding of the whole text."""
    return section_tokens(documents(spark, tables_dir), tokenizer_file())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    mixed = mix_sources(documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text features of each document, and whether it is long, varied and probably good enough to keep."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judge_quality(documents(spark, tables_dir)).withColumn("base_failed", failed)
    return judged.select("doc_id", *FEATURES[:5], "base_failed", (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items of which a document holds four fifths or more, in any order, or 50 words in a row."""
    return find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, and words of the document that give it away."""
    base = F.filter("spans", lambda s: s["kind"] != "term")
    counts = [count_of(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    found = find_personal_data(documents(spark, tables_dir)).withColumn("base", base)
    return found.select("doc_id", *counts, F.sha2(joined_spans("base"), 256).alias("base_sha256"), joined_spans().alias("spans"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files and reads back where each one lies, with a checksum."""
    path = new_output_dir(spark, "tokens")
    write_token_files(documents(spark, tables_dir), path, tokenizer_file())
    return read_token_files(spark, path, checksums=True)


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most of all."""
    return mine_phrases(documents(spark, tables_dir))


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others of highest inner product."""
    return top_matches(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long words that are probably misspelt, with the more frequent word that they stand for."""
    return group_spellings(documents(spark, tables_dir))
