"""Prepare a corpus for language-model training, from raw documents to a weighted mix.

Each stage takes all documents that the one before it kept, and its result is written to the
shared folder before the next one reads it. So a lost executor or a restart costs one stage at
most. Stages keep the columns of ``documents``; the last one adds what the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from neurospan.context import read_table
from neurospan.llm import contamination, languages, mixing, near_duplicates, personal
from neurospan.llm.common import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are in none of the corpus's languages."""
    return languages.in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the table ``benchmark``."""
    return contamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return personal.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that each source has its share of words."""
    return mixing.mix_corpus(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
