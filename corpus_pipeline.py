"""Preparation of a training corpus: each stage takes the documents the one before it kept.

Every stage's result is written to the shared folder named in
``spark.checkpoint.dir`` and read again, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsieve.llm.decontamination import without_benchmark
from textsieve.llm.language import fit_language_model, keep_identified
from textsieve.llm.lines import repeated_lines, without_lines
from textsieve.llm.near_duplicates import keep_first_of_each
from textsieve.llm.storage import read_corpus_table
from textsieve.llm.tokens import ByteTokenizer, with_tokens
from textsieve.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble no language that the corpus teaches."""
    return keep_identified(docs, fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that resemble an earlier one, and drop documents that are left without any."""
    return without_lines(docs, stored(repeated_lines(docs), "repeated-lines"), drop_emptied=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_first_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which an item of the benchmark stands."""
    return without_benchmark(docs, read_corpus_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text that decode to it exactly."""
    return with_tokens(docs, ByteTokenizer.read())


STAGES = [
    ("language identification", identify_language),
    ("line removal", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
