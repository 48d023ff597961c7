"""Archive jobs: ingest and validate, current versions, ids, lengths, profiles.

Every function here takes a session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.rows import keep_where
from textsieve.operators import corpus as ops
from textsieve.plans import pipeline as pl
from textsieve.session import work_dir
from textsieve.sources import tables

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
PAGE_MIN_WORDS = 30_000
PAGE_MAX_WORDS = 150_000
WORDS_PER_PAGE = 300


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_corpus(tables.corpus_files(spark, data_dir))


def _word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.current_word_counts(tables.corpus_files(spark, data_dir))


def ingest_files(spark: SparkSession, files: DataFrame, out_dir: str) -> dict:
    """Validate raw file rows and write them to a corpus table and a quarantine table.

    Valid rows (with text) go to ``<out_dir>/corpus``; rows failing a check go,
    with the reason, to ``<out_dir>/quarantine``.  Returns the two paths and the
    row counts, which add up to the input row count.
    """
    checked = ops.validate_files(files)
    corpus_path = os.path.join(out_dir, "corpus")
    quarantine_path = os.path.join(out_dir, "quarantine")
    cols = ["path", "text", "size_bytes", "modified_at", "arrived_at", "doc_id", "reason"]
    keep_where(checked.select(*cols), F.col("reason").isNull()).write.mode("errorifexists").parquet(corpus_path)
    keep_where(checked.select(*cols), F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    valid = spark.read.parquet(corpus_path)
    quarantined = spark.read.parquet(quarantine_path)
    return {"corpus": corpus_path, "quarantine": quarantine_path,
            "valid": valid.count(), "quarantined": quarantined.count()}


def ingest_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive's raw files into a corpus table and a quarantine table.

    Returns every input row (read back from the two tables) with its doc id
    and the first failing check, null for valid rows.
    """
    out = ingest_files(spark, tables.corpus_files(spark, data_dir), work_dir(spark, "ingest_corpus"))
    cols = ["path", "modified_at", "arrived_at", "doc_id", "reason"]
    return (spark.read.parquet(out["corpus"]).select(*cols)
            .unionByName(spark.read.parquet(out["quarantine"]).select(*cols)))


def current_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per document id, latest edition winning."""
    return _current(spark, data_dir)


def doc_id_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document id of every file row."""
    return ops.doc_ids(tables.corpus_files(spark, data_dir))


def doc_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that several distinct paths collapse onto."""
    return ops.doc_id_collisions(tables.corpus_files(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, min_delay_days: int = 30) -> DataFrame:
    """Files that arrived more than ``min_delay_days`` days after their modification."""
    return ops.late_arrivals(tables.corpus_files(spark, data_dir), min_delay_days)


def doc_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-text word count of every current document."""
    return _word_counts(spark, data_dir)


def length_filter_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current books of 17,500 to 300,000 words."""
    return ops.length_filter(_word_counts(spark, data_dir))


def length_filter_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current books of 35,000 to 150,000 words."""
    return ops.length_filter(_word_counts(spark, data_dir),
                             ops.NARROW_MIN_WORDS, ops.NARROW_MAX_WORDS)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, separator-collapsed text of every current document."""
    return ops.normalize_books(_current(spark, data_dir))


def length_band_count(spark: SparkSession, data_dir: str, lo: int = ops.CLASSIFY_MIN_WORDS,
                      hi: int = ops.CLASSIFY_MAX_WORDS) -> DataFrame:
    """How many current books there are and how many lie in the length band."""
    wc = _word_counts(spark, data_dir)
    return wc.agg(F.count(F.lit(1)).alias("n_books"),
                  F.count_if(F.col("n_words").between(lo, hi)).alias("n_in_band"))


def mean_pages(spark: SparkSession, data_dir: str, lo: int = PAGE_MIN_WORDS, hi: int = PAGE_MAX_WORDS,
               words_per_page: int = WORDS_PER_PAGE) -> DataFrame:
    """Mean length in pages of the current books between ``lo`` and ``hi`` words."""
    wc = _word_counts(spark, data_dir)
    inside = F.col("n_words").between(lo, hi)
    return wc.agg(
        F.count_if(inside).alias("n_books"),
        (F.avg(F.when(inside, F.col("n_words"))) / F.lit(float(words_per_page))).alias("mean_pages"))


def approx_length_quantiles(spark: SparkSession, data_dir: str, qs=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of current book lengths (rank error at most N / accuracy)."""
    qs = qs or QUANTILES
    wc = _word_counts(spark, data_dir)
    got = wc.agg(F.percentile_approx("n_words", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("n_words"))
    return (got.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.n_words").cast("long").alias("n_words")))
