"""Small daily summaries of book lengths, from which the quantiles of any range of days follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.plans.corpus import QUANTILES
from textsieve.session import stored
from textsieve.sources import tables

# Size of a summary: ranks of merged ones are off by about 0.2% of the rows, whatever their number.
SKETCH_K = 1600
RANGE_DAYS = 30


def daily_sketches(files: DataFrame) -> DataFrame:
    """(day, n_files, sketch): the word counts of all files that arrived on each UTC day, as a KLL sketch."""
    counted = files.select(tx.utc_date(F.col("arrived_at")).alias("day"), tx.word_count(F.col("text")).alias("n_words"))
    return counted.groupBy("day").agg(F.count(F.lit(1)).alias("n_files"), F.kll_sketch_agg_bigint("n_words", SKETCH_K).alias("sketch"))


def range_quantiles(sketches: DataFrame, days: int = RANGE_DAYS, qs=QUANTILES) -> DataFrame:
    """(day, q, n_files, n_words) over the ``days`` days that end with each day of ``sketches``, which alone are read."""
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("end")
    spread = sketches.select(ends, "n_files", "sketch").join(sketches.select(F.col("day").alias("end")), "end", "left_semi")
    merged = spread.groupBy("end").agg(F.sum("n_files").alias("n_files"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    found = F.arrays_zip(F.array(*map(F.lit, qs)).alias("q"), F.kll_sketch_get_quantile_bigint("sketch", F.array(*map(F.lit, qs))).alias("n_words"))
    return merged.select(F.col("end").alias("day"), "n_files", F.explode(found).alias("f")).select("day", "f.q", "n_files", "f.n_words")


def length_sketches_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the lengths of the files of thirty days, for every day with arrivals."""
    return range_quantiles(stored(daily_sketches(tables.corpus_files(spark, data_dir)), "length-sketches"))
