"""Reading the training-data tables, and rows whose keys are among others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.sources.tables import table_path

#: Hash buckets of the flags that every task gets in among(): as many for any input.
FLAG_BUCKETS = 1 << 18


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, with whatever columns its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def bucket_counts(buckets: DataFrame, size: int) -> DataFrame:
    """One row: how many rows of ``buckets`` fall into each of ``size`` hash buckets, as an array."""
    counted = buckets.groupBy("bucket").agg(F.count("*").alias("n"))
    every = buckets.sparkSession.range(size).select(F.col("id").alias("bucket"), F.lit(0).cast("long").alias("n"))
    summed = counted.unionByName(every).groupBy("bucket").agg(F.sum("n").alias("n"))
    return summed.agg(F.sort_array(F.collect_list(F.struct("bucket", "n")))["n"].alias("counts"))


def among(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` occurs in ``chosen``, a table of keys.

    Flags of a fixed number of hash buckets first drop most other rows where
    they are read, so that long texts are not shuffled only to be dropped.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(FLAG_BUCKETS))
    flags = bucket_counts(chosen.select(bucket.alias("bucket")), FLAG_BUCKETS).scalar()
    return rows.where(F.get(flags, bucket.cast("int")) > 0).join(chosen.select(key), key, "left_semi")
