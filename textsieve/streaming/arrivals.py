"""Daily arrival counts of archive files as a streaming aggregate.

The aggregate (files, bytes, books in the length band, late files per UTC
arrival day) lives in Spark's state store under the checkpoint, so it
survives restarts; every micro-batch writes the complete result as a new
snapshot folder, and the latest snapshot is the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.operators import corpus as corpus_ops
from textsieve.sources import fs
from textsieve.streaming.ingest_stream import batch_key, read_drops

LATE_DAYS = 30


def arrival_profile(files: DataFrame, lo: int = corpus_ops.CLASSIFY_MIN_WORDS,
                    hi: int = corpus_ops.CLASSIFY_MAX_WORDS, late_days: int = LATE_DAYS) -> DataFrame:
    """Per UTC arrival day: rows, bytes, rows in the length band, late rows (batch or stream)."""
    delay = tx.seconds_between(F.col("arrived_at"), F.col("modified_at"))
    return files.groupBy(tx.utc_date(F.col("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
        F.count_if(tx.word_count(F.col("text")).between(lo, hi)).alias("n_in_band"),
        F.count_if(delay > F.lit(float(late_days) * 86400.0)).alias("n_late"),
    )


def run_arrival_profile(spark: SparkSession, drop_folder: str, out_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every file now in the drop folder, then stop; call again to resume."""
    def snapshot(batch_df: DataFrame, epoch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{out_root}/{batch_key(epoch_id)}")

    query = (arrival_profile(read_drops(spark, drop_folder, max_files_per_trigger))
             .writeStream.outputMode("complete")
             .foreachBatch(snapshot)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_profile(spark: SparkSession, out_root: str) -> DataFrame:
    names = fs.list_names(spark, out_root)
    if not names:
        return spark.createDataFrame([], "day date, n_files bigint, n_bytes bigint, n_in_band bigint, n_late bigint")
    return spark.read.parquet(f"{out_root}/{names[-1]}")
