"""Stream archive files from a drop folder into the current-corpus table.

The file source reads Parquet drops with a fixed schema in arrival order;
each micro-batch becomes one partition of the tables that the daily batch job
keeps, named by its id.  Spark's checkpoint records which files each
micro-batch holds, and a micro-batch that runs again after a stop fills the
same partition, so a restart neither loses nor double-counts a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsieve.plans import incremental
from textsieve.plans import pipeline as pl
from textsieve.sources.tables import CORPUS_FILES_SCHEMA


def read_drops(spark: SparkSession, drop_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The drop folder as a stream of raw file rows.

    A micro-batch takes all files that have landed since the last one, so its
    fixed costs don't come again for every file, unless a limit is given.
    """
    limit = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    return spark.readStream.schema(CORPUS_FILES_SCHEMA).options(**limit).parquet(drop_folder)


def batch_key(epoch_id: int) -> str:
    return f"{epoch_id:012d}"


def run_ingest(spark: SparkSession, drop_folder: str, root: str, checkpoint: str, derived: list[incremental.Derived] = (),
               p: pl.ClassifierParams = pl.DEFAULT, max_files_per_trigger: int | None = None) -> None:
    """Merge every file now in the drop folder, then stop; call again to resume."""
    def merge(batch_df: DataFrame, epoch_id: int) -> None:
        incremental.merge_batch(spark, root, batch_key(epoch_id), batch_df, derived, p)

    query = (read_drops(spark, drop_folder, max_files_per_trigger).writeStream
             .foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
