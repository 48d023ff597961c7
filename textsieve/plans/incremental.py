"""Incremental upkeep of the current corpus and of what follows from it.

Archive files arrive in batches: a day's files, or those of a stream's
micro-batch.  Each batch is one partition of ordinary Parquet tables below a
common root: ``corpus`` holds the batch's own current version of every
document, other tables what was derived from those texts.  No partition is
read or changed for a later batch.  Which version of a document counts, and so
which counts or predictions do, is decided by an aggregate over the narrow
columns of all batches, whatever the order they came in.  So all batches that
wait are merged by the same few Spark jobs, however many days they cover.

A partition that is complete is never written again, so a batch that arrives
twice changes nothing; one that a stopped run left unfinished is replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.operators import corpus as corpus_ops
from textsieve.operators import tokens as token_ops
from textsieve.plans import pipeline as pl
from textsieve.session import listed_by_cores, work_dir
from textsieve.sources import fs, tables

CORPUS_COLUMNS = ["doc_id", "path", "text", "modified_at", "arrived_at", "n_files"]
CORPUS_SCHEMA = "doc_id string, path string, text string, modified_at timestamp, arrived_at timestamp, n_files bigint"
COUNTS = "counts"
COUNTS_SCHEMA = "doc_id string, label int, term string, cnt bigint"

# Name and schema of a table that follows the corpus, and what makes its rows, with their batch, from new texts (batch, doc_id, text).
Derived = tuple[str, str, Callable[[DataFrame], DataFrame]]


def unmerged(spark: SparkSession, table: str, batches: list[str]) -> list[str]:
    """Those of ``batches`` whose partition of ``table`` is missing or unfinished."""
    marks = {f"{table}/batch={batch}/_SUCCESS": batch for batch in batches}
    return [marks[mark] for mark in fs.missing(spark, list(marks))]


def write_batches(df: DataFrame, table: str, batches: list[str]) -> None:
    """Write the partitions ``batches`` of ``table`` in one job, then mark each as complete, also one without rows."""
    # Rows of a batch come together first, so that each of many batches gets few files.
    rows = df.hint("rebalance", "batch") if len(batches) > 1 else df
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table)
    fs.create_empty(df.sparkSession, [f"{table}/batch={batch}/_SUCCESS" for batch in batches])


def read_batches(spark: SparkSession, table: str, schema: str, batches: list[str] | None = None) -> DataFrame:
    """The partitions of ``table``, all or those named, with their ``batch``; no rows when there is none yet."""
    if not fs.exists(spark, table):
        return spark.createDataFrame([], f"{schema}, batch string")
    paths = [table] if batches is None else [f"{table}/batch={batch}" for batch in batches]
    with listed_by_cores(spark):
        return spark.read.schema(f"{schema}, batch string").option("basePath", table).parquet(*paths)


def merge_batches(spark: SparkSession, root: str, batches: list[str], files: DataFrame, batch: Column, derived: list[Derived] = (),
                  p: pl.ClassifierParams = pl.DEFAULT) -> bool:
    """Add batches of file rows to the tables below ``root``; False when all were merged before.

    ``batch`` says which of ``batches`` a row of ``files`` belongs to.
    """
    new = unmerged(spark, f"{root}/corpus", batches)
    if new:
        write_batches(corpus_ops.current_corpus(files.filter(batch.isin(new)), p.path_prefix, [batch]), f"{root}/corpus", new)
    for name, _, derive in derived:
        missing = unmerged(spark, f"{root}/{name}", batches)
        if missing:
            texts = read_batches(spark, f"{root}/corpus", CORPUS_SCHEMA, missing).select("batch", "doc_id", "text")
            write_batches(derive(texts), f"{root}/{name}", missing)
        new = new or missing
    return bool(new)


def merge_batch(spark: SparkSession, root: str, batch: str, files: DataFrame, derived: list[Derived] = (),
                p: pl.ClassifierParams = pl.DEFAULT) -> bool:
    """Add one batch of file rows to the tables below ``root``; False when it was merged before."""
    return merge_batches(spark, root, [batch], files, F.lit(batch), derived, p)


def current_batches(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the batch that brought its current version, and its number of files in all batches."""
    rank = F.struct((-F.unix_micros("modified_at")).alias("m"), (-F.unix_micros("arrived_at")).alias("a"), "path", "batch")
    versions = read_batches(spark, f"{root}/corpus", CORPUS_SCHEMA)
    found = versions.groupBy("doc_id").agg(F.min(rank)["batch"].alias("batch"), F.sum("n_files").alias("n_files"))
    return found.hint("shuffle_hash")


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current corpus after all merged batches."""
    texts = read_batches(spark, f"{root}/corpus", CORPUS_SCHEMA).drop("n_files")
    return texts.join(current_batches(spark, root), ["doc_id", "batch"]).select(*CORPUS_COLUMNS)


def current_derived(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows of a derived table that belong to current versions; those of superseded ones are left out."""
    rows = read_batches(spark, f"{root}/{name}", schema)
    return rows.join(current_batches(spark, root).select("doc_id", "batch"), ["doc_id", "batch"]).drop("batch")


def train_counts(p: pl.ClassifierParams = pl.DEFAULT) -> Derived:
    """Term counts that each document contributes as a training book."""
    def derive(texts: DataFrame) -> DataFrame:
        keys = ("batch", "doc_id", "label")
        secs = pl.sections(pl.annotated(pl.books(texts, p, ["batch"]), p), ["batch"])
        return token_ops.term_counts(pl.train_tokens(secs, p, keys), keys)

    return COUNTS, COUNTS_SCHEMA, derive


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """(label, term, cnt) over the training books' current versions."""
    counts = current_derived(spark, root, COUNTS, COUNTS_SCHEMA)
    return counts.groupBy("label", "term").agg(F.sum("cnt").alias("cnt"))


def arrival_days(files: DataFrame) -> list[dt.date]:
    """The UTC days with arrivals: one value per calendar day, a short list."""
    rows = files.select(tx.utc_date(F.col("arrived_at")).alias("d")).distinct().collect()
    return sorted(r.d for r in rows)


def batch_of(files: DataFrame, day: dt.date, last: dt.date | None = None) -> DataFrame:
    """Rows that arrived on ``day``, or from it to ``last`` (UTC); the range filter reaches the Parquet scan."""
    start, end = (dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc) for d in (day, last or day))
    return files.filter((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end + dt.timedelta(days=1))))


def merge_daily_batches(spark: SparkSession, files: DataFrame, root: str, derived: list[Derived] = (),
                        p: pl.ClassifierParams = pl.DEFAULT) -> None:
    """Merge every UTC arrival day of ``files``, each a batch of its own, into the tables below ``root``."""
    days = [day.isoformat() for day in arrival_days(files)]
    merge_batches(spark, root, days, files, tx.utc_date(F.col("arrived_at")).cast("string"), derived, p)


def upsert_current_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-corpus table after merging every daily arrival batch."""
    root = work_dir(spark, "upsert_current_corpus")
    merge_daily_batches(spark, tables.corpus_files(spark, data_dir), root)
    return current_table(spark, root)


def merge_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class term counts kept current batch by batch, without those of superseded versions."""
    root = work_dir(spark, "merge_model_counts")
    merge_daily_batches(spark, tables.corpus_files(spark, data_dir), root, [train_counts()])
    return current_counts(spark, root)
