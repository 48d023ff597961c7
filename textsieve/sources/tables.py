"""Readers for the archive's tables, each with an explicit schema.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Reading with a declared schema (never inferred) keeps column types
stable across drops and lets the Parquet scan prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

BORDER_LABELS_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("labeller", T.StringType()),
    T.StructField("header_end", T.LongType()),
    T.StructField("footer_start", T.LongType()),
])

LENGTH_EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.StringType()),
])

JOB_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("args", T.ArrayType(T.StringType())),
    T.StructField("exit_code", T.IntegerType()),
])

RECORDED_MATRICES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("ngram_length", T.IntegerType()),
    T.StructField("actual", T.IntegerType()),
    T.StructField("predicted", T.IntegerType()),
    T.StructField("cnt", T.LongType()),
])

SECTION_CLASSES_SCHEMA = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "corpus_files": CORPUS_FILES_SCHEMA,
    "border_labels": BORDER_LABELS_SCHEMA,
    "length_exports": LENGTH_EXPORTS_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "recorded_matrices": RECORDED_MATRICES_SCHEMA,
    "section_classes": SECTION_CLASSES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def border_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "border_labels")


def length_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "length_exports")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def recorded_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recorded_matrices")


def section_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "section_classes")
