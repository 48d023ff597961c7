"""Reports over the job-run log and the transcribed confusion cells.

The run log repeats some rows and the transcriptions repeat some cells; both
are de-duplicated on their keys first (a repeated key is always an identical
copy), and a missing cell counts as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.operators import evaluate as ev
from textsieve.operators.segmentation import CLASS_LABELS
from textsieve.sources import tables

INT32 = r"\A[+-]?[0-9]+\z"


def unique_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.job_runs(spark, data_dir).dropDuplicates(["run_id"])


def unique_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.recorded_matrices(spark, data_dir).dropDuplicates(["run_id", "actual", "predicted"])


def _names(spark, data_dir):
    return tables.section_classes(spark, data_dir)


def results_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, recall and precision of every recorded run, per class."""
    m = ev.cell_metrics(unique_cells(spark, data_dir), keys=("run_id", "ngram_length"))
    return (m.join(_names(spark, data_dir), "label", "left")
            .select("run_id", "ngram_length", "label", "name", "accuracy", "recall", "precision"))


def recorded_sweep_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of all recorded runs of each block length, cells pooled."""
    cells = unique_cells(spark, data_dir)
    runs = cells.groupBy("ngram_length").agg(F.countDistinct("run_id").alias("n_runs"))
    m = ev.cell_metrics(cells, keys=("ngram_length",))
    return (m.join(runs, "ngram_length").join(_names(spark, data_dir), "label", "left")
            .select("ngram_length", "label", "name", "n_runs", "accuracy", "recall", "precision"))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every recorded run, split into header-footer confusions and the rest."""
    a, p, n = F.col("actual"), F.col("predicted"), F.col("cnt")
    sums = unique_cells(spark, data_dir).groupBy("run_id").agg(
        F.max("ngram_length").alias("ngram_length"),
        F.coalesce(F.sum(F.when(a != p, n)), F.lit(0)).alias("errors"),
        F.coalesce(F.sum(F.when(((a == 0) & (p == 2)) | ((a == 2) & (p == 0)), n)), F.lit(0)).alias("header_footer"),
    )
    return sums.select(
        "run_id", "ngram_length", "errors", "header_footer",
        (F.col("errors") - F.col("header_footer")).alias("novel_involved"),
        F.try_divide(F.col("header_footer").cast("double"), F.col("errors").cast("double")).alias("share_header_footer"))


def majority_baseline(spark: SparkSession, data_dir: str, classes=CLASS_LABELS) -> DataFrame:
    """Each recorded run's accuracy against always guessing its most common actual class."""
    a, p, n = F.col("actual"), F.col("predicted"), F.col("cnt")
    aggs = [F.max("ngram_length").alias("ngram_length"),
            F.coalesce(F.sum(n), F.lit(0)).alias("total"),
            F.coalesce(F.sum(F.when(a == p, n)), F.lit(0)).alias("diag")]
    aggs += [F.coalesce(F.sum(F.when(a == c, n)), F.lit(0)).alias(f"r{c}") for c in classes]
    sums = unique_cells(spark, data_dir).groupBy("run_id").agg(*aggs)
    # The largest row sum; ties go to the smaller label (struct order: sum, then -label).
    best = F.greatest(*[F.struct(F.col(f"r{c}").alias("s"), F.lit(-c).alias("neg")) for c in classes])
    total = F.col("total").cast("double")
    picked = sums.withColumn("best", best)
    return picked.select(
        "run_id", "ngram_length",
        (-F.col("best.neg")).cast("int").alias("majority_label"),
        F.try_divide(F.col("best.s").cast("double"), total).alias("baseline_accuracy"),
        F.try_divide(F.col("diag").cast("double"), total).alias("model_accuracy"),
    ).withColumn("lift", F.col("model_accuracy") - F.col("baseline_accuracy"))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks and tokens scored per second of wall time, per successful recorded run."""
    runs = unique_runs(spark, data_dir).filter((F.col("exit_code") == 0) & F.col("finished_at").isNotNull())
    blocks = unique_cells(spark, data_dir).groupBy("run_id").agg(
        F.max("ngram_length").alias("ngram_length"), F.sum("cnt").alias("blocks"))
    wall = tx.seconds_between(F.col("finished_at"), F.col("submitted_at"))
    joined = runs.join(blocks, "run_id").withColumn("wall_seconds", wall)
    positive = F.col("wall_seconds") > 0
    return joined.select(
        "run_id", "ngram_length", "wall_seconds", "blocks",
        F.when(positive, F.col("blocks") / F.col("wall_seconds")).alias("blocks_per_second"),
        F.when(positive, F.col("blocks") * F.col("ngram_length") / F.col("wall_seconds")).alias("tokens_per_second"))


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per UTC month by outcome, and how many were transcribed."""
    runs = unique_runs(spark, data_dir)
    recorded = unique_cells(spark, data_dir).select("run_id").distinct().withColumn("rec", F.lit(True))
    joined = runs.join(recorded, "run_id", "left")
    code = F.col("exit_code")
    return joined.groupBy(tx.utc_month(F.col("submitted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(code == 0).alias("n_ok"),
        F.count_if(code == 1).alias("n_failed"),
        F.count_if(code == 137).alias("n_killed"),
        F.count_if(code.isNull()).alias("n_unknown"),
        F.count_if(F.col("rec").isNotNull()).alias("n_recorded"),
    )


def validate_job_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's command line parsed and checked."""
    runs = unique_runs(spark, data_dir)
    args = F.col("args")

    def arg(i):
        return F.when(F.size(args) > i, F.element_at(args, i + 1))

    def as_int(c):
        # An optional sign and digits only (no spaces); out of range gives null.
        return F.when(c.rlike(INT32), c.try_cast("int"))

    parsed = runs.select(
        "run_id",
        arg(0).alias("input_glob"), arg(1).alias("output_dir"),
        as_int(arg(2)).alias("num_output_files"), as_int(arg(3)).alias("ngram_length"),
        F.size(args).alias("_n"))
    error = (F.when(F.col("_n") < 4, F.lit("usage"))
             .when(F.col("num_output_files").isNull() | (F.col("num_output_files") < 1), F.lit("bad_num_output_files"))
             .when(F.col("ngram_length").isNull() | (F.col("ngram_length") < 1), F.lit("bad_ngram_length")))
    return parsed.select("run_id", "input_glob", "output_dir", "num_output_files", "ngram_length",
                         error.isNull().alias("valid"), error.alias("error"))
