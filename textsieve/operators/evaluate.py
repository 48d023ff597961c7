"""Confusion cells, filled matrices, report lines and the three metrics.

All metrics of one or many runs come from a single aggregate over the cells:
one pass gives the total, the diagonal and every row, column and diagonal
cell per class, which are then unpivoted into one row per class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators.segmentation import CLASS_LABELS


def confusion_counts(predictions: DataFrame, keys=()) -> DataFrame:
    """Blocks per (actual, predicted); ``actual`` is the block's ``label``."""
    return (predictions.groupBy(*keys, F.col("label").alias("actual"), "predicted")
            .agg(F.count(F.lit(1)).alias("cnt")))


def zero_filled(cells: DataFrame, ns, classes=CLASS_LABELS) -> DataFrame:
    """Every (n, actual, predicted) of the given block lengths and classes, 0 where no block fell.

    ``cells`` has n, actual, predicted and cnt.  The grid has a fixed size
    (lengths times classes squared) and is built on the driver.
    """
    spark = cells.sparkSession
    grid = spark.createDataFrame([(int(n), a, p) for n in ns for a in classes for p in classes],
                                 "n int, actual int, predicted int")
    return (grid.join(cells, ["n", "actual", "predicted"], "left")
            .select("n", "actual", "predicted", F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt")))


def confusion_matrix(cells: DataFrame, classes=CLASS_LABELS) -> DataFrame:
    """One row per actual class with the counts predicted as each class in c<k> columns."""
    spark = cells.sparkSession
    rows = cells.groupBy("actual").agg(*[
        F.sum(F.when(F.col("predicted") == c, F.col("cnt"))).alias(f"c{c}") for c in classes])
    grid = spark.createDataFrame([(c,) for c in classes], "actual int")
    return grid.join(rows, "actual", "left").select(
        "actual", *[F.coalesce(F.col(f"c{c}"), F.lit(0)).cast("long").alias(f"c{c}") for c in classes])


def confusion_report_lines(matrix: DataFrame, n: int, classes=CLASS_LABELS) -> DataFrame:
    """The five-line text report: title, column header, one line per actual class."""
    spark = matrix.sparkSession
    header = spark.createDataFrame(
        [(0, f"n-gram length: {n}"), (1, "".join(f"     {c}" for c in classes))], "line_no int, line string")
    counts = [F.col(f"c{c}").cast("string") for c in classes]
    body = matrix.select(
        (F.col("actual") + F.lit(2)).cast("int").alias("line_no"),
        F.concat(F.col("actual").cast("string"), F.lit(": "), F.concat_ws(" ", *counts)).alias("line"))
    return header.unionByName(body)


def _rounded(num: F.Column, den: F.Column) -> F.Column:
    return F.round(F.try_divide(num.cast("double"), den.cast("double")), 3)


def cell_metrics(cells: DataFrame, keys=(), classes=CLASS_LABELS, rounding: bool = True) -> DataFrame:
    """Accuracy, recall and precision per key and class from (keys, actual, predicted, cnt).

    Missing cells count 0; a metric whose denominator is 0 is null.  One row
    per key present and class.
    """
    a, p, n = F.col("actual"), F.col("predicted"), F.col("cnt")
    aggs = [F.sum(n).alias("_total"), F.sum(F.when(a == p, n)).alias("_diag")]
    for c in classes:
        aggs += [F.sum(F.when(a == c, n)).alias(f"_row{c}"),
                 F.sum(F.when(p == c, n)).alias(f"_col{c}"),
                 F.sum(F.when((a == c) & (p == c), n)).alias(f"_cell{c}")]
    sums = cells.groupBy(*keys).agg(*aggs)

    def ratio(num, den):
        num = F.coalesce(num, F.lit(0))
        den = F.coalesce(den, F.lit(0))
        return _rounded(num, den) if rounding else F.try_divide(num.cast("double"), den.cast("double"))

    per_cls = F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"),
                 ratio(F.col(f"_cell{c}"), F.col(f"_row{c}")).alias("recall"),
                 ratio(F.col(f"_cell{c}"), F.col(f"_col{c}")).alias("precision"))
        for c in classes]))
    return (sums.select(*keys, ratio(F.col("_diag"), F.col("_total")).alias("accuracy"), per_cls.alias("m"))
            .select(*keys, F.col("m.label").alias("label"), "accuracy",
                    F.col("m.recall").alias("recall"), F.col("m.precision").alias("precision")))


def accuracy(cells: DataFrame, n: int) -> DataFrame:
    """One row: n and the diagonal share of all blocks, null when there are none."""
    agg = cells.agg(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("cnt"))).alias("d"),
                    F.sum("cnt").alias("t"))
    return agg.select(F.lit(n).cast("int").alias("n"),
                      _rounded(F.coalesce(F.col("d"), F.lit(0)), F.coalesce(F.col("t"), F.lit(0))).alias("accuracy"))


def class_recall(cells: DataFrame, classes=CLASS_LABELS) -> DataFrame:
    m = _all_class_metrics(cells, classes)
    return m.select("label", "recall")


def class_precision(cells: DataFrame, classes=CLASS_LABELS) -> DataFrame:
    m = _all_class_metrics(cells, classes)
    return m.select("label", "precision")


def _all_class_metrics(cells: DataFrame, classes) -> DataFrame:
    # Zero cells on the diagonal make every class present even when a run has
    # no blocks of it; they change no sum.
    spark = cells.sparkSession
    base = cells.select("actual", "predicted", F.col("cnt").cast("long").alias("cnt"))
    zeros = spark.createDataFrame([(c, c, 0) for c in classes], "actual int, predicted int, cnt long")
    keyed = base.unionByName(zeros).withColumn("_run", F.lit(0))
    return cell_metrics(keyed, keys=("_run",), classes=classes).drop("_run")


def metrics_summary(cells: DataFrame, names: DataFrame, classes=CLASS_LABELS) -> DataFrame:
    """Accuracy, recall and precision per class, with the class names."""
    m = _all_class_metrics(cells, classes)
    return (m.join(names, "label", "left")
            .select("label", "name", "accuracy", "recall", "precision"))
