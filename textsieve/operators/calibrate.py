"""Posteriors turned into probabilities that hold: isotonic regression of being right on confidence."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.operators.segmentation import CLASS_LABELS

# Decimals of a confidence; with three, a class has at most 1,001 of them, however many blocks there are.
DECIMALS = 3


def confidence_counts(posteriors: DataFrame, predictions: DataFrame, fitting: F.Column, keys=("doc_id", "label", "block_id")) -> DataFrame:
    """(predicted, fitting, confidence, n, hits): blocks by the posterior of their predicted class, and how many are right."""
    chosen = posteriors.join(predictions, list(keys)).filter(F.col("cls") == F.col("predicted"))
    return (chosen.groupBy("predicted", fitting.alias("fitting"), F.round("posterior", DECIMALS).alias("confidence"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("label")).alias("hits")))


def pooled(points: pd.DataFrame) -> pd.DataFrame:
    """The never-falling function of confidence with the least squared error, for the points of one class.

    Neighbours whose share of hits falls are pooled until it rises everywhere.
    """
    points = points.sort_values("confidence")
    pools: list[list[int]] = []
    for hits, n in zip(points["hits"].tolist(), points["n"].tolist()):
        pools.append([hits, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    points["probability"] = [hits / n for hits, n, size in pools for _ in range(size)]
    return points[["predicted", "confidence", "probability"]]


def fit_calibration(counts: DataFrame) -> DataFrame:
    """(predicted, confidence, probability) from the fitting blocks."""
    return counts.filter("fitting").groupBy("predicted").applyInPandas(pooled, "predicted int, confidence double, probability double")


def calibration_errors(counts: DataFrame, fitted: DataFrame, classes=CLASS_LABELS) -> DataFrame:
    """Per predicted class: blocks, and the mean squared error of raw and calibrated probabilities on the scoring blocks.

    A confidence that fitting did not see takes the value of the next lower
    one that it saw, or of the lowest.
    """
    sums = counts.join(fitted, ["predicted", "confidence"], "left")
    ordered = Window.partitionBy("predicted").orderBy("confidence")
    lower = F.last("probability", ignorenulls=True).over(ordered)
    lowest = F.first("probability", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    known = sums.withColumn("calibrated", F.coalesce(lower, lowest))

    def error(probability: str) -> F.Column:
        p = F.col(probability)
        return F.sum(F.when(~F.col("fitting"), F.col("hits") * (1 - p) * (1 - p) + (F.col("n") - F.col("hits")) * p * p))

    n_fit, n_scored = (F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)) for side in (F.col("fitting"), ~F.col("fitting")))
    rows = known.groupBy("predicted").agg(n_fit.alias("n_fit"), n_scored.alias("n_scored"), error("confidence").alias("raw"), error("calibrated").alias("better"))
    grid = counts.sparkSession.createDataFrame([(c,) for c in classes], "predicted int")
    return grid.join(rows, "predicted", "left").select(
        "predicted", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_fit", "n_scored")],
        F.try_divide("raw", "n_scored").alias("raw_error"), F.try_divide("better", "n_scored").alias("calibrated_error"))
