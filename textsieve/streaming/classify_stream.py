"""Classify test books' blocks as their files arrive, against a fixed model.

The model is trained in batch before the stream starts and stays fixed.
Each micro-batch's documents are segmented and scored once, beside their
texts; when a newer version arrives later, the earlier predictions no longer
belong to a current version and drop out of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsieve.operators import model as model_ops
from textsieve.plans import incremental
from textsieve.plans import pipeline as pl
from textsieve.streaming.ingest_stream import run_ingest

PREDICTIONS = "predictions"
PREDICTIONS_SCHEMA = "doc_id string, label int, block_id int, predicted int"


def block_predictions(model: DataFrame, n: int, p: pl.ClassifierParams = pl.DEFAULT) -> incremental.Derived:
    """Predictions of every test block of new texts."""
    def derive(texts: DataFrame) -> DataFrame:
        keys = ("batch", "doc_id", "label")
        secs = pl.sections(pl.annotated(pl.books(texts, p, ["batch"]), p), ["batch"])
        return model_ops.classify_scores(pl.block_scores(secs, model, n, p, keys), p.classes, p.tie_label, (*keys, "block_id"))

    return PREDICTIONS, PREDICTIONS_SCHEMA, derive


def run_classify_stream(spark: SparkSession, drop_folder: str, model: DataFrame, root: str, checkpoint: str,
                        n: int = 10, p: pl.ClassifierParams = pl.DEFAULT) -> None:
    """Process every file now in the drop folder, then stop; call again to resume."""
    run_ingest(spark, drop_folder, root, checkpoint, [block_predictions(model, n, p)], p)


def current_predictions(spark: SparkSession, root: str) -> DataFrame:
    """One prediction for every block of the current versions."""
    rows = incremental.current_derived(spark, root, PREDICTIONS, PREDICTIONS_SCHEMA)
    return rows.select("doc_id", "label", "block_id", "predicted")
