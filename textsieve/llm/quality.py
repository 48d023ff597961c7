"""Quality of texts by how well dictionaries of good and of bad text compress them."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.storage import read_corpus_table

LEVEL, DICTIONARY_BYTES = 3, 1 << 16
#: Bytes compressed together: a dictionary helps little beyond the first few hundred.
BLOCK = 512


def blocks_of(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


def trained_dictionary(texts: list[str]) -> bytes:
    """A dictionary of what the texts have in common, or their beginning if they are too few to train one."""
    samples = [block for text in texts for block in blocks_of(text) if len(block) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


@dataclass
class QualityModel:
    """Two dictionaries, and the line that turns a difference in size into log odds."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0
    compressors: list = field(default_factory=list)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"compressors": []}

    def difference(self, text: str | None) -> float:
        """How much smaller the good dictionary makes the whole text, as a share of both compressed sizes."""
        if not self.compressors:
            for data in (self.good, self.bad):
                dictionary = zstandard.ZstdCompressionDict(data)
                dictionary.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))
        blocks = blocks_of(text)
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.compressors)
        return (bad - good) / max(1, bad + good)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.array([self.difference(t) for t in texts]) + self.intercept, -30, 30)))

    def calibrate(self, texts: list[str], labels: np.ndarray, steps: int = 50) -> None:
        """Fit slope and intercept by logistic regression, with a weak pull to zero."""
        x = np.stack([[self.difference(t) for t in texts], np.ones(len(texts))], axis=1)
        scale = np.array([max(float(np.std(x[:, 0])), 1e-9), 1.0])
        weights = np.zeros(2)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x / scale @ weights, -30, 30)))
            curve = (x / scale * (p * (1 - p))[:, None]).T @ (x / scale) + 1e-3 * np.eye(2)
            weights += np.linalg.solve(curve, (x / scale).T @ (labels - p) - 1e-3 * weights)
        self.slope, self.intercept = weights / scale


def fit_quality_model(labelled: DataFrame, rows_per_label: int = 3000) -> QualityModel | None:
    """Learn from (doc_id, text, quality) rows, quality being 0 or 1.

    About ``rows_per_label`` rows of each label are used, chosen by a hash of
    their id: half of them for the dictionaries, half for calibration.  Null
    texts and labels teach nothing.  Without both labels there is no model.
    """
    labelled = labelled.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).where("text <> '' and quality in (0, 1)")
    sizes = {r["quality"]: r["n"] for r in labelled.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    place, chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)), F.lit(False)
    for label, n in sizes.items():
        chosen = chosen | ((F.col("quality") == label) & (place < max(1, round(1_000_000 * min(1.0, rows_per_label / n)))))
    rows = labelled.where(chosen).orderBy(F.xxhash64("doc_id", F.lit("half"))).toPandas()
    halves = [pd.concat(part) for part in zip(*((own.iloc[::2], own.iloc[1::2]) for _, own in rows.groupby("quality")))]
    of = lambda label: halves[0]["text"][halves[0]["quality"] == label].tolist()
    model = QualityModel(trained_dictionary(of(1)), trained_dictionary(of(0)))
    model.calibrate(halves[1]["text"].tolist(), halves[1]["quality"].to_numpy(dtype=float))
    return model


def quality_column(model: QualityModel | None, text: str = "text") -> Column:
    """Column of the probability that a text is good; one half without a model."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()) if model else np.full(len(texts), 0.5))

    return score(F.col(text))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score, predicted) of every row; null and empty texts get the score of no evidence."""
    return docs.select("doc_id", quality_column(model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them by a hash of the id."""
    docs, held_out = read_corpus_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    found = score_quality(docs, fit_quality_model(docs.select("doc_id", "text").join(labels, "doc_id")))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
