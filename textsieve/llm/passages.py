"""Removal of passages that repeat across documents, by sliding runs of sentences.

A text is cut into sentences, long ones also after some of their words.  From
each sentence a run of several goes on until it has enough words; runs are
compared over all documents by their hash, and sentences that lie in a run
seen earlier are removed.  Any 50 words that two texts share hold a whole run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.hashing import BYTE_VALUES, runs_of, span_hashes, text_bytes
from textsieve.llm.storage import read_corpus_table
from textsieve.session import stored

#: A run's words at least.
LEAST_WORDS = 16
#: Of this many words in a row, a sentence ends after one at least.
LONG = 12


def sentences(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the first word of each sentence, and the byte at which it starts.

    A sentence ends with its line or with a word that ends in . ! or ?.  Where
    ``LONG`` words follow each other without such an end, it also ends after
    those of least hash among them.  So where a text is cut depends on fewer
    than ``LONG`` words on either side, and copies of a passage are cut alike
    but for their edges.
    """
    data = text_bytes(text)
    starts, ends = runs_of((data != 32) & ((data < 9) | (data > 13)))
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    words, lines = span_hashes(BYTE_VALUES[data], starts, ends), np.r_[0, np.cumsum(data == 10)]
    closed = np.isin(data[ends - 1], [33, 46, 63])[:-1] | (lines[starts[1:]] > lines[ends[:-1]])
    if len(words) >= LONG:
        sentence, windows = np.r_[0, np.cumsum(closed)], sliding_window_view(words, LONG)
        least = np.where(sentence[LONG - 1:] == sentence[:1 - LONG], windows.min(axis=1), 0)
        # a word is the least of some window if it equals the greatest of the least hashes of the windows around it
        around = sliding_window_view(np.pad(least, LONG - 1), LONG).max(axis=1)
        closed |= (words == around)[:-1]
    first = np.r_[0, np.flatnonzero(closed) + 1]
    return words, first, starts[first]


def sentence_runs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and end of the shortest long enough run from each sentence."""
    words, first, _ = sentences(text)
    bounds = np.r_[first, len(words)]
    ends = np.searchsorted(bounds, first + LEAST_WORDS)
    starts = np.flatnonzero(ends < len(bounds))
    return span_hashes(words, bounds[starts], bounds[ends[starts]]).view(np.int64), starts, ends[starts]


def runs_column(text: str = "text") -> Column:
    @F.pandas_udf("runs array<long>, starts array<int>, ends array<int>")
    def runs(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sentence_runs(t) for t in texts], columns=["runs", "starts", "ends"])

    return runs(F.col(text))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, starts, ends): the runs of sentences of each document that occur earlier.

    Earlier means in a document of smaller doc_id, or before in the same one,
    where a run that overlaps its own first occurrence doesn't count.
    Null and short texts have no runs, and rows without a doc_id take no part.
    """
    found = docs.where("doc_id is not null").select("doc_id", runs_column().alias("r"))
    runs = found.select("doc_id", F.explode(F.arrays_zip("r.runs", "r.starts", "r.ends")).alias("run"))
    runs = stored(runs.select(F.col("run.runs").alias("run"), F.struct("doc_id", F.col("run.starts").alias("start")).alias("at"), F.col("run.ends").alias("end")), "sentence-runs")
    first = runs.groupBy("run").agg(F.min(F.struct("at", "end")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = runs.join(first, "run").where("at > first.at and (at.doc_id > first.at.doc_id or at.start >= first.end)")
    return (later.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.start", "end")).alias("runs"))
            .select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.end").alias("ends")))


def without_sentences(text: str | None, starts: np.ndarray | None, ends: np.ndarray | None) -> str | None:
    """``text`` without the sentences of the given runs."""
    if starts is None or text is None:
        return text
    _, _, at = sentences(text)
    covered = np.zeros(len(at) + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, ends, -1)
    gone = np.cumsum(covered)[:-1] > 0
    data, bounds = text.encode("utf-8", "replace"), np.r_[at, len(text.encode("utf-8", "replace"))]
    kept = [data[:bounds[0]], *(data[a:b] for a, b, cut in zip(bounds[:-1], bounds[1:], gone) if not cut)]
    return b"".join(kept).decode("utf-8", "replace")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs``, with all their columns, and every repeated passage removed but its first occurrence."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([without_sentences(*row) for row in zip(texts, starts, ends)], dtype=object)

    repeated = stored(repeated_passages(docs), "repeated-passages")
    joined = docs.alias("d").join(repeated.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left")
    text = cut("d.text", "r.starts", "r.ends")
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text) of every document, without passages that occur earlier."""
    return without_repeated_passages(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
