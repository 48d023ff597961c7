"""Archive-level operators: ids, validation, current versions, lengths.

The archive delivers files more than once (identical re-deliveries, revised
editions, case-variant paths) and re-publishes one catalogue file in every
drop, so one id can hold a large share of all rows.  The operators below work
on narrow projections where they can (ids and timestamps, never the text) and
rely on partial aggregation, so a hot id costs one row per map task before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.functions.rows import keep_where

# Length bounds of the classifier (words, inclusive) and the narrower preset.
CLASSIFY_MIN_WORDS = 17_500
CLASSIFY_MAX_WORDS = 300_000
NARROW_MIN_WORDS = 35_000
NARROW_MAX_WORDS = 150_000


def with_doc_id(files: DataFrame, prefix: str = tx.DEFAULT_PATH_PREFIX) -> DataFrame:
    """Add ``doc_id`` derived from ``path``."""
    return files.withColumn("doc_id", tx.doc_id_from_path(F.col("path"), prefix))


def doc_ids(files: DataFrame, prefix: str = tx.DEFAULT_PATH_PREFIX) -> DataFrame:
    """One row per input row: path and the document id it maps to."""
    return files.select("path", tx.doc_id_from_path(F.col("path"), prefix).alias("doc_id"))


def validation_reason(doc_id_col: str = "doc_id") -> F.Column:
    """First failing check of a raw file row, or null when the row is valid."""
    text = F.col("text")
    return (F.when(F.length(text) == 0, F.lit("empty_text"))
            .when(F.col("size_bytes") != F.octet_length(text), F.lit("size_mismatch"))
            .when(F.col(doc_id_col) == "", F.lit("empty_doc_id")))


def validate_files(files: DataFrame, prefix: str = tx.DEFAULT_PATH_PREFIX) -> DataFrame:
    """All rows with doc_id and ``reason`` (null when valid), text kept."""
    return with_doc_id(files, prefix).withColumn("reason", validation_reason())


def _physical_row_id(files: DataFrame) -> list[F.Column] | None:
    """File and row position of every row of a Parquet scan, or None for other inputs."""
    cols = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        files.select(*cols)
    except AnalysisException:
        return None
    return cols


def current_versions(files: DataFrame, prefix: str = tx.DEFAULT_PATH_PREFIX,
                     row_id: list[F.Column] | None = None, batch: list[F.Column] = ()) -> DataFrame:
    """The winning version key of every doc id, with the number of rows it has.

    Order: greatest modified_at, then greatest arrived_at, then the smallest
    path.  Works on ids and timestamps only, so the text is never read here.
    With ``row_id`` (file and row position), identical re-deliveries are told
    apart and exactly one physical row wins.  With ``batch``, a column in a
    list, every batch of files has its own winners.
    """
    fields = [
        (-F.unix_micros("modified_at")).alias("m"),
        (-F.unix_micros("arrived_at")).alias("a"),
        F.col("path").alias("p"),
    ]
    if row_id:
        fields += [c for c in row_id]
    keyed = files.select(*[b.alias("batch") for b in batch], tx.doc_id_from_path(F.col("path"), prefix).alias("doc_id"),
                         F.struct(*fields).alias("rank_key"))
    groups = [name for name in keyed.columns if name != "rank_key"]
    best = keyed.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("rank_key").alias("best"),
    )
    out = [
        *groups,
        F.col("best.p").alias("path"),
        F.timestamp_micros(-F.col("best.m")).alias("modified_at"),
        F.timestamp_micros(-F.col("best.a")).alias("arrived_at"),
        "n_files",
    ]
    if row_id:
        out += [F.col("best._file").alias("_file"), F.col("best._row").alias("_row")]
    return best.select(*out)


def current_corpus(files: DataFrame, prefix: str = tx.DEFAULT_PATH_PREFIX, batch: list[F.Column] = ()) -> DataFrame:
    """One current version per doc id (of every ``batch``, if given), latest edition winning.

    The winners are chosen on a narrow projection (ids, timestamps, paths),
    then their texts are fetched with one shuffled hash join: the winners,
    one row per document, are the hash side, and the text rows stream
    through without being sorted.  For a Parquet scan the join key is the
    physical row (file, row index), so an identical re-delivery cannot match
    twice; other inputs join on (path, modified_at, arrived_at) and collapse
    identical copies afterwards.  Neither key concentrates the catalogue's
    many versions in one partition, unlike a join on doc_id.
    """
    return current_facts(files, lambda texts: texts, prefix, batch)


def current_word_counts(files: DataFrame, prefix: str = tx.DEFAULT_PATH_PREFIX) -> DataFrame:
    """(doc_id, n_words) of each current document."""
    counted = current_facts(files, lambda texts: texts.withColumn("n_words", tx.word_count(F.col("text"))).drop("text"), prefix)
    return counted.select("doc_id", "n_words")


def current_facts(files: DataFrame, describe: Callable[[DataFrame], DataFrame], prefix: str = tx.DEFAULT_PATH_PREFIX,
                  batch: list[F.Column] = ()) -> DataFrame:
    """The current version of each document with what ``describe`` finds out about its text.

    ``describe`` gets the texts with a few key columns, which it passes on,
    and may leave rows out.  It works where the files are read, so a text that
    it replaces by some numbers is never shuffled.
    """
    row_id = _physical_row_id(files)
    winners = current_versions(files, prefix, row_id, batch)
    batches = ["batch"] if batch else []
    keys = ["_file", "_row"] if row_id else ["path", "modified_at", "arrived_at"]
    described = describe(files.select(*(row_id or keys), "text"))
    facts = [name for name in described.columns if name not in keys]
    joined = described.join(winners.hint("shuffle_hash"), on=keys, how="inner")
    if not row_id:
        joined = joined.dropDuplicates([*batches, "doc_id", *keys])
    return joined.select("doc_id", "path", *facts, "modified_at", "arrived_at", "n_files", *batches)


def doc_id_collisions(files: DataFrame, prefix: str = tx.DEFAULT_PATH_PREFIX) -> DataFrame:
    """Ids that two or more distinct paths collapse onto, one row per (doc_id, path)."""
    per_path = (doc_ids(files, prefix).groupBy("doc_id", "path")
                .agg(F.count(F.lit(1)).alias("n_rows")))
    per_id = per_path.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_paths"))
    return (per_path.join(per_id.filter(F.col("n_paths") >= 2), "doc_id")
            .select("doc_id", "path", "n_paths", "n_rows"))


def late_arrivals(files: DataFrame, min_delay_days: int = 30,
                  prefix: str = tx.DEFAULT_PATH_PREFIX) -> DataFrame:
    """Rows that arrived more than ``min_delay_days`` days after their modification."""
    delay = tx.seconds_between(F.col("arrived_at"), F.col("modified_at"))
    return (files.select("path", "modified_at", "arrived_at")
            .withColumn("delay_seconds", delay)
            .filter(F.col("delay_seconds") > F.lit(float(min_delay_days) * 86400.0))
            .select("path", tx.doc_id_from_path(F.col("path"), prefix).alias("doc_id"),
                    "modified_at", "arrived_at",
                    (F.col("delay_seconds") / F.lit(86400.0)).alias("delay_days")))


def doc_word_counts(current: DataFrame) -> DataFrame:
    """Words of each current document's raw text, as the length filter counts them."""
    return current.select("doc_id", tx.word_count(F.col("text")).alias("n_words"))


def length_filter(word_counts: DataFrame, min_words: int = CLASSIFY_MIN_WORDS,
                  max_words: int = CLASSIFY_MAX_WORDS) -> DataFrame:
    """Keep rows whose ``n_words`` lies within the inclusive bounds."""
    return keep_where(word_counts, F.col("n_words").between(min_words, max_words))


def books_in_band(current: DataFrame, min_words: int = CLASSIFY_MIN_WORDS,
                  max_words: int = CLASSIFY_MAX_WORDS, keep=()) -> DataFrame:
    """Current documents kept by the length filter, with their raw text, n_words and the columns in ``keep``."""
    counted = current.select("doc_id", *keep, "text", tx.word_count(F.col("text")).alias("n_words"))
    return keep_where(counted, F.col("n_words").between(min_words, max_words), beside=["doc_id"])


def normalize_books(docs: DataFrame, keep=()) -> DataFrame:
    """``doc_id, text_norm`` and the columns in ``keep`` for documents with a ``text`` column."""
    return docs.select("doc_id", *keep, tx.normalize(F.col("text")).alias("text_norm"))
