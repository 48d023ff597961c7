"""Segmentation, split and token jobs over the current books in the length band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.functions.rows import keep_where
from textsieve.operators import corpus as corpus_ops
from textsieve.operators import markers as marker_ops
from textsieve.operators import segmentation as seg_ops
from textsieve.operators import split as split_ops
from textsieve.operators import tokens as token_ops
from textsieve.plans import pipeline as pl
from textsieve.session import stored
from textsieve.sources import tables


def annotated_books(spark: SparkSession, data_dir: str, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    files = tables.corpus_files(spark, data_dir)
    return pl.annotated(pl.books(pl.current(files, p), p), p)


def labelled_sections(spark: SparkSession, data_dir: str, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    return pl.sections(annotated_books(spark, data_dir, p))


def book_offsets(spark: SparkSession, data_dir: str, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """(doc_id, n_words, body_start, body_end, reason) of every book in the length band.

    Offsets are found where the files are read; no text is shuffled for them.
    """
    def describe(texts: DataFrame) -> DataFrame:
        keys = [name for name in texts.columns if name != "text"]
        counted = texts.withColumn("n_words", tx.word_count(F.col("text")))
        in_band = keep_where(counted, F.col("n_words").between(p.min_words, p.max_words))
        books = in_band.select(*keys, "n_words", tx.normalize(F.col("text")).alias("text_norm"))
        return seg_ops.with_reason(pl.annotated(books, p)).select(*keys, "n_words", "body_start", "body_end", "reason")

    found = corpus_ops.current_facts(tables.corpus_files(spark, data_dir), describe, p.path_prefix)
    return found.select("doc_id", "n_words", "body_start", "body_end", "reason")


def strip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each book's body starts, after the last marker in the head window."""
    return seg_ops.strip_header(book_offsets(spark, data_dir))


def strip_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each book's body ends, before the first qualifying end marker."""
    return seg_ops.strip_footer(book_offsets(spark, data_dir))


def extract_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's authored body."""
    return seg_ops.extract_body(annotated_books(spark, data_dir))


def extract_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's editors' header and the marker that ended it."""
    return seg_ops.extract_header(annotated_books(spark, data_dir))


def extract_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's footer and where it starts."""
    return seg_ops.extract_footer(annotated_books(spark, data_dir))


def segment_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header (0), novel (1) and footer (2) texts of every segmentable book.

    The run keeps its result below the checkpoint folder: every book in the
    length band, those that could not be cut with the reason.
    """
    return seg_ops.only_sections(stored(seg_ops.sections_and_rejects(annotated_books(spark, data_dir)), "segment_books"))


def segmentation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books the rules cannot cut, with the reason."""
    return book_offsets(spark, data_dir).where("reason is not null").select("doc_id", "reason", "n_words")


def segmentation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented books by header marker and footer kind."""
    return seg_ops.segmentation_profile(annotated_books(spark, data_dir))


def marker_offsets_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far from the start or end of books the marker phrases stand, to set the search windows."""
    files = tables.corpus_files(spark, data_dir)
    kept = corpus_ops.length_filter(corpus_ops.current_word_counts(files, pl.DEFAULT.path_prefix))
    return marker_ops.marker_offsets_profile(pl.books(pl.current(files)), kept.agg(F.count("*")).scalar())


def equal_chunks(spark: SparkSession, data_dir: str, k: int = token_ops.DEFAULT_CHUNKS) -> DataFrame:
    """Each book body cut into k near-equal runs of words."""
    return token_ops.equal_chunks(seg_ops.extract_body(annotated_books(spark, data_dir)), k)


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of each whole normalised book in the length band."""
    files = tables.corpus_files(spark, data_dir)
    return token_ops.doc_term_counts(pl.books(pl.current(files)))


def _segmented_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_offsets(spark, data_dir).where("reason is null").select("doc_id")


def test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each segmented book is in the test set."""
    return split_ops.test_sample(_segmented_ids(spark, data_dir))


def train_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the training books."""
    return split_ops.train_complement(split_ops.test_sample(_segmented_ids(spark, data_dir)))


def select_sections(spark: SparkSession, data_dir: str, side: str = "train") -> DataFrame:
    """Labelled sections of the books on one side of the split."""
    return split_ops.select_sections(labelled_sections(spark, data_dir), side)


def tokenize_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every labelled section, with its position."""
    return token_ops.tokenize_sections(labelled_sections(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of every labelled section."""
    return token_ops.term_counts(token_ops.tokenize_sections(labelled_sections(spark, data_dir)))


def section_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections and tokens per class and side of the split."""
    arrays = token_ops.section_token_arrays(split_ops.with_side(labelled_sections(spark, data_dir)))
    return arrays.groupBy("label", "is_test").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.sum("n_tokens").alias("n_tokens"),
        F.min("n_tokens").alias("min_tokens"),
        F.max("n_tokens").alias("max_tokens"),
        F.sum(F.floor(F.col("n_tokens") / F.lit(10))).cast("long").alias("n_blocks_10"),
    )


def book_report(spark: SparkSession, data_dir: str, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """One line per current document tracing it through the job."""
    files = tables.corpus_files(spark, data_dir)
    cur = pl.current(files, p)
    counted = cur.select("doc_id", "text", tx.word_count(F.col("text")).alias("n_words"))
    in_band_flag = F.col("n_words").between(p.min_words, p.max_words)
    flagged = counted.withColumn("in_band", in_band_flag)
    out_band = keep_where(flagged.select("doc_id", "n_words", "in_band"), ~F.col("in_band"))
    in_band = keep_where(flagged, F.col("in_band"))
    ann = seg_ops.with_reason(pl.annotated(
        in_band.select("doc_id", "n_words", "in_band", tx.normalize(F.col("text")).alias("text_norm")), p))
    t = F.col("text_norm")
    ok = F.col("reason").isNull()

    def n_tokens(section: F.Column) -> F.Column:
        return F.when(ok, F.size(tx.tokens(section, p.min_token_length)).cast("long"))

    traced = ann.select(
        "doc_id", "n_words", "in_band", "reason",
        F.when(ok, tx.is_test_book(F.col("doc_id"), p.test_fraction, p.seed)).alias("is_test"),
        F.when(ok, F.col("header_marker")).alias("header_marker"),
        n_tokens(F.substring(t, 1, F.col("header_end"))).alias("tokens_header"),
        n_tokens(F.substring(t, F.col("body_start") + 1, F.col("body_end") - F.col("body_start"))).alias("tokens_body"),
        n_tokens(F.substring(t, F.col("footer_start") + 1, F.length(t))).alias("tokens_footer"),
    )
    return traced.unionByName(out_band, allowMissingColumns=True).select(
        "doc_id", "n_words", "in_band", "reason", "is_test", "header_marker",
        "tokens_header", "tokens_body", "tokens_footer")
