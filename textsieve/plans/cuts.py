"""Jobs that find the authored text of books by the word model, and score it against borders set by hand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.functions.rows import keep_where
from textsieve.operators import corpus as corpus_ops
from textsieve.operators import cuts as cut_ops
from textsieve.operators import model as model_ops
from textsieve.operators import segmentation as seg_ops
from textsieve.plans import pipeline as pl
from textsieve.plans.sections import labelled_sections
from textsieve.session import stored
from textsieve.sources import tables

METHODS = ("markers", "model")


def model_cuts(books: DataFrame, model: DataFrame, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """The two best cuts of every book (doc_id, text_norm) by a trained word model."""
    scored = model_ops.score_tokens(cut_ops.whole_book_arrays(books, p.min_token_length), model_ops.model_by_term(model, p.classes),
                                    model_ops.unseen_scores(p.unseen_prob, p.classes), p.classes, keys=("doc_id",))
    return cut_ops.best_cuts(scored)


def cut_books_by_model(spark: SparkSession, data_dir: str, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """Authored text of every book in the length band, including those that the marker phrases cannot cut."""
    books = pl.books(pl.current(tables.corpus_files(spark, data_dir), p), p)
    model = pl.model(labelled_sections(spark, data_dir, p), p)
    return cut_ops.cut_bodies(books, model_cuts(books, model, p), p.min_token_length)


def labelled_books(labels: DataFrame, current: DataFrame, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """(doc_id, text_norm, true_start, true_end) of every labelling of a current book in the length band.

    The borders count characters of the raw text; they are carried over to the
    normalised text as the lengths of what stands before them, normalised.
    Repeated labels count once; labels given up, or of other versions, not at all.
    """
    usable = labels.distinct().where("header_end between 0 and footer_start").select("path", "modified_at", "header_end", "footer_start")
    found = current.select("doc_id", "path", "modified_at", "text").join(usable, ["path", "modified_at"])
    checked = found.withColumn("n_words", tx.word_count(F.col("text")))
    fits = F.col("n_words").between(p.min_words, p.max_words) & (F.col("footer_start") <= F.length("text"))
    kept = keep_where(checked, fits, ["doc_id", "text", "header_end", "footer_start"])

    def carried(border: str) -> Column:
        return F.length(tx.normalize(F.substring(F.col("text"), F.lit(1), F.col(border).cast("int"))))

    return kept.select("doc_id", tx.normalize(F.col("text")).alias("text_norm"), carried("header_end").alias("true_start"), carried("footer_start").alias("true_end"))


def border_overlaps(rows: DataFrame, assigned: dict[str, list[tuple[Column, Column]]]) -> DataFrame:
    """Per method and class: characters that belong to it, that were assigned to it, and that are both.

    ``rows`` has true_start, true_end and length; ``assigned`` gives each
    method's range for every class, with null for a book that it left uncut.
    """
    borders = [F.lit(0), F.col("true_start"), F.col("true_end"), F.col("length")]

    def size(start: Column, end: Column) -> Column:
        return F.coalesce(F.greatest(end - start, F.lit(0)), F.lit(0)).cast("long")

    cells = [F.struct(F.lit(method).alias("method"), F.lit(label).alias("label"), size(borders[label], borders[label + 1]).alias("true_chars"),
                      size(start, end).alias("assigned_chars"),
                      # greatest() and least() skip nulls, so a missing range is asked for first.
                      F.when(start.isNotNull(), size(F.greatest(start, borders[label]), F.least(end, borders[label + 1]))).otherwise(F.lit(0)).alias("correct_chars"))
             for method, ranges in assigned.items() for label, (start, end) in enumerate(ranges)]
    names = ["true_chars", "assigned_chars", "correct_chars"]
    summed = rows.select(F.inline(F.array(*cells))).groupBy("method", "label").agg(*[F.sum(name).alias(name) for name in names])
    grid = rows.sparkSession.createDataFrame([(method, label) for method in assigned for label in seg_ops.CLASS_LABELS], "method string, label int")
    filled = grid.join(summed, ["method", "label"], "left").select("method", "label", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names])
    share = {"recall": "true_chars", "precision": "assigned_chars"}
    return filled.select("*", *[F.try_divide(F.col("correct_chars").cast("double"), F.col(of)).alias(name) for name, of in share.items()])


def score_book_cuts(spark: SparkSession, data_dir: str, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """How well the marker phrases and the word model find the borders that people set by hand."""
    current = pl.current(tables.corpus_files(spark, data_dir), p)
    labelled = pl.annotated(labelled_books(tables.border_labels(spark, data_dir), current, p), p)
    cut_by_markers = seg_ops.with_reason(labelled).select(
        "doc_id", "true_start", "true_end", F.length("text_norm").alias("length"), F.col("reason").isNull().alias("cut"), "header_end", "body_start", "body_end", "footer_start")
    by_model = cut_books_by_model(spark, data_dir, p).select("doc_id", F.col("body_start").alias("novel_start"), F.col("body_end").alias("novel_end"))
    rows = stored(cut_by_markers.join(by_model, "doc_id"), "labelled-books")

    def if_cut(offset: Column) -> Column:
        return F.when(F.col("cut"), offset)

    markers = [(if_cut(F.lit(0)), F.col("header_end")), (if_cut(F.col("body_start")), F.col("body_end")), (if_cut(F.col("footer_start")), F.col("length"))]
    model = [(F.lit(0), F.col("novel_start")), (F.col("novel_start"), F.col("novel_end")), (F.col("novel_end"), F.col("length"))]
    return border_overlaps(rows, dict(zip(METHODS, (markers, model))))
