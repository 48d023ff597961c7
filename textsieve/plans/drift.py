"""How the archive's vocabulary grows over time, to tell when the word model needs training anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.functions.rows import explode_rows
from textsieve.operators import tokens as token_ops
from textsieve.operators.segmentation import HEADER
from textsieve.plans import pipeline as pl
from textsieve.sources import tables

# Stands for the book itself among its header's terms; no token is empty.
BOOK = ""


def vocabulary_drift(sections: DataFrame, min_length: int = tx.MIN_TOKEN_LENGTH) -> DataFrame:
    """Per month: books, terms and tokens, and those of terms that no earlier month has.

    ``sections`` has doc_id, label, text and month.  One aggregate counts every
    term of every month; after it a term has a row for each month, however
    common it is.
    """
    arrays = token_ops.section_token_arrays(sections.select("month", "label", "text"), min_length)
    terms = F.when(F.col("label") == HEADER, F.concat(F.array(F.lit(BOOK)), "toks")).otherwise(F.col("toks"))
    counts = explode_rows(arrays, ["month"], F.explode_outer(terms), ["term"]).groupBy("month", "term").agg(F.count(F.lit(1)).alias("cnt"))
    dated = counts.withColumn("first_month", F.min("month").over(Window.partitionBy("term")))
    is_term, is_new = F.col("term") != BOOK, (F.col("term") != BOOK) & (F.col("month") == F.col("first_month"))

    def total(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("cnt"))), F.lit(0)).cast("long")

    found = dated.groupBy("month").agg(total(F.col("term") == BOOK).alias("n_books"), F.count_if(is_term).alias("n_terms"), F.count_if(is_new).alias("n_new_terms"),
                                       total(is_term).alias("n_tokens"), total(is_new).alias("n_new_tokens"))
    return found.select("month", "n_books", "n_terms", "n_new_terms", F.try_divide(F.col("n_new_terms").cast("double"), "n_terms").alias("new_term_share"),
                        "n_tokens", "n_new_tokens", F.try_divide(F.col("n_new_tokens").cast("double"), "n_tokens").alias("new_token_share"))


def corpus_vocabulary_drift(spark: SparkSession, data_dir: str, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """Per arrival month of the training books, the share of terms that earlier months lack."""
    current = pl.current(tables.corpus_files(spark, data_dir), p)
    sections = pl.sections(pl.annotated(pl.books(current, p, keep=("arrived_at",)), p), keep=("arrived_at",))
    return vocabulary_drift(pl.side(sections, "train", p).withColumn("month", tx.utc_month(F.col("arrived_at"))), p.min_token_length)
