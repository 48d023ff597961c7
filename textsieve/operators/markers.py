"""Where marker phrases stand in books, to choose the head and tail windows from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions import segment as sg
from textsieve.functions.rows import explode_rows

END = "end"
STEP = 1_000


def _gaps(text: Column, marker: str) -> Column:
    """For each occurrence of ``marker``: the characters since the one before, and whether 'end' leads to it."""
    pieces = F.split(text, marker)
    before = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    return F.transform(before, lambda gap, i: F.struct(
        F.lit(marker).alias("marker"), i.alias("place"), F.length(gap).alias("gap"), gap.rlike(r"(?s)end.{1,10}\z").alias("ends")))


def marker_distances(books: DataFrame) -> DataFrame:
    """(doc_id, marker, distance) of every occurrence in whole texts.

    A header marker's distance is its start offset; that of an end marker is
    the number of characters that follow it.  Null texts have none.
    """
    found = explode_rows(books, ["doc_id", F.length("text_norm").alias("length")],
                         F.explode_outer(F.flatten(F.array(*[_gaps(F.col("text_norm"), m) for m in sg.HEADER_MARKERS]))), ["hit"])
    hits = found.select("doc_id", "length", "hit.*")
    so_far = F.sum("gap").over(Window.partitionBy("doc_id", "marker").orderBy("place"))
    placed = hits.withColumn("start", so_far + F.col("place") * F.length("marker"))
    ending = (F.col("marker") == sg.ARCHIVE_NAME) & F.col("ends")
    distances = F.array_compact(F.array(
        F.struct("marker", F.col("start").alias("distance")),
        F.when(ending, F.struct(F.lit(END).alias("marker"), (F.col("length") - F.col("start") - len(sg.ARCHIVE_NAME)).alias("distance")))))
    return placed.select("doc_id", F.inline(distances))


def marker_offsets_profile(books: DataFrame, n_books: Column) -> DataFrame:
    """Occurrences and books for each marker and distance, rounded up to thousands.

    ``n_books_within`` counts the books that have the marker at that distance
    or nearer, and ``share_within`` is their share of ``n_books``.
    """
    window = (F.ceil(F.col("distance") / STEP) * STEP).cast("long").alias("window")
    per_book = marker_distances(books).select("doc_id", "marker", window).groupBy("marker", "doc_id", "window").agg(F.count("*").alias("n"))
    nearest = F.min("window").over(Window.partitionBy("marker", "doc_id"))
    rows = (per_book.withColumn("nearest", nearest).groupBy("marker", "window")
            .agg(F.sum("n").alias("n_occurrences"), F.count("*").alias("n_books"), F.count_if(F.col("window") == F.col("nearest")).alias("new")))
    within = F.sum("new").over(Window.partitionBy("marker").orderBy("window"))
    return (rows.withColumn("n_books_within", within).drop("new")
            .withColumn("share_within", F.col("n_books_within") / n_books))
