"""What editors changed from one edition of a file to the next."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.functions.alignment import changed_places
from textsieve.session import stored
from textsieve.sources import tables

CHANGES = "array<struct<old_start: int, old_words: string, new_words: string>>"


def numbered_versions(files: DataFrame, prefix: str = tx.DEFAULT_PATH_PREFIX) -> DataFrame:
    """(doc_id, version, digest, previous) of every distinct file row, from the least preferred version of a document to its current one.

    Only digests of the texts take part.  Rows that differ in nothing but
    their text are ordered by it; for that alone those few texts are compared.
    """
    keys = ["path", "modified_at", "arrived_at"]
    rows = files.select(*keys, "size_bytes", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), "text")
    distinct = stored(rows.drop("text").distinct(), "file-versions")
    tied = distinct.groupBy(*keys).agg(F.count_distinct("digest").alias("n")).filter("n > 1")
    texts = rows.join(tied, keys, "left_semi").select(*keys, "digest", "text").distinct()
    places = texts.select(*keys, "digest", F.row_number().over(Window.partitionBy(*keys).orderBy("text")).alias("place"))
    named = distinct.join(places, [*keys, "digest"], "left").withColumn("doc_id", tx.doc_id_from_path(F.col("path"), prefix))
    document = Window.partitionBy("doc_id").orderBy("modified_at", "arrived_at", F.desc("path"), "place", "size_bytes")
    return named.select("doc_id", (F.row_number().over(document) - 1).alias("version"), "digest", F.lag("digest").over(document).alias("previous"))


def word_changes(old: pd.Series, new: pd.Series) -> pd.Series:
    """Changed places of pairs of normalised texts, words joined by spaces."""
    def compare(before: str, after: str) -> list[dict]:
        places = changed_places(*([word for word in text.split(" ") if word] for text in (before, after)))
        return [{"old_start": start, "old_words": " ".join(removed), "new_words": " ".join(inserted)} for start, removed, inserted in places]

    return pd.Series([compare(*pair) for pair in zip(old, new)], dtype=object)


def edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that each version of a file removed and inserted, place by place."""
    files = tables.corpus_files(spark, data_dir)
    revised = stored(numbered_versions(files).filter("digest <> previous"), "revised-versions")
    wanted = revised.select(F.explode(F.array("digest", "previous")).alias("digest")).distinct()
    texts = files.select(F.sha2(F.col("text").cast("binary"), 256).alias("digest"), "text").join(wanted, "digest", "left_semi").dropDuplicates(["digest"])
    texts = stored(texts.select("digest", tx.normalize(F.col("text")).alias("text")), "compared-texts")
    old, new = (texts.select(F.col("digest").alias(key), F.col("text").alias(name)) for key, name in (("previous", "old"), ("digest", "new")))
    compared = revised.join(old, "previous").join(new, "digest").select("doc_id", "version", F.pandas_udf(word_changes, CHANGES)("old", "new").alias("changes"))
    return compared.select("doc_id", "version", F.inline("changes"))
