"""Jobs that learn about the editors' boilerplate from phrases that many books share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators import phrases as phrase_ops
from textsieve.operators.segmentation import HEADER
from textsieve.plans.sections import labelled_sections
from textsieve.session import stored


def find_marker_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases that recur in many books' headers or footers, and how often novels use them too."""
    sections = stored(labelled_sections(spark, data_dir), "labelled-sections")
    n_books = sections.agg(F.count_if(F.col("label") == HEADER)).scalar()
    return phrase_ops.marker_candidates(sections, n_books)
