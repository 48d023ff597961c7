"""Train/test split of whole books by a seeded hash of the id.

The split is a column, not a join: every section of a book carries the same
``is_test`` value, computed from the id alone, so selecting one side is a
filter that Catalyst pushes next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions.text import is_test_book

TEST_FRACTION = 0.3
SPLIT_SEED = 123


def test_sample(book_ids: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """``doc_id, is_test`` for every book id (ids are unique, one row per book)."""
    return book_ids.select("doc_id", is_test_book(F.col("doc_id"), fraction, seed).alias("is_test"))


def train_complement(sample: DataFrame) -> DataFrame:
    """Ids of the books not chosen for test."""
    return sample.filter(~F.col("is_test")).select("doc_id")


def with_side(sections: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    return sections.withColumn("is_test", is_test_book(F.col("doc_id"), fraction, seed))


def select_sections(sections: DataFrame, side: str, fraction: float = TEST_FRACTION,
                    seed: int = SPLIT_SEED) -> DataFrame:
    """Sections whose book is on ``side`` ('train' or 'test'), each once."""
    if side not in ("train", "test"):
        raise ValueError("side must be 'train' or 'test'")
    chosen = is_test_book(F.col("doc_id"), fraction, seed)
    return sections.filter(chosen if side == "test" else ~chosen)
