"""Phrases that recur in the headers or footers of many books, as candidates for marker phrases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.functions.rows import explode_rows
from textsieve.operators.segmentation import FOOTER, HEADER, NOVEL

PHRASE_WORDS = 5
# A phrase is frequent in this many books at least, and in one of so many.
MIN_BOOKS = 2
ONE_BOOK_IN = 20


def section_phrases(sections: DataFrame, words: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, label, phrases): every run of ``words`` words of each section, repeats included.

    Words are the non-empty parts of the text between spaces.
    """
    split = sections.select("doc_id", "label", F.filter(F.split("text", " "), lambda w: w != "").alias("w"))
    last = F.size("w") - words + 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice("w", i, words), " "))
    return split.select("doc_id", "label", F.when(last > 0, runs).alias("phrases"))


def enough_books(count: Column, n_books: Column) -> Column:
    return (count >= MIN_BOOKS) & (count * ONE_BOOK_IN >= n_books)


def boilerplate_phrases(sections: DataFrame, n_books: Column) -> DataFrame:
    """(phrase, n_header_books, n_footer_books) of the phrases that enough headers or enough footers contain.

    There are few of them whatever the archive's size: a header and a footer
    end inside bounded windows, and each frequent phrase takes up one place in
    a twentieth of the books.
    """
    found = section_phrases(sections.filter(F.col("label") != NOVEL))
    once = explode_rows(found, ["label"], F.explode_outer(F.array_distinct("phrases")), ["phrase"])
    counted = once.groupBy("phrase").agg(*[F.count_if(F.col("label") == label).alias(name) for label, name in
                                           ((HEADER, "n_header_books"), (FOOTER, "n_footer_books"))])
    return counted.filter(enough_books(F.greatest("n_header_books", "n_footer_books"), n_books))


def marker_candidates(sections: DataFrame, n_books: Column) -> DataFrame:
    """The frequent phrases of headers and footers, with the number of novels that contain them.

    Novels are searched for those phrases alone, where they are read: the
    frequent phrases, bounded as stated above, go to every task, and no other
    phrase of a novel is shuffled.
    """
    frequent = boilerplate_phrases(sections, n_books)
    in_novels = explode_rows(section_phrases(sections.filter(F.col("label") == NOVEL)), ["doc_id"], F.explode_outer("phrases"), ["phrase"])
    known = in_novels.join(F.broadcast(frequent.select("phrase")), "phrase", "left_semi").distinct()
    novels = known.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
    return frequent.join(novels, "phrase", "left").select(
        "phrase", "n_header_books", F.coalesce("n", F.lit(0)).cast("long").alias("n_novel_books"), "n_footer_books")
