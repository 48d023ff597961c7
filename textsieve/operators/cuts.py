"""Cut whole books into header, novel and footer with the word model instead of marker phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.functions.segment import cut

# Scores closer to the best than this are as good.
TOLERANCE = 1e-6
# Stands before a book's first token; no training text has it, so it favours no class.
BOOK_START = ""


def whole_book_arrays(books: DataFrame, min_length: int = tx.MIN_TOKEN_LENGTH) -> DataFrame:
    """(doc_id, toks, n_tokens) of whole books, each with ``BOOK_START`` before its tokens."""
    toks = F.concat(F.array(F.lit(BOOK_START)), tx.tokens(F.col("text_norm"), min_length))
    return books.select("doc_id", toks.alias("toks")).withColumn("n_tokens", F.size("toks").cast("long"))


def best_cuts(scored: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(doc_id, header_tokens, body_tokens): how many tokens stand before each of the two best cuts.

    ``scored`` has the tokens of whole books, ``BOOK_START`` included, with
    ``lp_0``, ``lp_1`` and ``lp_2``.  Moving the first cut over a token changes
    the score by its header less its novel score, moving the second by its
    novel less its footer score.  A task holds the numbers of one book at a time.
    """
    moves = scored.select("doc_id", "pos", (F.col("lp_0") - F.col("lp_1")).alias("first"), (F.col("lp_1") - F.col("lp_2")).alias("second"))

    def cut_book(key: tuple[pa.Scalar, ...], tokens: pa.Table) -> pa.Table:
        order = np.argsort(tokens["pos"].to_numpy())
        header, body = best_pair(*(tokens[name].to_numpy()[order] for name in ("first", "second")), tolerance)
        return pa.table({"doc_id": [key[0].as_py()], "header_tokens": pa.array([header], pa.int32()), "body_tokens": pa.array([body], pa.int32())})

    return moves.groupBy("doc_id").applyInArrow(cut_book, "doc_id string, header_tokens int, body_tokens int")


def best_pair(first: np.ndarray, second: np.ndarray, tolerance: float) -> tuple[int, int]:
    """The places of the two best cuts, given what moving each of them over every token of a book adds to the score.

    With running sums of both, the best pair follows from the best first cut
    up to each place and the best second cut from it on, in time that grows
    with the book's length.  Of equally good pairs the first has the shortest
    header, then the longest novel.
    """
    first, second = np.cumsum(first), np.cumsum(second)
    enough = np.max(np.maximum.accumulate(first) + second) - tolerance
    best_second = np.maximum.accumulate(second[::-1])[::-1]
    header = int(np.argmax(first + best_second >= enough))
    return header, header + int(np.flatnonzero(first[header] + second[header:] >= enough)[-1])


def _length_of_first(parts: str, n: Column) -> Column:
    return F.aggregate(F.slice(F.col(parts), F.lit(1), n), F.lit(0), lambda total, size: total + size)


def cut_bodies(books: DataFrame, cuts: DataFrame, min_length: int = tx.MIN_TOKEN_LENGTH) -> DataFrame:
    """(doc_id, body_start, body_end, body): offsets of the authored text in ``text_norm``, and that text."""
    pattern = F.lit(tx.token_pattern(min_length))
    sizes = [F.transform(parts, F.length).alias(name) for name, parts in
             (("gaps", F.split("text_norm", tx.token_pattern(min_length))), ("words", F.regexp_extract_all("text_norm", pattern, 0)))]
    found = books.join(cuts, "doc_id").select("doc_id", "text_norm", "header_tokens", "body_tokens", *sizes)
    i, j = F.col("header_tokens"), F.col("body_tokens")
    # The gap before the first token is the first one, so i gaps and i tokens end with token i.
    start = _length_of_first("gaps", i) + _length_of_first("words", i)
    end = _length_of_first("gaps", j + 1) + _length_of_first("words", j)
    offsets = found.select("doc_id", "text_norm", start.cast("int").alias("body_start"), end.cast("int").alias("body_end"))
    return offsets.select("doc_id", "body_start", "body_end", cut(F.col("text_norm"), F.col("body_start"), F.col("body_end")).alias("body"))
