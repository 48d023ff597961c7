"""Column expressions for paths, word counts, normalising and tokens.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder prefix of the archive's files; it is removed from paths to form ids.
DEFAULT_PATH_PREFIX = "hdfs://namenode.corpus.example:8020/archive/books/"

# ASCII word characters: Java's default \w, which it looks up in a table, unlike the ranges of a class.
WORD_RUN = r"\w+"
NON_WORD_START = r"\A[^A-Za-z0-9_]+[A-Za-z0-9_]"

# ASCII whitespace (tab to carriage return, space) and ASCII punctuation other
# than the apostrophe: the separators that normalising collapses to one space.
# Java tests single characters of a class by one table, ranges one after another.
SEPARATOR_CODES = [*range(0x09, 0x0e), *range(0x20, 0x27), *range(0x28, 0x30), *range(0x3a, 0x41), *range(0x5b, 0x61), *range(0x7b, 0x7f)]
SEPARATORS = "[" + "".join(rf"\x{code:02x}" for code in SEPARATOR_CODES) + "]+"

# A classifier token is a maximal run of ASCII word characters of at least
# this many characters.
MIN_TOKEN_LENGTH = 5


def doc_id_from_path(path: Column, prefix: str = DEFAULT_PATH_PREFIX) -> Column:
    """Lower-case the path, then delete every occurrence of the prefix and of '.txt'."""
    lowered = F.lower(path)
    no_prefix = F.replace(lowered, F.lit(prefix.lower()), F.lit(""))
    return F.replace(no_prefix, F.lit(".txt"), F.lit(""))


def word_count(text: Column) -> Column:
    """Words as counted by splitting on runs of non-word characters.

    The count is the number of word-character runs, plus one when the text
    starts with a non-word character and holds at least one word (the empty
    leading piece of the split).  The empty text counts one; a non-empty
    text without word characters counts zero.
    """
    runs = F.regexp_count(text, F.lit(WORD_RUN)).cast("long")
    leading = F.when(text.rlike(NON_WORD_START), F.lit(1)).otherwise(F.lit(0))
    return F.when(F.length(text) == 0, F.lit(1).cast("long")).otherwise(runs + leading)


def normalize(text: Column) -> Column:
    """Lower-case and collapse every run of separators into one space (nothing is trimmed)."""
    return F.regexp_replace(F.lower(text), SEPARATORS, " ")


def token_pattern(min_length: int = MIN_TOKEN_LENGTH) -> str:
    return r"\w{%d,}" % min_length


def tokens(text: Column, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """The classifier's tokens of ``text``, in order, as an array."""
    return F.regexp_extract_all(text, F.lit(token_pattern(min_length)), 0)


def words(text: Column) -> Column:
    """All word-character runs of ``text``, of any length, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_RUN), 0)


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def is_test_book(doc_id: Column, fraction: float = 0.3, seed: int = 123) -> Column:
    """Seeded hash split of books.

    A book is in the test set when the first 8 hex digits of
    md5('<seed>:<doc_id>'), read as an unsigned 32-bit integer, are below
    ``fraction * 2**32``.  The choice depends only on the id, never on file
    order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), doc_id))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return head < F.lit(float(fraction) * 4294967296.0)
