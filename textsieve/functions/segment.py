"""Column expressions that cut a normalised book into header, body and footer.

All offsets count characters (code points) from 0 in the normalised text.
Only a bounded head or tail window is searched, so the cost per book does not
grow with the book's length beyond one pass over each window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boilerplate markers that end the editors' header, in priority order (1 to 7).
# They are plain substrings and may match inside words.
HEADER_MARKERS = [
    "online distributed proofreading team",
    "distributed proofreaders",
    "produced by",
    "project gutenberg",
    "ebook",
    "etext",
    "text file",
]
# This marker ends a header only when the text starts with it.
START_ONLY_MARKER = "project gutenberg"
# The archive's name, which the end-of-book marker and the bare footer share.
ARCHIVE_NAME = "project gutenberg"
# End-of-book marker: 'end', 1 to 10 characters, then the archive's name.
END_MARKER = "end.{1,10}project gutenberg"
END_MARKER_MAX_LENGTH = 3 + 10 + len(ARCHIVE_NAME)

DEFAULT_HEAD_WINDOW = 40_000
DEFAULT_TAIL_WINDOW = 20_000


def last_marker_end(text: Column, marker: str, head_window: int) -> Column:
    """End offset of the last occurrence of ``marker`` starting at offset <= head_window, else 0.

    The occurrences that start inside the window are exactly those lying in
    the first ``head_window + len(marker)`` characters; the last of them is the
    first occurrence of the reversed marker in the reversed prefix.
    """
    prefix = F.substring(text, 1, head_window + len(marker))
    pos = F.instr(F.reverse(prefix), marker[::-1])
    return F.when(pos > 0, F.length(prefix) - pos + 1).otherwise(F.lit(0))


def body_start(text: Column, head_window: int = DEFAULT_HEAD_WINDOW,
               markers: list[str] | None = None) -> Column:
    """Offset just after the marker occurrence with the greatest start inside the head window.

    No marker contains another, so the greatest end offset belongs to the
    greatest start.  Null when no marker occurs in the window.
    """
    ends = [last_marker_end(text, m, head_window) for m in (markers or HEADER_MARKERS)]
    return F.nullif(F.greatest(*ends), F.lit(0))


def _header_candidates(text: Column, head_window: int, markers: list[str]):
    for marker in markers:
        if marker == START_ONLY_MARKER:
            end = F.when(text.startswith(marker), F.lit(len(marker)))
        else:
            end = F.nullif(last_marker_end(text, marker, head_window), F.lit(0))
        yield marker, end


def _tail_match(text: Column, pattern: str, tail_window: int) -> Column:
    """Leftmost match of ``pattern`` followed by at most ``tail_window`` characters to the end."""
    tail = F.substring(text, -(tail_window + END_MARKER_MAX_LENGTH), tail_window + END_MARKER_MAX_LENGTH)
    # substring with a negative start longer than the text returns only part
    # of it, so short texts are searched whole.
    tail = F.when(F.length(text) <= tail_window + END_MARKER_MAX_LENGTH, text).otherwise(tail)
    return F.regexp_extract(tail, "(?s)(?:%s).{0,%d}\\z" % (pattern, tail_window), 0)


def body_end(text: Column, start: Column, tail_window: int = DEFAULT_TAIL_WINDOW) -> Column:
    """Offset where the body stops: before the first qualifying end marker after ``start``.

    ``start`` is the body start; the end marker must lie wholly after it.
    Without a qualifying marker the body runs to the end of the text.
    """
    rest = F.substring(text, start + 1, F.length(text))
    found = _tail_match(rest, END_MARKER, tail_window)
    return F.when(start.isNull(), F.lit(None).cast("int")).otherwise(
        (start + F.length(rest) - F.length(found)).cast("int"))


def footer_match(text: Column, tail_window: int = DEFAULT_TAIL_WINDOW) -> Column:
    """From the first qualifying end marker or bare archive name to the end, '' when none."""
    return _tail_match(text, "(?:end.{1,10})?" + ARCHIVE_NAME, tail_window)


def cut(text: Column, start: Column, stop: Column | None = None) -> Column:
    """Characters from offset ``start`` up to, not including, ``stop`` (to the end when None)."""
    if stop is None:
        return F.substring(text, start + 1, F.length(text))
    return F.substring(text, start + 1, stop - start)
