"""Cut normalised books into the three labelled sections.

``annotate_books`` computes every offset in one projection over the bounded
head and tail windows; the other operators select from it.  A book that the
rules cannot cut is kept with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions import segment as sg
from textsieve.functions.rows import explode_rows, keep_where

HEADER, NOVEL, FOOTER = 0, 1, 2
CLASS_LABELS = (HEADER, NOVEL, FOOTER)
CLASS_NAMES = {HEADER: "header", NOVEL: "novel", FOOTER: "footer"}


def annotate_books(books: DataFrame, head_window: int = sg.DEFAULT_HEAD_WINDOW,
                   tail_window: int = sg.DEFAULT_TAIL_WINDOW,
                   markers: list[str] | None = None) -> DataFrame:
    """Add body_start, body_end, header_end, header_marker, footer_start and footer_kind.

    ``books`` has ``doc_id`` and ``text_norm``.  Offsets are code points from 0.
    The window searches run once each, in a first projection; every offset
    is then derived from those columns.
    """
    markers = markers or sg.HEADER_MARKERS
    t = F.col("text_norm")
    ends = []
    for i, m in enumerate(markers):
        if m == sg.START_ONLY_MARKER:
            # The marker counts anywhere in the window for the body start,
            # but ends a header only at offset 0.
            ends.append(sg.last_marker_end(t, m, head_window).alias(f"_e{i}"))
            ends.append(t.startswith(m).alias(f"_s{i}"))
        else:
            ends.append(sg.last_marker_end(t, m, head_window).alias(f"_e{i}"))
    found = books.select("*", *ends, sg.footer_match(t, tail_window).alias("_hit"))

    e = [F.col(f"_e{i}") for i in range(len(markers))]
    header_cands = []
    for i, m in enumerate(markers):
        if m == sg.START_ONLY_MARKER:
            header_cands.append((m, F.when(F.col(f"_s{i}"), F.lit(len(m)))))
        else:
            header_cands.append((m, F.nullif(e[i], F.lit(0))))
    marker_name = F.lit(None).cast("string")
    for m, end in reversed(header_cands):
        marker_name = F.when(end.isNotNull(), F.lit(m)).otherwise(marker_name)
    hit = F.col("_hit")
    base = [c for c in books.columns]
    derived = found.select(
        *base,
        F.nullif(F.greatest(*e), F.lit(0)).cast("int").alias("body_start"),
        F.coalesce(*[end for _, end in header_cands]).cast("int").alias("header_end"),
        marker_name.alias("header_marker"),
        F.when(F.length(hit) > 0, F.length(t) - F.length(hit))
         .otherwise(F.length(t) - 1).cast("int").alias("footer_start"),
        (F.when(F.length(hit) == 0, F.lit("last_char"))
         .when(hit.startswith("end"), F.lit("end_marker"))
         .otherwise(F.lit("bare"))).alias("footer_kind"),
    )
    return derived.withColumn("body_end", sg.body_end(t, F.col("body_start"), tail_window))


def _body_col() -> F.Column:
    return sg.cut(F.col("text_norm"), F.col("body_start"), F.col("body_end"))


def reject_reason() -> F.Column:
    """'no_header', else 'empty_body', else null, for an annotated book."""
    return (F.when(F.col("header_end").isNull(), F.lit("no_header"))
            .when(F.col("body_start").isNull() | (F.col("body_end") <= F.col("body_start")),
                  F.lit("empty_body")))


def strip_header(annotated: DataFrame) -> DataFrame:
    return annotated.select("doc_id", F.col("body_start").cast("int").alias("body_start"))


def strip_footer(annotated: DataFrame) -> DataFrame:
    rows = annotated.select("doc_id", "body_start", F.col("body_end").cast("int").alias("body_end"))
    return keep_where(rows, F.col("body_start").isNotNull(), ["doc_id", "body_end"])


def extract_body(annotated: DataFrame) -> DataFrame:
    rows = annotated.select("doc_id", "body_start", "body_end", _body_col().alias("body"))
    ok = F.col("body_start").isNotNull() & (F.col("body_end") > F.col("body_start"))
    return keep_where(rows, ok, ["doc_id", "body"])


def extract_header(annotated: DataFrame) -> DataFrame:
    rows = annotated.select("doc_id", "header_end", "header_marker",
                            F.substring(F.col("text_norm"), 1, F.col("header_end")).alias("header"))
    return keep_where(rows, F.col("header_end").isNotNull(), ["doc_id", "header", "header_marker"])


def extract_footer(annotated: DataFrame) -> DataFrame:
    rows = annotated.select("doc_id", "footer_start", F.length("text_norm").alias("_len"),
                            sg.cut(F.col("text_norm"), F.col("footer_start")).alias("footer"))
    return keep_where(rows, F.col("_len") > 0, ["doc_id", "footer_start", "footer"])


def with_reason(annotated: DataFrame) -> DataFrame:
    return annotated.withColumn("reason", reject_reason())


def sections_and_rejects(annotated: DataFrame, keep=()) -> DataFrame:
    """(doc_id, label, text, reason) and the columns in ``keep``, for every book.

    A segmentable book has three rows: header 0, body 1, footer 2.  A rejected
    one has a single row with its reason instead of a label and a text.
    """
    t = F.col("text_norm")
    none = F.lit(None).cast("string")
    parts = [F.struct(F.lit(label).alias("label"), text.alias("text"), none.alias("reason")) for label, text in
             ((HEADER, F.substring(t, 1, F.col("header_end"))), (NOVEL, _body_col()), (FOOTER, sg.cut(t, F.col("footer_start"))))]
    reject = F.struct(F.lit(None).cast("int").alias("label"), none.alias("text"), F.col("reason").alias("reason"))
    rows = F.when(F.col("reason").isNull(), F.array(*parts)).otherwise(F.array(reject))
    return explode_rows(with_reason(annotated), ["doc_id", *keep], F.explode_outer(rows), ["s"]).select("doc_id", *keep, "s.*")


def segment_sections(annotated: DataFrame, keep=()) -> DataFrame:
    """The labelled sections (doc_id, label, text) of the segmentable books, with the columns in ``keep``."""
    return only_sections(sections_and_rejects(annotated, keep))


def only_sections(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("label").isNotNull()).drop("reason")


def only_rejects(rows: DataFrame) -> DataFrame:
    """(doc_id, reason) of the books that the rules cannot cut."""
    return rows.filter(F.col("label").isNull()).select("doc_id", "reason")


def segmentation_profile(annotated: DataFrame) -> DataFrame:
    """Segmented books by header marker and footer kind, with overlaps and gaps."""
    rows = with_reason(annotated).select("reason", "header_marker", "footer_kind", "footer_start",
                                         "body_start", "body_end", "header_end")
    ok = keep_where(rows, F.col("reason").isNull())
    return ok.groupBy("header_marker", "footer_kind").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count_if(F.col("footer_start") < F.col("body_end")).alias("n_overlap"),
        F.count_if(F.col("header_end") < F.col("body_start")).alias("n_gap"),
    )
