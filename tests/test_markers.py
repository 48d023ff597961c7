"""Marker distances against a plain search of each whole text."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from textsieve.functions.segment import HEADER_MARKERS
from textsieve.operators.markers import marker_offsets_profile


def profile_by_search(books):
    seen = defaultdict(list)
    for doc_id, text in books:
        for marker in HEADER_MARKERS:
            for hit in re.finditer(marker, text or ""):
                seen[marker].append((-(-hit.start() // 1000) * 1000, doc_id))
                if marker == "project gutenberg" and re.search(r"end.{1,10}\Z", text[:hit.start()], re.S):
                    seen["end"].append((-(-(len(text) - hit.end()) // 1000) * 1000, doc_id))
    return {(m, w): (sum(v == w for v, _ in hits), len({d for v, d in hits if v == w}), len({d for v, d in hits if v <= w}),
                     len({d for v, d in hits if v <= w}) / len(books))
            for m, hits in seen.items() for w, _ in hits}


def test_profile(spark):
    books = [("a", "project gutenberg ebook " + "x" * 2500 + " end end of the project gutenberg ebook" + "y" * 1000),
             ("b", "produced by é\U0001f600 produced by" + "z" * 70_000 + "end project gutenberg end project gutenberg"),
             ("c", "no marker"), ("d", ""), ("e", None), ("f", "x" * 1000 + "etext" + "endproject gutenberg")]
    table = spark.createDataFrame(books, "doc_id string, text_norm string")
    rows = marker_offsets_profile(table, F.lit(len(books))).collect()
    assert {(r.marker, r.window): (r.n_occurrences, r.n_books, r.n_books_within, r.share_within) for r in rows} == profile_by_search(books)
    assert len(rows) == len({(r.marker, r.window) for r in rows})
