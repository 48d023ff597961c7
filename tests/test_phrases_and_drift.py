"""Recurring phrases and vocabulary growth, on hand-worked sections and against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from textsieve.operators import phrases as phrase_ops
from textsieve.plans import classifier, drift, phrases

from . import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, pq.read_table(f"{data_dir}/corpus_files.parquet").to_pylist()


def test_marker_phrases_match(spark, archive):
    data_dir, rows = archive
    sections, books = bf.sections(rows), defaultdict(lambda: [set(), set(), set()])
    for d, parts in sections.items():
        for label, text in parts.items():
            words = [w for w in text.split(" ") if w]
            for i in range(len(words) - 4):
                books[" ".join(words[i:i + 5])][label].add(d)
    enough = max(2, len(sections) / 20)
    want = {phrase: tuple(map(len, found)) for phrase, found in books.items() if max(len(found[0]), len(found[2])) >= enough}
    got = {r.phrase: (r.n_header_books, r.n_novel_books, r.n_footer_books) for r in phrases.find_marker_phrases(spark, data_dir).collect()}
    assert got == want


def test_novel_phrases_are_not_shuffled(spark):
    rows = [(f"b{i}", label, text) for i in range(3) for label, text in enumerate(["a b c d e", "x a b c d e y z a b c d e", "  end of  it all now", ])] + [("b9", 1, "too few words")]
    sections = spark.createDataFrame(rows, "doc_id string, label int, text string")
    found = phrase_ops.marker_candidates(sections, F.lit(3))
    assert sorted(map(tuple, found.collect())) == [("a b c d e", 3, 3, 0), ("end of it all now", 0, 0, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [phrase" in plan and "LeftSemi, BuildRight" in plan


def test_drift_matches(spark, archive):
    data_dir, rows = archive
    current, months = bf.current(rows), defaultdict(list)
    for d, parts in bf.sections(rows).items():
        if not bf.is_test(d):
            at = current[d]["arrived_at"].astimezone(dt.timezone.utc)
            months[dt.date(at.year, at.month, 1)].append(sum((bf.tokens(text) for text in parts.values()), []))
    want, seen = {}, set()
    for month in sorted(months):
        counts = Counter(sum(months[month], []))
        new = {w: c for w, c in counts.items() if w not in seen}
        seen |= set(counts)
        want[month] = (len(months[month]), len(counts), len(new), sum(counts.values()), sum(new.values()))
    found = drift.corpus_vocabulary_drift(spark, data_dir).collect()
    assert {r.month: (r.n_books, r.n_terms, r.n_new_terms, r.n_tokens, r.n_new_tokens) for r in found} == want
    assert sum(r.n_new_terms for r in found) == classifier.class_term_counts(spark, data_dir).select("term").distinct().count()


def test_drift_by_hand(spark):
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    rows = [(jan, 0, "alpha alpha"), (jan, 1, "bravo"), (feb, 0, "alpha delta"), (feb, 2, "delta"), (mar, 0, "a b")]
    sections = spark.createDataFrame(rows, "month date, label int, text string")
    assert sorted(map(tuple, drift.vocabulary_drift(sections).collect())) == [(jan, 1, 2, 2, 1.0, 3, 3, 1.0), (feb, 1, 2, 1, 0.5, 3, 2, 2 / 3), (mar, 1, 0, 0, None, 0, 0, None)]
