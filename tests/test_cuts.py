"""Cuts by the word model against a try of all pairs, and scores on borders set by hand."""

import math
import random
import re

import pyarrow.parquet as pq
import pytest

from textsieve.operators import cuts as cut_ops
from textsieve.plans import cuts, pipeline as pl
from textsieve.sources import tables as table_readers

from . import bruteforce as bf


def best_pair(scores):
    """The best two cuts of a book's token scores, by trying all."""
    n = len(scores)
    totals = {(i, j): sum(s[0] for s in scores[:i]) + sum(s[1] for s in scores[i:j]) + sum(s[2] for s in scores[j:])
              for i in range(n + 1) for j in range(i, n + 1)}
    best = max(totals.values())
    return min((pair for pair, total in totals.items() if total >= best - 1e-6), key=lambda pair: (pair[0], -pair[1]))


def test_best_cuts_of_short_books(spark):
    choose = random.Random(3)
    books = {f"b{k}": [[choose.choice([-1.0, -2.0, -2.5, -18.0]) for _ in range(3)] for _ in range(choose.randint(0, 14))] for k in range(150)}
    rows = [(d, at, *score) for d, scores in books.items() for at, score in enumerate([[-18.0] * 3, *scores])]
    scored = spark.createDataFrame(rows, "doc_id string, pos int, lp_0 double, lp_1 double, lp_2 double").repartition(7)
    got = {r.doc_id: (r.header_tokens, r.body_tokens) for r in cut_ops.best_cuts(scored).collect()}
    assert got == {d: best_pair(scores) for d, scores in books.items()}


def test_best_cuts_sort_no_tokens_by_place(spark):
    """A book's cuts come from one pass over its numbers, not from windows over all tokens."""
    scored = spark.createDataFrame([], "doc_id string, pos int, lp_0 double, lp_1 double, lp_2 double")
    assert "Window" not in cut_ops.best_cuts(scored)._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("text", ["", " ab ", "hello", " é hello, worlds  x again ", "wörld hello___ again9 tail é"])
def test_offsets_of_cuts(spark, text):
    spans = [m.span() for m in re.finditer("[A-Za-z0-9_]{5,}", text)]
    pairs = [(i, j) for i in range(len(spans) + 1) for j in range(i, len(spans) + 1)]
    books = spark.createDataFrame([(f"{i} {j}", text) for i, j in pairs], "doc_id string, text_norm string")
    found = spark.createDataFrame([(f"{i} {j}", i, j) for i, j in pairs], "doc_id string, header_tokens int, body_tokens int")
    for r in cut_ops.cut_bodies(books, found).collect():
        i, j = map(int, r.doc_id.split())
        start, end = spans[i - 1][1] if i else 0, spans[j][0] if j < len(spans) else len(text)
        assert (r.body_start, r.body_end, r.body) == (start, end, text[start:end])


def running_cuts(text, model):
    """Best cuts of a long text: for each second cut the best first one before it."""
    spans = [(m.group(), *m.span()) for m in re.finditer("[A-Za-z0-9_]{5,}", text)]
    first, second = [0.0], [0.0]
    for word, _, _ in spans:
        lp = [math.log(model[c].get(word, 1e-8)) for c in range(3)]
        first.append(first[-1] + lp[0] - lp[1])
        second.append(second[-1] + lp[1] - lp[2])
    later = second[:]
    for j in range(len(later) - 2, -1, -1):
        later[j] = max(later[j], later[j + 1])
    best = max(a + b for a, b in zip(first, later))
    i = next(i for i in range(len(first)) if first[i] + later[i] >= best - 1e-6)
    j = max(j for j in range(i, len(first)) if first[i] + second[j] >= best - 1e-6)
    return spans[i - 1][2] if i else 0, spans[j][1] if j < len(spans) else len(text)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    rows = pq.read_table(f"{data_dir}/corpus_files.parquet").to_pylist()
    model = bf.train(bf.sections(rows))
    books = {d: dict(r, norm=bf.normalize(r["text"])) for d, r in bf.current(rows).items() if 17_500 <= bf.word_count(r["text"]) <= 300_000}
    return data_dir, {d: (r, running_cuts(r["norm"], model)) for d, r in books.items()}


def test_books_are_cut_by_the_model(spark, archive):
    data_dir, books = archive
    got = {r.doc_id: (r.body_start, r.body_end, r.body) for r in cuts.cut_books_by_model(spark, data_dir).collect()}
    assert got == {d: (start, end, r["norm"][start:end]) for d, (r, (start, end)) in books.items()}


def test_cuts_are_scored_on_labels(spark, archive):
    data_dir, books = archive
    want = {(m, c): [0, 0, 0] for m in cuts.METHODS for c in range(3)}
    labels = {r["label_id"]: r for r in pq.read_table(f"{data_dir}/border_labels.parquet").to_pylist()}
    for label in labels.values():
        for r, (start, end) in books.values():
            a, b = label["header_end"], label["footer_start"]
            if (r["path"], r["modified_at"]) != (label["path"], label["modified_at"]) or a is None or b is None or not 0 <= a <= b <= len(r["text"]):
                continue
            norm = r["norm"]
            a, b = (len(bf.normalize(r["text"][:x])) for x in (a, b))
            true = [range(a), range(a, b), range(b, len(norm))]
            parts, _ = bf.segment(norm)
            markers = [range(0)] * 3
            if parts:
                begin = max(s + len(m) for m in bf.MARKERS for s in bf.starts(norm, m) if s <= 40_000)
                markers = [range(len(parts[0])), range(begin, begin + len(parts[1])), range(len(norm) - len(parts[2]), len(norm))]
            for method, assigned in (("markers", markers), ("model", [range(start), range(start, end), range(end, len(norm))])):
                for c in range(3):
                    both = range(max(true[c].start, assigned[c].start), min(true[c].stop, assigned[c].stop))
                    for k, part in enumerate((true[c], assigned[c], both)):
                        want[method, c][k] += len(part)
    got = {(r.method, r.label): r for r in cuts.score_book_cuts(spark, data_dir).collect()}
    assert {k: [r.true_chars, r.assigned_chars, r.correct_chars] for k, r in got.items()} == want
    assert all(r.recall == (r.correct_chars / r.true_chars if r.true_chars else None) for r in got.values())


def test_without_training_text_the_body_is_the_whole_text(spark, tmp_path):
    text = "some words without any marker phrase"
    stamp = "timestamp'2024-01-01'"
    spark.sql(f"select 'a.txt' path, '{text}' text, {len(text)}L size_bytes, {stamp} modified_at, {stamp} arrived_at").write.parquet(f"{tmp_path}/corpus_files.parquet")
    spark.createDataFrame([], table_readers.BORDER_LABELS_SCHEMA).write.parquet(f"{tmp_path}/border_labels.parquet")
    p = pl.DEFAULT.with_(min_words=1)
    assert [tuple(r) for r in cuts.cut_books_by_model(spark, str(tmp_path), p).collect()] == [("a", 0, len(text), text)]
    scored = cuts.score_book_cuts(spark, str(tmp_path), p).collect()
    assert len(scored) == 6 and all(r.true_chars == 0 and r.recall is None for r in scored)
