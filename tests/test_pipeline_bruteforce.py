"""The whole classifier against a plain-Python restatement of its rules."""

import os

import pyarrow.parquet as pq
import pytest

from textsieve.operators import segmentation as seg_ops
from textsieve.plans import classifier, sections

from . import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = pq.read_table(os.path.join(data_dir, "corpus_files.parquet")).to_pylist()
    return data_dir, rows


def test_sections_match(spark, tables):
    data_dir, rows = tables
    want = bf.sections(rows)
    got = {}
    for r in sections.segment_books(spark, data_dir).collect():
        got.setdefault(r.doc_id, {})[r.label] = r.text
    assert got == want


def test_rejects_match(spark, tables):
    data_dir, rows = tables
    want = {}
    for d, r in bf.current(rows).items():
        if 17_500 <= bf.word_count(r["text"]) <= 300_000:
            secs, why = bf.segment(bf.normalize(r["text"]))
            if secs is None:
                want[d] = why
    got = {r.doc_id: r.reason for r in sections.segmentation_rejects(spark, data_dir).collect()}
    assert got == want


def test_sweep_matches(spark, tables):
    data_dir, rows = tables
    secs = bf.sections(rows)
    model = bf.train(secs)
    got = {}
    for r in classifier.block_length_sweep(spark, data_dir).collect():
        got[(r.n, r.actual, r.predicted)] = r.cnt
    for n in (3, 5, 10, 15, 20, 25):
        cells = bf.confusion(secs, model, n)
        for a in range(3):
            for p in range(3):
                assert got[(n, a, p)] == cells.get((a, p), 0), (n, a, p)


def test_cut_texts_match(spark, tables):
    data_dir, rows = tables
    secs, cuts = bf.sections(rows), {}
    for d, r in bf.current(rows).items():
        if 17_500 <= bf.word_count(r["text"]) <= 300_000:
            cuts[d] = bf.segment(bf.normalize(r["text"]))
    assert {r.doc_id: r.body for r in sections.extract_body(spark, data_dir).collect() if r.doc_id in secs} == {d: parts[1] for d, parts in secs.items()}
    headers = {r.doc_id: (r.header, r.header_marker) for r in sections.extract_header(spark, data_dir).collect() if r.doc_id in secs}
    assert headers == {d: (secs[d][0], cuts[d][1]) for d in secs}
    assert {r.doc_id: r.footer for r in sections.extract_footer(spark, data_dir).collect() if r.doc_id in secs} == {d: parts[2] for d, parts in secs.items()}


def test_block_term_counts_match(spark, tables):
    data_dir, rows = tables
    want = {}
    for d, parts in bf.sections(rows).items():
        for label, text in parts.items() if bf.is_test(d) else ():
            toks = bf.tokens(text)
            for at in range(len(toks) // 10 * 10):
                key = (d, label, at // 10, toks[at])
                want[key] = want.get(key, 0) + 1
    assert {(r.doc_id, r.label, r.block_id, r.term): r.cnt for r in classifier.block_term_counts(spark, data_dir).collect()} == want


@pytest.mark.parametrize("query", [sections.strip_header, sections.strip_footer, sections.test_sample, sections.train_complement, sections.segmentation_rejects])
def test_narrow_answers_shuffle_no_text(spark, sf001, query):
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    nodes = query(spark, sf001)._jdf.queryExecution().explainString(formatted).split("\n\n")
    exchanges = [node for node in nodes if "Exchange" in node.split("\n")[0]]
    assert exchanges and not any("text" in node for node in exchanges)


def test_smoothed_sweep_matches(spark, tables):
    data_dir, rows = tables
    secs = bf.sections(rows)
    got = {(r.n, r.actual, r.predicted): r.cnt for r in classifier.smoothed_model_evaluation(spark, data_dir).collect()}
    for n in (3, 5, 10, 15, 20, 25):
        cells = bf.confusion(secs, bf.train_smoothed(secs), n)
        assert {k[1:]: v for k, v in got.items() if k[0] == n} == {(a, p): cells.get((a, p), 0) for a in range(3) for p in range(3)}


def test_single_length_equals_sweep(spark, tables):
    data_dir, _ = tables
    one = {(r.actual, r.predicted): r.cnt for r in classifier.confusion_counts(spark, data_dir, 5).collect()}
    sweep = {(r.actual, r.predicted): r.cnt
             for r in classifier.block_length_sweep(spark, data_dir).filter("n = 5").collect() if r.cnt}
    assert one == sweep


def test_two_class_matches(spark, tables):
    data_dir, rows = tables
    secs = bf.sections(rows)
    mapping = {0: 0, 1: 1, 2: 0}
    model = bf.train(secs, classes=(0, 1), mapping=mapping)
    cells = bf.confusion(secs, model, 10, classes=(0, 1), tie=0, mapping=mapping)
    got = {(r.actual, r.predicted): r.cnt for r in classifier.two_class_boilerplate_eval(spark, data_dir).collect()}
    assert got == {(a, p): cells.get((a, p), 0) for a in (0, 1) for p in (0, 1)}


def test_model_probabilities_sum_to_one(spark, tables):
    data_dir, _ = tables
    sums = {r.label: r.s for r in classifier.train_class_term_model(spark, data_dir)
            .groupBy("label").agg({"prob": "sum"}).withColumnRenamed("sum(prob)", "s").collect()}
    for s in sums.values():
        assert s == pytest.approx(1.0)
    assert set(sums) <= set(seg_ops.CLASS_LABELS)


def test_book_report_matches(spark, tables):
    data_dir, rows = tables
    want = bf.book_report(rows)
    got = {r.doc_id: r for r in sections.book_report(spark, data_dir).collect()}
    assert set(got) == set(want)
    for d, w in want.items():
        g = got[d]
        assert (g.n_words, g.in_band, g.reason, g.is_test, g.header_marker) == \
            (w["n_words"], w["in_band"], w["reason"], w["is_test"], w["header_marker"]), d
        assert (g.tokens_header, g.tokens_body, g.tokens_footer) == w["tokens"], d


def test_section_token_profile_matches(spark, tables):
    data_dir, rows = tables
    want = {}
    for d, parts in bf.sections(rows).items():
        for label, text in parts.items():
            n = len(bf.tokens(text))
            key = (label, bf.is_test(d))
            s = want.setdefault(key, [0, 0, None, None, 0])
            s[0] += 1
            s[1] += n
            s[2] = n if s[2] is None else min(s[2], n)
            s[3] = n if s[3] is None else max(s[3], n)
            s[4] += n // 10
    got = {(r.label, r.is_test): [r.n_sections, r.n_tokens, r.min_tokens, r.max_tokens, r.n_blocks_10]
           for r in sections.section_token_profile(spark, data_dir).collect()}
    assert got == want


def test_per_book_accuracy_matches(spark, tables):
    data_dir, rows = tables
    secs = bf.sections(rows)
    preds = bf.predictions(secs, bf.train(secs), 10)
    want = {}
    for (d, label, _), p in preds.items():
        s = want.setdefault((d, label), [0, 0])
        s[0] += 1
        s[1] += int(p == label)
    got = {(r.doc_id, r.label): [r.n_blocks, r.n_correct] for r in classifier.per_book_accuracy(spark, data_dir).collect()}
    assert got == want


def test_classify_new_books_matches(spark, tables):
    data_dir, rows = tables
    secs = bf.sections(rows)
    model = bf.train(secs)
    want = {}
    for d, r in bf.current(rows).items():
        if d not in secs or not bf.is_test(d):
            continue
        toks = bf.tokens(bf.normalize(r["text"]))
        for b in range(len(toks) // 10):
            block = toks[b * 10:(b + 1) * 10]
            ll = {c: sum(bf.math.log(model[c].get(w, 1e-8)) for w in block) for c in (0, 1, 2)}
            want[(d, b)] = bf.decide(ll, (0, 1, 2), 2)
    got = {(r.doc_id, r.block_id): r.predicted for r in classifier.classify_new_books(spark, data_dir).collect()}
    assert got == want


def test_doc_term_counts_match(spark, tables):
    data_dir, rows = tables
    want = {}
    for d, r in bf.current(rows).items():
        if 17_500 <= bf.word_count(r["text"]) <= 300_000:
            for w in bf.tokens(bf.normalize(r["text"])):
                want[(d, w)] = want.get((d, w), 0) + 1
    got = {(r.doc_id, r.term): r.cnt for r in sections.doc_term_counts(spark, data_dir).collect()}
    assert got == want


def test_top_terms_match(spark, tables):
    data_dir, rows = tables
    secs = bf.sections(rows)
    counts = {}
    for d, parts in secs.items():
        if bf.is_test(d):
            continue
        for label, text in parts.items():
            for w in bf.tokens(text):
                counts.setdefault(label, {}).setdefault(w, 0)
                counts[label][w] += 1
    want = {}
    for label, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        for i, (w, k) in enumerate(ranked, start=1):
            want[(label, i)] = (w, k)
    got = {(r.label, r.rank): (r.term, r.cnt) for r in classifier.top_class_terms(spark, data_dir).collect()}
    assert got == want
