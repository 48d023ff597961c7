"""The flat-prior word model on a hand-worked three-class training set."""

import math

import pytest

from textsieve.operators import model as m
from textsieve.operators import tokens as tk
from textsieve.plans import pipeline as pl

TRAIN = [("t0", 0, "ebook ebook ebook title"), ("t1", 1, "whale whale ocean title"),
         ("t2", 2, "terms terms terms legal")]
# Two-word blocks, plus one long block of a seen word and 41 unseen ones.
BLOCKS = [("ebook title", 0), ("whale ocean", 1), ("terms legal", 2), ("zebra zebra", 2),
          ("title title", 2), ("whale " + " ".join(["zebra"] * 41), 1)]


@pytest.fixture(scope="module")
def model(spark):
    secs = spark.createDataFrame(TRAIN, "doc_id string, label int, text string")
    counts = m.class_term_counts(tk.tokenize_sections(secs))
    return m.train_model(counts, m.class_token_totals(counts))


def test_probabilities(model):
    got = {(r.label, r.term): r.prob for r in model.collect()}
    assert got == {(0, "ebook"): 0.75, (0, "title"): 0.25, (1, "whale"): 0.5, (1, "ocean"): 0.25,
                   (1, "title"): 0.25, (2, "terms"): 0.75, (2, "legal"): 0.25}


def scores(spark, model, n):
    rows = [(f"b{i}", 1, text) for i, (text, _) in enumerate(BLOCKS)]
    secs = spark.createDataFrame(rows, "doc_id string, label int, text string")
    return m.score_blocks(tk.section_token_arrays(secs), model, n)


def test_decisions(spark, model):
    preds = {}
    for n in (2, 42):
        for r in m.classify_scores(scores(spark, model, n)).collect():
            preds.setdefault(r.doc_id, r.predicted)
    assert [preds[f"b{i}"] for i in range(len(BLOCKS))] == [want for _, want in BLOCKS]


def test_likelihood_and_posterior(spark, model):
    sc = scores(spark, model, 2).filter("doc_id = 'b0'")
    ll = {r.cls: r.log_likelihood for r in m.block_likelihood(sc).collect()}
    assert ll[0] == pytest.approx(math.log(0.1875))
    assert ll[1] == pytest.approx(math.log(0.25 * 1e-8))
    assert ll[2] == pytest.approx(math.log(1e-16))
    unseen = scores(spark, model, 2).filter("doc_id = 'b3'")
    post = [r.posterior for r in m.block_posterior(unseen).collect()]
    assert post == pytest.approx([1 / 3] * 3)


def test_totals_include_empty_class(spark):
    secs = spark.createDataFrame([("a", 0, "alpha alpha bravo")], "doc_id string, label int, text string")
    counts = m.class_term_counts(tk.tokenize_sections(secs))
    got = {r.label: r.total for r in m.class_token_totals(counts).collect()}
    assert got == {0: 3, 1: 0, 2: 0}


def test_top_terms(model):
    got = [(r.label, r.rank, r.term) for r in m.top_class_terms(model, 1).orderBy("label").collect()]
    assert got == [(0, 1, "ebook"), (1, 1, "whale"), (2, 1, "terms")]


def test_term_probability(spark, model):
    rows = [("b", 0, "ebook title ebook other title"), ("b", 1, "whale")]
    arrays = tk.section_token_arrays(spark.createDataFrame(rows, "doc_id string, label int, text string"))
    got = {(r.label, r.block_id, r.term, r.cls): (r.cnt, r.prob) for r in m.term_probability(arrays, model, 3).collect()}
    assert got == {(0, 0, "ebook", 0): (2, 0.75), (0, 0, "ebook", 1): (2, 1e-8), (0, 0, "ebook", 2): (2, 1e-8),
                   (0, 0, "title", 0): (1, 0.25), (0, 0, "title", 1): (1, 0.25), (0, 0, "title", 2): (1, 1e-8)}


def test_smoothed_scores(spark):
    """Ten training tokens and six distinct terms in all, as in the hand-worked set."""
    secs = spark.createDataFrame(TRAIN, "doc_id string, label int, text string")
    by_term, unseen = m.smoothed_by_term(m.class_term_counts(tk.tokenize_sections(secs)))
    got = {r.term: [r.lp_0, r.lp_1, r.lp_2] for r in by_term.collect()}
    assert got["title"] == pytest.approx([math.log(2 / 10), math.log(2 / 10), math.log(1 / 10)])
    assert got["terms"] == pytest.approx([math.log(1 / 10), math.log(1 / 10), math.log(4 / 10)])
    assert spark.range(1).select(*unseen).first()[:] == pytest.approx([math.log(1 / 10)] * 3)


def test_probability_of_each_term_in_its_blocks(spark, model):
    texts = {"b0": "whale title whale whale zebra title ocean", "b1": "title title title title", "b2": "whale", "b3": ""}
    secs = spark.createDataFrame([(doc, 1, text) for doc, text in texts.items()], "doc_id string, label int, text string")
    found = m.term_probability(tk.section_token_arrays(secs), model, 3)
    probs = {(r.label, r.term): r.prob for r in model.collect()}
    want = {}
    for doc, text in texts.items():
        words = text.split()
        for i in range(len(words) // 3):
            block = words[3 * i:3 * i + 3]
            want |= {(doc, 1, i, term, cls): (block.count(term), probs.get((cls, term), 1e-8)) for term in block for cls in range(3)}
    rows = found.collect()
    assert {tuple(r[:5]): tuple(r[5:]) for r in rows} == want and len(rows) == len(want)
    # Counting within rows keeps tasks small: no aggregate groups by block.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "block_id" in line]


def parts_of_scored(spark, by_term, unseen):
    """In how many partitions the scored tokens of a few short sections lie."""
    secs = spark.createDataFrame([(f"b{i}", 1, "whale ocean title") for i in range(40)], "doc_id string, label int, text string")
    return m.score_tokens(tk.section_token_arrays(secs), by_term, unseen).rdd.getNumPartitions()


def test_scored_sections_stay_spread(spark, model):
    want = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert want > 1 and parts_of_scored(spark, m.model_by_term(model), m.unseen_scores()) == want


def test_sections_scored_by_the_smoothed_model_stay_spread(spark):
    secs = spark.createDataFrame(TRAIN, "doc_id string, label int, text string")
    by_term, unseen = m.smoothed_by_term(m.class_term_counts(tk.tokenize_sections(secs)))
    want = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert want > 1 and parts_of_scored(spark, by_term, unseen) == want


def test_larger_archives_are_swept_in_more_partitions(spark, model):
    files = lambda size: spark.createDataFrame([("a.txt", size), ("b.txt", size)], "path string, size_bytes long")
    few, many = pl.sweep_partitions(files(10)), pl.sweep_partitions(files(50 * pl.SWEEP_BYTES))
    assert few == int(spark.conf.get("spark.sql.shuffle.partitions")) and many == 100
    secs = spark.createDataFrame([(f"b{i}", 1, "whale ocean title") for i in range(40)], "doc_id string, label int, text string")
    swept = pl.sweep_predictions(secs, m.model_by_term(model), m.unseen_scores(), [1, 2], pl.DEFAULT.with_(test_fraction=1.0), many)
    assert swept.rdd.getNumPartitions() == many and swept.count() == 40 * (3 + 1)
