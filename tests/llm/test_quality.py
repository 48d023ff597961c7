"""Quality scores: odd rows and held-out accuracy."""

import random

from textsieve.llm.quality import document_quality, fit_quality_model, score_quality


def test_made_up_good_and_bad_texts(spark):
    draw = random.Random(6)
    good = lambda: " ".join(draw.choices("the cat sat on a mat and saw some birds in the old garden".split(), k=80))
    bad = lambda: " ".join(draw.choices("WIN!!! $$$ CLICK### now*** fr33 ||| buy%%% BEST!!".split(), k=80))
    rows = [(i, (good, bad)[i % 2](), 1 - i % 2) for i in range(200)]
    schema = "doc_id long, text string, quality int"
    model = fit_quality_model(spark.createDataFrame([*rows, (900, None, 1), (901, "x", None), (902, "", 0)], schema))
    new = [(0, good(), None), (1, bad(), None), (2, None, None), (3, "", None), (4, good() * 2000, None), (0, good(), None)]
    found = score_quality(spark.createDataFrame(new, schema), model).collect()
    assert [r.predicted for r in found if r.doc_id not in (2, 3)] == [1, 0, 1, 1]
    assert len({r.score for r in found if r.doc_id in (2, 3)}) == 1 and all(0 <= r.score <= 1 for r in found)
    assert fit_quality_model(spark.createDataFrame(rows[:1], schema)) is None
    assert score_quality(spark.createDataFrame(rows[:1], schema), None).first().score == 0.5


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    found = document_quality(spark, sf001).join(labels, "doc_id").where("held_out").toPandas()
    recall = [(own.predicted == own.quality).mean() for _, own in found.groupby("quality")]
    assert min(recall) > 0.8
