"""Edge cases of file reading, whole-string patterns and models of a growing archive."""

from pyspark.sql import functions as F

from textsieve.functions import segment as sg
from textsieve.operators import corpus as corpus_ops
from textsieve.plans import pipeline as pl
from textsieve.plans.runs import INT32
from textsieve.sources import tables


def test_patterns_hold_for_the_whole_string(spark):
    values = spark.createDataFrame([("10",), ("10\n",), ("-3",)], "v string")
    assert [r.v for r in values.where(F.col("v").rlike(INT32)).collect()] == ["10", "-3"]
    name = "end of the project gutenberg"
    texts = spark.createDataFrame([(name + "x" * 49 + "\u2028",), (name + "x" * 50 + "\u2028",)], "t string")
    found = [r[0] for r in texts.select(F.length(sg.footer_match(F.col("t"), 50))).collect()]
    assert found[0] > 0 and found[1] == 0


def test_word_counts_match_the_current_texts(spark, odd_dir):
    files = tables.corpus_files(spark, odd_dir)
    of = lambda df: sorted(tuple(r) for r in df.collect())
    counts = corpus_ops.current_word_counts(files)
    assert of(counts) == of(corpus_ops.doc_word_counts(corpus_ops.current_corpus(files)))
    assert "text" not in [c for line in counts._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange" in line for c in line.replace("#", " ").split()]


def test_model_follows_new_sections(spark, tmp_path):
    where = str(tmp_path / "sections")
    rows = [(f"book{i}", label, f"{word} again") for i in range(30) for label, word in enumerate(("header", "chapter", "footer"))]
    schema = "doc_id string, label int, text string"
    spark.createDataFrame(rows, schema).write.parquet(where)
    first = pl.model(spark.read.parquet(where)).agg(F.sum("cnt")).first()[0]
    spark.createDataFrame([("more" + d, label, text) for d, label, text in rows], schema).write.mode("append").parquet(where)
    assert pl.model(spark.read.parquet(where)).agg(F.sum("cnt")).first()[0] > first
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
