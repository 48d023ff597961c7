"""The corpus pipeline on made-up documents: what each stage drops, and what stays."""

import os
import random

import pytest

from corpus_pipeline import STAGES, run

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(2)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    item, line, long = text(30), text(12), text(200).split(" ")
    broken = lambda first: "\n".join(" ".join(long[max(0, i):i + 20]) for i in range(first - 20, 200, 20))  # no two lines alike
    rows = [(1, text(60)), (2, f"{text(40)}\n{line}"), (3, f"{text(50)}\n{line}"), (4, broken(20)), (5, broken(10)), (6, f"{text(20)} {item} {text(9)}"),
            (7, None), (8, "123 456"), (9, text(3))]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r for r in run(spark, str(tmp_path)).collect()}
    assert sorted(kept) == [1, 2, 3, 4, 9] and all(r.exact for r in kept.values())
    assert kept[3].n_tokens < kept[2].n_tokens * 2
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
