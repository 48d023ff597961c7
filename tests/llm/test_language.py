"""Language identification: the sum over segmentations, odd texts and held-out accuracy."""

import math
import os
import zlib

import numpy as np
import pandas as pd
import pytest

from textsieve.llm.language import document_languages, fit_language_model, identify_languages, keep_identified, log_probabilities

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def all_segmentations(word, chance):
    if not word:
        return 1.0
    return sum(chance.get(word[:n], 0) * all_segmentations(word[n:], chance) for n in range(1, min(8, len(word)) + 1))


def test_forward_pass_sums_all_segmentations():
    chance = {b"a": 0.2, b"b": 0.1, b"ab": 0.3, b"ba": 0.15, b"aba": 0.05, b"c": 0.01, b"abcabcab": 0.19}
    keys = np.array(sorted(int.from_bytes(p, "big") for p in chance), dtype=np.uint64)
    table = np.array([[chance[int(k).to_bytes(8, "big").lstrip(b"\0")]] for k in keys] + [[0.0]])
    words = [b"a", b"ab", b"abab", b"abcabcabcab", b"cabba", b"ab" * 9]
    found = log_probabilities(pd.Index(keys), table, words)[:, 0]
    assert found == pytest.approx([math.log(all_segmentations(w, chance)) for w in words])


@needs_vocabulary
def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", 0.5), (2, "le chat et le chien", "fr", None), (3, "the the", None, None), (4, None, "en", None),
            (5, "12 !?", "fr", None), (6, "", "en", None), (7, "THE CAT " * 30_000, "en", None), (8, "et" * 20_000, "fr", None), (1, "the cat and the dog", "en", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = fit_language_model(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: "en", 2: "fr", 3: "en", 4: "und", 5: "und", 6: "und", 7: "en", 8: "fr"}
    assert all(0 <= score <= 1 for _, score in found.values())
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 1, 2, 3, 7, 8]


@needs_vocabulary
def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert fit_language_model(docs).languages == []
    assert [tuple(r) for r in identify_languages(docs, fit_language_model(docs)).collect()] == [(1, "und", 0.0)]
    more = docs.unionByName(spark.createDataFrame([(2, "12 !?", None), (3, None, None)], docs.schema))
    assert [r.doc_id for r in keep_identified(more, fit_language_model(more)).collect()] == [1]


@needs_vocabulary
def test_unlike_anything_learned(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    noise = "xqzv kjwq zzxv qpwj vkxq jzqw wxkz qvjx"  # made up for the test: letters of no language
    kept = keep_identified(docs.unionByName(spark.createDataFrame([(-1, noise, None)], docs.schema)), fit_language_model(docs))
    missing = docs.join(kept, "doc_id", "left_anti").where(r"text rlike '\\p{L}'")
    assert kept.where("doc_id = -1").count() == 0 and missing.collect() == []


@needs_vocabulary
def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001).toPandas().merge(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas())
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in found.doc_id]).all()
    held_out = found[found.held_out]
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
