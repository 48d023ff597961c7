"""Encoding by halves against encoding in one piece, and exact round trips."""

import hashlib
import os
from copy import copy
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from textsieve.llm.tokens import ByteTokenizer, decode_documents, document_token_digests, encode_documents, with_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@cache
def tokenizer():
    return ByteTokenizer.read()


@pytest.fixture
def whole():
    return tokenizer()


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from(list("aab'st  \n\t\r1,.é日  \x1c\U0001f600")), max_size=60), leaf=st.integers(1, 9))
def test_halves_give_the_same_ids(text, leaf):
    halves = copy(tokenizer())
    halves.leaf, halves._encoding = leaf, tokenizer()._encoding
    ids = halves.encode(text)
    assert ids.tolist() == tokenizer().encode(text).tolist()
    assert halves.decode(ids) == text.encode()


def test_long_and_odd_texts(spark, whole):
    texts = [None, "", " ", "one word", "a" * 200_000, "ab cd. " * 40_000, "日本語" * 30_000, "\n" * 150_000, "<|endoftext|>", "one word"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in decode_documents(encode_documents(docs, whole), whole).collect()}
    for i, text in enumerate(texts):
        assert bytes(rows[i].decoded) == (text or "").encode()
        assert rows[i].ids == whole._whole(text or "").tolist()


def test_digests(spark, sf001, whole):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(50).collect()}
    for r in document_token_digests(spark, sf001).where(f"doc_id in ({','.join(map(str, texts))})").collect():
        ids = whole.encode(texts[r.doc_id]).tolist()
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_tokens_beside_other_columns(spark, whole):
    docs = spark.createDataFrame([((1 << 60) + 1, "one two", "x"), (None, "é", "y"), (3, None, "z")], "doc_id long, text string, ids string")
    found = {r.doc_id: (r.ids, r.n_tokens, r.exact) for r in with_tokens(docs, whole).collect()}
    assert found == {i: (whole.encode(t or "").tolist(), len(whole.encode(t or "")), True) for i, t, _ in docs.collect()}
    assert with_tokens(docs.limit(0), whole).collect() == []
