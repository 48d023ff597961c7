"""Coding of whole numbers, and token ids written to files and read again."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from textsieve.llm.simple8b import pack, unpack
from textsieve.llm.token_files import document_token_files, documents, read_token_files, write_token_files
from textsieve.llm.word_encoding import VOCABULARY_FILE, WordEncoder, encoder, read_vocabulary


@settings(max_examples=300, deadline=None)
@given(blocks=st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 70_000), st.integers(0, 2**64 - 1)), min_size=1, max_size=300), max_size=6))
def test_numbers_come_back_and_blocks_stand_alone(blocks):
    words, firsts = pack(np.array(sum(blocks, []), dtype=np.uint64), np.array([len(b) for b in blocks], dtype=np.int64))
    assert unpack(words).tolist() == sum(blocks, [])
    ends = [*firsts.tolist(), len(words)]
    assert [unpack(words[a:b]).tolist() for a, b in zip(ends, ends[1:])] == blocks


def test_small_numbers_share_words():
    words, _ = pack(np.arange(6000) % 8, np.array([6000]))
    assert len(words) == 300


needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@needs_vocabulary
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from(list("aab'st   \n\t\r1,.é日\x85\xa0　\x1c\U0001f600")), max_size=40), max_size=5))
def test_words_give_the_ids_of_whole_texts(whole, texts):
    ids, sizes = encoder(read_vocabulary()).encode(texts)
    assert [found.tolist() for found in np.split(ids, np.cumsum(sizes))[:-1]] == [whole(text) for text in texts]


@needs_vocabulary
def test_plain_words_skip_the_pattern(monkeypatch, whole):
    text = "Ein langer, größerer Ærøskøbing-Text: naïve### words... (and) more!? x' don't 1a a1 ſtraße_ l\u00b7l Ǆ\u0138[]"
    some = WordEncoder(read_vocabulary())
    cut = []
    monkeypatch.setattr(some, "encode_whole", lambda texts: cut.extend(texts) or WordEncoder.encode_whole(some, texts))
    assert some.encode([text])[0].tolist() == whole(text)
    assert cut == [" Ærøskøbing-Text: (and) x' don't 1a a1 l\u00b7l Ǆ\u0138[]", "Ein"]


@needs_vocabulary
def test_words_are_forgotten_when_there_are_many(monkeypatch, whole):
    monkeypatch.setattr("textsieve.llm.word_encoding.MOST_WORDS", 2)
    few = WordEncoder(read_vocabulary())
    for text in ["one two three four", "five one", "", " two  two"]:
        assert few.encode([text])[0].tolist() == whole(text)


@needs_vocabulary
def test_files_hold_all_documents_in_order(spark, tmp_path, whole, monkeypatch):
    monkeypatch.setattr("textsieve.llm.token_files.FILE_BYTES", 2000)
    texts = [(7, "a b c"), (-3, None), (None, "no id"), (5, "word " * 3000), (9, ""), (2, "<|endoftext|>"), (6, "日本語" * 900), (7, "twice"), ((1 << 60) + 1, "end")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, record string")
    write_token_files(docs, f"{tmp_path}/files", read_vocabulary())
    rows = sorted(read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert len(os.listdir(f"{tmp_path}/files/ids")) > 4
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    assert sorted((r.doc_id or 0, r.value) for r in rows) == sorted((i or 0, [*whole(t or ""), 0]) for i, t in texts)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)]).tolist()[:-1]


@needs_vocabulary
def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_token_files(spark, str(tmp_path)).collect() == []


def test_cut_off_files_are_noticed():
    with pytest.raises(ValueError):
        list(documents(np.array([1, 1, 2, 1, 99, 0], dtype="<i8").tobytes()))


@needs_vocabulary
def test_checksums(spark, sf001, whole):
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect())
    found, start = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_token_files(spark, sf001).collect()}, 0
    assert len(found) == len(texts)
    for doc_id, text in texts:
        ids = [*whole(text), 0]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
