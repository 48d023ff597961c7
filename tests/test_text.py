"""Column functions: ids, word counts, normalising, tokens, blocks, chunks."""

import re
import string

from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.operators import tokens as tk


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_doc_id_from_path(spark):
    got = one_col(spark, [
        "hdfs://namenode.corpus.example:8020/archive/books/A.txt.TXT",
        "hdfs://namenode.corpus.example:8020/archive/books/1000/10004.txt.utf8",
        "hdfs://namenode.corpus.example:8020/archive/Books/10.TXT",
    ], tx.doc_id_from_path)
    # Lower-casing comes first, so a case-variant folder collapses onto the same id.
    assert got == ["a", "1000/10004.utf8", "10"]


def test_separators_are_single_characters():
    """Java looks single characters up in one table, but tries the ranges of a class one by one."""
    found = [chr(code) for code in range(256) if re.fullmatch(tx.SEPARATORS, chr(code))]
    assert found == [c for c in map(chr, range(127)) if c in string.whitespace + string.punctuation and c != "'"]
    assert "-" not in tx.SEPARATORS and "-" not in tx.token_pattern()


def test_word_count_examples(spark):
    got = one_col(spark, ["a b", "a b ", " a b ", "", "...", "﻿word", "été café"], tx.word_count)
    # The byte-order mark precedes the word; accented letters split words.
    assert got == [2, 2, 3, 1, 0, 2, 3]


def test_word_count_bounds_are_exact(spark):
    texts = [" ".join(["w"] * n) for n in (17_499, 17_500, 300_000, 300_001)]
    assert one_col(spark, texts, tx.word_count) == [17_499, 17_500, 300_000, 300_001]


def test_normalize(spark):
    got = one_col(spark, ["*** Hi,\r\nIt's A_b.txt ***", "Tab\there — “Curly”"], tx.normalize)
    assert got == [" hi it's a b txt ", "tab here — “curly”"]
    twice = one_col(spark, got, tx.normalize)
    assert twice == got


def test_tokens_keep_runs_of_five(spark):
    got = one_col(spark, ["été cafés short four don't 12345 abcdefghij"], tx.tokens)
    assert got == [["short", "12345", "abcdefghij"]]


def test_word_blocks_drop_remainder(spark):
    df = spark.createDataFrame(
        [("d", 1, "alpha bravo charl delta hotel india kilos"), ("e", 1, "alpha bravo")],
        "doc_id string, label int, text string")
    arrays = tk.section_token_arrays(df)
    blocks = sorted(tuple(r) for r in tk.word_blocks(arrays, 3).collect())
    assert blocks == [("d", 1, 0, ["alpha", "bravo", "charl"]), ("d", 1, 1, ["delta", "hotel", "india"])]
    toks = sorted(tuple(r) for r in tk.block_tokens(arrays, 3).collect())
    assert len(toks) == 6 and {t[2] for t in toks} == {0, 1}


def test_equal_chunks(spark):
    df = spark.createDataFrame([("x", "a b c d e f"), ("y", "a b"), ("z", "")], "doc_id string, body string")
    got = {}
    for r in tk.equal_chunks(df, 4).collect():
        got.setdefault(r.doc_id, {})[r.chunk_id] = r.text
    assert [got["x"][i] for i in range(4)] == ["a", "b c", "d", "e f"]
    assert [got["y"][i] for i in range(4)] == ["", "a", "", "b"]
    assert [got["z"][i] for i in range(4)] == ["", "", "", ""]


def test_equal_chunks_lose_no_word(spark):
    words = [f"w{i}" for i in range(35_001)]
    df = spark.createDataFrame([("b", " ".join(words))], "doc_id string, body string")
    rows = sorted(tk.equal_chunks(df).collect(), key=lambda r: r.chunk_id)
    assert len(rows) == 245
    joined = " ".join(r.text for r in rows if r.text)
    assert joined.split(" ") == words


def test_split_is_seeded_hash(spark):
    import hashlib
    ids = [str(i) for i in range(200)]
    got = one_col(spark, ids, lambda c: tx.is_test_book(c, 0.3, 123))
    want = [int(hashlib.md5(f"123:{i}".encode()).hexdigest()[:8], 16) < 0.3 * 2**32 for i in ids]
    assert got == want
