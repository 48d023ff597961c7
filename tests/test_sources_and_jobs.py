"""Text folders, report files, the job's argument check and the approximate profiles."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from textsieve.plans import classifier, corpus, job, pipeline as pl


def test_job_arguments():
    assert job.parse_job_arguments(["g", "o", "2", "+10", "extra"]) == job.JobArgs("g", "o", 2, 10)
    for args, code in [(["g", "o", "1"], "usage"), (["g", "o", "0", "5"], "bad_num_output_files"),
                       (["g", "o", "x", "5"], "bad_num_output_files"), (["g", "o", "1", " 5"], "bad_ngram_length"),
                       (["g", "o", "1", "-3"], "bad_ngram_length"), (["g", "o", "1", "n=5"], "bad_ngram_length"),
                       (["g", "o", "1", "99999999999"], "bad_ngram_length")]:
        with pytest.raises(job.JobArgumentError) as err:
            job.parse_job_arguments(args)
        assert err.value.code == code


def test_glob_to_regex():
    import re
    rx = re.compile(pl.glob_to_regex("hdfs://h:1/books/[0-4]*"))
    assert rx.match("hdfs://h:1/books/3999.txt") and not rx.match("hdfs://h:1/books/5.txt")
    assert not rx.match("hdfs://h:1/books/1/2.txt")
    assert re.compile(pl.glob_to_regex("/a/{x,y}?.txt")).match("/a/y1.txt")


def test_approx_quantiles_rank(spark, sf001):
    wc = [r.n_words for r in corpus.doc_word_counts(spark, sf001).collect()]
    values = sorted(wc)
    n = len(values)
    for r in corpus.approx_length_quantiles(spark, sf001).collect():
        assert r.n_words in values
        lo, hi = bisect.bisect_left(values, r.n_words), bisect.bisect_right(values, r.n_words)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_approx_distinct_terms(spark, sf001):
    approx = {r.label: r for r in classifier.approx_distinct_terms(spark, sf001).collect()}
    secs = pl.corpus_sections(pl.files(spark, sf001))
    toks = pl.train_tokens(secs)
    exact = {r.label: (r.d, r.n) for r in toks.groupBy("label").agg(
        F.countDistinct("term").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for label, (d, n) in exact.items():
        assert abs(approx[label].approx_terms - d) <= 0.05 * d
        assert approx[label].n_tokens == n


def test_command_line_job(spark, tmp_path):
    from textsieve.__main__ import main
    books = tmp_path / "books"
    books.mkdir()
    # Made-up books: an editors' header, a long body and an end banner.
    for i in range(12):
        body = " ".join(["whalebone", "harpooner", "leviathan", f"chapter{i % 4}x"] * 4500)
        text = f"Produced by volunteer readers {i}\r\n\r\n{body}\r\nEnd of the Project Gutenberg EBook {i}\r\n"
        (books / f"{i}.txt").write_text(text, encoding="utf-8")
    (books / "empty.txt").write_bytes(b"")
    out = tmp_path / "report"
    assert main([str(books) + "/*", str(out), "2", "10", "--local"]) == 0
    lines = "".join(open(out / f).read() for f in sorted(os.listdir(out)) if f.startswith("part-")).splitlines()
    assert lines[0] == "n-gram length: 10" and lines[1] == "     0     1     2" and len(lines) == 5
    assert main(["only", "three", "args"]) == 1
