"""Books seen by runs against a replay of all arrivals for each run."""

import datetime as dt
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from textsieve.plans import pipeline as pl, seen
from textsieve.sources import tables as readers

from . import bruteforce as bf


def fits(glob, path):
    pattern = "".join({"*": "[^/]*", "?": "[^/]"}.get(part, part if len(part) > 2 else re.escape(part)) for part in re.findall(r"\[[^\]]+\]|.", glob, re.S))
    return any(re.fullmatch(pattern, name, re.S) for name in (path, path.rpartition("/")[0] or path))


def replay(files, runs, lo, hi):
    last, out = bf.current(files), {}
    for run_id, submitted, args in runs:
        books = bf.current([f for f in files if f["arrived_at"] <= submitted])
        books = {d: b for d, b in books.items() if args[0] is not None and fits(args[0], b["path"])}
        out[run_id] = (submitted, len(books), sum(lo <= bf.word_count(b["text"]) <= hi for b in books.values()), sum(b["text"] != last[d]["text"] for d, b in books.items()))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_archive_matches(spark, data_root, name):
    data_dir = f"{data_root}/{name}"
    files, runs = (pq.read_table(f"{data_dir}/{t}.parquet").to_pylist() for t in ("corpus_files", "job_runs"))
    got = {r.run_id: r for r in seen.corpus_seen_by_runs(spark, data_dir).collect()}
    want = replay(files, {(r["run_id"], r["submitted_at"], tuple(r["args"])) for r in runs if r["run_id"] in got}, 17_500, 300_000)
    assert {i: (r.n_books, r.n_in_band, r.n_changed) for i, r in got.items()} == {i: w[1:] for i, w in want.items()}


def test_made_up_arrivals(spark, tmp_path):
    """Few documents with many versions in few hours, so that ties, late editions and replaced ones are common."""
    choose = random.Random(2)
    at = lambda hours: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)
    files = []
    for _ in range(120):
        text = " ".join(["word"] * choose.randint(1, 4))
        files.append({"path": f"{bf.PREFIX}{choose.choice(['1', '2', '2', '2', 'X', 'x', '30'])}.txt", "text": text, "size_bytes": len(text), "modified_at": at(choose.randint(0, 60)), "arrived_at": at(choose.randint(0, 70))})
    folder = bf.PREFIX[:-1]
    globs = ["*", None, folder, folder[:-5] + "*", *(f"{folder}/{name}" for name in ["*", "2*", "[1-2x].txt", "?.txt", "3?.txt", "2.txt", "[", "(1)*", "none/*"])]
    runs = [(i, at(choose.randint(-2, 72)), None, [choose.choice(globs), "/out", "1", "10"], 0) for i in range(150)]
    spark.createDataFrame([tuple(f.values()) for f in files], readers.CORPUS_FILES_SCHEMA).write.parquet(f"{tmp_path}/corpus_files.parquet")
    spark.createDataFrame([*runs, (999, at(5), None, ["*"], 1)], readers.JOB_RUNS_SCHEMA).write.parquet(f"{tmp_path}/job_runs.parquet")
    found = {r.run_id: (r.n_books, r.n_in_band, r.n_changed) for r in seen.corpus_seen_by_runs(spark, str(tmp_path), pl.DEFAULT.with_(min_words=2, max_words=3)).collect()}
    assert found == {i: w[1:] for i, w in replay(files, [(i, s, args) for i, s, _, args, _ in runs], 2, 3).items()}
    assert len(set(found.values())) > 10


def test_glob_patterns(spark):
    cases = [("/a/*.txt", "/a/b.txt", True), ("/a/*", "/a/b/c", False), ("/a.b", "/axb", False), ("/[0-4]?", "/39", True), ("/[*]", "/*", True), ("/[?]", "/x", False), ("/x[", "/x[", True), ("/A", "/a", False)]
    rows = spark.createDataFrame(cases, "glob string, path string, fits boolean")
    assert rows.filter(F.rlike("path", seen.glob_pattern(F.col("glob"))) != F.col("fits")).collect() == []
