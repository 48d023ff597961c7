"""Daily-batch upkeep of the current corpus and the term counts, and the streams."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from textsieve.operators import corpus as corpus_ops
from textsieve.plans import incremental, pipeline as pl
from textsieve.sources import tables
from textsieve.streaming import  ingest_stream


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


P = "hdfs://namenode.corpus.example:8020/archive/books/"
# Made-up archive rows: a revision, a late older edition, an identical
# re-delivery and a case-variant path, spread over four arrival days.
ROWS = [
    (P + "1.txt", "first edition", 13, ts(1), ts(1, 1)),
    (P + "2.txt", "other book", 10, ts(1), ts(1, 2)),
    (P + "1.txt", "second edition", 14, ts(2), ts(2, 1)),
    (P + "2.txt", "other book", 10, ts(1), ts(1, 2)),
    (P + "1.txt", "old late copy", 13, ts(1, 0), ts(3, 5)),
    (P + "3.TXT", "case variant", 12, ts(3), ts(4, 1)),
    (P + "3.txt", "lower case", 10, ts(3), ts(4, 2)),
]


@pytest.fixture()
def files(spark):
    return spark.createDataFrame(ROWS, tables.CORPUS_FILES_SCHEMA)


def tmp_root(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*incremental.CORPUS_COLUMNS).collect())


def test_upsert_equals_current(spark, files, tmp_path):
    root = tmp_root(tmp_path)
    incremental.merge_daily_batches(spark, files, root)
    assert rows_of(incremental.current_table(spark, root)) == rows_of(corpus_ops.current_corpus(files))
    batches = incremental.read_batches(spark, f"{root}/corpus", incremental.CORPUS_SCHEMA).select("batch").distinct()
    assert sorted(r.batch for r in batches.collect()) == [f"2024-01-0{i}" for i in (1, 2, 3, 4)]


def test_merging_a_batch_twice_changes_nothing(spark, files, tmp_path):
    root = tmp_root(tmp_path)
    incremental.merge_daily_batches(spark, files, root)
    before = rows_of(incremental.current_table(spark, root))
    day = incremental.arrival_days(files)[1]
    assert not incremental.merge_batch(spark, root, day.isoformat(), incremental.batch_of(files, day))
    assert rows_of(incremental.current_table(spark, root)) == before


def test_an_unfinished_batch_is_written_again(spark, files, tmp_path):
    root = tmp_root(tmp_path)
    incremental.merge_daily_batches(spark, files, root)
    day = incremental.arrival_days(files)[0].isoformat()
    # As a run that was stopped while it wrote leaves it: some file, and no mark of success.
    (tmp_path / root / "corpus" / f"batch={day}" / "_SUCCESS").unlink()
    incremental.merge_daily_batches(spark, files, root)
    assert rows_of(incremental.current_table(spark, root)) == rows_of(corpus_ops.current_corpus(files))


def test_no_batches(spark, tmp_path):
    assert incremental.current_table(spark, tmp_root(tmp_path)).collect() == []
    assert incremental.current_counts(spark, tmp_root(tmp_path)).collect() == []


def jobs_to_merge(spark, files, root, derived):
    """How many Spark jobs it takes to merge all days of ``files``."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "merge")
    incremental.merge_daily_batches(spark, files, root, derived)
    context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(group))


def one_file_a_day(spark, days):
    rows = [(P + f"{i}.txt", "some book", 9, ts(i), ts(i, 1)) for i in range(1, days + 1)]
    return spark.createDataFrame(rows, tables.CORPUS_FILES_SCHEMA)


def test_waiting_days_are_merged_together(spark, tmp_path):
    few, many = (jobs_to_merge(spark, one_file_a_day(spark, days), tmp_root(tmp_path), []) for days in (2, 20))
    assert 0 < many < 2 * few


def test_many_days_are_listed_by_few_tasks(spark, tmp_path):
    root, context = tmp_root(tmp_path), spark.sparkContext
    incremental.merge_daily_batches(spark, one_file_a_day(spark, 31), root)
    extra = [dt.date(2024, 2, day).isoformat() for day in range(1, 9)]
    incremental.merge_batches(spark, root, extra, one_file_a_day(spark, 8), F.date_format(F.col("arrived_at"), "'2024-02-'dd"))
    context.setJobGroup(root, "list")
    table = incremental.read_batches(spark, f"{root}/corpus", incremental.CORPUS_SCHEMA)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(root) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and all(stage.numTasks <= context.defaultParallelism for stage in stages)
    assert table.count() == 39


def test_batch_order_does_not_matter(spark, files, tmp_path):
    root = tmp_root(tmp_path)
    days = incremental.arrival_days(files)
    for day in [days[2], *days[:2], *days[3:]]:
        assert incremental.merge_batch(spark, root, day.isoformat(), incremental.batch_of(files, day))
    assert rows_of(incremental.current_table(spark, root)) == rows_of(corpus_ops.current_corpus(files))


def book(words, header="produced by someone", footer="end of the project gutenberg ebook"):
    return f"{header} " + " ".join(words) + f" {footer} terms"


def test_counts_follow_revisions(spark, tmp_path):
    rows = []
    for i in range(12):
        text_v1 = book([f"alpha{i % 3}x", "bravoes", "charlie"] * 7000)
        text_v2 = book([f"delta{i % 2}x", "echoes", "foxtrot"] * 7000)
        rows.append((P + f"{i}.txt", text_v1, len(text_v1), ts(1), ts(1, 1)))
        rows.append((P + f"{i}.txt", text_v2, len(text_v2), ts(2), ts(2, 1)))
    files = spark.createDataFrame(rows, tables.CORPUS_FILES_SCHEMA)
    params = pl.DEFAULT.with_(min_words=100, max_words=1_000_000)
    root = tmp_root(tmp_path)
    incremental.merge_daily_batches(spark, files, root, [incremental.train_counts(params)], params)
    got = sorted(tuple(r) for r in incremental.current_counts(spark, root).collect())
    secs = pl.corpus_sections(files, params)
    want = sorted(tuple(r) for r in pl.model(secs, params).select("label", "term", "cnt").collect())
    assert got == want
    assert all(r[2] != 0 for r in got)


def test_counts_of_waiting_days_are_merged_together(spark, tmp_path):
    derived = [incremental.train_counts()]
    few, many = (jobs_to_merge(spark, one_file_a_day(spark, days), tmp_root(tmp_path), derived) for days in (2, 20))
    assert 0 < many < 2 * few


def stage(spark, files, drop, days):
    for day in days:
        incremental.batch_of(files, day).coalesce(1).write.mode("append").parquet(drop)


def test_stream_ingest_survives_restart(spark, files, tmp_path):
    base = tmp_root(tmp_path)
    drop, cp, root = base + "/drop", base + "/cp", base + "/table"
    days = incremental.arrival_days(files)
    stage(spark, files, drop, days[:2])
    ingest_stream.run_ingest(spark, drop, root, cp)
    stage(spark, files, drop, days[2:])
    for _ in range(2):
        ingest_stream.run_ingest(spark, drop, root, cp)
        assert rows_of(incremental.current_table(spark, root)) == rows_of(corpus_ops.current_corpus(files))


def test_only_test_books_are_read_for_predictions(spark, files):
    """The split needs no text, so it comes before the words of a text are counted."""
    texts = files.selectExpr("'1' as batch", "path as doc_id", "text")
    scored = pl.test_arrays(pl.sections(pl.annotated(pl.books(texts, keep=["batch"])), ["batch"]))
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("md5(") > plan.rindex("regexp_extract_all(")
