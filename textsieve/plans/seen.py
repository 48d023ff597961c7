"""What the archive held for each recorded run at the time it was submitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.plans import pipeline as pl
from textsieve.plans import runs
from textsieve.session import stored
from textsieve.sources import tables

FACTS = ["path", "in_band", "digest"]


def version_changes(versions: DataFrame) -> DataFrame:
    """(at, path, books, in_band, changed): what each arrival adds to the current books, or takes away from them.

    ``versions`` has doc_id, modified_at, arrived_at and ``FACTS``.  A document
    whose current version is replaced gives two rows, one of them negative;
    ``changed`` counts texts that differ from the document's last version.
    Versions are ranked within each day first and then over days, so that a
    document with very many versions is spread over tasks.
    """
    day = tx.utc_date(F.col("arrived_at")).alias("day")
    version = F.struct((-F.unix_micros("modified_at")).alias("m"), (-F.unix_micros("arrived_at")).alias("a"), *FACTS)
    arrivals = versions.groupBy("doc_id", day, "arrived_at").agg(F.min(version).alias("version"))
    by_day = arrivals.groupBy("doc_id", "day").agg(F.min("version").alias("best"))
    document = Window.partitionBy("doc_id")
    earlier = document.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.select("doc_id", "day", F.min("best").over(earlier).alias("before"), F.min("best").over(document)["digest"].alias("last"))
    within = Window.partitionBy("doc_id", "day").orderBy("arrived_at")
    until, including = (F.min("version").over(within.rowsBetween(Window.unboundedPreceding, end)) for end in (-1, 0))
    ranked = arrivals.select("doc_id", "day", "arrived_at", until.alias("until"), including.alias("including")).join(days, ["doc_id", "day"])
    old, new = F.least("before", "until"), F.least("before", "including")

    def counted(version: Column, sign: int) -> Column:
        return F.struct(version["path"].alias("path"), F.lit(sign).alias("books"), (version["in_band"].cast("int") * sign).alias("in_band"),
                        ((version["digest"] != F.col("last")).cast("int") * sign).alias("changed"))

    moves = F.when(old.isNull(), F.array(counted(new, 1))).when(old != new, F.array(counted(old, -1), counted(new, 1)))
    return ranked.select(F.col("arrived_at").alias("at"), F.inline(moves))


def glob_pattern(glob: Column) -> Column:
    """Regular expression of a path glob: ``*`` and ``?`` stand for characters other than '/', [...] for one of those listed."""
    plain = F.regexp_replace(glob, r"[\\^$.|+(){}]|\[(?![^\]]+\])", r"\\$0")
    return F.concat(F.lit(r"\A"), F.regexp_replace(F.regexp_replace(plain, r"\*", "[^/]*"), r"\?(?![^\[]*\])", "[^/]"), F.lit(r"\z"))


def matching(changes: DataFrame, globs: DataFrame) -> DataFrame:
    """``changes`` once for each glob that fits their path or its folder.

    The text before a glob's first wildcard has to start the path, which gives
    the join a key; there are only as many lengths of it as paths are long.
    """
    known = globs.select("glob", F.regexp_extract("glob", r"^[^*?\[]*", 0).alias("start"), glob_pattern(F.col("glob")).alias("pattern"))
    lengths = known.agg(F.collect_set(F.length("start"))).scalar()
    begun = changes.withColumn("lengths", lengths).select(*changes.columns, F.explode("lengths").alias("n")).filter(F.col("n") <= F.length("path"))
    folder = F.regexp_replace("path", "/[^/]*$", "")
    return (begun.withColumn("start", F.left("path", F.col("n"))).drop("n").join(known, "start")
            .filter(F.rlike("path", F.col("pattern")) | F.rlike(folder, F.col("pattern"))).drop("start", "pattern"))


def sums_at(runs_df: DataFrame, changes: DataFrame, names: list[str]) -> DataFrame:
    """``runs_df`` with the sums of all changes of its glob up to its time ``at``: days before, then within the day."""
    zero = [F.lit(0).alias(name) for name in names]
    points = changes.select("glob", "at", F.lit(None).cast("long").alias("run_id"), *names).unionByName(runs_df.select("glob", "at", "run_id", *zero))
    dated = points.withColumn("day", tx.utc_date(F.col("at")))
    before = Window.partitionBy("glob").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("glob", "day").agg(*[F.sum(name).alias(name) for name in names])
    days = days.select("glob", "day", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in names])
    # Rows of equal time are peers, so a run counts what arrived at its very moment.
    so_far = Window.partitionBy("glob", "day").orderBy("at")
    summed = dated.select("glob", "day", "run_id", *[F.sum(name).over(so_far).alias(name) for name in names]).filter(F.col("run_id").isNotNull())
    return summed.join(days, ["glob", "day"]).select("run_id", *[(F.col(name) + F.col(f"{name}_before")).alias(name) for name in names])


def corpus_seen_by_runs(spark: SparkSession, data_dir: str, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """Books that the archive held for every valid run when it was submitted, and how many of them changed since."""
    files = tables.corpus_files(spark, data_dir)
    in_band = tx.word_count(F.col("text")).between(p.min_words, p.max_words)
    versions = files.select(tx.doc_id_from_path(F.col("path"), p.path_prefix).alias("doc_id"), "path", "modified_at", "arrived_at",
                            in_band.alias("in_band"), F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    valid = runs.validate_job_arguments(spark, data_dir).filter("valid").select("run_id", F.col("input_glob").alias("glob"))
    submitted = runs.unique_runs(spark, data_dir).select("run_id", "submitted_at").join(valid, "run_id")
    named = submitted.filter(F.col("glob").isNotNull()).withColumnRenamed("submitted_at", "at")
    names = ["books", "in_band", "changed"]
    changes = stored(matching(version_changes(versions), named.select("glob").distinct()), "archive-changes")
    found = submitted.join(sums_at(named, changes, names), "run_id", "left")
    return found.select("run_id", "submitted_at", *[F.coalesce(name, F.lit(0)).cast("long").alias(out) for name, out in zip(names, ["n_books", "n_in_band", "n_changed"])])
