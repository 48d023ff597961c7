"""Profiles of the exported book-length lists.

Export files hold one length per line, separated by blank lines, with dirty
values.  Parsing keeps every readable length (a length repeated on two lines
counts twice) and flags the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.rows import keep_where
from textsieve.operators import corpus as corpus_ops
from textsieve.plans.corpus import PAGE_MAX_WORDS, PAGE_MIN_WORDS, WORDS_PER_PAGE
from textsieve.sources import tables

ASCII_SPACE_EDGES = r"^[\x09-\x0d\x20]+|[\x09-\x0d\x20]+$"
LENGTH_VALUE = r"\A([0-9]+)(\.0+)?\z"
HISTOGRAM_BINS = 500
# Length ranges of the histograms: name and inclusion test.
HISTOGRAM_RANGES = [
    ("all", None),
    ("over_500", lambda v: v > 500),
    ("upto_25000", lambda v: v <= 25_000),
    ("over_150000_upto_1000000", lambda v: (v > 150_000) & (v <= 1_000_000)),
    ("upto_20000", lambda v: v <= 20_000),
]


def parse_lengths(exports: DataFrame) -> DataFrame:
    """export_id, line_no, n_words, valid for every non-blank line."""
    trimmed = F.regexp_replace(F.col("raw"), ASCII_SPACE_EDGES, "")
    cleaned = F.replace(trimmed, F.lit(","), F.lit(""))
    rows = exports.select("export_id", "line_no", trimmed.alias("t"), cleaned.alias("c"))
    rows = rows.filter(F.col("t").isNotNull() & (F.length("t") > 0))
    valid = F.col("c").rlike(LENGTH_VALUE)
    return rows.select(
        "export_id", "line_no",
        F.when(valid, F.regexp_extract("c", LENGTH_VALUE, 1).try_cast("long")).alias("n_words"),
        valid.alias("valid"))


def parse_length_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported word-count lines parsed into lengths, unreadable ones flagged."""
    return parse_lengths(tables.length_exports(spark, data_dir))


def book_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many exported lengths, how many in the band, above 500 words, and mean pages."""
    parsed = parse_lengths(tables.length_exports(spark, data_dir))
    v = F.col("n_words")
    ok = F.col("valid")
    mid = ok & v.between(PAGE_MIN_WORDS, PAGE_MAX_WORDS)
    return parsed.agg(
        F.count_if(ok).alias("n_books"),
        F.count_if(ok & v.between(corpus_ops.CLASSIFY_MIN_WORDS, corpus_ops.CLASSIFY_MAX_WORDS)).alias("n_in_band"),
        F.count_if(ok & (v > 500)).alias("n_over_500"),
        (F.avg(F.when(mid, v)) / F.lit(float(WORDS_PER_PAGE))).alias("mean_pages"),
        F.count_if(~ok).alias("n_rejected"),
    )


def histogram(lengths: DataFrame, k: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of ``n_words`` over each named range; the maximum falls in the last bin."""
    v = F.col("n_words")
    tags = F.array(*[F.when(test(v) if test else F.lit(True), F.lit(name)) for name, test in HISTOGRAM_RANGES])
    tagged = lengths.select(v, F.explode(F.array_compact(tags)).alias("range_name"))
    # One row per range: the bounds are a fixed-size table and are broadcast.
    bounds = tagged.groupBy("range_name").agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    joined = tagged.join(F.broadcast(bounds), "range_name")
    span = (F.col("hi") - F.col("lo")).cast("double")
    raw_bin = F.floor((v - F.col("lo")).cast("double") * F.lit(k) / span)
    binned = joined.withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(F.lit(k - 1), raw_bin)).cast("int"))
    return binned.groupBy("range_name", "bin", "lo", "hi").agg(F.count(F.lit(1)).alias("cnt")).select(
        "range_name", "bin",
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")).cast("double") / F.lit(float(k))).alias("bin_lo"),
        "cnt")


def length_histogram(spark: SparkSession, data_dir: str, k: int = HISTOGRAM_BINS) -> DataFrame:
    """Histograms of the exported lengths over five ranges."""
    parsed = parse_lengths(tables.length_exports(spark, data_dir))
    return histogram(keep_where(parsed, F.col("valid"), ["n_words"]), k)
