"""Removal of repeated and nearly repeated lines by an exact set-similarity join.

A line is a set of lower-cased words.  Two sets of similarity ``t`` must share
one of their rarest words: with words ordered by rarity, only a short prefix of
each line has to be joined.  Length, position and a parity sketch bound the
overlap that a joined pair can still reach, so the join keeps few pairs
that are not similar, and the rest are verified on their full word sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.llm.storage import among, bucket_counts, read_corpus_table
from textsieve.session import stored

#: Hash buckets of the word frequencies that every task gets: as many for any vocabulary.
RARITY_BUCKETS = 1 << 16
#: A word's number is its bucket's frequency class times this, plus the upper half of its signed 64-bit hash.
CLASS_STEP = 1 << 33

#: 64-bit numbers in a line's sketch: few over all lines, more for the fewer lines that have a neighbour.
SHORT_SKETCH, LONG_SKETCH = 2, 4

SIMILARITY_PERCENT = 80
#: White space of any script, as the inside of a character class.
BLANK = r"\s\x85\p{Z}"


def word_hashes(text: Column) -> Column:
    """Distinct hashes of a line's lower-cased words.

    They have 64 bits, as two lines of one word each are told apart by a single hash.
    """
    return F.array_distinct(F.transform(F.array_remove(F.split(F.lower(text), f"[{BLANK}]+"), ""), lambda word: F.xxhash64(word)))


def lines_of(docs: DataFrame) -> DataFrame:
    """(at, line, line_id) of every line that isn't blank; ``at`` orders lines by document and place."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(f"[^{BLANK}]"))
    return lines.select(F.struct("doc_id", "line_no").alias("at"), "line", F.xxhash64("line").alias("line_id"))


def word_rarity(docs: DataFrame) -> Column:
    """Logarithmic frequency class of each hash bucket of words, counted over all texts.

    The constant has ``RARITY_BUCKETS`` numbers, whatever the vocabulary.  They
    are small, as Spark keeps the text of every plan that has them.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), f"[{BLANK}]+")).alias("word"))
    buckets = words.select(F.xxhash64("word").bitwiseAND(F.lit(RARITY_BUCKETS - 1)).alias("bucket"))
    counts = bucket_counts(buckets, RARITY_BUCKETS)
    classes = counts.select(F.array_join(F.transform("counts", lambda n: F.round(4 * F.log2(n + 1)).cast("int")), ","))
    return F.split(F.lit(classes.first()[0]), ",").cast("array<smallint>")


def by_rarity(hashes: Column, rarity: Column) -> Column:
    """Words as numbers, the rarest first; equal words get equal numbers in every line."""
    return F.sort_array(F.transform(hashes, lambda h: F.get(rarity, h.bitwiseAND(F.lit(RARITY_BUCKETS - 1)).cast("int")) * F.lit(CLASS_STEP) + F.shiftright(h, 32)))


def parity_bits(hashes: Column, part: int, parts: int) -> Column:
    """A bit for each of 64 classes of the words in one of several parts: whether it holds an odd number of them."""
    if parts > 1:
        hashes = F.filter(hashes, lambda h: F.pmod(F.shiftright(h, 6), F.lit(parts)) == part)
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))))


def sketch_columns(length: int) -> list[str]:
    return [f"sketch_{i}" for i in range(length)]


def prefixes(lines: DataFrame, rarity: Column, percent: int, sketch: int) -> DataFrame:
    """Lines given as (line_id, at, hashes), with columns size, sketch_0 ..., and prefix.

    The prefix holds the rarest words, as many as it takes for two lines of
    ``percent`` similarity to share one.  The sketch has ``sketch`` times 64
    parity bits, so two sketches differ in no more bits than the two sets
    differ in words; the longer it is, the longer the lines it tells apart.
    """
    size = F.size("hashes")
    needed = F.floor((size * percent + 99) / 100).cast("int")
    bits = [parity_bits(F.col("hashes"), i, sketch).alias(name) for i, name in enumerate(sketch_columns(sketch))]
    return lines.select("*", size.alias("size"), *bits, F.slice(by_rarity(F.col("hashes"), rarity), F.lit(1), size - needed + 1).alias("prefix"))


def prefix_words(prefixed: DataFrame) -> DataFrame:
    """One row for each word of each prefix, with its place."""
    return prefixed.select(*(c for c in prefixed.columns if c not in ("prefix", "hashes")), F.posexplode("prefix").alias("place", "word"))


def may_be_similar(percent: int, sketch: int) -> Column:
    """Whether lengths, places and sketches let the prefix rows ``a`` and ``b`` reach the similarity."""
    size_a, size_b, place_a, place_b = (F.col(f"{side}.{name}") for name in ("size", "place") for side in "ab")
    overlap = F.floor((percent * (size_a + size_b) + 99 + percent) / (100 + percent))
    within_reach = F.least(place_a, place_b) + F.least(size_a - place_a, size_b - place_b)
    differing = sum((F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))) for name in sketch_columns(sketch)), F.lit(0))
    return ((size_a * 100 >= size_b * percent) & (size_b * 100 >= size_a * percent)
            & (within_reach >= overlap) & (differing <= size_a + size_b - 2 * overlap))


def lines_with_neighbours(docs: DataFrame, rarity: Column, percent: int) -> DataFrame:
    """Ids of the lines that share a prefix word with another line they may be similar to."""
    lines = lines_of(docs).select("line_id", "at", word_hashes(F.col("line")).alias("hashes"))
    distinct = (prefixes(lines, rarity, percent, SHORT_SKETCH).groupBy("line_id")
                .agg(F.min("at").alias("at"), *(F.any_value(c).alias(c) for c in ("size", *sketch_columns(SHORT_SKETCH), "prefix"))))
    words = prefix_words(distinct).drop("line_id")  # the place of a line says as much in fewer bytes
    other = (F.col("a.word") == F.col("b.word")) & (F.col("a.at") != F.col("b.at"))
    return words.alias("a").join(words.alias("b"), other & may_be_similar(percent, SHORT_SKETCH), "left_semi").select("at").distinct()


def word_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(line_id, at, hashes) of the lines at the chosen places."""
    return among(lines_of(docs), chosen, "at").select("line_id", "at", word_hashes(F.col("line")).alias("hashes"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Ids of the later lines of those (earlier, later) pairs that are similar by their full sets."""
    both = (pairs.distinct().join(sets.select(F.col("line_id").alias("earlier"), F.col("hashes").alias("a")), "earlier")
            .join(sets.select(F.col("line_id").alias("later"), F.col("hashes").alias("b")), "later"))
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(shared * 100 >= (F.size("a") + F.size("b") - shared) * percent).select(F.col("later").alias("line_id")).distinct()


def later_similar_lines(sets: DataFrame, percent: int) -> DataFrame:
    """Ids of the lines of ``sets``, a table of prefixes with long sketches, that are similar to an earlier one.

    Most lines of a large group are like its first line or like the one before
    them, so those are tried first; only lines that match neither meet all
    earlier lines that share a prefix word.
    """
    words = prefix_words(sets)
    in_order = Window.partitionBy("word").orderBy("at")
    line = F.struct("line_id", "size", *sketch_columns(LONG_SKETCH), "place")
    tried = words.select(line.alias("b"), F.array(F.first(line).over(in_order), F.lag(line).over(in_order)).alias("tried"))
    near = tried.select("b", F.explode("tried").alias("a")).where((F.col("a.line_id") != F.col("b.line_id")) & may_be_similar(percent, LONG_SKETCH))
    ends = [F.col("a.line_id").alias("earlier"), F.col("b.line_id").alias("later")]
    quick = stored(verified(near.select(ends), sets, percent), "similar-lines")
    rest = words.join(quick, "line_id", "left_anti")
    before = (F.col("a.word") == F.col("b.word")) & (F.col("a.at") < F.col("b.at"))
    pairs = words.alias("a").join(rest.alias("b"), before & may_be_similar(percent, LONG_SKETCH)).select(ends)
    return quick.unionByName(verified(pairs, sets, percent))


def repeated_lines(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """(doc_id, removed): the places of each document's lines that resemble an earlier line.

    Lines are ordered by doc_id, then by place.  A line goes if an earlier
    line of any document, itself removed or not, has a Jaccard similarity of
    ``percent`` or more on the sets of lower-cased words, which any white space
    parts.  Blank lines, null texts and rows without a doc_id lose nothing;
    rows that share a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text")
    rarity = word_rarity(docs)
    chosen = stored(lines_with_neighbours(docs, rarity, percent), "neighbour-lines")
    sets = stored(prefixes(word_sets(docs, chosen), rarity, percent, LONG_SKETCH), "line-word-sets")
    similar = stored(later_similar_lines(sets, percent), "later-lines")
    lines = lines_of(docs).select("at", "line_id")
    marks = (lines.groupBy("line_id").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .join(similar.withColumn("similar", F.lit(True)), "line_id", "left").where("n > 1 or similar"))
    gone = lines.join(marks, "line_id").where("similar or at > first")
    return gone.groupBy("at.doc_id").agg(F.collect_set("at.line_no").alias("removed"))


def without_lines(docs: DataFrame, removed: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """``docs``, with all their columns, and the removed lines cut from their texts.

    A document that loses every line keeps an empty text, or goes if ``drop_emptied``.
    """
    joined = docs.alias("d").join(removed.alias("r"), F.col("d.doc_id") == F.col("r.doc_id"), "left")
    # A column of its own, so that a text is split once and not for each of its lines.
    lines = F.when(F.col("r.removed").isNotNull(), F.split("d.text", "\n")).alias("lines")
    joined = joined.select(F.struct("d.*").alias("d"), "r.removed", lines)
    if drop_emptied:
        joined = joined.where(F.col("removed").isNull() | (F.size("removed") < F.size("lines")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("d.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text) of every document, without the lines that resemble an earlier one."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_lines(docs, stored(repeated_lines(docs), "repeated-lines"))
