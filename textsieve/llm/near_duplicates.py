"""Near-duplicate documents by b-bit MinHash.

Each document is the set of its word shingles.  Many hash functions give the
set's minima: bands of them propose pairs, and two low bits of each, packed,
estimate a pair's similarity by counting bits.  Parity bits of each set bound
how many shingles two sets differ in, which tells apart those that are almost
similar enough.  Links are confirmed on the full sets.  Equal sets are one node from the start, and within a band's bucket
each document is tried with few others first; only pairs that could still join
two components are compared after that, so a large group costs no pair table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.llm.components import connected_components
from textsieve.llm.hashing import BASE, BYTE_VALUES, mixed, odd_numbers, runs_of, span_hashes, text_bytes
from textsieve.llm.storage import among, read_corpus_table
from textsieve.session import stored

#: Hash functions, those of them in bands, and minima in a band: at similarity 0.8, five in 100 million pairs share no band.
MINIMA, BANDED, BAND = 256, 128, 4
#: Most of the 256 two-bit codes in which similar pairs differ: 38 on average at 0.8, and five standard deviations more.
MOST_DIFFERING = 67
#: 64-bit numbers that hold those codes of a document, and those that hold its parity bits after them.
CODE_WORDS, PARITY_WORDS = MINIMA // 32, 8
#: Partners that each document is first confirmed with.
FIRST_PARTNERS = 4

FACTORS, OFFSETS = (odd_numbers(MINIMA, seed).astype(np.uint32) for seed in (1, 2))
BAND_FACTORS = odd_numbers(BAND, 3)


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; a shorter text is one run.

    A-Z is lower-cased and words stand between ASCII white space.
    """
    data = text_bytes(text)
    starts, ends = runs_of((data != 32) & ((data < 9) | (data > 13)))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    words = span_hashes(BYTE_VALUES[data], starts, ends)
    first = np.arange(max(1, len(words) - width + 1))
    return np.unique(span_hashes(words, first, np.minimum(first + width, len(words))))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048] * FACTORS + OFFSETS).min(axis=0), out=least)
    return least


def packed_bits(least: np.ndarray) -> np.ndarray:
    """Two low bits of each minimum, in eight 64-bit numbers."""
    bits = mixed(least.astype(np.uint64)) & np.uint64(3)
    return np.bitwise_or.reduce(bits.reshape(-1, 32) << (2 * np.arange(32, dtype=np.uint64)), axis=1)


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """A bit for each class of hashes, in 64-bit numbers: whether the set has an odd number of that class.

    Two sets differ in at least as many elements as their parity bits differ in.
    """
    odd = np.bincount((mixed(hashes) % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def signatures(width: int, text: str = "text") -> Column:
    """Column of (size, set_id, bands, bits) of a text column; bits are the packed codes, then the parity bits."""

    @F.pandas_udf("size long, set_id array<long>, bands array<long>, bits array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        with np.errstate(over="ignore"):
            for text in texts:
                hashes = shingle_hashes(text, width)
                least = minima(hashes)
                bands = least[:BANDED].reshape(-1, BAND).astype(np.uint64)
                keys = mixed((bands * BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64) * BASE)
                whole = np.array([hashes.sum(dtype=np.uint64), mixed(hashes * BASE).sum(dtype=np.uint64)])
                rows.append((len(hashes), *(x.view(np.int64) for x in (whole, keys, np.r_[packed_bits(least), parity_bits(hashes)]))))
        return pd.DataFrame(rows, columns=["size", "set_id", "bands", "bits"])

    return sign(F.col(text))


def differing(a: str, b: str) -> Column:
    """In how many of the packed two-bit codes ``a`` and ``b`` differ."""
    total = F.lit(0)
    for i in range(CODE_WORDS):
        x = F.get(F.col(a), F.lit(i)).bitwiseXOR(F.get(F.col(b), F.lit(i)))
        total = total + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return total


def may_be_linked(a: str, b: str, size_a: str, size_b: str, percent: int) -> Column:
    """Whether the estimate and the parity bits let two sets reach ``percent`` similarity."""
    apart = F.lit(0)
    for i in range(CODE_WORDS, CODE_WORDS + PARITY_WORDS):
        apart = apart + F.bit_count(F.get(F.col(a), F.lit(i)).bitwiseXOR(F.get(F.col(b), F.lit(i))))
    return (differing(a, b) <= MOST_DIFFERING) & (apart * (100 + percent) <= (F.col(size_a) + F.col(size_b)) * (100 - percent))


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar."""

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(text, width).view(np.int64) for text in texts], dtype=object)

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def reach(a: np.ndarray, b: np.ndarray) -> bool:
            both = np.concatenate([a, b])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            return 100 * shared >= percent * (len(both) - shared)

        return pd.Series([reach(a, b) for a, b in zip(left, right)], dtype=bool)

    pairs = stored(pairs, "candidate-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(among(docs, nodes, "doc_id").select("doc_id", shingles("text").alias("hashes")), "shingle-sets")
    left, right = (sets.select(F.col("doc_id").alias(side), F.col("hashes").alias(f"{side}_set")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("a_set", "b_set")).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; component_id is the smallest
    doc_id reachable over links.  Null texts and texts without words are linked
    with nothing.  A row without a doc_id is never linked and has no component.
    Rows that share a doc_id count as one document.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.select("doc_id", signatures(width).alias("s")).select("doc_id", "s.*"), "signatures")
    usable = signed.where("doc_id is not null and size > 0")
    sets = usable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *(F.any_value(c).alias(c) for c in ("size", "bands", "bits")))
    sets = stored(sets, "distinct-sets")
    entries = sets.select(F.explode("bands").alias("band"), "doc_id")
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(entries.join(shared, "band", "left_semi"), "shared-bands")
    bits_a, bits_b = (sets.select(F.col("doc_id").alias(side), F.col("size").alias(f"{side}_size"), F.col("bits").alias(f"{side}_bits")) for side in "ab")

    in_order = Window.partitionBy("band").orderBy("doc_id")
    tried = entries.select(F.col("doc_id").alias("b"), F.array(F.first("doc_id").over(in_order), F.lag("doc_id").over(in_order)).alias("tried"))
    near = tried.select("b", F.explode("tried").alias("a")).where("a <> b").distinct()
    near = near.join(bits_a, "a").join(bits_b, "b").where(may_be_linked("a_bits", "b_bits", "a_size", "b_size", percent))
    near = near.select("a", "b", differing("a_bits", "b_bits").alias("differing"))
    best = F.row_number().over(Window.partitionBy("b").orderBy("differing", "a"))
    near = near.withColumn("place", best).where(F.col("place") <= FIRST_PARTNERS)
    links = stored(confirmed(near.select("a", "b"), docs, width, percent), "links")

    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = entries.join(groups, "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = grouped.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    apart = grouped.join(split, "band", "left_semi").join(sets.select("doc_id", "size", "bits"), "doc_id")
    across = (F.col("a.band") == F.col("b.band")) & (F.col("a.component") < F.col("b.component")) & may_be_linked("a.bits", "b.bits", "a.size", "b.size", percent)
    rest = apart.alias("a").join(apart.alias("b"), across).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    across_links = stored(confirmed(rest, docs, width, percent), "links")
    joined = groups.select(F.col("doc_id").alias("a"), F.col("component").alias("b")).unionByName(across_links)

    groups = connected_components(joined).withColumnRenamed("node", "first")
    members = signed.select("doc_id", "size", "set_id").join(sets.select("set_id", F.col("doc_id").alias("first")), "set_id", "left").join(groups, "first", "left")
    component = F.when(F.col("size") > 0, F.coalesce("component", "first", "doc_id")).otherwise(F.col("doc_id"))
    return members.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of four words; the first of each is kept."""
    found = near_duplicates(read_corpus_table(spark, data_dir, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_first_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are the first of their near-duplicate group.

    Texts without words, and rows without a doc_id, are no duplicates and stay.
    """
    later = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("later_id")).distinct()
    later = stored(later, "later-duplicates")
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")
