"""Benchmark passages in documents, found by counting shared character q-grams.

An item of m characters with at most k edits keeps at least m - q + 1 - k*q of
its q-grams, all on diagonals (place in the document minus place in the item)
no further apart than k.  So matching q-grams are counted in overlapping bands
of diagonals; bands that reach the bound are verified by a banded alignment.
Overlapping regions of each item are searched in the same way, each with its
own bound, so that excerpts of an item are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.storage import read_corpus_table
from textsieve.session import stored

Q = 12
#: Edits allowed for each hundred characters of an item.
EDIT_PERCENT = 5
#: Shorter items could resemble a text by chance and have to stand in it exactly.
LEAST_CHARS = 40
#: Characters of a region, and from the start of one to the next: an excerpt of both together holds a whole region.
REGION_CHARS, REGION_STEP = 50, 25
#: Characters of benchmark items compared in one pass over the documents.
BLOCK_CHARS = 2_000_000
#: Bits of a q-gram's hash that a first look-up uses.
LOOKUP_BITS = 22
STEP = np.uint64(0x9E3779B97F4A7C15)


def plain_characters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points with runs of white space as one space, and their places in ``text``."""
    text = text or ""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13)) | (codes == 160)
    places = np.flatnonzero(~(blank & np.r_[True, blank[:-1]]))
    return np.where(blank, np.uint32(32), codes)[places], places


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each place."""
    if len(codes) < Q:
        return np.empty(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        one = codes.astype(np.uint64)
        two = one[:-1] * STEP + one[1:]
        four = two[:-2] * (STEP * STEP) + two[2:]
        eight = four[:-4] * (STEP * STEP * STEP) + four[4:]
        return (eight[:len(one) - Q + 1] * (STEP ^ np.uint64(0xFF00)) + four[8:]) * np.uint64(0xD6E8FEB86659FD93)


def fewest_edits(item: np.ndarray, text: np.ndarray, start: int, width: int) -> tuple[int, int]:
    """Least edits that turn ``item`` into a stretch of ``text``, and where that stretch ends.

    Only diagonals from ``start`` to ``start + width`` are looked at.
    """
    padded = np.r_[np.zeros(max(0, -start), np.uint32), text[max(0, start):start + len(item) + width], np.zeros(len(item) + width, np.uint32)]
    steps = np.arange(width)
    costs = np.zeros(width, dtype=np.int64)
    for i, char in enumerate(item):
        costs = np.minimum(costs + (padded[i:i + width] != char), np.r_[costs[1:], len(item)] + 1)
        costs = np.minimum.accumulate(costs - steps) + steps
    best = int(costs.argmin())
    return int(costs[best]), start + best + len(item)


def regions(item: np.ndarray) -> list[np.ndarray]:
    """Overlapping stretches of a longer item, the last one at its end."""
    last = len(item) - REGION_CHARS
    return [item[at:at + REGION_CHARS] for at in (*range(0, last, REGION_STEP), last)] if last > 0 else []


class BenchmarkIndex:
    """The q-grams of a block of benchmark items and their regions, for finding them in texts."""

    def __init__(self, ids: list, texts: list[str | None], edit_percent: int) -> None:
        plain = {i: codes for i, text in zip(ids, texts) if len(codes := plain_characters(text)[0]) >= Q}
        self.ids, wholes = list(plain), list(plain.values())
        parts = [(i, part) for i, item in enumerate(wholes) for part in regions(item)]
        #: Whole items come first, then the regions of all; ``item_of`` has the item of each.
        self.items = wholes + [part for _, part in parts]
        self.item_of = [*range(len(wholes)), *(i for i, _ in parts)]
        sizes = np.array([len(c) for c in self.items], dtype=np.int64)
        self.edits = np.where(sizes < LEAST_CHARS, 0, sizes * edit_percent // 100)
        self.bounds = sizes - Q + 1 - self.edits * Q
        grams = [gram_hashes(c) for c in self.items]
        hashes = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.repeat(np.arange(len(grams), dtype=np.int32), [len(g) for g in grams])[order]
        self.places = np.concatenate([np.empty(0, np.int32), *(np.arange(len(g), dtype=np.int32) for g in grams)])[order]
        self.present = np.zeros(1 << LOOKUP_BITS, dtype=bool)
        self.present[self.hashes >> np.uint64(64 - LOOKUP_BITS)] = True

    def found_in(self, text: str | None) -> list[tuple[object, int, int]]:
        """(item id, edits, end) of every item in ``text``, at its best place.

        For an item that isn't there as a whole, they are those of its best region.
        """
        codes, original = plain_characters(text)
        grams = gram_hashes(codes)
        at = np.flatnonzero(self.present[grams >> np.uint64(64 - LOOKUP_BITS)])
        if not len(self.items) or len(at) < self.bounds.min():
            return []
        first, last = (np.searchsorted(self.hashes, grams[at], side) for side in ("left", "right"))
        many = last - first
        entry = np.repeat(first - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(many.sum())
        owner, diagonal = self.owners[entry], np.repeat(at, many) - self.places[entry]
        width = self.edits[owner] + 1
        bands, counts = np.unique(np.stack([owner, diagonal // width]), axis=1, return_counts=True)
        counted = dict(zip(map(tuple, bands.T.tolist()), counts.tolist()))
        best: dict[int, tuple[int, int]] = {}
        whole: set[int] = set()
        for item, band in sorted({(i, b - before) for i, b in counted for before in (0, 1)}):
            of = self.item_of[item]
            if (item < len(self.ids) or of not in whole) and counted.get((item, band), 0) + counted.get((item, band + 1), 0) >= self.bounds[item]:
                wide, most = int(self.edits[item]) + 1, int(self.edits[item])
                found = fewest_edits(self.items[item], codes, band * wide - most, 2 * wide + 2 * most)
                if found[0] <= most:
                    best[of] = min(found, best.get(of, found))
                    if item < len(self.ids):
                        whole.add(of)
        return [(self.ids[i], edits, int(original[min(end, len(original)) - 1]) + 1) for i, (edits, end) in sorted(best.items())]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """(doc_id, item_id, edits, ends_at) of every benchmark item that stands in a document.

    An item counts as found when some stretch of the text differs from it by at
    most ``edit_percent`` edits for each hundred characters, regardless of
    upper case and the amount of white space.  So does an item of which only an
    excerpt stands there: some region of 50 characters with as few edits for its length,
    which any excerpt of 75 characters holds.  ``ends_at`` is the character
    after the stretch.  Items of fewer than 40 characters are found without
    edits only.  Null texts, and items that are null or have fewer than 12
    characters, which many texts hold by chance, match nothing.  The items are
    compared in blocks of bounded size, each in one pass over the documents.
    Items that share an id count as one; other columns are ignored.
    """
    items = benchmark.select("item_id", "text").where(F.length("text") >= Q)
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, edits int, ends_at long"
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows], edit_percent)

        def search(batches: Iterator[pd.DataFrame], index: BenchmarkIndex = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                matches = [(i, *match) for i, text in zip(batch["doc_id"].astype(object), batch["text"]) for match in index.found_in(text)]
                yield pd.DataFrame(matches, columns=["doc_id", "item_id", "edits", "ends_at"])

        found.append(docs.select("doc_id", "text").mapInPandas(search, schema))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark item or excerpt of one stands."""
    found = stored(benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with a passage of the benchmark, a row for each item in it."""
    return benchmark_passages(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
