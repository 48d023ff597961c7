"""Merkle manifest of a dataset: one root for all rows, and a witness that ties each row to it.

Leaves are appended in order to a tree that keeps only its open subtrees.
Whenever nodes complete a run, each one's siblings extend the witnesses of all
leaves below it.  Blocks of leaves grow on many machines at once; their roots
are appended to the next tree in the same way, up to the root of the series,
and the roots of all series to the last tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsieve.llm.numbering import never_null, numbered
from textsieve.session import stored

#: Consecutive nodes that are hashed together, and levels of the tree over one block of leaves.
RUN, HEIGHT = 3, 7
#: In a witness: the place of the node itself among its siblings, and the end of a level.
SELF, LEVEL = "*", "/"


class OpenSubtrees:
    """A tree over the leaves appended so far, with the witness of each leaf as far as it is known."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self.open: list[list[tuple[str, int, int]]] = []

    def append(self, digest: str) -> None:
        at = len(self.witnesses)
        self.witnesses.append([])
        self._add(0, digest, at, at + 1)

    def _add(self, level: int, digest: str, first: int, end: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first, end))
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        nodes, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in nodes]
        for at, (_, first, end) in enumerate(nodes):
            siblings = "".join([*digests[:at], SELF, *digests[at + 1:]])
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), nodes[0][1], nodes[-1][2])

    def close(self, height: int) -> str:
        """Complete the runs that are left below ``height``, and return the root there."""
        for level in range(height):
            if self.open[level]:
                self._complete(level)
        return self.open[height][0][0]


def height_of(leaves: int) -> int:
    """Levels above so many leaves."""
    height = 0
    while RUN ** height < leaves:
        height += 1
    return height


def grow(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """Add ``top`` and ``witness`` to rows that come block by block, in order; a block has ``height`` levels."""
    waiting: list[pa.RecordBatch] = []
    tree = OpenSubtrees()
    for batch in batches:
        waiting.append(batch)
        tops, witnesses = [], []
        for digest, place, members in zip(*(batch[name].to_pylist() for name in ("digest", "place", "members"))):
            tree.append(digest)
            size = len(tree.witnesses)
            if size == RUN ** height or place + 1 == members:
                tops += [tree.close(min(height, height_of(members)))] * size
                witnesses += map(LEVEL.join, tree.witnesses)
                tree = OpenSubtrees()
        rows = pa.Table.from_batches(waiting)
        done = rows.slice(0, len(tops)).append_column("top", pa.array(tops, pa.string())).append_column("witness", pa.array(witnesses, pa.string()))
        yield from done.to_batches()
        waiting = rows.slice(len(tops)).to_batches()


def with_witnesses(leaves: DataFrame, series: str, order: list[str], height: int) -> DataFrame:
    """``leaves`` with the ``top`` of their series' tree and the ``witness`` that leads there from ``digest``."""
    size = RUN ** height
    blocks = numbered(leaves, series, order).withColumn("block", F.floor(F.col("place") / size))
    in_order = blocks.repartition(series, "block").sortWithinPartitions(series, "block", "place")
    schema = T.StructType([*in_order.schema, T.StructField("top", T.StringType()), T.StructField("witness", T.StringType())])
    grown = stored(in_order.mapInArrow(partial(grow, height=height), schema), "witnesses")
    if (grown.agg(F.max("members")).first()[0] or 0) > size:
        roots = grown.where(F.col("place") % size == 0).select(series, F.col("block").alias("position"), F.col("top").alias("digest"))
        above = with_witnesses(roots, series, ["position"], height).select(series, F.col("position").alias("block"), F.col("top").alias("higher"), F.col("witness").alias("rest"))
        joined = F.coalesce(joined_levels("witness", "rest"), F.col("witness"))
        grown = grown.join(above, [series, "block"], "left").withColumn("witness", joined).withColumn("top", F.coalesce("higher", "top"))
    return grown.select(*leaves.columns, "top", "witness")


def joined_levels(lower: str, upper: str) -> Column:
    """Witness that goes on from the top of ``lower`` by ``upper``; either may have no level."""
    return F.concat_ws(LEVEL, F.nullif(F.col(lower), F.lit("")), F.nullif(F.col(upper), F.lit("")))


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value after its length in bytes and a colon, a dash for a null."""
    def spelled(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value.cast("string")), F.lit(":"), value.cast("string")), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, columns)).cast("binary"), 256)


def manifest(rows: DataFrame, series: Column, order: Column, leaf: Column, height: int = HEIGHT) -> DataFrame:
    """``rows`` with ``leaf``, the ``subroot`` of their series, the ``root`` of all, and the ``witness`` of the leaf.

    A series may hold any share of the rows.  Nulls come first among series
    and in the order; rows that are equal in both are ordered by their leaves,
    so repeated rows give the same root in any order.  Without rows there is no root.
    """
    packed = F.struct(*[F.col(f"`{name}`") for name in rows.columns])
    leaves = stored(rows.select(never_null(series).alias("series"), order.alias("position"), leaf.alias("digest"), packed.alias("row")), "leaves")
    grown = with_witnesses(leaves, "series", ["position", "digest"], height)
    tops = stored(grown.groupBy("series").agg(F.first("top").alias("digest")), "series-roots")
    whole = with_witnesses(tops.withColumn("all", F.lit("")), "all", ["series"], height)
    roots = whole.select("series", F.col("top").alias("root"), F.col("witness").alias("rest"))
    return grown.join(roots, "series").select("row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", joined_levels("witness", "rest").alias("witness"))


def siblings(witness: str = "witness") -> Column:
    """All digests of a witness in a row: level by level, left to right."""
    return F.translate(witness, SELF + LEVEL, "")


def folded(leaf: str, witness: str = "witness") -> Column:
    """The root that a leaf leads to by a witness; the manifest's own root only for the row that the witness was made for."""
    levels = F.filter(F.split(witness, LEVEL), lambda level: level != "")
    return F.aggregate(levels, F.col(leaf), lambda digest, level: F.sha2(F.replace(level, F.lit(SELF), digest).cast("binary"), 256))
