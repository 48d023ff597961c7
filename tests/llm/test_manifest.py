"""Roots and witnesses against a tree that is built level by level from all leaves."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from textsieve.llm import manifest as m


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of some leaves, and the siblings of each leaf by level."""
    witnesses, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    witnesses[leaf].append([nodes[j] if j != i else "*" for j in run])
        nodes, under = [digest("".join(nodes[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return nodes[0], ["/".join("".join(run) for run in witness) for witness in witnesses]


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_a_tree_over_all_rows(spark, height):
    sizes = {None: 1, "": 2, "a": 28, "b": 9, "é": 10, "z": 3, "B": 4}
    rows = [(i, source, f"text {i}") for source, n in sizes.items() for i in range(n)] + [(None, "a", "no id"), (5, "b", "same id"), (5, "b", "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, series string, digest string").repartition(5)
    found = m.manifest(docs, F.col("series"), F.col("doc_id"), m.row_digest(F.col("doc_id"), F.col("digest")), height).withColumn("folded", m.folded("leaf")).collect()

    def leaf(doc_id, text):
        return digest(("-" if doc_id is None else f"{len(str(doc_id))}:{doc_id}") + f"{len(text)}:{text}")

    series = {s: sorted((-1 if i is None else i, leaf(i, t)) for i, name, t in rows if name == s) for s in sizes}
    trees = {s: tree([leaf for _, leaf in leaves]) for s, leaves in series.items()}
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, upper = tree([trees[s][0] for s in names])
    expected = sorted((s or "", leaf, trees[s][0], root, "/".join(filter(None, [w, upper[names.index(s)]]))) for s in names for (_, leaf), w in zip(series[s], trees[s][1]))
    assert sorted((r.series or "", r.leaf, r.subroot, r.root, r.witness) for r in found) == expected
    assert {r.folded for r in found} == {root}


def test_altered_rows_are_refused(spark):
    docs = spark.createDataFrame([(i, "a\nb") for i in range(5)], "doc_id long, text string")
    listed = m.manifest(docs, F.lit("all"), F.col("doc_id"), m.row_digest(F.col("text"), F.col("doc_id")))
    changed = listed.withColumn("changed", m.row_digest(F.lit("ab"), F.col("doc_id"))).withColumn("folded", m.folded("changed"))
    assert changed.where("folded = root").count() == 0 and changed.count() == 5


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(None, None)], "doc_id long, text string")
    one = m.manifest(docs, F.col("text"), F.col("doc_id"), m.row_digest(F.col("text"))).withColumn("folded", m.folded("leaf")).first()
    assert (one.leaf, one.subroot, one.root, one.folded, one.witness) == (digest("-"),) * 4 + ("",)
    assert m.manifest(docs.limit(0), F.col("text"), F.col("doc_id"), m.row_digest(F.col("text"))).collect() == []
