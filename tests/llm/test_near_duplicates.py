"""Near-duplicate components against a comparison of all pairs."""

import random

from textsieve.llm import near_duplicates as near
from textsieve.llm.components import connected_components
from textsieve.llm.near_duplicates import near_duplicates


def compare_all(rows, width=4, percent=80):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_same_as_comparing_all_pairs(spark):
    draw = random.Random(3)
    vocabulary = [f"wört{i}" for i in range(500)]
    rows = []
    for group in range(12):  # made-up texts, each followed by edits of the edit before it
        words = draw.choices(vocabulary, k=draw.choice([3, 6, 30, 120]))
        for _ in range(draw.choice([1, 2, 25])):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(draw.randrange(3)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    rows += [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One"), (1004, "oNE  "), (1005, "a b c d"), (1006, "a b c d"), (1007, "x y " * 50_000), (1008, "x  y " * 50_000)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, component long, band int").repartition(6)
    found = near_duplicates(docs, width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == compare_all(rows)


def test_no_documents_and_no_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    found = near_duplicates(spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (3, "a b c d e")], schema)).collect()
    assert sorted(map(str, ((r.n_shingles, r.component_id) for r in found))) == ["(1, 3)", "(1, None)", "(1, None)"]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_variants_that_are_not_similar_enough_are_not_compared_in_full(spark, monkeypatch):
    draw = random.Random(4)
    words, rows = [f"w{i}" for i in range(150)], []
    for i in range(120):  # made-up variants of one text, about 0.7 alike
        edits = {at + draw.randrange(4): f"edit{i}" for at in range(0, 150, 22)}
        rows.append((i, " ".join(edits.get(j, word) for j, word in enumerate(words))))
    compared, confirmed = [], near.confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near, "confirmed", counted)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == compare_all(rows)
    assert sum(compared) < 4 * len(rows)
