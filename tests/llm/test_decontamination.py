"""Benchmark search against a full edit-distance table, on made-up texts."""

import random

from textsieve.llm.decontamination import benchmark_passages, without_benchmark

LETTERS = "abcdefghij é"


def least_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def edits_found(item, text):
    """Least edits of the item or else of a region of it, or None if there are too many in each."""
    if (edits := least_edits(item, text)) <= len(item) * 5 // 100:
        return edits
    starts = {*range(0, len(item) - 50, 25), len(item) - 50} if len(item) > 50 else ()
    return min((e for at in starts if (e := least_edits(item[at:at + 50], text)) <= 2), default=None)


def edited(draw, text, edits):
    for _ in range(edits):
        at, how = draw.randrange(len(text)), draw.randrange(3)
        text = text[:at] + ("" if how == 0 else draw.choice("xyz")) + text[at + (how != 1):]
    return text


def test_same_as_full_edit_distance(spark):
    draw = random.Random(11)
    words = lambda n: " ".join("".join(draw.choices(LETTERS[:-2], k=draw.randrange(2, 9))) for _ in range(n))
    items = [(i, words(draw.randrange(10, 40))) for i in range(8)]
    docs = []
    for i in range(60):
        item = items[i % 8][1]
        docs.append((i, words(20) + " " + edited(draw, item, i * len(item) // 1000) + " " + words(draw.randrange(20)), "x"))
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in benchmark_passages(frame, benchmark).collect()}
    expected = {(d, i): e for d, text, _ in docs for i, item in items if (e := edits_found(item, text)) is not None}
    assert len(expected) > 20 and found == expected


def test_excerpts_and_short_items(spark):
    draw = random.Random(3)
    words = lambda n: " ".join("".join(draw.choices(LETTERS[:-2], k=6)) for _ in range(n))
    item, short = words(50), words(3)
    rows = [(i, f"{words(9)}\n{item[i * 25:i * 25 + 75]}\n{words(9)}") for i in range(10)] + [(20, f"{words(9)} {short} {words(9)}"), (21, f"{words(9)} {short[:9]}z{short[10:]}"), (22, words(60))]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item), (2, short)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_passages(docs, benchmark).collect()) == [*((i, 1) for i in range(10)), (20, 2)]
    assert sorted(r.doc_id for r in without_benchmark(docs, benchmark).collect()) == [21, 22]


def test_odd_rows(spark):
    item = "What is the capital of the made-up country of Examplia, and why?"
    rows = [(1, None, None), (2, "", None), (3, item, None), (4, "so:\n" + item.upper().replace(" ", " \n"), None), (5, "x" * 300_000 + item, "a"), (6, item[:30], None), (None, item, None), (3, item, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found_id string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "short")], "item_id long, text string")
    found = benchmark_passages(docs, benchmark).collect()
    assert sorted((str(r.doc_id), r.item_id, r.edits) for r in found) == [("3", 7, 0), ("3", 7, 0), ("4", 7, 0), ("5", 7, 0), ("None", 7, 0)]
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "6", "None"]
    assert benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_planted_items_are_found(spark, sf001):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    exact = {(d, r.item_id) for r in benchmark.collect() for d, text in texts if r.text in text}
    assert exact and exact <= {(r.doc_id, r.item_id) for r in benchmark_passages(docs, benchmark).collect()}
