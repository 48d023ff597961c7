"""Line removal against a plain comparison of every line with all earlier ones."""

import random

from pyspark.sql import functions as F

from textsieve.llm import lines
from textsieve.llm.lines import repeated_lines, without_lines

SCHEMA = "doc_id long, text string, removed string"


def remove_by_comparing_all(rows, percent=80):
    earlier, result = [], {}
    for doc_id, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        kept = []
        for line in text.split("\n") if text is not None else ():
            words = set(line.lower().split())
            if not words or not any(100 * len(words & e) >= percent * len(words | e) for e in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        result[doc_id] = None if text is None else "\n".join(kept)
    return result


def test_same_as_comparing_all_lines(spark):
    draw = random.Random(5)
    lines = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.choice([3, 5, 9, 14, 40]))) for _ in range(60)]
    for line in list(lines):  # near copies of made-up lines
        words = line.split(" ")
        words[draw.randrange(len(words))] = draw.choice(["zz", "yy"])
        lines.append(" ".join(words))
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randrange(1, 6))), "other") for i in range(80)]
    rows += [(100, None, None), (101, "", None), (102, "\n\n", "x"), (103, "One  Two three\tfour five six\r", None), (104, lines[0] * 2000, None), (None, lines[1], "no id")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    result = without_lines(docs, repeated_lines(docs)).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: r.text for r in result if r.doc_id is not None} == remove_by_comparing_all(rows)
    assert [(r.text, r.removed) for r in result if r.doc_id is None] == [(lines[1], "no id")]


def test_many_variants_of_one_line(spark):
    base = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join(base[:i % 30] + [f"x{i}"] + base[i % 30 + 1:]), "") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert [r.doc_id for r in without_lines(docs, repeated_lines(docs), drop_emptied=True).collect()] == [0]


def test_short_and_unspaced_lines(spark):
    rows = [(1, "All rights reserved.\n\n著作権所有\none\ttwo\tthree\tfour\tfive\tsix", ""), (2, "kept\nall rights  reserved.\n\n著作権所有\nsix\u3000one two three four five", ""), (3, "Kept\nAll rights\n \n著作権", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id: r.text for r in without_lines(docs, repeated_lines(docs)).collect()} == {1: rows[0][1], 2: "kept\n", 3: "All rights\n \n著作権"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert without_lines(docs, repeated_lines(docs)).collect() == []


def test_long_unlike_lines_have_no_neighbours(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(600)]
    docs = spark.createDataFrame([(i, " ".join(["rare", *draw.sample(words, 150)])) for i in range(150)], "doc_id long, text string")
    assert lines.lines_with_neighbours(docs, lines.word_rarity(docs), 80).collect() == []


def test_words_end_at_white_space_of_any_script(spark):
    blanks = "\t\v\f\r \x85\xa0       　"
    texts = spark.createDataFrame([(f"é{blank}ü{blank}{blank}é",) for blank in blanks], "line string")
    assert {r[0] for r in texts.select(F.size(lines.word_hashes(F.col("line")))).collect()} == {2}
