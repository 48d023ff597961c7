"""Repeated passages on made-up texts."""

import random

from textsieve.llm.passages import sentence_runs, without_repeated_passages


def test_later_copies_of_a_passage_go(spark):
    draw = random.Random(4)

    def prose(sentences, words=9):
        return " ".join(" ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(words)) + "." for _ in range(sentences))

    passage, endless = prose(7), prose(1, 60)
    first, second, third, alone = prose(4), prose(3), prose(5), prose(6)
    rows = [(1, f"{first}\n{passage} {second}"), (2, f"{third} {passage}\n{first[:20]}."), (3, passage), (4, alone), (5, None), (6, ""), (7, "Short. Short. Short."),
            (8, "Short. Short. Short."), (9, f"é {endless} {second[:30]}."), (10, f"ü. {endless}"), (None, passage), (11, f"{alone[:30]}. {prose(3)} " + passage.replace(" ", "  "))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, starts int").repartition(4)
    result = without_repeated_passages(docs)
    assert result.columns == docs.columns
    found = {r.doc_id: r.text for r in result.collect()}
    before = dict(rows)
    for same in (1, 4, 5, 6, 7, 8, 9, None):
        assert found[same] == before[same]
    assert found[2] == f"{third} {first[:20]}."
    assert found[3] == "" and found[10].startswith("ü. ") and len(found[10]) < len(before[10]) / 2 and passage[:40] not in found[11] and found[11].startswith(alone[:30])


def test_any_50_shared_words_hold_a_run():
    draw = random.Random(8)
    words = lambda n, ends=" ": "".join("".join(draw.choices("abcdefghijklmnop", k=5)) + draw.choice(ends) + " " for _ in range(n))
    for i in range(600):
        shared = words(50, [" "] * 30 + ["."] * (i % 3))
        one, other = (sentence_runs(words(draw.randrange(40)) + shared + words(draw.randrange(40)))[0] for _ in range(2))
        assert set(one) & set(other)


def test_one_word_repeated(spark):
    docs = spark.createDataFrame([(1, "word " * 1000), (2, "word " * 500)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in without_repeated_passages(docs).collect()} == {1: "word " * 16, 2: ""}


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
