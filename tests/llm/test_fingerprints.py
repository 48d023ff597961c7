"""Merkle fingerprints of made-up texts."""

from textsieve.llm.fingerprints import differing_pieces, fingerprint, fingerprint_column, likeness, likeness_column

TEXT = "\n".join(f"Paragraph {i} says one thing, then another; it ends here. A second sentence follows {i}." for i in range(40))


def test_equal_and_edited_texts():
    edited = TEXT.replace("Paragraph 7 says one thing", "Paragraph 7 says nothing")
    assert fingerprint(TEXT) == fingerprint(str(TEXT)) != fingerprint(edited)
    assert likeness(fingerprint(TEXT), fingerprint(TEXT)) == 1
    assert 0.98 < likeness(fingerprint(TEXT), fingerprint(edited)) < 1
    assert differing_pieces(fingerprint(TEXT), fingerprint(edited))[2:] == (1, 1)
    half = TEXT[:len(TEXT) // 2] + "Something else. " * 100
    assert 0.3 < likeness(fingerprint(TEXT), fingerprint(half)) < 0.8
    assert likeness(fingerprint(TEXT), fingerprint("Nothing in common at all")) == 0


def test_texts_that_differ_only_in_breaks_or_order():
    texts = ["a. b. c.", "a.\nb. c.", "a. b.\nc.", "b. a. c.", "a. b. c. ", "", "\n", " ", "x" * 500, "x" * 501]
    assert len({fingerprint(t) for t in texts}) == len(texts)
    assert all(likeness(fingerprint(a), fingerprint(b)) < 1 for a in texts for b in texts if a != b)


def test_columns(spark):
    rows = spark.createDataFrame([(1, TEXT, TEXT), (2, None, ""), (3, TEXT, None), (4, TEXT * 50, TEXT)], "doc_id long, a string, b string")
    signed = rows.select("doc_id", fingerprint_column("a").alias("x"), fingerprint_column("b").alias("y"))
    near = {r.doc_id: r.near for r in signed.select("doc_id", likeness_column("x", "y").alias("near")).collect()}
    assert near[1] == near[2] == 1 and near[3] == 0 and 0 < near[4] < 0.1
