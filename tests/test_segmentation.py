"""Header, body and footer cuts on hand-worked normalised texts."""

import pytest

from textsieve.operators import segmentation as sg

X = "alpha bravo charlie delta hotel india kilos"

CASES = [
    ("clean", f"an ebook {X} end of project gutenberg terms", "an ebook", f" {X} ", "end of project gutenberg terms"),
    ("gap", f"produced by ann for project gutenberg {X} fin", "produced by", f" {X} fin", "n"),
    ("overlap", f"an ebook {X} project gutenberg thanks", "an ebook", f" {X} project gutenberg thanks",
     "project gutenberg thanks"),
    ("inside_word", f"an etext my notebook {X}", "an etext my notebook", f" {X}", "s"),
    ("offset0", f"project gutenberg ebook {X}", "project gutenberg", f" {X}", "s"),
]
REJECTS = [
    ("not_at_offset0", f"the project gutenberg {X}", "no_header"),
    ("no_marker", X, "no_header"),
    ("nothing_after", "an ebook", "empty_body"),
]


def annotate(spark, rows, head=40, tail=40):
    df = spark.createDataFrame(rows, "doc_id string, text_norm string")
    return sg.annotate_books(df, head, tail)


def test_hand_worked_cuts(spark):
    ann = annotate(spark, [(c[0], c[1]) for c in CASES])
    secs = {(r.doc_id, r.label): r.text for r in sg.segment_sections(ann).collect()}
    for name, _, header, body, footer in CASES:
        assert secs[(name, 0)] == header, name
        assert secs[(name, 1)] == body, name
        assert secs[(name, 2)] == footer, name


def test_rejects(spark):
    ann = annotate(spark, [(c[0], c[1]) for c in REJECTS])
    got = {r.doc_id: r.reason for r in sg.only_rejects(sg.sections_and_rejects(ann)).collect()}
    assert got == {c[0]: c[2] for c in REJECTS}
    assert sg.segment_sections(ann).count() == 0


def test_offsets_and_markers(spark):
    ann = annotate(spark, [("a", "an ebook alpha bravo"), ("b", "notebook x"),
                           ("c", f"an ebook {X} project gutenberg thanks")])
    got = {r.doc_id: r for r in ann.collect()}
    assert got["a"].body_start == 8 and got["b"].body_start == 8
    assert got["b"].header_marker == "ebook"
    assert got["c"].footer_kind == "bare"
    prof = {(r.header_marker, r.footer_kind): r for r in sg.segmentation_profile(ann).collect()}
    assert prof[("ebook", "bare")].n_overlap == 1


def test_strip_footer_start_offset(spark):
    text = f"an ebook {X} end of project gutenberg terms"
    ann = annotate(spark, [("u", text)])
    r = sg.strip_footer(ann).collect()[0]
    assert r.body_end == text.index("end of project")


@pytest.mark.parametrize("offset,found", [(40_000, True), (40_001, False)])
def test_head_window_boundary(spark, offset, found):
    text = "z" * offset + "ebook" + " tail words here"
    ann = sg.annotate_books(spark.createDataFrame([("w", text)], "doc_id string, text_norm string"))
    r = ann.collect()[0]
    assert (r.body_start == offset + 5) if found else (r.body_start is None)


@pytest.mark.parametrize("after,found", [(20_000, True), (20_001, False)])
def test_tail_window_boundary(spark, after, found):
    # The archive's name must lie beyond the head window, or the body would start after it.
    text = "an ebook " + "body " * 9_000 + "end of project gutenberg" + "y" * after
    ann = sg.annotate_books(spark.createDataFrame([("w", text)], "doc_id string, text_norm string"))
    r = ann.collect()[0]
    marker_start = text.index("end of project")
    assert (r.body_end == marker_start) if found else (r.body_end == len(text))
    assert (r.footer_start == marker_start) if found else (r.footer_start == len(text) - 1)
