"""Changes between editions: applied to the old words they give the new ones."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from textsieve.functions.alignment import changed_places
from textsieve.plans import editions
from textsieve.sources import tables as readers

from . import bruteforce as bf


def check(old, new, changes):
    """The changes turn ``old`` into ``new``, and none could be told more closely by its edges or unique words."""
    made, at = [], 0
    for k, (start, removed, inserted) in enumerate(changes):
        assert start > at or k == 0
        assert removed or inserted
        assert old[start:start + len(removed)] == removed
        made += old[at:start] + inserted
        at = start + len(removed)
        if removed and inserted:
            assert removed[0] != inserted[0] and removed[-1] != inserted[-1]
            assert not any(Counter(old)[w] == Counter(new)[w] == 1 for w in set(removed) & set(inserted))
    assert made + old[at:] == new


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from("abcdefgh"), max_size=14), st.lists(st.sampled_from("abcdefgh"), max_size=14))
def test_changes_of_random_words(old, new):
    check(old, new, changed_places(old, new))


def test_small_edits_stay_small():
    """Also in a text in which every word occurs many times."""
    choose = random.Random(5)
    old = [f"w{choose.randint(1, 300)}" for _ in range(5000)]
    new = old[:1200] + ["w0"] + old[1200:3000] + old[3002:]
    changes = changed_places(old, new)
    check(old, new, changes)
    assert len(changes) == 2 and sum(len(removed) + len(inserted) for _, removed, inserted in changes) == 3


def versions(rows):
    out = {}
    for r in {(r["path"], r["text"], r["size_bytes"], r["modified_at"], r["arrived_at"]) for r in rows}:
        out.setdefault(bf.doc_id(r[0]), []).append(r)
    return {d: [r[1] for r in sorted(own, key=lambda r: (r[3], r[4], [-b for b in r[0].encode()] + [1], r[1].encode()))] for d, own in out.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_archive(spark, data_root, name):
    rows, got = pq.read_table(f"{data_root}/{name}/corpus_files.parquet").to_pylist(), {}
    for r in editions.edition_changes(spark, f"{data_root}/{name}").collect():
        got.setdefault((r.doc_id, r.version), []).append((r.old_start, r.old_words.split(), r.new_words.split()))
    for d, texts in versions(rows).items():
        words = [[w for w in bf.normalize(text).split(" ") if w] for text in texts]
        for i in range(1, len(texts)):
            check(words[i - 1], words[i], sorted(got.pop((d, i), []), key=lambda change: change[0]))
    assert not got


def test_ties_are_ordered_by_text(spark, tmp_path):
    row = "'a.txt' path, '{0}' text, 3L size_bytes, timestamp'2024-01-01' modified_at, timestamp'2024-01-01' arrived_at"
    spark.sql(" union all ".join("select " + row.format(text) for text in ("b x", "a x", "b x", "c x"))).write.parquet(f"{tmp_path}/corpus_files.parquet")
    found = sorted(map(tuple, editions.edition_changes(spark, str(tmp_path)).collect()))
    assert found == [("a", 1, 0, "a", "b"), ("a", 2, 0, "b", "c")]
    assert editions.numbered_versions(readers.corpus_files(spark, str(tmp_path))).count() == 3
