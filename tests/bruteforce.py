"""A plain-Python restatement of the classifier's rules, for small test tables.

It follows the rules literally (scan every candidate offset, count with
dictionaries) and shares no code with the library.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

PREFIX = "hdfs://namenode.corpus.example:8020/archive/books/"
MARKERS = ["online distributed proofreading team", "distributed proofreaders", "produced by",
           "project gutenberg", "ebook", "etext", "text file"]
NAME = "project gutenberg"
SEP = re.compile(r"[\t\n\x0b\x0c\r !\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]+")


def doc_id(path):
    return path.lower().replace(PREFIX, "").replace(".txt", "")


def current(rows):
    best, n = {}, Counter()
    for r in rows:
        d = doc_id(r["path"])
        n[d] += 1
        b = best.get(d)
        key = (r["modified_at"], r["arrived_at"])
        if b is None or key > (b["modified_at"], b["arrived_at"]) or (
                key == (b["modified_at"], b["arrived_at"]) and r["path"].encode() < b["path"].encode()):
            best[d] = r
    return {d: dict(r, n_files=n[d]) for d, r in best.items()}


def word_count(t):
    if t == "":
        return 1
    pieces = re.split(r"[^A-Za-z0-9_]+", t)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return len(pieces)


def normalize(t):
    return SEP.sub(" ", t.lower())


def starts(t, m):
    out, i = [], t.find(m)
    while i >= 0:
        out.append(i)
        i = t.find(m, i + 1)
    return out


def end_marker_at(t, s, tail):
    """True when a qualifying end marker starts at s."""
    if not t.startswith("end", s):
        return False
    for k in range(1, 11):
        e = s + 3 + k
        if t.startswith(NAME, e) and len(t) - (e + len(NAME)) <= tail:
            return True
    return False


def segment(t, head=40_000, tail=20_000):
    ends = [s + len(m) for m in MARKERS for s in starts(t, m) if s <= head]
    body_start = max(ends) if ends else None
    header_end = marker = None
    for m in MARKERS:
        if m == NAME:
            if t.startswith(m):
                header_end, marker = len(m), m
                break
            continue
        ok = [s for s in starts(t, m) if s <= head]
        if ok:
            header_end, marker = max(ok) + len(m), m
            break
    lo = max(0, len(t) - tail - 40)
    footer_start = len(t) - 1
    for s in range(lo, len(t)):
        bare = t.startswith(NAME, s) and len(t) - (s + len(NAME)) <= tail
        if bare or end_marker_at(t, s, tail):
            footer_start = s
            break
    body_end = None
    if body_start is not None:
        u = t[body_start:]
        body_end = len(t)
        for s in range(max(0, len(u) - tail - 40), len(u)):
            if end_marker_at(u, s, tail):
                body_end = body_start + s
                break
    if header_end is None:
        return None, "no_header"
    if body_start is None or body_end <= body_start:
        return None, "empty_body"
    return {0: t[:header_end], 1: t[body_start:body_end], 2: t[footer_start:]}, marker


def tokens(text):
    return [w for w in re.split(r"[^A-Za-z0-9_]+", text) if len(w) >= 5]


def is_test(d, fraction=0.3, seed=123):
    return int(hashlib.md5(f"{seed}:{d}".encode()).hexdigest()[:8], 16) < fraction * 2**32


def sections(rows, lo=17_500, hi=300_000):
    out = {}
    for d, r in current(rows).items():
        if not lo <= word_count(r["text"]) <= hi:
            continue
        secs, _ = segment(normalize(r["text"]))
        if secs:
            out[d] = secs
    return out


def train(secs, classes=(0, 1, 2), mapping=None):
    counts = defaultdict(Counter)
    for d, parts in secs.items():
        if is_test(d):
            continue
        for label, text in parts.items():
            counts[mapping.get(label, label) if mapping else label].update(tokens(text))
    model = {}
    for c in classes:
        total = sum(counts[c].values())
        model[c] = {w: k / total for w, k in counts[c].items()} if total else {}
    return model


class Smoothed(dict):
    """Counts that give (count + 1) / size for any word."""

    def get(self, word, _):
        return (super().get(word, 0) + 1) / self.size


def train_smoothed(secs):
    """Word probabilities by a Laplace estimator, None for every class without training text."""
    counts = [Smoothed() for _ in range(3)]
    for d, parts in secs.items():
        for label, text in parts.items() if not is_test(d) else ():
            for w in tokens(text):
                counts[label][w] = counts[label].setdefault(w, 0) + 1
    words = len(set().union(*counts))
    for c in counts:
        c.size = sum(c.values()) + words
    return counts if words else [{}, {}, {}]


def decide(ll, classes, tie):
    for c in classes:
        if all(ll[c] - ll[j] > 1e-9 for j in classes if j != c):
            return c
    return tie


def confusion(secs, model, n, classes=(0, 1, 2), tie=2, mapping=None):
    cells = Counter()
    for d, parts in secs.items():
        if not is_test(d):
            continue
        for label, text in parts.items():
            actual = mapping.get(label, label) if mapping else label
            toks = tokens(text)
            for b in range(len(toks) // n):
                block = toks[b * n:(b + 1) * n]
                ll = {c: sum(math.log(model[c].get(w, 1e-8)) for w in block) for c in classes}
                cells[(actual, decide(ll, classes, tie))] += 1
    return cells


def book_report(rows, lo=17_500, hi=300_000):
    out = {}
    for d, r in current(rows).items():
        n = word_count(r["text"])
        rec = {"n_words": n, "in_band": lo <= n <= hi, "reason": None, "is_test": None, "header_marker": None,
               "tokens": (None, None, None)}
        if rec["in_band"]:
            secs, why = segment(normalize(r["text"]))
            if secs is None:
                rec["reason"] = why
            else:
                rec.update(is_test=is_test(d), header_marker=why,
                           tokens=tuple(len(tokens(secs[c])) for c in (0, 1, 2)))
        out[d] = rec
    return out


def predictions(secs, model, n, classes=(0, 1, 2), tie=2):
    out = {}
    for d, parts in secs.items():
        if not is_test(d):
            continue
        for label, text in parts.items():
            toks = tokens(text)
            for b in range(len(toks) // n):
                block = toks[b * n:(b + 1) * n]
                ll = {c: sum(math.log(model[c].get(w, 1e-8)) for w in block) for c in classes}
                out[(d, label, b)] = decide(ll, classes, tie)
    return out
