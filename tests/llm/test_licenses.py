"""Licence rules on made-up statements, and base phrases against a plain count."""

import re
from itertools import product

import pytest

from textsieve.llm.licenses import HINTS, LICENSES, RULES, SPDX_IDS, detections, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def count_phrases(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(phrase)]) == phrase]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_base_phrases_and_labels(spark):
    texts = {
        "Released under the MIT License.": "mit", "MIT--license, mit\nLicense; smit license": "mit", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "licensed under the GNU Lesser General Public License, version 3.": "gpl,lgpl", "All rights reserved.": "all-rights-reserved", "é Apache License é": "apache",
        "SPDX-License-Identifier: Apache-2.0": "apache", "the exit license plate": "", "": "", "İ mit license": "mit", "general public licenses": "",
        "word " * 60_000 + "Apache License " * 3: "apache",
    }
    rows = [(i, t, "x") for i, t in enumerate([*texts, None])]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()}
    for i, text, _ in rows:
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == count_phrases(text)
        assert r.labels == texts.get(text, "") and (r.score > 0) == bool(r.labels) and r.score <= 1


def spellings(pattern):
    """Every text that a pattern of groups, alternatives, sets of characters and optional parts matches."""
    def expand(at):
        found = [""]
        while at < len(pattern) and pattern[at] not in "|)":
            if pattern.startswith("(?:", at):
                part, at = [], at + 2
                while pattern[at] != ")":
                    more, at = expand(at + 1)
                    part += more
            elif pattern[at] == "[":
                part, at = list(pattern[at + 1:pattern.index("]", at)]), pattern.index("]", at)
            else:
                at += pattern[at] == "\\"
                part = [pattern[at]]
            at += 1
            if pattern[at:at + 1] == "?":
                part, at = [*part, ""], at + 1
            found = [a + b for a, b in product(found, part)]
        return found, at

    whole, at = expand(0)
    assert at == len(pattern)
    return whole


def test_every_rule_finds_its_statement():
    reached = set()
    for label, keyword, name in LICENSES:
        for spelled in spellings(name):
            assert keyword in spelled
            for text in (f"spdx-license-identifier: {spelled}", f"licensed under the {spelled} license", f"see the {spelled} license", f"{spelled} license"):
                data = text.encode()
                assert label in {found for _, _, found, _ in detections(data)}, text
                reached |= {r for r in RULES if r.keyword in data and r.pattern.search(data)}
    for label, ids in SPDX_IDS.items():
        for spdx in ids.split():
            for text in (f"SPDX-License-Identifier: {spdx}", f"// SPDX-License-Identifier: (Made-up-1.0 OR {spdx}-or-later)"):
                data = text.lower().encode()
                assert {found for _, _, found, _ in detections(data)} == {label}, text
                reached |= {r for r in RULES if r.keyword in data and r.pattern.search(data)}
    for text in ("all rights reserved", "copyright 2001", "without warranty of any kind", "redistribution and use in source and binary forms", "permission is hereby granted, free of charge",
                 "permission to use, copy, modify, and distribute this software", "proprietary and confidential", "released into the public domain"):
        assert any(hint in text.encode() for hint in HINTS) and detections(text.encode())
        reached |= {r for r in RULES if r.keyword in text.encode() and r.pattern.search(text.encode())}
    assert reached == set(RULES)


@pytest.mark.parametrize("text, labels", [
    ("Creative Commons Attribution License", {"cc-by"}), ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"cc-by-sa"}),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", {"mit", "apache"}), ("SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note", {"gpl"}), ("Licensed under the MPL 2.0", {"mpl"}),
])
def test_notices(text, labels):
    assert {label for _, _, label, _ in detections(text.lower().encode())} == labels


def test_hundreds_of_rules_and_no_rows(spark):
    assert len(RULES) > 150
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
