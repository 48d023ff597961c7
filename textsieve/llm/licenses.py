"""Licence statements in texts, by ordered signature rules.

Every licence has a name pattern and a keyword; a few phrasings around the name
give its rules.  Its SPDX identifiers have rules of their own.  A rule's regular expression only runs on texts that hold its
keyword.  Where detections overlap, rules of higher priority win, and what lies
inside a winner is dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.hashing import runs_of, text_bytes
from textsieve.llm.storage import read_corpus_table

#: A label, a word that its statements always hold, and the licence's name as a regular expression.
LICENSES = [
    ("0bsd", "bsd", r"(?:0bsd|(?:zero|0)[- ]clause bsd)"),
    ("afl", "academic", r"academic free"),
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("agpl", "agpl", r"(?:gnu )?agpl(?:v[13])?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("artistic", "artistic", r"artistic"),
    ("beerware", "beer", r"beer-?ware"),
    ("boost", "boost", r"boost software"),
    ("boost", "bsl", r"bsl-1\.0"),
    ("bsd", "bsd", r"(?:(?:[234]|two|three|four)[- ]clause |new |simplified |modified )?bsd"),
    ("cc-by", "by", r"cc[- ]by"),
    ("cc-by", "attribution", r"creative commons attribution"),
    ("cc-by-nc", "nc", r"cc[- ]by-nc"),
    ("cc-by-nc", "commercial", r"creative commons attribution-non-?commercial"),
    ("cc-by-nc-nd", "nd", r"cc[- ]by-nc-nd"),
    ("cc-by-nc-nd", "deriv", r"creative commons attribution-non-?commercial-no-?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "sa", r"cc[- ]by-nc-sa"),
    ("cc-by-nc-sa", "alike", r"creative commons attribution-non-?commercial-share-?alike"),
    ("cc-by-nd", "nd", r"cc[- ]by-nd"),
    ("cc-by-nd", "deriv", r"creative commons attribution-no-?deriv(?:ative)?s"),
    ("cc-by-sa", "sa", r"cc[- ]by-sa"),
    ("cc-by-sa", "alike", r"creative commons attribution-share-?alike"),
    ("cc0", "cc0", r"cc0"),
    ("cddl", "distribution", r"common development and distribution"),
    ("cddl", "cddl", r"cddl"),
    ("cecill", "cecill", r"cecill"),
    ("cpl", "common", r"common public"),
    ("epl", "eclipse", r"eclipse public"),
    ("epl", "epl", r"epl"),
    ("eupl", "european", r"european union public"),
    ("eupl", "eupl", r"eupl"),
    ("fdl", "documentation", r"(?:gnu )?free documentation"),
    ("fdl", "fdl", r"(?:gnu |g)?fdl"),
    ("gpl", "gpl", r"(?:gnu )?gpl(?:v[123])?"),
    ("gpl", "general", r"(?:gnu )?general public"),
    ("isc", "isc", r"isc"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"),
    ("lgpl", "library", r"(?:gnu )?library general public"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?:v[23])?"),
    ("mit", "mit", r"mit"),
    ("mpl", "mozilla", r"mozilla public"),
    ("mpl", "mpl", r"mpl"),
    ("ms-pl", "microsoft", r"microsoft public"),
    ("ms-pl", "ms-pl", r"ms-pl"),
    ("odbl", "database", r"open (?:data commons open )?database"),
    ("odbl", "odbl", r"odbl"),
    ("ofl", "font", r"(?:sil )?open font"),
    ("ofl", "ofl", r"(?:sil )?ofl"),
    ("openssl", "openssl", r"openssl"),
    ("php", "php", r"php"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf", "python", r"python software foundation"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl", "universal", r"universal permissive"),
    ("upl", "upl", r"upl"),
    ("w3c", "w3c", r"w3c software"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib"),
    ("zpl", "zope", r"zope public"),
]
#: What may stand around a name, with a priority and how sure it makes the rule.
PHRASINGS = [
    (4, 1.0, r"spdx-license-identifier: *{name}(?:-[0-9.]+)?(?:-only|-or-later)?"),
    (3, 0.95, r"(?:licen[sc]ed|released|distributed|available|published|redistribut\w+) under (?:the |an? )?(?:terms of (?:the )?)?{name}(?: licen[sc]e)?(?:,? v(?:ersion)? ?[0-9.]*[0-9]| [0-9.]*[0-9])?"),
    (2, 0.9, r"(?:under|see|accept|by) (?:the )?(?:terms of (?:the )?)?{name} licen[sc]e(?:,? v(?:ersion)? ?[0-9.]*[0-9])?"),
    (1, 0.7, r"{name} licen[sc]e(?:,? v(?:ersion)? ?[0-9.]*[0-9])?"),
]
#: Each licence's SPDX identifiers, without the ending that says whether later versions hold too.
SPDX_IDS = {
    "0bsd": "0BSD", "afl": "AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0", "agpl": "AGPL-1.0 AGPL-3.0", "apache": "Apache-1.0 Apache-1.1 Apache-2.0",
    "artistic": "Artistic-1.0 Artistic-1.0-cl8 Artistic-1.0-Perl Artistic-2.0", "beerware": "Beerware", "boost": "BSL-1.0",
    "bsd": "BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-2-Clause-Views BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSD-4-Clause-UC",
    "cc-by": "CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0", "cc-by-nc": "CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0",
    "cc-by-nc-nd": "CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0",
    "cc-by-nc-sa": "CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0",
    "cc-by-nd": "CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0", "cc-by-sa": "CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0",
    "cc0": "CC0-1.0", "cddl": "CDDL-1.0 CDDL-1.1", "cecill": "CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C", "cpl": "CPL-1.0",
    "epl": "EPL-1.0 EPL-2.0", "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2", "fdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3", "gpl": "GPL-1.0 GPL-2.0 GPL-3.0", "isc": "ISC",
    "lgpl": "LGPL-2.0 LGPL-2.1 LGPL-3.0", "mit": "MIT MIT-0 MIT-Modern-Variant", "mpl": "MPL-1.0 MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception", "ms-pl": "MS-PL",
    "odbl": "ODbL-1.0", "ofl": "OFL-1.0 OFL-1.1", "openssl": "OpenSSL", "php": "PHP-3.0 PHP-3.01", "postgresql": "PostgreSQL", "psf": "PSF-2.0 Python-2.0",
    "unlicense": "Unlicense", "upl": "UPL-1.0", "w3c": "W3C W3C-19980720 W3C-20150513", "wtfpl": "WTFPL", "zlib": "Zlib zlib-acknowledgement", "zpl": "ZPL-1.1 ZPL-2.0 ZPL-2.1",
}
#: An identifier behind its tag, or further on in an expression of several; the group is what counts as the statement.
SPDX_PHRASING = r"spdx-license-identifier:[\s(]*(?:[a-z0-9.+-]+[\s)]+(?:and|or|with)[\s(]+)*({id}(?:-only|-or-later|\+)?)"
#: Statements without a licence's name: label, keyword, priority, certainty, pattern.
STATEMENTS = [
    ("all-rights-reserved", "reserved", 1, 0.8, r"all rights reserved"),
    ("copyright", "copyright", 0, 0.5, r"copyright (?:\(c\) |© ?)?[0-9]{4}"),
    ("no-warranty", "warranty", 1, 0.6, r"without (?:any )?warranty(?: of any kind)?"),
    ("bsd", "redistribution", 2, 0.9, r"redistribution and use in source and binary forms"),
    ("mit", "permission", 2, 0.9, r"permission is hereby granted, free of charge"),
    ("isc", "permission", 2, 0.9, r"permission to use, copy, modify, and(?:/or)? distribute this software"),
    ("proprietary", "confidential", 1, 0.6, r"(?:proprietary and confidential|confidential and proprietary)"),
    ("public-domain", "domain", 1, 0.8, r"(?:dedicated to|released into|in) the public domain"),
]
#: Phrases that are counted wherever their words stand one after the other.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    priority: int
    certainty: float
    pattern: re.Pattern[bytes]


def rule(label: str, keyword: str, priority: int, certainty: float, pattern: str) -> Rule:
    spaced = pattern.replace(" ", r"\s+").replace(r"\s+*", r"\s*").replace(r"\s+?", r"\s*")
    return Rule(label, keyword.encode(), priority, certainty, re.compile(rb"(?<![0-9a-z\x80-\xff])(?:" + spaced.encode() + rb")(?![0-9a-z\x80-\xff])"))


RULES = sorted([rule(label, keyword, priority, certainty, around.format(name=name)) for label, keyword, name in LICENSES for priority, certainty, around in PHRASINGS]
               + [rule(label, "spdx-license-identifier", 4, 1.0, SPDX_PHRASING.format(id=re.escape(spdx.lower()))) for label, ids in SPDX_IDS.items() for spdx in ids.split()]
               + [rule(*statement) for statement in STATEMENTS], key=lambda r: -r.priority)
#: One of these stands in every text that any rule matches.
HINTS = tuple(w.encode() for w in ("licen", "copyright", "reserved", "warrant", "redistribut", "permission", "proprietary", "domain", "released", "distributed", "available", "published"))
BASE = {label: re.compile(rb"(?<![0-9a-z\x80-\xff])" + rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+".join(phrase.encode().split()) + rb"(?![0-9a-z\x80-\xff])")
        for phrase, label in BASE_PHRASES.items()}


def detections(data: bytes) -> list[tuple[int, int, str, float]]:
    """(start, end, label, certainty) of the winning rules in lower-cased text, in text order."""
    won: list[tuple[int, int, str, float]] = []
    if any(hint in data for hint in HINTS):
        spans = [(r, *m.span(r.pattern.groups)) for r in RULES if r.keyword in data for m in r.pattern.finditer(data)]
        matches = [(-r.priority, start - end, start, end, r) for r, start, end in spans]
        for _, _, start, end, r in sorted(matches, key=lambda m: m[:4]):
            if not any(a <= start and end <= b for a, b, _, _ in won):
                won.append((start, end, r.label, r.certainty))
    return sorted(won)


def scan(text: str | None) -> tuple:
    """What ``licenses_column`` says of one text."""
    codes = text_bytes(text)
    data = codes.tobytes()
    starts, _ = runs_of(((codes >= 48) & (codes <= 57)) | ((codes >= 97) & (codes <= 122)) | (codes >= 128))
    base = sorted((m.start(), label) for label, pattern in BASE.items() if b"license" in data for m in pattern.finditer(data))
    places = np.searchsorted(starts, [at for at, _ in base])
    found = detections(data)
    base_labels = sorted({label for _, label in base})
    certainty = [1.0] * bool(base) + [sure for *_, sure in found]
    statements = [{"start": a, "end": b, "label": label} for a, b, label, _ in found]
    return (len(starts), len(base), int(places[0]) if base else None, int(places[-1]) if base else None, ",".join(base_labels),
            ",".join(sorted({*base_labels, *(label for _, _, label, _ in found)})), max(certainty, default=0.0), statements)


FIELDS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string", "labels": "string", "score": "double",
          "statements": "array<struct<start:long,end:long,label:string>>"}


def licenses_column(text: str = "text") -> Column:
    """Column of everything found in a text column; ``statements`` has byte places in its UTF-8 form."""

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in FIELDS.items()))
    def find(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(t) for t in texts], columns=list(FIELDS))
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return find(F.col(text))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Words, licence phrases, labels, score and statements of every row, by doc_id.

    ``first_word`` and ``last_word`` are the places of the first and last base
    phrase, counted in words, and null without one.  Null and empty texts have
    no words and no labels and score 0.  Other columns are ignored.
    """
    return docs.select("doc_id", licenses_column().alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and statements of every document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
