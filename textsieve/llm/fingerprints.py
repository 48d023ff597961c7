"""Fingerprints of texts as Merkle trees: sections of paragraphs of short pieces.

A fingerprint spells out the tree: the root's hash, then the pieces' hashes,
grouped into paragraphs and sections.  Equal roots mean equal texts; where
roots differ, only branches that differ have to be followed to the edits.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from itertools import chain

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A piece ends after punctuation, and after so many characters.
PIECE = re.compile(r"[^.,;:!?|]{1,100}(?:[.,;:!?|]+\s*)?|[.,;:!?|]+\s*")
#: Hex digits that a piece has in the fingerprint, and that the root has.
PIECE_DIGITS, ROOT_DIGITS = 6, 32
#: One paragraph in so many, chosen by its hash, closes its section.
PARAGRAPHS = 4


def digest(data: bytes) -> str:
    return blake2b(data, digest_size=ROOT_DIGITS // 2).hexdigest()


def fingerprint(text: str | None) -> str:
    """Root, a colon, and the sections: ``;`` between sections, ``,`` between paragraphs."""
    sections, paragraphs, hashes, nodes = [], [], [], []
    for line in (text or "").split("\n"):
        pieces = [digest(piece.encode("utf-8", "replace")) for piece in PIECE.findall(line)]
        nodes.append(digest("".join(pieces).encode()))
        paragraphs.append("".join(piece[:PIECE_DIGITS] for piece in pieces))
        if int(nodes[-1][-4:], 16) % PARAGRAPHS == 0:
            sections.append(",".join(paragraphs))
            hashes.append(digest("".join(nodes).encode()))
            paragraphs, nodes = [], []
    sections.append(",".join(paragraphs))
    hashes.append(digest("".join(nodes).encode()))
    return digest("".join(hashes).encode()) + ":" + ";".join(sections)


def unmatched(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """The branches of either side that have no equal on the other."""
    left, right = Counter(a), Counter(b)
    return list((left - right).elements()), list((right - left).elements())


def pieces_of(paragraphs: list[str]) -> list[str]:
    return [p[i:i + PIECE_DIGITS] for p in paragraphs for i in range(0, len(p), PIECE_DIGITS)]


def differing_pieces(a: str, b: str) -> tuple[int, int, int, int]:
    """Pieces of two fingerprints, and how many of each have no equal in the other."""
    trees = [f[ROOT_DIGITS + 1:].split(";") for f in (a, b)]
    sizes = [sum(len(s) - s.count(",") for s in tree) // PIECE_DIGITS for tree in trees]
    if a[:ROOT_DIGITS] == b[:ROOT_DIGITS]:
        return *sizes, 0, 0
    paragraphs = unmatched(*(list(chain.from_iterable(s.split(",") for s in side)) for side in unmatched(*trees)))
    left, right = unmatched(*(pieces_of(side) for side in paragraphs))
    return *sizes, len(left), len(right)


def likeness(a: str, b: str) -> float:
    """Share of the pieces of both texts that the other has too: 1 for equal texts, 0 for none."""
    if a[:ROOT_DIGITS] == b[:ROOT_DIGITS]:
        return 1.0
    size_a, size_b, only_a, only_b = differing_pieces(a, b)
    return min(1 - (only_a + only_b) / max(1, size_a + size_b), 1 - 1e-9) if size_a + size_b else 0.0


def fingerprint_column(text: str) -> Column:
    """Column of the fingerprints of a text column; a null text is as an empty one."""

    @F.pandas_udf("string")
    def sign(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype=object)

    return sign(F.col(text))


def likeness_column(a: str, b: str) -> Column:
    """Column of the likeness of two columns of fingerprints, from 0 to 1."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(left, right)], dtype=float)

    return compare(F.col(a), F.col(b))
