"""Main text of web pages, by a graphical model over the tree of their blocks.

Each block-level element is content or not.  Its tag, its class names, its
length and its links speak for one or the other; so does its parent, through a
potential for each pair of states.  Messages up the tree and down again sum
over all labellings and give each element's probability of being content.  The
weights are learned from labelled pages with the same messages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from importlib.resources import files
from math import exp

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm.storage import read_corpus_table

UNSEEN = "script|style|title|textarea|noscript|template|svg|iframe|select|object"
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<unseen>{UNSEEN})\b[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-z!?][^>]*>|(?P<text>[^<]+|<)""", re.I | re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|data-main)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr param source track".split())
#: Elements that end when another of their kind begins in the same container.
CONTAINERS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
#: Words in class names and ids, by what they say of an element.
NAMES = {word: kind for kind, words in {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs topbar bar tabs pagination pager",
    "ad": "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup paywall disclaimer",
    "side": "sidebar side widget related recommended recommendations popular trending more teaser",
    "comments": "comment comments commentlist reply replies respond disqus discussion feedback",
    "frame": "footer header masthead logo copyright legal imprint login search share sharing social follow buttons tools toolbar",
    "main": "content article post entry story main text body",
}.items() for word in words.split()}
OTHER, CONTENT = 0, 1


@dataclass
class Element:
    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    label: int | None = None
    length: int = 0
    linked: int = 0
    children: list[int] = field(default_factory=list)


def read_page(html: str | None) -> tuple[list[Element], list[tuple[int, str]]]:
    """The tree of block-level elements, the root first, and each block's element and text."""
    elements, open_ones, blocks, said = [Element("html", -1)], [0], [], []
    in_link = False

    def end_block() -> None:
        if text := " ".join("".join(said).split()):
            blocks.append((open_ones[-1], text))
            elements[open_ones[-1]].length += len(text)
        said.clear()

    def close(tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        for depth in range(len(open_ones) - 1, 0, -1):
            tag = elements[open_ones[depth]].tag
            if tag in tags:
                del open_ones[depth:]
                return
            if tag in within:
                return

    for token in TOKEN.finditer(html or ""):
        text, tag = token["text"], (token["tag"] or "").lower()
        if text:
            text = unescape(text)
            said.append(text)
            elements[open_ones[-1]].linked += len(text) if in_link else 0
        elif tag in INLINE:
            in_link = not token["end"] if tag == "a" else in_link
            said.append(" " if tag in ("br", "img", "input") else "")
        elif tag:
            end_block()
            in_link = False
            if token["end"]:
                close((tag,))
                continue
            if tag in CONTAINERS:
                close(("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,), CONTAINERS[tag])
            elif elements[open_ones[-1]].tag == "p":
                open_ones.pop()
            if tag in VOID or tag in ("html", "!doctype"):
                continue
            values = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(token["attributes"])}
            label = values.pop("data-main", None)
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(values.values())).lower())
            parent = open_ones[-1]
            elements.append(Element(tag, parent, frozenset(NAMES[w] for w in words if w in NAMES), int(label) if label else elements[parent].label))
            elements[parent].children.append(len(elements) - 1)
            open_ones.append(len(elements) - 1)
    end_block()
    return elements, blocks


def features(elements: list[Element], i: int) -> list[str]:
    """What speaks for or against element ``i`` being content."""
    own, parent = elements[i], elements[elements[i].parent]
    found = ["any", f"tag {own.tag}", *(f"name {kind}" for kind in own.names)]
    if own.tag in ("header", "footer"):
        found.append(f"{own.tag} of {'article' if parent.tag in ('article', 'section') or 'main' in parent.names else 'page'}")
    if own.length:
        found.append("long text" if own.length > 80 else "short text")
        found.append("links" if own.linked > own.length / 2 else "words")
    return found


@dataclass
class MainTextModel:
    """Weights of the features, and of each pair of a parent's and a child's state."""

    weights: dict[str, float] = field(default_factory=dict)
    pairs: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def marginals(self, elements: list[Element]) -> tuple[list[float], list[list[float]]]:
        """Each element's probability of being content, and the expected number of each pair of states."""
        own = [[1.0, exp(max(-30.0, min(30.0, sum(self.weights.get(f, 0.0) for f in features(elements, i)))))] for i in range(len(elements))]
        pair = [[exp(w) for w in row] for row in self.pairs]
        up: list[list[float]] = [[1.0, 1.0] for _ in elements]
        below = [list(x) for x in own]
        for i in range(len(elements) - 1, 0, -1):  # children stand behind their parents
            message = [pair[s][0] * below[i][0] + pair[s][1] * below[i][1] for s in (0, 1)]
            up[i] = [m / sum(message) for m in message]
            parent = below[elements[i].parent]
            parent[0], parent[1] = parent[0] * up[i][0], parent[1] * up[i][1]
            scale = parent[0] + parent[1]
            parent[0], parent[1] = parent[0] / scale, parent[1] / scale
        belief, counts = [x[1] / (x[0] + x[1]) for x in below[:1]], [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, len(elements)):
            content = belief[elements[i].parent]
            above = [(1 - content) / max(up[i][0], 1e-300), content / max(up[i][1], 1e-300)]
            joint = [[above[s] * pair[s][t] * below[i][t] for t in (0, 1)] for s in (0, 1)]
            total = sum(map(sum, joint))
            belief.append((joint[0][1] + joint[1][1]) / total)
            for s in (0, 1):
                for t in (0, 1):
                    counts[s][t] += joint[s][t] / total
        return belief, counts

    def fit(self, pages: list[list[Element]], steps: int = 150, rate: float = 0.1, pull: float = 0.02) -> MainTextModel:
        """Climb the likelihood of the pages' labels, with a pull of all weights to zero."""
        for _ in range(steps):
            slope: dict[str, float] = {}
            pairs = [[-pull * w for w in row] for row in self.pairs]
            for elements in pages:
                belief, counts = self.marginals(elements)
                for i, element in enumerate(elements):
                    for f in features(elements, i):
                        slope[f] = slope.get(f, 0.0) + (element.label or OTHER) - belief[i]
                    if i:
                        pairs[elements[element.parent].label or OTHER][element.label or OTHER] += 1
                pairs = [[p - c for p, c in zip(*rows)] for rows in zip(pairs, counts)]
            for f, s in slope.items():
                self.weights[f] = self.weights.get(f, 0.0) + rate * (s - pull * self.weights.get(f, 0.0))
            self.pairs = [[w + rate / 4 * s for w, s in zip(*rows)] for rows in zip(self.pairs, pairs)]
        return self

    def main_text(self, html: str | None) -> str:
        """The blocks of content, in page order, a line each."""
        elements, blocks = read_page(html)
        belief, _ = self.marginals(elements) if blocks else ([], None)
        return "\n".join(text for element, text in blocks if belief[element] >= 0.5)


def labelled_pages() -> list[list[Element]]:
    """The made-up labelled pages that come with the library."""
    text = files("textsieve.llm").joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return [read_page(page)[0] for page in text.split("<page>")[1:]]


def main_text_column(model: MainTextModel, html: str = "html") -> Column:
    """Column of the main text of a column of pages; empty for null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([model.main_text(page) for page in pages], dtype=object)

    return extract(F.col(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text_column(MainTextModel().fit(labelled_pages())).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
