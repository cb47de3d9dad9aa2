"""Main text of web pages by a linear-chain conditional random field over their blocks.

A page is read as a sequence of leaf blocks: the stretches of text between block-level tags. Each
block is described by the tags around it, the names of their classes and ids, and its text; the
field weighs these features and how main text and the rest follow one another. It is trained on
labelled pages, where elements that hold main text have the attribute ``data-main``, and the most
probable labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What follows a tag's name: quotes only count after an equals sign.
_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
#: Markup that is not text, or one tag. What isn't closed reaches to the end of the page, and no
#: part is tried in two ways, so reading takes time in proportion to the page.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<hidden>script|style|noscript|template|svg|iframe|textarea|select|title|object|canvas)(?=[\s/>]){_REST}(?:>|\Z)
        .*?(?:</(?P=hidden)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)
    |<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<attributes>{_REST})(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE | re.IGNORECASE,
)
#: Tags that stand inside a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open element of the same kind, up to the container given.
IMPLIED_END = {
    "p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",),
    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
CONTAINERS = frozenset("ul ol dl table div article section main aside nav header footer form td th blockquote body".split())
#: Blocks end an open paragraph.
NO_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
    "section table ul".split()
)
NAMES = re.compile(r"""\b(class|id|role|data-main)\s*=?\s*("[^"]*"|'[^']*'|[^\s"'>]*)""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Parts of class names that say what a block is for, also inside longer names.
PURPOSES = (
    "advert banner breadcrumb button comment content cookie copyright entry footer header login masthead menu "
    "navig newsletter notice popup promo related reply share sidebar social sponsor subscribe widget"
).split()


@dataclass
class Block:
    text: str
    features: list[str]
    main: bool


@lru_cache(maxsize=100_000)
def described(tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
    """Features that an element gives to the blocks in it, and whether it is marked as main text."""
    names, main = [], False
    for kind, value in NAMES.findall(attributes):
        if kind.lower() == "data-main":
            main = True
        else:
            names += NAME_PART.findall(value)
    names = {n.lower().removesuffix("s") for n in names}
    found = {f"name={n}" for n in names} | {f"about={p}" for p in PURPOSES for n in names if p in n}
    return (f"in={tag}", *sorted(found)), main


@dataclass
class Element:
    """An open element: features of it and all around it, whether it is in main text, and the
    places of the last container and of the last one that isn't a cell."""

    tag: str
    features: frozenset[str]
    main: bool
    container: int
    table: int


class Open:
    """The open elements at a point of a page."""

    def __init__(self):
        self.elements = [Element("", frozenset(), False, -1, -1)]
        self.places: dict[str, list[int]] = {}

    def add(self, tag: str, attributes: str) -> None:
        names, main = described(tag, attributes)
        around, place = self.elements[-1], len(self.elements)
        features = around.features if around.features.issuperset(names) else around.features.union(names)
        container = place if tag in CONTAINERS else around.container
        table = around.table if tag in ("td", "th") else max(container if tag in CONTAINERS else -1, around.table)
        self.elements.append(Element(tag, features, main or around.main, container, table))
        self.places.setdefault(tag, []).append(place)

    def close(self, tags: Iterable[str], border: int = -1) -> None:
        """Close the last element of these tags, if it isn't before ``border``, and all in it."""
        last = max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)
        if last >= max(border, 0):
            while len(self.elements) > last:
                self.places[self.elements.pop().tag].pop()


def blocks(html: str | None) -> list[Block]:
    """Leaf blocks of a page in order, with character references decoded and white space joined."""
    out: list[Block] = []
    around = Open()
    text: list[str] = []
    linked = in_link = 0

    def end_block() -> None:
        nonlocal linked
        words = "".join(text).split()
        if words:
            out.append(_block(words, linked, around.elements[-1]))
        text.clear()
        linked = 0

    at, html = 0, html or ""
    for m in MARKUP.finditer(html):
        if m.start() > at:
            piece = unescape(html[at : m.start()])
            text.append(piece)
            linked += len(piece) * (in_link > 0)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in INLINE:
            if tag == "a":
                in_link = int(not m["close"])
            elif tag == "br":
                text.append(" ")
        elif tag:
            end_block()
            in_link = 0
            if m["close"]:
                around.close((tag,))
            else:
                if tag in NO_PARAGRAPH:
                    around.close(("p",), around.elements[-1].container)
                if tag in IMPLIED_END:
                    inner = around.elements[-1]
                    around.close(IMPLIED_END[tag], inner.table if tag in ("td", "th") else inner.container)
                if tag not in EMPTY:
                    around.add(tag, m["attributes"])
    text.append(unescape(html[at:]))
    end_block()
    return out


def _block(words: list[str], linked: int, parent: Element) -> Block:
    joined = " ".join(words)
    marks = sum(map(joined.count, ".,;:!?"))
    features = parent.features | {
        "any",
        f"tag={parent.tag}",
        f"words={min(len(words).bit_length(), 8)}",
        f"links={min(int(4 * linked / len(joined)), 4)}",
        f"marks={min(marks.bit_length(), 5)}",
        f"ends={joined[-1] in '.!?:' + chr(0x201D) + chr(34)}",
    }
    if "\N{COPYRIGHT SIGN}" in joined:
        features |= {"copyright"}
    return Block(joined, sorted(features), parent.main)


@dataclass
class Field:
    """Weights of the features in favour of main text, and of each pair of labels in a row."""

    weights: dict[str, float]
    follow: np.ndarray

    def labels(self, page: list[Block]) -> list[bool]:
        """The most probable labelling (Viterbi)."""
        (rest_rest, rest_main), (main_rest, main_main) = self.follow.tolist()
        rest = main = 0.0
        back = []
        for i, block in enumerate(page):
            own = sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                from_main = (main + main_rest > rest + rest_rest, main + main_main > rest + rest_main)
                rest, main = max(main + main_rest, rest + rest_rest), max(main + main_main, rest + rest_main)
                back.append(from_main)
            main += own
        label, out = main > rest, []
        for from_main in reversed(back):
            out.append(label)
            label = from_main[label]
        return [*([label] if page else []), *reversed(out)]

    def text(self, html: str | None) -> str:
        page = blocks(html)
        return "\n".join(b.text for b, main in zip(page, self.labels(page)) if main)


def fit(pages: Iterable[str], steps: int = 200, penalty: float = 0.0005) -> Field:
    """Train on labelled pages by gradient ascent (Adam) on the log-likelihood of their labels."""
    pages = [page for page in map(blocks, pages) if page]
    names = sorted({f for page in pages for b in page for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    most = max(map(len, pages), default=1)
    there = np.array([[i < len(page) for i in range(most)] for page in pages])
    labels = np.array([[i < len(page) and page[i].main for i in range(most)] for page in pages], int)
    hits = [(n * most + i, number[f]) for n, page in enumerate(pages) for i, b in enumerate(page) for f in b.features]
    cell, feature = np.array(hits).T
    x = np.zeros(len(names) + 4)
    moments = np.zeros((2, len(x)))
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (labels[:, :-1] == a) & (labels[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, steps + 1):
        own = np.bincount(cell, x[feature], minlength=there.size).reshape(there.shape)
        chance, both = _marginals(own, x[-4:].reshape(2, 2), there)
        slope = np.bincount(feature, (labels - chance).ravel()[cell], minlength=len(names))
        slope = np.r_[slope, (seen - both).ravel()] / len(pages) - penalty * x
        moments = np.array([0.9, 0.99])[:, None] * moments + np.array([0.1 * slope, 0.01 * slope**2])
        x += 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    return Field(dict(zip(names, x[:-4].tolist())), x[-4:].reshape(2, 2))


def _marginals(own: np.ndarray, follow: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each block is main text, and expected counts of label pairs, by the
    forward-backward algorithm over all pages at once."""
    score = np.stack([np.zeros_like(own), own], axis=2)
    ahead, behind = np.zeros_like(score), np.zeros_like(score)
    ahead[:, 0] = score[:, 0]
    for i in range(1, own.shape[1]):
        step = np.logaddexp.reduce(ahead[:, i - 1, :, None] + follow, axis=1) + score[:, i]
        ahead[:, i] = np.where(there[:, i, None], step, ahead[:, i - 1])
    for i in range(own.shape[1] - 2, -1, -1):
        step = np.logaddexp.reduce(follow + (score[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
        behind[:, i] = np.where(there[:, i + 1, None], step, 0.0)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    chance = np.where(there, np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]), 0.0)
    joint = ahead[:, :-1, :, None] + follow + (score[:, 1:] + behind[:, 1:])[:, :, None, :]
    both = np.where(there[:, 1:, None, None], np.exp(joint - total[:, None, None, None]), 0.0)
    return chance, both.sum((0, 1))


def main_text(pages: DataFrame, field: Field) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``: its blocks in page order, one to a
    line. It is empty for a page that is null, empty or without main text. A ``text`` column
    is replaced; no other is read."""
    shared = pages.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("string")
    def texts(html: pa.Array) -> pa.Array:
        return pa.array([shared.value.text(h.as_py()) for h in html], pa.string())

    return pages.withColumn("text", texts("html"))
