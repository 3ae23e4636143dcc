"""Extracting the main text of web pages.

A page's elements form a tree in which each one is either content or not.  A
log-linear model scores every element by itself (tag, class names, length, share
of links), and a potential per parent and child makes neighbours agree.  Messages
passed from the leaves up to the root and back down (sum-product) give each
element's exact chance of being content.  The weights come from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField

from quarry.llm import batches
from quarry.llm.main_text_examples import PAGES
from quarry.sources.tables import table_path

MARKUP = re.compile("<(?:[!?]|/?[A-Za-z])")
#: A quote opens a value only right after an equals sign; only there may a value hold ``>``.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|style)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Marks the elements of training pages; other pages are never searched for it.
LABEL = re.compile(r'(?<!\S)main-text="([01])"')
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg iframe".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that an opening tag of the same family ends.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    """A block of the page: where it hangs, what names it, and the text right inside it."""

    parent: int
    tag: str
    names: list[str] = field(default_factory=list)
    label: int | None = None
    size: int = 0
    linked: int = 0


def parse(page: str, labelled: bool = False) -> tuple[list[Element], list[tuple[int, str]]]:
    """The page's blocks in order, and its runs of text with the block they belong to.

    Labels are read from ``labelled`` pages only.
    """
    elements, texts = [Element(-1, "page")], []
    stack, opened, run, links, at = [("page", 0)], Counter(), [], 0, 0

    def add(text: str) -> None:
        if text:
            run.append(text)
            if not text.isspace():
                owner = elements[stack[-1][1]]
                owner.size += len(text)
                owner.linked += len(text) if links else 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            texts.append((stack[-1][1], text))
        run.clear()

    while (begin := MARKUP.search(page, at)) and (found := TAG.match(page, begin.start())):
        add(page[at:found.start()])
        at = found.end()
        closing, tag = found.group(1), (found.group(2) or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not closing and not found.group(3).endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in INLINE:
            if tag == "br":
                add(" ")
            elif tag == "a":
                links = 0 if closing else 1
            continue
        flush()
        links = 0
        if closing:
            while opened[tag]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
            continue
        if stack[-1][0] == "p" or stack[-1][0] in CLOSED_BY.get(tag, ()):
            opened[stack.pop()[0]] -= 1
        element = Element(stack[-1][1], tag)
        for _, *values in ATTRIBUTE.findall(found.group(3)):
            element.names += re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", "".join(values)).lower())
        if labelled and (label := LABEL.search(found.group(3))):
            element.label = int(label.group(1))
        elements.append(element)
        if tag not in VOID:
            stack.append((tag, len(elements) - 1))
            opened[tag] += 1
    add(page[at:] if not page[at:].lstrip().startswith("<") else "")  # a tag cut off at the end is no text
    flush()
    return elements, texts


def features(elements: list[Element]) -> list[list[str]]:
    """What is known of every element by itself."""
    return [["always", f"tag {e.tag}", *(f"name {n}" for n in sorted(set(e.names))),
             f"size {min(len(str(e.size)) if e.size else 0, 4)}",
             f"linked {2 * e.linked > e.size > 0}"] for e in elements]


def beliefs(parents: list[int], odds: list[float], links: np.ndarray) -> tuple[list[float], np.ndarray]:
    """Exact chances of label 1, and expected counts of (parent, child) labels.

    One pass of messages goes up the tree and one comes down; parents stand
    before their children.
    """
    (f00, f01), (f10, f11) = np.exp(links).tolist()
    n = len(parents)
    high = [1 / (1 + math.exp(-min(max(z, -30.0), 30.0))) for z in odds]
    low = [1 - p for p in high]  # beliefs of the subtrees, for label 0
    up = [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        m0, m1 = f00 * low[i] + f01 * high[i], f10 * low[i] + f11 * high[i]
        up[i] = m0, m1 = m0 / (m0 + m1), m1 / (m0 + m1)
        parent = parents[i]
        x, y = low[parent] * m0, high[parent] * m1
        low[parent], high[parent] = x / (x + y), y / (x + y)
    pairs = [0.0] * 4
    for i in range(1, n):
        x, y = low[parents[i]] / up[i][0], high[parents[i]] / up[i][1]
        joint = (x * f00 * low[i], x * f01 * high[i], y * f10 * low[i], y * f11 * high[i])
        total = sum(joint)
        pairs = [p + j / total for p, j in zip(pairs, joint)]
        low[i], high[i] = (joint[0] + joint[2]) / total, (joint[1] + joint[3]) / total
    return high, np.array(pairs).reshape(2, 2)


@dataclass
class Model:
    """Log odds of content per feature, and log potentials of (parent, child) labels."""

    weights: dict[str, float]
    links: np.ndarray

    def odds(self, elements: list[Element]) -> list[float]:
        """Each element's log odds of being content, seen by itself."""
        return [sum(self.weights.get(f, 0.0) for f in known) for known in features(elements)]

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's chance of being content, given the whole page."""
        return beliefs([e.parent for e in elements], self.odds(elements), self.links)[0]

    def main_text(self, page: str) -> str:
        """Text of the blocks that are rather content than not, one per line."""
        elements, texts = parse(page)
        chance = self.marginals(elements)
        return "\n".join(text for owner, text in texts if chance[owner] > 0.5)


def train(pages=PAGES, steps: int = 150, decay: float = 0.03) -> Model:
    """Maximum likelihood: weights move until expected labels match the given ones.

    In a labelled page, ``main-text="1"`` or ``main-text="0"`` on an element
    holds for everything inside until another label.
    """
    trees = []
    for page in pages:
        elements, _ = parse(page, labelled=True)
        own = []
        for e in elements:
            own.append(e.label if e.label is not None else own[e.parent] if e.parent >= 0 else 0)
        trees.append(([e.parent for e in elements], own, features(elements)))
    names = {f: i for i, f in enumerate(sorted({f for _, _, rows in trees for row in rows for f in row}))}
    labels, given = np.concatenate([own for _, own, _ in trees]), np.zeros((2, 2))
    x, at = np.zeros((len(labels), len(names))), 0
    for parents, own, rows in trees:
        for i, row in enumerate(rows):
            x[at + i, [names[f] for f in row]] = 1
            if i:
                given[own[parents[i]], own[i]] += 1
        at += len(own)
    weights = np.zeros(len(names) + 4)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds, at, chances, expected = (x @ weights[:-4]).tolist(), 0, [], np.zeros((2, 2))
        for parents, own, _ in trees:
            chance, pairs = beliefs(parents, odds[at:at + len(own)], weights[-4:].reshape(2, 2))
            chances += chance
            expected += pairs
            at += len(own)
        gradient = np.append(x.T @ (np.array(chances) - labels), (expected - given).ravel()) + decay * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Model({f: float(weights[i]) for f, i in names.items()}, weights[-4:].reshape(2, 2))


def with_main_text(pages: DataFrame, page: str = "html", name: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page; that of a null page is empty."""
    model = train()

    def extract(column):
        return [pa.array([model.main_text(x.as_py() or "") for x in column], pa.string())]

    return batches.with_columns_of(pages, page, [StructField(name, StringType())], extract)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return with_main_text(pages, name="text").select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
