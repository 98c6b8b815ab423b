"""Extraction of a web page's main text with a graphical model over its element tree.

Every element, and every block of text in it, is a node that either leads to
the article or doesn't. An element's own potential comes from its tag, the words in
its class, id and role, and the amount of text and links below it; that of a block of text
from its length and links and the elements around it. A potential between parent and
child says how likely the child goes the parent's way. Messages sum over all
labellings, first upward, then downward, and give every block's probability to
be content. Training on labelled pages follows the difference between labels and these probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.labelled_pages import labelled_pages
from riskloom.sources.tables import read_table

# Labelled pages that the model is fitted on.
TRAINING_PAGES = 600
# Characters of markup that one forest holds; a longer page is a forest of its own.
_GROUP_CHARS = 1 << 20

# Elements that begin and end a block of text. All others are part of the text around them.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header html iframe label legend li main menu nav noscript ol option p pre section select
summary svg table tbody td template tfoot th thead tr ul""".split())
_SILENT = frozenset(("script", "style", "title", "textarea"))
# An element ends an open one of these kinds, unless one of the limits lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
         "option": ({"option"}, {"select"})}
_PARAGRAPH = ({"p"}, {"td", "th", "li", "table", "button", "caption", "figure"})
_IN_PARAGRAPH = frozenset(("button", "label", "select", "option", "svg", "iframe", "noscript", "template"))

# What words in class, id and role say about an element.
HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tabs skip toolbar",
    "header": "header masthead topbar top logo branding banner",
    "footer": "footer copyright legal colophon bottom contentinfo imprint",
    "side": "sidebar aside widget rail related recommended recommendations popular trending teaser tags complementary also",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup paywall privacy",
    "advert": "ad ads adv advert adverts advertisement adslot adsense sponsor sponsored promo promotion",
    "comment": "comment comments commentlist reply replies respond response disqus discussion reactions",
    "form": "form search login signin register contact",
    "share": "share sharing social follow",
    "content": "article content entry post story body text main prose"}
_HINT_OF = {word: kind for kind, words in HINTS.items() for word in words.split()}
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_TAGS = {tag: i for i, tag in enumerate(sorted(BLOCKS))}
_KINDS = {kind: len(_TAGS) + i for i, kind in enumerate(HINTS)}
# Then, for elements and blocks of text: length, share of links and share of the page's text, in steps.
_LENGTHS = np.array([1, 20, 60, 150, 400, 1000])
_LINKS = np.array([0.01, 0.3, 0.7])
_SHARES = np.array([0.05, 0.2, 0.5])
_FIRST_MEASURE = len(_TAGS) + len(_KINDS)
_MEASURES = len(_LENGTHS) + len(_LINKS) + len(_SHARES) + 3
_AROUND = _FIRST_MEASURE + 2 * _MEASURES
FEATURES = _AROUND + _FIRST_MEASURE
# Parents by kind, each for elements and for blocks of text below them.
_PARENTS = {"html": 0, "body": 0, "article": 1, "main": 1}
EDGES = 6


@lru_cache(maxsize=100_000)
def _described(tag: str, names: str) -> frozenset[int]:
    """An element's features by its tag and the words in ``names``."""
    return frozenset([_TAGS[tag], *[_KINDS[_HINT_OF[w.lower()]] for w in _PARTS.findall(names) if w.lower() in _HINT_OF]])


@dataclass
class PageTree:
    """Nodes with their parents before them; blocks of text are leaves."""

    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: ["html"])
    own: list[frozenset[int]] = field(default_factory=lambda: [frozenset()])
    text: list[str | None] = field(default_factory=lambda: [None])
    linked: list[int] = field(default_factory=lambda: [0])
    label: list[bool] = field(default_factory=lambda: [False])


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tree = PageTree()
        self.open = [0]
        self.around: list[frozenset[int]] = [frozenset()]
        self.pieces: list[str] = []
        self.linked = 0
        self.links = 0
        self.silent = False

    def _add(self, tag: str, own: frozenset[int], text: str | None, linked: int, label: bool) -> None:
        tree, parent = self.tree, self.open[-1]
        tree.parent.append(parent)
        tree.depth.append(tree.depth[parent] + 1)
        for column, value in ((tree.tag, tag), (tree.own, own), (tree.text, text), (tree.linked, linked), (tree.label, label)):
            column.append(value)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split()) if self.pieces else ""
        if text:
            self._add("", self.around[-1], text, min(self.linked, len(text)), self.tree.label[self.open[-1]])
        self.pieces, self.linked = [], 0

    def _end_open(self, tags: set[str], limits: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tree.tag[self.open[at]]
            if tag in tags:
                del self.open[at:], self.around[at:]
                self.links = 0
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.silent = tag in _SILENT
        if tag == "a":
            self.links = 1
        elif tag in ("br", "hr", "img", "input"):
            self.pieces.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        if tag in ("html", "body") and any(self.tree.tag[i] == tag for i in self.open[1:]):
            return
        if tag in _ENDS:
            self._end_open(*_ENDS[tag])
        elif tag not in _IN_PARAGRAPH:
            self._end_open(*_PARAGRAPH)
        named = dict(attrs)
        marked = named.get("data-main")
        names = " ".join(named.get(x) or "" for x in ("class", "id", "role"))
        own, around = _described(tag, names), self.around[-1]
        self._add(tag, own, None, 0, marked == "yes" if marked else self.tree.label[self.open[-1]])
        self.open.append(len(self.tree.parent) - 1)
        self.around.append(around if own <= around else around | own)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.silent = False
        if tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.end_block()
            if tag not in ("html", "body"):
                self._end_open({tag}, {"table"} if tag in ("p", "li", "div") else set())

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data.strip())


def page_tree(html: str | None) -> PageTree:
    """The element tree of a page, however badly its elements are closed."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_block()
    return builder.tree


class Forest:
    """The trees of several pages, ready for message passing."""

    def __init__(self, trees: list[PageTree]):
        sizes = np.array([len(t.parent) for t in trees])
        first = np.cumsum(sizes) - sizes
        self.parent = np.concatenate([np.array(t.parent) + at for t, at in zip(trees, first, strict=True)])
        self.parent[first] = -1
        depth = np.concatenate([t.depth for t in trees])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))
        self.is_text = np.array([text is not None for t in trees for text in t.text])
        tags = [tag for t in trees for tag in t.tag]
        kind = np.array([_PARENTS.get(tag, 2) for tag in tags])
        self.edge = kind[self.parent] + 3 * self.is_text
        self._describe(trees, np.repeat(np.arange(len(trees)), sizes), first)

    def _describe(self, trees: list[PageTree], page: np.ndarray, first: np.ndarray) -> None:
        length = np.array([len(text or "") for t in trees for text in t.text], dtype=float)
        linked = np.array([n for t in trees for n in t.linked], dtype=float)
        for level in self.levels[:0:-1]:
            np.add.at(length, self.parent[level], length[level])
            np.add.at(linked, self.parent[level], linked[level])
        share = length / np.maximum(length[first][page], 1)
        at = _FIRST_MEASURE + _MEASURES * self.is_text
        steps = [(_LENGTHS, length), (_LINKS, linked / np.maximum(length, 1)), (_SHARES, share)]
        nodes, features = [], []
        for edges, value in steps:
            nodes.append(np.arange(len(at)))
            features.append(at + np.searchsorted(edges, value, side="right"))
            at = at + len(edges) + 1
        own = [x for t in trees for x in t.own]
        holder = np.repeat(np.arange(len(own)), [len(x) for x in own])
        named = np.fromiter((f for x in own for f in x), dtype=np.int64, count=len(holder))
        self.node = np.concatenate([*nodes, holder])
        self.feature = np.concatenate([*features, named + _AROUND * self.is_text[holder]])


@dataclass(frozen=True)
class ContentModel:
    """Log-potentials: one per feature for "leads to content", and one table (parent, child) per kind of edge."""

    features: np.ndarray
    edges: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every node to lead to content, and of every (parent, child) pair of labels by child."""
        belief = np.zeros((len(forest.parent), 2))
        belief[:, 1] = np.bincount(forest.node, self.features[forest.feature], len(belief))
        upward = np.zeros_like(belief)
        for level in forest.levels[:0:-1]:
            upward[level] = np.logaddexp.reduce(self.edges[forest.edge[level]] + belief[level, None, :], axis=2)
            for label in (0, 1):
                np.add.at(belief[:, label], forest.parent[level], upward[level, label])
        pairs = np.zeros((len(belief), 2, 2))
        own = belief.copy()
        for level in forest.levels[1:]:
            # What the parent knows without this child.
            rest = belief[forest.parent[level]] - upward[level]
            joint = rest[:, :, None] + self.edges[forest.edge[level]] + own[level, None, :]
            belief[level] = np.logaddexp.reduce(joint, axis=1)
            joint -= joint.max(axis=(1, 2), keepdims=True)
            pairs[level] = np.exp(joint) / np.exp(joint).sum(axis=(1, 2), keepdims=True)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


def fit_content_model(pages: list[str], *, rounds: int = 100, rate: float = 0.2, penalty: float = 1e-4) -> ContentModel:
    """Fit on pages whose article carries ``data-main="yes"``, by gradient steps on the labels' likelihood."""
    trees = [page_tree(html) for html in pages]
    forest = Forest(trees)
    label = np.array([flag and text is not None for t in trees for flag, text in zip(t.label, t.text, strict=True)], dtype=float)
    for level in forest.levels[:0:-1]:
        np.maximum.at(label, forest.parent[level], label[level])
    inner = np.flatnonzero(forest.parent >= 0)
    two = np.stack([1 - label, label], axis=1)
    seen = np.zeros((EDGES, 2, 2))
    np.add.at(seen, forest.edge[inner], two[forest.parent[inner], :, None] * two[inner, None, :])
    weights, mean, square = np.zeros(FEATURES + EDGES * 4), 0.0, 0.0
    for step in range(1, rounds + 1):
        model = ContentModel(weights[:FEATURES], weights[FEATURES:].reshape(EDGES, 2, 2))
        probability, pairs = model.marginals(forest)
        flat = pairs[inner].reshape(-1, 4).T
        expected = np.stack([np.bincount(forest.edge[inner], p, EDGES) for p in flat], axis=1).reshape(EDGES, 2, 2)
        slope = np.concatenate([np.bincount(forest.feature, (label - probability)[forest.node], FEATURES),
                                (seen - expected).ravel()]) / len(pages) - penalty * weights
        # Adam: steps by the slope's running mean over its running size.
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ContentModel(weights[:FEATURES], weights[FEATURES:].reshape(EDGES, 2, 2))


def content_blocks(pages: list[str | None], model: ContentModel) -> list[list[str]]:
    """The blocks of text that each page's article consists of, in order."""
    if not pages:
        return []
    trees = [page_tree(html) for html in pages]
    forest = Forest(trees)
    kept = (model.marginals(forest)[0] >= 0.5) & forest.is_text
    found, at = [], 0
    for tree in trees:
        found.append([tree.text[i] for i in np.flatnonzero(kept[at:at + len(tree.text)])])
        at += len(tree.text)
    return found


def _groups(column: pa.Array) -> Iterator[list[str | None]]:
    held, size = [], 0
    for html in column:
        held.append(html.as_py())
        size += len(held[-1] or "")
        if size >= _GROUP_CHARS:
            yield held
            held, size = [], 0
    yield held


def extract_content(pages: DataFrame, model: ContentModel, *, html_col: str = "html") -> DataFrame:
    """Replace each page's markup by its main ``text``: one line per block, white space in a block as single spaces.

    Other columns stay; one named ``text`` is replaced. Null and empty pages, and those without
    an article, get an empty text. Repeated rows are pages of their own.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    source = pages.select(*kept, F.col(html_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _groups(batch.column(len(kept))):
                texts = pa.array(["\n".join(blocks) for blocks in content_blocks(group, shared.value)], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(group)).columns[:-1], texts], names=[*kept, "text"])
                at += len(group)

    return source.mapInArrow(run, T.StructType(source.schema.fields))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, by a model fitted on the labelled pages that come with the library."""
    model = fit_content_model(labelled_pages(TRAINING_PAGES))
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_content(pages, model).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
