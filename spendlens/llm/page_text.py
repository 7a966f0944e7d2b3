"""Main text of web pages, by gradient-boosted trees over document nodes.

A page is parsed into its block elements and the runs of text in them. The
trees give each node the probability that main text lies in it, from how much
text and how many links are below it, its depth, its siblings, titles near it,
and what the names in its tag, class, id and role and those of its ancestors
speak for. The nodes are then decided together: a node can be kept only if its
parent is, and the most probable choice under this rule is found from the
leaves up.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.page_layouts import training_pages

#: Elements within a line of text; all others begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong"
    " sub sup time tt u var wbr"
    " math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup"
    " mtable mtd mtext mtr munder munderover semantics".split()
)
#: Other notations of a formula, which are not shown.
ANNOTATIONS = ("annotation", "annotation-xml")
#: Elements whose content is never text of the page.
HIDDEN = frozenset(
    "script style template noscript title svg iframe object select textarea button canvas audio video datalist".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open element of the same group when they begin.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
#: Pages whose nodes are scored together.
PAGES = 100
_NAME = re.compile(r"[a-z]+(?:-[a-z]+)*")
_SPACE = re.compile(r"\s+")


class Node:
    """A block element, or a run of text (``tag`` is then empty)."""

    __slots__ = ("tag", "parent", "depth", "names", "text", "link", "label")

    def __init__(self, tag: str, parent: int, depth: int, names: frozenset[str], label: int) -> None:
        self.tag, self.parent, self.depth, self.names, self.label = tag, parent, depth, names, label
        self.text: list[str] = []
        self.link = 0


class PageParser(HTMLParser):
    """Collects the nodes of a page in order; the first is its root.

    Only ``labelled`` pages, which the trees are fitted on, say in ``data-main``
    what is main text. Elsewhere the attribute can hold anything.
    """

    def __init__(self, labelled: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.nodes = [Node("html", -1, 0, frozenset(), 0)]
        self.open, self.hidden, self.inside, self.links, self.run = [0], "", 0, 0, None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            self.inside += tag == self.hidden
            return
        if tag in INLINE:
            if tag == "a":
                self.links = 1
            elif tag == "br":
                self.handle_data(" ")
            return
        if tag in ANNOTATIONS:
            self.hidden = tag
            return
        self.run, self.links = None, 0
        if tag in HIDDEN:
            self.hidden = tag
        elif tag not in VOID and tag not in ("html", "head", "body"):
            if self.nodes[self.open[-1]].tag == "p":
                self.open.pop()
            if self.nodes[self.open[-1]].tag in _ENDS.get(tag, ()):
                self.open.pop()
            self._add(tag, dict(attrs))
            self.open.append(len(self.nodes) - 1)

    def _add(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self.open[-1]
        names = {n for key in ("class", "id", "role") for n in _NAME.findall((attrs.get(key) or "").lower())}
        names |= {part for name in names for part in name.split("-")} | {f"<{tag}>"}
        label = int(attrs.get("data-main") or self.nodes[parent].label) if self.labelled else 0
        self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, frozenset(names), label))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            # Elements of the same name can lie in a hidden one.
            if tag == self.hidden and self.inside:
                self.inside -= 1
            elif tag == self.hidden:
                self.hidden = ""
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE:
            self.run, self.links = None, 0
            for k in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[k]].tag == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        if self.run is None:
            if not data.strip():
                return
            parent = self.nodes[self.open[-1]]
            self.run = Node("", self.open[-1], parent.depth + 1, frozenset(), parent.label)
            self.nodes.append(self.run)
        self.run.text.append(data)
        self.run.link += self.links * len(data)


def parse(html: str, labelled: bool = False) -> list[Node]:
    parser = PageParser(labelled)
    parser.feed(html)
    parser.close()
    return parser.nodes


def name_weights(pages: list[list[Node]], least: float = 2.5) -> dict[str, float]:
    """What each name in labelled pages speaks for: log odds that its element is main text.

    Names that say little, such as those of general elements, are left out.
    """
    main, all_ = Counter(), Counter()
    for nodes in pages:
        for node in nodes:
            all_.update(node.names)
            main.update(node.names if node.label else ())
    share = sum(main.values()) / max(1, sum(all_.values()))
    weights = {name: math.log((main[name] + share) / (n - main[name] + 1 - share) * (1 - share) / share) for name, n in all_.items()}
    return {name: weight for name, weight in weights.items() if abs(weight) >= least}


def node_features(nodes: list[Node], weights: dict[str, float]) -> np.ndarray:
    """A row of numbers for every node."""
    n = len(nodes)
    up = [max(0, x.parent) for x in nodes]
    chars, links, runs, ends = [0] * n, [x.link for x in nodes], [0] * n, [0] * n
    main, other, above_main, above_other = [0.0] * n, [0.0] * n, [0.0] * n, [0.0] * n
    before, after, last = [0] * n, [0] * n, [0] * n
    titles = [int(x.tag in ("h1", "h2")) for x in nodes]
    for k, x in enumerate(nodes):
        speaks = [weights[name] for name in x.names if name in weights]
        main[k], other[k] = max(0.0, *speaks, 0.0), -min(0.0, *speaks, 0.0)
        if k:
            # Names nearer to the node count more.
            above = up[k]
            above_main[k] = main[above] or above_main[above]
            above_other[k] = other[above] or (0.0 if main[above] else above_other[above])
            before[k], after[last[above]] = last[above], k
            last[above] = k
        if not x.tag:
            text = "".join(x.text)
            chars[k], runs[k], ends[k] = len(text), 1, text.count(". ") + text.endswith((".", "!", "?"))
    for k in range(n - 1, 0, -1):
        for counts in (chars, links, runs, ends, titles):
            counts[up[k]] += counts[k]
    parent, before, after, chars, links, runs, ends, titles = map(np.array, (up, before, after, chars, links, runs, ends, titles))
    children = np.bincount(parent[1:], minlength=n)
    tags = [x.tag for x in nodes]
    # Elements with a title of their own, not only one deeper within.
    titled = np.bincount(parent, [t in ("h1", "h2") for t in tags], n) > 0
    linked, grand = links / np.maximum(chars, 1), parent[parent]
    size = np.log1p(chars)
    rows = np.stack(
        [
            main, other, above_main, above_other,
            size, linked, chars / max(1.0, chars[0]), chars / np.maximum(runs, 1),
            ends / np.maximum(runs, 1), [x.depth for x in nodes], np.arange(n) / n, children, children[parent],
            chars / np.maximum(chars[parent], 1), size[parent], linked[parent], size[grand], linked[grand],
            chars[parent] / max(1.0, chars[0]), (ends / np.maximum(runs, 1))[parent],
            np.where(before > 0, size[before], 0), np.where(after > 0, size[after], 0), linked[before], linked[after],
            titles > 0, titles[parent] > titles, titles[grand] > titles[parent], titled[parent], titled[grand],
            [t in ("h1", "h2") for t in tags], [t == "p" for t in tags], [t in ("ul", "ol", "li") for t in tags],
            [t in ("form", "input", "label") for t in tags], [t == "" for t in tags],
        ],
        axis=1,
    )
    # Text that is all its element has is judged as the element is.
    alone = np.array([t == "" for t in tags]) & (children[parent] == 1)
    return np.where(alone[:, None], rows[parent], rows)


class Trees:
    """Boosted regression trees as arrays, scored for many rows at once."""

    def __init__(self, trees: list[list[tuple[int, float, int, int, float]]], weights: list[float], names: dict[str, float]) -> None:
        self.trees = [tuple(np.array(column) for column in zip(*tree)) for tree in trees]
        self.weights, self.names = weights, names

    @classmethod
    def from_model(cls, model, names: dict[str, float]) -> Trees:
        """From a fitted ``GBTClassificationModel`` and the weights of names that its features use."""

        def walk(node, out: list) -> int:
            at = len(out)
            out.append((0, np.inf, at, at, node.prediction()))
            if node.subtreeDepth():
                split = node.split()
                left, right = walk(node.leftChild(), out), walk(node.rightChild(), out)
                out[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
            return at

        trees: list[list] = [[] for _ in model.trees]
        for tree, out in zip(model.trees, trees):
            walk(tree._java_obj.rootNode(), out)
        return cls(trees, list(model.treeWeights), names)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log of the odds that main text lies in the node."""
        total = np.zeros(len(rows))
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(rows), int)
            while (left[at] != at).any():
                at = np.where(rows[np.arange(len(rows)), feature[at]] <= threshold[at], left[at], right[at])
            total += weight * value[at]
        return 2 * total


@functools.lru_cache(maxsize=1)
def fit(spark: SparkSession, pages: int = 800, trees: int = 20, depth: int = 5) -> Trees:
    """Trees fitted on labelled layouts; a node's label says whether main text lies in it."""
    parsed = [parse(html, labelled=True) for html in training_pages(pages)]
    names, rows = name_weights(parsed), []
    for nodes in parsed:
        label = [x.label if not x.tag else 0 for x in nodes]
        for k in range(len(nodes) - 1, 0, -1):
            label[nodes[k].parent] |= label[k]
        rows += [(x.tolist(), float(y)) for x, y in zip(node_features(nodes, names)[1:], label[1:])]
    data = spark.createDataFrame(rows, "x array<double>, label double").coalesce(1)
    data = data.select(array_to_vector("x").alias("features"), "label").cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=20, seed=1).fit(data)
    data.unpersist()
    return Trees.from_model(model, names)


def keep(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The most probable choice in which no node is kept without its parent."""
    best = (-np.logaddexp(0, -log_odds)).tolist()
    dropping = (-np.logaddexp(0, log_odds)).tolist()  # of the node and all below it
    for k in range(len(nodes) - 1, 0, -1):
        parent = nodes[k].parent
        best[parent] += max(best[k], dropping[k])
        dropping[parent] += dropping[k]
    kept = [True] * len(nodes)
    for k in range(1, len(nodes)):
        kept[k] = kept[nodes[k].parent] and best[k] >= dropping[k]
    return kept


def main_texts(pages: list[str], trees: Trees) -> list[str]:
    """Blocks of main text of each page in order, joined by an empty line."""
    parsed = [parse(html) for html in pages]
    rows = [node_features(nodes, trees.names) for nodes in parsed]
    odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum([len(x) for x in rows])[:-1])
    return [join_blocks(nodes, keep(nodes, own)) for nodes, own in zip(parsed, odds)]


def join_blocks(nodes: list[Node], kept: list[bool]) -> str:
    blocks = (_SPACE.sub(" ", "".join(x.text)).strip() for x, use in zip(nodes, kept) if use and not x.tag)
    return "\n\n".join(filter(None, blocks))


def extract(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``text``, which is replaced if there is one.

    White space inside a block becomes one space, and blocks are joined by two
    line feeds. Null and empty pages, and pages without main text, give an
    empty text.
    """
    trees = fit(pages.sparkSession)

    @F.arrow_udf("string")
    def extracted(htmls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in htmls:
            parts = [batch.slice(k, PAGES) for k in range(0, len(batch), PAGES)]
            found = [text for part in parts for text in main_texts([x.as_py() or "" for x in part], trees)]
            yield pa.array(found, pa.string())

    return pages.withColumn(text, extracted(F.col(html)))
