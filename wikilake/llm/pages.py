"""Main text of web pages with a tree-structured graphical model.

Every element and every block of text of a page is a node that either belongs to the content or
does not. A node's own look (its name, classes, length, links) speaks for one or the other, and
so does its parent: content mostly stands within content. Messages passed from the leaves to
the root and back (sum-product) combine all of this into the exact probability of each node.
The blocks of text that are more likely content than not make up the main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilake.sources.tables import read_table

#: Pages that the model learns from, at most.
TRAINING_PAGES = 1000

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)"
    r"|<[!?/][^>]*+>?",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Classes that tell what an element holds or lacks, not what it is.
_HOLDS = re.compile(r"(?:no|has|with|without)[_-]")
_SPACE = re.compile(r"\s+")

#: Elements that run within a line of text and do not end its block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements without content of their own.
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that end an open one of the same group, as their end tags may be left out.
SIBLINGS = {n: g for g in ("p", "li", "dt dd", "tr", "td th", "option") for n in g.split()}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
#: What names of elements (in brackets), classes, ids and roles say before any page was seen, as
#: log odds of content.
PRIOR = {
    **dict.fromkeys("<article> <main> article main entry story post".split(), 3.0),
    **dict.fromkeys("<nav> <header> <footer> <aside> <form> <head> <title> <button> <menu> <dialog>".split(), -6.0),
    **dict.fromkeys(
        "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer "
        "footer masthead menu nav navbar newsletter notice pagination popup promo related replies reply share sharing "
        "sidebar social sponsor sponsored subscribe toolbar widget navigation complementary contentinfo alert".split(),
        -6.0,
    ),
}

#: Log odds of a single name from which on its element is taken for certain not to be content,
#: however much text like an article's it holds, unless another name speaks for it. What it holds is content only within an element
#: whose own name says so, like an article in a form around the whole page.
CERTAIN = -5.0

#: Most that any feature but the names above can say. Features of a text depend on each other.
WEAK = 1.0


class Node:
    """An element, or a block of text if ``text`` is set."""

    __slots__ = ("parent", "name", "features", "text", "linked")

    def __init__(self, parent: int, name: str, features: tuple[str, ...], text: str | None = None, linked: int = 0):
        self.parent, self.name, self.features, self.text, self.linked = parent, name, features, text, linked


def parse(html: str) -> list[Node]:
    """Nodes of a page, parents before children, blocks of text in page order.

    Inline elements are part of their block, a line break in it is a space. Text outside of all
    elements belongs to the root. Unclosed and stray tags are mended the way browsers mostly do.
    """
    nodes = [Node(-1, "", ())]
    open_: list[tuple[str, int]] = [("", 0)]
    words: list[str] = []
    state = {"links": 0, "linked": 0}

    def add(text: str) -> None:
        if text:
            words.append(unescape(text) if "&" in text else text)
            if state["links"]:
                state["linked"] += len(text)

    def end_block() -> None:
        if words:
            text = _SPACE.sub(" ", "".join(words)).strip()
            if text:
                parent = open_[-1][1]
                nodes.append(Node(parent, "text", _text_features(text, state["linked"], nodes[parent]), text))
            words.clear()
        state["linked"] = 0

    def close(name: str) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            if open_[depth][0] == name:
                end_block()
                del open_[depth:]
                return

    at = 0
    for token in _TOKENS.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        name = token["name"]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                state["links"] = 0 if token["close"] else 1
        elif name == "br":
            words.append(" ")
        elif token["close"]:
            close(name)
        else:
            end_block()
            if name in ENDS_PARAGRAPH and open_[-1][0] == "p":
                open_.pop()
            group = SIBLINGS.get(name)
            if group and SIBLINGS.get(open_[-1][0]) == group:
                open_.pop()
            if name not in EMPTY:
                nodes.append(Node(open_[-1][1], name, _element_features(name, token["rest"])))
                open_.append((name, len(nodes) - 1))
    add(html[at:])
    end_block()
    return nodes


def _element_features(name: str, rest: str) -> tuple[str, ...]:
    if not rest or "=" not in rest:
        return (f"<{name}>",)
    if name in ("html", "body"):  # their classes describe the layout of the whole page
        return (f"<{name}>",)
    features = [f"<{name}>"]
    for mark in " ".join("".join(m) for m in _NAMES.findall(rest)).lower().split():
        if _HOLDS.match(mark):
            features.append(mark)
            continue
        parts = re.split(r"[_-]+", mark)
        if any(PRIOR.get(p, 0) < 0 for p in parts):  # the comments of a post are no post
            parts = [p for p in parts if PRIOR.get(p, 0) <= 0]
        features += parts
    return tuple(features)


def _text_features(text: str, linked: int, parent: Node) -> tuple[str, ...]:
    size = f"size {min(len(text).bit_length(), 10)}"
    links = f"links {min(4, 4 * linked // len(text))}"
    return size, links, f"in {parent.name}"


class ContentModel:
    """Log odds of content per feature, and how likely a child shares its parent's state."""

    def __init__(self, weights: dict[str, float], child: dict[bool, tuple[float, float]]):
        self.weights = weights
        self.child = child  # text or element: P(content) under a parent that isn't, and one that is

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of content of every node, by one pass up and one pass down the tree."""
        count, weights = len(nodes), self.weights
        own = [0.0] * count
        for i, node in enumerate(nodes):
            evidence = [weights.get(f, 0.0) for f in node.features]
            if not evidence or min(evidence) > CERTAIN or max(evidence) > WEAK:
                own[i] = math.exp(max(-30.0, min(30.0, sum(evidence))))
        # up[i]: odds of content from the node and all below it; message: what it tells its parent.
        up, message = own, [1.0] * count
        for i in range(count - 1, 0, -1):
            no, yes = self.child[nodes[i].text is not None]
            odds = up[i]
            message[i] = (yes * odds + 1 - yes) / (no * odds + 1 - no)
            parent = nodes[i].parent
            if up[parent]:
                up[parent] = min(1e30, max(1e-30, up[parent] * message[i]))
        odds = [0.0] * count
        odds[0] = up[0] * 0.01  # a page as such is not content
        for i in range(1, count):
            no, yes = self.child[nodes[i].text is not None]
            if not odds[nodes[i].parent]:
                evidence = [weights.get(f, 0.0) for f in nodes[i].features] or [0.0]
                if max(evidence) <= WEAK or min(evidence) <= CERTAIN and sum(evidence) <= WEAK:
                    continue
            above = odds[nodes[i].parent] / message[i]
            odds[i] = min(1e30, up[i] * (above * yes + no) / (above * (1 - yes) + 1 - no))
        return [o / (1 + o) for o in odds]

    def main_text(self, html: str | None) -> str:
        nodes = parse(html or "")
        return " ".join(n.text for n, p in zip(nodes, self.marginals(nodes)) if n.text is not None and p > 0.5)


def fit_content_model(pages: Iterator[tuple[str, list[bool]]] | list[tuple[str, list[bool]]]) -> ContentModel:
    """Learn from pages and the states of their nodes, as :func:`parse` lists them.

    Features add up like independent evidence. What the names in ``PRIOR`` say counts like a few
    pages more.
    """
    seen: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
    total: Counter[bool] = Counter()
    pairs: Counter[tuple[bool, bool, bool]] = Counter()
    for html, states in pages:
        nodes = parse(html)
        for node, state in zip(nodes[1:], states[1:]):
            is_text = node.text is not None
            pairs[is_text, states[node.parent], state] += 1
            total[state] += 1
            seen[state].update(set(node.features))
    weights = dict(PRIOR)
    for feature in {*seen[True], *seen[False]}:
        yes, no = seen[True][feature], seen[False][feature]
        ratio = math.log((yes + 1) / (total[True] + 2)) - math.log((no + 1) / (total[False] + 2))
        trust = (yes + no) / (yes + no + 20)
        most = 6.0 if feature in PRIOR else WEAK
        weights[feature] = (1 - trust) * PRIOR.get(feature, 0.0) + trust * max(-most, min(most, ratio))
    child = {}
    for is_text in (False, True):
        no, yes = (
            (pairs[is_text, parent, True] + prior) / (pairs[is_text, parent, True] + pairs[is_text, parent, False] + 1)
            for parent, prior in ((False, 0.02), (True, 0.98))
        )
        child[is_text] = (min(0.98, max(0.001, no)), min(0.999, max(0.02, yes)))
    return ContentModel(weights, child)


def states_from_markup(html: str) -> list[bool] | None:
    """Node states of a page that marks its article itself; None if it has no single article.

    Content is what lies in the article, but not in parts of it whose names tell otherwise.
    """
    nodes = parse(html)
    if sum(n.name in ("article", "main") for n in nodes) != 1:
        return None
    states = [False]
    for node in nodes[1:]:
        against = node.text is None and any(PRIOR.get(f, 0) < 0 for f in node.features)
        states.append(node.name in ("article", "main") or states[node.parent] and not against)
    return states


def extract_text(spark: SparkSession, model: ContentModel, html) -> F.Column:
    """Column of the main text of a page; empty for NULL and for pages without content."""
    shared = spark.sparkContext.broadcast((model.weights, model.child))

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = ContentModel(*shared.value)
        for column in batches:
            yield pa.array([model.main_text(page.as_py()) for page in column], pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with a model learned from pages that mark their article."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    keys = marked.select(F.xxhash64("page_id", "url").alias("k")).distinct().orderBy("k").limit(TRAINING_PAGES)
    sample = marked.withColumn("k", F.xxhash64("page_id", "url")).join(F.broadcast(keys), "k", "left_semi")
    labelled = [(r["html"], s) for r in sample.select("html").distinct().toLocalIterator() if (s := states_from_markup(r["html"]))]
    text = extract_text(spark, fit_content_model(labelled), F.col("html"))
    found = pages.select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
