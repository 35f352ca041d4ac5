"""Main text of web pages, by a tree-structured graphical model of the document tree.

Every block element of a page is a node that is content or not.  A logistic
model of the element's own signs gives each node a potential, and a table of
parent-child potentials connects it with its parent.  Sum-product messages,
first up and then down the tree, give each node's exact marginal.  All pages
of a batch pass their messages at once, level by level.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.labelled_pages import labelled_pages
from kestrel.llm.tables import read
from kestrel.llm.words import portions

RAW = frozenset("script style title textarea".split())
"""Elements that hold characters instead of tags, and are never text of the page; without an end tag they take the rest of it."""
HIDDEN = frozenset("noscript template select button iframe object svg canvas audio video".split())
"""Elements that may hold other elements, and whose inside is never text of the page."""
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta link base q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr input source track embed param area col "
    "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtext munder munderover none".split()
)
"""Elements that do not begin a new block."""
SPACES = frozenset("br hr mtable mtr mlabeledtr mtd annotation annotation-xml".split())
"""Elements that only part words."""
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
"""Open elements of the same list or table that end where another one begins; p ends at any block."""
SCOPES = frozenset("ul ol dl table article section div main aside nav header footer form body html".split())
"""Elements that an implied end tag does not reach beyond."""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
"""A comment, a tag or a declaration.  A quote opens a value only after an equals sign; what never ends takes the rest of the page."""
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE) for tag in RAW}
NAMES = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre td th figcaption".split())
"""Elements of running text; their names mean something else than those of boxes, as in a paragraph on a share price."""
SIGNS = 1 << 12


@dataclass
class Tree:
    """Block elements of one or more pages in page order, each with its parent's number."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    signs: list[list[int]] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)
    """Whether the element or one around it is marked data-main; only labelled pages have such marks."""

    def add(self, parent: int, tag: str, attributes: str) -> int:
        words = [part.lower() for found in NAMES.findall(attributes) for part in PARTS.findall("".join(found))] if attributes else []
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        if tag in PARAGRAPHS:
            words = [f"text {word}" for word in words]
        own = [] if tag in ("html", "body") else [f"<{tag}"]
        self.signs.append([crc32(sign.encode()) % SIGNS for sign in (*own, *words)])
        self.chars.append(0)
        self.linked.append(0)
        mark = re.search(r"data-main=(\w+)", attributes)
        self.main.append(mark[1] == "yes" if mark else parent >= 0 and self.main[parent])
        return len(self.parents) - 1


@dataclass
class Tag:
    """A tag of a page, or with an empty name something else that is not text, from ``start`` to ``end``."""

    start: int
    end: int
    name: str = ""
    closing: bool = False
    attributes: str = ""
    partner: int | None = None
    """For the start of a hidden element, the number of its end tag."""


def ends_itself(attributes: str) -> bool:
    """Whether a tag ends with a slash that is not part of a value without quotes."""
    return attributes.endswith("/") and "=" not in re.split(r"[\s\"']", attributes)[-1]


def read_tags(html: str) -> list[Tag]:
    """The tags of a page in order; raw elements are one piece, and hidden elements know their ends.

    A hidden element without an end tag of its own ends with the element around
    it, so it has no partner, whatever end tags of its name follow.
    """
    tags: list[Tag] = []
    stack: list[Tag] = []
    opened: Counter[str] = Counter()

    def pop() -> Tag:
        last = stack.pop()
        opened[last.name] -= 1
        return last

    at = 0
    while token := TOKEN.search(html, at):
        at = token.end()
        name, attributes = (token[2] or "").lower(), token[3] or ""
        tag = Tag(token.start(), at, name, bool(token[1]), attributes)
        if name in RAW | HIDDEN and attributes and attributes[0] not in " \t\n\r\f/":
            tag.name = name = f"{name}-"
        if name in RAW and not tag.closing:
            if not (opened["svg"] and ends_itself(attributes)):
                end = RAW_ENDS[name].search(html, at)
                tag.end = at = end.end() if end else len(html)
            tag.name = ""
        elif tag.closing:
            if opened[name]:
                while (last := pop()).name != name:
                    pass
                last.partner = len(tags)
        elif name == "svg" and ends_itself(attributes):
            tag.name = ""
        elif name and name not in INLINE and name not in SPACES:
            if stack and stack[-1].name == "p" and name not in HIDDEN:
                pop()
            stack.append(tag)
            opened[name] += 1
        tags.append(tag)
    return tags


def parse(html: str, tree: Tree) -> list[tuple[int, str]]:
    """Add a page's elements to ``tree``; returns its blocks of text, each with its element."""
    root = tree.add(-1, "html", "")
    stack, names = [root], ["html"]
    blocks: list[tuple[int, str]] = []
    text: list[str] = []
    in_link = muted = False

    def flush() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                owner = tree.add(stack[-1], "loose text", "") if names[-1] in ("html", "body") else stack[-1]
                tree.chars[owner] += len(block)
                blocks.append((owner, block))

    def read_text(part: str) -> None:
        if part and not muted:
            text.append(part)
            if in_link:
                tree.linked[stack[-1]] += len(part)

    def close(upto: int) -> None:
        flush()
        del stack[upto:], names[upto:]

    at = 0
    tags = read_tags(html)
    for found in tags:
        if found.start < at:
            continue
        read_text(html[at : found.start])
        at, tag = found.end, found.name
        if not tag or tag == "html":
            continue
        if tag in HIDDEN and not found.closing:
            if found.partner is not None:
                at = tags[found.partner].end
            elif not ends_itself(found.attributes):
                muted = True  # up to the next block, since nothing says where it ends
            continue
        if tag in INLINE or "-" in tag and names[-1] == "p" and not found.closing:
            if tag == "a":
                in_link = not found.closing
            continue
        if muted and tag in ("option", "optgroup"):
            continue
        muted = False
        if tag in SPACES:
            text.append(" ")
            continue
        if found.closing:
            if tag in names[1:]:
                close(len(names) - 1 - names[::-1].index(tag))
                in_link = False
            elif tag == "p":
                flush()
            continue
        flush()
        if names[-1] == "p":
            close(len(names) - 1)
        ending = CLOSES.get(tag)
        if ending:
            for i in range(len(names) - 1, 0, -1):
                if names[i] in ending:
                    close(i)
                elif names[i] in SCOPES:
                    break
        stack.append(tree.add(stack[-1], tag, found.attributes))
        names.append(tag)
    read_text(html[at:])
    flush()
    return blocks


def _levels(depths: np.ndarray) -> list[np.ndarray]:
    """Numbers of the elements at each depth below the top."""
    order = np.argsort(depths, kind="stable")
    return np.split(order, np.searchsorted(depths[order], np.arange(1, depths.max(initial=0) + 1)))[1:]


def features(tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (element, sign) of the whole tree: tag, names, length of text and share of links."""
    parents, depths = np.array(tree.parents), np.array(tree.depths)
    chars, linked = np.array(tree.chars, np.float64), np.array(tree.linked, np.float64)
    for level in _levels(depths)[::-1]:
        np.add.at(chars, parents[level], chars[level])
        np.add.at(linked, parents[level], linked[level])
    length = np.digitize(chars, [1]).tolist()
    links = np.digitize(linked / np.maximum(chars, 1), [0.01, 0.3, 0.7]).tolist()
    rows, signs = [], []
    for i, own in enumerate(tree.signs):
        found = {*own, SIGNS + length[i], SIGNS + 8 + links[i]}
        rows += [i] * len(found)
        signs += found
    return np.array(rows), np.array(signs)


def pass_messages(tree: Tree, odds: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact marginals: of each element being content, and of the states (parent, child) of each element but the first.

    ``odds`` are the elements' own log odds, ``pairs`` the log potentials of a
    parent's and a child's state.
    """
    parents, levels = np.array(tree.parents), _levels(np.array(tree.depths))
    belief = np.stack([np.zeros(len(parents)), odds], axis=1)
    upward = np.zeros_like(belief)
    for level in levels[::-1]:
        upward[level] = np.logaddexp.reduce(pairs[None] + belief[level][:, None, :], axis=2)
        np.add.at(belief, parents[level], upward[level])
    joint = np.zeros((len(parents), 2, 2))
    for level in levels:
        above = belief[parents[level]] - upward[level]
        both = above[:, :, None] + pairs[None] + belief[level][:, None, :]
        both -= both.max(axis=(1, 2), keepdims=True)
        belief[level] = np.logaddexp.reduce(both, axis=1)
        joint[level] = np.exp(both) / np.exp(both).sum(axis=(1, 2), keepdims=True)
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -60, 60))), joint


@dataclass
class PageModel:
    """Log odds of content by sign, and log potentials of a parent's and a child's state."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, tree: Tree) -> np.ndarray:
        """Probability that each element is content."""
        rows, signs = features(tree)
        return pass_messages(tree, np.bincount(rows, self.weights[signs], len(tree.parents)), self.pairs)[0]


def train_pages(pages: list[str], steps: int = 1000, rate: float = 0.3, penalty: float = 0.0005) -> PageModel:
    """Fit the potentials to labelled pages, whose elements say with data-main=yes or no where content begins and ends.

    Gradient ascent on the likelihood of whole pages: what the labels show of
    each sign and each pair of states, less what the marginals expect of it.
    """
    tree = Tree()
    for page in pages:
        parse(page, tree)
    rows, signs = features(tree)
    main, parents = np.array(tree.main).astype(int), np.array(tree.parents)
    child = np.flatnonzero(parents >= 0)
    shown = np.zeros((2, 2))
    np.add.at(shown, (main[parents[child]], main[child]), 1)
    weights, pairs = np.zeros(SIGNS + 16), np.zeros((2, 2))
    steps_taken = [np.full(weights.shape, 1e-3), np.full(pairs.shape, 1e-3)]
    for _ in range(steps):
        marginals, joint = pass_messages(tree, np.bincount(rows, weights[signs], len(main)), pairs)
        gradients = (
            np.bincount(signs, (main - marginals)[rows], len(weights)) / len(pages) - penalty * weights,
            (shown - joint.sum(axis=0)) / len(pages) - penalty * pairs,
        )
        for values, gradient, taken in zip((weights, pairs), gradients, steps_taken, strict=True):
            taken += gradient**2
            values += rate * gradient / np.sqrt(taken)
    return PageModel(weights, pairs)


def main_texts(model: PageModel, pages: list[str]) -> list[str]:
    """The content blocks of each page, in page order, with an empty line between them."""
    tree = Tree()
    blocks = [parse(page, tree) for page in pages]
    content = model.marginals(tree) >= 0.5 if pages else []
    return ["\n\n".join(block for element, block in own if content[element]) for own in blocks]


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Main text of every page; returns page_id, url and text.

    ``labelled`` are pages to train on; by default the ones in this package.
    The whole html is read.  A NULL or empty page has an empty text, broken
    markup is read as far as it makes sense, and repeated rows are treated one
    by one.  Other columns are ignored.
    """
    model = pages.sparkSession.sparkContext.broadcast(train_pages(labelled or labelled_pages()))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "html", 2 << 20):
                texts = main_texts(model.value, [html or "" for html in part.column("html").to_pylist()])
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(work, "page_id long, url string, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main texts of all ``pages``."""
    return extract_main_text(read(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
