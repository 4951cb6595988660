"""The main text of web pages, told from menus, adverts and comments block by block.

A page is read as a flat list of text blocks.  Each block is described by its
word count and the share of its words that are links, by the same figures of the
blocks before and after it, and by the elements around it.  A decision tree,
trained on a small table of labelled pages, keeps or drops the block.  It learns
each page also without the names its author gave to elements, so that it can tell
text from menus and notices where names say nothing.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.llm.examples import PAGES
from offertally.llm.staging import table
from offertally.llm.textarrays import slices

_ATTRIBUTES = r"""((?:[^<>"']|"[^"]*"|'[^']*')*+)>"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<!?(/?)([A-Za-z][A-Za-z0-9:-]*+){_ATTRIBUTES}|<[!?][^<>]*+>", re.S)
_LINK = re.compile(r"(?<![\w-])href\s*=", re.I)
_UNREAD = frozenset("script style noscript template iframe svg canvas object select textarea button head".split())
_RAW = frozenset("script style textarea".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr input".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav header footer aside form menu dialog".split())
_MAIN = frozenset("article main".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELLS = frozenset("td th".split())
_ROWS = _CELLS | frozenset("tr caption".split())
_PARTS = _ROWS | frozenset("thead tbody tfoot".split())
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ASIDE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|topbar|toolbar|breadcrumbs?|header|masthead|"
    r"footer|sidebar|aside|widget|related|popular|recommended|share|social|comments?|disqus|repl(?:y|ies)|cookies?|"
    r"consent|notice|popup|modal|newsletter|subscribe|login|signup|search|pagination|complementary|contentinfo")
_TEXT_WORDS = frozenset("article content post entry story body text".split())
_PLACE_WORDS = _TEXT_WORDS | frozenset(
    "main site page global top bottom left right primary secondary inner outer wrapper wrap container box area bar block "
    "section list item items links buttons icons form posts articles stories thread widgets wp td mw c l js".split())
_SECTION_IDS = re.compile(r"comment|disqus|repl(?:y|ies)|sidebar|footer|newsletter", re.I)
_NAME_WORD = re.compile(r"[a-z]+|[0-9]+")
_MAIN_NAMES = re.compile(r"(?<![a-z])(?:article|content|main|post|entry|story|body|text)(?![a-z])", re.I)
_SPACE = re.compile(r"\s+")

# Elements whose end tag may be left out: by the tag that ends them, which ones end and within which elements.
_IMPLIED_ENDS = {
    **dict.fromkeys("address article aside blockquote center details dialog div dl fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre search section table ul".split(), (("p",), _CELLS)),
    "li": (("li", "p"), _CELLS | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd", "p"), _CELLS | {"dl"})),
    **dict.fromkeys(_CELLS, (_CELLS, {"table"})),
    "tr": (_ROWS, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_PARTS, {"table"})),
}


def _names_aside(token: str, inside: bool) -> bool:
    """Whether a class, id or role as a whole says that its element stands beside the main text.

    ``cookie-notice`` and ``right-sidebar`` do; ``search-algorithms`` is a topic
    and ``has-sidebar`` a layout.  The header of an article belongs to it.
    """
    words = _NAME_WORD.findall(token.lower())
    beside = [w for w in words if _ASIDE_WORD.fullmatch(w)]
    if inside or _TEXT_WORDS.intersection(words):
        beside = [w for w in beside if w != "header"]
    return bool(beside) and all(w.isdigit() or w in _PLACE_WORDS or _ASIDE_WORD.fullmatch(w) for w in words)


def _marks(name: str, attributes: str, in_article: bool, aside: int, main: int) -> tuple[int, int]:
    """What an element adds to the count of those beside the main text, and of those that hold it.

    Names on the page as a whole tell of its layout, and those on headings of
    their topic.  So do ids of sections inside the main text; outside articles,
    some of those still tell of comments and side columns.  The element for the
    page's main part ends what layout wrappers around it claim.
    """
    if name in ("html", "body") or name in _HEADINGS:
        return 0, 0
    names = [(kind.lower(), token) for kind, value in _NAMES.findall(attributes) for token in value.strip("\"'").split()]
    if name == "main" or ("role", "main") in names:
        return -aside, 1
    holds = name in _MAIN or any(_MAIN_NAMES.search(token) for _, token in names)
    if main and (name == "section" or ("class", "section") in names):
        names = [(kind, token) for kind, token in names
                 if kind != "id" or not in_article and _SECTION_IDS.search(token)]
    beside = name in _ASIDE and not (name == "header" and main)
    return int(beside or any(_names_aside(token, main > 0) for _, token in names)), int(holds)


@dataclass
class Block:
    """One run of text between block-level tags.

    ``aside`` and ``main`` count the elements around it that stand beside the main
    text and that hold it; ``article`` tells of an article or main element.
    """

    text: str
    words: int
    linked: int
    aside: int
    main: int
    article: bool


def _unread_ends(page: str, name: str) -> dict[int, int]:
    """Where each element of one name ends, by the end of its opening tag.

    A closing tag belongs to the last one open.  Elements that are never closed,
    or closed in their own tag as ``<svg/>``, are not listed.  Scripts, styles and
    text fields hold no tags: they end at the first closing tag or with the page.
    """
    ends: dict[int, int] = {}
    opened: list[int] = []
    for tag in re.finditer(rf"<(/?){name}(?![\w:-]){_ATTRIBUTES}", page, re.I):
        if not tag[1]:
            if name != "svg" or not tag[2].endswith("/"):
                opened.append(tag.end())
        elif name in _RAW:
            ends.update(dict.fromkeys(opened, tag.end()))
            opened.clear()
        elif opened:
            ends[opened.pop()] = tag.end()
    return ends | dict.fromkeys(opened, len(page)) if name in _RAW else ends


class _Open:
    """The elements open at one point of a page, and where the last of each name stands."""

    def __init__(self) -> None:
        self.marks: list[tuple[str, int, int]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.aside = self.main = 0

    def last(self, names: Iterable[str]) -> int:
        """The place of the innermost element of these names, or -1."""
        return max((self.places[name][-1] for name in names if self.places[name]), default=-1)

    def add(self, name: str, aside: int, main: int) -> None:
        """Open an element inside all others."""
        self.places[name].append(len(self.marks))
        self.marks.append((name, aside, main))
        self.aside, self.main = self.aside + aside, self.main + main

    def end(self, place: int) -> None:
        """End the element at a place and all inside it."""
        while len(self.marks) > place:
            name, aside, main = self.marks.pop()
            self.places[name].pop()
            self.aside, self.main = self.aside - aside, self.main - main

    def end_implied(self, name: str) -> None:
        """End what the opening tag of ``name`` ends without an end tag, as ``<p>`` ends a paragraph."""
        ended, within = _IMPLIED_ENDS.get(name, ((), ()))
        bound = self.last(within)
        self.end(min((self.places[e][-1] for e in ended if self.places[e] and self.places[e][-1] > bound),
                     default=len(self.marks)))


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without markup, scripts, styles and the page's head.

    Every tag but the inline ones ends a block.  Character references are
    decoded and white space inside a block becomes one space.  End tags that HTML
    lets authors leave out are understood.  Broken markup is read as far as it
    goes: what isn't closed stays open to the end of the element around it, and a
    ``<`` that starts no whole tag is text.
    """
    found: list[Block] = []
    around = _Open()
    parts: list[str] = []
    linked = at = 0
    link: int | None = None
    unread: dict[str, dict[int, int]] = {}

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", "".join(parts)).strip()
        if text:
            found.append(Block(text, text.count(" ") + 1, linked, around.aside, around.main, around.last(_MAIN) >= 0))
        parts.clear()
        linked = 0

    while at <= len(page):
        token = _TOKEN.search(page, at)
        piece = html.unescape(page[at:token.start() if token else len(page)])
        parts.append(piece)
        linked += len(piece.split()) if link is not None else 0
        if not token:
            break
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close()
        if name == "a":
            link = len(around.marks) if not token[1] and _LINK.search(token[3]) else None
        elif token[1]:
            if around.places[name]:
                around.end(around.places[name][-1])
        elif name in _UNREAD:
            if name not in unread:
                unread[name] = _unread_ends(page, name)
            at = unread[name].get(at, at)
        elif name not in _INLINE:
            around.end_implied(name)
            if name not in _VOID:
                around.add(name, *_marks(name, token[3], bool(around.places["article"]), around.aside, around.main))
        if link is not None and link > len(around.marks):
            link = None
    close()
    return found


def block_features(page: list[Block]) -> np.ndarray:
    """Words and link density of each block, of the one before and the one after; and its surroundings.

    The last figure tells of blocks outside the article on pages that have one.
    """
    words = np.array([0, *(b.words for b in page), 0], float)
    density = np.array([0, *(b.linked / b.words for b in page), 0], float)
    told = any(b.article and not b.aside for b in page)
    around = np.array([[b.aside > 0, b.main > 0, told and not b.article] for b in page], float).reshape(-1, 3)
    return np.column_stack([f[k:len(page) + k] for k in (1, 0, 2) for f in (words, density)] + [around])


@dataclass
class Tree:
    """A node that asks whether a feature exceeds a bound, or a leaf that answers."""

    keep: bool
    feature: int = -1
    bound: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Whether to keep each row of features."""
        if self.low is None or self.high is None:
            return np.full(len(x), self.keep)
        above = x[:, self.feature] > self.bound
        answer = np.empty(len(x), bool)
        answer[above], answer[~above] = self.high.predict(x[above]), self.low.predict(x[~above])
        return answer


def grow(x: np.ndarray, y: np.ndarray, depth: int = 7, least: int = 2) -> Tree:
    """Grow a tree by the split that leaves the fewest mixed pairs (Gini impurity)."""
    leaf = Tree(bool(2 * y.sum() >= len(y)))
    if not depth or y.all() or not y.any():
        return leaf
    best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, -1, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            sides = [y[x[:, feature] > bound], y[x[:, feature] <= bound]]
            if min(map(len, sides)) >= least:
                best = min(best, (sum(len(s) * s.mean() * (1 - s.mean()) for s in sides), feature, float(bound)))
    if best[1] < 0:
        return leaf
    above = x[:, best[1]] > best[2]
    return Tree(leaf.keep, best[1], best[2], grow(x[~above], y[~above], depth - 1, least), grow(x[above], y[above], depth - 1, least))


def without_names(page: str) -> str:
    """The page without the classes, ids and roles of its elements."""
    return _NAMES.sub("", page)


def trained_tree(pages: str = PAGES) -> Tree:
    """Train on pages in which the main text stands between « and », each with and without names."""
    rows, labels = [], []
    for page in pages.split("====="):
        for reading in (page, without_names(page)):
            parsed = blocks(reading)
            labels += [b.text.startswith("«") for b in parsed]
            rows.append(block_features(parsed))
    return grow(np.concatenate(rows), np.array(labels))


def main_text(page: str, tree: Tree) -> str:
    """The kept blocks of one page, joined by line breaks."""
    parsed = blocks(page)
    kept = tree.predict(block_features(parsed)) if parsed else []
    return "\n".join(b.text for b, keep in zip(parsed, kept) if keep)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """page_id, url and main text of every row; an empty string for null, empty or textless pages."""
    tree = tree or trained_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page or "", tree) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page, with its length in characters."""
    return extract_main_text(table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
