"""Main text of web pages, chosen node by node with boosted trees.

A page is read into a tree of block elements.  Boosted trees give each block the chance
that it holds main text, from its own text, its subtree, its siblings, its depth and the
words in its class, id and role.  Decoding then picks the likeliest set of blocks in
which no block is kept under one that is dropped, so an advert inside an article goes
while the article stays, and nothing returns from inside a dropped menu.

The trees learn from pages that mark their article with ``<article>`` or ``<main>``.
Each is also used in disguise: its elements get neutral tags with the class names that
sites use, and blocks such as comments, notices and sidebars are added.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.boosting import BoostedTrees, fit_trees
from almanac.llm.samples import fixed_sample
from almanac.sources.tables import table_path

#: Most pages the trees are fitted on; above it, a fixed pseudo-random choice is taken.
SAMPLE_PAGES = 400
#: Disguised copies of each training page.
DISGUISES = 3

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr "
    # Formulas stand in the middle of a sentence.
    "math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("script style head title noscript template svg annotation annotation-xml iframe object canvas audio video select textarea button datalist".split())
#: Elements that can stand in a head; any other, or text, ends it where its closing tag is left out.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: An opening tag closes an open element of these.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

TAG_GROUPS = (
    {"p"}, {"li", "ul", "ol", "dl", "dt", "dd", "menu"}, {"h1", "h2", "h3", "h4", "h5", "h6"}, {"div", "section", "#text"},
    {"article", "main"}, {"nav"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "label", "legend", "dialog"},
    {"table", "tbody", "thead", "tr", "td", "th"}, {"blockquote", "pre", "figure", "figcaption"}, {"html", "body", "#page"},
)
#: Beginnings of words in class, id and role, in groups that mean the same.
NAME_GROUPS = (
    "article post entry story content main body text", "nav menu breadcrumb toc tabs", "head masthead banner top", "foot copyright legal bottom",
    "side related recommend widget more", "ad ads advert sponsor promo", "comment disqus discussion repl respond", "cookie consent notice alert gdpr popup modal overlay",
    "form newsletter subscribe signup login search", "share social follow",
)
_GROUP_OF = {word: i for i, words in enumerate(NAME_GROUPS) for word in words.split()}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+")
_SPACE = re.compile(r"\s+")


class Block:
    """A block element: tag, name groups, children, and its own text if it has no children."""

    __slots__ = ("tag", "names", "parent", "children", "text", "links", "main")

    def __init__(self, tag: str, parent: Block | None, names: frozenset[int] = frozenset()):
        self.tag, self.parent, self.names = tag, parent, names
        self.children: list[Block] = []
        self.text, self.links, self.main = "", 0, False
        if parent is not None:
            parent.children.append(self)


def name_groups(words: str) -> frozenset[int]:
    """Groups of ``NAME_GROUPS`` that the words of an attribute belong to."""
    found = set()
    for word in map(str.lower, _NAME_WORDS.findall(words)):
        found |= {_GROUP_OF[w] for w in (word, word.removesuffix("s"), word[:7], word[:6], word[:4]) if w in _GROUP_OF and (len(w) > 3 or w in (word, word.removesuffix("s")))}
    return frozenset(found)


class _Reader(HTMLParser):
    """Builds the tree; text between block tags becomes a leaf block of its own."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Block("#page", None)
        self.silent: list[str] = []
        self.parts: list[str] = []
        self.link = self.link_chars = 0

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            leaf = Block("#text", self.at)
            leaf.text, leaf.links = text, min(self.link_chars, len(text))
        self.parts, self.link_chars = [], 0

    def end_head(self, tag: str) -> None:
        """Ends a head in which ``tag`` cannot stand."""
        if self.silent == ["head"] and tag not in HEAD_PARTS:
            self.silent.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_head(tag)
        if self.silent or tag in SILENT:
            if tag not in VOID:
                self.silent.append(tag)
            return
        if tag in INLINE:
            self.link += tag == "a"
            return
        self.flush()
        if tag in VOID:
            return
        self.link = 0
        closes = CLOSES.get(tag, frozenset())
        while self.at.tag == "p" or self.at.tag in closes:
            self.at = self.at.parent
        words = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.at = Block(tag, self.at, name_groups(words) if words else frozenset())

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.end_head(tag)
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif tag not in SILENT and not self.silent and tag not in INLINE:
            self.flush()

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
            elif tag in ("body", "html"):
                self.silent.clear()
            return
        if tag in INLINE:
            self.link -= tag == "a" and self.link > 0
            return
        self.flush()
        block = self.at
        while block is not None and block.tag != tag:
            block = block.parent
        if block is not None:
            self.at = block.parent

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head("#text")
        if not self.silent:
            self.parts.append(data)
            self.link_chars += len(data) if self.link else 0


def read_page(html: str | None) -> Block:
    """Block tree of a page; broken markup is closed where the next tags demand it."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.root


def in_order(root: Block) -> list[Block]:
    """Blocks in page order, parents first."""
    out, stack = [], [root]
    while stack:
        block = stack.pop()
        out.append(block)
        stack += reversed(block.children)
    return out


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block of a page, given in page order."""
    n = len(blocks)
    number = {id(b): i for i, b in enumerate(blocks)}
    parent = [number[id(b.parent)] if b.parent is not None else 0 for b in blocks]
    own = np.array([(len(b.text), b.links, 1, bool(b.text), sum(map(b.text.count, ".,;:?!")), b.tag == "p") for b in blocks], float)
    tree = own.copy()
    for i in range(n - 1, 0, -1):
        tree[parent[i]] += tree[i]
    depth, place, family = np.zeros(n), np.zeros(n), np.zeros(n)
    groups = np.zeros((n, len(TAG_GROUPS) + len(NAME_GROUPS)))
    for i, b in enumerate(blocks):
        for k, tags in enumerate(TAG_GROUPS):
            groups[i, k] = b.tag in tags
        for k in b.names:
            groups[i, len(TAG_GROUPS) + k] = 1
        for j, child in enumerate(b.children):
            c = number[id(child)]
            depth[c], place[c], family[c] = depth[i] + 1, j, len(b.children)
    above = np.zeros_like(groups)
    for i in range(1, n):
        above[i] = np.maximum(above[parent[i]], groups[parent[i]])
    chars, links, nodes, texts, marks, paragraphs = tree.T
    around = chars[parent]
    stats = [
        np.log1p(chars), links / (chars + 1), chars / nodes, chars / (texts + 1), marks / (chars + 1), paragraphs / nodes,
        chars / (chars[0] + 1), chars / (around + 1), depth, place / (family + 1), family, nodes,
    ]
    return np.column_stack([*stats, groups, above])


def main_blocks(blocks: list[Block], logits: np.ndarray) -> list[bool]:
    """The likeliest choice of blocks in which every kept block has a kept parent."""
    number = {id(b): i for i, b in enumerate(blocks)}
    gain = logits.tolist()  # of keeping a block and the best choice below it, over dropping all of it
    for i in range(len(blocks) - 1, 0, -1):
        if gain[i] > 0:
            gain[number[id(blocks[i].parent)]] += gain[i]
    kept = [False] * len(blocks)
    for i, b in enumerate(blocks):
        kept[i] = gain[i] > 0 and (b.parent is None or kept[number[id(b.parent)]])
    return kept


def extract(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """Main text of each page: its blocks in page order, joined by one space."""
    read = [in_order(read_page(html)) for html in pages]
    if not read:
        return []
    logits = np.split(trees.logit(np.vstack([features(blocks) for blocks in read])), np.cumsum([len(b) for b in read])[:-1])
    return [" ".join(b.text for b, keep in zip(blocks, main_blocks(blocks, scores)) if keep and b.text) for blocks, scores in zip(read, logits)]


#: What a disguised element is called: tags and class names by its part in the page.
_DISGUISE = {
    "article": ("div section main article", "article-body post-content entry story-text content main"),
    "nav": ("div ul nav header", "menu navbar breadcrumbs tabs"),
    "header": ("div header", "masthead site-header top-banner"),
    "footer": ("div section footer", "footer copyright legal bottom"),
    "aside": ("div aside section", "sidebar related widget more-stories"),
    "ad": ("div aside section", "ad advert sponsored promo"),
    "comments": ("div section ul", "comments discussion replies respond"),
    "notice": ("div section dialog", "cookie-notice consent alert popup"),
    "form": ("form div", "newsletter signup search-form login"),
    "share": ("div ul", "share social follow"),
}


def _mark_main(root: Block, by_name: bool = False) -> bool:
    """Marks the blocks that hold text of the page's article, and says whether there is any.

    The article is what <article> or <main> hold or, ``by_name``, what is left without the
    parts whose tags or names say that they are something else.
    """
    for block in reversed(in_order(root)):
        if block.children:
            block.main = any(c.main for c in block.children)
        else:
            line, b = [], block
            while b is not None:
                line.append(b)
                b = b.parent
            tags = {b.tag for b in line}
            if by_name:
                other = tags & {"header"} or any(b.names - {0} for b in line)
            else:
                other = not tags & {"article", "main"}
            block.main = bool(block.text) and not other and not tags & {"nav", "aside", "footer", "form"}
    return root.main


def _disguise(root: Block, rng: random.Random) -> None:
    """Renames the page's parts and adds further parts made from its own sentences."""
    blocks = in_order(root)
    sentences = [s for b in blocks for s in re.split(r"(?<=[.!?]) ", b.text) if s] or ["-"]

    def dress(block: Block, part: str) -> None:
        tags, names = _DISGUISE[part]
        block.tag = rng.choice(tags.split())
        block.names = name_groups(rng.choice(names.split())) if rng.random() < 0.9 or block.tag in ("div", "section", "ul") else frozenset()

    for block in blocks:
        part = "article" if block.tag in ("article", "main") else block.tag if block.tag in _DISGUISE else "ad" if 5 in block.names else None
        if part and rng.random() < 0.8:
            dress(block, part)
    hosts = [b for b in blocks if b.children and b.children[0].tag != "#text" and (b.main or b.tag == "body")]
    for part in rng.sample(sorted(set(_DISGUISE) - {"article", "nav"}), 4):
        if hosts:
            host = rng.choice(hosts)
            block = Block("div", host)
            host.children.insert(rng.randint(0, len(host.children) - 1), host.children.pop())
            dress(block, part)
            for _ in range(rng.randint(1, 6)):
                leaf = Block("#text", Block("li" if block.tag == "ul" else rng.choice(["p", "div"]), block))
                leaf.text = " ".join(rng.choices(sentences, k=rng.randint(1, 4)))
                leaf.links = len(leaf.text) if part in ("header", "share", "aside") and rng.random() < 0.8 else 0


def fit_pages(pages: list[str], disguises: int = DISGUISES) -> BoostedTrees:
    """Trees fitted to the pages that mark their article; without any, to what the names of elements say."""
    xs, ys = [], []
    rng = random.Random(7)
    by_name = not any(_mark_main(read_page(html)) for html in pages)
    for html in pages:
        for copy in range(disguises + 1):
            root = read_page(html)
            if not _mark_main(root, by_name):
                break
            if copy:
                _disguise(root, rng)
            blocks = in_order(root)
            xs.append(features(blocks))
            ys.append(np.array([b.main for b in blocks], float))
    if not xs:
        return BoostedTrees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 1.0)
    return fit_trees(np.vstack(xs), np.concatenate(ys))


def extract_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``pages`` (with a column ``html``) with the main text of each in a column ``text``.

    The trees are fitted to at most ``sample_pages`` of the pages.  Null and empty pages
    have an empty text.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html")
    sample = fixed_sample(marked, "html", sample_pages).collect() or fixed_sample(pages.where("html <> ''").select("html"), "html", sample_pages).collect()
    trees = pages.sparkSession.sparkContext.broadcast(fit_pages([r.html for r in sample]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = pa.array(extract(part.column("html").to_pylist(), trees.value), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_text(spark.read.parquet(table_path(folder, "pages")))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
