"""Main text of web pages by what their hosts repeat.

Pages of one host come from a few templates.  Each block of text is known by its
path, the labels of all elements around it, and its content.  Over all pages of
a host it is counted how many carry a block, and how many have its path at all.  A block that
most of them share belongs to the template; the others are content.  Copies of one article
count once, so an article that is published on many pages stays content.  Markup that
names its purpose (menus, adverts, forms, comments ...) is left out on any page,
which also serves hosts with a single page.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breakwatch.llm.batches import read_corpus
from breakwatch.sources.sinks import use_shared_checkpoints

# Pages with different articles that must share a block before it can be part of a template.
LEAST_PAGES = 3
# Hosts whose templates are broadcast; with more of them, pages are shuffled to their host's template.
BROADCAST_HOSTS = 5_000

#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "aside button canvas dialog fieldset footer form head iframe input label menu nav noscript object option script select "
    "style svg template textarea title".split()
)
#: Words in a class, id or role that name something other than the article.
SIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs byline-social comment comments complementary "
    "consent contentinfo cookie cookies dialog disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promoted related reply replies search share sharing sidebar signup skip skip-link social "
    "sponsor sponsored subscribe teaser toolbar widget".split()
)
#: Words that may stand beside a side word in such a name: they tell a part's place or make, nothing about its content.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box btn button buttons container content footer global group header icons inner item left link links "
    "list main message options outer overlay page panel posts primary right secondary section site slot stories text thread top "
    "unit wrap wrapper".split()
)
#: Elements that hold the article, whatever their names say.
_NEVER_SIDE = frozenset("article body html main".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())


def _names_side(name: str) -> bool:
    """Whether a class, id or role names a side part: ``sidebar`` and ``comment-list`` do, ``has-sidebar`` and ``share-price`` don't."""
    words = set(regex.split("[-_]+", name)) - {""}
    return name in SIDE_WORDS or (not words.isdisjoint(SIDE_WORDS) and words <= SIDE_WORDS | LAYOUT_WORDS)


class Node:
    """An element that starts a block; ``parts`` holds text blocks and child nodes in page order."""

    __slots__ = ("label", "tag", "side", "parts")

    def __init__(self, tag: str, label: str, side: bool) -> None:
        self.tag, self.label, self.side = tag, label, side
        self.parts: list[Node | Block] = []


class Block:
    """White-space normalised text between two block boundaries."""

    __slots__ = ("text", "linked")

    def __init__(self, text: str, linked: int) -> None:
        self.text, self.linked = text, linked


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.open: list[Node] = [self.root]
        self.inline_side: list[str] = []
        self.text: list[str] = []
        self.linked = self.links = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            # Links in a paragraph are part of what it says; elsewhere they make a menu.
            self.open[-1].parts.append(Block(text, 0 if self.open[-1].tag == "p" else self.linked))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            self.text.append(" ")
            return
        given = {k: v or "" for k, v in attrs}
        names = f"{given.get('class', '')} {given.get('id', '')} {given.get('role', '')}".lower()
        side = (
            tag in LEFT_OUT
            or "hidden" in given
            or given.get("aria-hidden") == "true"
            or "display:none" in given.get("style", "").replace(" ", "")
            or (tag not in _NEVER_SIDE and any(map(_names_side, names.split())))
        )
        # A page's header is left out, an article's own header holds its title.
        if tag == "header" and not any(n.tag in ("article", "main") for n in self.open):
            side = True
        if tag in BLOCKS or side:
            self._end_block()
            if tag in BLOCKS and self.open[-1].tag in _CLOSED_BY_BLOCK:
                self.open.pop()
            if tag == "li" and self.open[-1].tag == "li":
                self.open.pop()
            node = Node(tag, f"{tag}.{names.strip()}", side)
            self.open[-1].parts.append(node)
            self.open.append(node)
        elif tag in ("td", "th"):
            self.text.append(" ")
        elif tag == "a":
            self.links += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" and self.links:
            self.links -= 1
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self._end_block()
                del self.open[i:]
                self.links = 0 if tag in BLOCKS else self.links
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.links:
            self.linked += len(data.strip())


def parse_page(html: str) -> Node:
    """The tree of a page's blocks; unclosed and stray tags are tolerated."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder._end_block()
    return builder.root


def _digest(path: int, text: str) -> int:
    digest = blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8, key=path.to_bytes(8, "little", signed=True))
    return int.from_bytes(digest.digest(), "little", signed=True)


def _open_blocks(tree: Node) -> Iterator[tuple[Block, int, bool]]:
    """Blocks outside side parts in page order, each with its path and whether an article is around it."""
    stack: list[tuple[Node | Block, int, bool]] = [(tree, 0, False)]
    while stack:
        part, path, in_article = stack.pop()
        if isinstance(part, Block):
            yield part, path, in_article
        elif not part.side:
            path = _digest(path, part.label)
            in_article = in_article or part.tag in ("article", "main")
            stack.extend((p, path, in_article) for p in reversed(part.parts))


def page_blocks(html: str) -> tuple[int, set[tuple[int, int]]]:
    """What a page adds to the counts of its host: its article, and a (path, block) pair for each block.

    The longest block stands for the article.  Each path is also listed as a block of its own.
    """
    found: set[tuple[int, int]] = set()
    longest, article = (False, 0), ""
    for block, path, in_article in _open_blocks(parse_page(html)):
        found.add((path, path))
        found.add((path, _digest(path, block.text)))
        if (in_article, len(block.text)) > longest:
            longest, article = (in_article, len(block.text)), block.text
    return _digest(0, article), found


def main_text(html: str, template: Collection[int] = ()) -> str:
    """The article of a page; ``template`` holds the blocks that its host repeats."""
    inside: list[str] = []
    anywhere: list[str] = []
    for block, path, in_article in _open_blocks(parse_page(html)):
        if template and _digest(path, block.text) in template:
            continue
        if in_article:
            inside.append(block.text)
        if in_article or 2 * block.linked <= len(block.text):
            anywhere.append(block.text)
    return "\n\n".join(inside or anywhere)


def host_templates(hosted: DataFrame) -> DataFrame:
    """``_host, _template``: the blocks that most pages of a host share, of those that have the block's path.

    ``hosted`` has ``_host`` and ``html``; all of its pages are counted.
    """
    use_shared_checkpoints(hosted.sparkSession)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages = [page_blocks(html) for html in batch["html"]]
            sizes = [len(found) for _, found in pages]
            pairs = np.array([pair for _, found in pages for pair in found], np.int64).reshape(-1, 2)
            yield pd.DataFrame(
                {
                    "_host": np.repeat(batch["_host"].to_numpy(object), sizes),
                    "path": pairs[:, 0],
                    "block": pairs[:, 1],
                    "article": np.repeat(np.array([article for article, _ in pages], np.int64), sizes),
                }
            )

    counts = (
        hosted.where(F.col("_host").isNotNull() & F.col("html").isNotNull())
        .select("_host", "html")
        .mapInPandas(blocks, "_host string, path long, block long, article long")
        .groupBy("_host", "path", "block")
        .agg(F.countDistinct("article").alias("n"))
        .where(F.col("n") >= LEAST_PAGES)
        .checkpoint()
    )
    paths = counts.where("block = path").select("_host", "path", F.col("n").alias("n_path"))
    return (
        counts.where("block != path")
        .join(paths, ["_host", "path"])
        .where("2 * n > n_path")
        .groupBy("_host")
        .agg(F.collect_list("block").alias("_template"))
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``_text``, the main text of each page's ``html``: blocks in page order, joined by an empty line.

    Templates are found for each host of ``url``.  Pages without a readable url stand alone.  A
    null or empty page, or one without an article, has an empty text.
    """
    pages = pages.drop("_text")
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    hosted = pages.select(F.struct("*").alias("_page"), "html", host.alias("_host"))
    templates = host_templates(hosted)
    if templates.count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)

    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, known in batches:
            yield pd.Series(
                [main_text(h, () if t is None else frozenset(t.tolist())) for h, t in zip(htmls, known)], dtype=object
            )

    text: Column = F.pandas_udf(extract, "string").asNondeterministic()(F.coalesce("html", F.lit("")), "_template")
    return hosted.join(templates, "_host", "left").select("_page.*", text.alias("_text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of the ``pages`` table."""
    return extract_pages(read_corpus(spark, tables_dir, "pages")).select(
        "page_id", "url", F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars")
    )
