"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree whose nodes are elements with their
style (tag, class and id).  A node's importance joins two entropies:

* presentation: how much the number of its text blocks varies between pages;
* content: whether its texts are of one page (1) or return on all pages (0).

Branches of low importance are menus, notices and the like that the site's
template repeats; they are removed from each page.  Adverts change from page to
page like articles do, so a third measure looks beyond the site:

* novelty: on how few pages of the whole crawl its texts stand, here and at
  other hosts with the same style.  It also serves sites too small to compare.

What is new on every page but not its article, such as reader comments, or too
rare to judge is left to names: elements that call themselves ``nav``,
``footer``, ``class="comments"`` and so on go as well, but a class or id is not
believed of an element that holds the article itself.  Text directly in the
blocks of an ``article`` or ``main`` element is the page's own.

Each page is parsed once.  The statistics are sums per host and node, reduced
before the shuffle; the list of removed branches joins the pages' ids only.

Defined results: null or empty html gives an empty text; a URL without a host
belongs to the host "".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shingles import text_slices
from ledgerlake.llm.staging import staged
from ledgerlake.llm.url_filter import host_and_path

LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.25
# Texts that stand on 9 pages of the crawl have a novelty of 0.3.
LEAST_NOVELTY = 0.3
# Weight of a branch's content against its presentation.
CONTENT_WEIGHT = 0.9

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp",
           "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img"}
_HIDDEN = {"head", "script", "style", "noscript", "template", "title", "svg", "iframe", "object", "form", "button", "select", "textarea", "nav", "footer",
           "aside", "menu", "dialog"}
_MAIN = {"article", "main"}
# Elements that end an open element of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words in a class or id that name a part of the page other than its article.
_NOISE = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disclaimer|footer|header|menu|nav\w*|newsletter|notices?|popup|promo\w*|"
                    r"related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:[^a-z]|$)")
# An element with more than this share of the article's text holds the article; within it, comments can be long.
HOLDS_ARTICLE, HOLDS_ARTICLE_WITHIN = 0.5, 0.9
_DIGITS = re.compile(r"\d+")


class _Blocks(HTMLParser):
    """Text blocks of a page, each with the styles from the root to its element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []
        self.hidden = 0
        self.words: list[str] = []
        # Style, text, whether in the article, and the numbers of the open elements named as noise.
        self.found: list[tuple[str, str, bool, list[int]]] = []
        # Of each element named as noise, whether it lies in the article.
        self.named: list[bool] = []
        self.open_named: list[tuple[int, int]] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            style = "/".join(style for tag, style, _ in self.open if tag not in _INLINE)
            self.found.append((style, text, any(tag in _MAIN for tag, _, _ in self.open), [number for _, number in self.open_named]))
        self.words = []

    def _pop_to(self, depth: int) -> None:
        if any(tag not in _INLINE for tag, _, _ in self.open[depth:]):
            self._end_block()
        self.hidden -= sum(hidden for _, _, hidden in self.open[depth:])
        del self.open[depth:]
        while self.open_named and self.open_named[-1][0] >= depth:
            self.open_named.pop()

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` lies between."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in tags:
                return self._pop_to(depth)
            if self.open[depth][0] in within:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
            self._close({"p"}, {"table", "button", "object"})
            if tag in _CLOSES:
                self._close(_CLOSES[tag], {"ul", "ol", "dl", "table"})
        if tag == "br":
            self.words.append(" ")
        if tag in _VOID:
            return
        names = " ".join(value for name, value in attrs if name in ("class", "id") and value).lower()
        in_main = any(t in _MAIN for t, _, _ in self.open)
        # The header of an article is its title.
        named = tag not in ("html", "body") and bool(_NOISE.search(names.replace("header", "") if in_main else names))
        hidden = tag in _HIDDEN or tag == "header" and not in_main or named and tag in _INLINE
        hidden = hidden or any(name == "hidden" for name, _ in attrs) or tag == "article" and in_main and "comment" in names
        self.open.append((tag, tag + "." + _DIGITS.sub("0", ".".join(names.split())) if names else tag, hidden))
        self.hidden += hidden
        if named and not hidden:
            self.open_named.append((len(self.open) - 1, len(self.named)))
            self.named.append(in_main)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                return self._pop_to(depth)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.words.append(data)

    def blocks(self) -> list[tuple[str, str, bool]]:
        """Every block, with whether it lies in an element that is named as noise and does not hold the article."""
        has_main = any(in_main for _, _, in_main, _ in self.found)
        total, held = 0, [0] * len(self.named)
        for _, text, in_main, numbers in self.found:
            if in_main or not has_main:
                total += len(text)
                for number in numbers:
                    held[number] += len(text)
        noise = {i for i, within in enumerate(self.named) if held[i] <= total * (HOLDS_ARTICLE_WITHIN if within else HOLDS_ARTICLE)}
        return [(style, text, not noise.isdisjoint(numbers)) for style, text, _, numbers in self.found]


def page_blocks(html: str) -> list[tuple[str, str, bool]]:
    """``(styles, text, named)`` of every block; ``named`` if it lies in an element named as noise."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("node", pa.string()), ("text", pa.string()), ("named", pa.bool_())]))
    for part in text_slices(batches, "html"):
        pages = [[{"node": node, "text": text, "named": named} for node, text, named in page_blocks(html or "")] for html in part["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([part["id"], part["host"], part["url"], pa.array(pages, kind)], ["id", "host", "url", "blocks"])


def _own_text(node) -> F.Column:
    """Whether a node is an unstyled block directly in the page's article."""
    return F.rlike(node, F.lit(r"(^|/)(article|main)(\.[^/]*)?(/(p|h[1-6]|ul|ol|li|dl|dt|dd|blockquote|pre|table|tbody|thead|tr|td|th|figure|figcaption|section|div|header))*$"))


def site_importance(parsed: DataFrame) -> DataFrame:
    """Importance of every node of every host: ``host, node, pages, importance, novelty``.  Copies of a page count once.

    The novelty of a text on n pages is 1 / log2(n + 1).  A node's is the mean over its
    different texts, averaged with that of its style over all hosts: a host that only
    has copies of an article does not lose it.
    """
    parsed = parsed.select("host", F.xxhash64("blocks").alias("id"), "blocks")
    blocks = (parsed.select("host", "id", F.posexplode("blocks").alias("place", "block"))
              .select("host", "id", "place", "block.node", F.xxhash64("block.text").alias("text")).distinct())
    pages = parsed.select("host", "id").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    spread = lambda n: F.log(n) / F.log(F.greatest("pages", F.lit(2)))
    # One row per different text of a node: read three times below.
    texts = staged(blocks.drop("place").distinct().groupBy("host", "node", "text").agg(F.count("*").alias("n")), "site-texts")
    content = texts.join(pages, "host").groupBy("host", "node", "pages").agg((1 - F.sum(F.col("n") * spread("n")) / F.sum("n")).alias("content"))
    everywhere = texts.groupBy("text").agg((1 / F.log2(F.sum("n") + 1)).alias("novelty"))
    novelty = texts.join(everywhere, "text").groupBy("host", "node").agg(F.avg("novelty").alias("here"))
    styles = novelty.groupBy("node").agg(F.avg("here").alias("elsewhere"))
    novelty = novelty.join(styles, "node").select("host", "node", ((F.col("here") + F.col("elsewhere")) / 2).alias("novelty"))
    counts = blocks.groupBy("host", "node", "id").agg(F.count("*").alias("blocks")).groupBy("host", "node", "blocks").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("host", "node").agg(F.sum("n").alias("with_node"), F.sum(F.col("n") * F.log("n")).alias("n_log_n"))
    presentation = F.when(F.col("with_node") > 1, 1 - F.col("n_log_n") / F.col("with_node") / F.log("with_node")).otherwise(1.0)
    return (content.join(sizes, ["host", "node"]).join(novelty, ["host", "node"])
            .select("host", "node", "pages", "novelty", (CONTENT_WEIGHT * F.col("content") + (1 - CONTENT_WEIGHT) * presentation).alias("importance")))


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: its id and URL, ``text`` (blocks joined by line ends) and ``n_chars``."""
    kind = pages.schema[id_column].dataType.simpleString()
    host, _ = host_and_path(F.coalesce(F.col(url_column), F.lit("")))
    parsed = staged(pages.select(F.col(id_column).alias("id"), host.alias("host"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
                    .mapInArrow(_parse, f"id {kind}, host string, url string, blocks array<struct<node:string,text:string,named:boolean>>"), "page-blocks")
    repeated = (F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE) | (F.col("novelty") < LEAST_NOVELTY)
    removed = staged(site_importance(parsed).where(repeated & ~_own_text(F.col("node")))
                     .groupBy("host").agg(F.collect_list("node").alias("removed")), "site-template")
    kept = F.filter("blocks", lambda b: ~b["named"] & ~F.coalesce(F.array_contains("removed", b["node"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return (parsed.join(removed, "host", "left").select(F.col("id").alias(id_column), F.col("url").alias(url_column), text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
