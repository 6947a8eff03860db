"""Main text of web pages, without the boilerplate that a host repeats.

A page's markup tells menus, footers, forms and the like apart. What markup
doesn't tell is found by comparison: blocks are counted over all pages of a host,
and those that a large share of its pages repeat go. How large depends on where a
block stands: inside the page's article, only what nearly every page repeats goes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.session import ship_package

#: Elements without text of the page.
SILENT = {"script", "style", "template", "noscript", "title", "textarea", "select", "button", "svg", "iframe", "object"}
#: Elements around the main text.
AROUND = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Elements that don't end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt "
             "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Start tags that end an open paragraph.
ENDS_P = set("address article aside blockquote dd details dialog div dl dt fieldset figure footer form h1 h2 h3 h4 h5 "
             "h6 header hr li main menu nav ol p pre section table ul".split())
#: Words of class, id and role names that mark such parts in other elements.
MARKED = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|"
                    r"menu|nav\w*|breadcrumbs?|comments?|disqus|share|social|related|popup|modal|footer|complementary|"
                    r"contentinfo|search", re.I)
#: Words that may stand beside them in a name. Others, as in has-sidebar, can name what holds the main text too.
BESIDE = set("area article articles bar bottom box block button buttons container form inner left links list main news "
             "outer page post posts primary reader readers right secondary section signup site slot stories story top "
             "user users widget".split())
#: Where a block stands: beside the page's article, on a page without one, or inside it.
BESIDE_ARTICLE, NO_ARTICLE, IN_ARTICLE = range(3)
#: Share of a host's different pages, and pages at least, that must repeat a block before it goes, by its place.
MIN_SHARE = (0.3, 0.5, 0.9)
MIN_PAGES = (3, 3, 5)
BLOCKS = "page_id long, url string, host string, texts array<string>, places array<int>"


def marks(names: str) -> bool:
    """Whether one of the names, parted by white space, is that of a part around the main text."""
    for name in names.split():
        others = [w for w in re.split("[_-]+", name) if w and not MARKED.fullmatch(w)]
        if all(w.lower() in BESIDE or w.isdigit() for w in others) and len(others) < len(re.findall("[^_-]+", name)):
            return True
    return False


class BlockParser(HTMLParser):
    """Collects the text blocks of a page outside of what its markup sets apart, and
    for each whether it lies in an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.inside: list[bool] = []
        self._text: list[str] = []
        # Elements, and whether their text is left out: 0 no, 1 for a class or id, 2 for what they are.
        self._open: list[tuple[str, int]] = []
        self._count: Counter[str] = Counter()
        self.has_article = False

    def _in_article(self) -> bool:
        return self._count["article"] + self._count["main"] > 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(text)
            self.inside.append(self._in_article())
        self._text = []

    def _end_open(self, tags: tuple[str, ...], around: tuple[str, ...] = ()) -> None:
        """End the innermost of ``tags``, unless one of ``around`` was opened in it."""
        if not any(self._count[t] for t in tags):
            return
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] in tags:
                self._count.subtract(tag for tag, _ in self._open[k:])
                del self._open[k:]
            elif self._open[k][0] not in around:
                continue
            return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in ENDS_P:
            self._end_open(("p",), ("td", "th", "caption", "button", "object", "template"))
        if tag == "li":
            self._end_open(("li",), ("ul", "ol", "menu"))
        elif tag in ("dt", "dd"):
            self._end_open(("dt", "dd"), ("dl",))
        if tag in VOID:
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id"))
        role = " ".join(v or "" for k, v in attrs if k == "role")
        hidden = any(k == "hidden" for k, _ in attrs)
        around = self._open[-1][1] if self._open else 0
        out = 0
        if tag in ("article", "main"):
            # A name is a guess, which the page's main text refutes.
            around = 0 if around == 1 else around
            self.has_article |= not around
        elif tag not in ("html", "body"):
            out = 2 if marks(role) else int(marks(named))
        if tag in SILENT or tag in AROUND or tag == "header" and not self._in_article() or hidden:
            out = 2
        self._open.append((tag, max(out, around)))
        self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._end_open((tag,))

    def handle_data(self, data: str) -> None:
        if not (self._open and self._open[-1][1]):
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def parsed(html: str | None) -> BlockParser:
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    return parser


def page_blocks(html: str | None) -> list[str]:
    return parsed(html).blocks


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            pages = [parsed(h) for h in part["html"].to_pylist()]
            places = [[(IN_ARTICLE if i else BESIDE_ARTICLE) if p.has_article else NO_ARTICLE for i in p.inside]
                      for p in pages]
            yield pa.record_batch([part["page_id"], part["url"], part["host"],
                                   pa.array([p.blocks for p in pages], pa.list_(pa.string())),
                                   pa.array(places, pa.list_(pa.int32()))],
                                  names=["page_id", "url", "host", "texts", "places"])


def repeated_blocks(pages: DataFrame) -> DataFrame:
    """Per host, the blocks that at least the smallest of ``MIN_SHARE`` of its different
    pages repeat: host, repeated (array of key, pages, share).

    Pages with the same blocks count as one, so an article that a host serves under
    many addresses doesn't pass for boilerplate. Counting is by block and host, so a
    host of any size spreads over all tasks. As each page has few blocks, few can
    be repeated that often.
    """
    keyed = pages.select("host", F.xxhash64("texts").alias("content"),
                         F.explode(F.array_distinct(F.transform("texts", lambda t: F.xxhash64(t)))).alias("key"))
    counted = keyed.distinct().groupBy("host", "key").agg(F.count(F.lit(1)).alias("pages")).where(
        F.col("pages") >= min(MIN_PAGES))
    hosts = pages.select("host", F.xxhash64("texts").alias("content")).distinct().groupBy("host").agg(
        F.count(F.lit(1)).alias("all_pages"))
    share = F.col("pages") / F.col("all_pages")
    return (counted.join(hosts, "host").where(share >= min(MIN_SHARE))
            .groupBy("host").agg(F.collect_list(F.struct("key", "pages", share.alias("share"))).alias("repeated")))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page: its blocks in page order, one to a line.

    White space inside a block is one space. A null or empty html, or one without
    text of its own, gives an empty text. Repeated rows are pages of their own;
    pages without url are one host; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    # Each page is parsed once; only hashes of its blocks are shuffled.
    read = stored(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), "html")
                  .mapInArrow(_parse, BLOCKS), "page-blocks")
    judged = read.join(stored(repeated_blocks(read), "repeated-blocks"), "host", "left")

    def stays(text: Column, k: Column) -> Column:
        place, key = F.get("places", k), F.xxhash64(text)
        limits = [F.element_at(F.array(*map(F.lit, values)), place + 1) for values in (MIN_SHARE, MIN_PAGES)]
        return ~F.exists("repeated", lambda r: (r["key"] == key) & (r["share"] >= limits[0]) & (r["pages"] >= limits[1]))

    kept = F.when(F.col("repeated").isNull(), F.col("texts")).otherwise(F.filter("texts", stays))
    return judged.select("page_id", "url", F.array_join(kept, "\n").alias("text"))
