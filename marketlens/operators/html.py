"""Lenient HTML extraction on executors: anchors of archive pages and text
blocks of article pages.

Spark's xpath functions need well-formed XML, which crawled pages are not, so
the bodies go to a small scanner built on the standard library's html.parser:
missing closing tags are tolerated and entities in text and attribute values
are decoded. Only the body column crosses to Python; the results come back as
arrays that Spark explodes.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schemas import ANCHOR

BLOCK_CLASSES = ("artText", "artSyn")
_CLASS_SPLIT = re.compile(r"[ \t\n\f\r]+")


class AnchorScanner(HTMLParser):
    """Collects (href, number of attributes) of every <a>, in document order.

    Attributes are counted once per name, as a DOM keeps the first of repeated
    attributes; href is that first value, entities decoded, None when absent.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors: list[dict] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        seen: dict[str, str | None] = {}
        for name, value in attrs:
            if name not in seen:
                seen[name] = value
        href = seen.get("href")
        if "href" in seen and href is None:
            href = ""
        self.anchors.append({"href": href, "n_attrs": len(seen)})


class BlockScanner(HTMLParser):
    """Text of every <div> whose class tokens include one of ``classes``.

    One entry per matching div in document order (by its start tag); an entry
    is all descendant text concatenated, so a matching div nested in another
    adds to both. An unclosed div ends at the end of the document.
    """

    def __init__(self, classes=BLOCK_CLASSES):
        super().__init__(convert_charrefs=True)
        self.classes = set(classes)
        self.blocks: list[list[str]] = []
        self.stack: list[int | None] = []
        self.open: list[int] = []

    def handle_starttag(self, tag, attrs):
        if tag != "div":
            return
        cls = next((v for k, v in attrs if k == "class"), None)
        match = cls is not None and any(t in self.classes for t in _CLASS_SPLIT.split(cls) if t)
        if match:
            self.blocks.append([])
            idx = len(self.blocks) - 1
            self.open.append(idx)
            self.stack.append(idx)
        else:
            self.stack.append(None)

    def handle_startendtag(self, tag, attrs):
        # <div/> is an ordinary start tag in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag != "div" or not self.stack:
            return
        idx = self.stack.pop()
        if idx is not None:
            self.open.remove(idx)

    def handle_data(self, data):
        for idx in self.open:
            self.blocks[idx].append(data)


def _decode(body) -> str:
    if isinstance(body, (bytes, bytearray, memoryview)):
        return bytes(body).decode("utf-8", errors="replace")
    return body


def page_anchors_of(body) -> list[dict]:
    if body is None:
        return None
    scanner = AnchorScanner()
    scanner.feed(_decode(body))
    scanner.close()
    return scanner.anchors


def text_blocks_of(body, classes=BLOCK_CLASSES) -> list[str]:
    if body is None:
        return None
    scanner = BlockScanner(classes)
    scanner.feed(_decode(body))
    scanner.close()
    return ["".join(parts) for parts in scanner.blocks]


# Not through Arrow, whose batches hold 10,000 pages unless the session says
# otherwise: a worker then keeps only some hundred pages, however large the table.
_anchors_udf = F.udf(page_anchors_of, T.ArrayType(ANCHOR), useArrow=False)
_blocks_udf = F.udf(text_blocks_of, T.ArrayType(T.StringType()), useArrow=False)

# Marked nondeterministic so that the optimizer never copies a call, e.g.
# into the size filter it infers for an explode: each page is parsed once.
_anchors_once = _anchors_udf.asNondeterministic()
_blocks_once = _blocks_udf.asNondeterministic()


def anchors(body: Column) -> Column:
    """array<struct<href, n_attrs>> of the page's <a> elements in document order."""
    return _anchors_once(body)


def text_blocks(body: Column) -> Column:
    """array<string>: text of each artText / artSyn div in document order."""
    return _blocks_once(body)
