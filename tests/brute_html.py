"""An independent, regex-based reading of the crawled HTML, used only to check
the Spark news plans row by row on small tables."""

from __future__ import annotations

import html
import re

WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       "
      "         　")
TAG = re.compile(r"<!--.*?-->|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
ATTR = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


def _attrs(text: str) -> list[tuple[str, str | None]]:
    out = []
    for m in ATTR.finditer(text):
        name = m.group(1).lower()
        val = next((g for g in m.groups()[1:] if g is not None), None)
        out.append((name, html.unescape(val) if val is not None else None))
    return out


def anchors(doc: str) -> list[tuple[str | None, int]]:
    found = []
    for m in TAG.finditer(doc):
        if m.group(2) and not m.group(1) and m.group(2).lower() == "a":
            attrs = _attrs(m.group(3))
            names = []
            href = None
            for k, v in attrs:
                if k not in names:
                    names.append(k)
                    if k == "href":
                        href = v if v is not None else ""
            found.append((href, len(names)))
    return found


def blocks(doc: str, classes=("artText", "artSyn")) -> list[str]:
    out: list[list[str]] = []
    stack: list[int | None] = []
    pos = 0
    for m in TAG.finditer(doc):
        text = doc[pos:m.start()]
        pos = m.end()
        open_idx = [i for i in stack if i is not None]
        for i in open_idx:
            out[i].append(text)
        if not m.group(2) or m.group(2).lower() != "div":
            continue
        if m.group(1):
            if stack:
                stack.pop()
            continue
        cls = dict(_attrs(m.group(3))).get("class")
        if cls is not None and set(re.split(r"[ \t\n\f\r]+", cls)) & set(classes):
            out.append([])
            stack.append(len(out) - 1)
        else:
            stack.append(None)
    for i in [i for i in stack if i is not None]:
        out[i].append(doc[pos:])
    return [html.unescape("".join(parts)) for parts in out]


def nonblank(bs: list[str]) -> list[str]:
    return [b for b in bs if b.strip(WS)]


def clean(bs: list[str]) -> tuple[str, str]:
    syn = bs[0][8:].strip(WS)
    if len(bs) == 1 or bs[1] == "ERR-RTF":
        return syn, syn
    return syn, " ".join(bs[1].split())
