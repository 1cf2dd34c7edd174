"""Main text of web pages by tag-path ratios.

Text length and punctuation are summed over all blocks that share a path of
tags from the root, so that a short paragraph counts like its long
neighbours. Beyond the size of a plain paragraph a block counts no more, so one
long quotation can't outweigh the rest. Each path's score is smoothed with those
of its siblings, and both measures are fused. The paths above a share of the
best one show what holds the content: the page's articles, or else the smallest
element around all these paths. All blocks in it are kept, and its title.
What is named as a menu, advert, comment or the like never takes part, unless
the page's article lies in it. Forms and boxes that hold most of the page's text
are no side parts either, and of several articles the short ones are teasers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.1
SIBLINGS_SHARE = 0.3
#: Characters and punctuation marks of a plain paragraph.
FULL_LENGTH = 100
FULL_MARKS = 2
#: Text of an article, as a share of the longest one's, below which it is a teaser.
TEASER_SHARE = 0.25

_TAG = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
                  r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_SELF_CLOSED = re.compile(r"(?:^|[\s\"']|(?:^|\s)[^\s=\"'/]+)/\s*\Z")
_NOT_SHOWN = re.compile(r"(?<![\w-])display\s*:\s*none", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style template noscript iframe svg math textarea title head select object video audio "
                "canvas".split())
#: What a browser reads up to the end tag or else to the end of the page, and that is never text.
CODE = frozenset(("script", "style"))
SKIPPED = frozenset("nav footer aside form button menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
ROOTS = frozenset("html body article main".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
#: Words in class names, ids and roles of parts that aren't the article.
SIDE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright disclaimer disqus footer login menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo recommended related reply replies respond search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside these in a name; with any other word, such as in "has-sidebar", the name says nothing.
PART_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons col column container content entry form group header "
    "holder icons inline inner item items left link links list main outer page panel placeholder post posts right row "
    "section site slot stories thread title top unit user users wrap wrapper".split())
#: Parts that stay out however much text they hold.
NEVER_TEXT = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertisements comment comments cookie cookies disqus footer menu nav "
    "navigation promo related replies reply respond sponsor sponsored".split())
SOFT, FIRM = 1, 2


class Block(NamedTuple):
    """A run of text between two block tags."""

    path: tuple[str, ...]
    #: Numbers of the elements in ``path``, in page order.
    place: tuple[int, ...]
    text: str
    linked: int

    @property
    def heading(self) -> str:
        return self.path[-1] if self.path and self.path[-1] in HEADINGS else ""

    @property
    def in_article(self) -> bool:
        return not ARTICLES.isdisjoint(self.path)

    @property
    def is_link(self) -> bool:
        return 2 * self.linked >= len(self.text)


def _side(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element is a side part: 0, ``SOFT`` if it may still hold the main text, or ``FIRM``."""
    if name in SKIPPED or (name == "header" and not in_article):
        return SOFT if name == "form" else FIRM
    if name in ROOTS or not attributes:
        return 0
    result = 0
    for found in _ATTRIBUTE.finditer(attributes):
        key, value = found[1].lower(), (found[2] or found[3] or found[4] or "").lower()
        if key in ("class", "id", "role"):
            for words in map(re.compile("[-_]+").split, value.split()):
                sides = SIDE_WORDS.intersection(words)
                if sides and (sides | PART_WORDS).issuperset(words):
                    result = max(result, FIRM if sides & NEVER_TEXT else SOFT)
                elif not in_article and words in (["header"], ["site", "header"]):
                    return FIRM
        elif (key == "hidden" and value != "until-found") or (key == "aria-hidden" and value == "true"):
            return FIRM
        elif key == "style" and _NOT_SHOWN.search(value):
            return FIRM
    return result


def _shown(found: list[tuple[dict[int, int], Block]], around_article: set[int]) -> list[Block]:
    """Blocks outside side parts; without an article, one that holds most of the text is none."""
    shown = [block for sides, block in found if around_article.issuperset(sides)]
    if any(block.in_article for block in shown):
        return shown
    own, total = defaultdict(int), 0
    for sides, block in found:
        if all(kind == SOFT or n in around_article for n, kind in sides.items()):
            size = len(block.text) - block.linked
            total += size
            for n in sides:
                own[n] += size
    around = around_article.union(n for n, size in own.items() if 2 * size > total)
    return [block for sides, block in found if around.issuperset(sides)]


def _ends(html: str, name: str) -> dict[int, int]:
    """Where each element of this name ends, by the end of its start tag; open ones are left out."""
    opened, ends = [], {}
    for tag in re.finditer(rf"<(/?){re.escape(name)}(?=[\s/>])((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", html, re.IGNORECASE):
        if not tag[1]:
            if not _SELF_CLOSED.search(tag[2]):
                opened.append(tag.end())
        elif opened:
            ends[opened.pop()] = tag.end()
    return ends


def blocks(html: str) -> list[Block]:
    """Every block outside side parts.

    An element around ``main`` or around the page's first article isn't a side
    part, whatever its name. Later articles in side parts are comments or teasers.
    """
    found, stack, parts, linked, in_link, at, number = [], [], [], 0, False, 0, 0
    around_article, has_article = set(), False
    ends: dict[str, dict[int, int]] = {}
    muted: list[str] = []

    def flush() -> None:
        nonlocal parts, linked
        muted.clear()
        text = " ".join("".join(parts).split())
        if text:
            sides = {e[2]: e[1] for e in stack if e[1]}
            found.append((sides, Block(tuple(e[0] for e in stack), tuple(e[2] for e in stack), text, linked)))
        parts, linked = [], 0

    while True:
        tag = _TAG.search(html, at)
        text = "" if muted else unescape(html[at:tag.start() if tag else len(html)])
        parts.append(text)
        linked += len(text) if in_link else 0
        if not tag:
            flush()
            return _shown(found, around_article)
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if not name:
            continue
        empty = not closing and attributes.endswith("/") and bool(_SELF_CLOSED.search(attributes))
        if name in CODE and not closing:
            if not empty:
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif name in RAW:
            if not closing and not empty:
                if name not in ends:
                    ends[name] = _ends(html, name)
                at = ends[name].get(at, at)
        elif name == "br":
            parts.append(" ")
        elif name in INLINE:
            if name == "a":
                in_link = not closing and not empty
            elif closing:
                if muted and name == muted[-1]:
                    muted.pop()
            elif not empty and name not in VOID and (name in muted or _side(name, attributes, True)):
                muted.append(name)
        elif closing:
            if any(name == e[0] for e in stack):
                flush()
                while stack.pop()[0] != name:
                    pass
        else:
            flush()
            if name in VOID or empty:
                continue
            while stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSED_BY.get(name, ())):
                stack.pop()
            inside = any(e[0] in ARTICLES for e in stack)
            if name in ARTICLES:
                sides = [e[2] for e in stack if e[1]]
                if name == "main" or not has_article:
                    around_article.update(sides)
                has_article = has_article or around_article.issuperset(sides)
            number += 1
            stack.append((name, _side(name, attributes, inside), number))


def _texts(found: list[Block]) -> list[Block]:
    """Blocks on paths whose fused ratio of text and punctuation is high enough."""
    sums = defaultdict(lambda: [0, 0, 0])
    for block in found:
        total = sums[block.path]
        total[0] += 1
        if not block.is_link:
            total[1] += min(len(block.text) - 2 * block.linked, FULL_LENGTH)
            total[2] += min(len(_PUNCTUATION.findall(block.text)), FULL_MARKS)
    siblings = defaultdict(lambda: [0, 0, 0])
    for path, total in sums.items():
        for k in range(3):
            siblings[path[:-1]][k] += total[k]

    def ratio(total: list[int]) -> float:
        return total[1] / total[0] * (1 + total[2] / total[0])

    scores = {path: (1 - SIBLINGS_SHARE) * ratio(total) + SIBLINGS_SHARE * ratio(siblings[path[:-1]])
              for path, total in sums.items()}
    least = THRESHOLD * max(scores.values(), default=0)
    return [block for block in found if scores[block.path] >= least and not block.is_link] or found


def _without_menus(kept: list[Block]) -> list[Block]:
    """Blocks less the links before the first text and, unless they have a heading, after the last."""
    own = [k for k, block in enumerate(kept) if block.heading or not block.is_link]
    if not own:
        return kept
    return kept[own[0]:None if kept[own[-1]].heading else own[-1] + 1]


def _without_teasers(kept: list[Block]) -> list[Block]:
    """Blocks less those in articles that are short beside the longest one."""
    numbers = [block.place[block.path.index("article")] if "article" in block.path else 0 for block in kept]
    sizes = defaultdict(int)
    for number, block in zip(numbers, kept):
        sizes[number] += len(block.text) - block.linked
    least = TEASER_SHARE * max(size for number, size in sizes.items() if number or len(sizes) == 1)
    return [block for number, block in zip(numbers, kept) if not number or sizes[number] >= least]


def content(found: list[Block]) -> list[Block]:
    """Blocks of the main text, in page order."""
    if not found:
        return []
    texts = _texts(found)
    in_articles = sum(len(block.text) for block in texts if block.in_article)
    if in_articles and 2 * in_articles >= sum(len(block.text) for block in texts):
        kept = _without_teasers([block for block in found if block.in_article])
    else:
        first, last = (end(block.place[:-1] for block in texts) for end in (min, max))
        depth = next((k for k, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
        kept = [block for block in found if block.place[:depth] == first[:depth]]
        if not set(texts[0].path[:depth]) - {"html", "body"}:
            # Straight in the body, text and unmarked menus stand side by side.
            kept = _without_menus(kept)
    start = kept[0].place
    highest = min((block.heading for block in kept if block.heading), default="h7")
    titles = [block for block in found if block.place < start and "" < block.heading < highest
              and block.place[:-1] == start[:len(block.place) - 1]]
    return titles + kept


def extract(html: str | None) -> str:
    """Main text of a page: its content blocks joined by empty lines."""
    return "\n\n".join(block.text for block in content(blocks(html or "")))


def main_text(html: Column) -> Column:
    """Main text of a column of pages.

    Character references are decoded, and white space inside a block becomes
    one space. Null and empty pages, and pages without text, give an empty
    text; markup may be broken or left open at any place.
    """

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(extract, na_action=None)

    return extracted(html)
