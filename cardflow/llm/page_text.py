"""Main text of web pages by composite text density.

A page becomes a tree of its block elements. Each node's density is its
characters per tag, adjusted by how much of its text and tags are links. The
sum of a node's child densities is largest where an article's paragraphs sit
side by side. The lowest density on the path from the body to that node is the threshold
for content: from the body down, every node that reaches it gives the subtree with the
largest sum in it. An article in several sections is gathered that way, and what
stands between its parts, such as titles and short paragraphs, belongs to it. Link lists
below the threshold are dropped, except within an article or main element. Elements that
name themselves as menus, adverts and the like take no part, unless they wrap the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)"""
    r"|<[!?][^>]*>", re.I | re.S)

_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby
    s samp small span strike strong sub sup td th time tt u var img wbr""".split())
_SPACED = frozenset("br td th".split())
_NEVER = frozenset("head nav footer aside form menu dialog button select option".split())
_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related share
    sharing sidebar social sponsor sponsored subscribe toolbar complementary contentinfo search""".split())
#: Words of layout, which leave the sense of a listed word as it is: a related-posts box is one of links, related work is a subject.
_LAYOUT = frozenset("""area article articles bar block body bottom box btn button buttons card col column container content form
    group header holder icon icons inline inner item items left link links list main module outer page panel post posts right row
    section signup site slot stories title top unit widget wrap wrapper""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that hold text rather than parts of a page.
_TEXTUAL = frozenset("p li dt dd td th pre blockquote table figure figcaption".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Names that begin so mark what readers wrote, however long it is.
_REPLIES = re.compile(r"""(?:^|[\s"'])(?:comments?|disqus)(?![a-z])""")
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true)""", re.I)
#: An open element of the first name ends where one of the second begins.
_CLOSES = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "option": "option"} | dict.fromkeys(
    "p h1 h2 h3 h4 h5 h6 div ul ol dl table blockquote pre section article main aside nav header footer form hr figure address".split(), "p")


@dataclass
class Node:
    """A block element; the counts take in its descendants."""

    parent: int
    tag: str
    first: int
    last: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    children: list[int] = field(default_factory=list)


@dataclass
class Part:
    """An article, or an element with a name that speaks against it; sizes are in characters outside links."""

    at: int
    before: int
    named: bool
    replies: bool
    end: int = 0
    size: int = 0
    article: int = 0


def _left_out(tag: str, attributes: str, in_article: bool, never: frozenset[str]) -> bool:
    if tag in never or tag == "header" and not in_article:
        return True
    return tag not in ("html", "body", "article", "main") and bool(attributes and _HIDDEN.search(attributes))


def _names_other(value: str, whole: bool) -> bool:
    """Whether a name speaks against an element; with ``whole``, no word of it may have another sense than layout."""
    for name in value.strip("\"'").split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if not words.isdisjoint(_NAMES) and not (whole and words - _NAMES - _LAYOUT):
            return True
    return False


def _part(tag: str, attributes: str, at: int, before: int, in_article: bool) -> Part | None:
    """The element as a part of the page, if it is one.

    Headings often have ids made from their text, so their names say nothing.
    """
    values = [] if tag in _HEADINGS else [value.lower() for value in _NAMED.findall(attributes or "")]
    named = any(_names_other(value, in_article or tag in _TEXTUAL) for value in values)
    if named or tag in ("article", "main"):
        return Part(at, before, named, any(map(_REPLIES.search, values)))
    return None


def _wrappers(parts: list[Part], size: int) -> frozenset[int]:
    """Where elements begin that hold the article in spite of their names.

    They hold an article or main element with more than half the text of the
    largest one, or most of the page's text that is not in links. The latter
    may also be a long advert beside a short article, so an article element
    beside them must be a mere teaser, with less than a tenth of their text.
    """
    articles = [part for part in parts if not part.named]
    largest = max((part.size for part in articles), default=0)

    def most_text(part: Part) -> bool:
        return 2 * part.size > size and not part.replies and not any(
            10 * each.size >= part.size for each in articles if each.size and (each.end <= part.at or part.end <= each.at))

    return frozenset(part.at for part in parts if part.named and (2 * part.article > largest or most_text(part)))


def _tree(html: str, never: frozenset[str], wrappers: frozenset[int] | None = None) -> tuple[list[Node], list[str], list[Part]]:
    """The page's block elements in order, its runs of text, each ended by the border of a block, and its parts.

    Elements are left out by name unless they begin at one of ``wrappers``; without these, names do not count.
    """
    nodes, runs, parts = [Node(-1, "body", 0)], [""], []
    within: list[tuple[str, int, Part | None]] = []  # open elements with their node, -1 if left out
    around: list[Part] = []
    opened: Counter[str] = Counter()
    node, links, at, plain = 0, 0, 0, 0

    def text(upto: int) -> None:
        nonlocal at, plain
        if node >= 0 and upto > at:
            piece = html[at:upto]
            runs[-1] += piece
            size = len(piece.strip())
            nodes[node].chars += size
            nodes[node].link_chars += size if links else 0
            plain += 0 if links else size

    def close(place: int) -> None:
        nonlocal node, links
        for tag, own, part in reversed(within[place:]):
            links -= tag == "a"
            opened[tag] -= 1
            if part:
                around.pop()
                part.end, part.size = at, plain - part.before
                if around:
                    around[-1].article = max(around[-1].article, part.article, 0 if part.named else part.size)
            if own > 0 and tag == nodes[own].tag:
                nodes[own].last = len(runs) - (not runs[-1])
        del within[place:]
        node = within[-1][1] if within else 0

    for token in _TOKEN.finditer(html):
        text(token.start())
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if tag not in _INLINE and tag != "br" and runs[-1]:
            runs.append("")
        elif tag in _SPACED:
            runs[-1] += " "
        if token["end"]:
            if opened[tag]:
                close(next(k for k in range(len(within) - 1, -1, -1) if within[k][0] == tag))
            continue
        if tag in _CLOSES:
            ends = _CLOSES[tag].split()
            for k in range(len(within) - 1, -1, -1):
                if within[k][0] in ends:
                    close(k)
                    break
                if within[k][0] not in _INLINE:
                    break
        if node >= 0:
            nodes[node].tags += 1
            nodes[node].link_tags += tag == "a" or links > 0
        if tag in _EMPTY:
            continue
        in_article = bool(opened["article"] or opened["main"])
        part = _part(tag, token["attributes"], token.start(), plain, in_article) if node >= 0 else None
        if node >= 0 and (_left_out(tag, token["attributes"], in_article, never) or part and part.named
                          and tag not in ("article", "main") and wrappers is not None and part.at not in wrappers):
            node = -1
        elif node >= 0 and tag not in _INLINE:
            nodes.append(Node(node, tag, len(runs) - 1))
            nodes[node].children.append(len(nodes) - 1)
            node = len(nodes) - 1
        links += tag == "a"
        if part:
            parts.append(part)
            around.append(part)
        opened[tag] += 1
        within.append((tag, node, part))
    text(len(html))
    close(0)
    nodes[0].last = len(runs)
    for each in reversed(nodes[1:]):
        above = nodes[each.parent]
        above.chars += each.chars
        above.tags += each.tags
        above.link_chars += each.link_chars
        above.link_tags += each.link_tags
    return nodes, runs, parts


def _density(node: Node, body: Node) -> float:
    """Characters per tag, less the more of them are links."""
    plain = node.chars / max(1, node.tags)
    if not body.link_chars or not node.chars:
        return plain
    base = math.log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars
                    + body.link_chars / body.chars * node.chars + math.e)
    ratio = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
    return plain * math.log(max(1, ratio)) / max(math.log(base), 1e-3)


def _gathered(nodes: list[Node], density: list[float]) -> tuple[list[int], float]:
    """The subtrees that hold the page's content, the densest first, and the density from which text counts as content."""
    sums = [sum(density[k] for k in node.children) for node in nodes]
    densest = list(range(len(nodes)))
    for k in range(len(nodes) - 1, 0, -1):
        above = nodes[k].parent
        if sums[densest[k]] >= sums[densest[above]] and sums[densest[k]] > sums[above]:
            densest[above] = densest[k]
    threshold, k = density[densest[0]], densest[0]
    while k >= 0:
        threshold, k = min(threshold, density[k]), nodes[k].parent
    found, inside, open_nodes = [densest[0]], {densest[0]}, [0]
    while open_nodes:
        k = open_nodes.pop()
        if k in inside:
            continue
        best = nodes[densest[k]]
        if densest[k] not in inside and best.chars and 2 * best.link_chars <= best.chars:
            found.append(densest[k])
            inside.add(densest[k])
        open_nodes += [c for c in nodes[k].children if density[c] >= threshold]
    return found, threshold


def _common(nodes: list[Node], found: list[int]) -> int:
    """The smallest subtree that holds all of ``found``."""
    first, last = min(found), max(found)
    while first != last:
        first, last = sorted((first, nodes[last].parent))
    return first


def main_text(html: str, never: frozenset[str] = _NEVER) -> str:
    """The text of a page's article: its blocks in order, separated by an empty line."""
    nodes, runs, parts = _tree(html, never)
    if any(part.named for part in parts):
        nodes, runs, _ = _tree(html, never, _wrappers(parts, nodes[0].chars - nodes[0].link_chars))
    density = [_density(node, nodes[0]) for node in nodes]
    found, threshold = _gathered(nodes, density)
    k, article = found[0], 0
    while k > 0:
        k, article = nodes[k].parent, k if nodes[k].tag in ("article", "main") else article
    after = article + 1  # nodes of a subtree follow one another
    while after < len(nodes) and nodes[after].parent >= article:
        after += 1
    of_article = [k for k in found if article <= k < after]
    kept: set[int] = set()
    for top in {_common(nodes, of_article), *found}:
        kept.update(range(nodes[top].first, nodes[top].last))
    dropped = 0
    held = [False] * len(nodes)
    for k, node in enumerate(nodes):
        held[k] = node.tag in ("article", "main") or k > 0 and held[node.parent]
        if not held[k] and node.last > dropped and density[k] < threshold and 2 * node.link_chars > node.chars:
            kept.difference_update(range(node.first, node.last))
            dropped = node.last
    blocks = (" ".join(unescape(runs[k]).split()) for k in sorted(kept))
    text = "\n\n".join(block for block in blocks if block)
    return text if text or "form" not in never else main_text(html, never - {"form"})


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in place of its html.

    White space within a block becomes one space, character references are
    decoded, and blocks are separated by an empty line. Null and empty pages,
    and those without text outside menus and the like, give an empty text. A
    page that lies in a form as a whole is read as if it did not.
    """
    rest = [c for c in pages.columns if c not in (html_col, text_col)]

    def extracted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[rest].assign(**{text_col: [main_text(html or "") for html in frame[html_col]]})

    schema = pages.select(*rest, F.lit("").alias(text_col)).schema
    return pages.select(*rest, html_col).mapInPandas(extracted, schema)
