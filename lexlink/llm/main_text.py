"""Extracts the main text of web pages by composite text density.

A page becomes a tree of elements without scripts, styles, menus and other parts
whose tag marks them as boilerplate. Forms, and elements with class names such as
``sidebar`` or ``comments``, are doubted: they go too, unless they hold the headline
or most of the text, as wrappers around a whole page do; of a form that stays, the
controls and their captions go. For each element the density is its characters for each tag, lowered by the share
of characters and tags that belong to links. The densities of an element's
children are summed. The smallest density between the densest element and the
body is the threshold; among elements at or above it, the one with the largest
sum holds the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_MAY_HIDE = re.compile(r"hidden|display\s*:\s*none", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?+")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*+display\s*+:\s*+none\b", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# An opening tag of the key ends an open element of these kinds, up to the element that bounds it.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
BOILERPLATE_TAGS = frozenset("head nav aside footer button select dialog menu object canvas".split())
# The captions of a form's controls.
CAPTION_TAGS = frozenset("label legend".split())
ARTICLE_TAGS = frozenset("article main".split())
# A doubted element with this part of the page's text wraps the page.
WRAPPING_SHARE = 0.5
# If less of the text than this would be left, names are no guide to the page.
LEAST_LEFT = 0.2
# Class, id and role names of parts that are not the article.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar "
    "navigation menu breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice "
    "newsletter subscribe subscription signup login share sharing social related recommended "
    "recommendations popup modal overlay widget pagination pager search "
    "toolbar contentinfo complementary alert".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond responses reactions discussion reply replies".split())
# Names with such a word describe the layout of an element that holds more, as "no-sidebar" does.
LAYOUT_WORDS = frozenset("no has with without is hide show free open closed".split())
# Headings above reader comments, with or without their number.
_COMMENTS = re.compile(r"\W*(?:\d+\s+)?(?:reader\s+)?(?:comments?|responses?|replies|kommentare?|commentaires?|comentarios?)"
                       r"(?:\s*\(?\d+\)?)?\W*", re.IGNORECASE)
_HEADINGS = frozenset("h2 h3 h4 h5 h6".split())
# Links with this part of the characters beside a text are a menu.
LINKS_BESIDE = 0.95
# A headline beside the main text belongs to it if the text makes up this part of what surrounds both.
HEADLINE_SHARE = 0.8


class Element:
    __slots__ = ("tag", "parent", "content", "dropped", "doubted", "comments", "in_article", "in_form", "chars", "headlines",
                 "link_chars", "tags", "link_tags", "density", "children_density")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, doubted: bool = False):
        self.tag, self.parent, self.dropped, self.doubted, self.comments = tag, parent, dropped, doubted, False
        self.in_article = tag in ARTICLE_TAGS or parent is not None and parent.in_article
        self.in_form = tag == "form" or parent is not None and parent.in_form
        self.content: list[str | Element] = []
        self.density = self.children_density = 0.0


def _is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style without display."""
    if not _MAY_HIDE.search(attributes):
        return False
    named = ((name.lower(), "".join(value)) for name, *value in _ATTRIBUTE.findall(attributes))
    return any(name == "hidden" or name == "style" and _NO_DISPLAY.search(value) for name, value in named)


def _is_boilerplate(tag: str, attributes: str, within: Element) -> bool:
    # Scripts reveal a hidden body once the page is loaded.
    if tag in BOILERPLATE_TAGS or tag != "body" and _is_hidden(attributes):
        return True
    # A header inside an article holds its headline, any other the site's.
    return tag in CAPTION_TAGS and within.in_form or tag == "header" and not within.in_article


def _is_named(tag: str, attributes: str, words: frozenset[str]) -> bool:
    """Whether a class, id or role name says that the element is one of ``words``."""
    if tag in ("html", "body", "main"):
        return False
    names = {n for found in _NAMES.findall(attributes) for n in "".join(found).lower().split()}
    if tag == "article":  # reader comments are articles too, but only a whole name tells
        return not names.isdisjoint(words)
    # The first or the last word tells what an element is, those between belong to a longer name.
    parts = [re.split("[-_]+", n) for n in names]
    return any((p[0] in words or p[-1] in words) and LAYOUT_WORDS.isdisjoint(p) for p in parts)


def parse(page: str) -> tuple[Element, list[Element]]:
    """The root of the page's tree and all kept elements, parents first."""
    root = node = Element("html", None)
    kept, at = [root], 0
    opened_tags: Counter[str] = Counter()

    def close(last: Element) -> Element:
        """Ends the open elements up to ``last`` and returns the one around it."""
        inner = node
        while inner is not last.parent:
            opened_tags[inner.tag] -= 1
            inner = inner.parent
        return inner

    for markup in _MARKUP.finditer(page):
        if markup.start() > at:
            node.content.append(page[at:markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag == "html":
            continue
        if markup["end"]:
            opened = node if opened_tags[tag] else None
            while opened and opened.tag != tag:
                # An inline end tag does not reach beyond its block.
                opened = None if tag not in BLOCKS and opened.tag in BLOCKS else opened.parent
            if opened and opened.parent:
                node = close(opened)
            continue
        if tag in BLOCKS or tag in ENDED_BY:
            ends, bounds = ENDED_BY.get(tag, ({"p"}, BLOCKS - {"p"}))
            opened = node if any(opened_tags[t] for t in ends) else None
            while opened and opened.tag not in ends and opened.tag not in bounds:
                opened = opened.parent
            if opened and opened.tag in ends:
                node = close(opened)
        child = Element(tag, node, node.dropped or _is_boilerplate(tag, markup["attributes"], node),
                        tag == "form" or _is_named(tag, markup["attributes"], BOILERPLATE_NAMES))
        child.comments = _is_named(tag, markup["attributes"], COMMENT_NAMES)
        node.content.append(child)
        if not child.dropped:
            kept.append(child)
        if tag not in VOID and not markup["attributes"].endswith("/"):
            node = child
            opened_tags[tag] += 1
    if at < len(page):
        node.content.append(page[at:])
    return root, _without_doubted(root, kept)


def _without_doubted(root: Element, kept: list[Element]) -> list[Element]:
    """Drops the doubted elements, but not those that hold the headline or most of the text."""
    for e in reversed(kept):
        inner = [x for x in e.content if isinstance(x, Element) and not x.dropped]
        own = "".join(x for x in e.content if isinstance(x, str)) if e.tag in _HEADINGS else ""
        e.chars = sum(len(x.strip()) for x in e.content if isinstance(x, str)) + sum(x.chars for x in inner)
        e.headlines = (e.tag == "h1") + sum(x.headlines for x in inner)
        if own and _COMMENTS.fullmatch(own) and e.parent.tag not in ARTICLE_TAGS and e.parent.tag != "body":
            e.parent.comments = True
    doubted = [e for e in kept[1:] if (e.doubted or e.comments) and not e.headlines
               and (root.headlines or e.chars < WRAPPING_SHARE * root.chars)]
    for dropped in (doubted, [e for e in doubted if e.comments]):
        for e in kept:
            e.dropped = False
        for e in dropped:
            e.dropped = True
        for e in kept[1:]:
            e.dropped = e.dropped or e.parent.dropped
        left = [e for e in kept if not e.dropped]
        text = sum(len(x.strip()) for e in left for x in e.content if isinstance(x, str))
        if text >= LEAST_LEFT * (root.chars - sum(e.chars for e in doubted if e.comments and not e.parent.dropped)):
            break
    return left


def _measure(root: Element, kept: list[Element]) -> None:
    """Sets the composite text density of each element and the sum of its children's."""
    for e in reversed(kept):
        e.chars = sum(len(x.strip()) for x in e.content if isinstance(x, str))
        inner = [x for x in e.content if isinstance(x, Element) and not x.dropped]
        e.tags = len(inner) + sum(x.tags for x in inner)
        e.chars += sum(x.chars for x in inner)
        linked = e.tag == "a"
        e.link_chars = e.chars if linked else sum(x.link_chars for x in inner)
        e.link_tags = e.tags + 1 if linked else sum(x.link_tags for x in inner)
    page_links = root.link_chars / max(root.chars, 1)
    for e in kept:
        if not e.chars:
            continue
        tags, links, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
        plain = max(e.chars - e.link_chars, 1)
        base = math.log(e.chars / plain * e.link_chars + page_links * e.chars + math.e)
        e.density = e.chars / tags * max(math.log(max(e.chars / links * tags / link_tags, 1)) / math.log(base + 1), 0)
    for e in kept[1:]:
        e.parent.children_density += e.density


def _article(root: Element, kept: list[Element]) -> Element:
    densest = node = max(kept, key=lambda e: e.density)
    threshold = densest.density
    while node:
        threshold = min(threshold, node.density)
        node = node.parent if node.tag != "body" else None
    best = max((e for e in kept if e.density >= threshold), key=lambda e: e.children_density)
    if not best.children_density:
        best = densest
    best = _without_links_around(best)
    node = best
    while node and node.tag not in ARTICLE_TAGS:  # the whole article, with its headline
        node = node.parent
    return node or _with_headline(best)


def _without_links_around(best: Element) -> Element:
    """The smallest element in ``best`` beside which there are only links."""
    while True:
        inner = max((x for x in best.content if isinstance(x, Element) and not x.dropped), key=lambda x: x.chars - x.link_chars,
                    default=best)
        beside = best.chars - inner.chars
        if not beside or inner.tag not in BLOCKS or best.link_chars - inner.link_chars < LINKS_BESIDE * beside:
            return best
        best = inner


def _with_headline(best: Element) -> Element:
    """The nearest element around ``best`` with a headline of its own, if it adds little else."""
    node = best
    while node and best.chars >= HEADLINE_SHARE * node.chars:
        if any(isinstance(x, Element) and x.tag == "h1" and not x.dropped for x in node.content):
            return node
        node = node.parent
    return best


def _blocks(node: Element, done: list[str], current: list[str]) -> None:
    """Appends the text of each block below ``node``; ``current`` is the block being read."""
    stack: list[tuple[Element, int]] = [(node, 0)]
    while stack:
        element, at = stack.pop()
        if not at and element.tag in BLOCKS:
            done.append("".join(current))
            current.clear()
        content = element.content
        while at < len(content):
            item = content[at]
            at += 1
            if isinstance(item, str):
                current.append(item)
            elif item.tag == "br":
                current.append(" ")
            elif not item.dropped:
                stack += [(element, at), (item, 0)]
                break
        else:
            if element.tag in BLOCKS:
                done.append("".join(current))
                current.clear()


def main_text(page: str | None) -> str:
    """The article of an HTML page, one line for each block; empty if the page has no text."""
    root, kept = parse(page or "")
    _measure(root, kept)
    if not root.chars:
        return ""
    done: list[str] = []
    current: list[str] = []
    _blocks(_article(root, kept), done, current)
    done.append("".join(current))
    lines = (" ".join(html.unescape(block).split()) for block in done)
    return "\n".join(line for line in lines if line)


def _main_texts(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        yield pa.array([main_text(page.as_py()) for page in batch], pa.string())


def extract_main_text(pages: DataFrame, markup: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of its column ``markup`` in the column ``to``.

    Every row gets a text; it is empty for NULL and empty pages and for pages
    without any text outside their boilerplate. A column named ``to`` is replaced.
    """
    texts = F.arrow_udf(_main_texts, "string")
    return pages.withColumn(to, texts(F.col(f"`{markup}`")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
