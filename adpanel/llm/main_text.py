"""Extract the main text of web pages by composite text density.

A page is parsed into its tree.  The density of a node is its number of
characters per tag, lowered by the share of its characters and tags that belong
to links.  Running text is dense, menus are not.  The node whose children have the
largest sum of densities holds the article; its ancestors are taken in as long as
they are at least as dense as the body and add text rather than links, so that a
heading beside the text block is kept.  Other blocks of running text outside it, as
on pages that divide an article among several containers, are kept too.  Parts that declare themselves as navigation, adverts, forms,
comments and the like never count.  Where only part of a name says so, as in
``social-science``, the density of the part decides.

Defined results: a null, empty or text-free page gives an empty text.  Unclosed,
misnested or cut-off markup is read as far as it goes.  Rows and all other columns
are kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An ancestor is taken in if at most this share of the text it adds is linked.
LINK_SHARE = 0.3
#: Further blocks have at least this share of the page's characters per tag.
BLOCK_SHARE = 0.5

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never part of an article.
DROPPED = set("head script style template noscript iframe object svg nav footer aside form button select textarea "
              "dialog menu audio video canvas".split())
#: Names that authors give to parts around the article, alone or in compounds with LAYOUT words and numbers.
AROUND = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
             "cookie cookies disclaimer discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
             "notice notices pagination popup promo promotion recommended related replies reply respond share sharing "
             "sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget widgets".split())
LAYOUT = set("area aside bar block body bottom box btn button buttons center col column container content entry field form frame "
             "group head header holder icons inner item items label left link links list main outer overlay panel placeholder post "
             "right row section site slot small text thread title top unit wrap wrapper zone".split())
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Start tags that end an open element of the given kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("html body div article section main table ul ol dl td th li blockquote".split())


_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")  # a tag that the end of the page cuts off


class _Tree(HTMLParser):
    """Flat tree: node i has ``tag[i]``, ``parent[i]`` and ``around[i]``,
    with ``named[i]`` if its attributes say so and ``hinted[i]`` if part of a name does;
    ``parts`` holds (node, text) and (node, None) for block borders, in page
    order.  Children always follow their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.around, self.named, self.hinted = ["#page"], [-1], [False], [False], [False]
        self.parts: list[tuple[int, str | None]] = []
        self.open = [0]
        # Where in ``open`` the elements of each name and those of SCOPES lie, so that no tag has to search for its partner.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.scopes = [0]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_implied(tag)
            self.parts.append((self.open[-1], None))
        elif tag == "br":
            self.parts.append((self.open[-1], " "))
        node = len(self.tag)
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        named, hinted = _is_around(attrs)
        self.named.append(named)
        self.hinted.append(hinted)
        self.around.append(tag in DROPPED or named)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            if tag in SCOPES:
                self.scopes.append(len(self.open))
            self.open.append(node)

    def _depth(self, tag) -> int:
        """Where the innermost open element of this name lies, 0 if there is none."""
        depths = self.depths.get(tag)
        return depths[-1] if depths else 0

    def _close_from(self, depth):
        while len(self.open) > depth:
            tag = self.tag[self.open.pop()]
            self.depths[tag].pop()
            if tag in SCOPES:
                self.scopes.pop()

    def _end_implied(self, tag):
        depth = max(map(self._depth, CLOSES.get(tag, {"p"})))
        if depth and depth >= self.scopes[-1]:
            self._close_from(depth)

    def handle_endtag(self, tag):
        depth = self._depth(tag)
        if depth and (tag not in INLINE or depth > self.scopes[-1]):
            if tag not in INLINE:
                self.parts.append((self.open[depth], None))
            self._close_from(depth)

    def handle_data(self, data):
        self.parts.append((self.open[-1], data))


def _is_around(attrs) -> tuple[bool, bool]:
    """Whether attributes declare a part around the article, and whether a part of a name hints at it."""
    hinted = False
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
            return True, False
        if name in ("class", "id") and value:
            for word in value.lower().split():
                parts = re.split(r"[-_]+", word.strip("-_"))
                if parts[0] in AROUND or parts[-1] in AROUND:
                    if all(p in AROUND or p in LAYOUT or p.isdigit() for p in parts):
                        return True, False
                    hinted = True
        if name == "style" and value and "display:none" in value.replace(" ", "").lower():
            return True, False
    return False, hinted


def _settle_doubtful(tree: _Tree, holds: list[bool]) -> None:
    """Decide by their text which forms and hinted elements are parts around the article.

    A form around most of the page's text is none; only its controls are left out.
    Nor is a hinted element of running text, if it lies in the page's article."""
    tag, parent = tree.tag, tree.parent
    n = len(tag)
    in_article, in_link = [False] * n, [False] * n
    for i in range(1, n):
        in_article[i] = in_article[parent[i]] or tag[i] in ("article", "main")
        in_link[i] = in_link[parent[i]] or tag[i] == "a"
    anywhere = not any(in_article)
    chars, links, tags = [0] * n, [0] * n, [0] * n
    for i, text in tree.parts:
        size = len(text or "")
        chars[i] += size
        links[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        if tag[i] == "form" or not tree.around[i]:
            chars[parent[i]] += chars[i]
            links[parent[i]] += links[i]
            tags[parent[i]] += tags[i] + (tag[i] not in INLINE or tag[i] == "a")
    for i in range(1, n):
        if tag[i] == "form":
            wraps = holds[i] or not tree.named[i] and 2 * chars[i] > chars[0]
            tree.around[i] = tree.around[i] and not wraps
        elif tree.hinted[i]:
            dense = chars[i] * max(tags[0], 1) >= BLOCK_SHARE * chars[0] * max(tags[i], 1)
            tree.around[i] |= not ((in_article[i] or anywhere) and dense and links[i] <= LINK_SHARE * chars[i])


def extract(html: str | None) -> str:
    """The main text of one page: blocks joined by line breaks."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(_CUT_TAG.sub("", html))
    tree.close()
    tag, parent = tree.tag, tree.parent
    n = len(tag)

    # A wrapper that holds the article is no part around it, whatever its name.
    holds = [t in ("article", "main", "h1") for t in tag]
    for i in range(n - 1, 0, -1):
        holds[parent[i]] |= holds[i]
    if "form" in tag or any(tree.hinted):
        _settle_doubtful(tree, holds)
    out = [False] * n
    in_article, in_link = [False] * n, [False] * n
    for i in range(1, n):
        up = parent[i]
        in_article[i] = in_article[up] or tag[i] in ("article", "main")
        in_link[i] = in_link[up] or tag[i] == "a"
        page_header = tag[i] == "header" and not in_article[i]
        out[i] = out[up] or page_header or tree.around[i] and (tag[i] in DROPPED or not holds[i] and tag[i] not in ("html", "body"))
        if tag[up] == "header" and in_article[up] and tag[i] not in HEADINGS and not holds[i]:
            out[i] = True

    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for i, text in tree.parts:
        if text and not out[i]:
            size = len(text) - text.count(" ")
            chars[i] += size
            link_chars[i] += size * in_link[i]
    sums, density = [0.0] * n, [0.0] * n
    body = next((i for i in range(n) if tag[i] == "body"), 0)
    order = range(n - 1, 0, -1)
    for i in order:
        if not out[i]:
            up = parent[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + (tag[i] not in INLINE or tag[i] == "a")
            link_tags[up] += link_tags[i] + (tag[i] == "a")
    linked = link_chars[body] / max(chars[body], 1)
    for i in range(n - 1, -1, -1):
        if not out[i] and chars[i]:
            c, t, lc, lt = chars[i], max(tags[i], 1), max(link_chars[i], 1), max(link_tags[i], 1)
            base = log(c / max(c - link_chars[i], 1) * link_chars[i] + linked * c + e)
            density[i] = c / t * max(log(c / lc * t / lt), 0.0) / max(log(base), 1.0) if c > 1 else 0.0
            if i:
                sums[parent[i]] += density[i]

    best = max(range(n), key=lambda i: (sums[i], i))
    if not sums[best]:
        best = body
    node = best
    while node not in (body, 0) and parent[node] not in (body, 0) and density[parent[node]] >= density[body]:
        up = parent[node]
        if link_chars[up] - link_chars[node] > LINK_SHARE * (chars[up] - chars[node]):
            break
        node = up

    above, up = set(), parent[node]
    while up >= 0:
        above.add(up)
        up = parent[up]

    def is_block(i: int) -> bool:
        """Whether node i is running text, in an article element if the best block is."""
        return (tag[i] not in INLINE and not out[i] and i not in above and in_article[i] == in_article[node]
                and chars[i] * max(tags[body], 1) >= BLOCK_SHARE * chars[body] * max(tags[i], 1) and link_chars[i] <= LINK_SHARE * chars[i])

    inside = [False] * n
    for i in range(n):
        inside[i] = i == node or i > 0 and (inside[parent[i]] or is_block(i))
    blocks, block = [], []
    for i, text in tree.parts:
        if text is None:
            blocks.append(block)
            block = []
        elif inside[i] and not out[i]:
            block.append(text)
    lines = (" ".join("".join(b).split()) for b in [*blocks, block] if b)
    return "\n".join(line for line in lines if line)


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the main text of each whole page."""

    def run(pages_in: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py()) for p in pages_in], pa.string())

    run.__annotations__ = {"pages_in": pa.Array, "return": pa.Array}
    return pages.withColumn(text_col, F.arrow_udf(run, "string")(F.col(html_col)))
