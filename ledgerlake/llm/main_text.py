"""The main text of web pages, by composite text density.

Every element of a page gets a density: characters per tag, lowered where much
of the text is links. The element whose children's densities add up to most is
the core of the article; its surroundings join it as far as they are at least
as dense as the sparsest element between it and the body.

Menus, adverts, comments and the like are left out by their tags and names. A
form or a box with such a name that holds most of a page's text is a wrapper
of the whole page, though, and counts like any other element.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that never hold main text.
NO_TEXT = frozenset("head title script style noscript template button select textarea iframe object svg math canvas audio video".split())
#: Elements beside the main text, unless an article stands in them.
BESIDE = frozenset("nav footer aside dialog menu".split())
#: Words in class and id, and roles, that mark menus, adverts, notices, comments and the like.
NOISE_WORDS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
                        "pagination popup promo promotion related replies respond share sharing sidebar signup social sponsor "
                        "sponsored subscribe subscription toolbar widget".split())
#: Names of reader comments, which can be longer than the article.
DISCUSSION = frozenset("comment comments comment-body comment-list comments-area disqus_thread replies respond".split())
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
#: A start tag of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                           "header hr main menu nav ol p pre section table ul".split())
#: A start tag of these ends an open one of the same group, up to the group's container.
SIBLINGS = {**dict.fromkeys(["li"], (("li",), ("ul", "ol", "menu"))), **dict.fromkeys(["dt", "dd"], (("dt", "dd"), ("dl",))),
            **dict.fromkeys(["td", "th"], (("td", "th"), ("tr", "table"))), "tr": (("tr",), ("table",)), "option": (("option",), ("select",))}
_WORDS = re.compile(r"[a-z]+")
_EMPTY_COMMENT, _COMMENT_END = re.compile("<!---?>"), re.compile("--!?>")
BLOCKS = "blocks"
#: Kinds of noise: a wrapper if it holds most of the text; a wrapper if it holds the article; never a wrapper.
BOX, PART, NEVER = 1, 2, 3


class Node:
    """An element; its parts are elements, texts, and None where a line ends."""

    __slots__ = ("tag", "parent", "parts", "noise", "chars", "tags", "link_chars", "link_tags", "plain", "density", "sum")

    def __init__(self, tag: str, parent: Node | None, noise: int):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.parts: list[Node | str | None] = []
        self.chars = self.tags = self.link_chars = self.link_tags = self.plain = 0
        self.density = self.sum = 0.0


class PageTree(HTMLParser):
    """Builds the tree of a page, closing what authors leave open."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.node = Node("html", None, 0)
        self.nodes = [self.node]
        #: The open elements, and for each tag (and for blocks of any tag) how deep its open ones lie.
        self.path = [self.node]
        self.depths: dict[str, list[int]] = {}
        self.feed(html)
        self.close()

    def _deepest(self, tags: tuple[str, ...]) -> int:
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)

    def _close(self, tags: tuple[str, ...], until: tuple[str, ...] = (), past_blocks: bool = True) -> None:
        """Close the innermost open element of these tags, unless it lies outside one of ``until`` or, if so wished, of any block."""
        depth = self._deepest(tags)
        if depth <= self._deepest(until if past_blocks else (*until, BLOCKS)):
            return
        while len(self.path) > depth:
            tag = self.path.pop().tag
            self.depths[tag].pop()
            if tag not in INLINE:
                self.depths[BLOCKS].pop()
        self.node = self.path[-1]

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Like browsers, end a comment at once at ``<!-->`` and take one without an end for the rest of the page."""
        end = _EMPTY_COMMENT.match(self.rawdata, i) or _COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Browsers take ``<![...`` for a comment up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.node.tag == "head" and tag not in IN_HEAD and tag != "html":
            self._close(("head",))
        if tag in ("html", "body"):
            return
        if tag in VOID:
            self.node.parts.append("" if tag == "wbr" else " " if tag in INLINE else None)
            self.node.tags += 1
            return
        if tag in ENDS_PARAGRAPH:
            self._close(("p",), ("table", "td", "th", "button"))
        if tag in SIBLINGS:
            self._close(*SIBLINGS[tag])
        elif tag == "a":
            self._close(("a",), past_blocks=False)
        self.node.parts.append(node := Node(tag, self.node, self._noise(tag, attrs)))
        self.nodes.append(node)
        self.depths.setdefault(tag, []).append(len(self.path))
        if tag not in INLINE:
            self.depths.setdefault(BLOCKS, []).append(len(self.path))
        self.path.append(node)
        self.node = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,), past_blocks=tag not in INLINE)

    def handle_data(self, data: str) -> None:
        if self.node.tag == "head" and not data.isspace():
            self._close(("head",))
        self.node.parts.append(data)

    def _noise(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        if tag in NO_TEXT:
            return NEVER
        noise = PART if tag in BESIDE or tag == "header" and not self._deepest(("article", "main")) else BOX if tag == "form" else 0
        for name, value in attrs:
            value = (value or "").lower()
            if name in ("class", "id"):
                if DISCUSSION.intersection(value.split()):
                    return NEVER
                if tag not in ("article", "main") and NOISE_WORDS.intersection(_WORDS.findall(value)):
                    noise = noise or BOX
            elif tag not in ("article", "main") and (name == "role" and value in NOISE_ROLES or name == "hidden" or name == "aria-hidden" and value == "true"
                                                     or name == "style" and "display:none" in value.replace(" ", "")):
                noise = PART
        return noise


def unmark_wrappers(nodes: list[Node]) -> None:
    """Clear the noise marks of elements around the main text, and pass the others on to all that they hold."""
    for node in reversed(nodes):
        node.plain = 0 if node.tag == "a" or node.tag in NO_TEXT else node.plain + sum(len(x.strip()) for x in node.parts if type(x) is str)
        if node.parent is not None:
            node.parent.plain += node.plain
    cut: set[int] = set()
    articles = []
    for node in nodes:
        if node.noise == NEVER or id(node.parent) in cut:
            cut.add(id(node))
        elif node.tag in ("article", "main"):
            articles.append(node)
        if node.noise == BOX and 2 * node.plain > nodes[0].plain:
            node.noise = 0
    up = max(articles, key=lambda n: n.plain, default=None)
    while up is not None:
        up.noise = 0
        up = up.parent
    for node in nodes:
        if node.parent is not None and node.parent.noise:
            node.noise = node.parent.noise


def measure(nodes: list[Node]) -> None:
    """Fill in counts, densities and the sums of children's densities; parents stand before their children."""
    unmark_wrappers(nodes)
    for node in reversed(nodes):
        if node.noise:
            continue
        node.chars += sum(len(x.strip()) for x in node.parts if type(x) is str)
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    for node in reversed(nodes):
        if node.noise or not node.chars:
            continue
        tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        base = node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + body.link_chars / body.chars * node.chars + math.e
        node.density = node.chars / tags * math.log(max(node.chars / links * tags / link_tags, 1.0)) / math.log(math.log(base) + math.e - 1)
        if node.parent is not None:
            node.parent.sum += node.density


def main_nodes(nodes: list[Node]) -> set[int]:
    """Identities of the elements whose whole content is main text.

    The core grows to the article that it stands in, so that short headings and lists there stay.
    """
    core = max((n for n in nodes if not n.noise and n.tag not in INLINE), key=lambda n: n.sum)
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    article = next((i for i, n in enumerate(path) if n.tag == "article"), 0)
    core, path = path[article], path[article:]
    threshold, on_path = min(n.density for n in path), set(map(id, path))
    needed = lambda n: threshold / 2 if n.tag == "article" else threshold  # short articles have lower densities than the page
    return {id(core)} | {id(x) for n in path[1:] for x in n.parts if type(x) is Node and x.density >= needed(x) and x.density > 0 and id(x) not in on_path}


def extract_main_text(html: str | None) -> str:
    """The main text, a line for each block; empty if the page has none."""
    if not html or html.isspace():
        return ""
    nodes = PageTree(html).nodes
    measure(nodes)
    if not nodes[0].chars:
        return ""
    chosen = main_nodes(nodes)
    blocks: list[list[str]] = [[]]
    waiting: list[tuple[Node | str | None, bool]] = [(nodes[0], False)]
    while waiting:
        part, inside = waiting.pop()
        if part is None:
            blocks.append([])
        elif type(part) is str:
            if inside:
                blocks[-1].append(part)
        elif not part.noise:
            inside = inside or id(part) in chosen
            block = part.tag not in INLINE
            if block:
                blocks.append([])
                waiting.append((None, False))
            waiting.extend((x, inside) for x in reversed(part.parts))
    return "\n".join(text for b in blocks if (text := " ".join("".join(b).split())))


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page; an existing column of that name is replaced. Null html is an empty page."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(extract_main_text, na_action=None)

    return pages.withColumn("text", extract(F.col(html_col)))
