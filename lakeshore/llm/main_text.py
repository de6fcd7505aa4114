"""Main text of web pages by composite text density.

Every element of a page gets a density: characters per tag, lowered by the share of its text
that lies in links. Densities of direct children are summed; the element with the largest
sum holds the bulk of the running text. From there the text grows towards the body: a branch
beside the way joins if its density reaches the least one on the way, and blocks of links that
stay below it are left out. Elements that say themselves that they are no running text (menus,
forms, adverts, comments and the like) are left out beforehand, unless the article is in them.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TAG = re.compile(rb"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)>|[!?][^>]*+>)""", re.S)
#: Where markup may start, and its end where quotes don't close.
START, PLAIN_TAG = re.compile(rb"<(?=[!?]|/?[a-zA-Z])"), re.compile(
    rb"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)([^>]*+)>|[!?][^>]*+>)", re.S)
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Elements whose text is never shown as part of a page.
UNSEEN = RAW | {"head", "select", "noscript", "template", "svg", "canvas", "audio", "video", "object"}
#: Elements beside the article, though some pages wrap all they have in one.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
#: Names in class, id or role that say the same. All parts of a name must be such words or say where or how they stand:
#: ``cookie-notice`` and ``comment-list`` do, ``has-sidebar`` tells of another element.
NAMES = re.compile(rb"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = (rb"(?:ads?|advert\w*+|sponsor\w*+|promo\w*+|banner|nav|navbar|navigation|menus?|menubar|breadcrumbs?|sidebar|footer|header|masthead|"
         rb"comments?|replies|disqus\w*+|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|social|share|sharing|related|"
         rb"recommended|widget|pagination|complementary|search)")
_PLACE = (rb"(?:main|site|global|top|bottom|left|right|primary|secondary|list|area|section|box|block|bar|slot|unit|container|wrap|wrapper|"
          rb"inner|body|form|links?|buttons?|items?|posts?|articles?|stories|thread|\d++)")
ASIDE_NAME = re.compile(rb"(?:" + _PLACE + rb"[-_]+)*" + _WORD + rb"(?:\d++|[-_]+(?:" + _WORD + rb"|" + _PLACE + rb"))*", re.I)
HEADER_NAME = re.compile(rb"(?:header|masthead)$", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Density of a line of 80 characters without links. Whatever reaches it is running text, however dense the rest is.
LINE_DENSITY = 80 * math.log(81)
#: Characters from which a block beside the article is taken for a part of it though it is no paragraph and holds no blocks.
#: Shorter ones are adverts, captions and imprints.
LONE_CHARS = 240
#: A new element of the first kind ends open elements of the second, up to the nearest one of the third.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre",
          "section", "table", "ul"}
ENDS = {**{b: ({"p"}, {"table", "button", "td", "th"}) for b in BLOCKS}, "li": ({"li", "p"}, {"ul", "ol", "menu"}),
        "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}), "tr": ({"tr", "td", "th", "p"}, {"table"}),
        "td": ({"td", "th", "p"}, {"tr", "table"}), "th": ({"td", "th", "p"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


@dataclass
class Element:
    """An element with what it holds: characters, tags, and both inside links; its text is a range of the page's pieces."""

    tag: str
    parent: Element | None
    first: int
    shown: bool = True
    aside: bool = False
    last: int = 0
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    children: list[Element] = field(default_factory=list)


def named_aside(attributes: bytes, in_article: bool = False) -> bool:
    """Whether a class, id or role says that the element itself is no running text. Inside an article, a header is."""
    return any(ASIDE_NAME.fullmatch(name) and not (in_article and HEADER_NAME.search(name)) for found in NAMES.finditer(attributes) for name in b"".join(g or b"" for g in found.groups()).split())


def parse(page: bytes) -> tuple[Element, list[str]]:
    """The element tree and the pieces of its text in page order. Broken markup is read as browsers do: end tags may be
    missing or stray. A space stands where one block ends and another begins. The time grows with the length of the page,
    however broken it is: once a tag doesn't end because of its quotes, quotes count for nothing any more, and once no tag
    ends at all, the rest is text."""
    root = Element("html", None, 0)
    open_, pieces, at, quoted = [root], [], 0, True
    depths: defaultdict[str, list[int]] = defaultdict(list)

    def next_tag() -> re.Match | None:
        nonlocal quoted
        start = START.search(page, at)
        found = TAG.match(page, start.start()) if start and quoted else None
        if start and not found:
            quoted, found = False, PLAIN_TAG.match(page, start.start())
        return found

    def close(depth: int) -> None:
        while len(open_) > depth:
            done = open_.pop()
            depths[done.tag].pop()
            if done.tag not in INLINE:
                pieces.append(" ")
            done.last = len(pieces)

    def write(raw: bytes) -> None:
        here = open_[-1]
        if raw and here.shown:
            text = html.unescape(raw.decode("utf-8", "replace"))
            pieces.append(text)
            here.chars += len(text.strip())

    while found := next_tag():
        write(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].decode("utf-8", "replace").lower()
        if found[1]:
            if depths[tag]:
                close(depths[tag][-1])
            continue
        ended, scope = ENDS.get(tag, ((), ()))
        within = max((depths[t][-1] for t in scope if depths[t]), default=0)
        close(min((depths[t][k] for t in ended if (k := bisect_right(depths[t], within)) < len(depths[t])), default=len(open_)))
        above = open_[-1]
        above.tags += 1
        if tag in VOID:
            if tag not in INLINE:
                pieces.append(" ")
            continue
        if tag not in INLINE:
            pieces.append(" ")
        # The header of an article is a part of it, whether an element or a name says so.
        inside = depths["article"] or depths["main"]
        aside = tag in ASIDE and not (tag == "header" and inside) or tag not in ("html", "body", "main") and named_aside(found[3], bool(inside))
        element = Element(tag, above, len(pieces), above.shown and tag not in UNSEEN, aside)
        if tag in RAW:
            end = re.compile(rb"</" + re.escape(found[2]) + rb"(?=[\s/>])", re.I).search(page, at)
            at = page.find(b">", end.end()) + 1 if end else 0
            at = at or len(page)
            continue
        if tag in ("html", "body") and depths[tag]:
            continue
        above.children.append(element)
        depths[tag].append(len(open_))
        open_.append(element)
    write(page[at:])
    close(1)
    root.last = len(pieces)
    return root, pieces


def shown_elements(root: Element) -> list[Element]:
    """All shown elements, each before those that it holds."""
    order, todo = [], [root]
    while todo:
        element = todo.pop()
        order.append(element)
        todo += [c for c in reversed(element.children) if c.shown]
    return order


def hide_asides(root: Element) -> None:
    """Hide what is beside the article. An element stays if it holds the only article, or most of the running text and no
    article is elsewhere."""
    order = shown_elements(root)
    running, articles, free = {}, {}, False
    for element in reversed(order):
        inside = [c for c in element.children if c.shown]
        running[id(element)] = 0 if element.tag == "a" else element.chars + sum(running[id(c)] for c in inside)
        articles[id(element)] = element.tag in ("article", "main") and not element.aside or any(articles[id(c)] for c in inside)
    todo = [root]
    while todo and not free:
        element = todo.pop()
        free = element.tag in ("article", "main") and not element.aside
        todo += [c for c in element.children if c.shown and not c.aside]
    for element in order:
        if element.aside:
            most = 2 * running[id(element)] > running[id(root)]
            holds = articles[id(element)]
            element.shown = holds and not free or most and (holds or not articles[id(root)])


def density(chars: int, tags: int, link_chars: int, link_tags: int, share: float) -> float:
    """Composite text density; ``share`` is that of link text on the whole page."""
    if chars <= 0:
        return 0.0
    tags, links, link_tags = max(1, tags), max(1, link_chars), max(1, link_tags)
    base = math.log(chars / max(1, chars - link_chars) * link_chars + share * chars + math.e)
    return chars / tags * max(0.0, math.log(chars * tags / (links * link_tags) + 1)) / max(1.0, math.log(base + 1))


def measure(root: Element) -> list[Element]:
    """Fill in the sums and densities of all shown elements, and return them, each before those that it holds."""
    order = shown_elements(root)
    for element in reversed(order):
        for child in element.children:
            if child.shown:
                element.chars += child.chars
                element.tags += child.tags
                element.link_chars += child.link_chars
                element.link_tags += child.link_tags
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
    share = root.link_chars / max(1, root.chars)
    for element in order:
        element.density = density(element.chars, element.tags, element.link_chars, element.link_tags, share)
    for element in order:
        element.density_sum = sum(c.density for c in element.children if c.shown)
    return order


def is_heading(element: Element) -> bool:
    """Whether all text of an element is one heading without links."""
    while element.tag not in HEADINGS:
        inside = [c for c in element.children if c.shown and c.chars]
        if len(inside) != 1 or inside[0].chars != element.chars:
            return False
        element = inside[0]
    return not element.link_chars


def main_text(page: bytes) -> str:
    """The text of the article on a page: white space inside a block is one space, and so is the end of a block."""
    root, pieces = parse(page)
    hide_asides(root)
    order = measure(root)
    best = max(order, key=lambda e: (e.density_sum, e.density))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    # The least density on the way to the body is that of text and page furniture together.
    threshold = min(LINE_DENSITY, *(e.density for e in path))
    share = root.link_chars / max(1, root.chars)

    def is_links(element: Element) -> bool:
        # A short paragraph may well refer to another page; any other thin block with that many links is a menu or an advert.
        most = 2 if element.tag == "p" else 4
        return element.tag not in INLINE and element.density < threshold and most * element.link_chars > element.chars

    def joins(element: Element) -> bool:
        return element.density >= threshold and (element.tag in ("p", "article") or element.chars >= LONE_CHARS or any(
            c.tag not in INLINE for c in element.children))

    # A page's own article or main element bounds its text; inside a main element, articles are branches like others.
    article = next((e for e in reversed(path) if e.tag == "article"), None)
    bound = next((e for e in reversed(path) if e.tag == "main"), article or next((e for e in path if e.tag == "body"), root))
    at = article or best
    if bound not in path[path.index(at):]:
        bound = at
    first, last = at.first, at.last
    while at is not bound:
        above = at.parent
        blocks = [c for c in above.children if c.shown and c.chars and (c is at or c.tag not in INLINE)]
        loose = [getattr(above, k) - sum(getattr(c, k) for c in blocks) for k in ("chars", "tags", "link_chars", "link_tags")]
        if density(*loose, share) >= threshold:
            first, last = above.first, above.last
        place = next(k for k, c in enumerate(blocks) if c is at) if at.chars else 0
        adjoins = True
        for block in reversed(blocks[:place]):
            adjoins = adjoins and not is_links(block)
            if joins(block) or adjoins and is_heading(block):
                first = min(first, block.first)
        last = max([last, *(c.last for c in blocks[place + 1:] if joins(c))])
        at = above
    gaps, start = [], first
    for element in order:
        # What is hidden is skipped with all it holds, and so is a block of links, unless it belongs to an article element.
        for child in element.children:
            own = article and article.first <= child.first and child.last <= article.last
            if start <= child.first < last and (not child.shown or not own and is_links(child)):
                gaps.append((child.first, child.last))
    text = []
    for low, high in sorted(gaps):
        text += [*pieces[start:low], " "]
        start = max(start, high)
    return " ".join("".join(text + pieces[start:last]).split())


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``main_text`` to every row of ``pages``. Null and empty pages, and pages without running text, give an empty text;
    rows that repeat give the same. An empty table gives an empty result."""

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(p or b"") for p in batch.to_pylist()], pa.string())

    return pages.withColumn("main_text", extract(F.col(html_col).cast("binary")))


def extract_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each of the ``pages``, with its number of characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                      F.char_length("main_text").cast("long").alias("n_chars"))
