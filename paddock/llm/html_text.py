"""Main text of web pages by composite text density.

A page is read into a tree of elements. Elements that never belong to an article (menus, headers,
footers, sidebars, forms, scripts, adverts, comments) are left out. Every other element has a text
density: its characters per tag, lowered by the share of its text that sits in links. The element
whose children's densities sum highest is the article, provided that it is no sparser than the
sparsest element on the way from the page's densest part up to the body.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm import texts

#: Elements whose whole content is left out.
SKIPPED = frozenset(
    "script style noscript template svg canvas iframe object audio video head nav header footer aside form "
    "button select textarea input menu dialog".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements whose text is not markup.
RAW = frozenset("script style textarea title noscript iframe".split())
#: An opening tag on the left closes an open element on the right.
CLOSED_BY = {
    **dict.fromkeys(
        "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
        "section table ul".split(),
        ("p",),
    ),
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}
#: Words in an element's class, id or role that mark it as no part of the article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|gdpr|popup|modal|newsletter|"
    r"subscribe|sidebar|side|menu|nav\w*|breadcrumbs?|pagination|pager|footer|header|masthead|social|share|sharing|"
    r"related|recommended|comments?|disqus|replies|widget|toolbar|search|login|contentinfo|complementary)(?=$|[\s_-])",
    re.I,
)
#: Words that make such a name doubtful: ``content-sidebar-wrap`` can hold the article beside the sidebar.
WRAPPER = re.compile(
    r"(?:^|[_-])(?:wrap|wrapper|container|content|layout|page|main|body|site|inner|outer|has|no|with|without|open|closed)(?=$|[_-])",
    re.I,
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""",
    re.S,
)
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


class Element:
    """A node of the page: parts are texts, child elements and ``None`` for a line break."""

    __slots__ = ("name", "parts", "parent", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: Element | None) -> None:
        self.name, self.parent, self.parts = name, parent, []


def _aside(marks: str) -> int:
    """Whether an element's attributes keep it out of the article: 0 no, 1 if it is small, 2 yes."""
    if _HIDDEN.search(marks):
        return 2
    names = [name for value in _MARKS.findall(marks) for name in "".join(value).split() if ASIDE.search(name)]
    return 2 if any(not WRAPPER.search(name) for name in names) else int(bool(names))


def _end_of(page: str, name: str, at: int) -> tuple[int, int]:
    """Where the raw text of an element ends, and where reading goes on after its closing tag."""
    found = re.compile(rf"</{re.escape(name)}[^>]*(?:>|\Z)", re.I).search(page, at)
    return (found.start(), found.end()) if found else (len(page), len(page))


def tree(page: str) -> Element:
    """Read a page into elements, without those that cannot be part of an article.

    An element with a doubtful name stays if it holds most of the page's other text.
    """
    root = here = Element("body", None)
    at, size, doubtful = 0, len(page), []
    #: How many elements of each name are open, so that a closing tag without one costs nothing.
    is_open: Counter[str] = Counter()

    def leave(last: Element) -> Element:
        """Close all elements up to and with ``last``; returns the one around it."""
        inner = here
        while inner is not last.parent:
            is_open[inner.name] -= 1
            inner = inner.parent
        return inner

    while at < size:
        found = _TOKEN.search(page, at)
        if found is None:
            here.parts.append(page[at:])
            break
        if found.start() > at:
            here.parts.append(page[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if found[1]:
            if is_open[name]:
                up = here
                while up.name != name:
                    up = up.parent
                here = leave(up)
            continue
        if name in VOID:
            if name in ("br", "hr"):
                here.parts.append(None)
            continue
        marks = found[3]
        for closed in CLOSED_BY.get(name, ()):
            up = here
            while up is not root and up.name != closed and (up.name in INLINE or up.name == "p"):
                up = up.parent
            if up.name == closed and up is not root:
                here = leave(up)
        aside = 2 if name in SKIPPED else _aside(marks) if marks and name not in ("article", "main") else 0
        if aside == 2:
            at = _end_of(page, name, at)[1] if name in RAW else _after(page, name, at)
            if name not in INLINE:
                here.parts.append(None)
            continue
        child = Element(name, here)
        here.parts.append(child)
        if aside:
            doubtful.append(child)
        if name in RAW:
            stop, at = _end_of(page, name, at)
            child.parts.append(page[found.end() : stop])
        else:
            here = child
            is_open[name] += 1
    if doubtful:
        measure(root)
        for element in doubtful:
            if 2 * element.chars <= root.chars:
                parts = element.parent.parts
                parts[next(i for i, part in enumerate(parts) if part is element)] = None
    return root


def _after(page: str, name: str, at: int) -> int:
    """The position after an element whose content is left out; elements of its name may be nested in it."""
    depth = 1
    while found := _TOKEN.search(page, at):
        at, inner = found.end(), (found[2] or "").lower()
        if inner in ("article", "main", "body") and name not in ("article", "main") and (found[1] or depth == 1):
            return found.start()  # the element was never closed
        if inner == name:
            depth += -1 if found[1] else 1
            if not depth:
                return at
        elif inner in RAW and not found[1]:
            at = _end_of(page, inner, at)[1]
    return len(page)


def measure(root: Element) -> list[Element]:
    """Set every element's counts, density and sum of child densities; returns them, parents first."""
    order, at = [root], 0
    while at < len(order):
        order += [p for p in order[at].parts if isinstance(p, Element)]
        at += 1
    for e in reversed(order):
        e.chars = e.tags = e.link_chars = e.link_tags = 0
        for p in e.parts:
            if isinstance(p, str):
                e.chars += len(" ".join(p.split()))
            elif p is not None:
                e.chars += p.chars
                e.tags += p.tags + 1
                e.link_chars += p.link_chars
                e.link_tags += p.link_tags
        if e.name == "a":
            e.link_chars, e.link_tags = e.chars, e.link_tags + 1
    body = root.link_chars / max(root.chars, 1)
    for e in reversed(order):
        e.density = composite_density(e, body)
        e.total = sum(p.density for p in e.parts if isinstance(p, Element))
    return order


def composite_density(e: Element, body_links: float) -> float:
    """Characters per tag, lowered as the share of link text and link tags rises."""
    if not e.chars:
        return 0.0
    tags, links, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
    plain = max(e.chars - e.link_chars, 1)
    base = math.log(e.chars / plain * e.link_chars + body_links * e.chars + math.e)
    return e.chars / tags * math.log(max(e.chars * tags / (links * link_tags), 1) + 1) / math.log(base + math.e - 1)


def main_element(root: Element) -> Element:
    """The element with the highest sum of child densities that passes the threshold of the body path."""
    order = measure(root)
    up = dense = max(order, key=lambda e: e.total)
    least = dense.density
    while up is not None:
        least = min(least, up.density)
        up = up.parent
    return max((e for e in order if e.density >= least), key=lambda e: e.total)


def text_of(element: Element) -> str:
    """Text of an element: references decoded, white space folded, blocks joined by one space."""
    out: list[str] = []
    stack: list = [element]
    while stack:
        part = stack.pop()
        if part is None:
            out.append(" ")
        elif isinstance(part, str):
            out.append(html.unescape(part) if "&" in part else part)
        elif part.name in INLINE:
            stack += reversed(part.parts)
        else:
            stack += [None, *reversed(part.parts), None]
    return " ".join("".join(out).split())


def main_text(page: str | None) -> str:
    """Main text of one page; empty for a null or empty page and for one without text."""
    return text_of(main_element(tree(page))) if page else ""


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``.

    Whole pages are read. A null page gives an empty text; repeated rows stay repeated; further
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "html"):
            found = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
