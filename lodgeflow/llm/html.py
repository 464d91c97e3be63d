"""Main text of web pages by tag-path ratios.

Text of one kind sits under one path of tags.  Each path is rated by the
length and the punctuation of its text for each node, smoothed with the paths
beside it.  Paths that come near the page's best one select the content, and
everything in the element around it is kept: the whole article where the page
marks one, else the innermost element that holds all selected text.  Marked
page furniture is left out, unless it holds nearly all of the page's running
text: then its mark speaks of the layout.  Time grows in proportion to the page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A path is content from this part of the page's best rating.
CONTENT_SHARE = 0.2

# Ratings under an element that pages use for their main text count this many times.
MAIN_FACTOR = 5

# A part of an article with this much running text is a section, though its name has a word for furniture.
SECTION_CHARS = 200

_MARKUP_PARTS = (
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|math|iframe|object|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>%s)>"
    r"|<[!?/][^>]*>"
    r"|(?P<broken><[a-z])"
)
_MARKUP = re.compile(_MARKUP_PARTS % r"""(?:[^>"']|"[^"]*"|'[^']*')*+""", re.IGNORECASE | re.DOTALL)
# For what follows a tag whose quotes never end.
_UNQUOTED_MARKUP = re.compile(_MARKUP_PARTS % "[^<>]*", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、؟]")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rp rt s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track".split())

# Blocks that hold running text; content beside them belongs to their container.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr figcaption ul ol dl table tbody".split())

# An element that its successor of the same group ends, and where the search for it stops.
_ENDED_BY = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}

_FURNITURE_TAGS = frozenset("nav footer aside form head button dialog menu".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo"
    " cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice"
    " notices notification pager pagination popup promo promoted promotion recommended related replies reply respond"
    " search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
# Words of furniture that also name subjects, as in "related-work" or "social-history".
_SUBJECT_NAMES = frozenset(
    "banner discussion menu navigation notice notices notification promotion recommended related replies reply search"
    " share sharing social widget widgets".split()
)
_MAIN_TAGS = frozenset("article main".split())
_MAIN_NAMES = frozenset("articlebody main".split())


@dataclass
class _Element:
    """An element of the page; ``parent``, ``container`` and ``main`` are places in the page's list of elements."""

    tag: str
    parent: int
    path: int
    # The innermost element around the text that is no text block itself.
    container: int = 0
    # The outermost element around it that is marked as main text, or 0.
    main: int = 0
    hidden: bool = False
    furniture: bool = False
    # Marked as furniture by a word that may name a subject.
    doubtful: bool = False


@dataclass
class _Path:
    """What the text under one path adds up to."""

    container: int
    main: bool
    nodes: int = 0
    chars: int = 0
    marks: int = 0


@dataclass
class _Page:
    """A page's elements, each after its parent, and its text in order.

    Text is (element, text, linked); a blank of element -1 separates blocks.
    """

    elements: list[_Element] = field(default_factory=lambda: [_Element("", 0, 0)])
    texts: list[tuple[int, str, bool]] = field(default_factory=list)
    paths: dict[tuple[int, str], int] = field(default_factory=dict)
    open: list[int] = field(default_factory=lambda: [0])
    # Where in ``open`` the elements of each tag stand.
    places: defaultdict[str, list[int]] = field(default_factory=lambda: defaultdict(list))

    def add_text(self, text: str, linked: bool) -> None:
        if text and not self.elements[self.open[-1]].hidden:
            self.texts.append((self.open[-1], unescape(text), linked))

    def close(self, tags: tuple[str, ...], until: tuple[str, ...] = ()) -> None:
        """End the innermost open element of ``tags`` with all it holds, unless one of ``until`` stands inside it."""
        last = max((self.places[t][-1] for t in tags if self.places[t]), default=0)
        if last <= max((self.places[t][-1] for t in until if self.places[t]), default=0):
            return
        while len(self.open) > last:
            self.places[self.elements[self.open.pop()].tag].pop()

    def begin(self, tag: str, attributes: str) -> None:
        """Open an element inside the innermost open one."""
        at, above = len(self.elements), self.open[-1]
        parent = self.elements[above]
        names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes)) if attributes else ""
        words = {w.lower() for w in _WORD.findall(names)} | {n.lower() for n in names.split()}
        path = self.paths.setdefault((parent.path, f"{tag} {names}"), len(self.paths) + 1)
        element = _Element(tag, above, path, hidden=parent.hidden or tag == "head" or bool(_HIDDEN.search(attributes)))
        element.container = parent.container if tag in _TEXT_BLOCKS else at
        element.main = parent.main or (at if tag in _MAIN_TAGS or words & _MAIN_NAMES else 0)
        marks = words & _FURNITURE_NAMES if tag not in ("html", "body", "article", "main") else set()
        header = (tag == "header" or "header" in words) and not element.main
        element.furniture = tag in _FURNITURE_TAGS or bool(marks) or header
        element.doubtful = (
            bool(parent.main) and tag not in _FURNITURE_TAGS and marks <= _SUBJECT_NAMES
            and (tag == "section" or len(_WORD.findall(names)) > len(marks))
        )
        self.elements.append(element)
        self.places[tag].append(len(self.open))
        self.open.append(at)


def _parsed(html: str) -> _Page:
    page = _Page()
    pattern, at, linked = _MARKUP, 0, False
    # No markup ends after the last ">".
    end = html.rfind(">") + 1
    while markup := pattern.search(html, at, end):
        page.add_text(html[at: markup.start()], linked)
        at = markup.end()
        if markup["broken"]:
            if pattern is _MARKUP:
                pattern, at = _UNQUOTED_MARKUP, markup.start()
            else:
                page.add_text(markup["broken"], linked)
            continue
        if markup["open_comment"] is not None or markup["open_raw"] is not None:
            at = len(html)
            break
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            linked = not markup["end"]
        if tag in _INLINE:
            continue
        page.texts.append((-1, " ", False))
        if tag in _VOID:
            continue
        linked = False
        if markup["end"]:
            page.close((tag,))
            continue
        if tag in _ENDED_BY:
            page.close(*_ENDED_BY[tag])
        page.close(("p",), ("td", "th", "li", "button", "object"))
        page.begin(tag, markup["attributes"])
    page.add_text(html[at:], linked)
    return page


def _held(page: _Page, sizes: dict[int, int]) -> list[int]:
    """Sums over each element and all inside it of what stands directly in each."""
    held = [sizes.get(i, 0) for i in range(len(page.elements))]
    for i in range(len(held) - 1, 0, -1):
        held[page.elements[i].parent] += held[i]
    return held


def _left_out(page: _Page) -> list[bool]:
    """Whether each element is page furniture or inside some.

    Marked elements that hold most of the running text and leave hardly any
    outside are layout, but for those outside the article of a page that marks
    one.  Comments can be longer than the text that they are about; that text
    stands outside.
    """
    elements = page.elements
    running, links = Counter(), Counter()
    for i, text, linked in page.texts:
        if i >= 0:
            (links if linked else running)[i] += len(text.strip())
    held, linked = _held(page, running), _held(page, links)
    articles = _held(page, {i: size for i, size in running.items() if elements[i].main})
    marked = [
        e.furniture and not (e.doubtful and held[i] >= max(SECTION_CHARS, linked[i])) for i, e in enumerate(elements)
    ]
    # Elements with more than half of all running text stand inside each other.
    large = [i for i, mark in enumerate(marked) if mark and 2 * held[i] > held[0]]
    depth, out = [0] * len(elements), [False] * len(elements)
    free = Counter({0: running[0]})
    among = set(large)
    for i, e in enumerate(elements[1:], 1):
        depth[i] = depth[e.parent] + (i in among)
        out[i] = out[e.parent] or marked[i] and i not in among
        if not out[i]:
            free[depth[i]] += running[i]
    layout, outside = 0, 0
    for i in large:
        outside += free[layout]
        if outside >= CONTENT_SHARE * held[i] or articles[0] and not articles[i]:
            break
        layout += 1
    return [o or d > layout for o, d in zip(out, depth)]


def main_text(html: str | None) -> str:
    """The page's main text on one line; empty for a page without any.

    Character references are decoded, white space becomes single blanks, and
    blocks follow each other in page order.
    """
    page = _parsed(html or "")
    elements, out = page.elements, _left_out(page)
    paths: dict[int, _Path] = {}
    for i, text, linked in page.texts:
        size = len(text.strip())
        if i < 0 or out[i] or not size:
            continue
        element = elements[i]
        path = paths.setdefault(element.path, _Path(elements[element.container].path, bool(element.main)))
        path.nodes += 1
        if not linked:
            path.chars += size
            path.marks += len(_PUNCTUATION.findall(text))
    if not paths:
        return ""
    kept = _content(page, out, _selected(paths), {p.container for p in paths.values() if p.chars})
    return " ".join("".join(text for i, text, _ in page.texts if i < 0 or kept[i]).split())


def _selected(paths: dict[int, _Path]) -> set[int]:
    """The paths whose smoothed rating comes near the best one."""
    rating = {
        name: p.chars / p.nodes * (1 + p.marks / p.nodes) * (MAIN_FACTOR if p.main else 1) for name, p in paths.items()
    }
    beside = defaultdict(list)
    for name, path in paths.items():
        beside[path.container].append(rating[name])
    mean = {container: sum(ratings) / len(ratings) for container, ratings in beside.items()}
    smooth = {name: (rating[name] + mean[path.container]) / 2 for name, path in paths.items()}
    least = CONTENT_SHARE * max(smooth.values())
    return {name for name, value in smooth.items() if value >= least}


def _content(page: _Page, out: list[bool], selected: set[int], with_text: set[int]) -> list[bool]:
    """Whether each element's own text belongs to the main text.

    ``with_text`` names the containers that hold more than links; others are
    menus, unless they stand in an article.
    """
    elements = page.elements
    chosen = {i for i, text, _ in page.texts if i >= 0 and not out[i] and elements[i].path in selected and text.strip()}
    roots = {elements[i].main for i in chosen if elements[i].main}
    if roots:
        roots |= {elements[i].container for i in chosen if not elements[i].main}
    else:
        around = _held(page, dict.fromkeys(chosen, 1))
        roots = {elements[max(i for i, n in enumerate(around) if n == len(chosen))].container}
    inside = [0 in roots] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        inside[i] = inside[e.parent] or i in roots
    kept = [
        within and not left and (e.main > 0 or elements[e.container].path in with_text)
        for e, within, left in zip(elements, inside, out)
    ]
    headings = [i for i, e in enumerate(elements) if e.tag == "h1" and not out[i]]
    if not any(kept[i] for i in headings):
        for i in headings:
            kept[i] = True
    return kept


def extracted(html: Column) -> Column:
    """The main text of each page; see ``main_text``."""

    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return run(html.cast("string"))
