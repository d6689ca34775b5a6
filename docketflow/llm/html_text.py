"""Main text of web pages by tree scoring.

Every block of text earns points for its length and its commas and passes them to the elements
around it, less the further out they are. An element's points are discounted by the share of its
text that is links. The best element holds the article or its longest section; all that stands
around it belongs to the article, too, unless it is page furniture or mostly links. Tags and names that mark page furniture count only after a look at the
text inside: forms and layout elements often stand around the whole page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without any readable text.
DROPPED = frozenset(
    "button canvas datalist embed head iframe input math noscript object script select style svg template textarea title".split()
)
# Elements that stand beside an article.
BESIDE = frozenset("aside dialog footer menu nav".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
# Words in class names and ids that mark the parts of a page's layout, or a page that has such parts.
LAYOUT = frozenset(
    "banner breadcrumb breadcrumbs dropdown footer header login masthead menu nav navbar navigation pager pagination paywall search share "
    "sharing sidebar skip social subscription tags toolbar topbar widget widgets".split()
)
# Words that mark other texts than the article, which may be longer than it: reader comments, notices and adverts.
OTHER_TEXTS = frozenset(
    "ad ads adsense advert advertisement adverts advertising comment comments consent cookie cookies disclaimer disqus gdpr modal newsletter notice "
    "notification overlay popup promo promoted promotion recommended related replies reply respond signup sponsor sponsored subscribe".split()
)
# Words that say nothing of their own in such a name, as in "comment-list" or "site-footer". A name with any other word, like
# "related-work", names a part of the article.
GENERIC = frozenset(
    "area article articles bar block body bottom box btn button card col column container content count desktop entry feed fixed form global group "
    "header heading holder id inner item items js left link links list main mobile module more news outer page panel post posts primary right row "
    "secondary section site slot small stories sub text thread title top unit wrap wrapper".split()
)
# What the marks of an element say about it.
PLAIN, AROUND, OTHER, UNREADABLE = range(4)
# A start tag on the left ends an open element on the right, unless one of the elements behind it stands between.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"),
    "th": ("td th", "tr table"), "tbody": ("tbody thead tfoot tr td th", "table"), "tfoot": ("tbody thead tr td th", "table"), "option": ("option", "select"),
}
ENDS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in ENDS.items()}
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+")


class Element:
    __slots__ = ("tag", "parent", "parts", "furniture", "score", "length", "linked")

    def __init__(self, tag: str, parent: Element | None, furniture: int = PLAIN):
        self.tag, self.parent, self.parts, self.furniture = tag, parent, [], furniture
        self.score = self.length = self.linked = 0


class _Tree(HTMLParser):
    """Builds the element tree of a page, however its tags are closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.open = Counter()  # elements around the place reached, by tag

    def _leave(self, element: Element) -> None:
        """Ends an element and all that is open in it."""
        while self.at is not element.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags: frozenset[str], within: frozenset[str]) -> None:
        at = self.at
        while at.parent and at.tag not in within:
            outer = at.parent
            if at.tag in tags:
                self._leave(at)
            at = outer

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return  # one root is enough
        if tag in BLOCKS:  # a paragraph ends where another block begins
            self._close(frozenset(("p",)), BLOCKS - {"p"})
        if tag in ENDS:
            self._close(*ENDS[tag])
        element = Element(tag, self.at, _furniture(tag, dict(attrs)))
        self.at.parts.append(element)
        if tag not in VOID:
            self.at = element
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        at = self.at
        while at.parent and at.tag != tag:
            if at.tag in BLOCKS and tag not in BLOCKS:
                return  # an inline end tag closes nothing beyond its block
            at = at.parent
        if at.parent:
            self._leave(at)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def _furniture(tag: str, attrs: dict[str, str | None]) -> int:
    if tag in DROPPED:
        return UNREADABLE
    role = (attrs.get("role") or "").lower()
    if tag in BESIDE or "hidden" in attrs or role in ROLES or "display:none" in (attrs.get("style") or "").replace(" ", "").lower():
        return OTHER
    if tag == "form" or role == "form":
        return AROUND
    if tag in ("article", "main") or tag in HEADINGS:
        return PLAIN
    found = PLAIN
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        words = {x.lower() for x in _CAMEL.split(name) if x}
        if words <= OTHER_TEXTS | LAYOUT | GENERIC:
            found = max(found, OTHER if words & OTHER_TEXTS else AROUND if words & LAYOUT else PLAIN)
    return found


def _walk(top: Element) -> Iterator[Element]:
    """All elements below one, parents first, without recursion, in page order."""
    todo = [top]
    while todo:
        element = todo.pop()
        yield element
        todo += [x for x in reversed(element.parts) if type(x) is Element]


def _remove(root: Element, gone: set[Element]) -> None:
    for element in _walk(root):
        element.parts = [x for x in element.parts if type(x) is str or x not in gone]


def _prune(root: Element) -> list[Element]:
    """Takes out page furniture, but never an element around the page's text; returns what is left, parents first and scored."""
    _remove(root, {x for x in _walk(root) if x.furniture == UNREADABLE})
    elements = list(_walk(root))
    around = set()  # what stands around an article
    for element in elements:
        if element.tag in ("article", "main") and not element.furniture:
            while element and element not in around:
                around.add(element)
                element = element.parent
    _score(elements)
    # Other texts may be longer than the article, but then the page's main heading stands outside them.
    titled = _around_heading(elements)
    gone = set()
    for x in elements:
        share = (x.length - x.linked) / max(root.length - root.linked, 1)
        if x.tag == "header":
            unwanted = not (x.parent in around and _has_heading(x))
        elif x.tag in BESIDE:
            unwanted = True
        else:
            unwanted = x.furniture == OTHER and x not in around and share <= (0.5 if x in titled else 0.95)
        if unwanted:
            gone.add(x)
    elements = _without(root, gone, elements)
    best = max(_containers(elements), key=_value)
    held = set()
    while best:
        held.add(best)
        best = best.parent
    gone = set()
    for x in elements:
        if x.furniture == AROUND and x not in around:
            share = (x.length - x.linked) / max(root.length - root.linked, 1)
            # What stands beside a marked article needs the main heading, too.
            if share <= 0.95 and not ((x in titled or not around) and (x in held or share > 0.5)):
                gone.add(x)
    return _without(root, gone, elements)


def _without(root: Element, gone: set[Element], elements: list[Element]) -> list[Element]:
    """Removes elements and scores what is left."""
    if gone:
        _remove(root, gone)
        elements = list(_walk(root))
        _score(elements)
    return elements


def _around_heading(elements: list[Element]) -> set[Element]:
    """The first heading of the highest level outside of headers and the like, and all elements around it."""
    aside, headings = set(), []
    for x in elements:  # parents first
        if x.tag in BESIDE or x.tag == "header" or x.parent in aside:
            aside.add(x)
        elif x.tag in HEADINGS and x.length:
            headings.append(x)
    found, element = set(), min(headings, key=lambda x: x.tag, default=None)
    while element:
        found.add(element)
        element = element.parent
    return found


def _containers(elements: list[Element]) -> list[Element]:
    return [x for x in elements if x.tag in BLOCKS and x.tag not in HEADINGS and x.tag != "p"]


def _has_heading(element: Element) -> bool:
    return any(x.tag in HEADINGS for x in _walk(element))


def _blocks(top: Element) -> list[str]:
    """The text of each block below an element, in page order, with single blanks."""
    found, text, todo = [], [], [top]

    def end() -> None:
        if line := " ".join("".join(text).split()):
            found.append(line)
        text.clear()

    while todo:
        part = todo.pop()
        if type(part) is str:
            text.append(part)
        elif part is None:
            end()
        elif part.tag == "br":
            text.append("\n")
        elif part.tag in BLOCKS:
            end()
            todo += [None, *reversed(part.parts)]
        else:
            todo += reversed(part.parts)
    end()
    return found


def _score(elements: list[Element]) -> None:
    for element in elements:
        element.score = 0
    for element in reversed(elements):  # children first
        own = " ".join("".join(x if type(x) is str else "" for x in element.parts).split())
        below = [x for x in element.parts if type(x) is Element]
        element.length = len(own) + sum(x.length for x in below)
        element.linked = element.length if element.tag == "a" else sum(x.linked for x in below)
        if element.tag not in BLOCKS:
            continue
        inline = len(own) + sum(x.length - x.linked for x in below if x.tag not in BLOCKS)
        if inline and element.tag not in HEADINGS:
            points = 1 + own.count(",") + min(inline / 100, 3)
            element.score += points
            outer, share = element.parent, 1.0
            while outer and share > 0.1:
                outer.score += points * share
                outer, share = outer.parent, share / 2


def _value(element: Element) -> float:
    return element.score * (1 - element.linked / max(element.length, 1))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by two line ends; empty without text."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    elements = _prune(tree.root)
    best = max(_containers(elements), key=_value)
    marked = [x for x in elements if x.tag == "article" and x.length >= best.length / 2]
    if len(marked) == 1:
        best = marked[0]
    # The whole article, if the page marks it.
    outer = best
    while outer:
        if outer.tag in ("article", "main"):
            best = outer
            if outer.tag == "article":
                break
        outer = outer.parent
    if best.tag in ("article", "main") or best.parent is None:
        return "\n\n".join(_blocks(best))
    kept, part = best, best
    while part.parent:  # what is around the best element may hold further sections, however short
        around = Element("div", None)
        for x in part.parent.parts:
            around.parts += [kept] if x is part else [x] if type(x) is str else _unlinked(x)
        kept, part = around, part.parent
    return "\n\n".join(_blocks(kept))


def _unlinked(top: Element) -> list[Element]:
    """An element if no more than half of its text is links, else those parts of it for which this holds, in page order."""
    found, todo = [], [top]
    while todo:
        element = todo.pop()
        if 2 * element.linked <= element.length:
            found.append(element)
        elif any(x.tag in BLOCKS for x in _walk(element) if x is not element):
            parts = []
            for x in element.parts:
                if type(x) is Element and any(y.tag in BLOCKS for y in _walk(x)):
                    parts.append(x)
                    continue
                if not parts or parts[-1].parent:  # text between blocks stays together
                    parts.append(Element("div", None))
                parts[-1].parts.append(x)
                parts[-1].length += len(x.strip()) if type(x) is str else x.length
                parts[-1].linked += 0 if type(x) is str else x.linked
            todo += reversed(parts)
    return found


def extract_text(html: Column) -> Column:
    """The main text of each whole page; NULL, empty and text-free pages give an empty string."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
