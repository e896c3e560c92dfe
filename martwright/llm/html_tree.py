"""Parse a web page's element tree and visible text into flat lists, avoiding recursion on deeply nested markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main nav section td".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre summary
    table tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, innermost first. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as ``has-sidebar`` describe the element's context or topic, not the element itself.
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_TRUNCATED_TAG = re.compile(r"<[A-Za-z/!?]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An HTML element with its lowercase class, id and role tokens and its nearest ancestor-or-self per category."""

    __slots__ = (
        "tag",
        "names",
        "parent",
        "block",
        "container",
        "article",
        "in_link",
        "is_hidden",
        "holds_heading",
    )

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None
    ) -> None:
        labels = _STATE_CLASS.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        self.tag = tag
        self.names = frozenset(map(str.lower, _NAME_WORD.findall(labels)))
        self.parent = parent
        self.block: Element = self if tag in _BLOCK_TAGS else parent.block
        self.container: Element = self if tag in CONTAINER_TAGS else parent.container
        self.article: Element | None = (
            self if tag == "article" else parent and parent.article
        )
        self.in_link = bool(
            tag == "a" and "href" in attributes or parent and parent.in_link
        )
        self.is_hidden = bool(hidden or parent and parent.is_hidden)
        self.holds_heading = False

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


class TextRun(NamedTuple):
    """Text between two tags. Runs in the same paragraph, heading or cell share a ``block_number``."""

    element: Element
    block_number: int
    text: str


class Page(HTMLParser):
    """Parser that collects ``elements`` and visible text ``runs`` in document order, inferring omitted end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.root = self._current = Element("body", {}, None)
        self.elements = [self.root]
        self.runs: list[TextRun] = []
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._block_number = 0

    def totals(
        self, element_values: Iterable[tuple[Element, int]]
    ) -> dict[Element, int]:
        """Sum the values in each element's subtree, omitting elements whose subtree has none."""
        totals: dict[Element, int] = {}
        for element, value in element_values:
            totals[element] = totals.get(element, 0) + value
        for element in reversed(self.elements):
            if element.parent and element in totals:
                totals[element.parent] = totals.get(element.parent, 0) + totals[element]
        return totals

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._block_number += 1
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if (
                    self._current.block.tag == end_tag
                    and self._current.is_hidden == self._current.block.is_hidden
                ):
                    self._close(end_tag)
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._current = Element(
                tag, {name: value or "" for name, value in attrs}, self._current
            )
            self.elements.append(self._current)
            self._open[tag].append(self._current)
        if tag in HEADING_TAGS:
            for element in self._current.lineage():
                if element.holds_heading:
                    break
                element.holds_heading = True

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._block_number += 1
        if self._open[tag] and (
            tag in _BLOCK_TAGS
            or tag in _NON_CONTENT_TAGS
            or self._is_open_in_container(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self.runs.append(TextRun(self._current, self._block_number, data))

    def _is_open_in_container(self, tag: str) -> bool:
        """Check if the tag opened in this container. A misnested ``</b>`` may close a paragraph but not a container."""
        return self._open[tag][-1].container is self._current.container

    def _close(self, tag: str) -> None:
        for element in self._current.lineage():
            self._open[element.tag].pop()
            self._block_number += element.tag in _BLOCK_TAGS
            if element.tag == tag:
                self._current = element.parent
                return


def parse_page(html: str) -> Page:
    """Parse a full HTML page, tolerating malformed markup."""
    page = Page()
    # Browsers treat marked sections as comments and overlong numeric references as U+FFFD; Python's parser may raise.
    page.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.replace("<![", "<! [")))
    if not _TRUNCATED_TAG.match(page.rawdata):
        page.close()
    return page
