"""Extract the main content of a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decreasing weight.
An element's score is discounted by its link density, the fraction of its text inside links. The highest-scoring
container is selected, along with any siblings that appear to be part of the same article.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from martwright.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    parse_page,
)
from martwright.llm.tasks import map_texts

# Tags, ARIA roles and class name tokens that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_TAGS = ("article", "main")
_ARTICLE_NAMES = frozenset("article content entry main post story".split())

# Fraction of a paragraph's score added to its container and to each of the next four ancestors.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_COMMAS = ",،、，"
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 6
_MENU_LINK_DENSITY = 0.5
_WRAPPER_SHARE = 0.8


class _Block(NamedTuple):
    owner: Element
    text: str
    link_chars: int


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns and the ``main_text`` of each row's full ``html`` as ``text``, without a shuffle.

    Null, empty and boilerplate-only pages produce empty text. Malformed markup and arbitrarily deep nesting are
    supported, and ties between containers go to the first. Duplicate rows are preserved, empty input returns no rows,
    and the output overwrites any ``keep`` column named ``text``.
    """
    return map_texts(
        pages, "html", lambda html: (main_text(html),), "text string", keep
    )


def main_text(html: str) -> str:
    """Return the article's blocks, space-joined in document order, with entities decoded and whitespace collapsed."""
    page = parse_page(html)
    blocks = list(_blocks(page, _find_boilerplate(page)))
    if not blocks:
        return ""
    scores = _ElementScores(page, blocks)
    content_elements = scores.best_with_siblings()
    for element in page.elements:
        if element.parent in content_elements and not scores.is_menu(element):
            content_elements.add(element)
    return " ".join(block.text for block in blocks if block.owner in content_elements)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return elements marked as boilerplate and their descendants, excluding article wrappers."""
    wrappers = _find_article_wrappers(page)
    boilerplate = set()
    for element in page.elements:
        markers = (element.names & _BOILERPLATE_NAMES) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        if element.article and element.holds_heading:
            markers -= {"header"}
        if element.parent in boilerplate or markers and element not in wrappers:
            boilerplate.add(element)
    return boilerplate


def _find_article_wrappers(page: Page) -> set[Element]:
    """Find the article's wrappers, so a page-wide form, ``sidebar-left`` class or unclosed menu cannot exclude it."""
    for element in page.elements:
        if element.tag == "main" or element.tag == "h1" and element.article:
            return set((element.article or element).lineage())
    p_chars = page.totals(
        (run.element, len(run.text))
        for run in page.runs
        if run.element.block.tag == "p"
    )
    h1_counts = page.totals(
        (element, 1) for element in page.elements if element.tag == "h1"
    )
    return {
        element
        for element in h1_counts
        if p_chars.get(element, 0) > _WRAPPER_SHARE * p_chars.get(page.root, 0)
    }


def _blocks(page: Page, boilerplate: set[Element]) -> Iterator[_Block]:
    for _, runs in groupby(
        (run for run in page.runs if run.element not in boilerplate),
        lambda run: run.block_number,
    ):
        runs = list(runs)
        if text := " ".join("".join(run.text for run in runs).split()):
            link_chars = sum(
                len(" ".join(run.text.split())) for run in runs if run.element.in_link
            )
            yield _Block(runs[0].element.block, text, link_chars)


class _ElementScores:
    """Content scores, text lengths and link densities for elements that contain text."""

    def __init__(self, page: Page, blocks: Sequence[_Block]) -> None:
        self._chars = page.totals((block.owner, len(block.text)) for block in blocks)
        self._link_chars = page.totals(
            (block.owner, block.link_chars) for block in blocks
        )
        self._points: dict[Element, float] = {}
        for element, text, _ in blocks:
            score = 1 + sum(map(text.count, _COMMAS)) + min(len(text) / 100, 3)
            for weight, ancestor in zip(
                _ANCESTOR_SCORE_WEIGHTS, element.container.lineage()
            ):
                self._points[ancestor] = self._points.get(ancestor, 0) + weight * score

    def best_with_siblings(self) -> set[Element]:
        best = max(self._points, key=self._rating)
        if self.is_menu(best) and not best.article:
            return set()
        best = best.article or best
        while (
            best.parent
            and self._chars[best.parent] == self._chars[best]
            and best.tag not in _ARTICLE_TAGS
        ):
            best = best.parent
        siblings = (element for element in self._chars if element.parent is best.parent)
        return {
            best,
            *(sibling for sibling in siblings if self._belongs_with(best, sibling)),
        }

    def is_menu(self, element: Element) -> bool:
        is_container_or_list = element.tag in CONTAINER_TAGS or element.tag in (
            "ul",
            "ol",
        )
        return (
            is_container_or_list
            and element in self._chars
            and self._link_density(element) > _MENU_LINK_DENSITY
        )

    def _belongs_with(self, best: Element, sibling: Element) -> bool:
        if self._link_density(sibling) > _MENU_LINK_DENSITY:
            return False
        if (sibling.tag, sibling.names) == (best.tag, best.names) and (
            best.names or best.tag == "section"
        ):
            return True
        if sibling not in self._points:
            return (
                best.tag not in _ARTICLE_TAGS
                or sibling.tag in HEADING_TAGS
                and not best.holds_heading
            )
        return self._discounted(sibling) >= max(
            _SIBLING_SCORE_RATIO * self._rating(best), _MIN_SIBLING_SCORE
        )

    def _rating(self, element: Element) -> float:
        bonus = (
            _ARTICLE_BONUS
            if element.tag in _ARTICLE_TAGS or element.names & _ARTICLE_NAMES
            else 0
        )
        return self._discounted(element, bonus)

    def _discounted(self, element: Element, bonus: float = 0) -> float:
        return (self._points[element] + bonus) * (1 - self._link_density(element))

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / self._chars[element]
