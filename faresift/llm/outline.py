"""Analysis of a page's element tree to identify boilerplate and the main content element."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from faresift.llm.markup import Element, Page

# Score multipliers for prose in an article element, in a main element, and below the title.
ARTICLE_FACTOR = 30
MAIN_FACTOR = 3
TITLE_FACTOR = 12


class PageOutline:
    def __init__(self, page: Page) -> None:
        self._page, blocks = page, page.blocks
        non_link_lengths = [
            len(block.text) * (1 - block.linked_share) for block in blocks
        ]
        self._titles = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
        self.furniture = self._marked([0, *accumulate(non_link_lengths)])
        self._prose = [
            n * (block.element not in self.furniture)
            for n, block in zip(non_link_lengths, blocks)
        ]
        self._prose_before = [0, *accumulate(self._prose)]

    def core(self) -> Element:
        """Return the element that directly contains the most prose, favouring text after the title."""
        root, *elements = self._page.elements
        scores: Counter[Element] = Counter()
        for length, block in zip(self._prose, self._page.blocks):
            container = block.element.parent or root
            scores[container] += length
            if container.parent:
                scores[container.parent] += length / 2
        scores[root] /= 2
        for element in elements:
            if element.tag == "main":
                scores[element] *= MAIN_FACTOR
        for element in self._titled():
            scores[element] = max(
                scores[element], TITLE_FACTOR * self._prose_in(element)
            )
        for element in elements:
            if element.tag == "article":
                scores[element] = ARTICLE_FACTOR * self._prose_in(element)
        return max(self._page.elements, key=scores.__getitem__)

    def title_of(self, element: Element) -> list[int]:
        """Return the index of the title block, if it is just before `element` rather than inside it."""
        preceding = (
            range(max(element.first - 3, 0), element.first)
            if not _sum_within_element(self._titles, element)
            else ()
        )
        return [
            index for index in preceding if self._page.blocks[index].element.tag == "h1"
        ][-1:]

    def _titled(self) -> list[Element]:
        """Return the innermost elements that start with a title, followed by prose with few links."""
        blocks, innermost_by_title = self._page.blocks, {}
        link_prefix_sums = [
            0,
            *accumulate(block.linked_share > 0.5 for block in blocks),
        ]
        for element in self._page.elements[1:]:
            n_blocks = element.end - element.first
            if n_blocks > 1 and blocks[element.first].element.tag == "h1":
                if 4 * _sum_within_element(link_prefix_sums, element) < n_blocks:
                    innermost_by_title[element.first] = element
        return list(innermost_by_title.values())

    def _prose_in(self, element: Element) -> float:
        return _sum_within_element(self._prose_before, element)

    def _marked(self, text_prefix_sums: list[float]) -> set[Element]:
        boilerplate, article_elements = set(), set()
        for element in self._page.elements:
            is_in_article = element.parent in article_elements
            if is_in_article or element.tag == "article":
                article_elements.add(element)
            is_boilerplate = (
                element.is_furniture or is_in_article and element.tag == "article"
            )
            # Ignore boilerplate markers on a wrapper that contains the title and most of the text.
            if is_boilerplate and element.tag in (
                "article",
                "div",
                "form",
                "main",
                "section",
            ):
                has_most_text = (
                    2 * _sum_within_element(text_prefix_sums, element)
                    > text_prefix_sums[-1]
                )
                is_boilerplate = not (
                    has_most_text and _sum_within_element(self._titles, element)
                )
            if is_boilerplate or element.parent in boilerplate:
                boilerplate.add(element)
        # An article's own title is never boilerplate, even inside a header.
        return boilerplate - {
            element for element in article_elements if element.tag == "h1"
        }


def _sum_within_element(prefix_sums: list, element: Element) -> float:
    return prefix_sums[element.end] - prefix_sums[element.first]
