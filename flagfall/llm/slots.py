"""Main content extraction: select the slots (variable regions) of a host's template that contain the article."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

from flagfall.llm.markup import PROSE_TAGS, TEXT_FLOW_TAGS, Block, Element, Page

# A container or list is treated as navigation if less than this fraction of its text is outside links.
MIN_UNLINKED_SHARE = 0.25
# An element marked up as main content overrides enclosing boilerplate if it has at least this fraction of the text.
MIN_MAIN_SHARE = 0.25
# Weight multiplier for text directly below a headline.
HEADLINE_FACTOR = 3
# Sibling elements without CSS classes are sections of one article if each starts with one of these headings.
SECTION_HEADINGS = ("h1", "h2")


class Template(NamedTuple):
    """A host's page template: the tokens of its static texts and the mean variable text length per element."""

    fixed: Collection[int] = frozenset()
    slots: Mapping[int, float] = {}


class Layout:
    """A page's ``content`` blocks and their containers, excluding declared boilerplate and link lists."""

    def __init__(self, page: Page):
        self.page = page
        self._weights = [0, *accumulate(block.weight for block in page.blocks)]
        self._lengths = [0, *accumulate(len(block.text) for block in page.blocks)]
        self._headlines = [
            0,
            *accumulate(block.element.tag == "h1" for block in page.blocks),
        ]
        self._around_main = _collect_ancestors(
            element
            for element in filter(self._declares_main, page.elements)
            if self._sum(self._weights, element) >= MIN_MAIN_SHARE * self._weights[-1]
        )
        root = page.elements[0]
        self.furniture: set[Element] = set()
        # Map each element to its nearest multi-block container and its outermost enclosing <article>.
        self.container = {root: root}
        self.article = {root: None}
        for element in page.elements[1:]:
            parent = element.parent
            if parent in self.furniture or self._is_furniture(element):
                self.furniture.add(element)
            is_container = (
                element.tag not in TEXT_FLOW_TAGS and element.end - element.start > 1
            )
            self.container[element] = (
                element
                if is_container or self._declares_main(element)
                else self.container[parent]
            )
            self.article[element] = self.article[parent] or (
                element if element.tag == "article" else None
            )
        self.content = [
            block for block in page.blocks if block.element not in self.furniture
        ]

    def weights(self, blocks: Collection[Block]) -> Counter[Element]:
        """Sum the text weights of ``blocks`` by their nearest container."""
        weights: Counter[Element] = Counter()
        for block in blocks:
            weights[self.container[block.element]] += block.weight
        return weights

    def main_blocks(self, template: Template) -> list[Block]:
        """Return the article's blocks, taken from the highest-scoring slot and its related slots.

        Slots are scored by their amount of variable text, on this page and across the host. Related slots are
        those in the enclosing <article> (or <main>, if there is none) and in the headline's container.
        """
        variable_blocks = [
            block for block in self.content if block.token not in template.fixed
        ]
        weights = self.weights(variable_blocks)
        boosts = {
            self.container[block.element]: HEADLINE_FACTOR
            for block, next_block in pairwise(variable_blocks)
            if block.element.tag == "h1"
            and self.container[block.element] is self.container[next_block.element]
        }
        candidates = [
            element for element in self.page.elements if element not in self.furniture
        ]
        if main_elements := [
            element for element in candidates if self._declares_main(element)
        ]:
            candidates = _collect_descendants(main_elements, candidates)
        best_slot = max(
            candidates,
            key=lambda el: (weights[el] + template.slots.get(el.token, 0))
            * boosts.get(el, 1),
        )
        sections = self._with_continuations(best_slot)
        selected = self._content_of(_collect_descendants(sections, self.page.elements))
        variable_weight = sum(
            block.weight for block in selected if block.token not in template.fixed
        )
        if 2 * (variable_weight + template.slots.get(best_slot.token, 0)) < sum(
            block.weight for block in selected
        ):
            # The article is mostly static text, so the host's pages are duplicates and its template is unreliable.
            return self.main_blocks(Template())

        headline = self._headline_above(selected, best_slot, template)
        region = _collect_descendants(
            [*sections, *self._surroundings(best_slot, headline)], self.page.elements
        )
        widgets = self._boxes(region, best_slot, weights, template)
        article_blocks = {
            *self._content_of(
                set(region).difference(_collect_descendants(widgets, region))
            ),
            headline,
        }
        return [
            block
            for block in self.page.blocks
            if block in article_blocks and block.token not in template.fixed
        ]

    def _boxes(
        self,
        region: list[Element],
        best_slot: Element,
        weights: Counter,
        template: Template,
    ) -> list[Element]:
        """Find widgets such as comment sections: containers with a static caption, nested items and no other text.

        A container counts as article content instead if it contains the headline, or if it contains the best
        slot and at least as much text as there is outside all widgets.
        """
        widgets = [
            element
            for element in region
            if self.container[element] is element
            and element.start < element.end
            and not weights[element]
            if self.page.blocks[element.start].token in template.fixed
            if self._sum(self._headlines, element) == (self._opening(element) == "h1")
        ]
        widget_elements, subtree_weights, outside_weight = (
            set(_collect_descendants(widgets, region)),
            Counter(),
            0,
        )
        for element in reversed(region):
            weight = weights[element] + template.slots.get(element.token, 0)
            outside_weight += 0 if element in widget_elements else weight
            subtree_weights[element] += weight
            subtree_weights[element.parent] += subtree_weights[element]
        return [
            widget
            for widget in widgets
            if not widget.holds(best_slot) or subtree_weights[widget] < outside_weight
        ]

    def _content_of(self, elements: Iterable[Element]) -> list[Block]:
        element_set = set(elements)
        return [block for block in self.content if block.element in element_set]

    def _declares_main(self, element: Element) -> bool:
        return element.tag == "main" or (
            element.tag == "article" and self._sum(self._headlines, element) > 0
        )

    def _is_furniture(self, element: Element) -> bool:
        if element in self._around_main:
            return False
        weight = self._sum(self._weights, element)
        n_blocks = element.end - element.start
        if element.declared_furniture:
            wraps_page = (
                n_blocks > 2
                and self._sum(self._headlines, element)
                and 2 * weight > self._weights[-1]
            )
            return not wraps_page
        is_comment = (
            element.tag == "article" and self.article[element.parent] is not None
        )
        return is_comment or (
            (n_blocks > 1 or element.tag == "div") and self._is_link_list(element)
        )

    def _is_link_list(self, element: Element) -> bool:
        weight = self._sum(self._weights, element)
        return (
            weight < MIN_UNLINKED_SHARE * self._sum(self._lengths, element)
            and 2 * weight <= self._weights[-1]
        )

    def _with_continuations(self, slot: Element) -> list[Element]:
        """Expand a slot to the enclosing element or similar siblings in which the article may continue."""
        if self.article[slot]:
            return [self.article[slot]]
        while (
            slot.tag == "section"
            and not slot.classes
            and not self._sum(self._headlines, slot)
        ):
            slot = slot.parent
        siblings = [
            el
            for el in self.page.elements
            if el.parent is slot.parent and el.classes == slot.classes
        ]
        if slot.classes:
            return siblings
        if self._opening(slot) not in SECTION_HEADINGS:
            return [slot]
        return [
            el
            for el in siblings
            if el.tag == slot.tag and self._opening(el) in SECTION_HEADINGS
        ]

    def _opening(self, element: Element) -> str | None:
        return (
            self.page.blocks[element.start].element.tag
            if element.start < element.end
            else None
        )

    def _headline_above(
        self, blocks: list[Block], best_slot: Element, template: Template
    ) -> Block | None:
        """Find the preceding headline if ``blocks`` contains none. It may be inside the article's own header."""
        if not blocks or any(
            block.element.tag == "h1" and block.token not in template.fixed
            for block in blocks
        ):
            return None
        first_block = next(
            (block for block in blocks if block.token not in template.fixed),
            self.page.blocks[0],
        )
        preceding = reversed(self.page.blocks[: self.page.blocks.index(first_block)])
        headlines = (
            block
            for block in preceding
            if block.element.tag == "h1" and block.token not in template.fixed
        )
        if (headline := next(headlines, None)) and headline.element in self.furniture:
            container = self._around(headline)
            return (
                headline
                if container and container.parent and container.holds(best_slot)
                else None
            )
        return headline

    def _around(self, headline: Block) -> Element | None:
        element = headline.element
        return (
            element.parent.parent
            if element in self.furniture
            else self.container[element]
        )

    def _surroundings(
        self, best_slot: Element, headline: Block | None
    ) -> list[Element]:
        """Return the containers the article spans. The page root is excluded, since it also has unrelated content."""
        container = headline and self._around(headline)
        containers = [container] if container and container.parent else []
        return (
            containers
            if self.article[best_slot]
            else [
                *containers,
                *(el for el in _collect_ancestors([best_slot]) if el.tag == "main"),
            ]
        )

    @staticmethod
    def _sum(prefix_sums: list[int], element: Element) -> int:
        return prefix_sums[element.end] - prefix_sums[element.start]


def _collect_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    ancestors: set[Element] = set()
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _collect_descendants(
    roots: Collection[Element], elements: list[Element]
) -> list[Element]:
    """Filter ``elements``, which must be in document order, to ``roots`` and their descendants."""
    descendants = set(roots)
    for element in elements:
        if element.parent in descendants:
            descendants.add(element)
    return [element for element in elements if element in descendants]
