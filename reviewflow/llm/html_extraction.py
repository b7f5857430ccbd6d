"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

Articles have many characters per tag and little link text. Each element gets a density score that
combines both signals, and a density sum over its children, which peaks at the direct parent of the
paragraphs. The minimum density on the path from that element up to the body is the threshold that
other parts of the page must reach.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reviewflow.llm.corpus import sanitize_text
from reviewflow.llm.dom import (
    BLOCKS,
    CONTAINERS,
    HEADINGS,
    TEXT_BLOCKS,
    Element,
    parse_body,
    extract_text_blocks,
)
from reviewflow.llm.page_furniture import is_article, remove_boilerplate

# Minimum fraction of the best density sum for another container to count as part of the article.
MIN_PART_SHARE = 0.5
# Density sum multiplier inside an element marked up as an article, or inside the parent of an h1.
SEMANTIC_MARKUP_WEIGHT = 4.0
# Blocks above this link density are treated as link lists unless their text density is high.
MAX_LINK_DENSITY = 0.5


def extract_main_text(html: Column | str) -> Column:
    """Extract article text as whitespace-normalized blocks, one per line in document order.

    Each page is parsed independently and in full, in linear time, regardless of nesting depth or
    malformed markup. Returns an empty string for a page that is null, empty or has no article. As a
    column expression, it does not affect duplicate rows, null ids or other columns.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((extract_article(page.as_py()) for page in pages), pa.string())

    return extract(sanitize_text(html))


def extract_article(html: str) -> str:
    """Extract the main text of a single page."""
    body = parse_body(html.removeprefix("\N{BYTE ORDER MARK}"))
    remove_boilerplate(body)
    return "\n".join(_MeasuredPage(body).article_blocks())


@dataclass(slots=True)
class SubtreeStats:
    """Character counts, tag counts and derived densities for an element's subtree."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(stats: SubtreeStats, page_link_density: float) -> float:
    """Compute characters per tag, weighted to penalize link text and link tags."""
    if not stats.chars:
        return 0.0
    tags = max(1, stats.tags)
    link_tags = max(1, stats.link_tags)
    link_chars = max(1, stats.link_chars)
    plain_chars = max(1, stats.chars - stats.link_chars)
    link_weight = (
        stats.chars / plain_chars * link_chars + page_link_density * stats.chars
    )
    inverse_link_ratio = stats.chars / link_chars * max(1.0, tags / link_tags)
    return (
        stats.chars
        / tags
        * math.log(inverse_link_ratio, math.log(link_weight + math.e))
    )


class _MeasuredPage:
    def __init__(self, body: Element) -> None:
        self._body = body
        self._elements = list(body.walk())
        self._parents = {
            child: parent for parent in self._elements for child in parent.elements
        }
        self._measures = {element: SubtreeStats() for element in self._elements}
        self._declared = self._inside(is_article) or self._inside(_has_h1_child)
        self._count()
        self._weigh()

    def article_blocks(self) -> list[str]:
        """Return the text blocks of the top-scoring subtree, its headline and its continuations."""
        best = max(filter(self._holds_blocks, self._elements), key=self._merit)
        path = self._path_to_body(best)
        threshold = min(self._measures[element].density for element in path)
        article_root = next(filter(is_article, path), best)
        if self._is_mostly_links(best):
            return []

        dense_elements = self._body.walk(
            lambda element: self._measures[element].density >= threshold
        )
        parts = {article_root, *self._headlines(article_root)} | {
            element
            for element in set(dense_elements).difference(path)
            if self._continues(element, best)
        }
        within_parts = self._inside(parts.__contains__)
        return [
            block
            for part in self._elements
            if part in parts and self._parents.get(part) not in within_parts
            for block in extract_text_blocks(
                part, lambda child: self._is_content(child, threshold)
            )
        ]

    def _count(self) -> None:
        within_links = self._inside(_is_link)
        for element in reversed(self._elements):
            stats = self._measures[element]
            stats.chars += element.own_chars
            stats.link_tags += _is_link(element)
            if element in within_links:
                stats.link_chars = stats.chars
            if element is not self._body:
                parent_stats = self._measures[self._parents[element]]
                parent_stats.chars += stats.chars
                parent_stats.link_chars += stats.link_chars
                parent_stats.tags += stats.tags + 1
                parent_stats.link_tags += stats.link_tags

    def _weigh(self) -> None:
        page_stats = self._measures[self._body]
        page_link_density = page_stats.link_chars / max(1, page_stats.chars)
        for element, stats in self._measures.items():
            stats.density = composite_density(stats, page_link_density)
            if stats.link_chars < stats.chars:
                # An element's direct text counts as one additional child.
                stats.density_sum += composite_density(
                    SubtreeStats(element.own_chars), page_link_density
                )
            if element is not self._body:
                self._measures[self._parents[element]].density_sum += stats.density

    def _merit(self, element: Element) -> float:
        weight = SEMANTIC_MARKUP_WEIGHT if element in self._declared else 1.0
        return weight * self._measures[element].density_sum

    def _holds_blocks(self, element: Element) -> bool:
        """Return whether an element can hold a whole article, rather than one paragraph or list."""
        if element is self._body or element.tag == "td" or is_article(element):
            return True
        return element.tag in CONTAINERS and any(
            child.tag in BLOCKS or child.tag == "br" for child in element.elements
        )

    def _continues(self, element: Element, best: Element) -> bool:
        """Return whether a dense element extends ``best`` as sibling text or a similar container."""
        is_sibling = self._parents[element] is self._parents.get(best)
        if self._is_mostly_links(element):
            return False
        if element.tag in TEXT_BLOCKS:
            return is_sibling and self._parents[element] is not self._body
        if not (self._holds_blocks(element) and _has_similar_structure(element, best)):
            return False
        is_matching_sibling = is_sibling and (
            element.tag == "section" or "class" in element.attributes
        )
        density_sum, best_density_sum = (
            self._measures[part].density_sum for part in (element, best)
        )
        return is_matching_sibling or density_sum >= MIN_PART_SHARE * best_density_sum

    def _headlines(self, article_root: Element) -> list[Element]:
        """Return the last preceding ``h1`` that is not mostly links, if the article has no ``h1``."""
        if any(element.tag == "h1" for element in article_root.walk()):
            return []
        preceding = self._elements[: self._elements.index(article_root)]
        return [e for e in preceding if e.tag == "h1" and not self._is_mostly_links(e)][
            -1:
        ]

    def _is_content(self, element: Element, threshold: float) -> bool:
        """Return False for low-density blocks that are link lists or top-level containers."""
        if element.tag not in BLOCKS or element.tag in HEADINGS:
            return True
        if self._measures[element].density >= threshold:
            return True
        is_top_level_container = (
            element.tag in CONTAINERS and self._parents[element] is self._body
        )
        return not (is_top_level_container or self._is_mostly_links(element))

    def _is_mostly_links(self, element: Element) -> bool:
        stats = self._measures[element]
        return stats.link_chars > MAX_LINK_DENSITY * stats.chars

    def _inside(self, is_root: Callable[[Element], bool]) -> set[Element]:
        """Return the elements matching ``is_root`` and all their descendants."""
        matches: set[Element] = set()
        for element in self._elements:
            if is_root(element) or self._parents.get(element) in matches:
                matches.add(element)
        return matches

    def _path_to_body(self, element: Element) -> list[Element]:
        path = [element]
        while path[-1] is not self._body:
            path.append(self._parents[path[-1]])
        return path


def _has_similar_structure(element: Element, other: Element) -> bool:
    """Check for the same tag and class and overlapping child tags, allowing extra text blocks."""
    if (element.tag, element.attributes.get("class")) != (
        other.tag,
        other.attributes.get("class"),
    ):
        return False
    child_tags, other_child_tags = (
        {child.tag for child in parent.elements} - HEADINGS
        for parent in (element, other)
    )
    return (
        bool(child_tags & other_child_tags)
        and child_tags <= other_child_tags | TEXT_BLOCKS
    )


def _has_h1_child(element: Element) -> bool:
    return element.tag != "body" and any(
        child.tag == "h1" for child in element.elements
    )


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes
