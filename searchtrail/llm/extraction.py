"""Main-content extraction from web pages using composite text density.

Main content has many characters per tag and little link text. These counts give each element a
density and a density sum over its children. The element with the highest sum is the main content
node (`heart`). The minimum density on the path from that node to the body is the threshold for
including other parts of the article. See Sun, Song and Liao, "DOM Based Content Extraction via
Text Density" (2011).

Density alone cannot distinguish an article from a long comment or notice, so elements marked as
boilerplate count as link text and are never returned, and the search for the main content node is
scoped to the headline. An `<article>` tag is only a hint: elements inside it are included more
readily, and the content may continue after it.
"""

from collections.abc import Iterator
from itertools import takewhile
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtrail.llm.dom import CONTAINER_TAGS, HEADING_TAGS, INLINE_TAGS, Page, parse
from searchtrail.llm.furniture import MIN_ARTICLE_CHARS, furniture
from searchtrail.llm.text import Texts, apply_text_udf

# Tags that form part of an article rather than contain it.
_ARTICLE_PART_TAGS = (
    INLINE_TAGS
    | HEADING_TAGS
    | set("blockquote dd dl dt figcaption figure li ol p pre ul".split())
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the article extracted from the full `html`, and `n_chars`, its code point count.

    Character references are decoded, and blocks and words are joined with a single space. Null,
    empty and boilerplate-only pages produce empty text. Malformed or deeply nested markup is parsed
    on a best-effort basis. Ties in density sum go to the first subtree. All rows are preserved, no
    shuffle is needed, and existing `text` and `n_chars` columns are overwritten.
    """
    extracted = pages.withColumn(
        "text", apply_text_udf(_extract_slices, "html", "string")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _extract_slices(slices: Iterator[Texts]) -> Iterator[pa.Array]:
    for pages in slices:
        yield pa.array(
            [main_text(html.decode("utf-8-sig", "replace")) for html in pages]
        )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = parse(html)
    selected = _ArticleSelector(page).elements()
    return " ".join(
        "".join(
            text for node, text in page.runs if selected[node] or text == " "
        ).split()
    )


class _TextDensities:
    """Per-element statistics: non-link text length (`prose`), `density` and density `sums`."""

    def __init__(self, page: Page) -> None:
        own_chars = [0] * len(page.tags)
        for element, text in page.runs:
            own_chars[element] += len(text.strip())
        char_counts = page.totals(own_chars)
        self.furniture = furniture(page, own_chars)
        in_link = page.inherited([tag == "a" for tag in page.tags])
        own_content = [
            0 if excluded else n
            for n, excluded in zip(own_chars, self.furniture, strict=True)
        ]
        own_prose = [
            0 if is_link else n for n, is_link in zip(own_content, in_link, strict=True)
        ]
        self.shown = page.totals(own_content)
        self.prose = page.totals(own_prose)
        self._link_share = max(char_counts[0] - self.prose[0], 1) / max(
            char_counts[0], 1
        )
        # Count only blocks and links, so inline formatting does not lower a paragraph's density.
        tag_counts = page.totals(
            [tag == "a" or tag not in INLINE_TAGS for tag in page.tags]
        )
        link_counts = page.totals([tag == "a" for tag in page.tags])
        self.density = list(
            map(self._composite, char_counts, self.prose, tag_counts, link_counts)
        )
        # An element's direct text counts as an additional child.
        self.sums = [self._composite(n, n, 1, 0) for n in own_prose]
        for element in page.elements[1:]:
            self.sums[page.parents[element]] += self.density[element]

    def _composite(
        self, n_chars: int, n_prose_chars: int, n_tags: int, n_links: int
    ) -> float:
        if not n_prose_chars:
            return 0.0
        n_link_chars = n_chars - n_prose_chars
        n_tags = max(n_tags, 1)
        expected = n_chars / n_prose_chars * n_link_chars + self._link_share * n_chars
        text_link_ratio = (
            (n_chars + 1) / max(n_link_chars, 1) * n_tags / max(n_links, 1)
        )
        return n_chars / n_tags * log(text_link_ratio, log(max(expected, 1) + e))


class _ArticleSelector(_TextDensities):
    """Selects a page's article elements by text density."""

    def __init__(self, page: Page) -> None:
        super().__init__(page)
        self.page, self.children = page, page.children
        self.best = self._best_below()
        self.heart = self.best[self._scope()]
        self.path = page.path_to_body(self.heart)
        self.threshold = min(self.density[element] for element in self.path)
        self.declared = next(
            (node for node in self.path if page.role(node) == "article"), 0
        )

    def _best_below(self) -> list[int]:
        """Return the container with the highest density sum in each element's subtree."""
        page, best = self.page, list(self.page.elements)
        sums = [
            -1 if tag in _ARTICLE_PART_TAGS else n
            for tag, n in zip(page.tags, self.sums, strict=True)
        ]
        for element in page.elements[:0:-1]:
            parent = page.parents[element]
            if (sums[best[element]], best[parent]) > (
                sums[best[parent]],
                best[element],
            ):
                best[parent] = best[element]
        return best

    def _scope(self) -> int:
        """Return the subtree to search for the main content node.

        Prefer a subtree with a headline, then an article or main element, then the whole body.
        """
        page = self.page
        h1_chars = [0] * len(self.page.tags)
        for element in page.elements:
            h1_chars[element] = self.prose[element] if page.tags[element] == "h1" else 0
        headline_chars = page.totals(h1_chars)
        has_role = [
            page.role(element) in ("article", "main") for element in page.elements
        ]
        headline_mask = [
            n > 0
            and self.prose[node] - n >= (1 if has_role[node] else MIN_ARTICLE_CHARS)
            for node, n in enumerate(headline_chars)
        ]
        max_sum = self.sums[self.best[0]]
        # Teasers for other pages are also marked up as articles, but have low density sums.
        role_mask = [
            flag and 4 * self.sums[node] >= max_sum
            for flag, node in zip(has_role, self.best)
        ]
        for mask in (headline_mask, role_mask):
            innermost = [
                node
                for node, n in enumerate(page.totals(mask))
                if mask[node] and n == 1
            ]
            if innermost:
                return max(innermost, key=lambda node: self.sums[self.best[node]])
        return 0

    def elements(self) -> list[bool]:
        """Flag the elements whose direct text belongs to the article."""
        page, path_nodes = self.page, set(self.path)
        selected = [False] * len(page.tags)
        if not self.prose[0]:
            return selected
        roots = set(self._parts())
        roots |= set(self._sequel(roots))
        for element in page.elements:
            if element in roots or selected[page.parents[element]]:
                is_noise = element not in path_nodes and self._is_link_list(element)
                selected[element] = not (is_noise or self.furniture[element])
        # Text directly inside an article element counts as one of its paragraphs.
        for element in self.path:
            if 0 < self.declared <= element:
                selected[element] = not self.furniture[element]
        return selected

    def _parts(self) -> Iterator[int]:
        """Yield the main content node and qualifying siblings along its path to the body.

        Sibling headings and paragraphs are included until the headline is found or a sibling with
        link text intervenes. Containers are included if they hold similar content.
        """
        tags, can_extend = self.page.tags, True
        h1_counts = self.page.totals(
            [tag == "h1" and n > 0 for tag, n in zip(tags, self.prose)]
        )
        yield self.heart
        for node, parent in zip(self.path, self.path[1:], strict=False):
            siblings = [child for child in self.children[parent] if child != node]
            if parent < self.declared and h1_counts[node]:
                # Siblings before the headline, or with their own, are not part of this article.
                siblings = [
                    child for child in siblings if child > node and not h1_counts[child]
                ]
            elif 0 < self.declared <= parent:
                yield from (
                    child
                    for child in siblings
                    if h1_counts[child] or self._is_text(child)
                )
            can_extend = can_extend and not h1_counts[node]
            h1_siblings = can_extend and [
                child for child in siblings if h1_counts[child] and child < node
            ]
            for child in siblings:
                is_part = tags[child] in _ARTICLE_PART_TAGS and (
                    parent > 0 or child < node
                )
                in_range = (
                    child >= h1_siblings[-1]
                    if h1_siblings
                    else can_extend and parent > 0
                )
                if (in_range and is_part) or self._continues(
                    child, bool(h1_siblings) and in_range
                ):
                    yield child
                elif (
                    h1_siblings
                    and child == h1_siblings[-1]
                    and self.shown[child] < MIN_ARTICLE_CHARS
                ):
                    yield from (
                        element
                        for element in self.children[child]
                        if tags[element] in HEADING_TAGS
                    )
            can_extend = can_extend and not any(
                self.shown[child] > self.prose[child] for child in siblings
            )

    def _sequel(self, parts: set[int]) -> Iterator[int]:
        """Yield dense runs of trailing paragraphs, stopping at a headline, footer or container."""
        tags = self.page.tags
        block_tags = _ARTICLE_PART_TAGS - {"h1"}
        for node, parent in zip(self.path, self.path[1:], strict=False):
            trailing = [
                child
                for child in self.children[parent]
                if child > node and child not in parts
            ]
            trailing = [
                child
                for child in trailing
                if self.shown[child] or tags[child] == "footer"
            ]
            run = list(
                takewhile(
                    lambda child: tags[child] in block_tags and self.prose[child],
                    trailing,
                )
            )
            if any(map(self._is_dense, run)):
                yield from run
            if run != trailing:
                return

    def _is_text(self, element: int) -> bool:
        """Return whether an element is a text block or its best density sum meets the threshold."""
        is_block = (
            self.page.tags[element] in _ARTICLE_PART_TAGS
            or self.page.tags[element] == "table"
        )
        return is_block or self.sums[self.best[element]] >= self.threshold

    def _is_dense(self, element: int) -> bool:
        return self.density[element] >= max(
            self.threshold, self.density[self.heart] / 2
        )

    def _continues(self, element: int, under_headline: bool) -> bool:
        """Return whether a subtree continues the article, based on its markup or text density."""
        candidate = self.best[element]
        is_dense = self._is_dense(element)
        if self._style(candidate) == self._style(self.heart):
            # Teasers next to an article element share its markup, but have links and low density.
            is_outside = self.page.parents[element] < self.declared
            return is_dense or not (
                is_outside and self.shown[element] > self.prose[element]
            )
        has_blocks = (
            sum(self.prose[child] > 0 for child in self.children[candidate]) > 1
        )
        has_high_sum = 2 * self.sums[candidate] >= self.sums[self.heart]
        return is_dense and has_blocks and (under_headline or has_high_sum)

    def _style(self, element: int) -> tuple:
        """Return a key for matching sections of one article; a `div` with no class is unique."""
        tag = self.page.tags[element]
        class_name = self.page.attributes[element].get("class")
        style_key = class_name or (tag if tag == "section" else element)
        return tag, style_key, self.page.parents[self.page.parents[element]]

    def _is_link_list(self, element: int) -> bool:
        return (
            self.page.tags[element] in CONTAINER_TAGS
            and self.density[element] <= self.threshold
            and 4 * self.prose[element] < self.shown[element]
        )
