"""Extract the main text of web pages using tag-path ratios.

Article paragraphs share a root-to-leaf tag path and tend to be long and punctuation-heavy, while boilerplate is
spread across paths with short, unpunctuated or linked text. For each page:

1. Aggregate text length and punctuation count per path, and normalize each by the path's block count and container
   count. Fifty comments in separate containers therefore score like one, while an article's paragraphs accumulate.
2. Smooth the four features over the path tree, at full weight within a region and damped between regions, so that
   headings, lists and quotations benefit from the scores of adjacent paragraphs.
3. Combine the features by geometric mean, and boost paths that the markup or headline associates with the article.
4. Select the blocks of every path that scores close enough to the best one.

Paths through elements marked up as menus, adverts, comments or similar boilerplate are excluded.
"""

import math
import re
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ebbline.llm.html_blocks import (
    HEADINGS,
    LAYOUT_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)
from ebbline.llm.tasks import map_texts, text_bytes

# Tags and class/id tokens that identify an article or the main content area around it.
ARTICLE_WORDS = frozenset("article entry post story".split())
MAIN_WORDS = frozenset("content main".split())

_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？؟،।]")
_PARAGRAPH_LENGTH = 80
_REPETITION_EXPONENT = 0.25


@dataclass(frozen=True)
class PathSettings:
    """Settings for tag-path scoring.

    Attributes:
        threshold: Minimum score for a path to count as content, as a fraction of the best path's score.
        leak: Fraction of a feature that propagates across a region boundary during smoothing.
        hint: Score multiplier for paths inside a marked article, applied again for paths in the headline's region.
    """

    threshold: float = 0.45
    leak: float = 0.15
    hint: float = 5.0


def extract_main_text(
    pages: DataFrame,
    settings: PathSettings = PathSettings(),
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``text_col`` with each page's main text, one line per block in document order.

    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort basis,
    with no limit on page length or nesting depth. Rows are processed independently, so no shuffle is needed.
    """
    extract = partial(main_text, settings=settings)
    return pages.withColumn(
        text_col,
        map_texts(pages.sparkSession, text_bytes(html_col), lambda: extract, "string"),
    )


def main_text(html: bytes, settings: PathSettings = PathSettings()) -> str:
    """Extract the main text from a single UTF-8 encoded page."""
    page = parse_page(html.decode("utf-8-sig", errors="replace"))
    headline = _find_headline(page)
    paths, path_indices = _tag_paths(page, headline)
    for block in page.blocks:
        paths[path_indices[block.element]].add(block)

    features = _smooth(
        paths, np.array([path.features() for path in paths]), settings.leak
    )
    geometric_means = features.prod(axis=1) ** (1 / features.shape[1])
    scores = geometric_means * [path.prior(settings.hint) for path in paths]
    selected = (scores > 0) & (scores >= settings.threshold * scores.max())

    content = [block for block in page.blocks if selected[path_indices[block.element]]]
    # The headline is often separated from the body text, in its own header or link.
    if (
        headline
        and not selected[path_indices[headline.element]]
        and _is_content_headline(page, headline, content, paths, path_indices)
    ):
        content = [
            block
            for block in page.blocks
            if block is headline or selected[path_indices[block.element]]
        ]
    return "\n".join(block.text for block in content)


@dataclass(slots=True)
class _TagPath:
    """A node in the tag-path tree, with its parent's index, structural flags and aggregated text statistics."""

    parent: int
    furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    near_headline: bool = False
    opens_region: bool = False
    elements: int = 0
    boxes: int = 0
    regions: int = 1
    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0

    def prior(self, hint: float) -> float:
        """Return the structural prior. Repeated containers outside an article are penalized as a likely listing."""
        hint_count = (
            self.in_article + self.near_headline + (self.in_main or self.in_article) / 2
        )
        repetition_penalty = (
            1 if self.in_article else self.regions**_REPETITION_EXPONENT
        )
        return hint**hint_count / repetition_penalty if self.is_prose() else 0.0

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.length += len(block.text) - block.linked
        self.linked += block.linked
        self.punctuation += len(_PUNCTUATION.findall(block.text))

    def is_prose(self) -> bool:
        return not self.furniture and 2 * self.length > self.linked

    def features(self) -> tuple[float, float, float, float]:
        if not self.is_prose():
            return 0.0, 0.0, 0.0, 0.0
        punct_count = self.punctuation + 1
        return (
            self.length / self.boxes,
            self.length / self.blocks,
            punct_count / self.boxes,
            punct_count / self.blocks,
        )


def _find_headline(page: Page) -> Block | None:
    """Return the longest heading that matches over a third of the page title, falling back to the longest ``h1``."""
    headings = [
        block for block in page.blocks if page.elements[block.element].tag in HEADINGS
    ]
    title_matches = [
        block
        for block in headings
        if 3 * len(block.text) > len(page.title) and block.text in page.title
    ]
    h1_headings = [
        block for block in headings if page.elements[block.element].tag == "h1"
    ]
    return max(
        title_matches or h1_headings, key=lambda block: len(block.text), default=None
    )


def _subtree_sums(page: Page, block_values: list[float]) -> list[float]:
    """Sum the per-block values over each element's subtree."""
    sums = [0] * len(page.elements)
    for block, value in zip(page.blocks, block_values):
        sums[block.element] += value
    return _propagate_to_ancestors(page, sums)


def _propagate_to_ancestors(page: Page, sums: list[float]) -> list[float]:
    for index in range(len(sums) - 1, 0, -1):
        sums[page.elements[index].parent] += sums[index]
    return sums


def _detect_boilerplate(page: Page, contains_headline: list[float]) -> list[bool]:
    """Flag the elements that belong to boilerplate or a link list.

    A form or named container that holds the headline and most of the text is treated as a wrapper, regardless of its
    name. If no article content remains, ambiguous wrappers are unflagged too, provided that this recovers some.
    """
    text_lengths = _subtree_sums(
        page, [len(block.text) - block.linked for block in page.blocks]
    )
    link_lengths = _subtree_sums(page, [block.linked for block in page.blocks])
    text_ratios = [length / max(1, text_lengths[0]) for length in text_lengths]
    flags = []
    for element, ratio, has_headline, length, link_length in zip(
        page.elements, text_ratios, contains_headline, text_lengths, link_lengths
    ):
        is_wrapper = _is_container(element) and (
            ratio > 0.5 if has_headline else ratio == 1 and element.tag == "form"
        )
        is_link_list = element.tag in ("ol", "ul") and link_length > 2 * length
        flags.append(is_link_list or (element.furniture and not is_wrapper))
    strict_mask = _propagate_to_descendants(page, flags)
    if _has_article_content(page, strict_mask, least_paragraphs=1):
        return strict_mask
    ambiguous = _find_ambiguous_wrappers(page, flags, text_ratios, contains_headline)
    relaxed_mask = _propagate_to_descendants(
        page, [flag and not is_wrapper for flag, is_wrapper in zip(flags, ambiguous)]
    )
    return (
        relaxed_mask
        if _has_article_content(page, relaxed_mask, least_paragraphs=2)
        else strict_mask
    )


def _find_ambiguous_wrappers(
    page: Page,
    flags: list[bool],
    text_ratios: list[float],
    contains_headline: list[float],
) -> list[bool]:
    """Whatever holds the headline's article, as a menu left open does, and boxes around most text and other marks."""
    flag_counts = _propagate_to_ancestors(page, list(flags))
    is_lead_article = [
        has_headline and _is_article(element)
        for element, has_headline in zip(page.elements, contains_headline)
    ]
    return [
        bool(lead_count) or (_is_container(element) and ratio > 0.5 and flag_count > 1)
        for element, ratio, flag_count, lead_count in zip(
            page.elements,
            text_ratios,
            flag_counts,
            _propagate_to_ancestors(page, is_lead_article),
        )
    ]


def _propagate_to_descendants(page: Page, flags: list[bool]) -> list[bool]:
    """Propagate flags to descendants. If a page has exactly one ``main`` element, it does not inherit flags."""
    main_indices = [
        i for i, element in enumerate(page.elements) if element.tag == "main"
    ]
    propagated = [False]
    for index, element in enumerate(page.elements[1:], 1):
        propagated.append(
            flags[index] or (propagated[element.parent] and main_indices != [index])
        )
    return propagated


def _has_article_content(
    page: Page, is_boilerplate: list[bool], least_paragraphs: int
) -> bool:
    if any(
        element.tag in ("article", "main") and not excluded
        for element, excluded in zip(page.elements, is_boilerplate)
    ):
        return True
    return (
        sum(
            _is_paragraph(block)
            for block in page.blocks
            if not is_boilerplate[block.element]
        )
        >= least_paragraphs
    )


def _is_container(element: Element) -> bool:
    return (
        element.tag in ("article", "div", "form", "main", "section")
        or "-" in element.tag
    )


def _is_article(element: Element) -> bool:
    return not ARTICLE_WORDS.isdisjoint([element.tag, *element.words])


def _tag_paths(page: Page, headline: Block | None) -> tuple[list[_TagPath], list[int]]:
    """Return the distinct tag paths, parents first, and each element's path index.

    A path segment is a tag plus its class/id tokens. Articles and anonymous multi-block containers are also keyed
    by position, since nothing else distinguishes adjacent text columns.
    """
    block_counts = _subtree_sums(page, [1] * len(page.blocks))
    contains_headline = _subtree_sums(
        page, [block is headline for block in page.blocks]
    )
    is_boilerplate = _detect_boilerplate(page, contains_headline)
    is_body_text = [
        b is not headline and not is_boilerplate[b.element] and _is_paragraph(b)
        for b in page.blocks
    ]
    paragraph_counts = _subtree_sums(page, is_body_text)
    headline_region = max(
        (
            i
            for i, has_headline in enumerate(contains_headline)
            if has_headline and paragraph_counts[i]
        ),
        default=None,
    )

    paths = [_TagPath(0, boxes=1)]
    path_indices = [0]
    index_by_key = {}
    for index, element in enumerate(page.elements[1:], 1):
        parent = paths[path_indices[element.parent]]
        names = {element.tag, *element.words}
        is_multi_block = block_counts[index] > 1
        is_anonymous_container = (
            is_multi_block and not element.words and element.tag in ("div", "td")
        )
        key_by_position = not parent.in_article and (
            element.tag == "article"
            or is_anonymous_container
            or index == headline_region
        )
        path_key = (
            path_indices[element.parent],
            element.tag,
            element.words,
            is_boilerplate[index],
            key_by_position and index,
        )
        if path_key not in index_by_key:
            index_by_key[path_key] = len(paths)
            in_article = parent.in_article or _is_article(element)
            in_main = parent.in_main or not MAIN_WORDS.isdisjoint(names)
            paths.append(
                _TagPath(
                    path_key[0],
                    is_boilerplate[index],
                    in_article,
                    in_main,
                    parent.near_headline,
                )
            )
        path = paths[index_by_key[path_key]]
        path_indices.append(index_by_key[path_key])
        path.elements += 1
        path.boxes += is_multi_block
        path.near_headline |= index == headline_region or (
            path.in_article and bool(contains_headline[index])
        )
        if element.tag in LAYOUT_TAGS and not parent.in_article:
            # Repeated single-block containers are effectively paragraphs, so they do not start a region.
            is_unique_container = (
                bool(element.words or element.tag in ("article", "main"))
                and path.elements == 1
            )
            path.opens_region = is_multi_block or is_unique_container
    for path in paths:
        path.boxes = path.boxes or paths[path.parent].boxes
        path.regions = (
            path.elements if path.opens_region else paths[path.parent].regions
        )
    return paths, path_indices


def _is_paragraph(block: Block) -> bool:
    unlinked_length = len(block.text) - block.linked
    return unlinked_length >= _PARAGRAPH_LENGTH or (
        unlinked_length > block.linked and bool(_PUNCTUATION.match(block.text[-1]))
    )


def _smooth(paths: list[_TagPath], features: np.ndarray, damping: float) -> np.ndarray:
    """For each path, sum the features of all paths, scaled by ``damping`` for every region boundary crossed.

    Runs in linear time using one bottom-up and one top-down pass.
    """
    edge_weights = [damping if path.opens_region else 1.0 for path in paths]
    for index in range(len(paths) - 1, 0, -1):
        features[paths[index].parent] += edge_weights[index] * features[index]
    for index in range(1, len(paths)):
        outside_subtree = (
            features[paths[index].parent] - edge_weights[index] * features[index]
        )
        features[index] += edge_weights[index] * outside_subtree
    return features


def _is_content_headline(
    page: Page,
    headline: Block,
    content: list[Block],
    paths: list[_TagPath],
    path_indices: list[int],
) -> bool:
    """Return whether the headline is in an article, or precedes the content and is not the header's site name."""
    path = paths[path_indices[headline.element]]
    precedes_content = headline.element < max(
        (block.element for block in content), default=-math.inf
    )
    matches_title = page.title.startswith(headline.text) and not headline.linked
    return path.in_article or (
        precedes_content and (not path.furniture or path.in_main or matches_title)
    )
