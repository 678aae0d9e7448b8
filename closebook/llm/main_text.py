"""Extracts the article from a web page using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio and boilerplate a low one. Per-line ratios are smoothed
with a Gaussian kernel, so that a short line among long ones counts as content. A per-page
threshold, found by clustering, then identifies the content regions.

Ratios alone cannot distinguish a long comment from a paragraph, or find the end of a short final
paragraph. Text in links and in elements marked up as menus, adverts or comments is therefore
excluded from the ratios, and the regions are aligned to the element that contains most of them.
"""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.llm.documents import sanitize_text
from closebook.llm.html_lines import HEADING_TAGS, LAYOUT_TAGS, Block, Page, parse_page
from closebook.llm.tasks import make_text_udf

_EXTRACTED_SCHEMA = pa.schema(
    {"text": pa.string(), "n_lines": pa.int64(), "n_kept_lines": pa.int64()}
)
# Weight of text outside the content regions when scoring its container.
_SPARSE_FACTOR = 0.25
# Score multiplier for a container that also holds the page title.
_TITLE_FACTOR = 5
# Headings that introduce non-article sections, in English, German, Spanish and French.
_TRAILING_SECTION_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? )?comments?|responses|replies|leave a (?:comment|reply)"
    r"|related(?: articles| links| posts| stories)?|kommentare?|comentarios?|commentaires?)[\W\d]*",
    re.IGNORECASE,
)
_LIST_TAGS = frozenset(("dl", "ol", "ul"))


@dataclass(frozen=True)
class ExtractionConfig:
    """Line weighting parameters for article extraction.

    `sigma` is the standard deviation of the Gaussian kernel, in lines. A container or list inside
    the article is treated as a menu if its link density exceeds `max_link_share`. If the page marks
    up an article or main section, all text outside it is weighted by `outside_weight`.
    """

    sigma: float = 1.0
    max_link_share: float = 0.6
    outside_weight: float = 0.2

    def __post_init__(self) -> None:
        if self.sigma <= 0 or not (
            0 < self.max_link_share <= 1 and 0 < self.outside_weight <= 1
        ):
            raise ValueError(
                "sigma must be positive, and the other two above 0 and at most 1"
            )


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return `page_id`, `url`, the article `text`, `n_lines` and `n_kept_lines` for each page.

    Character references are decoded, all whitespace is collapsed to single spaces, and blocks are
    joined with a space in document order. The content threshold is inclusive, and if two containers
    have the same score the first is chosen.

    Null or empty `html` and boilerplate-only pages return "". Malformed markup is parsed on a
    best-effort basis. There is no limit on page length or nesting depth. Duplicate rows and rows
    with a null id or URL are processed normally, extra columns are dropped, and empty input returns
    no rows. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> list:
        rows = []
        for html in batch.to_pylist():
            page = parse_page(html)
            article_lines = extract_article_lines(page, config)
            rows.append((" ".join(article_lines), len(page.lines), len(article_lines)))
        return list(zip(*rows, strict=True))

    extracted = make_text_udf(extract_batch, _EXTRACTED_SCHEMA)(
        sanitize_text("html")
    ).alias("extracted")
    return pages.select("page_id", "url", extracted).select(
        "page_id", "url", "extracted.*"
    )


def extract_article_lines(
    page: Page, config: ExtractionConfig = ExtractionConfig()
) -> list[str]:
    """Return the text of each line in the page's article."""
    if not page.lines:
        return []
    line_stats = [
        (len(text), links, tags, block.in_content)
        for text, links, tags, block in page.lines
    ]
    chars, link_chars, tags, in_content = np.array(line_stats).T
    is_candidate = ~_block_line_mask(
        page, _find_boilerplate_blocks(page, chars - link_chars)
    ) & ~_trailing_section_mask(page)
    is_candidate &= ~_block_line_mask(page, _find_comment_blocks(page, is_candidate))
    weights = (chars - link_chars) * is_candidate.astype(float)
    if weights @ in_content:
        weights[in_content == 0] *= config.outside_weight
    if not weights.any():
        return []

    ratios = weights / tags
    smoothed = gaussian_smooth(ratios, config.sigma)
    threshold = content_threshold(smoothed[weights > 0])
    in_region = (smoothed >= threshold) & (weights > 0)

    line_scores = np.where(in_region, weights, weights * _SPARSE_FACTOR)
    start, end = _article_range(page, line_scores, in_region & (ratios >= threshold))
    menus = _find_menus(
        page, start, end, link_chars - config.max_link_share * chars, weights
    )
    article_indices = (
        np.flatnonzero((is_candidate & ~_block_line_mask(page, menus))[start:end])
        + start
    )
    return [page.lines[index].text for index in article_indices]


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth `values` with a Gaussian kernel truncated at three `sigma`."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smoothed = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return smoothed[radius:-radius]


def content_threshold(values: np.ndarray) -> float:
    """Return the midpoint of the optimal 2-means centroids, with one centroid fixed at zero.

    If the lower centroid were unconstrained, a page with no boilerplate would lose half its lines.
    """
    totals = np.cumsum(np.sort(values)[::-1])
    sizes = np.arange(1, len(values) + 1)
    best_split = np.argmax(totals**2 / sizes)
    return totals[best_split] / sizes[best_split] / 2


def _find_boilerplate_blocks(page: Page, non_link_chars: np.ndarray) -> list[Block]:
    """Return the blocks flagged as boilerplate, except those that wrap the page or its article.

    An ambiguous block wraps the article if, after excluding other boilerplate, it contains every
    title and most of the remaining text. The length of adjacent comments therefore has no effect.
    """
    is_title = _tag_line_mask(page, "h1")
    char_sums = _prefix_sums(non_link_chars)
    title_sums = _prefix_sums(is_title)

    def wraps_page(block: Block) -> bool:
        min_fraction = (
            0.5 if _block_sum(title_sums, block) else 0.9 if block.tag == "form" else 1
        )
        return _block_sum(char_sums, block) > char_sums[-1] * min_fraction

    flagged = [
        block for block in page.blocks if block.is_furniture and not wraps_page(block)
    ]
    unambiguous = [
        block
        for block in flagged
        if not (block.is_doubtful and _block_sum(title_sums, block))
    ]
    if len(unambiguous) == len(flagged):
        return flagged
    is_remaining = ~_block_line_mask(page, unambiguous)
    prose_sums = _prefix_sums(non_link_chars * (is_remaining & ~is_title))
    remaining_title_sums = _prefix_sums(is_remaining & is_title)

    def wraps_article(block: Block) -> bool:
        return (
            _block_sum(remaining_title_sums, block) == remaining_title_sums[-1]
            and _block_sum(prose_sums, block) > prose_sums[-1] / 2
        )

    return [block for block in flagged if not wraps_article(block)]


def _find_comment_blocks(page: Page, is_candidate: np.ndarray) -> list[Block]:
    """Find comments marked up as nested articles after the outer article's title and text."""
    articles = [block for block in page.blocks if block.tag == "article"]
    if len(articles) < 2:
        return []
    tag_sums = [
        _prefix_sums(is_candidate & _tag_line_mask(page, tag)) for tag in ("h1", "p")
    ]
    comments, outer = [], articles[0]
    for block in articles[1:]:
        if block.first < outer.end and all(
            sums[block.first] > sums[outer.first] for sums in tag_sums
        ):
            comments.append(block)
        else:
            outer = block
    return comments


def _trailing_section_mask(page: Page) -> np.ndarray:
    """Return a mask of the lines under a non-article heading such as "3 comments"."""
    mask = np.zeros(len(page.lines), bool)
    end = 0
    level = ""
    for index, (text, _, _, block) in enumerate(page.lines):
        if block.tag in HEADING_TAGS and (index >= end or block.tag <= level):
            is_trailing_heading = (
                block.tag != "h1" and _TRAILING_SECTION_HEADING.fullmatch(text)
            )
            end = block.parent.end if is_trailing_heading else 0
            level = block.tag
        mask[index] = index < end
    return mask


def _article_range(
    page: Page, line_scores: np.ndarray, is_dense: np.ndarray
) -> tuple[int, int]:
    """Return the line range of the highest-scoring container and any that continue it."""
    containers = _find_containers(page)
    line_containers = [containers[line.block] for line in page.lines]
    title_containers = {
        container
        for container, line in zip(line_containers, page.lines)
        if line.block.tag == "h1"
    }
    body, scores = page.blocks[0], Counter()
    for container, weight in zip(line_containers, line_scores.tolist()):
        scores[container] += weight * (
            _TITLE_FACTOR
            if container in title_containers and container is not body
            else 1
        )
    best = max(scores, key=scores.get)

    ancestor = best
    while ancestor and not ancestor.is_article:
        ancestor = ancestor.parent
    if ancestor:
        return ancestor.first, ancestor.end
    if best is body:
        return _fallback_article_range(
            page, line_containers, is_dense if is_dense.any() else line_scores > 0
        )

    parent = containers[best.parent]
    dense_containers = {
        container
        for container, dense in zip(line_containers, is_dense)
        if dense and container is not body
    }
    selected = {best} | ({parent} & title_containers - {body})
    for candidate in set(line_containers) - {body, best}:
        is_matching_sibling = (
            containers[candidate.parent],
            candidate.tag,
            candidate.classes,
        ) == (parent, best.tag, best.classes)
        is_section = (
            candidate.tag == "section" or page.lines[candidate.first].block.tag == "h2"
        )
        if is_matching_sibling and (
            is_section
            or candidate.classes
            or (candidate in dense_containers and best not in title_containers)
        ):
            selected.add(candidate)
        elif containers[candidate.parent] is best and (
            is_section or candidate in dense_containers
        ):
            selected.add(candidate)
    indices = [
        index
        for index, container in enumerate(line_containers)
        if container in selected
    ]
    follows_title = indices[0] > 0 and page.lines[indices[0] - 1].block.tag == "h1"
    return indices[0] - follows_title, indices[-1] + 1


def _fallback_article_range(
    page: Page, line_containers: list[Block], is_dense: np.ndarray
) -> tuple[int, int]:
    """Return the line range of an article that has no container.

    The range covers the dense lines, adjacent lines with matching markup, and leading headings.
    """
    dense_indices = np.flatnonzero(is_dense).tolist()
    dense_indices = [
        index for index in dense_indices if line_containers[index] is page.blocks[0]
    ] or dense_indices
    markup = [
        (line.block.parent, line.block.tag, line.block.classes) for line in page.lines
    ]
    dense_markup = {
        markup[index]
        for index in dense_indices
        if markup[index][1] not in LAYOUT_TAGS or markup[index][2]
    }
    start = dense_indices[0]
    end = dense_indices[-1] + 1
    while start > 0 and (
        markup[start - 1] in dense_markup or markup[start - 1][1] in HEADING_TAGS
    ):
        start -= 1
    while end < len(markup) and markup[end] in dense_markup:
        end += 1
    return start, end


def _find_containers(page: Page) -> dict[Block, Block]:
    """Map each block to its nearest layout container, skipping single-paragraph wrappers."""
    containers = {page.blocks[0]: page.blocks[0]}
    for block in page.blocks[1:]:
        is_composite = block.has_blocks or block.end - block.first > 1
        is_container = block.is_article or (block.tag in LAYOUT_TAGS and is_composite)
        containers[block] = block if is_container else containers[block.parent]
    return containers


def _find_menus(
    page: Page, start: int, end: int, excess_link_chars: np.ndarray, weights: np.ndarray
) -> list[Block]:
    """Return link-heavy containers and lists, except those holding the article's longest line."""
    excess_sums = _prefix_sums(excess_link_chars)
    longest_line = start + weights[start:end].argmax()
    return [
        block
        for block in page.blocks
        if excess_sums[block.end] > excess_sums[block.first]
        and (
            block.tag in _LIST_TAGS or (block.tag in LAYOUT_TAGS and block.tag != "td")
        )
        and not block.first <= longest_line < block.end
    ]


def _block_line_mask(page: Page, blocks: list[Block]) -> np.ndarray:
    """Return a mask of the lines inside any of `blocks`."""
    deltas = [0] * (len(page.lines) + 1)
    for block in blocks:
        deltas[block.first] += 1
        deltas[block.end] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _tag_line_mask(page: Page, tag: str) -> np.ndarray:
    return np.array([line.block.tag == tag for line in page.lines])


def _block_sum(prefix_sums: list, block: Block) -> float:
    return prefix_sums[block.end] - prefix_sums[block.first]


def _prefix_sums(values: np.ndarray | list) -> list:
    return [0, *np.cumsum(values).tolist()]
