"""Assign each block of a page to a zone, based on the markup and the distribution of prose across the DOM tree.

A zone is a classifier feature, not a label: ``extraction`` combines it with the block's own features and neighbours.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable

from viewmart.llm.html_blocks import LANDMARK_TAGS, Block, Element, Page

_CONTENT_ROLES = ("article", "content")
# Headings that introduce comments and related content, in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|kommentare|commentaires|comentarios"
    r"|related(?: articles| posts| stories)?|more stories|you m(?:ay|ight) also like|share this)[\W\d]*",
    re.I,
)


def _sum_subtrees(
    page: Page, counts: Counter[Element], stop_at: Collection[Element] = ()
) -> Counter[Element]:
    """Roll ``counts`` up into subtree totals, in place. Elements in ``stop_at`` do not contribute to their parent."""
    for element in page.elements[:0:-1]:
        if element in counts and element not in stop_at:
            counts[element.parent] += counts[element]
    return counts


def _count_blocks(
    page: Page, blocks: Iterable[Block], stop_at: Collection[Element] = ()
) -> Counter[Element]:
    return _sum_subtrees(page, Counter(block.element for block in blocks), stop_at)


def _count_tags(page: Page, tag: str) -> Counter[Element]:
    return _sum_subtrees(
        page, Counter(element for element in page.elements if element.tag == tag)
    )


def _measure_prose(page: Page, exclude: Collection[Element] = ()) -> Counter[Element]:
    char_counts = Counter()
    for block in page.blocks:
        if block.element not in exclude:
            char_counts[block.element] += block.plain_chars
    return _sum_subtrees(page, char_counts)


def _with_descendants(page: Page, elements: Iterable[Element]) -> set[Element]:
    selected = set(elements)
    for element in page.elements if selected else ():
        if element.parent in selected:
            selected.add(element)
    return selected


def _find_article_headers(page: Page) -> set[Element]:
    """Return article and section headers, excluding site-level headers."""
    content = _with_descendants(
        page, (e for e in page.elements if e.role in _CONTENT_ROLES)
    )
    nav_counts = _count_tags(page, "nav")
    headers = (e for e in page.elements if e.role == "header")
    return {
        e
        for e in headers
        if e.parent.tag in ("article", "section")
        or (e in content and not nav_counts[e])
    }


def _find_misclassified_wrappers(
    page: Page, flagged: set[Element], h1_counts: Counter[Element]
) -> set[Element]:
    """If dropping the ``flagged`` elements would leave no article, return the likeliest article and its ancestors."""
    excluded = _with_descendants(page, flagged)
    content = [block.element for block in page.blocks if block.is_prose] + [
        e for e in page.elements if e.tag == "article"
    ]
    if not excluded.issuperset(content):
        return set()
    landmarks = _with_descendants(page, (e for e in flagged if e.tag in LANDMARK_TAGS))
    heading_counts = _count_blocks(
        page, (block for block in page.blocks if block.is_heading and not block.is_link)
    )
    paragraph_counts = _count_blocks(
        page, (block for block in page.blocks if block.is_prose), flagged
    )
    candidates = [
        e
        for e in page.elements
        if (e.tag == "article" or e.role == "mixed") and e not in landmarks
    ]
    candidates = [
        e
        for e in candidates
        if heading_counts[e] and paragraph_counts[e] >= (1 if h1_counts[e] else 2)
    ]
    wrappers = set()
    element = max(
        candidates, key=lambda e: (h1_counts[e] > 0, paragraph_counts[e]), default=None
    )
    while element:
        wrappers.add(element)
        element = element.parent
    return wrappers


def _find_boilerplate(
    page: Page, article_headers: set[Element], h1_counts: Counter[Element]
) -> set[Element]:
    """Return elements marked up as boilerplate, except wrappers merely named after nested or adjacent boilerplate."""
    root = page.elements[0]
    prose_chars = _measure_prose(page)
    main_counts = _count_tags(page, "main")
    flagged = {
        e for e in page.elements if e.role in ("furniture", "header", "mixed")
    } - article_headers
    flagged = {
        e
        for e in flagged
        if not main_counts[e]
        and not (h1_counts[e] and 2 * prose_chars[e] > prose_chars[root])
    }
    return _with_descendants(
        page, flagged - _find_misclassified_wrappers(page, flagged, h1_counts)
    )


def _find_comment_threads(page: Page, boilerplate: set[Element]) -> set[Element]:
    """Detect comment threads that the markup does not identify: similar sibling elements after the article, each
    starting with a label such as a name or date, with no prose following them in their container.
    """
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    first_index: dict[Element, int] = {}
    for index, (_, element, _) in enumerate(blocks):
        while element and element not in first_index:
            first_index[element], element = index, element.parent
    block_counts = _count_blocks(page, blocks)
    paragraph_counts = _count_blocks(
        page, (block for block in blocks if block.is_prose)
    )
    article_start = next(
        (index for index, block in enumerate(blocks) if block.is_prose), len(blocks)
    )

    sibling_groups = defaultdict(list)
    for element, index in first_index.items():
        if (
            element.tag in ("div", "li")
            and block_counts[element] > 1
            and index > article_start
            and blocks[index].is_label
        ):
            sibling_groups[element.parent, element.tag, element.names].append(element)
    comments = set()
    last_paragraph = {
        b.element.parent: index for index, b in enumerate(blocks) if b.is_prose
    }
    for (parent, tag, _), siblings in sibling_groups.items():
        n_paragraphs, end = (
            sum(paragraph_counts[e] for e in siblings),
            first_index[siblings[-1]] + block_counts[siblings[-1]],
        )
        # A list next to the article's paragraphs belongs to the article, as does a group followed by more of them.
        in_article = siblings[0].role in _CONTENT_ROLES or last_paragraph.get(
            parent.parent, -1
        ) >= (0 if tag == "li" else end)
        trailing_blocks = (
            blocks[index]
            for index in range(end, first_index[parent] + block_counts[parent])
        )
        if (
            len(siblings) > 1
            and n_paragraphs
            and not in_article
            and not any(block.is_prose for block in trailing_blocks)
        ):
            comments.update(
                [parent] if n_paragraphs == paragraph_counts[parent] else siblings
            )
    return _with_descendants(page, comments)


def _find_marked_region(
    page: Page, boilerplate: set[Element], h1_counts: Counter[Element]
) -> list[Element]:
    """Return the element marked up as the article, if any, plus any continuation elements with the same markup."""
    root = page.elements[0]
    prose_chars = _measure_prose(page, boilerplate)
    marked = [
        e
        for e in page.elements
        if (e.role in _CONTENT_ROLES or e.tag == "article") and prose_chars[e] > 0
    ]

    def rank(e: Element) -> tuple:
        is_article = e.tag == "article"
        has_h1 = h1_counts[e] > 0
        return (
            is_article and has_h1,
            is_article and 2 * prose_chars[e] > prose_chars[root],
            has_h1,
            is_article,
            prose_chars[e],
        )

    candidates = [
        e
        for e in marked
        if 4 * prose_chars[e] >= prose_chars[root]
        or (e.tag == "article" and h1_counts[e])
    ]
    best = max(candidates, key=rank, default=None)
    if best is None or best.tag == "article":
        return [best] if best else []
    return [e for e in marked if (e.tag, e.names) == (best.tag, best.names)]


def _find_densest_container(
    page: Page, boilerplate: set[Element], h1_counts: Counter[Element]
) -> Element:
    """Return the container with the most prose in its direct children. Prose one level deeper gets half weight, and
    containers with a headline get a score boost."""
    scores = Counter()
    for block in page.blocks:
        if block.element not in boilerplate:
            container = block.element.parent or block.element
            scores[container] += block.plain_chars
            scores[container.parent] += block.plain_chars / 2
    return max(
        page.elements,
        key=lambda element: scores[element] * (1.8 if h1_counts[element] else 1),
    )


def _find_comment_blocks(blocks: list[Block], article_indices: list[int]) -> set[int]:
    """Return article block indices from a heading like "3 comments" up to the next heading of equal or higher level."""
    comment_indices, heading_tag = set(), ""
    for index in article_indices[1:]:
        block = blocks[index]
        if block.is_heading and (not heading_tag or block.element.tag <= heading_tag):
            heading_tag = (
                block.element.tag
                if _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
                else ""
            )
        if heading_tag:
            comment_indices.add(index)
    return comment_indices


def _find_headline(
    blocks: list[Block],
    article_indices: list[int],
    boilerplate: set[Element],
    region_elements: set[Element],
) -> int:
    """Return the index of the last ``h1`` preceded by at most a quarter of the article, or -1. A linked ``h1`` outside
    the article region is treated as the site logo and ignored."""
    limit, char_budget = (
        len(blocks),
        sum(blocks[index].plain_chars for index in article_indices) / 4,
    )
    for limit in article_indices:
        char_budget -= blocks[limit].plain_chars
        if char_budget < 0:
            break
    candidates = [
        (i, b)
        for i, b in enumerate(blocks[: limit + 1])
        if b.element.tag == "h1" and b.element not in boilerplate
    ]
    return max(
        (
            index
            for index, block in candidates
            if block.element in region_elements or not block.is_link
        ),
        default=-1,
    )


def assign_zones(page: Page) -> list[str]:
    """Return the zone of each block. Boilerplate is ``furniture``; other blocks are ``inside`` or ``outside`` the region
    marked up as the article. Without such markup they are ``dense`` (in the container with the most prose),
    ``enclosed`` (between its paragraphs) or ``sparse`` (elsewhere). Link-heavy blocks in the region are ``links``.
    """
    blocks = page.blocks
    headers = _find_article_headers(page)
    h1_counts = _count_blocks(
        page, (block for block in blocks if block.element.tag == "h1")
    )
    boilerplate = _find_boilerplate(page, headers, h1_counts)
    boilerplate |= _find_comment_threads(page, boilerplate)
    h1_counts = _count_blocks(
        page,
        (b for b in blocks if b.element.tag == "h1" and b.element not in boilerplate),
    )

    marked = _find_marked_region(page, boilerplate, h1_counts)
    region = marked or [_find_densest_container(page, boilerplate, h1_counts)]
    region_elements = _with_descendants(page, region)
    header_elements = _with_descendants(page, headers)
    # Treat articles nested inside the main article as reader comments.
    nested_articles = (
        e
        for e in region_elements.difference(region)
        if e.tag == "article" and not h1_counts[e]
    )
    boilerplate |= _with_descendants(page, nested_articles)

    article_indices = [
        index
        for index, (_, element, _) in enumerate(blocks)
        if element in region_elements and element not in boilerplate
    ]
    comment_indices = _find_comment_blocks(blocks, article_indices)
    headline_index = _find_headline(
        blocks, article_indices, boilerplate, region_elements
    )
    prose_indices = [
        index
        for index in article_indices
        if blocks[index].is_prose and index not in comment_indices
    ]
    prose_range = range(prose_indices[0], prose_indices[-1]) if prose_indices else ()

    def get_zone(index: int, block: Block) -> str:
        element = block.element
        if index == headline_index:
            return "inside"
        is_byline = element in header_elements and not (
            block.is_heading or block.is_prose
        )
        if element in boilerplate or index in comment_indices or is_byline:
            return "furniture"
        if element not in region_elements:
            return "outside" if marked else "sparse"
        if index < headline_index and region[0].tag != "article":
            return "sparse"
        if block.is_link or (not marked and block.is_label and block.link_share > 0.4):
            return "links"
        return (
            "inside"
            if marked
            else (
                "enclosed" if index in prose_range and element.tag != "div" else "dense"
            )
        )

    return [get_zone(index, block) for index, block in enumerate(blocks)]
