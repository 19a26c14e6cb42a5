"""Extract the main text of web pages by scoring their DOM trees.

Elements marked up as menus, adverts, comments or similar boilerplate are removed. Each remaining
paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weights. An element's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that appear to belong to the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.frames import clean_text_col, with_computed_columns
from blotter.llm.page_tree import HEADINGS, PARAGRAPHS, Element, parse_page

# Tags, roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs consent
    cookie cookies copyright disclaimer footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo rail share sharing side sidebar
    signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
# Keywords that indicate comments or related content, which may also be marked up as articles.
DISCUSSION_WORDS = frozenset(
    "comment comments discussion disqus recommended related replies reply respond responses".split()
)
# Tags, roles and keywords that indicate the main article.
ARTICLE_MARKERS = frozenset("article main".split())
POST_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = ARTICLE_MARKERS | POST_WORDS | set("body content text".split())
ARTICLE_BONUS = 25
# Fraction of a paragraph's score added to each ancestor, innermost first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score threshold for siblings: a fraction of the best container's score, and an absolute minimum.
SIBLING_SHARE, FEWEST_SIBLING_POINTS = 0.2, 10
MOST_PROSE_LINK_DENSITY = 0.25
FEWEST_MENU_LINK_DENSITY = 0.8
_PROSE_TAGS = PARAGRAPHS | {"blockquote", "dl", "figure", "ol", "table", "ul"}
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's state or a post's topics rather than its purpose.
_STATE_CLASS = re.compile(
    r"(has|no|with|without)[-_].+|.+[-_](closed|disabled|enabled|open)"
)
_TOPIC_CLASS = re.compile(r"(category|tag)-.+")
_DISCUSSION_TITLE = re.compile(r"(\d+ )?(comments|replies)( \(\d+\))?:?", re.IGNORECASE)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add `text` (the article's blocks in document order, one per line) and its length `n_chars`.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    A line break ends a block. Null, empty or boilerplate-only HTML produces an empty string.
    Pages are parsed in full regardless of length or depth, and ties go to the first container.
    All rows, including duplicates, and all other columns are preserved. Existing `text` and
    `n_chars` columns are overwritten. Empty input returns an empty DataFrame.
    """
    return with_computed_columns(
        pages, clean_text_col(html), _extract_batch, "text string, n_chars bigint"
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, raw_blocks = parse_page(html)
    blocks = list(
        _iter_text_blocks(raw_blocks, _find_boilerplate(elements, raw_blocks))
    )
    if not blocks:
        return ""
    article_elements = _select_article_elements(elements, blocks)
    return "\n".join(
        block.text for block in blocks if block.element in article_elements
    )


class _Block(NamedTuple):
    element: Element
    text: str
    linked_chars: int


def _extract_batch(pages: pa.Array) -> tuple[list[str], list[int]]:
    texts = [extract_page_text(html) for html in pages.to_pylist()]
    return texts, [len(text) for text in texts]


def _find_boilerplate(elements: list[Element], blocks: list[list]) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    A form, or an element with a name like `sidebar-left`, may wrap the whole page. It is retained
    if it contains most of the text and an article marker. Headings in an article's own header are
    also retained.
    """
    titles = _extract_titles(elements, blocks)
    keywords = {
        element: _words(element, titles.get(element, "")) for element in elements
    }
    char_counts = _sum_by_subtree(
        elements,
        ((element, len(run.strip())) for runs in blocks for element, run in runs),
    )
    article_counts = _sum_by_subtree(
        elements, ((element, 1) for element in elements if _is_article(element))
    )
    h1_counts = _sum_by_subtree(
        elements, ((element, 1) for element in elements if element.tag == "h1")
    )
    paragraph_counts = _sum_by_subtree(
        elements, ((element, 1) for element in elements if element.tag == "p")
    )
    content_counts = _sum_by_subtree(
        elements,
        ((element, 1) for element in elements if _is_content(keywords[element])),
    )

    def wraps_article(element: Element) -> bool:
        if 2 * char_counts[element] <= char_counts[elements[0]]:
            return False
        if article_counts[element] or h1_counts[element]:
            return True
        if element.tag == "form":
            return (
                char_counts[element] == char_counts[elements[0]]
                and paragraph_counts[element] > 1
            )
        has_all_content = (
            0
            < content_counts[element]
            == content_counts[elements[0]] + article_counts[elements[0]]
        )
        return has_all_content and bool(keywords[element] & ARTICLE_WORDS)

    discussions = (
        section
        for section, title in titles.items()
        if _DISCUSSION_TITLE.fullmatch(title)
    )
    boilerplate = {
        section
        for section in discussions
        if not (_is_article(section) or section.tag in HEADINGS)
    }
    in_article = set()
    in_article_header = set()
    in_heading = set()
    for element in elements[1:]:
        parent, words = element.parent, keywords[element]
        if parent in in_article or _is_article(element) or _is_post(words):
            in_article.add(element)
        if parent in in_heading or element.tag in HEADINGS or element.tag == "th":
            in_heading.add(element)
        if parent in boilerplate or words & DISCUSSION_WORDS and not h1_counts[element]:
            boilerplate.add(element)
        elif (
            parent in in_article_header
            or parent in in_article
            and "header" in {element.tag, *words}
        ):
            in_article_header.add(element)
        elif element.tag in BOILERPLATE_TAGS or element.role in BOILERPLATE_ROLES:
            boilerplate.add(element)
        elif (element.tag == "form" or words & BOILERPLATE_WORDS) and not wraps_article(
            element
        ):
            boilerplate.add(element)
    return boilerplate | (in_article_header - in_heading)


def _extract_titles(elements: list[Element], blocks: list[list]) -> dict[Element, str]:
    """Map each heading, and each element that starts with one, to the heading's first line."""
    titles = {
        runs[0][0].block: "".join(run for _, run in runs).strip()
        for runs in reversed(blocks)
        if runs[0][0].block.tag in HEADINGS
    }
    first_children = (
        child for parent, child in pairwise(elements[1:]) if child.parent is parent
    )
    return titles | {
        child.parent: titles[child] for child in first_children if child in titles
    }


def _iter_text_blocks(
    blocks: list[list], boilerplate: set[Element]
) -> Iterator[_Block]:
    for runs in blocks:
        runs = [(element, run) for element, run in runs if element not in boilerplate]
        if text := " ".join("".join(run for _, run in runs).split()):
            linked_chars = sum(
                len(" ".join(run.split())) for element, run in runs if element.in_link
            )
            yield _Block(runs[0][0].block, text, linked_chars)


def _select_article_elements(
    elements: list[Element], blocks: list[_Block]
) -> set[Element]:
    """Select the best container, qualifying siblings and their descendants, excluding link lists."""
    char_counts = _sum_by_subtree(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    linked_char_counts = _sum_by_subtree(
        elements, ((block.element, block.linked_chars) for block in blocks)
    )
    line_counts = _sum_by_subtree(elements, ((block.element, 1) for block in blocks))
    prose_blocks = (
        b for b in blocks if b.linked_chars < FEWEST_MENU_LINK_DENSITY * len(b.text)
    )
    prose_counts = _sum_by_subtree(
        elements, ((block.element, 1) for block in prose_blocks)
    )
    heading_counts = _sum_by_subtree(
        elements, ((b.element, 1) for b in blocks if b.element.tag in HEADINGS)
    )
    link_density = {
        element: linked_char_counts[element] / size
        for element, size in char_counts.items()
    }
    scores = Counter()
    for block in blocks:
        block_score = (
            1 + sum(map(block.text.count, ",，、،")) + min(len(block.text) / 100, 3)
        )
        for ancestor, weight in zip(_iter_containers(block.element), ANCESTOR_WEIGHTS):
            scores[ancestor] += block_score * weight * (1 - link_density[ancestor])

    def score_candidate(element: Element) -> float:
        num_markers = _is_article(element) + bool(_words(element) & ARTICLE_WORDS)
        return scores[element] + ARTICLE_BONUS * num_markers * (
            1 - link_density[element]
        )

    best = max(
        (element for element in elements if element in scores), key=score_candidate
    )
    sibling_threshold = max(FEWEST_SIBLING_POINTS, SIBLING_SHARE * scores[best])
    # Expand the selection to the enclosing article, or to wrappers that contain no other text.
    best = next(
        (ancestor for ancestor in _iter_containers(best) if ancestor.tag == "article"),
        best,
    )
    while (
        best.parent
        and char_counts[best.parent] == char_counts[best]
        and not _is_article(best)
    ):
        best = best.parent
    in_post = best.parent is not None and _is_post(_words(best.parent))
    preceding_elements = set(elements[: elements.index(best)])

    def should_include_sibling(sibling: Element) -> bool:
        if (
            sibling.parent is not best.parent
            or link_density[sibling] > MOST_PROSE_LINK_DENSITY
        ):
            return False
        if (
            in_post
            and sibling in preceding_elements
            and heading_counts[sibling] == line_counts[sibling]
        ):
            return True
        same_markup = (sibling.tag, sibling.labels) == (best.tag, best.labels)
        same_markup &= sibling.anchor == best.anchor
        if _is_article(best):
            return (
                sibling.tag == "h1"
                or same_markup
                and scores[sibling] >= sibling_threshold
            )
        same_series = same_markup and (sibling.labels or sibling.tag == "section")
        return (
            same_series
            or sibling.tag in _PROSE_TAGS
            or scores[sibling] >= sibling_threshold
        )

    selected = set()
    for element in filter(char_counts.__contains__, elements):
        is_menu = line_counts[element] > 1 and not prose_counts[element]
        if not is_menu and (
            element is best
            or element.parent in selected
            or should_include_sibling(element)
        ):
            selected.add(element)
    return selected


def _iter_containers(element: Element) -> Iterator[Element]:
    """Yield the element (unless it is a paragraph) and its block ancestors, innermost first."""
    if element.tag not in PARAGRAPHS:
        yield element
    while element.parent:
        element = element.parent.block
        yield element


def _sum_by_subtree(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> Counter:
    """Sum the values in each element's subtree, including the element itself."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _is_article(element: Element) -> bool:
    return element.tag in ARTICLE_MARKERS or element.role in ARTICLE_MARKERS


def _is_content(words: set[str]) -> bool:
    return bool(words & ARTICLE_WORDS) and not words & (
        BOILERPLATE_WORDS | DISCUSSION_WORDS
    )


def _is_post(words: set[str]) -> bool:
    return bool(words & POST_WORDS) and _is_content(words)


def _words(element: Element, title: str = "") -> set[str]:
    """Return keywords from the labels and id that describe the element's purpose.

    Labels inside code are ignored because they only control syntax highlighting.
    """
    if element.in_code or not (element.labels or element.anchor):
        return set()
    labels = element.labels.split() + (
        [] if _is_heading_anchor(element, title) else [element.anchor]
    )
    labels = [label for label in labels if not _STATE_CLASS.fullmatch(label)]
    if _is_article(element) or "post" in labels:
        labels = [label for label in labels if not _TOPIC_CLASS.fullmatch(label)]
    return _split_words(" ".join(labels))


def _is_heading_anchor(element: Element, title: str) -> bool:
    """Check whether an id like `side-effects` is just an anchor generated from heading text."""
    words = _split_words(element.anchor)
    if words != _split_words(title) or not words - BOILERPLATE_WORDS - DISCUSSION_WORDS:
        return False
    return (
        element.tag in HEADINGS
        or element.tag == "section"
        and not words & DISCUSSION_WORDS
    )


def _split_words(text: str) -> set[str]:
    return {word.lower() for word in _LABEL_WORD.findall(text)}
