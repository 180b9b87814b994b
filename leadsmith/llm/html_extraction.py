"""Extract the main text of web pages by scoring their DOM elements.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. Each
container's score is discounted by its link density. The article consists of the top-scoring container
and any siblings that score comparably or look like a continuation of its content.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.html_tree import PARAGRAPH_TAGS, Element, PageTree

# The fraction of a paragraph's score propagated to its parent, its grandparent and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SHORT_PARAGRAPH, _FULL_PARAGRAPH = 25, 80
# Score multipliers for a container that is an <article>, has an article-like name, or contains or follows an <h1>.
_ARTICLE_WEIGHT = 8
_LIKELY_WEIGHT = 3
_TITLED_WEIGHT = 4
_BOILERPLATE_DISCOUNT = 0.1
_SIBLING_SCORE_RATIO = 0.2
# Tags that only ever contain part of an article.
_CONTENT_TAGS = PARAGRAPH_TAGS | set(
    "blockquote ul ol dl figure details thead tbody tfoot tr table".split()
)


def _link_density(element: Element) -> float:
    return element.link_chars / element.chars if element.chars else 0.0


def _mark_paragraphs(page: PageTree) -> None:
    """Retag each plain ``div`` that contains only a single text block as a paragraph."""
    block_counts = Counter(block.element for block in page.blocks)
    parents = {element.parent for element in page.elements}
    for element, text, link_chars in page.blocks:
        is_single_block_leaf = block_counts[element] == 1 and element not in parents
        if (
            element.tag == "div"
            and is_single_block_leaf
            and not element.likely
            and 2 * link_chars <= len(text)
        ):
            element.tag = "p"


def _find_titled_elements(page: PageTree) -> set[Element]:
    """Return the parent and the next non-empty sibling of each non-empty ``h1``."""
    titled_elements, pending_parents = set(), set()
    for element in page.elements:
        if element.parent in pending_parents and element.chars:
            titled_elements.add(element)
            pending_parents.remove(element.parent)
        if element.tag == "h1" and element.chars:
            titled_elements.add(element.parent)
            pending_parents.add(element.parent)
    return titled_elements


def _score_elements(page: PageTree) -> None:
    for element, text, link_chars in page.blocks:
        element.chars += len(text)
        element.link_chars += link_chars
        comma_count = (
            text.count(",") + text.count("，") + text.count("、") + text.count("،")
        )
        block_score = (
            min(len(text) / _SHORT_PARAGRAPH, 1) ** 2 + comma_count + len(text) / 100
        )
        ancestor = element.parent if element.tag in PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_WEIGHTS:
            if ancestor is None or ancestor.suspect is not element.suspect:
                break
            ancestor.points += block_score * weight
            ancestor.own_points += block_score * (weight == 1)
            ancestor = ancestor.parent
    for element in reversed(page.elements[1:]):
        if element.suspect is not element:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars


def _score(element: Element) -> float:
    return element.points * (1 - _link_density(element))


def _find_best_container(page: PageTree) -> Element:
    """Find the article container, using element names and the heading to rule out other long text such as comments."""
    candidates = [element for element in page.elements if element.points]
    titled_elements = _find_titled_elements(page)
    has_likely_candidate = any(
        element.likely and not element.suspect and _link_density(element) < 0.5
        for element in candidates
    )

    def compute_weighted_score(element: Element) -> float:
        weight = (
            _ARTICLE_WEIGHT
            if element.tag == "article"
            else _LIKELY_WEIGHT if element.likely else 1
        )
        if element.suspect:
            weight *= 0 if has_likely_candidate else _BOILERPLATE_DISCOUNT
        return (
            _score(element)
            * weight
            * (_TITLED_WEIGHT if element in titled_elements else 1)
        )

    best = max(
        reversed(candidates), key=compute_weighted_score, default=page.elements[0]
    )
    ancestor = best
    while ancestor and ancestor.suspect is best.suspect:
        if ancestor.tag == "article":
            return ancestor
        ancestor = ancestor.parent
    while (
        best.parent
        and best.suspect is not best
        and (best.tag in _CONTENT_TAGS or best.parent.chars == best.chars)
    ):
        best = best.parent
    return best


def _is_continuation(sibling: Element, best: Element) -> bool:
    if sibling.tag in PARAGRAPH_TAGS:
        is_eligible = best.parent.tag not in ("html", "body") and not (
            best.likely or sibling.classes
        )
        return sibling.tag == "h1" or (is_eligible and sibling.chars >= _FULL_PARAGRAPH)
    if (sibling.tag, sibling.classes, sibling.likely) != (
        best.tag,
        best.classes,
        best.likely,
    ):
        return sibling.likely and _score(sibling) >= _SIBLING_SCORE_RATIO * _score(best)
    return (
        bool(best.classes)
        or best.tag == "section"
        or sibling.own_points >= max(_SIBLING_SCORE_RATIO * _score(best), 3)
    )


def _expand_to_siblings(page: PageTree, best: Element) -> set[Element]:
    """Return the best container, the siblings that continue it, and any headings or other content between them."""
    siblings = [
        element
        for element in page.elements
        if element is best
        or (
            element.parent is best.parent
            and element.suspect is not element
            and _link_density(element) < 0.25
        )
    ]
    selected_indices = [
        index
        for index, sibling in enumerate(siblings)
        if sibling is best or _is_continuation(sibling, best)
    ]
    intervening_content = (
        sibling
        for sibling in siblings[selected_indices[0] : selected_indices[-1]]
        if sibling.tag in _CONTENT_TAGS
    )
    return {*intervening_content, *(siblings[index] for index in selected_indices)}


def html_to_main_text(html: str | None) -> str:
    page = PageTree(html or "")
    _mark_paragraphs(page)
    _score_elements(page)
    best = _find_best_container(page)
    content_elements = (
        _expand_to_siblings(page, best) if _link_density(best) < 0.9 else set()
    )
    for element in page.elements:
        is_link_list = (
            _link_density(element) > 0.5
            and element.tag not in PARAGRAPH_TAGS
            and element.tag not in ("td", "th")
        )
        if (
            element.parent in content_elements
            and element.suspect is not element
            and not is_link_list
        ):
            content_elements.add(element)
    return "\n".join(
        block.text for block in page.blocks if block.element in content_elements
    )


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([html_to_main_text(page.as_py()) for page in pages], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing the page's main content, one line per block.

    Character references are decoded. Whitespace within a block collapses to one space, as does a
    single ``<br>``. Null pages, empty pages and pages without an article yield an empty string. Pages
    are parsed in full regardless of length or depth, and ties between containers go to the inner or
    later one. Returns one row per input row, so empty input returns no rows. Other columns are
    preserved, except that an existing ``text`` column is overwritten.
    """
    return pages.withColumn(
        "text", F.arrow_udf(_extract_text_batch, "string")(F.make_valid_utf8("html"))
    ).drop("html")
