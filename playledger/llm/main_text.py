"""Extract article text from web pages by scoring their element trees, without a shuffle.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors. A
container's score is discounted by its link density, the fraction of its text inside links. The
top-scoring container is kept, along with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.batches import slice_batches
from playledger.llm.html_tree import HEADING_TAGS, Block, Element, Page, parse_html

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8

# Tags and class, id or role keywords that commonly identify content and boilerplate.
_CONTENT_TAGS = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset("body content main prose text".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog discussion foot footer gdpr header login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Class names that describe an element's layout or topic, such as "has-sidebar" or "tag-social".
_MODIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S+")
_LABEL_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Headings that commonly introduce comment sections and lists of related articles.
_APPENDIX_HEADING = re.compile(
    r"""[\d\W]*+(?: (?:readers?['’]?\s)?comments? | leave\sa\s(?:comment|reply)
    | comentarios | commentaires | kommentare | related\s(?:articles|posts|stories) )[\d\W]*+""",
    re.IGNORECASE | re.VERBOSE,
)

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary tbody tfoot
    thead ul""".split()
)
_MENU_TAGS = frozenset("div ol section table ul".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, with one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Each input row produces one output row. The text is empty if the page is null, empty or has no
    article. If containers tie on score, the first is chosen.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    html = F.make_valid_utf8(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias(
        "html"
    )
    normalized_pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    return normalized_pages.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )


def main_text(html: str) -> str:
    page = _drop_boilerplate_blocks(parse_html(html))
    if not page.blocks:
        return ""
    text_lengths = _sum_by_subtree(page, [len(block.text) for block in page.blocks])
    link_lengths = _sum_by_subtree(page, [block.linked for block in page.blocks])
    link_density = {
        element: link_lengths[element] / length
        for element, length in text_lengths.items()
        if length
    }
    scores = {
        element: score * (1 - link_density[element])
        for element, score in _score_containers(page).items()
    }
    best = _expand_to_article(max(scores, key=scores.get), text_lengths, scores)

    article_elements = set()
    for element in filter(link_density.__contains__, page.elements):
        is_menu = (
            element.tag in _MENU_TAGS and link_density[element] > MENU_LINK_DENSITY
        )
        if element is best:
            keep = (
                link_density[element] <= MENU_LINK_DENSITY
                or element.tag in _CONTENT_TAGS
            )
        elif element.parent is best.parent:
            keep = _is_article_sibling(element, best, scores, link_density)
        else:
            keep = element.parent in article_elements and not is_menu
        if keep:
            article_elements.add(element)
    return "\n".join(
        block.text for block in page.blocks if block.element in article_elements
    )


def _drop_boilerplate_blocks(page: Page) -> Page:
    """Drop the blocks in menus, adverts, comments and other boilerplate.

    Boilerplate markers are ignored on elements that wrap the article. An article's header keeps only
    its headings.
    """
    wrappers = _find_article_wrappers(page)
    appendices = _find_appendices(page)
    dropped = set()
    in_article = set()
    headings_only = set()
    for element in page.elements:
        if element.parent in dropped:
            dropped.add(element)
            continue
        words = _label_words(element)
        markers = words & _BOILERPLATE_WORDS | {element.tag} & _BOILERPLATE_TAGS
        if element.tag in _CONTENT_TAGS or element.parent in in_article:
            in_article.add(element)
        if markers == {"header"} and (element in in_article or words & _ARTICLE_WORDS):
            headings_only.add(element)
        elif (markers or element in appendices) and element not in wrappers:
            dropped.add(element)
        elif element.parent in headings_only and element.tag not in HEADING_TAGS:
            headings_only.add(element)
    excluded = dropped | headings_only
    blocks = [block for block in page.blocks if block.element not in excluded]
    return Page(
        [element for element in page.elements if element not in dropped], blocks
    )


def _find_article_wrappers(page: Page) -> set[Element]:
    """The elements that hold the article, whatever they are called, such as a form around all.

    They hold the ``main`` element, or an ``article`` with the page's only headline, or a headline
    and most of the page's text. Only the last outweighs a tag such as ``aside``.
    """
    text_lengths = _sum_by_subtree(page, [len(block.text) for block in page.blocks])
    headline_counts = _sum_by_subtree(
        page, [block.element.tag == "h1" for block in page.blocks]
    )
    paragraph_counts = _sum_by_subtree(
        page, [block.element.tag == "p" for block in page.blocks]
    )
    root = page.elements[0]
    wrappers = {root}
    for element in page.elements[:0:-1]:
        is_article_like = (
            headline_counts[element]
            and paragraph_counts[element]
            and element.tag != "header"
        )
        is_only_article = (
            is_article_like and element.tag == "article" and headline_counts[root] == 1
        )
        has_most_text = (
            is_article_like and text_lengths[element] > text_lengths[root] / 2
        )
        if (
            element.tag in _BOILERPLATE_TAGS
            and element.tag != "form"
            and not has_most_text
        ):
            wrappers.discard(element)
        elif (
            element in wrappers
            or element.tag == "main"
            or is_only_article
            or has_most_text
        ):
            wrappers |= {element, element.parent}
    return wrappers


def _find_appendices(page: Page) -> set[Element]:
    """Return the elements whose text starts with a heading such as "12 comments"."""
    visited, appendices = {None}, set()
    for element, text, _ in page.blocks:
        is_first = element.parent not in visited
        if (
            is_first
            and element.tag in HEADING_TAGS
            and _APPENDIX_HEADING.fullmatch(text)
        ):
            appendices.add(element.parent)
        while element not in visited:
            visited.add(element)
            element = element.parent
    return appendices


def _score_containers(page: Page) -> dict[Element, float]:
    """Score each container from its descendant paragraphs, with a bonus if it is marked as content."""
    paragraph_scores = Counter()
    block_counts = Counter(block.element for block in page.blocks)
    for block in page.blocks:
        paragraph_scores[block.element] += _score_paragraph(block)
    containers, scores = {None: None}, Counter()
    parents = {element.parent for element in page.elements}
    for element in page.elements:
        is_composite = (
            element in parents or block_counts[element] > 1 or element.parent is None
        )
        is_paragraph = element.tag in _PARAGRAPH_TAGS or not (
            is_composite or _is_content(element)
        )
        ancestor = containers[element] = (
            containers[element.parent] if is_paragraph else element
        )
        for weight in ANCESTOR_WEIGHTS:
            if ancestor is None or not paragraph_scores[element]:
                break
            scores[ancestor] += weight * paragraph_scores[element]
            ancestor = containers[ancestor.parent]
    return {
        element: score + CONTENT_BONUS * _is_content(element)
        for element, score in scores.items()
    }


def _score_paragraph(block: Block) -> float:
    length = len(block.text)
    return (
        min(length / FULL_PARAGRAPH_CHARS, 1)
        + sum(map(block.text.count, ",，、،"))
        + min(length / 100, 3)
    )


def _expand_to_article(
    best: Element, text_lengths: Counter, scores: dict[Element, float]
) -> Element:
    """Return the ``article`` enclosing ``best``, or else its outermost wrapper with no other text."""
    outermost, ancestor = best, best
    while ancestor is not None and ancestor.tag != "article":
        outermost = (
            ancestor if text_lengths[ancestor] == text_lengths[best] else outermost
        )
        ancestor = ancestor.parent
    outermost = ancestor or outermost
    scores[outermost] = scores[best]
    return outermost


def _is_article_sibling(
    sibling: Element, best: Element, scores: dict, link_density: dict
) -> bool:
    """Return whether a sibling of the best container belongs to the same article."""
    if link_density[sibling] >= SIBLING_LINK_DENSITY or (
        best.tag == "article" != sibling.tag
    ):
        return False
    if sibling.tag in _PARAGRAPH_TAGS:
        return True
    same_tag_and_label = (sibling.tag, sibling.label) == (best.tag, best.label)
    if same_tag_and_label and (best.label or best.tag == "section"):
        return True
    return scores.get(sibling, 0) >= max(
        MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * scores[best]
    )


def _sum_by_subtree(page: Page, block_values: list[int]) -> Counter:
    """Sum per-block values over each element's subtree."""
    totals = Counter(dict.fromkeys(page.elements, 0))
    for block, value in zip(page.blocks, block_values):
        totals[block.element] += value
    for element in page.elements[:0:-1]:
        totals[element.parent] += totals[element]
    return totals


def _is_content(element: Element) -> bool:
    return element.tag in _CONTENT_TAGS or bool(_label_words(element) & _CONTENT_WORDS)


def _label_words(element: Element) -> set[str]:
    if not element.label:
        return set()
    return {
        word.lower() for word in _LABEL_WORD.findall(_MODIFIER.sub("", element.label))
    }
