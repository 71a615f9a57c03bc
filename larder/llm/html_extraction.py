"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored on its length and comma count, and the score is propagated to its ancestors with decreasing
weights. Container scores are discounted by link density. The highest-scoring container is selected, along with any
siblings that continue the article. Elements whose markup identifies them as boilerplate are excluded.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from larder.llm.corpus import sanitize_text
from larder.llm.page_tree import HEADING_TAGS, Element, Page

# Tags and class, id or role keywords used to classify elements.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
SECONDARY_CONTENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus recommended related replies reply respond responses teaser".split()
)
BOILERPLATE_WORDS = SECONDARY_CONTENT_WORDS | frozenset(
    """ad adbox ads adsbygoogle adslot advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr login
    masthead menu menubar modal nav navbar navigation newsletter notice notification overlay pager pagination popup
    promo rail share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
_LANDMARK_TAGS = ("main", "article", "h1")
_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_PARAGRAPH_TAGS = _PROSE_TAGS | {
    "li",
    "ul",
    "ol",
    "dl",
    "dt",
    "dd",
    "figure",
    "figcaption",
    "header",
    "hgroup",
}
_POST_TAGS = {"div", "li", "article", "section"}
_LISTING_TAGS = {"ul", "ol", "dl", "table", "pre", "figure"}

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_VALUE_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden=["']?true""",
    re.IGNORECASE,
)
_ATTRIBUTE_VALUE_PATTERN = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|\S+)""")

# Fraction of a paragraph's points added to its container, the container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers for a container identified as the article by its tag or, failing that, by a keyword.
ARTICLE_TAG_FACTOR, ARTICLE_NAME_FACTOR = 4, 1.5
# A sibling container must reach both this fraction of the best container's points and this absolute minimum.
SIBLING_SHARE, MIN_SIBLING_POINTS = 0.2, 4
# A block shorter than this with no terminal punctuation is a label, such as a name, date or legal notice.
MAX_LABEL_CHARS = 60
MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the article extracted from each page's full `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order; `<br>` ends a block. Null pages, empty pages and pages without an article produce an empty string.
    Malformed, truncated and deeply nested markup is parsed on a best-effort basis. Ties go to the first container.
    Rows are processed independently, so nulls in other columns, duplicate rows and empty input pass through. Existing
    columns with the output names are overwritten.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article(html.as_py()) for html in html_batch), pa.string()
        )

    return pages.withColumn("text", extract(sanitize_text("html"))).withColumn(
        "n_chars", length("text").cast("long")
    )


class Paragraph(NamedTuple):
    """A non-boilerplate text block with its containing element and link character count."""

    owner: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        commas = self.text.count(",") + self.text.count("，")
        return min(len(self.text) / 25, 1) + min(len(self.text) / 100, 3) + commas

    @property
    def is_label(self) -> bool:
        return (
            len(self.text) < MAX_LABEL_CHARS
            and self.text[-1] not in ".!?。"
            and self.owner.tag not in HEADING_TAGS
        )


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    paragraphs = list(_extract_paragraphs(page, _find_boilerplate(page)))
    if not paragraphs:
        return ""
    article_elements = _ScoredTree(page, paragraphs).article_elements()
    return "\n".join(
        paragraph.text
        for paragraph in paragraphs
        if paragraph.owner in article_elements
    )


class _ScoredTree:
    """Per-element subtree totals (text length, link length, points) and container scores for a page."""

    def __init__(self, page: Page, paragraphs: list[Paragraph]):
        self.elements = page.elements
        self.chars = Counter()
        self.link_chars = Counter()
        self.prose_chars = Counter()
        self.points, self.passed_up = Counter(), Counter()
        self.threads = _find_comment_threads(page, paragraphs)
        for paragraph in paragraphs:
            points = paragraph.points
            container = paragraph.owner
            self.chars[container] += len(paragraph.text)
            self.link_chars[container] += paragraph.link_chars
            self.points[container] += points
            if container.tag in _PARAGRAPH_TAGS and not paragraph.is_label:
                self.prose_chars[container] += len(paragraph.text)
            if container not in self.threads:
                self._pass_up(points, container)
        for totals in (self.chars, self.link_chars, self.prose_chars, self.points):
            _add_to_ancestors(page, totals)

    def _pass_up(self, points: float, owner: Element) -> None:
        """Propagate weighted points upward, starting at the nearest element that is not a paragraph or list."""
        ancestors = list(islice(_iter_block_ancestors(owner), len(ANCESTOR_WEIGHTS)))
        container = next(
            (element for element in ancestors if element.tag not in _PARAGRAPH_TAGS),
            ancestors[-1],
        )
        for weight, ancestor in zip(ANCESTOR_WEIGHTS, _iter_block_ancestors(container)):
            self.passed_up[ancestor] += weight * points

    def link_density(self, element: Element) -> float:
        return min(1.0, self.link_chars[element] / self.chars[element])

    def score(self, element: Element) -> float:
        has_article_keyword = not ARTICLE_WORDS.isdisjoint(
            _extract_name_words(element) | {element.tag}
        )
        factor = (
            ARTICLE_TAG_FACTOR
            if element.tag == "article"
            else ARTICLE_NAME_FACTOR if has_article_keyword else 1
        )
        return factor * self.passed_up[element] * (1 - self.link_density(element))

    def best_container(self) -> Element:
        """Return the top-scoring element, expanded to its `<article>` or else its outermost wrapper that adds no text."""
        best = max(self.passed_up, key=self.score)
        if article := next(
            (
                element
                for element in _iter_block_ancestors(best)
                if element.tag == "article"
            ),
            None,
        ):
            return article
        return [
            element
            for element in _iter_block_ancestors(best)
            if self.chars[element] == self.chars[best]
        ][-1]

    def continues(self, sibling: Element, best: Element) -> bool:
        """Return whether a sibling of the best container belongs to the same article."""
        if sibling in self.threads or (
            best.tag in ("article", "main") and sibling.tag not in (best.tag, "h1")
        ):
            return False
        if (
            self.prose_chars[best]
            and not self.prose_chars[sibling]
            and sibling.tag not in _LISTING_TAGS
        ):
            return False
        has_same_markup = (sibling.tag, sibling.attributes) == (
            best.tag,
            best.attributes,
        )
        if sibling.tag in _PARAGRAPH_TAGS | _LISTING_TAGS or (
            has_same_markup and (best.attributes or best.tag == "section")
        ):
            return self.link_density(sibling) <= MAX_LINK_DENSITY / 2
        min_points = max(MIN_SIBLING_POINTS, SIBLING_SHARE * self.points[best])
        return self.points[sibling] * (1 - self.link_density(sibling)) >= min_points

    def is_link_list(self, element: Element) -> bool:
        is_group = element.block is element and element.tag not in _PROSE_TAGS | {
            "li",
            "td",
            "th",
            "header",
        }
        return is_group and self.link_density(element) > MAX_LINK_DENSITY

    def article_elements(self) -> set[Element]:
        """Return the best container, the siblings that continue it, and their descendants, excluding link lists."""
        best = self.best_container()
        selected = {best} if self.link_density(best) < 1 else set()
        for element in filter(self.chars.get, self.elements[1:]):
            if element.parent in selected:
                is_selected = not self.is_link_list(element)
            else:
                is_sibling = (
                    best.parent
                    and element.block is element
                    and element.parent.block is best.parent.block
                )
                is_selected = (
                    best in selected and is_sibling and self.continues(element, best)
                )
            if is_selected:
                selected.add(element)
        return selected


def _iter_block_ancestors(block: Element) -> Iterator[Element]:
    """Yield a block-level element and its block-level ancestors, innermost first."""
    yield block
    while block.parent:
        block = block.parent.block
        yield block


def _add_to_ancestors(page: Page, totals: Counter) -> None:
    for element in reversed(page.elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]


def _extract_paragraphs(page: Page, boilerplate: set[Element]) -> Iterator[Paragraph]:
    for block in page.blocks:
        fragments = [
            (element, text) for element, text in block if element not in boilerplate
        ]
        if text := " ".join("".join(text for _, text in fragments).split()):
            non_link_chars = sum(
                len(fragment.strip())
                for element, fragment in fragments
                if not element.in_link
            )
            link_chars = sum(
                len(fragment.strip())
                for element, fragment in fragments
                if element.in_link
            )
            yield Paragraph(
                fragments[0][0].block,
                text,
                min(link_chars, len(text)) if non_link_chars else len(text),
            )


def _find_comment_threads(page: Page, paragraphs: list[Paragraph]) -> set[Element]:
    """Find comment threads that have no identifying class, id or role, and return them with their descendants.

    A thread follows some prose and contains only its posts and an optional heading. Posts are two or more sibling
    elements with the same tag, each starting with a label followed by more text.
    """
    first_index = {}
    paragraph_counts = Counter(paragraph.owner for paragraph in paragraphs)
    _add_to_ancestors(page, paragraph_counts)
    for index, paragraph in enumerate(paragraphs):
        for element in takewhile(
            lambda element: element not in first_index,
            _iter_block_ancestors(paragraph.owner),
        ):
            first_index[element] = index
    prose_indices = (
        i
        for i, paragraph in enumerate(paragraphs)
        if paragraph.owner.tag == "p" and not paragraph.is_label
    )
    first_prose_index = next(prose_indices, len(paragraphs))
    post_sizes = defaultdict(list)
    for element, index in first_index.items():
        if (
            index > first_prose_index
            and paragraph_counts[element] > 1
            and element.tag in _POST_TAGS
            and paragraphs[index].is_label
        ):
            post_sizes[element.parent.block, element.tag].append(
                paragraph_counts[element]
            )

    threads = {
        container
        for (container, _), sizes in post_sizes.items()
        if len(sizes) > 1 and sum(sizes) + 1 >= paragraph_counts[container]
    }
    for container in list(threads):
        threads.update(
            takewhile(
                lambda element: paragraph_counts[element]
                <= paragraph_counts[container] + 1,
                _iter_block_ancestors(container),
            )
        )
    threads = {
        element for element in threads if first_index[element] > first_prose_index
    }
    for element in page.elements if threads else ():
        if element.parent in threads:
            threads.add(element)
    return threads


def _extract_name_words(element: Element) -> set[str]:
    return {
        word.lower()
        for name in _NAME_ATTRIBUTE_PATTERN.findall(element.attributes)
        for word in _NAME_WORD_PATTERN.findall(name)
    }


def _is_hidden(element: Element) -> bool:
    has_attribute = (
        "hidden" in element.attributes
        and "hidden" in _ATTRIBUTE_VALUE_PATTERN.sub(" ", element.attributes).split()
    )
    return has_attribute or bool(_HIDDEN_VALUE_PATTERN.search(element.attributes))


def _find_boilerplate(page: Page) -> set[Element]:
    """Find menus, page headers, footers, sidebars, notices, ads, forms and comments, including their descendants."""
    boilerplate = set()
    in_article = set()
    wrappers = _find_wrappers(page)
    for element in page.elements[1:]:
        if (
            element.parent in boilerplate
            or element.tag in BOILERPLATE_TAGS
            or (element.attributes and _is_hidden(element))
        ):
            boilerplate.add(element)
            continue
        # Skip headings: their ids usually repeat the heading text rather than describe a role.
        words = (
            _extract_name_words(element)
            if element.attributes and element.tag not in HEADING_TAGS
            else set()
        )
        if element.tag in ("article", "main"):
            is_boilerplate = not words.isdisjoint(
                SECONDARY_CONTENT_WORDS | {"ad", "advert", "promo", "sponsored"}
            )
        else:
            is_header = (
                element.tag == "header" or "header" in words
            ) and element.parent not in in_article
            is_page_header = is_header and words.isdisjoint(ARTICLE_WORDS - {"main"})
            is_boilerplate = (
                is_page_header
                or element.tag == "form"
                or not words.isdisjoint(BOILERPLATE_WORDS)
            )
        if is_boilerplate and not (
            element in wrappers and _can_wrap_article(element, words)
        ):
            boilerplate.add(element)
        elif element.tag == "article" or element.parent in in_article:
            in_article.add(element)
    return boilerplate


def _find_wrappers(page: Page) -> set[Element]:
    """Find the elements that contain most of the page's text and its first `<main>`, `<article>` or `<h1>`.

    If the page has none of these tags, fall back to a form that contains nearly all of its text.
    """
    chars = Counter()
    for block in page.blocks:
        chars[block[0][0].block] += sum(len(text) for _, text in block)
    _add_to_ancestors(page, chars)
    first_by_tag = {
        element.tag: element
        for element in reversed(page.elements)
        if element.tag in _LANDMARK_TAGS
    }
    total = chars[page.elements[0]]
    if not first_by_tag:
        return {
            element
            for element in chars
            if element.tag == "form" and chars[element] > max(0.9 * total, 200)
        }
    return {
        element
        for landmark in first_by_tag.values()
        for element in _iter_block_ancestors(landmark)
        if 2 * chars[element] > total
    }


def _can_wrap_article(element: Element, words: set[str]) -> bool:
    """Return whether the element may wrap the article. Forms and classes like `has-sidebar` may; comment threads may not."""
    return (
        element.tag == "form"
        or words.isdisjoint(SECONDARY_CONTENT_WORDS)
        or not words.isdisjoint({"has", "with", "no"})
    )
