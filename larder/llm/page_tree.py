"""A lenient, linear-time HTML parser that produces an element tree and a list of text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Maps a start tag to the open tags it implicitly closes and the scope boundary tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_IMPLIED_END_DEPTH = 32

# Matches a comment, declaration or tag. Unterminated markup extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
# Truncate numeric references to stay under Python's int conversion limit; eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `block` is the element itself if it is block-level, else its nearest block-level ancestor."""

    tag: str
    attributes: str = ""
    parent: Element | None = None
    block: Element | None = None
    in_link: bool = False


# Text between two block boundaries, as (parent element, text fragment) pairs.
Block = list[tuple[Element, str]]


class Page:
    """A parsed page with its `elements` (parents before children) and non-blank text `blocks` in document order."""

    def __init__(self, source: str):
        root = Element("body")
        root.block = root
        self.elements: list[Element] = [root]
        self.blocks: list[Block] = []
        self._open = [root]
        self._open_tags = Counter()
        self._pieces = []
        self._read(source)

    def _read(self, source: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : markup.start()])
            position, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag in BLOCK_TAGS or tag == "br":
                self._end_block()
            if is_end_tag:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS:
                position = (
                    position
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
                )
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE_PATTERN.sub(r"&#\1", text))
        if text and (self._pieces or not text.isspace()):
            self._pieces.append((self._open[-1], text))

    def _end_block(self) -> None:
        if self._pieces:
            self.blocks.append(self._pieces)
            self._pieces = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._close("a")
        elif tag in BLOCK_TAGS:
            self._close("p")
            self._close_implied(tag)
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            parent = self._open[-1]
            element = Element(tag, attributes, parent, parent.block, parent.in_link)
            element.in_link |= tag == "a" and "href" in attributes.lower()
            if tag in BLOCK_TAGS:
                element.block = element
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def _close_implied(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            ancestor_tags = (
                element.tag for element in reversed(self._open[-_IMPLIED_END_DEPTH:])
            )
            nearest = next(
                (
                    open_tag
                    for open_tag in ancestor_tags
                    if open_tag in tags_to_close or open_tag in scope_tags
                ),
                None,
            )
            if nearest in tags_to_close:
                self._close(nearest)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its descendants. Ignore unmatched end tags."""
        open_count = self._open_tags.get(tag)
        while open_count and self._open_tags[tag] == open_count:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.block is closed:
                self._end_block()
