"""Parse an HTML page into a tree of block elements and their text blocks."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that browsers start on a new line.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, plus the document structure elements whose tags are optional.
_UNSTACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements whose content is not readable text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# The open elements that each start tag implicitly closes, in addition to paragraphs.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS)

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Raw text elements, in which only the matching end tag is parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in "script style textarea title".split()
}
# A character reference with too many digits for Python to convert. Decodes to U+FFFD like any invalid one.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Class names that identify inline adverts.
_INLINE_ADVERT = re.compile(
    r"(?<!\S)(?:ads?|adsbygoogle|advert|advertisement|sponsored)(?![a-z0-9])",
    re.IGNORECASE,
)


class Element:
    """A block element. ``label`` combines its class, id and role attributes."""

    def __init__(self, tag: str, label: str, parent: "Element | None"):
        self.tag = tag
        self.label = label
        self.parent = parent


class Block(NamedTuple):
    element: Element
    text: str
    linked: int


class Page(NamedTuple):
    """A parsed page. Both lists are in document order, so an element comes after its ancestors."""

    elements: list[Element]
    blocks: list[Block]


def parse_html(html: str) -> Page:
    """Parse any string as HTML in linear time.

    Unclosed elements are closed with their parents, and unmatched end tags are ignored.
    """
    builder = _TreeBuilder()
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["closing"]:
            builder.close(tag)
        elif not tag or (tag in _SKIPPED_TAGS and markup["attributes"].endswith("/")):
            continue
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        else:
            builder.open(tag, markup["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    unread: bool
    linked: bool


class _TreeBuilder:
    def __init__(self):
        root = Element("body", "", None)
        self.page = Page([root], [])
        self._open = [_OpenElement("body", root, False, False)]
        self._open_tags = Counter()
        self._parts, self._linked = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in _UNSTACKED_TAGS:
            return
        if tag in _BLOCK_TAGS:
            implied_ends = _IMPLIED_ENDS.get(tag, ())
            while (
                current_tag := self._open[-1].element.tag
            ) == "p" or current_tag in implied_ends:
                self.close(current_tag)
        _, element, skip_text, in_link = self._open[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag in _BLOCK_TAGS:
            label = " ".join(
                attrs[name] for name in ("class", "id", "role") if name in attrs
            )
            element = Element(tag, label, element)
            self.page.elements.append(element)
        elif "class" in attrs and _INLINE_ADVERT.search(attrs["class"]):
            skip_text = True
        skip_text = (
            skip_text or tag in _SKIPPED_TAGS or (bool(attrs) and _is_hidden(attrs))
        )
        self._open.append(
            _OpenElement(
                tag, element, skip_text, in_link or (tag == "a" and "href" in attrs)
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            current_tag = self._open[-1].tag
            if current_tag in _BLOCK_TAGS:
                self.end_block()
            self._open.pop()
            self._open_tags[current_tag] -= 1
            if current_tag == tag:
                return

    def add_text(self, raw: str) -> None:
        if raw and not self._open[-1].unread:
            self._parts.append(
                unescape(_OVERLONG_CHAR_REF.sub("&#0", raw)) if "&" in raw else raw
            )
            self._linked += len(self._parts[-1].strip()) if self._open[-1].linked else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_length = min(self._linked, len(text))
                self.page.blocks.append(
                    Block(self._open[-1].element, text, link_length)
                )
            self._parts, self._linked = [], 0


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))
