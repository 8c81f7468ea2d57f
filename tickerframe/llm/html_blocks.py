"""Segment a web page into leaf blocks: the runs of text between block element boundaries."""

import html
import re
from dataclasses import dataclass
from typing import NamedTuple

# HTML elements, grouped by how they are parsed and rendered.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Ancestor tags that are recorded for each block.
_TRACKED_TAGS = _NON_RENDERED_TAGS.union(
    "article aside blockquote button dialog figure footer form h1 h2 h3 h4 h5 h6 header label li main menu nav p pre "
    "section table".split(),
    ["nested article"],
)

# The open elements that each start tag implicitly closes, and the scope boundaries that limit the search for them.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["tr"],
}
_SCOPE_TAGS = ("ul", "ol", "dl", "menu", "table")

# Keywords in a class, id or role attribute that indicate an element's purpose.
HINT_KEYWORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip tabs toc toolbar",
    "header": "banner head header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar tags trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad adbox ads adsbygoogle adslot advert advertisement advertising promo sponsor sponsored",
    "form": "form login newsletter search share sharing signup social subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
}
_KEYWORD_TO_HINT = {
    keyword: hint
    for hint, keywords in HINT_KEYWORDS.items()
    for keyword in keywords.split()
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# In labelled pages, this attribute marks whether an element and its descendants are main text.
LABEL_ATTRIBUTE = "data-main"


@dataclass(eq=False)
class Element:
    """An HTML element with the context inherited from its ancestors.

    Attributes:
        tag: The tag name.
        parent: The enclosing block element.
        marks: The tracked tags and dot-prefixed hints of this element and its ancestors.
        hints: The hints of this element or, if it has none, of the nearest ancestor that has any.
        is_main: The main-text label, in labelled pages.
        opened, closed: The number of blocks emitted when the element was opened and when it was closed.
    """

    tag: str
    parent: "Element | None"
    marks: frozenset[str]
    hints: frozenset[str]
    is_main: bool
    opened: int
    closed: float = float("inf")


class Block(NamedTuple):
    """A leaf block: its whitespace-normalised text, link density and containing element."""

    text: str
    link_share: float
    element: Element


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the blocks with visible text, in document order. Accepts any string and runs in linear time."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        tag = tag and tag.lower()
        if tag is None or tag in _DOCUMENT_TAGS:
            continue
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_tag_pattern = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
            position = (
                position
                if attributes.endswith("/")
                else end_tag_pattern.search(page, position).start()
            )
        else:
            parser.start(tag, attributes)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool | None]:
    """Parse an element's hints and label from its attribute string."""
    hints, label = set(), None
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role", "itemprop"):
            hints.update(
                _KEYWORD_TO_HINT.get(word.lower())
                for word in _NAME_WORD_PATTERN.findall(value)
            )
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hints.add("hidden")
        elif name == LABEL_ATTRIBUTE:
            label = value != "false"
    return frozenset(f".{hint}" for hint in hints if hint), label


class _BlockParser:
    """Tracks the stack of open elements as a browser would, inferring omitted end tags."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._parts: list[str] = []
        self._linked = 0
        # _stack pairs each open tag with its own or enclosing block element; _places maps tags to stack indices.
        self._stack = [("", Element("", None, frozenset(), frozenset(), False, 0))]
        self._places: dict[str, list[int]] = {}

    def add_text(self, text: str) -> None:
        if text and self._stack[-1][1].marks.isdisjoint(_NON_RENDERED_TAGS):
            self._parts.append(
                html.unescape(
                    _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            self._linked += len(self._parts[-1].strip()) if self._places.get("a") else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(1.0, self._linked / len(text)), self._stack[-1][1])
                )
            self._parts, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        hints, label = (
            _parse_attributes(attributes) if attributes else (frozenset(), None)
        )
        if tag in _INLINE_TAGS and label is None and hints <= {".content"}:
            element = self._stack[-1][1]
        else:
            self.end_block()
            self._end_implied(tag)
            parent = self._stack[-1][1]
            name = "nested article" if tag == "article" and tag in parent.marks else tag
            marks = parent.marks.union(hints, _TRACKED_TAGS.intersection([name]))
            is_main = parent.is_main if label is None else label
            element = Element(
                tag, parent, marks, hints or parent.hints, is_main, len(self.blocks)
            )
        self._places.setdefault(tag, []).append(len(self._stack))
        self._stack.append((tag, element))
        if attributes.endswith("/") and tag in _NON_RENDERED_TAGS:
            self.end(tag)

    def end(self, tag: str) -> None:
        index = self._place(tag)
        if not index:
            self.add_text(" " if tag in ("p", "br") else "")
        elif self._stack[index][1] is not self._stack[index - 1][1]:
            self.end_block()
            self._pop_from(index)
        elif index == len(self._stack) - 1:
            self._pop_from(index)
        else:
            # Closing an inline element does not close the elements still open inside it.
            self._stack[self._places[tag].pop()] = "", self._stack[index][1]

    def _end_implied(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_RENDERED_TAGS
            and self._stack[-1][1].tag == "p"
        ):
            self._pop_from(self._place("p"))
        if tag in _IMPLIED_END_TAGS and (
            index := max(map(self._place, _IMPLIED_END_TAGS[tag]))
        ) > max(map(self._place, _SCOPE_TAGS)):
            self._pop_from(index)

    def _place(self, tag: str) -> int:
        indices = self._places.get(tag)
        return indices[-1] if indices else 0

    def _pop_from(self, index: int) -> None:
        while len(self._stack) > index:
            tag, element = self._stack.pop()
            if tag:
                self._places[tag].pop()
            if element is not self._stack[-1][1]:
                element.closed = len(self.blocks)
