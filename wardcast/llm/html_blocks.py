"""Parse HTML into a list of text blocks, each with its tag path from the root.

Malformed markup is tolerated: missing end tags are inferred as in a browser, and unmatched end
tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
# Elements that structure prose, as opposed to layout containers.
_PROSE_TAGS = HEADING_TAGS | _word_set(
    "p ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr td th"
    " hgroup details summary"
)
_BLOCK_TAGS = _PROSE_TAGS | _word_set(
    "div section article main header footer nav aside form fieldset legend address center dialog"
    " menu"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _word_set(
    "script style title noscript template svg iframe object canvas audio video select datalist"
    " button textarea"
)
# Open elements that each start tag implicitly closes, as long as they are the innermost blocks.
_IMPLIED_END_TAGS = {
    "li": _word_set("p li"),
    "dt": _word_set("p dt dd"),
    "dd": _word_set("p dt dd"),
    "td": _word_set("p td th"),
    "th": _word_set("p td th"),
    "tr": _word_set("p td th tr"),
}

# Boilerplate is detected by tag, by ARIA role, or by a keyword in the class or id.
_BOILERPLATE_TAGS = _word_set("nav aside footer dialog menu")
_BOILERPLATE_ROLES = _word_set(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog alert"
)
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination sidebar widget footer copyright"
    " notice cookie cookies consent gdpr popup modal newsletter subscribe share social related"
    " overlay disclaimer signup login toolbar topbar comment comments replies discussion byline"
)
_HEADER_WORDS = _word_set("header masthead")
_CONTENT_WORDS = _word_set("article main entry post story")
# Classes with these prefixes describe the content or its neighbours: "has-sidebar", "tag-cookies".
_MODIFIER = re.compile(r"(?<!\S)(has|with|without|no|tag|category)[-_]\S*")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBER = re.compile(r"[-_]\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_COLUMN_BLOCK_THRESHOLD = 2
_PROSE_PLAIN_TEXT_RATIO = 0.8


class Label(IntEnum):
    """Markup-based element classification. Elements inherit their ancestors' highest label."""

    NONE = 0
    HEADER = 1
    FURNITURE = 2


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    name: str | None = None
    parent: Element | None = None
    label: Label = Label.NONE
    # The innermost block element and layout container; either may be this element itself.
    block: Element | None = None
    container: Element | None = None
    # Tag path ID, shared by elements with the same tag path.
    path: int = 0
    in_article: bool = False
    in_named_content: bool = False
    in_link: bool = False
    is_hidden: bool = False
    # Subtree statistics: counts of blocks, characters and non-link characters, and whether the
    # subtree contains the page's headline or article.
    blocks: int = 0
    chars: int = 0
    plain_chars: int = 0
    holds_anchor: bool = False

    def add(self, blocks: int, chars: int, plain_chars: int) -> None:
        self.blocks += blocks
        self.chars += chars
        self.plain_chars += plain_chars


@dataclass(slots=True)
class Block:
    text: str
    plain_chars: int
    element: Element


def extract_text_blocks(html: str) -> list[Block]:
    """Extract visible text in document order, split at block elements and line breaks."""
    parser = _BlockParser()
    # The parser is not closed, so an unterminated tag or comment is dropped, as in a browser.
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html) + "\n")
    parser.end_block()
    root, *elements = parser.elements
    for element in reversed(elements):
        element.parent.add(element.blocks, element.chars, element.plain_chars)
        element.parent.holds_anchor |= element.holds_anchor
    path_ids: dict[tuple, int] = {}
    for element in elements:
        own_label = Label.NONE if _is_wrapper(element, root) else element.label
        element.label = max(element.parent.label, own_label)
        if element.block is element:
            step = element if _is_column(element, root) else (element.tag, element.name)
            element.path = path_ids.setdefault(
                (element.parent.block.path, step), len(path_ids) + 1
            )
    return parser.blocks


def _is_wrapper(element: Element, root: Element) -> bool:
    """Return whether a form or named container is a page wrapper rather than boilerplate.

    A wrapper contains either the whole page, or its headline or article and most non-link text.
    """
    if element.tag in _BOILERPLATE_TAGS or element.tag == "header":
        return False
    wraps_page = (
        element.chars == root.chars and element.blocks >= _COLUMN_BLOCK_THRESHOLD
    )
    return wraps_page or (
        element.holds_anchor and 2 * element.plain_chars > root.plain_chars
    )


def _is_column(element: Element, root: Element) -> bool:
    """Return whether an unnamed container is a distinct layout column that needs its own path."""
    if element.container is not element or element.name or element.in_article:
        return False
    if element.plain_chars < _PROSE_PLAIN_TEXT_RATIO * element.chars:
        return True
    is_page_section = element.tag == "td" or element.parent.block.chars == root.chars
    return is_page_section and element.blocks >= _COLUMN_BLOCK_THRESHOLD


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        root.block = root.container = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._has_anchor = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while self._open[-1].block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.handle_endtag(self._open[-1].block.tag)
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")
        self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._parts.append(data)
            self._link_chars += len(data.strip()) + 1 if self._open[-1].in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = Block(
                text, max(len(text) - self._link_chars, 0), self._open[-1].block
            )
            self.blocks.append(block)
            block.element.add(1, len(text), block.plain_chars)
        self._parts, self._link_chars = [], 0

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        role = attributes.get("role")
        names = _MODIFIER.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        words = {word.lower() for word in _LABEL_WORD.findall(names)}
        is_content = self._open_tags["pre"] or not _CONTENT_WORDS.isdisjoint(
            names.split()
        )
        label = _classify_element(tag, role, set() if is_content else words)
        is_hidden = tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        is_link = tag == "a" and "href" in attributes
        if not (
            tag in _BLOCK_TAGS or label or is_hidden or is_link or self._open_tags[tag]
        ):
            return
        element = Element(tag, None, parent, label, parent.block, parent.container)
        is_named_content = not _CONTENT_WORDS.isdisjoint({tag, role, *words})
        element.in_named_content = parent.in_named_content or is_named_content
        element.in_article = parent.in_article or parent.tag == "article"
        element.in_link = parent.in_link or is_link
        element.is_hidden = (
            parent.is_hidden or is_hidden or bool(label and tag not in _BLOCK_TAGS)
        )
        element.holds_anchor = tag in ("main", "h1") or (
            tag == "article" and not self._has_anchor
        )
        self._has_anchor |= element.holds_anchor
        if tag in _BLOCK_TAGS:
            element.block = element
            # Outside an article, sections and table cells count as layout containers.
            if not (
                element.in_article if tag in ("section", "td") else tag in _PROSE_TAGS
            ):
                element.container = element
                element.name = attributes.get("class") or _NUMBER.sub(
                    "", attributes.get("id", "")
                )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1


def _classify_element(tag: str, role: str | None, words: set[str]) -> Label:
    if tag in _BOILERPLATE_TAGS or tag == "form" or role in _BOILERPLATE_ROLES:
        return Label.FURNITURE
    if words & _BOILERPLATE_WORDS:
        return Label.FURNITURE
    return Label.HEADER if tag == "header" or words & _HEADER_WORDS else Label.NONE


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))
