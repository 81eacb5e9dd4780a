"""Parse HTML, including malformed pages, into block elements and their text blocks.

Each gets a token: a hash of its path in the tree. Identical markup at the same path has the same token on every
page, while identical text at different paths has different tokens. Runs in linear time at any nesting depth.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags grouped by role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
TEXT_FLOW_TAGS = PROSE_TAGS | frozenset(
    "caption figcaption figure header hgroup table tbody tfoot thead tr".split()
)
BLOCK_TAGS = TEXT_FLOW_TAGS | frozenset(
    "address article aside center details dialog div fieldset footer form main menu nav section summary td th".split()
)
BREAK_TAGS = frozenset(("br", "hr"))
NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noframes noscript script style template textarea title".split()
)

# Tags, ARIA roles, and words in class names and ids that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Class names with these words describe the page's layout or subject, not the element's content.
QUALIFIERS = frozenset("category has no tag with without".split())

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# References this long are not valid code points, and can exceed Python's digit limit for int parsing.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Its text is in the page's ``blocks[start:end]``."""

    tag: str
    classes: str
    token: int
    parent: "Element | None"
    start: int
    end: int = 0
    declared_furniture: bool = False
    children: dict[str, int] = field(default_factory=dict)

    def holds(self, other: "Element") -> bool:
        """Return whether this element's block range contains the other element's."""
        return self.start <= other.start and other.end <= self.end


@dataclass(slots=True, eq=False)
class Block:
    """Text between two block boundaries. ``weight`` is the number of characters outside links."""

    text: str
    token: int
    element: Element
    weight: int


class Page:
    """A parsed page: its ``elements`` (root first) and text ``blocks``, both in document order."""

    def __init__(self, html: str):
        self._current = Element("", "", 0, None, 0)
        self.elements, self.blocks = [self._current], []
        self._open: dict[str, int] = {}
        self._parts: list[str] = []
        self._linked = 0
        # Links and skipped inline elements are implicitly closed with their enclosing block element.
        self._link_in = self._skipping_in = None
        self._skipped_tag, self._skipped_depth = "", 0
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _CLOSING_TAG_PATTERNS[tag].search(html, position).end()
            else:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])
        self._end_block()
        while self._current:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._open_element(tag, *_describe_element(tag, attributes))
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag in NO_CONTENT_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        elif self._skipping_in:
            self._skipped_depth += tag == self._skipped_tag
        elif _describe_element(tag, attributes)[1] and not self._open.get("pre"):
            self._skipping_in, self._skipped_tag, self._skipped_depth = (
                self._current,
                tag,
                1,
            )
        elif tag == "a":
            self._link_in = self._current

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if depth := self._open.get(tag):
                while self._open[tag] == depth:
                    self._close()
        elif self._skipping_in and tag == self._skipped_tag:
            self._skipped_depth -= 1
            if not self._skipped_depth:
                self._skipping_in = None
        elif tag == "a":
            self._link_in = None

    def _open_element(
        self, tag: str, label: str, is_boilerplate: bool, classes: str
    ) -> None:
        parent = self._current
        parent.children[label] = ordinal = parent.children.get(label, 0) + 1
        token = _hash_token(
            f"<{label}" if tag in PROSE_TAGS else f"<{label}#{ordinal}", parent
        )
        self._current = Element(
            tag,
            classes,
            token,
            parent,
            len(self.blocks),
            declared_furniture=is_boilerplate,
        )
        self.elements.append(self._current)
        self._open[tag] = self._open.get(tag, 0) + 1

    def _close(self) -> None:
        element = self._current
        element.end, self._current = len(self.blocks), element.parent
        self._open[element.tag] = self._open.get(element.tag, 0) - 1
        if self._link_in is element:
            self._link_in = None
        if self._skipping_in is element:
            self._skipping_in = None

    def _add_text(self, text: str) -> None:
        if not self._skipping_in:
            self._parts.append(text := unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)))
            # Count separators between links as link text.
            if self._link_in or (self._linked and not any(map(str.isalnum, text))):
                self._linked += len(text.strip()) + 1

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._current
                self.blocks.append(
                    Block(
                        text,
                        _hash_token(f">{text}", element),
                        element,
                        max(0, len(text) - self._linked),
                    )
                )
            self._parts, self._linked = [], 0


def _hash_token(content: str, parent: Element) -> int:
    return xxh3_64_intdigest(content.encode(), parent.token) >> 1


@lru_cache(4096)
def _describe_element(tag: str, attributes: str) -> tuple[str, bool, str]:
    """Return an element's label (tag plus class names and id without digits), boilerplate flag and classes."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "")
    names = [*classes.split(), *attrs.get("id", "").split()]
    names = [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]
    # Ignore heading ids, which are often generated from the heading text.
    names_to_check = names[: len(classes.split())] if tag in HEADINGS else names
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or attrs.get("role") in BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        or any(
            QUALIFIERS.isdisjoint(words) and not BOILERPLATE_WORDS.isdisjoint(words)
            for words in names_to_check
        )
    )
    return (
        " ".join([tag, *("-".join(words) for words in names)]),
        is_boilerplate,
        classes,
    )
