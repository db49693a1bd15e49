"""Parse an HTML page into a tree of block-level elements and their text blocks.

Like a browser, the parser accepts any input at any nesting depth. It skips non-readable content such as
scripts, styles and hidden elements.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from termloom.llm.naming import ADVERT_WORDS, FURNITURE, PLAIN, classify_element_names

# Elements that start a new text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th"
    " tr ul".split()
)
# Void elements and tags that carry no layout information.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Elements whose content is not readable text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Optional end tags: maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Matches a comment or declaration, a self-closing style or title (inline SVG), a raw text element, or any other tag.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !(?=--).*?(?:--!?>|\Z) | [!?][^>]*+>?
        | (?:style|title)(?![^\s/])[^<>]*+(?<=/)>
        | (script|style|textarea|title)(?![^\s/>]).*?(?:</\1(?![^\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


class TextBlock(NamedTuple):
    """A block of text with its count of characters inside links and its enclosing tag."""

    text: str
    n_linked: int
    tag: str


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with its ``names`` and its category, ``standing`` (see :mod:`termloom.llm.naming`).

    ``blocks`` holds the indices of its direct text blocks, while ``start`` to ``end`` is the index range of all
    blocks in its subtree. The counts and ``has_article`` also cover the whole subtree.
    """

    tag: str
    names: frozenset[str] = frozenset()
    standing: int = PLAIN
    start: int = 0
    end: int = 0
    children: list["Element"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    n_chars: int = 0
    n_linked: int = 0
    has_article: bool = False


class Page(NamedTuple):
    """A parsed page: the tree of elements that contain text, and the text blocks in document order."""

    root: Element
    blocks: list[TextBlock]


def parse_html(source: str) -> Page:
    """Parse a complete HTML page.

    Character references are decoded, and whitespace, including ``<br>``, is collapsed to single spaces.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(source):
        if markup.start() > position:
            builder.text(source[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash and tag.lower() != "br":
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.text(source[position:])
    return builder.finish()


class _TreeBuilder:
    """Builds the element tree. ``_muted`` is the stack of open tags, starting at the outermost skipped element.

    Open tags are also counted, so an unmatched end tag can be detected without scanning the stack.
    """

    def __init__(self):
        self._open = [Element("body")]
        self._n_open = Counter()
        self._muted, self._n_muted = [], Counter()
        self._blocks: list[TextBlock] = []
        self._pieces: list[str] = []
        self._n_linked = 0
        self._in_link = False

    def text(self, raw_text: str) -> None:
        if not self._muted:
            self._pieces.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._n_linked += self._in_link and len(self._pieces[-1].strip())

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        if len(self._muted) == 1 and _implies_end_tag(tag, self._muted[0]):
            self._unmute()
        if self._muted:
            if tag in _BLOCK_TAGS or tag == self._muted[0]:
                self._mute(tag)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = "href" in raw_attributes.lower()
        elif tag not in _IGNORED_TAGS:
            names, category, is_hidden = _parse_attributes(tag, raw_attributes)
            is_inline_advert = (
                category == FURNITURE
                and tag not in _BLOCK_TAGS
                and not names.isdisjoint(ADVERT_WORDS)
            )
            if (
                (is_hidden or is_inline_advert or tag in _NON_TEXT_TAGS)
                and tag != "hr"
                and raw_attributes[-1:] != "/"
            ):
                self._mute(tag)
            if tag in _BLOCK_TAGS:
                self._end_block()
                while _implies_end_tag(tag, self._open[-1].tag):
                    self._pop()
                if tag != "hr" and not self._muted:
                    has_article = tag in ("article", "main", "h1")
                    self._open.append(
                        Element(
                            tag,
                            names,
                            category,
                            len(self._blocks),
                            has_article=has_article,
                        )
                    )
                    self._n_open[_normalize_tag(tag)] += 1

    def end_tag(self, tag: str) -> None:
        if self._muted and self._n_muted[tag]:
            while self._unmute() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            if self._n_open[normalized_tag := _normalize_tag(tag)]:
                while self._muted:
                    self._unmute()
                while self._pop() != normalized_tag:
                    pass

    def finish(self) -> Page:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        return Page(self._open[0], self._blocks)

    def _mute(self, tag: str) -> None:
        self._muted.append(tag)
        self._n_muted[tag] += 1

    def _unmute(self) -> str:
        self._n_muted[self._muted[-1]] -= 1
        return self._muted.pop()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1]
            n_linked = min(self._n_linked, len(text))
            element.blocks.append(len(self._blocks))
            element.n_chars += len(text)
            element.n_linked += n_linked
            self._blocks.append(TextBlock(text, n_linked, element.tag))
        self._pieces, self._n_linked = [], 0

    def _pop(self) -> str:
        element, parent = self._open.pop(), self._open[-1]
        if element.n_chars:
            element.end = len(self._blocks)
            parent.children.append(element)
            parent.n_chars += element.n_chars
            parent.n_linked += element.n_linked
            parent.has_article |= element.has_article
        self._n_open[normalized_tag := _normalize_tag(element.tag)] -= 1
        return normalized_tag


def _normalize_tag(tag: str) -> str:
    """Map all heading tags to ``h1``, since any heading end tag closes any open heading."""
    return "h1" if tag in HEADING_TAGS else tag


def _implies_end_tag(start_tag: str, open_tag: str) -> bool:
    return (
        open_tag == "p"
        and start_tag in _BLOCK_TAGS
        or open_tag in _IMPLIED_END_TAGS.get(start_tag, ())
    )


def _parse_attributes(
    tag: str, raw_attributes: str
) -> tuple[frozenset[str], int, bool]:
    """Return an element's names, category and hidden flag. Heading ids are ignored as they only repeat the text."""
    if not raw_attributes:
        return frozenset(), PLAIN, False
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    classes = f"{attributes.get('class', '')} {attributes.get('role', '')}"
    element_id = attributes.get("id", "")
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return (
        *classify_element_names(classes, "" if tag in HEADING_TAGS else element_id),
        is_hidden,
    )
