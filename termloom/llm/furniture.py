"""Markup heuristics for detecting definite and possible boilerplate in a single page."""

import re
from itertools import takewhile

from termloom.llm.dom import HEADING_TAGS, Element, Page
from termloom.llm.naming import COMMENT_WORDS, FURNITURE, SUSPECT

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ARTICLE_TAGS = ("article", "main")
# Words that distinguish an article header from a site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MENU_LINK_DENSITY = 0.7
_TEASER_LINK_DENSITY = 0.3
_MAX_BYLINE_LENGTH = 60
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


def remove_boilerplate(page: Page) -> list[bool]:
    """Remove boilerplate from the page tree in place and return a *doubtful* flag for each block.

    A doubtful block is only part of an article if article content both precedes and follows it. This covers
    link lists outside an ``<article>``, comments with bylines, and paragraphs with a suspect name.
    """
    doubtful = [False] * len(page.blocks)
    stack = [(page.root, None, False)]
    while stack:
        element, article_tag, is_doubtful = stack.pop()
        for block_idx in element.blocks:
            doubtful[block_idx] = is_doubtful
        if not element.children:
            continue
        article_tag = element.tag if element.tag in _ARTICLE_TAGS else article_tag
        element.children = [
            child
            for child in element.children
            if not _is_boilerplate(page, child, bool(article_tag))
        ]
        comments = set(_find_trailing_comments(page, element))
        for child in element.children:
            is_menu = article_tag != "article" and child.tag in (
                "div",
                "ol",
                "section",
                "ul",
            )
            is_menu = is_menu and child.n_linked > _MENU_LINK_DENSITY * child.n_chars
            is_aside = (
                child.standing == SUSPECT
                and not child.has_article
                and not _is_section(page, child)
            )
            stack.append(
                (
                    child,
                    article_tag,
                    is_doubtful or is_menu or is_aside or child in comments,
                )
            )
    return doubtful


def _is_boilerplate(page: Page, element: Element, in_article: bool) -> bool:
    """Return whether an element is boilerplate.

    A form or ``sidebar-layout`` wrapping the whole article is exempt, as is the header containing its headline.
    """
    if element.tag not in _BOILERPLATE_TAGS and element.standing != FURNITURE:
        if element.standing != SUSPECT or _is_prose(page, element):
            return False
    if not element.has_article or not element.names.isdisjoint(COMMENT_WORDS):
        return True
    if (in_article or element.names & _ARTICLE_WORDS) and "header" in (
        element.tag,
        *element.names,
    ):
        return False
    return (
        element.tag in _BOILERPLATE_TAGS - {"form"}
        or 2 * element.n_chars <= page.root.n_chars
    )


def _is_prose(page: Page, element: Element) -> bool:
    """Return whether a suspect element is a section or has paragraphs, and contains no teasers or comments."""
    if element.n_linked > _TEASER_LINK_DENSITY * element.n_chars:
        return False
    for container in (element, *element.children[-1:]):
        if any(
            child.tag == "article" or child.names & COMMENT_WORDS
            for child in container.children
        ):
            return False
        if _find_trailing_records(page, container):
            return False
    return _is_section(page, element) or any(
        node.tag == "p" for node in (element, *element.children)
    )


def _is_section(page: Page, element: Element) -> bool:
    return element.tag == "section" or page.blocks[element.start].tag in HEADING_TAGS


def _find_trailing_records(page: Page, parent: Element) -> list[Element]:
    """Return the trailing run of two or more similar children that each have a byline and a body, last first."""

    def is_record(child: Element) -> bool:
        last = parent.children[-1]
        first_block = page.blocks[child.start]
        is_similar = child.tag in ("article", "div", "li") and (
            child.tag,
            child.names,
        ) == (last.tag, last.names)
        is_byline = (
            first_block.tag not in HEADING_TAGS
            and len(first_block.text) <= _MAX_BYLINE_LENGTH
            and first_block.text[-1] != "?"
        )
        # Two plain paragraphs, or an item followed by a list, do not count as a byline and body.
        has_body = child.end - child.start > 1 and page.blocks[child.start + 1].tag in (
            "div",
            "p",
        )
        return (
            is_similar
            and is_byline
            and has_body
            and (first_block.tag != "p" or bool(child.children[0].names))
        )

    records = list(takewhile(is_record, reversed(parent.children)))
    # First blocks that differ only by a number, such as step labels, are not author names.
    bylines = {
        tuple(_LETTERS_PATTERN.findall(page.blocks[record.start].text))
        for record in records
    }
    return records if len(bylines) > 1 else []


def _find_trailing_comments(page: Page, parent: Element) -> list[Element]:
    """Return the trailing records, unless a preceding heading or colon marks them as a list in the article."""
    records = _find_trailing_records(page, parent)
    if not records or not records[-1].start:
        return []
    prev_block = page.blocks[records[-1].start - 1]
    if prev_block.tag in HEADING_TAGS or prev_block.text.endswith(":"):
        return (
            []
            if COMMENT_WORDS.isdisjoint(
                _LETTERS_PATTERN.findall(prev_block.text.lower())
            )
            else records
        )
    return records
