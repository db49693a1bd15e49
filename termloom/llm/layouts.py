"""Extract page layouts and map their nodes to slots in a host's template.

A layout is a page's element tree without its text, with each run of similar siblings, such as paragraphs
or comments, collapsed into one node. Pages built from the same template therefore usually share a layout.
Layouts are serialized as outlines for :mod:`termloom.llm.tree_matching`.
"""

import hashlib
from typing import NamedTuple

from termloom.llm.dom import HEADING_TAGS, Element, parse_html
from termloom.llm.furniture import remove_boilerplate
from termloom.llm.tree_matching import Tree, match_trees

# Body text elements. Unnamed ones are all treated as paragraphs.
_PROSE_TAGS = frozenset("blockquote dd dt h2 h3 h4 h5 h6 li p pre".split())
# Elements that continue the same text when repeated. Other elements start a new record.
_CONTINUATION_TAGS = _PROSE_TAGS | {"section", "tr"}


class Block(NamedTuple):
    """A text block. ``weight`` is its length excluding link text, divided by the number of records in its list."""

    node: int
    text: str
    weight: float
    is_heading: bool
    is_doubtful: bool


def read_page(source: str) -> tuple[str, list[Block]]:
    """Parse HTML into a layout outline and text blocks in page order, excluding definite boilerplate."""
    page = parse_html(source)
    doubtful = remove_boilerplate(page)
    runs = _group_sibling_runs(page.root)
    outline = []
    blocks = {}
    stack = [([page.root], 0, 1.0)]
    while stack:
        group, depth, n_records = stack.pop()
        for block_idx in (
            block_idx for element in group for block_idx in element.blocks
        ):
            text, n_link_chars, tag = page.blocks[block_idx]
            weight = (len(text) - n_link_chars) / n_records
            blocks[block_idx] = Block(
                len(outline), text, weight, tag in HEADING_TAGS, doubtful[block_idx]
            )
        outline.append(f"{depth}:{_get_element_label(group[0])}")
        for aligned_runs in reversed(list(zip(*map(runs.get, group)))):
            children = [element for run in aligned_runs for element in run]
            is_list = children[0].children and children[0].tag not in _CONTINUATION_TAGS
            stack.append(
                (
                    children,
                    depth + 1,
                    n_records * len(children) / len(group) if is_list else n_records,
                )
            )
    return " ".join(outline), [blocks[block_idx] for block_idx in sorted(blocks)]


def slots_of(outline: str, template: str) -> list[int]:
    """Return the slot of each layout node: the index of its matching node in the ``template`` layout.

    An unmatched node's slot is a hash of its parent's slot and its own label, so the same optional
    element gets the same slot across pages.
    """
    page = Tree(outline)
    if outline == template:
        return list(range(len(page.labels)))
    matches = dict(match_trees(page, Tree(template))[1])
    slots = []
    for node, (label, parent) in enumerate(zip(page.labels, page.parents)):
        slots.append(
            matches[node] if node in matches else text_hash(f"{slots[parent]} {label}")
        )
    return slots


def text_hash(text: str) -> int:
    """Return a signed 64-bit hash that is stable across processes."""
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _get_element_label(element: Element) -> str:
    if element.names:
        return ".".join([element.tag, *sorted(element.names)])
    return "p" if element.tag in _PROSE_TAGS else element.tag


def _group_sibling_runs(root: Element) -> dict[Element, list[list[Element]]]:
    """Group each element's children into consecutive runs with the same structure.

    Unnamed ``div`` and ``td`` elements are too generic to group.
    """
    elements = [root]
    for element in elements:
        elements += element.children

    runs, shapes, shape_ids = {}, {}, {}
    for element in reversed(elements):
        child_runs = runs[element] = []
        for child in element.children:
            if (
                child_runs
                and shapes[child] == shapes[child_runs[-1][0]]
                and (child.names or child.tag not in ("div", "td"))
            ):
                child_runs[-1].append(child)
            else:
                child_runs.append([child])
        shapes[element] = shape_ids.setdefault(
            (_get_element_label(element), *(shapes[run[0]] for run in child_runs)),
            len(shape_ids),
        )
    return runs
