"""Extract the main text of web pages using wrapper induction.

Pages from the same host share a template. Each page is aligned with the host's most common layout, which
assigns every text block to a *slot*. Text frequencies are then aggregated per host and slot. Text that is
identical on nearly every page is template text, and variable text is content. The article is the subtree
containing most of the content, from its first variable block to its last. This preserves subheadings and
table labels shared by all of a host's articles while removing the surrounding template.

Each page is parsed once and its blocks are materialized. Induction shuffles only layouts and block hashes.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from functools import lru_cache
from itertools import compress, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type

from termloom.llm.arrays import (
    sizes_to_bounds,
    iter_chunk_slices,
    decode_utf8,
    encode_utf8,
)
from termloom.llm.layouts import Block, read_page, slots_of, text_hash
from termloom.llm.rows import store
from termloom.llm.tree_matching import Tree
from termloom.llm.url_filter import extract_host
from termloom.plans.frames import get_sql_type
from termloom.plans.joins import join_lookup

CONSTANT_SHARE = 0.8
MIN_PAGES = 3

_CHUNK_BYTES = 1 << 21
_CHUNK_PAGES = 1_000
_LAYOUT_CACHE_SIZE = 256
_RARE_SLOT_SHARE = 0.05
_NEGLIGIBLE_SHARE = 0.02
_REVISION_SHARE = 2 / 3
# Elements that can wrap an article rather than just appear within one.
_CONTAINER_TAGS = frozenset("article center div form main section table td tr".split())
# Elements that are kept or dropped as a whole.
_ATOMIC_TAGS = frozenset("dl figure ol table ul".split())
_SLOT_VALUE_TYPE = pa.struct(
    {"node": pa.int32(), "text_hash": pa.int64(), "weight": pa.int64()}
)
_BLOCK_TYPE = pa.struct(
    zip(Block._fields, [pa.int32(), pa.string(), pa.float64(), pa.bool_(), pa.bool_()])
)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each row of ``pages(page_id, url, html)``, inducing ``wrappers`` if not given.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    Blocks are trimmed and joined in page order with a blank line between them. If a host has no wrapper, or
    too few pages to infer a template, extraction falls back to the page's own markup and text weights.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Null, empty and article-less pages yield an empty
    string. Pages are parsed in full regardless of length or depth, pages without a host have no wrapper, and
    duplicate rows get the same text. Other columns are ignored, and empty input produces an empty result.
    """
    parsed = _parse_pages(pages.select("page_id", "url", "html"))
    if wrappers is None:
        parsed = store(parsed)
        wrappers = _induce_from_parsed(parsed, CONSTANT_SHARE, MIN_PAGES)
    with_wrappers = join_lookup(parsed.drop("fillings"), wrappers, "host", "left")
    extracted = with_wrappers.mapInArrow(
        _extract_batches,
        f"page_id {get_sql_type(pages, 'page_id')}, url string, text string",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def induce_wrappers(
    pages: DataFrame, constant_share: float = CONSTANT_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Learn a wrapper for each ``host`` from all rows of ``pages(url, html)``.

    A wrapper contains the host's ``template`` layout, ``constants`` (the ``slot`` and ``text_hash`` of
    template text) and ``weights`` (the mean ``weight`` of variable text per ``slot``, excluding rare slots).
    Text is constant if it fills its slot on at least ``constant_share`` of the pages with that slot, and on
    at least ``min_pages`` pages. Duplicate pages count once. If even the most variable slot is mostly
    constant, the pages are treated as revisions of one article and ``constants`` is empty. Ties for the most
    common layout go to the longest outline, then to the outline that sorts last.
    """
    return _induce_from_parsed(
        _parse_pages(pages.select("url", "html")), constant_share, min_pages
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``host``, ``outline``, ``blocks`` and ``fillings`` (distinct text hashes per node)."""
    sources = pages.withColumns(
        {"host": extract_host("url"), "html": encode_utf8("html")}
    )
    schema = StructType(
        [*sources.drop("html").schema, StructField("outline", StringType())]
    )
    for name, element_type in (("blocks", _BLOCK_TYPE), ("fillings", _SLOT_VALUE_TYPE)):
        schema.add(name, from_arrow_type(pa.list_(element_type)))
    return sources.mapInArrow(_parse_batches, schema)


def _induce_from_parsed(
    parsed: DataFrame, constant_share: float, min_pages: int
) -> DataFrame:
    distinct_pages = store(
        parsed.where("host != ''")
        .selectExpr("host", "outline", "fillings AS blocks")
        .distinct()
    )

    layouts = distinct_pages.groupBy("host", "outline").count()
    most_common = F.max(F.struct("count", F.length("outline"), "outline"))["outline"]
    hosts = store(
        layouts.groupBy("host").agg(
            most_common.alias("template"), F.sum("count").alias("n_pages")
        )
    )
    align_udf = F.udf(slots_of, "array<bigint>", useArrow=True)
    aligned = layouts.join(hosts, "host").select(
        "host", "outline", align_udf("outline", "template").alias("slots")
    )
    page_slots = join_lookup(distinct_pages, aligned, ["host", "outline"]).select(
        "host",
        F.expr(
            "transform(blocks, b -> struct(slots[b.node] AS slot, b.text_hash, b.weight)) AS blocks"
        ),
    )

    slot_counts = page_slots.select(
        "host", F.explode(F.array_distinct("blocks.slot")).alias("slot")
    )
    slot_counts = slot_counts.groupBy("host", "slot").agg(F.count("*").alias("n_uses"))
    slot_counts = slot_counts.join(hosts, "host").where(
        F.col("n_uses") >= F.col("n_pages") * _RARE_SLOT_SHARE
    )
    slot_values = page_slots.select(
        "host", F.inline("blocks").alias("slot", "text_hash", "weight")
    )
    slot_values = slot_values.groupBy("host", "slot", "text_hash").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight")
    )
    is_constant = F.col("n") >= F.greatest(
        F.col("n_uses") * constant_share, F.lit(min_pages)
    )
    slot_stats = join_lookup(
        slot_values, slot_counts.select("host", "slot", "n_uses"), ["host", "slot"]
    )
    slot_stats = slot_stats.groupBy("host", "slot", "n_uses").agg(
        F.collect_list(F.when(is_constant, F.struct("slot", "text_hash"))).alias(
            "constants"
        ),
        F.sum(F.when(is_constant, 0).otherwise(F.col("weight"))).alias("varying"),
        F.sum("weight").alias("whole"),
    )

    main_slot = F.max(F.struct("varying", "whole"))
    host_stats = slot_stats.groupBy("host").agg(
        F.collect_list(
            F.struct("slot", "n_uses", "constants", "varying", "whole")
        ).alias("slots"),
        (
            main_slot["whole"] - main_slot["varying"]
            >= main_slot["whole"] * _REVISION_SHARE
        ).alias("is_one_article"),
    )
    return hosts.join(host_stats, "host").selectExpr(
        "host",
        "template",
        "if(is_one_article, array(), flatten(slots.constants)) AS constants",
        "transform(slots, s -> struct(s.slot AS slot, if(is_one_article, s.whole, s.varying) / s.n_uses AS weight))"
        " AS weights",
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["html"], _CHUNK_BYTES):
            outlines, page_blocks = zip(
                *map(read_page, decode_utf8(batch["html"][chunk]))
            )
            distinct = (
                {(b.node, text_hash(b.text)): round(b.weight) for b in blocks}
                for blocks in page_blocks
            )
            slot_values = [
                [(*key, weight) for key, weight in page.items()] for page in distinct
            ]
            passthrough = batch[chunk].drop_columns("html")
            new_columns = [
                pa.array(outlines),
                _to_list_array(page_blocks, _BLOCK_TYPE),
                _to_list_array(slot_values, _SLOT_VALUE_TYPE),
            ]
            yield pa.record_batch(
                [*passthrough.columns, *new_columns],
                [*passthrough.column_names, "outline", "blocks", "fillings"],
            )


def _to_list_array(
    rows_by_page: Sequence[Sequence[tuple]], element_type: pa.StructType
) -> pa.ListArray:
    values = pa.array([row for page in rows_by_page for row in page], element_type)
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_bounds(list(map(len, rows_by_page))), pa.int32()), values
    )


def _iter_page_blocks(page_blocks: pa.ListArray) -> Iterator[list[Block]]:
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in page_blocks.flatten().flatten()
    )
    blocks = map(Block, *fields)
    return (list(islice(blocks, n)) for n in page_blocks.value_lengths().to_pylist())


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(_LAYOUT_CACHE_SIZE)
    def align_layout(outline: str, template: str | None) -> tuple[Tree, list[int]]:
        return Tree(outline), slots_of(outline, template or outline)

    for batch in batches:
        for offset in range(0, len(batch), _CHUNK_PAGES):
            pages = batch.slice(offset, _CHUNK_PAGES)
            texts = pa.array(list(_extract_articles(pages, align_layout)), pa.string())
            yield pages.select(["page_id", "url"]).append_column("text", texts)


def _extract_articles(pages: pa.RecordBatch, align_layout: Callable) -> Iterator[str]:
    wrappers = {}
    parsed = zip(
        pages["host"].to_pylist(),
        pages["outline"].to_pylist(),
        _iter_page_blocks(pages["blocks"]),
    )
    for row, (host, outline, blocks) in enumerate(parsed):
        if host not in wrappers:
            template, constants, weights = (
                pages[name][row].as_py()
                for name in ("template", "constants", "weights")
            )
            constants = {
                (entry["slot"], entry["text_hash"]) for entry in constants or ()
            }
            wrappers[host] = (
                template,
                constants,
                {entry["slot"]: entry["weight"] for entry in weights or ()},
            )
        template, constants, weights = wrappers[host]
        yield _extract_article(
            *align_layout(outline, template), blocks, constants, weights
        )


def _extract_article(
    layout: Tree,
    slots: list[int],
    blocks: list[Block],
    constants: Set,
    weights: Mapping[int, float],
) -> str:
    variable_mask = [
        not constants or (slots[block.node], text_hash(block.text)) not in constants
        for block in blocks
    ]
    subtree_weights = [0.0] * len(slots)
    for block in compress(blocks, variable_mask):
        subtree_weights[block.node] = weights.get(
            slots[block.node], subtree_weights[block.node] + block.weight
        )
    for node in range(len(slots) - 1, 0, -1):
        subtree_weights[layout.parents[node]] += subtree_weights[node]

    container = _find_content_container(layout, subtree_weights)
    content_blocks = _select_content_blocks(layout, container, blocks, variable_mask)
    if not any(layout.tags[block.node] == "h1" for block in content_blocks):
        headlines = [
            block
            for block in compress(blocks, variable_mask)
            if layout.tags[block.node] == "h1" and block.node < container
        ]
        content_blocks = headlines[-1:] + content_blocks
    return "\n\n".join(block.text for block in content_blocks)


def _select_content_blocks(
    layout: Tree, container: int, blocks: list[Block], variable_mask: list[bool]
) -> list[Block]:
    """Return the span from the first to the last variable, non-doubtful block in ``container``, plus leading headings."""
    atomic_roots = {container: None}
    for node, (parent, tag) in enumerate(zip(layout.parents, layout.tags)):
        if parent in atomic_roots:
            atomic_roots[node] = atomic_roots[parent] or (
                node if tag in _ATOMIC_TAGS else None
            )
    candidates = [
        (block, is_variable and not block.is_doubtful)
        for block, is_variable in zip(blocks, variable_mask)
        if block.node in atomic_roots
    ]
    content_roots = {
        atomic_roots[block.node] for block, is_content in candidates if is_content
    } - {None}
    content_indices = [
        i
        for i, (block, is_content) in enumerate(candidates)
        if is_content or atomic_roots[block.node] in content_roots
    ]
    if not content_indices:
        return []
    start = content_indices[0]
    while container and start and candidates[start - 1][0].is_heading:
        start -= 1
    return [block for block, _ in candidates[start : content_indices[-1] + 1]]


def _find_content_container(layout: Tree, subtree_weights: list[float]) -> int:
    """Find the article's root by descending while one child has most of the variable text and no sibling continues it."""
    semantic_nodes = [
        layout.tags.index(tag)
        for tag in ("article", "main")
        if layout.tags.count(tag) == 1
    ]
    node = next(
        (
            node
            for node in semantic_nodes
            if subtree_weights[node] >= _NEGLIGIBLE_SHARE * subtree_weights[0]
        ),
        0,
    )
    while layout.tags[node] != "article" and (children := layout.children[node]):
        heaviest = max(children, key=subtree_weights.__getitem__)
        has_continuation = any(
            _is_continuation(layout, subtree_weights, heaviest, child)
            for child in children
            if child != heaviest
        )
        if (
            layout.tags[heaviest] not in _CONTAINER_TAGS
            or 2 * subtree_weights[heaviest] <= subtree_weights[node]
            or has_continuation
        ):
            break
        node = heaviest
    return node


def _is_continuation(
    layout: Tree, subtree_weights: list[float], node: int, sibling: int
) -> bool:
    """Return whether ``sibling`` continues the text of ``node``.

    It must be a paragraph with positive weight, or a section or same-label element with non-negligible weight.
    """
    label = layout.labels[sibling]
    is_similar = label == layout.labels[node] and label not in (
        "div",
        "table",
        "td",
        "tr",
    )
    is_similar = (
        is_similar
        or layout.tags[sibling] == layout.tags[node] == "section"
        and layout.parents[node] > 0
    )
    return (
        subtree_weights[sibling] > 0
        if label == "p"
        else is_similar
        and subtree_weights[sibling] > _NEGLIGIBLE_SHARE * subtree_weights[node]
    )
