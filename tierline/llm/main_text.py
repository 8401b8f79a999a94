"""Main content extraction from web pages by composite text density (Sun, Song and Liao 2011).

Prose has many characters per tag and few of them in links. Each element is scored by this
link-adjusted density, and the container with the highest sum of child densities is the top
candidate. The minimum density on the path from the body to that candidate is the per-page
threshold for including other content. Elements marked as boilerplate count as links.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from tierline.llm import dom
from tierline.llm.batches import add_computed_columns, to_python_strings
from tierline.llm.columns import text_or_empty
from tierline.llm.dom import Node

# An unmarked subtree needs this fraction of the top candidate's text to count as a continuation.
MIN_RATIO_TO_BEST = 0.25
# A comment thread (entries that start with a byline) must outscore any article 10x to be selected.
THREAD_WEIGHT = 0.1
MAX_BYLINE_CHARS = 60

_HEADING_TAGS = frozenset({"h1", "h2", "h3"})
_THREAD_ENTRY_TAGS = dom.CONTAINER_TAGS - {"td"} | {"li"}
_CONTAINER_AND_LIST_TAGS = dom.CONTAINER_TAGS | {"ul", "ol"}


def extract(pages_df: DataFrame) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its length in code points, ``n_chars``.

    The text is empty if the page is null, empty or all boilerplate. Malformed, deeply nested and
    very long markup is supported.

    Density ties go to the first container. Duplicate rows get identical results, and empty input
    returns no rows. Other columns are preserved, including nulls, unless an output column has
    the same name.
    """

    def extract_chunk(chunk: pa.Array) -> list[list]:
        texts = [main_text(html) for html in to_python_strings(chunk)]
        return [texts, [len(text) for text in texts]]

    output_columns = {"text": "string", "n_chars": "bigint"}
    return add_computed_columns(
        pages_df, text_or_empty("html"), output_columns, extract_chunk, 2**20
    )


def main_text(html: str) -> str:
    """Return a page's content blocks in document order, one per line, with whitespace collapsed.

    A ``<br>`` ends a block. If containers have equal density sums, the first one is selected.
    """
    nodes, fragments = dom.parse(html)
    content_nodes = _select_content_nodes(nodes)
    content_fragments = (
        (block_index, text)
        for element, block, block_index, text in fragments
        if block in content_nodes and not element.is_furniture
    )
    blocks = (
        "".join(text for _, text in group)
        for _, group in groupby(content_fragments, lambda fragment: fragment[0])
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by the logarithm of the inverse link density."""
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    tags = max(tags, 1)
    link_tags = max(link_tags, 1)
    base = log(chars / non_link_chars * link_chars + page_link_ratio * chars + e)
    return chars / tags * log(chars / link_chars * tags / link_tags, base)


def _select_content_nodes(nodes: Sequence[Node]) -> set[Node]:
    """Return the elements that make up the main content."""
    density, density_sums = _compute_densities(nodes)
    thread_nodes = _find_comment_threads(nodes)
    containers = (
        node
        for node in nodes
        if node.tag in dom.CONTAINER_TAGS and not node.is_furniture
    )
    top_candidate = max(
        containers,
        key=lambda node: density_sums[node]
        * (THREAD_WEIGHT if node in thread_nodes else 1),
    )
    if not density_sums[top_candidate]:
        return set()
    path = list(_self_and_ancestors(top_candidate))
    threshold = min(density[node] for node in path)
    dense_nodes = {
        node for node in nodes if density[node] >= threshold and not node.is_furniture
    }
    # An enclosing <article> contains the headline and lead as well as the top candidate.
    article = next((node for node in path if node.tag == "article"), None)
    excluded_nodes = thread_nodes
    if article:
        path, excluded_nodes = path[
            path.index(article) :
        ], thread_nodes | _find_articles_with_heading(nodes)
    roots = _expand_main_content(nodes, path, dense_nodes - excluded_nodes, density)
    content_nodes = set()
    for node in nodes:
        is_link_list = (
            node.tag in _CONTAINER_AND_LIST_TAGS
            and node.link_tags > 1
            and node.link_chars > _non_link_chars(node)
        )
        is_boilerplate = node.is_furniture or (is_link_list and node not in dense_nodes)
        if node in roots or (node.parent in content_nodes and not is_boilerplate):
            content_nodes.add(node)
    return content_nodes


def _compute_densities(
    nodes: Sequence[Node],
) -> tuple[Mapping[Node, float], Mapping[Node, float]]:
    """Return each element's composite density and the sum of its children's densities."""
    link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    density, density_sums = {}, defaultdict(float)
    for node in nodes:
        counts = node.chars, node.link_chars, node.tags, node.link_tags
        density[node] = composite_density(*counts, link_ratio)
        density_sums[node.parent] += density[node]
        if not (node.in_link or node.is_furniture):
            # Text directly inside an element counts as an extra child.
            density_sums[node] += composite_density(node.own_chars, 0, 0, 0, link_ratio)
    return density, density_sums


def _find_comment_threads(nodes: Sequence[Node]) -> set[Node]:
    """Find lists of similar entries with bylines (e.g. unmarked comments) and their descendants."""

    def has_byline(entry: Node) -> bool:
        first = next((child for child in entry.children if child.chars), entry)
        return first.tag not in _HEADING_TAGS and first.chars < min(
            MAX_BYLINE_CHARS, entry.chars / 2
        )

    thread_nodes = set()
    for node in nodes:
        entries = [
            child
            for child in node.children
            if child.tag in _THREAD_ENTRY_TAGS and has_byline(child)
        ]
        if node.parent in thread_nodes:
            thread_nodes.add(node)
        elif len(entries) > 1:
            kind_counts = Counter(
                entry.kind for entry in entries if not entry.has_title
            )
            repeated_entries = [
                entry for entry in entries if kind_counts[entry.kind] > 1
            ]
            if (
                2 * sum(entry.chars for entry in repeated_entries) > node.chars
                and not node.has_title
            ):
                thread_nodes.add(node)
    return thread_nodes


def _find_articles_with_heading(nodes: Sequence[Node]) -> set[Node]:
    """Find ``<article>`` elements with a heading, which are new articles, not continuations."""
    heading_ancestors = set()
    for node in reversed(nodes):
        if node.tag in _HEADING_TAGS or node in heading_ancestors:
            heading_ancestors.add(node.parent)
    return {
        node for node in nodes if node.tag == "article" and node in heading_ancestors
    }


def _expand_main_content(
    nodes: Sequence[Node],
    path: Sequence[Node],
    dense_nodes: set[Node],
    density: Mapping[Node, float],
) -> set[Node]:
    """Expand the top candidate to include dense subtrees that continue it, and its headline."""
    top_candidate = path[0]
    node_index = {node: index for index, node in enumerate(nodes)}
    has_sibling_headline = top_candidate.parent and any(
        node.tag == "h1" for node in top_candidate.parent.children
    )
    may_be_multipart = (
        top_candidate.tag == "section" or top_candidate.classes or has_sibling_headline
    )

    def is_continuation(node: Node, path_node: Node) -> bool:
        if path_node is top_candidate and node.tag not in dom.CONTAINER_TAGS:
            return not top_candidate.has_title and node.parent is not nodes[0]
        if node.kind != path_node.kind or (
            top_candidate.has_title and node_index[node] < node_index[top_candidate]
        ):
            return False
        is_long_enough = _non_link_chars(node) >= MIN_RATIO_TO_BEST * _non_link_chars(
            top_candidate
        )
        is_dense_enough = 2 * density[node] >= density[path_node]
        return bool(path_node is top_candidate and may_be_multipart) or (
            is_long_enough and is_dense_enough
        )

    # Treat ancestors as wrappers of the top candidate as long as they add little text to it.
    wrappers = (
        path_node
        for path_node in path[:-1]
        if _non_link_chars(path_node) < 2 * _non_link_chars(top_candidate)
    )
    siblings = (
        (node, path_node)
        for path_node in wrappers
        for node in path_node.parent.children
        if node != path_node
    )
    roots = {
        top_candidate,
        *(
            node
            for node, path_node in siblings
            if node in dense_nodes and is_continuation(node, path_node)
        ),
    }
    headlines = [
        node
        for node in nodes[: node_index[top_candidate]]
        if node.tag == "h1" and _non_link_chars(node)
    ]
    if headlines and not top_candidate.has_title:
        path_nodes = set(path)
        combined_path_nodes = {*path, *_self_and_ancestors(headlines[-1])}
        nodes_between = nodes[node_index[headlines[-1]] : node_index[top_candidate]]
        lead_nodes = [
            node
            for node in nodes_between
            if node.parent in combined_path_nodes and node not in path_nodes
        ]
        # A headline separated from the article by a navigation menu is the site name.
        if all(
            node in dense_nodes or not node.link_chars or node.is_hinted
            for node in lead_nodes
        ):
            roots.update(lead_nodes[:1], dense_nodes.intersection(lead_nodes))
    return roots


def _non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def _self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
