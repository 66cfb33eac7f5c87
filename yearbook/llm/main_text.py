"""Extracts the main text of web pages using composite text density.

The metric comes from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011):
characters per tag, penalized for characters and tags that belong to links.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.llm import page_cues
from yearbook.llm.batches import sliced_udf, sanitize_text
from yearbook.llm.columns import evaluate_once
from yearbook.llm.dom import BLOCK_TAGS, HEADING_TAGS, SubtreeCounts, DomTree

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LIST_TAGS = frozenset("div dl ol section table ul".split())
_LINK_DENSITY_THRESHOLD = 0.8


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``, without a shuffle. See ``main_text``.

    Null, empty and boilerplate-only pages produce an empty string. Pages of any length or depth are parsed
    in full, even if malformed. Duplicate rows are preserved, and empty input returns no rows. Other
    columns pass through; any with the name of an output column is overwritten.
    """
    extract_udf = sliced_udf(
        lambda batch: pa.array(map(main_text, batch.to_pylist()), pa.string()), "string"
    )
    extracted = pages.withColumn(
        "text", evaluate_once(extract_udf(sanitize_text(html)))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(page: str) -> str:
    """Return a page's article text, one block per line, with whitespace collapsed and HTML entities decoded.

    The core node is the container with the highest sum of child densities; ties go to the first. Markup
    heuristics only weight those sums; see ``page_cues``. The article is then expanded from the core towards
    the body until it includes the title. The minimum density on the core-to-body path is the threshold for
    ambiguous nodes: link lists, nodes with a suspect class or id, and siblings when there is no title.
    """
    tree = DomTree(page)
    counts = SubtreeCounts(tree)
    density = compute_text_densities(counts)
    weights = page_cues.weights(tree, counts)
    density_sums = compute_density_sums(tree, density, weights)
    priors = page_cues.compute_node_priors(tree, weights)
    containers = (
        node for node, name in enumerate(tree.names) if name in _CONTAINER_TAGS
    )
    path = tree.path(
        max(containers, key=lambda node: density_sums[node] * priors[node])
    )
    threshold = min(density[node] for node in path)
    max_density = max(density[node] for node in path)
    title_ancestors = page_cues.find_title_ancestors(tree, weights)
    root = page_cues.find_article_root(tree, path, title_ancestors)

    def is_content(node: int) -> bool:
        if weights[node] == page_cues.SUSPECT:
            has_heading = any(
                tree.names[child] in HEADING_TAGS for child in tree.children(node)
            )
            is_prose = (
                counts.paragraphs[node]
                and 2 * counts.link_characters[node] < counts.characters[node]
            )
            return is_prose and (
                has_heading
                or tree.names[node] == "section"
                or density[node] >= threshold
            )
        if weights[node] < 1:
            return weights[node] * density[node] > max_density
        is_link_heavy = (
            counts.link_characters[node]
            >= _LINK_DENSITY_THRESHOLD * counts.characters[node]
        )
        is_link_list = (
            is_link_heavy and counts.links[node] > 1 and tree.names[node] in _LIST_TAGS
        )
        return not is_link_list or density[node] > max(threshold, density[0])

    def is_similar_to_core(node: int) -> bool:
        return (
            node in title_ancestors
            or counts.paragraphs[node] > 0
            or not counts.paragraphs[path[0]]
        )

    def continues_article(node: int, path_node: int) -> bool:
        if tree.names[node] not in _CONTAINER_TAGS:
            return (
                root > 0
                or tree.names[node] in HEADING_TAGS
                or density[node] >= threshold
            )
        is_sibling_section = tree.names[node] == tree.names[path_node] == "section"
        return is_similar_to_core(node) and (
            root > 0
            or is_sibling_section
            or node in title_ancestors
            or density[node] >= threshold
        )

    keep_mask = list(map(is_content, range(len(density))))
    if tree.names[root] != "article":
        for path_node, parent in zip(path, path[1 : path.index(root) + 1]):
            for node in tree.children(parent):
                keep_mask[node] = keep_mask[node] and continues_article(node, path_node)
    if path == [0]:
        for node in tree.children(0):
            keep_mask[node] = keep_mask[node] and (
                tree.names[node] not in _CONTAINER_TAGS or is_similar_to_core(node)
            )
    for node in path:
        keep_mask[node] = weights[node] > 0
    return "\n".join(_extract_text_blocks(tree, root, keep_mask))


def compute_text_densities(counts: SubtreeCounts) -> list[float]:
    """Compute the composite text density of every node."""
    page_link_ratio = max(counts.link_characters[0], 1) / max(counts.characters[0], 1)

    def compute_density(chars: int, link_chars: int, tags: int, links: int) -> float:
        if not chars:
            return 0.0
        base = math.log(
            chars / max(chars - link_chars, 1) * link_chars
            + page_link_ratio * chars
            + math.e
        )
        log_inverse_link_ratio = math.log(
            chars / (link_chars or 1) * (tags or 1) / (links or 1)
        )
        # Clamp the log base: it tends to 1 on a page without links, which would inflate the density of short nodes.
        return chars / (tags or 1) * log_inverse_link_ratio / math.log(max(base, 2.0))

    return list(
        map(
            compute_density,
            counts.characters,
            counts.link_characters,
            counts.tags,
            counts.links,
        )
    )


def compute_density_sums(
    tree: DomTree, density: list[float], weights: list[float]
) -> list[float]:
    """Compute the weighted sum of child densities for every node."""
    sums = [0.0] * len(density)
    for node in range(1, len(density)):
        sums[tree.parents[node]] += weights[node] * density[node]
    return sums


def _extract_text_blocks(tree: DomTree, root: int, keep_mask: list[bool]) -> list[str]:
    """Return a subtree's non-empty text blocks, split at block element boundaries and line breaks."""
    blocks, block_ends, node = [[]], set(), root
    while node < tree.ends[root]:
        name = tree.names[node]
        if node in block_ends or name in BLOCK_TAGS or name == "br":
            blocks.append([])
        if name in BLOCK_TAGS:
            block_ends.add(tree.ends[node])
        if name is None and keep_mask[node]:
            blocks[-1].append(tree.contents[node])
        node = node + 1 if keep_mask[node] else tree.ends[node]
    return [text for block in blocks if (text := " ".join("".join(block).split()))]
