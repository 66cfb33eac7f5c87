"""Markup heuristics for locating a page's article, expressed as multipliers on text density.

Only nodes that HTML itself defines as non-content or peripheral get zero weight. A class or id can be
misleading, so it only lowers the weight, and a sufficiently dense subtree is selected regardless of its name.
"""

from __future__ import annotations

import re

from yearbook.llm.dom import BLOCK_TAGS, HEADING_TAGS, SubtreeCounts, DomTree

# Weights for a node whose class or id has only boilerplate words, and for one that mixes them with other words.
MARKED, SUSPECT = 0.01, 0.5
# Multiplier on a node's prior for each cue: under a title, inside an ``article``, or a direct parent of paragraphs.
_CUE_WEIGHT = 10.0

# Elements and ARIA roles that are never part of an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Words in a class or id that indicate boilerplate, and generic layout words that are ignored when matching.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments consent cookie
    cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies responses share sharing sidebar social sponsor sponsored subscribe""".split()
)
_GENERIC_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container form icons inline item left links list main page
    panel posts reader right section signup site slot stories top unit user widget wrap wrapper""".split()
)
# Headings that only introduce a comment section, such as "12 replies" or "Comments (3)".
_COMMENT_WORDS_PATTERN = "(?:comments|replies|responses)"
_THREAD_HEADING_PATTERN = re.compile(
    rf"(?:\d+ )?(?:reader |user )?{_COMMENT_WORDS_PATTERN}[\W\d]*|\d+ {_COMMENT_WORDS_PATTERN} (?:on|to) .*"
)
_AD_CLASS_PATTERN = re.compile(r"(?:^|\s)(?:ads?|advert|promo|sponsored)[-_]")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", "br"}
_BYLINE_CHARACTERS, _THREAD_SHARE = 80, 0.8


def weights(tree: DomTree, counts: SubtreeCounts) -> list[float]:
    """Return each node's own (non-inherited) weight: 0, ``MARKED``, ``SUSPECT`` or 1."""
    node_weights = [1.0] * len(tree.names)
    in_article = [False] * len(tree.names)
    last_paragraphs = {
        tree.parents[node]: node for node, name in enumerate(tree.names) if name == "p"
    }
    first_paragraph = tree.names.index("p") if last_paragraphs else len(node_weights)
    for node in range(1, len(node_weights)):
        name, parent = tree.names[node], tree.parents[node]
        in_article[node] = in_article[parent] or name == "article"
        if name in _BOILERPLATE_TAGS:
            node_weights[node] = 0.0
        elif name and name != "a" and tree.contents[node]:
            node_weights[node] = _weight_by_attributes(tree, node)
        is_outside_article = not in_article[node]
        is_banner = (
            name == "header"
            and is_outside_article
            and not _is_article_header(tree, counts, node)
        )
        is_trailing = max(first_paragraph, last_paragraphs.get(parent, 0)) < node
        is_thread = (
            name in BLOCK_TAGS and is_trailing and _is_thread(tree, counts, node)
        )
        if (
            name == "form"
            or is_banner
            or is_thread
            and (is_outside_article or _is_comment_thread(tree, node))
        ):
            node_weights[node] = min(node_weights[node], MARKED)
    for node in _find_subtrees_after_article(tree, counts):
        node_weights[node] = min(node_weights[node], MARKED)
    return node_weights


def compute_node_priors(tree: DomTree, node_weights: list[float]) -> list[float]:
    """Compute each node's unnormalized prior for being the article's core node, before considering text density."""
    title_scopes = {
        _get_title_scope(tree, node)
        for node, name in enumerate(tree.names)
        if name == "h1"
    }
    prose_parents = {
        parent for parent, name in zip(tree.parents, tree.names) if name in _PROSE_TAGS
    }
    inherited_weights = [1.0] * len(node_weights)
    cues = [(False, False)] * len(node_weights)
    for node in range(1, len(node_weights)):
        parent = tree.parents[node]
        inherited_weights[node] = min(inherited_weights[parent], node_weights[node])
        cues[node] = (
            cues[parent][0] or node in title_scopes,
            cues[parent][1] or tree.names[node] == "article",
        )
    return [
        weight * _CUE_WEIGHT ** (sum(cues[node]) + (node in prose_parents))
        for node, weight in enumerate(inherited_weights)
    ]


def find_title_ancestors(tree: DomTree, node_weights: list[float]) -> set[int]:
    """Return the nodes that contain an ``h1``, ignoring any nested in a boilerplate descendant."""
    ancestors = set()
    for node in range(len(node_weights) - 1, 0, -1):
        if node_weights[node] > MARKED and (
            node in ancestors or tree.names[node] == "h1"
        ):
            ancestors.add(tree.parents[node])
    return ancestors


def find_article_root(tree: DomTree, path: list[int], title_ancestors: set[int]) -> int:
    """Return the node on the core-to-body path that bounds the article, falling back to the body."""
    article = next((node for node in path if tree.names[node] == "article"), 0)
    if article and (
        article in title_ancestors
        or not tree.parents[article]
        or tree.parents[article] not in title_ancestors
    ):
        return article
    main_sections = {
        node
        for node in path
        if (tree.names[node], tree.names[tree.parents[node]]) == ("section", "main")
    }
    candidates = (
        node
        for node in path
        if tree.names[node] == "main"
        or node in title_ancestors
        and node not in main_sections
    )
    return next(candidates, 0)


def _weight_by_attributes(tree: DomTree, node: int) -> float:
    attributes = tree.attributes(node)
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or attributes.get("role") in _BOILERPLATE_ROLES:
        return 0.0
    if _AD_CLASS_PATTERN.search(attributes.get("class", "")):
        return MARKED
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    label_words = (
        {word.lower() for word in _WORD_PATTERN.findall(label)} - _GENERIC_LAYOUT_WORDS
        for label in labels
    )
    label_weights = (
        MARKED if words <= _BOILERPLATE_WORDS else SUSPECT
        for words in label_words
        if words & _BOILERPLATE_WORDS
    )
    return 1.0 if tree.names[node] in HEADING_TAGS else min(label_weights, default=1.0)


def _is_article_header(tree: DomTree, counts: SubtreeCounts, header: int) -> bool:
    """Return whether a ``header`` outside an ``article`` is a content header rather than the site banner."""
    parent = tree.parents[header]
    has_heading = any(
        tree.names[child] in HEADING_TAGS for child in tree.children(header)
    )
    return (
        tree.names[parent] == "main"
        or parent > 0
        and has_heading
        and counts.links[header] < 3
    )


def _is_thread(tree: DomTree, counts: SubtreeCounts, node: int) -> bool:
    """Return whether a node consists mostly of similarly structured posts that each start with a short byline."""
    if counts.tags[node] < 4:
        return False
    lengths_by_structure: dict[tuple, list[int]] = {}
    for post in tree.children(node):
        if tree.names[post] in ("article", "div", "li", "section"):
            byline, *rest = [
                child for child in tree.children(post) if counts.characters[child]
            ] or [post]
            has_byline = counts.characters[byline] <= _BYLINE_CHARACTERS and tree.names[
                byline
            ] not in ("h1", "h2", "h3")
            if has_byline and any(tree.names[part] in BLOCK_TAGS for part in rest):
                lengths_by_structure.setdefault(
                    (tree.names[post], tree.names[byline]), []
                ).append(counts.characters[post])
    has_own_prose = any(
        tree.names[child] in ("h1", "p") for child in tree.children(node)
    )
    min_characters = _THREAD_SHARE * counts.characters[node]
    return not has_own_prose and any(
        len(lengths) > 1 and sum(lengths) >= min_characters
        for lengths in lengths_by_structure.values()
    )


def _is_comment_thread(tree: DomTree, thread: int) -> bool:
    """Return whether a thread inside an article is explicitly a comment section, since Q&A has the same structure.

    Checks for a comments heading, or for the markup the HTML spec suggests: nested articles that each have a footer.
    """
    children = tree.children(thread)
    posts = [child for child in children if tree.names[child] == "article"]
    if len(posts) > 1 and all(
        any(tree.names[part] == "footer" for part in tree.children(post))
        for post in posts
    ):
        return True
    heading = next(
        (child for child in children if tree.names[child] in HEADING_TAGS), None
    )
    heading_nodes = range(heading, tree.ends[heading]) if heading else ()
    words = (
        "".join(
            tree.contents[node] for node in heading_nodes if tree.names[node] is None
        )
        .lower()
        .split()
    )
    return _THREAD_HEADING_PATTERN.fullmatch(" ".join(words)) is not None


def _find_subtrees_after_article(tree: DomTree, counts: SubtreeCounts) -> list[int]:
    """Return the subtrees after a page's only ``article`` if it has paragraphs, unless they have an ``h1`` and it does not."""
    if tree.names.count("article") != 1:
        return []
    article = tree.names.index("article")
    end = tree.ends[article]
    if (
        not counts.paragraphs[article]
        or "h1" in tree.names[end:]
        and "h1" not in tree.names[article:end]
    ):
        return []
    return [
        node for node in range(end, len(tree.names)) if tree.parents[node] < article
    ]


def _get_title_scope(tree: DomTree, title: int) -> int:
    parent = tree.parents[title]
    return (
        tree.parents[parent] if tree.names[parent] in ("header", "hgroup") else parent
    )
