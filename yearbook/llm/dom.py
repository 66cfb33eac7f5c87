"""A lenient, non-recursive HTML parser that converts a page to a flat list of nodes in linear time."""

from __future__ import annotations

import html
import re
from collections import defaultdict

# Tag names, grouped by their parsing and layout rules in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_PARAGRAPH_TAGS = frozenset("blockquote dd figcaption li p pre td".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_IMPLICIT_TAGS = frozenset({"html", "head", "body"})

# Every alternative matches to the end of the page if unterminated, which avoids backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE | re.ASCII)
    for name in RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# A numeric character reference this long is not a valid code point and can exceed the digit limit of ``int``.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{64,};?")


class DomTree:
    """A page's nodes in document order. Node 0 is the body, and each subtree is a contiguous range of nodes.

    Text nodes have no name. ``contents`` holds the decoded text of a text node or the raw attributes of an element.
    Comments, scripts, styles and other raw-text elements are skipped.
    """

    def __init__(self, page: str) -> None:
        self.names: list[str | None] = ["body"]
        self.contents = [""]
        self.parents = [0]
        self.ends = [0]
        self._open, self._depths = [0], defaultdict(int)
        position = 0
        while markup := _MARKUP_PATTERN.search(page, position):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            closing, name, attributes = markup.groups()
            if name is None or (name := name.lower()) in _IMPLICIT_TAGS:
                continue
            if closing and name != "br":
                self._close(name)
            elif name in RAW_TEXT_TAGS:
                position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
            else:
                self._start(name, attributes)
        self._add_text(page[position:])
        for node in self._open:
            self.ends[node] = len(self.names)

    def attributes(self, node: int) -> dict[str, str]:
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(self.contents[node])
        }

    def children(self, node: int) -> list[int]:
        child_nodes, child = [], node + 1
        while child < self.ends[node]:
            child_nodes.append(child)
            child = self.ends[child]
        return child_nodes

    def path(self, node: int) -> list[int]:
        """Return the node and its ancestors, up to the body."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parents[nodes[-1]])
        return nodes

    def _add(self, name: str | None, content: str) -> None:
        self.names.append(name)
        self.contents.append(content)
        self.parents.append(self._open[-1])
        self.ends.append(len(self.names))

    def _add_text(self, text: str) -> None:
        self._add(
            None,
            (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            ),
        )

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._close("p")
            tags_to_close = (
                HEADING_TAGS
                if name in HEADING_TAGS
                else _IMPLIED_END_TAGS.get(name, ())
            )
            while self.names[self._open[-1]] in tags_to_close:
                self._close(self.names[self._open[-1]])
        elif name == "a":
            self._close("a")
        self._add(name, attributes)
        if name not in VOID_TAGS and (
            name in BLOCK_TAGS
            or not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._open.append(len(self.names) - 1)
            self._depths[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, along with its open descendants."""
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            node = self._open.pop()
            self.ends[node] = len(self.names)
            self._depths[self.names[node]] -= 1


class SubtreeCounts:
    """Per-node counts of the characters, link characters, tags, links and paragraphs that each node contains."""

    def __init__(self, tree: DomTree) -> None:
        totals = [[0] * len(tree.names) for _ in range(5)]
        (
            self.characters,
            self.link_characters,
            self.tags,
            self.links,
            self.paragraphs,
        ) = totals
        for node in range(len(tree.names) - 1, 0, -1):
            name = tree.names[node]
            parent = tree.parents[node]
            if name is None:
                self.characters[node] = len(tree.contents[node].strip())
            elif name == "a":
                self.link_characters[node] = self.characters[node]
            self.characters[parent] += self.characters[node]
            self.link_characters[parent] += self.link_characters[node]
            self.tags[parent] += self.tags[node] + (name is not None)
            self.links[parent] += self.links[node] + (name == "a")
            self.paragraphs[parent] += self.paragraphs[node] + (name in _PARAGRAPH_TAGS)
