"""Parse HTML into a tree of text blocks, tolerating malformed markup and arbitrarily deep nesting."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

from heliovane.llm.pages import markup

# Counts aggregated over each subtree. Cues are keywords that indicate boilerplate; main_chars is the training label.
NODE_COUNT_FIELDS = (
    "chars",
    "link_chars",
    "main_chars",
    "marks",
    "cues",
    "legal_lines",
    "tags",
    "controls",
)
_CHARS, _LINK_CHARS, _MAIN_CHARS, _MARKS, _CUES, _LEGAL_LINES, _TAGS, _CONTROLS = range(
    len(NODE_COUNT_FIELDS)
)

_TAG_PATTERN = (
    r"""(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
)
_MARKUP_PATTERN = re.compile(
    rf"<(?:{_TAG_PATTERN}|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))", re.DOTALL
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in markup.UNRENDERED_TAGS
}
_BOILERPLATE_CUE_PATTERN = re.compile(
    "©|rights reserved|cookie|privacy|subscribe|newsletter|advertis|sponsored|comment|reply|share this|log in"
)
_COPYRIGHT_LINE_PATTERN = re.compile(
    r"\s*+(?:©|(?:copyright|\(c\))\s*+(?:©|\(c\)|[0-9]{4}))", re.IGNORECASE
)
# A trailing slash in an unquoted attribute value, as in src=/js/, is part of that value.
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
# Python rejects integer strings with thousands of digits, and no valid code point needs more than seven.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """An element that contains text, or a text node that is a sibling of such elements.

    Its subtree spans the nodes from its own index to ``end``, and its text spans the fragments from ``first_piece`` to
    ``end_piece`` (ends exclusive). ``before`` and ``after`` are the page's cumulative counts at its start and end.
    """

    tag: str
    traits: markup.ElementTraits
    parent: int
    depth: int
    first_piece: int
    before: tuple[int, ...]
    after: tuple[int, ...] = ()
    end_piece: int = 0
    end: int = 0


class Page:
    """A parsed page: its ``nodes`` in document order, root first, and its decoded text fragments in ``pieces``."""

    def __init__(
        self, html: str, traits_cache: dict[tuple[str, str], markup.ElementTraits]
    ) -> None:
        self.nodes: list[Node] = []
        self.pieces: list[str] = []
        self._known_traits = traits_cache
        self._tallies = [0] * len(NODE_COUNT_FIELDS)
        # Stack of open elements, each as (tag, is_node, in_link, is_main).
        self._elements = [("", True, False, False)]
        self._places: dict[str, list[int]] = defaultdict(lambda: [0])
        self._blocks, self._open_nodes = [0], []
        self._start_node("", self._traits("", ""))
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            position, (slash, tag, attributes) = match.end(), match.groups()
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag := tag.lower(), attributes)
                if tag in _END_TAG_PATTERNS and (
                    tag in ("script", "style")
                    or not _SELF_CLOSING_PATTERN.search(attributes)
                ):
                    position = _END_TAG_PATTERNS[tag].search(html, position).end()
        self._text(html[position:])
        self._close_from(0)

    def text(self, keep_mask: list[bool]) -> str:
        """Return the page text with whitespace collapsed, omitting subtrees for which ``keep_mask`` is false."""
        fragments, index = self.pieces.copy(), 0
        while index < len(self.nodes):
            node = self.nodes[index]
            if not keep_mask[index]:
                fragments[node.first_piece : node.end_piece] = " " * (
                    node.end_piece - node.first_piece
                )
            index = index + 1 if keep_mask[index] else node.end
        return " ".join("".join(fragments).split())

    def _traits(self, tag: str, attributes: str) -> markup.ElementTraits:
        if (tag, attributes) not in self._known_traits:
            self._known_traits[tag, attributes] = markup.parse_element_traits(
                tag, attributes
            )
        return self._known_traits[tag, attributes]

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if n_chars := len(text.strip()):
            if self.nodes[self._open_nodes[-1]].tag != markup.TEXT_NODE_TAG:
                self._start_node(markup.TEXT_NODE_TAG, self._traits("", ""))
            _, _, in_link, is_main = self._elements[-1]
            self._tallies[_CHARS] += n_chars
            self._tallies[_LINK_CHARS] += n_chars * in_link
            self._tallies[_MAIN_CHARS] += n_chars * is_main
            self._tallies[_MARKS] += text.count(".") + text.count(",")
            self._tallies[_CUES] += bool(_BOILERPLATE_CUE_PATTERN.search(text.lower()))
            self._tallies[_LEGAL_LINES] += bool(_COPYRIGHT_LINE_PATTERN.match(text))
        self.pieces.append(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in markup.BLOCK_TAGS
        if is_block and tag != "br":
            self._imply_ends(tag)
        self._tallies[_TAGS] += 1
        self._tallies[_CONTROLS] += tag in markup.FORM_CONTROL_TAGS
        if is_block:
            self.pieces.append(" ")
        if (
            tag in markup.VOID_TAGS
            or tag in markup.UNRENDERED_TAGS
            or tag in ("html", "head", "body")
        ):
            return
        traits = self._traits(tag, attributes)
        if is_node := is_block or bool(
            traits.hints
            & (
                markup.BOILERPLATE_MASK
                if "-" in tag
                else markup.INLINE_BOILERPLATE_MASK
            )
        ):
            self._end_text_run()
            self._start_node(tag, traits)
        if is_block:
            self._blocks.append(len(self._elements))
        self._places[tag].append(len(self._elements))
        _, _, in_link, is_main = self._elements[-1]
        in_link = in_link or tag == "a" and "href" in attributes.lower()
        self._elements.append(
            (
                tag,
                is_node,
                in_link,
                is_main if traits.is_main is None else traits.is_main,
            )
        )

    def _imply_ends(self, tag: str) -> None:
        if self._elements[self._blocks[-1]][0] in (
            "p",
            "h1",
            "h2",
            "h3",
            "h4",
            "h5",
            "h6",
        ):
            self._close_from(self._blocks[-1])
        if tag in markup.IMPLIED_END_TAGS:
            close_index, scope_index = (
                max(self._places[name][-1] for name in names)
                for names in markup.IMPLIED_END_TAGS[tag]
            )
            if close_index > scope_index:
                self._close_from(close_index)

    def _end_tag(self, tag: str) -> None:
        """Close the element and its open descendants. An inline end tag never closes a block element."""
        is_block = tag in markup.BLOCK_TAGS
        if self._places[tag][-1] > (0 if is_block else self._blocks[-1]):
            self._close_from(self._places[tag][-1])
        elif is_block:
            self.pieces.append(" ")

    def _close_from(self, stack_index: int) -> None:
        while len(self._elements) > stack_index:
            tag, is_node, _, _ = self._elements.pop()
            self._places[tag].pop()
            if is_node:
                self._end_text_run()
                self._end_node()
            if self._blocks[-1] == len(self._elements):
                self._blocks.pop()
                self.pieces.append(" ")

    def _start_node(self, tag: str, traits: markup.ElementTraits) -> None:
        parent = self._open_nodes[-1] if self._open_nodes else 0
        self._open_nodes.append(len(self.nodes))
        self.nodes.append(
            Node(
                tag,
                traits,
                parent,
                len(self._open_nodes) - 1,
                len(self.pieces),
                tuple(self._tallies),
            )
        )

    def _end_text_run(self) -> None:
        if self.nodes[self._open_nodes[-1]].tag == markup.TEXT_NODE_TAG:
            self._end_node()

    def _end_node(self) -> None:
        """Close the current node. Drop a non-root node with no text, and merge a lone text child into its parent."""
        index = self._open_nodes.pop()
        node = self.nodes[index]
        if index and self._tallies[_CHARS] == node.before[_CHARS]:
            del self.nodes[index:]
        elif (
            len(self.nodes) == index + 2 and self.nodes[-1].tag == markup.TEXT_NODE_TAG
        ):
            self.nodes.pop()
        node.after, node.end_piece, node.end = (
            tuple(self._tallies),
            len(self.pieces),
            len(self.nodes),
        )


def parse_pages(html_docs: list[str]) -> list[Page]:
    """Parse a batch of HTML documents, sharing a cache so that identical start tags are interpreted only once."""
    traits_cache: dict[tuple[str, str], markup.ElementTraits] = {}
    return [Page(html.removeprefix("\N{BOM}"), traits_cache) for html in html_docs]
