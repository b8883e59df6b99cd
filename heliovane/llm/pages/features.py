"""Vectorised feature extraction for the DOM nodes in a batch of pages."""

from __future__ import annotations

import numpy as np

from heliovane.llm.pages import markup
from heliovane.llm.pages.dom import NODE_COUNT_FIELDS, Page
from heliovane.llm.texts import offsets

_TAG_TO_CATEGORY = {
    tag: index
    for index, tags in enumerate(markup.TAG_CATEGORIES.values())
    for tag in tags
}


class Forest:
    """The DOM nodes of a batch of pages, stored as flat arrays in document order. Each root is its own parent."""

    def __init__(self, pages: list[Page]) -> None:
        nodes_per_page = np.array([len(page.nodes) for page in pages])
        signature_ids: dict[tuple[str, str], int] = {}
        rows = [
            (
                *(
                    node.parent,
                    node.end,
                    node.depth,
                    _TAG_TO_CATEGORY.get(node.tag, -1),
                    node.traits.hints,
                    node.traits.faint,
                ),
                *(
                    signature_ids.setdefault(
                        (node.tag, node.traits.classes), len(signature_ids)
                    ),
                    *node.before,
                    *node.after,
                ),
            )
            for page in pages
            for node in page.nodes
        ]
        node_fields, cumulative_counts = np.split(np.array(rows).T, [7])
        parent, end, self.depth, self.kind, self.hints, self.faint, self.look = (
            node_fields
        )
        self.starts = offsets(nodes_per_page)
        self.own, self.root = np.arange(len(rows)), np.repeat(
            self.starts[:-1], nodes_per_page
        )
        self.parent, self.end = parent + self.root, end + self.root
        before, after = np.split(cumulative_counts, 2)
        self.tally = dict(zip(NODE_COUNT_FIELDS, after - before))
        self.chars_before = before[0]
        self.prose = self.tally["chars"] - self.tally["link_chars"]
        self.link_share = _share(self.tally["link_chars"], self.tally["chars"])
        self.is_leaf = self.end == self.own + 1

    def labels(self) -> np.ndarray:
        """Return whether each node contains text labelled as main text."""
        return self.tally["main_chars"] > 0

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node."""
        indicators = [self._is(category) for category in markup.TAG_CATEGORIES] + [
            self._hinted(hint) for hint in markup.HINTS
        ]
        return np.array(
            [*indicators, *self._density(), *self._siblings(), *self._surroundings()],
            dtype=np.float32,
        ).T

    def _density(self) -> list[np.ndarray]:
        """Compute text length and density features that measure how prose-like each subtree is."""
        chars = self.tally["chars"]
        return [
            chars,
            self.link_share,
            _share(chars, self.tally["tags"] + 1),
            _share(chars, self.end - self.own),
            _share(self.tally["marks"], chars),
            _share(self.tally["cues"], chars),
            _share(self.tally["controls"], chars),
            _share(self.prose, self.prose[self.root]),
            _share(self.chars_before, chars[self.root]),
            self.end == self.end[self.root],
            (self.end == self.end[self.root]) * self.is_leaf * self.tally["cues"],
            self.is_leaf * self.tally["legal_lines"],
            self.is_leaf,
            self.depth,
        ]

    def _siblings(self) -> list[np.ndarray]:
        """Compute features that compare each node with its siblings."""
        chars = self.tally["chars"]
        n_siblings = self._of_children(1)[self.parent]
        next_sibling = np.where(self.end < self.end[self.parent], self.end, self.own)
        return [
            n_siblings,
            self._lookalikes(),
            _share(chars, chars[self.parent]),
            _share(chars * n_siblings, chars[self.parent]),
            _share(self._of_children(self._is("paragraph"))[self.parent], n_siblings),
            self.link_share[self.parent],
            self.link_share[next_sibling],
        ]

    def _surroundings(self) -> list[np.ndarray]:
        """Compute positional features relative to hinted elements, the page's headline and its main block of prose."""
        is_boilerplate = self.hints & markup.BOILERPLATE_MASK > 0
        is_article = self._hinted("article")
        is_content = self._hinted("article", "main", "content")
        headline = self._best(
            self._is("title", "heading")
            * (
                8
                + 5 * self._is("title")
                - 6 * (self.link_share > 0.5)
                - 2 * self._within(is_boilerplate)
            )
            * np.where(
                self._within(is_content),
                1.5,
                1 - 0.6 * self._within(self._hinted("header")),
            )
        )
        page_has_headline = self._is("title", "heading")[headline]
        contains_headline = self._holds(headline) & page_has_headline
        # A class such as "with-sidebar" on a wrapper around the title does not make its contents boilerplate.
        in_boilerplate = self._within(
            is_boilerplate & ~(contains_headline & self._is("title")[headline])
        )
        is_repeated = (
            (self._lookalikes() > 1) & ~self.is_leaf & self._is("division", "item")
        )
        weight = np.where(in_boilerplate, 0.01, 1) * np.where(
            self._within(is_repeated & ~contains_headline), 0.3, 1
        )
        weight *= np.where(self._within((self.faint > 0) & ~contains_headline), 0.2, 1)
        weight *= (
            1
            + self._within(is_content)
            + 20 * self._within(is_article & contains_headline)
        )
        prose_score = self._of_children(self.prose * self.is_leaf * weight)
        main_block = self._best(
            prose_score * (1 + contains_headline + contains_headline[self.parent])
        )
        contains_main_block = self._holds(main_block)
        common_ancestor = self._nearest(
            contains_main_block & (contains_headline | ~page_has_headline)
        )[main_block]
        branch = self._nearest((contains_main_block | contains_headline)[self.parent])
        nearest_boilerplate = self._nearest(is_boilerplate)
        contains_article = (
            offsets(is_article & ~in_boilerplate)[self.end]
            > offsets(is_article & ~in_boilerplate)[self.own]
        )
        weak_hint_node = self._nearest(
            (self.faint > 0) & ~contains_headline & ~contains_main_block
        )
        weak_hints = self.faint[weak_hint_node]
        return [
            weak_hints > 0,
            *(
                weak_hints & markup.hint_mask(hint) > 0
                for hint in ("advert", "comment", "footer", "notice")
            ),
            (weak_hints > 0) * self.link_share[weak_hint_node],
            (weak_hints > 0) & ~self._within(is_content),
            (weak_hints > 0)
            * (
                self.kind[np.minimum(weak_hint_node + 1, self.end[weak_hint_node] - 1)]
                + 2
            ),
            in_boilerplate,
            is_boilerplate[nearest_boilerplate],
            is_boilerplate[nearest_boilerplate]
            & ~contains_main_block[nearest_boilerplate],
            self._within(self._hinted("header") & ~contains_headline),
            self._within(self._hinted("header") & ~self._within(is_content)),
            self._within(is_content),
            self._within(is_article),
            self._within(is_article & (contains_main_block | contains_headline)),
            self._within(is_content)[main_block],
            self._within(is_repeated & ~contains_main_block),
            contains_article,
            contains_article[self.root],
            page_has_headline,
            self._is("title")[headline],
            contains_headline,
            contains_main_block,
            in_boilerplate[main_block],
            self._within(self.own == main_block),
            self._within(self.own == common_ancestor),
            common_ancestor == self.root,
            np.sign(self.own - headline) * page_has_headline,
            (self.end <= headline) * page_has_headline * self.link_share,
            np.sign(self.own - main_block),
            self.depth[main_block] - self.depth[self._nearest(contains_main_block)],
            self.depth[headline] - self.depth[self._nearest(contains_headline)],
            self.depth - self.depth[self._nearest(contains_main_block)],
            self._of_children(contains_main_block * (self.look + 1))[
                self.parent[branch]
            ]
            == self.look[branch] + 1,
            self._within(is_content)[main_block]
            & ~self._within(is_content)
            & ~contains_main_block
            & ~contains_headline,
            self._within(is_article & contains_main_block) & ~in_boilerplate,
            self.is_leaf * self.tally["legal_lines"] * ~self._within(is_content),
            self.kind[branch],
            self.kind[np.minimum(branch + 1, self.end[branch] - 1)],
            self.link_share[branch],
            _share(self.tally["cues"] + self.tally["controls"], self.tally["chars"])[
                branch
            ],
            _share(self.prose[branch], self.prose[main_block]),
        ]

    def _is(self, *categories: str) -> np.ndarray:
        return np.isin(
            self.kind,
            [list(markup.TAG_CATEGORIES).index(category) for category in categories],
        )

    def _hinted(self, *hints: str) -> np.ndarray:
        return self.hints & markup.hint_mask(*hints) > 0

    def _of_children(self, values: np.ndarray | int) -> np.ndarray:
        return np.bincount(self.parent, values * (self.own != self.root), len(self.own))

    def _lookalikes(self) -> np.ndarray:
        """For each node, count the children of its parent that have the same tag and classes."""
        _, group_ids, group_sizes = np.unique(
            self.parent << 32 | self.look, return_inverse=True, return_counts=True
        )
        return group_sizes[group_ids]

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to its root."""
        ancestors = np.where(mask, self.own, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def _within(self, mask: np.ndarray) -> np.ndarray:
        return mask[self._nearest(mask)]

    def _holds(self, nodes: np.ndarray) -> np.ndarray:
        return (self.own <= nodes) & (nodes < self.end)

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node in its page, breaking ties by document order."""
        return np.lexsort((-scores, self.root))[self.root]


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
