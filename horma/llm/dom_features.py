"""DOM node features for the main text extractor, vectorized over a batch of pages."""

from collections.abc import Iterator, Sequence
from operator import attrgetter

import numpy as np

from horma.llm.dom import (
    BOILERPLATE_MASK,
    AMBIGUOUS_FLAG,
    HINT_FLAGS,
    KIND_BY_TAG,
    TAGS_BY_KIND,
    Node,
)

_KIND_INDEX_BY_TAG = {
    tag: list(TAGS_BY_KIND).index(kind) for tag, kind in KIND_BY_TAG.items()
}

# Text runs with fewer characters than this are likely labels or names rather than sentences.
_SHORT_RUN_THRESHOLD = 25


class NodeTable:
    """The concatenated nodes of several pages in columnar form. At least one page must have text."""

    def __init__(self, pages: Sequence[list[Node]]):
        nodes = [node for page in pages for node in page]
        sizes = np.array([len(page) for page in pages])
        numeric_fields = map(
            attrgetter("parent", "end", "depth", "hints", "link_length", "is_marked"),
            nodes,
        )
        parent, end, self.depth, self.hints, link_length, self._marked = np.array(
            list(numeric_fields)
        ).T
        self.place = np.arange(len(nodes))
        self.page = np.repeat(sizes.cumsum() - sizes, sizes)
        self.parent, self.end = parent + self.page, end + self.page
        self.kind = np.array(
            [
                _KIND_INDEX_BY_TAG.get(node.tag, _KIND_INDEX_BY_TAG["div"])
                for node in nodes
            ]
        )
        self.is_section = np.array([node.tag == "section" for node in nodes])
        self.length = np.array([len(node.text) for node in nodes])
        self.linked = np.minimum(link_length, self.length)
        self.stops = np.array(
            [node.text.count(".") + node.text.count(",") for node in nodes]
        )
        self.has_copyright = np.array(["©" in node.text for node in nodes])

    def labels(self) -> np.ndarray:
        """Return whether each node's subtree contains text labeled as main content."""
        return self._within(self._marked) > 0

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node."""
        groups = (
            self._density,
            self._hints,
            self._siblings,
            self._position,
            self._surroundings,
        )
        return np.array(
            [column for group in groups for column in group()], np.float32
        ).T.copy()

    def _density(self) -> Iterator[np.ndarray]:
        text_length = self._within(self.length)
        link_density = self._within(self.linked) / text_length
        for feature in (
            self.kind,
            text_length,
            link_density,
            text_length / (self.end - self.place),
        ):
            yield from (
                feature,
                feature[self.parent],
                feature[self.parent[self.parent]],
            )
        yield from (
            text_length / text_length[self.page],
            text_length / text_length[self.parent],
            self.depth,
        )
        yield from (
            self._within(self.stops) / text_length,
            self._within(self.has_copyright),
        )
        yield from (
            self._within(self._is(kind)) for kind in ("run", "paragraph", "headline")
        )

    def _hints(self) -> Iterator[np.ndarray]:
        is_content = self.hints & HINT_FLAGS["content"] > 0
        is_boilerplate = self.hints & BOILERPLATE_MASK > 0
        content_node = self._nearest(is_content & ~is_boilerplate)
        boilerplate_node = self._nearest(is_boilerplate)
        text_length = self._within(self.length)
        headline_count = self._within(self._is("headline"))
        content_count = self._within(is_content & ~is_boilerplate)
        yield from (
            self.hints[boilerplate_node] & flag > 0 for flag in HINT_FLAGS.values()
        )
        yield from (
            is_content,
            is_boilerplate,
            content_count,
            content_count[self.page],
            self._in_chrome(),
        )
        yield self.depth[content_node] - self.depth[boilerplate_node]
        yield from (
            self.hints[boilerplate_node] & AMBIGUOUS_FLAG > 0,
            self.kind.take(boilerplate_node + 1, mode="clip"),
        )
        for ancestor in (content_node, boilerplate_node):
            for feature in (
                text_length / text_length[self.page],
                headline_count,
                content_count,
                self.kind,
            ):
                yield np.where(ancestor == self.page, -1, feature[ancestor])

    def _siblings(self) -> Iterator[np.ndarray]:
        text_length = self._within(self.length)
        is_child = self.place != self.page
        sibling_count = np.bincount(self.parent, is_child, len(self.place))[self.parent]
        parent_kind_key = self.parent * len(TAGS_BY_KIND) + self.kind
        kind_count = np.bincount(parent_kind_key)[parent_kind_key]
        is_last = self.end == self.end[self.parent]
        yield from (
            sibling_count,
            kind_count,
            kind_count[self.parent],
            text_length * sibling_count / text_length[self.parent],
        )
        yield from (self.place == self.parent + 1, is_last)
        yield np.where(is_last, 0, text_length.take(self.end, mode="clip"))

    def _position(self) -> Iterator[np.ndarray]:
        """Yield position features relative to the headline and the container with the most prose."""
        weighted_nonlink_length = (self.length - self.linked) * np.where(
            self._in_chrome(), 1, 1000
        )
        container = self._box()
        own_prose = np.bincount(container, weighted_nonlink_length, len(self.place))
        subtree_prose = self._within(weighted_nonlink_length) + 1.0
        yield from (
            subtree_prose / subtree_prose[self.page],
            own_prose[container] / subtree_prose[self.page],
        )
        paragraph_length = self._within(
            self.length * self._is("paragraph")[self.parent]
        )
        yield from (
            own_prose[container] / subtree_prose[container],
            (paragraph_length / self._within(self.length))[container],
        )
        yield from (
            self.kind.take(container + 1),
            paragraph_length[self.page] > 0,
            self.is_section[container],
        )
        for anchor_score in (
            own_prose,
            np.where(self._is("headline"), subtree_prose * subtree_prose[container], 0),
        ):
            anchor = np.lexsort((-anchor_score, self.page))[self.page]
            anchor_container = container[anchor]
            yield from (
                np.sign(self.place - anchor),
                self.depth - self.depth[anchor_container],
            )
            yield (self.place <= anchor) & (anchor < self.end)
            yield (self.kind[container] == self.kind[anchor_container]) & (
                self.parent[container] == self.parent[anchor_container]
            )
            for ancestor in (anchor_container, self.parent[anchor_container]):
                yield (ancestor <= self.place) & (self.place < self.end[ancestor])

    def _surroundings(self) -> Iterator[np.ndarray]:
        """Yield features of the two enclosing containers and page-level boilerplate hint counts.

        If a page names its menus and sidebars, a container without hints is rarely one of them.
        """
        text_length = self._within(self.length)
        run_count = self._within(self._is("run"))
        is_boilerplate = (self.hints & BOILERPLATE_MASK > 0) & (
            self.hints & AMBIGUOUS_FLAG == 0
        )
        for mask in (is_boilerplate, is_boilerplate & ~self._is("landmark")):
            yield self._within(mask)[self.page]
        link_run_ratio = (
            self._within((self.linked > 0) & (2 * self.linked > self.length))
            / run_count
        )
        short_run_ratio = (
            self._within((self.length > 0) & (self.length < _SHORT_RUN_THRESHOLD))
            / run_count
        )
        container = self._box()
        for ancestor in (container, container[self.parent[container]]):
            yield from (
                run_count[ancestor],
                link_run_ratio[ancestor],
                short_run_ratio[ancestor],
                text_length.take(ancestor + 1),
            )
        yield self._amid_paragraphs()[container]
        has_heading = self.kind.take(container + 1) == _KIND_INDEX_BY_TAG["h2"]
        # Sections are often named after their heading, so their hints may be coincidental.
        yield has_heading & (self.hints[container] & AMBIGUOUS_FLAG > 0)

    def _amid_paragraphs(self) -> np.ndarray:
        """Return the smaller of the parent's paragraph text lengths before and after each node."""
        prefix_sum = np.r_[
            0, np.cumsum(self.length * self._is("paragraph")[self.parent])
        ]
        preceding_length = prefix_sum[self.place] - prefix_sum[self.parent]
        return np.minimum(
            preceding_length, prefix_sum[self.end[self.parent]] - prefix_sum[self.end]
        )

    def _box(self) -> np.ndarray:
        """Return each node's nearest container, skipping unhinted wrappers of a single text run."""
        is_wrapper = (self._within(self._is("run")) == 1) & (self.hints == 0)
        return self._nearest(
            self._is("box") & ~is_wrapper | self._is("landmark", "cell")
        )

    def _in_chrome(self) -> np.ndarray:
        """Return whether each node is inside unambiguous boilerplate, ignoring article wrappers."""
        headline_count = self._within(self._is("headline"))
        is_wrapper = (headline_count > 0) & (self._within(self._is("run")) > 3)
        is_boilerplate = (self.hints & BOILERPLATE_MASK > 0) & (
            self.hints & AMBIGUOUS_FLAG == 0
        )
        return self._nearest(is_boilerplate & ~is_wrapper) != self.page

    def _is(self, *kinds: str) -> np.ndarray:
        return np.array([kind in kinds for kind in TAGS_BY_KIND])[self.kind]

    def _within(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sum = np.concatenate([[0], np.cumsum(values)])
        return prefix_sum[self.end] - prefix_sum[self.place]

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the page root."""
        ancestor = np.where(mask, self.place, self.parent)
        while ((next_ancestor := ancestor[ancestor]) != ancestor).any():
            ancestor = next_ancestor
        return ancestor
