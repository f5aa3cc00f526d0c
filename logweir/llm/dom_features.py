"""Features for the main-text model, derived from each DOM node's subtree, attributes, ancestors and siblings."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from logweir.llm.arrays import lengths_to_offsets, run_boundaries
from logweir.llm.dom import HINT_KEYWORDS, NODE_KINDS, Nodes


class Tree:
    """Vectorised aggregations and lookups over a batch of pages. Each subtree is contiguous in document order."""

    def __init__(self, nodes: Nodes):
        self.nodes = nodes
        self.index = np.arange(len(nodes.parent))
        self.is_root = nodes.parent == self.index
        self.page = np.cumsum(self.is_root) - 1
        self.root = np.flatnonzero(self.is_root)[self.page]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.nodes.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Find each node's nearest ancestor-or-self in ``mask`` by pointer jumping, falling back to the root."""
        ancestors = np.where(mask, self.index, self.nodes.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the index of the first node with the maximum value on its page."""
        return np.lexsort([-values, self.page])[run_boundaries(self.page)[:-1]][
            self.page
        ]

    def contains(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        return (outer <= inner) & (inner < self.nodes.end[outer])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def node_features(nodes: Nodes) -> np.ndarray:
    """Build a feature matrix with one row per node. Features are independent of language and of other pages."""
    tree, parent = Tree(nodes), nodes.parent
    index = tree.index
    root = tree.root
    texts = pa.array(nodes.texts, pa.large_string())
    is_kind = {name: nodes.kind == kind for kind, name in enumerate(NODE_KINDS)}
    has_hint = {
        name: nodes.hints >> bit & 1 == 1 for bit, name in enumerate(HINT_KEYWORDS)
    }

    # Subtree density.
    node_chars = pc.utf8_length(texts).to_numpy()
    n_chars = tree.below(node_chars)
    n_blocks = tree.below(is_kind["text"])
    link_density = _safe_ratio(tree.below(nodes.link_chars), n_chars)
    n_controls = tree.below(nodes.controls)
    n_sentence_ends = tree.below(
        np.array([text.endswith((".", "!", "?", "。")) for text in nodes.texts])
    )
    copyright_ratio = _safe_ratio(
        tree.below(np.asarray(pc.match_substring(texts, "©"))), n_blocks
    )
    density_features = [
        n_chars,
        n_blocks,
        _safe_ratio(n_chars, n_chars[root]),
        _safe_ratio(n_chars, nodes.end - index),
        _safe_ratio(n_sentence_ends, n_blocks),
        *(
            feature[idx]
            for feature in (link_density, n_controls, copyright_ratio)
            for idx in (index, parent, parent[parent])
        ),
    ]

    # Locate the likely article from its headline and the concentration of prose outside marked boilerplate.
    is_boilerplate = nodes.hints > 1
    nearest_boilerplate = tree.nearest(is_boilerplate)
    nearest_content = tree.nearest(nodes.hints == 1)
    n_landmarks = tree.below(
        is_kind["headline"] | is_kind["main"] | (is_kind["article"] & ~is_boilerplate)
    )
    n_headlines = tree.below(is_kind["headline"])
    is_wrapper = (n_headlines > 0) & (n_blocks > 1) & ~has_hint["header"]
    is_candidate = tree.is_root[tree.nearest(is_boilerplate & ~is_wrapper)]
    node_prose_chars = (node_chars - nodes.link_chars) * is_candidate
    prose_chars = tree.below(node_prose_chars)
    container = tree.nearest(n_blocks > 1)
    densest = tree.best_of_page(np.bincount(container, node_prose_chars, len(index)))
    prose_ancestor = tree.nearest(
        tree.below((node_prose_chars > 0) & ~is_kind["headline"][parent]) > 0
    )
    headline = tree.best_of_page(
        is_kind["headline"]
        * (1 + is_candidate + _safe_ratio(prose_chars, n_chars)[prose_ancestor])
    )
    headline_section = np.where(
        is_kind["headline"][headline], prose_ancestor[headline], root
    )
    main_article = tree.best_of_page(
        prose_chars * (is_kind["article"] & ~is_boilerplate)
    )
    position_features = [
        is_candidate,
        n_headlines,
        n_landmarks,
        n_headlines[root],
        index < headline,
        (container == densest) & is_candidate,
    ]
    position_features += [
        _safe_ratio(prose_chars, prose_chars[root])[idx] * is_candidate
        for idx in (index, parent, container)
    ]
    # A page's longest text is rarely boilerplate, and the other article blocks tend to share its markup.
    longest = tree.best_of_page(
        node_prose_chars * (1 + 9 * tree.contains(headline_section, index))
    )
    matches_longest = (container == container[longest]) & (
        nodes.signature[parent] == nodes.signature[parent[longest]]
    )
    position_features += [
        tree.contains(index, longest),
        _safe_ratio(tree.below(matches_longest & (node_prose_chars > 0)), n_blocks),
    ]
    for anchor in densest, headline_section, main_article:
        position_features += [
            tree.contains(anchor, index) * (2 - tree.is_root[anchor]),
            tree.contains(index, anchor),
            np.sign(index - anchor),
            nodes.depth - nodes.depth[anchor],
        ]

    # Tags and attribute tokens, including those inherited from ancestors.
    element = np.where(is_kind["text"], parent, index)
    markup_features = [
        is_kind["text"],
        *(mask[element] for name, mask in is_kind.items() if name != "text"),
        *(mask[element] for mask in (has_hint["content"], is_boilerplate)),
        *(mask[nearest_boilerplate] for mask in has_hint.values()),
        *(
            ~tree.is_root[idx]
            for idx in (
                nearest_boilerplate,
                nearest_content,
                tree.nearest(is_kind["article"]),
            )
        ),
        np.sign(nearest_content - nearest_boilerplate),
        n_headlines[nearest_boilerplate],
        n_landmarks[nearest_boilerplate],
        tree.contains(nearest_boilerplate, densest),
        tree.below(nodes.hints == 1)[root] > 0,
    ]

    # Depth and siblings. Repeated containers indicate teasers or comments, whereas repeated paragraphs indicate prose.
    n_siblings = np.bincount(parent[~tree.is_root], minlength=len(index))[parent]
    sibling_groups = pd.factorize(parent << 32 | nodes.signature)[0]
    n_similar = np.bincount(sibling_groups)[sibling_groups]
    structure_features = [
        nodes.depth,
        *(
            feature[element]
            for feature in (
                n_siblings,
                n_similar,
                _safe_ratio(n_similar, n_siblings),
                _safe_ratio(n_chars * n_siblings, n_chars[parent]),
            )
        ),
        _safe_ratio(index - parent, (nodes.end - index)[parent])[element],
        _safe_ratio(
            lengths_to_offsets(node_chars)[element]
            - lengths_to_offsets(node_chars)[root],
            n_chars[root],
        ),
        np.bincount(parent[is_kind["text"]], minlength=len(index))[element],
        *(
            feature[container]
            for feature in (
                n_similar,
                n_blocks,
                link_density,
                _safe_ratio(n_chars, n_blocks),
                nodes.kind,
            )
        ),
    ]
    return np.stack(
        [*density_features, *position_features, *markup_features, *structure_features],
        axis=1,
        dtype=np.float32,
    )
