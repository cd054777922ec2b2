"""Compute features for each node from its subtree, flags, ancestors, siblings and position in the page.

There are no lexical features, so one model works for all languages.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from instep.llm.extraction.dom import FLAG_BITS, DomForest

_BOILERPLATE_TOKENS = ("chrome_token", "aside_token", "comment_token")
BOILERPLATE_FLAGS = ("chrome_tag", *_BOILERPLATE_TOKENS)
_INHERITED_FLAGS = (
    *BOILERPLATE_FLAGS,
    *"header header_token form article main content_token list table".split(),
)
_SENTENCE_ENDS = tuple(".!?。")
_MISSING_VALUE = -1


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``."""
    own_chars = np.fromiter(map(len, forest.texts), np.int64)
    chars = forest.subtree_sums(own_chars)
    block_counts = forest.subtree_sums(forest.has("text"))
    root = forest.nearest(forest.depth == 0)
    text_fraction = _safe_ratio(chars, chars[root])
    forest = _clear_wrapper_flags(forest, text_fraction)
    link_density = _safe_ratio(forest.subtree_sums(forest.link_chars), chars)
    subtree_features = [
        chars,
        block_counts,
        text_fraction,
        link_density,
        _safe_ratio(chars, block_counts),
        _safe_ratio(
            forest.subtree_sums(
                [text.endswith(_SENTENCE_ENDS) for text in forest.texts]
            ),
            block_counts,
        ),
        _safe_ratio(
            forest.subtree_sums(own_chars * forest.has("prose")[forest.parent]), chars
        ),
        forest.subtree_sums(["©" in text for text in forest.texts]),
        forest.subtree_sums(forest.controls),
        forest.subtree_sums(forest.has("headline")),
    ]
    # Blocks are often wrapped in elements with no other content, so use the position of the outermost wrapper.
    wrapper = forest.nearest(block_counts[forest.parent] > block_counts)
    container = forest.parent[wrapper]
    sibling_features = _compute_sibling_features(forest, chars, link_density)
    element = np.where(forest.has("text"), forest.parent, np.arange(len(root)))
    char_offset = np.cumsum(own_chars) - own_chars

    features = [
        *subtree_features,
        *(feature[container] for feature in subtree_features),
        *(feature[wrapper] for feature in sibling_features),
        *(feature[wrapper[container]] for feature in sibling_features),
        *(forest.has(flag) | forest.has(flag)[element] for flag in FLAG_BITS),
        *(
            _get_nearest_value(forest, forest.has(flag), text_fraction)
            for flag in _INHERITED_FLAGS
        ),
        *_compute_ancestor_features(forest),
        *_compute_landmark_features(forest, own_chars, block_counts, root),
        forest.depth,
        _safe_ratio(char_offset - char_offset[root], chars[root]),
        chars[root] - (char_offset - char_offset[root]) - chars,
    ]
    return np.array(features, np.float32)


def _clear_wrapper_flags(forest: DomForest, text_fraction: np.ndarray) -> DomForest:
    """Clear boilerplate token flags on page wrappers, which can have misleading names such as "sidebar-left".

    A page wrapper contains a headline and either holds most of the text or is an ``<article>`` or ``<main>``.
    """
    is_wrapper = (forest.subtree_sums(forest.has("headline")) > 0) & (
        (text_fraction > 0.5) | forest.has("article", "main")
    )
    return replace(
        forest,
        marks=forest.marks
        & ~(is_wrapper * sum(FLAG_BITS[flag] for flag in _BOILERPLATE_TOKENS)),
    )


def _compute_ancestor_features(forest: DomForest) -> list[np.ndarray]:
    """Flag nodes enclosed more closely by boilerplate or an embedded (not page-wide) form than by any article."""
    article = forest.nearest(forest.has("article", "main"))
    is_boilerplate = forest.has(*BOILERPLATE_FLAGS)
    is_form = forest.has("form")
    is_embedded_form = is_form & (
        forest.subtree_sums(forest.has("headline", "article", "main", "chrome_tag"))
        == 0
    )
    return [
        forest.nearest(mask) > article
        for mask in (
            is_boilerplate,
            is_embedded_form,
            is_boilerplate | is_embedded_form,
        )
    ]


def _compute_sibling_features(
    forest: DomForest, chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    nodes = np.arange(len(chars))
    parent = forest.parent
    sibling_count = np.bincount(parent, forest.depth > 0, len(nodes))[parent]
    _, group_ids, group_sizes = np.unique(
        _assign_sibling_group_ids(forest), return_inverse=True, return_counts=True
    )
    next_sibling = np.where(forest.end < forest.end[parent], forest.end, _MISSING_VALUE)
    prev_sibling = np.full(len(nodes), _MISSING_VALUE)
    prev_sibling[next_sibling[next_sibling != _MISSING_VALUE]] = nodes[
        next_sibling != _MISSING_VALUE
    ]
    neighbours = [
        np.append(values, _MISSING_VALUE)[sibling]
        for sibling in (prev_sibling, next_sibling)
        for values in (chars, link_density)
    ]
    return [
        sibling_count,
        _safe_ratio(group_sizes[group_ids], sibling_count),
        _safe_ratio(chars, chars[parent]),
        *neighbours,
    ]


def _compute_landmark_features(
    forest: DomForest, own_chars: np.ndarray, block_counts: np.ndarray, root: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position relative to the element with the most non-link text and to the headline."""
    nodes = np.arange(len(root))
    parent = forest.parent
    container = parent[forest.nearest(block_counts[parent] > block_counts)]
    non_link_chars = np.bincount(container, own_chars - forest.link_chars, len(nodes))
    has_most_text = forest.best_of_page(
        non_link_chars
        * np.where(forest.within(forest.has(*BOILERPLATE_FLAGS)), 0.01, 1)
    )
    is_headline = forest.best_of_page(forest.has("headline") * nodes)
    is_headline_container = np.isin(nodes, container[is_headline])

    features = []
    group_ids = _assign_sibling_group_ids(forest)
    for landmark in (has_most_text, is_headline_container):
        landmarks_seen = np.cumsum(landmark)
        steps_down = np.where(
            forest.within(landmark),
            forest.depth - forest.depth[forest.nearest(landmark)],
            _MISSING_VALUE,
        )
        common_ancestor = forest.nearest(forest.subtree_sums(landmark) > 0)
        steps_up = (
            forest.subtree_sums(landmark * forest.depth)[root]
            - forest.depth[common_ancestor]
        )
        features += (
            steps_down,
            steps_up,
            forest.depth - forest.depth[common_ancestor],
            landmarks_seen > landmarks_seen[root],
            landmark[container],
        )
        features.append(forest.within(np.isin(group_ids, group_ids[landmark])))
    return features


def _assign_sibling_group_ids(forest: DomForest) -> np.ndarray:
    """Return a group ID for each node, shared by siblings with the same tag and attribute tokens."""
    return forest.parent * (len(forest.parent) + 1) + forest.signature


def _get_nearest_value(
    forest: DomForest, mask: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return np.where(mask, values, _MISSING_VALUE)[forest.nearest(mask)]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
