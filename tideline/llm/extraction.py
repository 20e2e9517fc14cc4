"""Main-content extraction for web pages: score each DOM node with boosted trees and keep the best-scoring rooted subtree."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tideline.llm import boosting
from tideline.llm.batches import (
    counts_to_offsets,
    segment_ids,
    clean_text,
    with_arrow_columns,
)
from tideline.llm.dom import (
    BOILERPLATE_MASK,
    HINT_FLAGS,
    INLINE_TAGS,
    ORIGIN_FLAGS,
    DomForest,
)
from tideline.llm.optimize import bounded_sample

MAX_LABELLED_PAGES = 2_000

_TAG_FAMILIES = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl li dt dd",
    "table thead tbody tr td th caption",
    "pre blockquote figure figcaption",
    "div section center",
    "article main",
    "nav aside footer",
    "input",
    "body",
    " ".join(INLINE_TAGS),
)
_FAMILY_BY_TAG = {
    tag: family_id
    for family_id, tags in enumerate(_TAG_FAMILIES)
    for tag in tags.split()
}
_BOILERPLATE_PHRASES = (
    "©|copyright|rights reserved|cookies|privacy|advertisement|sponsored|subscribe|newsletter|sign up|sign in|log in"
    "|read more|related|share|comment|reply|wrote:|says:"
)


@dataclass(frozen=True)
class Extractor:
    """Main-content extractor backed by a tree ensemble that predicts the log-odds that a node contains main text."""

    trees: boosting.TreeEnsemble

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add a ``text`` column with the article extracted from the full ``html``. Does not shuffle.

        Character references are decoded, blocks are joined in document order, and whitespace is collapsed to
        single spaces. The text is empty if the page is null or has no article. All rows and other columns are
        preserved; an existing ``text`` column is replaced. Empty input gives empty output. Each page is parsed
        in full, using about 1 KB of memory per element.
        """
        return with_arrow_columns(
            pages_df,
            clean_text("html"),
            lambda batch: {"text": self.texts(batch.to_pylist())},
            "text string",
        )

    def texts(self, pages: Iterable[str]) -> list[str]:
        """Return the main text of each page in a batch."""
        forest = _parse_pages(pages)
        is_selected = select_best_subtrees(
            forest.parents, self.trees.log_odds(node_features(forest)).tolist()
        )
        texts = (
            compress(forest.texts[start:end], is_selected[start:end])
            for start, end in pairwise([*forest.roots, None])
        )
        return [
            " ".join("".join(filter(None, node_texts)).split()) for node_texts in texts
        ]


def fit(labelled_df: DataFrame, max_pages: int = MAX_LABELLED_PAGES) -> Extractor:
    """Train an extractor on at most ``max_pages`` pages whose ``html`` has the main text annotated.

    ``data-label="main"`` labels an element and its descendants as main text; any other value excludes a nested
    element. Labels are not used as features. Raises ``ValueError`` if the sample has no text labelled as main.
    """
    sample = bounded_sample(
        labelled_df.select(clean_text("html").alias("html")), max_pages
    ).collect()
    forest = _parse_pages(row["html"] for row in sample)
    is_main_text = [
        bool(text) and is_main
        for text, is_main in zip(forest.texts, forest.labelled_main)
    ]
    main_prefix_sums = counts_to_offsets(np.array(is_main_text, bool))
    if not main_prefix_sums[-1]:
        raise ValueError('no page has text that is marked with data-label="main"')
    return Extractor(
        boosting.fit(
            node_features(forest), main_prefix_sums[forest.ends] > main_prefix_sums[:-1]
        )
    )


def select_best_subtrees(parents: list[int], scores: list[float]) -> list[bool]:
    """Return a mask of the nodes that maximize the total score, where selecting a node requires selecting its parent.

    A root is its own parent. A bottom-up pass adds each positive subtree total to its parent's total;
    a top-down pass then selects a node if its parent is selected and its own total is positive.
    """
    totals = list(scores)
    for node in range(len(parents) - 1, -1, -1):
        if totals[node] > 0 and parents[node] != node:
            totals[parents[node]] += totals[node]
    is_selected = [total > 0 for total in totals]
    for node, parent in enumerate(parents):
        is_selected[node] = is_selected[node] and is_selected[parent]
    return is_selected


def node_features(forest: DomForest) -> np.ndarray:
    """Build the feature matrix, with one row of tag, hint, subtree density, position and sibling features per node."""
    tree = _TreeAggregator(forest)
    hints = np.array(forest.hints)
    parents = tree.parents
    families = np.array(
        [_FAMILY_BY_TAG.get(tag, len(_TAG_FAMILIES)) for tag in forest.tags]
    )
    texts = pa.array(forest.texts, pa.large_string())
    is_leaf = texts.is_valid().to_numpy(zero_copy_only=False)
    texts = pc.utf8_trim_whitespace(texts.fill_null(""))

    def in_tag_family(tag: str) -> np.ndarray:
        return (families == _FAMILY_BY_TAG[tag]) & ~is_leaf

    node_chars = pc.utf8_length(texts).to_numpy()
    node_link_chars = np.array(forest.link_chars)
    subtree_chars = tree.total(node_chars)
    n_leaves = tree.total(is_leaf)
    non_link_chars = subtree_chars - tree.total(node_link_chars)
    link_density = 1 - (non_link_chars + 1) / (subtree_chars + 1)
    page_ratio = non_link_chars / (non_link_chars[tree.roots] + 1)
    has_boilerplate_phrase = pc.match_substring_regex(
        texts, _BOILERPLATE_PHRASES, ignore_case=True
    ).to_numpy(zero_copy_only=False)
    boilerplate_phrase_ratio = tree.total(
        has_boilerplate_phrase & (node_chars < 200)
    ) / np.maximum(n_leaves, 1)
    n_controls = tree.total(in_tag_family("input"))
    n_headlines = tree.total(in_tag_family("h1"))

    # Page-level wrappers often have names like "has-sidebar" that do not describe their content.
    has_boilerplate_hint = hints & BOILERPLATE_MASK > 0
    has_article_hint = hints & HINT_FLAGS["article"] > 0
    is_wrapper = (n_headlines > 0) & (
        hints & BOILERPLATE_MASK != HINT_FLAGS["header"]
    ) | (subtree_chars == subtree_chars[tree.roots]) & (n_leaves > 1)
    origin_masks = [hints & flag > 0 for flag in ORIGIN_FLAGS.values()]
    # Ambiguous names such as "binary-search" may describe the topic, so those nodes are classified by structure instead.
    is_boilerplate = (
        origin_masks[0] & origin_masks[1] & ~is_wrapper & ~in_tag_family("span")
    )
    in_boilerplate = tree.inside(is_boilerplate) > 0
    content_chars = tree.total((node_chars - node_link_chars) * ~in_boilerplate)
    content_ratio = content_chars / (content_chars[tree.roots] + 1)
    containers = np.where(n_leaves[parents] > 1, parents, parents[parents])
    paragraph_scores = np.bincount(
        containers, np.sqrt(np.maximum(content_chars - 25, 0)) * is_leaf, len(parents)
    )
    is_densest = tree.is_page_maximum(paragraph_scores) & (paragraph_scores > 0)
    has_headline_and_body = (n_headlines > 0) & (
        content_chars > tree.total(content_chars * in_tag_family("h1"))
    )
    is_article_root = has_headline_and_body & (
        np.bincount(parents, has_headline_and_body & ~tree.is_root, len(parents)) == 0
    )
    hinted_ancestor, (previous_sibling, next_sibling) = (
        tree.nearest(has_boilerplate_hint),
        tree.siblings(),
    )
    n_siblings = np.bincount(parents, minlength=len(parents))[parents]
    _, family_group_ids, family_group_sizes = np.unique(
        parents * 16 + families, return_inverse=True, return_counts=True
    )

    tag_features = [
        is_leaf,
        *(families == family_id for family_id in range(len(_TAG_FAMILIES) + 1)),
    ]
    hint_features = [
        *(tree.inside(hints & flag > 0) > 0 for flag in HINT_FLAGS.values()),
        has_boilerplate_hint,
        in_boilerplate,
        tree.inside((hints & ~BOILERPLATE_MASK > 0) & ~in_boilerplate) > 0,
        np.minimum(tree.total(is_boilerplate)[tree.roots], 3),
        tree.inside(
            is_boilerplate & (hints & BOILERPLATE_MASK != HINT_FLAGS["header"])
        ),
        tree.inside(in_tag_family("nav")),
        np.where(has_boilerplate_hint[hinted_ancestor], page_ratio[hinted_ancestor], 2),
        np.where(
            has_boilerplate_hint[hinted_ancestor], n_headlines[hinted_ancestor], 2
        ),
        tree.nearest(has_article_hint) > hinted_ancestor,
    ]
    density_features = [
        subtree_chars,
        link_density,
        subtree_chars / (tree.ends - tree.numbers),
        subtree_chars / np.maximum(n_leaves, 1),
        n_leaves,
    ]
    density_features += [
        page_ratio,
        content_ratio,
        boilerplate_phrase_ratio,
        n_controls,
        n_headlines,
    ]
    position_features = [
        tree.inside(np.ones(len(parents), bool)),
        tree.before(node_chars) / (subtree_chars[tree.roots] + 1),
        np.where(
            n_headlines[tree.roots] > 0, tree.before(in_tag_family("h1")) > 0, 0.5
        ),
    ]
    for is_landmark in (
        has_article_hint & ~in_boilerplate,
        in_tag_family("article") & ~in_boilerplate,
        is_densest,
        is_article_root,
    ):
        n_landmarks = tree.total(is_landmark)
        position_features.append(
            np.where(
                n_landmarks[tree.roots] > 0,
                2 * (tree.inside(is_landmark) > 0) + (n_landmarks > 0),
                0.5,
            )
        )
    # The element type of the lowest common ancestor of a node and the densest container indicates if they belong to the same text.
    common_ancestor = tree.nearest(tree.total(is_densest) > 0)
    position_features += [
        tree.is_root[common_ancestor],
        families[common_ancestor] == _FAMILY_BY_TAG["table"],
        link_density[common_ancestor],
        hints[common_ancestor] > 0,
    ]
    sibling_features = [
        n_siblings,
        family_group_sizes[family_group_ids] / n_siblings,
        non_link_chars / (non_link_chars[parents] + 1),
    ]
    for relative in (parents, parents[parents]):
        sibling_features += [
            link_density[relative],
            content_ratio[relative],
            boilerplate_phrase_ratio[relative],
            n_controls[relative],
        ]
    for relative in (previous_sibling, next_sibling):
        sibling_features += [
            np.where(relative < 0, -1, values[relative])
            for values in (content_chars, link_density)
        ]
    # Features of the nearest ancestor-or-self with a boilerplate hint, including whether its same-tag siblings contain text.
    _, tag_group_ids = np.unique(
        parents * len(parents) + np.unique(forest.tags, return_inverse=True)[1],
        return_inverse=True,
    )
    same_tag_sibling_chars = (
        np.bincount(tag_group_ids, content_chars)[tag_group_ids] - content_chars
    )
    parent_direct_chars = np.bincount(parents, node_chars, len(parents))[parents]
    has_heading = np.bincount(parents, in_tag_family("h2"), len(parents)) > 0
    element_features = [
        *origin_masks,
        is_boilerplate,
        hints & ~BOILERPLATE_MASK & sum(HINT_FLAGS.values()) > 0,
        has_heading,
        same_tag_sibling_chars,
        parent_direct_chars,
    ]
    element_features += [
        *map(in_tag_family, ("p", "h2", "div", "article", "span")),
        link_density,
        subtree_chars / np.maximum(n_leaves, 1),
    ]
    ancestor_features = [
        np.where(has_boilerplate_hint[hinted_ancestor], values[hinted_ancestor], -1)
        for values in (
            *element_features,
            boilerplate_phrase_ratio,
            n_controls,
            next_sibling < 0,
        )
    ]
    return np.ascontiguousarray(
        np.array(
            tag_features
            + hint_features
            + density_features
            + position_features
            + sibling_features
            + ancestor_features,
            np.float32,
        ).T
    )


class _TreeAggregator:
    """Computes subtree and ancestor aggregates from prefix sums over the nodes in document order."""

    def __init__(self, forest: DomForest):
        self.parents = np.array(forest.parents)
        self.ends = np.array(forest.ends)
        self.starts = np.array(forest.roots)
        self.numbers = np.arange(len(self.parents))
        self.pages = segment_ids(np.diff(self.starts, append=len(self.parents)))
        self.roots, self.is_root = self.starts[self.pages], self.parents == self.numbers

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` among each node and its ancestors."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to the root."""
        ancestors = np.where(mask, self.numbers, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def is_page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that have the maximum value in their page."""
        return values == np.maximum.reduceat(values, self.starts)[self.pages]

    def siblings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and next sibling index of each node, or -1 if there is none."""
        order = np.argsort(self.parents, kind="stable")
        order = order[~self.is_root[order]]
        same_parent = self.parents[order[:-1]] == self.parents[order[1:]]
        previous_sibling, next_sibling = np.full((2, len(self.parents)), -1)
        (
            previous_sibling[order[1:][same_parent]],
            next_sibling[order[:-1][same_parent]],
        ) = (order[:-1][same_parent], order[1:][same_parent])
        return previous_sibling, next_sibling


def _parse_pages(pages: Iterable[str]) -> DomForest:
    forest = DomForest()
    for html in pages:
        forest.add_page(html)
    return forest
