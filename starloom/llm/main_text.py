"""Main text extraction from web pages with a conditional random field over the DOM tree.

Each node is clutter (boilerplate), a wrapper around the article, or content, and the top node of a
clutter or content region has its own state. A node's features determine its unary potentials, and
pairwise potentials link it to its parent. Sum-product belief propagation, from the leaves to the
root and back, yields exact marginals. As a result, a long paragraph inside a comment box is
dropped, while a one-word paragraph inside the article is kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import as_strings, map_text_batches
from starloom.llm.columns import with_struct_fields
from starloom.llm.dom import LABEL_ATTRIBUTE, Node, node_features, parse_page
from starloom.llm.page_layouts import labelled_layouts

STATES = CLUTTER, CLUTTER_TOP, WRAPPER, CONTENT_TOP, CONTENT = range(5)
MAX_PAGES = 100
MAX_PAGE_BYTES = 256 << 10

_BUILT_IN_PAGES = 400
_TRAINING_STEPS = 60
_PENALTY = 0.1
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class ContentModel:
    """Log potentials: unary ``weights`` (feature, state) and pairwise ``ties`` (parent, child)."""

    features: dict[str, int]
    weights: np.ndarray
    ties: np.ndarray


class Forest:
    """DOM trees flattened into arrays, so that message passing is vectorised per tree level."""

    def __init__(self, pages: list[list[Node]], features: dict[str, int]):
        parents = []
        depths = []
        self._nodes = []
        self._features = []
        for nodes in pages:
            root_index = len(parents)
            for node, feature_names in zip(nodes, node_features(nodes)):
                feature_ids = [
                    features[name] for name in feature_names if name in features
                ]
                self._nodes += [len(parents)] * len(feature_ids)
                self._features += feature_ids
                parents.append(root_index + node.parent)
                depths.append(node.depth)
        self._nodes, self._features = np.array([self._nodes, self._features], np.int64)
        self.parents = np.array(parents)
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, np.cumsum(np.bincount(depths))[:-1]
        )

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return the unary log potential for each node and state."""
        sums = [
            np.bincount(self._nodes, w[self._features], len(self.parents))
            for w in weights.T
        ]
        return np.column_stack(sums)

    def feature_counts(self, state_probs: np.ndarray, num_features: int) -> np.ndarray:
        """Return the expected count of each feature-state pair, given per-node ``state_probs``."""
        sums = [
            np.bincount(self._features, probs[self._nodes], num_features)
            for probs in state_probs.T
        ]
        return np.column_stack(sums)

    def marginals(
        self, weights: np.ndarray, pairwise_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node state marginals and the expected counts of parent-child state pairs."""
        upward_scores = self.potentials(weights)
        factors = np.exp(pairwise_weights)
        messages = np.ones_like(upward_scores)
        for level in reversed(self.levels):
            messages[level] = _softmax(upward_scores[level]) @ factors.T
            np.add.at(upward_scores, self.parents[level], np.log(messages[level]))
        beliefs = _softmax(upward_scores)
        pair_counts = np.zeros_like(pairwise_weights)
        for level in self.levels:
            parent_messages = beliefs[self.parents[level]] / messages[level]
            pair_counts += factors * (parent_messages.T @ beliefs[level])
            beliefs[level] *= parent_messages @ factors
        return beliefs, pair_counts


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Select and label unambiguous pages: those with a single, prose-only ``article``."""
    article_count = F.regexp_count("html", F.lit("<article[ >]"))
    article_html = F.substring_index(
        F.substring_index("html", "<article", -1), "</article>", 1
    )
    has_layout = article_html.rlike(
        r"(?i)<(div|section|aside|nav|header|footer|form)\b|\b(class|id)="
    )
    eligible = pages.filter(
        (article_count == 1) & F.col("html").contains("</article>") & ~has_layout
    )
    labelled_html = F.replace(
        "html", F.lit("<article"), F.lit(f'<article {LABEL_ATTRIBUTE}="main"')
    )
    return eligible.select(labelled_html.alias("html"))


def fit_content_model(
    labelled: DataFrame | None = None, max_pages: int = MAX_PAGES
) -> ContentModel:
    """Fit by maximum likelihood on the built-in layouts and up to ``max_pages`` labelled pages.

    In ``html``, ``data-label="main"`` marks the article and ``data-label="other"`` marks clutter
    inside it. Pages that are null or exceed ``MAX_PAGE_BYTES`` are not sampled.
    """
    sources = labelled_layouts(_BUILT_IN_PAGES)
    if labelled is not None:
        eligible = labelled.select("html").filter(
            F.octet_length("html") <= MAX_PAGE_BYTES
        )
        # Sample the hashes first, so each task does not send its own top pages to the driver.
        hashes = (
            eligible.select(F.xxhash64("html").alias("lot")).distinct().orderBy("lot")
        )
        is_sampled = F.xxhash64("html").isin(
            [row.lot for row in hashes.take(max_pages)]
        )
        sources += sorted(
            row.html for row in eligible.filter(is_sampled).distinct().collect()
        )
    pages = [parse_page(html) for html in sources]
    feature_names = sorted(
        {name for nodes in pages for names in node_features(nodes) for name in names}
    )
    features = {name: index for index, name in enumerate(feature_names)}
    forest = Forest(pages, features)
    targets = np.eye(len(STATES))[
        [state for nodes in pages for state in _target_states(nodes)]
    ]
    children = np.concatenate(forest.levels)
    observed_pairs = targets[forest.parents[children]].T @ targets[children]
    # Optimise with Adam. The pairwise weights are the last rows of the parameter matrix.
    params, moment1, moment2 = np.zeros(
        (3, len(feature_names) + len(STATES), len(STATES))
    )
    for step in range(1, _TRAINING_STEPS + 1):
        beliefs, expected_pairs = forest.marginals(
            *np.split(params, [len(feature_names)])
        )
        unary_gradient = forest.feature_counts(targets - beliefs, len(feature_names))
        gradient = (
            np.vstack([unary_gradient, observed_pairs - expected_pairs])
            - _PENALTY * params
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        params += (
            0.3
            * moment1
            / (1 - 0.8**step)
            / (np.sqrt(moment2 / (1 - 0.9**step)) + 1e-8)
        )
    return ContentModel(features, *np.split(params, [len(feature_names)]))


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Add ``text``: the blocks of the full ``html`` with a content probability above 0.5.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. ``confidence`` is the mean marginal of the retained blocks. A page
    that is null, empty or all clutter gives an empty text and a null confidence. Rows are processed
    independently, including duplicates, with no length or depth limit and no shuffle. A block at
    exactly 0.5 is dropped. Empty input returns an empty DataFrame. Existing ``text`` and
    ``confidence`` columns are overwritten; all other columns are preserved.
    """

    def extract_batch(sources: pa.Array) -> list[list]:
        trees = [parse_page(html) for html in as_strings(sources)]
        forest = Forest(trees, model.features)
        beliefs, _ = forest.marginals(model.weights, model.ties)
        texts, confidences = [], []
        content_probs = beliefs[:, CONTENT] + beliefs[:, CONTENT_TOP]
        for nodes, probs in zip(trees, np.split(content_probs, forest.roots[1:])):
            content_indices = [
                i for i in np.flatnonzero(probs > 0.5).tolist() if nodes[i].text
            ]
            texts.append("\n".join(nodes[i].text for i in content_indices))
            confidences.append(
                round(probs[content_indices].mean(), 9) if content_indices else None
            )
        return [texts, confidences]

    fields = "text string, confidence double"
    return with_struct_fields(
        pages, map_text_batches("html", fields, extract_batch, _BATCH_BYTES)
    )


def _target_states(nodes: list[Node]) -> list[int]:
    """Return a page's target states. The root and non-content ancestors of content are wrappers."""
    states = [
        WRAPPER,
        *(CONTENT if node.labelled_main else CLUTTER for node in nodes[1:]),
    ]
    for i in range(len(nodes) - 1, 0, -1):
        if states[i] != CLUTTER and states[nodes[i].parent] == CLUTTER:
            states[nodes[i].parent] = WRAPPER
    top_states = {CLUTTER: CLUTTER_TOP, WRAPPER: WRAPPER, CONTENT: CONTENT_TOP}
    return [
        state if node.depth and state == states[node.parent] else top_states[state]
        for node, state in zip(nodes, states)
    ]


def _softmax(log_potentials: np.ndarray) -> np.ndarray:
    potentials = np.exp(log_potentials - log_potentials.max(axis=1, keepdims=True))
    return potentials / potentials.sum(axis=1, keepdims=True)
