"""Fit the extraction model on a bounded sample and apply it to every page without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from instep.llm.batches import iter_chunks
from instep.llm.extraction.boosting import BoostedTrees
from instep.llm.extraction.dom import DomForest
from instep.llm.extraction.examples import sample_pages
from instep.llm.extraction.features import compute_node_features
from instep.llm.text import null_to_empty
from instep.scratch import checkpoint

_NODES_PER_BATCH = 1 << 12


def fit_extractor(
    examples_df: DataFrame,
    max_pages: int = 2500,
    nodes_per_page: int = 48,
    trees: int = 80,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Train a main-text node classifier from pages' ``html`` and ``main_text`` (blocks separated by blank lines).

    At most ``max_pages`` pages and ``nodes_per_page`` nodes per page are sampled, which bounds the data collected to
    the driver. Examples with nulls are dropped. Raises ``ValueError`` if no examples remain.
    """

    def featurise_pages(
        htmls: pa.Array, main_texts: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        pages = zip(
            htmls.to_pylist(), main_texts.to_pylist(), seeds.to_pylist(), strict=True
        )
        return pa.array(
            [_sample_labelled_nodes(*page, nodes_per_page).ravel() for page in pages],
            pa.list_(pa.float32()),
        )

    utf8_columns = [make_valid_utf8(name).alias(name) for name in ("html", "main_text")]
    labelled_df = checkpoint(examples_df.select(*utf8_columns)).dropna()
    sample_df = sample_pages(labelled_df, max_pages, seed).withColumn(
        "seed", xxhash64(lit(seed), "html", "main_text")
    )
    nodes_column = arrow_udf(featurise_pages, "array<float>")(
        "html", "main_text", "seed"
    ).alias("nodes")
    repartitioned_df = sample_df.repartition(
        examples_df.sparkSession.sparkContext.defaultParallelism
    )
    pages = (
        repartitioned_df.select("seed", nodes_column).toArrow().sort_by("seed")["nodes"]
    )
    if not len(pages):
        raise ValueError("there are no examples to learn from")
    n_columns = _sample_labelled_nodes("", "", 0, 1).shape[1]
    training_matrix = np.ascontiguousarray(
        pages.combine_chunks().flatten().to_numpy().reshape(-1, n_columns).T
    )
    return BoostedTrees.fit(
        training_matrix[:-1], training_matrix[-1], trees, depth, seed
    )


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from the full ``html``.

    Blocks are in document order, separated by blank lines. Character references are decoded, and whitespace within
    a block is collapsed to a single space. Scripts, styles, form controls and hidden elements are skipped.

    Null or empty HTML and pages without main text yield an empty string. Malformed markup and invalid UTF-8 are
    repaired. Rows are processed independently, so duplicates and other columns are preserved and empty input stays empty.
    """

    def extract_batches(html_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(html_batches):
            yield pa.array(extract_main_texts(chunk.to_pylist(), model), pa.string())

    return pages_df.withColumn(
        "text",
        arrow_udf(extract_batches, "string")(null_to_empty(make_valid_utf8("html"))),
    )


def extract_main_texts(htmls: list[str], model: BoostedTrees) -> list[str]:
    forest = DomForest.parse(htmls)
    features = compute_node_features(forest)
    batches = np.array_split(
        features, 1 + features.shape[1] // _NODES_PER_BATCH, axis=1
    )
    scores = np.concatenate(
        [model.log_odds(np.ascontiguousarray(batch)) for batch in batches]
    )
    return forest.page_texts(select_content_nodes(forest, scores))


def select_content_nodes(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node set that includes each node's parent and a child of each element.

    The bottom-up pass computes each node's gain: its score plus the best contribution from its children. The top-down
    pass selects a node if its parent is selected and it either has positive gain or is the parent's best child.
    """
    parents = forest.parent.tolist()
    is_text = forest.has("text").tolist()
    gains = scores.tolist()
    positive_child_gain = [0.0] * len(gains)
    best_child_gain = [-np.inf] * len(gains)
    for node in reversed(range(len(gains))):
        if not is_text[node]:
            gains[node] += positive_child_gain[node] or best_child_gain[node]
        if (parent := parents[node]) != node:
            positive_child_gain[parent] += max(gains[node], 0.0)
            best_child_gain[parent] = max(best_child_gain[parent], gains[node])
    gain = np.array(gains)
    is_best_child = (forest.depth > 0) & (
        gain == np.array(best_child_gain)[forest.parent]
    )
    return ~forest.within(~((gain > 0) | is_best_child))


def _sample_labelled_nodes(
    html: str, main_text: str, seed: int, max_nodes: int
) -> np.ndarray:
    """Return one row per sampled node: its features, then a label for whether its subtree contains main text."""
    forest = DomForest.parse([html])
    main_blocks = set(main_text.split("\n\n")) - {""}
    labels = forest.subtree_sums([text in main_blocks for text in forest.texts]) > 0
    sampled_nodes = np.random.default_rng(abs(seed)).permutation(len(labels))[
        :max_nodes
    ]
    return np.vstack([compute_node_features(forest), labels])[:, sampled_nodes].T
