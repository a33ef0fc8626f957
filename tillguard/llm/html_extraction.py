"""Extract the main text of web pages using a minimum cut over each page's block graph.

A logistic classifier scores each block with its log-odds of being content, which set the block's source and sink
capacities. Edges between neighbouring blocks penalize differing labels, so a short line inside an article is kept
and an isolated sentence among menus is dropped. Maximum flow gives the exact minimum-cost labelling.

Many pages identify content and boilerplate in their markup. That markup supplies training labels but is not a
feature, so the classifier adapts to the corpus and generalizes to pages without such markup.
"""

from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.config import SEED
from tillguard.functions.numeric import double, random_uniform
from tillguard.llm.block_graph import FEATURES, build_block_graph
from tillguard.llm.kernels import apply_text_kernel
from tillguard.llm.min_cut import min_cut_source_side
from tillguard.llm.page_blocks import read_page
from tillguard.operators.vectors import sum_over_rows
from tillguard.runtime import materialize

# Initial weights: the intercept, followed by one coefficient per feature.
PRIOR_WEIGHTS = (-3.0, 0.8, -5.0, 0.5, 0.5, 4.0)

# Strength of the L2 regularization towards the prior, relative to a loss whose sample weights sum to 1.
PRIOR_STRENGTH = 0.1
TOLERANCE = 1e-3
MAX_STEPS = 50

# Log-odds penalty for blocks marked up as boilerplate. Content markup earns no bonus, since it often wraps
# the whole page. It only strengthens the edges between a block and its neighbours.
BOILERPLATE_LOG_ODDS = -20.0

# Scale factor for converting log-odds to integer capacities.
CAPACITY_UNITS = 16

BLOCKS_TYPE = "array<struct<text: string, log_odds: double, is_content: boolean>>"


@dataclass(frozen=True)
class BlockClassifier:
    weights: tuple[float, ...] = PRIOR_WEIGHTS

    @classmethod
    def fit(cls, pages: DataFrame, sample_size: int = 2_000) -> Self:
        """Fit with Newton's method on markup-labelled blocks from about ``sample_size`` random distinct pages.

        Falls back to the prior weights if either class has no examples, such as when the input is empty.
        """
        random_expr = random_uniform("block sample", SEED, "html")
        sample = (
            pages.select("html")
            .filter(f"{random_expr} * {pages.count()} < {sample_size}")
            .distinct()
        )
        example = F.explode(
            apply_text_kernel(
                lambda: _extract_training_examples, "array<array<double>>"
            )
        ).alias("example")
        examples = materialize(
            sample.toDF("text").select(example).groupBy("example").count()
        )
        class_counts = dict(
            examples.groupBy(F.expr("example[0]")).sum("count").collect()
        )
        if len(class_counts) < 2:
            return cls()
        sample_weight = f"count / IF(example[0] > 0, {double(2 * class_counts[1])}, {double(2 * class_counts[-1])})"
        weighted_df = examples.selectExpr(f"array_prepend(example, {sample_weight})")
        weights = np.array(PRIOR_WEIGHTS)
        for _ in range(MAX_STEPS):
            grad_hess = sum_over_rows(
                weighted_df,
                partial(_logistic_gradient_and_hessian, weights),
                (len(weights) + 1, len(weights)),
            )
            gradient = grad_hess[0] + PRIOR_STRENGTH * (weights - PRIOR_WEIGHTS)
            step = np.linalg.solve(
                grad_hess[1:] + PRIOR_STRENGTH * np.eye(len(weights)), -gradient
            )
            weights = weights + step / max(1, np.abs(step).max())
            if np.abs(step).max() < TOLERANCE:
                return cls(tuple(weights.round(6).tolist()))
        raise RuntimeError(f"the block classifier did not settle in {MAX_STEPS} steps")


def label_blocks(
    pages: DataFrame, classifier: BlockClassifier, smoothness: float = 1.0
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and HTML ``blocks`` in document order, labelled with ``is_content``.

    ``smoothness`` scales the edge weights between blocks; at 0 each block is labelled by its ``log_odds`` alone.
    """
    kernel = partial(_label_page_batch, classifier.weights, smoothness)
    html_df = pages.selectExpr("page_id", "url", "html AS text")
    return html_df.select(
        "page_id", "url", apply_text_kernel(lambda: kernel, BLOCKS_TYPE).alias("blocks")
    )


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``, including the headline.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and user comments are removed.
    Character references are decoded, Unicode whitespace is collapsed, and blocks are joined with a single space.
    By default the classifier is fitted on the input pages.

    Null or empty HTML and pages without content produce an empty string. Pages are never truncated, and invalid
    UTF-8 is replaced with U+FFFD. A block is dropped if its two labels tie. Duplicate rows and null IDs are
    preserved, extra columns are ignored, and empty input returns no rows.
    """
    labelled_df = label_blocks(pages, classifier or BlockClassifier.fit(pages))
    content_expr = "filter(blocks, block -> block.is_content).text"
    return labelled_df.selectExpr(
        "page_id", "url", f"array_join({content_expr}, ' ') AS text"
    )


def _label_page_batch(
    weights: tuple[float, ...], smoothness: float, pages: pa.Array
) -> pa.Array:
    offsets, texts, log_odds, labels = [0], [], [], []
    for page in map(read_page, pages.to_pylist()):
        features, markup_labels, edges = build_block_graph(page)
        scores = (
            weights[0]
            + np.reshape(features, (-1, len(FEATURES))) @ weights[1:]
            + BOILERPLATE_LOG_ODDS * np.less(markup_labels, 0)
        )
        capacities = (
            (u, v, round(cost * smoothness * CAPACITY_UNITS)) for u, v, cost in edges
        )
        labels += min_cut_source_side(
            np.rint(scores * CAPACITY_UNITS).astype(int).tolist(), capacities
        )
        texts += (block.text for block in page.blocks)
        log_odds += scores.tolist()
        offsets.append(len(texts))
    fields = (
        pa.array(texts, pa.string()),
        pa.array(log_odds, pa.float64()),
        pa.array(labels, pa.bool_()),
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["text", "log_odds", "is_content"])
    )


def _extract_training_examples(pages: pa.Array) -> pa.Array:
    """Return ``[label, *features]`` for each markup-labelled block, grouped by page."""
    graphs = (build_block_graph(read_page(page)) for page in pages.to_pylist())
    labelled = (
        compress(zip(graph.marks, graph.features), graph.marks) for graph in graphs
    )
    rows = [
        [[float(value) for value in (label, *features)] for label, features in blocks]
        for blocks in labelled
    ]
    return pa.array(rows, pa.list_(pa.list_(pa.float64())))


def _logistic_gradient_and_hessian(
    weights: np.ndarray, examples: np.ndarray
) -> np.ndarray:
    """Return the gradient (first row) and Hessian (remaining rows) of the weighted logistic loss."""
    sample_weights = examples[:, 0]
    is_content = examples[:, 1] > 0
    inputs = np.column_stack([np.ones(len(examples)), examples[:, 2:]])
    probs = 1 / (1 + np.exp(-inputs @ weights))
    return np.vstack(
        [
            sample_weights * (probs - is_content) @ inputs,
            inputs.T * (sample_weights * probs * (1 - probs)) @ inputs,
        ]
    )
