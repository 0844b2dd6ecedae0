"""Extract the main text of web pages using a minimum cut over a graph of their blocks.

A classifier gives each block the log-odds of being content, which become its capacity from the source or to the
sink. Edges connect consecutive blocks and DOM siblings. The cut therefore keeps a short block in the middle of an
article, and drops a long one in the middle of a menu.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from nearpass.llm.html_blocks import Block, Element, split_blocks
from nearpass.llm.html_names import Region
from nearpass.llm.min_cut import find_source_side
from nearpass.llm.page_layout import Placement, classify_placements
from nearpass.llm.tasks import make_text_udf
from nearpass.llm.words import as_bytes

# Markup and layout adjustments, added to the log-odds from a block's features.
_REGION_LOG_ODDS = {
    Region.UNMARKED: 0.0,
    Region.MAIN: 2.0,
    Region.ARTICLE: 4.5,
    Region.DOUBTFUL: -6.5,
    Region.BOILERPLATE: -20.0,
}
_PLACEMENT_LOG_ODDS = {
    Placement.UNKNOWN: 0.0,
    Placement.TITLE: 2.5,
    Placement.BODY: 1.25,
    Placement.OUTSIDE: -7.0,
    Placement.LISTING: -14.0,
    Placement.PROMPT: -14.0,
}
_LINK_LOG_ODDS = -7.0
_MAX_FEATURE_LOG_ODDS = 3.0
# Edge weights for adjacent blocks (indexed by distance to their common ancestor) and for non-adjacent siblings.
_NEIGHBOUR_TIES = (2.0, 2.0, 1.0, 0.5)
_SIBLING_TIE = 1.0
_CAPACITY_SCALE = 100
_EXAMPLES_PER_PAGE = 64
_PRIOR_STRENGTH = 0.05


def block_features(block: Block) -> tuple[float, ...]:
    """Return the feature vector: intercept, log length, link density, and sentence-end, paragraph and heading flags."""
    log_length = math.log(len(block.text) / 60)
    return (
        1.0,
        log_length,
        block.link_share,
        block.ends_sentence,
        block.element.tag == "p",
        block.is_heading,
    )


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over ``block_features``. The default weights are the prior used for fitting."""

    weights: tuple[float, ...] = (-1.0, 1.2, -5.0, 0.8, 1.0, 1.5)

    def log_odds(self, blocks: list[Block]) -> list[float]:
        """Return the log-odds that each block of a page is content rather than boilerplate."""
        scores = []
        for block, placement in zip(blocks, classify_placements(blocks)):
            logit = max(
                -_MAX_FEATURE_LOG_ODDS,
                min(
                    sum(map(mul, self.weights, block_features(block))),
                    _MAX_FEATURE_LOG_ODDS,
                ),
            )
            # Short blocks carry little signal, so downweight them and rely on their neighbours.
            scaled_logit = logit * min(math.sqrt(len(block.text) / 100), 2)
            scores.append(
                scaled_logit
                + _REGION_LOG_ODDS[block.region]
                + _PLACEMENT_LOG_ODDS[placement]
                + _LINK_LOG_ODDS * block.is_link
            )
        return scores

    def main_text(self, html: str) -> str:
        """Return the page's content blocks in order, one per line."""
        blocks = split_blocks(html)
        capacities = [round(_CAPACITY_SCALE * score) for score in self.log_odds(blocks)]
        edges = (
            (u, v, round(_CAPACITY_SCALE * weight))
            for u, v, weight in _build_neighbour_edges(blocks)
        )
        return "\n".join(
            block.text
            for block, is_content in zip(blocks, find_source_side(capacities, edges))
            if is_content
        )


def _build_neighbour_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    last_child_index: dict[Element | None, int] = {}
    prev_ancestors: list[Element] = []
    for index, block in enumerate(blocks):
        ancestors = [block.element]
        while len(ancestors) < len(_NEIGHBOUR_TIES) and ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        for level, ancestor in enumerate(ancestors):
            if ancestor in prev_ancestors:
                yield index - 1, index, _NEIGHBOUR_TIES[
                    max(level, prev_ancestors.index(ancestor))
                ]
                break
        if (
            sibling_index := last_child_index.get(block.element.parent, index)
        ) < index - 1:
            yield sibling_index, index, _SIBLING_TIE
        last_child_index[block.element.parent], prev_ancestors = index, ancestors


def fit_block_classifier(pages: DataFrame, max_pages: int = 1_000) -> BlockClassifier:
    """Fit a block classifier on at most ``max_pages`` pages, sampled by a hash of ``page_id``.

    No labelled data is needed: blocks clearly marked up as article or boilerplate provide weak labels, and the
    classifier generalizes to unmarked blocks. If there are no marked blocks, the default weights are used.
    """

    def extract_examples(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_training_examples(html).tobytes()
                for html in _decode_pages(htmls)
            ],
            pa.binary(),
        )

    keyed = pages.select(xxhash64("page_id").alias("key"), "html")
    max_key = (
        keyed.select("key").orderBy("key").limit(max_pages).agg(F.max("key")).first()[0]
    )
    examples_col = make_text_udf(pages.sparkSession, extract_examples, "binary")(
        "html"
    ).alias("examples")
    sample = (
        keyed.filter(col("key") <= max_key)
        .select(examples_col)
        .orderBy("examples")
        .limit(max_pages)
        .collect()
    )

    prior = np.array(BlockClassifier().weights)
    examples = np.frombuffer(b"".join(row.examples for row in sample)).reshape(
        -1, len(prior) + 1
    )
    labels = examples[:, 0]
    features = examples[:, 1:]
    weights = prior
    reg_strength = _PRIOR_STRENGTH * max(len(examples), 1_000)
    # The second derivative of the logistic loss is at most 1/4, so every step decreases the loss.
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + reg_strength * np.eye(len(prior))
    )
    delta = np.inf
    while np.abs(delta).max() > 1e-6:
        residuals = labels - 0.5 - 0.5 * np.tanh(features @ weights / 2)
        delta = inv_hessian_bound @ (
            features.T @ residuals - reg_strength * (weights - prior)
        )
        weights = weights + delta
    return BlockClassifier(tuple(weights.round(3).tolist()))


def _extract_training_examples(html: str) -> np.ndarray:
    """Return labels and features for clearly marked blocks, evenly downsampled to at most ``_EXAMPLES_PER_PAGE``."""
    labelled = [
        block
        for block in split_blocks(html)
        if block.region in (Region.ARTICLE, Region.BOILERPLATE)
    ]
    sampled = labelled[:: len(labelled) // _EXAMPLES_PER_PAGE + 1]
    return np.array(
        [(block.region == Region.ARTICLE, *block_features(block)) for block in sampled],
        np.float64,
    )


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add a ``text`` column with all content blocks of ``html``, in page order and one per line. Does not shuffle.

    The text is empty if the page is null, empty or has no content. Malformed and truncated HTML is parsed on a
    best-effort basis, with no limit on page size or depth. A block is dropped if the cut costs the same either way.
    Rows are processed independently, regardless of other columns. Empty input returns an empty DataFrame.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(map(classifier.main_text, _decode_pages(htmls)), pa.string())

    return pages.withColumn(
        "text", make_text_udf(pages.sparkSession, extract, "string")("html")
    )


def _decode_pages(htmls: pa.Array) -> Iterator[str]:
    return (html.decode(errors="replace") for html in as_bytes(htmls).to_pylist())
