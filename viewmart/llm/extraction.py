"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block's log-odds of being content from its shape features and page zone. The scores become
edge capacities from the source (content) or to the sink (boilerplate). Consecutive blocks and DOM siblings are
connected by edges, so an ambiguous block takes the label of its neighbours. The minimum cut gives the optimal
labelling of the whole page. Extraction runs as a scan with no shuffle.

The classifier needs no manual labels: it is trained on the shape features of blocks with unambiguous markup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmart.llm.html_blocks import Block, Page, tree_distance
from viewmart.llm.min_cut import find_min_cut_source_side
from viewmart.llm.page_zones import assign_zones
from viewmart.llm.rows import with_struct_fields
from viewmart.llm.tasks import apply_text_udf
from viewmart.llm.training import bounded_sample, sigmoid

ZONE_LOG_ODDS = {
    "furniture": -8.0,
    "outside": -4.0,
    "sparse": -3.0,
    "links": 1.0,
    "dense": 2.0,
    "enclosed": 3.0,
    "inside": 4.0,
}
# Cap the shape score so that it never outweighs explicit markup.
MAX_SHAPE_LOG_ODDS = 2.5
_ZONE_LABELS = {"furniture": 0, "outside": 0, "inside": 1}
_CAPACITY_PER_LOG_ODDS = 100


def _shape_features(block: Block) -> tuple[int, ...]:
    """Return a block's features: intercept, log2 length bucket, link density in quarters, and four flags (ends a
    sentence, contains a comma, is a paragraph, is a heading)."""
    text, tag = block.text, block.element.tag
    flags = (
        block.ends_sentence,
        "," in text,
        tag in ("p", "pre", "blockquote"),
        block.is_heading,
    )
    return (
        1,
        min(len(text).bit_length(), 10),
        round(4 * block.link_share),
        *map(int, flags),
    )


@dataclass(frozen=True)
class BlockModel:
    """Logistic ``weights`` for shape features, and a ``smoothness`` penalty in log-odds for separating siblings."""

    weights: tuple[float, ...] = (-4.0, 0.5, -1.0, 1.0, 0.5, 1.0, 1.5)
    smoothness: float = 1.2

    def _edges(self, blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
        """Yield edges between consecutive blocks, with capacity decreasing with DOM distance. Non-adjacent siblings
        with the same tag are also connected."""
        max_capacity = round(_CAPACITY_PER_LOG_ODDS * self.smoothness)
        last_sibling = {}
        for index, (_, element, _) in enumerate(blocks):
            if index:
                yield index - 1, index, max_capacity // max(
                    1, tree_distance(blocks[index - 1].element, element) - 1
                )
            sibling = last_sibling.get((element.parent, element.tag), index)
            if sibling < index - 1:
                yield sibling, index, max_capacity // 2
            last_sibling[element.parent, element.tag] = index

    def main_text(self, html: str) -> str:
        page = Page(html)
        if not page.blocks:
            return ""
        shape_log_odds = np.dot(
            [_shape_features(block) for block in page.blocks], self.weights
        )
        log_odds = shape_log_odds.clip(-MAX_SHAPE_LOG_ODDS, MAX_SHAPE_LOG_ODDS) + [
            ZONE_LOG_ODDS[z] for z in assign_zones(page)
        ]
        content_mask = find_min_cut_source_side(
            (_CAPACITY_PER_LOG_ODDS * log_odds).astype(int).tolist(),
            self._edges(page.blocks),
        )
        return "\n\n".join(
            block.text
            for block, is_content in zip(page.blocks, content_mask)
            if is_content
        )


def _extract_training_examples(sources: pa.Array) -> dict[str, list]:
    def label_blocks(page: Page) -> list[tuple]:
        return [
            (_shape_features(block), _ZONE_LABELS[z])
            for block, z in zip(page.blocks, assign_zones(page))
            if z in _ZONE_LABELS
        ]

    return {"blocks": [label_blocks(Page(html)) for html in sources.to_pylist()]}


def fit_block_model(
    pages: DataFrame,
    prior: BlockModel = BlockModel(),
    sample_size: int = 2000,
    l2_penalty: float = 20.0,
    seed: int = 0,
) -> BlockModel:
    """Fit the shape weights on blocks labelled by their markup, using at most ``sample_size`` distinct pages.

    Spark counts blocks by shape and label, giving at most 1,600 groups. ``l2_penalty`` regularizes the weights towards
    those of ``prior``, which is returned unchanged if no page has unambiguous markup.
    """
    sample = bounded_sample(pages.select("html"), sample_size, pages.count(), seed)
    blocks = apply_text_udf(
        _extract_training_examples,
        "blocks array<struct<shape: array<int>, label: int>>",
        "html",
    )["blocks"]
    group_counts = sorted(
        sample.select(F.inline(blocks)).groupBy("shape", "label").count().collect()
    )
    if not group_counts:
        return prior
    features, labels, counts = (
        np.array(column, float) for column in zip(*group_counts)
    )
    # Bounding the Hessian (Böhning and Lindsay, 1988) guarantees that every step reduces the loss.
    inv_hessian_bound = np.linalg.inv(
        (features.T * counts) @ features / 4 + l2_penalty * np.eye(len(prior.weights))
    )
    weights = np.array(prior.weights)
    for _ in range(1000):
        errors = counts * (sigmoid(features @ weights) - labels)
        weights -= inv_hessian_bound @ (
            errors @ features + l2_penalty * (weights - prior.weights)
        )
    return replace(prior, weights=tuple(weights.tolist()))


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Add a ``text`` column with all content blocks of ``html`` in page order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Null, empty and
    boilerplate-only pages produce an empty string. A block whose two labels have equal cost is excluded. All rows are
    preserved, including duplicates, and an existing ``text`` column is overwritten.
    """

    def extract_batch(sources: pa.Array) -> dict[str, list[str]]:
        return {"text": [model.main_text(html) for html in sources.to_pylist()]}

    return with_struct_fields(
        pages, apply_text_udf(extract_batch, "text string", "html")
    )
