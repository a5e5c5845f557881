"""Main text extraction from web pages using a minimum cut over their text blocks.

Each block's log-odds of being content is its capacity to the source or the sink. It is the sum of a
structural score from the markup and a logistic classifier's score on the block's features. Edges
link each block to the next block and to its next sibling, with higher weights for blocks that are
closer in the element tree. The cut therefore keeps a short line inside an article and drops a long
one inside a menu.

The classifier needs no manual labels: it is trained on a bounded sample of blocks whose markup is
unambiguous, and generalises to pages whose markup is not. Extraction is a scan with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.llm.fitting import sample_by_key
from faresift.llm.markup import HEADINGS, Block, Element, Page
from faresift.llm.mincut import find_min_cut_source_side
from faresift.llm.outline import PageOutline
from faresift.llm.texts import TextBuffer, map_text_chunks, with_text_results

# Structural log-odds by block location: in the article element, in the container with the most
# prose if there is no such element, outside either, and in boilerplate.
IN_ARTICLE = 4.0
IN_CONTAINER = 2.75
OUTSIDE = -2.4
IN_FURNITURE = -8.0
# Limit on the magnitude of the classifier's log-odds, and maximum log-odds of a link-only block.
SHAPE_LIMIT, ALL_LINKS = 2.5, -1.5
# Edge weights between siblings, between blocks one level apart, and between other adjacent blocks.
SIBLINGS, COUSINS, STRANGERS = 1.0, 0.5, 0.1
CAPACITY_SCALE = 100


def extract_block_features(block: Block) -> tuple[float, ...]:
    """Return the intercept, log length, link density, and sentence-end, paragraph and heading flags."""
    tag = block.element.tag
    ends_sentence = block.text[-1] in ".!?。"
    log_length = math.log(len(block.text) / 60)
    return (
        1.0,
        log_length,
        block.linked_share,
        ends_sentence,
        tag == "p",
        tag in HEADINGS,
    )


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression on `extract_block_features`. The default weights are the prior for fitting."""

    weights: tuple[float, ...] = (-0.5, 1.0, -3.0, 0.5, 1.0, 1.0)

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_pages: int = 1024,
        blocks_per_page: int = 64,
        prior_strength: float = 20.0,
    ) -> BlockClassifier:
        """Train on up to `blocks_per_page` blocks from the `html` of each of `sample_pages` pages."""

        def extract_examples(_: pa.RecordBatch, sources: TextBuffer) -> Iterator[tuple]:
            features, labels = [], []
            for source in sources.each():
                page = Page(source.decode(errors="replace"))
                examples = zip(page.blocks, _places(page))
                examples = [
                    pair for pair in examples if pair[1] in (IN_ARTICLE, IN_FURNITURE)
                ]
                if any(score == IN_ARTICLE for _, score in examples):
                    examples = examples[:: len(examples) // blocks_per_page + 1]
                    features += [
                        np.array(extract_block_features(block)) for block, _ in examples
                    ]
                    labels += [score == IN_ARTICLE for _, score in examples]
            yield features, labels

        sample = sample_by_key(pages, sample_pages, "html", F.col("html").alias("text"))
        table = map_text_chunks(
            sample, extract_examples, "shape array<double>, is_content boolean"
        ).toArrow()
        prior_weights = weights = np.array(cls.weights)
        features = (
            table["shape"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(prior_weights))
        )
        labels = table["is_content"].to_numpy()
        # Use a fixed upper bound on the Hessian so that the updates never overshoot.
        inv_hessian = np.linalg.inv(
            features.T @ features / 4 + prior_strength * np.eye(len(prior_weights))
        )
        for _ in range(200):
            errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
            weights = weights - inv_hessian @ (
                features.T @ errors + prior_strength * (weights - prior_weights)
            )
        return cls(tuple(weights.tolist()))

    def log_odds(self, block: Block) -> float:
        logit = math.sumprod(self.weights, extract_block_features(block))
        return max(-SHAPE_LIMIT, min(logit, SHAPE_LIMIT))


def extract_main_text(pages: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Add the main `text` of each row's full `html`, one line per block, and its length `n_chars`.

    Character references are decoded, and whitespace within a block, including `<br>`, collapses to
    one space. Null or empty HTML and boilerplate-only pages produce empty text. Malformed or
    truncated markup is parsed on a best-effort basis. Ties go to the labelling with less content.
    Duplicate rows are preserved.
    """

    def extract(sources: TextBuffer) -> tuple[list[str], list[int]]:
        texts = [
            extract_page_text(source.decode(), classifier) for source in sources.each()
        ]
        return texts, [len(text) for text in texts]

    return with_text_results(
        pages, F.col("html"), extract, "text string, n_chars bigint"
    )


def extract_page_text(source: str, classifier: BlockClassifier) -> str:
    page, capacities = Page(source), []
    for block, structural_score in zip(page.blocks, _places(page)):
        log_odds = structural_score + classifier.log_odds(block)
        if block.linked_share > 0.8 and block.element.tag not in HEADINGS:
            log_odds = min(log_odds, ALL_LINKS)
        capacities.append(round(CAPACITY_SCALE * log_odds))
    content_mask = find_min_cut_source_side(
        capacities, _build_smoothness_edges(page.blocks)
    )
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_index_by_parent: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        prev_sibling = last_index_by_parent.get(block.element.parent)
        if prev_sibling is not None:
            yield prev_sibling, index, round(CAPACITY_SCALE * SIBLINGS)
        if index and prev_sibling != index - 1:
            common_ancestors = _get_self_and_ancestors(
                block.element
            ) & _get_self_and_ancestors(blocks[index - 1].element)
            yield index - 1, index, round(
                CAPACITY_SCALE * (COUSINS if common_ancestors else STRANGERS)
            )
        last_index_by_parent[block.element.parent] = index


def _get_self_and_ancestors(element: Element) -> set[Element]:
    """Return the element, its parent and its grandparent, excluding the root, which all share."""
    path = (element, element.parent, element.parent and element.parent.parent)
    return {node for node in path if node and node.parent}


def _places(page: Page) -> list[float]:
    """Return each block's structural log-odds, based on its location in the markup."""
    outline = PageOutline(page)
    main_element = outline.core()
    is_article = main_element.tag == "article"
    scores = [2 * OUTSIDE if is_article else OUTSIDE] * len(page.blocks)
    for index in (
        *outline.title_of(main_element),
        *range(main_element.first, main_element.end),
    ):
        scores[index] = IN_ARTICLE if is_article else IN_CONTAINER
    boilerplate_mask = (block.element in outline.furniture for block in page.blocks)
    return [
        IN_FURNITURE if is_boilerplate else score
        for is_boilerplate, score in zip(boilerplate_mask, scores)
    ]
