"""Extract the main text of web pages by scoring DOM nodes with gradient-boosted trees and decoding them jointly."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parapet.llm.boosting import BoostedTrees
from parapet.llm.dom import TEXT, DomForest
from parapet.llm.frames import Columns, deterministic_sample, with_computed_columns
from parapet.llm.patience import align
from parapet.llm.starter_pages import generate_starter_pages

MAX_TRAINING_PAGES = 1000


def decode(forest: DomForest, logits: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which every selected node has a selected parent and contains text.

    A node's score is its log-odds plus its children's positive scores, or the best child score if none is positive.
    High-scoring paragraphs can therefore outweigh a low-scoring container, while an obvious sidebar is dropped even
    if its text resembles main content.
    """
    scores = logits.copy()
    gains = np.zeros(len(logits))
    best_child_score = np.where(forest.kind == TEXT, 0, -np.inf)
    for level in reversed(forest.levels):
        scores[level] += gains[level] + np.minimum(best_child_score[level], 0)
        np.add.at(gains, forest.parent[level], np.maximum(scores[level], 0))
        np.maximum.at(best_child_score, forest.parent[level], scores[level])
    is_selected = scores > 0
    is_selected[forest.roots] = gains[forest.roots] > 0
    best_children = np.flatnonzero(
        (scores == best_child_score[forest.parent]) & (forest.depth > 0)
    )
    is_selected[
        best_children[np.unique(forest.parent[best_children], return_index=True)[1]]
    ] = True
    for level in forest.levels:
        is_selected[level] &= is_selected[forest.parent[level]]
    return is_selected


@dataclass(frozen=True)
class MainTextExtractor:
    trees: BoostedTrees

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
    ) -> "MainTextExtractor":
        """Train on a deterministic sample of up to ``max_pages`` rows of ``html`` and main ``text`` (one block per line).

        Rows with a null in either column are ignored, and duplicate rows count once.
        """
        if not (
            pages := deterministic_sample(
                labelled_df.select("html", "text").dropna(), max_pages
            ).collect()
        ):
            raise ValueError("There is no labelled page to train on")
        return cls._trained(pages)

    @classmethod
    @cache
    def starter(cls) -> "MainTextExtractor":
        """Return an extractor trained on the built-in page layouts."""
        return cls._trained(generate_starter_pages(MAX_TRAINING_PAGES))

    @classmethod
    def _trained(cls, pages: Iterable[tuple[str, str]]) -> "MainTextExtractor":
        """Train on (HTML, main text) pairs, labelling a node positive if its subtree contains a main text block."""
        html_pages, main_texts = zip(*pages)
        forest = DomForest(html_pages)
        is_main = np.zeros(len(forest.kind), bool)
        blocks = np.flatnonzero(forest.kind == TEXT)
        for page_blocks, text in zip(
            np.split(blocks, np.searchsorted(blocks, forest.roots[1:])), main_texts
        ):
            pairs = align(
                [forest.texts[block] for block in page_blocks], text.split("\n")
            )
            is_main[page_blocks[[block for block, _ in pairs]]] = True
        return cls(
            BoostedTrees.fit(forest.features(), forest.subtree_sums(is_main) > 0)
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add ``text``, the main text of each row's full ``html``, and ``n_chars``, its length in code points.

        Blocks are delimited by block-level tags and line breaks. Character references are decoded, whitespace within
        a block is collapsed to one space, and blocks are trimmed and joined with newlines in document order.

        Malformed HTML is parsed on a best-effort basis. Null pages and pages without main text yield an empty string.
        Rows are processed independently. Existing ``text`` and ``n_chars`` columns are replaced; all others are preserved.
        """
        return with_computed_columns(
            pages,
            self._extract,
            "text STRING, n_chars BIGINT",
            F.col("html"),
            lot_bytes=1 << 20,
        )

    def _extract(self, html_pages: pa.Array) -> Columns:
        forest = DomForest(html_pages.to_pylist())
        blocks = np.flatnonzero(
            decode(forest, self.trees.logits(forest.features())) & (forest.kind == TEXT)
        )
        blocks_by_page = np.split(blocks, np.searchsorted(blocks, forest.roots[1:]))
        texts = [
            "\n".join([forest.texts[block] for block in page_blocks.tolist()])
            for page_blocks in blocks_by_page
        ]
        return {"text": texts, "n_chars": [len(text) for text in texts]}
