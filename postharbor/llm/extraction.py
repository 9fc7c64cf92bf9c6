"""Extract the main text of web pages by classifying their text blocks with a decision tree.

The primary features are the word count and link density of a block and its neighbours; the surrounding
markup provides additional hints. The tree is trained on a small set of labelled blocks, by default from
``labelled_pages.html`` and ``labelled_parts.html``. Extraction runs in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from importlib import resources
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from postharbor.llm.html_blocks import (
    FEATURES,
    compute_block_features,
    parse_text_blocks,
)
from postharbor.llm.texts import apply_text_udf
from postharbor.llm.trees import Forest, fit_tree

# In a labelled page, every main-text block starts with this marker.
MAIN_TEXT_MARKER = "¶"
TREE_DEPTH = 9


@dataclass(frozen=True)
class TextExtractor:
    """Decision tree classifier that separates main text from boilerplate."""

    tree: Forest

    @classmethod
    def fit(
        cls, labelled_pages: Iterable[str] | None = None, depth: int = TREE_DEPTH
    ) -> TextExtractor:
        """Train on a small set of pages whose main-text blocks start with ``MAIN_TEXT_MARKER``.

        Markers are stripped before computing features, as they would otherwise count as unlinked text.
        """
        features, labels = [], []
        for page in (
            load_bundled_pages() + compose_training_pages()
            if labelled_pages is None
            else labelled_pages
        ):
            features += compute_block_features(
                parse_text_blocks(page.replace(MAIN_TEXT_MARKER, ""))
            )
            labels += [
                block.text.startswith(MAIN_TEXT_MARKER)
                for block in parse_text_blocks(page)
            ]
            if len(features) != len(labels):
                raise ValueError(
                    f"{MAIN_TEXT_MARKER} must stand in the block of the text that it marks"
                )
        return cls(fit_tree(_to_feature_matrix(features), np.array(labels), depth))

    def main_text(self, html: str | Column = "html") -> Column:
        """Return a column with each page's main-text blocks in document order, one per line.

        Character references are decoded, and whitespace and ``<br>`` within a block collapse to one space.
        Null pages, empty pages and pages with no main text yield an empty string; malformed HTML is parsed
        on a best-effort basis. The expression works on any DataFrame regardless of its other columns:
        duplicate rows get the same text, and empty input stays empty.
        """
        return apply_text_udf(
            lambda pages: pa.array(self.extract(pages.to_pylist()), pa.string()),
            "string",
            html,
        )

    def extract(self, pages: list[str]) -> list[str]:
        """Extract the main text from each page in a batch."""
        page_blocks = [parse_text_blocks(page) for page in pages]
        features = _to_feature_matrix(
            [row for blocks in page_blocks for row in compute_block_features(blocks)]
        )
        is_main = iter((self.tree.predict(features) > 0.5).tolist())
        main_blocks = (
            compress(blocks, list(islice(is_main, len(blocks))))
            for blocks in page_blocks
        )
        return ["\n".join(block.text for block in blocks) for blocks in main_blocks]


def load_bundled_pages() -> list[str]:
    """Load the hand-labelled pages bundled with the library, which cover a range of layouts."""
    return _read_resource("labelled_pages.html").split("<!DOCTYPE html>")[1:]


def compose_training_pages() -> list[str]:
    """Render every labelled article in every layout, so the tree learns patterns that are independent of the article."""
    layouts, *articles = _read_resource("labelled_parts.html").split("<!-- article -->")
    return [
        layout.replace("§", article)
        for layout in layouts.split("<!-- layout -->")[1:]
        for article in articles
    ]


def _read_resource(name: str) -> str:
    return (resources.files(__package__) / name).read_text(encoding="utf-8")


def _to_feature_matrix(rows: list[tuple[float, ...]]) -> np.ndarray:
    return np.array(rows, float).reshape(-1, len(FEATURES))
