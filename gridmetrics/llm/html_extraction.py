"""Main text extraction from web pages, using a decision tree to classify text blocks."""

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.documents import text_or_empty
from gridmetrics.llm.kernels.blocks import (
    FEATURES,
    extract_main_texts,
    extract_page_blocks,
)
from gridmetrics.llm.kernels.trees import DecisionTree
from gridmetrics.llm.labelled_pages import generate_labelled_pages

MAX_TRAINING_PAGES = 2000
MAX_DEPTH = 12
# Minimum improvement required to add a leaf, as a fraction of the labelled blocks.
MIN_IMPURITY_DECREASE = 0.0005


def train_block_classifier(
    labelled_df: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DecisionTree:
    """Fit a tree on up to ``max_pages`` hash-sampled ``html, text`` rows, where ``text`` is the expected main text.

    A block is labelled as content if it matches the next part of that text. Rows with nulls are dropped, and a tree
    fitted on no blocks classifies everything as boilerplate.
    """
    pages = labelled_df.select("html", "text").dropna()
    return _fit_classifier(pages.orderBy(F.xxhash64("html", "text")).take(max_pages))


@cache
def default_block_classifier() -> DecisionTree:
    """Return the classifier trained on the built-in labelled pages."""
    return _fit_classifier(generate_labelled_pages())


def main_text(html_col: str = "html", classifier: DecisionTree | None = None) -> Column:
    """Return a column expression that extracts the main text from ``html_col``; see :func:`extract_main_text`."""
    tree = classifier or default_block_classifier()

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return extract_main_texts(tree, pages)

    return extract(text_or_empty(html_col))


def extract_main_text(
    pages: DataFrame, classifier: DecisionTree | None = None
) -> DataFrame:
    """Replace the ``html`` column with ``text``, the article without boilerplate such as menus, ads and comments.

    Each page is parsed into a flat sequence of text blocks. The ``classifier`` uses the word count and link density
    of each block and its neighbours, plus the type of the enclosing element. Character references are decoded,
    whitespace is collapsed, and content blocks are joined with single spaces in page order. Pages are processed
    independently without a shuffle, in time linear in the page length even for malformed markup.

    Null pages, empty pages and pages without an article produce an empty string. Other columns and duplicate rows
    are preserved, an existing ``text`` column is overwritten, and empty input produces empty output.
    """
    return pages.withColumn("text", main_text("html", classifier)).drop("html")


def _fit_classifier(pages: Iterable[tuple[str, str]]) -> DecisionTree:
    feature_matrices = [np.empty((0, len(FEATURES)))]
    labels = []
    for html, expected_text in pages:
        blocks, features = extract_page_blocks(html)
        feature_matrices.append(features)
        labels += _align_block_labels(blocks, expected_text)
    return DecisionTree.fit(
        np.vstack(feature_matrices),
        np.array(labels, bool),
        MAX_DEPTH,
        MIN_IMPURITY_DECREASE * len(labels),
    )


def _align_block_labels(blocks: list[str], expected_text: str) -> list[bool]:
    """Flag the subsequence of blocks matching the longest prefix of ``expected_text``. Ties go to the later block."""
    text = " ".join(expected_text.split()) + " "
    alignments = {0: ()}
    for index, block in enumerate(blocks):
        for prefix_length, block_indices in list(alignments.items()):
            if text.startswith(f"{block} ", prefix_length):
                alignments[prefix_length + len(block) + 1] = (*block_indices, index)
    content_indices = set(alignments[max(alignments)])
    return [index in content_indices for index in range(len(blocks))]
