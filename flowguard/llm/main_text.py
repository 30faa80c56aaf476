"""Extract the main text of web pages by classifying flat text blocks with a decision tree.

Following Kohlschütter, Fankhauser and Nejdl (2010), the features are the word count and link density
of each block and its two neighbours, plus hints from the surrounding markup where available.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.llm.batches import iter_text_chunks
from flowguard.llm.decision_tree import DecisionTree
from flowguard.llm.html_blocks import FEATURE_NAMES, extract_blocks
from flowguard.llm.layout_examples import ARTICLE_WORD, generate_example_pages

MAX_DEPTH = 8
MIN_LEAF_BLOCKS = 5


@dataclass(frozen=True)
class TextExtractor:
    tree: DecisionTree

    @classmethod
    def default(cls) -> "TextExtractor":
        """Train an extractor on the built-in examples of common page layouts."""
        pages = [extract_blocks(html) for html in generate_example_pages()]
        labels = [text.startswith(ARTICLE_WORD) for texts, _ in pages for text in texts]
        return cls._learn([features for _, features in pages], labels)

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        html_column: str = "html",
        text_column: str = "text",
        max_pages: int = 1000,
    ) -> "TextExtractor":
        """Train on a sample of at most `max_pages` pages labelled with their main text.

        A block is a positive example if it matches a line of that text. Rows with nulls are
        ignored. With no training data, the extractor keeps every block.
        """
        train_df = (
            labelled.select(html_column, text_column).toDF("html", "text").dropna()
        )
        features, labels = [], []
        for html, text in train_df.orderBy(F.xxhash64("html", "text")).take(max_pages):
            blocks, block_features = extract_blocks(html)
            lines = {" ".join(line.split()) for line in text.splitlines()}
            features.append(block_features)
            labels += [block in lines for block in blocks]
        return cls._learn(features, labels)

    @classmethod
    def _learn(
        cls, features: Sequence[np.ndarray], labels: Sequence[bool]
    ) -> "TextExtractor":
        matrix = np.vstack([np.zeros((0, len(FEATURE_NAMES))), *features])
        return cls(
            DecisionTree.grow(
                matrix, np.array(labels, bool), MAX_DEPTH, MIN_LEAF_BLOCKS
            )
        )

    def main_text(self, html: Column | str) -> Column:
        """Extract the main text from a page of any length, one block per line, without a shuffle.

        Returns an empty string, never null, for null or empty HTML and for pages with no main text.
        Malformed HTML is parsed on a best-effort basis, and repeated blocks are not deduplicated.
        """

        @F.arrow_udf("string")
        def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for pages in iter_text_chunks(batches):
                yield pa.array(self.extract(pages.to_pylist()), pa.string())

        return main_text(F.make_valid_utf8(html))

    def extract(self, pages: Sequence[str | None]) -> list[str]:
        """Return the main text of each page, classifying all blocks in a single batch."""
        texts, features = zip(*(extract_blocks(html or "") for html in pages))
        keep_mask = iter(self.tree.predict(np.vstack(features)).tolist())
        return [
            "\n".join(compress(blocks, list(islice(keep_mask, len(blocks)))))
            for blocks in texts
        ]
