"""Document quality classifier that uses attention pooling over all passages."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.functions.costly import prevent_filter_pushdown
from flowguard.llm.attention import AttentionModel, Weights, fit_attention
from flowguard.llm.batches import string_bytes, iter_text_chunks
from flowguard.llm.passages import NUM_FEATURES, Bags, encode_passages
from flowguard.sources.storage import read_json, write_json

MIN_SCORE = 0.7

_SCORES_DDL = "score double, n_passages long, key_passage long"


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents from text alone. Scoring needs no shuffle, and the model is about 30 KB."""

    model: AttentionModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        max_documents: int = 20_000,
        max_bytes: int = 32 << 20,
        steps: int = 800,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on the documents whose id has a binary (0 or 1) label in `labels`.

        Training uses a seeded sample of untruncated texts, capped at `max_documents` and a total of
        `max_bytes`. Null ids and labels are ignored, multiple labels for an id are averaged, and
        documents are deduplicated. If there are no labels, every text containing words scores 0.5.
        """
        texts = docs.select(id_column, text_column).toDF("id", "text")
        texts = texts.withColumn("draw", F.xxhash64(F.lit(seed), "id", "text"))
        doc_labels = labels.select(id_column, F.col(label_column).cast("double")).toDF(
            "id", "label"
        )
        doc_labels = (
            doc_labels.dropna().groupBy("id").agg(F.avg("label").alias("label"))
        )
        bags, targets = _collect_bags(
            texts, _sample_documents(texts, doc_labels, max_documents, max_bytes)
        )
        return cls(fit_attention(bags, targets, steps, seed))

    def assess(self, text: Column | str) -> Column:
        """Score a text of any length and return a struct. Null texts or those with no words score 0.

        `score` is the probability of label 1 and `n_passages` is the passage count. `key_passage`
        is the zero-based index of the passage with the highest attention weight (first on ties).
        """
        model = self.model

        @F.arrow_udf(_SCORES_DDL)
        def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (_score_texts(model, texts) for texts in iter_text_chunks(batches))

        return assess(text)

    def keep_good(
        self, docs: DataFrame, min_score: float = MIN_SCORE, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least `min_score`, unchanged and including duplicates."""
        score = prevent_filter_pushdown(self.assess(text_column)["score"])
        scored = docs.select(F.struct("*").alias("row"), score.alias("score"))
        return scored.filter(F.col("score") >= min_score).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        model = self.model
        arrays = {
            "centre": model.centre,
            "spread": model.spread,
            **model.weights._asdict(),
        }
        write_json(
            spark, path, {name: values.tolist() for name, values in arrays.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        arrays = {
            name: np.array(values) for name, values in read_json(spark, path).items()
        }
        return cls(
            AttentionModel(
                arrays.pop("centre"), arrays.pop("spread"), Weights(**arrays)
            )
        )


def _sample_documents(
    texts: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample documents without shuffling their text, returning `id`, `draw` and `label`."""
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("draw"))
    return (
        texts.select(
            "id", "draw", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
        )
        .filter(F.col("bytes") <= max_bytes)
        .distinct()
        .join(labels, "id")
        .orderBy("draw")
        .limit(max_documents)
        .withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= max_bytes)
        .drop("bytes")
    )


def _collect_bags(texts: DataFrame, sample: DataFrame) -> tuple[Bags, np.ndarray]:
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bags in map(encode_passages, iter_text_chunks(batches)):
            passages_by_doc = np.split(
                bags.passages.astype(np.float16), bags.starts[1:]
            )
            yield pa.array(
                [passages.tobytes() for passages in passages_by_doc], pa.binary()
            )

    table = (
        texts.join(F.broadcast(sample), ["id", "draw"])
        .distinct()
        .select("draw", "label", encode("text").alias("passages"))
        .toArrow()
        .sort_by("draw")
    )
    packed, offsets = string_bytes(table["passages"].combine_chunks())
    passages = packed.view(np.float16).reshape(-1, NUM_FEATURES)
    return (
        Bags(passages, np.diff(offsets) // (2 * NUM_FEATURES)),
        table["label"].to_numpy(),
    )


def _score_texts(model: AttentionModel, texts: pa.Array) -> pa.StructArray:
    bags = encode_passages(texts)
    output = model.read(bags)
    # Round off floating-point noise, which varies with a passage's position in the batch.
    attention = np.split(output.attention.round(12), bags.starts[1:])
    fields = {
        "score": output.scores.round(9) * bags.passages[bags.starts].any(axis=1),
        "n_passages": bags.sizes,
        "key_passage": [weights.argmax() for weights in attention],
    }
    return pa.record_batch(fields).to_struct_array()
