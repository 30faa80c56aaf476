"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the input table directory. All stages
but the last preserve their input columns, including extra columns of any name.

Texts are never truncated. The first stage drops texts that are null or contain no words. Null ids
sort last, and a null source is treated as a separate source. The second stage collapses rows with
the same id and text into one. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from flowguard.llm.mixing import CorpusMix
from flowguard.llm.near_duplicates import drop_near_duplicates
from flowguard.llm.queries import (
    encode_and_verify,
    read_table,
    train_default_classifier,
    default_mix_config,
)
from flowguard.llm.tokenizer import PieceTokenizer
from flowguard.sources.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table."""
    return train_default_classifier(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources to their target weights and shuffle. A document sampled twice has two rows."""
    return CorpusMix(docs, default_mix_config(docs)).documents(shard_column=None)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and flag whether they decode to the original text."""
    return encode_and_verify(docs, PieceTokenizer.load())


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
