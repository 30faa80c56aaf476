"""Predefined corpus queries. Each takes a SparkSession and a folder of `<table>.parquet` files.

| Table | Columns |
|---|---|
| `documents` | doc_id, text, lang, source, n_chars |
| `labels` | doc_id, quality, toxic: 0 or 1, for a subset of the documents |
| `embeddings` | vec_id, embedding, label |
| `pages` | page_id, url, html |
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.embedding_duplicates import VectorSearch
from flowguard.llm.fingerprints import Fingerprinter
from flowguard.llm.licenses import LicenseScanner, distinct_license_families
from flowguard.llm.main_text import TextExtractor
from flowguard.llm.mixing import MAX_SOURCES, CorpusMix, MixConfig
from flowguard.llm.near_duplicates import find_near_duplicates
from flowguard.llm.quality import MIN_SCORE, QualityClassifier
from flowguard.llm.token_counts import LengthHistogram
from flowguard.llm.tokenizer import PieceTokenizer
from flowguard.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rules_df
from flowguard.llm.urls import url_path
from flowguard.operators.salting import salted_join

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether to keep it when deduplicating.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 0.75.
    """
    return find_near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and output shards under the default mix."""
    docs = read_table(spark, folder, "documents")
    return CorpusMix(docs, default_mix_config(docs)).usage()


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's cluster and its same-label matches at cosine similarity >= 0.93."""
    return VectorSearch(threshold=0.93).duplicates(
        read_table(spark, folder, "embeddings")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint each document so later versions can be matched without the original text."""
    fingerprint = Fingerprinter().fingerprint("text").alias("fingerprint")
    return read_table(spark, folder, "documents").select("doc_id", fingerprint)


def encoded_documents(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_verify(
        read_table(spark, folder, "documents"), PieceTokenizer.load(model)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages as allowed or blocked by `URL_RULES`, falling back to host reputation."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    page_labels = label_pages(pages, read_table(spark, folder, "labels"))
    return classify_urls(pages, page_labels, create_rules_df(spark, URL_RULES)).drop(
        "url"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared license families and the paragraphs that declare them."""
    notices = LicenseScanner.default(spark).notices("text")
    scanned = read_table(spark, folder, "documents").select(
        "doc_id", notices.alias("notices")
    )
    return scanned.select(
        "doc_id", distinct_license_families("notices").alias("licenses"), "notices"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, removing menus, ads and comments."""
    text = TextExtractor.default().main_text("html").alias("text")
    pages = read_table(spark, folder, "pages").select("page_id", "url", text)
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def token_lengths(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Return the document count, quantile and truncation statistics for each length in tokens."""
    docs = read_table(spark, folder, "documents")
    return LengthHistogram(docs, PieceTokenizer.load(model).count("text")).by_length()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality. `held_out` marks the evaluation set."""
    docs = read_table(spark, folder, "documents")
    classifier = train_default_classifier(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", classifier.assess("text").alias("assessment")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "assessment.score",
        (F.col("assessment.score") >= MIN_SCORE).cast("int").alias("predicted"),
        "assessment.n_passages",
        "assessment.key_passage",
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_mix_config(docs: DataFrame) -> MixConfig:
    """Configure a mix of 1.5x the corpus, with at most 2 epochs and weights cycling 5, 2, 1."""
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    names = [name for (name,) in sources.take(MAX_SOURCES + 1)]
    return MixConfig(dict(zip(names, cycle(SOURCE_WEIGHTS))), scale=1.5, max_epochs=2)


def train_default_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a quality classifier, excluding the labels of held-out documents."""
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def is_held_out() -> Column:
    """Return a predicate that selects about 25% of ids by hash and is false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def encode_and_verify(docs: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and a `round_trip` flag for lossless decoding."""
    encoded = docs.select("doc_id", "text", tokenizer.encode("text").alias("token_ids"))
    return encoded.select(
        "doc_id",
        "token_ids",
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        tokenizer.decode("token_ids").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled page's `url` and a `bad` flag for low-quality or toxic content.

    Pages are joined to labels on the document id at the end of the URL path.
    """
    doc_id = F.regexp_extract(url_path("url"), r"/([0-9]+)(/|\.html)?\z", 1).try_cast(
        "long"
    )
    page_doc_ids = pages.select("url", doc_id.alias("doc_id")).dropna()
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = labels.groupBy("doc_id").agg(F.bool_or(is_bad).alias("bad"))
    return salted_join(page_doc_ids, doc_labels, ["doc_id"]).select("url", "bad")
