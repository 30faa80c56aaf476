"""Detect and remove near-duplicate documents using b-bit MinHash.

1. Sketch all texts in one pass. Documents with identical shingle sets collapse into one node.
2. Compare nodes that share an LSH bucket using popcounts on their packed signatures, and cluster
   possible matches into candidate groups. This step does not shuffle any text.
3. Fetch text for candidate group members only, and verify matches on the full shingle sets.

Steps 2 and 3 run in bounded tiles (see `tiles`), regardless of bucket or candidate group size.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.llm.batches import iter_text_chunks
from flowguard.llm.components import with_roots
from flowguard.llm.minhash import SKETCH_DDL, MinHash
from flowguard.llm.tiles import find_components_within_groups
from flowguard.operators.prefilter import bloom_might_contain
from flowguard.operators.salting import salted_join
from flowguard.sources.storage import materialize

BLOCK_ROWS = 512
BLOCK_BYTES = 8 << 20


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per document with its id, `n_shingles`, `component_id` and `kept`.

    Documents are connected if the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. Texts are compared in full, regardless of length. Texts that are null or have no words
    produce no shingles and never match. Null ids sort last, duplicate ids are distinguished by
    text, and duplicate rows get identical results. Other columns are ignored, and empty input
    produces an empty result.
    """
    clusters_df = _group(docs, minhash, id_column, text_column, block_rows)
    return clusters_df.select(
        F.col("identity.id").alias(id_column),
        "n_shingles",
        F.col("keeper.id").alias("component_id"),
        (F.col("identity") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns.

    Rows with the same id and text are deduplicated. A Bloom filter lets definite non-duplicates
    bypass the shuffle; only possible duplicates are shuffled and checked exactly.
    """
    duplicates_df = materialize(
        _group(docs, minhash, id_column, text_column, block_rows)
        .groupBy("identity", (F.col("identity") == F.col("keeper")).alias("kept"))
        .count()
        .filter("count > 1 OR NOT kept")
    )
    keyed_df = docs.select(
        _document_key(id_column, text_column), F.struct("*").alias("row")
    )
    is_candidate = bloom_might_contain(
        F.col("identity"), duplicates_df.select("identity")
    )
    candidates_df = keyed_df.filter(is_candidate).dropDuplicates(["identity"])
    retained_df = candidates_df.join(
        duplicates_df.filter("NOT kept"), "identity", "left_anti"
    )
    return keyed_df.filter(~is_candidate).union(retained_df).select("row.*")


def _group(
    docs: DataFrame, minhash: MinHash, id_column: str, text_column: str, block_rows: int
) -> DataFrame:
    """Return each row's `identity`, `n_shingles` and canonical document key (`keeper`)."""
    texts_df = docs.select(
        _document_key(id_column, text_column), F.col(text_column).alias("text")
    )
    sketches_df = materialize(_sketch(texts_df, minhash))
    nonempty_df = sketches_df.filter(F.col("n_shingles") > 0)

    bucket_members_df = materialize(
        _build_bucket_members(nonempty_df, minhash, block_rows)
    )
    candidate_groups_df = find_components_within_groups(
        bucket_members_df, minhash.cluster_by_signature
    )
    group_members_df = materialize(
        _build_candidate_group_members(
            candidate_groups_df, nonempty_df, texts_df, block_rows
        )
    )
    components_df = find_components_within_groups(
        group_members_df, minhash.cluster_by_text
    )

    digests_df = sketches_df.select("identity", "n_shingles", "digest")
    return salted_join(
        digests_df,
        _select_canonical_documents(nonempty_df, components_df),
        ["digest"],
        "left",
    ).select("identity", "n_shingles", F.coalesce("keeper", "identity").alias("keeper"))


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a sortable key that identifies a document even when ids are null or duplicated."""
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    ).alias("identity")


def _sketch(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    @F.arrow_udf(SKETCH_DDL)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(minhash.sketch, iter_text_chunks(batches))

    return texts_df.select(
        "identity",
        F.octet_length("text").alias("bytes"),
        sketch("text").alias("sketch"),
    ).select(
        F.monotonically_increasing_id().alias("node"), "identity", "bytes", "sketch.*"
    )


def _build_bucket_members(
    sketches_df: DataFrame, minhash: MinHash, block_rows: int
) -> DataFrame:
    """Return each distinct shingle set's signature, once per LSH bucket it must be compared in.

    A similar pair shares several buckets but only needs to be compared in the smallest, so each set
    can skip its largest few. Those are the skewed buckets, where unrelated texts collide because of
    shared boilerplate.
    """
    nodes_df = materialize(
        sketches_df.groupBy("digest", "signature", "buckets").agg(
            F.min("node").alias("node")
        )
    )
    node_buckets_df = nodes_df.select("node", F.explode("buckets").alias("group"))
    shared_buckets_df = (
        node_buckets_df.groupBy("group").count().filter(F.col("count") > 1)
    )
    bucket_size_window = Window.partitionBy("node").orderBy(F.desc("count"), "group")
    return (
        salted_join(node_buckets_df, shared_buckets_df, ["group"])
        .withColumn("rank", F.row_number().over(bucket_size_window))
        .filter(F.col("rank") >= minhash.min_shared_buckets)
        .join(nodes_df.select("node", "signature"), "node")
        .select(
            "group",
            "node",
            "signature",
            F.lit(1 / block_rows).alias("load"),
            (F.col("count") / block_rows).alias("group_load"),
        )
    )


def _build_candidate_group_members(
    candidate_groups_df: DataFrame,
    sketches_df: DataFrame,
    texts_df: DataFrame,
    block_rows: int,
) -> DataFrame:
    """Return the signature and text of every node in a candidate group."""
    load = F.greatest(
        F.lit(1 / block_rows), F.least(F.col("bytes") / BLOCK_BYTES, F.lit(0.5))
    )
    members_df = materialize(
        candidate_groups_df.union(candidate_groups_df.select("root", "root").distinct())
        .toDF("node", "group")
        .join(sketches_df, "node")
        .select("group", "node", "identity", "signature", load.alias("load"))
    )
    group_loads_df = members_df.groupBy("group").agg(
        F.round(F.sum("load"), 6).alias("group_load")
    )
    candidate_texts_df = texts_df.filter(
        bloom_might_contain(F.col("identity"), members_df.select("identity"))
    )
    return (
        salted_join(members_df, group_loads_df, ["group"], scatter_by=["node"])
        .join(candidate_texts_df.dropDuplicates(["identity"]), "identity")
        .drop("identity")
    )


def _select_canonical_documents(
    sketches_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Map each `digest` to the smallest document key in its connected component."""
    nodes_df = sketches_df.groupBy("digest").agg(
        F.min("node").alias("node"), F.min("identity").alias("first")
    )
    nodes_df = materialize(with_roots(nodes_df, components_df))
    canonical_df = nodes_df.groupBy("root").agg(F.min("first").alias("keeper"))
    return salted_join(nodes_df, canonical_df, ["root"], scatter_by=["node"]).select(
        "digest", "keeper"
    )
