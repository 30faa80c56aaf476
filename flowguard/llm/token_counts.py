"""Exact token counts from a histogram of tokenized document lengths.

The corpus is scanned once and pre-aggregated to one row per length before the shuffle. Totals,
quantiles and truncation statistics are then computed from suffix sums over those rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.sources.storage import materialize

# Suffix sums are computed within length buckets of this width, then across the bucket totals.
LENGTH_BUCKET_WIDTH = 1024


class LengthHistogram:
    """Histogram of document lengths for a whole corpus or grouped by `by`.

    `length` is an expression such as `tokenizer.count("text")`. Null lengths count as 0, duplicate
    rows are all counted, and null keys form their own group. If `by` is set, `group` is the first
    result column. Other input columns are ignored, and empty input produces empty results.
    """

    def __init__(self, docs: DataFrame, length: Column, by: Column | str | None = None):
        self._shown = [] if by is None else ["key.group"]
        lengths = docs.select(F.lit(0) if by is None else by, length).toDF(
            "group", "length"
        )
        counts = lengths.groupBy(
            F.struct("group").alias("key"),
            F.coalesce("length", F.lit(0)).cast("long").alias("length"),
        ).agg(F.count("*").alias("documents"))
        self._sums = _with_suffix_sums(materialize(counts))

    def by_length(self) -> DataFrame:
        """Return one row per distinct `length`, with statistics for using it as a context limit.

        `documents` and `tokens` are the counts at exactly this length, and `quantile` is the
        fraction of documents at or below it. Truncating to this length would shorten
        `truncated_documents` documents and retain `kept_tokens` out of `total_tokens`.
        """
        num_longer = F.col("documents_from") - F.col("documents")
        return self._sums.select(
            *self._shown,
            "length",
            "documents",
            "tokens",
            ((F.col("total_documents") - num_longer) / F.col("total_documents")).alias(
                "quantile"
            ),
            num_longer.alias("truncated_documents"),
            _tokens_after_truncation(F.col("length")),
            "total_documents",
            "total_tokens",
        )

    def at_limits(self, limits: Sequence[int]) -> DataFrame:
        """Return `truncated_documents`, `kept_tokens` and totals for each `context_limit`."""
        limit = F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
        exceeds_limit = F.col("length") > F.col("context_limit")
        # Suffix sums decrease with length, so max selects those of the first length over the limit.
        over_limit_sums = (
            F.max(F.when(exceeds_limit, F.col(name)).otherwise(0)).alias(name)
            for name in ("documents_from", "tokens_from")
        )
        return (
            self._sums.withColumn("context_limit", limit)
            .groupBy("key", "context_limit", "total_documents", "total_tokens")
            .agg(*over_limit_sums)
            .select(
                *self._shown,
                "context_limit",
                F.col("documents_from").alias("truncated_documents"),
                _tokens_after_truncation(F.col("context_limit")),
                "total_documents",
                "total_tokens",
            )
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """For each `share`, return the minimum `length` covering at least that share of documents."""
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("shares lie between 0 and 1")
        # Use decimals to avoid rounding errors: 0.07 * 100 exceeds 7 in floating point.
        decimal_probs = F.lit([str(Decimal(str(p))) for p in probabilities]).cast(
            "array<decimal(13,12)>"
        )
        cumulative_docs = (
            F.col("total_documents") - F.col("documents_from") + F.col("documents")
        )
        return (
            self._sums.withColumn("share", F.explode(decimal_probs))
            .filter(cumulative_docs >= F.col("share") * F.col("total_documents"))
            .groupBy("key", "share")
            .agg(F.min("length").alias("length"))
            .select(*self._shown, F.col("share").cast("double"), "length")
        )


def _tokens_after_truncation(limit: Column) -> Column:
    """Return the total token count after truncating the documents in the suffix sums to `limit`."""
    kept_tokens = (
        F.col("total_tokens") - F.col("tokens_from") + limit * F.col("documents_from")
    )
    return kept_tokens.alias("kept_tokens")


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add document and token counts at or above each length (`*_from`) and totals (`total_*`)."""
    bucketed = counts.withColumns(
        {
            "tokens": F.expr("length * documents"),
            "band": F.expr(f"length div {LENGTH_BUCKET_WIDTH}"),
        }
    )
    group_window = Window.partitionBy("key")
    cross_bucket_window = group_window.orderBy(F.desc("band"))
    within_bucket_window = Window.partitionBy("key", "band").orderBy(F.desc("length"))
    metrics = ("documents", "tokens")
    bucket_totals = bucketed.groupBy("key", "band").agg(
        *(F.sum(m).alias(m) for m in metrics)
    )
    bucket_totals = bucket_totals.select(
        "key",
        "band",
        *(
            (F.sum(m).over(cross_bucket_window) - F.col(m)).alias(f"{m}_beyond")
            for m in metrics
        ),
        *(F.sum(m).over(group_window).alias(f"total_{m}") for m in metrics),
    )
    return bucketed.join(bucket_totals, ["key", "band"]).withColumns(
        {
            f"{m}_from": F.sum(m).over(within_bucket_window) + F.col(f"{m}_beyond")
            for m in metrics
        }
    )
