"""Test length histogram statistics against brute-force aggregates over all documents."""

import pytest
from pyspark.sql import functions as F

from flowguard.llm.token_counts import LengthHistogram
from tests.llm.corpus import make_rng
from tests.rows import collect_rows

RNG = make_rng()
LENGTHS = {
    "a": [
        0,
        None,
        7,
        7,
        7,
        1023,
        1024,
        3_000_000_000,
        *(RNG.randrange(5000) for _ in range(92)),
    ],
    None: [5, 5, 2048],
}
SORTED_LENGTHS = {
    group: sorted(length or 0 for length in lengths)
    for group, lengths in LENGTHS.items()
}


@pytest.fixture(scope="module")
def histogram(spark):
    rows = [
        (group, length, "clash", "clash")
        for group, lengths in LENGTHS.items()
        for length in lengths
    ]
    docs_df = spark.createDataFrame(
        rows, "length string, documents long, key string, group string"
    )
    return LengthHistogram(docs_df, F.col("documents"), by="length")


def expected_truncation_stats(limit, lengths):
    return {
        "truncated_documents": sum(length > limit for length in lengths),
        "kept_tokens": sum(min(length, limit) for length in lengths),
        "total_documents": len(lengths),
        "total_tokens": sum(lengths),
    }


def test_by_length_reports_truncation_stats_for_each_length(histogram):
    assert collect_rows(histogram.by_length(), "group", "length") == [
        {
            "group": group,
            "length": length,
            "documents": lengths.count(length),
            "tokens": length * lengths.count(length),
            "quantile": sum(other <= length for other in lengths) / len(lengths),
            **expected_truncation_stats(length, lengths),
        }
        for group, lengths in SORTED_LENGTHS.items()
        for length in sorted(set(lengths))
    ]


def test_at_limits_handles_limits_between_and_above_observed_lengths(histogram):
    limits = [0, 6, 7, 2048, 10**10]
    assert collect_rows(histogram.at_limits(limits), "group", "context_limit") == [
        {
            "group": group,
            "context_limit": limit,
            **expected_truncation_stats(limit, lengths),
        }
        for group, lengths in SORTED_LENGTHS.items()
        for limit in limits
    ]


def test_quantiles_are_exact_by_nearest_rank(histogram):
    rows = collect_rows(histogram.quantiles([0, 0.07, 0.5, 0.991, 1]), "group", "share")
    assert [row["length"] for row in rows] == [
        *(SORTED_LENGTHS["a"][rank - 1] for rank in (1, 7, 50, 100, 100)),
        *(5, 5, 5, 2048, 2048),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_histogram = LengthHistogram(spark.range(0), F.col("id"))
    assert empty_histogram.by_length().columns[0] == "length"
    assert not any(
        df.collect()
        for df in (
            empty_histogram.by_length(),
            empty_histogram.at_limits([8]),
            empty_histogram.quantiles([1]),
        )
    )
