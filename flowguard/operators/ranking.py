"""Exact metrics for how well scores separate attacks from normal traffic.

Both public functions require non-null `score` and `is_attack` columns. They count rows per distinct
score and take cumulative sums in descending score order, which avoids pairwise comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.operators.ordered import RunningSum, GroupTotal, scan_groups


def ranking_quality(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `attacks`, `normals`, `roc_auc` (ties count as 0.5) and `average_precision` per group."""
    attacks = F.col("attacks_here")
    normals = F.col("normals_here")
    cumulative_attacks = F.col("attacks_down_to")
    cumulative_normals = F.col("normals_down_to")
    concordant_pairs = F.sum(normals * (cumulative_attacks - attacks / 2))
    precision_sum = F.sum(
        attacks * (cumulative_attacks / (cumulative_attacks + cumulative_normals))
    )
    has_both_classes = (F.sum(attacks) > 0) & (F.sum(normals) > 0)
    return (
        _cumulative_counts_by_score(scores, keys)
        .groupBy(*keys)
        .agg(
            F.sum(attacks).alias("attacks"),
            F.sum(normals).alias("normals"),
            F.when(
                has_both_classes, concordant_pairs / F.sum(attacks) / F.sum(normals)
            ).alias("roc_auc"),
            F.when(has_both_classes, precision_sum / F.sum(attacks)).alias(
                "average_precision"
            ),
        )
    )


def lowest_thresholds(
    scores: DataFrame, keys: Sequence[str], false_alarm_percent: float = 1
) -> DataFrame:
    """Find the lowest threshold within the false alarm limit for each group with normal rows.

    Scores strictly above the threshold raise an alarm. In descending order, the threshold is the
    first score at which the cumulative count of normal rows exceeds the limit.
    """
    score_counts = _cumulative_counts_by_score(
        scores,
        keys,
        normals=GroupTotal(F.col("normals_here")),
        attacks=GroupTotal(F.col("attacks_here")),
    )
    max_false_positives = F.floor(F.col("normals") * false_alarm_percent / 100)
    false_positives = F.col("normals_down_to") - F.col("normals_here")
    true_positives = F.col("attacks_down_to") - F.col("attacks_here")
    return score_counts.filter(
        (false_positives <= max_false_positives)
        & (F.col("normals_down_to") > max_false_positives)
    ).select(
        *keys,
        "normals",
        "attacks",
        (0 - F.col("negated_score")).alias("threshold"),
        false_positives.alias("false_alarms"),
        true_positives.alias("caught"),
        F.try_divide(true_positives, "attacks").alias("attack_recall"),
    )


def _cumulative_counts_by_score(
    scores: DataFrame, keys: Sequence[str], **outputs: GroupTotal
) -> DataFrame:
    """Count each class per distinct score, with inclusive cumulative counts by descending score."""
    score_counts = scores.groupBy(*keys, (-F.col("score")).alias("negated_score")).agg(
        F.count_if("is_attack").alias("attacks_here"),
        F.count_if(~F.col("is_attack")).alias("normals_here"),
    )
    return scan_groups(
        score_counts,
        keys,
        ["negated_score"],
        attacks_down_to=RunningSum(F.col("attacks_here")),
        normals_down_to=RunningSum(F.col("normals_here")),
        **outputs,
    )
