"""Promote a candidate detector only if it outperforms the deployed one on the latest traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.records import (
    attack_probability,
    is_attack,
    is_attack_status,
    status_of,
)
from flowguard.functions.times import utc_day
from flowguard.models.registry import ModelRegistry
from flowguard.models.training import filter_trainable_records, fit_network
from flowguard.operators.archive import deduplicate_logs
from flowguard.schema import FIELDS
from flowguard.sources.storage import materialize


def promote_if_better(
    records: DataFrame, logs: DataFrame, registry: ModelRegistry, held_out_days: int = 3
) -> DataFrame:
    """Train a candidate and deploy it if it outperforms the deployed detector.

    The candidate is trained on the complete, labelled records and logs, excluding logs from the
    last `held_out_days` of arrivals. Both models are evaluated on those by balanced accuracy.
    The candidate is always saved with both scores under `<registry>/candidates`. Returns the
    held-out logs with both models' predictions.
    """
    logs = logs.withColumn("day", utc_day("arrived_at"))
    [last_day] = logs.agg(F.max("day")).first()
    is_held_out = F.col("day") > F.lit(
        last_day and last_day - timedelta(days=held_out_days)
    )
    logs, records = (
        filter_trainable_records(df).dropna(subset="label") for df in (logs, records)
    )
    train_logs_df = deduplicate_logs(logs.filter(~is_held_out), *FIELDS).drop("log_id")
    fit = fit_network(materialize(train_logs_df.unionByName(records.select(*FIELDS))))

    scored_df = registry.deployed().with_margin(logs.filter(is_held_out), "current")
    scored_df = fit.detector.with_margin(scored_df, "candidate")
    probability = attack_probability(F.col("candidate"))
    eval_df = materialize(
        deduplicate_logs(scored_df, "label", "current", "candidate")
    ).select(
        "log_id",
        "label",
        status_of((F.col("current") > 0).cast("int")).alias("current_status"),
        probability.alias("candidate_probability"),
        status_of((probability > 0.5).cast("int")).alias("candidate_status"),
    )
    current, candidate = (
        _mean_recall(eval_df, f"{n}_status") for n in ("current", "candidate")
    )
    promoted = current is not None and candidate > current
    metadata = {
        "current_score": current,
        "candidate_score": candidate,
        "promoted": promoted,
    }
    version = fit.deploy(
        ModelRegistry(registry.spark, f"{registry.path}/candidates"), **metadata
    )
    if promoted:
        fit.deploy(registry, candidate=version, **metadata)
    return eval_df.withColumn("promoted", F.lit(promoted))


def _mean_recall(eval_df: DataFrame, status_col: str) -> float | None:
    """Return the balanced accuracy (mean per-class recall), or None if either class is absent."""
    is_correct = (is_attack_status(status_col) == is_attack()).cast("int")
    recall_sum = F.avg(F.when(is_attack(), is_correct)) + F.avg(
        F.when(~is_attack(), is_correct)
    )
    return eval_df.agg(recall_sum / 2).first()[0]
