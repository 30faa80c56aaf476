"""Cross-validation for tuning the linear detector's L2 penalty."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.literals import lookup_by_index
from flowguard.functions.records import attack_probability, class_name, is_attack
from flowguard.models import logistic
from flowguard.models.categories import fit_categories
from flowguard.models.detectors import LinearDetector
from flowguard.models.matrices import (
    Features,
    TermWeights,
    apply_batch_udf,
    to_fixed_length_lists,
    scale_inputs,
)
from flowguard.models.registry import ModelRegistry
from flowguard.models.scaler import Scaler, compute_feature_statistics, pool_statistics
from flowguard.models.training import DEFAULT_TOLERANCE, filter_trainable_records
from flowguard.operators.ranking import ranking_quality
from flowguard.sources.storage import materialize, write_table

PENALTIES = (0.1, 0.01, 0.001)


def cross_validate(
    records: DataFrame,
    key: str,
    registry: ModelRegistry,
    scores_path: str,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = 5,
) -> DataFrame:
    """Cross-validate the penalties and return the out-of-fold predictions with the best ROC AUC.

    A record's fold is its `key` modulo `num_folds`. Each fold is predicted with a scaler and
    weights fitted on the other folds only; categories unseen in those folds keep a weight of 0.
    Metrics for every setting and fold are written to `scores_path`, with a null fold for the
    overall result. The best setting, fitted on all records, is deployed. All models are fitted in
    the same passes over the data.
    """
    complete = filter_trainable_records(records).withColumn(
        "fold", F.pmod(key, F.lit(num_folds)).cast("int")
    )
    scalers = _fit_fold_scalers(complete, num_folds)
    problems = [
        logistic.LogisticProblem(scaler, penalty, fold)
        for fold, scaler in scalers.items()
        for penalty in penalties
    ]
    fits = logistic.solve(
        complete, fit_categories(complete), problems, DEFAULT_TOLERANCE
    )
    fold_fits = fits[: -len(penalties)]
    full_data_fits = fits[-len(penalties) :]

    settings = [f"logistic regression, L2 penalty {penalty}" for penalty in penalties]
    margins = _held_out_margins([fit.detector for fit in fold_fits], len(settings))
    held_out = materialize(
        complete.withColumn("margins", margins)
        .select(
            key,
            "fold",
            "label",
            F.posexplode_outer("margins").alias("setting_no", "margin"),
        )
        .select(
            key,
            "fold",
            is_attack().alias("is_attack"),
            "setting_no",
            attack_probability(F.col("margin")).alias("score"),
        )
    )

    fold_and_overall = F.explode(F.array("fold", F.lit(None)))
    # Ranking sorts and shuffles every prediction twice, so add the setting names afterwards.
    metrics = ranking_quality(
        held_out.withColumn("fold", fold_and_overall), ["setting_no", "fold"]
    )
    setting = lookup_by_index(settings, "string", "setting_no").alias("setting")
    scores = metrics.select(setting, *metrics.columns[1:])
    overall_scores = write_table(scores, scores_path).filter(F.col("fold").isNull())
    best = overall_scores.orderBy(F.desc("roc_auc"), "setting").first()
    best_index = settings.index(best.setting)
    full_data_fits[best_index].deploy(
        registry, setting=best.setting, held_out_roc_auc=best.roc_auc
    )
    return held_out.filter(F.col("setting_no") == best_index).select(
        key,
        "fold",
        class_name(F.col("is_attack")).alias("record_class"),
        setting,
        F.col("score").alias("attack_probability"),
    )


def _fit_fold_scalers(records: DataFrame, num_folds: int) -> dict[int | None, Scaler]:
    """Fit scalers in one pass, keyed by held-out fold. The last, keyed by None, uses all folds."""
    held_out_folds = [*range(num_folds), None]
    training_stats = (
        compute_feature_statistics(records, "fold")
        .withColumn("left_out", F.explode(F.lit(held_out_folds)))
        .filter(~F.col("fold").eqNullSafe(F.col("left_out")))
    )
    rows = pool_statistics(training_stats, ["left_out"]).collect()
    return {
        fold: Scaler.from_rows(r for r in rows if r.left_out == fold)
        for fold in held_out_folds
    }


def _held_out_margins(detectors: Sequence[LinearDetector], num_settings: int) -> Column:
    """Compute each record's out-of-fold margins, one per setting.

    The detectors for each fold must be consecutive and share a scaler.
    """
    scalings = [detector.scaler.scaling() for detector in detectors[::num_settings]]
    weights = [TermWeights(detector.weights) for detector in detectors]

    def compute_margins(features: Features) -> pa.Array:
        folds = np.asarray(features["fold"])
        margins = np.full((len(folds), num_settings), np.nan)
        for fold, scaling in enumerate(scalings):
            indices = np.flatnonzero(folds == fold)
            inputs = scale_inputs(pa.record_batch(features).take(indices), scaling)
            for setting in range(num_settings):
                [margins[indices, setting]] = weights[
                    fold * num_settings + setting
                ].sums(inputs)
        margin_lists = to_fixed_length_lists(pa.array(margins.ravel()), num_settings)
        return pc.if_else(features["fold"].is_valid(), margin_lists, None)

    return apply_batch_udf(compute_margins, "array<double>", "fold")
