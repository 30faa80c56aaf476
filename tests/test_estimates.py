"""Test approximate and randomized queries against exact results computed in plain Python."""

import bisect
import math
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from flowguard.models.detectors import NetworkDetector
from flowguard.operators.explaining import permutation_importance, perturbation_effects
from flowguard.operators.messages import decode_device_detections
from flowguard.operators.profiling import SKETCH_SIZE, class_quantiles
from flowguard.plans.evaluation import feature_importance, perturbation_robustness
from flowguard.plans.fleet import approx_attacked_devices
from flowguard.plans.monitoring import heavy_attack_targets
from flowguard.plans.profiling import approx_feature_quantiles
from flowguard.schema import MODEL_INPUTS, NUMERIC
from flowguard.sources.dataset import Dataset
from tests.rows import (
    TERMS,
    UNIT_SCALER,
    is_complete,
    is_within_five_sigma,
    make_linear_detector,
    margin,
    read_table,
    record,
    make_records_df,
    collect_rows,
)


def test_quantiles_are_within_rank_error(spark, tables):
    values = defaultdict(list)
    for features in filter(
        None, read_table(tables, "device_logs")["features"].to_pylist()
    ):
        record_class = "normal" if features["label"] == "normal" else "attack"
        for name in NUMERIC:
            if features[name] is not None and math.isfinite(features[name]):
                values[record_class, name].append(features[name])
    rows = collect_rows(approx_feature_quantiles(spark, tables))
    assert len(rows) == 6 * len(values)
    for row in rows:
        sorted_values = sorted(values[row["record_class"], row["feature"]])
        min_rank = bisect.bisect_left(sorted_values, row["estimate"]) + 1
        max_rank = bisect.bisect_right(sorted_values, row["estimate"])
        target_rank = len(sorted_values) * row["pct"] / 100
        tol = len(sorted_values) / 1000 + 1
        assert row["value_count"] == len(sorted_values)
        assert min_rank <= max_rank and min_rank - tol <= target_rank <= max_rank + tol


def test_quantiles_stay_within_rank_error_beyond_sketch_capacity(spark):
    count = 30 * SKETCH_SIZE
    df = spark.range(1, count + 1, 1, 4).selectExpr(
        "'normal' AS label", "id AS duration"
    )
    null_columns = dict.fromkeys(NUMERIC[1:], F.lit(None).cast("double"))
    rows = collect_rows(class_quantiles(df.withColumns(null_columns)))
    assert len(rows) == 6
    assert all(
        abs(row["estimate"] - count * row["pct"] / 100) <= count / 1000 for row in rows
    )


def test_attacked_devices_are_counted_per_day_and_week(spark, odd_tables):
    attacked = defaultdict(list)
    for row in collect_rows(
        decode_device_detections(Dataset(spark, odd_tables).status_messages())
    ):
        if row["status"] == "ATTACK":
            attacked[row["original_label"], row["arrived_at"].date()].append(
                row["device_id"]
            )
    rows = collect_rows(approx_attacked_devices(spark, odd_tables))
    assert len(rows) == len(attacked)
    for row in rows:
        label, day = row["original_label"], row["arrival_day"]
        week = [
            attacked.get((label, day - timedelta(days=days_ago)), [])
            for days_ago in range(7)
        ]
        assert (row["attacks"], row["day_devices"]) == (len(week[0]), len(set(week[0])))
        assert row["week_devices"] == len(set().union(*week))


def test_permutation_gives_expected_accuracy_drop_on_logs_sorted_by_class(spark):
    weights = dict.fromkeys(TERMS, [0.0]) | {"hot": [1.0], "service=smtp": [1.0]}
    and_detector = NetworkDetector(
        UNIT_SCALER, weights | {"output": [1.0], "output_bias": [-1.5]}
    )
    records = [
        *[record(hot=1, service="smtp", label="smurf")] * 1_000,
        *[record(hot=1)] * 1_000,
        *[record()] * 2_000,
        record(hot=None),
        record(label=None),
    ]
    rows = collect_rows(
        permutation_importance(make_records_df(spark, records), and_detector)
    )
    # Permuting `hot` clears it for 1/2 of the attacks. Permuting `service` removes smtp from 3/4
    # of the attacks and assigns it to 1/4 of the normal logs that have `hot` set.
    expected = {"hot": 1 / 4 * 1 / 2, "service": 1 / 4 * 3 / 4 + 1 / 4 * 1 / 4}
    assert sorted(row["feature"] for row in rows) == sorted(MODEL_INPUTS)
    for row in rows:
        tol = 2 / math.sqrt(4_000) if row["feature"] in expected else 0
        assert (row["logs"], row["base_accuracy"]) == (4_000, 1)
        assert abs(row["accuracy_drop"] - expected.get(row["feature"], 0)) <= tol


def test_feature_importance_reports_exact_baseline_accuracy(spark, odd_tables):
    network = NetworkDetector.load(spark, odd_tables)
    logs = filter(None, read_table(odd_tables, "device_logs")["features"].to_pylist())
    valid_logs = [log for log in logs if is_complete(log) and log["label"] is not None]
    accuracy = fmean(
        (margin(log, network) > 0) == (log["label"] != "normal") for log in valid_logs
    )
    for row in collect_rows(feature_importance(spark, odd_tables)):
        assert (row["logs"], row["base_accuracy"]) == (
            len(valid_logs),
            pytest.approx(accuracy),
        )


def test_perturbation_flips_expected_fraction_of_verdicts_near_decision_boundary(spark):
    detector = make_linear_detector(bias=-9_500.0, src_bytes=1.0)
    records = [
        record(src_bytes=10_000, label="near"),
        record(src_bytes=20_000, label="far"),
    ]
    effects = perturbation_effects(
        make_records_df(spark, records * 2_000), "record_id", detector
    )
    far, near = collect_rows(effects, "label")
    assert far["evaded"] == far["raised"] == near["raised"] == 0
    assert is_within_five_sigma(near["evaded"], 2_000 / 4)


def test_robustness_accounts_for_every_complete_record(spark, odd_tables):
    network = NetworkDetector.load(spark, odd_tables)
    flags_by_label = defaultdict(list)
    for connection in filter(
        is_complete, read_table(odd_tables, "connections").to_pylist()
    ):
        flags_by_label[connection["label"]].append(margin(connection, network) > 0)
    rows = collect_rows(perturbation_robustness(spark, odd_tables))
    assert {row["label"]: (row["records"], row["flagged_before"]) for row in rows} == {
        label: (len(flags), sum(flags)) for label, flags in flags_by_label.items()
    }
    for row in rows:
        assert (
            row["flagged_after"]
            == row["flagged_before"] - row["evaded"] + row["raised"]
        )


@pytest.mark.parametrize(
    "query",
    [
        approx_feature_quantiles,
        approx_attacked_devices,
        feature_importance,
        perturbation_robustness,
        heavy_attack_targets,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert collect_rows(query(spark, empty_tables)) == []
