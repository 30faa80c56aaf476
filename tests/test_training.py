"""Tests for model training: convergence, accuracy on held-out logs and data leakage."""

from collections import Counter
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest

from flowguard.models import base, descent, logistic
from flowguard.models.base import ModelError
from flowguard.models.clustering import assign_clusters, cluster_records
from flowguard.models.novelty import NoveltyModel
from flowguard.models.registry import ModelRegistry
from flowguard.models.traffic_kinds import TrafficClassifier
from flowguard.models.training import fit_linear, fit_network, update_linear
from flowguard.models.tuning import cross_validate
from flowguard.models.wide import WideLinearDetector
from flowguard.operators.messages import decode_logs
from flowguard.plans import training
from flowguard.schema import NUMERIC, RATES
from flowguard.sources.dataset import Dataset
from flowguard.sources.topics import FolderTopic
from flowguard.streaming import retraining
from flowguard.streaming.runs import StreamRun, await_termination
from tests.rows import (
    at,
    is_complete,
    make_log_json,
    margin,
    make_messages_df,
    random_records,
    read_table,
    record,
    make_records_df,
    collect_rows,
    fit_scaler,
    term_inputs,
)

DETECTOR_QUERIES = [
    "train_neural_detector",
    "retrain_daily_stream",
    "train_and_deploy_detector",
    "train_on_balanced_augmented",
]


@pytest.fixture(scope="module")
def connections(tables):
    return read_table(tables, "connections").to_pylist()


@pytest.fixture(scope="module")
def unseen_logs(spark, tables):
    """Return the archived and live logs, indexed by key column name and then by key value."""
    dataset = Dataset(spark, tables)
    return {
        "log_id": {row["log_id"]: row for row in collect_rows(dataset.logs())},
        "log_offset": {
            row["offset"]: row
            for row in collect_rows(decode_logs(dataset.log_messages()))
        },
    }


@pytest.fixture(scope="module")
def verdicts(run_ahead, spark, tables):
    return run_ahead(
        "name", lambda name: collect_rows(getattr(training, name)(spark, tables))
    )


def roc_auc(scores, is_attack):
    scores = np.array(scores)
    is_attack = np.array(is_attack)
    return (np.sign(scores[is_attack][:, None] - scores[~is_attack]).mean() + 1) / 2


def compute_loss_gradient(records, weights, penalty):
    """Return the gradient of the L2-regularised mean logistic loss, which is zero at the minimum."""
    scaler = fit_scaler(records)
    inputs = [term_inputs(values, scaler) for values in records]
    assert set(weights) == set().union(*inputs)
    features = np.array([[row.get(term, 0) for term in weights] for row in inputs])
    weight_vector = np.array(list(weights.values()))
    errors = 1 / (1 + np.exp(-features @ weight_vector)) - [
        r["label"] != "normal" for r in records
    ]
    return errors @ features / len(records) + penalty * weight_vector * [
        t != "bias" for t in weights
    ]


@pytest.mark.parametrize("name", DETECTOR_QUERIES)
def test_detectors_reach_high_balanced_accuracy_on_unseen_logs(
    verdicts, connections, unseen_logs, name
):
    rows = verdicts[name].result()
    key = "log_id" if "log_id" in rows[0] else "log_offset"
    assert sorted(row[key] for row in rows) == sorted(unseen_logs[key])
    vocabulary = {
        field: {r[field] for r in connections} - {None}
        for field in ("label", "service")
    }
    correct_by_class = {True: [], False: []}
    for row in rows:
        log, probability = unseen_logs[key][row[key]], row["attack_probability"]
        assert (probability is not None) == is_complete(log)
        assert (row["status"] == "ATTACK") == ((probability or 0) > 0.5)
        if is_complete(log) and all(
            log[field] in values for field, values in vocabulary.items()
        ):
            is_attack = log["label"] != "normal"
            correct_by_class[is_attack].append((probability > 0.5) == is_attack)
    assert fmean(map(fmean, correct_by_class.values())) >= 0.9


def test_linear_fit_converges_to_minimum_loss(spark, odd_tables):
    records = list(
        filter(is_complete, read_table(odd_tables, "connections").to_pylist())
    )
    rows = collect_rows(training.fit_linear_detector(spark, odd_tables))
    weights = {row["term"]: row["weight"] for row in rows}
    assert np.abs(compute_loss_gradient(records, weights, 0.01)).max() < 1e-4


def test_linear_fit_converges_above_dense_term_limit(spark):
    records = [
        values | {"service": f"port {i % 400}"} if i % 2 else values
        for i, values in enumerate(random_records(1_500))
    ]
    records += [record(flag=f"flag {i}", label="smurf") for i in range(60)]
    fit = fit_linear(make_records_df(spark, records), 0.01, tolerance=1e-8)
    assert len(fit.detector.weights) > logistic.DENSE_TERMS
    assert (
        np.abs(compute_loss_gradient(records, fit.detector.weights, 0.01)).max() < 1e-4
    )
    assert fit.iterations < 20


def test_averaged_networks_learn_xor_from_sorted_records(spark, monkeypatch):
    monkeypatch.setattr(descent, "RECORDS_PER_TASK", (100, 1_000))
    xor_records = [
        record(),
        record(land=1, logged_in=1),
        record(land=1, label="smurf"),
        record(logged_in=1, label="smurf"),
    ]
    network = fit_network(
        make_records_df(spark, [r for r in xor_records for _ in range(200)])
    ).detector
    assert [margin(r, network) > 0 for r in xor_records] == [False, False, True, True]


@pytest.mark.parametrize("fit", [fit_linear, fit_network])
def test_detectors_learn_every_value_of_high_cardinality_feature(spark, fit):
    records = [
        record(service=f"port {i}", label="smurf" if i % 2 else "normal")
        for i in range(6_000)
    ]
    records_df = make_records_df(spark, records * 3)
    scored_df = fit(records_df).detector.with_margin(records_df)
    assert scored_df.filter("(margin > 0) <> (label = 'smurf')").count() == 0


def test_oversized_vocabulary_join_matches_inline_model(spark, tmp_path, monkeypatch):
    records = [
        values | {"service": f"port {i % 600}" if i else None}
        for i, values in enumerate(random_records(1_200))
    ]
    records_df = make_records_df(spark, records).coalesce(1)
    inline_model = fit_linear(records_df, 0.05, tolerance=1e-7).detector
    monkeypatch.setattr(base, "MAX_MODEL_BYTES", 50_000)
    monkeypatch.setattr(base, "SMALL_TABLE_BYTES", 2_000)
    registry = ModelRegistry(spark, str(tmp_path))
    fit_linear(records_df, 0.05, tolerance=1e-7).deploy(registry)

    saved_weights = dict(
        spark.read.parquet(f"{registry.folder(0)}/{inline_model.table}").collect()
    )
    assert saved_weights == pytest.approx(inline_model.weights, abs=1e-3)
    assert isinstance(registry.deployed(), WideLinearDetector)
    margins = [
        row["margin"]
        for row in collect_rows(registry.deployed().predict(records_df), "record_id")
    ]
    assert margins == pytest.approx(
        [margin(r, replace(inline_model, weights=saved_weights)) for r in records]
    )


@pytest.mark.parametrize("fit", [fit_linear, fit_network])
def test_training_requires_complete_records_of_both_classes(spark, fit):
    with pytest.raises(ModelError, match="one of the two classes"):
        fit(make_records_df(spark, [record(), record(hot=None, label="smurf")]))
    with pytest.raises(ModelError, match="no records"):
        fit(make_records_df(spark, [record(hot=None)]))


def test_out_of_fold_predictions_match_model_fitted_on_other_folds(spark, tmp_path):
    records = random_records(300)
    records[0] |= {"service": "only in fold 0", "duration": 500}
    records_df = make_records_df(spark, records)
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    rows = collect_rows(
        cross_validate(records_df, "record_id", registry, f"{tmp_path}/scores"),
        "record_id",
    )
    assert [row["fold"] for row in rows] == [i % 5 for i in range(300)]

    scores = collect_rows(spark.read.parquet(f"{tmp_path}/scores"))
    best = max(
        (score for score in scores if score["fold"] is None), key=lambda s: s["roc_auc"]
    )
    probabilities = [row["attack_probability"] for row in rows]
    assert len(scores) == 3 * 6
    assert (
        {row["setting"] for row in rows}
        == {best["setting"]}
        == {registry.notes(0)["setting"]}
    )
    is_attack = [values["label"] != "normal" for values in records]
    assert best["roc_auc"] == pytest.approx(roc_auc(probabilities, is_attack))

    penalty = float(best["setting"].split()[-1])
    fold_model = fit_linear(records_df.filter("record_id % 5 != 0"), penalty).detector
    expected = [
        1 / (1 + np.exp(-margin(values, fold_model))) for values in records[::5]
    ]
    assert probabilities[::5] == pytest.approx(expected, abs=1e-6)
    deployed_scaler = registry.deployed().scaler
    expected_scaler = fit_scaler(records)
    assert all(
        deployed_scaler.stds[name] == pytest.approx(expected_scaler.stds[name])
        for name in NUMERIC
    )


def test_tuning_ranks_attacks_above_normal_records(spark, small_tables):
    rows = collect_rows(training.tune_detector(spark, small_tables))
    is_attack = [row["record_class"] == "attack" for row in rows]
    assert roc_auc([row["attack_probability"] for row in rows], is_attack) >= 0.9


def test_classifier_predicts_traffic_types_accurately(
    spark, tables, connections, unseen_logs
):
    label_counts = Counter(
        values["label"] for values in filter(is_complete, connections)
    )
    del label_counts[None]
    correct_by_label = {label: [] for label in label_counts}
    for row in collect_rows(training.classify_attack_types(spark, tables)):
        if not is_complete(unseen_logs["log_id"][row["log_id"]]):
            assert row["predicted_label"] is row["confidence"] is None
            continue
        assert row["predicted_label"] in label_counts and 0 < row["confidence"] <= 1
        correct_by_label.get(row["label"], []).append(
            row["predicted_label"] == row["label"]
        )
    frequent_labels = [
        label
        for label, n in label_counts.items()
        if n >= max(20, label_counts.total() / 100)
    ]
    assert fmean(sum(correct_by_label.values(), [])) >= 0.85
    assert fmean(fmean(correct_by_label[label]) for label in frequent_labels) >= 0.75


def test_classifier_supports_four_hundred_labels(spark):
    records = [record(service=f"port {i}", label=f"kind {i}") for i in range(400)]
    records_df = make_records_df(spark, records * 5)
    classified_df = TrafficClassifier.fit(records_df).classify(records_df)
    assert classified_df.filter("predicted_label = label").count() >= 0.99 * 2_000


def test_classifier_trained_on_single_label_always_predicts_it(spark):
    records_df = make_records_df(spark, [record(hot=1), record(service=None)])
    rows = collect_rows(TrafficClassifier.fit(records_df).classify(records_df))
    assert {(row["predicted_label"], row["confidence"]) for row in rows} == {
        ("normal", 1)
    }


def test_novelty_scores_rank_attacks_above_normal_logs(spark, tables, unseen_logs):
    rows = collect_rows(training.novelty_scores(spark, tables))
    for row in rows:
        assert (row["novelty"] is not None) == is_complete(
            unseen_logs["log_id"][row["log_id"]]
        )
        assert row["unusual"] == ((row["novelty"] or 0) > row["threshold"])
    eval_rows = [row for row in rows if None not in (row["novelty"], row["label"])]
    is_attack = [row["label"] != "normal" for row in eval_rows]
    assert roc_auc([row["novelty"] for row in eval_rows], is_attack) >= 0.85


def test_novelty_model_is_fitted_on_normal_records_only(spark):
    records_df = make_records_df(spark, random_records(1_000))
    normal_df = records_df.filter("label = 'normal'")
    model = NoveltyModel.fit(records_df)
    assert model == NoveltyModel.fit(normal_df)
    assert (
        0.04
        <= model.score(normal_df).filter("unusual").count() / normal_df.count()
        <= 0.06
    )


def test_rare_normal_service_has_lower_novelty_than_unseen_service(spark):
    train_records = [record(service=f"port {i:04d}") for i in range(3_000)]
    model = NoveltyModel.fit(make_records_df(spark, train_records))
    test_df = make_records_df(
        spark, [train_records[0], train_records[-1], record(service="new")]
    )
    first_score, last_score, unseen_score = (
        row["novelty"] for row in collect_rows(model.score(test_df), "record_id")
    )
    assert first_score == last_score < unseen_score


def test_clustering_converges_with_low_within_cluster_variance(
    spark, tables, connections
):
    complete_records = sorted(
        filter(is_complete, connections), key=lambda values: values["record_id"]
    )
    rows = collect_rows(training.cluster_traffic(spark, tables), "record_id")
    assert [row["record_id"] for row in rows] == [
        values["record_id"] for values in complete_records
    ]
    points = np.array([[values[name] for name in RATES] for values in complete_records])
    cluster_ids = np.array([row["cluster_no"] for row in rows])
    assert set(cluster_ids) == set(range(8))
    centroids = np.array([points[cluster_ids == i].mean(axis=0) for i in range(8)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), cluster_ids]
    assert [row["distance"] for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.2 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


def test_eight_distinct_points_form_eight_clusters_despite_skewed_counts(
    spark, tmp_path
):
    records = [record(serror_rate=rate) for rate in (0.01, 0.02, 0.03, 0.04)]
    records += [record(serror_rate=rate) for rate in (0.0, 0.3, 10.0, 500.0)] * 500
    rows = collect_rows(
        cluster_records(make_records_df(spark, records), f"{tmp_path}/means")
    )
    assert len({row["cluster_no"] for row in rows}) == 8
    reassigned_rows = collect_rows(
        assign_clusters(make_records_df(spark, records), f"{tmp_path}/means"),
        "record_id",
    )
    rows.sort(key=lambda row: row["record_id"])
    assert [row["cluster_no"] for row in reassigned_rows] == [
        row["cluster_no"] for row in rows
    ]


@pytest.mark.parametrize("points", [0, 1, 3])
def test_fewer_than_k_distinct_points_form_one_cluster_each(spark, tmp_path, points):
    records = [record(hot=None), *(record(serror_rate=i / 10) for i in range(points))]
    rows = collect_rows(
        cluster_records(make_records_df(spark, records * 3), f"{tmp_path}/means")
    )
    assert (len(rows), len({row["cluster_no"] for row in rows})) == (3 * points, points)


def test_each_day_is_scored_by_model_trained_only_on_previous_days(
    spark, tmp_path, monkeypatch
):
    def update_and_count(previous_model, records_df):
        training_counts.append(records_df.count())
        return update_linear(previous_model, records_df)

    training_counts = []
    monkeypatch.setattr(retraining, "update_linear", update_and_count)
    train_df = make_records_df(
        spark, [record()] * 50 + [record(hot=9, label="smurf")] * 50
    )
    payloads = [make_log_json(record(service="exploit", label="worm"))] * 39 + [
        make_log_json(record())
    ]
    logs = FolderTopic(spark, f"{tmp_path}/logs")
    run = StreamRun(f"{tmp_path}/progress")
    for batch_id, day in enumerate([0, 2, 1, 0, 3]):
        logs.publish(
            make_messages_df(spark, payloads, 40 * batch_id, at(days=day)).coalesce(1),
            batch_id,
        )
        job = retraining.DailyRetraining(spark, f"{tmp_path}/job", train_df)
        await_termination(job.start(logs, run))

    rows = collect_rows(job.read(), "log_offset")
    assert [row["model_version"] for row in rows[::40]] == [0, 2, 1, 0, 3]
    assert [row["status"] == "ATTACK" for row in rows[::40]] == [
        False,
        True,
        True,
        False,
        True,
    ]
    assert {row["status"] for row in rows[39::40]} == {"NORMAL"}
    assert job.models.versions() == [20250303, 20250304, 20250305, 20250306]
    # The last day's update trains on all records received since the previous model, and no older ones.
    assert training_counts == [40, 40, 120]
