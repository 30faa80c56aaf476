"""Tests for balanced sampling, data augmentation and the log publisher."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import accumulate, pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from flowguard.models.detectors import LinearDetector, NetworkDetector
from flowguard.operators import augment as augmenting
from flowguard.operators.augment import JITTERED_COUNTERS, augment
from flowguard.operators.publishing import PublishSettings, publish_records
from flowguard.operators.sampling import sample_balanced
from flowguard.plans.board import launch_with_own_model, records_to_status_board
from flowguard.plans.ingest import publish_log_messages, publish_timed_sequence
from flowguard.plans.records import augment_records, balanced_resample
from flowguard.schema import CATEGORICAL, FIELDS, RATES
from flowguard.sources.dataset import Dataset
from flowguard.sources.record_files import load_records
from flowguard.sources.topics import FolderTopic
from tests.rows import (
    csv_line,
    is_within_five_sigma,
    margin,
    parse_log,
    random_records,
    read_table,
    record,
    make_records_df,
    collect_rows,
)
from tests.test_corruption import reference_decode


def assert_is_variant(variant, original, vocabulary):
    for name in FIELDS:
        old, new = original[name], variant[name]
        if name in CATEGORICAL:
            assert new in vocabulary[name]
        elif name in RATES and old is not None and math.isfinite(old):
            low, high = (min(max(old + shift, 0), 1) for shift in (-0.0551, 0.0551))
            assert low <= new <= high and new == round(new, 2)
        elif name in JITTERED_COUNTERS and old is not None:
            low, high = (max(int(old * factor), 0) for factor in (0.9, 1.1))
            if name == "count" and original["label"] == "smurf" and low < 100:
                low, high = 100, 499
            assert isinstance(new, int) and low <= new <= high
        else:
            assert repr(new) == repr(old)


def assert_is_copy(copy, original):
    assert repr([copy[name] for name in FIELDS]) == repr(
        [original[name] for name in FIELDS]
    )


def build_vocabulary(records):
    return {name: {values[name] for values in records} for name in CATEGORICAL}


def test_resample_balances_classes_with_replacement(spark, tables):
    records = read_table(tables, "connections").to_pylist()
    labels = {values["record_id"]: values["label"] for values in records}
    rows = collect_rows(balanced_resample(spark, tables), "record_id", "copy_no")
    copy_counts = Counter()
    for row in rows:
        copy_counts[row["record_id"]] += 1
        assert row["copy_no"] == copy_counts[row["record_id"]]
        assert row["label"] == labels[row["record_id"]]
    for class_name, is_normal in (("normal", True), ("attack", False)):
        size = sum((label == "normal") == is_normal for label in labels.values())
        sampled_ids = [
            row["record_id"] for row in rows if row["record_class"] == class_name
        ]
        assert is_within_five_sigma(len(sampled_ids), len(labels) / 2)
        assert is_within_five_sigma(
            len(set(sampled_ids)), size * (1 - math.exp(-len(labels) / 2 / size))
        )


@pytest.mark.parametrize("size", [3_000, 50_000])
def test_single_record_class_is_oversampled_to_half_the_sample(spark, size):
    records_df = make_records_df(spark, [record(label=None), *[record()] * 99])
    sampled_df = sample_balanced(records_df, "record_id", size).select(
        "record_id", "copy_no"
    )
    rows = collect_rows(
        sampled_df.withColumn("task", F.spark_partition_id()), "copy_no"
    )
    minority_rows = [row for row in rows if row["record_id"] == 0]
    assert is_within_five_sigma(len(minority_rows), size / 2) and is_within_five_sigma(
        len(rows), size
    )
    assert [row["copy_no"] for row in minority_rows] == list(
        range(1, len(minority_rows) + 1)
    )
    assert len({row["task"] for row in minority_rows}) > 1


def test_balanced_sampling_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        sample_balanced(make_records_df(spark, [record()]), "record_id")


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    def sample_and_augment(df, seed):
        key = ["record_id", "copy_no"]
        return collect_rows(
            augment(sample_balanced(df, key[0], seed=seed), key, seed=seed), *key
        )

    df = make_records_df(spark, random_records(200))
    assert (
        sample_and_augment(df.repartition(5), 1)
        == sample_and_augment(df, 1)
        != sample_and_augment(df, 2)
    )


def test_variants_stay_within_bounds(spark, odd_tables):
    originals = read_table(odd_tables, "connections").to_pylist()
    rows = collect_rows(augment_records(spark, odd_tables), "record_id")
    assert is_within_five_sigma(
        sum(row["synthetic"] for row in rows), len(originals) / 2
    )
    vocabulary = build_vocabulary(originals)
    for row, original in zip(rows, originals, strict=True):
        if row["synthetic"]:
            assert_is_variant(row, original, vocabulary)
        else:
            assert_is_copy(row, original)


def test_variants_are_sampled_uniformly_and_independently(spark):
    base_record = record(
        duration=10_000, src_bytes=10_000, serror_rate=0.5, label="smurf"
    )
    records = [base_record] * 5_000 + [
        base_record | {"service": value} for value in ("rare", "", None)
    ]
    rows = collect_rows(
        augment(make_records_df(spark, records), ["record_id"], share=1)
    )
    service_counts = Counter(row["service"] for row in rows)
    assert all(
        is_within_five_sigma(service_counts[value], len(rows) * 0.2 / 4)
        for value in ("rare", "", None)
    )
    quadrant_counts = Counter(
        (row["duration"] < 10_000, row["src_bytes"] < 10_000) for row in rows
    )
    assert all(
        is_within_five_sigma(count, len(rows) / 4) for count in quadrant_counts.values()
    )
    assert is_within_five_sigma(
        sum(row["serror_rate"] == 0.5 for row in rows), len(rows) / 10
    )
    assert fmean(row["count"] for row in rows) == pytest.approx(299.5, abs=8)


def test_large_vocabulary_join_matches_inline_variants(spark, monkeypatch):
    records_df = make_records_df(spark, [*random_records(200), record(service=None)])
    inline_rows = collect_rows(augment(records_df, ["record_id"]), "record_id")
    monkeypatch.setattr(augmenting, "INLINE_VOCABULARY_BYTES", 0)
    assert collect_rows(augment(records_df, ["record_id"]), "record_id") == inline_rows


def test_published_messages_derive_from_accepted_records(spark, odd_tables, tmp_path):
    loaded_df = load_records(
        Dataset(spark, odd_tables).connection_lines(), str(tmp_path)
    ).records
    originals = {row["line_id"]: row for row in collect_rows(loaded_df)}
    vocabulary = build_vocabulary(originals.values())
    start_time = datetime.now(UTC)
    rows = collect_rows(publish_log_messages(spark, odd_tables))

    for row in rows:
        document = json.loads(row["payload"])
        assert document["device_id"] == row["device_id"]
        assert document["timestamp"].endswith("+00:00")
        assert (
            start_time
            <= datetime.fromisoformat(document["timestamp"])
            <= datetime.now(UTC)
        )
        assert tuple(document["features"]) == FIELDS
        if row["synthetic"]:
            assert_is_variant(
                document["features"], originals[row["line_id"]], vocabulary
            )
        else:
            assert_is_copy(document["features"], originals[row["line_id"]])
    normal_count = sum(originals[row["line_id"]]["label"] == "normal" for row in rows)
    assert is_within_five_sigma(len(rows), len(originals)) and is_within_five_sigma(
        normal_count, len(originals) / 2
    )
    assert {row["device_id"] for row in rows} == {
        f"device_{n:03d}" for n in range(1, 11)
    }


def test_status_board_shows_latest_verdict_per_device(spark, odd_tables):
    network = NetworkDetector.load(spark, odd_tables)
    published_rows = collect_rows(publish_log_messages(spark, odd_tables))
    board_rows = collect_rows(records_to_status_board(spark, odd_tables))

    def is_predicted_attack(row):
        return (margin(reference_decode(row["payload"].encode()), network) or 0) > 0

    assert len(board_rows) == 10 and not spark.streams.active
    for board_row in board_rows:
        messages = [
            row for row in published_rows if row["device_id"] == board_row["device_id"]
        ]
        assert (board_row["messages"], board_row["attacks"]) == (
            len(messages),
            sum(map(is_predicted_attack, messages)),
        )
        assert board_row["status"] == (
            "ATTACK" if is_predicted_attack(board_row) else "NORMAL"
        )
        assert (
            board_row["original_label"]
            == json.loads(board_row["payload"])["features"]["label"]
        )


def test_sorted_records_are_published_in_random_order_with_increasing_timestamps(
    spark, tmp_path
):
    records = [record(src_bytes=2**31 - 1)] * 1_000 + [record(label="smurf")] * 1_000
    lines = [
        (line_id, "sorted.csv", csv_line(values))
        for line_id, values in enumerate(records)
    ]
    lines = spark.createDataFrame(
        lines, "line_id bigint, file_name string, line string"
    )
    topic = FolderTopic(spark, str(tmp_path))
    publish_records(lines, topic, PublishSettings(synthetic_share=1))
    logs = [json.loads(row["payload"]) for row in collect_rows(topic.read(), "offset")]
    label_changes = sum(
        a["features"]["label"] != b["features"]["label"] for a, b in pairwise(logs)
    )
    assert is_within_five_sigma(label_changes, len(logs) / 2)
    timestamps = [datetime.fromisoformat(log["timestamp"]) for log in logs]
    assert all(earlier < later for earlier, later in pairwise(timestamps))
    assert max(log["features"]["src_bytes"] for log in logs) > 2**31


def test_timed_sequence_emits_independent_samples_at_half_second_intervals(
    spark, tables
):
    originals = {
        row["record_id"]: row for row in read_table(tables, "connections").to_pylist()
    }
    size = len(originals)
    vocabulary = build_vocabulary(originals.values())
    rows = collect_rows(publish_timed_sequence(spark, tables), "message_no")
    start_time = datetime.fromisoformat(rows[0]["timestamp"])
    assert [(row["message_no"], row["timestamp"]) for row in rows] == [
        (n + 1, (start_time + timedelta(seconds=n / 2)).isoformat())
        for n in range(size)
    ]
    is_normal = [originals[row["record_id"]]["label"] == "normal" for row in rows]
    assert [row["normal_count"] for row in rows] == list(accumulate(is_normal))
    assert is_within_five_sigma(sum(is_normal), size / 2)
    assert is_within_five_sigma(sum(a != b for a, b in pairwise(is_normal)), size / 2)
    assert is_within_five_sigma(
        sum(a["record_id"] < b["record_id"] for a, b in pairwise(rows)), size / 2
    )
    assert is_within_five_sigma(
        sum(a["device_id"] == b["device_id"] for a, b in pairwise(rows)), size / 10
    )
    for row in rows:
        features = parse_log(row["payload"])["features"]
        original = originals[row["record_id"]]
        if row["synthetic"]:
            assert_is_variant(features, original, vocabulary)
        else:
            assert_is_copy(features, original)


def test_custom_model_runs_end_to_end(spark, odd_tables):
    detector = LinearDetector.load(spark, odd_tables)
    rows = collect_rows(launch_with_own_model(spark, odd_tables), "message_no")
    latest_by_device = {row["device_id"]: row["message_no"] for row in rows}
    for message_no, row in enumerate(rows, start=1):
        expected_margin = margin(reference_decode(row["payload"].encode()), detector)
        assert row["prediction"] == (
            None if expected_margin is None else expected_margin > 0
        )
        assert row["status"] == ("ATTACK" if row["prediction"] else "NORMAL")
        assert (row["message_no"], row["on_board"]) == (
            message_no,
            latest_by_device[row["device_id"]] == message_no,
        )
