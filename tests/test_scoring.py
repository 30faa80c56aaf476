"""Tests for detectors, plugin models and scoring jobs."""

import json
import math
from datetime import date

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from flowguard.models.base import ModelError
from flowguard.models.detectors import (
    MAX_EXPRESSION_TERMS,
    LinearDetector,
    NetworkDetector,
)
from flowguard.models.plugin import PluginModel, load_predictor
from flowguard.models.registry import ModelRegistry, load_detector
from flowguard.models.scaler import Scaler
from flowguard.operators import archive
from flowguard.operators.archive import (
    compact_archive,
    build_replay_messages,
    rescore_archive,
)
from flowguard.operators.delivery import (
    backfill_verdicts,
    store_live_verdicts,
    open_verdict_history,
)
from flowguard.operators.messages import decode_detections
from flowguard.operators.scoring import score_records
from flowguard.schema import MODEL_INPUTS, PREDICTION, SchemaError
from flowguard.sources.dataset import Dataset, flatten_logs, read_archive
from flowguard.sources.topics import FolderTopic
from flowguard.streaming.runs import StreamRun, catch_up, await_termination, running
from flowguard.streaming.scoring import VERDICT_COLUMNS, read_verdicts, start_scoring
from tests.compare import assert_same_rows
from tests.rows import (
    UNIT_SCALER,
    make_linear_detector,
    make_log_json,
    margin,
    make_messages_df,
    random_detectors,
    random_records,
    record,
    make_records_df,
    collect_rows,
)

EDGE_CASE_RECORDS = [
    record(service=None, flag="never seen"),
    record(service="a=b", src_bytes=2**31 - 1, land=2),
    record(service=""),
    record(hot=None),
    record(land=None),
    record(serror_rate=math.nan),
    record(serror_rate=math.inf),
    record(rerror_rate=-math.inf),
]


@pytest.fixture
def topics(spark, tmp_path):
    logs = FolderTopic(spark, f"{tmp_path}/logs")
    logs.create()
    verdicts = FolderTopic(spark, f"{tmp_path}/verdicts", beside=VERDICT_COLUMNS)
    return logs, verdicts, StreamRun(f"{tmp_path}/progress")


def predictor(predict_fn):
    return type("Predictor", (), {"predict": staticmethod(predict_fn)})()


@pytest.mark.parametrize(
    "detector", random_detectors(), ids=lambda detector: detector.name
)
def test_reloaded_detector_matches_reference_margins(spark, tmp_path, detector):
    detector.save(spark, str(tmp_path))
    loaded = load_detector(spark, str(tmp_path))
    assert loaded == detector

    records = random_records(30) + EDGE_CASE_RECORDS
    scored_df = loaded.with_margin(make_records_df(spark, records * 2).repartition(7))
    margins = [row["margin"] for row in collect_rows(scored_df, "record_id")]
    assert margins[: len(records)] == pytest.approx(
        [margin(r, detector) for r in records]
    )
    assert margins[: len(records)] == margins[len(records) :]


def test_high_cardinality_linear_model_matches_reference_margins(spark):
    small_model = random_detectors()[0]
    port_weights = {f"service=port {i}": i / 100 for i in range(MAX_EXPRESSION_TERMS)}
    large_model = LinearDetector(small_model.scaler, small_model.weights | port_weights)
    records = [record(service="port 77"), *EDGE_CASE_RECORDS]
    rows = collect_rows(
        large_model.with_margin(make_records_df(spark, records)), "record_id"
    )
    assert [row["margin"] for row in rows] == pytest.approx(
        [margin(r, large_model) for r in records]
    )


def test_null_or_non_finite_feature_gives_null_margin_even_with_zero_weight(spark):
    records_df = make_records_df(spark, [record(), *EDGE_CASE_RECORDS[3:]])
    rows = collect_rows(
        score_records(records_df, make_linear_detector(bias=1.0)), "record_id"
    )
    verdicts = [(row["margin"], row["prediction"], row["status"]) for row in rows]
    assert verdicts == [(1.0, 1, "ATTACK"), *[(None, None, "NORMAL")] * 5]


def test_fallback_label_is_used_only_when_label_column_is_missing(spark):
    records_df = make_records_df(spark, [record(label=None)])
    detector = make_linear_detector()
    assert score_records(records_df, detector).first().original_label is None
    assert (
        score_records(records_df.drop("label"), detector).first().original_label
        == "N/A"
    )


def test_schema_error_lists_missing_features(spark, odd_tables, tmp_path):
    archive_df = Dataset(spark, odd_tables).archive()
    incomplete_df = archive_df.withColumn(
        "features", F.col("features").dropFields("hot", "flag")
    )
    incomplete_df.write.parquet(f"{tmp_path}/archive")
    logs_df = flatten_logs(read_archive(spark, f"{tmp_path}/archive"))
    with pytest.raises(SchemaError, match="hot, flag"):
        score_records(logs_df, make_linear_detector())
    with pytest.raises(SchemaError, match="hot, flag"):
        UNIT_SCALER.transform(logs_df)


def test_invalid_or_missing_models_raise_model_error(spark, tmp_path):
    network = random_detectors()[1]
    with pytest.raises(ModelError, match="scaler lacks: .*src_bytes"):
        Scaler({"duration": 0.0}, {"duration": 1.0})
    with pytest.raises(ModelError, match="lacks: duration"):
        LinearDetector(UNIT_SCALER, {"bias": 0.0})
    with pytest.raises(ModelError, match="infinite"):
        make_linear_detector(hot=math.nan)
    with pytest.raises(ModelError, match="number of weights for hot"):
        NetworkDetector(UNIT_SCALER, network.weights | {"hot": [1.0]})
    with pytest.raises(ModelError, match="holds no detector"):
        load_detector(spark, str(tmp_path))
    with pytest.raises(ModelError, match="cannot read"):
        NetworkDetector.load(spark, str(tmp_path))
    with pytest.raises(ModelError, match="no detector is deployed"):
        ModelRegistry(spark, str(tmp_path)).deployed()
    with pytest.raises(ModelError, match="cannot load"):
        load_predictor("no.such:model")
    with pytest.raises(ModelError, match="no predict method"):
        PluginModel(UNIT_SCALER, object())


def test_plugin_receives_only_scaled_model_inputs(spark):
    def predict(inputs):
        if tuple(inputs.columns) != MODEL_INPUTS:
            raise KeyError(list(inputs.columns))
        return pd.DataFrame(
            {PREDICTION: inputs["hot"].where(inputs["service"] == "http")}
        )

    scaler = Scaler(UNIT_SCALER.means | {"hot": 4.0}, UNIT_SCALER.stds | {"hot": 2.0})
    records_df = make_records_df(
        spark, [record(hot=6), record(hot=4), record(hot=6, service=None)]
    )
    rows = collect_rows(
        score_records(records_df, PluginModel(scaler, predictor(predict))), "record_id"
    )
    verdicts = [(row["prediction"], row["status"]) for row in rows]
    assert verdicts == [(1, "ATTACK"), (0, "NORMAL"), (None, "NORMAL")]


@pytest.mark.parametrize(
    ("output", "complaint"),
    [
        ({"score": [1]}, "lacks the column"),
        ({PREDICTION: [1, 1]}, "2 predictions for 1 rows"),
    ],
)
def test_invalid_plugin_output_fails_job(spark, output, complaint):
    model = PluginModel(UNIT_SCALER, predictor(lambda inputs: pd.DataFrame(output)))
    with pytest.raises(PythonException, match=complaint):
        score_records(make_records_df(spark, [record()]), model).collect()


def test_job_fails_to_start_when_model_omits_prediction_column(topics):
    logs, verdicts, run = topics
    model = predictor(lambda df: df)
    model.name = "idle"
    with pytest.raises(SchemaError, match=PREDICTION):
        start_scoring(logs, model, verdicts, run)


def test_verdict_json_has_four_fields_and_preserves_nulls(spark, topics):
    logs, verdicts, run = topics
    logs.publish(
        make_messages_df(spark, [make_log_json(record(), "máy", "noon"), b"not JSON"]),
        0,
    )
    await_termination(
        start_scoring(logs, make_linear_detector(bias=1.0), verdicts, run, "earliest")
    )
    assert [
        json.loads(row["payload"]) for row in collect_rows(verdicts.read(), "offset")
    ] == [
        {
            "device_id": "máy",
            "timestamp": "noon",
            "status": "ATTACK",
            "original_label": "normal",
        },
        {
            "device_id": None,
            "timestamp": None,
            "status": "NORMAL",
            "original_label": None,
        },
    ]
    with pytest.raises(ValueError, match="already has batches"):
        start_scoring(
            logs, make_linear_detector(), verdicts, run.part("lost"), "earliest"
        )


def test_task_retries_do_not_drop_or_duplicate_verdicts(spark, topics):
    def predict(inputs):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor loss made up for the test")
        return pd.DataFrame({PREDICTION: inputs["hot"]})

    logs, verdicts, run = topics
    payloads = [make_log_json(record(hot=offset % 2)) for offset in range(20)]
    logs.publish(make_messages_df(spark, payloads).repartition(2), 0)
    model = PluginModel(UNIT_SCALER, predictor(predict))
    await_termination(start_scoring(logs, model, verdicts, run, "earliest"))
    statuses = [
        row["status"] for row in collect_rows(read_verdicts(verdicts), "log_offset")
    ]
    assert statuses == ["NORMAL", "ATTACK"] * 10


def test_first_start_skips_backlog_and_restarts_resume_with_new_model(
    spark, topics, tmp_path
):
    logs, verdicts, run = topics
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    for offset, detector in enumerate([make_linear_detector(), *random_detectors()]):
        registry.deploy(detector)
        logs.publish(make_messages_df(spark, [make_log_json(record())], offset), offset)
        await_termination(start_scoring(logs, registry, verdicts, run))
    rows = collect_rows(read_verdicts(verdicts), "log_offset")
    assert [(row["log_offset"], row["model"]) for row in rows] == [
        (1, "linear"),
        (2, "network"),
    ]
    assert verdicts.batches() == [1, 2]


def test_running_job_loads_newly_deployed_model(spark, topics, tmp_path):
    logs, verdicts, run = topics
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    registry.deploy(make_linear_detector())
    interval_run = StreamRun(run.progress, "100 milliseconds")
    with running(start_scoring(logs, registry, verdicts, interval_run)) as job:
        for offset, bias in enumerate([1.0, -1.0]):
            registry.deploy(make_linear_detector(bias=bias))
            logs.publish(
                make_messages_df(spark, [make_log_json(record())], offset), offset
            )
            catch_up(job)
    assert [
        row["margin"] for row in collect_rows(read_verdicts(verdicts), "log_offset")
    ] == [1, -1]


def test_archive_replay_matches_batch_verdicts(spark, odd_tables, topics):
    logs, verdicts, run = topics
    dataset = Dataset(spark, odd_tables)
    network = NetworkDetector.load(spark, odd_tables)
    logs.send(build_replay_messages(dataset.archive()))
    await_termination(start_scoring(logs, network, verdicts, run, "earliest"))
    columns = ["device_id", "original_label", "status", "margin"]
    batch_df = score_records(dataset.logs(), network).select(*columns)
    assert_same_rows(
        read_verdicts(verdicts).select(*columns).toArrow(), batch_df.toArrow()
    )


def test_rescoring_one_day_leaves_other_days_unchanged(spark, odd_tables, tmp_path):
    logs_df = Dataset(spark, odd_tables).logs()
    day = date(2025, 3, 4)
    initial_rows = collect_rows(
        rescore_archive(logs_df, make_linear_detector(bias=1.0), str(tmp_path)),
        "log_id",
    )
    rescored_df = rescore_archive(
        logs_df, make_linear_detector(bias=2.0), str(tmp_path), [day]
    )
    rescored_mask = [
        row["arrival_day"] == day and row["margin"] is not None for row in initial_rows
    ]
    assert any(rescored_mask)
    assert collect_rows(rescored_df, "log_id") == [
        row | {"margin": 2.0} if is_rescored else row
        for row, is_rescored in zip(initial_rows, rescored_mask)
    ]


def test_backfill_is_idempotent(spark, odd_tables, tmp_path):
    dataset = Dataset(spark, odd_tables)
    history = open_verdict_history(spark, str(tmp_path))
    for _ in range(2):
        store_live_verdicts(decode_detections(dataset.status_messages()), history)
        backfill_verdicts(dataset.logs(), make_linear_detector(), history)
        assert history.batches() == [0, 1]


def test_repeated_compaction_removes_no_rows(spark, odd_tables, tmp_path):
    compacted_df = compact_archive(
        Dataset(spark, odd_tables).logs(), f"{tmp_path}/once"
    )
    recompacted_df = compact_archive(
        flatten_logs(read_archive(spark, f"{tmp_path}/once")), f"{tmp_path}/2"
    )
    assert collect_rows(recompacted_df.select("log_id"), "log_id") == collect_rows(
        compacted_df.select("log_id"), "log_id"
    )


def test_skewed_key_compaction_matches_default_compaction(
    spark, odd_tables, monkeypatch
):
    def collect_compacted_rows():
        logs_df = archive.compact_logs(Dataset(spark, odd_tables).logs())
        return collect_rows(
            logs_df.select("log_id", "deliveries", "stored_rows"), "log_id"
        )

    expected = collect_compacted_rows()
    monkeypatch.setattr(archive, "CROWDED_PAIR_ROWS", 0)
    assert collect_compacted_rows() == expected
