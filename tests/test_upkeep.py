"""Tests for log repair, verdict tracing, log retention and model promotion."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flowguard.models.promotion import promote_if_better
from flowguard.models.registry import ModelRegistry
from flowguard.operators.retention import RetainedArchive
from flowguard.schema import FIELDS
from flowguard.sources.topics import FolderTopic
from flowguard.streaming.board import StatusBoard
from flowguard.streaming.repair import LogRepair
from flowguard.streaming.runs import StreamRun, await_termination
from flowguard.streaming.scoring import VERDICT_COLUMNS, read_verdicts, start_scoring
from flowguard.streaming.trace import VerdictTrace
from tests.rows import (
    at,
    make_linear_detector,
    make_logs_df,
    make_log_json,
    margin,
    make_messages_df,
    random_detectors,
    record,
    make_records_df,
    collect_rows,
)
from tests.test_restarts import CrashingRun


def crash_and_restart(start_query, checkpoint_dir):
    with pytest.raises(StreamingQueryException, match="made up"):
        await_termination(start_query(CrashingRun(checkpoint_dir)))
    await_termination(start_query(StreamRun(checkpoint_dir)))


def test_repair_coerces_mistyped_numbers_and_imputes_invalid_values(spark, tmp_path):
    # These field values deliberately do not match the schema types.
    recoverable = {
        "duration": 7.5,
        "src_bytes": 2**40,
        "hot": "-7",
        "serror_rate": "0.5",
    }
    unrecoverable = {
        "land": True,
        "count": "1e3",
        "srv_count": " 7",
        "rerror_rate": "NaN",
    }
    payloads = [
        make_log_json(record()),
        make_log_json(record(**recoverable, **unrecoverable)),
        make_log_json({"Hot": 1}),
        make_log_json(None),
        make_log_json(record(hot=None))[:-1],
    ]
    log_topic = FolderTopic(spark, f"{tmp_path}/logs")
    log_topic.publish(make_messages_df(spark, payloads), 0)
    sink = FolderTopic(spark, f"{tmp_path}/verdicts", beside=VERDICT_COLUMNS)
    repair, (_, model) = LogRepair(spark, f"{tmp_path}/mended"), random_detectors()
    crash_and_restart(
        lambda run: repair.start(log_topic, model, sink, run), f"{tmp_path}/progress"
    )

    mistyped, incomplete = collect_rows(repair.read(), "offset")
    assert (mistyped["recovered"], mistyped["filled"]) == (
        list(recoverable),
        list(unrecoverable),
    )
    assert (
        incomplete["offset"],
        incomplete["recovered"],
        len(incomplete["filled"]),
    ) == (2, [], 38)
    imputed = {"land": 0, "count": 10, "srv_count": 10, "rerror_rate": 0.5}
    expected = record(
        **{name: float(value) for name, value in recoverable.items()}, **imputed
    )
    assert {name: mistyped[name] for name in FIELDS} == expected
    verdict, _ = collect_rows(read_verdicts(sink), "log_offset")
    assert verdict["margin"] == pytest.approx(margin(expected, model))


def test_producer_and_consumer_trace_each_verdict_exactly_once(spark, tmp_path):
    logs = FolderTopic(spark, f"{tmp_path}/logs")
    verdicts = FolderTopic(spark, f"{tmp_path}/out")
    attack_payload = make_log_json(record(hot=1, label="50%s"), " d ", "now")
    logs.publish(make_messages_df(spark, [None] + [attack_payload] * 200), 0)
    scoring_trace, board_trace = (
        VerdictTrace(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    board = StatusBoard(spark, f"{tmp_path}/board")
    detector = make_linear_detector(hot=1.0)
    crash_and_restart(
        lambda run: start_scoring(
            logs, detector, verdicts, run, "earliest", scoring_trace
        ),
        f"{tmp_path}/c",
    )
    crash_and_restart(
        lambda run: board.start(verdicts, run, trace=board_trace), f"{tmp_path}/d"
    )

    lines = ["Device=None | Time=None | Prediction=NORMAL | Original Label=None"]
    lines += ["Device= d  | Time=now | Prediction=ATTACK | Original Label=50%s"] * 200
    expected = [
        {"log_offset": n, "batch_no": 0, "line": line} for n, line in enumerate(lines)
    ]
    assert collect_rows(scoring_trace.read(), "log_offset") == expected
    assert collect_rows(board_trace.read(), "log_offset") == expected
    assert [card["messages"] for card in collect_rows(board.read(), "card_no")] == [
        1,
        200,
    ]


def test_expiry_is_idempotent_and_preserves_totals_after_failure(
    spark, tmp_path, monkeypatch
):
    timestamps = [at(), at(days=1, microseconds=-1), at(days=1), at(days=7, hours=23)]
    logs_df = make_logs_df(
        spark,
        *((ts, "a", None, {"src_bytes": 5, "dst_bytes": -1}) for ts in timestamps),
    )
    archive = RetainedArchive(spark, str(tmp_path))
    archive.create(logs_df.union(logs_df).withColumn("features", F.struct(*FIELDS)))

    def read_daily_totals():
        rows = collect_rows(archive.read(), "arrival_day")
        return [
            (row["tier"], row["logs"], row["src_bytes"], row["dst_bytes"])
            for row in rows
        ]

    expected = [("summary", 2, 10, 0), ("detail", 1, 5, 0), ("detail", 1, 5, 0)]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(archive.logs, "drop_days", None)
        archive.expire()
    assert read_daily_totals() == expected
    assert (archive.expire(), archive.expire()) == ({date(2025, 3, 3): 2}, {})
    assert read_daily_totals() == expected
    assert [row["log_id"] for row in collect_rows(archive.logs.read(), "log_id")] == [
        2,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize("weight, promoted", [(-1.0, True), (1.0, False)])
def test_candidate_is_promoted_only_if_strictly_better(
    spark, tmp_path, weight, promoted
):
    attack_fields = {"hot": 9, "label": "smurf"}
    records_df = make_records_df(spark, [record(), record(**attack_fields)] * 50)
    logs_df = make_logs_df(
        spark,
        *(
            (at(days=day), "a", None, row)
            for day in (0, 1, 3)
            for row in ({}, attack_fields)
        ),
    )
    registry = ModelRegistry(spark, str(tmp_path))
    baseline = make_linear_detector(hot=weight)
    registry.deploy(baseline)

    rows = collect_rows(promote_if_better(records_df, logs_df, registry), "log_id")
    assert [
        (row["log_id"], row["candidate_status"], row["promoted"]) for row in rows
    ] == [
        (log_id, "ATTACK" if log_id % 2 else "NORMAL", promoted)
        for log_id in range(2, 6)
    ]
    metadata = ModelRegistry(spark, f"{tmp_path}/candidates").notes(0)
    assert (metadata["current_score"], metadata["candidate_score"]) == (
        0.5 if promoted else 1,
        1,
    )
    assert (registry.deployed() != baseline) == promoted
    registry.restore(0)
    assert registry.deployed() == baseline
