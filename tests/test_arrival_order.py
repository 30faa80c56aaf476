"""Test that message arrival order is preserved across partitions, batches and topics."""

import pytest
from pyspark.sql import functions as F

from flowguard.sources.topics import FolderTopic, KafkaTopic
from flowguard.streaming.alerts import StatusChanges
from flowguard.streaming.board import DeviceStates, StatusBoard
from flowguard.streaming.launcher import FleetMonitor
from flowguard.streaming.runs import StreamRun, await_termination
from flowguard.streaming.scoring import start_scoring
from tests.rows import (
    at,
    make_linear_detector,
    make_log_json,
    make_messages_df,
    record,
    collect_rows,
    make_verdict_json,
)

DETECTOR = make_linear_detector(bias=-1.0, hot=1.0)
CALM = make_log_json(record())
HOT = make_log_json(record(hot=5))


def make_kafka_messages_df(spark, *records):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    return KafkaTopic.from_records(spark.createDataFrame(records, schema).coalesce(1))


def test_latest_arrival_sets_status_when_partitions_are_read_out_of_order(
    spark, tmp_path
):
    log_topic = FolderTopic(spark, f"{tmp_path}/logs")
    monitor = FleetMonitor(spark, f"{tmp_path}/out")
    log_topic.publish(
        make_kafka_messages_df(
            spark, (1, 5, at(days=1), HOT), (2, 9, at(days=-1), HOT)
        ),
        0,
    )
    monitor.catch_up(log_topic, DETECTOR)
    log_topic.publish(make_kafka_messages_df(spark, (0, 1000, at(days=0), CALM)), 1)
    monitor.catch_up(log_topic, DETECTOR)
    [card] = collect_rows(monitor.read())
    assert (card["status"], card["partition_no"], card["partition_offset"]) == (
        "ATTACK",
        1,
        5,
    )
    assert card["alerts"] == 3

    states = DeviceStates(spark, f"{tmp_path}/states")
    await_termination(states.start(monitor.verdicts, StreamRun(f"{tmp_path}/progress")))
    assert states.read().first().status == "ATTACK"


def test_kafka_round_trip_preserves_original_arrival(spark):
    logs_df = make_kafka_messages_df(spark, (3, 7, at(seconds=1), CALM))
    produced_df = KafkaTopic.to_records(logs_df.select("arrival", "payload"))
    consumed_df = produced_df.withColumns(
        {"partition": F.lit(0), "offset": F.lit(99), "timestamp": F.now()}
    )
    assert (
        KafkaTopic.from_records(consumed_df).first().arrival == logs_df.first().arrival
    )


@pytest.mark.parametrize("backlog_in_batches", [True, False])
def test_starting_from_latest_skips_backlog_but_not_new_messages(
    spark, tmp_path, backlog_in_batches
):
    verdict_topic = FolderTopic(spark, f"{tmp_path}/verdicts")
    run = StreamRun(f"{tmp_path}/progress")
    board = StatusBoard(spark, f"{tmp_path}/board")
    backlog_df = make_messages_df(
        spark, [make_verdict_json("old", None)], first_offset=1000
    )
    if backlog_in_batches:
        verdict_topic.publish(backlog_df, 0)
    else:
        backlog_df.withColumnRenamed("offset", "log_offset").write.parquet(
            verdict_topic.path
        )
    await_termination(board.start(verdict_topic, run, "latest"))
    verdict_topic.publish(
        make_messages_df(spark, [make_verdict_json("new", None)], first_offset=5), 1
    )
    await_termination(board.start(verdict_topic, run, "latest"))
    assert [card["device_id"] for card in collect_rows(board.table.read())] == ["new"]


def test_alerts_are_unchanged_when_verdicts_are_read_one_file_per_trigger(
    spark, tmp_path
):
    log_topic = FolderTopic(spark, f"{tmp_path}/logs", tasks=3)
    verdicts_path = f"{tmp_path}/verdicts"
    log_topic.publish(
        make_messages_df(
            spark, [HOT if marker == "!" else CALM for marker in "..!!!.!...!!"]
        ),
        0,
    )
    run = StreamRun(f"{tmp_path}/progress")
    await_termination(
        start_scoring(
            log_topic,
            DETECTOR,
            FolderTopic(spark, verdicts_path),
            run.part("a"),
            "earliest",
        )
    )

    changes = StatusChanges(spark, f"{tmp_path}/alerts")
    rate_limited_topic = FolderTopic(
        spark, verdicts_path, options={"maxFilesPerTrigger": "1"}
    )
    await_termination(changes.start(rate_limited_topic, run.part("b")))
    assert len(changes.detections.batches()) == 3
    alerts = collect_rows(changes.read(), "status_offset")
    assert [(row["status_offset"], row["previous_status"]) for row in alerts] == [
        (2, "NORMAL"),
        (5, "ATTACK"),
        (6, "NORMAL"),
        (7, "ATTACK"),
        (10, "NORMAL"),
    ]
