"""Tests for batch tables, keyed tables, topics and shared storage."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flowguard.sources import result_tables
from flowguard.sources.record_files import (
    validate_lines,
    load_records,
    read_lines,
    validate_files,
)
from flowguard.sources.result_tables import (
    BatchTable,
    DailyTable,
    KeyedTable,
    SlottedTable,
)
from flowguard.sources.storage import commit_folder, create_scratch_folder, write_table
from flowguard.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.rows import START_TIME, csv_line, record, collect_rows


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_write_table_does_not_overwrite_existing_data(spark, tmp_path):
    (tmp_path / "precious").write_text("keep")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep"


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    def write_then_fail(staging_path):
        spark.range(1).write.parquet(staging_path)
        raise OSError("failure made up for the test")

    with pytest.raises(OSError):
        commit_folder(spark, f"{tmp_path}/result", write_then_fail)
    assert not list(tmp_path.iterdir())


def test_append_skips_duplicate_and_empty_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    assert table.append(spark.range(3), 0)
    assert not table.append(spark.range(5), 0)
    assert not table.append(spark.range(0), 1)
    assert table.batches() == [0]
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_daily_table_replaces_only_days_in_batch(spark, tmp_path):
    schema = "arrival_day date, id int"
    first_day = date(2025, 3, 3)
    second_day = date(2025, 3, 4)
    table = DailyTable(spark, str(tmp_path), schema)
    table.append(
        spark.createDataFrame(
            [(first_day, 1), (second_day, 2), (second_day, 3)], schema
        ),
        0,
    )
    table.append(spark.createDataFrame([(second_day, 4)], schema), 1)
    assert [row["id"] for row in collect_rows(table.read(), "id")] == [1, 4]


def test_keyed_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    def read_as_dict(**kwargs):
        return {row["key"]: row["value"] for row in collect_rows(table.read(**kwargs))}

    schema = "key string, value int"
    rng = random.Random(3)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    expected = {"a": 0}
    table.create(spark.createDataFrame(expected.items(), schema))
    for batch_id in range(4):
        previous = expected
        deletes = dict([rng.choice(list(previous.items()))])
        upserts = {key: batch_id for key in rng.sample(["a", "b", "c", "d", None], 3)}
        expected = {
            key: value for key, value in previous.items() if key not in deletes
        } | upserts
        for _ in range(2):
            table.replace(
                *(spark.createDataFrame(d.items(), schema) for d in (deletes, upserts)),
                batch_id,
            )
        assert (read_as_dict(before=batch_id), read_as_dict()) == (previous, expected)
    lookup_key = next(filter(None, expected))
    keys_df = spark.createDataFrame([(lookup_key,), ("z",)], "key string")
    assert read_as_dict(matching=keys_df) == {lookup_key: expected[lookup_key]}


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], snapshot_every=1)
    table.create(spark.range(20_000))
    table.upsert(spark.range(-1, 1), 0)
    assert table.batches() == [-1, 0]
    table.upsert(spark.range(30_000), 1)
    assert table.batches() == [1]
    assert table.read().count() == 30_001


def test_slotted_table_prunes_batches_outside_slot_range(spark, tmp_path):
    table = SlottedTable(spark, str(tmp_path), "id bigint")
    for batch_id, first_slot in zip([0, 1, 2, 4, 5, 6, 9], [0, 10, 20, 30, 40, 15, 50]):
        table.append(
            spark.range(0, 10, 1, 1).withColumn("slot", F.col("id") + first_slot),
            batch_id,
        )
    result_df = table.read_slots(19, 21)
    assert [row["slot"] for row in collect_rows(result_df, "slot")] == [
        19,
        19,
        20,
        20,
        21,
        21,
    ]
    assert {Path(file).parent.name[6:] for file in result_df.inputFiles()} == {
        "1",
        "2",
        "6",
    }
    assert (
        table.read_slots(0, 99).count(),
        table.read_slots(0, 99, before=4).count(),
    ) == (70, 30)
    assert table.read_slots(None, None).isEmpty()


def test_active_writer_does_not_list_previous_batches(spark, tmp_path, monkeypatch):
    def write_batch(batch_id):
        assert totals.read_last(before=batch_id).count() == bool(batch_id)
        assert slots.read_slots(0, 9, before=batch_id).count() == batch_id
        for table in (totals, slots):
            table.append(
                spark.range(0, 1, 1, 1).withColumn("slot", F.lit(batch_id)), batch_id
            )

    totals = BatchTable(spark, f"{tmp_path}/totals", "id bigint")
    slots = SlottedTable(spark, f"{tmp_path}/slots", "id bigint")
    write_batch(0)
    monkeypatch.setattr(result_tables, "partition_values", None)
    write_batch(1)
    write_batch(2)


def test_send_assigns_unique_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for payload in (b"first", b"second"):
        topic.send(spark.range(0, 6, 1, 3).select(F.lit(payload).alias("payload")))
    rows = collect_rows(topic.read(), "offset")
    assert [row["payload"] for row in rows] == [b"first"] * 6 + [b"second"] * 6
    assert len({row["offset"] for row in rows}) == 12


def test_open_topic_parses_folder_and_kafka_uris(spark):
    folder_topic = open_topic(
        spark, "/data/in?offset_column=position&tasks=4&maxFilesPerTrigger=2"
    )
    assert folder_topic == FolderTopic(
        spark, "/data/in", "position", "", {"maxFilesPerTrigger": "2"}, 4
    )
    kafka_topic = open_topic(spark, "kafka://a:9092,b:9092/logs?minPartitions=64")
    assert kafka_topic.read_options("latest") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "logs",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "minPartitions": "64",
    }
    assert kafka_topic.write_options()["topic"] == "logs"
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        open_topic(spark, "kafka://a:9092")
    with pytest.raises(ValueError, match="start position"):
        kafka_topic.read_options("middle")


def test_kafka_records_convert_to_and_from_messages(spark):
    records_df = spark.createDataFrame(
        [(0, 5, START_TIME, b"a"), (1, 5, START_TIME, b"b"), (0, 6, START_TIME, b"c")],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages_df = KafkaTopic.from_records(records_df)
    assert [row["payload"] for row in collect_rows(messages_df, "offset")] == [
        b"a",
        b"b",
        b"c",
    ]
    keyed_df = messages_df.select(
        "payload", F.lit("d").alias("key"), F.lit(1.5).alias("margin")
    )
    assert collect_rows(KafkaTopic.to_records(keyed_df), "value")[0] == {
        "value": b"a",
        "key": "d",
        "headers": [{"key": "margin", "value": b"1.5"}],
    }


def test_invalid_line_rejects_entire_record_file(spark, tmp_path):
    # bad.csv is deliberately corrupted.
    valid_records = [
        record(hot=3, service='"quoted', label=None),
        record(serror_rate=0.25),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.csv").write_text(
        "\r\n".join(map(csv_line, valid_records)) + "\n\n"
    )
    (tmp_path / "in/bad.csv").write_text(
        f"{csv_line(record())}\n\n{csv_line(record(hot='x'))}\n"
    )
    lines_df = read_lines(spark, f"{tmp_path}/in")

    report = load_records(lines_df, f"{tmp_path}/out")
    assert (report.records_loaded, report.files_refused) == (2, 1)
    assert (
        collect_rows(report.records.orderBy("line_id").drop("line_id", "file_name"))
        == valid_records
    )
    assert report.refused_files.first().file_name.endswith("bad.csv")

    validate_files(lines_df, f"{tmp_path}/quarantine")
    [invalid_row] = collect_rows(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert (
        invalid_row["position"],
        invalid_row["reason"],
        invalid_row["bad_field"],
    ) == (3, "bad_number", "hot")
    assert invalid_row["line"] == csv_line(record(hot="x"))


def test_integer_validation_uses_exact_digits_without_rounding(spark):
    valid_values = [
        "7.000",
        "70e-1",
        ".5e1",
        "1.25E+2",
        "0e-400",
        "-0.0",
        " +2147483647.0 ",
    ]
    invalid_values = [
        "7.00000000000000001",
        "1e-400",
        "75e-1",
        "2147483647.0000000001",
        "1e400",
    ]
    lines_df = spark.createDataFrame(
        [(csv_line(record(hot=value)),) for value in valid_values + invalid_values],
        "line string",
    )
    bad_fields = [row.bad_field for row in validate_lines(lines_df).collect()]
    assert bad_fields == [None] * len(valid_values) + ["hot"] * len(invalid_values)
