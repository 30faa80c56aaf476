"""End-to-end CLI tests, from record file ingestion to the status board."""

import json

import pyarrow.parquet as pq
import pytest

from flowguard import cli
from flowguard.plans.catalog import discover_queries
from flowguard.sources.topics import FolderTopic
from flowguard.streaming.board import StatusBoard
from flowguard.streaming.scoring import read_verdicts
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import csv_line, random_records, collect_rows

LOGS_ARGS = "--logs {tables}/log_messages.parquet"
VERDICTS_ARGS = (
    "--verdicts {tables}/status_messages.parquet?offset_column=status_offset"
)
ARCHIVE_ARGS = "--archive {tables}/device_logs.parquet"
RECORDS_ARGS = "--records {tables}/connections.parquet"
STREAM_ARGS = "--output {work}/out --progress {work}/progress --drain"
PLUGIN_ARGS = "--plugin flowguard.models.plugin:stored_linear_predictor"

# Maps each command to the query whose reference SQL defines its expected output.
COMMAND_TO_SQL_QUERY = {
    f"rescore {ARCHIVE_ARGS} --model {{tables}} --output {{work}}/out": "rescore_log_archive",
    f"backfill {ARCHIVE_ARGS} {VERDICTS_ARGS} --model {{tables}} --output {{work}}/out": (
        "backfill_missing_verdicts"
    ),
    f"expire {ARCHIVE_ARGS} --output {{work}}/out": "expire_old_logs",
    f"split {RECORDS_ARGS} --output {{work}}/out": "split_by_class",
    f"land-logs {LOGS_ARGS} {STREAM_ARGS}": "parse_log_messages",
    f"quarantine {LOGS_ARGS} {STREAM_ARGS}": "quarantine_log_messages",
    f"class-totals {LOGS_ARGS} {STREAM_ARGS}": "class_counts_stream",
    f"scoring-metrics {LOGS_ARGS} --model {{tables}} {STREAM_ARGS}": "scoring_metrics_stream",
    f"attack-bursts {LOGS_ARGS} --model {{tables}} {STREAM_ARGS}": "attack_burst_alerts",
    f"refresh-scaler {LOGS_ARGS} {RECORDS_ARGS} {STREAM_ARGS}": "scaler_refresh_stream",
    f"land-verdicts {VERDICTS_ARGS} {STREAM_ARGS}": "parse_status_messages",
    f"newest-status {VERDICTS_ARGS} {STREAM_ARGS}": "latest_status_by_event_time",
    f"device-states {VERDICTS_ARGS} --saved {{tables}}/device_states.parquet {STREAM_ARGS}": (
        "upsert_device_states"
    ),
    f"status-changes {VERDICTS_ARGS} {STREAM_ARGS}": "status_change_alerts",
    f"incidents {VERDICTS_ARGS} {STREAM_ARGS}": "attack_incidents_stream",
    f"hourly-attacks {VERDICTS_ARGS} {STREAM_ARGS}": "hourly_attack_windows",
    f"unanswered {ARCHIVE_ARGS} {VERDICTS_ARGS} {STREAM_ARGS}": "unanswered_logs_stream",
    "query silent_devices --tables {tables} --save {work}/out": "silent_devices",
}

# Maps each remaining command to an output "table/column" that must have multiple distinct values.
COMMAND_TO_OUTPUT = {
    f"retrain {LOGS_ARGS} {RECORDS_ARGS} --output {{work}} --progress {{work}}/progress --drain": (
        "verdicts/status"
    ),
    f"launch --files {{files}} --model {{tables}} {PLUGIN_ARGS} --logs {{work}}/logs "
    "--verdicts {work}/out --board {work}/board --progress {work}/progress": "out/prediction",
    f"monitor {LOGS_ARGS} --model {{tables}} --output {{work}}/out": "shown/alerts",
    f"train {RECORDS_ARGS} --model {{work}} --kind network --balanced": (
        "version=0/network_weights.parquet/weights"
    ),
    f"tune {RECORDS_ARGS} --model {{work}}/models --output {{work}}/out": "out/roc_auc",
    f"train-classifier {RECORDS_ARGS} --output {{work}}/out": "shown/predicted_label",
    f"train-novelty {RECORDS_ARGS} --output {{work}}/out": "shown/unusual",
    f"cluster {RECORDS_ARGS} --output {{work}}/out": "shown/cluster_no",
    f"mine {RECORDS_ARGS} {ARCHIVE_ARGS} --output {{work}}/out": "shown/signatures",
    f"evidence {ARCHIVE_ARGS} {VERDICTS_ARGS} --output {{work}}": "incidents/logs_during",
    f"resample {RECORDS_ARGS} --output {{work}}/out": "out/copy_no",
    f"publish-sequence {RECORDS_ARGS} --logs {{work}}/out --messages 50": "out/record_class",
    f"replay {ARCHIVE_ARGS} --logs {{work}}/out": "out/payload",
    f"repair {LOGS_ARGS} --verdicts {{work}}/verdicts --model {{tables}} {STREAM_ARGS}": "shown/filled",
    f"heavy-targets {LOGS_ARGS} --model {{tables}} {STREAM_ARGS}": "shown/attacks",
    f"dedupe {VERDICTS_ARGS} {STREAM_ARGS}": "out/payload",
}


@pytest.fixture(scope="module")
def run(spark):
    def run_command(command):
        args = cli.build_parser().parse_args(command.split())
        args.job(spark, args)

    return run_command


@pytest.fixture(scope="module")
def record_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "records.csv"
    path.write_text("\n".join(map(csv_line, random_records(200))))
    return path


@pytest.fixture(scope="module")
def written(run_ahead, run, odd_tables, record_file, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("commands")

    def run_and_save_output(command):
        subcommand = command.split()[0]
        work_dir = base_dir / subcommand
        run(command.format(tables=odd_tables, files=record_file, work=work_dir))
        if subcommand in cli.READERS:
            run(f"show {subcommand} --output {work_dir}/out --save {work_dir}/shown")
        if subcommand in cli.ANNOTATORS:
            archive_args = ARCHIVE_ARGS.format(tables=odd_tables)
            run(
                f"annotate {subcommand} {archive_args} --model {work_dir}/out --save {work_dir}/shown"
            )
        return work_dir

    return run_ahead("command", run_and_save_output)


def test_pipeline_runs_end_to_end(spark, run, record_file, tmp_path, capsys):
    logs_args = f"--logs {tmp_path}/logs"
    verdicts_args = f"--verdicts {tmp_path}/verdicts"
    drain_args = f"--start earliest --drain --progress {tmp_path}/progress"
    run(f"load --files {record_file} --output {tmp_path}/loaded")
    run(f"train --records {tmp_path}/loaded/records --model {tmp_path}/models")
    run(
        f"publish --files {record_file} {logs_args} --devices 3 --messages 90 --synthetic-share 0"
    )
    run(
        f"score {logs_args} {verdicts_args} --model {tmp_path}/models {drain_args}/score"
    )
    run(f"board {verdicts_args} --board {tmp_path}/board {drain_args}/board")

    messages = collect_rows(FolderTopic(spark, f"{tmp_path}/logs").read(), "offset")
    logs = [json.loads(row["payload"]) for row in messages]
    cards = collect_rows(StatusBoard(spark, f"{tmp_path}/board").read(), "card_no")
    latest_labels = {log["device_id"]: log["features"]["label"] for log in logs}
    assert [(c["device_id"], c["original_label"]) for c in cards] == list(
        latest_labels.items()
    )
    assert sum(card["messages"] for card in cards) == len(messages)

    run(f"cards --board {tmp_path}/board")
    assert "device_003" in capsys.readouterr().out

    run(
        f"trace {verdicts_args} --output {tmp_path}/trace --preview 2 {drain_args}/trace"
    )
    assert capsys.readouterr().out.count("Device=device_00") == 2
    assert pq.read_table(tmp_path / "trace").num_rows == len(messages)

    run(
        f"score {logs_args} --verdicts {tmp_path}/own --model {tmp_path}/models {PLUGIN_ARGS} {drain_args}/own"
    )
    builtin_df, plugin_df = (
        read_verdicts(FolderTopic(spark, f"{tmp_path}/{name}"))
        for name in ("verdicts", "own")
    )
    assert builtin_df.select("payload").exceptAll(plugin_df.select("payload")).isEmpty()

    run(
        f"validate --files {record_file} --output {tmp_path}/faulty --save {tmp_path}/report"
    )
    [report] = pq.read_table(tmp_path / "report").to_pylist()
    assert (report["line_count"], report["accepted"]) == (200, True)


@pytest.mark.parametrize(
    "command", COMMAND_TO_SQL_QUERY, ids=lambda command: command.split()[0]
)
def test_command_output_matches_reference_sql(spark, written, odd_tables, command):
    work_dir = written[command].result()
    expected = run_reference_sql(
        discover_queries()[COMMAND_TO_SQL_QUERY[command]], odd_tables
    )
    output_df = spark.read.parquet(
        str(work_dir / ("shown" if (work_dir / "shown").exists() else "out"))
    )
    assert_same_rows(output_df.select(*expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    "command", COMMAND_TO_OUTPUT, ids=lambda command: command.split()[0]
)
def test_command_output_column_has_multiple_distinct_values(spark, written, command):
    table, _, column = COMMAND_TO_OUTPUT[command].rpartition("/")
    output_df = spark.read.parquet(str(written[command].result() / table))
    assert output_df.select(column).dropna().distinct().count() > 1
