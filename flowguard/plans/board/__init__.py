"""Queries for the status board and other per-device consumers of the verdict stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.models.detectors import NetworkDetector
from flowguard.models.plugin import PluginModel
from flowguard.operators.messages import decode_verdicts
from flowguard.operators.ordered import add_row_number
from flowguard.schema import VERDICT_FIELDS
from flowguard.sources.dataset import Dataset
from flowguard.sources.storage import create_scratch_folder
from flowguard.sources.topics import FolderTopic
from flowguard.streaming.alerts import StatusChanges, start_deduplication
from flowguard.streaming.board import DeviceStates, NewestStatus, StatusBoard
from flowguard.streaming.launcher import launch
from flowguard.streaming.runs import StreamRun, await_termination
from flowguard.streaming.scoring import VERDICT_COLUMNS, start_scoring
from flowguard.streaming.trace import VerdictTrace

_DISPLAY_COLUMNS = ("status", "timestamp", "original_label", "severity")


def device_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return one card per device with its latest verdict, in order of first appearance.

    The latest verdict is chosen by arrival order, regardless of timestamp, and card positions are
    stable. `severity` and `time_text` are formatted for display.
    """
    work_dir = create_scratch_folder(spark, "board")
    board = StatusBoard(spark, f"{work_dir}/board")
    await_termination(
        board.start(
            Dataset(spark, folder).status_topic(), StreamRun(f"{work_dir}/progress")
        )
    )
    offset = F.col("offset").alias("status_offset")
    return board.read().select(
        "device_id", "card_no", offset, *_DISPLAY_COLUMNS, "time_text"
    )


def logs_to_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Build the board from raw log messages, using two jobs connected by a verdict topic.

    Each job can stop and resume independently. Malformed logs have no device ID and are grouped
    on a separate card.
    """
    work_dir = create_scratch_folder(spark, "chain")
    run = StreamRun(f"{work_dir}/progress")
    logs = Dataset(spark, folder).log_topic()
    verdicts = FolderTopic(spark, f"{work_dir}/verdicts")
    network = NetworkDetector.load(spark, folder)
    board = StatusBoard(spark, f"{work_dir}/board")
    await_termination(
        start_scoring(logs, network, verdicts, run.part("scoring"), "earliest")
    )
    await_termination(board.start(verdicts, run.part("board")))
    return board.read().select(
        "device_id", "card_no", F.col("offset").alias("log_offset"), *_DISPLAY_COLUMNS
    )


def records_to_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Build the board from CSV files and return each card with its source log message.

    Runs the publisher, scoring and board jobs concurrently, which makes it the quickest
    end-to-end smoke test.
    """
    work_dir = create_scratch_folder(spark, "system")
    logs = FolderTopic(spark, f"{work_dir}/logs")
    verdicts = FolderTopic(spark, f"{work_dir}/verdicts")
    board = StatusBoard(spark, f"{work_dir}/board")
    lines = Dataset(spark, folder).connection_lines()
    launch(
        lines,
        NetworkDetector.load(spark, folder),
        logs,
        verdicts,
        board,
        f"{work_dir}/progress",
    )
    cards = board.table.read().join(logs.read(), "offset")
    payload = F.col("payload").cast("string")
    return cards.select(
        "device_id",
        "messages",
        "attacks",
        payload,
        "timestamp",
        "status",
        "original_label",
    )


def launch_with_own_model(
    spark: SparkSession,
    folder: str,
    factory: str = "flowguard.models.plugin:stored_linear_predictor",
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline with a plugin model, by default the stored linear model.

    Returns one row per published message, numbered in publish order, with the model's
    `prediction`, the published `status`, and whether it appears on the final board.
    """
    work_dir = output or create_scratch_folder(spark, "own-model")
    logs = FolderTopic(spark, f"{work_dir}/logs")
    verdicts = FolderTopic(spark, f"{work_dir}/verdicts", beside=VERDICT_COLUMNS)
    board = StatusBoard(spark, f"{work_dir}/board")
    lines = Dataset(spark, folder).connection_lines()
    launch(
        lines,
        PluginModel.load(spark, factory, folder),
        logs,
        verdicts,
        board,
        f"{work_dir}/progress",
    )
    predictions = decode_verdicts(verdicts.read()).select(
        "offset", "prediction", *VERDICT_FIELDS
    )
    return (
        add_row_number(predictions, [], ["offset"], "message_no")
        .join(logs.read(), "offset")
        .join(board.table.read().select("offset", "messages"), "offset", "left")
        .select(
            "message_no",
            F.col("payload").cast("string"),
            "device_id",
            "timestamp",
            "original_label",
            "prediction",
            "status",
            F.col("messages").isNotNull().alias("on_board"),
        )
    )


def trace_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a trace line when each verdict is 'scored' and when it is 'received' by the board.

    Search the two traces to find a log's verdict, the batch that processed it, and whether it was
    delivered.
    """
    work_dir = create_scratch_folder(spark, "trace")
    run = StreamRun(f"{work_dir}/progress")
    logs = Dataset(spark, folder).log_topic()
    verdicts = FolderTopic(spark, f"{work_dir}/verdicts")
    network = NetworkDetector.load(spark, folder)
    board = StatusBoard(spark, f"{work_dir}/board")
    traces = {
        stage: VerdictTrace(spark, f"{work_dir}/{stage}")
        for stage in ("scored", "received")
    }
    await_termination(
        start_scoring(
            logs, network, verdicts, run.part("scoring"), "earliest", traces["scored"]
        )
    )
    await_termination(
        board.start(verdicts, run.part("board"), trace=traces["received"])
    )
    scored, received = (
        trace.read().select(
            "log_offset", F.lit(stage).alias("stage"), "batch_no", "line"
        )
        for stage, trace in traces.items()
    )
    return scored.union(received)


def upsert_device_states(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the verdict stream into the saved device states.

    Use this to preserve board state across deployments. Devices are never deleted, and each
    device's `outcome` is 'kept', 'updated' or 'inserted'.
    """
    dataset = Dataset(spark, folder)
    work_dir = create_scratch_folder(spark, "states")
    states = DeviceStates(spark, f"{work_dir}/states")
    states.create(dataset.device_states())
    await_termination(
        states.start(dataset.status_topic(), StreamRun(f"{work_dir}/progress"))
    )
    return states.read()


def latest_status_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's latest status by event time.

    Unlike on the board, a late verdict cannot overwrite a newer one. The trade-off is that a
    timestamp far in the future blocks further updates for that device.
    """
    work_dir = create_scratch_folder(spark, "newest")
    latest_status = NewestStatus(spark, f"{work_dir}/newest")
    await_termination(
        latest_status.start(
            Dataset(spark, folder).status_topic(), StreamRun(f"{work_dir}/progress")
        )
    )
    return latest_status.read()


def status_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdicts that changed their device's status.

    Use these to trigger notifications. A device's first verdict counts as a change only if it is
    an attack.
    """
    work_dir = create_scratch_folder(spark, "changes")
    changes = StatusChanges(spark, work_dir)
    await_termination(
        changes.start(
            Dataset(spark, folder).status_topic(), StreamRun(f"{work_dir}/progress")
        )
    )
    return changes.read()


def dedupe_verdict_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the verdict stream.

    Retries produce duplicates. Two verdicts are duplicates if all four decoded fields match,
    regardless of how far apart they arrive.
    """
    work_dir = create_scratch_folder(spark, "dedupe")
    source = Dataset(spark, folder).status_topic()
    sink = FolderTopic(spark, f"{work_dir}/forwarded", source.offset_column)
    await_termination(
        start_deduplication(source, sink, StreamRun(f"{work_dir}/progress"))
    )
    return decode_verdicts(sink.read()).select(*VERDICT_FIELDS)
