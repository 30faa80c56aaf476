"""Command-line interface: `python -m flowguard <job> ...` or `spark-submit flowguard/__main__.py`.

A topic is a directory or `kafka://host:9092/name`. All other locations must be paths accessible
to every executor.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowguard.models.base import Model
from flowguard.models.clustering import assign_clusters, cluster_records
from flowguard.models.detectors import Detector
from flowguard.models.novelty import NoveltyModel
from flowguard.models.plugin import PluginModel
from flowguard.models.promotion import promote_if_better
from flowguard.models.registry import (
    DETECTOR_KINDS,
    ModelRegistry,
    resolve_model_folder,
    load_detector,
)
from flowguard.models.traffic_kinds import TrafficClassifier
from flowguard.models.training import (
    sample_balanced_training_set,
    fit_linear,
    fit_network,
)
from flowguard.models.tuning import cross_validate
from flowguard.operators import archive, delivery, publishing, sampling
from flowguard.operators.episodes import find_incidents
from flowguard.operators.evidence import export_evidence
from flowguard.operators.messages import decode_detections
from flowguard.operators.publishing import (
    TRACE_COLUMNS,
    PublishSettings,
    publish_records,
)
from flowguard.operators.retention import RetainedArchive
from flowguard.operators.signatures import match_signatures, mine_signatures
from flowguard.plans.catalog import describe_queries, discover_queries
from flowguard.session import build_session
from flowguard.sources.dataset import flatten_logs, read_archive_stream, read_archive
from flowguard.sources.record_files import load_records, read_lines, validate_files
from flowguard.sources.topics import START_POSITIONS, open_topic
from flowguard.streaming import alerts, landing, launcher, monitors
from flowguard.streaming.board import DeviceStates, NewestStatus, StatusBoard
from flowguard.streaming.incidents import Incidents
from flowguard.streaming.repair import LogRepair
from flowguard.streaming.retraining import DailyRetraining
from flowguard.streaming.runs import StreamRun, await_termination
from flowguard.streaming.scoring import VERDICT_COLUMNS, start_scoring
from flowguard.streaming.trace import VerdictTrace
from flowguard.streaming.unanswered import UnansweredLogs

Job = Callable[[SparkSession, Namespace], None]

# Maps each streaming job name to the class that reads its output.
READERS = {
    "land-logs": landing.LogTable,
    "quarantine": landing.LogValidator,
    "class-totals": monitors.ClassTotals,
    "scoring-metrics": monitors.ScoringMetrics,
    "attack-bursts": alerts.AttackBursts,
    "heavy-targets": monitors.HeavyTargets,
    "refresh-scaler": monitors.RefreshedScaler,
    "land-verdicts": landing.VerdictTable,
    "newest-status": NewestStatus,
    "device-states": DeviceStates,
    "status-changes": alerts.StatusChanges,
    "incidents": Incidents,
    "hourly-attacks": monitors.HourlyAttacks,
    "unanswered": UnansweredLogs,
    "trace": VerdictTrace,
    "repair": LogRepair,
    "monitor": launcher.FleetMonitor,
    "expire": RetainedArchive,
}

# Maps each training command to a function that applies its saved artifact to logs.
ANNOTATORS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "train-classifier": (
        lambda logs, path: TrafficClassifier.load(logs.sparkSession, path).classify(
            logs
        )
    ),
    "train-novelty": lambda logs, path: NoveltyModel.load(
        logs.sparkSession, path
    ).score(logs),
    "cluster": assign_clusters,
    "mine": lambda logs, path: match_signatures(
        logs, logs.sparkSession.read.parquet(path)
    ),
}

CLI_OPTIONS = {
    "--files": {
        "required": True,
        "nargs": "+",
        "help": "headerless CSV files, or their folders",
    },
    "--records": {"required": True, "help": "Parquet table of labelled records"},
    "--archive": {"required": True, "help": "Parquet table of archived logs"},
    "--tables": {"required": True, "help": "folder with the input tables"},
    "--logs": {"required": True, "help": "topic of log messages"},
    "--verdicts": {"required": True, "help": "topic of verdict messages"},
    "--model": {
        "required": True,
        "help": "folder of a detector, or of its numbered versions",
    },
    "--board": {"required": True, "help": "folder of the status board"},
    "--output": {"required": True, "help": "where the job writes its result"},
    "--progress": {
        "required": True,
        "help": "folder in which the job records its position",
    },
    "--start": {
        "choices": START_POSITIONS,
        "default": "latest",
        "help": "for the first start",
    },
    "--interval": {"default": "1 second", "help": "time from one batch to the next"},
    "--drain": {
        "action": "store_true",
        "help": "end once the waiting messages are done",
    },
    "--kind": {"choices": list(DETECTOR_KINDS), "help": "kind of detector"},
    "--plugin": {
        "help": "package.module:factory of a Python model, used with the stored scaler"
    },
    "--scaler": {"help": "folder of the plug-in's scaler, if that is not the model's"},
    "--trace": {"help": "folder in which to note every verdict"},
    "--preview": {
        "type": int,
        "default": 0,
        "help": "lines of each batch to print as well",
    },
    "--delay": {
        "type": float,
        "default": 0.5,
        "help": "seconds between the messages' times",
    },
    "--retention-days": {
        "type": int,
        "default": 7,
        "help": "days whose logs are kept whole",
    },
    "--version": {"type": int, "required": True, "help": "number of a saved version"},
    "--devices": {
        "type": int,
        "default": PublishSettings.devices,
        "help": "size of the fleet",
    },
    "--synthetic-share": {
        "type": float,
        "default": PublishSettings.synthetic_share,
        "help": "share of the drawn records to perturb",
    },
    "--messages": {
        "type": int,
        "help": "about how many to send; by default one per record",
    },
    "--seed": {"type": int, "default": 0, "help": "fixes the random draws"},
    "--key": {
        "default": "record_id",
        "help": "whole-number column that identifies a record",
    },
    "--balanced": {
        "action": "store_true",
        "help": "learn from a balanced, partly perturbed draw",
    },
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "default": (),
        "help": "days to redo",
    },
    "--saved": {"help": "Parquet table of device states to begin with"},
    "--save": {"help": "write the result as Parquet instead of printing it"},
    "--rows": {"type": int, "default": 50, "help": "most rows to print"},
    "writer": {"choices": list(READERS), "metavar": "job", "help": "%(choices)s"},
    "trainer": {"choices": list(ANNOTATORS), "metavar": "job", "help": "%(choices)s"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "see below",
    },
}
STREAM_OPTIONS = ("--progress", "--interval", "--drain")
PUBLISHER_OPTIONS = ("--logs", "--devices", "--synthetic-share", "--messages", "--seed")
DETECTOR_OPTIONS = ("--model", "--kind")
MODEL_OPTIONS = (*DETECTOR_OPTIONS, "--plugin", "--scaler")
REPORT_OPTIONS = ("--save", "--rows")

_JOBS: dict[Job, Sequence[str]] = {}


def job(*options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand named after it, using its docstring as help text."""

    def register(func: Job) -> Job:
        _JOBS[func] = options
        return func

    return register


@job("--files", *PUBLISHER_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish record files as log messages from a simulated device fleet."""
    topic = open_topic(spark, args.logs, TRACE_COLUMNS)
    publish_records(
        read_lines(spark, *args.files), topic, _build_publish_settings(args)
    )


@job("--records", *PUBLISHER_OPTIONS, "--delay")
def publish_sequence(spark: SparkSession, args: Namespace) -> None:
    """Publish an exact number of logs sampled from labelled records, evenly spaced in event time."""
    records = spark.read.parquet(args.records)
    topic = open_topic(spark, args.logs, publishing.SEQUENCE_COLUMNS)
    publishing.publish_sequence(
        records, topic, _build_publish_settings(args), args.delay
    )


@job("--logs", "--verdicts", *MODEL_OPTIONS, "--start", "--trace", *STREAM_OPTIONS)
def score(spark: SparkSession, args: Namespace) -> None:
    """Publish a verdict for every log message."""
    logs = open_topic(spark, args.logs)
    verdicts = open_topic(spark, args.verdicts, VERDICT_COLUMNS)
    model = _model(spark, args)
    verdict_trace = _create_verdict_trace(spark, args)
    await_termination(
        start_scoring(logs, model, verdicts, _run(args), args.start, verdict_trace)
    )


@job("--verdicts", "--board", "--start", "--trace", *STREAM_OPTIONS)
def board(spark: SparkSession, args: Namespace) -> None:
    """Maintain one status card per device with its last verdict."""
    verdicts = open_topic(spark, args.verdicts)
    verdict_trace = _create_verdict_trace(spark, args)
    await_termination(
        StatusBoard(spark, args.board).start(
            verdicts, _run(args), args.start, verdict_trace
        )
    )


@job("--board", *REPORT_OPTIONS)
def cards(spark: SparkSession, args: Namespace) -> None:
    """Show the status cards, ordered by when each device was first seen."""
    columns = (
        "card_no",
        "device_id",
        "status",
        "time_text",
        "original_label",
        "severity",
    )
    _save_or_show(
        StatusBoard(spark, args.board).read().select(*columns).orderBy("card_no"), args
    )


@job("--verdicts", "--output", "--start", "--preview", *STREAM_OPTIONS)
def trace(spark: SparkSession, args: Namespace) -> None:
    """Write a trace line for every verdict in a topic."""
    verdicts = open_topic(spark, args.verdicts)
    await_termination(
        VerdictTrace(spark, args.output).start(
            verdicts, _run(args), args.start, args.preview
        )
    )


@job("--logs", *MODEL_OPTIONS, "--output")
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Score logs received since the last run and update the status board and its alerts."""
    logs = open_topic(spark, args.logs)
    launcher.FleetMonitor(spark, args.output).catch_up(logs, _model(spark, args))


@job("--logs", "--verdicts", *DETECTOR_OPTIONS, "--output", *STREAM_OPTIONS)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Impute missing numeric features in logs and publish corrected verdicts."""
    logs = open_topic(spark, args.logs)
    verdicts = open_topic(spark, args.verdicts, VERDICT_COLUMNS)
    await_termination(
        LogRepair(spark, args.output).start(
            logs, _load_current_detector(spark, args), verdicts, _run(args)
        )
    )


@job(
    "--files", *PUBLISHER_OPTIONS, *MODEL_OPTIONS, "--verdicts", "--board", "--progress"
)
def launch(spark: SparkSession, args: Namespace) -> None:
    """Run the publish, score and board jobs together until all messages are processed."""
    launcher.launch(
        read_lines(spark, *args.files),
        _model(spark, args),
        open_topic(spark, args.logs, TRACE_COLUMNS),
        open_topic(spark, args.verdicts, VERDICT_COLUMNS),
        StatusBoard(spark, args.board),
        args.progress,
        _build_publish_settings(args),
    )


@job("--files", "--output")
def load(spark: SparkSession, args: Namespace) -> None:
    """Load record files into a typed table, rejecting files with invalid lines."""
    load_records(read_lines(spark, *args.files), args.output)


@job("--files", "--output", *REPORT_OPTIONS)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Report validation errors per record file and write the invalid lines to the output."""
    _save_or_show(validate_files(read_lines(spark, *args.files), args.output), args)


@job(
    "--records", *DETECTOR_OPTIONS, "--balanced", "--key", "--synthetic-share", "--seed"
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a scaler and a detector (linear by default) and deploy them as the next version."""
    records = spark.read.parquet(args.records)
    if args.balanced:
        records = sample_balanced_training_set(
            records, args.key, args.synthetic_share, args.seed
        )
    fitted = (
        fit_network(records, seed=args.seed)
        if args.kind == "network"
        else fit_linear(records)
    )
    fitted.deploy(ModelRegistry(spark, args.model))


@job("--records", "--model", "--key", "--output")
def tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the linear detector's regularization, save scores and deploy the best model."""
    registry = ModelRegistry(spark, args.model)
    cross_validate(spark.read.parquet(args.records), args.key, registry, args.output)


@job("--records", "--archive", "--model")
def promote(spark: SparkSession, args: Namespace) -> None:
    """Train a candidate and deploy it if it outperforms the deployed version on the latest days."""
    records = spark.read.parquet(args.records)
    promote_if_better(
        records, _read_archived_logs(spark, args), ModelRegistry(spark, args.model)
    )


@job("--model", "--version")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Roll back the detector to an earlier version."""
    ModelRegistry(spark, args.model).restore(args.version)


@job("--records", "--output")
def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a traffic type classifier."""
    TrafficClassifier.fit(spark.read.parquet(args.records)).save(spark, args.output)


@job("--records", "--output")
def train_novelty(spark: SparkSession, args: Namespace) -> None:
    """Fit a novelty detection model on normal traffic and save it."""
    NoveltyModel.fit(spark.read.parquet(args.records)).save(spark, args.output)


@job("--records", "--output", "--seed")
def cluster(spark: SparkSession, args: Namespace) -> None:
    """Group records into eight clusters and save the centroids."""
    cluster_records(spark.read.parquet(args.records), args.output, seed=args.seed)


@job("--records", "--archive", "--output")
def mine(spark: SparkSession, args: Namespace) -> None:
    """Mine short attack signatures and save them with their evaluation metrics on the archive."""
    mine_signatures(
        spark.read.parquet(args.records), _read_archived_logs(spark, args), args.output
    )


@job("trainer", "--archive", "--model", *REPORT_OPTIONS)
def annotate(spark: SparkSession, args: Namespace) -> None:
    """Annotate logs using a saved classifier, novelty model, centroid set or signature set."""
    _save_or_show(
        ANNOTATORS[args.trainer](_read_archived_logs(spark, args), args.model), args
    )


@job("--records", "--output")
def split(spark: SparkSession, args: Namespace) -> None:
    """Write the records as separate normal and attack datasets."""
    sampling.split_classes(spark.read.parquet(args.records), args.output)


@job("--records", "--output", "--key", "--seed")
def resample(spark: SparkSession, args: Namespace) -> None:
    """Sample records with replacement and write a class-balanced dataset (50/50 normal/attack)."""
    sample = sampling.sample_balanced(
        spark.read.parquet(args.records), args.key, seed=args.seed
    )
    sample.write.parquet(args.output)


@job("--archive", *DETECTOR_OPTIONS, "--output", "--days")
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore the full archive or selected days into a verdict table."""
    archive.rescore_archive(
        _read_archived_logs(spark, args),
        _load_current_detector(spark, args),
        args.output,
        args.days,
    )


@job("--archive", "--verdicts", *DETECTOR_OPTIONS, "--output")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Store the verdict history and backfill it for logs that have no verdict."""
    history = delivery.open_verdict_history(spark, args.output)
    detections = decode_detections(open_topic(spark, args.verdicts).read())
    delivery.store_live_verdicts(detections, history)
    delivery.backfill_verdicts(
        _read_archived_logs(spark, args), _load_current_detector(spark, args), history
    )


@job("--archive", "--logs")
def replay(spark: SparkSession, args: Namespace) -> None:
    """Republish the archive as log messages."""
    messages = archive.build_replay_messages(read_archive(spark, args.archive))
    open_topic(spark, args.logs, archive.REPLAY_COLUMNS).send(messages)


@job("--archive", "--output")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the archive."""
    archive.compact_archive(_read_archived_logs(spark, args), args.output)


@job("--archive", "--output", "--retention-days")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Copy the archive to the output, partitioned by day, and roll up expired days in the copy."""
    retained = RetainedArchive(spark, args.output)
    retained.create(read_archive(spark, args.archive))
    retained.expire(args.retention_days)


@job("--archive", "--verdicts", "--output")
def evidence(spark: SparkSession, args: Namespace) -> None:
    """Export the supporting logs for each attack incident."""
    detections = decode_detections(open_topic(spark, args.verdicts).read())
    export_evidence(
        find_incidents(detections), _read_archived_logs(spark, args), args.output
    )


@job("--logs", "--output", *STREAM_OPTIONS)
def land_logs(spark: SparkSession, args: Namespace) -> None:
    """Ingest the log stream into a flat, typed table."""
    await_termination(
        landing.LogTable(spark, args.output).start(
            open_topic(spark, args.logs), _run(args)
        )
    )


@job("--logs", "--output", *STREAM_OPTIONS)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the log stream into valid and quarantined messages."""
    await_termination(
        landing.LogValidator(spark, args.output).start(
            open_topic(spark, args.logs), _run(args)
        )
    )


@job("--logs", "--output", *STREAM_OPTIONS)
def class_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running totals of normal and attack logs."""
    await_termination(
        monitors.ClassTotals(spark, args.output).start(
            open_topic(spark, args.logs), _run(args)
        )
    )


@job("--logs", *DETECTOR_OPTIONS, "--output", *STREAM_OPTIONS)
def scoring_metrics(spark: SparkSession, args: Namespace) -> None:
    """Record per-batch counts of received, unscorable and flagged logs."""
    _run_scored_log_stream(monitors.ScoringMetrics, spark, args)


@job("--logs", *DETECTOR_OPTIONS, "--output", *STREAM_OPTIONS)
def attack_bursts(spark: SparkSession, args: Namespace) -> None:
    """Alert on devices with five flagged logs within ten minutes."""
    _run_scored_log_stream(alerts.AttackBursts, spark, args)


@job("--logs", *DETECTOR_OPTIONS, "--output", *STREAM_OPTIONS)
def heavy_targets(spark: SparkSession, args: Namespace) -> None:
    """Track the (device, service) pairs with the most flagged logs."""
    _run_scored_log_stream(monitors.HeavyTargets, spark, args)


@job("--logs", "--records", "--output", *STREAM_OPTIONS)
def refresh_scaler(spark: SparkSession, args: Namespace) -> None:
    """Initialize scaler statistics from training records and update them with live logs."""
    scaler = monitors.RefreshedScaler(spark, args.output)
    scaler.create(spark.read.parquet(args.records))
    await_termination(scaler.start(open_topic(spark, args.logs), _run(args)))


@job("--logs", "--records", "--output", *STREAM_OPTIONS)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Score each day's logs with a detector retrained on the preceding days."""
    retraining = DailyRetraining(spark, args.output, spark.read.parquet(args.records))
    await_termination(retraining.start(open_topic(spark, args.logs), _run(args)))


@job("--verdicts", "--output", *STREAM_OPTIONS)
def land_verdicts(spark: SparkSession, args: Namespace) -> None:
    """Ingest the verdict stream into a typed table."""
    _run_verdict_stream(landing.VerdictTable, spark, args)


@job("--verdicts", "--output", *STREAM_OPTIONS)
def newest_status(spark: SparkSession, args: Namespace) -> None:
    """Maintain each device's latest status by event time."""
    _run_verdict_stream(NewestStatus, spark, args)


@job("--verdicts", "--output", "--saved", *STREAM_OPTIONS)
def device_states(spark: SparkSession, args: Namespace) -> None:
    """Merge verdicts into a device state table."""
    if args.saved:
        DeviceStates(spark, args.output).create(spark.read.parquet(args.saved))
    _run_verdict_stream(DeviceStates, spark, args)


@job("--verdicts", "--output", *STREAM_OPTIONS)
def status_changes(spark: SparkSession, args: Namespace) -> None:
    """Alert when a device's status changes."""
    _run_verdict_stream(alerts.StatusChanges, spark, args)


@job("--verdicts", "--output", *STREAM_OPTIONS)
def incidents(spark: SparkSession, args: Namespace) -> None:
    """Group each device's attack verdicts into incidents."""
    _run_verdict_stream(Incidents, spark, args)


@job("--verdicts", "--output", *STREAM_OPTIONS)
def hourly_attacks(spark: SparkSession, args: Namespace) -> None:
    """Count verdicts and attacked devices per hour of event time."""
    _run_verdict_stream(monitors.HourlyAttacks, spark, args)


@job("--verdicts", "--output", *STREAM_OPTIONS)
def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate verdicts and forward them to the output topic."""
    source = open_topic(spark, args.verdicts)
    sink = open_topic(spark, args.output)
    await_termination(alerts.start_deduplication(source, sink, _run(args)))


@job("--archive", "--verdicts", "--output", *STREAM_OPTIONS)
def unanswered(spark: SparkSession, args: Namespace) -> None:
    """List logs with no matching verdict within ten minutes."""
    logs = read_archive_stream(spark, args.archive)
    verdicts = open_topic(spark, args.verdicts)
    await_termination(
        UnansweredLogs(spark, args.output).start(logs, verdicts, _run(args))
    )


@job("writer", "--output", *REPORT_OPTIONS)
def show(spark: SparkSession, args: Namespace) -> None:
    """Show the current output of a running or stopped streaming job."""
    _save_or_show(READERS[args.writer](spark, args.output).read(), args)


@job("name", "--tables", *REPORT_OPTIONS)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    _save_or_show(discover_queries()[args.name](spark, args.tables), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowguard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for func, options in _JOBS.items():
        name = func.__name__.replace("_", "-")
        help_text = func.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(job=func)
        for option in options:
            subparser.add_argument(option, **CLI_OPTIONS[option])
        if func is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = describe_queries()
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowguard").setLevel(logging.INFO)
    args.job(build_session(f"flowguard {args.command}"), args)


def _run(args: Namespace) -> StreamRun:
    return StreamRun(args.progress, None if args.drain else args.interval)


def _build_publish_settings(args: Namespace) -> PublishSettings:
    return PublishSettings(args.devices, args.synthetic_share, args.messages, args.seed)


def _model(spark: SparkSession, args: Namespace) -> Model | ModelRegistry:
    if args.plugin:
        return PluginModel.load(spark, args.plugin, args.model, args.scaler)
    registry = ModelRegistry(spark, args.model)
    return registry if registry.versions() else _load_current_detector(spark, args)


def _load_current_detector(spark: SparkSession, args: Namespace) -> Detector:
    return load_detector(spark, resolve_model_folder(spark, args.model), args.kind)


def _create_verdict_trace(spark: SparkSession, args: Namespace) -> VerdictTrace | None:
    return VerdictTrace(spark, args.trace) if args.trace else None


def _read_archived_logs(spark: SparkSession, args: Namespace) -> DataFrame:
    return flatten_logs(read_archive(spark, args.archive))


def _run_verdict_stream(job_class: type, spark: SparkSession, args: Namespace) -> None:
    await_termination(
        job_class(spark, args.output).start(
            open_topic(spark, args.verdicts), _run(args)
        )
    )


def _run_scored_log_stream(
    job_class: type, spark: SparkSession, args: Namespace
) -> None:
    logs = open_topic(spark, args.logs)
    await_termination(
        job_class(spark, args.output).start(
            logs, _load_current_detector(spark, args), _run(args)
        )
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)
