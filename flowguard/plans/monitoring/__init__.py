"""Streaming metrics and alerts."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.models.detectors import LinearDetector, NetworkDetector
from flowguard.sources.dataset import Dataset
from flowguard.sources.storage import create_scratch_folder
from flowguard.streaming.alerts import AttackBursts
from flowguard.streaming.incidents import Incidents
from flowguard.streaming.monitors import (
    ClassTotals,
    HeavyTargets,
    HourlyAttacks,
    RefreshedScaler,
    ScoringMetrics,
)
from flowguard.streaming.runs import StreamRun, await_termination
from flowguard.streaming.unanswered import UnansweredLogs


def class_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count the normal and attack logs in the live stream.

    Use this to check that the class distribution is as expected. Logs without a label count as
    attacks and are also reported as `unlabelled`.
    """
    output, run = _prepare_stream_job(spark, "class-totals")
    totals = ClassTotals(spark, output)
    await_termination(totals.start(Dataset(spark, folder).log_topic(), run))
    return totals.read()


def scoring_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count received, unscorable and flagged log messages per hour.

    Unscorable logs default to the verdict 'NORMAL', so these metrics are the only way to
    distinguish an hour without attacks from one in which scoring failed.
    """
    output, run = _prepare_stream_job(spark, "metrics")
    metrics = ScoringMetrics(spark, output)
    detector = NetworkDetector.load(spark, folder)
    await_termination(metrics.start(Dataset(spark, folder).log_topic(), detector, run))
    return metrics.read()


def hourly_attack_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count verdicts and attacked devices in hourly event-time windows.

    Verdicts whose event time is more than an hour from their arrival time go to a side table
    instead, so that late data cannot change old windows and clock skew cannot create spurious ones.
    """
    output, run = _prepare_stream_job(spark, "hourly")
    hourly_attacks = HourlyAttacks(spark, output)
    await_termination(hourly_attacks.start(Dataset(spark, folder).status_topic(), run))
    return hourly_attacks.read()


def attack_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices with at least five flagged logs in a ten-minute sliding window.

    A single flagged log is often a false positive, but a burst rarely is. Returns one row per
    device and window. Windows slide by five minutes of event time.
    """
    output, run = _prepare_stream_job(spark, "bursts")
    bursts = AttackBursts(spark, output)
    detector = NetworkDetector.load(spark, folder)
    await_termination(bursts.start(Dataset(spark, folder).log_topic(), detector, run))
    return bursts.read()


def attack_incidents_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each device's attack verdicts into incidents with a five-minute inactivity gap.

    This lets a responder handle one incident instead of hundreds of verdicts. Open incidents are
    included, and a late verdict can merge two incidents.
    """
    output, run = _prepare_stream_job(spark, "incidents")
    incidents = Incidents(spark, output)
    await_termination(incidents.start(Dataset(spark, folder).status_topic(), run))
    return incidents.read()


def unanswered_logs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Find logs with no matching verdict within ten minutes.

    This detects in real time when the scoring job stalls or drops messages. The join keys are the
    device and timestamp string; logs missing either key are excluded.
    """
    output, run = _prepare_stream_job(spark, "unanswered")
    dataset = Dataset(spark, folder)
    unmatched_logs = UnansweredLogs(spark, output)
    await_termination(
        unmatched_logs.start(dataset.archive_stream(), dataset.status_topic(), run)
    )
    return unmatched_logs.read().drop("deadline")


def scaler_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute scaler statistics on the training records and update them with the live logs.

    The result equals a single fit over both, but each micro-batch reads only its own messages.
    """
    output, run = _prepare_stream_job(spark, "scaler")
    dataset = Dataset(spark, folder)
    scaler = RefreshedScaler(spark, output)
    scaler.create(dataset.connections())
    await_termination(scaler.start(dataset.log_topic(), run))
    return scaler.read()


def heavy_attack_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find (device, service) pairs that account for at least 0.5% of flagged logs.

    These heavy hitters are the best candidates for blocking or rate limiting. Counts may be
    underestimated by up to 0.05% of all flagged logs.
    """
    output, run = _prepare_stream_job(spark, "targets")
    targets = HeavyTargets(spark, output)
    detector = LinearDetector.load(spark, folder)
    await_termination(targets.start(Dataset(spark, folder).log_topic(), detector, run))
    return targets.read()


def _prepare_stream_job(spark: SparkSession, purpose: str) -> tuple[str, StreamRun]:
    work_dir = create_scratch_folder(spark, purpose)
    return f"{work_dir}/output", StreamRun(f"{work_dir}/progress")
