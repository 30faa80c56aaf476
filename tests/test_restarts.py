"""Streaming jobs produce correct results across micro-batches, restarts and crashes.

The messages arrive in three batches and the job is restarted for each. The second run crashes
after writing its outputs but before committing its checkpoint, so that batch is processed twice.
"""

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.models.detectors import LinearDetector, NetworkDetector
from flowguard.operators.messages import decode_logs, decode_verdicts
from flowguard.sources.dataset import Dataset, read_archive_stream
from flowguard.sources.topics import FolderTopic
from flowguard.streaming.alerts import AttackBursts, StatusChanges, start_deduplication
from flowguard.streaming.board import DeviceStates, NewestStatus, StatusBoard
from flowguard.streaming.incidents import Incidents
from flowguard.streaming.landing import LogTable, LogValidator, VerdictTable
from flowguard.streaming.monitors import (
    ClassTotals,
    HeavyTargets,
    HourlyAttacks,
    RefreshedScaler,
    ScoringMetrics,
)
from flowguard.streaming.runs import StreamRun, await_termination
from flowguard.streaming.scoring import read_verdicts, start_scoring
from flowguard.streaming.unanswered import UnansweredLogs
from tests.rows import margin, collect_rows

NUM_BATCHES = 3


class CrashingRun(StreamRun):
    def start(self, df, write_batch, outputs, mode="append"):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("crash made up for the test")

        return super().start(df, write_then_crash, outputs, mode)


class JobSetup(NamedTuple):
    """Callbacks to publish an input batch, start the job and read its result."""

    deliver: Callable[[int], None]
    start: Callable[[StreamRun], object]
    read: Callable[[], DataFrame]


class RestartHarness:
    def __init__(self, spark, tables, folder):
        self.spark = spark
        self.folder = folder
        self.output = f"{folder}/output"
        self.dataset = Dataset(spark, tables)
        self.topic = FolderTopic(spark, f"{folder}/topic")
        self.topic.create()

    def waves(self, messages):
        end_offset = messages.agg(F.max("offset")).first()[0] + 1
        batch_col = F.floor(F.col("offset") * NUM_BATCHES / end_offset)
        return lambda batch_id: self.topic.publish(
            messages.filter(batch_col == batch_id), batch_id
        )

    def on_logs(self, job, *args):
        publish_batch = self.waves(self.dataset.log_messages())
        return JobSetup(
            publish_batch, lambda run: job.start(self.topic, *args, run), job.read
        )

    def on_verdicts(self, job):
        publish_batch = self.waves(self.dataset.status_messages())
        return JobSetup(publish_batch, lambda run: job.start(self.topic, run), job.read)

    def new(self, job_class, **kwargs):
        return job_class(self.spark, self.output, **kwargs)

    def network(self):
        return NetworkDetector.load(self.spark, self.dataset.folder)

    def run(self, setup):
        for batch_id in range(NUM_BATCHES):
            setup.deliver(batch_id)
            if batch_id == 1:
                with pytest.raises(StreamingQueryException, match="made up"):
                    await_termination(
                        setup.start(CrashingRun(f"{self.folder}/progress"))
                    )
            else:
                await_termination(setup.start(StreamRun(f"{self.folder}/progress")))
        return setup.read()


def reverse_batch_order(setup):
    return setup._replace(
        deliver=lambda batch_id: setup.deliver(NUM_BATCHES - 1 - batch_id)
    )


def scoring(rig):
    output = rig.new(FolderTopic)
    network = rig.network()
    return JobSetup(
        rig.waves(rig.dataset.log_messages()),
        lambda run: start_scoring(rig.topic, network, output, run, "earliest"),
        lambda: read_verdicts(output),
    )


def deduplication(rig):
    output = rig.new(FolderTopic)
    return JobSetup(
        rig.waves(rig.dataset.status_messages()),
        lambda run: start_deduplication(rig.topic, output, run),
        lambda: decode_verdicts(output.read()),
    )


def status_board(rig):
    board = rig.new(StatusBoard)
    setup = reverse_batch_order(rig.on_verdicts(board))
    return setup._replace(
        read=lambda: board.read().withColumnRenamed("offset", "status_offset")
    )


def device_states(rig):
    states = rig.new(DeviceStates)
    states.create(rig.dataset.device_states())
    return reverse_batch_order(rig.on_verdicts(states))


def scaler_refresh(rig):
    scaler = rig.new(RefreshedScaler)
    scaler.create(rig.dataset.connections())
    return rig.on_logs(scaler)


def unanswered(rig):
    """Set up `UnansweredLogs` with logs and verdicts ordered differently, so each lags at times."""
    job = rig.new(UnansweredLogs)
    archive_path = f"{rig.folder}/archive"
    publish_verdicts = rig.waves(rig.dataset.status_messages())

    def deliver(batch_id):
        in_batch = (F.pmod(F.hash("log_id"), F.lit(NUM_BATCHES)) == batch_id) | (
            F.col("log_id") < 100
        )
        rig.dataset.archive().filter(in_batch).write.parquet(
            f"{archive_path}/{batch_id}"
        )
        publish_verdicts(batch_id)

    return JobSetup(
        deliver,
        lambda run: job.start(
            read_archive_stream(rig.spark, archive_path), rig.topic, run
        ),
        job.read,
    )


JOBS = {
    "unanswered_logs_stream": unanswered,
    "status_change_alerts": lambda rig: rig.on_verdicts(rig.new(StatusChanges)),
    "hourly_attack_windows": lambda rig: rig.on_verdicts(rig.new(HourlyAttacks)),
    "attack_incidents_stream": lambda rig: reverse_batch_order(
        rig.on_verdicts(rig.new(Incidents))
    ),
    "score_log_stream": scoring,
    "parse_log_messages": lambda rig: rig.on_logs(rig.new(LogTable)),
    "quarantine_log_messages": lambda rig: rig.on_logs(rig.new(LogValidator)),
    "parse_status_messages": lambda rig: rig.on_verdicts(rig.new(VerdictTable)),
    "device_status_board": status_board,
    "upsert_device_states": device_states,
    "latest_status_by_event_time": lambda rig: reverse_batch_order(
        rig.on_verdicts(rig.new(NewestStatus))
    ),
    "dedupe_verdict_stream": deduplication,
    "class_counts_stream": lambda rig: rig.on_logs(rig.new(ClassTotals)),
    "scoring_metrics_stream": lambda rig: rig.on_logs(
        rig.new(ScoringMetrics), rig.network()
    ),
    "attack_burst_alerts": lambda rig: rig.on_logs(
        rig.new(AttackBursts), rig.network()
    ),
    "scaler_refresh_stream": scaler_refresh,
}


@pytest.fixture(scope="module")
def results(run_ahead, spark, odd_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("restarts")

    def run_job(name):
        rig = RestartHarness(spark, odd_tables, folder / name)
        return rig.run(JOBS[name](rig)).toArrow()

    return run_ahead("name", run_job)


def test_heavy_hitters_meet_error_bound_with_more_keys_than_counters(
    spark, odd_tables, tmp_path
):
    rig = RestartHarness(spark, odd_tables, tmp_path)
    linear = LinearDetector.load(spark, odd_tables)
    job = rig.new(HeavyTargets, counters=20)
    rig.run(rig.on_logs(job, linear))

    logs = collect_rows(decode_logs(rig.dataset.log_messages()))
    flagged = [
        (log["device_id"], log["service"])
        for log in logs
        if (margin(log, linear) or 0) > 0
    ]
    exact_counts = Counter(target for target in flagged if None not in target)
    reported = {
        (row["device_id"], row["service"]): row for row in collect_rows(job.read(0.05))
    }
    heavy_hitters = {
        target
        for target, count in exact_counts.items()
        if count >= 0.05 * exact_counts.total()
    }
    assert len(exact_counts) > 20 >= job.table.read_last().count()
    assert heavy_hitters and heavy_hitters <= reported.keys()
    for target, row in reported.items():
        assert row["total_attacks"] == exact_counts.total()
        assert 0 <= exact_counts[target] - row["attacks"] <= exact_counts.total() / 20
