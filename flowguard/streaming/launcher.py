"""Run the end-to-end pipeline: the log publisher, the scoring job and the status board."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.models.base import Model
from flowguard.models.registry import ModelRegistry
from flowguard.operators.publishing import PublishSettings, publish_records
from flowguard.sources.topics import FolderTopic, Topic
from flowguard.streaming.alerts import StatusChanges
from flowguard.streaming.board import StatusBoard
from flowguard.streaming.runs import StreamRun, catch_up, await_termination, running
from flowguard.streaming.scoring import start_scoring

POLL_INTERVAL = "100 milliseconds"


def launch(
    lines: DataFrame,
    model: Model | ModelRegistry,
    logs: Topic,
    verdicts: Topic,
    board: StatusBoard,
    checkpoint_dir: str,
    settings: PublishSettings = PublishSettings(),
) -> dict[str, int]:
    """Start both queries, publish logs from record files, and stop once the board has caught up.

    The three jobs share only the two topics. Returns the number of messages sent per class.
    """
    run = StreamRun(checkpoint_dir, POLL_INTERVAL)
    logs.create()
    with (
        running(
            start_scoring(logs, model, verdicts, run.part("scoring"), "earliest")
        ) as scoring_query,
        running(board.start(verdicts, run.part("board"))) as board_query,
    ):
        sent_counts = publish_records(lines, logs, settings)
        catch_up(scoring_query)
        catch_up(board_query)
    return sent_counts


class FleetMonitor:
    """Runs the scoring, status board and alert jobs, with all their tables under one directory.

    The board and alert jobs consume only the published verdicts. They order them by log arrival,
    regardless of which partition is read first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.verdicts = FolderTopic(spark, f"{path}/verdicts")
        self.board = StatusBoard(spark, f"{path}/board")
        self.alerts = StatusChanges(spark, f"{path}/alerts", unnamed_device=True)
        self._run = StreamRun(f"{path}/progress")

    def catch_up(self, logs: Topic, model: Model | ModelRegistry) -> None:
        """Run all three jobs from their checkpoints to the latest offset of every partition."""
        await_termination(
            start_scoring(
                logs, model, self.verdicts, self._run.part("scoring"), "earliest"
            )
        )
        with running(
            self.board.start(self.verdicts, self._run.part("board"))
        ) as board_query:
            await_termination(
                self.alerts.start(self.verdicts, self._run.part("alerts"))
            )
            await_termination(board_query)

    def read(self) -> DataFrame:
        """Return each device's status card with its log partition, log offset and alert count."""
        alert_counts = (
            self.alerts.read().groupBy("device_id").count().toDF("alerted", "alerts")
        )
        cards = self.board.read().join(
            alert_counts, F.col("device_id").eqNullSafe(F.col("alerted")), "left"
        )
        return cards.select(
            "device_id",
            "card_no",
            F.col("arrival.partition").alias("partition_no"),
            F.col("arrival.offset").alias("partition_offset"),
            "status",
            "timestamp",
            "original_label",
            F.zeroifnull("alerts").alias("alerts"),
        )
