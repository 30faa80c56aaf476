"""Streaming job that scores each log message and publishes its verdict."""

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.models.base import Model
from flowguard.models.registry import ModelRegistry
from flowguard.operators.messages import (
    decode_logs,
    decode_verdicts,
    encode_verdict_payload,
)
from flowguard.operators.scoring import score_records
from flowguard.sources.storage import cached
from flowguard.sources.topics import FolderTopic, StartPosition, Topic
from flowguard.streaming.runs import StreamRun
from flowguard.streaming.trace import VerdictTrace

log = logging.getLogger(__name__)

# Extra columns that a FolderTopic can store with each verdict.
VERDICT_COLUMNS = "model string, margin double, prediction int"


def start_scoring(
    source: Topic,
    model: Model | ModelRegistry,
    output: Topic,
    run: StreamRun,
    start: StartPosition = "latest",
    trace: VerdictTrace | None = None,
) -> StreamingQuery:
    """Score the log messages from `source` and publish the verdicts to `output`.

    The query is stateless and needs no shuffle. Given a registry, it scores each batch with the
    currently deployed version. The model is loaded and validated before any message is read, so an
    invalid model fails at startup. If `trace` is given, every verdict is also written to it.
    """
    get_model = model.deployed if isinstance(model, ModelRegistry) else lambda: model
    initial_model = get_model()
    messages = run.follow(source, start)
    score_log_messages(messages, initial_model)

    def score_and_publish(batch: DataFrame, batch_id: int) -> None:
        try:
            verdicts = score_log_messages(batch, get_model())
            with cached(verdicts) if trace else nullcontext():
                output.publish(verdicts, batch_id)
                if trace:
                    trace.add_messages(verdicts, batch_id)
        except Exception:
            log.error(
                "batch %d failed; it will run again when the job is restarted", batch_id
            )
            raise

    output.create()
    return run.start(
        messages, score_and_publish, [output, trace.table] if trace else [output]
    )


def score_log_messages(log_messages: DataFrame, model: Model) -> DataFrame:
    """Decode and score log messages, returning one verdict message for each."""
    return as_verdict_messages(score_records(decode_logs(log_messages), model), model)


def as_verdict_messages(scored: DataFrame, model: Model) -> DataFrame:
    """Encode scored logs as verdict messages keyed by device, preserving `offset` and `arrival`."""
    return scored.select(
        "offset",
        "arrival",
        F.col("device_id").alias("key"),
        encode_verdict_payload().alias("payload"),
        F.lit(model.name).alias("model"),
        "margin",
        "prediction",
    )


def read_verdicts(topic: FolderTopic) -> DataFrame:
    """Read and decode the published verdicts, each with its source log's `log_offset`."""
    return decode_verdicts(topic.read()).withColumnRenamed("offset", "log_offset")
