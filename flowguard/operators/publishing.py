"""Publish labelled records as log messages from a simulated fleet of devices."""

import logging
import math
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flowguard.functions.draws import UniformSampler
from flowguard.functions.records import device_name, is_attack, record_class
from flowguard.functions.times import format_iso_timestamp
from flowguard.operators.augment import augment
from flowguard.operators.messages import encode_log_payload
from flowguard.operators.sampling import sample_balanced, sample_sequence
from flowguard.schema import FIELDS
from flowguard.sources.record_files import load_records
from flowguard.sources.storage import create_scratch_folder
from flowguard.sources.topics import Topic
from flowguard.tasks import shuffle_partition_count

log = logging.getLogger(__name__)

# Lineage columns that a folder topic can store with each payload to identify its source record.
TRACE_COLUMNS = "line_id bigint, device_id string, synthetic boolean"
SEQUENCE_COLUMNS = (
    "record_id bigint, record_class string, device_id string, synthetic boolean"
)


@dataclass(frozen=True)
class PublishSettings:
    """Publisher settings. `messages` is the approximate number to send (default: the record count)."""

    devices: int = 10
    synthetic_share: float = 0.5
    messages: int | None = None
    seed: int = 0

    def __post_init__(self):
        if self.devices < 1:
            raise ValueError(f"at least one device is needed, got {self.devices}")


def publish_records(
    lines: DataFrame, topic: Topic, settings: PublishSettings = PublishSettings()
) -> dict[str, int]:
    """Publish logs generated from the accepted record files and return message counts per class.

    Messages are sent in random order, regardless of file order. Their timestamps increase evenly
    from the start of this call to the time sending begins.
    """
    start_micros = _now_micros()
    num_partitions = shuffle_partition_count(lines.sparkSession)
    loaded = load_records(lines, create_scratch_folder(lines.sparkSession, "records"))
    keys = ["line_id", "copy_no"]
    samples = sample_balanced(
        loaded.records, "line_id", settings.messages, settings.seed
    )
    sampler = UniformSampler(settings.seed, keys)
    shuffled_logs = (
        _samples_to_logs(samples, keys, loaded.records, settings)
        .repartitionById(
            num_partitions, sampler.integer("task", 0, num_partitions).cast("int")
        )
        .sortWithinPartitions(sampler.uniform("turn"))
    )
    rows_per_partition = (settings.messages or loaded.records_loaded) / num_partitions
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    progress = F.least(
        index_in_partition
        / (rows_per_partition + 6 * math.sqrt(rows_per_partition) + 6),
        F.lit(1),
    )
    offset_micros = (
        (F.spark_partition_id() + progress)
        / num_partitions
        * (_now_micros() - start_micros)
    )
    return _publish_logs(
        shuffled_logs, start_micros + offset_micros.cast("long"), topic, "line_id"
    )


def publish_sequence(
    records: DataFrame,
    topic: Topic,
    settings: PublishSettings = PublishSettings(),
    delay_seconds: float = 0.5,
) -> dict[str, int]:
    """Publish exactly the requested number of logs, with timestamps `delay_seconds` apart.

    `records` must have a unique `record_id`. The delay is simulated without sleeping: timestamps
    extend into the future from the start of this call. Returns message counts per class.
    """
    start_micros = _now_micros()
    num_partitions = shuffle_partition_count(records.sparkSession)
    num_messages = settings.messages or records.count()
    samples = sample_sequence(records, "record_id", num_messages, settings.seed)
    ordered_logs = (
        _samples_to_logs(samples, ["draw_no"], records, settings)
        .repartitionById(
            num_partitions,
            F.expr(f"int(draw_no * {num_partitions} div {num_messages})"),
        )
        .sortWithinPartitions("draw_no")
    )
    sent_at_micros = start_micros + F.col("draw_no") * round(delay_seconds * 1e6)
    return _publish_logs(
        ordered_logs,
        sent_at_micros,
        topic,
        "record_id",
        record_class().alias("record_class"),
    )


def _samples_to_logs(
    samples: DataFrame, keys: list[str], records: DataFrame, settings: PublishSettings
) -> DataFrame:
    """Augment a fraction of the samples and assign a `device_id` to every row."""
    logs = augment(samples, keys, settings.synthetic_share, settings.seed, records)
    device_no = UniformSampler(settings.seed, keys).integer(
        "device", 1, settings.devices + 1
    )
    return logs.withColumn("device_id", device_name(device_no))


def _publish_logs(
    logs: DataFrame, sent_at_micros: Column, topic: Topic, *lineage_cols: Column | str
) -> dict[str, int]:
    observation = Observation()
    logs = logs.withColumn("sent_at", F.timestamp_micros(sent_at_micros)).observe(
        observation,
        F.count_if(~is_attack()).alias("normal"),
        F.count_if(is_attack()).alias("attack"),
    )
    payload = encode_log_payload(
        format_iso_timestamp(F.col("sent_at")), F.col("device_id"), F.struct(*FIELDS)
    )
    topic.send(
        logs.select(*lineage_cols, "device_id", "synthetic", payload.alias("payload"))
    )
    log.info("sent %(normal)d normal and %(attack)d attack messages", observation.get)
    return observation.get


def _now_micros() -> int:
    return time.time_ns() // 1000
