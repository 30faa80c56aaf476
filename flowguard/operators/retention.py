"""Log archive with a retention policy that rolls up older logs into daily aggregates."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.times import utc_day
from flowguard.operators.archive import deduplicate_logs
from flowguard.sources.dataset import ARCHIVE_DDL, flatten_logs
from flowguard.sources.result_tables import DailyTable

log = logging.getLogger(__name__)

_SUMMARY_KEY = ("arrival_day", "device_id", "label")
_BYTE_COLUMNS = ("src_bytes", "dst_bytes")


class RetainedArchive:
    """An archive of `logs` and `summary` tables, both partitioned by arrival day.

    Expired days are dropped from the logs table atomically. As with all superseded batches,
    deleting their files is left to the storage layer's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.logs = DailyTable(
            spark, f"{path}/logs", f"{ARCHIVE_DDL}, arrival_day date"
        )
        self.summary = DailyTable(
            spark,
            f"{path}/summary",
            "arrival_day date, device_id string, label string, logs bigint, src_bytes bigint, "
            "dst_bytes bigint",
        )

    def create(self, archive: DataFrame) -> None:
        """Initialise the logs table from `archive` if it does not already exist."""
        dated_logs = archive.withColumn("arrival_day", utc_day("arrived_at"))
        self.logs.create(dated_logs.hint("rebalance", "arrival_day"))

    def expire(self, retention_days: int = 7) -> dict[date, int]:
        """Roll up and drop all but the last `retention_days`; return log counts per expired day.

        Each day's summary is written before its logs are dropped and overwrites any earlier one,
        so an interrupted run is safe to retry.
        """
        if retention_days < 1:
            raise ValueError(f"at least one day must be retained, got {retention_days}")
        days = [
            day
            for (day,) in self.logs.read().select("arrival_day").distinct().collect()
        ]
        expired = sorted(
            day for day in days if day <= max(days) - timedelta(days=retention_days)
        )
        if not expired:
            return {}
        batch_id = self.summary.next_batch()
        is_expired = F.col("arrival_day") <= expired[-1]
        self.summary.append(
            _summarise_archive(self.logs.read().filter(is_expired)), batch_id
        )
        self.logs.drop_days(expired)
        log_counts = dict(
            self.summary.read_batch(batch_id)
            .groupBy("arrival_day")
            .sum("logs")
            .collect()
        )
        log.info(
            "expired %d logs of %s",
            sum(log_counts.values()),
            ", ".join(map(str, expired)),
        )
        return log_counts

    def read(self) -> DataFrame:
        """Return totals per day, device and label, with `tier` set to 'summary' or 'detail'."""
        summary = self.summary.read()
        # An interrupted run can leave a day in both tables, so avoid counting it twice.
        summary_days = [
            day for (day,) in summary.select("arrival_day").distinct().collect()
        ]
        detail = _summarise_archive(
            self.logs.read().filter(~F.col("arrival_day").isin(summary_days))
        )
        detail = detail.withColumn("tier", F.lit("detail"))
        combined = summary.withColumn("tier", F.lit("summary")).unionByName(detail)
        return combined.select(*_SUMMARY_KEY, "tier", "logs", *_BYTE_COLUMNS)


def _summarise_archive(archive: DataFrame) -> DataFrame:
    byte_sums = (
        F.sum(F.greatest(name, F.lit(0))).alias(name) for name in _BYTE_COLUMNS
    )
    logs = deduplicate_logs(flatten_logs(archive), *_SUMMARY_KEY, *_BYTE_COLUMNS)
    return logs.groupBy(*_SUMMARY_KEY).agg(F.count("*").alias("logs"), *byte_sums)
