"""Fleet reports on attacks, status history, verdict delivery and clock skew."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import attacks, board_history, delivery, episodes
from flowguard.operators.evidence import export_evidence
from flowguard.operators.messages import decode_detections
from flowguard.sources.dataset import Dataset
from flowguard.sources.storage import create_scratch_folder, write_table


def device_attack_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each device's attack rate, latest attack and most frequent attack type.

    Returns one row per device over all its verdicts, as a drill-down for its card. Timestamps are
    in event time.
    """
    return attacks.summarise_devices(_read_detections(spark, folder))


def top_attacked_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most attacked devices per day, with each one's rank on the previous day.

    `previous_place` comes from the full ranking, which distinguishes newly attacked devices from
    persistent targets.
    """
    return attacks.rank_most_attacked_devices(_read_detections(spark, folder))


def attack_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours in which detections of an attack type spiked above the trailing 24-hour baseline.

    These fleet-wide surges are not visible on any single card. An hour qualifies with at least
    ten attacks and more than three times the hourly mean of the preceding 24 hours.
    """
    return attacks.detect_attack_surges(_read_detections(spark, folder))


def attack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between attack types on the same device within an hour.

    Returns one row per pair of distinct attack labels, ignoring false positives in between. Shows
    responders what to expect next, such as a flood after a scan.
    """
    return attacks.count_attack_transitions(_read_detections(spark, folder))


def export_incident_evidence(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each incident's device logs, from ten minutes before it to ten minutes after.

    Returns one row of summary statistics per incident. The logs are written alongside this
    summary for investigation.
    """
    incidents = episodes.find_incidents(_read_detections(spark, folder))
    output = output or create_scratch_folder(spark, "evidence")
    return export_evidence(incidents, Dataset(spark, folder).logs(), output)


def time_to_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ground-truth attack on a device with its time to detection, if detected.

    Returns one row per episode of attack-labelled logs at most five minutes apart. The delay is
    measured between the arrival times of the first log and the verdict, so device clock skew does
    not affect it.
    """
    return episodes.time_to_detect(
        Dataset(spark, folder).logs(), _read_detections(spark, folder)
    )


def approx_attacked_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct devices hit by each attack type, per day and over the trailing week.

    Distinguishes widespread attacks from persistent ones on a few devices. Attack counts are
    exact.
    """
    return attacks.estimate_attack_reach(_read_detections(spark, folder))


def device_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each device's status history as an SCD Type 2 table.

    Use `valid_from` and `valid_to` for point-in-time lookups. Periods are in event time, and the
    latest one is open-ended.
    """
    periods = board_history.status_periods(Dataset(spark, folder).status_messages())
    return write_table(periods, f"{create_scratch_folder(spark, 'history')}/periods")


def fleet_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of known and attacked devices on the board.

    Replays verdicts on top of the saved states to reconstruct the board at the end of each hour
    that has verdicts.
    """
    dataset = Dataset(spark, folder)
    return board_history.fleet_timeline(
        dataset.status_messages(), dataset.device_states()
    )


def daily_time_under_attack(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long the board showed each device as attacked, per day.

    A status lasts from its arrival until the next one arrives, and intervals are split at
    midnight. Unlike a verdict count, this is not biased towards high-volume devices.
    """
    return board_history.time_under_attack(Dataset(spark, folder).status_messages())


def outdated_card_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving verdicts that overwrote a newer one on the board.

    These show the impact of last-write-wins updates. `hides_attack` marks verdicts that cleared an
    attack status from the card.
    """
    return board_history.find_stale_updates(Dataset(spark, folder).status_messages())


def silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Find devices on the board that have had no verdict for more than three days.

    Their cards are stale because the device was decommissioned or disconnected. Inactivity is
    measured up to the last message in the stream.
    """
    dataset = Dataset(spark, folder)
    return board_history.silent_devices(
        dataset.status_messages(), dataset.device_states()
    )


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile verdicts with archived logs to find missing, duplicate and orphaned verdicts.

    Returns one row per device and timestamp where the log and verdict counts differ, showing what
    to backfill and what to deduplicate.
    """
    return delivery.audit_deliveries(
        Dataset(spark, folder).logs(), _read_detections(spark, folder)
    )


def conflicting_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find logs with conflicting published verdicts.

    Returns one row per device and timestamp. `finding` is 'contradiction' if that key identifies
    a single log, in which case the board status depends solely on arrival order. It is 'ambiguous'
    if distinct logs share the key, and 'orphan' if no archived log matches.
    """
    return delivery.find_conflicting_verdicts(
        Dataset(spark, folder).logs(), _read_detections(spark, folder)
    )


def verdict_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals of at least 30 minutes in which logs arrived but no verdicts did.

    The board could not show new attacks during these outages. Each row includes the first and
    last log that arrived in the interval.
    """
    return delivery.find_verdict_outages(
        Dataset(spark, folder).logs(), _read_detections(spark, folder)
    )


def detection_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median, tail and maximum log-to-verdict latency per hour.

    Percentiles are exact and grouped by arrival hour. Devices with clock skew are not filtered
    out and show up in the tail.
    """
    return delivery.hourly_delays(_read_detections(spark, folder))


def device_clock_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lag between event time and arrival time for each device's logs.

    A large median lag indicates clock skew, while a large maximum alone indicates a delayed
    upload. Both distort all event-time reports.
    """
    return delivery.clock_report(Dataset(spark, folder).logs())


def _read_detections(spark: SparkSession, folder: str) -> DataFrame:
    return decode_detections(Dataset(spark, folder).status_messages())
