"""Test report boundary conditions on small synthetic inputs with hand-computed results."""

from datetime import date

import pytest

from flowguard.operators import attacks, board_history, delivery, episodes, evaluation
from flowguard.operators.evidence import export_evidence, read_incident_evidence
from flowguard.operators.messages import decode_detections
from tests.rows import (
    at,
    make_linear_detector,
    make_logs_df,
    collect_rows,
    make_timed_messages_df,
    make_verdict_json,
)

MINUTE, HOUR = 60_000_000, 3_600_000_000


def make_iso_timestamp(**offset):
    return at(**offset).isoformat()


def verdicts(spark, *rows):
    """Build a DataFrame of verdict messages from `(arrived_at, *payload_fields)` tuples."""
    return make_timed_messages_df(
        spark,
        [(arrived_at, make_verdict_json(*fields)) for arrived_at, *fields in rows],
    )


def values(df, *order_by):
    return [tuple(row.values()) for row in collect_rows(df, *order_by)]


def test_attack_transitions_ignore_false_positives(spark):
    labels = {
        0: "scan",
        1: "normal",
        2: "N/A",
        3: None,
        10: "flood",
        70: "worm",
        131: "scan",
    }
    messages = verdicts(
        spark,
        *(
            (at(), "a", make_iso_timestamp(minutes=m), "ATTACK", labels[m])
            for m in labels
        ),
    )
    assert values(
        attacks.count_attack_transitions(decode_detections(messages)), "first_label"
    ) == [
        ("flood", "worm", 1, 1, HOUR),
        ("scan", "flood", 1, 1, 10 * MINUTE),
    ]


@pytest.mark.parametrize("year", [1970, 2025, 2036])
def test_time_to_detect_is_unaffected_by_device_clock_skew(spark, year):
    first, second, later = (
        f"{year}-03-03T00:{minute}:00Z" for minute in ("00", "05", "11")
    )
    logs = make_logs_df(
        spark,
        (at(seconds=10), "a", first, {"label": "smurf"}),
        (at(seconds=20), "a", second, {"label": "smurf"}),
        (at(seconds=30), "a", later, {"label": "smurf"}),
        (at(seconds=30), "b", first, {}),
    )
    messages = verdicts(
        spark,
        (at(seconds=9), "a", first),
        (at(seconds=11), "a", first, "NORMAL"),
        (at(seconds=23), "a", second),
        (at(seconds=29), "a", later),
    )
    rows = collect_rows(
        episodes.time_to_detect(logs, decode_detections(messages)), "started_at"
    )
    assert [
        (row["first_log_at"], row["detected_at"], row["delay_micros"]) for row in rows
    ] == [
        (at(seconds=10), at(seconds=23), 13_000_000),
        (at(seconds=30), None, None),
    ]


def test_sessionization_spans_days_and_merges_nested_intervals(spark):
    day = 24 * 60
    intervals = [
        (10, 12),
        (day - 3, day - 1),
        (day + 4, 3 * day + 30),
        (2 * day + 7, 2 * day + 8),
    ]
    intervals += [
        (3 * day + 1, 3 * day + 2),
        (3 * day + 35, 3 * day + 40),
        (3 * day + 46, 3 * day + 46),
    ]
    intervals_df = spark.createDataFrame(
        [
            ("a", n, at(minutes=start), at(minutes=end))
            for n, (start, end) in enumerate(intervals)
        ],
        "device_id string, n int, started_at timestamp, ended_at timestamp",
    )
    expected = [intervals[0], *[(day - 3, 3 * day + 40)] * 5, intervals[-1]]
    assert [
        row[2:] for row in values(episodes.sessionize_intervals(intervals_df, 5), "n")
    ] == [(at(minutes=start), at(minutes=end)) for start, end in expected]


def test_contradictions_and_verdict_changes_require_a_unique_matching_log(spark):
    now = make_iso_timestamp()
    logs = make_logs_df(
        spark,
        (at(), "sent twice", now, {"hot": 5}),
        (at(), "sent twice", now, {"hot": 5}),
        (at(), "two logs", now, {"hot": None, "urgent": 1}),
        (at(), "two logs", now, {"hot": 1, "urgent": None}),
    )
    devices = ("no log", "sent twice", "two logs")
    statuses = ("ATTACK", "NORMAL")
    detections = decode_detections(
        verdicts(spark, *((at(), d, now, s) for d in devices for s in statuses))
    )
    assert [
        row[2:]
        for row in values(
            delivery.find_conflicting_verdicts(logs, detections), "device_id"
        )
    ] == [
        (2, 1, "NORMAL", 0, "orphan"),
        (2, 1, "NORMAL", 1, "contradiction"),
        (2, 1, "NORMAL", 2, "ambiguous"),
    ]
    changes = delivery.count_verdict_changes(
        logs, detections, make_linear_detector(hot=1.0)
    )
    assert values(changes) == [("normal", 1, 0, 1, 0, 1.0)]


def test_outage_requires_30_minutes_and_ends_on_any_verdict(spark):
    logs = make_logs_df(
        spark, *((at(minutes=m), "a", None, {}) for m in (0, 1, 20, 31, 32, 33, 62, 63))
    )
    messages = verdicts(
        spark, *((at(minutes=m, seconds=59), "b", None) for m in (0, 32, 63))
    )
    outages = delivery.find_verdict_outages(logs, decode_detections(messages))
    assert values(outages) == [(at(minutes=1), at(minutes=31), 3)]


def test_timeline_snapshots_board_at_end_of_each_hour_with_verdicts(spark):
    initial_states = spark.createDataFrame(
        [("a", "ATTACK"), ("retired", "ATTACK")], ["device_id", "status"]
    )
    messages = verdicts(
        spark,
        (at(hours=3), "a", None, "ATTACK"),
        (at(hours=1, microseconds=-1), "a", None, "NORMAL"),
        (at(hours=1), "b", None, "ATTACK"),
        (at(hours=1), "c", None, "attack"),
        (at(hours=2), None, None, "ATTACK"),
    )
    assert values(
        board_history.fleet_timeline(messages, initial_states), "hour_start"
    ) == [
        (at(hours=0), 2, 1, 1),
        (at(hours=1), 4, 2, 2),
        (at(hours=3), 4, 2, 1),
    ]


def test_time_under_attack_splits_at_midnight_and_ends_at_last_message(spark):
    messages = verdicts(
        spark,
        (at(hours=23), "a", None, "ATTACK"),
        (at(days=2), "a", None, "NORMAL"),
        (at(days=2), "b", None, "ATTACK"),
        (at(days=2), "c", None, "ATTACK"),
        (at(days=2), "c", None, "NORMAL"),
        (at(days=2, minutes=1), None, None, None),
    )
    assert values(
        board_history.time_under_attack(messages), "device_id", "board_day"
    ) == [
        ("a", date(2025, 3, 3), HOUR),
        ("a", date(2025, 3, 4), 24 * HOUR),
        ("b", date(2025, 3, 5), MINUTE),
    ]


def test_delay_percentiles_are_not_interpolated(spark):
    rows = [
        (at(), "a", make_iso_timestamp(microseconds=-delay)) for delay in range(-1, 19)
    ]
    messages = verdicts(spark, *rows, (at(), "a", "junk"), (at(hours=1), "a", None))
    assert values(
        delivery.hourly_delays(decode_detections(messages)), "hour_start"
    ) == [
        (at(), 21, 1, 8, 17, 18, 18),
        (at(hours=1), 1, 1, None, None, None, None),
    ]


def test_thresholds_cap_false_positive_rate_at_one_percent(spark):
    rows = [{"hot": n} for n in range(100)] + [
        {"hot": n, "label": "smurf"} for n in (98, 99)
    ]
    rows += [{"hot": n, "protocol_type": None} for n in range(99)]
    rows += [
        {"hot": 1, "protocol_type": "udp", "label": "smurf"},
        {"hot": 500, "label": None},
    ]
    logs = make_logs_df(spark, *((at(), "a", None, row) for row in rows))
    thresholds = evaluation.protocol_thresholds(logs, make_linear_detector(hot=1.0))
    assert values(thresholds, "protocol_type") == [
        ("tcp", 100, 2, 98.0, 1, 1, 0.5),
        (None, 99, 0, 98.0, 0, 0, None),
    ]


def test_evidence_windows_extend_exactly_ten_minutes_and_can_overlap(spark, tmp_path):
    services = {-601: "early", -600: "b", 0: "a", 60: None, 660: "c", 661: "c"}
    rows = [
        (
            at(),
            "a",
            make_iso_timestamp(seconds=s),
            {"service": services[s], "src_bytes": s},
        )
        for s in services
    ]
    attack_events = [("a", 0), ("a", 60), ("a", 700), ("quiet", 0)]
    messages = verdicts(
        spark,
        *((at(), device, make_iso_timestamp(seconds=s)) for device, s in attack_events),
    )
    logs = make_logs_df(spark, *rows)
    incidents = episodes.find_incidents(decode_detections(messages))
    summary_df = export_evidence(incidents, logs.union(logs), str(tmp_path))
    assert values(summary_df, "device_id", "started_at") == [
        ("a", at(), at(seconds=60), 1, 2, 1, 3, "a", 720, 0),
        ("a", at(seconds=700), at(seconds=700), 2, 0, 0, 1, "c", 1321, 0),
        ("quiet", at(), at(), 0, 0, 0, 0, None, 0, 0),
    ]
    evidence_df = read_incident_evidence(spark, str(tmp_path), "a", at(seconds=700))
    assert [row["log_id"] for row in collect_rows(evidence_df, "log_id")] == [4, 5]
