"""Decoding and encoding. All payloads are made up for the tests, many deliberately corrupted."""

import math
from collections import Counter
from datetime import UTC, datetime

from pyspark.sql import functions as F

from flowguard.functions.records import device_name, status_of
from flowguard.functions.times import (
    format_card_timestamp,
    event_time,
    format_iso_timestamp,
)
from flowguard.operators.message_audit import schema_drift
from flowguard.operators.messages import decode_logs, decode_verdicts
from flowguard.plans.ingest import replay_log_archive
from flowguard.streaming.landing import validate_logs
from tests.rows import (
    make_log_json,
    make_messages_df,
    parse_log,
    read_table,
    record,
    collect_rows,
)


def decoded(spark, payloads, decode=decode_logs):
    return collect_rows(decode(make_messages_df(spark, list(payloads))), "offset")


def evaluate_expression(spark, values, data_type, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    result_df = df.select("place", expression(F.col("value")).alias("result"))
    return [row["result"] for row in collect_rows(result_df, "place")]


def test_payload_is_readable_only_if_it_starts_with_valid_json_object(spark):
    cases = {
        b'{"status": "x"}': True,
        b'{\n"status"\t: "\\u0078"} and more': True,
        b'{"status": "x"}{"status": "y"}': True,
        b'{"status": "y", "status": "x", "Status": "z", "rate": NaN}': True,
        b'{"status": "x", "device_id": "cut': False,
        b'{"status": "x",}': False,
        b"{'status': 'x'}": False,
        b'[{"status": "x"}]': False,
        b'{"status": "x", "device_id": "\xff"}': False,
        b"null": False,
        b"  ": False,
        b"": False,
        None: False,
    }
    rows = decoded(spark, cases, decode_verdicts)
    assert [row["readable"] for row in rows] == list(cases.values())
    assert [row["status"] for row in rows] == [
        "x" if ok else None for ok in cases.values()
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        ("hot", "-7", -7),
        ("hot", "7.0", None),
        ("hot", '"7"', None),
        ("hot", "2147483648", None),
        ("hot", "true", None),
        ("hot", '{"count": 9}', None),
        ("hot", "[1, [2]]", None),
        ("serror_rate", "1", 1.0),
        ("serror_rate", '"0.5"', None),
        ("serror_rate", '""', None),
        ("serror_rate", "NaN", math.nan),
        ("serror_rate", '"NaN"', math.nan),
        ("label", "5", "5"),
        ("label", "[1,true]", "[1,true]"),
        ("label", '" Normal "', " Normal "),
    ]
    template = '{"features": {"urgent": 1, "%s": %s, "count": 2}, "device_id": "d"}'
    rows = decoded(spark, [(template % case[:2]).encode() for case in cases])
    for (field, text, expected), row in zip(cases, rows):
        assert repr(row[field]) == repr(expected), text
        assert (row["urgent"], row["count"], row["device_id"]) == (1, 2, "d"), text


def test_features_must_be_an_object(spark):
    texts = ["[1, 2]", '[{"hot": 1}]', '"text"', '""', "3", "null"]
    rows = decoded(
        spark, [b'{"features": %s, "device_id": "d"}' % t.encode() for t in texts]
    )
    assert [(row["device_id"], row["hot"]) for row in rows] == [("d", None)] * len(
        texts
    )


def test_infinity_and_duplicate_keys_are_decoded_validated_and_reported(spark):
    # Each case: payload suffix, strict (hot, serror_rate), lenient (hot, serror_rate), and the
    # path reported as a type mismatch.
    cases = [
        ('"serror_rate":"Infinity"}', (1, None), (1, math.inf), "features.serror_rate"),
        ('"serror_rate":"-INF"}', (1, None), (1, -math.inf), "features.serror_rate"),
        (
            '"serror_rate":"\\u0049nfinity"}',
            (1, None),
            (1, math.inf),
            "features.serror_rate",
        ),
        ('"serror_rate":Infinity}', (None, None), (1, math.inf), None),
        ('"hot":"7"}', (None, 0), (1, 0), "features.hot"),
        ('"hot":null}', (None, 0), (None, 0), None),
        ('"hot":2},"features":3', (None, None), (2, 0), "features"),
        ('"hot":"7","hot":2}', (2, 0), (2, 0), None),
        ('"label":"Infinity \\" INF"}} Infinity', (1, 0), (1, 0), None),
        ('"label":"I","serror_rate":1e999}', (1, math.inf), (1, math.inf), None),
    ]
    prefix = make_log_json(record(hot=1))[:-2]
    messages = make_messages_df(
        spark, [prefix + f",{case[0]}}}".encode() for case in cases]
    )
    for lenient in (False, True):
        rows = collect_rows(decode_logs(messages, lenient=lenient), "offset")
        assert [(r["hot"], r["serror_rate"]) for r in rows] == [
            case[1 + lenient] for case in cases
        ]
    reasons = [row["reason"] for row in collect_rows(validate_logs(messages), "offset")]
    assert reasons == [
        *["incomplete"] * 3,
        "unreadable",
        *["incomplete"] * 3,
        None,
        None,
        "incomplete",
    ]
    drift = {
        row["path"]: row["messages"] for row in collect_rows(schema_drift(messages))
    }
    assert drift == Counter(case[3] for case in cases if case[3])


def test_schema_drift_is_detected_in_otherwise_valid_messages(spark):
    payloads = [
        make_log_json(record()),
        make_log_json(record(service="a,b")),
        make_log_json(record(extra=None)),
        make_log_json(record(hot=None)),
        make_log_json(record(hot=1.0)),
    ]
    rows = collect_rows(schema_drift(make_messages_df(spark, payloads)), "first_offset")
    assert [(row["path"], row["problem"], row["first_offset"]) for row in rows] == [
        ("features.extra", "unknown", 2),
        ("features.hot", "wrong_type", 4),
    ]


def test_event_time_requires_valid_timestamp_with_seconds_and_time_zone(spark):
    valid = [
        "2025-03-09T13:05:07Z",
        "2025-03-09T20:05:07.25+07:00",
        "2024-02-29T00:00:00.000001-03:30",
        "1969-12-31T23:59:59.5Z",
        "2025-03-09T13:05:07+23:59",
        "2025-03-09T13:05:07-00:30",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T13:05:60Z",
        "2025-03-09T13:05:07",
        "2025-03-09T13:05Z",
        "2025-03-09 13:05:07Z",
        "2025-03-09T13:05:07.1234567Z",
        "2025-03-09T13:05:07+0700",
        "2025-03-09T13:05:07+24:00",
        "2025-03-09T13:05:07+07:60",
        "2025-03-09T13:05:07Z\n",
        None,
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate_expression(spark, valid + invalid, "string", event_time) == expected


def test_timestamps_are_formatted_in_utc(spark):
    texts = [
        "2025-03-09T20:05:07.25+07:00",
        "2025-12-01T00:00:00Z",
        "1969-12-31T12:00:09.9Z",
        "x",
    ]
    assert evaluate_expression(
        spark, texts, "string", lambda col: format_iso_timestamp(event_time(col))
    ) == [
        "2025-03-09T13:05:07.250000+00:00",
        "2025-12-01T00:00:00+00:00",
        "1969-12-31T12:00:09.900000+00:00",
        None,
    ]
    assert evaluate_expression(
        spark, texts, "string", lambda col: format_card_timestamp(event_time(col))
    ) == [
        "3/9/2025, 1:05:07 PM",
        "12/1/2025, 12:00:00 AM",
        "12/31/1969, 12:00:09 PM",
        "Invalid Date",
    ]


def test_device_names_are_zero_padded_without_truncation(spark):
    names = evaluate_expression(spark, [1, 999, 1000], "int", device_name)
    assert names == ["device_001", "device_999", "device_1000"]


def test_only_a_prediction_of_one_is_an_attack(spark):
    statuses = evaluate_expression(
        spark, [1.0, 0.0, 2.0, math.nan, None], "double", status_of
    )
    assert statuses == ["ATTACK", *["NORMAL"] * 4]


def test_replayed_messages_match_archive(spark, odd_tables):
    def normalize_to_utc(text):
        is_timestamp = text and "T" in text and "02-30" not in text
        return (
            datetime.fromisoformat(text).astimezone(UTC).isoformat()
            if is_timestamp
            else text
        )

    archived = Counter(
        repr(
            [
                log["log_id"],
                normalize_to_utc(log["timestamp"]),
                log["device_id"],
                log["features"],
            ]
        )
        for log in read_table(odd_tables, "device_logs").to_pylist()
    )
    replayed = Counter()
    for row in collect_rows(replay_log_archive(spark, odd_tables)):
        document = parse_log(row["payload"])
        assert list(document) == ["timestamp", "device_id", "features"]
        assert all(row[name] == document[name] for name in ("timestamp", "device_id"))
        replayed[repr([row["log_id"], *document.values()])] += 1
    assert replayed == archived
