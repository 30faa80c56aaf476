"""Small synthetic input tables with deliberately corrupted data.

The data is skewed: one device sends a third of the logs, one duplicated log makes up a third of
the archive, and one duplicated verdict a third of its stream. Timestamps are coarse-grained so
that ties and exact boundary values are common.
"""

import random
from datetime import timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from flowguard.schema import NUMERIC
from tests.rows import (
    TIMESTAMP_TYPE,
    RECORD_COLUMNS,
    at,
    csv_line,
    make_log_json,
    random_detectors,
    random_record,
    make_records_table,
    make_verdict_json,
)

DEVICES = [
    *["device_001"] * 4,
    "device_002",
    "DEVICE_002",
    "device_002 ",
    "máy",
    "𝒳",
    "",
    None,
]
EDGE_CASE_VALUES = [
    {"duration": None},
    {"src_bytes": 2**31 - 1},
    {"dst_bytes": -1},
    {"land": 2},
    {"logged_in": None},
    {"serror_rate": float("nan")},
    {"same_srv_rate": 1.5},
    {"protocol_type": None},
    {"protocol_type": "TCP"},
    {"service": 'say "\\" ' * 50},
    {"flag": "SF "},
    {"label": None},
    {"label": "Normal"},
    {"label": "N/A"},
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T10:00:00Z",
    "2025-03-03 10:00:00Z",
    "1969-12-31T23:59:59.5Z",
    "2036-01-01T12:00:00Z",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"[]",
    b"null",
    b"ping",
    b'{"device_id": "cut',
    b'{"status": "\xff"}',
]


def write_edge_case_tables(output_dir, only_models=False):
    rng = random.Random(7)
    logs = _make_logs(rng, 600)
    tables = {
        "connection_lines": _make_lines_table(rng),
        "connections": make_records_table(
            [_make_edge_case_record(rng) for _ in range(300)]
        ),
        "device_logs": _make_archive_table(logs),
        "log_messages": _make_log_messages(rng, logs),
        "status_messages": _make_status_messages(rng, logs),
        "device_states": _make_device_states_table(),
    }
    for name, table in tables.items():
        pq.write_table(
            table[:0] if only_models else table, output_dir / f"{name}.parquet"
        )
    for name, table in _make_model_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_edge_case_record(rng):
    return random_record(rng) | (
        rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.3 else {}
    )


def _make_logs(rng, count):
    logs = []
    for _ in range(count):
        day = rng.choice([0, 0, 1, 5])
        event_time = at(days=day, hours=23, minutes=rng.randrange(0, 150, 5))
        tz = timezone(timedelta(minutes=rng.choice([0, 0, 420, -210])))
        timestamp = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.08
            else event_time.astimezone(tz).isoformat()
        )
        logs.append(
            {
                "arrived_at": event_time
                + timedelta(minutes=rng.choice([0, 0, 0, 1, -5, 60, 61])),
                "timestamp": timestamp,
                "device_id": rng.choice(DEVICES if day else [*DEVICES, "device_gone"]),
                "features": (
                    None if rng.random() < 0.02 else _make_edge_case_record(rng)
                ),
            }
        )
    resent_logs = rng.sample(logs, 40)
    logs += [
        log | {"arrived_at": log["arrived_at"] + timedelta(minutes=9)}
        for log in resent_logs
    ]
    return sorted(
        logs, key=lambda log: log["arrived_at"] + timedelta(minutes=rng.randrange(20))
    )


def _make_archive_table(logs):
    rows = [{"log_id": 3 * i, **log} for i, log in enumerate(logs)]
    features_with_inf = rows[0]["features"] | {"rerror_rate": float("inf")}
    rows += [
        rows[0] | {"log_id": 1, "features": features_with_inf},
        *rows[::50],
        *[rows[7]] * 330,
    ]
    metadata_fields = [("log_id", pa.int64()), ("arrived_at", TIMESTAMP_TYPE)]
    string_fields = [("timestamp", pa.string()), ("device_id", pa.string())]
    schema = pa.schema(
        [*metadata_fields, *string_fields, ("features", pa.struct(RECORD_COLUMNS))]
    )
    return pa.Table.from_pylist(rows, schema)


def _messages(rng, offset_column, messages):
    messages += [
        (at(days=day), payload)
        for day, payload in enumerate(MALFORMED_PAYLOADS, start=1)
    ]
    messages.sort(key=lambda message: message[0] + timedelta(minutes=rng.randrange(90)))
    arrival_times, payloads = zip(*messages)
    return pa.table(
        {
            offset_column: [2 * i + 5 for i in range(len(arrival_times))],
            "arrived_at": pa.array(arrival_times, TIMESTAMP_TYPE),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _make_log_messages(rng, logs):
    schema_mismatches = [
        {"hot": 7.0},
        {"hot": "7"},
        {"urgent": 2**31},
        {"rerror_rate": "0.5"},
        {"Hot": 1},
    ]
    messages = [
        (at(), b"{}"),
        (at(), b'{"device_id": 5, "features": [1], "extra": null}'),
    ]
    for log in logs:
        features = log["features"]
        if features and rng.random() < 0.1:
            features = features | rng.choice(schema_mismatches)
        if features and rng.random() < 0.1:
            features = {
                name: value for name, value in features.items() if name != "flag"
            }
        messages.append(
            (
                log["arrived_at"],
                make_log_json(features, log["device_id"], log["timestamp"]),
            )
        )
    return _messages(rng, "log_offset", messages)


def _make_status_messages(rng, logs):
    messages = [(at(hours=1), make_verdict_json("device_001", at().isoformat()))] * 300
    for log in logs:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            status = rng.choice([*["ATTACK", "NORMAL"] * 5, "attack", None])
            label = (log["features"] or {}).get("label")
            arrived_at = log["arrived_at"] + timedelta(
                minutes=rng.choice([0, 0, 3, 10, 11, -1])
            )
            if not at(days=2) <= arrived_at < at(days=2, hours=1):
                payload = make_verdict_json(
                    log["device_id"], log["timestamp"], status, label
                )
                messages.append((arrived_at, payload))
    return _messages(rng, "status_offset", messages)


def _make_device_states_table():
    return pa.table(
        {
            "device_id": ["device_001", "device_002", "retired", "unset", ""],
            "status": ["ATTACK", None, "ATTACK", None, "NORMAL"],
            "timestamp": ["2025-03-01T00:00:00Z", None, "junk", None, ""],
            "original_label": ["smurf", None, "neptune", None, "normal"],
        }
    )


def _make_lines_table(rng):
    def make_line(**overrides):
        return csv_line(random_record(rng) | overrides)

    accepted_lines = [
        "",
        "   ",
        "0,tcp",
        make_line(hot=" 7.0 ", urgent="1e2", service="NA", land="nan"),
    ]
    files = {
        "plain.csv": [csv_line(_make_edge_case_record(rng)) for _ in range(200)],
        "odd.csv": [
            *accepted_lines,
            *[make_line(serror_rate="+.5", label=" normal")] * 3,
        ],
        "header.csv": [
            "duration,protocol_type",
            *(make_line() for _ in range(150)),
            make_line(hot="x"),
        ],
        "long.csv": [make_line(), "", make_line(hot="x") + ",", make_line(count="1.5")],
        "numbers.csv": [
            make_line(),
            make_line(src_bytes=2**31, hot="0x1"),
            make_line(serror_rate="Infinity"),
        ],
    }
    rows = [(file_name, line) for file_name, lines in files.items() for line in lines]
    file_names, lines = zip(*rows)
    return pa.table(
        {"line_id": range(10, 10 + len(rows)), "file_name": file_names, "line": lines}
    )


def _make_model_tables():
    linear, network = random_detectors()
    scaler_params = {
        "feature": NUMERIC,
        "mean": [linear.scaler.means[name] for name in NUMERIC],
        "std": [linear.scaler.stds[name] for name in NUMERIC],
    }
    return {
        "scaler_params": pa.table(scaler_params),
        "linear_weights": pa.table(
            list(zip(*linear.weights.items())), ["term", "weight"]
        ),
        "network_weights": pa.table(
            list(zip(*network.weights.items())), ["term", "weights"]
        ),
    }
