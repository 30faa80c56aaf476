"""Factories for test records, messages and models, plus pure Python reference implementations."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from statistics import fmean, pstdev

import pyarrow as pa
import pyarrow.parquet as pq

from flowguard.models.detectors import LinearDetector, NetworkDetector
from flowguard.models.scaler import Scaler
from flowguard.schema import (
    BINARY,
    CATEGORICAL,
    COUNTERS,
    FIELDS,
    NUMBER_INPUTS,
    NUMERIC,
    RATES,
    TEXT_FIELDS,
)

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
CATEGORIES = {
    "protocol_type": ["tcp", "udp", "icmp"],
    "service": ["http", "smtp", "private", "a=b", "dịch vụ", ""],
    "flag": ["SF", "S0", "REJ"],
}
TERMS = [
    "bias",
    *NUMBER_INPUTS,
    *(f"{n}={v}" for n, vs in CATEGORIES.items() for v in vs),
]
UNIT_SCALER = Scaler(dict.fromkeys(NUMERIC, 0.0), dict.fromkeys(NUMERIC, 1.0))

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ARRIVAL_TYPE = pa.struct(
    {"micros": pa.int64(), "partition": pa.int32(), "offset": pa.int64()}
)
RECORD_COLUMNS = [
    (
        name,
        (
            pa.string()
            if name in TEXT_FIELDS
            else pa.float64() if name in RATES else pa.int32()
        ),
    )
    for name in FIELDS
]


def record(**values):
    """Return a complete record labelled normal, with `values` overriding the defaults."""
    defaults = {name: 0.0 if name in RATES else 0 for name in FIELDS}
    defaults.update(protocol_type="tcp", service="http", flag="SF", label="normal")
    return defaults | values


def random_record(rng):
    """Return a complete random record with a noisy class signal in `count` and `serror_rate`."""
    label = rng.choice(["normal", "normal", "normal", "smurf", "neptune"])
    values = {name: rng.randrange(20) for name in COUNTERS}
    values |= {name: rng.randrange(101) / 100 for name in RATES}
    values |= {name: rng.randrange(2) for name in BINARY}
    values |= {name: rng.choice(categories) for name, categories in CATEGORIES.items()}
    values["count"] += 15 * (label == "smurf")
    values["serror_rate"] = (rng.randrange(60) + 40 * (label == "neptune")) / 100
    return record(**values | {"label": label, "num_outbound_cmds": 0})


def random_records(count, seed=0):
    rng = random.Random(seed)
    return [random_record(rng) for _ in range(count)]


def at(**offset):
    return START_TIME + timedelta(**offset)


def make_log_json(
    features, device_id="device_001", timestamp="2025-03-03T00:00:00+00:00"
):
    payload = {"timestamp": timestamp, "device_id": device_id, "features": features}
    return json.dumps(payload).encode()


def parse_log(payload):
    """Parse a JSON log into a dict, converting "NaN" strings in rate fields to float NaN."""
    log = json.loads(payload)
    if log["features"]:
        log["features"] |= {
            name: math.nan for name in RATES if log["features"][name] == "NaN"
        }
    return log


def make_verdict_json(device_id, timestamp, status="ATTACK", original_label="smurf"):
    payload = {"device_id": device_id, "timestamp": timestamp, "status": status}
    return json.dumps(payload | {"original_label": original_label}).encode()


def csv_line(values):
    return (
        ",".join("" if values[name] is None else str(values[name]) for name in FIELDS)
        + ",21"
    )


def make_records_table(records):
    rows = [
        {"record_id": record_id, **values} for record_id, values in enumerate(records)
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([("record_id", pa.int64()), *RECORD_COLUMNS])
    )


def make_records_df(spark, records):
    return spark.createDataFrame(make_records_table(records))


def make_logs_df(spark, *logs):
    """Build a flattened log archive from (arrived_at, device_id, timestamp, overrides) tuples."""
    metadata_fields = {
        "log_id": pa.int64(),
        "arrived_at": TIMESTAMP_TYPE,
        "device_id": "string",
        "timestamp": "string",
    }
    rows = [
        dict(zip(metadata_fields, (log_id, *log))) | record(**log[-1])
        for log_id, log in enumerate(logs)
    ]
    schema = pa.schema([*metadata_fields.items(), *RECORD_COLUMNS])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def make_messages_df(spark, payloads, first_offset=0, arrived_at=START_TIME):
    return make_timed_messages_df(
        spark, [(arrived_at, payload) for payload in payloads], first_offset
    )


def make_timed_messages_df(spark, messages, first_offset=0):
    offsets = range(first_offset, first_offset + len(messages))
    columns = {
        "offset": pa.array(offsets, pa.int64()),
        "arrival": pa.array([(0, 0, offset) for offset in offsets], ARRIVAL_TYPE),
        "arrived_at": pa.array(
            [arrived_at for arrived_at, _ in messages], TIMESTAMP_TYPE
        ),
        "payload": pa.array([payload for _, payload in messages], pa.binary()),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_rows(df, *sort_columns):
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def read_table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet")


def make_linear_detector(**weights):
    """Build a linear detector on unscaled features; unspecified weights default to zero."""
    return LinearDetector(UNIT_SCALER, dict.fromkeys(TERMS, 0.0) | weights)


def random_detectors(seed=0):
    rng = random.Random(seed)
    means = {name: 0.5 if name in RATES else 10.0 for name in NUMERIC}
    stds = {name: mean * rng.uniform(0.4, 1) for name, mean in means.items()}
    scaler = Scaler(
        means | {"num_outbound_cmds": 0.0}, stds | {"num_outbound_cmds": 0.0}
    )
    network_weights = {
        term: [rng.gauss(0, 0.3) for _ in range(16)] for term in [*TERMS, "output"]
    }
    return (
        LinearDetector(scaler, {term: rng.gauss(0, 0.3) for term in TERMS}),
        NetworkDetector(
            scaler,
            network_weights | {"output_bias": [-0.7 * sum(network_weights["output"])]},
        ),
    )


def is_complete(values):
    return all(
        values[name] is not None and math.isfinite(values[name])
        for name in NUMBER_INPUTS
    )


def fit_scaler(records):
    columns = {name: [values[name] for values in records] for name in NUMERIC}
    means = {name: fmean(column) for name, column in columns.items()}
    return Scaler(means, {name: pstdev(column) for name, column in columns.items()})


def term_inputs(values, scaler):
    inputs = {n: (values[n] - scaler.means[n]) / (scaler.stds[n] or 1) for n in NUMERIC}
    inputs |= {name: values[name] for name in BINARY}
    inputs |= {
        f"{name}={values[name]}": 1 for name in CATEGORICAL if values[name] is not None
    }
    return inputs | {"bias": 1}


def margin(values, detector):
    """Compute the detector's margin for one record, or None if the record is incomplete."""
    if not is_complete(values):
        return None
    weights = detector.weights
    inputs = {
        t: x for t, x in term_inputs(values, detector.scaler).items() if t in weights
    }
    if isinstance(detector, LinearDetector):
        return sum(x * weights[term] for term, x in inputs.items())
    return weights["output_bias"][0] + sum(
        weight * max(0, sum(x * weights[term][unit] for term, x in inputs.items()))
        for unit, weight in enumerate(weights["output"])
    )


def is_within_five_sigma(count, expected):
    """Return whether a random count is within five standard deviations of its expected value."""
    return abs(count - expected) <= 5 * math.sqrt(expected) + 5
