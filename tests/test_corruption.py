"""Fuzz message decoding and CSV parsing against pure-Python reference implementations."""

import json
import math
import random
import re
from decimal import Decimal

from flowguard.operators.messages import decode_logs
from flowguard.schema import FIELDS, RATES, TEXT_FIELDS
from flowguard.sources.record_files import NULL_MARKERS, validate_lines, parse_lines
from tests.rows import (
    csv_line,
    make_log_json,
    make_messages_df,
    random_record,
    collect_rows,
)

NUM_CASES = 4_000
INT32_RANGE = range(-(2**31), 2**31)


def corrupt(rng, text, insertions):
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(insertions) + text[pos + rng.choice([0, 0, 1, 2]) :]
        )
    return text


def only_nan(word):
    if word != "NaN":
        raise ValueError(f"{word} is not JSON")
    return math.nan


def reference_decode(payload):
    decoder = json.JSONDecoder(parse_constant=only_nan)
    try:
        log, _ = decoder.raw_decode(payload.decode().lstrip(" \t\r\n"))
    except ValueError:
        log = None
    readable = isinstance(log, dict)
    log = log if readable else {}
    features = log.get("features") if isinstance(log.get("features"), dict) else {}
    row = {"readable": readable}
    for name in ("timestamp", "device_id", *FIELDS):
        value = (features if name in FIELDS else log).get(name)
        if name in RATES:
            value = (
                float(value) if type(value) in (int, float) or value == "NaN" else None
            )
        elif name in FIELDS and name not in TEXT_FIELDS:
            value = value if type(value) is int and value in INT32_RANGE else None
        elif value is not None and not isinstance(value, str):
            value = json.dumps(value, separators=(",", ":"))
        row[name] = value
    return row


def parse_by_the_rules(line):
    """Parse a CSV line, returning `(None, record)` if it is valid and `(fault, None)` if not."""
    cells = line.split(",")
    if len(cells) > len(FIELDS) + 1:
        return "too_many_cells", None
    row = dict.fromkeys(FIELDS)
    for name, cell in zip(FIELDS, cells):
        if cell in NULL_MARKERS:
            continue
        if name in TEXT_FIELDS:
            row[name] = cell
        elif not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell
        ):
            return "bad_number", None
        elif name in RATES:
            row[name] = float(cell)
        elif (
            INT32_RANGE.start <= (number := Decimal(cell)) < INT32_RANGE.stop
            and number % 1 == 0
        ):
            row[name] = int(number)
        else:
            return "bad_number", None
    return None, row


def test_decoding_corrupted_messages_matches_reference(spark):
    rng = random.Random(0)
    insertions = [
        *(bytes([byte]) for byte in b"{}[]\":,.-+eE01 \n\\/'x\0\xc3"),
        b"",
        b"9" * 12,
    ]
    edge_values = [None, True, "7", "", "NaN", math.nan, 7.5, -(2**31), [1], {"hot": 1}]
    edge_values += [math.inf, -math.inf, "Infinity", "-INF"]
    insertions += [
        b'"hot":"7",',
        b'"hot":3,',
        b'"features":3,',
        b', "features":3',
        b', "duration":[]',
    ]
    payloads = [
        corrupt(
            rng,
            make_log_json(random_record(rng) | {rng.choice(FIELDS[4:-1]): value}),
            insertions,
        )
        for value in rng.choices(edge_values, k=NUM_CASES)
    ]
    rows = collect_rows(decode_logs(make_messages_df(spark, payloads)), "offset")
    assert NUM_CASES / 4 < sum(row["readable"] for row in rows) < NUM_CASES
    for payload, row in zip(payloads, rows, strict=True):
        expected = reference_decode(payload)
        assert [
            name for name in expected if repr(row[name]) != repr(expected[name])
        ] == [], payload


def test_validating_and_parsing_corrupted_lines_matches_reference(spark):
    rng = random.Random(0)
    insertions = [
        *',.-+eE09 \t"dfx_٣',
        "",
        "",
        "NA",
        "nan",
        "e2",
        ".0",
        "9" * 10,
        "Infinity",
    ]
    lines = [
        corrupt(rng, csv_line(random_record(rng)), insertions) for _ in range(NUM_CASES)
    ]
    lines_df = spark.createDataFrame(
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
        "line_id bigint, file_name string, line string",
    )
    faults, records = zip(*map(parse_by_the_rules, lines))
    validated_df = validate_lines(lines_df)
    assert [row["fault"] for row in collect_rows(validated_df, "line_id")] == list(
        faults
    )
    parsed = collect_rows(parse_lines(validated_df.filter("fault IS NULL")), "line_id")
    assert [{name: row[name] for name in FIELDS} for row in parsed] == list(
        filter(None, records)
    )
