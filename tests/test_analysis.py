"""Test nearest-neighbor search and signature mining against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from flowguard.models.scaler import Scaler
from flowguard.operators import precedents
from flowguard.operators.signatures import (
    CONDITION_COLUMNS,
    match_signatures,
    mine_signatures,
)
from flowguard.plans.evaluation import nearest_known_records
from flowguard.schema import CATEGORICAL, NUMBER_FIELDS, NUMBER_INPUTS, RATES
from tests.rows import (
    UNIT_SCALER,
    at,
    is_complete,
    make_logs_df,
    read_table,
    record,
    make_records_df,
    collect_rows,
    term_inputs,
)


def test_approximate_nearest_neighbor_search_has_high_recall(
    spark, tables, monkeypatch
):
    def to_vector(values):
        inputs = term_inputs(values, scaler)
        return np.array([inputs[name] for name in NUMBER_INPUTS])

    monkeypatch.setattr(precedents, "BLOCK_ROWS", 100)
    scaler = Scaler.load(spark, tables)
    records = read_table(tables, "connections").to_pylist()
    candidates = {
        r["record_id"]: r for r in records if is_complete(r) and r["label"] is not None
    }
    log_features = {
        log["log_id"]: log["features"]
        for log in read_table(tables, "device_logs").to_pylist()
    }
    vectors = np.array([to_vector(values) for values in candidates.values()])
    is_nearest = []
    for row in collect_rows(nearest_known_records(spark, tables)):
        query_vector = to_vector(log_features[row["log_id"]])
        neighbor = candidates[row["record_id"]]
        assert row["known_label"] == neighbor["label"]
        assert row["distance"] == pytest.approx(
            np.linalg.norm(query_vector - to_vector(neighbor))
        )
        is_nearest.append(
            row["distance"]
            <= np.linalg.norm(vectors - query_vector, axis=1).min() + 1e-9
        )
    assert len(is_nearest) > 1_000 and np.mean(is_nearest) >= 0.97


def test_nearest_neighbor_search_returns_no_rows_without_candidates(spark):
    logs_df = make_logs_df(spark, (at(), "a", None, {}))
    records_df = make_records_df(spark, [record(label=None)])
    assert precedents.find_nearest_records(logs_df, records_df, UNIT_SCALER).isEmpty()


def make_sparse_record(rng):
    """Return a record with mostly null numeric fields, labelled by rules on one to three fields."""
    values = dict.fromkeys(NUMBER_FIELDS) | {
        "service": rng.choices(
            ["http", "ftp", None, "a=b", "rare"], [40, 30, 20, 9, 1]
        )[0],
        "serror_rate": rng.choice([0.0, 0.5, 0.51, 1.0, float("nan"), float("inf")]),
        **{name: rng.choice([-1, 0, 0, 1, 2]) for name in ("hot", "land", "urgent")},
    }
    is_attack = (
        values["service"] in ("a=b", "rare")
        or values["service"] == "ftp"
        and 0.5 < values["serror_rate"] <= 1
        or min(values["hot"], values["land"], values["urgent"]) > 0
    )
    return record(
        **values, label=rng.choice([None, "smurf"]) if is_attack else "normal"
    )


def count_rule_matches(records):
    row_counts, attack_counts = Counter(), Counter()
    for values in records:
        conditions = [
            f"{name}={values[name]}" for name in CATEGORICAL if values[name] is not None
        ]
        for name in NUMBER_FIELDS:
            if name in RATES and 0.5 < (values[name] or 0) < float("inf"):
                conditions.append(f"{name}>0.5")
            elif name not in RATES and values[name] is not None and values[name] >= 0:
                conditions.append(f"{name}>0" if values[name] else f"{name}=0")
        rules = [
            rule
            for size in (1, 2, 3)
            for rule in combinations(sorted(conditions), size)
        ]
        row_counts.update(rules)
        attack_counts.update(rules if values["label"] != "normal" else [])
    return row_counts, attack_counts


def test_signatures_are_minimal_rules_meeting_support_and_confidence(spark, tmp_path):
    rng = random.Random(0)
    records, log_records = (
        [make_sparse_record(rng) for _ in range(count)] for count in (1_000, 30)
    )
    (row_counts, attack_counts), (log_counts, log_attack_counts) = count_rule_matches(
        records
    ), count_rule_matches(log_records)
    qualifying_rules = {
        rule
        for rule in row_counts
        if row_counts[rule] >= 20 and 10 * attack_counts[rule] >= 9 * row_counts[rule]
    }
    minimal_rules = [
        rule
        for rule in qualifying_rules
        if not any(set(other) < set(rule) for other in qualifying_rules)
    ]
    assert set(map(len, minimal_rules)) == {1, 2, 3}

    logs_df = make_logs_df(
        spark, *((at(), "a", None, values) for values in log_records)
    )
    signatures_df = mine_signatures(
        make_records_df(spark, records), logs_df.union(logs_df), f"{tmp_path}/s", 0.02
    )
    actual = {
        tuple(filter(None, map(row.pop, CONDITION_COLUMNS))): tuple(row.values())[:4]
        for row in collect_rows(signatures_df)
    }
    assert actual == {
        r: (row_counts[r], attack_counts[r], log_counts[r], log_attack_counts[r])
        for r in minimal_rules
    }
    matched_rules = (
        tuple(r)
        for row in collect_rows(match_signatures(logs_df, signatures_df))
        for r in row["signatures"]
    )
    assert Counter(matched_rules) == Counter(
        {rule: log_counts[rule] for rule in minimal_rules}
    )
