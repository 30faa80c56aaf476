"""Mine short, interpretable attack signatures with an Apriori-style level-wise search.

A record matches at most one condition per feature, so at most 41 / `min_support` conditions can
be frequent. This bounds the number of candidate rules regardless of the record count. Tasks count
rule matches using bitmaps.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.literals import array_literal, index_of
from flowguard.functions.records import is_attack
from flowguard.models.base import collect_parameters
from flowguard.operators.archive import deduplicate_logs
from flowguard.schema import BINARY, CATEGORICAL, COUNTERS, RATES
from flowguard.sources.storage import cached, write_table
from flowguard.tasks import ship_module_to_executors, sum_over_batches

ship_module_to_executors(__name__)

CONDITION_COLUMNS = ("condition_1", "condition_2", "condition_3")
_COUNT_COLUMNS = ("records", "attack_records", "logs", "attack_logs")
RULE_BATCH_SIZE = 4096

# A rule is a tuple of ascending indices into the list of frequent conditions.
Rule = tuple[int, ...]


def matched_conditions() -> Column:
    """Return the conditions a record matches, e.g. 'service=http', 'serror_rate>0.5', 'hot=0'."""
    exprs = [f"'{name}=' || `{name}`" for name in CATEGORICAL]
    exprs += [
        f"if(`{n}` > 0.5 AND `{n}` < double('inf'), '{n}>0.5', NULL)" for n in RATES
    ]
    exprs += [
        f"CASE WHEN `{name}` = 0 THEN '{name}=0' WHEN `{name}` > 0 THEN '{name}>0' END"
        for name in (*COUNTERS, *BINARY)
    ]
    return F.expr(f"array_compact(array({', '.join(exprs)}))")


def mine_signatures(
    records: DataFrame,
    logs: DataFrame,
    output: str,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine, write and return signatures with their record and log match counts.

    A rule of one to three conditions qualifies if it matches at least `min_support` of the records
    and at least `min_confidence` of those are attacks. Signatures are the minimal qualifying
    rules: no proper subset of their conditions qualifies.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"the least share of records must lie above 0 and up to 1, got {min_support}"
        )
    min_count = math.ceil(Fraction(str(min_support)) * records.count())
    counts = (
        records.select(F.explode(matched_conditions()).alias("name"))
        .groupBy("name")
        .count()
    )
    frequent = collect_parameters(
        counts.filter(F.col("count") >= min_count), "the list of conditions"
    )
    conditions = sorted(row.name for row in frequent)

    with cached(
        _encode_conditions(records, conditions).select("places", "attack")
    ) as encoded_df:
        signatures = _search(
            encoded_df, len(conditions), min_count, Fraction(str(min_confidence))
        )
    encoded_logs = deduplicate_logs(
        _encode_conditions(logs, conditions), "places", "attack"
    )
    log_matches = _count_matches(encoded_logs, len(conditions), list(signatures))
    rows = [
        dict(zip(CONDITION_COLUMNS, (conditions[index] for index in rule)))
        | dict(zip(_COUNT_COLUMNS, (*record_counts, *log_counts)))
        for (rule, record_counts), log_counts in zip(signatures.items(), log_matches)
    ]
    schema = pa.schema(
        dict.fromkeys(CONDITION_COLUMNS, pa.string())
        | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
    )
    table = pa.Table.from_pylist(rows, schema)
    precision = F.try_divide("attack_logs", "logs").alias("log_precision")
    return write_table(
        records.sparkSession.createDataFrame(table).select("*", precision), output
    )


def match_signatures(logs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add `signatures`: the saved signatures that a log matches, each as an array of conditions."""
    rows = collect_parameters(
        signatures.select(*CONDITION_COLUMNS), "the list of signatures"
    )
    rules = array_literal(sorted([*filter(None, row)] for row in rows), "array<string>")
    matched = F.transform(
        F.array(matched_conditions()),
        lambda conditions: F.filter(
            rules,
            lambda rule: F.forall(rule, lambda c: F.array_contains(conditions, c)),
        ),
    )
    return logs.withColumn("signatures", matched[0])


def _encode_conditions(df: DataFrame, conditions: Sequence[str]) -> DataFrame:
    indices = F.transform(matched_conditions(), lambda name: index_of(conditions, name))
    return df.withColumns({"places": F.array_compact(indices), "attack": is_attack()})


def _search(
    encoded_df: DataFrame, num_conditions: int, min_count: int, min_confidence: Fraction
) -> dict[Rule, tuple[int, int]]:
    """Find minimal qualifying rules, extending only frequent rules that do not yet qualify."""
    signatures = {}
    candidates = [(index,) for index in range(num_conditions)]
    while candidates:
        extendable = set()
        for rule, (num_matches, num_attacks) in zip(
            candidates, _count_matches(encoded_df, num_conditions, candidates)
        ):
            if num_matches >= min_count and num_attacks >= min_confidence * num_matches:
                signatures[rule] = num_matches, num_attacks
            elif num_matches >= min_count and num_attacks >= min_confidence * min_count:
                extendable.add(rule)
        candidates = [
            (*rule, index)
            for rule in sorted(extendable)
            if len(rule) < len(CONDITION_COLUMNS)
            for index in range(rule[-1] + 1, num_conditions)
            if extendable.issuperset(combinations((*rule, index), len(rule)))
        ]
    return signatures


def _count_matches(
    encoded_df: DataFrame, num_conditions: int, rules: Sequence[Rule]
) -> list[list[int]]:
    """Return the number of matching rows and matching attack rows for each rule."""
    if not rules:
        return []
    padded_rules = np.array([np.resize(rule, len(CONDITION_COLUMNS)) for rule in rules])

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        # One bitmap per condition, plus a final one for the attack flag.
        masks = np.zeros((num_conditions + 1, math.ceil(len(batch) / 64) * 64), bool)
        indices = batch["places"]
        masks[
            indices.flatten().to_numpy(), indices.value_parent_indices().to_numpy()
        ] = True
        masks[-1, : len(batch)] = np.asarray(batch["attack"])
        bitmaps = np.packbits(masks, axis=1).view(np.uint64)
        counts = []
        for rule_batch in np.array_split(
            padded_rules, len(padded_rules) // RULE_BATCH_SIZE + 1
        ):
            matches = np.bitwise_and.reduce(bitmaps[rule_batch], axis=1)
            counts.append(
                np.bitwise_count([matches, matches & bitmaps[-1]]).sum(axis=2).T
            )
        return np.vstack(counts)

    return (
        sum_over_batches(encoded_df, count_batch, (len(rules), 2)).astype(int).tolist()
    )
