"""Detect schema drift and unseen categories that decoding or the model would silently ignore."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.literals import array_literal
from flowguard.operators.messages import READ_OPTIONS, decode, decode_logs
from flowguard.operators.unpivot import feature_name, unpivot
from flowguard.schema import CATEGORICAL, FIELDS, log_schema


def unseen_categories(messages: DataFrame, weights: DataFrame) -> DataFrame:
    """Find categories in log messages with no matching `term` in the model's weights table."""
    values = unpivot(
        decode_logs(messages, CATEGORICAL), CATEGORICAL, "offset", "device_id"
    )
    observed = values.filter(F.col("value").isNotNull()).select(
        feature_name(CATEGORICAL).alias("feature"),
        F.col("value").alias("category"),
        "offset",
        "device_id",
    )
    unseen = observed.join(
        weights, F.concat_ws("=", "feature", "category") == F.col("term"), "anti"
    )
    total_messages = messages.agg(F.count("*")).scalar()
    return _summarise_findings(unseen, "feature", "category").withColumn(
        "message_share", F.col("messages") / total_messages
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the fields of parseable log messages that deviate from the declared schema.

    `problem` is 'unknown' for an undeclared field, 'absent' for a declared field that is missing,
    and 'wrong_type' for a non-null value that decodes to null.
    """
    payload = F.col("payload").cast("string")
    raw_features = F.from_json(payload, "features map<string, string>", READ_OPTIONS)[
        "features"
    ]
    parsed = (
        decode(messages, log_schema())
        .filter(F.col("readable") & ~_matches_schema(payload))
        .select(
            "offset",
            "message",
            F.from_json(payload, "map<string, string>", READ_OPTIONS).alias("outer"),
            F.when(F.col("message.features").isNotNull(), raw_features).alias("inner"),
        )
    )
    findings = F.array(
        *_find_schema_violations("outer", "message", log_schema().names, prefix=""),
        *_find_schema_violations(
            "inner", "message.features", FIELDS, prefix="features."
        ),
    )
    violations = parsed.select(
        "offset", "message.device_id", F.inline(findings)
    ).select(
        "offset", "device_id", "prefix", "problem", F.explode("names").alias("name")
    )
    return _summarise_findings(
        violations.withColumn("path", F.concat("prefix", "name")), "path", "problem"
    )


def _last_value(map_col: Column | str, key: Column) -> Column:
    """Return the last value for a possibly duplicated JSON key; a map lookup returns the first."""
    matching_entries = F.filter(
        F.map_entries(map_col), lambda entry: entry["key"] == key
    )
    return F.try_element_at(matching_entries, F.lit(-1))["value"]


def _matches_schema(payload: Column) -> Column:
    """Fast-path check that accepts a typical valid message without reparsing it.

    Every declared field must decode to a non-null value, and the comma count must rule out extras.
    """
    paths = ["timestamp", "device_id", *(f"features.`{name}`" for name in FIELDS)]
    all_decoded = F.expr(" AND ".join(f"message.{path} IS NOT NULL" for path in paths))
    comma_count = F.octet_length(payload) - F.octet_length(
        F.replace(payload, F.lit(","))
    )
    return all_decoded & (comma_count == len(paths) - 1)


def _find_schema_violations(
    map_col: str, struct_col: str, fields: Sequence[str], prefix: str
) -> list[Column]:
    """Return one struct per violation type, listing the affected fields of a JSON object."""
    actual = F.map_keys(map_col)
    expected = array_literal(fields, "string")
    null_fields_sql = ", ".join(
        f"if({struct_col}.`{name}` IS NULL, '{name}', NULL)" for name in fields
    )
    type_mismatches = F.filter(
        F.expr(f"array_compact(array({null_fields_sql}))"),
        lambda name: _last_value(map_col, name).isNotNull(),
    )
    fields_by_problem = {
        "unknown": F.array_except(actual, expected),
        "absent": F.array_except(expected, actual),
        "wrong_type": type_mismatches,
    }
    return [
        F.struct(
            F.lit(prefix).alias("prefix"),
            F.lit(problem).alias("problem"),
            names.alias("names"),
        )
        for problem, names in fields_by_problem.items()
    ]


def _summarise_findings(findings: DataFrame, *keys: str) -> DataFrame:
    return findings.groupBy(*keys).agg(
        F.count("*").alias("messages"),
        F.count_distinct("device_id").alias("devices"),
        F.min("offset").alias("first_offset"),
    )
