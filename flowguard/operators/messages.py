"""JSON encoding and decoding of log and verdict messages, for both batch and streaming.

A payload is readable if it is UTF-8 text starting with a complete JSON object; unquoted NaN is
allowed. Decoding never drops a message: an unreadable payload yields all null fields, and any
missing or mistyped field is null. For duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from flowguard.functions.costly import prevent_filter_pushdown
from flowguard.functions.times import event_time
from flowguard.schema import FIELDS, VERDICT_FIELDS, log_schema, verdict_schema

_CORRUPT_RECORD_COLUMN = "_parse_problem"
READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
WRITE_OPTIONS = {"ignoreNullFields": "false"}
_INFINITE_RATE_PATTERN = '_rate":"(?<sign>-?)Infinity"'
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Prepended to every JSON key and string value to distinguish "7" from 7 when parsed as strings.
STRING_PREFIX = "~"


def decode(messages: DataFrame, schema: StructType, lenient: bool = False) -> DataFrame:
    """Parse the payload with `schema` into a `message` column and add a `readable` flag.

    Spark reports type mismatches and malformed JSON the same way and returns partial results for
    both. Corrupt records are therefore reparsed with no data fields, so only syntax errors fail.

    Spark also accepts quoted or unquoted infinity as a number, and keeps an earlier value when the
    last value of a duplicate key has the wrong type. Unless `lenient` is set, the few payloads that
    could be affected get a strict second pass.
    """
    text = F.col("payload").cast("string")
    parsed = F.from_json(
        text,
        StructType(list(schema)).add(_CORRUPT_RECORD_COLUMN, "string"),
        READ_OPTIONS,
    )
    needs_reparse = F.col("_parsed")[_CORRUPT_RECORD_COLUMN].isNotNull()
    text_to_validate = text
    second_pass = F.col("_parsed")
    if not lenient:
        # Every spelling of infinity contains "I", and no other unquoted token does.
        needs_reparse |= text.contains("I") | text.contains(r"\u0049")
        text_to_validate = F.replace(text, F.lit("I"), F.lit("X"))
        strict_parser = F.expr(
            f"marked -> {_build_strict_parse_sql('_parsed', 'marked', schema, _CORRUPT_RECORD_COLUMN)}"
        )
        second_pass = F.call_function(
            "transform", F.array(_prefix_payload_strings()), strict_parser
        )[0]
    syntax_check = F.from_json(
        text_to_validate,
        StructType().add(_CORRUPT_RECORD_COLUMN, "string"),
        READ_OPTIONS,
    )
    validated = F.when(~needs_reparse, F.col("_parsed")).when(
        syntax_check[_CORRUPT_RECORD_COLUMN].isNull(), second_pass
    )
    message = F.when(F.is_valid_utf8(text), validated)
    return (
        messages.withColumn("_parsed", parsed)
        .withColumn("message", prevent_filter_pushdown(message))
        .withColumn("readable", F.col("message").isNotNull())
        .drop("_parsed")
    )


def extract_fields_as_text(fields: Sequence[str]) -> Column:
    """Extract `fields` from a readable log as text. JSON strings start with `STRING_PREFIX`."""
    features = F.from_json(
        _prefix_payload_strings(), _prefixed_string_ddl(["features"])
    )[f"{STRING_PREFIX}features"]
    parsed_features = F.array(F.from_json(features, _prefixed_string_ddl(fields)))
    return F.transform(
        parsed_features,
        lambda struct: F.array(*(struct[STRING_PREFIX + name] for name in fields)),
    )[0]


def _prefix_payload_strings() -> Column:
    return F.regexp_replace(
        F.col("payload").cast("string"), _JSON_STRING_PATTERN, f'"{STRING_PREFIX}$1"'
    )


def _prefixed_string_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"`{STRING_PREFIX}{name}` string" for name in names)


def _build_strict_parse_sql(
    parsed: str, prefixed_json: str, schema: StructType, *passthrough_fields: str
) -> str:
    """Build SQL that reparses the numeric and struct fields of `parsed` from `prefixed_json`."""
    lambda_var = f"members_{parsed.count('.')}"

    def build_field_sql(field: StructField) -> str:
        lenient_value = f"{parsed}.`{field.name}`"
        raw_value = f"{lambda_var}.`{STRING_PREFIX}{field.name}`"
        if isinstance(field.dataType, StructType):
            return f"if(startswith({raw_value}, '{{'), {_build_strict_parse_sql(lenient_value, raw_value, field.dataType)}, NULL)"
        if isinstance(field.dataType, IntegerType | DoubleType):
            # Only an unquoted NaN or a number that overflows a double is returned quoted but unprefixed.
            return f"""try_cast(btrim({raw_value}, '"') AS {field.dataType.simpleString()})"""
        return lenient_value

    fields = [f"'{field.name}', {build_field_sql(field)}" for field in schema]
    fields += [f"'{name}', {parsed}.{name}" for name in passthrough_fields]
    struct_sql = f"named_struct({', '.join(fields)})"
    from_json_sql = (
        f"from_json({prefixed_json}, '{_prefixed_string_ddl(schema.names)}')"
    )
    return f"transform(array({from_json_sql}), {lambda_var} -> {struct_sql})[0]"


def decode_logs(
    messages: DataFrame, fields: Sequence[str] = FIELDS, lenient: bool = False
) -> DataFrame:
    """Add `readable`, `timestamp`, `device_id` and the record's `fields` to log messages."""
    decoded = decode(messages, log_schema(fields), lenient)
    flattened = decoded.select(
        "*", "message.timestamp", "message.device_id", "message.features.*"
    )
    return flattened.drop("message")


def decode_verdicts(messages: DataFrame) -> DataFrame:
    """Add `readable`, the four verdict fields and `event_time` to verdict messages."""
    decoded = decode(messages, verdict_schema())
    flattened = decoded.select(
        "*", *(f"message.{name}" for name in VERDICT_FIELDS)
    ).drop("message")
    return flattened.withColumn("event_time", event_time(F.col("timestamp")))


def decode_detections(messages: DataFrame) -> DataFrame:
    """Decode verdict messages and return the detections (rows with a non-null status)."""
    return decode_verdicts(messages).filter(F.col("status").isNotNull())


def decode_device_detections(messages: DataFrame) -> DataFrame:
    """Return the detections with a non-null `device_id`."""
    return decode_detections(messages).filter(F.col("device_id").isNotNull())


def encode_log_payload(
    timestamp: Column, device_id: Column, features: Column
) -> Column:
    """Encode a log as UTF-8 JSON, including null fields.

    Spark writes an infinite rate as a string. It is replaced with a number that overflows a
    double, so every consumer parses it as infinity.
    """
    log = F.struct(
        timestamp.alias("timestamp"),
        device_id.alias("device_id"),
        features.alias("features"),
    )
    text = F.to_json(log, WRITE_OPTIONS)
    return F.regexp_replace(text, _INFINITE_RATE_PATTERN, '_rate":${sign}1e999').cast(
        "binary"
    )


def encode_verdict_payload() -> Column:
    """Encode the four verdict columns as UTF-8 JSON, including null fields."""
    return F.to_json(F.struct(*VERDICT_FIELDS), WRITE_OPTIONS).cast("binary")
