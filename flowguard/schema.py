"""Schema definitions and field groups for connection records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Connection record fields, in the order in which they appear in files and messages.
FIELDS = tuple("""
    duration protocol_type service flag src_bytes dst_bytes land wrong_fragment urgent
    hot num_failed_logins logged_in num_compromised root_shell su_attempted num_root
    num_file_creations num_shells num_access_files num_outbound_cmds is_host_login is_guest_login
    count srv_count serror_rate srv_serror_rate rerror_rate srv_rerror_rate
    same_srv_rate diff_srv_rate srv_diff_host_rate
    dst_host_count dst_host_srv_count dst_host_same_srv_rate dst_host_diff_srv_rate
    dst_host_same_src_port_rate dst_host_srv_diff_host_rate dst_host_serror_rate
    dst_host_srv_serror_rate dst_host_rerror_rate dst_host_srv_rerror_rate
    label
    """.split())

CATEGORICAL = ("protocol_type", "service", "flag")
BINARY = ("land", "logged_in", "is_host_login", "is_guest_login")
TEXT_FIELDS = (*CATEGORICAL, "label")
NUMBER_FIELDS = tuple(name for name in FIELDS if name not in TEXT_FIELDS)
NUMERIC = tuple(name for name in NUMBER_FIELDS if name not in BINARY)
RATES = tuple(name for name in NUMERIC if name.endswith("_rate"))
COUNTERS = tuple(name for name in NUMERIC if name not in RATES)

# Model input columns, in order, and the prediction output column.
NUMBER_INPUTS = (*NUMERIC, *BINARY)
MODEL_INPUTS = (*NUMBER_INPUTS, *CATEGORICAL)
PREDICTION = "attack_prediction"

NORMAL_LABEL = "normal"
NO_LABEL = "N/A"
ATTACK = "ATTACK"
NORMAL = "NORMAL"

VERDICT_FIELDS = ("device_id", "timestamp", "status", "original_label")


class SchemaError(ValueError):
    """Raised when a table is missing required columns."""


def field_type(name: str) -> DataType:
    if name in TEXT_FIELDS:
        return StringType()
    return DoubleType() if name in RATES else IntegerType()


def record_schema(fields: Iterable[str] = FIELDS) -> StructType:
    return StructType([StructField(name, field_type(name)) for name in fields])


def log_schema(fields: Iterable[str] = FIELDS) -> StructType:
    """Return the schema of a device's JSON log message, which contains one record."""
    envelope = (
        StructType().add("timestamp", StringType()).add("device_id", StringType())
    )
    return envelope.add("features", record_schema(fields))


def verdict_schema() -> StructType:
    """Return the schema of the JSON verdict that the scoring job publishes for each log."""
    return StructType([StructField(name, StringType()) for name in VERDICT_FIELDS])


RECORD_DDL = ", ".join(f"`{name}` {field_type(name).simpleString()}" for name in FIELDS)
VERDICT_DDL = ", ".join(f"`{name}` string" for name in VERDICT_FIELDS)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise `SchemaError` if `df` is missing a required column, without reading any data.

    `description` identifies the DataFrame in the error message.
    """
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{description} lacks the columns: {', '.join(missing_columns)}"
        )
