"""The model interface used by scoring jobs, and shared validation for persisted models."""

import math
from collections.abc import Collection, Iterable
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowguard.sources.storage import cached, folder_bytes

# Size limit for a model serialized with the tasks. Checked before collecting it to the driver.
MAX_MODEL_BYTES = 256 << 20
# Estimated memory overhead per row, in addition to its JSON size.
ROW_BYTES = 100
# Parquet tables up to this size are collected without estimating their in-memory size first.
SMALL_TABLE_BYTES = 64 << 10


class ModelError(RuntimeError):
    """Raised when a scaler or model cannot be fitted, loaded or used."""


class ModelTooLarge(ModelError):
    """Raised when a model is too large to be sent to every task."""


class Model(Protocol):
    name: str

    def predict(self, records: DataFrame) -> DataFrame:
        """Add `attack_prediction`: 1 for an attack, 0 for normal traffic, null if undecided."""


def read_parameters(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """Read a model parameter table from Parquet and collect its rows."""
    try:
        table = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        raise ModelError(f"cannot read {path}") from error
    if folder_bytes(spark, path) <= SMALL_TABLE_BYTES:
        return table.collect()
    return collect_parameters(table, path)


def collect_parameters(table: DataFrame, description: str) -> list[Row]:
    """Collect a table of data-dependent size, raising `ModelTooLarge` if it exceeds the limit."""
    with cached(table):
        [size] = table.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + ROW_BYTES)
        ).first()
        require_size_within_limit(size or 0, description)
        return table.collect()


def require_size_within_limit(size: int, description: str) -> None:
    if size > MAX_MODEL_BYTES:
        raise ModelTooLarge(
            f"{description} takes {size} bytes; a model may take {MAX_MODEL_BYTES}"
        )


def require_entries(
    available: Collection[str], required: Iterable[str], description: str
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise ModelError(f"{description} lacks: {', '.join(missing)}")


def require_finite(values: Iterable[float | None], description: str) -> None:
    if not all(value is not None and math.isfinite(value) for value in values):
        raise ModelError(f"{description} holds a missing or infinite number")
