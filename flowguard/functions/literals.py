"""Literals for generated expressions.

Arrays and maps are serialized as one JSON string that Spark constant-folds into a single literal.
Building them element by element would cost one JVM call and one plan node per value.
"""

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(entries: Mapping[str, object], value_type: str) -> Column:
    return F.map_from_arrays(
        array_literal(entries, "string"), array_literal(entries.values(), value_type)
    )


def lookup_by_index(values: Iterable, element_type: str, index: Column | str) -> Column:
    """Return the value at a zero-based index, or null if out of bounds."""
    return F.get(array_literal(values, element_type), index)


def index_of(vocabulary: Sequence[str], text: Column) -> Column:
    """Return the zero-based index of `text` in `vocabulary` in constant time, or null if absent.

    Spark map lookups are linear scans, so this builds a hash table with a small map per bucket.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(len(vocabulary) + 1)]
    for index, term in enumerate(vocabulary):
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = index
    bucket_id = (F.crc32(text.cast("binary")) % len(buckets)).cast("int")
    return F.try_element_at(
        lookup_by_index(buckets, "map<string, int>", bucket_id), text
    )


def double_sql(value: float) -> str:
    return f"({float(value)!r}D)"


def double_lookup_sql(values: Iterable[float], index_sql: str) -> str:
    """Build SQL that returns the value at a zero-based index, or 0 if out of bounds."""
    values_json = json.dumps([float(value) for value in values])
    return (
        f"coalesce(get(from_json('{values_json}', 'array<double>'), {index_sql}), 0D)"
    )
