"""Reference SQL definitions for queries with deterministic results.

Each definition is a DuckDB statement over the dataset's tables, stored as `<query>.sql` in the
query's package. It computes the expected result with plain windows and joins, and the tests
compare the Spark output against it. A `-- uses: a, b` directive on the first line includes shared
CTEs from this folder, and `$name` placeholders are substituted from `SNIPPETS`.
"""

from collections.abc import Callable, Sequence
from importlib.resources import files
from string import Template

from flowguard.schema import FIELDS, NUMBER_FIELDS, NUMERIC, RATES, TEXT_FIELDS

_USES_DIRECTIVE = "-- uses:"


def definition_sql(query: Callable) -> str:
    """Return the reference SQL for a query function, with shared CTEs and snippets expanded."""
    sql = files(query.__module__).joinpath(f"{query.__name__}.sql").read_text()
    if sql.startswith(_USES_DIRECTIVE):
        header, _, body = sql.partition("\n")
        cte_names = header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        ctes = ",\n".join(
            files(__name__).joinpath(f"{name}.sql").read_text() for name in cte_names
        )
        sql = f"WITH {ctes}SELECT * FROM (\n{body})"
    return Template(sql).safe_substitute(SNIPPETS)


def _quote_names(fields: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in fields)


def _unnest_sql(fields: Sequence[str], value_type: str) -> str:
    return f"unnest({list(fields)}) AS feature, unnest([{_quote_names(fields)}])::{value_type} AS value"


def _decoded(name: str) -> str:
    """Return SQL that extracts a field from the JSON `doc`, yielding null on a type mismatch."""
    text = f"(doc ->> '$.features.{name}')"
    json_type = f"json_type(doc, '$.features.{name}')"
    if name in TEXT_FIELDS:
        return f'{text} AS "{name}"'
    if name in RATES:
        is_numeric = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR {text} = 'NaN'"
        return f'CASE WHEN {is_numeric} THEN TRY_CAST({text} AS DOUBLE) END AS "{name}"'
    return f"""CASE WHEN {json_type} LIKE '%BIGINT' THEN TRY_CAST({text} AS INTEGER) END AS "{name}\""""


SNIPPETS = {
    "fields": _quote_names(FIELDS),
    "field_list": str(list(FIELDS)),
    "numeric_list": str(list(NUMERIC)),
    "number_list": str(list(NUMBER_FIELDS)),
    "text_list": str(list(TEXT_FIELDS)),
    "each_numeric": _unnest_sql(NUMERIC, "DOUBLE"),
    "each_number": _unnest_sql(NUMBER_FIELDS, "DOUBLE"),
    "each_text": _unnest_sql(TEXT_FIELDS, "VARCHAR"),
    "decoded_fields": ", ".join(map(_decoded, FIELDS)),
    "typed_cells": ", ".join(
        f"cells[{position}]"
        + (
            ""
            if name in TEXT_FIELDS
            else "::DOUBLE" if name in RATES else "::DOUBLE::INTEGER"
        )
        + f' AS "{name}"'
        for position, name in enumerate(FIELDS, start=1)
    ),
    "scaled_numeric": ", ".join(
        f"""CASE WHEN isfinite("{name}"::DOUBLE) THEN ("{name}" - means['{name}'])"""
        f""" / divisors['{name}'] END AS "{name}\""""
        for name in NUMERIC
    ),
    "arrived_at": "make_timestamp(epoch_us(arrived_at))",
    "event_time": (
        "CASE WHEN regexp_full_match(timestamp, "
        r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)') "
        "THEN make_timestamp(epoch_us(TRY_CAST(timestamp AS TIMESTAMPTZ))) END"
    ),
}
