"""Validation and loading of headerless CSV files of labelled connection records.

Every comma is a delimiter; quoting is not supported. Each line has 43 cells: the record fields and
an unused difficulty level. Loading is all-or-nothing per file: a single line with too many cells
or an invalid number rejects that file, while the other files still load.
"""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.costly import isolate_codegen, prevent_filter_pushdown
from flowguard.functions.literals import array_literal, lookup_by_index
from flowguard.operators.ordered import add_row_number
from flowguard.operators.salting import broadcast_or_salted_join
from flowguard.schema import FIELDS, field_type
from flowguard.sources.storage import materialize, write_table

log = logging.getLogger(__name__)

CELLS_PER_LINE = len(FIELDS) + 1

# Cell values that are parsed as null, including in string fields.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_TYPES = [field_type(name).simpleString() for name in FIELDS]
_DECIMAL_PATTERN = r"\A *+[+-]?+(\d++(\.\d*+)?+|\.\d++)([eE][+-]?+\d++)?+ *+\z"
_DECIMAL_PARTS_PATTERN = r"\A[ +-]*+(\d*+)\.?(\d*+)[eE]?([+-]?\d*+)"
_NULL_MARKER_PATTERN = "|".join(map(re.escape, NULL_MARKERS))
_FAST_PATH_CELL_PATTERNS = {
    "int": rf"\d{{1,9}}+|{_NULL_MARKER_PATTERN}",
    "double": rf"\d++\.\d++|{_NULL_MARKER_PATTERN}",
    "string": "[^,]*+",
}
_FAST_PATH_LINE_PATTERN = (
    r"\A"
    + "".join(f"(?:{_FAST_PATH_CELL_PATTERNS[kind]})," for kind in _TYPES)
    + r"[^,]*+\z"
)


@dataclass(frozen=True)
class LoadReport:
    records: DataFrame
    records_loaded: int
    refused_files: DataFrame
    files_refused: int


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files as `line_id` (unique, ascending within a file), `file_name` and `line`.

    No data is copied. The IDs depend on the scan's file splits, so they are stable only within one
    scan. Loading and validation persist them in the same pass that reads them.
    """
    return spark.read.text(list(paths)).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `blank`, `cell_count`, `fault` ('too_many_cells', 'bad_number' or null), `bad_field`.

    A single fast-path regex accepts typical lines; only the rest are validated cell by cell.
    """
    cells = F.when(
        ~F.col("line").rlike(_FAST_PATH_LINE_PATTERN) & ~_is_blank(),
        F.split("line", ","),
    )
    cell_count = F.coalesce(F.array_size("_cells"), F.lit(CELLS_PER_LINE))
    type_matches = F.zip_with(
        "_cells", array_literal(_TYPES, "string"), _cell_matches_type
    )
    first_invalid_field = lookup_by_index(
        FIELDS, "string", F.array_position(type_matches, False).cast("int") - 1
    )
    error_reason = F.when(F.col("cell_count") > CELLS_PER_LINE, "too_many_cells").when(
        F.col("bad_field").isNotNull(), "bad_number"
    )
    return (
        lines.withColumn("_cells", prevent_filter_pushdown(cells))
        .withColumns(
            {
                "blank": _is_blank(),
                "cell_count": F.when(~_is_blank(), cell_count),
                "bad_field": F.when(cell_count <= CELLS_PER_LINE, first_invalid_field),
            }
        )
        .withColumn("fault", error_reason)
        .drop("_cells")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed records, padding short lines with nulls."""
    null_markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    # In a valid line, any non-numeric value in a numeric field must be a null marker.
    conversions = {
        "string": f"if({{0}} IN ({null_markers_sql}), NULL, {{0}})",
        "double": "nanvl(try_cast({0} AS double), NULL)",
        "int": "try_cast(try_cast({0} AS double) AS int)",
    }
    fields = (
        F.expr(f"{conversions[kind].format(f'get(cells, {position})')} AS `{name}`")
        for position, (name, kind) in enumerate(zip(FIELDS, _TYPES))
    )
    tokenized = lines.filter(~_is_blank()).withColumn("cells", F.split("line", ","))
    return tokenized.select(
        isolate_codegen(F.col("line_id")).alias("line_id"), "file_name", *fields
    )


def load_records(lines: DataFrame, output: str) -> LoadReport:
    """Write the records from accepted files and the names of rejected files.

    The output tables are `<output>/records` and `<output>/refused_files`.
    """
    invalid_lines = validate_lines(lines).filter(F.col("fault").isNotNull())
    rejected_files = invalid_lines.groupBy("file_name").agg(
        F.count("*").alias("faulty_lines")
    )
    rejected_files, rejected_count = _write_and_count(
        rejected_files, f"{output}/refused_files"
    )
    accepted_lines = (
        broadcast_or_salted_join(lines, rejected_files, ["file_name"], "left_anti")
        if rejected_count
        else lines
    )
    records, record_count = _write_and_count(
        parse_lines(accepted_lines), f"{output}/records"
    )
    report = LoadReport(records, record_count, rejected_files, rejected_count)
    log.info("loaded %d records into %s/records", report.records_loaded, output)
    if report.files_refused:
        log.warning(
            "refused %d files, listed in %s/refused_files", report.files_refused, output
        )
    return report


def validate_files(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Return a per-file validation report and write invalid lines to `quarantine_path`."""
    is_invalid = F.col("fault").isNotNull()
    validated = materialize(
        validate_lines(lines).withColumn("line", F.when(is_invalid, F.col("line")))
    )
    file_stats = materialize(
        validated.groupBy("file_name").agg(
            F.count("*").alias("line_count"),
            F.count_if("blank").alias("blank_lines"),
            F.count_if(F.col("cell_count") < CELLS_PER_LINE).alias("short_lines"),
            F.count_if(F.col("cell_count") > CELLS_PER_LINE).alias("long_lines"),
            F.count("bad_field").alias("bad_number_lines"),
            (F.count("fault") == 0).alias("accepted"),
        )
    )
    rejected_file_lines = broadcast_or_salted_join(
        validated, file_stats.filter("NOT accepted"), ["file_name"], "left_semi"
    )
    numbered = add_row_number(
        rejected_file_lines, ["file_name"], ["line_id"], "position"
    )
    invalid_lines = numbered.filter(is_invalid).select(
        "file_name", "position", F.col("fault").alias("reason"), "bad_field", "line"
    )
    first_errors = (
        write_table(invalid_lines, quarantine_path)
        .groupBy("file_name")
        .agg(
            F.min("position").alias("first_faulty_line"),
            F.min_by("bad_field", "position").alias("first_bad_field"),
        )
    )
    report = file_stats.join(first_errors, "file_name", "left")
    return report.select(
        *(name for name in report.columns if name != "accepted"), "accepted"
    )


def _write_and_count(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    observation = Observation()
    return (
        write_table(df.observe(observation, F.count("*").alias("rows")), path),
        observation.get["rows"],
    )


def _is_blank() -> Column:
    return F.trim("line") == ""


def _cell_matches_type(cell: Column, kind: Column) -> Column:
    is_int32 = _is_integer(cell) & cell.try_cast("double").between(-(2**31), 2**31 - 1)
    needs_validation = kind.isin("int", "double") & ~cell.isin(*NULL_MARKERS)
    is_valid_number = cell.rlike(_DECIMAL_PATTERN) & ((kind == "double") | is_int32)
    return F.when(needs_validation, is_valid_number).otherwise(True)


def _is_integer(decimal: Column) -> Column:
    """Check whether a decimal string represents an integer.

    Uses the digits and exponent because casting to double would round away a tiny fractional part.
    """
    integer_part, fractional_part, exponent = (
        F.regexp_extract(decimal, _DECIMAL_PARTS_PATTERN, n) for n in (1, 2, 3)
    )
    significant_digits = F.length(
        F.rtrim(F.concat(integer_part, fractional_part), F.lit("0"))
    )
    integer_digits = F.length(integer_part) + F.zeroifnull(exponent.try_cast("double"))
    return (significant_digits == 0) | (significant_digits <= integer_digits)
