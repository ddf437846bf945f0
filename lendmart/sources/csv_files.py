"""Number the lines of delivered CSV files and parse them against a feed's schema.

The files are comma-delimited, with a header and no quoting or padding. Spark's CSV reader would
round amounts, parse dates leniently and fail on the first bad header without a line number, so
lines are read as text and validated individually.
"""

from __future__ import annotations

from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from lendmart.folders import Folder, materialize
from lendmart.model import Field, TableSpec
from lendmart.operators.constraints import (
    BAD_VALUE,
    MISSING_VALUE,
    ConstraintCheck,
    ValidationResult,
    with_first_violation,
)
from lendmart.operators.joins import lookup_join
from lendmart.operators.rows import normalize_column_name

BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"

# Only a line feed ends a line; a carriage return stays in the text.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Regular expressions for IDs, valid calendar dates and times of day.
_ID_PATTERN = "[0-9]{1,18}"
_ANY_MONTH = "(?:0[1-9]|1[0-2])"
_LONG_MONTH = "(?:0[13578]|1[02])"
_MONTH_DAY_PATTERN = f"(?:{_ANY_MONTH}-(?:0[1-9]|1[0-9]|2[0-8])|(?!02){_ANY_MONTH}-(?:29|30)|{_LONG_MONTH}-31)"
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = (
    f"(?:[0-9][0-9]{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)"
)
_DATE_PATTERN = (
    f"(?:(?!0000)[0-9]{{4}}-{_MONTH_DAY_PATTERN}|{_LEAP_YEAR_PATTERN}-02-29)"
)
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


class Headers(Enum):
    """How strictly header names must match the schema.

    EXACT accepts only loan_id, CAPITALIZED also accepts LoanID, and ANY ignores case and
    underscores.
    """

    EXACT = auto()
    CAPITALIZED = auto()
    ANY = auto()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder as rows of `file_name`, `line_no` and `line_text`."""
    return number_lines(
        with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(folder))
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and split offset to each line of a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Number the lines of each file from 1, given `with_file_metadata` rows in read order.

    A large file is read in many splits. Each task numbers its own lines and only the per-split
    line counts are combined, so no file has to be shuffled into a single partition.
    """
    indexed_lines = lines.withColumn("place", F.monotonically_increasing_id())
    indexed_lines = materialize(indexed_lines, "lines", scratch)
    split_key = ["file_name", "split_start"]
    split_stats = indexed_lines.groupBy(split_key).agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_key, (last_line_no - F.col("last")).alias("shift")
    )
    return lookup_join(indexed_lines, offsets, split_key).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line_text"
    )


def pascal_case_header(spec: TableSpec) -> str:
    """Return the PascalCase header many senders use, e.g. RepaymentID,LoanID,CustomerID,..."""
    return ",".join(
        name.title().replace("_Id", "ID").replace("_", "") for name in spec.columns
    )


def is_valid_header(spec: TableSpec, header_mode: Headers = Headers.EXACT) -> Column:
    """Return whether the row is line 1 and lists the expected column names in order."""
    actual = _line_content()
    expected = [",".join(spec.columns)]
    if header_mode == Headers.CAPITALIZED:
        expected.append(pascal_case_header(spec))
    elif header_mode == Headers.ANY:
        actual = F.lower(F.replace(actual, F.lit("_")))
        expected = [normalize_column_name(expected[0])]
    return (F.col("line_no") == 1) & actual.isin(expected)


def parse_lines(
    lines: DataFrame, spec: TableSpec, header_mode: Headers = Headers.EXACT
) -> ValidationResult:
    """Validate all lines except valid headers, adding the typed columns of `spec` to valid lines.

    A single regex validates the whole line; only rejected lines are checked field by field.
    """
    is_header = is_valid_header(spec, header_mode)
    files_with_header = lines.filter(is_header).select(
        "file_name", F.lit(True).alias("has_header")
    )
    records = lookup_join(
        lines.filter(~is_header), files_with_header, ["file_name"], "left"
    )
    has_header = F.col("has_header").isNotNull()
    is_valid = F.col("is_valid")
    matches_schema = has_header & _full_match(
        _line_content(), ",".join(map(_field_pattern, spec.fields))
    )
    records = records.withColumns(
        {"fields": F.split(_line_content(), ","), "is_valid": matches_schema}
    )

    raw_values = {
        field: F.get("fields", position) for position, field in enumerate(spec.fields)
    }
    typed_columns = [
        F.when(is_valid & (value != ""), value.try_cast(field.type)).alias(field.name)
        for field, value in raw_values.items()
    ]
    checks = [
        ConstraintCheck(BAD_HEADER, None, ~has_header),
        ConstraintCheck(FIELD_COUNT, None, F.size("fields") != len(raw_values)),
        *(
            ConstraintCheck(MISSING_VALUE, f, v == "")
            for f, v in raw_values.items()
            if f.required
        ),
        *(
            ConstraintCheck(
                BAD_VALUE, f, ~is_valid & ~_full_match(v, _field_pattern(f))
            )
            for f, v in raw_values.items()
        ),
    ]
    validated = with_first_violation(records, checks)
    return ValidationResult(
        validated.select(*lines.columns, *typed_columns, "reason", "column_name")
    )


def _line_content() -> Column:
    """Return the line text with at most one trailing carriage return removed."""
    line = F.col("line_text")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _field_pattern(field: Field) -> str:
    """Return a regex matching valid values of the field. An empty string represents null."""
    match field.type:
        case StringType():
            pattern = f"[^,]{{1,{field.max_length or ''}}}"
        case LongType():
            pattern = _ID_PATTERN
        case DecimalType(precision=precision, scale=scale):
            pattern = rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
        case DateType():
            pattern = _DATE_PATTERN
        case TimestampNTZType():
            pattern = f"{_DATE_PATTERN} {_TIME_PATTERN}"
        case _:
            raise TypeError(f"{field.name} has a type that delivered files cannot hold")
    return pattern if field.required else f"(?:{pattern})?"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
