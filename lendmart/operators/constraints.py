"""Database-style constraint checks, implemented as queries that return the violations."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from lendmart.model import Field, TableSpec, ValidationError

MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"
BAD_VALUE = "bad_value"


class ConstraintCheck(NamedTuple):
    """A row-level or field-level check. `applies` is true for rows that violate it."""

    reason: str
    field: Field | None
    applies: Column


class ValidationResult(NamedTuple):
    """Rows with the `reason` and `column_name` of their first violation, or nulls if valid."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(F.isnull("reason")).drop("reason", "column_name")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(F.isnotnull("reason"))


def validate_rows(df: DataFrame, spec: TableSpec) -> ValidationResult:
    """Flag the rows that violate `spec`, and cast all rows to its column types."""
    checks = build_column_checks(df, spec)
    casts = {
        field.name: F.col(field.name).try_cast(field.type) for field in spec.fields
    }
    return ValidationResult(with_first_violation(df, checks).withColumns(casts))


def build_column_checks(df: DataFrame, spec: TableSpec) -> list[ConstraintCheck]:
    """Build the not-null, length and type checks for `df` from `spec`, in column order."""
    source_types = {field.name: field.dataType for field in df.schema}
    if missing_columns := [name for name in spec.columns if name not in source_types]:
        raise ValidationError(
            f"Rows for {spec.name} lack the columns {', '.join(missing_columns)}"
        )
    checks = []
    for field in spec.fields:
        value = F.col(field.name)
        if field.required:
            checks.append(ConstraintCheck(MISSING_VALUE, field, value.isNull()))
        if field.max_length is not None:
            checks.append(
                ConstraintCheck(TOO_LONG, field, F.length(value) > field.max_length)
            )
        if source_types[field.name] != field.type:
            checks.append(
                ConstraintCheck(
                    BAD_VALUE,
                    field,
                    _is_lossy_cast(value, source_types[field.name], field.type),
                )
            )
    return checks


def with_first_violation(df: DataFrame, checks: Sequence[ConstraintCheck]) -> DataFrame:
    """Add the `reason` and `column_name` of the first failed check, or nulls for a valid row."""
    first_failed_index = F.coalesce(
        *(F.when(check.applies, index) for index, check in enumerate(checks))
    )
    reasons = F.lit([check.reason for check in checks])
    column_names = F.lit([check.field and check.field.name for check in checks]).cast(
        "array<string>"
    )
    violation_columns = {
        "reason": F.get(reasons, "_fault"),
        "column_name": F.get(column_names, "_fault"),
    }
    return (
        df.withColumn("_fault", first_failed_index)
        .withColumns(violation_columns)
        .drop("_fault")
    )


def find_column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the invalid rows, repeated once per violation.

    Adds `column_name` and `violation`, plus `max_length` and `actual_length` for length violations.
    """
    checks = build_column_checks(df, spec)
    violations = F.array_compact(
        F.array(*(F.when(check.applies, _violation_struct(check)) for check in checks))
    )
    return df.filter(_any_check_fails(checks)).select("*", F.inline(violations))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`. Nulls compare equal."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts.filter(F.col("row_count") > 1)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values, as `column_name`, `value` (string) and `row_count`.

    All columns are counted in one pass, and partial aggregation reduces a hot value to one row
    per task.
    """
    counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("row_count")
    )
    column_name = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in columns)
    )
    value = F.coalesce(*(F.col(name).cast("string") for name in columns))
    unpivoted = counts.select(
        column_name.alias("column_name"), value.alias("value"), "row_count"
    )
    return unpivoted.filter(F.col("value").isNotNull())


def _any_check_fails(checks: Sequence[ConstraintCheck]) -> Column:
    return reduce(or_, (check.applies for check in checks))


def _is_lossy_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Return whether casting a value would fail or lose precision."""
    converted = value.try_cast(target_type)
    if isinstance(source_type, NumericType):
        return ~converted.try_cast(source_type).eqNullSafe(value)
    return value.isNotNull() & converted.isNull()


def _violation_struct(check: ConstraintCheck) -> Column:
    is_length_check = check.reason == TOO_LONG
    length = F.length(check.field.name) if is_length_check else F.lit(None)
    return F.struct(
        F.lit(check.field.name).alias("column_name"),
        F.lit(check.reason).alias("violation"),
        F.lit(check.field.max_length if is_length_check else None)
        .cast("int")
        .alias("max_length"),
        length.cast("int").alias("actual_length"),
    )
