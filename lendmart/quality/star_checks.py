"""Star schema integrity checks. Each returns violations, so a valid warehouse yields no rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.model import (
    DIM_CUSTOMER,
    FACT_LOAN,
    FACT_REPAYMENT,
    FOREIGN_KEYS,
    STAR_TABLES,
    ForeignKey,
    StarSchema,
    TableSpec,
    ValidationError,
)
from lendmart.operators.constraints import (
    build_column_checks,
    duplicate_keys,
    value_counts,
)
from lendmart.operators.key_filter import find_duplicate_candidates
from lendmart.operators.rows import union_all
from lendmart.plans.balances import (
    find_changed_balances,
    flatten_balance_changes,
    aggregate_payment_totals,
)

DUPLICATE_KEY = "duplicate_key"
NO_PARENT = "no_parent"


def find_foreign_key_violations(
    star: StarSchema, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return orphaned foreign key values and the number of fact rows that reference each."""

    def build_target_struct(fk: ForeignKey) -> Column:
        parent = F.lit(fk.parent.name)
        blocking = F.lit(fk.blocking)
        target = F.struct(parent.alias("parent"), blocking.alias("blocking"))
        return F.when(F.col("column_name") == fk.column, target)

    def count_fk_values(child: TableSpec) -> DataFrame:
        child_fks = [fk for fk in foreign_keys if fk.child is child]
        return value_counts(star[child], [fk.column for fk in child_fks]).withColumns(
            {
                "child_table": F.lit(child.name),
                "target": F.coalesce(*map(build_target_struct, child_fks)),
            }
        )

    fk_counts = union_all(
        map(count_fk_values, dict.fromkeys(fk.child for fk in foreign_keys))
    )
    return (
        fk_counts.select("*", "target.*")
        .join(_parent_key_values(star, foreign_keys), ["value", "parent"], "left_anti")
        .select(
            "child_table",
            F.col("column_name").alias("child_column"),
            F.col("value").alias("missing_value"),
            F.col("row_count").alias("child_rows"),
            "blocking",
        )
    )


def grain_violations(star: StarSchema) -> DataFrame:
    """Return duplicate business keys in the customer, loan and payment tables."""
    star = star.replacing(
        {FACT_REPAYMENT: find_duplicate_candidates(star.payments, FACT_REPAYMENT.key)}
    )
    duplicates = union_all(
        duplicate_keys(star[spec], spec.key).withColumn("table_name", F.lit(spec.name))
        for spec in (DIM_CUSTOMER, FACT_LOAN, FACT_REPAYMENT)
    )
    return duplicates.select(
        "table_name",
        "loan_id",
        "customer_id",
        "payment_date_key",
        "payment_amount",
        "row_count",
    )


def stale_loans(star: StarSchema) -> DataFrame:
    """Return the loans that a status refresh would change, with stored and expected values."""
    changes = find_changed_balances(
        star.loans, aggregate_payment_totals(star.payments, "loan_id")
    )
    return flatten_balance_changes(changes, "stored_", "expected_")


def constraint_violations(star: StarSchema) -> DataFrame:
    """Count the rows that block publication, by table, column and violation type.

    Failed column checks, unique keys and foreign key values are counted in one scan per table.
    """
    blocking_fks = [fk for fk in FOREIGN_KEYS if fk.blocking]

    def find_candidate_violations(spec: TableSpec) -> DataFrame:
        # Payments with a null amount may share a business key, so its uniqueness is not enforced.
        unique_columns = [
            spec.surrogate_key,
            *(() if spec is FACT_REPAYMENT else spec.key),
        ]
        parents = {fk.column: fk.parent.name for fk in blocking_fks if fk.child is spec}
        checks = build_column_checks(star[spec], spec)
        bitmask = sum(
            F.when(check.applies, 1 << bit).otherwise(0)
            for bit, check in enumerate(checks)
        )
        counts = value_counts(
            star[spec].withColumn("faults", bitmask),
            ["faults", *unique_columns, *parents],
        )

        column = F.col("column_name")
        failed_bits = F.when(column == "faults", F.col("value")).cast("int")
        violations = [
            *(
                F.when(
                    F.bit_get(failed_bits, F.lit(bit)) == 1,
                    _violation_struct(check.field.name, check.reason),
                )
                for bit, check in enumerate(checks)
            ),
            *(
                F.when(column == name, _violation_struct(name, DUPLICATE_KEY))
                for name in unique_columns
            ),
            *(
                F.when(
                    column == name, _violation_struct(name, NO_PARENT, parents[name])
                )
                for name in parents
            ),
        ]
        return counts.filter(
            ~column.isin(unique_columns) | (F.col("row_count") > 1)
        ).select(
            F.lit(spec.name).alias("table_name"),
            "value",
            "row_count",
            F.inline(F.array_compact(F.array(*violations))),
        )

    return (
        union_all(map(find_candidate_violations, STAR_TABLES))
        .join(_parent_key_values(star, blocking_fks), ["value", "parent"], "left_anti")
        .groupBy("table_name", "column_name", "violation")
        .agg(F.sum("row_count").alias("row_count"))
    )


def validate_star(star: StarSchema) -> None:
    """Raise `ValidationError` on any not-null, length, unique or blocking foreign key violation."""
    if violations := sorted(constraint_violations(star).collect()):
        messages = (
            f"{count} x {table} {kind} {column}"
            for table, column, kind, count in violations
        )
        raise ValidationError(
            f"The warehouse breaks its constraints: {'; '.join(messages)}"
        )


def _parent_key_values(
    star: StarSchema, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    key_columns = {
        fk.parent: F.col(fk.parent_column).cast("string") for fk in foreign_keys
    }
    return union_all(
        star[parent].select(value.alias("value"), F.lit(parent.name).alias("parent"))
        for parent, value in key_columns.items()
    )


def _violation_struct(column: str, violation: str, parent: str = "") -> Column:
    """Build a candidate violation, which is dropped later if the `parent` table has the value."""
    fields = {"column_name": column, "violation": violation, "parent": parent}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
