"""Test helpers for building small input datasets and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from lendmart import model
from lendmart.folders import Folder
from lendmart.model import Feeds, StarSchema, TableSpec
from lendmart.plans.calendar import CalendarRange
from lendmart.plans.star import derive_star, with_current_balances

LANDED_TABLES = (*model.FEEDS, *model.FILE_LINES.values(), model.RUN_LOG)

Record = Mapping[str, object]


def make_customer(customer_id=1, **values) -> Record:
    return {"customer_id": customer_id, **values}


def make_origination(loan_id="L1", **values) -> Record:
    defaults = {
        "loan_origination_id": 1,
        "customer_id": 1,
        "approval_date": "2024-01-10",
        "loan_amount": 1000,
        "status": "Approved",
    }
    return {"loan_id": loan_id, **defaults, **values}


def make_disbursement(loan_id="L1", amount=1000, **values) -> Record:
    defaults = {
        "disbursement_id": 1,
        "customer_id": 1,
        "disbursement_date": "2024-01-11",
    }
    return {"loan_id": loan_id, "disbursed_amount": amount, **defaults, **values}


def payment(day="2024-02-10", amount=100, status="OnTime", **values) -> Record:
    defaults = {
        "repayment_id": 1,
        "loan_id": "L1",
        "customer_id": 1,
        "principal_component": amount,
    }
    payment_fields = {
        "payment_date": day,
        "payment_amount": amount,
        "payment_status": status,
    }
    return {**defaults, **payment_fields, **values}


def make_arrow_table(spec: TableSpec, records: Iterable[Record]) -> pa.Table:
    """Build a typed Arrow table. Dates and timestamps may be ISO strings, and amounts any numeric type."""
    schema = spec.stored_schema
    rows = [{"received_on": "2025-01-01", **record} for record in records]
    columns = {
        f.name: [_coerce_value(r.get(f.name), f.dataType) for r in rows] for f in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, spec: TableSpec, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, records), spec.stored_schema)


def make_feeds(
    spark: SparkSession, customers=(), originations=(), disbursements=(), repayments=()
) -> Feeds:
    records_by_feed = dict(
        zip(model.FEEDS, (customers, originations, disbursements, repayments))
    )
    return Feeds(lambda feed: make_dataframe(spark, feed, records_by_feed[feed]))


def make_star(spark: SparkSession, **records) -> StarSchema:
    return with_current_balances(
        derive_star(make_feeds(spark, **records), CalendarRange(spark))
    )


def write_landing(
    landing_dir: Path, tables: Mapping[TableSpec, Iterable[Record]]
) -> str:
    """Write the records to a landing directory and return its path. Omitted tables are written empty."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for spec in LANDED_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec, ())),
            landing_dir / f"{spec.name}.parquet",
        )
    return str(landing_dir)


def embedded_database_url() -> str:
    """Return the JDBC URL of a new in-memory Derby database, which runs in the JVM without a server."""
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as plain tuples, sorted with nulls first."""
    return _sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def run_sql(landing_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in LANDED_TABLES:
            connection.read_parquet(f"{landing_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, landing_dir: str, sql: str) -> None:
    """Assert that `df` matches the SQL result's column names, types and rows, with a tolerance for doubles."""
    actual = df.toArrow()
    expected = run_sql(landing_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}, in {landing_dir}"
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {landing_dir}"


def assert_surrogate_keys(df: DataFrame, key_col: str) -> None:
    keys = [value for (value,) in df.select(key_col).collect()]
    assert len(set(keys)) == len(keys) and all(
        value > 0 for value in keys
    ), f"bad {key_col} values"


@contextmanager
def stopping_at(place: str) -> Iterator[None]:
    """Raise InterruptedError just before committing any write whose table path or tag ends with `place`."""
    original_create_file = Folder.create_file

    def create_file_or_raise(folder: Folder, name: str, text: str = "") -> None:
        if name.startswith("_committed") and (
            folder.path.endswith(place) or name.endswith(place)
        ):
            raise InterruptedError(place)
        original_create_file(folder, name, text)

    with patch.object(Folder, "create_file", create_file_or_raise):
        yield


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and data_type == model.DAY:
        return date.fromisoformat(value)
    if isinstance(value, str) and data_type == model.TIME:
        return datetime.fromisoformat(value)
    return value


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return _sort_nulls_first(zip(*(column.to_pylist() for column in table.columns)))


def _sort_nulls_first(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
