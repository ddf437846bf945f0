"""Table definitions for the warehouse and its source feeds: columns, keys and constraints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(5, 4)


@dataclass(frozen=True)
class Field:
    """A column definition, including constraints that Parquet cannot enforce."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


def build_schema(fields: Iterable[Field]) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition.

    `key` is the business key. `lineage` columns record a row's origin; they are stored
    alongside the fields but never published.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    surrogate_key: str | None = None
    lineage: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def business_columns(self) -> list[str]:
        return [name for name in self.columns if name != self.surrogate_key]

    @property
    def schema(self) -> StructType:
        return build_schema(self.fields)

    @property
    def stored_schema(self) -> StructType:
        return build_schema(self.fields + self.lineage)


CREATED_DATE = Field("created_date", TIME)
RECEIVED_ON = Field("received_on", DAY)


@dataclass(frozen=True, eq=False)
class FeedSpec(TableSpec):
    """A source feed, which may contain multiple record versions per business key."""

    lineage: tuple[Field, ...] = (RECEIVED_ON,)

    @property
    def record_id(self) -> str:
        return self.fields[0].name

    @property
    def version_order(self) -> list[str]:
        """The sort columns that determine the latest version, in order of precedence."""
        excluded = {CREATED_DATE.name, *self.key}
        return [
            CREATED_DATE.name,
            *(name for name in self.columns if name not in excluded),
        ]


LOAN_ID = Field("loan_id", TEXT, required=True, max_length=50)
CUSTOMER_ID = Field("customer_id", ID, required=True)

CUSTOMER_ATTRIBUTES = (
    Field("first_name", TEXT, max_length=50),
    Field("last_name", TEXT, max_length=50),
    Field("dob", DAY),
    Field("email", TEXT, max_length=100),
    Field("phone", TEXT, max_length=20),
    Field("address_line1", TEXT, max_length=100),
    Field("city", TEXT, max_length=50),
    Field("state", TEXT, max_length=50),
    Field("postal_code", TEXT, max_length=20),
    Field("country", TEXT, max_length=50),
)
LOAN_TERMS = (
    Field("interest_rate", RATE),
    Field("loan_term_months", INT),
    Field("loan_type", TEXT, max_length=50),
    Field("channel", TEXT, max_length=50),
    Field("status", TEXT, max_length=50),
)
PAYMENT_DETAILS = (
    Field("principal_component", MONEY),
    Field("interest_component", MONEY),
    Field("late_fee", MONEY),
    Field("payment_status", TEXT, max_length=20),
)

CUSTOMERS = FeedSpec(
    "customer_records",
    (CUSTOMER_ID, *CUSTOMER_ATTRIBUTES, CREATED_DATE),
    key=("customer_id",),
)
ORIGINATIONS = FeedSpec(
    "loan_originations",
    (
        Field("loan_origination_id", ID, required=True),
        LOAN_ID,
        CUSTOMER_ID,
        Field("application_date", DAY),
        Field("approval_date", DAY),
        Field("loan_amount", MONEY),
        *LOAN_TERMS,
        CREATED_DATE,
    ),
    key=("loan_id",),
)
DISBURSEMENTS = FeedSpec(
    "loan_disbursements",
    (
        Field("disbursement_id", ID, required=True),
        LOAN_ID,
        CUSTOMER_ID,
        Field("disbursement_date", DAY),
        Field("disbursed_amount", MONEY),
        Field("disbursement_method", TEXT, max_length=50),
        CREATED_DATE,
    ),
    key=("loan_id",),
)
# Payment keys lead with a numeric column because Spark's sort prefix is the first eight bytes of
# the leading column, and loan IDs all share a common prefix.
REPAYMENTS = FeedSpec(
    "loan_repayments",
    (
        Field("repayment_id", ID, required=True),
        LOAN_ID,
        CUSTOMER_ID,
        Field("payment_date", DAY),
        Field("payment_amount", MONEY),
        *PAYMENT_DETAILS,
        CREATED_DATE,
    ),
    key=("customer_id", "payment_date", "payment_amount", "loan_id"),
)
FEEDS = (CUSTOMERS, ORIGINATIONS, DISBURSEMENTS, REPAYMENTS)

LINE_FIELDS = (Field("file_name", TEXT), Field("line_no", ID), Field("line_text", TEXT))
FILE_LINES = {
    DISBURSEMENTS: TableSpec("disbursement_file_lines", LINE_FIELDS),
    REPAYMENTS: TableSpec("repayment_file_lines", LINE_FIELDS),
}

RUN_LOG = TableSpec(
    "run_log_events",
    (
        Field("log_id", ID, required=True),
        Field("job_name", TEXT),
        Field("run_status", TEXT),
        Field("event_time", TIME),
        Field("notes", TEXT),
    ),
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", INT, required=True),
        Field("calendar_date", DAY, required=True),
        Field("calendar_year", ShortType(), required=True),
        Field("calendar_quarter", ByteType(), required=True),
        Field("calendar_month", ByteType(), required=True),
        Field("month_name", TEXT, required=True),
        Field("day_of_month", ByteType(), required=True),
        Field("day_of_week_name", TEXT, required=True),
    ),
    key=("calendar_date",),
    surrogate_key="date_key",
    lineage=(Field("added_by_load", INT),),
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (Field("customer_key", ID, required=True), *CUSTOMERS.fields),
    key=("customer_id",),
    surrogate_key="customer_key",
)
FACT_LOAN = TableSpec(
    "fact_loan",
    (
        Field("loan_key", ID, required=True),
        LOAN_ID,
        CUSTOMER_ID,
        Field("origination_date_key", INT, required=True),
        Field("disbursement_date_key", INT),
        Field("maturity_date_key", INT),
        Field("approved_amount", MONEY),
        Field("disbursed_amount", MONEY),
        *LOAN_TERMS,
        Field("total_paid_amount", MONEY),
        Field("outstanding_principal", MONEY),
        Field("default_flag", INT),
    ),
    key=("loan_id",),
    surrogate_key="loan_key",
)
FACT_REPAYMENT = TableSpec(
    "fact_repayment",
    (
        Field("repayment_key", ID, required=True),
        LOAN_ID,
        CUSTOMER_ID,
        Field("payment_date_key", INT, required=True),
        Field("payment_amount", MONEY),
        *PAYMENT_DETAILS,
    ),
    key=("customer_id", "payment_date_key", "payment_amount", "loan_id"),
    surrogate_key="repayment_key",
    lineage=(Field("repayment_id", ID), CREATED_DATE),
)
STAR_TABLES = (DIM_DATE, DIM_CUSTOMER, FACT_LOAN, FACT_REPAYMENT)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint. If `blocking`, a violation prevents publication."""

    child: TableSpec
    column: str
    parent: TableSpec
    parent_column: str
    blocking: bool = True


FOREIGN_KEYS = (
    ForeignKey(FACT_LOAN, "customer_id", DIM_CUSTOMER, "customer_id"),
    ForeignKey(FACT_LOAN, "origination_date_key", DIM_DATE, "date_key"),
    ForeignKey(FACT_LOAN, "disbursement_date_key", DIM_DATE, "date_key"),
    ForeignKey(FACT_LOAN, "maturity_date_key", DIM_DATE, "date_key"),
    ForeignKey(FACT_REPAYMENT, "customer_id", DIM_CUSTOMER, "customer_id"),
    ForeignKey(FACT_REPAYMENT, "payment_date_key", DIM_DATE, "date_key"),
    ForeignKey(FACT_REPAYMENT, "loan_id", FACT_LOAN, "loan_id", blocking=False),
)


class LazyTableSet:
    """Tables loaded lazily on first access, so a job reads only those it needs."""

    def __init__(self, open_table: Callable[[TableSpec], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return self._open_table(spec)


class Feeds(LazyTableSet):
    """The four source feeds, raw or staged."""

    def replacing(self, overrides: Mapping[TableSpec, DataFrame]) -> Feeds:
        return Feeds(lambda spec: overrides[spec] if spec in overrides else self[spec])

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def originations(self) -> DataFrame:
        return self[ORIGINATIONS]

    @property
    def disbursements(self) -> DataFrame:
        return self[DISBURSEMENTS]

    @property
    def repayments(self) -> DataFrame:
        return self[REPAYMENTS]


class StarSchema(LazyTableSet):
    """The two dimension tables and two fact tables: stored, published or derived from the feeds.

    `open_days` reads a fact table pruned to an inclusive date range. Pruning is best-effort, so the
    result may include rows outside the range.
    """

    def __init__(
        self,
        open_table: Callable[[TableSpec], DataFrame],
        open_date_range: Callable[[TableSpec, date, date], DataFrame] | None = None,
    ):
        super().__init__(open_table)
        self.open_days = open_date_range or (
            lambda fact, start_date, end_date: self[fact]
        )

    def replacing(self, overrides: Mapping[TableSpec, DataFrame]) -> StarSchema:
        return StarSchema(
            lambda spec: overrides[spec] if spec in overrides else self[spec],
            lambda fact, *date_range: (
                overrides[fact]
                if fact in overrides
                else self.open_days(fact, *date_range)
            ),
        )

    @property
    def dates(self) -> DataFrame:
        return self[DIM_DATE]

    @property
    def customers(self) -> DataFrame:
        return self[DIM_CUSTOMER]

    @property
    def loans(self) -> DataFrame:
        return self[FACT_LOAN]

    @property
    def payments(self) -> DataFrame:
        return self[FACT_REPAYMENT]


class ValidationError(Exception):
    """Raised when data violates a mandatory constraint or one enabled for the run."""
