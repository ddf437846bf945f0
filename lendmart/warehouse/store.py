"""Storage layout of the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart import model
from lendmart.folders import Folder, ScratchFolder
from lendmart.functions.dates import key_year_month
from lendmart.model import (
    Feeds,
    FeedSpec,
    Field,
    StarSchema,
    TableSpec,
    ValidationError,
    build_schema,
)
from lendmart.monitoring.run_log import RunLog
from lendmart.plans.calendar import Calendar
from lendmart.plans.case_folding import normalize_feed_loan_ids
from lendmart.sources.tables import KeyedTable, Table
from lendmart.sources.versions import VersionedFolder
from lendmart.warehouse.staging_tables import StagingTable
from lendmart.warehouse.surrogate_tables import ShardedTable, SurrogateKeyTable

DEFAULT_BUCKETS = 8

_SKIPPED_FIELDS = (
    Field("source_table", model.TEXT),
    Field("record_id", model.ID),
    model.LOAN_ID,
    model.CUSTOMER_ID,
    Field("business_date", model.DAY),
    Field("amount", model.MONEY),
    Field("reason", model.TEXT),
    Field("repayment", model.REPAYMENTS.schema),
)


class Warehouse:
    """The staging, star schema, quarantine and run log tables under one root folder.

    Payments are partitioned by month; other keyed tables are hash-partitioned by key into `buckets`
    buckets. The bucket count is persisted when first set and cannot change once there is data.
    If it divides the number of shuffle partitions, each task writes to only one bucket.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.log = RunLog(self.folder / "run_log")
        self.runs = VersionedFolder(self.folder / "runs")
        star_dir = self.folder / "star"
        keyed_specs = (model.DIM_CUSTOMER, model.FACT_LOAN, model.FACT_REPAYMENT)
        self.buckets = int(
            self._settled("buckets", buckets, DEFAULT_BUCKETS, keyed_specs)
        )
        self.dates = Table(star_dir / model.DIM_DATE.name, model.DIM_DATE.stored_schema)
        self.customers = SurrogateKeyTable(
            star_dir, model.DIM_CUSTOMER, self._bucket("customer_id")
        )
        self.loans = SurrogateKeyTable(
            star_dir, model.FACT_LOAN, self._bucket("loan_id")
        )
        month = key_year_month("payment_date_key")
        self.payments = ShardedTable(star_dir, model.FACT_REPAYMENT, month)
        quarantine_dir = self.folder / "quarantine"
        self.skipped = Table(quarantine_dir / "facts", build_schema(_SKIPPED_FIELDS))
        self.skipped_by_streams = Table(
            quarantine_dir / "streamed_facts", build_schema(_SKIPPED_FIELDS)
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared storage for the lifetime of the Spark application."""
        return cls(spark, ScratchFolder(spark, "warehouse").path)

    def ignore_case(self) -> None:
        """Make all subsequent loads and streams match loan ids and statuses case-insensitively."""
        self._settled(
            "case", "ignored", "exact", (model.FACT_LOAN, model.FACT_REPAYMENT)
        )

    def ignores_case(self) -> bool:
        return self.folder.note("case") == "ignored"

    def spelled(self, feeds: Feeds) -> Feeds:
        """Return the feeds, with loan ids normalized if this warehouse is case-insensitive."""
        return normalize_feed_loan_ids(feeds) if self.ignores_case() else feeds

    def staging(self, feed: FeedSpec) -> StagingTable:
        return StagingTable(self.folder / "staging", feed)

    def set_aside(self, feed: FeedSpec) -> StagingTable:
        """Return the quarantine table for records rejected outside an ingest, e.g. by a stream."""
        return StagingTable(self.folder / "quarantine", feed)

    def rejected(self, feed: FeedSpec) -> DataFrame:
        """Return the records and lines that failed validation, with their rejection reasons."""
        return (
            self.staging(feed).rejected().unionByName(self.set_aside(feed).rejected())
        )

    def derived(
        self, name: str, fields: Sequence[Field], key: Sequence[str]
    ) -> KeyedTable:
        """Return a derived table that a job maintains alongside the star schema."""
        folder = self.folder / "derived" / name
        return KeyedTable(
            folder, build_schema(fields), key, partition=self._bucket(key[0])
        )

    @property
    def star_tables(self) -> dict[TableSpec, Table]:
        tables = (self.dates, self.customers, self.loans, self.payments)
        return dict(zip(model.STAR_TABLES, tables))

    def create_tables(self) -> None:
        """Create any missing staging and star schema tables as empty tables."""
        for table in (*map(self.staging, model.FEEDS), *self.star_tables.values()):
            table.create()

    def obsolete_paths(self) -> list[str]:
        """List superseded table versions, which can be expired once no running job reads them."""
        layer_dirs = [
            self.folder / name for name in ("staging", "quarantine", "star", "derived")
        ]
        table_dirs = [
            layer_dir / name for layer_dir in layer_dirs for name in layer_dir.names()
        ]
        table_dirs.append(self.folder / "run_log")
        return [
            path
            for table_dir in table_dirs
            for path in VersionedFolder(table_dir).obsolete_paths()
        ]

    def calendar(self) -> Calendar:
        """Return the stored calendar. Raise if it is missing, as every fact would be skipped."""
        if not self.dates.tags():
            raise ValidationError(
                f"Load the calendar of {self.folder.path} before any facts"
            )
        return Calendar(self.dates.read())

    def staged_feeds(self) -> Feeds:
        return Feeds(lambda feed: self.staging(feed).read())

    def star(self) -> StarSchema:
        return StarSchema(lambda spec: self.star_tables[spec].read())

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(self.buckets))

    def _settled(
        self,
        setting: str,
        requested: object,
        default: object,
        affected_specs: Sequence[TableSpec],
    ) -> str:
        """Resolve a write-once setting, which can be set only before affected tables are written."""
        persisted = self.folder.note(setting)
        current = persisted or str(default)
        if requested is None or str(requested) == current:
            return current
        if persisted or any(
            VersionedFolder(self.folder / "star" / spec.name).head()
            for spec in affected_specs
        ):
            raise ValidationError(
                f"{self.folder.path} was set up with {setting} {current}"
            )
        self.folder.leave_note(setting, requested)
        return str(requested)
