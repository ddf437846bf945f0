"""Input deliveries, each holding one source's data for one feed."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from operator import getitem

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.folders import materialize
from lendmart.model import FEEDS, FILE_LINES, Feeds, FeedSpec
from lendmart.operators.constraints import ValidationResult, validate_rows
from lendmart.operators.rows import align_column_names
from lendmart.sources.csv_files import Headers, is_valid_header, parse_lines, read_lines
from lendmart.sources.database import Database
from lendmart.sources.landing import read_landed


@dataclass(frozen=True)
class Delivery:
    """Typed rows for a feed, loaded lazily by calling `read`."""

    source: str
    feed: FeedSpec
    read: Callable[[], DataFrame]

    def records(self) -> DataFrame:
        """Return the raw input, one row per record."""
        return self.read()

    def validated(self) -> ValidationResult:
        """Return the accepted and rejected records, with a `source_table` column added."""
        validated_df = self._validate(self.read()).rows
        return ValidationResult(
            validated_df.withColumn("source_table", F.lit(self.source))
        )

    def _validate(self, df: DataFrame) -> ValidationResult:
        return validate_rows(align_column_names(df, self.feed.columns), self.feed)


@dataclass(frozen=True)
class LineDelivery(Delivery):
    """Numbered lines from CSV files. Every line except a valid header counts as a record."""

    headers: Headers = Headers.EXACT

    def records(self) -> DataFrame:
        return self.read().filter(~is_valid_header(self.feed, self.headers))

    def _validate(self, df: DataFrame) -> ValidationResult:
        return parse_lines(df, self.feed, self.headers)


def deliveries_from_feeds(feeds: Feeds) -> list[Delivery]:
    return [Delivery(feed.name, feed, partial(getitem, feeds, feed)) for feed in FEEDS]


def delivery_from_landed_table(
    spark: SparkSession, landing_path: str, feed: FeedSpec
) -> Delivery:
    return Delivery(feed.name, feed, partial(read_landed, spark, landing_path, feed))


def delivery_from_landed_lines(
    spark: SparkSession, landing_path: str, feed: FeedSpec
) -> Delivery:
    lines_spec = FILE_LINES[feed]
    return LineDelivery(
        lines_spec.name, feed, partial(read_landed, spark, landing_path, lines_spec)
    )


def deliveries_from_landing(spark: SparkSession, landing_path: str) -> list[Delivery]:
    """Create deliveries for a landing area's four typed tables and two tables of CSV lines."""
    return [
        *(delivery_from_landed_table(spark, landing_path, feed) for feed in FEEDS),
        *(delivery_from_landed_lines(spark, landing_path, feed) for feed in FILE_LINES),
    ]


def delivery_from_parquet(spark: SparkSession, path: str, feed: FeedSpec) -> Delivery:
    """Create a delivery from Parquet files. Values that don't fit the feed's types are rejected."""
    return Delivery(path, feed, partial(spark.read.parquet, path))


def delivery_from_csv(
    spark: SparkSession,
    folder: str,
    feed: FeedSpec,
    header_mode: Headers = Headers.CAPITALIZED,
) -> Delivery:
    """Create a delivery from a folder of CSV files."""
    read = cache(partial(read_lines, spark, folder))
    return LineDelivery(folder, feed, read, header_mode)


def delivery_from_database(
    spark: SparkSession, database: Database, table: str, feed: FeedSpec
) -> Delivery:
    """Create a delivery from a database table, read once so staging and its summary see the same rows."""

    @cache
    def read() -> DataFrame:
        return materialize(database.read(spark, table, feed.record_id), "extract")

    return Delivery(table, feed, read)
