"""Readers for the landing area, a folder with one Parquet table (`<name>.parquet`) per feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.model import RECEIVED_ON, Feeds, TableSpec


def read_landed(spark: SparkSession, landing: str, spec: TableSpec) -> DataFrame:
    """Read a table from the landing area using its declared schema."""
    return spark.read.schema(spec.stored_schema).parquet(
        f"{landing}/{spec.name}.parquet"
    )


def read_landed_feeds(spark: SparkSession, landing: str) -> Feeds:
    return Feeds(lambda spec: read_landed(spark, landing, spec))


def split_by_arrival(feeds: Feeds, cutoff: date) -> tuple[Feeds, Feeds]:
    """Split the feeds into rows received before `cutoff` and rows received on or after it."""
    is_before_cutoff = F.col(RECEIVED_ON.name) < F.lit(cutoff)
    return (
        Feeds(lambda spec: feeds[spec].filter(is_before_cutoff)),
        Feeds(lambda spec: feeds[spec].filter(~is_before_cutoff)),
    )
