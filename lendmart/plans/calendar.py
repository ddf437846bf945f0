"""The calendar dimension and date key lookups.

A calendar is built from Python date ranges, so it has at most 3.7 million narrow rows regardless
of the size of the fact tables. Because of that bound, it is always broadcast in joins.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.dates import date_key

# Default date range of the calendar.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)

_EPOCH = date(1970, 1, 1)
_DAYS_PER_TASK = 100_000


class Calendar:
    """A calendar dimension. Only the dates it contains resolve to a date key."""

    def __init__(self, days: DataFrame):
        self.days = days

    def with_keys(self, df: DataFrame, dates_by_key: Mapping[str, Column]) -> DataFrame:
        """Add a date key column per `dates_by_key` entry, null for dates not in the calendar."""
        for key_name, date_col in dates_by_key.items():
            lookup = self.days.select("calendar_date", "date_key").toDF(
                "_day", key_name
            )
            df = df.join(F.broadcast(lookup), date_col == F.col("_day"), "left").drop(
                "_day"
            )
        return df

    def within(self, df: DataFrame, key_name: str, date_col: Column) -> DataFrame:
        """Keep rows whose `date_col` is in the calendar and add its date key as `key_name`."""
        return self.with_keys(df, {key_name: date_col}).filter(
            F.col(key_name).isNotNull()
        )


class CalendarRange(Calendar):
    """A calendar from `start` through `end`. It has no gaps, so lookups are range checks."""

    def __init__(
        self, spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
    ):
        super().__init__(build_calendar_days(spark, start, end))
        self._bounds = (F.lit(start), F.lit(end))

    def with_keys(self, df: DataFrame, dates_by_key: Mapping[str, Column]) -> DataFrame:
        return df.withColumns(
            {
                key: F.when(col.between(*self._bounds), date_key(col))
                for key, col in dates_by_key.items()
            }
        )

    def within(self, df: DataFrame, key_name: str, date_col: Column) -> DataFrame:
        return df.filter(date_col.between(*self._bounds)).withColumn(
            key_name, date_key(date_col)
        )


def build_calendar_days(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return one calendar row per day from `start` through `end`."""
    if end < start:
        raise ValueError(f"The range ends on {end}, before it starts on {start}")
    first = (start - _EPOCH).days
    last = (end - _EPOCH).days
    epoch_days = spark.range(
        first, last + 1, numPartitions=1 + (last - first) // _DAYS_PER_TASK
    )
    date_col = F.date_from_unix_date(F.col("id").cast("int"))
    return epoch_days.select(
        date_key(date_col).alias("date_key"),
        date_col.alias("calendar_date"),
        F.year(date_col).cast("smallint").alias("calendar_year"),
        F.quarter(date_col).cast("tinyint").alias("calendar_quarter"),
        F.month(date_col).cast("tinyint").alias("calendar_month"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        F.dayofmonth(date_col).cast("tinyint").alias("day_of_month"),
        F.date_format(date_col, "EEEE").alias("day_of_week_name"),
    )


def join_calendar(
    df: DataFrame, days: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    """Inner join `df` to the calendar `days` on `join_key`, adding the given calendar `columns`."""
    return df.join(
        F.broadcast(days.select(F.col("date_key").alias(join_key), *columns)), join_key
    )
