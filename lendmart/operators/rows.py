"""Helpers for conforming schemas, unioning DataFrames and repeating rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_others: bool = False
) -> DataFrame:
    """Reorder and cast columns to match `schema`. An invalid cast fails under ANSI mode."""
    source_types = {field.name: field.dataType for field in df.schema}
    schema_columns = [
        (
            field.name
            if source_types.get(field.name) == field.dataType
            else F.col(field.name).cast(field.dataType).alias(field.name)
        )
        for field in schema
    ]
    extra_columns = (
        [name for name in source_types if name not in schema.names]
        if keep_others
        else []
    )
    return df.select(*schema_columns, *extra_columns)


def normalize_column_name(name: str) -> str:
    """Lowercase a column name and remove underscores, so that LoanID and loan_id match."""
    return name.replace("_", "").lower()


def align_column_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rename each column to the entry of `names` that it matches by `normalize_column_name`."""
    canonical_names = {normalize_column_name(name): name for name in names}
    return df.toDF(
        *(canonical_names.get(normalize_column_name(name), name) for name in df.columns)
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    missing_columns = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_column: str, block: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, then drop that column.

    Copies are generated in blocks, so a row with a very large count is expanded by many tasks.
    """
    count = F.col(count_column)
    block_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(block)))
    blocks = df.filter(count > 0).withColumn("_start", block_starts)
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(F.lit(block), count - F.col("_start")))
    )
    repartitioned = blocks.repartition(*blocks.columns)
    return repartitioned.withColumn("_copy", copy_index).drop(
        count_column, "_start", "_copy"
    )
