"""Materialise intermediate tables on shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendmart.folders import ScratchFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_COMPRESSED_WRITE_OPTIONS = {"compression": "zstd"}
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def store(
    df: DataFrame, scratch: ScratchFolder | None = None, compressible: bool = True
) -> DataFrame:
    """Materialise `df` as Parquet and read it back, letting Spark clean up its shuffle files.

    The table has the lifetime of `scratch`, or of the Spark application if none is given. Pass
    `compressible=False` to skip compression for data that is mostly hashes.
    """
    spark = df.sparkSession
    path = ((scratch or ScratchFolder(spark, "corpus")) / uuid4().hex).path
    with _shuffle_cleanup_enabled(spark):
        df.write.options(
            **(
                _COMPRESSED_WRITE_OPTIONS
                if compressible
                else _UNCOMPRESSED_WRITE_OPTIONS
            )
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
