"""Run-log reports over the `run_log_events` table of a landing area."""

from pyspark.sql import DataFrame, SparkSession

from lendmart.model import RUN_LOG
from lendmart.monitoring import runs
from lendmart.sources.landing import read_landed


def run_history(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per load run with its outcome, ranked from newest to oldest."""
    return runs.build_run_history(read_landed(spark, landing, RUN_LOG))


def run_reliability(spark: SparkSession, landing: str) -> DataFrame:
    """Return monthly failures, unfinished runs, successful days and median duration per job."""
    return runs.compute_run_reliability(read_landed(spark, landing, RUN_LOG))
