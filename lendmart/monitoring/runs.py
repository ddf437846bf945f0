"""Reports on the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.monitoring.run_log import COMPLETED, FAILED, STARTED
from lendmart.operators.numbering import with_row_number


def collapse_run_events(events: DataFrame) -> DataFrame:
    """Return one row per run with its earliest start and latest end event.

    A run with no end event has the status Started.
    """
    status = F.col("run_status")
    end_event = F.when(status != STARTED, F.struct("event_time", "run_status", "notes"))
    runs = events.groupBy("log_id").agg(
        F.max("job_name").alias("job_name"),
        F.min(F.when(status == STARTED, F.col("event_time"))).alias("run_started"),
        F.max(end_event).alias("ending"),
        F.max("notes").alias("any_notes"),
    )
    notes = F.when(F.col("ending").isNull(), F.col("any_notes")).otherwise(
        F.col("ending.notes")
    )
    return runs.select(
        "log_id",
        "job_name",
        F.coalesce("ending.run_status", F.lit(STARTED)).alias("run_status"),
        "run_started",
        F.col("ending.event_time").alias("run_ended"),
        notes.alias("notes"),
    )


def build_run_history(events: DataFrame) -> DataFrame:
    """Return one row per run with a `recency` rank, where 1 is the most recent."""
    return with_row_number(collapse_run_events(events), [F.desc("log_id")], "recency")


def compute_run_reliability(events: DataFrame) -> DataFrame:
    """Aggregate run counts by status, successful days and median duration per job and month.

    The median covers completed runs only.
    """
    status = F.col("run_status")
    started_at = F.col("run_started")
    ended_at = F.col("run_ended")
    is_completed = status == COMPLETED
    start_date = started_at.cast("date")
    duration_seconds = (ended_at - started_at).cast("decimal(20,6)").cast("double")
    return (
        collapse_run_events(events)
        .filter(started_at.isNotNull())
        .groupBy("job_name", F.trunc(start_date, "month").alias("month_start"))
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(is_completed).alias("completed_count"),
            F.count_if(status == FAILED).alias("failed_count"),
            F.count_if(status == STARTED).alias("unfinished_count"),
            F.count_distinct(F.when(is_completed, start_date)).alias("days_completed"),
            F.median(
                F.when(is_completed & (ended_at >= started_at), duration_seconds)
            ).alias("median_seconds"),
        )
    )
