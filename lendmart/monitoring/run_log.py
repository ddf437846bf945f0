"""An append-only log with one event when a run starts and one when it ends."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.folders import Folder
from lendmart.model import RUN_LOG
from lendmart.sources.tables import Table

STARTED = "Started"
COMPLETED = "Completed"
FAILED = "Failed"
CANCELLED = "Cancelled"


@dataclass
class RunOutcome:
    """The status and notes to log when a run ends."""

    status: str
    notes: str | None

    def cancel(self, notes: str) -> None:
        self.status, self.notes = CANCELLED, notes


class RunLog:
    def __init__(self, folder: Folder):
        self._table = Table(folder, RUN_LOG.schema)

    def events(self) -> DataFrame:
        return self._table.read()

    @contextmanager
    def run(self, job_name: str, notes: str | None = None) -> Iterator[RunOutcome]:
        """Log the start and outcome of the wrapped block. A killed run has only a start event.

        A failure is logged with `notes`, followed by the exception type and full message.
        """
        log_id = self._table.versions.next_number()
        self._record(log_id, job_name, RunOutcome(STARTED, notes))
        outcome = RunOutcome(COMPLETED, notes)
        try:
            yield outcome
        except BaseException as error:
            status = FAILED if isinstance(error, Exception) else CANCELLED
            message_parts = filter(None, (notes, type(error).__name__, str(error)))
            outcome = RunOutcome(status, ": ".join(message_parts))
            raise
        finally:
            self._record(log_id, job_name, outcome)

    def _record(self, log_id: int, job_name: str, outcome: RunOutcome) -> None:
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        values = zip(
            RUN_LOG.columns, (log_id, job_name, outcome.status, now, outcome.notes)
        )
        single_row_df = self._table.spark.range(1, numPartitions=1)
        self._table.append(
            single_row_df.select([F.lit(value).alias(name) for name, value in values])
        )
