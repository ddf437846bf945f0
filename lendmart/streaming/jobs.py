"""Streaming jobs. Each monitors input folders, starts immediately and returns its running query.

They update the same tables that the daily load writes and reports read. A file is read once, as
soon as it is discovered, so move it into the folder only when it is complete. If a stream and
another job write to a table concurrently, the one that commits later fails and can be restarted.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendmart.folders import ScratchFolder, materialize
from lendmart.model import (
    CUSTOMERS,
    DISBURSEMENTS,
    ORIGINATIONS,
    REPAYMENTS,
    Feeds,
    FeedSpec,
)
from lendmart.operators.constraints import ValidationResult
from lendmart.operators.rows import empty_dataframe, union_all
from lendmart.session import run_concurrently
from lendmart.sources.csv_files import Headers, number_lines
from lendmart.staging.deliveries import Delivery, LineDelivery
from lendmart.streaming.runner import Pace, start, read_feed_stream, read_line_stream
from lendmart.warehouse import incremental
from lendmart.warehouse.incremental import PaymentView
from lendmart.warehouse.loan_changes import upsert_loans
from lendmart.warehouse.store import Warehouse


@dataclass(frozen=True)
class Source:
    """A feed's input folder, read as CSV if `headers` is set and as Parquet otherwise."""

    feed: FeedSpec
    folder: str
    headers: Headers | None = None

    @property
    def name(self) -> str:
        return f"{self.feed.name}_csv" if self.headers else self.feed.name


def stream_feeds(
    warehouse: Warehouse,
    sources: Sequence[Source],
    views: Sequence[PaymentView] = (),
    pace: Pace = Pace(),
    screened: bool = False,
    opening_balances: bool = False,
) -> StreamingQuery:
    """Incrementally update the star schema and `views`. Records may arrive out of order.

    If `screened`, records that a daily load would reject or skip are quarantined, and facts stay
    there until their customer arrives. Otherwise only CSV lines are validated, and facts with
    unknown customers are stored and block publication. With `opening_balances`, loans are stored
    with no payments applied.
    """
    sources_by_name = dict(sorted({source.name: source for source in sources}.items()))
    if not 0 < len(sources_by_name) == len(sources):
        raise ValueError(
            "A stream takes one or more folders, at most one per feed and format"
        )
    sources_by_feed = defaultdict(list)
    for source in sources:
        sources_by_feed[source.feed].append(source)

    def read_source(source: Source) -> DataFrame:
        if source.headers:
            return read_line_stream(warehouse.spark, source.folder, pace)
        return read_feed_stream(warehouse.spark, source.folder, source.feed, pace)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with ScratchFolder(warehouse.spark, "batch") as scratch:
            micro_batch = _MicroBatch(
                warehouse, views, screened, opening_balances, tag, scratch
            )
            tasks = (
                partial(micro_batch.accepted, *item, batch_df)
                for item in sources_by_feed.items()
            )
            micro_batch.apply(
                dict(zip(sources_by_feed, run_concurrently(warehouse.spark, tasks)))
            )

    stream_df = union_all(
        read_source(src).select(F.struct("*").alias(name))
        for name, src in sources_by_name.items()
    )
    return start(warehouse, "-".join(sources_by_name), stream_df, process_batch, pace)


def stream_customers(
    warehouse: Warehouse, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert each customer's latest record into the customer dimension."""
    return stream_feeds(warehouse, [Source(CUSTOMERS, folder)], pace=pace)


def stream_loans(
    warehouse: Warehouse,
    originations_folder: str,
    disbursements_folder: str,
    pace: Pace = Pace(),
    opening_balances: bool = False,
) -> StreamingQuery:
    """Update the loan fact table from originations and disbursements arriving in either order."""
    sources = [
        Source(ORIGINATIONS, originations_folder),
        Source(DISBURSEMENTS, disbursements_folder),
    ]
    return stream_feeds(
        warehouse, sources, pace=pace, opening_balances=opening_balances
    )


def stream_repayments(
    warehouse: Warehouse,
    folder: str,
    views: Sequence[PaymentView] = (),
    pace: Pace = Pace(),
    screened: bool = False,
) -> StreamingQuery:
    """Merge Parquet repayment files into the payment table and propagate the changes to `views`."""
    return stream_feeds(warehouse, [Source(REPAYMENTS, folder)], views, pace, screened)


def stream_repayment_csv(
    warehouse: Warehouse,
    folder: str,
    views: Sequence[PaymentView] = (),
    pace: Pace = Pace(),
    screened: bool = False,
    header_mode: Headers = Headers.CAPITALIZED,
) -> StreamingQuery:
    """Like `stream_repayments`, but for CSV files. Rejected lines are quarantined."""
    return stream_feeds(
        warehouse, [Source(REPAYMENTS, folder, header_mode)], views, pace, screened
    )


@dataclass(frozen=True)
class _MicroBatch:
    """Processes one micro-batch. Writes are idempotent per tag, so it can be replayed after a failure."""

    warehouse: Warehouse
    views: Sequence[PaymentView]
    screened: bool
    opening_balances: bool
    tag: str
    scratch: ScratchFolder

    def accepted(
        self, feed: FeedSpec, sources: Sequence[Source], batch_df: DataFrame
    ) -> DataFrame:
        """Return a feed's accepted records and quarantine those that fail validation."""
        unvalidated_dfs, validation_results = [], []
        for source in sources:
            source_df = batch_df.filter(F.isnotnull(source.name)).select(
                f"{source.name}.*"
            )
            if source.headers:
                read_fn = partial(number_lines, source_df, self.scratch / feed.name)
                validation_results.append(
                    LineDelivery(
                        source.folder, feed, read_fn, source.headers
                    ).validated()
                )
            elif self.screened:
                validation_results.append(
                    Delivery(source.folder, feed, lambda: source_df).validated()
                )
            else:
                unvalidated_dfs.append(source_df)
        if not validation_results:
            return union_all(unvalidated_dfs)
        validated_df = union_all(result.rows for result in validation_results)
        combined_result = ValidationResult(
            materialize(validated_df, "validated", self.scratch / feed.name)
        )
        self.warehouse.set_aside(feed).store(
            combined_result.rejected, self.tag, append=True
        )
        return union_all([*unvalidated_dfs, combined_result.accepted])

    def apply(self, records_by_feed: Mapping[FeedSpec, DataFrame]) -> None:
        """Upsert customers, then payments, then loans, so each step sees the preceding writes."""
        warehouse = self.warehouse
        feeds = Feeds(
            lambda feed: empty_dataframe(warehouse.spark, feed.schema)
        ).replacing(records_by_feed)
        payments = records_by_feed.get(REPAYMENTS)
        retry_loan_ids = None
        if CUSTOMERS in records_by_feed:
            changes = incremental.upsert_customers(
                warehouse, records_by_feed[CUSTOMERS], self.tag
            )
            if (
                self.screened
                and not (
                    releasable := incremental.find_releasable_entries(
                        warehouse, changes
                    )
                ).isEmpty()
            ):
                released_payments = releasable.filter(F.isnotnull("repayment")).select(
                    "repayment.*"
                )
                payments = union_all([feeds.repayments, released_payments])
                retry_loan_ids = releasable.filter(F.isnull("repayment")).select(
                    "loan_id"
                )
        if payments is not None:
            self._apply_payments(payments)
        if retry_loan_ids is not None or records_by_feed.keys() & {
            ORIGINATIONS,
            DISBURSEMENTS,
        }:
            tag = f"{self.tag}.loans"
            loans = upsert_loans(
                warehouse,
                feeds,
                tag,
                retry_loan_ids,
                self.screened,
                self.opening_balances,
            )
            for view in self.views:
                view.follow_loans(loans, tag)

    def _apply_payments(self, records: DataFrame) -> None:
        warehouse, tag = self.warehouse, self.tag
        if self.screened:
            records = incremental.quarantine_unloadable(
                warehouse, records, REPAYMENTS, tag, self.scratch
            )
        changes = incremental.upsert_payments(warehouse, records, tag)
        run_concurrently(
            warehouse.spark, (partial(view.update, changes, tag) for view in self.views)
        )
