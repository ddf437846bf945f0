import shutil
import time
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendmart.functions.status import BALANCE_COLUMNS
from lendmart.model import (
    CUSTOMERS,
    DISBURSEMENTS,
    FACT_LOAN,
    FEEDS,
    ORIGINATIONS,
    REPAYMENTS,
    ValidationError,
)
from lendmart.plain_sql import load_statement
from lendmart.quality.star_checks import constraint_violations
from lendmart.sources.landing import read_landed_feeds
from lendmart.sources.versions import ConcurrentWriteError
from lendmart.streaming import jobs
from lendmart.streaming.runner import Pace
from lendmart.streaming.views import DailyCollections, Watchlist
from lendmart.warehouse import loads
from lendmart.warehouse.incremental import LoanBalances, upsert_payments
from lendmart.warehouse.store import Warehouse
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_surrogate_keys,
    make_customer,
    make_disbursement,
    make_feeds,
    make_dataframe,
    make_origination,
    payment,
    collect_rows,
    stopping_at,
)

FEBRUARY, MARCH, APRIL = (date(2024, month, 10) for month in (2, 3, 4))
CORRECTION_FIELDS = {"created_date": "2024-06-01"}
SOURCE_CSV_HEADER = (
    "RepaymentID,LoanID,CustomerID,PaymentDate,PaymentAmount,PrincipalComponent,InterestComponent,"
    "LateFee,PaymentStatus,CreatedDate"
)


@pytest.fixture
def land(tmp_path):
    """Write records to a new Parquet file in a feed's landing directory and return the directory."""
    file_counter = count()

    def write_records(feed, *records):
        landing_dir = tmp_path / "landing" / feed.name
        landing_dir.mkdir(parents=True, exist_ok=True)
        if records:
            pq.write_table(make_arrow_table(feed, records), tmp_path / "arriving")
            (tmp_path / "arriving").rename(
                landing_dir / f"{next(file_counter)}.parquet"
            )
        return str(landing_dir)

    return write_records


@pytest.fixture
def one_loan(spark, dated_warehouse):
    loads.load_loans(
        dated_warehouse,
        make_feeds(spark, (), [make_origination()], [make_disbursement()]),
    )
    loads.refresh_statuses(dated_warehouse)
    return dated_warehouse


@pytest.fixture
def pay(one_loan, land):
    """Land payments, run the stream until all input is processed, and return each view's rows."""

    def run_stream(*records):
        views = [
            view_cls(one_loan)
            for view_cls in (LoanBalances, DailyCollections, Watchlist)
        ]
        jobs.stream_repayments(
            one_loan, land(REPAYMENTS, *records), views
        ).awaitTermination()
        balances_df, collections_df, watchlist_df = (view.read() for view in views)
        return (
            collect_rows(balances_df, *BALANCE_COLUMNS),
            collect_rows(
                collections_df,
                "payment_date",
                "payment_count",
                "repaid_amount",
                "late_count",
            ),
            collect_rows(watchlist_df, "triggered_on", "last_slip_on"),
        )

    return run_stream


def test_corrections_update_balances_daily_collections_and_watchlist(pay):
    late_payments = [payment(day, status="Late") for day in (FEBRUARY, MARCH, APRIL)]
    balances, _, watchlist = pay(*late_payments)
    assert balances == [(300, 700, "Delinquent", 1)] and watchlist == [(MARCH, APRIL)]

    assert pay(payment(FEBRUARY, **CORRECTION_FIELDS))[2] == [(APRIL, APRIL)]
    assert pay(payment(APRIL, **CORRECTION_FIELDS), *late_payments) == (
        [(300, 700, "Active", 0)],
        [(FEBRUARY, 1, 100, 0), (MARCH, 1, 100, 1), (APRIL, 1, 100, 0)],
        [],
    )


def test_batch_failing_between_table_writes_is_applied_exactly_once(one_loan, pay):
    pay(payment(FEBRUARY, None, "Missed"))
    with stopping_at("star/fact_loan"), pytest.raises(StreamingQueryException):
        pay(payment(FEBRUARY, None, "Missed"), payment(MARCH, 1000))
    assert pay() == (
        [(1000, 0, "Closed", 0)],
        [(FEBRUARY, 1, 0, 0), (MARCH, 1, 1000, 0)],
        [],
    )
    assert one_loan.payments.read().count() == 2


def test_views_include_snapshot_load_between_batches(spark, one_loan, pay):
    pay(payment(FEBRUARY))
    loads.load_payments(
        one_loan, make_feeds(spark, repayments=[payment(MARCH, status="Missed")])
    )
    balances, daily_collections, watchlist = pay(payment(APRIL))
    assert balances == [(300, 700, "Delinquent", 1)]
    assert len(daily_collections) == 3 and watchlist == [(MARCH, MARCH)]
    assert_surrogate_keys(one_loan.payments.read(), "repayment_key")


def test_retrying_failed_batch_preserves_later_loads(spark, one_loan, pay):
    with stopping_at("star/fact_loan"), pytest.raises(StreamingQueryException):
        pay(payment(FEBRUARY))
    loads.load_payments(one_loan, make_feeds(spark, repayments=[payment(MARCH)]))
    loads.refresh_statuses(one_loan)
    balances, daily_collections, _ = pay()
    assert balances == [(200, 800, "Active", 0)] and len(daily_collections) == 2


def test_screened_stream_quarantines_constraint_violations(spark, one_loan, land):
    loads.load_customers(one_loan, make_feeds(spark, [make_customer()]))
    landing_dir = land(REPAYMENTS, payment(), payment(customer_id=2), payment(None))
    jobs.stream_repayments(one_loan, landing_dir, screened=True).awaitTermination()
    assert collect_rows(one_loan.payments.read(), "customer_id") == [(1,)]
    quarantined_df = one_loan.skipped_by_streams.read()
    assert collect_rows(quarantined_df, "reason") == [
        ("missing_date",),
        ("unknown_customer",),
    ]
    assert constraint_violations(one_loan.star()).isEmpty()


def test_streamed_balances_match_batch_load(
    spark, dated_warehouse, awkward_landing, land
):
    loads.load_loans(dated_warehouse, read_landed_feeds(spark, awkward_landing))
    loads.refresh_statuses(dated_warehouse)
    records = pq.read_table(f"{awkward_landing}/{REPAYMENTS.name}.parquet").to_pylist()
    for offset in (0, 1, 2, 0):
        landing_dir = land(REPAYMENTS, *records[offset::3])
    dated_warehouse.payments.max_versions = dated_warehouse.loans.max_versions = 2
    balance_view = LoanBalances(dated_warehouse)
    jobs.stream_repayments(
        dated_warehouse, landing_dir, [balance_view], Pace(1)
    ).awaitTermination()
    assert len(dated_warehouse.payments.tags()) == 4
    loans_df = balance_view.read().select(FACT_LOAN.business_columns)
    assert_matches_sql(loans_df, awkward_landing, load_statement("refresh_loan_status"))


def test_customer_upsert_applies_only_newer_records_and_preserves_surrogate_key(
    warehouse, land
):
    def run_stream(*records):
        jobs.stream_customers(warehouse, land(CUSTOMERS, *records)).awaitTermination()
        return collect_rows(
            warehouse.customers.read(), "customer_id", "customer_key", "city"
        )

    ((_, customer_key, _),) = run_stream(
        make_customer(5, city="Second", created_date="2024-02-01")
    )
    stale_record = make_customer(5, city="Third", created_date="2024-01-01")
    inserted_row, unchanged_row = run_stream(
        stale_record, make_customer(4), make_customer(None)
    )
    assert (
        unchanged_row == (5, customer_key, "Second") and inserted_row[1] > customer_key
    )
    assert run_stream(make_customer(5, created_date="2024-03-01")) == [
        inserted_row,
        (5, customer_key, None),
    ]


def test_stream_skips_no_batches_after_checkpoint_loss(
    spark, warehouse, land, tmp_path
):
    jobs.stream_customers(
        warehouse, land(CUSTOMERS, make_customer(1))
    ).awaitTermination()
    ignore_checkpoints = shutil.ignore_patterns("checkpoints")
    shutil.copytree(
        warehouse.folder.path, tmp_path / "restored", ignore=ignore_checkpoints
    )
    restored = Warehouse(spark, str(tmp_path / "restored"))
    jobs.stream_customers(
        restored, land(CUSTOMERS, make_customer(2))
    ).awaitTermination()
    assert collect_rows(restored.customers.read(), "customer_id") == [(1,), (2,)]


def test_interval_trigger_keeps_processing_new_files(warehouse, land):
    query = jobs.stream_customers(warehouse, land(CUSTOMERS), Pace(interval=1))
    try:
        for batch_number in (1, 2):
            land(CUSTOMERS, make_customer(batch_number))
            deadline = time.monotonic() + 120
            while (
                len(warehouse.customers.tags()) < batch_number
                and time.monotonic() < deadline
            ):
                query.processAllAvailable()
            assert warehouse.customers.read().count() == batch_number
    finally:
        query.stop()


def test_loan_stream_handles_late_origination_and_retraction(dated_warehouse, land):
    def run_stream(originations=(), disbursements=()):
        landing_dirs = land(ORIGINATIONS, *originations), land(
            DISBURSEMENTS, *disbursements
        )
        jobs.stream_loans(dated_warehouse, *landing_dirs).awaitTermination()
        return collect_rows(
            dated_warehouse.loans.read(), "loan_id", "outstanding_principal"
        )

    assert (
        run_stream(disbursements=[make_disbursement(amount=700, **CORRECTION_FIELDS)])
        == []
    )
    assert run_stream([make_origination()], [make_disbursement(amount=900)]) == [
        ("L1", 700)
    ]
    assert run_stream([make_origination(approval_date=None, **CORRECTION_FIELDS)]) == []
    assert run_stream([make_origination(created_date="2024-07-01")]) == [("L1", 700)]


def test_csv_stream_validates_rows_and_deduplicates_redelivered_payments(
    dated_warehouse, tmp_path
):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    # The truncated line is synthetic test data.
    csv_text = (
        f"{SOURCE_CSV_HEADER}\r\n1,L1,1,2024-02-10,,,,,Missed,\r\n2,L1,1,2024\r\n"
    )

    def ingest_csv(filename):
        (csv_dir / filename).write_bytes(csv_text.encode())
        jobs.stream_repayment_csv(dated_warehouse, str(csv_dir)).awaitTermination()
        return collect_rows(dated_warehouse.payments.read())

    with stopping_at("star/fact_repayment"), pytest.raises(StreamingQueryException):
        ingest_csv("monday.csv")
    payments = ingest_csv("monday.csv")
    assert len(payments) == 1 and ingest_csv("again.csv") == payments
    rejected_df = dated_warehouse.rejected(REPAYMENTS)
    assert collect_rows(rejected_df, "line_no", "reason") == [(3, "field_count")] * 2


def test_lookup_prunes_partitions(spark, dated_warehouse):
    originations = [make_origination(f"L{i}") for i in range(50)]
    feeds = make_feeds(
        spark, (), originations, (), map(payment, (FEBRUARY, MARCH, APRIL))
    )
    payments_df = loads.load_payments(dated_warehouse, feeds)
    march_keys_df = payments_df.filter("payment_date_key = 20240310").select(
        "payment_date_key"
    )
    (input_file,) = dated_warehouse.payments.lookup(
        spark.createDataFrame(march_keys_df.toArrow())
    ).inputFiles()
    assert "/part=202403/" in input_file
    assert (
        len(loads.load_loans(dated_warehouse, feeds).inputFiles())
        == dated_warehouse.buckets
    )
    matched_df = dated_warehouse.loans.lookup(spark.sql("SELECT 'L7' AS loan_id"))
    assert len(matched_df.inputFiles()) == matched_df.count() == 1


def test_load_fails_on_concurrent_upsert_and_can_be_retried(
    spark, one_loan, monkeypatch
):
    nightly_feeds = make_feeds(spark, repayments=[payment(MARCH)])
    original_replace = one_loan.payments.replace

    def replace_after_concurrent_upsert(*args):
        upsert_payments(
            one_loan, make_dataframe(spark, REPAYMENTS, [payment(APRIL)]), "batch"
        )
        return original_replace(*args)

    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(one_loan.payments, "replace", replace_after_concurrent_upsert)
        loads.load_payments(one_loan, nightly_feeds, "night")
    assert loads.load_payments(one_loan, nightly_feeds, "night").count() == 2
    assert_surrogate_keys(one_loan.payments.read(), "repayment_key")


def test_populated_warehouse_rejects_case_sensitivity_and_bucket_count_changes(
    spark, one_loan
):
    with pytest.raises(ValidationError, match="case exact"):
        one_loan.ignore_case()
    with pytest.raises(ValidationError, match="buckets"):
        Warehouse(spark, one_loan.folder.path, buckets=3)


def test_streamed_loans_are_upserted_into_fact_table_with_balances(one_loan, pay, land):
    pay(payment(status="Missed"), payment(loan_id="L2", status="Missed"))
    ((loan_key,),) = collect_rows(one_loan.loans.read(), "loan_key")
    disbursements = [make_disbursement("L2"), make_disbursement("L1", 100)]
    sources = [
        jobs.Source(ORIGINATIONS, land(ORIGINATIONS, make_origination("L2"))),
        jobs.Source(DISBURSEMENTS, land(DISBURSEMENTS, *disbursements)),
    ]
    jobs.stream_feeds(one_loan, sources, [Watchlist(one_loan)]).awaitTermination()
    updated_row, inserted_row = collect_rows(
        one_loan.loans.read(), "loan_key", "loan_id", *BALANCE_COLUMNS
    )
    assert updated_row == (loan_key, "L1", 100, 0, "Closed", 0)
    assert inserted_row[1:] == ("L2", 100, 900, "Delinquent", 1)
    assert collect_rows(Watchlist(one_loan).read(), "loan_id") == [("L2",)]
