"""Test the ingest, transform and publish jobs: quarantine, strict mode, run log and restarts."""

import shutil
from uuid import uuid4

import pytest

from lendmart.model import (
    CUSTOMERS,
    DIM_DATE,
    DISBURSEMENTS,
    FACT_LOAN,
    FACT_REPAYMENT,
    ORIGINATIONS,
    REPAYMENTS,
    STAR_TABLES,
    ValidationError,
)
from lendmart.monitoring.runs import collapse_run_events
from lendmart.quality.star_checks import constraint_violations
from lendmart.sources.tables import Table
from lendmart.staging.deliveries import Delivery, deliveries_from_landing
from lendmart.warehouse.store import Warehouse
from tests.support import (
    make_customer,
    make_disbursement,
    make_origination,
    payment,
    write_landing,
)

VALID_RECORDS = {
    CUSTOMERS: [make_customer(dob="1980-05-05", created_date="2024-01-01 12:00:00")],
    ORIGINATIONS: [make_origination()],
    DISBURSEMENTS: [make_disbursement()],
    REPAYMENTS: [payment(), payment(amount=None, status="Late")],
}
OVERLONG_NAME_RECORDS = {
    CUSTOMERS: [make_customer(), make_customer(2, first_name="n" * 51)]
}
UNKNOWN_CUSTOMER_RECORDS = {
    ORIGINATIONS: [make_origination(), make_origination("L2", customer_id=2)]
}


@pytest.fixture
def deliveries(spark, tmp_path):
    def make_deliveries(overrides=()):
        landing = write_landing(tmp_path / uuid4().hex, VALID_RECORDS | dict(overrides))
        return deliveries_from_landing(spark, landing)

    return make_deliveries


def get_job_statuses(warehouse):
    runs = collapse_run_events(warehouse.log.events()).orderBy("log_id").collect()
    return [(run.job_name, run.run_status) for run in runs]


def copy_warehouse_after_retention(warehouse: Warehouse) -> Warehouse:
    """Return a copy of the warehouse without its obsolete paths, simulating a retention job."""
    obsolete_paths = set(warehouse.obsolete_paths())
    copy_path = f"{warehouse.folder.path}-expired"

    def ignore_obsolete(directory, names):
        return [name for name in names if f"{directory}/{name}" in obsolete_paths]

    shutil.copytree(warehouse.folder.path, copy_path, ignore=ignore_obsolete)
    return Warehouse(warehouse.spark, copy_path)


def test_run_log_records_load_id_and_full_error_message(warehouse):
    message = "x" * 20_000 + " the cause"
    with pytest.raises(RuntimeError), warehouse.log.run("ingest", "Load day-1"):
        raise RuntimeError(message)
    (run,) = collapse_run_events(warehouse.log.events()).collect()
    assert run.notes == f"Load day-1: RuntimeError: {message}"
    assert run.run_started <= run.run_ended
