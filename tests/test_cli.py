import json

import pytest

from lendmart.catalog import QUERIES, REPORTS
from lendmart.cli import main
from lendmart.model import CUSTOMERS, DISBURSEMENTS, ORIGINATIONS, REPAYMENTS
from tests.support import (
    payment,
)


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def published(spark, sample_landing, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    path_args = [
        "--warehouse",
        base_dir / "warehouse",
        "--serving",
        base_dir / "serving",
    ]
    assert run("run", "--landing", sample_landing, *path_args) == 0
    return base_dir / "serving"


def test_list_prints_every_report_and_query(capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(REPORTS) + len(QUERIES)


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("query loans_by_type --landing x --set colour=red", "settings: funded_only"),
        ("report loan_breakdown --serving x", "'by'"),
        ("report status_roll_rates --serving x --days true", "whole payment histories"),
        ("ingest --warehouse x --csv refunds=y", "FEED"),
        ("ingest --warehouse x", "at least one source"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        run(*arguments.split())
    assert complaint in capsys.readouterr().err
