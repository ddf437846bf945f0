"""Test CSV reading and parsing. The malformed lines in this module are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lendmart.model import DISBURSEMENTS, FILE_LINES
from lendmart.sources.csv_files import Headers, parse_lines, read_lines
from tests.support import make_dataframe, collect_rows

CSV_HEADER = ",".join(DISBURSEMENTS.columns)
VALID_LINE = "007,L1,2,2024-02-29,-10.5, ,2024-03-01 23:59:59"

INVALID_LINE_CASES = {
    "": ("field_count", None),
    VALID_LINE + ",": ("field_count", None),
    "x,,2,,,,": ("missing_value", "loan_id"),
    CSV_HEADER: ("bad_value", "disbursement_id"),
    "1,L1,2\n,,,,": ("bad_value", "customer_id"),
    f"1,{'L' * 51},2,,,,": ("bad_value", "loan_id"),
    "1,L1,2,2023-02-29,x,,": ("bad_value", "disbursement_date"),
    "1,L1,2,,1.005,,": ("bad_value", "disbursed_amount"),
    "1,L1,2,,,,2024-01-01 23:59:60": ("bad_value", "created_date"),
    VALID_LINE + "\r\r": ("bad_value", "created_date"),
}


def parse_csv_lines(spark, *lines, headers=Headers.EXACT):
    records = [
        {"file_name": "f", "line_no": n, "line_text": t} for n, t in enumerate(lines, 1)
    ]
    parsed = parse_lines(
        make_dataframe(spark, FILE_LINES[DISBURSEMENTS], records),
        DISBURSEMENTS,
        headers,
    )
    return parsed.accepted, parsed.rejected


def test_valid_lines_are_typed_and_empty_fields_are_null(spark):
    accepted_df, rejected_df = parse_csv_lines(
        spark, CSV_HEADER + "\r", VALID_LINE + "\r", "1,L2,3,,9999999999999999.99,,"
    )
    assert rejected_df.isEmpty()
    assert collect_rows(accepted_df, *DISBURSEMENTS.columns) == [
        (1, "L2", 3, None, Decimal("9999999999999999.99"), None, None),
        (
            7,
            "L1",
            2,
            date(2024, 2, 29),
            Decimal("-10.5"),
            " ",
            datetime(2024, 3, 1, 23, 59, 59),
        ),
    ]


def test_rejected_line_reports_first_validation_error(spark):
    accepted_df, rejected_df = parse_csv_lines(spark, CSV_HEADER, *INVALID_LINE_CASES)
    assert accepted_df.isEmpty()
    assert {
        r.line_text: (r.reason, r.column_name) for r in rejected_df.collect()
    } == INVALID_LINE_CASES


@pytest.mark.parametrize(
    "first_line", [VALID_LINE, CSV_HEADER.upper(), CSV_HEADER + " "]
)
def test_invalid_header_rejects_entire_file(spark, first_line):
    accepted_df, rejected_df = parse_csv_lines(
        spark, first_line, CSV_HEADER, VALID_LINE
    )
    assert accepted_df.isEmpty()
    assert collect_rows(rejected_df, "reason") == [("bad_header",)] * 3


def test_header_mode_any_allows_name_variants_but_not_reordering(spark):
    column_names = [name.title().replace("_", "") for name in DISBURSEMENTS.columns]
    for header_columns, expected in ((column_names, 1), (sorted(column_names), 0)):
        accepted_df, _ = parse_csv_lines(
            spark, ",".join(header_columns), VALID_LINE, headers=Headers.ANY
        )
        assert accepted_df.count() == expected


def test_accepts_valid_calendar_dates_and_rejects_invalid_ones(spark):
    years = [
        0,
        1,
        4,
        100,
        400,
        1582,
        1900,
        2000,
        *range(2020, 2041),
        2100,
        2400,
        9996,
        9999,
    ]
    candidates = [(y, m, d) for y in years for m in range(14) for d in range(33)]
    valid_dates = []
    for parts in candidates:
        try:
            valid_dates.append((date(*parts),))
        except ValueError:
            continue
    lines = [
        f"1,L,1,{year:04}-{month:02}-{day:02},,," for year, month, day in candidates
    ]
    accepted_df, _ = parse_csv_lines(spark, CSV_HEADER, *lines)
    assert collect_rows(accepted_df, "disbursement_date") == valid_dates


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "large.csv": ["é" * (i % 7) + "\r" * (i % 2) for i in range(3000)] + ["end"],
        "small.csv": ["first", "x" * 5000, "mid\rdle", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    rows = collect_rows(read_lines(spark, str(tmp_path)))
    actual = [(path.rpartition("/")[2], *line) for path, *line in rows]
    assert actual == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
