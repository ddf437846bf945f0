"""Generate a small landing area of edge cases. All values are synthetic.

Values are sampled from short lists to produce duplicate keys and tied versions. Every nullable
column contains some nulls, and some rows are exact duplicates.
"""

import random
from collections.abc import Mapping, Sequence

from lendmart import model
from lendmart.model import FeedSpec, TableSpec

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = ["a", "A", "a ", "", " ", "é", "～", "\U00020bb7"]
LOAN_IDS = [f"L{number}" for number in range(60)] + [
    "l1",
    "L1 ",
    " L1",
    "",
    "ß1",
    "ı1",
    "L" * 51,
]
CUSTOMER_IDS = [*range(1, 25), -3, 2**63 - 1]
CALENDAR_DATES = [
    *(
        "2020-01-01",
        "2023-01-31",
        "2023-02-28",
        "2023-11-30",
        "2024-01-31",
        "2024-02-29",
    ),
    *(
        "2024-03-01",
        "2024-06-15",
        "2024-12-31",
        "2025-10-02",
        "2025-11-01",
        "2025-12-01",
    ),
    *("2025-12-31", "2026-01-01", "2030-12-31"),
]
ALL_DATES = [
    *CALENDAR_DATES,
    *CALENDAR_DATES,
    "2019-12-31",
    "2031-01-01",
    "2036-01-01",
    "1900-01-01",
    "1582-10-10",
]
TIMESTAMPS = [
    *("2023-01-31 23:59:59.999999", "2024-01-31 00:00:00", "2024-03-10 02:30:00"),
    *(
        "2024-03-10 02:45:00",
        "2024-03-10 02:50:00",
        "2024-03-10 03:30:00",
        "2025-06-01 12:00:00",
    ),
]
ARRIVAL_DATES = ["2024-01-01", "2025-06-30", "2025-07-01", "2025-11-30", "2025-12-01"]
LOAN_AMOUNTS = ["1000", "1000", "300", "100.01", "0", "-150", "98765432109876.54"]
PAYMENT_AMOUNTS = ["100", "100", "300", "0.01", "0", "-100", "999.99"]
STATUSES = ["OnTime"] * 6 + [
    "Late",
    "Late",
    "Missed",
    "late",
    "MISSED ",
    "Late\t",
    "",
    "s" * 21,
]

FEED_VALUES = {
    model.CUSTOMERS: {
        "customer_id": CUSTOMER_IDS[2:],
        "first_name": ["Ansel", "\U00020bb7" * 50, "～" * 50, "n" * 51],
        "email": [
            "a@x.example",
            " A@X.example ",
            "b@x.example",
            "É@x",
            "é@x",
            "none",
            *TEXTS,
        ],
        "phone": [
            "555-0100",
            "(555) 0100",
            "5550101",
            "555010",
            "٥٥٥٠١٠٠",
            "1" * 21,
            *TEXTS,
        ],
        "dob": ["1900-01-01", "1980-05-05"],
        "city": ["Old\nTown", "Newtown"],
        "state": ["North", "north", ""],
        "country": ["Ardovenia", "Ardovenia", "Ardovenia "],
    },
    model.ORIGINATIONS: {
        "loan_origination_id": [1, 2, -(2**63), 2**63 - 1],
        "loan_id": LOAN_IDS[3:],
        "customer_id": CUSTOMER_IDS,
        "application_date": [*CALENDAR_DATES, "2019-11-30", "2031-02-01"],
        "approval_date": ALL_DATES,
        "loan_amount": LOAN_AMOUNTS,
        "interest_rate": ["0", "0.06", "0.0725", "1", "6.85", "-0.01"],
        "loan_term_months": [1, 2, 12, 12, 36, 360, 999, 0, -12, 2**31 - 1, -(2**31)],
        "loan_type": ["Auto", "Auto", "auto", "t" * 51],
        "channel": TEXTS,
        "status": [
            "Approved",
            "Approved",
            "Rejected",
            "Pending",
            "Delinquent",
            "Closed",
        ],
    },
    model.DISBURSEMENTS: {
        "disbursement_id": [1, 2, 3],
        "loan_id": LOAN_IDS,
        "customer_id": CUSTOMER_IDS,
        "disbursement_date": ALL_DATES,
        "disbursed_amount": LOAN_AMOUNTS,
        "disbursement_method": [*TEXTS, "m" * 51],
    },
    model.REPAYMENTS: {
        "repayment_id": list(range(300)),
        "loan_id": LOAN_IDS + ["L5"] * 30,
        "customer_id": [1, 5, 5, 5, 6, 2**63 - 1],
        "payment_date": ALL_DATES,
        "payment_amount": PAYMENT_AMOUNTS,
        "principal_component": PAYMENT_AMOUNTS,
        "interest_component": ["0", "5"],
        "late_fee": ["0", "35"],
        "payment_status": STATUSES,
    },
}
FEED_SIZES = dict(zip(model.FEEDS, (70, 110, 110, 450)))

# For each CSV field type: (valid values, nearly valid values).
CSV_IDS = (
    ["5", "6", "007", "9" * 18],
    ["", "-5", "9" * 19, " 5", "5.0", "٥", "5\n", "+5"],
)
CSV_DATES = (
    ["2024-02-29", "2025-12-01", "0001-01-01", ""],
    ["2023-02-29", "2024-2-9", "0000-01-01", "2024-02-29 ", "29/02/2024", "2024-13-01"],
)
CSV_TIMES = (
    ["2026-01-05 10:00:00", "2024-03-10 02:30:00", ""],
    ["2026-01-05", "2026-01-05T10:00:00", "2026-01-05 24:00:00", "2026-02-30 10:00:00"],
)
CSV_AMOUNTS = (
    ["100", "100.0", "300.00", "-0", "-0.5", "0" * 16, ""],
    ["1.005", "1.", ".5", "1e2", '"100"', "0" * 17, "NaN", "100\r", "-"],
)
CSV_LOAN_IDS = (["L5", "L6", "L7", "\U00020bb7" * 50], ["", "L" * 51])
CSV_LABELS = (["Late", "Missed", "OnTime", " ", "", "é" * 20], ["x" * 51])


def generate_edge_case_tables(seed: int) -> dict[TableSpec, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    for feed, values in FEED_VALUES.items():
        records = _generate_records(
            rng, {**values, "created_date": TIMESTAMPS}, FEED_SIZES[feed]
        )
        tables[feed] = [
            {**record, "received_on": rng.choice(ARRIVAL_DATES)} for record in records
        ]
    for feed, lines_spec in model.FILE_LINES.items():
        tables[lines_spec] = _generate_file_lines(rng, feed)
    event_values = {
        "job_name": ["ingest", "transform"],
        "run_status": [
            "Started",
            "Started",
            "Completed",
            "Completed",
            "Failed",
            "started",
            "",
        ],
        "event_time": TIMESTAMPS,
        "notes": TEXTS,
    }
    tables[model.RUN_LOG] = [
        {**event, "log_id": rng.randrange(-5, 60)}
        for event in _generate_records(rng, event_values, 120)
    ]
    return tables


def _generate_records(
    rng: random.Random, values: Mapping[str, Sequence], count: int
) -> list[dict]:
    """Generate `count` random records plus as many duplicates that differ in up to two columns."""

    def sample_values(columns: Sequence[str]) -> dict:
        return {
            c: None if rng.random() < 0.07 else rng.choice(values[c]) for c in columns
        }

    records = [sample_values(list(values)) for _ in range(count)]
    for original in rng.choices(records, k=count):
        records.append(
            {**original, **sample_values(rng.sample(list(values), rng.randrange(3)))}
        )
    rng.shuffle(records)
    return records


def _generate_file_lines(rng: random.Random, feed: FeedSpec) -> list[dict]:
    values_by_type = {
        model.ID: CSV_IDS,
        model.DAY: CSV_DATES,
        model.TIME: CSV_TIMES,
        model.TEXT: CSV_LABELS,
    }
    header = ",".join(feed.columns)

    def generate_value(field: model.Field) -> str:
        valid, invalid = (
            CSV_LOAN_IDS
            if field is model.LOAN_ID
            else values_by_type.get(field.type, CSV_AMOUNTS)
        )
        return rng.choice(invalid if rng.random() < 0.1 else valid)

    def generate_rows(count: int) -> list[str]:
        endings = [""] * 12 + ["\r", "\r", "\r\r", ","]
        return [
            ",".join(map(generate_value, feed.fields)) + rng.choice(endings)
            for _ in range(count)
        ]

    files = {
        "plain.csv": (1, [header, *generate_rows(120), "", "\r", header]),
        "_odd name/with:signs": (1, [header + "\r", *generate_rows(60)]),
        "header only": (1, [header]),
        "headless": (1, generate_rows(4)),
        "swapped": (1, [",".join(reversed(feed.columns)), *generate_rows(4)]),
        "marked": (1, ["\N{ZERO WIDTH NO-BREAK SPACE}" + header, *generate_rows(4)]),
        "first line lost": (2, [header, *generate_rows(4)]),
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, (first_line_no, texts) in files.items()
        for line_no, text in enumerate(texts, first_line_no)
    ]
    rng.shuffle(lines)
    return lines
