"""A small banking dataset of edge cases. All people, contact details and corrupted values are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests.support import at, to_csv_lines, customer, make_file_lines, transaction

# Use few distinct timestamps to force ties between updates. Some fall on or next to day, year and cutoff boundaries.
_EXPORT_TIMESTAMPS = [
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00:00",
    "2024-01-01 18:00:00",
    "2024-01-29 03:00:00",
    "2025-03-27 00:00:00",
    "2025-03-27 00:00:00.000001",
    "2026-01-31 23:59:59",
    "2026-02-01 00:00:00",
]

_CUSTOMER_VALUES = {
    "name": [
        *("Ann Lée", "ann lee", " Anne Lee ", "An Le", "Ann\xa0Lee"),
        *("", " ", "A", "Lee, Ann", "𝔸nn Lee", "xy" * 900),
    ],
    "dob": [date(1980, 5, 17)] * 5
    + [date(2000, 3, 27), date(2000, 3, 28), date(1800, 1, 1), date(2099, 7, 15)],
    "gender": ["M", "F", "F", "m", "X", None],
    "city": ["Northby", " northby", "NORTHBY ", "Øresund", ""],
    "join_date": [
        date(2020, 2, 29),
        date(2024, 9, 27),
        date(2025, 3, 31),
        date(2026, 3, 28),
        date(2026, 9, 27),
    ],
    "status": ["Active", "active", "Inactive", "Pending", " ", "\t", "Active ", None],
    "preferred_channel": ["Online", "atm", "Branch"],
    "income_range": ["Low", "very_high"],
    "risk_segment": ["Low", "Low", "Medium", "high", "Unknow"],
}
_CUSTOMER_FAULTS = [
    *(
        {column: None}
        for column in (
            "name",
            "dob",
            "city",
            "join_date",
            "email",
            "phone_number",
            "occupation",
        )
    ),
    *(
        {"email": text}
        for text in (
            " a@post.example ",
            "a+b@post.example",
            "A@Branchdesk",
            "a@" + "relay" * 40 + ".",
        )
    ),
    *({"phone_number": text} for text in ("call me", "+999 (000) 000-007", "12")),
    {"income_range": "Very High "},
    {"risk_segment": "Unknown", "preferred_channel": " Mobile"},
    {"risk_segment": None, "preferred_channel": "Onlne"},
]
_TRANSACTION_FAULTS = [
    *({column: None} for column in ("customer_id", "account_type", "balance")),
    *({column: None} for column in ("txn_id", "txn_date", "txn_type", "txn_amount")),
    *({"txn_type": text} for text in ("Debitt", "crediit", "Debit ", "Reversal")),
    {"txn_amount": 0.0},
    {"txn_type": None, "txn_amount": 0.0},
    {"txn_type": None, "txn_amount": None},
    {"account_type": " "},
]
_AMOUNTS = [
    -0.01,
    -0.005,
    -1.005,
    -20.0,
    -20.0,
    -20.0,
    -500.0,
    -499.99,
    -98765.43,
    0.015,
    2.675,
    10000.0,
    10000.01,
]
_DAYS = [date(1970, 1, 1), date(2026, 3, 27), date(2026, 3, 28)]
_DAYS += [date(2025, 3, 26), date(2025, 3, 27), date(2025, 12, 31)]
_DAYS += [
    date(2023, 12, 31) + timedelta(days) for days in (0, 1, 2, 29, 30, 31, 367, 400)
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    customers = _generate_customers(rng, 150)
    transactions = _generate_transactions(rng, 700)
    return {
        "landing_customers": customers + customers[:10],
        "landing_transactions": transactions + transactions[:40],
        "customer_csv": _files(_generate_customers(rng, 60), "customer_id"),
        "transaction_csv": _files(_generate_transactions(rng, 200), "account_id"),
        "dashboard_selections": [
            {"selection_id": 1},
            {"selection_id": 2, "gender": "FEMALE"},
            {"selection_id": 3, "gender": "FEMALE"},
            {"selection_id": 4, "gender": "female"},
            {"selection_id": 5, "city": ""},
            {"selection_id": 6, "city": " NORTHBY", "risk_segment": "LOW"},
            {"selection_id": 7, "name": "ANN LEE"},
        ],
    }


def _generate_customers(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        values = {
            column: rng.choice(choices) for column, choices in _CUSTOMER_VALUES.items()
        }
        fault = rng.choice(_CUSTOMER_FAULTS) if rng.random() < 0.5 else {}
        rows.append(
            customer(rng.randrange(-2, 45), **values | fault)
            | _generate_file_metadata(rng)
        )
    return rows


def _generate_transactions(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        if rows and rng.random() < 0.2:
            rows.append(rng.choice(rows) | _generate_file_metadata(rng))
            continue
        customer_id = 1 if rng.random() < 0.34 else rng.randrange(-2, 50)
        values = {
            "customer_id": customer_id,
            "account_id": 100 + customer_id + (rng.random() < 0.2),
            "balance": rng.choice([-30.0, -10.0, -0.0, 0.0, 10.0, 30.0, 0.005]),
            "txn_date": rng.choice(_DAYS),
            "txn_channel": rng.choice(
                ["ATM", "atm", "ATM ", "Branch", "Online", "", None]
            ),
        }
        fault = rng.choice(_TRANSACTION_FAULTS) if rng.random() < 0.2 else {}
        rows.append(
            transaction(rng.randrange(400), rng.choice(_AMOUNTS))
            | values
            | fault
            | _generate_file_metadata(rng)
        )
    return rows


def _generate_file_metadata(rng: random.Random) -> dict:
    file_id = rng.randrange(len(_EXPORT_TIMESTAMPS))
    return {"file_id": file_id, "exported_at": at(_EXPORT_TIMESTAMPS[file_id])}


def _files(rows: list[dict], primary_key: str) -> list[dict]:
    header, *records = to_csv_lines(rows)
    null_key_record = to_csv_lines([rows[0] | {primary_key: None}])[1]
    return [
        *make_file_lines(
            11,
            "2024-01-01 18:00:00",
            header,
            *records[0::4],
            records[0],
            records[1] + ",extra",
            "7,short",
        ),
        *make_file_lines(
            12,
            "2026-03-14",
            "",
            "\r",
            header.upper() + "\r",
            *(line + "\r" for line in records[1::4]),
            " ",
        ),
        *make_file_lines(
            13,
            "2026-03-15",
            header,
            *records[2::4],
            '8,"1,5",2025-02-30,1e3,T-1,01/02/2025,x,NaN,""',
        ),
        *make_file_lines(
            14,
            "2026-03-16",
            header + ",branch",
            *records[3::4],
            null_key_record,
            "END OF FILE",
        ),
        *make_file_lines(15, "2026-03-17", header),
        *make_file_lines(16, "2026-03-18", "", "\r"),
    ]
