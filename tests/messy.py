"""Generators for a small synthetic dataset with frequent data quality issues.

IDs have low cardinality, timestamps fall on the jobs' window boundaries, and values are deliberately corrupted, so
that ties, duplicates, nulls and boundary cases all occur within a few hundred rows.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from random import Random

from tallyhouse.schemas import (
    PRODUCT_TABLES,
    RAW_TABLES,
    TRANSACTIONS,
    ColumnKind,
    RawTable,
)
from tests.support import Record, make_delivery

_PRODUCTS = [f"p{number}" for number in range(8)]
_COMMUNITIES = ["c1", "c1", "c2", "c3"]
_CURRENCIES = ["USD", "USD", "EUR", "usd"]

_BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 55),
    datetime(2024, 1, 31, 23, 50),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 3, 31, 23),
    datetime(2025, 5, 25, 12, 59),
]
_BOUNDARY_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 10, 30, 60, 7 * 24 * 60, 30 * 24 * 60)
]

_VALUES_BY_KIND = {
    ColumnKind.NUMBER: [
        "0",
        "0.00",
        "5",
        "5",
        "5.00",
        " 5 ",
        "19.99",
        "1e1",
        "-5",
        "$5",
        "NaN",
    ],
    ColumnKind.WHOLE: [
        "0",
        "1",
        "2",
        " 3 ",
        "12.5",
        "-4.99",
        "7.0",
        "99999999999",
        "many",
    ],
    ColumnKind.FLAG: ["true", "FALSE", " y ", "0", "maybe"],
}
_VALUES_BY_COLUMN = {
    "learnerobjectid": ["ann", "ann", "ann", "bo", "bo", "Bo", "", "～", "\U0001f600"],
    "entityobjectid": [*_PRODUCTS, "p0", "p0", "p0", "p0", "gone"],
    "programobjectid": [*_PRODUCTS, "p0", "p0", "gone"],
    "eventobjectid": [*_PRODUCTS[:5], "gone"],
    "folderobjectid": [*_PRODUCTS[:7], "gone"],
    "communityobjectid": _COMMUNITIES,
    "communities": ['["c1"]', '["c2"]', '["c1","c3"]', '["c2","c2"]', "[]", "c1"],
    "purchasetype": [
        "CHALLENGE",
        "CHALLENGE",
        "FOLDER",
        "EVENT",
        "SUBSCRIPTION",
        "challenge",
    ],
    "transactiontype": ["CHARGE", "REFUND"],
    "pricetype": ["FREE", "FIXED", "FLEXIBLE", "FLEXIBLE"],
    "currency": _CURRENCIES,
    "originalcurrency": _CURRENCIES,
    "paymentprovider": ["north", "south"],
    "paymentmethod": ["card", "wallet", "cash"],
    "items": [
        "[]",
        '{"index":0,"completionStatus":"COMPLETED"}',
        '[{"index":0,"completionStatus":"MISSED"},\n {"index":1,"completionStatus":"COMPLETED"},{"index":1}]',
        '[{"completionStatus":"COMPLETED"},{"Index":4}]',
        '[{"index":2,"completionStatus":"COMPLETED"},{"ind',
        "none",
    ],
    "paymentmethods": [
        "[]",
        '{"value":"cash","label":"Cash, on site"}',
        '[{"value":"card","label":"Card","icon":"c.png"},{"value":"card"},{"icon":"?"}] and more',
        ' [{"value":"wallet"}]',
        "{broken}",
        "[3,4]",
    ],
    "countrywiseprice": [
        "[]",
        "{}",
        '{"currency":"SGD","country":"SG","localiseBasePrice":"true"}',
        '[{"country":"IN","currency":"INR","localiseBasePrice":true,"tax":1},{"country":"Côte \\"d\\""}]',
        '[{"country":"IN"},\n{"country":"US"}]',
        "[{oops}]",
    ],
}
_STATUSES = {
    "raw_transaction": ["Success"] * 6 + ["Failed", "Failed", "Pending", "success"],
    "event_attendees": ["GOING", "CHECKED_IN", "CHECKED_IN", "CANCELLED"],
}
_FREE_TEXT = ["ACTIVE", "ACTIVE", "ACTIVE ", 'a "b", c\nd', " back\\slash ", "été", ""]


def generate_messy_rows(table: RawTable, count: int, seed: int = 0) -> list[Record]:
    """Generate `count` rows for a raw table, plus a duplicate of every tenth row and one all-null row."""
    rng = Random(f"{table.name} {seed}")
    ids = (
        _PRODUCTS
        if table in PRODUCT_TABLES.values()
        else [f"id{number}" for number in range(count * 2 // 3 + 1)]
    )
    values_by_column = {
        **_VALUES_BY_COLUMN,
        "_id": ids,
        "status": _STATUSES.get(table.name, _FREE_TEXT),
    }

    def generate_value(name: str, kind: ColumnKind) -> str | None:
        if rng.random() < (
            0.7
            if name in ("completeddate", "kickedoutdate", "declaredwinnerdate")
            else 0.06
        ):
            return None
        if name == "learnerobjectid" and rng.random() < 0.4:
            return f"guest{rng.randrange(60)}"
        return (
            _random_timestamp(rng)
            if kind is ColumnKind.TIME
            else rng.choice(
                _VALUES_BY_KIND.get(kind) or values_by_column.get(name, _FREE_TEXT)
            )
        )

    rows = [
        {name: generate_value(name, kind) for name, kind in table.columns.items()}
        for _ in range(count)
    ]
    return [*rows, *rows[::10], dict.fromkeys(table.columns)]


def _random_timestamp(rng: Random) -> str:
    timestamp = (
        rng.choice(_BASE_TIMESTAMPS)
        + rng.choice(_BOUNDARY_OFFSETS)
        + timedelta(milliseconds=rng.choice([0, 0, 0, 1]))
    )
    format_variants = [
        f"{timestamp.isoformat(timespec='milliseconds')}Z",
        f" {timestamp} UTC",
        f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
        str(timestamp.date()),
        "27/03/2024",
    ]
    return rng.choices(format_variants, [20, 3, 3, 1, 1])[0]


def generate_messy_tables() -> dict[str, list[Record]]:
    """Generate rows for all seven raw tables, keyed by source name."""
    row_counts = {TRANSACTIONS.name: 1_200} | {
        table.name: 14 for table in PRODUCT_TABLES.values()
    }
    return {
        table.source_name: generate_messy_rows(table, row_counts.get(name, 250))
        for name, table in RAW_TABLES.items()
    }


def generate_messy_deliveries() -> list[Record]:
    """Generate three deliveries with shuffled, incomplete headers and ragged rows, plus one of unloadable files."""
    files = [
        make_delivery(table, _generate_csv_content(table, export_id), export_id)
        for export_id in (1, 2, 3)
        for table in RAW_TABLES.values()
    ]
    challenges, folders, events = PRODUCT_TABLES.values()
    return [
        *files,
        make_delivery(challenges, "_id,title,TITLE\np1,a,b\n", 4),
        make_delivery(folders, "\r\n\n", 4),
        make_delivery(events, "_id,title", 4),
        make_delivery(TRANSACTIONS, "_id\nid1\n", 4, file_name="raw transaction.csv"),
    ]


def _generate_csv_content(table: RawTable, export_id: int) -> str:
    rng = Random(f"{table.name} file {export_id}")
    header = rng.sample([*table.columns, "note"], len(table.columns) - 1)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(rng.choice([name, name.upper()]) for name in header)
    for row in generate_messy_rows(table, 20, export_id):
        fields = [row.get(name, "extra") for name in header]
        writer.writerow(
            rng.choices(
                [fields, fields[:3], [*fields, "surplus", None], []], [12, 1, 1, 1]
            )[0]
        )
    return buffer.getvalue()
