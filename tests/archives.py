"""Small synthetic archives for the tests.

The edge-case archive samples every value from a small pool, so ties, duplicates, nulls,
near-identical ids and boundary values are common. Each id column is skewed, with one hot key
accounting for a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet
from pyspark.sql.types import StructType

from shopmill.sources.archive import LINE_SCHEMA
from shopmill.sources.audit_log import AUDIT_SCHEMA
from shopmill.sources.topics import MESSAGE_SCHEMA
from shopmill.tables import CUSTOMERS, ORDERS, PRODUCTS, TRANSACTIONS, TableSpec
from tests.support import create_arrow_table

SCHEMAS = {
    "customer_csv": LINE_SCHEMA,
    "product_csv": LINE_SCHEMA,
    "order_jsonl": LINE_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "transaction_messages": MESSAGE_SCHEMA,
    "bronze_customers": CUSTOMERS.bronze_schema,
    "bronze_products": PRODUCTS.bronze_schema,
    "silver_customers": CUSTOMERS.silver_schema,
    "silver_products": PRODUCTS.silver_schema,
    "silver_orders": ORDERS.silver_schema,
    "silver_transactions": TRANSACTIONS.silver_schema,
    "audit_log": AUDIT_SCHEMA,
}


def _ids(prefix: str, count: int) -> list[str | None]:
    ids = [f"{prefix}{number}" for number in range(count)]
    ids += [None, None, "", f"{prefix.lower()}1", f"{prefix}1 "]
    return ids + [f"{prefix}0"] * (len(ids) // 2)


_DAYS = [
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 2),
    date(2025, 3, 9),
    date(2025, 4, 1),
]
_DAYS += [
    date(2024, 1, 31),
    date(2025, 5, 1),
    date(1969, 12, 31),
    date(2052, 2, 29),
    None,
]
_TICK = timedelta(microseconds=1)
_TIMESTAMPS = [
    start + step
    for start in (
        datetime(2025, 1, 1),
        datetime(2025, 1, 2),
        datetime(2025, 3, 9, 2, 30),
    )
    for step in (-_TICK, timedelta(0), _TICK, timedelta(hours=5))
]
_MESSAGE_TIMES = [
    start + timedelta(hours=hours) + step
    for start in (
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 5, 1),
        datetime(2025, 6, 1),
    )
    for hours in (-24, 0, 168)
    for step in (-_TICK, timedelta(0), _TICK)
]

_VALUES = {
    "customer_id": _ids("C", 25),
    "product_id": _ids("P", 25),
    "order_id": _ids("O", 90),
    "transaction_id": _ids("T", 120),
    "name": [None, "", "Ann", "ann", " Ann", 'Bo "B", Jr', "Zoë", "～", "\U0001f600"],
    "email": [
        None,
        "",
        "x@y.INVALID",
        " M1@shop.example ",
        "É@shop.example",
        "é@shop.example",
    ]
    + [None] * 150
    + [f"m{number}@shop.example" for number in range(40)],
    "product_name": [None, "", 'Tray 12"', "Mat, blue"],
    "category": [None, "", "Tools", "tools", "Tools ", "Décor"],
    "status": [
        None,
        "",
        "PLACED",
        "placed",
        "SHIPPED ",
        "DELIVERED",
        "CANCELLED",
        "RETURNED",
    ],
    "price": [None, 0.0, 0.125, 2.5, 10.0, 1.005, 19.99, 2.675],
    "quantity": [None, 0, 1, 1, 2, 3, -1],
    "join_date": _DAYS,
    "order_date": _DAYS,
    "transaction_date": _DAYS,
    "is_current": [True, False],
    "updated_at": _TIMESTAMPS,
    "_rescued_data": [None] * 6
    + ['{"price": "x"}', '{"a": 1, "name": 2}', "{}", "[1]", "a,b"],
    "_ingest_time": _TIMESTAMPS[:5],
    "_source_file": ["raw/a.csv", "raw/b.csv", "raw/B.csv"],
    "audit_time": _TIMESTAMPS + _MESSAGE_TIMES,
    "table_name": ["orders", "orders", "Orders", "products"],
    "message": ["", "two\nlines"],
    "record_count": [0, 7, 2**40],
}


def write_empty_archive(archive_dir: Path) -> None:
    for name in SCHEMAS:
        _write(archive_dir, name, [])


def write_edge_case_archive(archive_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    row_counts = {"silver_orders": 300, "silver_transactions": 900}
    for name, schema in SCHEMAS.items():
        if name.startswith(("bronze", "silver")):
            rows = _rows(rng, schema, row_counts.get(name, 110))
            _write(archive_dir, name, rows + rows[:20] + rows[:5])
    statuses = ["success", "failed", "failed", "Failed", "skipped"]
    _write(archive_dir, "audit_log", _rows(rng, AUDIT_SCHEMA, 150, status=statuses))
    _write(archive_dir, "customer_csv", _csv_files(rng, CUSTOMERS))
    _write(archive_dir, "product_csv", _csv_files(rng, PRODUCTS))
    records = [text for text in _json_records(rng, ORDERS, 80) if "\n" not in text] + [
        "  "
    ]
    _write(
        archive_dir,
        "order_jsonl",
        _number_lines("a.json", records[:30]) + _number_lines("b.json", records),
    )
    _write(archive_dir, "order_messages", _messages(rng, ORDERS, 150))
    _write(archive_dir, "transaction_messages", _messages(rng, TRANSACTIONS, 250))


def _write(archive_dir: Path, name: str, rows: list[tuple]) -> None:
    pyarrow.parquet.write_table(
        create_arrow_table(rows, SCHEMAS[name]), archive_dir / f"{name}.parquet"
    )


def _rows(
    rng: random.Random, schema: StructType, count: int, **overrides: list
) -> list[tuple]:
    value_pools = _VALUES | overrides
    return [
        tuple(rng.choice(value_pools[name]) for name in schema.names)
        for _ in range(count)
    ]


def _number_lines(file_name: str, lines: list[str], first: int = 1) -> list[tuple]:
    return [
        (file_name, line_number, line) for line_number, line in enumerate(lines, first)
    ]


def _csv_files(rng: random.Random, table: TableSpec) -> list[tuple]:
    def format_line(row: tuple) -> str:
        fields = ["" if value is None else str(value) for value in row]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        return ",".join(
            rng.choice(variants)
            for variants in zip(fields, quoted, quoted, strict=True)
        )

    def generate_lines(count: int) -> list[str]:
        return [format_line(row) for row in _rows(rng, table.schema, count)]

    header = ",".join(table.columns)
    # Deliberately malformed CSV lines.
    malformed = [
        "",
        "  ",
        "\t",
        header,
        "X1,a,b",
        "X2,a,b,,",
        'X3,"open,b,1',
        "X4,a,b,1e3",
        ",,,",
    ]
    drifted_header = (
        f"{table.columns[3]},{table.keys[0].upper()},,big,big,{table.keys[0]},unused"
    )
    return [
        *_number_lines("export 1+1%20.csv", [header, *generate_lines(30)]),
        *_number_lines("export_é=2.csv", [header, *generate_lines(30), *malformed]),
        *_number_lines("header_only.csv", [header]),
        *_number_lines("blank_header.csv", ["", *generate_lines(3)]),
        *_number_lines("lost_header.csv", generate_lines(3), first=2),
        *_number_lines(
            "upload.csv", [drifted_header, "3,a,b,2147483648,x,007", "-4,,,5,y,8", "5"]
        ),
    ]


def _json_records(rng: random.Random, table: TableSpec, count: int) -> list[str]:
    # Inject synthetic faults: type mismatches, unknown fields and truncated JSON.
    faults = [{}] * 12 + [
        {"channel": "web"},
        {"channel": 5, "origin": {"order_id": "nested"}},
        {"quantity": "2", "price": "3"},
        {"quantity": 1.5, "order_date": "2025-02-30"},
        {"quantity": 2**31, "order_date": 20250101, "transaction_date": "2025-1-1"},
    ]
    records = [
        dict(zip(table.columns, row, strict=True)) | rng.choice(faults)
        for row in _rows(rng, table.schema, count)
    ]
    texts = [
        json.dumps(record, default=str, indent=rng.choice([None, 1]))
        for record in records
    ]
    return (
        texts
        + texts[:10]
        + ["", "{}", "17", "null", "[{}]", texts[0][:-1], texts[0] + "x"]
    )


def _messages(rng: random.Random, table: TableSpec, count: int) -> list[tuple]:
    payloads = [text.encode() for text in _json_records(rng, table, count)]
    payloads += [None, b'{"order_id": "\xff", "transaction_id": "T1"}']
    return [
        (rng.randrange(3), 2**32 + offset, rng.choice(_MESSAGE_TIMES), payload)
        for offset, payload in enumerate(payloads)
    ]
