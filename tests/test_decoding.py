"""Compare the CSV and JSON decoders with Python's parsers. All malformed input is synthetic."""

from __future__ import annotations

import csv
import itertools
import json
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from shopmill.functions.csv_text import field_text, split_fields
from shopmill.functions.text_values import (
    compatible_type_mask,
    narrowest_type,
    try_parse_as,
)
from shopmill.operators.decoding import (
    BAD_FIELDS_COLUMN,
    ERROR_COLUMN,
    accepted_messages,
    decode_messages,
)
from shopmill.sources.topics import MESSAGE_SCHEMA
from shopmill.tables import ORDERS, TRANSACTIONS
from tests.support import BASE_TIME, assert_rows, get_executed_plan, create_df, message


def test_split_fields_matches_csv_module_on_short_lines(spark):
    lines = [
        "".join(line)
        for n in range(1, 7)
        for line in itertools.product('a," ', repeat=n)
    ]
    fields = F.transform(split_fields(F.col("line")), field_text)
    split_df = create_df(spark, [(line,) for line in lines], "line string").select(
        "line", fields
    )
    assert_rows(
        split_df,
        [(line, [f or None for f in next(csv.reader([line]))]) for line in lines],
    )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a,"' * 200_000
    line = 'id,"' + text.replace('"', '""') + '",end'
    second_field = field_text(split_fields(F.col("line"))[1])
    assert (
        create_df(spark, [(line,)], "line string").select(second_field).first()[0]
        == text
    )


def test_infers_narrowest_type_with_strict_parsing(spark):
    expected = {
        "int": ["0", "-0", "007", "2147483647", "-2147483648", "0" * 30],
        "bigint": ["2147483648", "-9223372036854775808"],
        "double": ["9223372036854775808", "1.0", "-0.5"],
        "date": ["2024-02-29", "0001-01-01", "1582-10-10"],
        "string": [
            "+1",
            " 1",
            "1\n",
            "1.",
            ".5",
            "1e3",
            "NaN",
            "1,5",
            "٣",
            "2023-02-29",
        ]
        + ["2024-2-9", "2024-02", "2024-02-29T00", "0000-01-01", "true"],
    }
    cases = [
        (text, type_name) for type_name, texts in expected.items() for text in texts
    ]
    df = create_df(spark, cases, "text string, expected string")
    assert_rows(
        df.select("text", narrowest_type(compatible_type_mask(F.col("text")))), cases
    )


def test_try_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        try_parse_as(F.col("text"), "boolean")


def decode_in_python(payload: bytes | None) -> tuple:
    nulls = (None,) * len(TRANSACTIONS.columns)
    if not payload:
        return *nulls, "no_payload", None
    try:
        record = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return *nulls, "malformed", None

    raw_literals = json.loads(payload.decode(), parse_int=str, parse_float=str)

    def parse_field(name, type_name):
        value = record[name]
        if type_name == "string" and type(value) in (int, float):
            return raw_literals[name]
        if type_name == "string":
            return (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
        if type_name == "int" and type(value) is int and -(2**31) <= value < 2**31:
            return value
        if type_name == "double" and type(value) in (int, float):
            return float(value)
        if type_name == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", str(value)):
            return date.fromisoformat(value)
        raise ValueError(value)

    values, bad_fields = {}, []
    for field in TRANSACTIONS.schema:
        try:
            if record.get(field.name) is not None:
                values[field.name] = parse_field(
                    field.name, field.dataType.simpleString()
                )
        except ValueError:
            bad_fields.append(field.name)
    error = (
        "bad_field"
        if bad_fields
        else None if "transaction_id" in values else "null_key"
    )
    return *map(values.get, TRANSACTIONS.columns), error, ",".join(bad_fields) or None


def assert_decodes_like_python(spark, payloads):
    messages = [
        message(offset, BASE_TIME, payload) for offset, payload in enumerate(payloads)
    ]
    decoded_df = decode_messages(
        create_df(spark, messages, MESSAGE_SCHEMA), TRANSACTIONS
    )
    for offset, *actual in decoded_df.select(
        "msg_offset", *TRANSACTIONS.columns, ERROR_COLUMN, BAD_FIELDS_COLUMN
    ).collect():
        assert tuple(actual) == decode_in_python(payloads[offset]), payloads[offset]


def test_decoding_matches_python_for_all_value_and_field_types(spark):
    values = [
        "null",
        "true",
        "1",
        "-0",
        "1.0",
        "1e2",
        "2147483648",
        "1" * 45,
        '""',
        '"1"',
        '"NaN"',
    ]
    values += ['"2025-04-01"', '"2025-04-31"', "[1]", "[]", '{"a":"b"}', '"\\u00e9\\n"']
    texts = [
        f'{{"transaction_id":"T1","{name}":{first},"{name}":{last}}}'
        for name in ("quantity", "price", "transaction_date")
        for first, last in itertools.product(values, repeat=2)
    ]
    texts += [f'{{"transaction_id":{value}}}' for value in values]
    assert_decodes_like_python(spark, [text.encode() for text in texts])


def test_decodes_edge_case_payloads(spark):
    digits = "0.1234567890123456789012345"
    forged_sentinel = '{"_end_of_record":""}]} junk'
    cases = {
        '{"transaction_id":1.50,"order_id":1e2}': ("1.50", "1e2", None, None),
        f'{{"transaction_id":{digits},"order_id":-0}}': (digits, "-0", None, None),
        '{"transaction_id":[1.50,{"1":"2.0"}]}': (
            '[1.50,{"1":"2.0"}]',
            None,
            None,
            None,
        ),
        '{"transaction_id":"1.50 \\" 2","quantity":3}': ('1.50 " 2', None, 3, None),
        '{"transaction_id":"T1","quantity":{"a":1,"a":2}}': (
            "T1",
            None,
            None,
            "bad_field",
        ),
        f'{{"transaction_id":"T1"}},{forged_sentinel}': (None, None, None, "malformed"),
        '{"transaction_id":"T1",1:2}': (None, None, None, "malformed"),
        '{"transaction_id":"T1","quantity":01}': (None, None, None, "malformed"),
        f'{{"transaction_id":"T1","all":{[*range(99_999)]},"quantity":1}}': (
            "T1",
            None,
            1,
            None,
        ),
    }
    messages = [
        message(offset, BASE_TIME, text.encode()) for offset, text in enumerate(cases)
    ]
    decoded_df = decode_messages(
        create_df(spark, messages, MESSAGE_SCHEMA), TRANSACTIONS
    )
    actual_df = decoded_df.select(
        "msg_offset", "transaction_id", "order_id", "quantity", ERROR_COLUMN
    )
    assert_rows(
        actual_df, [(offset, *row) for offset, row in enumerate(cases.values())]
    )


def test_payload_must_be_single_complete_json_object(spark):
    record = b'{"transaction_id":"T1","quantity":2}'
    payloads = [None, b"", b" ", b"null", b'"text"', b"{}", b"\n " + record + b" \r\n"]
    payloads += [
        record + suffix
        for suffix in (b"x", b",", b"]", b"]}", b",{}]}", record, b',"a":1')
    ]
    payloads += [
        b"[" + record + b"]",
        b"\xef\xbb\xbf" + record,
        record.replace(b'"', b"'"),
    ]
    payloads += [
        record.replace(b"T1", b"T\xff"),
        record.replace(b"2", b"NaN"),
        record.upper(),
    ]
    payloads += [b'{"origin":' + record + b"}", record.decode().encode("utf-16")]
    assert_decodes_like_python(spark, payloads)


def test_decoding_matches_python_on_fuzzed_records(spark):
    rng = random.Random(7)
    record = (
        b'{"transaction_id": "T1", "order_id": "a \\"b\\"", "extra": {"price": [1, "x"]},'
        b' "quantity": 12, "price": 3.5, "transaction_date": "2025-04-01"}'
    )
    payloads = [record[:end] for end in range(len(record))]
    for _ in range(5_000):
        corrupted = bytearray(record)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(corrupted))
            noise = rng.choices(b'{}[]",:\\ 0-e.\t\xc3', k=rng.randint(0, 1))
            corrupted[position : position + rng.randint(0, 1)] = noise
        payloads.append(bytes(corrupted))
    assert_decodes_like_python(spark, payloads)


def test_filtering_accepted_messages_does_not_reparse_json(spark, data_root):
    messages_df = spark.read.parquet(
        str(data_root / "sf0.001" / "order_messages.parquet")
    )
    # One parse covers all messages; a fallback parse handles the few ambiguous results.
    for decode in (decode_messages, accepted_messages):
        assert get_executed_plan(decode(messages_df, ORDERS)).count("from_json") == 2
