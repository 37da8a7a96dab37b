"""Tests for JSON records, binary counts and UTC dates. The malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallylog.errors import InvalidRecordError
from tallylog.functions.binary import decode_count, decode_text, encode_count
from tallylog.functions.json_records import fail_on_invalid, reporting_invalid_records
from tallylog.functions.times import utc_day, in_time_range
from tallylog.plans.bookings import BOOKING_FORMAT
from tests.support import make_df, record, collect_tuples

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

VALID_PAYLOADS = {
    "{}": (None, None),
    '{"deliveryId":"D","x":{"deliveryId":"nested"}}': ("D", None),
    '{"DELIVERYID":"D"}': (None, None),
    '{"deliveryId":12}': ("12", None),
    '{"deliveryId":true}': ("true", None),
    "{'deliveryId':'it\\'s'}": ("it's", None),
    '{deliveryId:" D "}': (" D ", None),
    '\n {"deliveryId" :\t"\\u00e9"}\r\n': ("é", None),
    '{"deliveryId":"A","deliveryId":"B"}': ("B", None),
    '{"deliveryId":"A","deliveryId":null}': (None, None),
    '{"numberOfTires":"many","numberOfTires":4}': (None, 4),
    '{"numberOfTires":"4"}': (None, 4),
    '{"numberOfTires":4.0}': (None, 4),
    '{"numberOfTires":1e2}': (None, 100),
    '{"numberOfTires":1200e-2}': (None, 12),
    '{"numberOfTires":-0.0e-400}': (None, 0),
    '{"numberOfTires":"0.012E3"}': (None, 12),
    '{"numberOfTires":4.0,"x":{"numberOfTires":4.5}}': (None, 4),
    '{"numberOfTires":2147483647.0}': (None, 2**31 - 1),
    '{"numberOfTires":-2147483648}': (None, -(2**31)),
    '{"_unparsed":"only a name"}': (None, None),
}
INVALID_PAYLOADS = {
    "no_value": [None],
    "blank": ["", " \t\r\n"],
    "not_object": [
        "null",
        "4",
        '"{}"',
        "[]",
        "[{}]",
        "text",
        "\f",
        "{",
        '{"deliveryId":"D"',
    ],
    "bad_tires": [
        f'{{"deliveryId":"D","numberOfTires":{tires}}}'
        for tires in (
            *(
                "4.5",
                "2147483648",
                "1e400",
                '"four"',
                '""',
                '"4d"',
                "true",
                "[4]",
                "{}",
            ),
            *("4.0000000000000000001", '"4.0000000000000000001"', "1e-400", '"1e-400"'),
        )
    ],
}
INVALID_PAYLOADS["not_object"] += ['{"deliveryId":"D","x":NaN}', '{"x":-Infinity}']


def make_log(spark, payloads):
    return make_df(
        spark, [record(seq, 0, "k", payload) for seq, payload in enumerate(payloads)]
    )


def parse(spark, payloads):
    return BOOKING_FORMAT.parse(make_log(spark, payloads))


def test_parses_payloads_leniently(spark):
    parsed_df = parse(spark, VALID_PAYLOADS).select(
        "msg_value", "delivery_id", "number_of_tires", "reason"
    )
    assert collect_tuples(parsed_df) == [
        (payload, *fields, None) for payload, fields in VALID_PAYLOADS.items()
    ]


def test_invalid_payloads_have_reason_and_null_fields(spark):
    expected = [
        (payload, reason, None)
        for reason, payloads in INVALID_PAYLOADS.items()
        for payload in payloads
    ]
    parsed_df = parse(spark, [row[0] for row in expected])
    assert (
        collect_tuples(parsed_df.select("msg_value", "reason", "delivery_id"))
        == expected
    )


def test_parses_field_after_long_string_value(spark):
    payload = json.dumps({"note": "x" * 300_000, "deliveryId": "D"})
    assert collect_tuples(parse(spark, [payload]).select("delivery_id")) == [("D",)]


def test_strict_validation_survives_column_pruning(spark):
    validated_df = fail_on_invalid(parse(spark, ["{}", "[]"]))
    with pytest.raises(InvalidRecordError, match="partition 0, offset 1: not_object$"):
        with reporting_invalid_records():
            validated_df.count()


def test_other_failures_are_not_reported_as_invalid_records(spark):
    with pytest.raises(
        Exception, match="disk full"
    ) as exc_info, reporting_invalid_records():
        spark.range(1).select(F.raise_error("disk full")).collect()
    assert not isinstance(exc_info.value, InvalidRecordError)


def test_analysis_error_containing_query_plan_is_not_reported_as_invalid_record(spark):
    with pytest.raises(AnalysisException), reporting_invalid_records():
        fail_on_invalid(parse(spark, ["{}"])).select("no_such_column")


def test_field_names_are_top_level_decoded_and_distinct(spark):
    fields_df = BOOKING_FORMAT.with_field_names(
        make_log(spark, ["{a:1, 'b':{c:2}, '\\u0061':null}"])
    )
    assert collect_tuples(fields_df.select("field_names")) == [(["a", "b"],)]


def test_with_field_names_returns_exactly_the_valid_payloads(spark):
    log_df = make_log(spark, [*VALID_PAYLOADS, *chain(*INVALID_PAYLOADS.values())])
    assert collect_tuples(
        BOOKING_FORMAT.with_field_names(log_df).select("msg_value")
    ) == [(p,) for p in VALID_PAYLOADS]


def canonical_json(fields):
    text = json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
    chars_to_escape = "<>&='\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
    return "".join(
        f"\\u{ord(char):04x}" if char in chars_to_escape else char for char in text
    )


def assert_written_canonically(spark, texts):
    records = [
        {"deliveryId": text, "numberOfTires": -4, "item": text[::-1]} for text in texts
    ]
    serialized_df = parse(spark, map(json.dumps, records)).select(
        BOOKING_FORMAT.to_json()
    )
    assert collect_tuples(serialized_df) == [
        (canonical_json(fields),) for fields in records
    ]


def test_special_characters_serialize_to_canonical_json(spark):
    characters = [chr(code) for code in (*range(160), 0x2028, 0x2029, 0x1F6DE)]
    assert_written_canonically(
        spark, [*characters, "\\u001F<", "\\\x1f", "\\\\u000B\x0b\0"]
    )


@few_examples
@given(st.lists(st.text(), min_size=20, max_size=60))
def test_arbitrary_text_serializes_to_canonical_json(spark, texts):
    assert_written_canonically(spark, texts)


@few_examples
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=20))
def test_counts_round_trip_as_big_endian_bytes(spark, numbers):
    numbers = [0, 258, -1, -(2**63), 2**63 - 1, *numbers]
    encoded_df = make_df(spark, [(n,) for n in numbers], "n BIGINT").select(
        encode_count("n").alias("b")
    )
    round_trip_df = encoded_df.select("b", decode_count("b"))
    assert collect_tuples(round_trip_df) == [
        (n.to_bytes(8, signed=True), n) for n in numbers
    ]


def test_decode_count_returns_null_unless_input_is_eight_bytes(spark):
    invalid_df = make_df(
        spark, [(None,), (b"",), (b"\1" * 4,), (b"\xff" * 9,)], "b BINARY"
    )
    assert collect_tuples(invalid_df.select(decode_count("b"))) == [(None,)] * 4


@few_examples
@given(st.lists(st.binary(max_size=8), min_size=30))
def test_decode_text_replaces_invalid_utf8(spark, values):
    decoded_df = make_df(spark, [(value,) for value in values], "b BINARY").select(
        decode_text("b")
    )
    assert collect_tuples(decoded_df) == [
        (value.decode(errors="replace"),) for value in values
    ]


def test_utc_day_and_time_range_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 1, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 2, tzinfo=UTC),
    ]
    df = make_df(session, [(ts,) for ts in timestamps], "ts TIMESTAMP")
    assert collect_tuples(
        df.select(utc_day("ts"), in_time_range("ts", None, datetime(2024, 3, 2)))
    ) == [
        (date(1969, 12, 31), True),
        (date(2024, 3, 1), True),
        (date(2024, 3, 2), False),
    ]
