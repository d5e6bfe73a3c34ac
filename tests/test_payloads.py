"""JSON validation, type conversion and normalization. Malformed payloads are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import parse_ts, run_query, collect_sorted_rows
from tiffin.functions import payloads
from tiffin.functions.payloads import BIG_ID, INTEGER, MONEY, TEXT, TIME
from tiffin.operators.conform import conform, conform_batches
from tiffin.plans.staging.jobs import normalize_payloads
from tiffin.quality.profile import payload_shape


def make_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def apply_to_values(spark, column_fn, values) -> dict:
    return dict(
        make_text_df(spark, values).select("text", column_fn(col("text"))).collect()
    )


def test_valid_json_requires_exactly_one_value(spark):
    objects = ["{}", ' \n{"a": 1, "a": [2]}\t']
    non_objects = ["null", "[]", "0", '"{"']
    malformed = [
        "",
        " ",
        "{",
        '{"a":1} x',
        '{"a":1}]',
        "{}{}",
        "1,2",
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
    ]
    inputs = objects + non_objects + malformed
    assert apply_to_values(spark, payloads.is_json, inputs) == {
        t: t not in malformed for t in inputs
    }
    assert apply_to_values(spark, payloads.is_json_object, inputs) == {
        text: text in objects for text in inputs
    }


CONVERSIONS = {
    TEXT: {'"a\\u0416\\n"': "aЖ\n", '""': "", "12": None, "true": None, '["a"]': None},
    MONEY: {
        "1.005": Decimal("1.01"),
        '"-1.005"': Decimal("-1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        "1.5e2": Decimal("150"),
        "1.00499999999999999999e0": Decimal("1.00"),
        "-100499999999999999999e-20": Decimal("-1.00"),
        "0.00000000000000000001005000000000000001E+20": Decimal("1.01"),
        "999999999999.994" + "9" * 40: Decimal("999999999999.99"),
        '"007"': Decimal("7"),
        "999999999999.994": Decimal("999999999999.99"),
        "999999999999.995": None,
        "1e400": None,
        **dict.fromkeys(
            ['"1e2"', '" 1"', '"1\\n"', '"1."', '"+1"', '"١"', '""', "true", "[1]"]
        ),
    },
    INTEGER: {
        "2.9": 2,
        '"-2.9"': -2,
        "-0.5": 0,
        "2.99999999999999999999999": 2,
        "25e-1": 2,
        "5." + "9" * 40: 5,
        '"5.' + "9" * 40 + '"': 5,
        "1e9": 10**9,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", '"n/a"', "false"]),
    },
    BIG_ID: {
        "9223372036854775807": 2**63 - 1,
        '"-7"': -7,
        "7.0": 7,
        **dict.fromkeys(["9223372036854775808", "7.5", '"x"']),
    },
    TIME: {
        '"2024-03-10 02:30:00"': parse_ts("2024-03-10 02:30"),
        '"2024-02-29T23:59:59.000001"': parse_ts("2024-02-29 23:59:59.000001"),
        '"2023-02-29 10:00:00"': None,
        '"2024-01-01 24:00:00"': None,
        '"2024-01-01 10:00:00.1234567"': None,
        **dict.fromkeys(
            ['"2024"', '"2024-01-01"', '"2024-01-01 10:00:00Z"', "1704067200"]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CONVERSIONS)
def test_field_type_conversion_is_strict(spark, set_conf, kind, ansi):
    set_conf({"spark.sql.ansi.enabled": ansi})
    expected = {
        f'{{"v": 0, "v": {value}}}': result
        for value, result in CONVERSIONS[kind].items()
    }
    expected |= dict.fromkeys(
        ['{"v": null}', '{"V": "1"}', '{"v": "1"', '[{"v": "1"}]']
    )
    parsed_df = payloads.with_payload(
        make_text_df(spark, expected), "text", {"v": kind}
    )
    typed_df = payloads.with_typed_columns(parsed_df, "payload", {"v": kind})
    assert dict(typed_df.select("text", "v").collect()) == expected


def test_long_numerals_inside_strings_are_preserved(spark):
    text = f'say "{"1" * 50}" and 1.00499999999999999999e0'
    payload = f'{{"t": {json.dumps(text)}, "m": 1.00499999999999999999e0, "u": {json.dumps(text)}}}'
    fields = {"t": TEXT, "m": MONEY, "u": TEXT}
    parsed_df = payloads.with_payload(make_text_df(spark, [payload]), "text", fields)
    assert collect_sorted_rows(
        payloads.with_typed_columns(parsed_df, "payload", fields), *fields
    ) == [(text, 1, text)]


def test_explode_elements_preserves_array_positions(spark):
    values = [
        '{"l": [{"a": 1}, 7, null, "{\\"a\\": 2}", {"a": 3}]}',
        '{"l": []}',
        '{"l": {}}',
    ]
    parsed_df = payloads.with_payload(
        make_text_df(spark, values), "text", {"l": {"a": INTEGER}}
    )
    exploded_df = payloads.explode_elements(
        parsed_df, "payload.l", keep_null_lists=True
    )
    typed_df = payloads.with_typed_columns(exploded_df, "element", {"a": INTEGER})
    assert collect_sorted_rows(typed_df, "line_no", "a") == list(
        enumerate([None, 1, None, None, None, 3])
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e60, 1e60) | st.text(),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(), children, max_size=4),
    max_leaves=12,
)


def parse_json_exact(text: str):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def blank(value):
    if isinstance(value, dict):
        return {key: blank(member) for key, member in value.items()}
    if isinstance(value, list):
        return [blank(element) for element in value]
    return {str: "", int: 0, float: 0}.get(type(value), value)


def test_payload_shape_handles_large_payloads(spark):
    value = {
        "note": 'a"\\\n' * 50_000,
        "flags": [None, True] * 50_000,
        "sums": [1.5] * 50_000,
    }
    (shape,) = apply_to_values(spark, payload_shape, [json.dumps(value)]).values()
    assert json.loads(shape) == blank(value)


def test_outbox_normalization_preserves_values(spark, sample_dir):
    normalized_by_id = dict(normalize_payloads(spark, sample_dir).collect())
    events = run_query(
        sample_dir, "SELECT *, json_valid(event_value) AS valid FROM bonus_outbox"
    )
    assert len(normalized_by_id) == len(events)
    for event in events.to_pylist():
        text = normalized_by_id[event["id"]]
        assert (
            parse_json_exact(text) == parse_json_exact(event["event_value"])
            if event["valid"]
            else text is None
        )


def test_defaults_apply_only_to_missing_columns(spark):
    old_df = spark.createDataFrame([(1, "x")], "id int, extra string")
    new_df = spark.createDataFrame(
        [(2, "1.005"), (3, None), (4, "1e2")], "id bigint, tip string"
    )
    schema = {"id": "bigint", "tip": MONEY}
    assert conform(old_df, schema).dtypes == list(schema.items())
    assert collect_sorted_rows(
        conform_batches([old_df, new_df], schema, {"tip": 0})
    ) == [
        (1, 0),
        (2, Decimal("1.01")),
        (3, None),
        (4, None),
    ]


def test_numeric_string_id_is_not_detected_as_long_numeral(spark):
    digits = "1234567890123456"
    matching = [
        f'{{"a":{digits}}}',
        f'{{"a": \n-0.{digits}e1}}',
        f"[{digits}]",
        f"[1, {digits}]",
    ]
    non_matching = [
        f'{{"id": "{digits}ab"}}',
        f'["{digits}"]',
        f'{{"a": {digits[1:]}}}',
    ]
    actual = apply_to_values(spark, payloads.has_long_numeral, matching + non_matching)
    assert actual == dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
