"""Tests for parsing request payloads, result messages and JSON documents. All malformed inputs are synthetic."""

import json
import math
from datetime import UTC, datetime
from random import Random

from pyspark.sql import functions as F

from gridmetrics.functions.numbers import finite_or_null
from gridmetrics.functions.sentences import (
    format_result,
    parse_reply_outcome,
    parse_compute_micros,
)
from gridmetrics.functions.strict_json import json_member_types, parse_json_record
from gridmetrics.functions.times import (
    format_iso_timestamp,
    normalize_timestamp,
    whole_micros,
)
from gridmetrics.operators.telemetry.metrics import compute_arrival_lags, parse_metrics
from gridmetrics.operators.telemetry.requests import parse_requests, validate_requests
from gridmetrics.sources.tables import ENGINE_LIMITS, METRIC_LINES, REQUEST_LOG
from tests.support.frames import create_df, collect_sorted_tuples

LONG_NUMBER = "7" * 1500
DEEPLY_NESTED_LIST = "[" * 15_000 + "]" * 15_000
DEEPLY_NESTED_OBJECT = '{"a":' * 1100 + "1" + "}" * 1100


def apply_column_function(spark, sql_type, column_fn, values):
    """Apply a column function to a list of values and return the results in input order."""
    df = create_df(spark, f"position int, value {sql_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_tuples(
            df.select("position", column_fn(F.col("value")))
        )
    ]


def test_parses_and_validates_requests(spark, awkward_dir):
    cases = [
        ("line", "engine1,8", ("engine1", 8, 256, 1012, "ok")),
        ("json", '{"engine":"engine1","pow":"3"}', ("engine1", 3, 8, 20, "ok")),
        ("json", '{"engine":"engine2","pow":12}', ("engine2", 12, 4096, 16372, "ok")),
        (
            "json",
            '{"engine":"x","pow":99,"engine":"engine1","pow":4}',
            ("engine1", 4, 16, 52, "ok"),
        ),
        (
            "json",
            '{"\\u0065ngine":"engine1","pow":"\\u000b4"}',
            ("engine1", 4, 16, 52, "ok"),
        ),
        ("line", "engine1,11", ("engine1", 11, 2048, 8180, "out_of_range")),
        ("line", "engine1,-1", ("engine1", -1, None, None, "out_of_range")),
        ("line", "engine3,5", ("engine3", 5, 32, 116, "unknown_engine")),
        (
            "json",
            '{"engine":"engine1","pow":5,"engine":null}',
            (None, 5, 32, 116, "unknown_engine"),
        ),
        (
            "json",
            '{"engine":{"a":1,"a":2},"pow":5}',
            (None, 5, 32, 116, "unknown_engine"),
        ),
        (
            "json",
            '{"engine":{"a":1,"a":2},"pow":5,"engine":"engine1"}',
            ("engine1", 5, 32, 116, "ok"),
        ),
        (
            "json",
            '{"engine":{"string":"engine1","string":1},"pow":"5"}',
            (None, 5, 32, 116, "unknown_engine"),
        ),
        (
            "json",
            f'{{"engine":"engine1","pow":5,"x":{LONG_NUMBER}}}',
            ("engine1", 5, 32, 116, "ok"),
        ),
        (
            "json",
            f'{{"x":{DEEPLY_NESTED_LIST},"engine":"engine1","pow":5}}',
            ("engine1", 5, 32, 116, "ok"),
        ),
        (
            "json",
            f'{{"engine":{DEEPLY_NESTED_OBJECT},"pow":5}}',
            (None, 5, 32, 116, "unknown_engine"),
        ),
        (
            "json",
            f'{{"engine":"engine1","pow":{DEEPLY_NESTED_LIST}}}',
            ("engine1", None, None, None, "malformed"),
        ),
        (
            "json",
            '{"engine":"engine1","pow":-0}',
            ("engine1", 0, None, None, "out_of_range"),
        ),
        ("line", "engine3,x", ("engine3", None, None, None, "malformed")),
        ("line", "engine1,5\u00a0", ("engine1", None, None, None, "malformed")),
        ("json", '{"engine":"engine1"}', ("engine1", None, None, None, "malformed")),
        (
            "json",
            '{"engine":"engine1","pow":5}]}',
            (None, None, None, None, "malformed"),
        ),
        (
            "json",
            '{"engine":"engine1","pow":5},{}',
            (None, None, None, None, "malformed"),
        ),
    ]
    log_df = create_df(
        spark,
        REQUEST_LOG.schema,
        [(request_id, *case[:2]) for request_id, case in enumerate(cases)],
    )
    validated_df = validate_requests(
        parse_requests(log_df), ENGINE_LIMITS.load(spark, awkward_dir)
    )
    actual = collect_sorted_tuples(
        validated_df.select("request_id", "engine", "pow", "tam", "steps", "status")
    )
    assert [row[1:] for row in actual] == [case[2] for case in cases]


def test_json_parsing_matches_stdlib_on_fuzzed_input(spark):
    rng = Random(8)
    seed_documents = [
        '{"a":"x\\n","b":-12,"c":{"a":[1,true]}}',
        '{"b": 1.50, "a": 2147483647, "z": null}',
        '{"a":1e2,"a":7}',
        '{"a":"1"}',
        '{"b":"b:","a":"\\"a\\":","c":[[],{"a":null}]}',
    ]

    def make_fuzzed_json():
        chars = list(rng.choice(seed_documents))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", "NaN", "e999", *"{}[]\",:'\\ \t\n\x0c/019.-+eab"]
            )
        return "".join(chars)

    def reject_constant(constant):
        raise ValueError(constant)

    def parse_with_stdlib(text):
        try:
            value = json.loads(text, parse_constant=reject_constant).get("a")
        except (ValueError, AttributeError):
            return {"whole": False, "text": None, "integer": None, "number": None}
        return {
            "whole": True,
            "text": value if type(value) is str else None,
            "integer": (
                value if type(value) is int and -(2**31) <= value < 2**31 else None
            ),
            "number": (
                float(value)
                if type(value) in (int, float) and math.isfinite(value)
                else None
            ),
        }

    def parse_with_spark(json_col):
        as_string, as_int, as_double = (
            parse_json_record(json_col, {"a": sql_type, "b": "int"})
            for sql_type in ("string", "int", "double")
        )
        return F.struct(
            as_int.isNotNull().alias("whole"),
            as_string["a"].alias("text"),
            as_int["a"].alias("integer"),
            finite_or_null(as_double["a"]).alias("number"),
        )

    texts = sorted({make_fuzzed_json() for _ in range(20_000)})
    actual = apply_column_function(spark, "string", parse_with_spark, texts)
    assert [
        (text, result)
        for text, result in zip(texts, actual)
        if result != parse_with_stdlib(text)
    ] == []


def test_edge_case_metrics_field_does_not_affect_other_fields(spark):
    def make_line(engine='"e"', timestamp="1000", extra="0"):
        numeric_fields = '"tam":8,"cpus":1,"threads_per_cpu":2,"time_init":0,"time_comp":1.5,"time_final":0,"time_total":15e-1'
        return f'{{"extra":{extra},"engine":{engine},{numeric_fields},"@timestamp":{timestamp}}}'

    cases = [
        (make_line(), ("e", 1.5, True, "epoch_ms")),
        (make_line(extra=LONG_NUMBER), ("e", 1.5, True, "epoch_ms")),
        (
            make_line(extra=DEEPLY_NESTED_OBJECT, timestamp='"2026-02-09T10:15:42Z"'),
            ("e", 1.5, True, "iso"),
        ),
        (make_line(extra=DEEPLY_NESTED_LIST[:-1]), (None, None, False, "invalid")),
        (make_line(engine='{"a":1,"a":2}'), (None, 1.5, False, "epoch_ms")),
        (make_line(timestamp="0"), ("e", 1.5, True, "epoch_ms")),
        (make_line(timestamp='"0"'), ("e", 1.5, True, "epoch_ms")),
        (make_line(timestamp="-0"), ("e", 1.5, False, "invalid")),
        (make_line(timestamp=LONG_NUMBER), ("e", 1.5, False, "invalid")),
    ]
    lines_df = create_df(
        spark,
        METRIC_LINES.schema,
        [(line_id, text) for line_id, (text, _) in enumerate(cases)],
    )
    parsed_df = parse_metrics(lines_df).join(compute_arrival_lags(lines_df), "line_id")
    actual = collect_sorted_tuples(
        parsed_df.select("line_id", "engine", "time_total", "valid", "spelling")
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_json_member_types_are_consistent_across_both_parsers(spark):
    members = (
        '"s":"1","n":-1.5e3,"t":true,"0":null,"a":[{}],"token":{"string":"x"},"":{}'
    )
    member_types = {
        "s": "string",
        "n": "number",
        "t": "boolean",
        "0": "null",
        "a": "array",
        "token": "object",
        "": "object",
    }
    extra_types = {
        "1": "number",
        LONG_NUMBER: "number",
        DEEPLY_NESTED_LIST: "array",
        '{"a":1,"a":2}': "object",
    }
    actual = apply_column_function(
        spark,
        "string",
        json_member_types,
        [f'{{{members},"x":{extra}}}' for extra in extra_types] + ["[1]"],
    )
    assert [
        result and {member["field"]: member["json_type"] for member in result}
        for result in actual
    ] == [
        *(member_types | {"x": json_type} for json_type in extra_types.values()),
        None,
    ]


def test_normalizes_supported_timestamp_formats(spark):
    instant = datetime(2025, 7, 18, 12, 24, 16, tzinfo=UTC)
    cases = {
        "1752841456000": instant,
        "2025-07-18T12:24:16Z": instant,
        "2025-07-18T12:24:16.250001Z": instant.replace(microsecond=250_001),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC),
        **dict.fromkeys(
            [
                "253402300800000",
                "9" * 30,
                " 1",
                "1\n",
                "-1",
                "",
                "2025-07-18",
                "2025-07-18T12:24:60Z",
            ]
        ),
    }
    assert apply_column_function(spark, "string", normalize_timestamp, cases) == list(
        cases.values()
    )


def test_iso_timestamps_round_trip(spark):
    timestamps = [
        "1970-01-01T00:00:00Z",
        "2026-02-09T10:15:42.031250Z",
        "9999-12-31T23:59:59.999999Z",
    ]
    assert (
        apply_column_function(
            spark,
            "string",
            lambda text: format_iso_timestamp(normalize_timestamp(text)),
            timestamps,
        )
        == timestamps
    )


def test_microseconds_use_decimal_half_up_rounding(spark):
    base_micros = range(0, 4000, 7)
    seconds = [float(f"0.{micros:06}5") for micros in base_micros] + [
        0.00000049999,
        999999.9999995,
    ]
    assert apply_column_function(spark, "double", whole_micros, seconds) == [
        micros + 1 for micros in base_micros
    ] + [0, 10**12]


def test_result_messages_round_trip_with_half_up_rounding(spark):
    def round_trip(comp_us):
        message = format_result(comp_us % 2 == 0, comp_us)
        return F.concat_ws(
            "|", message, parse_reply_outcome(message), parse_compute_micros(message)
        )

    assert apply_column_function(
        spark, "long", round_trip, [149, 150, 1_234_999_950, -1]
    ) == [
        "Result: FAILED. Compute time: 0.0001 s.|failed|100",
        "Result: OK. Compute time: 0.0002 s.|ok|200",
        "Result: OK. Compute time: 1235.0000 s.|ok|1235000000",
        "unreadable",
    ]
