"""Tests for column functions. The malformed input strings are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from kilocast.functions import calendar, errors, parsing, seasonality, vectors
from tests.made_up import EDGE_CASE_TIMESTAMPS
from tests.support import assert_rows_equal, create_dataframe


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_dataframe(spark, enumerate(values), f"place int, value {data_type}")
    return df.orderBy("place").select(function(F.col("value"))).toArrow()[0].to_pylist()


@pytest.fixture(params=["UTC", "America/Sao_Paulo", "Pacific/Apia", "Europe/Madrid"])
def in_any_zone(spark, request):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


def test_local_date_parses_without_timezone_conversion(in_any_zone):
    texts = [
        "2021-07-01T00:00:00.000+02:00",
        "2021-07-01",
        "2021-07-01T",
        "2021-02-29T00:00",
        "0000-01-01",
        "2021",
    ]
    assert (
        apply_column_function(in_any_zone, parsing.local_date, texts)
        == [date(2021, 7, 1)] * 3 + [None] * 3
    )


def test_time_features_ignore_session_timezone(in_any_zone):
    def extract_features(text):
        timestamp = parsing.clock_minute(text)
        features = (
            calendar.epoch_seconds(timestamp),
            calendar.weekday_name(timestamp),
            calendar.hour_start(timestamp),
        )
        return F.struct(
            *(feature.alias(f"part{n}") for n, feature in enumerate(features))
        )

    texts = [
        "2017-02-14 21:10",
        "2019-03-31 02:30",
        "2018-11-04 00:15",
        "2011-12-30 12:01",
        "1969-12-31 23:59",
    ]
    for text, actual in zip(
        texts, apply_column_function(in_any_zone, extract_features, texts)
    ):
        timestamp = datetime.fromisoformat(text)
        seconds = (timestamp - datetime(1970, 1, 1)).total_seconds()
        assert list(actual.values()) == [
            seconds,
            f"{timestamp:%A}",
            timestamp.replace(minute=0),
        ]


def test_clock_minute_rejects_invalid_timestamps(spark):
    assert apply_column_function(
        spark, parsing.clock_minute, [*EDGE_CASE_TIMESTAMPS, "２019-03-31 05:00"]
    ) == [None] * (len(EDGE_CASE_TIMESTAMPS) + 1)


def test_decimal_numbers(spark):
    valid = {"1": 1.0, "-0.5": -0.5, "+.5": 0.5, "5.": 5.0, "2.5E-1": 0.25}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        " 1",
        "1 ",
        "1d",
        "0x1",
        "1e",
        "--1",
        None,
    ]
    assert apply_column_function(spark, parsing.decimal_number, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_json_document_must_contain_exactly_one_value(spark):
    valid = {
        '{"a": 1}': 1.0,
        ' \n{"a": 2}\n': 2.0,
        '{"a": 1, "a": 3}': 3.0,
        '{"a": "4"}': None,
        "{}": None,
    }
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '{"a": 1}],"seal":0}',
        '{"a": 1,}',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1}]}',
        "[1]",
        "null",
        "",
        None,
    ]

    def parse_field(text):
        document = parsing.parse_json_document(text, "struct<a: variant>")
        return F.when(
            document.isNotNull(), F.array(parsing.parse_json_number(document["a"]))
        )

    assert apply_column_function(spark, parse_field, [*valid, *invalid]) == [
        [number] for number in valid.values()
    ] + [None] * len(invalid)


def test_jsonp_argument_spans_outermost_parentheses(spark):
    texts = [
        'cb({"a": "(x)"});\n',
        "a.b(\n1\n)",
        "no brackets",
        ")(",
        "cb(" + "x" * 500_000,
    ]
    assert apply_column_function(spark, parsing.jsonp_argument, texts) == [
        '{"a": "(x)"}',
        "\n1\n",
        "",
        "",
        "",
    ]


def test_error_metrics(spark):
    df = create_dataframe(
        spark,
        [(40, 15), (30, 30), (50, 35), (60, 40), (None, 1), (1, None)],
        "y double, p double",
    )
    metrics = (
        errors.mae,
        errors.mse,
        errors.mape,
        errors.huber,
        errors.median_ae,
        errors.r2,
    )
    result = df.agg(*(metric("y", "p").alias(metric.__name__) for metric in metrics))
    assert_rows_equal(
        result, [(15.0, 312.5, 0.314583, 14.625, 17.5, -1.5)], tolerance=1e-6
    )


def test_season_profile_repeats_for_negative_times(spark):
    def compute_profile(time):
        return seasonality.season_profile(seasonality.season_phase(time, 10))

    assert apply_column_function(
        spark, compute_profile, [0, 4, -1, 9], "int"
    ) == pytest.approx([1, 0.301194, 0.067206, 0.067206], abs=1e-6)


def test_vectors(spark):
    df = create_dataframe(
        spark,
        [(1.0, 2, [1.0, 2.0, 3.0]), (None, 4, [5.0])],
        "a double, b int, x array<double>",
    )
    result = df.select(
        "b",
        vectors.assemble_vector("a", "b"),
        vectors.last_elements(F.col("x"), F.col("b")),
        vectors.dot(F.col("x"), F.lit([10.0, 1.0])),
    )
    assert_rows_equal(
        result, [(2, [1.0, 2.0], [2.0, 3.0], 12.0), (4, None, None, 50.0)]
    )
