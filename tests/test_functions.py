"""Tests for the column expression helpers."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.functions import stats, text, times
from crashlake.sources.literal import create_local_df


@pytest.fixture
def check(spark):
    """Assert that an expression on the string column ``x`` maps each input to its expected value."""

    def assert_cases(expression, cases):
        df = create_local_df(spark, ([case] for case in cases), "x string")
        assert dict(df.select("x", expression).collect()) == cases

    return assert_cases


def test_to_integer_accepts_padding_and_rejects_invalid_input(check):
    valid = {
        " -1": -1,
        "05": 5,
        "+7": 7,
        "\u00a012\t": 12,
        "\u20031\n": 1,
        "-128": -128,
        "0" * 30 + "1": 1,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "abc",
        "1.5",
        "1e2",
        "128",
        "1 2",
        "\x011",
        "\u200b1",
        "\u0663",
        "--1",
    ]
    check(text.to_integer("x", "tinyint"), valid | dict.fromkeys(invalid))


def test_to_decimal_accepts_decimal_commas_and_is_stricter_than_cast(check):
    valid = {
        "1,50": 1.5,
        " -1": -1.0,
        "7.5": 7.5,
        "\u00a0,5 ": 0.5,
        "5.": 5.0,
        "1,5E2": 150.0,
        "1" + "0" * 20: 1e20,
    }
    invalid = [
        None,
        "",
        ".",
        "7d",
        "12f",
        "NaN",
        "Infinity",
        "0x1p3",
        "3,5,0",
        "1e999",
        "9" * 400,
        "1e",
    ]
    check(text.to_decimal("x"), valid | dict.fromkeys(invalid))


def test_spaces_constant_matches_space_pattern(spark):
    characters_df = create_local_df(
        spark, ([chr(code)] for code in range(1, 0x3100)), "x string"
    )
    matched = characters_df.filter(
        text.is_full_match("x", text.SPACE_PATTERN)
    ).collect()
    assert "".join(row.x for row in matched) == text.SPACES


def test_zero_pad_does_not_truncate(check):
    check(
        text.zero_pad("x", 2),
        {"1": "01", "": "00", "2A": "2A", "971": "971", None: None},
    )


def test_decode_falls_back_to_default(check):
    check(
        text.decode(text.to_integer("x"), {1: "one"}, "other"),
        {"1": "one", "99": "other", None: "other"},
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "Asia/Kathmandu"])
def test_timestamp_functions_ignore_session_time_zone(check, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    paris_dst_gap = datetime(2026, 3, 29, 2, 30)
    invalid = [
        "2026-02-30 10:00:00",
        "2026-03-29 24:00:00",
        "2026-3-29 02:30:00",
        " 2026-03-29 02:30:00",
        None,
    ]
    check(
        times.parse_local_time("x"),
        {"2026-03-29 02:30:00": paris_dst_gap} | dict.fromkeys(invalid),
    )
    check(
        times.start_of_minute(F.col("x").cast("timestamp_ntz")),
        {"2026-03-29 02:30:59.999999": paris_dst_gap},
    )
    check(
        times.parse_iso_utc("x"),
        {
            "2026-03-29T02:30:00Z": paris_dst_gap,
            "2026-03-28T23:00:00.1234567-03:30": paris_dst_gap.replace(
                microsecond=123456
            ),
            "2026-03-29T02:30:00": None,
        },
    )
    check(
        times.parse_iso_wall_clock("x"),
        {"2026-03-29T02:30:00.5+09:00": paris_dst_gap, "2026-03-29": None},
    )
    day_before = times.time_literal(datetime(2026, 3, 28, 12))
    check(
        times.seconds_between(day_before, F.col("x").cast("timestamp_ntz")),
        {"2026-03-29 12:00:00.25": 86400.25},
    )


def test_student_two_sided_p_matches_closed_forms(spark):
    cases = {
        (2.0, 1.0): 1 - 2 / math.pi * math.atan(2),
        (-3.0, 2.0): 1 - 3 / math.sqrt(11),
        (0.0, 7.3): 1.0,
        (1.96, 1e8): math.erfc(1.96 / math.sqrt(2)),
        (None, None): None,
    }
    df = create_local_df(spark, cases, "t double, dof double")
    p_values = [
        p
        for (p,) in df.select(
            stats.student_two_sided_p(F.col("t"), F.col("dof"))
        ).collect()
    ]
    assert p_values == pytest.approx(list(cases.values()), abs=1e-7)
