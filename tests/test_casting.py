"""Validity guards and typed conversion of raw text."""

import pytest
from pyspark.sql import functions as F

from tollgate.functions.casting import cast_to, valid_as

BLANKS = [None, "", "   "]

CASES = {
    "int": (["7", " 12 ", "+5", "-0", "\t7", "2147483647"], ["1.5", "1e5", "2147483648", "abc", "1,234", "5-"]),
    "nonneg_int": (["0", "-0", "42"], ["-1", "4.0", "x"]),
    "bigint": (["2147483648", "-9223372036854775808"], ["9223372036854775808", "1.0", "0x1F"]),
    "numeric": (["1.5", ".5", "-2", "1e5", "1.5E-3", " 3 ", "5."], [".", "1,234.50", "abc", "1.5d", "NaN", "1_000"]),
    "unit_interval": (["0", "1", "0.5", ".25", "1.0"], ["1.20", "high", "-0.1", "2"]),
    "boolean": (["t", "TRUE", " yes ", "on", "OFF", "1", "0", "n", "fal"], ["o", "maybe", "tr ue", "2", "yess"]),
    "date": (["2025-11-03", "2025-11-3", " 2025-1-1 "], ["2025-11-31", "2025/11/03", "2026", "2026-08", "20251103", "now"]),
    "timestamptz": (
        ["2025-11-03T14:00:00Z", "2025-11-03 14:00:00+00:00", "2025-11-3 14:00", "2025-11-03", "2025-11-03 14:00:00.123456-05:30"],
        ["10:00", "2025-11-31 14:00", "2025/11/03 14:00", "2025-11-03 14:00:00 UTC", "2025-11-03T14"],
    ),
}


@pytest.mark.parametrize("token", sorted(CASES))
def test_guard(spark, token):
    good, bad = CASES[token]
    values = [(v, True) for v in good + BLANKS] + [(v, False) for v in bad]
    df = spark.createDataFrame(values, "v string, expected boolean")
    got = df.select("v", "expected", valid_as(F.col("v"), token).alias("ok")).collect()
    wrong = [(r.v, r.expected) for r in got if r.ok != r.expected]
    assert not wrong


def test_text_always_valid(spark):
    df = spark.createDataFrame([("x" * 300,), (None,), ("",)], "v string")
    assert all(r.ok for r in df.select(valid_as(F.col("v"), "text").alias("ok")).collect())


def test_cast_values(spark):
    df = spark.createDataFrame(
        [(" 12 ", "yes", "off", " 0.25 ", "2025-11-3", "2025-11-03T14:30:00+02:00", " ")],
        "i string, b1 string, b2 string, u string, d string, ts string, blank string",
    )
    r = df.select(
        cast_to(F.col("i"), "int").alias("i"),
        cast_to(F.col("b1"), "boolean").alias("b1"),
        cast_to(F.col("b2"), "boolean").alias("b2"),
        cast_to(F.col("u"), "unit_interval").alias("u"),
        cast_to(F.col("d"), "date").alias("d"),
        F.date_format(cast_to(F.col("ts"), "timestamptz"), "yyyy-MM-dd HH:mm").alias("ts"),
        cast_to(F.col("blank"), "int").alias("blank_int"),
        cast_to(F.col("blank"), "text").alias("blank_text"),
    ).first()
    assert r.i == 12 and r.b1 is True and r.b2 is False and r.u == 0.25
    assert str(r.d) == "2025-11-03" and r.ts == "2025-11-03 12:30"
    assert r.blank_int is None and r.blank_text == " "
