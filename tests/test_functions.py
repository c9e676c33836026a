"""Edge cases of the shared expressions, on small rows built here."""

import datetime as dt
from decimal import Decimal

from benefitscope.functions import (
    canonical,
    date_text,
    int_text,
    pct,
    to_crore,
    utc_date,
)


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_pct_rounds_half_up_and_keeps_sign(spark):
    rows = [(1, 8), (1, 3), (2, 3), (-1, 8), (5, 0), (1, 200000), (3, 4000)]
    got = one(spark, pct("a", "b", 2, 7), rows, "a long, b long")
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), Decimal("-12.50"), None, Decimal("0.00"), Decimal("0.08")]
    # 0.125% to two places is exactly half way: half up gives 0.13.
    assert one(spark, pct("a", "b", 2), [(1, 800)], "a long, b long") == [Decimal("0.13")]
    assert one(spark, pct("a", "b", 3, 6), [(1, 1)], "a long, b long") == [Decimal("100.000")]


def test_int_text_accepts_only_signed_digits(spark):
    rows = [(" 34",), ("4O",), ("abc",), ("",), (None,), ("1,20,000",), ("1500.00",), ("-5000",), ("+7",), ("99999999999",)]
    got = one(spark, int_text("x"), rows, "x string")
    assert got == [34, None, None, None, None, None, None, -5000, 7, None]


def test_date_text_forms_never_month_first(spark):
    rows = [("2024-07-09",), ("09-07-2024",), ("09/07/2024",), ("2024/13/01",), ("N/A",), ("31-02-2024",), (None,), (" 2024-07-01 ",)]
    got = one(spark, date_text("x"), rows, "x string")
    assert got == [dt.date(2024, 7, 9), dt.date(2024, 7, 9), dt.date(2024, 7, 9), None, None, None, None, dt.date(2024, 7, 1)]


def test_canonical_spelling(spark):
    rows = [("ACTIVE",), ("Active  ",), (" other ",), (None,), ("",)]
    got = one(spark, canonical("x", ["Active"]), rows, "x string")
    assert got == ["Active", "Active", "other", None, ""]


def test_crore_is_exact_half_up(spark):
    got = one(spark, to_crore("x"), [(123456749999,), (123456750000,), (None,)], "x long")
    assert got == [Decimal("12345.67"), Decimal("12345.68"), None]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 7, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert df.select(utc_date("t")).collect()[0][0] == dt.date(2024, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
