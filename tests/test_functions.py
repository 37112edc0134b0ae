"""Scalar column functions: time parsing shapes, Unicode trim, strict casts, labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlake.functions import labels, text, times


def one(spark, column, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(column.alias("out")).first().out


@pytest.mark.parametrize(
    "raw",
    ["2024", "2024-03", "12:30:00", "1709632800", "2024-02-30 10:00:00", "2024/03/05 10:00:00",
     "01/10/2024", "n/a", "", " 2024-03-05 10:00:00", "17096328000000"],
)
def test_event_time_rejects_other_shapes(spark, raw):
    assert one(spark, times.parse_event_time(F.col("v")), raw) is None


def test_event_time_accepted_shapes(spark):
    p = lambda v: one(spark, times.parse_event_time(F.col("v")), v)
    assert p("2024-03-05 10:00:00+02:00") == dt.datetime(2024, 3, 5, 8, 0)
    assert p("2024-03-05T10:00:00Z") == dt.datetime(2024, 3, 5, 10, 0)
    assert p("2024-03-05 10:00:00.312") == dt.datetime(2024, 3, 5, 10, 0, 0, 312000)
    assert p("1704628740000") == dt.datetime(2024, 1, 7, 11, 59)
    assert p("2024-03-05") == dt.datetime(2024, 3, 5)


def test_lenient_parse_accepts_us_dates(spark):
    p = lambda v: one(spark, times.parse_event_time_lenient(F.col("v")), v)
    assert p("3/5/2024") == dt.datetime(2024, 3, 5)
    assert p("03/28/2024 14:03") == dt.datetime(2024, 3, 28, 14, 3)
    assert p("02/30/2024") is None
    assert p("1709632800") is None


def test_unicode_trim_and_blank(spark):
    # Tab, no-break space and ideographic space around text.
    assert one(spark, text.trim_ws(F.col("v")), "\t  x y　") == "x y"
    assert one(spark, text.is_blank(F.col("v")), "\t ") is True
    assert one(spark, text.is_blank(F.col("v")), None) is True
    assert one(spark, text.blank_to_null(F.col("v")), " u1") == " u1"


def test_strict_casts_fail_on_malformed_text(spark):
    df = spark.createDataFrame([("2024-13-01 00:00:00",)], "v string")
    with pytest.raises(Exception):
        df.select(times.strict_timestamp(F.col("v"), "clicked_at")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("12,5",)], "v string").select(times.strict_amount(F.col("v"))).collect()
    assert one(spark, times.strict_timestamp(F.col("v"), "x"), None) is None


def test_us_end_dates(spark):
    p = lambda v: one(spark, times.us_date_or_null(F.col("v")), v)
    assert p("3/5/2024") == dt.date(2024, 3, 5)
    assert p(" ") is None and p("02/30/2024") is None and p("2024-02-05 00:00:00") is None


def test_week_start_and_elapsed(spark):
    assert one(spark, times.week_start(F.col("v").cast("date")), "2024-01-07") == dt.datetime(2024, 1, 7)
    assert one(spark, times.week_start(F.col("v").cast("date")), "2024-01-06") == dt.datetime(2023, 12, 31)
    df = spark.createDataFrame([("2024-01-07 13:29:00", "2024-01-07 11:59:00")], "a string, b string")
    lag = df.select(times.whole_hours(F.col("b").cast("timestamp"), F.col("a").cast("timestamp"))).first()[0]
    assert lag == -1


def test_country_and_flags(spark):
    c = lambda v: one(spark, labels.normalize_country(F.col("v")), v)
    assert c("u.s.") == "United States" and c(" uk") == "United Kingdom" and c("GERMANY") == "Germany"
    assert c(" brazil ") == "brazil" and c("España") == "España" and c(None) is None
    f = lambda v: one(spark, labels.canonical_flag(F.col("v"), ("qs_v1", "quickstart_v1"), "quickstart"), v)
    assert f("qs_v1") == "quickstart" and f("QS_V1") == "qs_v1" and f(" QuickStart ") == "quickstart"


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 0)], "a long, b long")
    out = [r[0] for r in df.select(labels.percent(F.col("a"), F.col("b"))).collect()]
    assert out == [12.5, 33.33, None]


def test_settings_from_conf(spark):
    import datetime as _dt

    from cohortlake.config import Settings, settings_from_conf

    keys = ("cohortlake.broadcast.maxRows", "cohortlake.asOf")
    try:
        spark.conf.set("cohortlake.broadcast.maxRows", "5")
        spark.conf.set("cohortlake.asOf", "2024-05-01T00:00:00")
        s = settings_from_conf(spark)
        assert s.broadcast_max_rows == 5 and s.skew_split_rows == Settings().skew_split_rows
        assert s.as_of == _dt.datetime(2024, 5, 1, tzinfo=_dt.timezone.utc)
    finally:
        for k in keys:
            spark.conf.unset(k)
    assert settings_from_conf(spark) == Settings()
