from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.support import table, collect_tuples
from wardcast.functions.numbers import round_aggregate
from wardcast.functions.text import parse_leading_number, contains_ignore_case
from wardcast.functions.times import age_in_years, days_between, utc_date, utc_midnight
from wardcast.session import settings


def test_parse_leading_number_extracts_numeric_prefix(spark):
    expected = {
        "120/80": 120.0,
        "12.5 mmHg": 12.5,
        "27,5": 27.0,
        " \t118": 118.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "1.3E2": 130.0,
        "1e": 1.0,
        "0x1F": 0.0,
        ">140": 0.0,
        "NaN": 0.0,
        "١٢": 0.0,
        "": 0.0,
        None: None,
    }
    df = table(spark, "text string", *[[text] for text in expected])
    assert (
        dict(collect_tuples(df.select("text", parse_leading_number("text"))))
        == expected
    )


def test_contains_ignore_case_is_case_insensitive_for_ascii_only(spark):
    expected = {
        "PREDIABETES, watched": True,
        "a\nDiabetes": True,
        "DİABETES": False,
        None: None,
    }
    df = table(spark, "text string", *[[text] for text in expected])
    assert (
        dict(
            collect_tuples(df.select("text", contains_ignore_case("text", "diabetes")))
        )
        == expected
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    df = table(spark, "total double", [1.005], [-1.005], [2.674999999999999], [2.6749])
    assert collect_tuples(df.select(round_aggregate(F.col("total"), 2))) == [
        (1.01,),
        (-1.01,),
        (2.68,),
        (2.67,),
    ]


def test_date_functions_ignore_session_time_zone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    around_dst_transition = [
        datetime(2021, 3, day_of_month, 1, tzinfo=UTC) for day_of_month in (14, 15)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamps = [before_epoch, *around_dst_transition]
        df = table(spark, "old timestamp, a timestamp, b timestamp", timestamps)
        result_df = df.select(
            utc_date("old"), days_between("a", "b"), utc_midnight(utc_date("a"))
        )
        assert collect_tuples(result_df) == [
            (date(1969, 12, 31), 1.0, datetime(2021, 3, 14, tzinfo=UTC))
        ]


def test_age_truncates_elapsed_years_toward_zero_instead_of_counting_birthdays(spark):
    birthdate = date(2001, 1, 1)
    timestamp_parts = [
        (2002, 1, 1, 0),
        (2002, 1, 1, 6),
        (2000, 6, 1, 0),
        (1999, 6, 1, 0),
    ]
    rows = [(birthdate, datetime(*parts, tzinfo=UTC)) for parts in timestamp_parts]
    df = table(spark, "born date, at timestamp", *rows)
    assert collect_tuples(df.select(age_in_years("born", "at"))) == [
        (0,),
        (1,),
        (0,),
        (-1,),
    ]
