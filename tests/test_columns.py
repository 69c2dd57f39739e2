import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.columns import (
    full_name,
    key_text,
    lap_ms,
    race_timestamp,
    rescored_points,
    snake_case,
    valid_date_text,
)


def test_snake_case():
    assert snake_case("fastestLapSpeed") == "fastest_lap_speed"
    assert snake_case("raceId") == "race_id"
    assert snake_case("q1") == "q1"


def test_race_timestamp_keeps_race_when_time_is_bad(spark):
    rows = [
        (dt.date(2020, 7, 5), "13:10:00"),
        (dt.date(2020, 7, 5), "\\N"),
        (dt.date(2020, 7, 5), ""),
        (dt.date(2020, 7, 5), None),
        (dt.date(2020, 7, 5), "14h00"),
        (dt.date(2020, 7, 5), "24:00:00"),
        (None, "13:10:00"),
    ]
    df = spark.createDataFrame(rows, "date DATE, time STRING")
    got = [r[0] for r in df.select(race_timestamp("date", "time")).collect()]
    assert got[0] == dt.datetime(2020, 7, 5, 13, 10)
    assert got[1:] == [None] * 6


def test_race_timestamp_is_utc_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.date(2020, 7, 5), "13:10:00")], "date DATE, time STRING")
        got = df.select(F.date_format(race_timestamp("date", "time"), "yyyy-MM-dd HH:mm:ss XXX")).first()[0]
        assert got == "2020-07-05 09:10:00 -04:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lap_ms(spark):
    df = spark.createDataFrame([("1:27.452",), ("0:59.001",), ("",), (None,), ("1:27",), ("12:03.500",)], "t STRING")
    assert [r[0] for r in df.select(lap_ms("t")).collect()] == [87452, 59001, None, None, None, 723500]


def test_valid_date_text(spark):
    df = spark.createDataFrame([("1980-02-29",), ("1981-02-29",), ("01/01/1980",), ("1980-1-1",), (None,)], "d STRING")
    assert [r[0] for r in df.select(valid_date_text("d")).collect()] == [True, False, False, False, False]


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame(
        [(("Ana", "Lee"),), ((None, "Lee"),), (("Ana", None),)],
        "name STRUCT<forename: STRING, surname: STRING>",
    )
    assert [r[0] for r in df.select(full_name("name")).collect()] == ["Ana Lee", None, None]


def test_key_text_and_rescore(spark):
    df = spark.createDataFrame([(1, None, 3)], "a BIGINT, b BIGINT, p INT")
    r = df.select(key_text(["a", "b"]), rescored_points("p")).first()
    assert r[0] == "1|" and r[1] == 8
