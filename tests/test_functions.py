"""Column functions against hand-worked values."""

import datetime as dt

from pyspark.sql import functions as F

from canteenwatch.functions import findings, numbers, text, time as tfn


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_pct_divides_before_multiplying(spark):
    assert one(spark, numbers.pct(F.lit(23), F.lit(160))) == 14.37
    assert one(spark, numbers.pct(F.lit(1), F.lit(32))) == 3.13
    assert one(spark, numbers.pct(F.lit(1), F.lit(0))) is None


def test_wall_clock_millis_and_business_day(spark):
    ts = tfn.wall_millis_to_instant(F.lit(1648536576000))
    assert one(spark, ts) == dt.datetime(2022, 3, 28, 22, 49, 36)
    assert one(spark, tfn.business_date(ts)) == dt.date(2022, 3, 29)


def test_business_day_boundary_at_1600_utc(spark):
    before = F.lit(dt.datetime(2022, 5, 6, 15, 59, 59)).cast("timestamp")
    after = F.lit(dt.datetime(2022, 5, 6, 16, 0, 0)).cast("timestamp")
    assert one(spark, tfn.business_date(before)) == dt.date(2022, 5, 6)
    assert one(spark, tfn.business_date(after)) == dt.date(2022, 5, 7)
    assert one(spark, tfn.day_start(F.lit(dt.date(2022, 5, 7)))) == dt.datetime(2022, 5, 6, 16, 0)


def test_iso_text_parses_to_the_second_and_renders_local(spark):
    ts = tfn.iso_instant(F.lit("2022-05-06T01:25:23.987Z"))
    assert one(spark, ts) == dt.datetime(2022, 5, 6, 1, 25, 23)
    assert one(spark, tfn.local_text(ts)) == "2022-05-06 09:25:23"
    assert one(spark, tfn.iso_instant(F.lit("not a time"))) is None


def test_whole_numbers(spark):
    assert one(spark, numbers.whole_number(F.lit("1745516695861"))) == 1745516695861
    assert one(spark, numbers.whole_number(F.lit("3.5"))) is None
    assert one(spark, numbers.whole_number(F.lit(""))) is None
    assert one(spark, numbers.whole_number(F.lit("99999999999999999999999"))) is None


def test_hand_findings_sorted_by_code(spark):
    palm = F.lit('{"LongNail":0.9}')
    back = F.lit('{"LongNail":0.8,"Breacelet":0.7}')
    assert one(spark, findings.hand_info(palm, back)) == "手心:长指甲 手背:手镯手链长指甲"
    none = F.lit(None).cast("string")
    assert one(spark, findings.hand_info(none, none)) == " "
    assert one(spark, findings.hand_info(F.lit("{}"), F.lit(""))) == " "
    assert one(spark, findings.hand_info(F.lit('{"Zebra":1,"Ring":1}'), none)) == "手心:戒指Zebra "


def test_photo_pair_keeps_the_bar(spark):
    none = F.lit(None).cast("string")
    assert one(spark, findings.photo_pair(none, none)) == "|"
    assert one(spark, findings.photo_pair(F.lit("a"), none)) == "a|"


def test_csv_line_round_trip(spark):
    # Made-up field values covering every quoting rule.
    values = ["plain", "", None, "a,b", 'say "hi"', "two\nlines", "  padded  ", "cr\rhere"]
    schema = ", ".join(f"c{i} string" for i in range(len(values)))
    df = spark.createDataFrame([tuple(values)], schema)
    line = df.select(text.csv_line([F.col(f"c{i}") for i in range(len(values))]).alias("v"))
    assert line.first()["v"] == 'plain,"",,"a,b","say ""hi""","two\nlines",  padded  ,"cr\rhere"'
    back = line.select(text.parse_csv_line(F.col("v"), schema).alias("r")).select("r.*").first()
    assert list(back) == values


def test_json_payload_writes_nulls(spark):
    payload = text.json_payload({"a": F.lit(None).cast("int"), "b": F.lit(1.5)})
    assert one(spark, payload) == '{"a":null,"b":1.5}'


def test_local_text_is_read_in_utc_plus_8(spark):
    assert one(spark, tfn.local_text_instant(F.lit("2025-04-16 06:55:07"))) == dt.datetime(2025, 4, 15, 22, 55, 7)
    assert one(spark, tfn.local_text_instant(F.lit("soon"))) is None
