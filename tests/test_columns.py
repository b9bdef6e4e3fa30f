import datetime as dt

from pyspark.sql import functions as F

from panelcast.functions import (
    clamp_to_band,
    contains_class,
    forecast_id,
    haversine_km,
    parse_price,
    round_half_even,
    strip_space,
    week_start,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strip_space_removes_any_edge_white_space(spark):
    raw = ["\t a b \n", None, "　Ndarema ", "\x1cX\x1f", "Case Kept ", "  "]
    out = [r[0] for r in one_col(spark, raw, "v string").select(strip_space("v")).collect()]
    assert out == ["a b", None, "Ndarema", "X", "Case Kept", ""]


def test_class_filter_is_case_sensitive_and_unanchored(spark):
    raw = ["Dry_White_Maize", "white_maize", None, "Dry_White_Maize|grade=2", "DRY WHITE MAIZE", " White_Maize "]
    out = [r[0] for r in one_col(spark, raw, "v string").select(contains_class("v", "White_Maize")).collect()]
    assert out == [True, False, False, True, False, True]


def test_week_start_floors_to_monday(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 12, 29, 23, 59),), (dt.datetime(2025, 1, 1, 0, 0),), (dt.datetime(2024, 12, 30, 8, 0),)],
        "t timestamp_ntz",
    )
    out = [r[0] for r in df.select(week_start("t")).collect()]
    assert out == [dt.date(2024, 12, 23), dt.date(2024, 12, 30), dt.date(2024, 12, 30)]


def test_parse_price_accepts_only_finite_plain_decimals(spark):
    raw = [" 4.5 ", "1e2", "-", "1,200", "1d", "NaN", "0x1p5", "KES 45", "", None, "1e999", ".5", "5.", "+3", "-2E-1", "4 5", "1..2"]
    out = [r[0] for r in one_col(spark, raw, "v string").select(parse_price("v")).collect()]
    assert out == [4.5, 100.0, None, None, None, None, None, None, None, None, None, 0.5, 5.0, 3.0, -0.2, None, None]


def test_forecast_id_uses_unpadded_iso_week(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 12, 30)), ("Kx", dt.date(2024, 12, 23))], "c string, d date")
    assert [r[0] for r in df.select(forecast_id("c", "d")).collect()] == ["A_Week_1", "Kx_Week_52"]


def test_round_half_even_matches_binary_doubles(spark):
    out = [r[0] for r in one_col(spark, [0.125, 1.015, 8.345, 39.445], "v double").select(round_half_even("v")).collect()]
    assert out == [0.12, 1.01, 8.35, 39.44]


def test_clamp_never_turns_null_into_a_bound(spark):
    df = spark.createDataFrame([(50.0, 40.0), (30.0, 40.0), (None, 40.0), (41.0, None)], "p double, last double")
    out = [r[0] for r in df.select(clamp_to_band(F.col("p"), F.col("last"), 0.10)).collect()]
    assert out == [44.0, 36.0, None, None]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(-1.1714, 36.8356, -1.2921, 36.8219)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(km - 13.507) < 1e-3
