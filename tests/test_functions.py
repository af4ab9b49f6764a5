"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillgate.functions.lineage import load_id, session_file, short_hash
from tillgate.functions.money import line_total, round_cents_half_even
from tillgate.functions.text import clean_string, full_name, strip_text, verified_email_flag
from tillgate.functions.time import landing_key, parse_instant, path_day, path_hour, path_hour_text


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_strip_text_removes_all_surrounding_space(spark):
    df = one_col(spark, [" a ", "\tb\n", "c", "  ", None, " d "])
    assert [r[0] for r in df.select(strip_text("v")).collect()] == ["a", "b", "c", "", None, "d"]


def test_clean_string_tokens(spark):
    df = one_col(spark, [" a ", "", "nan", "none", "NONE", None, " N/A ", "<NA>", "null", "x y"])
    got = [r[0] for r in df.select(clean_string("v")).collect()]
    assert got == ["a", None, None, None, "NONE", None, None, None, None, "x y"]


def test_verified_email_flag(spark):
    df = one_col(spark, [" YES ", "t", "a@b", "0", "no", None, " Y ", "TRUE", "nan", ""])
    got = [r[0] for r in df.select(verified_email_flag("v")).collect()]
    assert got == [True, True, True, False, False, False, True, True, False, False]


def test_full_name_never_null(spark):
    df = spark.createDataFrame([("Ann", "Lee"), (None, "Lee"), ("Ann", None), (None, None), (" Zoë ", " Ñ ")],
                               "f string, l string")
    got = [r[0] for r in df.select(full_name("f", "l")).collect()]
    assert got == ["Ann Lee", "Lee", "Ann", "", "Zoë   Ñ"]


def test_parse_instant_accepts_iso_only(spark):
    # made-up timestamps, malformed on purpose
    df = one_col(spark, ["2026-03-01T00:26:25+00:00", "2026-03-01 02:52:18", "2026-03-01T01:00:00Z",
                         "2026-03-01T02:00:00+02:00", "31/03/2026 10:00", "NaT", "2026-13-45T25:61:00", "", None,
                         "2026-03-01"])
    got = [r[0] for r in df.select(parse_instant("v")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 0, 26, 25), dt.datetime(2026, 3, 1, 2, 52, 18),
                   dt.datetime(2026, 3, 1, 1, 0), dt.datetime(2026, 3, 1, 0, 0), None, None, None, None, None, None]


def test_landing_path_parts(spark):
    df = one_col(spark, ["landing/webshop/orders/dt=2026-03-01/hr=07/orders_20260301T070000_000.csv",
                         "landing/x/dt=2026-04-30/hr=23/a_resent.csv"])
    rows = df.select(path_day("v"), path_hour_text("v"), path_hour("v")).collect()
    assert rows[0][0] == dt.date(2026, 3, 1) and rows[0][1] == "07" and rows[0][2] == dt.datetime(2026, 3, 1, 7)
    assert rows[1][2] == dt.datetime(2026, 4, 30, 23)


def test_landing_key_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("2025-01-01T23:30:00-02:00",)], "s string").select(F.to_timestamp("s").alias("t"))
    key = df.select(landing_key("webshop_orders", F.col("t"), "orders_{stamp}.csv")).first()[0]
    assert key == "webshop_orders/dt=2025-01-02/hr=01/orders_20250102T013000.csv"


def test_money_rounding(spark):
    df = spark.createDataFrame([(Decimal("0.125"), 1), (Decimal("12.125"), 1), (Decimal("8.135"), 1)],
                               "p decimal(18,3), q bigint")
    rows = df.select(round_cents_half_even("p"), line_total("p", "q")).collect()
    assert [r[0] for r in rows] == [Decimal("0.12"), Decimal("12.12"), Decimal("8.14")]
    assert [r[1] for r in rows] == [Decimal("0.13"), Decimal("12.13"), Decimal("8.14")]


def test_load_and_session_ids(spark):
    import hashlib
    key = "landing/webshop/customers/dt=2026-03-01/hr=01/customers_000.csv"
    df = one_col(spark, [key])
    assert df.select(load_id("v")).first()[0] == hashlib.sha256(key.encode()).hexdigest()
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 26, 25),)], "t timestamp")
    file = ts.select(session_file("t")).first()[0]
    assert file == "shopify_customer_20260301T00.csv"
    load = hashlib.sha256(file.encode()).hexdigest()[:32]
    assert ts.select(short_hash(session_file("t"))).first()[0] == load
