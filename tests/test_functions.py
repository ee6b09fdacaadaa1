"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from commission_engine.functions.dates import event_time_with_fallback, file_date, parse_event_time
from commission_engine.functions.deals import deal_add_amount, deal_click_rate, deal_has_clicks
from commission_engine.functions.keys import row_fingerprint
from commission_engine.functions.naming import snake_case, snake_case_col


def test_deal_terms(spark):
    cases = [("raw + 5 + clicks*2", 5, True, 2), ("raw+clicks*3+7", 7, True, 3),
             ("raw + 2.5", 2, False, 0), ("raw + clicks*0.5", 0, True, 0),
             ("raw + clicks * 2", 0, True, 0), ("raw + 2*clicks", 2, False, 0),
             ("raw + (clicks*4)", 0, False, 4), ("raw + Clicks*2", 0, False, 0),
             ("raw - 10", 0, False, 0), (None, 0, None, 0),
             ("raw + 99999999999", 0, False, 0)]
    df = spark.createDataFrame([(c[0],) for c in cases], "c string")
    got = df.select("c", deal_add_amount(F.col("c")), deal_has_clicks(F.col("c")),
                    deal_click_rate(F.col("c"))).collect()
    assert [tuple(r) for r in got] == cases


def test_event_time_layouts(spark):
    cases = [("2024-01-05 10:00:00", dt.datetime(2024, 1, 5, 10)),
             ("2024/01/05 10:00:00", dt.datetime(2024, 1, 5, 10)),
             ("2024-01-05", dt.datetime(2024, 1, 5)),
             ("01/05/2024 10:30", dt.datetime(2024, 1, 5, 10, 30)),
             ("2024-13-45 10:00:00", None), ("2024-02-30", None), ("2024-01-05 10:00:60", None),
             ("2024-1-5 10:00:00", None), (" 2024-01-05", None), ("junk", None), ("", None),
             (None, None), ("2031-03-31 02:30:00", dt.datetime(2031, 3, 31, 2, 30))]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = [r[0] for r in df.select(parse_event_time(F.col("s"))).collect()]
    assert got == [c[1] for c in cases]


def test_filename_fallback(spark):
    df = spark.createDataFrame([("junk", "2024-10-26.csv"), ("junk", "2024-03-05_x004.csv"),
                                ("junk", "fix.csv"), (None, "resend_2024-01-01.csv"),
                                ("2024-01-01", "2024-02-30_x.csv")], "d string, f string")
    got = [tuple(r) for r in df.select(event_time_with_fallback(F.col("d"), F.col("f")),
                                       file_date(F.col("f"))).collect()]
    assert got == [(dt.datetime(2024, 10, 26), dt.date(2024, 10, 26)),
                   (dt.datetime(2024, 3, 5), dt.date(2024, 3, 5)), (None, None), (None, None),
                   (dt.datetime(2024, 1, 1), None)]


def test_snake_case(spark):
    names = ["countryCode", "MarketingSource", "ID", "Raw_Earnings", "date", "a b C"]
    expected = ["country_code", "marketing_source", "i_d", "raw__earnings", "date", "a b _c"]
    assert [snake_case(n) for n in names] == expected
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(snake_case_col(F.col("n"))).collect()] == expected


def test_fingerprint_number_text(spark):
    # Numbers hash as their shortest round-trip text; NULL as 'nan'.
    import hashlib
    df = spark.createDataFrame([("x", 3.0, None, 1e7, -12.5, 0.0001)],
                               "s string, a double, b double, c double, d double, e double")
    got = df.select(row_fingerprint(*[F.col(c) for c in df.columns])).first()[0]
    assert got == hashlib.md5(b"x3.0nan1.0E7-12.51.0E-4").hexdigest()
