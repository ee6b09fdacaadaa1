"""Reports on randomly generated small feed tables against their plain SQL.

All rows are made up for the test: few names so that joins, repeated lines,
several deals per source and previous-day look-backs all occur.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from commission_engine import queries as q
from commission_engine.plans import reports
from compare import assert_same_rows

SOURCES = ["s1", "s2", "s3", None]
OPERATORS = ["op_a", "Op A", "op_b", "unknown", None]
BRANDS = ["b1", "b2", None]
COUNTRY_CODES = ["GB", "DE", None]
COMMENTS = ["raw", "raw + 5", "raw + 2 + clicks*3", "raw+clicks*2+7", "raw - 10", None]
DAYS = [dt.date(2024, 1, 30) + dt.timedelta(days=i) for i in range(4)]
LANDED = [dt.datetime(2024, 2, 5, 1), dt.datetime(2024, 2, 9, 1)]
MONEY = st.one_of(st.none(), st.integers(-5000, 20000).map(lambda c: c / 100))


def _date_text(day, hour, form):
    if form == 0:
        return f"{day:%Y-%m-%d} {hour:02d}:00:00"
    if form == 1:
        return f"{day:%Y/%m/%d} {hour:02d}:00:00"
    return None if form == 2 else "junk"


line = st.tuples(st.sampled_from(DAYS), st.integers(0, 2), st.integers(0, 3),
                 st.sampled_from(SOURCES), st.sampled_from(OPERATORS), MONEY,
                 st.sampled_from(LANDED))


def _write(root, name, cols, rows):
    table = pa.table({c: [r[i] for r in rows] for i, (c, _) in enumerate(cols)},
                     schema=pa.schema(cols))
    pq.write_table(table, os.path.join(root, f"{name}.parquet"))


def _build(root, traffic, manual, scraped, clicks, deals):
    ts = pa.timestamp("us")
    s = pa.string()
    d = pa.float64()
    _write(root, "traffic_rows", [("filename", s), ("landed_at", ts), ("date", s),
                                  ("marketing_source", s), ("operator", s), ("country", s),
                                  ("countryCode", s), ("rawEarnings", d), ("visits", d),
                                  ("signups", d)],
           [(f"{day:%Y-%m-%d}_x.csv", landed, _date_text(day, h, form), src, op, None,
             COUNTRY_CODES[h % len(COUNTRY_CODES)], m, 1.0, 0.0)
            for day, h, form, src, op, m, landed in traffic])
    _write(root, "manual_rows", [("filename", s), ("landed_at", ts), ("date", s),
                                 ("marketing_source", s), ("operator", s), ("raw_earnings", d),
                                 ("visits", d), ("signups", d)],
           [(f"{day:%Y-%m-%d}.csv", landed, _date_text(day, h, form), src, op, m, 1.0, 1.0)
            for day, h, form, src, op, m, landed in manual])
    _write(root, "scraper_rows", [("filename", s), ("landed_at", ts), ("date", s),
                                  ("marketing_source", s), ("operator", s), ("country", s),
                                  ("total_earnings", d), ("visits", d)],
           [(f"{day:%Y-%m-%d}_s.csv", landed, _date_text(day, 23, form), src, op, "DE", m, 2.0)
            for day, h, form, src, op, m, landed in scraped])
    _write(root, "click_rows", [("filename", s), ("landed_at", ts), ("date", s),
                                ("voluum_brand", s), ("clicks", d)],
           [(f"{day:%Y-%m-%d}_c.csv", landed, _date_text(day, h, form), b, c)
            for (day, h, form, b, c, landed) in clicks])
    _write(root, "deal_terms", [("marketing_source", s), ("deal", s), ("comments", s),
                                ("filename", s), ("landed_at", ts)],
           [(src, deal, com, "deals.csv", LANDED[0]) for src, deal, com in deals])
    _write(root, "brand_map", [("voluum_brand", s), ("marketing_source", s), ("filename", s),
                               ("landed_at", ts)],
           [("b1", "s1", "m.csv", LANDED[0]), ("b2", "s1", "m.csv", LANDED[0]),
            ("b2", "s2", "m.csv", LANDED[0])])
    _write(root, "operator_map", [("variants", s), ("std_operator", s), ("country", s),
                                  ("filename", s), ("landed_at", ts)],
           [("op_a", "OpLOLA", "GB", "c.csv", LANDED[0]), ("op_a", "OpLOLA", "DE", "c.csv", LANDED[0]),
            ("op_b", "OpLOLB", "GB", "c.csv", LANDED[0])])


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(traffic=st.lists(line, min_size=1, max_size=25), manual=st.lists(line, max_size=6),
       scraped=st.lists(line, max_size=10),
       clicks=st.lists(st.tuples(st.sampled_from(DAYS), st.integers(0, 2), st.integers(0, 1),
                                 st.sampled_from(BRANDS),
                                 st.one_of(st.none(), st.integers(0, 9).map(float)),
                                 st.sampled_from(LANDED)), max_size=10),
       deals=st.lists(st.tuples(st.sampled_from(SOURCES),
                                st.sampled_from(["FIXED 0", "FLAT", "HYBRID", None]),
                                st.sampled_from(COMMENTS)), max_size=6))
def test_reports_match_sql_on_random_feeds(spark, traffic, manual, scraped, clicks, deals):
    root = tempfile.mkdtemp(prefix="run-")
    _build(root, traffic, manual, scraped, clicks, deals)
    assert_same_rows(q.tracked_source_daily(spark, root), reports.TRACKED_SOURCE_DAILY_SQL, root)
    assert_same_rows(q.tracked_source_daily_by_country(spark, root),
                     reports.TRACKED_SOURCE_DAILY_BY_COUNTRY_SQL, root)
    assert_same_rows(q.tracked_operator_monthly(spark, root),
                     reports.TRACKED_OPERATOR_MONTHLY_SQL, root)
    assert_same_rows(q.combined_source_daily(spark, root), reports.COMBINED_SOURCE_DAILY_SQL, root)
