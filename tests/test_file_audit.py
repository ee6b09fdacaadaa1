"""Files followed to their price, renamed files and deals over time; all rows are made up for the tests."""

import datetime as dt
from itertools import combinations

import pytest

from commission_engine.feeds import ALL_FEEDS
from commission_engine.plans.file_audit import renamed_redeliveries, trace_file_earnings
from commission_engine.plans.lookup_history import deal_period_commission
from commission_engine.plans.star import Silver
from commission_engine.sources.tables import FIELD_OF_FEED, FeedTables


def _at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


def _feeds(spark, **rows):
    return FeedTables(**{FIELD_OF_FEED[f.name]: spark.createDataFrame(rows.get(FIELD_OF_FEED[f.name], []), f.table_schema())
                         for f in ALL_FEEDS})


def _traffic(name, day, date, source, raw, operator="acme"):
    return (name, _at(6, day), date, source, operator, None, "GB", raw, 1.0, 0.0)


def test_earnings_by_stage(spark):
    feeds = _feeds(
        spark,
        traffic=[_traffic("x.csv", 1, "2024-01-01", "a", 99.0),            # replaced by the next delivery
                 _traffic("x.csv", 2, "2024-01-01", "a", 10.0), _traffic("x.csv", 2, "2024-01-01", "a", 10.0),  # merge
                 _traffic("x.csv", 2, "2024-01-01", None, 4.0),            # has no source to price
                 _traffic("x.csv", 2, "2024-01-01", "a", 3.0, operator=None),
                 _traffic("lost.csv", 2, "junk", "a", None)],
        manual=[("x.csv", _at(6, 1), "2024-01-01", "b", "acme", 5.0, 1.0, 0.0)],
        deals=[("d.csv", _at(1, 1), "a", "FLAT", "raw"), ("d.csv", _at(1, 1), "a", "CPA", "raw + 1")],
        operator_map=[("o.csv", _at(1, 1), "acme", "acme", "GB"), ("o.csv", _at(1, 1), "Acme", "acme", "DE")])
    got = {}
    for r in trace_file_earnings(Silver(feeds)).collect():
        got.setdefault((r.feed, r.filename), {})[r.stage] = (r.rows, r.raw_earnings)
    assert got == {
        ("routy", "x.csv"): {"delivered": (4, 27.0), "cleaned": (3, 24.0), "enriched": (3, 24.0), "fact": (2, 14.0), "priced": (2, 20.0)},
        ("routy", "lost.csv"): {"delivered": (1, 0.0)} | dict.fromkeys(("cleaned", "enriched", "fact", "priced"), (0, 0.0)),
        ("manual", "x.csv"): {"delivered": (1, 5.0)} | dict.fromkeys(("cleaned", "enriched", "fact", "priced"), (2, 10.0))
        | {"fact": (2, 10.0), "priced": (2, 10.0)}}


@pytest.mark.parametrize("share", [0.3, 0.5, 1.0])
def test_renamed_files_equal_comparison_of_all_pairs(spark, share):
    files = {f"{i:02}.csv": {(i * step + j * (1 + i % 3)) % 40 for j in range(3 + i % 9)} for step in (7,) for i in range(24)}
    files |= {"copy.csv": files["05.csv"], "all.csv": set(range(40)), "one.csv": {3}}
    landed = {name: _at(6, 1 + len(lines) % 5) for name, lines in files.items()}
    rows = [(name, landed[name], None, f"brand {n}" if n else None, float(n)) for name, lines in files.items() for n in lines]
    want = set()
    for a, b in combinations(files, 2):
        both = files[a] & files[b]
        if both and len(both) >= share * min(len(files[a]), len(files[b])):
            earlier, later = sorted((a, b), key=lambda f: (landed[f], f))
            want.add(("voluum", later, earlier, len(files[later]), len(both), float(sum(both))))
    got = [tuple(r) for r in renamed_redeliveries(_feeds(spark, clicks=rows + rows[:9]), share).collect()]
    assert len(got) == len(want) and set(got) == want


def test_events_are_priced_under_the_terms_of_their_time(spark):
    feeds = _feeds(
        spark,
        traffic=[_traffic("x.csv", 1, f"2024-{m:02}-01", "a", 10.0 * m) for m in (1, 2, 3, 4)] + [_traffic("x.csv", 1, "2024-02-01", None, 1.0)],
        deals=[("d.csv", _at(2, 1), "a", "FLAT", "raw + 5"), ("d.csv", _at(3, 1), "a", "FLAT", "raw + 7"), ("e.csv", _at(4, 1), "a", None, "raw + 9")])
    got = {tuple(r) for r in deal_period_commission(Silver(feeds)).collect()}
    assert got == {("a", None, None, None, None, 1, 10.0, 10.0), ("a", "FLAT", "raw + 5", _at(2, 1), _at(3, 1), 1, 20.0, 25.0),
                   ("a", "FLAT", "raw + 7", _at(3, 1), None, 2, 70.0, 84.0), ("a", None, "raw + 9", _at(4, 1), None, 1, 40.0, 40.0)}
