"""Row fingerprints recomputed in Python over the same traffic lines."""

import collections
import decimal
import hashlib
import math
import os

import duckdb

from commission_engine import queries as q
from compare import data_dir


def number_text(x: float) -> str:
    """Shortest round-trip digits; '.0' for whole numbers; E notation outside [1e-3, 1e7)."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    digits = decimal.Decimal(repr(abs(x))).normalize().as_tuple()
    ds = "".join(map(str, digits.digits))
    exponent = len(ds) - 1 + digits.exponent
    return ("-" if x < 0 else "") + f"{ds[0]}.{ds[1:] or '0'}E{exponent}"


def fingerprint(values) -> str:
    text = "".join("nan" if v is None else (number_text(v) if isinstance(v, float) else v)
                   for v in values)
    return hashlib.md5(text.encode()).hexdigest()


def test_number_text():
    assert [number_text(v) for v in (3.0, -12.5, 1e7, 0.0001, 0.001, 123456.789, 9999999.0)] == [
        "3.0", "-12.5", "1.0E7", "1.0E-4", "0.001", "123456.789", "9999999.0"]


def test_fingerprints_match_python(spark):
    root = data_dir("odd")
    rows = duckdb.connect().execute(
        f"SELECT filename, landed_at, date, marketing_source, operator, country, countryCode, "
        f"rawEarnings, visits, signups FROM read_parquet('{os.path.join(root, 'traffic_rows.parquet')}')"
    ).fetchall()
    want = collections.Counter((r[0], r[1], fingerprint(r[2:])) for r in rows)
    got = {(r.filename, r.landed_at, r.event_id): r.lines
           for r in q.row_fingerprints(spark, root).collect()}
    assert got == dict(want)
