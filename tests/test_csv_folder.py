"""CSV folders read in parts; all files are made up for the tests."""

import csv
import datetime as dt
import io

import pytest

from commission_engine.sources.csv_folder import read_csv_folder

DAY = dt.datetime(2024, 1, 2)


def _write(root, name, text):
    path = root / name
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())


def _records(folder, *columns):
    return sorted((tuple(r) for r in folder.records().select(*columns).collect()), key=str)


def test_two_headers_and_quoted_line_breaks(spark, tmp_path):
    _write(tmp_path, "voluum/a b+[1].csv", 'date,voluumBrand,clicks\n2024-01-02,"two\nlines, ""quoted""",7\n\n2024-01-02,b,\n')
    _write(tmp_path, "voluum/b.csv", 'clicks,extra,date,voluum_brand\r\n3,"x, y",2024-01-02,c"d,surplus\r\nNA,,2024-01-02\r\n')
    # A stray quote on either side of the break leaves an even number of quotes in both lines.
    _write(tmp_path, "voluum/c.csv", 'date,voluum_brand,clicks,note\n2024-01-02,a"b,1,"x\ny"\n2024-01-02,e,2,f"g\n')
    _write(tmp_path, "voluum/bad.csv", "date,voluum_brand,clicks\n2024-01-02,b,many\n")
    _write(tmp_path, "voluum/short.csv", "date,clicks\n2024-01-02,1\n")
    _write(tmp_path, "voluum/blank.csv", "\n")
    _write(tmp_path, "voluum/header.csv", "date,voluum_brand,clicks\n")
    folder = read_csv_folder(spark, str(tmp_path))
    assert _records(folder, "feed", "date", "voluum_brand", "clicks") == sorted([
        ("voluum", DAY, 'two\nlines, "quoted"', 7.0), ("voluum", DAY, "b", None), ("voluum", DAY, 'c"d', 3.0),
        ("voluum", DAY, None, None), ("voluum", DAY, 'a"b', 1.0), ("voluum", DAY, "e", 2.0)], key=str)
    assert {r.filename: (r.status, r.rows) for r in folder.status().collect()} == {
        "a b+[1].csv": ("loaded", 2), "b.csv": ("loaded", 2), "c.csv": ("loaded", 2), "header.csv": ("loaded", 0),
        "bad.csv": ("rejected", 0), "short.csv": ("rejected", 0), "blank.csv": ("rejected", 0)}


@pytest.mark.parametrize("line_break", [False, True])
def test_file_larger_than_a_split(spark, tmp_path, line_break):
    """A large file is split unless a quoted field holds a line break; either way no record is lost or cut."""
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(["date", "voluum_brand", "clicks"])
    want = [(f'brand, "{i}"' + "\n" * (line_break and i == 4321), float(i)) for i in range(5000)]
    writer.writerows(("2024-01-02", *row) for row in want)
    _write(tmp_path, "voluum/large.csv", out.getvalue())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        folder = read_csv_folder(spark, str(tmp_path))
        assert _records(folder, "voluum_brand", "clicks") == sorted(want, key=str)
        assert (folder.lines.rdd.getNumPartitions() > 5) == (not line_break)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
