"""Exact duplicates by the persistent index, over several deliveries made up for the test."""

import hashlib

import pytest

from commission_engine.llm.digest_index import DigestIndex

SCHEMA = "doc_id long, text string, digest string, rows long"


def _docs(spark, *rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)


def _ids(docs):
    return sorted((r.doc_id is not None, r.doc_id or 0) for r in docs.collect())


@pytest.mark.parametrize("copies", [1, 3000])  # one text in few rows, or in most of them
def test_newest_copy_of_a_delivery_stays(spark, tmp_path, copies):
    texts = {i: ["a", "b́", "ḃ", None, "", "long " * 50_000][i % 6] for i in range(20)}
    texts |= {100 + i: "often" for i in range(copies)}
    got = DigestIndex(spark, str(tmp_path), 4).add(_docs(spark, *texts.items())).collect()
    assert len(got) == len(texts)
    for r in got:
        same = [i for i, t in texts.items() if (t or "") == (texts[r.doc_id] or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert r.digest == hashlib.sha256((texts[r.doc_id] or "").encode()).digest()


def test_deliveries_in_turn(spark, tmp_path):
    first = _docs(spark, (1, "a"), (2, "a"), (2, "a"), (3, None), (None, "b"), (None, "b"))
    for _ in range(2):  # a repeated run changes nothing
        kept = DigestIndex(spark, str(tmp_path), 4).keep_new(first)
        assert kept.columns == first.columns
        assert _ids(kept) == [(False, 0), (True, 2), (True, 3)]
    later = DigestIndex(spark, str(tmp_path), 16)
    assert later.buckets == 4  # as the folder was laid out
    assert _ids(later.keep_new(_docs(spark, (9, "a"), (4, "c"), (7, "")))) == [(True, 4)]
    assert later.keep_new(_docs(spark)).count() == 0
    assert later.rows().count() == 4
