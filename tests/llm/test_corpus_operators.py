"""Corpus operators against brute-force versions, on texts made up for the tests.

The rows include null, empty and long texts, repeated rows, and columns whose names
clash with those that operators add.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from commission_engine.llm import (chat, decontamination, language, licenses, mixing, quality_rules,
                                   simhash, substrings, token_store, weak_labels)
from commission_engine.operators.components import group_nodes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, tokens string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _words(rng, n):
    return [rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else
            "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def _texts():
    rng = random.Random(5)
    texts = [" ".join(_words(rng, rng.randint(60, 140))) for _ in range(30)]
    shared = " ".join(_words(rng, 12))
    texts += [f"{texts[k]}\n{shared}" for k in range(5)]  # shared passages in new surroundings
    texts += [texts[0], texts[0] + " more", "word " * 80, "It's 12 o'clock\t###\n\nIt's 12 o'clock\n", "Ελλάς 中文 İ <|endoftext|>"]
    return texts + [None, "", " \n\t", "one", " ".join(_words(rng, 30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], ["s0", "s0", "s1", None][i % 4], None, "x", "y", "z") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + rows[-5:-3], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, nothing):
    for row in quality_rules.measure(docs).collect():
        words = _split(row.text)
        runs = list(zip(words, words[1:], words[2:]))
        count = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if _split(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")),
            len(lines) - len(set(lines)), len(repeated))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality_rules.keep_good(nothing).count() == 0


def _measured(spark, groups):
    """Rows as measured in texts of 100 words; ``groups`` are (source, documents, symbols)."""
    rows = [("en", s, 100, 500 + i % 30, n + i % 5, 0, 0, False) for s, count, n in groups for i in range(count)]
    return spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, "
                                       "n_dup_lines long, n_repeat_words long, base_failed boolean")


def test_junk_is_found_in_a_source_that_is_full_of_it(spark):
    measured = _measured(spark, [("clean", 600, 0), ("mixed", 200, 0), ("mixed", 100, 270)])
    judged = quality_rules.judge(measured, quality_rules.usual_ranges(measured))
    assert judged.where("kept != (n_symbols < 200)").count() == 0


def test_small_sources_are_judged_by_their_own_kind(spark):
    measured = _measured(spark, [("prose", 600, 0), ("tables", 150, 50), ("more tables", 250, 50), ("lone", 1, 270)])
    judged = quality_rules.judge(measured, quality_rules.usual_ranges(measured))
    assert {r.source for r in judged.where("not kept").collect()} == {"lone"}


def test_covering_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i, j in combinations(range(64), 2))


@pytest.mark.parametrize("radius", [0, 1, 2])
def test_fingerprints_are_linked_exactly(spark, radius):
    rng = random.Random(radius)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for _ in range(4):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(value)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash._links(spark.createDataFrame([(v,) for v in signed], "fp long"), radius) if radius else None
    groups = {r.node: r.root for r in group_nodes(links).collect()} if radius else {}
    parent = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(signed, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius and parent[a] != parent[b]:
                parent[a] = parent[b] = min(parent[a], parent[b])
                changed = True
    assert {v: groups.get(v, v) for v in signed} == parent


def test_near_duplicates(docs, nothing):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for doc_id, text in enumerate(_texts()):
        words = _split("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        bits = [sum(xxhash.xxh64_intdigest(s, 42) >> b & 1 for s in shingles) * 2 > len(shingles) for b in range(64)]
        assert got[doc_id].fingerprint == f"{sum(v << b for b, v in enumerate(bits)):016x}"
    assert got[35].component_id == 0
    assert simhash.keep_one(docs).count() == len({r.component_id for r in got.values()})
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join(_words(rng, 80)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, d), (3, a)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted([a, b, c, d])


def test_leaks_survive_edits(spark, docs, nothing):
    rng = random.Random(9)
    items = [" ".join(_words(rng, n)).replace("ß", "f") for n in (8, 20, 45)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, "", "too short"])], "item_id long, text string")
    edited = items[2].split()
    edited[3:5], edited[20], edited[30:30] = [], "changed", ["new"]
    leaky = [f"before {items[0].upper()} after", f"{items[1]} {' '.join(edited)}"]
    more = docs.unionByName(spark.createDataFrame([(900 + i, t) for i, t in enumerate(leaky)], "doc_id long, text string"), True)
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(more, benchmark).collect()}
    assert found == {(900, 0, 0), (901, 1, 0), (901, 2, 4)}
    assert decontamination.drop_leaked(more, benchmark).count() == docs.count()
    assert decontamination.find_leaks(nothing, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.where("false")).count() == 0


def test_short_and_unspaced_items_leak(spark):
    items = {1: "机器学习模型的评测题目", 2: "very rare phrase", 3: "phrase", 4: "模型"}
    texts = {1: "前面的话机器学习模型的评测题目后面", 2: "a Very rare\tphrase here", 3: "very rare", 4: "机器学习模型的考试题目", 5: "x phrase phrase"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = spark.createDataFrame([(*t, 0) for t in texts.items()], "doc_id long, text string, leaks int")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 0), (1, 4, 0), (2, 2, 0), (2, 3, 0), (4, 1, 2), (4, 4, 0), (5, 3, 0)}
    clean = decontamination.drop_leaked(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 5}


def test_long_items_leak(spark):
    rng = random.Random(12)
    items = [_words(rng, 1000) for _ in range(20)]
    index = decontamination.ItemIndex(list(range(20)), [" ".join(i) for i in items], 0.8, 0.99, 5)
    texts = []
    for item in items:
        leak = [w if rng.random() > 0.15 else "changed" for w in item]
        texts.append(" ".join([*_words(rng, rng.randint(0, 300)), *leak, *_words(rng, 50)]))
    assert [[m[0] for m in found] for found in index.matches(pa.array(texts))] == [[i] for i in range(20)]


def test_rows_need_no_ids(spark):
    """Null ids, one id for all texts, and many equal rows; the texts are made up."""
    rng = random.Random(6)
    texts = [" ".join(_words(rng, 80)) for _ in range(300)] + ["same text again " * 20] * 1000
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, t, "en" if i % 2 else "de", "s") for i, t in enumerate(texts)],
                                     "doc_id long, text string, lang string, source string")
        scored = weak_labels.score_quality(docs, weak_labels.fit(docs, train_docs=200)[1])
        assert scored.where("score is not null").count() == len(texts)
        samples = language.sample_texts(docs, sample_docs=20)
        assert {k: (len(v), len(set(v))) for k, v in samples.items()} == {"en": (20, 20), "de": (20, 20)}
        half = mixing.mix_sources(docs.limit(300), budget=12_000).count()
        assert 120 < half < 180


def test_other_vocabularies_give_their_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")  # keeps case and white space
    texts = ["Some Text,  with SPACES", "some text"]
    got = token_store.WordEncoder(path).encode(texts)
    assert [g.tolist() for g in got] == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert token_store.WordEncoder(VOCABULARY).known_rules


def test_passage_distance():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ([rng.randint(0, 3) for _ in range(rng.randint(*n))] for n in ((1, 9), (0, 14)))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.passage_distance(a, b)[0] == min(row)


@pytest.mark.parametrize("most", [0, 2000])  # 0: every shared bucket counts as a common one
def test_repeated_passages(docs, nothing, monkeypatch, most):
    monkeypatch.setattr(substrings, "MOST_STRINGS", most)
    length, rows = 12, [(r.doc_id, _split(r.text)) for r in docs.select("doc_id", "text").collect()]
    count = Counter(tuple(w[i:i + length]) for _, w in rows for i in range(len(w) - length + 1))
    want = set()
    for doc_id, words in rows:
        keep = [True] * len(words)
        for i in range(len(words) - length + 1):
            if count[tuple(words[i:i + length])] > 1:
                keep[i:i + length] = [False] * length
        kept = " ".join(w for w, k in zip(words, keep) if k)
        want.add((doc_id, len(words), len(words) - sum(keep), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert {tuple(r) for r in substrings.remove_repeats(docs, length).collect()} == want
    assert substrings.remove_repeats(nothing, length).count() == 0


@pytest.mark.parametrize("chunk", [1, 10_000])
def test_equal_rows_share_their_passages(spark, monkeypatch, chunk):
    monkeypatch.setattr(substrings, "_CHUNK_BYTES", chunk)
    rng = random.Random(8)
    words = _words(rng, 300)
    other = " ".join(_words(rng, 20) + words[100:140] + _words(rng, 20))
    rows = [(None, " ".join(words))] * 300 + [(1, other), (2, " ".join(_words(rng, 50)))]
    equal = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in substrings.remove_repeats(equal, 12).collect())
    assert got == {(None, 300, 300): 300, (1, 80, 40): 1, (2, 50, 0): 1}


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(3).integers(0, 50_000, 150_001).astype(np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        sizes, planes = token_store.pack(part, bits)
        assert (token_store.unpack(sizes, planes, len(part)) == part).all()


def test_words_between_white_space_are_encoded_once():
    encoder, library = token_store.WordEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    usual = [chr(c) for c in range(0x180) if not encoder.UNUSUAL.search(chr(c))]
    texts = ["Well, it's 42% \t\n\r'stop'; well, IT'S", "", " ", "".join(usual), " ".join(usual), "é".join(usual), "'s".join(usual)]
    got = [ids.tolist() for ids in encoder.encode(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert list(encoder.known)[:4] == ["well,", "it's", "42%", "'stop';"]


def test_token_store(spark, docs, nothing, tmp_path):
    token_store.write_store(docs, str(tmp_path / "store"), VOCABULARY, end_id=2)
    got = sorted(map(tuple, token_store.read_documents(spark, str(tmp_path / "store")).collect()))
    tokenizer, start, want = Tokenizer.from_file(VOCABULARY), 0, []
    for row in sorted(docs.select("doc_id", "text").collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        want.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == want
    token_store.write_store(nothing, str(tmp_path / "none"), VOCABULARY, end_id=2)
    assert token_store.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_chats_without_snapshots(spark):
    # Made-up chat turns: 1 is the start of 2, 3 equals 2, 4 differs; two rows belong nowhere.
    talk = ["hi", "hello", "how?", "so"]
    rows = [(c, i, "user", t) for c, n in ((1, 2), (2, 4), (3, 4)) for i, t in enumerate(talk[:n])]
    rows += [(4, 0, None, "hi"), (4, 0, None, "hi"), (None, 0, "user", "hi"), (5, None, "user", "hi"), (4, 300, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.chat) for r in chat.render_chats(turns).collect()}
    assert got == {2: (4, "\n".join(f"<|im_start|>user\n{t}<|im_end|>" for t in talk)),
                   4: (2, "<|im_start|>\nhi<|im_end|>\n<|im_start|>user\n<|im_end|>")}
    long = spark.range(600).selectExpr("7 as conv_id", "id as turn", "'user' as role", "cast(id as string) as text")
    row = chat.render_chats(long).collect()
    assert len(row) == 1 and row[0].n_turns == 600
    assert row[0].chat == "\n".join(f"<|im_start|>user\n{t}<|im_end|>" for t in range(600))
    assert chat.render_chats(turns.where("false")).count() == 0


def test_license_notices(spark, docs, nothing):
    notice = dict(licenses.TEMPLATES)["ISC"].upper().replace("AND/OR", "or").replace("FEE", "charge")
    one = spark.createDataFrame([(900, f"Some text.\n{notice}\nMore.\nReleased under the MIT License")], "doc_id long, text string")
    found = licenses.find_notices(docs.unionByName(one, True)).collect()
    assert [(r.doc_id, r.license) for r in found] == [(900, "ISC"), (900, "MIT")]
    assert 0.8 <= found[0].coverage < 1 and found[1].coverage == 1
    assert licenses.align(list("xabcy"), list("abzc")) == [(1, 0), (2, 1), (3, 3)]
    assert licenses.find_notices(nothing).count() == 0


@pytest.mark.parametrize("text, names", [
    ("Released under the MIT License. See the MIT License for details.", ["MIT"]),
    ("Licensed under the Apache License, Version 2.0. See the Apache License for details.", ["Apache-2.0"]),
    ("Released under MIT License. Released under the MIT License.", ["MIT", "MIT"]),
    ("Released under the BSD License", ["BSD"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("Licensed under the GNU Lesser General Public License v2.1", ["LGPL-2.1"]),
    ("Licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
    ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
    ("Licensed under CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0"]),
    ("This is licensed under a Creative Commons Attribution 4.0 International License", ["CC-BY-4.0"]),
    ("SPDX-License-Identifier: LGPL-3.0", ["LGPL-3.0"]),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
    ("SPDX-License-Identifier: (GPL-2.0-or-later OR CC-BY-NC-SA-4.0) AND BSD-3-Clause\nand more",
     ["GPL-2.0", "CC-BY-NC-SA-4.0", "BSD-3-Clause"]),
    ("License: MIT or write to us", ["MIT"]),
    ("This project uses the MIT license", ["MIT"]),
    ("License: GPL-3.0", ["GPL-3.0"]),
    ("Distributed under the terms of the BSD license.", ["BSD"]),
    ("This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
     "General Public License, supplemented by the additional permissions listed below.", ["LGPL-3.0"]),
    ("Mozilla Public License Version 2.0\n1. Definitions\n1.1. \"Contributor\" means each individual or entity that creates, "
     "contributes to the creation of, or owns Covered Software.", ["MPL-2.0"]),
    ("A license says what others may do. The MIT license and the GPL differ in this.", []),
    ("Released under the Foo License", []),
])
def test_licenses_are_told_apart(text, names):
    finder = licenses.NoticeFinder(licenses.TEMPLATES, 0.8)
    assert [n[0] for n in finder.search(pa.array(["the license", text.lower()]))[1]] == names


def test_languages_are_told_apart(spark, nothing):
    rng = random.Random(2)
    kinds = {"aa": ["lo", "mi", "na"], "bb": ["ork", "sch", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(60)), k) for i in range(80) for k in (["aa", "bb"][i % 2],)]
    known = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 ###", "aa"), (92, "", None)], "doc_id long, text string, lang string")
    known = known.withColumn("test", language.held_out())
    got = language.identify(known, language.sample_texts(known.where("not test"))).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got if r.doc_id < 80)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id >= 90} == {("und", 0.0)}
    assert any(r.test for r in got)
    assert {r.lang_pred for r in language.identify(known, {}).collect()} == {"und"}
    assert language.identify(nothing, language.sample_texts(nothing)).count() == 0


def test_languages_are_learned_past_foreign_beginnings(spark):
    rng = random.Random(3)
    kinds = {"aa": ["lo", "mi", "na"], "bb": ["ork", "sch", "ei"]}

    def text(kind, n):
        return " ".join("".join(rng.choices(kinds[kind], k=3)) for _ in range(n))

    # Made-up texts: those in "aa" begin with a long notice in "bb".
    rows = [(i, text("bb", 80) + " " + text("aa", 400) if i % 2 else text("bb", 400), ["bb", "aa"][i % 2]) for i in range(40)]
    samples = language.sample_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [n for n, _ in language.Parser(samples).judge([text("aa", 60), text("bb", 60)])] == ["aa", "bb"]


def test_label_model_finds_reliable_labellers():
    rng = np.random.default_rng(4)
    truth, right = rng.random(4000) < 0.7, np.array([0.95, 0.9, 0.8, 0.6])
    votes = np.where(rng.random((4000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert np.abs(weak_labels.LabelModel(patterns, counts.astype(float)).accuracies() - right).max() < 0.05


def test_quality_scores(docs, nothing):
    fitted = weak_labels.fit(docs)
    scored = weak_labels.score_quality(docs, fitted[1])
    assert scored.where("score between 0 and 1").count() == docs.count()
    junk = pa.array(["word " * 80, " ".join(_words(random.Random(8), 100))])
    assert fitted[1].score(junk)[0] < fitted[1].score(junk)[1]
    assert weak_labels.fit(nothing) is None


def test_tokens_of_scripts_without_spaces(spark):
    texts = ["two words", "漢字とかな", "ภาษา", "mixed 漢字 text", " ", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.n for r in rows.orderBy("doc_id").select(mixing.token_count().alias("n")).collect()] == [2, 5, 4, 4, 0, 0]


def test_mixture_keeps_to_its_targets(spark, docs, nothing):
    rows = [(i, "w " * 10, "big" if i < 900 else "small") for i in range(1000)]
    uneven = spark.createDataFrame(rows, "doc_id long, text string, source string")
    count = Counter((r.source, r.doc_id) for r in mixing.mix_sources(uneven, max_repeats=2.0).collect())
    assert len(count) == 1000 and max(count.values()) == 2
    assert sum(n for (s, _), n in count.items() if s == "big") == 900
    assert abs(sum(n for (s, _), n in count.items() if s == "small") - 200) <= 1
    budgeted = Counter(r.source for r in mixing.mix_sources(uneven, entropy=1.0, max_repeats=None, budget=4000).collect())
    assert all(abs(n - 200) <= 3 for n in budgeted.values())
    assert mixing.mix_sources(docs).select("doc_id").distinct().count() == len(_texts())
    clashing = uneven.withColumns({name: F.lit(7) for name in ("whole", "block", "epoch", "_source", "_part")})
    mixed = mixing.mix_sources(clashing)
    assert mixed.columns == clashing.columns and mixed.where("whole + block + epoch + _source + _part = 35").count() >= uneven.count()
    assert mixing.mix_sources(nothing).count() == 0


def test_store_keeps_the_mixed_order(spark, tmp_path):
    rows = [(i, f"word {i}", "big" if i < 300 else "small") for i in range(360)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    stored = corpus_pipeline.write_tokens(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    sized = docs.withColumn("tokens", mixing.token_count()).withColumn("row_hash", mixing.row_hash())
    dealt = mixing.deal(sized, mixing.plan_passes(sized, max_repeats=2.0)).orderBy("block", "slot")
    assert [r.doc_id for r in stored.orderBy("start").collect()] == [r.doc_id for r in dealt.collect()]


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
