"""Shared clicks and suggested operators, against plain versions; all names are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from commission_engine import queries as q
from commission_engine.operators.likeness import alike_names
from compare import data_dir


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _edited(rng, name, edits):
    letters = list(name)
    for _ in range(edits):
        at = rng.randrange(len(letters) + 1)
        letters[at:at + rng.randint(0, 1)] = rng.choice(["", *"abcé中"])
    return "".join(letters)


def test_alike_names_equal_all_pairs(spark):
    rng = random.Random(4)
    right = ["".join(rng.choice("abcé中") for _ in range(rng.randint(1, 30))) for _ in range(120)] + ["", None, "a" * 30]
    left = [_edited(rng, rng.choice(right[:120]), rng.randint(0, 6)) for _ in range(250)] + ["", None, "a" * 25, "a" * 24]
    got = alike_names(spark.createDataFrame([(n,) for n in left], "left string"), spark.createDataFrame([(n,) for n in right], "right string"))
    want = {(a, b, d) for a in set(left) if a for b in set(right) if b for d in [_distance(a, b)] if 5 * d <= max(len(a), len(b))}
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_equal_all_pairs(spark, folder):
    silver = q.silver_of(spark, data_dir(folder))
    known = {(n, m.operator) for m in silver.operator_mapping.collect() if m.operator for n in (m.variants, m.operator) if n}

    def plain(name):
        return re.sub(r"[\W_]", "", name.lower())

    rows = q.unmapped_operators(spark, data_dir(folder)).groupBy("operator").agg(F.sum("rows").alias("rows")).collect()
    want = []
    for r in rows:
        name = plain(r.operator)
        near = [(d, op) for n, op in known for p in [plain(n)] for d in [_distance(name, p)]
                if name and p and 5 * d <= max(len(name), len(p))]
        best = min(near, default=(None, None))
        want.append((r.operator, r.rows, best[1], best[0]))
    got = q.suggest_operator_mappings(spark, data_dir(folder))
    assert got.columns == ["operator", "rows", "suggestion", "distance"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_clicks_add_up_to_all_clicks(spark, folder):
    shared = q.attribute_clicks(spark, data_dir(folder)).agg(F.sum("clicks")).first()[0]
    assert shared == pytest.approx(q.clean_clicks(spark, data_dir(folder)).agg(F.sum("clicks")).first()[0])
