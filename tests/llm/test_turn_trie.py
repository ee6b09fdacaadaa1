"""The trie of conversations against a brute-force one, on chats made up for the test."""

import random

import pytest

from commission_engine.llm import turn_trie
from plain_trie import plain_trie

SCHEMA = "conv_id long, turn int, role string, text string, top string, size int"


def _conversations():
    rng = random.Random(3)
    chats = [[("user", rng.choice("abc")) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    chats += [chats[0]] * 70 + [chats[1][:1]] * 20 + [[]] * 3  # copies, beginnings of others, no turns
    chats += [[("user", "a")] * 300 + [("user", end)] for end in "xyz"]  # long shared beginnings
    chats += [[("", "usera"), ("user", "")], [("user", "ß中" * 50)]]
    return {7 * i - 40: chat for i, chat in enumerate(chats)}


@pytest.mark.parametrize("most_turns", [3, 200, turn_trie.MOST_TURNS])
def test_nodes_equal_brute_force(spark, most_turns):
    convs = _conversations()
    rows = [(c, t, role or None, text or None, "x", 0) for c, chat in convs.items() for t, (role, text) in enumerate(chat)]
    rows += [(c, None, None, None, "x", 0) for c, chat in convs.items() if not chat]
    rows += [(None, 1, "user", "of no conversation", "x", 0)]
    got = turn_trie.build_trie(spark.createDataFrame(rows, SCHEMA), most_turns)
    assert got.columns == turn_trie.COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_trie(convs), key=str)


def test_repeated_rows_and_turn_numbers(spark):
    rows = [(1, 5, "user", "b", "", 0), (1, 5, "user", "b", "", 0), (1, 6, "user", "c", "", 0), (1, None, "user", "z", "", 0),
            (2, 1, "user", "b", "", 0), (2, 2, "user", "b", "", 0)]
    got = turn_trie.build_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {1: [("user", "b"), ("user", "b"), ("user", "c")], 2: [("user", "b")] * 2}
    assert sorted(map(tuple, got), key=str) == sorted(plain_trie(want), key=str)


def test_no_conversations(spark):
    assert turn_trie.build_trie(spark.createDataFrame([], SCHEMA)).count() == 0
