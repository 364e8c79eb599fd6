"""The tree of conversation beginnings against plain Python. All turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from sparselogit.llm.conversation_trie import TurnTrie, conversation_nodes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected(conversations):
    """All nodes by their sequence of turns."""
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
            if d:
                children[said[:d - 1]].add(said[:d])
        ends[said].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, m in members.items())


def key(row):
    return tuple(row)[:2]


@pytest.mark.parametrize("shard_turns", [1, 7, 100_000])
def test_nodes_equal_plain_python(spark, shard_turns):
    pick = random.Random(11)
    said = {}
    for c in range(400):
        if c % 3 == 0:  # a third are copies of one conversation
            said[c] = (("user", "hello there"), ("assistant", "a b c"), ("user", "bye"))
        elif c % 3 == 1:  # a third share one beginning
            said[c] = (("user", "hello there"), ("assistant", "a b c"), ("user", f"own {c % 50}"), ("bot", ""))[:2 + c % 4]
        else:
            said[c] = tuple((pick.choice(["user", "bot"]), pick.choice(["", "x", "x y", "user"])) for _ in range(pick.randrange(9)))
    rows = [(c, i, role or None, text or None, "x") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = conversation_nodes(spark.createDataFrame(rows, SCHEMA), ids, shard_turns=shard_turns).collect()
    assert sorted(map(tuple, got), key=key) == sorted(expected(said), key=key)


def test_odd_rows(spark):
    rows = [(1, None, "u", "first", ""), (1, 0, "u", "second", ""), (None, 1, "u", "lost", ""),
            (2, 5, "u", "first", ""), (2, 5, "u", "first", "")]
    got = conversation_nodes(spark.createDataFrame(rows, SCHEMA)).collect()
    first, second = ("u", "first"), ("u", "second")
    assert sorted(map(tuple, got), key=key) == sorted(expected({1: (first, second), 2: (first, first)}), key=key)
    assert conversation_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_every_sequence_has_its_own_node_in_the_double_array(seed):
    pick = np.random.default_rng(seed)
    sequences = sorted({tuple(pick.integers(0, pick.integers(1, 40), pick.integers(0, 7))) for _ in range(200)})
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sequences])]).astype(np.int64)
    trie = TurnTrie(np.array([x for s in sequences for x in s], np.int64), bounds)
    nodes = {}
    for depth, active, at in trie.walk():
        for i, node in zip(active.tolist(), at.tolist()):
            assert nodes.setdefault(node, sequences[i][:depth + 1]) == sequences[i][:depth + 1]
    assert len(nodes) == len({s[:d] for s in sequences for d in range(1, len(s) + 1)}) == (trie.check >= 0).sum()
