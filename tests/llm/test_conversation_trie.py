"""The tree of conversations' beginnings against one built from dictionaries."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from trendlake.llm.conversation_trie import Parentheses, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, path string, chars int"


def plain_trie(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for key, own in members.items():
        for depth in range(len(key) + 1):
            leaves[key[:depth]] += children[key] == 0
            saved[key[:depth]] += (len(own) - 1) * (len(key[-1][1]) if key else 0)
    return sorted((len(key), min(own), min(members[key[:-1]]) if key else -1, len(own), children[key], leaves[key], saved[key],
                   hashlib.sha256(",".join(str(c) for c in sorted(own) if len(paths[c]) == len(key)).encode()).hexdigest())
                  for key, own in members.items())


def found_trie(spark, rows, others=None, **options):
    turns = spark.createDataFrame([(*r, "p", 1) for r in rows], TURNS)
    others = None if others is None else spark.createDataFrame([(c,) for c in others], "conv_id long")
    return sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens, r.ends_sha256) for r in prefix_trie(turns, others, **options).collect())


@pytest.mark.parametrize("shard_turns", [5, 500_000])
def test_same_tree_as_from_dictionaries(spark, shard_turns):
    """Made-up conversations: a third are equal, many begin alike, some have no
    turns, one is long, and turns may lack number, role or text."""
    rng, rows = random.Random(3), []
    for conv in range(150):
        length = 300 if conv == 77 else rng.randint(1, 4)
        texts = ["same", "hello", "again"] if conv % 3 == 0 else [rng.choice(["hello", "é😀", "", None]) for _ in range(length)]
        rows += [(conv, k if k else None, rng.choice(["user", None]) if conv % 3 else "user", t) for k, t in enumerate(texts)]
    rows.append((None, 0, "user", "of no conversation"))
    others = [5, 900, 901]
    assert found_trie(spark, rows, others, shard_turns=shard_turns) == plain_trie(rows, others)


def test_few_and_no_conversations(spark):
    assert found_trie(spark, []) == []
    assert found_trie(spark, [], [4, 3]) == plain_trie([], [4, 3])
    role_or_text = [(1, 0, "a", "1 b"), (2, 0, "a1 ", "b"), (3, 0, None, None)]
    assert found_trie(spark, role_or_text) == plain_trie(role_or_text)


def test_every_parenthesis_finds_its_match():
    rng = random.Random(5)
    for _ in range(200):
        signs, depth = [1], 1
        while depth:
            signs.append(1 if len(signs) < 60 and rng.random() < 0.55 else -1)
            depth += signs[-1]
        stack, match = [], {}
        for at, sign in enumerate(signs):
            if sign > 0:
                stack.append(at)
            else:
                match[stack.pop()] = at
        tree = Parentheses(np.array(signs))
        assert tree.closing().tolist() == [match[at] for at in tree.opens.tolist()]
