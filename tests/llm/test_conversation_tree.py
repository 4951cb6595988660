"""The tree of shared beginnings against plain Python.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from offertally.llm import conversation_tree


def expected(rows, silent=()):
    held = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    held = {c: [(r, t) for _, _, r, t in sorted(turns)] for c, turns in held.items()} | {c: [] for c in silent}
    members = defaultdict(list)
    for conv in sorted(held):
        for depth in range(len(held[conv]) + 1):
            members[tuple(held[conv][:depth])].append(conv)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in convs if len(held[c]) == len(node)).encode()).hexdigest())
                  for node, convs in members.items())


def some_rows():
    rng = random.Random(13)
    rows = []
    for conv in range(250):
        shared = rng.choice([0, 0, 1, 3, 6])
        for turn in range(shared + rng.randint(0, 4)):
            text = f"Common turn {turn} é" if turn < shared else rng.choice(["yes", "no", "", None, f"only {conv}"])
            rows.append((conv * 7, turn if turn else rng.choice([0, None]), rng.choice(["user", None]) if turn > 4 else "user", text))
    rows += [(5000, t, "user", f"long {t}") for t in range(400)] + [(5001, t, "user", f"long {t}") for t in range(390)]
    rows += [(6000 + c, t, "user", f"copy {t}") for c in range(120) for t in range(3)]
    rng.shuffle(rows)
    return rows + [(9, 1, "user", "tie"), (9, 1, "user", "tie"), (9, 1, "assistant", "tie"), (None, 1, "user", "x")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumns(
        {"node": F.lit(1), "depth": F.lit("clash")})


def as_rows(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("task_turns, block_bits", [(20_000, 16), (50, 4)])
def test_tree_matches_brute_force(spark, monkeypatch, task_turns, block_bits):
    monkeypatch.setattr(conversation_tree, "BLOCK_BITS", block_bits)
    rows, silent = some_rows(), [1, 8000]
    named = spark.createDataFrame([(c,) for c in [*silent, 0, None]], "conv_id long")
    found = conversation_tree.prefix_tree(frame(spark, rows), named, task_turns)
    known = {r[0] for r in rows}
    assert as_rows(found) == expected(rows, [c for c in [*silent, 0] if c not in known])


def test_no_conversations_and_only_silent_ones(spark):
    none = frame(spark, []).limit(0)
    assert conversation_tree.prefix_tree(none).count() == 0
    assert as_rows(conversation_tree.prefix_tree(none, spark.range(3).toDF("conv_id"))) == expected([], [0, 1, 2])
