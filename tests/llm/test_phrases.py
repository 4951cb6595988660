"""Phrases against plain Python counts on small rows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from offertally.llm import phrases


def expected(rows, min_count, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    found = {p: c for p, c in counts.items() if len(p) > 2 and c >= min_count}
    covered = {(p[0], *p[i:j]) for p in found for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and found[p] >= found[(p[0], *p[i:j])]}
    out = []
    for p, a in found.items():
        if p not in covered:
            cuts = [(1000 * a * total[p[0]] // (counts[p[:k + 1]] * counts[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            out.append((p[0], " ".join(p[1:]), a, counts[p[:k + 1]], counts[(p[0], *p[k + 1:])], total[p[0]], score))
    ranked = []
    for lang in total:
        mine = sorted((o for o in out if o[0] == lang), key=lambda o: (-o[6], -o[2], o[1].encode()))[:top]
        ranked += [(o[0], i, *o[1:]) for i, o in enumerate(mine, 1)]
    return sorted(ranked)


def some_rows():
    rng = random.Random(12)
    words = ["the", "The", "old", "mill", "é", "river", "a", "of", "stone", "x\x1cy", "日本", "and"]
    weights = [9, 3, 4, 3, 2, 3, 5, 5, 2, 1, 1, 4]
    rows = []
    for i in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " ; "])
                       for w in rng.choices(words, weights, k=rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "fr", None, "und", ""]), text + " New York City Hall stands" * (i % 3)))
    return rows + [("en", None), (None, None), ("de", ""), ("en", "Over and over again " * 5000), ("en", "rare" * 9)]


def test_collocations_match_brute_force(spark):
    rows = some_rows()
    docs = spark.createDataFrame([(r[0], r[1], 7, "x", 1) for r in rows], "lang string, text string, a int, word string, n int")
    for top in (3, 2000):
        found = sorted(tuple(r) for r in phrases.collocations(docs, min_count=8, top=top).collect())
        assert found == expected(rows, 8, top)


def test_filters_are_exact_over_small_rows(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TASK_PHRASES", 64)
    monkeypatch.setattr(phrases, "ROW_PHRASES", 64)
    rows = some_rows()[:120]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert sorted(tuple(r) for r in phrases.collocations(docs, min_count=5).collect()) == expected(rows, 5, 2000)


def test_permutation_can_be_undone_and_merging_keeps_phrases_apart():
    rng = np.random.default_rng(1)
    for length in range(2, 6):
        ids = rng.integers(0, 2**64, (length, 1000), dtype=np.uint64)
        assert (phrases.restored(phrases.permuted(ids)) == ids).all()
    entries = np.array([[5, 5, 5, 5], [1, 2, 1, 2]], np.uint64)
    found, counts = phrases.merged(entries, np.array([1, 10, 100, 1000]))
    assert found.tolist() == [[5, 5], [1, 2]] and counts.tolist() == [101, 1010]


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
