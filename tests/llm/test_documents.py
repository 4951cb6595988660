"""Operators that return one row per document, against plain Python on small rows.

All texts here are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
import xxhash

from offertally.llm import mixture, passages, simhash, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, kept string"


def documents(spark, rows):
    """Documents of (doc_id, text, source), with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y") for i, t, s in rows], SCHEMA)


def some_texts(count=120, seed=1):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 90))) for _ in range(count)]
    shared = " ".join(rng.choices(words, k=30))
    for i in range(0, count, 7):
        texts[i] += "\n" + shared + "\t" + rng.choice(words)
    texts[5] = texts[6] = texts[38]
    texts[9], texts[10], texts[11] = None, "", " \n "
    texts[12] = " ".join(rng.choices(words, k=30_000))
    return texts


ODD_ROWS = [(None, "a b c " * 9, None), (None, None, None), (3, "repeated row " * 9, "s"), (3, "repeated row " * 9, "s")]


def test_repeated_passages_match_brute_force(spark):
    rows = [(1000 - i, t, "s") for i, t in enumerate(some_texts())] + ODD_ROWS
    first = {}
    for i, text, _ in rows:
        words = (text or "").split()
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            if i is not None:
                first[window] = min(first.get(window, i), i)
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = [tuple(r) for r in passages.drop_repeated_passages(documents(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    texts = some_texts(80, seed=2)
    texts += [texts[12].replace(f" w{i} ", " other ", 1) for i in range(20)]
    rows = [(i, t, "s") for i, t in enumerate(texts, 10)] + ODD_ROWS
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (i, _, _) in zip(group, rows):
        least[g] += [i] if i is not None else []
    expected = [(i, p, min(least[g], default=None)) for (i, _, _), p, g in zip(rows, prints, group)]
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id)
             for r in simhash.near_duplicates(documents(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)

    kept = simhash.drop_near_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert kept.count() == len(set(group))


def test_large_groups_are_split_over_cells(spark):
    rows = spark.range(600).selectExpr("id AS first_id", "shiftleft(id, 20) + 7 AS fingerprint")
    whole = simhash.close_links(rows.select("fingerprint"))
    split = simhash.close_links(rows.select("fingerprint"), cell_rows=50)
    roots = [simhash.components(links).groupBy("root").count().count() for links in (whole, split)]
    assert roots[0] == roots[1] > 0


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randint(0, 60), rng.choice(["a", "a", "a", "a", "b", "c", "ß", None])) for i in range(3000)]
    found = mixture.mix(documents(spark, rows)).collect()
    again = mixture.mix(documents(spark, rows[::-1])).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    order = ["a", "b", "c", "ß", None]
    weights = dict(zip(order, [1, 2, 3, 1, 2]))
    want, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level > 3 * sizes[s]}
        if not full:
            want |= {s: weights[s] * level for s in open_sources}
            break
        want |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - targets[s]) <= 60 for s in order)

    mixed = mixture.take_mix(documents(spark, rows))
    assert mixed.columns == documents(spark, rows).columns
    assert mixed.count() == sum(r.copies for r in found)


def test_tokens_of_parts_add_up(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab  \n\tcé<s>日▁", k=n)) for n in (*range(60), 200_000)] + [" ", "  ", "a ", None]
    for text in texts[:60]:
        for size in (1, 3, 7):
            assert sum(len(whole.encode(p)) for p in token_counts.parts(text, size)) == len(whole.encode(text))
    found = token_counts.count_tokens(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), path).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text)))
        assert r.over_limit == (r.n_tokens > 4096)


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    assert passages.drop_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
    assert mixture.mix(none).count() == 0
    assert mixture.take_mix(none).count() == 0
    assert token_counts.count_tokens(
        none, os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)).count() == 0
