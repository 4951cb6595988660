"""Lines that documents share, against plain Python on small rows.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from offertally.llm import lines
from tests.llm.test_documents import documents


def expected(rows, min_chars=20, min_documents=3):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = []
    for i, text, _ in rows:
        held = (text or "").split("\n")
        kept = [x for x in held if i is None or len(holders[key(x)]) < min_documents or max(holders[key(x)]) == i]
        out.append((i, len(held), len(held) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def some_rows():
    rng = random.Random(11)
    shared = [f"Shared line number {i} of the site É" for i in range(40)] + ["short one", "", "exactly twenty chars"]
    rows = []
    for i in range(150):
        held = rng.choices(shared, k=rng.randint(0, 12)) + [f"Only in document {i}, line {k}" for k in range(3)]
        rng.shuffle(held)
        rows.append((i * 7 % 150, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([x, x.upper()]) + "\r" for x in held), "s"))
    rows += [(500 + i, "The very same line, everywhere.\n" * rng.randint(1, 4), "s") for i in range(60)]
    rows.append((900, "\n".join(rng.choice([f"line {i} of a long text, unique", shared[i % 40]]) for i in range(3000)), "s"))
    rows.append((901, "\n".join(shared), "s"))
    rows += [(None, "\n".join(shared), "s"), (None, None, None), (902, None, "s"), (903, "", "s"), (904, "\n\n", "s")]
    return rows + [(3, "\n".join(shared), "s")] * 2 + [(3, "\n".join(shared[::-1]), "s")]


def test_lines_match_brute_force(spark):
    rows = some_rows()
    found = sorted((tuple(r) for r in lines.drop_repeated_lines(documents(spark, rows)).collect()), key=str)
    assert found == expected(rows)


def test_bitmaps_name_only_blocks_that_lose_lines(spark):
    text = "\n".join(f"line {i} that no other document has" for i in range(200))
    rows = [(i, text + "\nThis closing line is everywhere.", "s") for i in range(2)]
    rows += [(9, "this closing line is everywhere.", "s")]
    only_last = [(i, t.replace("no other", f"not {i} but"), s) for i, t, s in rows]
    found = {r.doc_id: r.keep for r in lines.keep_bitmaps(documents(spark, only_last)).collect()}
    assert set(found) == {0, 1}
    assert [(b.block, ~b.bits) for b in found[0]] == [(3, 1 << (200 % 64))]


def test_no_documents(spark):
    assert lines.drop_repeated_lines(documents(spark, []).limit(0)).count() == 0
