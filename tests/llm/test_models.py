"""Classifiers, extraction, leaks and neighbour search.

All texts here are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offertally.llm import leaks, main_text, neighbours, personal_data, quality, toxicity
from tests.llm.test_documents import documents, some_texts


@pytest.mark.parametrize("job, label, least", [
    (quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf001, job, label, least):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = job(spark, sf001).where("held_out").join(labels, "doc_id").select("predicted", label, "score").collect()
    assert len(rows) > 50
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r[0] == r[1] for r in rows) / len(rows) >= least


def test_misspelt_insults_are_recognised():
    rng = random.Random(1)
    plain = [" ".join(rng.choices("the a of river stone green walk old day and".split(), k=60)) for _ in range(300)]
    toxic = np.array([int(i % 4 == 0) for i in range(300)])
    texts = [t + " you blithering dolt" * 2 if bad else t for t, bad in zip(plain, toxic)]
    model = toxicity.train(pa.array(texts), toxic)
    asked = [plain[1], plain[1] + " you blitherring dolts" * 2, "", None]
    clean, misspelt, empty, null = model.scores(pa.array(asked, pa.string()))
    assert clean < 0.3 and misspelt > 0.7 and empty == null


def test_models_without_labels_answer_one_half():
    assert toxicity.train(pa.array([], pa.string()), np.zeros(0)).scores(pa.array(["a"])).tolist() == [0.5]
    features, passages = quality.passage_features(pa.array(["a b", None, "word " * 500]))
    assert passages.tolist() == [1, 1, 8]
    assert quality.train(features, passages, np.ones(3)).scores(features, passages).tolist() == [0.5] * 3


def test_patterns_match_plain_regular_expressions():
    rng = random.Random(3)
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    texts = ["".join(rng.choices("a@.b_1239 +-(", k=rng.randint(0, 80))) for _ in range(4000)]
    texts += ["4111 1111-1111 1111, +1 (202) 555-0143 é 10.0.0.256 10.0.0.25"]
    for text in texts:
        expected = []
        for kind, pattern in enumerate(patterns):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match.group())
                if (kind == 0 or kind == 1 and all(int(p) < 256 for p in match.group().split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and personal_data.luhn(digits)
                        or kind == 3 and 10 <= len(digits) <= 15):
                    expected.append((match.start(), kind, match.end()))
        assert personal_data.pattern_spans(text) == [(a, b, personal_data.KINDS[k]) for a, k, b in sorted(expected)]


def test_sequence_model_adds_unusual_forms(spark):
    texts = ["Email kim.lee (at) uni (dot) org soon", "call (303) 555-0188 now", "the dot on the map at noon",
             "from 1999 to 2004 we sold 300 cars", "write to a.b@example.org today", None, ""]
    rows = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    found = personal_data.redact(rows)
    assert found.columns == rows.columns
    assert [r.text for r in found.orderBy("doc_id").collect()] == [
        "Email <email> soon", "call <phone> now", *texts[2:4], "write to <email> today", None, ""]


def test_unseen_forms_are_found():
    """Held-out sentences; names, addresses and numbers are made up."""
    unseen = """please contact <bob at example dot com> about it|phone: <202.555.0119>|Reach <anna (AT) example (DOT) org> by Friday
        ring <202-555-0104> <202-555-0105> today|it is <(713) 555-0190> at night|write <sue (at) garden (dot) net> soon
        my new number is <503.555.0128>, thanks|ask <lee [at] boats [dot] org> for oars|Tel. <206-555-0177>
        the clerk, <nora at office dot example dot com>, knows|SEND TO <MAX AT EXAMPLE DOT COM>|<joe dot hill at songs dot org> sings
        call us: <808.555.0155> or <808.555.0156>|fax <(907) 555-0121>|mail <kim (at) lab (dot) edu> the data
        text <305-555-0186> if late|you may write <al at farm dot co> too|home <(212) 555-0199> work <(212) 555-0198>"""
    model, found, expected = personal_data.trained_model(), 0, 0
    for line in re.split(r"\||\n\s*", unseen):
        text, spans = re.sub("[<>]", "", line), {m[1] for m in re.finditer("<(.*?)>", line)}
        got = {text[a:b] for a, b, _ in personal_data.all_spans(personal_data.pattern_spans(text), model.more_spans([text])[0])}
        found, expected = found + len(got & spans), expected + len(spans)
        assert not any(set(span.split()).isdisjoint(" ".join(spans).split()) for span in got)
    assert expected >= 20 and found / expected >= 0.9
    plain = ["Look at the map and dot every i at noon.", "We met at dawn, dot by dot the lamps went out.", "Sold 12.400.300 of 15.000.000.",
             "From 10.11.2020 to 12.11.2021 at 10.30", "pages 100-120 130-140 and 155-160"]
    assert model.more_spans(plain) == [[]] * len(plain)


def test_long_numbers_and_many_spans_are_safe():
    assert personal_data.pattern_spans("9" * 5000 + ".1.1.1 and " + "0" * 5000 + "1.1.1.1")[-1][2] == "ip"
    base = [(i * 10, i * 10 + 5, "ip") for i in range(100_000)]
    more = [(i * 10 + 5, i * 10 + 8, "phone") for i in range(100_000)]
    assert len(personal_data.all_spans(base, more)) == 200_000
    assert personal_data.all_spans(base, [(4, 7, "phone"), (7, 11, "phone"), (0, 10**7, "phone")]) == base


def test_main_text_of_pages(spark):
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href="/a">Menu one</a></nav>
      <script>var a = "<p>no</p>";</script><article><header><h1>Caf&eacute;s &amp; bars</h1></header>
      <p>One  of <b>many</b>\nlines about the <a href="/x">old</a> town and its long nights.<p>Short.</article>
      <div class="comments"><p>I like this very much and would read it again any day.</p></div>
      <footer>&copy; us</footer></body></html>"""
    rows = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", "<p", "x")],
                                 "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert found[1] == "Cafés & bars\nOne of many lines about the old town and its long nights.\nShort."
    assert found[2] == found[3] == ""
    assert main_text.extract_main_text(rows.limit(0)).count() == 0


def test_labelled_pages_are_learnt():
    tree = main_text.trained_tree()
    for page in main_text.PAGES.split("====="):
        for block in main_text.blocks(page):
            kept = block.text in main_text.main_text(page, tree).split("\n")
            assert kept == block.text.startswith("«")


@pytest.mark.parametrize("page", [
    '<html><body class="right-sidebar">{}</body></html>',
    '<body><div class="wrapper right-sidebar"><main>{}</main></div></body>',
    '<article class="post tag-social">{}</article>',
    '<article><section id="search-algorithms">{}</section></article>',
    '<article><section id="comments">{}</section></article>',
    '<div role="main"><div class="section" id="search">{}</div></div>',
    '<article><header class="entry-header">{}</header></article>'])
def test_names_of_layout_and_topics_keep_the_text(page):
    text = '<h2 id="popular-culture">In films</h2><p>The old mill is seen in three films and one long play.</p>'
    beside = '<div class="cookie-notice">We use cookies on every page of this site, as all do.</div>'
    assert main_text.main_text(page.format(text + beside), main_text.trained_tree()) == (
        "In films\nThe old mill is seen in three films and one long play.")


@pytest.mark.parametrize("page, texts", [
    ('<p>a</p><svg width="1"/><p>b</p><svg><text>x</text><svg></svg>y</svg><p>c</p>', "abc"),
    ("<p>a</p><button><p>b</p><button>x</button><p>c</p>", "abc"),
    ("<p>a</p><iframe src='x'><p>b</p>", "ab"),
    ("<p>a</p><script>if (a <b) '<p>x</p>'</script><p>b</p><style>p {} <p>x</p>", "ab")])
def test_unclosed_elements_keep_the_text_after_them(page, texts):
    assert [block.text for block in main_text.blocks(page)] == list(texts)


MILL = "The mill stood by the river for two hundred years and ground the corn of nine villages."


@pytest.mark.parametrize("page, text", [
    (f'<p class="notice">Old page.<p>{MILL}', MILL),
    (f'<table><tr><td class="menu"><a href="/">Start</a><td><p>{MILL}<tr><td>It is gone.</table>', f"{MILL}\nIt is gone."),
    (f'<ul><li class="ad">Buy flour.<li>{MILL}</ul><dl><dt class="ad">Buy corn.<dd>{MILL}</dl>', f"{MILL}\n{MILL}"),
    (f'<a name="top"><h1>The mill</h1><p>{MILL}</p>', f"The mill\n{MILL}"),
    (f'<div><a href="/">Start</div><h1>The mill</h1><p>{MILL}</p>', f"The mill\n{MILL}")])
def test_omitted_end_tags_end_their_elements(page, text):
    assert main_text.main_text(page, main_text.trained_tree()) == text


def test_words_and_links_tell_text_where_names_do_not():
    """Markup names nothing here: only word counts and link density can tell."""
    rng, tree = random.Random(5), main_text.trained_tree()

    def words(least: int, most: int) -> str:
        return " ".join(rng.choices("old river stone green walk day road lamp field boat".split(), k=rng.randint(least, most)))

    right = kept = expected = 0
    for _ in range(300):
        links = [f'<div class="{rng.random()}"><a href="/">{words(1, 4)}</a></div>' for _ in range(6)]
        text = [words(3, 9), *(words(15, 60) for _ in range(rng.randint(2, 8)))]
        page = [links[0], f"<div>{words(3, 8)}</div>", *links[1:3], *(f"<div>{t}</div>" for t in text), links[3],
                f"<div>{words(2, 6)}</div>", *links[4:]]
        found = main_text.main_text("".join(page), tree).split("\n")
        right, kept, expected = right + len(set(found) & set(text)), kept + len(found), expected + len(text)
    assert right / expected > 0.95 and right / kept > 0.95


def test_stored_pages_read_alike_without_names(sf001):
    tree = main_text.trained_tree()
    for page in pq.read_table(os.path.join(sf001, "pages.parquet"), columns=["html"]).column("html").to_pylist():
        article = re.search("<article>.*</article>", page or "", re.S)
        expected = "\n".join(block.text for block in main_text.blocks(article[0])) if article else ""
        assert main_text.main_text(page or "", tree) == expected
        assert main_text.main_text(main_text.without_names(page or ""), tree) == expected


@pytest.mark.parametrize("broken", ["<p>x ", "a <b ", "<div>x</section>", "<b a='", "<!x ", "<td>x<tr>", "<a href=x>b", "<svg>"])
def test_a_megabyte_of_broken_markup_takes_seconds(broken):
    start = time.monotonic()
    main_text.main_text(broken * (2**20 // len(broken)), main_text.trained_tree())
    assert time.monotonic() - start < 20


def test_length_counts_characters(spark, tmp_path):
    pages = [(1, "u", "<p>Caf\u00e9 \U0001f600</p>"), (2, "u", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = main_text.page_texts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(r.text, r.n_chars) for r in rows] == [("Caf\u00e9 \U0001f600", 6), ("", 0)]


def plain_distances(passages, text):
    """Fewest edits that turn each passage into any stretch of ``text``."""
    steps = np.arange(len(text) + 1, dtype=np.int16)
    rows = np.zeros((len(passages), len(text) + 1), np.int16)
    for letters in passages.T:
        above, rows = rows, rows + 1
        rows[:, 1:] = np.minimum(rows[:, 1:], above[:, :-1] + (letters[:, None] != text))
        rows = np.minimum.accumulate(rows - steps, axis=1) + steps
    return rows.min(1)


def test_leaks_match_full_alignment():
    rng = random.Random(7)
    letters = "abcdefghij "
    items = [(i, "".join(rng.choices(letters, k=rng.randint(60, 200)))) for i in range(6)]
    known = leaks.index(items)
    hits = 0
    for _ in range(120):
        _, item = rng.choice(items)
        start = rng.randint(0, max(0, len(item) - 90))
        piece = list(item[start:start + 90])
        for _ in range(rng.randint(0, 9)):
            spot = rng.randrange(len(piece))
            piece[spot:spot + 1] = rng.choice(["", rng.choice(letters), piece[spot] + rng.choice(letters)])
        text = "".join(rng.choices(letters, k=rng.randint(0, 90))) + "".join(piece) + "".join(rng.choices(letters, k=40))
        data, expected = np.frombuffer(text.encode(), np.uint8), set()
        for i, item in items:
            size = min(len(item), 80)
            passages = np.lib.stride_tricks.sliding_window_view(np.frombuffer(item.encode(), np.uint8), size)
            if plain_distances(passages, data).min() <= size // 20:
                expected.add(i)
        assert {leak[0] for leak in leaks.find_leaks(data, known)} == expected
        hits += bool(expected)
    assert 20 < hits < 120


def test_excerpts_are_found_wherever_they_start():
    rng = random.Random(11)
    item = "".join(rng.choices("abcdefghij ", k=233))
    known = leaks.index([(5, item)])
    for start in range(len(item) - 79):
        text = "#" * 50 + item[start:start + 80] + "#" * 50
        assert set(leaks.find_leaks(np.frombuffer(text.encode(), np.uint8), known)) == {(5, 50, 130, 0)}


def test_short_items_are_found_between_word_bounds(spark):
    texts = ["So what is 2+2? Four.", "somewhat is 2+2?", "Größe", "die größe, bitte", "größer", "(GröSSE) größe", "東京は大きい", "", None]
    rows = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame([(1, " What is 2+2?\n"), (2, "größe"), (3, "東京"), (4, " \n")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in leaks.benchmark_leaks(rows, benchmark).collect()}
    assert found == {(0, 1, 3, 15, 0), (2, 2, 0, 7, 0), (3, 2, 4, 11, 0), (5, 2, 10, 17, 0), (6, 3, 0, 6, 0)}
    assert {r.doc_id for r in leaks.drop_leaks(rows, benchmark, least_words=1).collect()} == {1, 4, 7, 8}
    assert {r.doc_id for r in leaks.drop_leaks(rows, benchmark).collect()} == set(range(1, 9))


def test_q_grams_that_stand_everywhere_are_held_in_pieces(monkeypatch):
    rng = random.Random(12)
    items = [(i, "".join(" " * 16 + "".join(rng.choices("abcdefghij", k=12)) for _ in range(20))) for i in range(60)]
    known = leaks.index(items)
    text = np.frombuffer((items[3][1][:300] + "-" * 50 + items[40][1][100:260]).encode(), np.uint8)
    peaks = []
    for pairs in (1 << 30, 5000):
        monkeypatch.setattr(leaks, "PAIRS_AT_ONCE", pairs)
        tracemalloc.start()
        assert {leak[0] for leak in leaks.find_leaks(text, known)} == {3, 40}
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < peaks[0] / 2


def test_leaky_documents_are_dropped(spark):
    texts = some_texts(40, seed=8)
    item = " ".join(f"item{i}" for i in range(30))
    texts[3] = f"{texts[3]} {item.upper()} end"
    rows = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, item), (4, "short")], "item_id long, text string")
    found = leaks.benchmark_leaks(rows, benchmark).collect()
    assert {r.doc_id for r in found} == {3}
    clean = leaks.drop_leaks(rows, benchmark)
    assert clean.columns == rows.columns and clean.count() == len(texts) - 1
    assert leaks.benchmark_leaks(rows, benchmark.limit(0)).count() == 0
    assert leaks.benchmark_leaks(rows.limit(0), benchmark).count() == 0


def test_neighbour_recall_and_scores(spark):
    rng = np.random.default_rng(9)
    middle = rng.normal(size=(12, 16))
    points = middle[rng.integers(0, 12, 3000)] + rng.normal(0, 0.4, (3000, 16))
    points[500:1500] = points[500]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] + [1.0] * 15), (9300, [None] + [1.0] * 15), (None, [1.0] * 16),
           (9400, [1.0, 2.0]), rows[700]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = neighbours.search(vectors, vectors.where("vec_id % 100 = 0")).collect()
    by_query = {q: sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"]) for q in range(0, 3000, 100)}
    assert len(found) == 10 * len(by_query)
    hits = 0
    for query, got in by_query.items():
        away = np.sqrt(((points - points[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), away)) if i != query][:10]
        hits += len(set(order) & {r.vec_id for r in got})
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert [r.score for r in got] == pytest.approx([away[r.vec_id] for r in got], abs=1e-12)
        if 500 <= query < 1500:
            assert [r.vec_id for r in got] == order
    assert hits / len(found) >= 0.9
    assert neighbours.search(vectors.limit(0), vectors.limit(0)).count() == 0
    few = vectors.where("vec_id < 4")
    assert neighbours.search(few, few.where("vec_id = 0")).count() == 3
