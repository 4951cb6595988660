"""Personal data in texts: fixed patterns, and what a sequence model finds beside them.

E-mail addresses, IPv4 addresses, card numbers and phone numbers in their usual
form are found by patterns.  People also write ``anna (at) example (dot) org`` or
a phone number without its country code.  Those are found by a conditional
random field over the shapes of words, trained on a small table of examples.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.llm.crf import ChainModel, padded, train_chain
from offertally.llm.examples import PERSONAL_DATA
from offertally.llm.staging import table
from offertally.llm.textarrays import text_function

KINDS = ("email", "ip", "card", "phone")
CONTEXT = 3
STRETCHES_PER_ROUND = 2048
LONGEST_STRETCH = 64

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = str.maketrans("", "", " -().+")

_ODD = re.compile(r"[0-9@]|\bdot\b", re.I)
_TOLD = frozenset("at dot the a this that".split())
_WORD = re.compile(r"\S+")
_SHAPES = [(re.compile(p), c) for p, c in ((r"[0-9]", "9"), (r"[^\W\d_]", "a"))]

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_address(numbers: str) -> bool:
    """Whether every part between dots is at most 255, however many digits it has."""
    parts = [p.lstrip("0") for p in numbers.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@`` and a domain with a dot, found from each @ outwards."""
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        past = domain.end() if domain else at + 1
        if domain:
            yield start, past
        at = text.find("@", past)


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of everything in its usual form, by start and then by kind as listed."""
    found = [(a, b, 0) for a, b in _emails(text)]
    found += [(*m.span(), 1) for m in _IP.finditer(text) if _is_address(m.group())]
    for match in _CARD.finditer(text):
        digits = match.group().translate(_DIGITS)
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*match.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(m.group().translate(_DIGITS)) <= 15]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def shape_features(words: list[str]) -> list[list[str]]:
    """What the model sees of each word: its shape, long and short, and the short shapes of three words on either side."""
    shapes, short = [], []
    for word in words:
        shape = word[:40].rstrip(",;:!?")
        for pattern, mark in _SHAPES:
            shape = pattern.sub(mark, shape)
        shapes.append(shape if "9" in shape else re.sub(r"a+", "a", shape))
        short.append(re.sub(r"(.)\1+", r"\1", shape))
    key = [w.lower().strip("()[]<>.,:;") if w.lower().strip("()[]<>.,:;") in _TOLD else s for w, s in zip(words, short)]
    edge = ["^", *key, "$"]
    wide = ["^", "^", "^", *key, "$", "$", "$"]
    return [[f"shape {a}", f"short {b}", f"before {edge[i]}", f"after {edge[i + 2]}", f"both {edge[i]} {b} {edge[i + 2]}",
             f"digits {min(sum(c.isdigit() for c in words[i]), 12)}", f"ahead {b} {' '.join(wide[i + 4:i + 7])}",
             f"behind {b} {' '.join(wide[i:i + 3])}"] for i, (a, b) in enumerate(zip(shapes, key))]


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words around digits, @ and "dot", three words of context included.

    Elsewhere words are plain, and no label reaches them.  Very long runs, such
    as tables of numbers, are cut in pieces that share their context.
    """
    if not _ODD.search(text):
        return
    words = [m.span() for m in _WORD.finditer(text)]
    odd = [i for i, (a, b) in enumerate(words) if _ODD.search(text, a, b)]
    i = 0
    while i < len(odd):
        j = i
        while j + 1 < len(odd) and odd[j + 1] - odd[j] <= 2 * CONTEXT and odd[j + 1] - odd[i] < LONGEST_STRETCH:
            j += 1
        yield words[max(0, odd[i] - CONTEXT):odd[j] + CONTEXT + 1]
        i = j + 1


@dataclass
class PersonalDataModel:
    """The trained chain and the numbers of its features."""

    numbers: dict[str, int]
    chain: ChainModel

    def _table(self, rows: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        unknown = len(self.numbers)
        return padded([[[self.numbers.get(f, unknown) for f in features] for features in shape_features(words)]
                       for words in rows], unknown, 8), np.array([len(words) for words in rows])

    def more_spans(self, texts: list[str]) -> list[list[Span]]:
        """Spans that the chain labels in each text, trimmed and checked."""
        asked = [(i, run) for i, text in enumerate(texts) for run in stretches(text)]
        found: list[list[Span]] = [[] for _ in texts]
        for start in range(0, len(asked), STRETCHES_PER_ROUND):
            part = asked[start:start + STRETCHES_PER_ROUND]
            labels = self.chain.decode(*self._table([[texts[i][a:b] for a, b in run] for i, run in part]))
            for (i, run), row in zip(part, labels):
                found[i] += _labelled_spans(texts[i], run, row)
        return found


def _labelled_spans(text: str, run: list[tuple[int, int]], labels: np.ndarray) -> Iterator[Span]:
    """Join words labelled as start and continuation of one kind; label 0 is none, 2k + 1 starts kind k."""
    i = 0
    while i < len(run):
        label, j = int(labels[i]), i + 1
        if label % 2:
            while j < len(run) and labels[j] == label + 1:
                j += 1
            a, b = run[i][0], run[j - 1][1]
            while a < b and text[a] in "\"'<[{,;:":
                a += 1
            while a < b and text[b - 1] in "\"'>]},;:.!?|#$%&*":
                b -= 1
            kind = KINDS[label // 2]
            if _plausible(kind, text[a:b]):
                yield a, b, kind
        i = j


def _plausible(kind: str, span: str) -> bool:
    digits = "".join(c for c in span if c in "0123456789")
    if kind == "email":
        return bool(re.search(r"@|\bat\b", span, re.I) and re.search(r"\.|\bdot\b", span, re.I)
                    and not re.search(r"[,;:!?]\s", span))
    if kind == "ip":
        return bool(re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", span)) and _is_address(span)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return (9 <= len(digits) <= 15 and bool(re.fullmatch(r"[+(]?\d[\d\x20().-]*\d", span)) and bool(re.search(r"[ ().-]", span))
            and not _IP.fullmatch(span))


def trained_model(examples: str = PERSONAL_DATA) -> PersonalDataModel:
    """Train on sentences in which ``[[kind:text]]`` marks personal data."""
    rows, labels = [], []
    for line in examples.strip().splitlines():
        words, marks = [], []
        for piece in re.split(r"(\[\[\w+:.*?\]\](?!\])\S*)", line):
            marked = re.fullmatch(r"\[\[(\w+):(.*)\]\](\S*)", piece)
            inside = (marked[2] + marked[3] if marked else piece).split()
            kind = 2 * KINDS.index(marked[1]) + 1 if marked else 0
            words += inside
            marks += [kind + (k > 0 and kind > 0) for k in range(len(inside))]
        rows.append(words)
        labels.append(marks)
    numbers: dict[str, int] = {}
    for words in rows:
        for features in shape_features(words):
            for feature in features:
                numbers.setdefault(feature, len(numbers))
    model = PersonalDataModel(numbers, ChainModel(np.zeros((len(numbers) + 1, 9)), np.zeros((9, 9))))
    table_, sizes = model._table(rows)
    truth = np.zeros(table_.shape[:2], np.int64)
    for i, marks in enumerate(labels):
        truth[i, :len(marks)] = marks
    model.chain = train_chain(table_, sizes, truth, len(numbers), 2 * len(KINDS) + 1)
    return model


def all_spans(base: list[Span], more: list[Span]) -> list[Span]:
    """The pattern spans and those others that overlap none of them, by start and kind."""
    taken = sorted(base)
    starts, reach = [a for a, _, _ in taken], [0, *accumulate((b for _, b, _ in taken), max)]
    kept = [s for s in more if reach[bisect_left(starts, s[1])] <= s[0]]
    return sorted(base + kept, key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = "array<struct<start:int,end:int,kind:string>>"
_SPAN_ARRAY = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def find_personal_data(model: PersonalDataModel | None = None) -> Callable[[str], Column]:
    """A column function giving two lists of spans: ``base``, what patterns find, and ``spans``, all that is found.

    Positions count characters (code points), ends are exclusive.  A null text is empty.
    """
    model = model or trained_model()

    def run(column: pa.Array) -> pa.Array:
        texts = [text or "" for text in column.to_pylist()]
        base = [pattern_spans(text) for text in texts]
        every = [all_spans(a, b) for a, b in zip(base, model.more_spans(texts))]
        return pa.StructArray.from_arrays(
            [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in rows], _SPAN_ARRAY)
             for rows in (base, every)], names=["base", "spans"])

    return text_function(run, f"base {SPANS}, spans {SPANS}")


def redact(docs: DataFrame, model: PersonalDataModel | None = None) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``<email>``."""
    model = model or trained_model()

    def without(text: str, more: list[Span]) -> str:
        parts, at = [], 0
        for a, b, kind in all_spans(pattern_spans(text), more):
            if b > at:
                parts += [text[at:a], f"<{kind}>"]
                at = b
        return "".join([*parts, text[at:]])

    def run(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        more = model.more_spans([text or "" for text in texts])
        return pa.array([text and without(text, spans) for text, spans in zip(texts, more)], pa.string())

    return docs.withColumn("text", text_function(run, "string")("text"))


def joined_spans(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    docs = table(spark, tables_dir, "documents")
    return docs.select(F.col("doc_id").cast("long"), find_personal_data()("text").alias("found")).select(
        "doc_id", "found.*").select(
        "doc_id", *counts, F.sha2(joined_spans("base").cast("binary"), 256).alias("base_sha256"),
        joined_spans("spans").alias("spans"))
