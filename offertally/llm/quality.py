"""Document quality by attention over passages.

Only whole documents are labelled, yet what spoils a document may sit in a part
of it.  So a document is a bag of passages.  Each passage is encoded by how it
is written: repetition, letter case, punctuation, word lengths.  Gated attention
learns from the document labels which passages tell most, and the document is
scored on the weighted sum of its passages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.llm.labelled import held_out, labelled_texts
from offertally.llm.staging import table
from offertally.llm.textarrays import cuts, flat, hashes, text_function, words

PASSAGE_WORDS = 64
ENCODED = 12
GATES = 8
EPOCHS = 300
STEP = 0.02
SHRINK = 1e-4
HELD_OUT_PARTS = 5
HELD_OUT_PART = 0
GOOD_FROM = 0.3

_MARKS = [b".", b",", b"!?", b"|<>{}[]()=_/\\", b"#$%&*@^~+", b"\"'`", b":;-", b"0123456789",
          b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"\n"]
_KIND = np.full(256, len(_MARKS), np.int64)
for _number, _mark in enumerate(_MARKS):
    _KIND[list(_mark)] = _number


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of 64 words, and how many passages each text has.

    The last passage of a text may be shorter.  A text without words has one
    passage whose features are all zero.
    """
    data, bounds = flat(texts)
    starts, ends, first = words(data, bounds)
    count = np.diff(first)
    passages = np.maximum(-(-count // PASSAGE_WORDS), 1)
    total = int(passages.sum())
    offset = np.cumsum(passages) - passages
    row = np.repeat(np.arange(len(count)), count)
    passage = offset[row] + (np.arange(len(row)) - first[row]) // PASSAGE_WORDS
    number = np.bincount(passage, minlength=total)
    per_word = np.maximum(number, 1)
    length = ends - starts
    own = hashes(data, starts, ends)
    order = np.sort(passage.astype(np.uint64) << np.uint64(40) | own >> np.uint64(24))
    fresh = order[np.r_[True, order[1:] != order[:-1]][:len(order)]] >> np.uint64(40)
    again = np.zeros(len(own), bool)
    again[1:] = (own[1:] == own[:-1]) & (passage[1:] == passage[:-1])
    opening = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]]) if len(passage) else passage
    edges = np.r_[0, starts[opening[1:]], len(data)] if len(opening) else np.zeros(1, np.int64)
    area = np.repeat(np.arange(len(opening)), np.diff(edges)) if len(opening) else np.zeros(len(data), np.int64)
    kinds = np.bincount(area * (len(_MARKS) + 1) + _KIND[data], minlength=len(opening) * (len(_MARKS) + 1))
    written = np.zeros((total, len(_MARKS) + 1))
    if len(opening):
        written[passage[opening]] = kinds.reshape(len(opening), -1)
    size = np.bincount(passage, length, total)
    mean = size / per_word
    spread = np.sqrt(np.maximum(np.bincount(passage, length.astype(float)**2, total) / per_word - mean**2, 0))
    features = np.column_stack([
        written / per_word[:, None],
        np.bincount(fresh.astype(np.int64), minlength=total) / per_word,
        np.bincount(passage, again, total) / per_word,
        mean, spread, np.log1p(number)])
    return features.astype(np.float32), passages


@dataclass
class PassageAttention:
    """Encoder, gated attention and output weights, with the scaling of the features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scores(self, features: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Probability of good quality for each bag of passages."""
        return _forward(self.weights, (features - self.centre) / self.scale, passages)[-1]


def _forward(weights: list[np.ndarray], x: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    encoder, shift, look, gate, worth, out, bias = weights
    start = np.cumsum(passages) - passages
    code = np.tanh(x @ encoder + shift)
    seen, let = np.tanh(code @ look), 1 / (1 + np.exp(-code @ gate))
    weight = np.exp(np.clip((seen * let) @ worth, -30, 30))
    weight /= np.repeat(np.add.reduceat(weight, start), passages)
    bag = np.add.reduceat(code * weight[:, None], start)
    return code, seen, let, weight, bag, 1 / (1 + np.exp(-np.clip(bag @ out + bias, -30, 30)))


def train(features: np.ndarray, passages: np.ndarray, good: np.ndarray, seed: int = 3) -> PassageAttention:
    """Fit all weights together on bags of passages with a label each.

    Without bags of both labels every score is one half.
    """
    rng = np.random.default_rng(seed)
    width = features.shape[1]
    shapes = [(width, ENCODED), (ENCODED,), (ENCODED, GATES), (ENCODED, GATES), (GATES,), (ENCODED,), (1,)]
    weights = [rng.normal(0, shape[0] ** -0.5, shape) if len(shape) == 2 else np.zeros(shape) for shape in shapes]
    if len(set(good.tolist())) < 2:
        return PassageAttention(np.zeros(width), np.ones(width), weights)
    weights[4] += rng.normal(0, 0.3, GATES)
    weights[5] += rng.normal(0, 0.3, ENCODED)
    centre, scale = features.mean(0), features.std(0) + 1e-3
    x = np.clip((features - centre) / scale, -8, 8)
    state = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, EPOCHS + 1):
        code, seen, let, weight, bag, score = _forward(weights, x, passages)
        encoder, shift, look, gate, worth, out, bias = weights
        error = (score - good) / len(good)
        to_bag = np.repeat(error[:, None] * out, passages, 0)
        to_weight = ((code - np.repeat(bag, passages, 0)) * to_bag).sum(1) * weight
        to_seen = to_weight[:, None] * worth * let * (1 - seen**2)
        to_let = to_weight[:, None] * worth * seen * let * (1 - let)
        to_code = (to_bag * weight[:, None] + to_seen @ look.T + to_let @ gate.T) * (1 - code**2)
        slopes = [x.T @ to_code, to_code.sum(0), code.T @ to_seen, code.T @ to_let,
                  (seen * let).T @ to_weight, bag.T @ error, error.sum(keepdims=True)]
        for value, slope, (speed, size) in zip(weights, slopes, state):
            slope = slope + SHRINK * value
            speed += 0.1 * (slope - speed)
            size += 0.01 * (slope**2 - size)
            value -= STEP * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return PassageAttention(centre, scale, weights)


def quality_score(model: PassageAttention) -> Callable[[str], Column]:
    """A column function that scores whole texts from 0 to 1; a null text counts as one without words."""
    return text_function(lambda texts: pa.array(model.scores(*passage_features(texts)), pa.float64()), "double")


def keep_good(docs: DataFrame, model: PassageAttention, threshold: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, unchanged."""
    return docs.where(quality_score(model)("text") >= threshold)


def quality_model(docs: DataFrame, labels: DataFrame) -> PassageAttention:
    """A model learnt from a bounded sample of the labelled documents outside the held-out fifth."""
    texts, good = labelled_texts(docs, labels.where(~held_out(HELD_OUT_PARTS, HELD_OUT_PART)), "quality")
    bags = [passage_features(texts.slice(start, length)) for start, length in cuts(texts)]
    return train(*map(np.concatenate, zip(*bags)), good) if bags else train(*passage_features(texts), good)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    score = quality_score(quality_model(docs, table(spark, tables_dir, "labels")))
    return docs.select(F.col("doc_id").cast("long"), held_out(HELD_OUT_PARTS, HELD_OUT_PART).alias("held_out"),
                       score("text").alias("score")).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
