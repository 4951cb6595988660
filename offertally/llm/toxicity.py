"""Toxicity scores from averaged subword embeddings.

A text is a bag of character n-grams taken inside its words.  Each n-gram has a
small vector, the vectors of a text are averaged, and a linear softmax tells
toxic from clean.  Vectors and softmax are trained together.  A misspelt or
inflected insult shares most n-grams with forms seen in training, so it is
recognised without having been seen itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.llm.labelled import held_out, labelled_texts
from offertally.llm.staging import table
from offertally.llm.textarrays import GAP, flat, text_function

GRAM_BYTES = (3, 4, 5)
BUCKET_BITS = 20
DIMENSIONS = 4
EPOCHS = 60
STEP = 0.02
SCALE = 100.0
LEAST_TEXTS = 4
LEAST_SURPRISE = 4.0
HELD_OUT_PARTS = 3
HELD_OUT_PART = 1
TOXIC_FROM = 0.7

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[GAP] = 32


def grams(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per n-gram length: the bucket at every byte, whether one is there, and each row's byte bounds.

    Letters A-Z are lower-cased and all white space counts as a space.  An
    n-gram may start or end with the space beside a word but holds none inside.
    """
    rows = len(bounds) - 1
    text = np.full(len(data) + rows + 9, 32, np.uint8)
    text[np.arange(len(data)) + np.repeat(np.arange(rows), np.diff(bounds)) + 1] = _PLAIN[data]
    edges = bounds + np.arange(rows + 1)
    count = len(data) + rows
    eight = np.lib.stride_tricks.as_strided(text, (count, 8), (1, 1)).copy().view(np.uint64)[:, 0]
    spaces = np.zeros(len(text) + 1, np.int32)
    np.cumsum(text == 32, out=spaces[1:])
    for n in GRAM_BYTES:
        start = np.arange(count)
        inside = spaces[1:1 + count] == spaces[np.minimum(start + n - 1, len(text))]
        hashed = (eight & np.uint64((1 << 8 * n) - 1)) * np.uint64(0x9E3779B97F4A7C15)
        yield (hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), inside, edges


@dataclass
class SubwordClassifier:
    """Per bucket the difference it makes to the toxic logit when it is all a text holds, and the bias."""

    effect: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a text without words has the probability the bias gives."""
        data, bounds = flat(texts)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for bucket, inside, edges in grams(data, bounds):
            effects = np.zeros(len(bucket) + 1)
            np.cumsum(np.where(inside, self.effect[bucket], 0), out=effects[1:])
            there = np.zeros(len(bucket) + 1, np.int64)
            np.cumsum(inside, out=there[1:])
            total += effects[edges[1:]] - effects[edges[:-1]]
            count += there[edges[1:]] - there[edges[:-1]]
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def _bags(texts: pa.Array, rows: int = 64) -> Iterator[tuple[np.ndarray, ...]]:
    """The distinct n-gram buckets of some texts at a time: row, bucket, and share of the row's n-grams."""
    for start in range(0, len(texts), rows):
        piece = texts.slice(start, rows)
        keys = []
        for bucket, inside, edges in grams(*flat(piece)):
            row = np.repeat(np.arange(len(piece)), np.diff(edges))
            keys.append(row[inside] << BUCKET_BITS | bucket[inside])
        keys, times = np.unique(np.concatenate(keys), return_counts=True)
        row, bucket = keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)
        yield row + start, bucket, times / np.bincount(row, times)[row]


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> SubwordClassifier:
    """Fit n-gram vectors and the softmax on labelled texts, both labels weighing the same in total.

    N-grams that toxic texts hold about as often as others keep a zero vector:
    with thousands of n-grams per text and few texts, the model would otherwise
    learn single texts by heart.  The first dimension starts from the log ratio
    of the two frequencies.  Without texts of both labels every score is one half.
    """
    effect = np.zeros(1 << BUCKET_BITS, np.float32)
    rate = float((toxic == 1).mean()) if len(toxic) else 0.0
    if not 0 < rate < 1:
        return SubwordClassifier(effect, 0.0)
    held, held_toxic = np.zeros(len(effect)), np.zeros(len(effect))
    for row, bucket, _ in _bags(texts):
        held += np.bincount(bucket, minlength=len(effect))
        held_toxic += np.bincount(bucket, toxic[row] == 1, len(effect))
    surprise = (held_toxic - held * rate) / np.sqrt(np.maximum(held, 1) * rate * (1 - rate))
    telling = (held >= LEAST_TEXTS) & (np.abs(surprise) >= LEAST_SURPRISE)
    bags = [(row[telling[bucket]], bucket[telling[bucket]], weight[telling[bucket]])
            for row, bucket, weight in _bags(texts)]
    row, bucket, weight = (np.concatenate(part) for part in zip(*bags))
    known, column = np.unique(bucket, return_inverse=True)
    share = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic != 1).sum())
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (DIMENSIONS, len(known)))
    vectors[0] = np.log((held_toxic[known] + rate) / rate) - np.log(
        (held[known] - held_toxic[known] + 1 - rate) / (1 - rate))
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    layer[0] = -1, 1
    truth = np.stack([toxic != 1, toxic == 1], 1).astype(float)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, layer, bias)]
    for step in range(1, EPOCHS + 1):
        mean = np.stack([np.bincount(row, weight * v[column], len(texts)) for v in vectors], 1)
        logits = mean @ layer * SCALE + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - truth) * share[:, None]
        back = error @ layer.T * SCALE
        slopes = [np.stack([np.bincount(column, weight * back[row, d], len(known)) for d in range(DIMENSIONS)]),
                  mean.T @ error * SCALE, error.sum(0)]
        for value, slope, (speed, size) in zip((vectors, layer, bias), slopes, state):
            speed += 0.1 * (slope - speed)
            size += 0.01 * (slope**2 - size)
            value -= STEP * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    effect[known] = (layer[:, 1] - layer[:, 0]) @ vectors * SCALE
    return SubwordClassifier(effect, float(bias[1] - bias[0]))


def toxicity_score(model: SubwordClassifier) -> Callable[[str], Column]:
    """A column function that scores whole texts from 0 to 1; a null text is scored like an empty one."""
    return text_function(lambda texts: pa.array(model.scores(texts), pa.float64()), "double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out third."""
    docs = table(spark, tables_dir, "documents")
    out = held_out(HELD_OUT_PARTS, HELD_OUT_PART)
    texts, labels = labelled_texts(docs, table(spark, tables_dir, "labels").where(~out), "toxic")
    score = toxicity_score(train(texts, labels))
    return docs.select(F.col("doc_id").cast("long"), out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
