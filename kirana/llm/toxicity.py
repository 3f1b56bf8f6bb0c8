"""Toxicity scores from a subword-bag classifier.

A word is the mean of the vectors of its character n-grams, a text the mean of
its words, and a linear softmax turns that into a probability. Vectors and
softmax are trained together, so a misspelt word that was never seen shares
most of its vector with the right spelling. Only the text is read for a score.

Because all of this is linear up to the softmax, a trained model comes down to
one number for each n-gram bucket, which is all that scoring ships to the
tasks: a fixed 256 KB.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.llm.texts import map_texts

BUCKETS = 1 << 16
GRAM_SIZES = (3, 4, 5)
DIMENSIONS = 4
#: Neutral words averaged into every text, so that a few odd words don't decide over a very short one.
NEUTRAL_WORDS = 20
#: Words whose n-grams a task remembers before it starts anew.
CACHED_WORDS = 200_000
#: The labelled texts that training takes at most, of each class.
SAMPLE_TOXIC, SAMPLE_CLEAN = 2_000, 4_000


def word_buckets(word: bytes) -> np.ndarray:
    """Buckets of the character n-grams of a word, with marks at its ends."""
    marked = b"<" + word + b">"
    grams = [crc32(marked[i:i + n]) for n in GRAM_SIZES for i in range(len(marked) - n + 1)]
    return np.array(grams or [crc32(marked)], np.int64) & (BUCKETS - 1)


class _Cache(dict):
    """Remembers a function of a word; forgets all when full, so memory stays bounded."""

    def __init__(self, function: Callable[[bytes], object]) -> None:
        self.function = function

    def __missing__(self, word: bytes) -> object:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = self.function(word)
        return value


def bag() -> Callable[[bytes], tuple]:
    """A function from a text to its buckets and their weights in the mean of its words."""
    cache = _Cache(word_buckets)

    def measure(text: bytes) -> tuple:
        words = text.lower().split()
        if not words:
            return b"", b""
        grams = [cache[word] for word in words]
        sizes = np.fromiter(map(len, grams), np.int64, len(grams))
        weights = np.bincount(np.concatenate(grams), np.repeat(1 / sizes, sizes), BUCKETS)
        weights /= len(words) + NEUTRAL_WORDS
        used = np.flatnonzero(weights)
        return used.astype(np.uint16).tobytes(), weights[used].astype(np.float32).tobytes()

    return measure


def train(rows: pd.DataFrame, class_weights: dict[int, float], steps: int = 750, rate: float = 0.1,
          batch: int = 64, decay: float = 1e-6, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax by Adam; return the score of each bucket and the bias.

    ``rows`` has toxic, buckets and weights. The class weights undo the
    sampling, so that scores are probabilities among all labelled texts.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    weights = rows["toxic"].map(class_weights).to_numpy(np.float64)
    prior = np.average(rows["toxic"], weights=weights) if len(rows) else 0.5
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    bias = np.log(np.array([1 - prior, prior], np.float32))
    params = [vectors, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    buckets = [np.frombuffer(x, np.uint16) for x in rows["buckets"]]
    shares = [np.frombuffer(x, np.float32) for x in rows["weights"]]
    labels = rows["toxic"].to_numpy(np.int64)
    weights = weights / max(weights.mean(), 1e-9) if len(rows) else weights
    done = 0
    while done < steps and len(labels):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            index = np.concatenate([buckets[i] for i in chosen])
            share = np.concatenate([shares[i] for i in chosen])
            text = np.repeat(np.arange(len(chosen)), [len(buckets[i]) for i in chosen])
            if not len(index):
                done += 1
                continue
            filled = np.unique(text, return_index=True)
            hidden = np.zeros((len(chosen), DIMENSIONS), np.float32)
            hidden[filled[0]] = np.add.reduceat(share[:, None] * vectors[index], filled[1])
            logits = hidden @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error *= weights[chosen, None] / len(chosen)
            back = error @ softmax.T
            pushed = share[:, None] * back[text]
            slope = np.stack([np.bincount(index, pushed[:, d], BUCKETS) for d in range(DIMENSIONS)], 1)
            slopes = [slope.astype(np.float32) + decay * vectors, hidden.T @ error, error.sum(0)]
            pace = rate * max(0.0, 1 - done / steps)
            done += 1
            for p, slope, (mean, square) in zip(params, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                p -= pace * (mean / (1 - 0.9 ** done)) / (np.sqrt(square / (1 - 0.999 ** done)) + 1e-8)
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def labelled_bags(docs: DataFrame, labels: DataFrame, n_toxic: int, n_clean: int) -> tuple[pd.DataFrame, dict[int, float]]:
    """Bags of at most so many labelled texts of each class, chosen by a hash of doc_id, and class weights."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    sample = None
    for toxic, most in ((1, n_toxic), (0, n_clean)):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        sample = part if sample is None else sample.unionByName(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi")
    bags = map_texts(texts, bag, "buckets binary, weights binary").join(F.broadcast(sample), "doc_id")
    rows = bags.select("doc_id", "toxic", "buckets", "weights").toPandas().sort_values("doc_id", ignore_index=True)
    return rows, {0: max(1.0, counts.get(0, 0) / n_clean), 1: max(1.0, counts.get(1, 0) / n_toxic)}


def scorer(bucket_scores: np.ndarray, bias: float) -> Callable[[bytes], tuple]:
    """A function from a whole text to its probability of being toxic."""
    cache = _Cache(lambda word: float(bucket_scores[word_buckets(word)].mean()))

    def score(text: bytes) -> tuple:
        words = text.lower().split()
        logit = bias + sum(map(cache.__getitem__, words)) / (len(words) + NEUTRAL_WORDS)
        return (float(1 / (1 + np.exp(-np.clip(logit, -50, 50)))),)

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                    n_toxic: int = SAMPLE_TOXIC, n_clean: int = SAMPLE_CLEAN) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id and score, 0 to 1.

    Learns from ``labels`` (doc_id, toxic) where ``learn_from`` holds, at most
    ``n_toxic`` and ``n_clean`` texts of the two classes. Rows with a null
    label are not learnt from. A null or empty text gets the share of toxic
    texts that the model starts from. Repeated documents get equal scores.
    """
    known = labels if learn_from is None else labels.where(learn_from)
    rows, class_weights = labelled_bags(docs, known, n_toxic, n_clean)
    bucket_scores, bias = train(rows, class_weights)
    return map_texts(docs, lambda: scorer(bucket_scores, bias), "score double")
