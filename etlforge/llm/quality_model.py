"""Text quality by logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlforge.llm.tokens import following, hash_tokens, mix, words_and_symbols

FEATURE_BITS = 18
# Stands for "the same word again", whatever the word is.
REPEATED = np.uint64(0x5DEECE66D)


def ngram_features(column: pa.Array, longest: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of 1 to ``longest`` words, and the text each belongs to.

    Punctuation runs are words of their own.  A word that repeats the one
    before it counts as one shared word, so that stuttering texts look alike.
    """
    hashes, bounds = hash_tokens(column, words_and_symbols())
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    again = np.zeros(len(hashes), bool)
    np.equal(hashes[1:], hashes[:-1], out=again[1:])
    hashes = np.where(again, REPEATED, hashes)
    found, owner = [hashes], [text]
    for width in range(2, longest + 1):
        runs, last = following(hashes, width), text[width - 1:]
        inside = text[:len(runs)] == last
        found.append(mix(runs[inside] + np.uint64(width)))
        owner.append(last[inside])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), np.concatenate(owner)


@dataclass
class QualityModel:
    """Weights by hashed n-gram, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of label 1: a text's mean weight over its n-grams, plus the bias."""
        features, text = ngram_features(column)
        total = np.bincount(text, self.weights[features], len(column))
        count = np.maximum(np.bincount(text, minlength=len(column)), 1)
        return 1 / (1 + np.exp(-np.clip(self.bias + total / count, -30, 30)))

    def score(self, text: Column) -> Column:
        """A column of scores from 0 to 1; NULL and empty texts get the bias alone."""
        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([pa.array(self.scores(texts.slice(at, 1000)), pa.float64())
                                     for at in range(0, len(texts), 1000)] or [pa.array([], pa.float64())])

        return score(text)


def follow_the_leader(examples: Iterable[tuple[np.ndarray, np.ndarray, int]], alpha: float, beta: float,
                      l1: float, l2: float) -> QualityModel:
    """One pass per example of follow-the-regularised-leader updates.

    Each example holds feature numbers (0 is the bias), their values and its
    label.  Weights follow from the sums of adjusted and squared gradients
    alone; those the L1 penalty outweighs are exactly 0.
    """
    size = (1 << FEATURE_BITS) + 1
    shifted, squared = np.zeros(size), np.zeros(size)

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for which, values, label in examples:
        z, n = shifted[which], squared[which]
        weights = solve(z, n)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        grown = n + gradient * gradient
        shifted[which] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / alpha * weights
        squared[which] = grown
    weights = solve(shifted, squared)
    return QualityModel(weights[1:].astype(np.float32), float(weights[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = 6000, passes: int = 3, alpha: float = 50.0,
                beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> QualityModel:
    """Learn from documents that ``labels`` marks 1 (good) or 0 (bad) by ``id_col``.

    At most ``max_rows`` labels are learned from, drawn by a hash of their id;
    rows with a NULL id or label are left out.  That bound also holds for what
    is broadcast to the documents and for the hashed n-grams gathered on
    Spark's driver, where the updates run one example after another.  Without
    labelled documents every text scores 0.5.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("key"), F.col(label_col).cast("int").alias("label"),
                      F.xxhash64(id_col).alias("place"))
              .orderBy("place", "key", "label").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chosen = texts.join(F.broadcast(chosen), "key").select("place", "label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, text = ngram_features(batch["text"])
            order = np.argsort(text, kind="stable")
            parts = np.split(which[order], np.searchsorted(text[order], np.arange(1, len(batch))))
            packed = [np.unique(part, return_counts=True) for part in parts][:len(batch)]
            yield pa.RecordBatch.from_arrays([
                batch["place"], batch["label"],
                pa.array([p[0].astype("<i4").tobytes() for p in packed], pa.binary()),
                pa.array([p[1].astype("<i4").tobytes() for p in packed], pa.binary())],
                names=["place", "label", "features", "counts"])

    rows = (chosen.mapInArrow(features, "place long, label int, features binary, counts binary")
            .toPandas().sort_values(["place", "label", "features"]).head(max_rows))
    examples = []
    for which, counts, label in zip(rows["features"], rows["counts"], rows["label"]):
        counts = np.frombuffer(counts, "<i4")
        examples.append((np.concatenate([[0], np.frombuffer(which, "<i4") + 1]),
                         np.concatenate([[1.0], counts / max(counts.sum(), 1)]), int(label)))
    return follow_the_leader((example for _ in range(passes) for example in examples), alpha, beta, l1, l2)
