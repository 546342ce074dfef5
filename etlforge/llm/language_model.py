"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 256
UNKNOWN = "und"


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts as rows of ``WINDOW`` bytes, zeros at the end, and the text of each row."""
    counts = np.array([max(1, -(-len(text) // WINDOW)) for text in texts])
    data = b"".join(text.lower().ljust(count * WINDOW, b"\0") for text, count in zip(texts, counts.tolist()))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


@dataclass
class LanguageModel:
    """Filters as one table of weights per byte and position, then a softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]  # per width: position, byte, filter
    output: np.ndarray  # filter, language
    bias: np.ndarray

    def respond(self, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Each filter's response at each position: position, row, filter.

        Positions come first because numpy pools over the first axis fastest.
        """
        places = np.ascontiguousarray(rows.T).astype(np.intp)
        span = len(places) - len(table) + 1
        total = table[0].take(places[:span], axis=0, mode="clip")
        for step in range(1, len(table)):
            total += table[step].take(places[step:step + span], axis=0, mode="clip")
        return total

    def log_chances(self, rows: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([np.maximum(self.respond(rows, t).max(axis=0), 0) for t in self.tables], axis=1)
        return log_softmax(pooled @ self.output + self.bias)

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The best language's number and its chance, from the mean over a text's windows."""
        rows, text = windows(texts)
        logs = np.concatenate([self.log_chances(rows[at:at + 64]) for at in range(0, len(rows), 64)])
        first = np.searchsorted(text, np.arange(len(texts)))
        mean = log_softmax(np.add.reduceat(logs, first) / np.diff([*first, len(text)])[:, None])
        return mean.argmax(axis=1), np.exp(mean.max(axis=1))

    def detect(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score``; NULL and texts without a letter are ``und`` with score 0."""
        @F.arrow_udf("lang string, score double")
        def detect(column: pa.Array) -> pa.Array:
            names, scores = [], []
            for at in range(0, len(column), 200):
                texts = column.slice(at, 200).fill_null("").cast(pa.binary()).to_pylist()
                best, chance = self.predict(texts)
                names += [self.languages[i] for i in best]
                scores += chance.tolist()
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(letters, detect(text)).otherwise(nothing) if self.languages else nothing


def log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def train(texts: list[bytes], labels: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 1) -> LanguageModel:
    """Fit the network to labelled windows with Adam, in small batches.

    Max pooling passes a gradient to one position of each filter only, so a
    step touches few table entries.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                          rng.normal(0, 0.3, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                          np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return model
    rows, text = windows(texts)
    wanted = np.array([languages.index(label) for label in labels])[text]
    weights = [*model.tables, model.output, model.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 64):
            step += 1
            part, goal = rows[order[at:at + 64]], wanted[order[at:at + 64]]
            responses = [model.respond(part, table) for table in model.tables]
            peaks = [r.argmax(axis=0) for r in responses]
            pooled = np.maximum(np.concatenate([r.max(axis=0) for r in responses], axis=1), 0)
            error = np.exp(log_softmax(pooled @ model.output + model.bias))
            error[np.arange(len(goal)), goal] -= 1
            error /= len(goal)
            back = (error @ model.output.T) * (pooled > 0)
            slopes = []
            for i, (table, peak) in enumerate(zip(model.tables, peaks)):
                slope, flow = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                for shift in range(len(table)):
                    np.add.at(slope[shift], (part[np.arange(len(part))[:, None], peak + shift], np.arange(FILTERS)), flow)
                slopes.append(slope)
            slopes += [pooled.T @ error, error.sum(axis=0)]
            for weight, slope, (mean, square) in zip(weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 400, windows_each: int = 4) -> LanguageModel:
    """Learn from documents whose language is given.

    At most ``per_language`` documents of each language, drawn by a hash of
    their id, are learned from, and of each ``windows_each`` windows that a
    hash spreads over the whole text.
    Rows without an id, text or language are left out.  With one language only
    every text gets it; without any, every text is ``und``.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    usable = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    # A first cut by hash leaves about twice the rows wanted, however many a language has.
    # Only languages with many documents need it, so a bounded list of counts is sent around.
    counts = usable.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(1000)
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    few = usable.select("id", "lang").join(F.broadcast(counts), "lang", "left").where(
        F.coalesce(share < (2 * per_language + 100) / F.col("n"), F.lit(True)))
    chosen = few.select("id", "lang").withColumn("place", place).where(F.col("place") <= per_language)
    room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    parts = F.array(*[F.substr("text", (F.pmod(F.xxhash64("id", F.lit(n)), room) + 1).cast("int"), F.lit(WINDOW)) for n in range(windows_each)])
    rows = (usable.join(F.broadcast(chosen.select("id")), "id", "left_semi")
            .select("id", "lang", F.explode(F.array_distinct(parts)).alias("text")).orderBy("id", "lang", "text").toArrow())
    return train([t.encode()[:WINDOW] for t in rows["text"].to_pylist()], rows["lang"].to_pylist())
