"""Katz backoff: log-probabilities of texts under a word bigram model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlforge.llm.tokens import SEED, hash_tokens, mix, words_only
from etlforge.session import discard, free_shuffles, saved

# Hashes that stand for the end of a text, and for its start as a context.
END, START = np.uint64(1), np.uint64(2)
# Counts above this are trusted as they are.
RELIABLE = 5


def word_pairs(docs: DataFrame, part: int, parts: int) -> DataFrame:
    """How often each word follows each other in each text: id, pair, context, n.

    ``docs`` has ``id`` and ``text``; without ``id``, texts are counted
    together.  Words, contexts and pairs are 64-bit hashes, and ``word_of``
    gets a pair's word back, so that one number is enough to sort and join
    pairs by.  Every text ends with a word of its own, so an empty text has
    one pair.  Only contexts of one of ``parts`` equal ranges of hashes are
    returned.
    """
    apart = "id" in docs.columns

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.slice(at, 1000)
                hashes, bounds = hash_tokens(rows["text"], words_only())
                texts = np.arange(len(rows))
                word = np.insert(hashes, bounds[1:], END)
                context = np.roll(word, 1)
                context[bounds[:-1] + texts] = START
                context = mix(context)
                mine = np.flatnonzero((context >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32) == part)
                context = context[mine]
                pair = word[mine] ^ context
                text = np.repeat(texts, np.diff(bounds) + 1)[mine] if apart else np.zeros(len(mine), np.int64)
                # Equal pairs of a text share a number, so sorting by it brings them together.
                order = np.argsort(pair + text.astype(np.uint64) * np.uint64(SEED) if apart else pair)
                text, context, pair = text[order], context[order], pair[order]
                differs = (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])
                new = np.flatnonzero(np.r_[np.ones(min(len(pair), 1), bool), differs])
                found = {"pair": pa.array(pair[new].view(np.int64)), "context": pa.array(context[new].view(np.int64)),
                         "n": pa.array(np.diff(np.r_[new, len(pair)]).astype(np.int32))}
                yield pa.RecordBatch.from_pydict({"id": rows["id"].take(pa.array(text[new])), **found} if apart else found)

    own = f"id {docs.schema['id'].dataType.simpleString()}, " if apart else ""
    return docs.mapInArrow(pairs, own + "pair long, context long, n int")


def word_of(pair: str = "pair", context: str = "context") -> Column:
    """The hash of a pair's word."""
    return F.col(pair).bitwiseXOR(F.col(context))


def good_turing(classes: dict[int, int]) -> dict[int, float]:
    """Katz's discount for each count up to ``RELIABLE``, from how many n-grams have each count.

    A count r becomes r* = (r + 1) n[r+1] / n[r], scaled so that the discounts
    free the mass of the n-grams seen once and end at ``RELIABLE``.  Where the
    classes are too thin for that, half a count is taken from each n-gram.
    """
    n = [classes.get(r, 0) for r in range(RELIABLE + 2)]
    if all(n[1:]):
        kept = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        found = {r: ((r + 1) * n[r + 1] / (r * n[r]) - kept) / (1 - kept) for r in range(1, RELIABLE + 1)} if kept < 1 else {}
        if found and all(0 < d < 1 for d in found.values()):
            return found
    return {r: 1 - 0.5 / r for r in range(1, RELIABLE + 1)}


@dataclass
class KatzModel:
    """Tables of the model.

    ``words``: word, count, chance.  ``pairs``: pair, score (the log10 of its
    chance) and the word's own count, in one table for each range of contexts.
    ``contexts``: context, backoff.  ``unknown`` is the chance of all words never seen,
    which count as one.  For every context the chances of all words and of the
    unknown one sum to 1.
    """

    words: DataFrame
    pairs: list[DataFrame]
    contexts: DataFrame
    unknown: float
    tokens: int

    def score(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Per id: ``n_tokens``, ``n_known``, ``base_score`` (add-one word model) and ``score``, in log10.

        A pair that was seen has its own chance.  Any other backs off to the
        word alone, times the context's backoff weight, and a word never seen
        to the chance of unknown words.  Each range of contexts is looked up
        in a pass of its own over the texts, so that the pairs of all texts
        never lie on the disks together.  NULL texts are empty; rows that
        repeat an id add up.
        """
        texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        size = F.lit(float(self.tokens + self.words.count() + 1))
        n, base = F.col("n"), F.log10((F.coalesce("count", F.lit(0)) + 1) / size)
        sums = [F.sum("n").alias("n"), F.sum(F.when(F.col("count").isNotNull(), n).otherwise(0)).alias("known"),
                F.sum(n * base).alias("base"), F.sum(n * F.col("score")).alias("full")]
        found = []
        for part, pairs in enumerate(self.pairs):
            # Seen pairs add up by text at once; only the others keep their words.
            unseen = lambda name: F.when(F.col("score").isNull(), F.col(name)).alias(name)
            found.append(word_pairs(texts, part, len(self.pairs)).join(pairs, "pair", "left")
                         .groupBy("id", unseen("pair"), unseen("context")).agg(*sums).transform(saved, "pair-scores"))
            free_shuffles(docs.sparkSession)
        rows = reduce(DataFrame.union, found)
        chance = F.coalesce("backoff", F.lit(1.0)) * F.coalesce("alone", F.lit(self.unknown))
        backed_off = (rows.where("pair IS NOT NULL").select("id", "context", word_of().alias("word"), "n")
                      .join(self.words.withColumnRenamed("chance", "alone"), "word", "left").join(self.contexts, "context", "left")
                      .withColumn("score", F.log10(chance)).groupBy("id").agg(*sums))
        return (rows.where("pair IS NULL").select("id", "n", "known", "base", "full").union(backed_off).groupBy(F.col("id").alias(id_col))
                .agg(F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("full").alias("score")))


def _discounted(count: Column, discounts: dict[int, float]) -> Column:
    kept = F.element_at(F.create_map(*[F.lit(x) for pair in discounts.items() for x in pair]), count.cast("int"))
    return count * F.when(count <= RELIABLE, kept).otherwise(1.0)


def fit_katz(docs: DataFrame, text_col: str = "text", passes: int = 6) -> KatzModel:
    """Count words and word pairs of all texts and turn them into a backoff model.

    Pairs are discounted by Good-Turing; the mass this frees in a context goes
    to the words not seen there, in proportion to their own chances.  Single
    words keep all but the Good-Turing mass of unseen words, which is the
    share of words seen once.  Without texts all words are unknown.

    The texts are read ``passes`` times, each time for another range of
    contexts: more passes need less disk for shuffles at a time.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = []
    for part in range(passes):
        counts.append(word_pairs(texts, part, passes).groupBy("pair", "context").agg(F.sum("n").alias("n")).transform(saved, "pair-counts"))
        free_shuffles(docs.sparkSession)
    pairs = reduce(DataFrame.union, counts)
    words = pairs.groupBy(word_of().alias("word")).agg(F.sum("n").alias("count")).transform(saved, "word-counts")
    tokens, once = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") == 1, 1))).first()
    unknown = min(max(once, 1) / max(tokens, 1), 0.5) if tokens else 1.0
    alone = F.col("count") / F.lit(float(max(tokens, 1))) * (1 - unknown)
    words = words.withColumn("chance", alone)
    classes = {r["n"]: r["pairs"] for r in pairs.where(F.col("n") <= RELIABLE + 1).groupBy("n").agg(F.count("*").alias("pairs")).collect()}
    kept = _discounted(F.col("n"), good_turing(classes))
    chances, contexts = [], []
    for part in counts:
        # With the words' own counts, which say how likely each is alone
        seen = (part.withColumn("word", word_of()).join(words.select("word", "count"), "word").select("pair", "context", "n", "count")
                .transform(saved, "counted-pairs"))
        discard(part)
        sums = seen.groupBy("context").agg(F.sum("n").alias("total"), F.sum(kept).alias("all_kept"), F.sum(alone).alias("covered"))
        # A context whose pairs are all trusted frees nothing; it keeps half a count back.
        total = F.when(F.col("all_kept") < F.col("total"), F.col("total")).otherwise(F.col("all_kept") + 0.5)
        contexts.append(sums.select("context", total.alias("total"), ((1 - F.col("all_kept") / total) / (1 - F.col("covered"))).alias("backoff"))
                        .transform(saved, "contexts"))
        chances.append(seen.join(contexts[-1], "context").select("pair", "count", F.log10(kept / F.col("total")).alias("score"))
                       .transform(saved, "pair-chances"))
        discard(seen)
    return KatzModel(words, chances, reduce(DataFrame.union, contexts).select("context", "backoff"), unknown, tokens)
