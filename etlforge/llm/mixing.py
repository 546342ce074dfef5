"""Mix sources to target weights by temperature, repeating small sources."""

from __future__ import annotations

import math
from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# Blocks per source: the steps in which a part of a pass can be taken.
BLOCKS = 256
# Up to so many rows (about 16 bytes each) the plan is sent to every executor.
SENT_ROWS = 1_000_000


def tempered(shares: list[float], exponent: float) -> list[float]:
    """Shares raised to ``exponent`` and scaled to sum to 1."""
    raised = [share ** exponent for share in shares]
    return [x / sum(raised) for x in raised]


def passes(shares: list[float], exponent: float) -> list[float]:
    """How often each source is read when the least repeated one is read once."""
    ratios = [weight / share for weight, share in zip(tempered(shares, exponent), shares)]
    return [ratio / min(ratios) for ratio in ratios]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log2(w) for w in weights if w > 0)


def choose_exponent(shares: list[float], target_entropy: float | None, max_repeats: float | None) -> float:
    """The exponent from 0 (equal weights) to 1 (as found), by bisection.

    It is the largest that reaches ``target_entropy`` bits, or the smallest
    that reads no source more than ``max_repeats`` times; given both, the
    repetition limit goes first.  A target that equal weights cannot reach
    gives 0.
    """
    def bisect(holds: Callable[[float], bool]) -> tuple[float, float]:
        """Ends of the interval in which ``holds`` turns from true to false."""
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if holds(middle) else (low, middle)
        return low, high

    exponent = 0.0
    if target_entropy is not None:
        reached = lambda a: entropy(tempered(shares, a)) >= target_entropy
        exponent = 1.0 if reached(1.0) else bisect(reached)[0]
    if max_repeats is not None and max(passes(shares, exponent)) > max_repeats:
        exponent = bisect(lambda a: max(passes(shares, a)) > max_repeats)[1]
    return exponent


def permuted(blocks: list[tuple[int, int]], seed: str) -> list[tuple[int, int]]:
    blocks = sorted(blocks)
    Random(seed).shuffle(blocks)
    return blocks


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                tokens: Column | None = None, target_entropy: float | None = None,
                max_repeats: float | None = 2.0, seed: int = 0) -> DataFrame:
    """Repeat documents so that each source's tokens meet its tempered weight.

    A source's weight is its share of all tokens (``tokens``; by default the
    text's words) raised to one exponent and normalised.  The token budget is
    the least that reads every source at least once, so no document is lost;
    the others are read again, whole or in part.

    Each source's documents lie in ``BLOCKS`` blocks by a hash of their id.
    Every pass over a source is its own permutation of the blocks, and the
    last, partial pass ends at the block that meets the budget, so a source's
    weight is met to within a block.

    Returns the struct ``row`` (the document as it was), ``epoch`` (from 0)
    and ``place``: reading by epoch and place gives the mixed order.  Places
    spread each source over the whole epoch, however few blocks it has.  NULL is
    a source like any other.  A NULL or empty text counts as one token.
    Repeated rows are repeated rows of the result.  An empty table gives none.
    Blocks also spread a source that holds most rows over many tasks.
    """
    tokens = F.size(F.split(F.coalesce(text_col, F.lit("")), " ")) if tokens is None else tokens
    block = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(BLOCKS)).cast("int")
    sums = (docs.select(F.col(source_col).alias("source"), block.alias("block"), tokens.alias("tokens"))
            .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).toArrow().to_pylist())
    sources: dict = {}
    for row in sums:
        sources.setdefault(row["source"], []).append((row["block"], row["tokens"]))
    totals = {name: sum(size for _, size in blocks) for name, blocks in sources.items()}
    names = [name for name, total in totals.items() if total]
    shares = [totals[name] / sum(totals.values()) for name in names]
    repeats = dict(zip(names, passes(shares, choose_exponent(shares, target_entropy, max_repeats)))) if names else {}

    plan = []
    for name, blocks in sources.items():
        left, epoch = repeats.get(name, 1.0) * totals[name], 0
        while epoch == 0 or left > 0:
            taken = []
            for part, size in permuted(blocks, f"{seed} {name} {epoch}"):
                if epoch and left < size / 2:
                    left = 0
                    break
                taken.append(part)
                left -= size
            shift = Random(f"{seed} {epoch} {name}").random()
            plan += [(name, part, epoch, int((at + shift) * BLOCKS / len(taken))) for at, part in enumerate(taken)]
            epoch += 1
    schema = pa.schema([("source", to_arrow_type(docs.select(source_col).schema[0].dataType)),
                        ("block", pa.int32()), ("epoch", pa.int32()), ("place", pa.int32())])
    table = docs.sparkSession.createDataFrame(
        pa.table([pa.array(column, kind) for column, kind in zip(zip(*plan) if plan else [[]] * 4, schema.types)], schema=schema))
    table = F.broadcast(table) if len(plan) <= SENT_ROWS else table
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
                       F.col(source_col).alias("from"), block.alias("part"))
    return (rows.join(table, F.col("from").eqNullSafe(F.col("source")) & (F.col("part") == F.col("block")))
            .select("row", "epoch", "place"))
