"""Near-duplicate texts: a forest of MinHash prefix trees links most, a join on rare shingles the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlforge.llm.components import connected_components
from etlforge.llm.tokens import following, hash_tokens, mix, words_only
from etlforge.session import discard, free_shuffles, saved

# Prefix lengths at which a tree is looked at, from wide regions to narrow ones.
DEPTHS = (3, 5, 8)
TREES = 16
# Regions of at most this many texts compare all their members; the second
# figure holds inside crowded regions, whose texts also meet a central one.
CROWDED, CROWDED_INSIDE = 20, 8
# Bits of the fixed-size filter that says whose texts are read again.
FILTER_BITS = 23
# How many counts of shingles are sent together.
BLOCK = 1 << 17
SIGNED = "set_id binary, n_shingles long, signature binary, rare array<long>"


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``width`` words, as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, bounds = hash_tokens(column, words_only())
    runs = following(hashes, width) if len(hashes) >= width else hashes[:0]
    for at, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - at >= width:
            yield np.unique(runs[at:end - width + 1])
        elif end > at:
            yield mix(following(hashes[at:end], end - at) + np.uint64(end - at))
        else:
            yield hashes[:0]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row each."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, TREES * DEPTHS[-1], np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, len(factors), np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    signed = np.empty((len(sets), len(factors)), np.uint32)
    for i, (factor, shift) in enumerate(zip(factors, shifts)):
        signed[:, i] = np.minimum.reduceat(values * factor + shift, starts)
    return signed


def shingle_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How common shingles are in all texts: four times the binary logarithm of their count, 0 up to 4 texts.

    The array has a cell for each value of a hash's first ``FILTER_BITS`` bits,
    so its size does not grow with the table.  The shingles of a cell are
    counted together, and common ones stand out from the mean.  Each task
    counts its own texts and sends blocks of counts, not shingles.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FILTER_BITS, np.uint32)
        for batch in batches:
            for at in range(0, len(batch), 500):
                sets = list(shingle_sets(batch["text"].slice(at, 500), width))
                np.add.at(counts, np.concatenate(sets) >> np.uint64(64 - FILTER_BITS), np.uint32(1))
        for number, block in enumerate(counts.reshape(-1, BLOCK)):
            while block.any():  # a second time for counts beyond 16 bits
                part = np.minimum(block, 0xFFFF).astype("<u2")
                block -= part
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([part.tobytes()])], names=["block", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for number, part in zip(batch["block"].to_pylist(), batch["counts"]):
                sums.setdefault(number, np.zeros(BLOCK, np.int64))
                sums[number] += np.frombuffer(part.as_buffer(), "<u2")
        levels = [np.where(n > 4, np.minimum(4 * np.log2(np.maximum(n, 1)), 127), 0).astype(np.int8).tobytes() for n in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], names=["block", "levels"])

    found = (docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block")
             .mapInArrow(total, "block int, levels binary").toArrow())
    levels = np.zeros(1 << FILTER_BITS, np.int8).reshape(-1, BLOCK)
    for number, part in zip(found["block"].to_pylist(), found["levels"].to_pylist()):
        levels[number] = np.frombuffer(part, np.int8)
    free_shuffles(docs.sparkSession)
    return levels.reshape(-1)


def _rarest(values: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The shingles, rarest first, of which a set must share one with any larger set that is alike."""
    seen = levels[values >> np.uint64(64 - FILTER_BITS)]
    return values[np.argsort(seen, kind="stable")[:len(values) + 1 + -percent * len(values) // 100]].view(np.int64)


def sign_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (id, text): the identity, size, MinHash signature and rarest shingles of its set."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                rows = batch.slice(at, 100)
                sets = list(shingle_sets(rows[1], width))
                full = [s for s in sets if len(s)]
                signed = iter(_signatures(full)) if full else iter(())
                names = [np.array([s.sum(), mix(s).sum()]).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    rows[0], pa.array(names, pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
                    pa.array([_rarest(s, shared.value, percent) for s in sets], pa.list_(pa.int64()))],
                    names=["id", "set_id", "n_shingles", "signature", "rare"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, {SIGNED}")


def _regions(signed: DataFrame, depth: int) -> DataFrame:
    """One row per text and tree: ``region`` is the same for texts whose first ``depth`` values agree."""
    size = 4 * DEPTHS[-1]
    trees = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.xxhash64(
        tree, F.substring("signature", tree * size + 1, F.lit(4 * depth))))
    return signed.select("id", F.explode(trees).alias("region"))


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of texts that stand close together in some tree.

    Texts with a common prefix are neighbours in the sorted order of a tree.
    A region of up to ``CROWDED`` texts compares all its members.  A crowded
    one is looked at again with a longer prefix, and all its members are also
    compared with its most central text: the one that shares the longest
    prefixes with the most others, as the original of many edited copies does.
    The most central of an eighth of them, drawn anew in every region, is a
    second such text; it catches copies of copies.
    """
    found, steps = [], []
    here = signed
    for depth in DEPTHS:
        most = CROWDED if depth == DEPTHS[0] else CROWDED_INSIDE
        regions = _regions(here, depth)
        sizes = regions.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")
        inside = regions.join(sizes, "region").transform(saved, "text-step")
        steps.append(inside)
        small = (inside.where(F.col("n") <= most).groupBy("region").agg(F.sort_array(F.collect_set("id")).alias("ids"))
                 .select("ids").distinct())
        found.append(small.select("ids", F.posexplode("ids").alias("at", "a"))
                     .select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b")))
        crowded = inside.where(F.col("n") > most)
        if crowded.isEmpty():
            break
        members = crowded.select("id").distinct()
        here = here.join(members, "id").transform(saved, "text-step")
        steps.append(here)
        deepest = _regions(here, DEPTHS[-1])
        shared = deepest.groupBy("region").agg(F.count("*").alias("n"))
        central = deepest.join(shared, "region").groupBy("id").agg(F.sum("n").alias("weight"))
        weighed = crowded.select("id", "region").join(central, "id")
        standing = F.struct("weight", "id")
        drawn = F.pmod(F.xxhash64("id", "region"), F.lit(8)) == 0
        heads = weighed.groupBy("region").agg(F.array_distinct(F.array_compact(F.array(
            F.max(standing)["id"], F.max(F.when(drawn, standing))["id"]))).alias("heads"))
        found.append(weighed.join(heads, "region").select("id", F.explode("heads").alias("head")).where("id <> head")
                     .select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    pairs = pairs.distinct().transform(saved, "text-step")
    discard(*steps)
    return pairs


def missed_pairs(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs (``a`` < ``b``) from different groups that can still be alike.

    Put the shingles of all texts in one order, rarest first.  The first one
    that two alike sets share stands so early in both that enough others can
    follow; so a join on the first shingles of each set finds every such pair,
    whatever the order is.  Rare ones first keep passages that many texts share
    out of it.  Shingles seen in one group only are left out, and where a group
    holds most texts of a shingle, its texts are not paired with each other.
    """
    grouped = (sets.join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
               .select("id", F.coalesce("component", "id").alias("component"), F.col("n_shingles").alias("size"), "rare")
               .transform(saved, "text-step"))
    spread = grouped.select("id", "component", "size", F.posexplode("rare").alias("at", "shingle"))
    shared = (spread.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
              .select("shingle").transform(saved, "text-step"))
    free_shuffles(sets.sparkSession)
    rows = spread.join(shared, "shingle").transform(saved, "text-step")
    counts = rows.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = (counts.groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1"))
    marked = rows.join(largest, "shingle").withColumn("inside", F.col("component") == F.col("largest")).transform(saved, "text-step")
    discard(grouped, shared, rows)
    # Of two sets, the smaller one shares a shingle even earlier.
    small = marked.where((F.col("size") - F.col("at")) * (100 + percent) >= 2 * percent * F.col("size")).alias("x")
    large = marked.alias("y")
    overlap = F.least(F.expr("x.size - x.at"), F.expr("y.size - y.at"))
    alike = (F.expr("x.shingle = y.shingle AND x.component <> y.component AND x.size <= y.size")
             & (100 * F.col("x.size") >= percent * F.col("y.size"))
             & (overlap * (100 + percent) >= percent * (F.col("x.size") + F.col("y.size"))))
    ends = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]
    missed = (small.where("NOT inside").join(large, alike).select(ends)
              .union(small.where("inside").join(large.where("NOT inside"), alike).select(ends)).distinct().transform(saved, "text-step"))
    discard(marked)
    return missed


def _likeness(a: str, b: str) -> F.Column:
    """Share of equal MinHash values of two signatures."""
    @F.arrow_udf("double")
    def agree(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(side.to_pylist()), np.uint32).reshape(len(side), -1) for side in (left, right))
        return pa.array((x == y).mean(axis=1) if len(x) else [], pa.float64())

    return agree(a, b)


def _likely(pairs: DataFrame, signed: DataFrame, percent: int, deviations: int) -> DataFrame:
    """Those pairs, with their ``likeness``, that are at most so many standard deviations below the similarity."""
    wanted = percent / 100
    return (pairs.join(signed.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
            .join(signed.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b")
            .select("a", "b", _likeness("left", "right").alias("likeness"))
            .where(F.col("likeness") >= wanted - deviations * (wanted * (1 - wanted) / (TREES * DEPTHS[-1])) ** 0.5))


def _confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int, repeats: bool) -> DataFrame:
    """Those pairs whose full shingle sets reach the similarity; ``repeats`` says whether rows of ``docs`` share ids.

    Texts are read again for the sets of paired texts only.  A bit map of
    fixed size picks them; a text it lets through by chance joins no pair.
    """
    cells = (pairs.select(F.explode(F.array("a", "b")).alias("id"))
             .select(F.shiftrightunsigned(F.xxhash64("id"), 64 - FILTER_BITS).cast("int").alias("cell"))
             .distinct().toArrow()["cell"].to_numpy())
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[cells] = True
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = packed.value
        for batch in batches:
            cell = batch["cell"].to_numpy()
            rows = batch.filter(pa.array((bits[cell >> 3] >> (7 - (cell & 7))) & 1 == 1))
            for at in range(0, len(rows), 500):
                part = rows.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([s.tobytes() for s in shingle_sets(part["text"], width)], pa.binary())],
                    names=["id", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    found = docs.select("id", "text", F.shiftrightunsigned(F.xxhash64("id"), 64 - FILTER_BITS).cast("int").alias("cell")
                        ).mapInArrow(sets, f"id {kind}, shingles binary")

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        verdicts = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            verdicts.append(100 * common >= percent * (len(both) - common))
        return pa.array(verdicts, pa.bool_())

    found = (found.distinct() if repeats else found).transform(saved, "text-step")
    links = (pairs.join(found.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
             .join(found.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
             .where(similar("left", "right")).select("a", "b").transform(saved, "text-step"))
    discard(found)
    return links


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles are alike.

    Two texts are linked when the sets' intersection is at least ``percent``
    percent of their union; words are split at ASCII white space and A-Z count
    as a-z.  Returns a row per document: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (it is
    that smallest id).

    Texts with equal sets are one node from the start, however many there are.
    Most others meet through the forest (see ``candidate_pairs``), and every
    link is confirmed on whole sets: first the most similar pair of each text,
    then all pairs that would still join two groups.  Last, a join finds every
    link between two groups that the forest missed (see ``missed_pairs``), so
    the groups are those of a comparison of all pairs.  A NULL or empty text is
    linked with nothing.  Rows that repeat an id share its group, and a row
    without an id stays alone and is kept.  An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = sign_texts(docs, width, percent).transform(saved, "text-step")
    members = signed.select("id", "set_id", "n_shingles").transform(saved, "text-step")
    usable = signed.where("id IS NOT NULL AND set_id IS NOT NULL")
    first = usable.groupBy("set_id").agg(F.min(F.struct("id", "signature", "n_shingles", "rare")).alias("first"))
    distinct = first.select("set_id", "first.*").transform(saved, "text-step")
    discard(signed)
    repeats = not members.where("id IS NOT NULL").groupBy("id").count().where("count > 1").isEmpty()
    sets = distinct.select("set_id", F.col("id").alias("node")).transform(saved, "text-step")
    close = candidate_pairs(distinct.select("id", "signature"))
    # Five standard deviations below the wanted similarity
    pairs = _likely(close, distinct, percent, 5).transform(saved, "text-step")
    discard(close)
    ends = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "likeness"))
    closest = (ends.groupBy("a").agg(F.max(F.struct("likeness", (-F.col("b")).alias("b")))["b"].alias("b"))
               .select(F.least("a", -F.col("b")).alias("a"), F.greatest("a", -F.col("b")).alias("b")).distinct())
    links = _confirm(closest, docs, width, percent, repeats)
    groups = connected_components(links)
    # The likeliest pair between two groups comes first; where it links them, the others need no comparison.
    tried = closest
    for likeliest in (True, False):
        group_of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
        apart = (pairs.join(tried, ["a", "b"], "left_anti").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
                 .select("a", "b", "likeness", F.coalesce("group_a", "a").alias("left"), F.coalesce("group_b", "b").alias("right"))
                 .where("left <> right"))
        if likeliest:
            apart = (apart.groupBy(F.least("left", "right"), F.greatest("left", "right"))
                     .agg(F.max(F.struct("likeness", "a", "b")).alias("pair")).select("pair.*"))
        apart = apart.select("a", "b").transform(saved, "text-step")
        if apart.isEmpty():
            break
        tried = tried.union(apart)
        links = links.union(_confirm(apart, docs, width, percent, repeats))
        groups = connected_components(links)
    sharing = missed_pairs(distinct, groups, percent)
    # Pairs that only share a rare shingle go before whole sets are sent; that a link
    # stays this far below its similarity is less likely than two equal 64-bit hashes.
    missed = _likely(sharing, distinct, percent, 9).transform(saved, "text-step")
    discard(distinct, pairs, sharing)
    if not missed.isEmpty():
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(known.union(_confirm(missed, docs, width, percent, repeats)))
    found = (members.where("id IS NOT NULL").select("id", "set_id").join(sets, "set_id")
             .join(groups, "node", "left").groupBy("id").agg(F.min(F.coalesce("component", "node")).alias("component_id")))
    return (members.select("id", "n_shingles").join(found, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
