"""Lexical search: the best-matching documents of every query text, scored once per distinct bag of words."""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlforge.llm.tokens import hash_tokens
from etlforge.session import saved

# Queries are answered in blocks of at most so many, with at most so many terms
# (or one query), so that what every task holds does not grow with their number.
BLOCK_QUERIES, BLOCK_TERMS = 1000, 60_000
# Cells of the table of documents and queries that is filled at a time.
CELLS = 40_000


def terms_only() -> np.ndarray:
    """Byte classes in which a term is a run of ASCII letters, digits and characters beyond ASCII."""
    kinds = np.zeros(256, np.uint8)
    kinds[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
    return kinds


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> list[tuple[object, np.ndarray]]:
    """The distinct terms of every query; rows that repeat an id are one query."""
    found: dict = {}
    for batch in queries.select(id_col, text_col).toArrow().to_batches():
        hashes, bounds = hash_tokens(batch[1], terms_only())
        for name, at, end in zip(batch[0].to_pylist(), bounds[:-1], bounds[1:]):
            found.setdefault(name, []).append(hashes[at:end])
    return [(name, np.unique(np.concatenate(parts))) for name, parts in found.items()]


def blocks_of(queries: list[tuple[object, np.ndarray]]) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Queries in blocks that keep both limits; one query's terms are never parted."""
    block, terms = [], 0
    for query in queries:
        if block and (len(block) == BLOCK_QUERIES or terms + len(query[1]) > BLOCK_TERMS):
            yield block
            block, terms = [], 0
        block.append(query)
        terms += len(query[1])
    if block:
        yield block


def number_type(vocabulary: np.ndarray) -> str:
    return "<u2" if len(vocabulary) <= 1 << 16 else "<u4"


def bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document (id, text): ``n_terms``, and the numbers of its known terms, ascending, with repeats.

    A number takes 16 bits, or 32 where there are more terms than that holds.
    """
    width = number_type(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                hashes, bounds = hash_tokens(rows["text"], terms_only())
                number = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                kept = np.flatnonzero(known[number] == hashes)
                row = np.searchsorted(bounds, kept, side="right") - 1
                entries = np.sort(row << 32 | number[kept])
                ends = np.searchsorted(entries, np.arange(len(rows) + 1) << 32)
                packed = (entries & 0xFFFFFFFF).astype(width)
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array(np.diff(bounds)),
                     pa.array([packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    names=["id", "n_terms", "bag"])

    return docs.mapInArrow(restrict, f"id {docs.schema['id'].dataType.simpleString()}, n_terms long, bag binary")


def runs(bag_column: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of every distinct term of a column of bags."""
    column = bag_column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] // np.dtype(width).itemsize
    terms = np.frombuffer(column.buffers()[2] or b"", width)[offsets[0]:offsets[-1]]
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])]) if len(terms) else np.zeros(0, np.int64)
    return row[new], terms[new].astype(np.int64), np.diff(np.r_[new, len(terms)])


def document_frequencies(classes: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each term, from the classes and their sizes."""
    size, width = len(vocabulary), number_type(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            row, term, _ = runs(batch["bag"], width)
            np.add.at(total, term, batch["members"].to_numpy()[row])
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["term", "n"])

    found = classes.select("bag", "members").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[found["term"].to_numpy()] = found["n"].to_numpy()
    return totals


class TopLists:
    """The best classes of every query so far: highest score first, then smallest first id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.ones(queries, np.int64)  # a score below this is no longer wanted
        self.rows = [np.zeros(0, np.int64)] * 4

    def add(self, *new: np.ndarray) -> None:
        """Take more rows: query, class, first id (or its rank), score."""
        query, _, first, score = rows = [np.r_[old, more] for old, more in zip(self.rows, new)]
        order = np.lexsort((first, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.rows = [column[order][place < self.k] for column in rows]
        full = order[place == self.k - 1]
        self.least[rows[0][full]] = score[full]


def score_classes(classes: DataFrame, vocabulary: np.ndarray, terms: list[np.ndarray], weights: np.ndarray, k: int) -> DataFrame:
    """Every task's ``k`` best classes for each query: query, class, first_id, score."""
    width = number_type(vocabulary)
    numbers = np.concatenate([np.searchsorted(vocabulary, query) for query in terms])
    order = np.argsort(numbers, kind="stable")
    askers = np.repeat(np.arange(len(terms)), [len(t) for t in terms])[order]
    begins = np.searchsorted(numbers[order], np.arange(len(weights) + 1))
    shared = classes.sparkSession.sparkContext.broadcast((askers, begins, weights))
    n_queries = len(terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        askers, begins, weights = shared.value
        best = TopLists(n_queries, k)
        size = max(1, CELLS // n_queries)
        for batch in batches:
            for at in range(0, len(batch), size):
                rows = batch.slice(at, size)
                row, term, count = runs(rows["bag"], width)
                worth = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * rows["m"].to_numpy()[row]))
                asked = begins[term + 1] - begins[term]
                cell = np.repeat(row * n_queries, asked) + askers[
                    np.repeat(begins[term] - np.cumsum(asked) + asked, asked) + np.arange(asked.sum())]
                # Sums stay far below 2^53, up to which doubles are exact
                scores = np.bincount(cell, np.repeat(worth, asked), len(rows) * n_queries).astype(np.int64).reshape(-1, n_queries)
                row, query = np.nonzero(scores >= best.least)
                if len(row):
                    best.add(query, rows["class"].to_numpy()[row], rows["first_id"].to_numpy()[row], scores[row, query])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.rows], names=["query", "class", "first_id", "score"])

    return classes.select("class", "first_id", "m", "bag").mapInArrow(score, "query long, class long, first_id long, score long")


def _rank(rows: DataFrame, key: list[str], order: list[Column], k: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("rank") <= k)


def _search(docs: DataFrame, block: list[tuple[object, np.ndarray]], k: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "query long, rank int, id long, score long")
    held = bags(docs, vocabulary).where("n_terms > 0").transform(saved, "term-bags")
    n, total = held.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    m = F.expr(f"50 + (50 * n_terms * {n}L) div {max(total, 1)}L")
    held = held.where("octet_length(bag) > 0").select("id", m.alias("m"), "bag").withColumn("class", F.xxhash64("bag", "m"))
    same = ["class", "m", "bag"]  # found by hash, and equal
    classes = held.groupBy(*same).agg(F.min("id").alias("first_id"), F.count("*").alias("members")).transform(saved, "term-bags")
    frequencies = document_frequencies(classes, vocabulary)
    weights = np.array([floor(1000 * log((2 * n + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)
    found = score_classes(classes.where("first_id IS NOT NULL"), vocabulary, [terms for _, terms in block], weights, k)
    # Every class has a member, so a query's k best documents lie in its k best classes.
    best = _rank(found, ["query"], [F.desc("score"), F.asc("first_id")], k).drop("rank").transform(saved, "term-bags")
    wanted = F.broadcast(best.select("class").distinct())  # at most k for each query of the block
    in_class = Window.partitionBy(*same).orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = (held.where("id IS NOT NULL").join(wanted, "class", "left_semi")
               .select("id", "class", F.row_number().over(in_class).alias("place"), F.first("id").over(in_class).alias("first_id"))
               .where(F.col("place") <= k))
    return _rank(best.join(members, ["class", "first_id"]), ["query"], [F.desc("score"), F.asc("id")], k).select("query", "rank", "id", "score")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that fit each query text best: query id, rank, document id, score.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count
    as a-z.  A term that is rare among all N documents weighs more:
    floor(1000 ln((2N+2) / (2df+1))).  Its occurrences tf count for
    10^9 tf div (1000 tf + 20 m), where m = 50 + 50 n N div L grows with the
    document's length n against the mean L/N.  A score is the sum over the
    query's distinct terms; only scores above 0 are listed, equal ones by
    ascending document id (ids are integers).

    Documents are reduced to the terms that queries ask for.  Those with equal
    terms, counts and m form a class, found by hash and compared in full; each
    class is scored once and only the best ones are turned back into
    documents, so masses of copies cost a row each.

    NULL and empty texts have no terms and count for nothing.  Repeated rows
    are documents of their own; one without an id counts in N, L and df but is
    not listed.  Rows that repeat a query's id are one query.  A query without
    terms, or an empty table, gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    name, kind = query_id_col, queries.schema[query_id_col].dataType.simpleString()
    result = spark.createDataFrame([], f"`{name}` {kind}, rank int, `{id_col}` long, score long")
    for block in blocks_of(query_terms(queries, query_id_col, query_text_col)):
        names = spark.createDataFrame([(i, query) for i, (query, _) in enumerate(block)], f"query long, `{name}` {kind}")
        found = _search(docs, block, k).join(F.broadcast(names), "query")
        result = result.union(found.select(name, "rank", F.col("id").alias(id_col), "score"))
    return result
