"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Queries and vectors that meet in one task.
QUERY_BLOCK, SHARD_BLOCK = 10_000, 20_000
# Queries multiplied at a time: 500 x 20,000 products are 80 MB.
TILE = 500
# Top lists merged at a time.
FAN_IN = 16


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; NULL unless all are finite numbers."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_of_tile(queries: np.ndarray, shard: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int):
    """Query rows, shard rows and scores of each query's ``k`` best; ties go to the smaller id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * queries.shape[1]
    exact = np.float64 if largest < 2 ** 53 else np.int64
    scores = (queries.astype(exact) @ shard.astype(exact).T).astype(np.int64)
    for row, line in enumerate(scores):
        others = np.flatnonzero(ids != query_ids[row])
        line = line[others]
        if len(others) > k:
            edge = np.partition(line, len(line) - k)[len(line) - k]
            near = np.flatnonzero(line >= edge)
            others, line = others[near], line[near]
        order = np.lexsort((ids[others], -line))[:k]
        yield row, others[order], line[order]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """For each query the ``k`` other vectors with the largest inner product.

    Components become ``floor(scale * x)``, so scores are exact integers and
    do not depend on the order of addition.  Rows for which ``is_query`` holds
    are searched against all rows but those with their own id.

    Queries and vectors are cut into blocks by hash; every pair of blocks
    meets in one task, which multiplies them tile by tile and keeps ``k`` rows
    per query.  The
    lists are then merged ``FAN_IN`` at a time.  Returns query_id, rank (from
    1), vec_id and score; ties go to the smaller id.  Vectors that are NULL or
    hold NULL, NaN or infinity take no part; vectors of different length do
    not meet.  A query without any other vector has no rows.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                          quantised(F.col(vector_col), scale).alias("v")).where("id IS NOT NULL AND v IS NOT NULL")
    n, asked = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, -(-n // SHARD_BLOCK)), max(1, -(-asked // QUERY_BLOCK))
    rows = rows.withColumn("size", F.size("v"))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    # Each side names its columns anew, as both come from the same table.
    named = [F.col("id").alias("id"), F.col("v").alias("v"), F.col("size").alias("size")]
    queries = rows.where("asks").select(*named, part(blocks).alias("block"), every(shards).alias("shard"))
    base = rows.select(*named, every(blocks).alias("block"), part(shards).alias("shard"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "shard": [], "top": []}
        if len(left) and len(right):
            width = left["size"][0].as_py()
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), width)
            ids, asking, shard = right["id"].to_numpy(), left["id"].to_numpy(), left["shard"][0].as_py()
            queries, vectors = matrix(left), matrix(right)
            for at in range(0, len(queries), TILE):
                for row, found, scores in best_of_tile(queries[at:at + TILE], vectors, asking[at:at + TILE], ids, k):
                    out["query_id"].append(int(asking[at + row]))
                    out["shard"].append(shard)
                    out["top"].append([{"order": -s, "id": i} for s, i in zip(scores.tolist(), ids[found].tolist())])
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("shard", pa.int32()),
                                               ("top", pa.list_(pa.struct([("order", pa.int64()), ("id", pa.int64())])))]))

    keys = ["size", "block", "shard"]
    lists = queries.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInArrow(
        search, "query_id long, shard int, top array<struct<order: long, id: long>>")
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = (lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard"))
                 .agg(F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top")))
    return lists.select("query_id", F.posexplode("top").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("vec_id"), (-F.col("found.order")).alias("score"))
