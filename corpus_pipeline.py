"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.llm.mixing import mix_sources
from etlforge.llm.near_duplicates import near_duplicate_groups
from etlforge.llm.packing import pack_documents
from etlforge.llm.quality_model import fit_quality
from etlforge.llm.quality_rules import judge_texts
from etlforge.session import scratch_path

LEAST_SCORE = 0.3


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_texts(docs).where("kept").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled raw documents, scores high enough."""
    raw = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_quality(raw, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= LEAST_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first row of each group of near-duplicates.

    Rows are told apart by where they stand in the table, so documents that
    share an id or have none are compared like any others.
    """
    rows = docs.withColumn("row_key", F.monotonically_increasing_id())
    spare = near_duplicate_groups(rows, "row_key").where("NOT kept").select("row_key")
    return rows.join(spare, "row_key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of small sources repeated up to twice, written in the mixed order.

    Sequences are packed from neighbouring rows, so this order keeps the copies
    of a document apart and puts all sources side by side.
    """
    return mix_sources(docs).orderBy("epoch", "place", F.xxhash64("row.doc_id", "epoch")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    return pack_documents(docs, "word_bpe_49k.json")


STAGES = [
    ("quality rules", keep_prose),
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
