"""Jobs that apply the text operators to whole tables.

Each takes ``(spark, tables_dir)``.  Documents whose id falls in a held-out
fold are scored like all others but never learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.llm.chat import chain_turns, format_reply_trees, learned_text, turns_of
from etlforge.llm.filter_audit import audit_filters, measure_texts, repeats_smaller_id
from etlforge.llm.katz import fit_katz
from etlforge.llm.language_model import fit_languages
from etlforge.llm.mixing import mix_sources
from etlforge.llm.near_duplicates import near_duplicate_groups
from etlforge.llm.packing import pack_documents
from etlforge.llm.quality_model import fit_quality
from etlforge.llm.quality_rules import MEASURES, judge_texts
from etlforge.llm.ranking import top_documents
from etlforge.llm.token_files import read_tokens, write_tokens
from etlforge.llm.topk import top_matches
from etlforge.llm.url_filter import filter_urls
from etlforge.session import saved, scratch_path

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int, held: int) -> Column:
    """True for documents in the held-out fold, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the model never sees a fifth of the labels."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_quality(docs, _table(spark, tables_dir, "labels").where(~_fold(5, 0)))
    scored = docs.select("doc_id", _fold(5, 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and their verdict."""
    return judge_texts(_table(spark, tables_dir, "documents")).select(
        "row.doc_id", *MEASURES, "base_failed", "character_distance", "word_distance", "kept")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training run reads in which pass when small sources are read up to twice."""
    return mix_sources(_table(spark, tables_dir, "documents")).select("row.doc_id", "row.source", "epoch", "place")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 4096, with a checksum of the tokens."""
    pieces = pack_documents(_table(spark, tables_dir, "documents"), "word_bpe_49k.json")
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their runs of four words."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), width=4, percent=80)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(_table(spark, tables_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; the model never sees a third of them."""
    docs = _table(spark, tables_dir, "documents")
    found = fit_languages(docs.where(~_fold(3, 1))).detect(F.col("text"))
    return (docs.select("doc_id", _fold(3, 1).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_matches(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read its turns and learned text back, as checksums."""
    rows = format_reply_trees(chain_turns(conversations)).withColumns({
        "turns": turns_of(F.col("formatted")), "learned": learned_text(F.col("formatted"), F.col("mask"))})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; the model never sees a seventh of them."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_katz(docs.where(~_fold(7, 2)))
    return model.score(docs, "doc_id", "text").select(
        "doc_id", _fold(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents closest in wording to each benchmark item, to see what training data gives away."""
    return top_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def written_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's tokens to files, and read back where they lie, with a checksum."""
    folder = scratch_path(spark, "tokens")
    files = write_tokens(_table(spark, tables_dir, "documents"), folder, "word_bpe_49k.json")
    return read_tokens(files, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def filter_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order.

    A: under 200 words.  B: under half of the words are distinct.  C: over 3 %
    of the characters are capitals A-Z.  D: holds a symbol.  E: a smaller
    doc_id has the same text.  A document counts as good or toxic if any of
    its labels says so.
    """
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        measure_texts(F.col("text")).alias("text")).transform(saved, "text-measures")
    marks = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = repeats_smaller_id(docs, "doc_id", "digest").join(marks, "doc_id", "left").selectExpr(
        "part", "good", "toxic", "text.n_words < 200 AS A", "100L * text.n_distinct < 50L * text.n_words AS B",
        "100L * text.n_capitals > 3L * text.n_chars AS C", "text.has_symbol AS D", "repeated AS E")
    return audit_filters(rows, "ABCDE", "part", ["good", "toxic"])
