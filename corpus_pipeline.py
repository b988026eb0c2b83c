"""A corpus pipeline: from raw documents to the tokens of a clean training set.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but
the last return the columns of ``docs``, so stages can be left out or reordered.
``run`` writes what a stage returns and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmetrics.llm.bpe import bpe_encode
from revmetrics.llm.byte_cnn import LETTER, UNKNOWN, WINDOW, identify_language, train_languages
from revmetrics.llm.line_chunks import drop_repeated_chunks
from revmetrics.llm.minhash_join import near_duplicates
from revmetrics.llm.phrase_index import contamination
from revmetrics.llm.rows import stored


ROW = "row_key_of_stage"
# One document in so many shows how sure the language model is of texts it has not seen.
HELD_OUT = 5


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of id and text, which two texts under one id do not confuse."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and longer ones that the language model cannot place.

    One in ``HELD_OUT`` documents is kept from training. A document is out of place
    if the model is over twice as unsure of it as of 99 in 100 labelled ones among
    these. Texts that fit one window of the model say too little and stay. Without
    labels every document with a letter stays.
    """
    rows = _keyed(docs)
    held = F.pmod(F.col(f"{ROW}.text_hash"), F.lit(HELD_OUT)) == 0
    model = train_languages(rows.where(~held))
    if not model.languages:
        return docs.where(F.col("text").rlike(LETTER))
    asked = rows.select("text", F.struct(
        ROW, (F.octet_length("text") > WINDOW).alias("long"), (held & F.col("lang").isNotNull()).alias("held")).alias("asked"))
    found = stored(identify_language(asked, model, id_col="asked").where(F.col("lang_pred") != UNKNOWN).select(
        "id.*", (1 - F.col("score")).alias("unsure")), "languages")
    usual = found.where("held and long").agg(F.percentile_approx("unsure", 0.99)).first()[0]
    known = found.where(~F.col("long") | (F.col("unsure") <= 2 * (1 if usual is None else usual)))
    return rows.join(known, ROW, "left_semi").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    found = drop_repeated_chunks(docs, count_col=ROW)
    return found.where((F.col(ROW) == 0) | (F.btrim("text") != "")).select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    rows = _keyed(docs)
    kept = near_duplicates(rows, id_col=ROW).where("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    rows = _keyed(docs)
    found = contamination(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col=ROW)
    clean = found.where("not contaminated").select(F.col("doc_id").alias(ROW))
    return rows.join(clean, ROW, "left_semi").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe_encode(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
