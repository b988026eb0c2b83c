"""The operators applied to the whole tables of a folder, one function a job.

Every function takes ``(spark, tables_dir)`` and returns one row per page or
document, with digests in place of long results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmetrics.llm.bpe import bpe_encode
from revmetrics.llm.byte_cnn import identify_language, train_languages
from revmetrics.llm.grid_order_join import near_vectors
from revmetrics.llm.host_rules import COUNTS, host_rules
from revmetrics.llm.html_tree import extract_text, labelled_pages, train_page_model
from revmetrics.llm.katz import score_texts, train_katz
from revmetrics.llm.line_chunks import drop_repeated_chunks
from revmetrics.llm.minhash_join import near_duplicates
from revmetrics.llm.phrase_index import contamination
from revmetrics.llm.repeated_bytes import drop_repeated_bytes
from revmetrics.llm.subword_quality import SAMPLE_ROWS, score_quality, train_quality

# A document is good from this score on.
MIN_QUALITY = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _remainder(column: str, parts: int) -> Column:
    """A fixed split of documents by a checksum of their ids."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BPE token count of every document, with digests of its ids and of the decoded text."""
    coded = bpe_encode(_table(spark, tables_dir, "documents"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it and its source are good enough to keep."""
    return host_rules(_table(spark, tables_dir, "documents")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "host_rejected")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and whether they spoil it."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, on four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return drop_repeated_chunks(_table(spark, tables_dir, "documents")).select("doc_id", "removed_lines", "text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    model = train_languages(docs.where(_remainder("doc_id", 5) != 0))
    return identify_language(docs, model).select(
        F.col("id").alias("doc_id"), (_remainder("id", 5) == 0).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    # labels are drawn first: SAMPLE_ROWS of them at most meet the texts, which then need no shuffle
    drawn = labels.where(_remainder("doc_id", 5) != 0).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return score_quality(docs, train_quality(labelled)).select(
        "doc_id", (_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Katz score of every document; a seventh of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    model = train_katz(docs.where(_remainder("doc_id", 7) != 2))
    return score_texts(docs, model).select(
        "doc_id", (_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice.

    ``text`` shows it as text, with a replacement character where a cut went through one.
    """
    return drop_repeated_bytes(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, by the model of the labelled pages that come with the library."""
    pages = _table(spark, tables_dir, "pages").withColumn("page", F.struct("page_id", "url"))
    found = extract_text(pages, train_page_model(labelled_pages(spark)), id_col="page")
    return found.select("page_id.*", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every embedding belongs to."""
    return near_vectors(_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
