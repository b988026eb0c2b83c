"""Document quality rules, judged again for each host with an empirical beta prior.

Every document gets plain counts of its words, symbols and repeats. Failures
of two rules are then summed by host. A host with few documents says little
about itself, so its failure rate is drawn towards the rate of all hosts by a
beta prior whose strength is estimated from how much hosts differ. Documents
of a host whose rate stays above ``MAX_HOST_RATE`` are dropped with it.

Built-in Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmetrics.llm.rows import let, stored

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.6
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_of(text: Column) -> Column:
    """The words of a text: runs without ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACES))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the text."""
    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
            F.xxhash64(x, w[i + 1], w[i + 2]).alias("h"), i.alias("i")))

    def in_equal_neighbours(s: Column) -> Column:
        pairs = F.transform(s, lambda x, k: F.when(
            (k > 0) & (F.get(s, k - 1)["h"] == x["h"]), F.array(F.get(s, k - 1)["i"], x["i"])))
        starts = F.flatten(F.filter(pairs, lambda p: p.isNotNull()))
        return F.size(F.array_distinct(F.flatten(F.transform(
            F.array_distinct(starts), lambda p: F.array(p, p + 1, p + 2)))))

    return let(F.sort_array(let(words, windows)), in_equal_neighbours)


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """doc_id, host, the counts of ``COUNTS`` and ``base_failed`` of every document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
        let(words_of(text), lambda w: F.struct(
            F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    counts = rows.select("doc_id", "host", *[
        F.col(f"w.{c}" if c in ("n_words", "n_repeat_words") else c).cast("long").alias(c)
        for c in COUNTS])
    return counts.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_rates(counts: DataFrame) -> DataFrame:
    """Documents, failures and shrunken failure rate of every host.

    The prior matches the mean and the spread of the hosts' own rates, less the
    spread that counting few documents brings by itself.
    """
    hosts = counts.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    # a handful of sums over the hosts; the one row fixes the prior
    n, failed, squares, n_hosts = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")), F.count("*")).first()
    mean = failed / n if n else 0.0
    noise = mean * (1 - mean)
    spread = (squares / n - mean * mean - noise * n_hosts / n) if n else 0.0
    strength = min(max(noise / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    return hosts.withColumn("host_rate", (F.col("n_failed") + F.lit(mean * strength))
                            / (F.col("n_docs") + F.lit(strength)))


def host_rules(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
               host_col: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Judge every document by its own counts and by its host.

    Returns one row per input row: doc_id, host, the counts, base_failed,
    host_rejected and kept. A null text has no words and fails; a document
    without a host is judged by its own counts alone. Repeated rows are judged
    one by one. An empty table gives an empty result.
    """
    counts = stored(document_counts(docs, id_col, text_col, host_col), "document-counts")
    rejected = (host_rates(counts).where(F.col("host_rate") > max_host_rate)
                .select("host", F.lit(True).alias("host_rejected")))
    return (counts.join(rejected, "host", "left")
            .withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected")))
