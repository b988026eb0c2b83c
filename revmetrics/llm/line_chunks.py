"""Removal of passages that repeat across documents, found by the shortest runs of lines that count.

A run of lines counts as a passage when it has several lines and enough text, or
is one long line. From every line the shortest such run forwards and the
shortest backwards are looked up by a digest of their text. Both depend on the
run alone, so they are the same wherever a passage stands, and together they
cover every line of any longer passage. A passage stays where it comes first and
goes everywhere else, whole and whatever surrounds it.

Built-in Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmetrics.llm.rows import let

# Shorter runs of lines repeat by chance and stay.
MIN_CHUNK_CHARS = 80
# A line of over 50 words is a passage of its own.
LONG_LINE = r"^\s*+(?:\S++\s++){50}\S"


def _full_lines(lines: Column) -> Column:
    """The lines that are not blank, each with the number of its first line; blank ones go with the line before."""
    found = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("at"), line.alias("line"))),
                     lambda x: x["line"].rlike(r"\S"))
    return F.transform(found, lambda x, i: F.struct(
        F.when(i == 0, 0).otherwise(x["at"]).alias("at"), x["line"].alias("line"),
        F.length(x["line"]).alias("size"), x["line"].rlike(LONG_LINE).alias("long")))


def _shortest(full: Column) -> Column:
    """How many lines the shortest passage from each line on has; null where the text ends before."""
    def enough(run: Column) -> Column:
        return (run["n"] > 1) & (run["chars"] > MIN_CHUNK_CHARS)  # a line break is counted for every line

    def grown(i: Column) -> Column:
        # a line that is not blank and its break have two characters
        return F.aggregate(
            F.slice(full, i + 1, MIN_CHUNK_CHARS // 2 + 1), F.struct(F.lit(0).alias("n"), F.lit(0).alias("chars")),
            lambda run, x: F.when(enough(run), run).otherwise(
                F.struct((run["n"] + 1).alias("n"), (run["chars"] + x["size"] + 1).alias("chars"))),
            lambda run: F.when(enough(run), run["n"]))

    return F.transform(full, lambda x, i: F.when(x["long"], 1).when(
        x["size"] + F.get(full, i + 1)["size"] + 1 >= MIN_CHUNK_CHARS, 2).otherwise(grown(i)))


def line_chunks(text: Column) -> Column:
    """The shortest passages of a text: an array of (start, end, digest), from line ``start`` to before ``end``."""
    def cut(lines: Column, full: Column) -> Column:
        ahead = F.transform(_shortest(full), lambda n, i: F.struct(i.alias("first"), n.alias("n")))
        back = let(F.reverse(full), lambda r: F.transform(
            _shortest(r), lambda n, i: F.struct((F.size(full) - i - n).alias("first"), n.alias("n"))))
        runs = F.array_distinct(F.filter(F.concat(ahead, back), lambda run: run["n"].isNotNull()))
        return F.transform(runs, lambda run: F.struct(
            full[run["first"]]["at"].alias("start"),
            F.coalesce(F.get(full, run["first"] + run["n"])["at"], F.size(lines)).alias("end"),
            F.unhex(F.sha2(F.array_join(F.slice(full["line"], run["first"] + 1, run["n"]), "\n"), 256)).alias("digest")))

    return let(F.split(text, "\n"), lambda lines: let(_full_lines(lines), lambda full: cut(lines, full)))


def drop_repeated_chunks(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         count_col: str = "removed_lines") -> DataFrame:
    """Remove passages that an earlier document, or the same one further up, already holds.

    A passage is a run of lines with at least two that are not blank and
    ``MIN_CHUNK_CHARS`` characters, or a single line of over 50 words. Blank lines
    do not tell passages apart and go with the line before them. The document with
    the smallest id keeps a repeated passage. Returns all columns of ``docs`` with
    the text rewritten, plus the number of lines removed as ``count_col``, which takes
    the place of a column of that name. Null and empty texts stay as they are. Rows that repeat both id and text count as one document and keep the same
    text. Columns named like the helper columns are safe.
    """
    kept_columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    base = docs.select(kept_columns, F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))

    places = base.where("text is not null").select("doc_id", "key", F.explode(line_chunks(F.col("text"))).alias("c")).select(
        F.struct("doc_id", "key", "c.start", "c.end").alias("place"), "c.digest")
    firsts = places.groupBy("digest").agg(F.min("place").alias("first"), F.max("place").alias("last")).where(
        "first != last").select("digest", "first")

    # a run that overlaps its own first occurrence is still part of it
    copies = places.join(firsts, "digest").where("place.key != first.key or place.start >= first.end")
    repeats = copies.groupBy("place.key").agg(F.collect_set(F.struct("place.start", "place.end")).alias("repeats"))

    def rewritten(repeats: Column) -> Column:
        gone = F.flatten(F.transform(repeats, lambda r: F.sequence(r["start"], r["end"] - 1)))
        return let(F.split("text", "\n"), lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: lines[i]))

    n_lines = F.size(F.split("text", "\n"))
    found = base.join(repeats.hint("shuffle_hash"), "key", "left").select("row", "text", F.when(
        F.col("repeats").isNotNull(), rewritten(F.col("repeats"))).alias("lines"), n_lines.alias("n_lines"))
    return found.select(
        *[(F.coalesce(F.array_join("lines", "\n"), "text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != count_col],
        F.when(F.col("lines").isNull(), 0).otherwise(F.col("n_lines") - F.size("lines")).alias(count_col))
