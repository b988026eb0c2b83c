"""Near-duplicate documents by an inverted join on MinHash coordinates.

A document's signature is posted under its (coordinate, value) pairs. Two
documents that share ``MIN_MATCHES`` of ``COORDINATES`` values must meet under
one of the rarest few of them, so only that prefix is posted and the long lists
of common values are skipped. Pairs that meet are retained if their whole
signatures match often enough, and linked once their full shingle sets agree.

A list of near copies is not expanded into pairs. Every round compares each of
its members with one leader, a document that shares most of its values, and
documents already in one group need no further comparison. The last round
compares what is still apart. Members of long lists are compared only if they also
share one of their rarest shingles, which similar documents always do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.llm.byte_words import NOT_SPACE, column_words, mixed
from revmetrics.llm.components import connected_components
from revmetrics.llm.rows import list_array, map_arrow, sliced, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
COORDINATES = 64
# A pair at a similarity of 0.8 matches in 51 coordinates on average and in fewer than 36 once in 100,000 times.
MIN_MATCHES = 36
LEADER_ROUNDS = 3
# In the last round, members of longer lists must share a rare shingle, too.
SHORT_LIST = 32
# Sets meet by size, in bands whose ends differ by this factor.
SIZE_BAND = 1.02
# Counters that rank signature values by frequency; their number does not depend on the data.
COUNTERS = 1 << 18
_FACTORS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of the distinct word shingles of every text of a column."""
    words = column_words(column, NOT_SPACE)
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(words.hash)
    joined = np.zeros(max(0, n - size + 1), dtype=np.uint64)
    for k in range(size):
        joined += words.hash[k:n - size + 1 + k] * weights[k]
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(joined[a:b - size + 1]))
        else:
            whole = np.sum(words.hash[a:b] * weights[:b - a], dtype=np.uint64) + np.uint64(b - a)
            sets.append(np.array([whole] * (b > a), dtype=np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 32-bit MinHash values of a set, one for each coordinate."""
    least = np.full(COORDINATES, 2**64 - 1, dtype=np.uint64)
    for k in range(0, len(shingles), 1 << 12):
        np.minimum(least, (mixed(shingles[k:k + (1 << 12)]) * _FACTORS[:, None]).min(axis=1), out=least)
    return (mixed(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_key (a digest of the set) and signature of every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches):
            sets = shingle_sets(rows.column("text"), size)
            values = np.concatenate([signature(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"),
                 pa.array([len(s) for s in sets], type=pa.int64()),
                 pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], type=pa.binary()),
                 list_array(values, [COORDINATES] * len(sets), pa.int32())],
                names=["doc_id", "text_hash", "n_shingles", "set_key", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, work, f"doc_id {kind}, text_hash long, n_shingles long, set_key binary, signature array<int>")


def postings(classes: DataFrame) -> DataFrame:
    """Post each class under the rarest (coordinate, value) pairs of its signature."""
    slots = F.explode(F.transform("signature", lambda v, i: F.pmod(F.xxhash64(v, i), F.lit(COUNTERS)).cast("int")))
    counted = classes.select(slots.alias("slot")).groupBy("slot").count().toArrow()
    frequency = np.zeros(COUNTERS, dtype=np.int64)
    frequency[counted["slot"].to_numpy()] = counted["count"].to_numpy()
    shared = classes.sparkSession.sparkContext.broadcast(frequency)
    keyed = classes.select("node", F.transform("signature", lambda v, i: F.struct(
        F.pmod(F.xxhash64(v, i), F.lit(COUNTERS)).cast("int").alias("slot"),
        F.shiftleft(i.cast("long"), 32).bitwiseOR(v.cast("long").bitwiseAND(0xFFFFFFFF)).alias("post"))).alias("s"))
    prefix = COORDINATES - MIN_MATCHES + 1

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nodes = batch.column("node").to_numpy()
            slots = batch.column("slots").flatten().to_numpy().reshape(-1, COORDINATES)
            posts = batch.column("posts").flatten().to_numpy().reshape(-1, COORDINATES)
            # equal counts are ordered by the value itself, the same way in all documents
            order = np.lexsort((posts, slots, shared.value[slots]), axis=1)[:, :prefix]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.take_along_axis(posts, order, axis=1).ravel()), pa.array(np.repeat(nodes, prefix))],
                names=["post", "node"])

    return map_arrow(keyed.select("node", F.col("s.slot").alias("slots"), F.col("s.post").alias("posts")),
                     rarest, "post long, node long")


def leader_pairs(lists: DataFrame, seed: int) -> DataFrame:
    """Pair the members of every posting list with one of them, if they are in different groups."""
    leaders = lists.groupBy("post").agg(
        F.max(F.struct("n_posts", F.xxhash64("node", F.lit(seed)), "node", "root")).alias("lead"),
        F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    met = lists.join(leaders.select("post", "lead"), "post").where("root != lead.root")
    return met.select(F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b"))


def remaining_pairs(lists: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs of one posting list that are still in different groups and could be similar."""
    sizes = lists.groupBy("post").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low != high")
    apart = stored(lists.join(sizes.select("post", "n"), "post"), "lists-apart")
    few = apart.where(F.col("n") <= SHORT_LIST).select("post", "node", "root")
    other = few.select("post", F.col("node").alias("b"), F.col("root").alias("other"))
    pairs = few.join(other, "post").where("root != other and node < b").select(F.col("node").alias("a"), "b")
    many = stored(apart.where(F.col("n") > SHORT_LIST).select("node", "root", "n_shingles").distinct(), "long-lists")
    return pairs.unionByName(rare_shingle_pairs(many, texts, size, similarity))


def rare_shingle_pairs(members: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Pairs of different groups that share a shingle early enough to be similar.

    Sets of n and m shingles with the wanted similarity s have at least
    s / (1 + s) * (n + m) in common. In the order from the rarest shingle on, so
    many must follow the first common one in both sets. A place in a set thus
    limits the size of the other set, and near copies whose own edits fill the
    first places don't meet under the text that all of them share.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches, limit=1_000_000):
            sets = shingle_sets(rows.column("text"), size)
            nodes = np.repeat(rows.column("node").to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(nodes)],
                                             names=["shingle", "node"])

    def band(n: Column) -> Column:
        return F.floor(F.log(n) / math.log(SIZE_BAND)).cast("int")

    found = map_arrow(texts.join(members.select("node"), "node", "left_semi"), shingles, "shingle long, node long")
    common = found.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    groups = members.groupBy("root").agg(F.count("*").alias("n_group"))
    # shingles of one document only come first and meet nothing, so places are counted from the end
    rarest_last = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("shingle"))
    places = found.join(common, "shingle").withColumn("follow", F.row_number().over(rarest_last)).select("shingle", "node", "follow")
    places = places.join(members.join(groups, "root"), "node").withColumns({
        "least": F.ceil(similarity * F.col("n_shingles") - 1e-6),
        "most": F.floor(F.col("follow") * ((1 + similarity) / similarity) - F.col("n_shingles") + 1e-6)})
    places = stored(places.where("most >= least"), "rare-shingles")

    # the largest group of a list is not held against itself
    lists = places.groupBy("shingle").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.struct("n_group", "root")).alias("largest")).where("low != high")
    places = places.join(lists.select("shingle", F.col("largest.root").alias("largest")), "shingle")
    inside = F.col("root") == F.col("largest")

    def sides(of_largest: int, of_others: int) -> Column:
        return F.explode(F.when(inside, F.array(F.lit(of_largest))).otherwise(F.array(F.lit(0), F.lit(of_others)))).alias("side")

    smaller = places.where("most >= n_shingles").select(
        "shingle", band(F.col("n_shingles")).alias("band"), F.struct("n_shingles", "node").alias("x"), "root", "most", sides(1, 2))
    larger = places.select("*", sides(2, 1)).select(
        "shingle", F.explode(F.sequence(band(F.col("least")), band(F.least("most", "n_shingles")))).alias("band"), "side",
        F.struct("n_shingles", "node").alias("y"), F.col("root").alias("other"), F.col("most").alias("most_y"))
    return smaller.join(larger, ["shingle", "band", "side"]).where(
        "root != other and x < y and x.n_shingles <= most_y and y.n_shingles <= most").select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """Of candidate pairs, those whose signatures match often and whose sets are similar."""
    def side(table: DataFrame, column: str, end: str) -> DataFrame:
        return table.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}"))

    matches = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    retained = stored(pairs.distinct().join(side(classes, "signature", "a"), "a").join(
        side(classes, "signature", "b"), "b").where(matches >= MIN_MATCHES).select("a", "b"), "retained-pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches, "text_b"):
            keep = []
            for x, y in zip(shingle_sets(rows.column("text_a"), size), shingle_sets(rows.column("text_b"), size), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield rows.select(["a", "b"]).filter(pa.array(keep, type=pa.bool_()))

    return map_arrow(retained.join(side(texts, "text", "a"), "a").join(side(texts, "text", "b"), "b"),
                     compare, "a long, b long")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Words are runs without ASCII white space, A-Z taken as a-z. A text shorter
    than a shingle is one shingle. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest id reachable over links) and kept
    (doc_id is component_id). Null, empty and blank texts have no shingles, stay
    apart and are kept. Repeated rows are exact copies. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    rows = stored(signatures(docs, shingle_words), "signatures")
    classes = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash"),
        F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    posted = stored(postings(classes), "postings")
    shared = posted.groupBy("post").count().where("count > 1")
    lists = stored(posted.join(shared.select("post"), "post", "left_semi"), "posting-lists")
    sizes = lists.groupBy("node").agg(F.count("*").alias("n_posts")).join(classes.select("node", "n_shingles"), "node")
    lists = stored(lists.join(sizes, "node"), "posting-lists")
    members = classes.join(lists.select("node").distinct(), "node", "left_semi").select("node", "text_hash")
    texts = stored(docs.select("text_hash", "text").join(members.hint("shuffle_hash"), "text_hash")
                   .dropDuplicates(["node"]).select("node", "text"), "member-texts")

    links, roots = None, None
    for step in range(LEADER_ROUNDS + 1):
        grouped = lists.withColumn("root", F.col("node")) if roots is None else lists.join(
            roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        pairs = (leader_pairs(grouped, step) if step < LEADER_ROUNDS
                 else remaining_pairs(grouped, texts, shingle_words, similarity))
        found = stored(confirmed(pairs, classes, texts, shingle_words, similarity), "near-links")
        links = found if links is None else links.unionByName(found)
        roots = connected_components(links)

    nodes = classes.select("set_key", "node", F.col("doc_id").alias("least_id")).join(roots, "node", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    groups = nodes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = rows.select("doc_id", "n_shingles", "set_key").join(
        nodes.join(groups, "root").select("set_key", "component_id"), "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
