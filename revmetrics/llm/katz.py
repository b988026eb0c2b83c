"""Language-model scores by Katz backoff over word pairs.

A pair seen in training keeps its count less a Good-Turing discount; what the
discounts free in a context goes to the words not seen there, in proportion to
their own probability, with a weight that makes each context sum to one.

Every word has pair counts of its own. The ``frequent`` most common words are
broadcast with their figures, and the pairs after them are spread over all
parts; the pairs after any other word stay together in that word's part.

The score of a text is a sum. Each token adds its own probability and the
backoff weight of the word before it, and each pair seen in training corrects
this to the pair's probability. So the words and pairs of a text travel to the
parts that know them, and only sums per text come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmetrics.llm.byte_words import NOT_SPACE, Words, column_words, mixed
from revmetrics.llm.rows import list_array, map_arrow, sliced, stored

# Words whose figures are broadcast.
FREQUENT = 60_000
# Text bytes whose words and pairs meet in one part.
PART_BYTES = 8_000_000
# Counts above this are not discounted.
MAX_DISCOUNTED = 5
EDGE = 0  # the start and end of a text
COUNTS = "part int, keys array<long>, counts array<long>"
PAIRS = "part int, before array<long>, own array<long>, counts array<long>, own_counts array<long>"

Keys = Callable[[Words], tuple[np.ndarray, ...]]


@dataclass
class Vocabulary:
    """Unigram figures of the training texts, and the words that are broadcast."""

    hashes: np.ndarray  # sorted
    ids: np.ndarray  # number of each hash
    counts: np.ndarray  # by number; the first is that of the texts' ends
    n_tokens: int
    n_words: int

    @property
    def total(self) -> int:
        """All tokens, one more for each word, and one for all unknown words together."""
        return self.n_tokens + self.n_words + 1

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each frequent word, and the hash of any other."""
        if not len(self.hashes):
            return hashes
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ids[at], hashes)

    def frequent(self, codes: np.ndarray) -> np.ndarray:
        """Which codes are numbers of frequent words or of the edge."""
        return codes < np.uint64(len(self.counts))

    def known_counts(self, codes: np.ndarray) -> np.ndarray:
        """How often each frequent word or edge occurs, 0 for others."""
        known = self.frequent(codes)
        return np.where(known, self.counts[np.where(known, codes, np.uint64(EDGE)).view(np.int64)], 0)


def part_of(keys: np.ndarray, places: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key, by its place or, where that is 0, by the key itself."""
    places = places.astype(np.uint64)
    return (mixed(np.where(places > 0, places, keys)) % np.uint64(parts)).astype(np.int64)


def grouped(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order of small numbers, the numbers that occur, and how often."""
    sizes = np.bincount(numbers)
    found = np.flatnonzero(sizes)
    # two bytes sort much faster
    return np.argsort(numbers.astype(np.uint16) if len(sizes) <= 1 << 16 else numbers, kind="stable"), found, sizes[found]


def halves(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower and upper 32 bits of keys, which compress better apart: the upper ones of small keys are all 0."""
    return (keys & np.uint64(2**32 - 1)).astype(np.uint32).view(np.int32), (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def whole(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The keys that ``halves`` took apart."""
    return high.view(np.uint32).astype(np.uint64) << np.uint64(32) | low.view(np.uint32)


def steps(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ascending numbers of consecutive lists as steps from one to the next, which compress better."""
    out = np.diff(numbers, prepend=numbers[:1])
    begins = np.cumsum(sizes) - sizes
    out[begins] = numbers[begins]
    return out


def entries(docs: DataFrame, keys_of: Keys, parts: int) -> DataFrame:
    """Keys of every text of ``_numbered`` rows, summed per text and dealt out to parts by key.

    ``keys_of`` gives keys, the text of each and what its part follows from: a
    hash, or 0 for the key itself. It may add a row of figures for every text;
    these travel with the ids of the texts. ``docs`` holds ``steps``.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches):
            keys, owners, places, *figures = keys_of(column_words(rows.column("text"), NOT_SPACE))
            order = np.argsort(keys)
            order = order[grouped(owners[order])[0]]
            keys, owners, places = keys[order], owners[order], places[order]
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])))[:len(keys)]
            times = np.diff(np.append(first, len(keys))).astype(np.int32)
            keys, owners = keys[first], owners[first].astype(np.int32)
            part = part_of(keys, places[first], parts)
            order, found, sizes = grouped(part)
            figures = figures[0].ravel() if figures and len(found) else np.zeros(0)
            ids, row = rows.column("doc_id"), rows.column("row")[0].as_py()
            # the ids go along with one of the batch's parts, so their number does not grow with that of the parts
            after = np.arange(len(found) + 1) > int(mixed(np.array([row], dtype=np.uint64))[0]) % max(1, len(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.array([row] * len(found), type=pa.int64()),
                 pa.ListArray.from_arrays(pa.array(after.astype(np.int32) * len(ids)), ids if len(found) else ids[:0]),
                 pa.ListArray.from_arrays(pa.array(after.astype(np.int32) * len(figures)), pa.array(figures)),
                 list_array(steps(owners[order], sizes), sizes, pa.int32()), *[list_array(half, sizes, pa.int32()) for half in halves(keys[order])],
                 list_array(times[order], sizes, pa.int32())],
                names=["part", "first_row", "doc_ids", "figures", "docs", "low", "high", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs, work, f"part int, first_row long, doc_ids array<{kind}>, figures array<double>, "
                     "docs array<int>, low array<int>, high array<int>, times array<int>")


def count_keys(found: DataFrame) -> DataFrame:
    """Total count of every key, one row per part with its keys in order."""
    def total(part: tuple, table: pa.Table) -> pa.Table:
        low, high, times = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("low", "high", "times"))
        keys = whole(low, high).view(np.int64)
        order = np.argsort(keys)
        keys, first = np.unique(keys[order], return_index=True)
        counts = np.add.reduceat(times[order].astype(np.int64), first)
        return pa.table([pa.array([part[0].as_py()], type=pa.int32()), list_array(keys, [len(keys)], pa.int64()),
                         list_array(counts, [len(keys)], pa.int64())], names=["part", "keys", "counts"])

    return found.select("part", "low", "high", "times").groupBy("part").applyInArrow(total, COUNTS)


def flat(table: pa.Table, column: str, kind: type = np.int64) -> np.ndarray:
    """The values of a list column laid end to end."""
    return np.concatenate([np.zeros(0, dtype=np.int64), *(c.flatten().to_numpy() for c in table.column(column).chunks)]).view(kind)


def word_pairs(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the word before each token and of the token itself, and its text; the end is a token."""
    n = len(words.first) - 1
    ends = words.first[1:] + np.arange(n)
    codes = np.full(len(words.hash) + n, EDGE, dtype=np.uint64)
    inner = np.ones(len(codes), dtype=bool)
    inner[ends] = False
    codes[inner] = vocabulary.codes(words.hash)
    before = np.append(np.uint64(EDGE), codes)[:len(codes)]  # after an end comes the next text's start
    return before, codes, np.repeat(np.arange(n), words.counts + 1)


def pair_keys(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    """One key for the codes of two words: one of 32 bits for codes of 16 bits, and never that of a rarer word alone."""
    small = (before | own) < np.uint64(2**16)
    return np.where(small, before << np.uint64(16) | own, (before + np.uint64(1)) * np.uint64(2**32 + 1) + own)


def sum_pairs(before: np.ndarray, own: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once with its total count and one of its places in the input."""
    keys = pair_keys(before, own)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[:len(keys)]
    at = order[first]
    return before[at], own[at], np.add.reduceat(counts[order], first) if len(first) else counts, at


def dealt(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row of ``PAIRS`` for each part."""
    order, found, sizes = grouped(part)
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int32)), *[list_array(c[order].view(np.int64), sizes, pa.int64()) for c in columns]],
        names=["part", "before", "own", "counts", "own_counts"])


def count_pairs(texts: DataFrame, words: DataFrame, vocabulary: Vocabulary, parts: int) -> DataFrame:
    """Total count of every pair of words, one row per part in order of the first word.

    ``own_counts`` tells how often the second word occurs, if it is not
    broadcast. Only that word's part knows it, so pairs that end in such a word
    are counted there before they go where they belong.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def home(before: np.ndarray, own: np.ndarray) -> np.ndarray:
        return part_of(pair_keys(before, own), np.where(shared.value.frequent(before), np.uint64(0), before), parts)

    def found_pairs(frequent: bool) -> DataFrame:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, _ in sliced(batches):
                before, own, _ = word_pairs(column_words(rows.column("text"), NOT_SPACE), shared.value)
                chosen = shared.value.frequent(own) == frequent
                before, own, counts, _ = sum_pairs(before[chosen], own[chosen], np.ones(chosen.sum(), dtype=np.int64))
                yield dealt(home(before, own) if frequent else part_of(own, own, parts), before, own, counts, np.zeros_like(counts))

        return map_arrow(texts, work, PAIRS)

    def summed(found: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return sum_pairs(flat(found, "before", np.uint64), flat(found, "own", np.uint64), flat(found, "counts"))

    def with_word(part: tuple, found: pa.Table, known: pa.Table) -> pa.Table:
        before, own, counts, _ = summed(found)
        at = np.searchsorted(flat(known, "keys"), own.view(np.int64))
        return pa.Table.from_batches([dealt(home(before, own), before, own, counts, flat(known, "counts")[at])])

    def total(part: tuple, found: pa.Table) -> pa.Table:
        before, own, counts, at = summed(found)
        order = np.argsort(before, kind="stable")
        return pa.Table.from_batches([dealt(np.full(len(order), part[0].as_py()), before[order], own[order], counts[order],
                                            flat(found, "own_counts")[at[order]])])

    others = found_pairs(False).groupBy("part").cogroup(words.groupBy("part")).applyInArrow(with_word, PAIRS)
    return found_pairs(True).unionByName(others).groupBy("part").applyInArrow(total, PAIRS)


@dataclass
class KatzModel:
    """Broadcast figures of the frequent words, and the stored counts of all pairs."""

    vocabulary: Vocabulary
    discounts: np.ndarray  # by count; the last is 1 and holds for all larger ones
    backoff: np.ndarray  # weight of each frequent word as a context
    pairs: DataFrame | None
    parts: int

    def contexts(self, pairs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each context begins among a part's pairs; their discounted counts and second words' probabilities; sums a context."""
        before, own, counts = flat(pairs, "before", np.uint64), flat(pairs, "own", np.uint64), flat(pairs, "counts")
        first = np.flatnonzero(np.append(True, before[1:] != before[:-1]))[:len(before)]
        kept = self.discounts[np.minimum(counts, MAX_DISCOUNTED + 1)] * counts
        lower = (flat(pairs, "own_counts") + self.vocabulary.known_counts(own) + 1) / self.vocabulary.total
        return first, kept, lower, np.array([np.add.reduceat(c, first) if len(first) else c for c in (counts, kept, lower)])

    def weights(self, pairs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of a part's pairs and words in order, how often each word occurs (pairs: 0), and what each adds to a score."""
        before, own = flat(pairs, "before", np.uint64), flat(pairs, "own", np.uint64)
        first, kept, lower, (n, kept_sum, lower_sum) = self.contexts(pairs)
        heads = before[first]
        rare = ~self.vocabulary.frequent(heads)
        numbers = np.where(rare, np.uint64(EDGE), heads).view(np.int64)
        # a word is followed as often as it occurs
        n = np.where(rare, n, self.vocabulary.counts[numbers])
        backoff = np.log10(np.where(rare, backoff_weight(n, kept_sum, lower_sum), self.backoff[numbers]))
        lengths = np.diff(np.append(first, len(before)))
        corrections = np.log10(kept / lower) - np.repeat(np.log10(n + 1) + backoff, lengths)
        keys = np.concatenate([pair_keys(before, own), heads[rare]])
        order = np.argsort(keys)
        return (keys[order], np.concatenate([np.zeros(len(own)), n[rare]])[order],
                np.concatenate([corrections, np.log10(n[rare] + 1) + backoff[rare]])[order])


def backoff_weight(n: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """What unseen words get of a context, as a factor of their own probabilities.

    One more event in every context leaves some probability for them. Unknown
    words are never seen, so ``lower`` stays below 1.
    """
    return np.where(n > 0, (1 - kept / (n + 1)) / (1 - lower), 1)


def good_turing(counts_of_counts: np.ndarray) -> np.ndarray:
    """Discount factor of each count from 0 to ``MAX_DISCOUNTED`` + 1; the last is 1.

    Where the counts of counts give no factor between 0 and 1, as in very small
    corpora, counts lose a half at 1 and less from there on.
    """
    n = counts_of_counts.astype(float)
    r = np.arange(1, MAX_DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (MAX_DISCOUNTED + 1) * n[MAX_DISCOUNTED + 1] / n[1]
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    return np.concatenate([[0], np.where((factors > 0) & (factors < 1), factors, 1 - 0.5 / r), [1]])


def _numbered(docs: DataFrame, text_col: str, doc_id: Column) -> DataFrame:
    """Rows with a number that runs on inside a partition, so that a batch needs only its first."""
    return docs.select(F.monotonically_increasing_id().alias("row"), doc_id.alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def train_katz(docs: DataFrame, *, text_col: str = "text", frequent: int = FREQUENT) -> KatzModel:
    """Count words and pairs of all texts and derive discounts and backoff weights.

    Words are runs without ASCII white space, A-Z taken as a-z; every text,
    null and empty ones too, ends with an end token. ``frequent`` words are
    broadcast; their number does not change any score. Without texts the model
    knows no word and gives every token the whole probability.
    """
    texts = _numbered(docs, text_col, F.lit(0))
    n_texts, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = (size or 0) // PART_BYTES + 1

    def words_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # counts do not need the texts apart
        none = np.zeros(len(words.hash), dtype=np.int64)
        return words.hash, none, none

    words = stored(count_keys(entries(texts, words_of, parts)), "word-counts", group_rows=1)
    each = words.select(F.explode(F.arrays_zip("keys", "counts")).alias("w")).select("w.keys", "w.counts")
    n_words, n_tokens = each.agg(F.count("*"), F.sum("counts")).first()
    top = each.orderBy(F.desc("counts"), "keys").limit(frequent).toArrow()
    hashes = top.column("keys").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], (order + 1).astype(np.uint64), np.concatenate([[n_texts], top.column("counts").to_numpy()]),
                            (n_tokens or 0) + n_texts, n_words + (n_texts > 0))
    pairs = stored(count_pairs(texts, words, vocabulary, parts), "pair-counts", group_rows=1, compression="zstd")

    def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = flat(pa.Table.from_batches([batch]), "counts")
            found = np.bincount(counts[counts <= MAX_DISCOUNTED + 1], minlength=MAX_DISCOUNTED + 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["count", "n"])

    counts_of_counts = np.zeros(MAX_DISCOUNTED + 2, dtype=np.int64)
    for count, n in map_arrow(pairs.select("counts"), few, "count long, n long").groupBy("count").agg(F.sum("n")).collect():
        counts_of_counts[count] = n
    model = KatzModel(vocabulary, good_turing(counts_of_counts), np.ones(len(vocabulary.counts)), None, parts)

    def by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(k, 1)])
                first, _, _, (_, kept, lower) = model.contexts(row)
                heads = flat(row, "before", np.uint64)[first]
                shared = model.vocabulary.frequent(heads)
                yield pa.RecordBatch.from_arrays([pa.array(heads[shared].view(np.int64)), pa.array(kept[shared]), pa.array(lower[shared])],
                                                 names=["context", "kept", "lower"])

    sums = map_arrow(pairs, by_context, "context long, kept double, lower double").groupBy("context").agg(
        F.sum("kept").alias("kept"), F.sum("lower").alias("lower")).toArrow()
    at = sums.column("context").to_numpy()
    backoff = np.ones(len(vocabulary.counts))
    backoff[at] = backoff_weight(vocabulary.counts[at], sums.column("kept").to_numpy(), sums.column("lower").to_numpy())
    return replace(model, backoff=backoff, pairs=pairs)


def score_texts(docs: DataFrame, model: KatzModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    Returns one row per input row: doc_id, n_tokens (words and one end),
    n_known (tokens seen in training), base_score (by single words with one
    added to each count) and score (by the model). Null and empty texts are a
    single end. Repeated rows are scored one by one. Other columns are not read.
    """
    texts = _numbered(docs, text_col, F.col(id_col))
    light = docs.sparkSession.sparkContext.broadcast(replace(model, pairs=None))
    names = ["n_tokens", "n_known", "base_score", "score"]

    def keys_of(words: Words) -> tuple[np.ndarray, ...]:
        vocabulary = light.value.vocabulary
        before, own, owners = word_pairs(words, vocabulary)
        named, after = vocabulary.frequent(own), vocabulary.frequent(before)
        # words that are not broadcast count as unknown here; their parts add the rest
        counts = vocabulary.known_counts(own)
        base = np.log10((counts + 1) / vocabulary.total)
        backoff = np.where(after, np.log10(light.value.backoff)[np.where(after, before, np.uint64(EDGE)).view(np.int64)], 0)
        figures = [np.bincount(owners, x, len(words.first) - 1) for x in (np.ones(len(own)), counts > 0, base, base + backoff)]
        return (np.concatenate([pair_keys(before, own), own[~named]]), np.concatenate([owners, owners[~named]]),
                np.concatenate([np.where(after, np.uint64(0), before), own[~named]]), np.column_stack(figures))

    def evaluate(part: tuple, found: pa.Table, pairs: pa.Table) -> pa.Table:
        known, totals, adds = light.value.weights(pairs)
        out = []
        for first_row, ids, figures, owners, low, high, times in zip(*(
                found.column(c) for c in ("first_row", "doc_ids", "figures", "docs", "low", "high", "times")), strict=True):
            owners, low, high, times = (x.values.to_numpy() for x in (owners, low, high, times))
            owners, keys = np.cumsum(owners, dtype=np.int32), whole(low, high)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1) if len(known) else np.zeros(0, dtype=np.int64)
            hit = np.flatnonzero(known[at] == keys) if len(known) else at
            at, owners, times = at[hit], owners[hit], times[hit]
            first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))[:len(owners)]
            owners = owners[first]
            sums = [np.add.reduceat(x * times, first).astype(float) if len(first) else np.zeros(0) for x in (
                totals[at] > 0, np.log10(totals[at] + 1), adds[at])]
            out.append([first_row, ids, figures, pa.array(np.diff(owners, prepend=np.int32(0))), *[pa.array(x) for x in sums]])
        return pa.table([pa.array(c, type=t) for c, t in zip(zip(*out, strict=True), partial.types, strict=True)],
                        schema=partial) if out else partial.empty_table()

    def add_up(batch: tuple, found: pa.Table) -> pa.Table:
        ids = found.column("doc_ids").combine_chunks().flatten()  # one part has brought them
        figures = flat(found, "figures", float).reshape(len(ids), len(names))
        owners = np.concatenate([np.cumsum(d.values.to_numpy()) for d in found.column("docs")])
        for k, c in enumerate(names[1:], 1):
            figures[:, k] += np.bincount(owners, found.column(c).combine_chunks().flatten().to_numpy(), len(ids))
        return pa.table([ids, *[pa.array(x) for x in figures.T]], names=["doc_id", *names]).cast(total)

    kind = texts.schema["doc_id"].dataType.simpleString()
    partial_kind = f"first_row long, doc_ids array<{kind}>, figures array<double>, docs array<int>, " + ", ".join(
        f"{c} array<double>" for c in names[1:])
    total_kind = f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    partial, total = (docs.sparkSession.createDataFrame([], k).toArrow().schema for k in (partial_kind, total_kind))
    found = entries(texts, keys_of, model.parts)
    sums = found.groupBy("part").cogroup(model.pairs.groupBy("part")).applyInArrow(evaluate, partial_kind)
    return sums.groupBy("first_row").applyInArrow(add_up, total_kind)
