"""Byte-pair encoding and decoding with a public vocabulary file.

A word is a doubly linked list of symbols. A priority queue holds the merges
that its neighbours allow, lowest rank first; an entry whose symbols have
changed since is stale and skipped. Words repeat, so each Python worker keeps
the encodings of words it has met, up to ``CACHED_WORDS``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from revmetrics.llm.rows import list_array, map_arrow, sliced, text_rows

CACHED_WORDS = 800_000
# White space of the vocabularies' patterns; Python also counts \x1c-\x1f, which they keep.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = regex.compile(f"[^{WHITE}]+")
KEPT_CONTROLS = regex.compile(r"[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@dataclass
class WordBpe:
    """A word-end BPE vocabulary: symbols, ranked merges and special tokens."""

    vocab: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]
    pattern: str
    word_end: str
    texts: list[str] = field(default_factory=list)

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        """Read a tokenizer JSON file with byte-level symbols and a word-end suffix."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            merges.setdefault((vocab[left], vocab[right]), (rank, vocab[left + right]))
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        texts = [""] * (max([*vocab.values(), *special.values()]) + 1)
        for text, i in [*vocab.items(), *special.items()]:
            texts[i] = text
        return cls(vocab, merges, special, pattern, model["end_of_word_suffix"] or "", texts)


def merge_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply the merges to one word's symbols, lowest rank first, leftmost first among equals."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    queue = [(*merges[pair], i, pair) for i in range(n - 1)
             if (pair := (symbols[i], symbols[i + 1])) in merges]
    heapify(queue)
    ranked = merges.get
    while queue:
        _, merged, i, pair = heappop(queue)
        j = after[i]
        if symbols[i] != pair[0] or j < 0 or symbols[j] != pair[1]:
            continue  # stale: one of the two was merged meanwhile
        symbols[i], symbols[j] = merged, -1
        k = after[i] = after[j]
        if k >= 0:
            before[k] = i
            if found := ranked((merged, symbols[k])):
                heappush(queue, (*found, i, (merged, symbols[k])))
        if (h := before[i]) >= 0 and (found := ranked((symbols[h], merged))):
            heappush(queue, (*found, h, (symbols[h], merged)))
    return [s for s in symbols if s >= 0]


class Encoder:
    """Encodes texts with one vocabulary; lives as long as its Python worker."""

    def __init__(self, bpe: WordBpe) -> None:
        self.bpe = bpe
        self.words: dict[str, tuple[bytes, str]] = {}
        self.older: dict[str, tuple[bytes, str]] = {}
        self.split_words = regex.compile(bpe.pattern.replace(r"\s", WHITE))
        self.split_special = (regex.compile("(" + "|".join(map(regex.escape, bpe.special)) + ")")
                              if bpe.special else None)
        symbols = byte_symbols()
        self.inner = [bpe.vocab.get(s, -1) for s in symbols]
        self.last = [bpe.vocab.get(s + bpe.word_end, -1) for s in symbols]

    def _run(self, run: str) -> tuple[bytes, str]:
        """Ids (int32 bytes) and joined vocabulary strings of a run without white space."""
        if len(self.words) >= CACHED_WORDS // 2:
            self.older, self.words = self.words, {}
        if found := self.words.get(run) or self.older.get(run):
            self.words[run] = found
            return found
        ids: list[int] = []
        for word in self.split_words.findall(run):
            raw = word.encode()
            symbols = [self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]]
            ids += merge_word([s for s in symbols if s >= 0], self.bpe.merges)
        found = np.array(ids, dtype=np.int32).tobytes(), " ".join([self.bpe.texts[i] for i in ids])
        self.words[run] = found
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids of a whole text as int32 bytes, and its decoded text."""
        parts = self.split_special.split(text) if self.split_special and "<|" in text else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                i = self.bpe.special[part]
                out.append((np.int32(i).tobytes(), part))
                continue
            if not part.isascii():
                # one character at a time: no special form for a sigma that ends a word
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            runs = RUNS.findall(part) if KEPT_CONTROLS.search(part) else part.split()
            known, learn = self.words.get, self._run
            out += [known(run) or learn(run) for run in runs]
        return b"".join([x[0] for x in out]), " ".join([x[1] for x in out if x[0]])


_ENCODERS: dict[str, Encoder] = {}


def decode(ids: list[int], bpe: WordBpe) -> str:
    """The text of a list of ids: their vocabulary strings, one space between them."""
    return " ".join([bpe.texts[i] for i in ids])


def bpe_encode(docs: DataFrame, vocabulary: str | None = None, *, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``vocabulary`` is the path of a tokenizer JSON file (default:
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names), read once on
    Spark's driver and broadcast; its size does not depend on the data.
    Returns one row per input row: doc_id, ids array<int>, decoded string. Null
    and empty texts give an empty list and the empty text. Other columns of
    ``docs`` are not read, so their names cannot clash.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared = docs.sparkSession.sparkContext.broadcast(WordBpe.from_file(path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(path)
        if encoder is None:
            encoder = _ENCODERS[path] = Encoder(shared.value)
        for rows, texts in sliced(batches, limit=2_000_000):
            coded = [encoder.encode(text) for text in texts]
            values = np.frombuffer(b"".join([ids for ids, _ in coded]), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"),
                 list_array(values, [len(ids) // 4 for ids, _ in coded], pa.int32()),
                 pa.array([text for _, text in coded], type=pa.string())],
                names=["doc_id", "ids", "decoded"])

    rows = text_rows(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_arrow(rows, encode_batches, f"doc_id {kind}, ids array<int>, decoded string")
