"""Byte-level BPE encoding by speculation and verification, and decoding.

Merging a word pair by pair is slow, and most of it can be skipped.  For every
word not seen before, a greedy longest match proposes tokens.  A proposal is
the true encoding exactly if no merge would have crossed the border of any two
adjacent tokens, so one vectorised check runs over all adjacent pairs of a
batch.  Only words with a failing pair are merged exactly.  Encoded words are
kept per worker in a bounded table.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import freeing, limit_batches, read
from tabwright.llm.pretokenize import split_texts

#: Encoded words a worker keeps before it starts its table anew.
WORD_TABLE_SIZE = 1_000_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(shifted)}


class MergeTable:
    """A byte-level BPE vocabulary with its ranked merges, read from the text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        symbols = byte_symbols()
        vocab: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *self.added.values()]) + 1
        self.token_bytes: list[bytes] = [b""] * size
        for token, i in vocab.items():
            if token not in self.added:
                self.token_bytes[i] = bytes(symbols[c] for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()

        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.size = size
        keys = left * size + right
        self.pair_rank = {k: r for r, k in reversed([*enumerate(keys.tolist())])}
        self.made = made.tolist()
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        # How each token comes about: the rank of its merge and the two halves; bytes have rank -1.
        self._rank = np.full(size, -1, np.int64)
        self._left, self._right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self._rank[made[::-1]] = np.arange(len(merges))[::-1]
        self._left[made[::-1]], self._right[made[::-1]] = left[::-1], right[::-1]

        self.byte_ids = [0] * 256
        for c, b in symbols.items():
            if c in vocab:
                self.byte_ids[b] = vocab[c]
        # A token may be proposed only if its own bytes merge into it.
        whole = np.ones(size, bool)
        whole[made] = self.compatible(self._left[made], self._right[made], self._rank[made])
        for token in made[np.argsort(self._rank[made])].tolist():
            whole[token] &= whole[self._left[token]] and whole[self._right[token]]
        self.ids = {self.token_bytes[i]: i for i in [*self.byte_ids, *made[whole[made]].tolist()]}
        self.longest: dict[bytes, int] = {}
        for token in self.ids:
            self.longest[token[:3]] = max(self.longest.get(token[:3], 1), len(token))

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], np.iinfo(np.int64).max)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` can stand side by side after all merges below rank ``until``.

        Both tokens' merges are undone from the last to the first.  At each
        step two pieces touch at the border; if their own merge ranks before the
        merges that consumed them, BPE would have joined them across the border.
        """
        never = np.iinfo(np.int64).max
        fine = np.ones(len(a), bool)
        if not len(self._keys):
            return fine
        live = np.arange(len(a))
        x, y = a.astype(np.int64), b.astype(np.int64)
        x_used = np.full(len(a), never) if until is None else until.astype(np.int64)
        y_used = np.full(len(a), never) if until is None else until - 1
        while len(live):
            rank = self._merge_rank(x, y)
            # Merges of one rank run from left to right, hence "<" on the left side and "<=" on the right.
            crossed = (rank != never) & (rank < x_used) & (rank <= y_used)
            fine[live[crossed]] = False
            rx, ry = self._rank[x], self._rank[y]
            go = ~crossed & ((rx >= 0) | (ry >= 0))
            undo_x = rx > ry
            x_used = np.where(undo_x, rx, x_used)[go]
            y_used = np.where(undo_x, y_used, ry)[go]
            x, y, live = np.where(undo_x, self._right[x], x)[go], np.where(undo_x, y, self._left[y])[go], live[go]
        return fine

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        out, at, n, ids, longest = [], 0, len(word), self.ids, self.longest
        while at < n:
            end = min(n, at + longest.get(word[at : at + 3], 2))
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE: join the lowest-ranked pair, leftmost first, until none is left."""
        size, rank_of, made, never = self.size, self.pair_rank.get, self.made, len(self.made)
        tokens = [self.byte_ids[b] for b in word]
        ranks = [rank_of(a * size + b, never) for a, b in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            tokens[at : at + 2] = [made[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of(tokens[at - 1] * size + tokens[at], never)
            if at < len(ranks):
                ranks[at] = rank_of(tokens[at] * size + tokens[at + 1], never)
        return tokens

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of each word as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        proposed = [self.propose(w) for w in raw]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(words)), lengths)
        inner = owner[:-1] == owner[1:]
        pairs, place = np.unique(flat[:-1][inner] * self.size + flat[1:][inner], return_inverse=True)
        fits = self.compatible(pairs // self.size, pairs % self.size)[place] if len(pairs) else np.ones(0, bool)
        failing = set(owner[:-1][inner][~fits].tolist())
        ids = flat.astype("<u4").tobytes()
        ends = (np.cumsum(lengths) * 4).tolist()
        out, start = {}, 0
        for i, (word, end) in enumerate(zip(words, ends)):
            out[word] = np.array(self.merge(raw[i]), "<u4").tobytes() if i in failing else ids[start:end]
            start = end
        return out


class WordEncoder:
    """Encodes texts word by word and remembers words; ``encode_words`` gives the ids of new words."""

    def __init__(self, encode_words, added: dict[str, int]):
        self._encode_words = encode_words
        self._added = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._known: dict[str, bytes] = {}

    def forget(self) -> None:
        """Drop the remembered words."""
        self._known = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        # Special tokens written out in a text become their id at once and split the text there.
        parts = [self._special.split(t) if self._special else [t] for t in texts]
        words, ends = split_texts([p for text in parts for p in text[::2]])
        codes = list(map(self._known.get, words))
        new = {w for w, c in zip(words, codes) if c is None}
        if new:
            encoded = self._encode_words(list(new))
            codes = [encoded[w] if c is None else c for w, c in zip(words, codes)]
            if len(self._known) + len(new) > WORD_TABLE_SIZE:
                self._known = {}
            self._known.update(encoded)
        pieces = iter([b"".join(codes[a:b]) for a, b in zip([0, *ends], ends)])
        return [b"".join([next(pieces) if k % 2 == 0 else self._added[p] for k, p in enumerate(text)]) for text in parts]


@lru_cache(maxsize=2)
def _codec(definition: str) -> tuple[MergeTable, WordEncoder]:
    table = MergeTable(definition)
    return table, WordEncoder(table.encode_words, table.added)


def read_definition(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file (a few MB at most), from any path that Spark can read."""
    return spark.read.text(path if "://" in path else f"file://{path}", wholetext=True).first()[0]


def encode_texts(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    ``definition`` is the text of a byte-level BPE tokenizer file.  Returns one
    row per input row, repeated rows included: the id column, ``token_ids``
    (little-endian unsigned 32-bit integers) and ``decoded`` (the text that the
    ids stand for).  Null and empty texts give no ids and an empty string; other
    columns are ignored, so their names cannot clash.  Special tokens written
    out in a text become their own id, as tokenizer libraries do.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(definition)
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, encoder = _codec(shared.value)
        token = table.token_bytes.__getitem__
        for batch in batches:
            ids = encoder.encode(batch.column("text").to_pylist())
            decoded = [b"".join(map(token, np.frombuffer(i, "<u4").tolist())).decode("utf-8", "replace") for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=["id", "token_ids", "decoded"]
            )
        encoder.forget()

    encoded = source.mapInArrow(freeing(encode), f"id {id_type}, token_ids binary, decoded string")
    return encoded.withColumnRenamed("id", id_column)


def document_tokens(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    encoded = encode_texts(read(spark, base, "documents"), read_definition(spark, tokenizer_file(tokenizer_dir)))
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def tokenizer_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
