"""Finds and removes byte strings that repeat an earlier part of the corpus, exactly.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts
earlier, in a document with a smaller id or further up in the same one.

**Dealing out.**  Two equal strings have the same smallest 16-byte hash, so that
value (the anchor) decides which bucket a string goes to, and equal strings always
meet.  Neighbouring strings mostly share their anchor and travel as one piece
of text, so what is shuffled stays a small multiple of the input, compressed.

**Index family.**  In each bucket, every arriving batch of strings gets a
suffix array: its strings' start positions, sorted by the fingerprint of the
``LENGTH`` bytes that follow.  The batch is merge-scanned against the levels
that exist; strings found there are repeats, the rest become a new level, and levels of
about equal size merge, so a bucket holds only logarithmically many.

**Hot passages.**  Each map batch first drops the strings it holds twice.  A
passage that a third of all documents share thus reaches its bucket once per
batch, not once per document.

Fingerprints have 64 bits and are compared only within one bucket of a few
million strings.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.llm.common import freeing, limit_batches, read

LENGTH = 100
#: Bytes of text whose strings share a bucket, and bytes hashed at a time.
BUCKET_BYTES, CHUNK = 2 << 20, 1 << 18
#: Strings that a batch of the index family holds at least.
BATCH_STRINGS = 1 << 17
NULL_ID = -(1 << 63)

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_SHIFT = np.uint64(31)
#: Bits of an anchor that hold its place within a chunk.
_PLACE = np.uint64(2 * CHUNK - 1)


def _mix(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = x * _A
    out += y * _B
    out ^= out >> _SHIFT
    out *= _C
    out ^= out >> _SHIFT
    return out


def _hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every position: the hash of the next 16 bytes, and of the next LENGTH bytes."""
    words = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    h16 = _mix(words[:-8], words[8:])
    h32 = _mix(h16[:-16], h16[16:])
    h64 = _mix(h32[:-32], h32[32:])
    return h16, _mix(h64[: -(LENGTH - 64)], h64[LENGTH - 64 :])


def _anchors(h16: np.ndarray) -> np.ndarray:
    """The smallest 16-byte hash within each string of LENGTH bytes, its low bits replaced by its place.

    With the place in it, strings that share one occurrence of their anchor have
    equal values, and those around the next occurrence, as in periodic text, others.
    """
    low = h16 & ~_PLACE | np.arange(len(h16), dtype=np.uint64)
    width, span = 1, LENGTH - 16 + 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[: len(low) - (span - width)], low[span - width :])


def _strings(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and placed anchor of each string of LENGTH bytes in ``text``."""
    n = len(text) - LENGTH + 1
    prints, anchors = np.empty(n, np.uint64), np.empty(n, np.uint64)
    for at in range(0, n, CHUNK):
        end = min(n, at + CHUNK)
        h16, prints[at:end] = _hashes(text[at : end + LENGTH - 1])
        anchors[at:end] = _anchors(h16)
    return prints, anchors


def _later_copies(prints: np.ndarray) -> np.ndarray:
    """True where an equal fingerprint stands further left."""
    order = np.argsort(prints)
    ranked = prints[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    later = np.zeros(len(ranked), bool)
    if not new.all():
        heads = np.flatnonzero(new)
        later[order] = np.repeat(np.diff(np.append(heads, len(ranked))) > 1, np.diff(np.append(heads, len(ranked))))
        later[np.minimum.reduceat(order, heads)] = False
    return later


def _ranges(mask: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last+1 position of each run of True, runs also ending where ``cut`` is True."""
    begins = mask.copy()
    begins[1:] &= ~mask[:-1] | cut[1:]
    ends = mask.copy()
    ends[:-1] &= ~mask[1:] | cut[1:]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def deal_strings(ids: np.ndarray, texts: list[bytes], n_buckets: int) -> Iterator[tuple[int, bytes]]:
    """Pack the strings of one batch of documents by bucket, without those the batch holds earlier.

    Repeats within the batch are passed on as spans, in a pack of their own.
    """
    order = np.argsort(ids, kind="stable").tolist()
    ids, texts = ids[order], [texts[i] for i in order]
    data = b"".join(texts)
    if len(data) < LENGTH:
        return
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    prints, anchors = _strings(np.frombuffer(data, np.uint8))
    n = len(prints)
    inside = np.ones(n + 1, np.int8)
    for end in np.unique(ends[:-1]).tolist():  # strings must not run over the end of their document
        inside[max(0, end - LENGTH + 1) : end] = 0
    inside = inside[:n].astype(bool)
    boundary = np.zeros(n, bool)
    boundary[begins[begins < n]] = True
    moves = boundary.copy()
    moves[1:] |= anchors[1:] != anchors[:-1]
    first, last = _ranges(inside, moves)
    may = _spread(first, last, _repeated_values(anchors[first] & ~_PLACE))
    later = np.zeros(n, bool)
    later[may] = _later_copies(prints[may])

    first, last = _ranges(later, boundary)
    if len(first):
        doc = np.searchsorted(begins, first, "right") - 1
        yield int(ids[doc[0]]) % n_buckets, _pack(ids[doc], first - begins[doc], last - first, b"")

    first, last = _ranges(inside & ~later, moves)
    bucket = (((anchors[first] & ~_PLACE) * _A) >> np.uint64(20)) % np.uint64(n_buckets)
    by_bucket = np.argsort(bucket, kind="stable")
    first, last, bucket = first[by_bucket], last[by_bucket], bucket[by_bucket].astype(np.int64)
    doc = np.searchsorted(begins, first, "right") - 1
    heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, int)
    for a, b in zip(heads.tolist(), [*heads[1:].tolist(), len(bucket)]):
        pieces = b"".join([data[i:j] for i, j in zip(first[a:b].tolist(), (last[a:b] + LENGTH - 1).tolist())])
        yield int(bucket[a]), _pack(ids[doc[a:b]], first[a:b] - begins[doc[a:b]], last[a:b] - first[a:b], pieces)


def _repeated_values(values: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[place] > 1


def _spread(first: np.ndarray, last: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """All positions of the chosen ranges, in order."""
    first, counts = first[chosen], (last - first)[chosen]
    return np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def _pack(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, text: bytes) -> bytes:
    """Runs of strings (document, first start, number of strings) and their text, compressed."""
    head = struct.pack("<q", len(ids)) + ids.astype("<i8").tobytes() + starts.astype("<u4").tobytes() + counts.astype("<u4").tobytes()
    return zstandard.ZstdCompressor(level=3).compress(head + text)


def _unpack(pack: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    raw = zstandard.ZstdDecompressor().decompress(pack)
    n = struct.unpack_from("<q", raw)[0]
    at = 8 + 16 * n
    return np.frombuffer(raw, "<i8", n, 8), np.frombuffer(raw, "<u4", n, 8 + 8 * n), np.frombuffer(raw, "<u4", n, 8 + 12 * n), raw[at:]


class IndexFamily:
    """The suffix arrays of one bucket: levels of sorted fingerprints with the earliest place of each."""

    def __init__(self):
        self.ids = self.starts = np.zeros(0, np.int64)
        self.repeated = np.zeros(0, bool)
        self.run_ends: list[np.ndarray] = []
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, text: bytes) -> None:
        """Take in a batch of runs of strings and mark what repeats."""
        counts = counts.astype(np.int64)
        total, base = int(counts.sum()), len(self.ids)
        before = np.cumsum(counts) - counts
        step = np.arange(total) - np.repeat(before, counts)
        at = np.repeat(before + (LENGTH - 1) * np.arange(len(counts)), counts) + step
        prints = np.empty(len(text) - LENGTH + 1, np.uint64)
        view = np.frombuffer(text, np.uint8)
        for a in range(0, len(prints), CHUNK):
            prints[a : a + CHUNK] = _hashes(view[a : a + CHUNK + LENGTH - 1])[1]
        prints = prints[at]
        self.ids = np.append(self.ids, np.repeat(ids, counts))
        self.starts = np.append(self.starts, np.repeat(starts.astype(np.int64), counts) + step)
        self.repeated = np.append(self.repeated, np.zeros(total, bool))

        order = np.argsort(prints)
        keys, places = self._keep_first(prints[order], order + base)
        for level, (known, where) in enumerate(self.levels):
            found = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            seen = known[found] == keys
            if not seen.any():
                continue
            old, new = where[found[seen]], places[seen]
            earlier = self._before(new, old)
            self.repeated[np.where(earlier, old, new)] = True
            where[found[seen]] = np.where(earlier, new, old)
            keys, places = keys[~seen], places[~seen]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(keys):
            known, where = self.levels.pop()
            merged = np.concatenate([known, keys])
            order = np.argsort(merged, kind="stable")  # two sorted runs: a linear merge
            keys, places = merged[order], np.concatenate([where, places])[order]
        if len(keys):
            self.levels.append((keys, places))

    def _before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.ids[a] < self.ids[b]) | ((self.ids[a] == self.ids[b]) & (self.starts[a] < self.starts[b]))

    def _keep_first(self, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of equal keys keep the earliest place and mark the others."""
        same = np.zeros(len(keys), bool)
        same[1:] = keys[1:] == keys[:-1]
        if not same.any():
            return keys, places
        group = np.cumsum(~same)
        member = same.copy()
        member[:-1] |= same[1:]
        some = np.flatnonzero(member)
        order = np.lexsort((self.starts[places[some]], self.ids[places[some]], group[some]))
        places[some] = places[some[order]]
        self.repeated[places[same]] = True
        return keys[~same], places[~same]

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of repeated strings: document, start and end in bytes."""
        cut = np.ones(len(self.ids), bool)
        cut[1:] = (self.ids[1:] != self.ids[:-1]) | (self.starts[1:] != self.starts[:-1] + 1)
        first, last = _ranges(self.repeated, cut)
        return self.ids[first], self.starts[first], self.starts[last - 1] + LENGTH


def search_bucket(packs: list[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated spans among all runs of strings of one bucket.

    Strings can only be equal if their anchors are, so runs whose anchor no
    other run has are set aside before the suffix arrays are built.
    """
    anchors = [_run_anchors(counts, text) for _, _, counts, text in packs]
    repeated = _repeated_values(np.concatenate([np.zeros(0, np.uint64), *anchors]))
    family, waiting, size, at = IndexFamily(), [], 0, 0
    for ids, starts, counts, text in packs:
        keep = repeated[at : at + len(ids)]
        at += len(ids)
        if keep.any():
            ends = np.cumsum(counts.astype(np.int64) + LENGTH - 1)
            begins = ends - counts - (LENGTH - 1)
            pieces = [text[a:b] for a, b in zip(begins[keep].tolist(), ends[keep].tolist())]
            waiting.append((ids[keep], starts[keep], counts[keep], b"".join(pieces)))
            size += int(counts[keep].sum())
        if size >= BATCH_STRINGS:
            family.add(*(np.concatenate([w[i] for w in waiting]) for i in range(3)), b"".join([w[3] for w in waiting]))
            waiting, size = [], 0
    if waiting:
        family.add(*(np.concatenate([w[i] for w in waiting]) for i in range(3)), b"".join([w[3] for w in waiting]))
    return family.spans()


def _run_anchors(counts: np.ndarray, text: bytes) -> np.ndarray:
    """The anchor that the strings of each run share: the smallest hash in its first string."""
    view = np.frombuffer(text, np.uint8)
    begins = np.cumsum(counts.astype(np.int64) + LENGTH - 1) - counts - (LENGTH - 1)
    words = np.ndarray((len(view) - 7,), "<u8", view, 0, (1,))
    low = _mix(words[:-8], words[8:])
    edges = np.column_stack([begins, begins + LENGTH - 15]).ravel()
    return np.minimum.reduceat(np.append(low, np.uint64(0)), edges)[::2] & ~_PLACE


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The repeated byte ranges of every document that has some.

    Returns ``key`` (the id; a null id counts as the smallest) and ``spans``,
    an array of ``start * 2**32 + end`` in any order, which may overlap.  Null texts
    count as empty.  Ids should be unique; rows that share one are taken
    as copies of one document, so that a byte goes from all of them where it
    repeats in any.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    source = docs.select(_key(F.col(id_column)).alias("id"), F.col(text_column).cast("string").cast("binary").alias("text")).where(F.length("text") >= LENGTH)
    total = source.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    n_buckets = total // BUCKET_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packs = list(deal_strings(batch.column("id").to_numpy(), batch.column("text").to_pylist(), n_buckets))
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in packs], pa.int64()), pa.array([p for _, p in packs], pa.binary())], names=["bucket", "pack"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, packs = None, []
        for batch in batches:
            for own, pack in zip(batch.column("bucket").to_pylist(), batch.column("pack")):
                if own != bucket:
                    yield _span_rows(*search_bucket(packs))
                    bucket, packs = own, []
                ids, starts, counts, text = _unpack(pack.as_py())
                if text:
                    packs.append((ids, starts, counts, text))
                else:
                    yield _span_rows(ids, starts.astype(np.int64), starts.astype(np.int64) + counts + LENGTH - 1)
        yield _span_rows(*search_bucket(packs))

    packs = source.mapInArrow(freeing(deal), "bucket bigint, pack binary")
    found = packs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(freeing(find), "key bigint, span bigint")
    return found.groupBy("key").agg(F.collect_list("span").alias("spans"))


def _span_rows(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array((starts << 32) + ends, pa.int64())], names=["key", "span"])


def _key(column: Column) -> Column:
    return F.coalesce(column.cast("bigint"), F.lit(NULL_ID))


def merge_spans(spans: np.ndarray | None) -> list[tuple[int, int]]:
    """Maximal runs covered by packed spans, in order; touching runs become one."""
    out: list[list[int]] = []
    for start, end in sorted((s >> 32, s & 0xFFFFFFFF) for s in ([] if spans is None else spans.tolist())):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def cut(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    """``data`` without the given runs."""
    return b"".join([data[a:b] for a, b in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(data)])])


def cut_characters(data: bytes, runs: list[tuple[int, int]]) -> str:
    """``data`` without the characters that lie wholly in the given runs."""
    whole = []
    for start, end in runs:
        while start < end and data[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        whole.append((start, end))
    return cut(data, whole).decode("utf-8", "replace")


CUT = T.StructType([T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())])


@F.pandas_udf(CUT)
def cut_repeats(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Sizes and the remaining bytes of each text without its spans."""
    rows = []
    for t, s in zip(text, spans):
        data = (t or "").encode()
        runs = [(a, min(b, len(data))) for a, b in merge_spans(s) if a < len(data)]
        rows.append((len(data), sum(b - a for a, b in runs), len(runs), cut(data, runs)))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


@F.pandas_udf(T.StringType())
def text_without(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without the characters that its spans cover."""
    return pd.Series([t if s is None else cut_characters(t.encode(), [(a, min(b, len(t.encode()))) for a, b in merge_spans(s)]) for t, s in zip(text, spans)], dtype=object)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each text cut down to what no earlier text holds; all rows and other columns stay.

    Characters go only if all their bytes repeat.  Texts without repeats,
    null and empty ones included, stay as they are.
    """
    spans = repeated_spans(docs, id_column, text_column)
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    joined = docs.alias("d").join(spans.alias("s"), _key(F.col(f"d.`{id_column}`")) == F.col("s.key"), "left")
    text = F.when(F.col("s.spans").isNull(), F.col(f"d.`{text_column}`")).otherwise(text_without(F.col(f"d.`{text_column}`"), F.col("s.spans")))
    return joined.select(*[text.alias(text_column) if c == text_column else column for c, column in zip(docs.columns, columns)])


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Bytes, removed bytes, removed runs and the digest of what remains, of every document."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    joined = docs.join(repeated_spans(docs), _key(F.col("doc_id")) == F.col("key"), "left")
    done = joined.select("doc_id", cut_repeats("text", "spans").alias("c"))
    return done.select("doc_id", "c.n_bytes", "c.n_removed", "c.n_spans", F.sha2("c.kept", 256).alias("kept_sha256"))
