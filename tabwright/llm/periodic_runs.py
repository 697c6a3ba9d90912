"""Periodic runs in the words of a text: phrases that loop, found by block convolution.

A *run* is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) of at least two periods and ``LEAST`` words that no neighbouring word extends.
A run of period ``q`` repeats every short block in it at distance ``q``.  So at
every dyadic scale the text is cut into blocks, and the sum of squared differences
between a block and each place of the window after it comes from one convolution;
where it is zero, the block occurs again.  The convolutions are number-theoretic
transforms, exact in integers modulo a prime.  Each distance found seeds a
comparison of the words themselves, which yields the run's exact ends.

All texts of an Arrow batch are searched as one sequence in which no two texts
share a word, so that short texts do not cost a transform each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import freeing, limit_batches

#: Fewest words of a run.
LEAST = 12
#: Blocks of the smallest scale, which seeds all periods below 4 * SMALLEST.
SMALLEST = 4
#: Blocks of larger scales are compared by their first so many words, which bounds the transforms.
LONGEST_BLOCK = 1 << 13
#: Numbers transformed at a time.
CHUNK = 1 << 20

#: A prime of the form k * 2**23 + 1 with its smallest primitive root.
PRIME, ROOT = 998244353, 3
_P = np.uint64(PRIME)


def transform(values: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row modulo PRIME; the row length is a power of two."""
    rows, size = values.shape
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, PRIME - 2, PRIME)
    # Halves are combined from small to large; ``out`` holds (row, element, group).
    out = values.reshape(rows, 1, size)
    while out.shape[2] > 1:
        half = out.shape[2] // 2
        length = out.shape[1]
        powers = _powers(pow(root, size // (2 * length), PRIME), length)
        even, odd = out[:, :, :half], out[:, :, half:] * powers[None, :, None] % _P
        out = np.concatenate([even + odd, even + (_P - odd)], axis=1)
        out %= _P
    out = out.reshape(rows, size)
    return out * np.uint64(pow(size, PRIME - 2, PRIME)) % _P if inverse else out


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... count - 1, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % _P])
    return out[:count]


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row, at which places of its window the block has no mismatch.

    ``sum((b - w)**2)`` over the block is ``sum(b*b) + sum(w*w) - 2 * sum(b*w)``, and the
    last sum is a correlation for all places at once.  Zero modulo the prime is necessary
    for a match; the seeds are compared word by word afterwards.
    """
    length, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    size = 1 << (windows.shape[1] - 1).bit_length()
    padded = np.zeros((len(blocks), size), np.uint64)
    padded[:, :length] = blocks[:, ::-1]
    wide = np.zeros((len(windows), size), np.uint64)
    wide[:, : windows.shape[1]] = windows
    products = transform(transform(padded) * transform(wide) % _P, inverse=True)[:, length - 1 : length - 1 + places]
    squares = np.cumsum(np.pad(windows * windows % _P, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
    own = (blocks * blocks % _P).sum(1, dtype=np.uint64)[:, None]
    return (own + squares[:, length : length + places] - squares[:, :places]) % _P == 2 * products % _P


def live_blocks(next_same: np.ndarray, length: int, step: int, reach: int) -> np.ndarray:
    """Starts of blocks whose every word occurs again less than ``reach`` words later; no other can recur in time."""
    near = np.concatenate([[0], np.cumsum(next_same < reach)])
    starts = np.arange(0, len(next_same) - length + 1, step)
    return starts[near[starts + length] - near[starts] == length]


def matching_stretch(codes: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The widest range around ``at`` in which every word equals the one ``distance`` later; empty if that at ``at`` differs."""
    end, step, top = at, 16, len(codes) - distance
    while end < top:
        stop = min(top, end + step)
        differs = codes[end:stop] != codes[end + distance : stop + distance]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = stop, 2 * step
    start, step = at, 16
    while start > 0 and end > at:
        stop = max(0, start - step)
        differs = (codes[stop:start] != codes[stop + distance : start + distance])[::-1]
        if differs.any():
            start -= int(differs.argmax())
            break
        start, step = stop, 2 * step
    return start, end


def covered_until(runs: dict[tuple[int, int], int], longest_period: int, starts: np.ndarray) -> np.ndarray:
    """For each place, the furthest end of the runs of short period that start at or before it (0: none)."""
    covered = np.array(sorted((s, s + n) for (s, n), q in runs.items() if q <= longest_period), np.int64).reshape(-1, 2)
    ends = np.concatenate([[0], np.maximum.accumulate(covered[:, 1])])
    return ends[np.searchsorted(covered[:, 0], starts, "right")]


def seeds(codes: np.ndarray, next_same: np.ndarray, longest: int, runs: dict[tuple[int, int], int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per scale, the starts of blocks and the distances at which they occur again, by distance.

    ``runs`` holds what the scales before found.  Where a block and its whole window lie in a run
    whose period is not longer than the block, every longer period there is a multiple of it.
    """
    scale = SMALLEST
    while True:
        small = scale == SMALLEST
        low, high = (1 if small else 2 * scale), 4 * scale
        if 2 * low > longest:
            return
        length = min(scale, LONGEST_BLOCK)
        step = scale // 2 if small else scale
        starts = live_blocks(next_same, length, step, high)
        until = covered_until(runs, length, starts)
        open_ = starts + high + length > until
        starts, until = starts[open_], until[open_]
        found = []
        for first in range(low, high, LONGEST_BLOCK):
            places = min(LONGEST_BLOCK, high - first)
            width = places + length - 1
            group = max(1, CHUNK // (1 << (width - 1).bit_length()))
            for at in range(0, len(starts), group):
                part = starts[at : at + group]
                blocks = codes[part[:, None] + np.arange(length)]
                # Behind the last word stands 0, which no word has.
                places_of = part[:, None] + first + np.arange(width)
                windows = np.where(places_of < len(codes), codes[np.minimum(places_of, len(codes) - 1)], np.uint64(0))
                row, place = np.nonzero(occurrences(blocks, windows))
                begin, distance = part[row], place + first
                new = begin + distance + length > until[at : at + group][row]
                found.append((begin[new], distance[new]))
        if found:
            begin, distance = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((begin, distance))
            begin, distance = begin[order], distance[order]
            # Blocks in a row that recur at one distance lie in one stretch; its first block will do.
            heads = np.ones(len(begin), bool)
            if length == scale:
                heads[1:] = (begin[1:] != begin[:-1] + step) | (distance[1:] != distance[:-1])
            yield begin[heads], distance[heads]
        scale *= 2


def find_runs(codes: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs of a sequence as ``(start, length, period)``, by start, then period.

    ``codes`` are word numbers from 1; no run is longer than ``longest``.
    """
    if longest < LEAST:
        return []
    order = np.argsort(codes, kind="stable")
    next_same = np.full(len(codes), len(codes))
    same = codes[order[1:]] == codes[order[:-1]]
    next_same[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs: dict[tuple[int, int], int] = {}
    for starts, distances in seeds(codes, next_same, longest, runs):
        last, done = 0, -1
        for at, distance in zip(starts.tolist(), distances.tolist()):
            if distance == last and at < done:
                continue
            start, end = matching_stretch(codes, at, distance)
            last, done = distance, max(end, at + 1)
            length = end - start + distance
            # Distances rise, so a stretch found before has a smaller period.
            if end - start >= distance and length >= LEAST:
                runs.setdefault((start, length), distance)
    return sorted((start, length, period) for (start, length), period in runs.items())


def word_codes(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, their numbers in one row, and where each text starts; no two texts share a number."""
    words = [t.split() for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for text in words for w in text), np.int64, int(starts[-1]))
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    return words, pd.factorize(text_of * max(1, len(numbers)) + codes)[0].astype(np.uint64) + np.uint64(1), starts


def keep_first_periods(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(change[:-1]).tolist()) if n == 0]


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Words are separated by ASCII white space.  Returns one row per input row, repeated
    rows and ids included: the id column, ``n_words``, ``runs`` (an array of ``start, length,
    period`` in words from 0, by start, then period) and ``collapsed`` (the words left, joined by one
    blank).  Null and blank texts have no words and no runs; other columns are ignored, so
    their names cannot clash.
    """
    limit_batches(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"))
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, codes, starts = word_codes(batch.column("text").to_pylist())
            found = find_runs(codes, int(np.diff(starts).max(initial=0)))
            own: list[list[tuple[int, int, int]]] = [[] for _ in words]
            for (start, length, period), i in zip(found, (np.searchsorted(starts, [r[0] for r in found], "right") - 1).tolist()):
                own[i].append((start - int(starts[i]), length, period))
            kept = [b" ".join(keep_first_periods(w, r) if r else w).decode() for w, r in zip(words, own)]
            runs = pa.array([[{"start": s, "length": n, "period": q} for s, n, q in r] for r in own], run_type)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(starts)), runs, pa.array(kept, pa.string())], names=["id", "n_words", "runs", "collapsed"])

    id_type = source.schema["id"].dataType.simpleString()
    out = source.mapInArrow(freeing(search), f"id {id_type}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return out.withColumnRenamed("id", id_column)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smallest period; without runs its columns are null.
    """
    found = collapse_runs(docs)
    # The greatest (length, -start, -period) is the longest run.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("top"), lines.alias("lines")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("top.s")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.p")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.p")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
