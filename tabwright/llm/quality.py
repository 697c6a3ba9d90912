"""Quality filter by importance resampling.

Two generative models over hashed single words and word pairs, one of the target
text (documents labelled good and not toxic) and one of the whole corpus, give each
document the logarithm of how much more likely it is under the target model.
Both count in how many documents a feature occurs, so one document that repeats a
word a thousand times does not bend them.
Gumbel noise on top of it turns the ``k`` largest values into a weighted sample
without replacement.

Rare features would add noise, so counts are smoothed, and a feature whose
count in the target text lies within the noise of what the corpus model
expects counts as equally likely in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import freeing, limit_batches, materialize, read, unused_name
from tabwright.llm.words import mixed, word_hashes, words_and_marks

#: Hash buckets for single words; as many again for word pairs.
BUCKETS = 1 << 18
#: Bucket of the mark for texts that mostly repeat their word pairs, and the number of all buckets.
REPETITIVE, ALL_BUCKETS = 2 * BUCKETS, 2 * BUCKETS + 1
#: The mark weighs as much as so many words.
REPETITIVE_WEIGHT = 4
#: The target model is fitted on at most this many labelled documents, chosen by hash of their id.
TARGET_DOCUMENTS = 50_000
SMOOTHING, NOISE = 0.5, 2.0
#: Documents down to this log ratio count as plausible target text; their number is the sample size.
PLAUSIBLE = -3.0
#: Weights are raised to this power, which keeps the draw close to the ranking.
SHARPNESS = 4.0


def features(text: str) -> np.ndarray:
    """Buckets of a text's words and pairs of neighbouring words, each as often as it occurs.

    A text of at least eight pairs, half of them repeats, gives each bucket
    once and the mark for repetitive text.
    """
    words = word_hashes(text.split())
    single = (words >> np.uint64(13)) % np.uint64(BUCKETS)
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:]) % np.uint64(BUCKETS) + np.uint64(BUCKETS)
    found = np.concatenate([single, pairs]).astype(np.int64)
    if len(words) >= 8 and 2 * len(np.unique(pairs)) <= len(words):
        return np.append(np.unique(found), [REPETITIVE] * REPETITIVE_WEIGHT)
    return found


def fit(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Log ratio of target to corpus model for every bucket.

    The corpus model counts every document.  ``target_ids`` has one column of
    ids, at most TARGET_DOCUMENTS of which are used.
    """
    limit_batches(docs.sparkSession)
    name = target_ids.columns[0]
    chosen = target_ids.where(F.col(name).isNotNull()).distinct().orderBy(F.xxhash64(name), name).limit(TARGET_DOCUMENTS).select(F.col(name).alias("_id"), F.lit(True).alias("target"))
    # At most TARGET_DOCUMENTS ids are broadcast.
    source = docs.select(F.col(id_column).alias("_id"), words_and_marks(F.col(text_column)).alias("text")).join(F.broadcast(chosen), "_id", "left").select("text", "target")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the documents.
        corpus, target = np.zeros(ALL_BUCKETS + 1, np.int64), np.zeros(ALL_BUCKETS + 1, np.int64)
        for batch in batches:
            for text, is_target in zip(batch.column("text").to_pylist(), batch.column("target").to_pylist()):
                found = np.append(np.unique(features(text)), ALL_BUCKETS)
                corpus[found] += 1
                if is_target:
                    target[found] += 1
        used = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(corpus[used]), pa.array(target[used])], names=["bucket", "corpus", "target"])

    counts = source.mapInArrow(freeing(count), "bucket bigint, corpus bigint, target bigint").groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
    found = counts.toArrow()  # one row per bucket at most
    corpus, target = np.zeros(ALL_BUCKETS + 1), np.zeros(ALL_BUCKETS + 1)
    at = found.column("bucket").to_numpy()
    corpus[at], target[at] = found.column("corpus").to_numpy(), found.column("target").to_numpy()
    expected = corpus * (target[-1] / max(1.0, corpus[-1]))
    ratio = np.log((target + SMOOTHING) / (expected + SMOOTHING))
    ratio[np.abs(target - expected) < NOISE * np.sqrt(expected + 1)] = 0
    return ratio.astype(np.float32)


def score(docs: DataFrame, ratio: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``log_ratio`` of every document; null and empty texts have no features and get 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)
    source = docs.select(F.col(id_column).alias("id"), words_and_marks(F.col(text_column)).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            values = [float(model[features(t)].sum(dtype=np.float64)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.float64())], names=["id", "log_ratio"])

    return source.mapInArrow(freeing(weigh), f"id {source.schema['id'].dataType.simpleString()}, log_ratio double")


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the key and the seed alone, so a repeated task draws the same."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, or the smallest if there are fewer, from a few passes that each count values in 1,000 ranges."""
    low, high, count = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= count:
        return low
    above = 0
    while high > low and (width := (high - low) / 1000) > abs(high) * 1e-12:
        part = df.where(F.col(column).between(low, high))
        bins = dict(part.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("b")).agg(F.struct(F.count("*"), F.min(column), F.max(column))).collect())
        for b in sorted(bins, reverse=True):
            if above + bins[b][0] >= k:
                low, high = bins[b][1], bins[b][2]
                break
            above += bins[b][0]
    return low


def resample(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int | None = None, seed: int = 0) -> DataFrame:
    """The sampled documents' ids with ``log_ratio``.

    ``size`` is the number of documents to draw; without it, as many are drawn
    as look like target text.  Rows that share an id draw the same noise, and
    ties at the border all stay.  Without target documents nothing can be told apart
    and all rows stay.
    """
    scores = score(docs, fit(docs, target_ids, id_column, text_column), id_column, text_column)
    drawn = materialize(scores.withColumn("_key", F.col("log_ratio") * SHARPNESS + gumbel(F.col("id"), seed)), "resample")
    if size is None:
        size = drawn.where(F.col("log_ratio") >= PLAUSIBLE).count()
    kept = drawn.where(F.col("_key") >= kth_largest(drawn, "_key", size)) if size else drawn.limit(0)
    return kept.select(F.col("id").alias(id_column), "log_ratio")


def good_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic; a null label does not count as good."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def keep_sampled(docs: DataFrame, target_ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that importance resampling draws, with all their columns."""
    name = unused_name(docs, "_kept")
    kept = resample(docs, target_ids, id_column).select(F.col(id_column).alias(name))
    return docs.join(kept, F.col(id_column).eqNullSafe(F.col(name)), "left_semi")


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """Documents drawn by importance resampling towards the good labelled ones, with their log ratio."""
    return resample(read(spark, base, "documents"), good_ids(read(spark, base, "labels")))
