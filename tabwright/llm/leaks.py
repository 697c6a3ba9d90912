"""Finds benchmark items in training text with a BM25 index of the items.

Every passage of every document is a query against an inverted index of the
items.  An item's term weights are scaled to add up to 1, so a passage's score
is the share of the item's weight that it contains.  The block-max WAND test
skips what cannot reach the threshold: items of whose rarer terms a passage has
too few, then whole passages by each term's largest weight, then blocks of items by the
largest weight in the block.  Only the rest is scored.  What passes the threshold is verified: enough word triples of the
question and of the answer must stand in the passage.  One changed word breaks three triples, too many of
a short question or answer, so those may also stand there with a few words changed, added or left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import limit_batches, read, unused_name
from tabwright.llm.words import plain_words

K1, B = 1.2, 0.75
#: Least share of an item's weight, and of the triples of its question and answer, in a passage.
SCORE, OVERLAP = 0.6, 0.6
#: Questions and answers of at most so many words count as short.
SHORT = 9
#: Weight of an item's most common terms that the first test does without.
COMMON = 0.4
#: Items in a block, and bytes of item text in one index; more items make more indexes.
BLOCK, INDEX_BYTES = 32, 8 << 20


class ItemIndex:
    """Postings of some items, by term, with the largest weight per term and per block."""

    def __init__(self, items: list[tuple], n_items: int, mean_length: float, frequency: dict[str, int]):
        self.ids = [i for i, _, _ in items]
        self.questions = [q.split() for _, q, _ in items]
        self.answers = [a.split() for _, _, a in items]
        texts = [q + a for q, a in zip(self.questions, self.answers)]
        self.half = max([64, *map(len, texts)])
        self.terms: dict[str, int] = {}
        rows = []
        for item, words in enumerate(texts):
            weights = {}
            for word, count in Counter(words).items():
                rarity = math.log(1 + (n_items - frequency[word] + 0.5) / (frequency[word] + 0.5))
                weights[word] = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * len(words) / mean_length))
            total = sum(weights.values())
            rows.extend((self.terms.setdefault(w, len(self.terms)), item, x / total) for w, x in weights.items())
        rows.sort()
        term, item, weight = (np.array([r[i] for r in rows]) for i in range(3))
        self.items, self.weights = item, weight
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.largest = np.maximum.reduceat(weight, self.first[:-1])
        heads = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (item[1:] // BLOCK != item[:-1] // BLOCK)])
        self.blocks, self.block_largest = item[heads] // BLOCK, np.maximum.reduceat(weight, heads)
        self.first_block = np.searchsorted(term[heads], np.arange(len(self.terms) + 1))
        # An item's pivots are all but its most common terms. A passage that reaches the threshold
        # has at least ``needed`` of their weight, even if it has all the others.
        common = np.array([-frequency[w] for w in self.terms])[term]
        order = np.lexsort((term, common, item))
        reached = np.cumsum(weight[order])
        before = np.r_[0, reached][np.searchsorted(item[order], item[order])]
        pivot = np.sort(order[reached - before >= COMMON])
        self.pivot_items, self.pivot_weights = item[pivot], weight[pivot]
        self.first_pivot = np.searchsorted(term[pivot], np.arange(len(self.terms) + 1))
        self.needed = SCORE - 1 + np.bincount(self.pivot_items, self.pivot_weights, len(self.ids)) - 1e-9

    def candidates(self, terms: np.ndarray) -> list[tuple[int, int, float]]:
        """(passage, item, score) of all pairs that reach the threshold.

        ``terms`` has the term number of each word, -1 for words of no item.
        Passage ``p`` covers the words from ``p * half`` to ``(p + 2) * half``.
        """
        place = np.flatnonzero(terms >= 0)
        term, part, n_items = terms[place], place // self.half, len(self.ids)
        # Pairs of a passage and an item with enough weight in pivots; repeated words count each time.
        rows, items, weights = _expand(term, self.first_pivot, self.pivot_items, self.pivot_weights)
        halves, sums = _sums(part[rows] * n_items + items, weights)
        pairs, sums = _sums(np.concatenate([halves, halves - n_items]), np.concatenate([sums, sums]))
        pairs = pairs[(pairs >= 0) & (sums >= self.needed[pairs % n_items])]
        if not len(pairs):
            return []
        wanted = np.zeros(int(part[-1]) + 2, bool)
        wanted[pairs // n_items] = True
        now, back = wanted[part], wanted[part - 1] & (part > 0)
        passage = np.concatenate([part[now], part[back] - 1])
        passage, term = np.divmod(np.unique(passage * len(self.terms) + np.concatenate([term[now], term[back]])), len(self.terms))
        hopeful = np.bincount(passage, self.largest[term]) >= SCORE
        passage, term = passage[hopeful[passage]], term[hopeful[passage]]
        # Blocks whose largest weights could reach the threshold.
        n_blocks = n_items // BLOCK + 1
        rows, blocks, bounds = _expand(term, self.first_block, self.blocks, self.block_largest)
        keys, sums = _sums(passage[rows] * n_blocks + blocks, bounds)
        pairs = pairs[np.isin(pairs // n_items * n_blocks + pairs % n_items // BLOCK, keys[sums >= SCORE])]
        # Exact scores of the pairs that are left.
        own = np.isin(passage, pairs // n_items)
        passage, term = passage[own], term[own]
        rows, items, weights = _expand(term, self.first, self.items, self.weights)
        kept = np.isin(passage[rows] * n_items + items, pairs)
        keys, sums = _sums(passage[rows][kept] * n_items + items[kept], weights[kept])
        return [(*divmod(k, n_items), x) for k, x in zip(keys[sums >= SCORE].tolist(), sums[sums >= SCORE].tolist())]

    def leaks(self, texts: list[str]) -> list[tuple]:
        """(text's place, item id, score, question overlap, answer overlap) of each item that a text contains.

        All texts are searched at once, laid out so that an empty half passage parts them.
        """
        split = [t.split() for t in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        halves = -(-lengths // self.half) + 1
        firsts = np.cumsum(halves) - halves + 1
        terms = np.full(int(halves.sum() + 1) * self.half, -1, np.int64)
        known = self.terms.get
        for first, words in zip((firsts * self.half).tolist(), split):
            terms[first : first + len(words)] = np.fromiter(map(known, words, repeat(-1)), np.int64, len(words))
        best: dict[tuple[int, int], tuple] = {}
        for passage, item, value in self.candidates(terms):
            text = max(0, int(np.searchsorted(firsts, passage + 1, "right")) - 1)
            at = max(0, passage - int(firsts[text])) * self.half
            own = split[text][at : at + 2 * self.half]
            question, answer = overlap(self.questions[item], own), overlap(self.answers[item], own)
            if question >= OVERLAP and answer >= OVERLAP:
                best[text, item] = max(best.get((text, item), (0,)), (value, question, answer))
        return [(text, self.ids[item], *found) for (text, item), found in best.items()]


def _expand(term: np.ndarray, first: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Postings of each term: the row that asked for it, and the given columns."""
    counts = first[term + 1] - first[term]
    at = np.repeat(first[term] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    return np.repeat(np.arange(len(term)), counts), *(c[at] for c in columns)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, place = np.unique(keys, return_inverse=True)
    return different, np.bincount(place, values, len(different))


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of the part's word triples that the passage has; shorter parts count as one run, empty ones as found.

    For a short part it is the share of words that need no change to find it in the passage, if that is more.
    """
    n = min(3, len(part))
    if not n:
        return 1.0
    wanted = set(zip(*(part[k:] for k in range(n))))
    share = len(wanted & set(zip(*(passage[k:] for k in range(n))))) / len(wanted)
    return max(share, 1 - changes(part, passage) / len(part)) if share < OVERLAP and len(part) <= SHORT else share


def changes(part: list[str], passage: list[str]) -> int:
    """Fewest words to change, add or leave out so that the part stands somewhere in the passage."""
    least = [0] * (len(passage) + 1)
    for k, word in enumerate(part, 1):
        before, least = least, [k]
        for at, other in enumerate(passage):
            least.append(min(before[at] + (word != other), before[at + 1] + 1, least[at] + 1))
    return min(least)


def build_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all items (id, question, answer), each of bounded size; term statistics cover all items."""
    plain = items.select(F.col(items.columns[0]).alias("id"), *[plain_words(F.col(c)).alias(n) for c, n in zip(items.columns[1:], ("question", "answer"))])
    words = F.filter(F.split(F.concat_ws(" ", "question", "answer"), " "), lambda w: w != "")
    plain = plain.withColumn("words", words).where(F.size("words") > 0)
    n_items, mean_length, size = plain.agg(F.count("*"), F.avg(F.size("words")), F.sum(F.length("question") + F.length("answer"))).first()
    if not n_items:
        return
    parts = size // INDEX_BYTES + 1
    part = F.pmod(F.xxhash64("id", "question", "answer"), F.lit(parts))
    frequency = plain.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    for k in range(parts):
        own = plain.where(part == k)
        used = own.select(F.explode("words").alias("word")).distinct()
        counts = {r.word: r.n for r in frequency.join(used, "word").collect()}
        rows = [tuple(r) for r in own.select("id", "question", "answer").distinct().orderBy("id", "question").collect()]
        if rows:
            yield ItemIndex(rows, n_items, mean_length, counts)


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``items`` has three columns: id, question, answer.  Returns the document's id,
    ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap``.  Null and
    empty texts and items match nothing; an item with an empty question or answer is
    judged by the other part; repeated rows each give their own result.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    source = docs.select(F.col(id_column).alias("id"), plain_words(F.col(text_column)).alias("text"))
    kinds = (source.schema["id"].dataType.simpleString(), items.schema[0].dataType.simpleString())
    schema = f"`{id_column}` {kinds[0]}, item_id {kinds[1]}, score double, question_overlap double, answer_overlap double"
    out = spark.createDataFrame([], schema)
    for index in build_indexes(items):
        out = out.unionAll(source.mapInArrow(_search(spark.sparkContext.broadcast(index), out.schema), schema))
    return out


def _search(shared, schema):
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            rows = [(ids[place].as_py(), *leak) for place, *leak in shared.value.leaks(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(arrow)], names=arrow.names)

    return search


def split_items(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Items given as one text: its first half of words is taken as the question, the rest as the answer."""
    words = F.split(plain_words(F.col(text_column)), " ")
    half = F.ceil(F.size(words) / 2).cast("int")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    return benchmark.select(id_column, part(F.lit(1), half).alias("question"), part(half + 1, F.size(words)).alias("answer"))


def drop_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    leak = unused_name(docs, "_leak")
    found = find_leaks(docs, items, id_column).select(F.col(id_column).alias(leak)).distinct()
    return docs.join(found, F.col(id_column).eqNullSafe(F.col(leak)), "left_anti")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read(spark, base, "documents"), split_items(read(spark, base, "benchmark")))
