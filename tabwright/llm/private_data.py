"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find what is certain.  Looser ones propose more: addresses written
with ``(at)``, phone numbers without a country code, cards inside longer rows of digits.
Gradient-boosted trees learn from the certain finds what such data looks like, from its
format and the text around it, but without the mark that made it certain (the plus sign of a phone number, say).  A
threshold per kind, set on documents kept out of the training, then decides which proposals count.

Everything runs as SQL functions inside the row of a document.  The trees are fitted on
the counts of different feature vectors, a small table however many texts there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.common import materialize, read

KINDS = ["email", "ip", "card", "phone"]

#: Certain finds.  Possessive quantifiers and the look behind keep long texts linear; they change no match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Proposals.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])(?<![0-9][ ().-]{1,2})[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![ ().-]{0,2}[0-9])",
}
#: A text without a match for this has no proposal of the kind, which spares most texts the slower patterns.
NEEDS = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]\]?\.[0-9]|\[\.\]", "card": "[0-9]{4}[ -]?[0-9]{4}", "phone": "[0-9]{2}"}
CUES = r"(?i)(?:mail|contact|write to|tel|phone|call|mobile|fax|host|server|address|card|visa|pay)[^\p{L}]*\z"

#: Share of certain finds that proposals above the threshold must reach on the documents kept out.
PRECISION = 0.9
TREES, DEPTH = 12, 3
BLOCK = 256


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` may mention it often."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sum_of(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda total, n: total + n)


def totals_before(lengths: Column) -> Column:
    """For each element of an array of integers, the sum of those before it, by sums of blocks first."""

    def by_blocks(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
        sums = F.transform(numbers, lambda b: sum_of(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))
        earlier = with_value(sums, lambda s: F.transform(numbers, lambda b: sum_of(F.slice(s, F.lit(1), b))))
        inside = lambda i: sum_of(F.slice(values, i - i % BLOCK + 1, i % BLOCK))
        return with_value(earlier, lambda e: F.transform(values, lambda _, i: F.get(e, F.floor(i / BLOCK).cast("int")) + inside(i)))

    return with_value(lengths, by_blocks)


def matches(text: Column, pattern: str) -> Column:
    """All matches, left to right, with ``start`` and ``end`` in characters and the text right before and after."""
    parts = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))

    def place(p: Column) -> Column:
        # Before match i stand i + 1 pieces of other text and i matches.
        steps = F.transform(p["found"], lambda m, i: F.length(F.get(p["between"], i)) + F.length(m))
        return with_value(totals_before(steps), lambda before: F.transform(p["found"], lambda m, i: with_value(
            F.get(before, i) + F.length(F.get(p["between"], i)),
            lambda start: F.struct(
                start.alias("start"), (start + F.length(m)).alias("end"), m.alias("value"),
                F.right(F.get(p["between"], i), F.lit(24)).alias("before"), F.left(F.get(p["between"], i + 1), F.lit(1)).alias("after"),
            ),
        )))

    return with_value(parts, place)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits, every second one from the right doubled and cast out of nines, add up to a multiple of ten."""
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return sum_of(F.filter(each, lambda d: d.isNotNull())) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The condition beyond its pattern that a certain find of ``kind`` meets."""
    if kind == "ip":
        return value.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(digits(value)).between(13, 19) & passes_luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


def features(kind: str, m: Column) -> list[Column]:
    """Format and surroundings of a proposal as small whole numbers."""
    # Without what marks a certain find: the country code, and disguised dots and at signs.
    plain = F.regexp_replace(F.regexp_replace(m["value"], r"^\+[0-9]{1,3}[ .-]*(?=[(0-9])", ""), r" ?[(\[](?:at|dot|\.)[)\]] ?", ".")
    groups = F.filter(F.split(plain, "[^0-9]+"), lambda g: g != "")
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    return [
        F.lit(KINDS.index(kind)),
        F.least(F.length(digits(plain)), F.lit(20)),
        F.least(F.size(groups), F.lit(6)),
        F.least(F.coalesce(F.length(F.get(groups, F.size(groups) - 1)), F.lit(0)), F.lit(8)),
        F.least(F.coalesce(F.length(F.get(groups, F.lit(0))), F.lit(0)), F.lit(8)),
        flag(plain.contains("(")), flag(plain.contains(".")), flag(plain.contains("-")),
        flag(m["before"].rlike(r"[\p{L}\p{N}_]\z")), flag(m["after"].rlike(r"[\p{L}\p{N}_]")), flag(m["before"].rlike(CUES)),
        flag(passes_luhn(digits(plain))) if kind == "card" else F.lit(0),
    ]


N_FEATURES = 12


def proposals(text: Column, kind: str) -> Column:
    """Proposals of one kind: place, features, and whether the value alone is a certain find."""
    certain = lambda m: m["value"].rlike(f"^(?:{STRICT[kind]})$") & is_valid(kind, m["value"])
    usable = lambda m: F.lit(True)
    if kind == "ip":
        usable = lambda m: is_valid(kind, F.regexp_replace(m["value"], r"[\[\]]", ""))
    if kind == "card":
        usable = lambda m: F.length(digits(m["value"])).between(13, 19)
    found = F.transform(F.filter(matches(text, LOOSE[kind]), usable), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.coalesce(certain(m), F.lit(False)).alias("certain"), F.array(*features(kind, m)).alias("features")
    ))
    return F.when(text.rlike(NEEDS[kind]), found).otherwise(F.array().cast(PROPOSALS))


PROPOSALS = "array<struct<kind:string,start:int,end:int,certain:boolean,features:array<int>>>"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def certain_spans(text: Column, kind: str) -> Column:
    found = F.filter(matches(text, STRICT[kind]), lambda m: is_valid(kind, m["value"]))
    spans = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.when(text.rlike(NEEDS[kind]), spans).otherwise(F.array().cast(SPANS))


def tree_value(node, feature: Callable[[int], Column]) -> Column:
    """A fitted regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(feature(split.featureIndex()) <= split.threshold(), tree_value(node.leftChild(), feature)).otherwise(tree_value(node.rightChild(), feature))


def fit_score(found: DataFrame) -> tuple[Callable[[Column], Column], dict[str, float]] | None:
    """A score for feature arrays and the threshold that each kind must exceed, or None where there is nothing to tell apart.

    ``found`` has ``id`` and ``proposals``.  Four fifths of the ids train the trees, the others set the thresholds.
    """
    each = found.select(F.pmod(F.xxhash64("id"), F.lit(5)).alias("fold"), F.explode("proposals").alias("p"))
    counts = each.groupBy((F.col("fold") == 0).alias("held_out"), "p.kind", "p.features", F.col("p.certain").cast("double").alias("label")).agg(F.count("*").cast("double").alias("n"))
    columns = [F.get("features", F.lit(i)).cast("double").alias(f"f{i}") for i in range(N_FEATURES)]
    vectors = materialize(counts.select("held_out", "kind", "features", "label", "n", *columns), "private-data")
    train = vectors.where("not held_out")
    if train.select("label").distinct().count() < 2:
        return None
    assembled = VectorAssembler(inputCols=[f"f{i}" for i in range(N_FEATURES)], outputCol="x").transform(train.coalesce(1))
    model = GBTClassifier(featuresCol="x", labelCol="label", weightCol="n", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=0, checkpointInterval=-1).fit(assembled)
    trees = [(weight, tree._java_obj.rootNode()) for weight, tree in zip(model.treeWeights, model.trees)]

    def score(values: Column) -> Column:
        return sum((F.lit(weight) * tree_value(root, lambda i: F.get(values, F.lit(i))) for weight, root in trees), F.lit(0.0))

    # Share of certain finds among all held-out proposals that score at least as much.
    scored = vectors.where("held_out").withColumn("score", score(F.col("features"))).groupBy("kind", "score").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("sure"))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    shares = scored.withColumn("share", F.sum("sure").over(above) / F.sum("n").over(above))
    # The highest score that is not good enough, and at least 0, where both answers are equally likely.
    limit = F.greatest(F.max(F.when(F.col("share") < PRECISION, F.col("score"))), F.lit(0.0))
    return score, {r.kind: r.limit for r in shares.groupBy("kind").agg(limit.alias("limit")).collect()}  # one row per kind


def find_private(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data of every text: the id column, ``certain`` and ``spans`` (all, the certain ones included).

    Both are arrays of ``kind, start, end`` in characters (end exclusive), by kind in the order of KINDS and then by start.
    Spans added by the trees touch no certain one, but may overlap each other.  Each row gives one row,
    repeated rows included; null and empty texts have no spans, and other columns are ignored.  Where texts hold no
    certain find to learn from, nothing is added.
    """
    text = F.col("text")
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    found = materialize(source.select(
        "id", F.concat(*[certain_spans(text, k) for k in KINDS]).alias("certain"), F.concat(*[proposals(text, k) for k in KINDS]).alias("proposals")
    ), "private-data")
    fitted = fit_score(found)
    spans = F.col("certain")
    if fitted:
        score, limits = fitted
        enough = lambda p: F.coalesce(*[F.when(p["kind"] == k, score(p["features"]) > v) for k, v in limits.items()], F.lit(False))
        apart = lambda p: ~F.exists("certain", lambda c: (c["start"] < p["end"]) & (p["start"] < c["end"]))
        added = F.transform(F.filter("proposals", lambda p: ~p["certain"] & enough(p) & apart(p)), lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
        rank = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
        ordered = F.array_sort(F.transform(F.concat("certain", added), rank))
        spans = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(F.col("id").alias(id_column), "certain", spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, base: str) -> DataFrame:
    """Number of certain finds of each kind, their digest, and all spans of personal data, per document."""
    found = find_private(read(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("bigint")
    counts = [count(k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("certain")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
