"""Shards of bounded size by extendible hashing.

Every row has a 64-bit address: 32 bits from its key's hash, then 32 bits that
differ from row to row.  A shard is a bucket of all rows whose addresses begin with the same
bits.  A bucket over the byte limit splits on the next bit, others stay whole,
so shards are as few as the limit allows and a new row's shard follows from its key.
Only a key with more bytes than a shard may hold is spread by the row bits.

The bits need no splitting row by row: sizes of fine cells are counted once and
rolled up to every shorter prefix, and a bucket ends at the shortest prefix
that fits.  Cells that are still too large are counted again with more bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import materialize, read

SHARD_BYTES = 64 << 20
#: Bits that the cells are finer than shards of average size; later passes add as many.
FINER_BITS = 4
ADDRESS_BITS = 64


def address(key: Column) -> Column:
    """32 bits by key, then 32 bits by row.

    The row's number depends on the input files and their splits only, so every scan gives it again.
    """
    by_key = F.xxhash64(key).bitwiseAND(F.lit(-1 << 32))
    return by_key.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 32))


def prefix(bits: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of an address as a number; of no bits, 0."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", bits, F.lit(ADDRESS_BITS) - depth))


def _cells(rows: DataFrame, least: int, depth: int, limit: int) -> DataFrame:
    """For every cell of ``depth`` bits in use, the shortest prefix of at least ``least`` bits that fits; null where none does."""
    cells = rows.groupBy(prefix(F.col("address"), depth).alias("cell")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    shift = F.lit(depth) - F.col("depth")
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(least), F.lit(depth)))).withColumn("start", F.call_function("shiftrightunsigned", "cell", shift))
    fits = levels.groupBy("depth", "start").agg(F.sum("size").alias("total"), F.sum("n").alias("rows")).where((F.col("total") <= limit) | (F.col("rows") == 1) | (F.col("depth") == ADDRESS_BITS))
    ends = levels.join(fits, ["depth", "start"]).groupBy("cell").agg(F.min("depth").alias("depth"))
    return cells.select("cell").join(ends, "cell", "left")


def assign_shards(docs: DataFrame, key: str = "doc_id", size: Column | None = None, limit: int = SHARD_BYTES, name: str = "shard") -> DataFrame:
    """``docs`` with a column ``name``: the address bits that all rows of the row's shard share.

    ``size`` is a row's bytes (by default the length of ``text``; null counts as 0).
    No shard holds more than ``limit`` bytes unless it is a single row.  Rows
    with a null key belong together as if null were a value.  A table that fits one shard
    gets the empty string; an existing column of that name is replaced.
    """
    size = F.coalesce(size if size is not None else F.octet_length("text"), F.lit(0)).cast("bigint")
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    rows = docs.select(address(F.col(key)).alias("address"), size.alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    least, depth, directory = 0, min(32, (total // limit).bit_length() + FINER_BITS), []
    while True:
        cells = materialize(_cells(rows, least, depth, limit), "shard-cells")
        directory.append((depth, cells))
        open_cells = cells.where("depth is null")
        if depth == ADDRESS_BITS or open_cells.isEmpty():
            break
        rows = rows.withColumn("cell", prefix(F.col("address"), depth)).join(open_cells.select("cell"), "cell", "left_semi").select("address", "size")
        least, depth = depth + 1, min(ADDRESS_BITS, depth + 2 * FINER_BITS)
    # The row's own columns travel as one, so that none can share a name with those added here.
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), address(F.col(key)).alias("_address"), F.lit(None).cast("int").alias("_depth"))
    for bits, cells in directory:
        known = cells.where("depth is not null").select(F.col("cell").alias("_cell"), F.col("depth").alias("_found"))
        out = out.withColumn("_own", prefix(F.col("_address"), bits)).join(known, F.col("_own") == F.col("_cell"), "left")
        out = out.withColumn("_depth", F.coalesce("_depth", "_found")).drop("_own", "_cell", "_found")
    text = F.substring(F.lpad(F.bin("_address"), ADDRESS_BITS, "0"), F.lit(1), F.col("_depth"))
    return out.select("row.*", text.alias(name))


def write_shards(assigned: DataFrame, folder: str, name: str = "shard") -> None:
    """Write each shard to a folder of its own below ``folder``, as one file of at most the shard's size."""
    assigned.repartition(name).write.partitionBy(name).parquet(folder)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return assign_shards(read(spark, base, "documents"))
