"""Walks over dependency edges (child -> parent) as rounds of joins.

Recursive CTEs in Spark accept only ``UNION ALL`` and stop at a fixed depth,
which suits neither cyclic graphs nor shortest distances.  Here a loop runs one
join per round and writes what the round found to the shared checkpoint folder,
so neither the plan nor a recomputation after a lost executor grows.  Only
row counts reach the driver.

Levels, cycles and ancestors need no table of all pairs: levels come from
removing tables whose parents are all placed, cycles from what that leaves, and
ancestors from a frontier that moves one edge a round.  Only
``transitive_closure``, whose result is all pairs, builds them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.session import ensure_checkpoint_dir


class Rounds:
    """Tables written by the rounds of one walk, read back one at a time or together."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/walk-{uuid.uuid4().hex}"
        self.written = 0

    def add(self, df: DataFrame) -> DataFrame:
        folder = f"{self.path}/round={self.written}"
        df.write.parquet(folder)
        self.written += 1
        return self.spark.read.schema(df.schema).parquet(folder)

    def all(self) -> DataFrame:
        """The rows of all rounds, with their ``round``."""
        return self.spark.read.parquet(self.path)


def edge_table(edges: DataFrame, src: str = "table_name", dst: str = "depends_on") -> DataFrame:
    """Distinct edges between named tables as ``table_name, depends_on``, written once for the walks below."""
    named = edges.select(F.col(src).alias("table_name"), F.col(dst).alias("depends_on")).dropna().distinct()
    return Rounds(edges.sparkSession).add(named)


def transitive_closure(edges: DataFrame, src: str = "table_name", dst: str = "depends_on") -> DataFrame:
    """All pairs ``(table_name, ancestor, distance)`` joined by a path of one or more edges.

    ``distance`` is the fewest edges on such a path.  Every round joins the paths
    found so far with each other, so there are about as many rounds as the logarithm of the
    depth.  A table on a cycle is its own ancestor; shortest distances stop
    improving, which ends the loop on cyclic graphs too.
    """
    rounds = Rounds(edges.sparkSession)
    closure = rounds.add(edges.select(F.col(src).alias("table_name"), F.col(dst).alias("ancestor"), F.lit(1).alias("distance")).dropna().distinct())
    while True:
        left = closure.select("table_name", F.col("ancestor").alias("_mid"), F.col("distance").alias("_d1"))
        right = closure.select(F.col("table_name").alias("_mid"), "ancestor", F.col("distance").alias("_d2"))
        longer = left.join(right, on="_mid").select("table_name", "ancestor", (F.col("_d1") + F.col("_d2")).alias("distance"))
        merged = rounds.add(closure.unionByName(longer).groupBy("table_name", "ancestor").agg(F.min("distance").alias("distance")))
        if merged.join(closure, on=["table_name", "ancestor", "distance"], how="left_anti").isEmpty():
            return merged
        closure = merged


def ancestors(start: DataFrame, edges: DataFrame) -> DataFrame:
    """Tables that one or more edges lead to from any ``table_name`` of ``start``, each once.

    Every round follows the edges of the tables found in the round before.
    """
    found = Rounds(edges.sparkSession)
    frontier = start.select("table_name").distinct()
    while True:
        step = edges.join(frontier, "table_name", "left_semi").select(F.col("depends_on").alias("table_name")).distinct()
        frontier = found.add(step.join(found.all(), "table_name", "left_anti") if found.written else step)
        if frontier.isEmpty():
            return found.all().select("table_name")


def peel(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Levels of tables with parents, and the edges that lie on or lead to cycles.

    Every round keeps the edges whose parent still waits for a parent of its own, so a table
    drops out one round after the last of its parents.  Returns ``table_name, level`` (the
    longest path to a table without parents) and the edges that no round removes;
    their children are the tables on a cycle or behind one, and have no level.
    """
    rounds = Rounds(edges.sparkSession)
    left, before = rounds.add(edges), None
    while (now := left.count()) and now != before:
        before = now
        waiting = left.select(F.col("table_name").alias("depends_on")).distinct()
        left = rounds.add(left.join(waiting, "depends_on", "left_semi").select("table_name", "depends_on"))
    levels = rounds.all().groupBy("table_name").agg((F.max("round") + 1).cast("int").alias("level"))
    return levels.join(left, "table_name", "left_anti"), left


def between_cycles(edges: DataFrame) -> DataFrame:
    """Edges on a cycle or on a path from one cycle to another.

    Every round drops the edges whose child has no child or whose parent has no parent.
    """
    rounds, before, now = Rounds(edges.sparkSession), None, edges.count()
    while now and now != before:
        children = edges.select(F.col("table_name").alias("depends_on")).distinct()
        parents = edges.select(F.col("depends_on").alias("table_name")).distinct()
        edges = rounds.add(edges.join(children, "depends_on", "left_semi").join(parents, "table_name", "left_semi"))
        before, now = now, edges.count()
    return edges


def smallest_reached(edges: DataFrame) -> DataFrame:
    """Per table of an edge the smallest name among itself and its ancestors, as ``table_name, colour``."""
    rounds = Rounds(edges.sparkSession)
    names = edges.select("table_name").union(edges.select("depends_on")).distinct()
    colours = rounds.add(names.withColumn("colour", F.col("table_name")))
    while True:
        passed = edges.join(colours.withColumnRenamed("table_name", "depends_on"), "depends_on").select("table_name", "colour")
        merged = rounds.add(colours.union(passed).groupBy("table_name").agg(F.min("colour").alias("colour")))
        if merged.join(colours, ["table_name", "colour"], "left_anti").isEmpty():
            return merged
        colours = merged


def cycle_groups(edges: DataFrame) -> DataFrame:
    """Tables on a cycle, with the smallest name and the size of their strongly connected component.

    What lies between cycles is coloured: every table takes the smallest name
    that it reaches.  The tables which that name reaches in turn, within its colour, are its component.  Components
    found are taken out, and the rest is coloured anew until nothing is left.
    """
    found = Rounds(edges.sparkSession)
    found.add(edges.select("table_name", F.col("table_name").alias("cycle_group")).limit(0))
    while True:
        edges = between_cycles(edges)
        if edges.isEmpty():
            groups = found.all().select("table_name", "cycle_group")
            return groups.join(groups.groupBy("cycle_group").agg(F.count("*").alias("members")), "cycle_group").select("table_name", "cycle_group", "members")
        colours = smallest_reached(edges)
        parents = colours.select(F.col("table_name").alias("depends_on"), "colour")
        inside = edges.join(colours, "table_name").join(parents, ["depends_on", "colour"]).select("table_name", "depends_on")
        roots = colours.where("table_name = colour").select("table_name")
        new = found.add(ancestors(roots, inside).join(colours, "table_name").select("table_name", F.col("colour").alias("cycle_group")))
        done = new.select("table_name").union(roots).distinct()
        edges = edges.join(done, "table_name", "left_anti").join(done.withColumnRenamed("table_name", "depends_on"), "depends_on", "left_anti")
        edges = edges.select("table_name", "depends_on")
