"""Schema comparison and dependency-ordered migration scripts over catalog snapshots.

Two schemas of a data-dictionary export are compared as tables: objects
only in development (to create), only in production (to drop), and tables
whose column list changed.  Foreign keys give child -> parent edges; the
tables to create are ordered parents first by their longest path to a root,
and tables on or behind a cycle are set apart.  Every step is a DataFrame job, so one run can cover a
warehouse's whole metadata.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabwright.operators.graph import ancestors, cycle_groups, edge_table, peel, transitive_closure
from tabwright.operators.keys import assign_sequence
from tabwright.operators.relational import ordered_listagg, set_minus
from tabwright.session import store_path
from tabwright.sources.tables import read_table

# Example schema names for the job entry points.
DEFAULT_DEV = "app_dev"
DEFAULT_PROD = "app_prod"
OBJECT_TYPES = ["TABLE", "PROCEDURE"]
# Data types whose declaration carries a length.
LENGTH_TYPES = ["VARCHAR2", "CHAR"]
# A name in procedure source.
WORD = r"[\p{L}\p{Nd}_$#]+"


def declared_type() -> Column:
    """A catalog column's type as a declaration writes it, with length or precision."""
    size = (
        F.when(F.col("data_type").isin(LENGTH_TYPES) & F.col("data_length").isNotNull(), F.format_string("(%d)", F.col("data_length")))
        .when((F.col("data_type") == "NUMBER") & F.col("data_precision").isNotNull(), F.format_string("(%d,%d)", F.col("data_precision"), F.coalesce("data_scale", F.lit(0))))
        .otherwise(F.lit(""))
    )
    return F.concat("data_type", size)


def procedure_statement(source_lines: str) -> Column:
    """``CREATE OR REPLACE`` from a procedure's stored lines, closed by one semicolon."""
    body = F.regexp_replace(F.coalesce(F.array_join(source_lines, ""), F.lit("")), r"[ \t\r\n]+$", "")
    return F.concat(F.lit("CREATE OR REPLACE "), body, F.when(F.endswith(body, F.lit(";")), F.lit("")).otherwise(F.lit(";")))


def common_lines(left: list[str], right: list[str]) -> int:
    """Length of the longest common subsequence of two lists of lines.

    Bit ``i`` of ``open_`` is 0 where taking in ``left[i]`` lengthens the best match so far, so
    one line of ``right`` costs a few operations on whole words of bits.
    """
    places: dict[str, int] = {}
    for i, line in enumerate(left):
        places[line] = places.get(line, 0) | 1 << i
    everything = (1 << len(left)) - 1
    open_ = everything
    for line in right:
        taken = open_ & places.get(line, 0)
        open_ = (open_ + taken | open_ - taken) & everything
    return len(left) - open_.bit_count()


@F.pandas_udf(LongType())
def shared_lines(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([common_lines(list(a), list(b)) for a, b in zip(left, right)], dtype="int64")


class SchemaDiff:
    """Comparison of schema ``dev`` against ``prod`` in one catalog snapshot.

    Intermediate results are built once and shared by the jobs below; graph
    walks are checkpointed, so reusing them does not repeat the rounds.
    """

    def __init__(self, objects: DataFrame, columns: DataFrame, constraints: DataFrame, dev: str, prod: str):
        self.objects = objects
        self.columns = columns
        self.constraints = constraints
        self.dev = dev.upper()
        self.prod = prod.upper()

    @classmethod
    def load(cls, spark: SparkSession, base: str, dev: str = DEFAULT_DEV, prod: str = DEFAULT_PROD) -> SchemaDiff:
        return cls(read_table(spark, base, "catalog_objects"), read_table(spark, base, "catalog_columns"), read_table(spark, base, "catalog_constraints"), dev, prod)

    # ----------------------------------------------------------------- objects

    def _names(self, owner: str) -> DataFrame:
        return self.objects.where((F.col("owner") == owner) & F.col("object_type").isin(OBJECT_TYPES)).select("object_type", "object_name").distinct()

    @functools.cached_property
    def missing(self) -> DataFrame:
        """Objects in dev and not in prod."""
        return set_minus(self._names(self.dev), self._names(self.prod))

    @functools.cached_property
    def obsolete(self) -> DataFrame:
        """Objects in prod and no longer in dev."""
        return set_minus(self._names(self.prod), self._names(self.dev))

    # ----------------------------------------------------------------- columns

    def structures(self, owner: str) -> DataFrame:
        """Per table: column count and the sorted ``NAME:TYPE`` list."""
        cols = self.columns.where(F.col("owner") == owner).select("table_name", "column_name", "data_type").distinct()
        listed = ordered_listagg(cols, ["table_name"], F.concat_ws(":", "column_name", "data_type"), [F.col("column_name")], ",", "structure")
        counts = cols.groupBy("table_name").agg(F.count(F.lit(1)).alias("columns"))
        return counts.join(listed, on="table_name")

    @functools.cached_property
    def changed(self) -> DataFrame:
        """Tables in both schemas whose column count or column list differs."""
        d = self.structures(self.dev).select("table_name", F.col("columns").alias("dev_columns"), F.col("structure").alias("dev_structure"))
        p = self.structures(self.prod).select("table_name", F.col("columns").alias("prod_columns"), F.col("structure").alias("prod_structure"))
        both = d.join(p, on="table_name")
        differs = (F.col("dev_columns") != F.col("prod_columns")) | (F.col("dev_structure") != F.col("prod_structure"))
        return both.where(differs).select("table_name", F.col("dev_columns").cast("bigint"), F.col("prod_columns").cast("bigint"), "dev_structure", "prod_structure")

    # ----------------------------------------------------------------- graph

    def edges(self, owner: str | None = None) -> DataFrame:
        """Distinct child -> parent table pairs from the schema's foreign keys."""
        owner = (owner or self.dev).upper()
        mine = self.constraints.where(F.col("owner") == owner).select("table_name", "constraint_name", "constraint_type", "r_constraint_name").distinct()
        child = mine.where(F.col("constraint_type") == "R").select(F.col("table_name"), F.col("r_constraint_name").alias("_ref"))
        parent = mine.select(F.col("constraint_name").alias("_ref"), F.col("table_name").alias("depends_on"))
        return child.join(parent, on="_ref").select("table_name", "depends_on").distinct()

    @functools.cached_property
    def dev_edges(self) -> DataFrame:
        return edge_table(self.edges())

    @functools.cached_property
    def cycles(self) -> DataFrame:
        return cycle_groups(self.dev_edges)

    @functools.cached_property
    def order(self) -> DataFrame:
        """Changed and missing tables plus all their ancestors, with levels (null when blocked)."""
        changed_names = self.missing.where(F.col("object_type") == "TABLE").select(F.col("object_name").alias("table_name")).union(self.changed.select("table_name")).distinct()
        nodes = changed_names.union(ancestors(changed_names, self.dev_edges)).distinct()
        levels, blocked = peel(self.dev_edges)
        placed = nodes.join(blocked, on="table_name", how="left_anti").join(levels, on="table_name", how="left")
        levels = placed.select("table_name", F.coalesce("level", F.lit(0)).alias("level"))
        on_cycle = cycle_groups(blocked).select("table_name")
        flagged = (
            nodes.join(levels, on="table_name", how="left")
            .join(changed_names.withColumn("changed", F.lit(True)), on="table_name", how="left")
            .join(on_cycle.withColumn("on_cycle", F.lit(True)), on="table_name", how="left")
        )
        result = flagged.select(
            "table_name",
            F.col("level").cast("int"),
            F.coalesce("changed", F.lit(False)).alias("changed"),
            F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"),
        )
        # The order feeds the CREATE statements and the plan; store it once.
        return result.checkpoint(eager=True)

    # ----------------------------------------------------------------- DDL

    def _column_lines(self) -> DataFrame:
        c = self.columns.where(F.col("owner") == self.dev).dropDuplicates(["table_name", "column_name"])
        not_null = F.when(F.col("nullable") == "N", F.lit(" NOT NULL")).otherwise(F.lit(""))
        line = F.concat(F.lit('    "'), F.col("column_name"), F.lit('" '), declared_type(), not_null)
        return c.select("table_name", F.lit(0).alias("_kind"), F.col("column_id").alias("_pos"), F.lit("").alias("_name"), line.alias("_line"))

    def _constraint_lines(self) -> DataFrame:
        k = self.constraints.where((F.col("owner") == self.dev) & F.col("constraint_type").isin("P", "R")).dropDuplicates(["constraint_name"])
        refs = self.constraints.select(
            F.col("owner").alias("_r_owner"), F.col("constraint_name").alias("_r_name"), F.col("table_name").alias("_r_table"), F.col("column_names").alias("_r_cols")
        ).dropDuplicates(["_r_owner", "_r_name"])
        joined = k.join(refs, (F.coalesce(F.col("r_owner"), F.col("owner")) == F.col("_r_owner")) & (F.col("r_constraint_name") == F.col("_r_name")), "left")

        def quoted(cols: str) -> F.Column:
            return F.concat(F.lit('"'), F.array_join(F.col(cols), '","'), F.lit('"'))

        head = F.concat(F.lit('    CONSTRAINT "'), F.col("constraint_name"), F.lit('" '))
        primary = F.concat(head, F.lit("PRIMARY KEY ("), quoted("column_names"), F.lit(")"))
        foreign = F.concat(head, F.lit("FOREIGN KEY ("), quoted("column_names"), F.lit(f') REFERENCES "{self.prod}"."'), F.col("_r_table"), F.lit('" ('), quoted("_r_cols"), F.lit(")"))
        line = F.when(F.col("constraint_type") == "P", primary).otherwise(foreign)
        kind = F.when(F.col("constraint_type") == "P", F.lit(1)).otherwise(F.lit(2))
        return joined.select("table_name", kind.alias("_kind"), F.lit(0).alias("_pos"), F.col("constraint_name").alias("_name"), line.alias("_line"))

    @functools.cached_property
    def create_statements(self) -> DataFrame:
        """``CREATE TABLE`` for production of every table in the dependency order."""
        lines = self._column_lines().unionByName(self._constraint_lines())
        lines = lines.join(self.order.select("table_name"), on="table_name", how="left_semi")
        body = ordered_listagg(lines, ["table_name"], F.col("_line"), [F.col("_kind"), F.col("_pos"), F.col("_name")], ",\n", "_body")
        statement = F.concat(F.lit(f'CREATE TABLE "{self.prod}"."'), F.col("table_name"), F.lit('" (\n'), F.coalesce("_body", F.lit("")), F.lit("\n);"))
        return self.order.select("table_name").join(body, on="table_name", how="left").select("table_name", statement.alias("statement"))

    @functools.cached_property
    def procedure_statements(self) -> DataFrame:
        """``CREATE OR REPLACE`` for procedures only in dev, from their stored source lines."""
        procs = self.missing.where(F.col("object_type") == "PROCEDURE").select("object_name")
        src = self.objects.where((F.col("owner") == self.dev) & (F.col("object_type") == "PROCEDURE")).select("object_name", "source_lines")
        joined = procs.join(src, on="object_name", how="left")
        return joined.select("object_name", procedure_statement("source_lines").alias("statement")).dropDuplicates(["object_name"])

    def _sources(self, owner: str) -> DataFrame:
        """Each procedure's lines without nulls."""
        lines = F.coalesce(F.filter("source_lines", lambda x: x.isNotNull()), F.array().cast("array<string>"))
        own = self.objects.where((F.col("owner") == owner) & (F.col("object_type") == "PROCEDURE"))
        return own.select("object_name", lines.alias("lines")).dropDuplicates(["object_name"])

    def procedure_changes(self) -> DataFrame:
        """Procedures of both schemas with different source: lines added and removed, and the statement for production."""
        prod = self._sources(self.prod).withColumnRenamed("lines", "old")
        both = self._sources(self.dev).join(prod, "object_name").where(F.array_join("lines", "") != F.array_join("old", ""))
        counted = both.withColumn("same", shared_lines("old", "lines"))
        return counted.select("object_name", (F.size("lines") - F.col("same")).alias("lines_added"), (F.size("old") - F.col("same")).alias("lines_removed"), procedure_statement("lines").alias("statement"))

    def alterations(self) -> DataFrame:
        """``ALTER TABLE`` for every column that differs between the two forms of a table."""

        def side(owner: str, name: str) -> DataFrame:
            own = self.columns.where(F.col("owner") == owner).dropDuplicates(["table_name", "column_name"])
            return own.select("table_name", "column_name", F.struct(declared_type().alias("type"), "nullable").alias(name))

        dev, prod = side(self.dev, "dev"), side(self.prod, "prod")
        shared = dev.select("table_name").distinct().join(prod.select("table_name"), "table_name", "left_semi")
        both = dev.join(prod, ["table_name", "column_name"], "full_outer").join(shared, "table_name", "left_semi")
        renulled = ~F.col("dev.nullable").eqNullSafe(F.col("prod.nullable"))
        retyped = ~F.col("dev.type").eqNullSafe(F.col("prod.type"))
        action = F.when(F.col("prod").isNull(), "ADD").when(F.col("dev").isNull(), "DROP").when(retyped | renulled, "MODIFY")
        required = F.when(F.col("dev.nullable") == "N", " NOT NULL")
        column = F.concat(F.lit('"'), "column_name", F.lit('"'))
        change = (
            F.when(F.col("action") == "DROP", F.concat(F.lit("DROP COLUMN "), column))
            .when(F.col("action") == "ADD", F.concat(F.lit("ADD ("), column, F.lit(" "), "dev.type", F.coalesce(required, F.lit("")), F.lit(")")))
            .otherwise(F.concat(F.lit("MODIFY ("), column, F.lit(" "), "dev.type", F.when(renulled, F.coalesce(required, F.lit(" NULL"))).otherwise(""), F.lit(")")))
        )
        statement = F.concat(F.lit(f'ALTER TABLE "{self.prod}"."'), "table_name", F.lit('" '), change, F.lit(";"))
        return both.withColumn("action", action).where("action is not null").select("table_name", "column_name", "action", statement.alias("statement"))

    def impact(self) -> DataFrame:
        """Lines of remaining production procedures that name a table which the migration changes or drops."""
        dropped = self.obsolete.where(F.col("object_type") == "TABLE").select(F.col("object_name").alias("table_name"), F.lit("DROPPED").alias("change"))
        changed = self.changed.select("table_name", F.lit("CHANGED").alias("change")).join(dropped, "table_name", "left_anti")
        tables = dropped.unionByName(changed).withColumn("word", F.upper("table_name"))
        kept = self._sources(self.prod).join(self._sources(self.dev).select("object_name"), "object_name", "left_semi")
        lines = kept.select(F.col("object_name").alias("procedure_name"), F.explode("lines").alias("line"))
        words = lines.select("procedure_name", F.explode(F.array_distinct(F.regexp_extract_all(F.upper("line"), F.lit(WORD), F.lit(0)))).alias("word"))
        return words.join(tables, "word").groupBy("procedure_name", "table_name", "change").agg(F.count("*").alias("lines"))

    @functools.cached_property
    def drop_statements(self) -> DataFrame:
        """``DROP`` for every production object gone from dev."""
        statement = F.format_string(f'DROP %s "{self.prod}"."%s";', F.col("object_type"), F.col("object_name"))
        return self.obsolete.select("object_type", "object_name", statement.alias("statement"))

    def schemas_exist(self) -> bool:
        owners = self.objects.where(F.col("owner").isin(self.dev, self.prod)).select("owner").distinct().collect()
        return {r[0] for r in owners} == {self.dev, self.prod}

    def plan(self) -> DataFrame:
        """The ordered migration: tables parents first, then procedures, then drops."""
        if not self.schemas_exist():
            raise ValueError(f"schema {self.dev} or {self.prod} does not exist in the catalog")
        tables = self.order.join(self.create_statements, on="table_name").select(
            F.lit(1).alias("phase"), "level", F.lit("TABLE").alias("object_type"), F.col("table_name").alias("object_name"), "statement"
        )
        procs = self.procedure_statements.select(F.lit(2).alias("phase"), F.lit(None).cast("int").alias("level"), F.lit("PROCEDURE").alias("object_type"), "object_name", "statement")
        drops = self.drop_statements.select(F.lit(3).alias("phase"), F.lit(None).cast("int").alias("level"), "object_type", "object_name", "statement")
        rows = tables.unionByName(procs).unionByName(drops)
        order = [F.col("phase").asc(), F.col("level").asc_nulls_last(), F.col("object_type").asc(), F.col("object_name").asc()]
        numbered = assign_sequence(rows, order, 0, "seq")
        return numbered.select("seq", F.col("phase").cast("int"), F.col("level").cast("int"), "object_type", "object_name", "statement")

    def summary(self) -> DataFrame:
        def counted(category: str, df: DataFrame) -> DataFrame:
            return df.agg(F.count(F.lit(1)).cast("bigint").alias("objects")).select(F.lit(category).alias("category"), "objects")

        parts = [
            counted("missing_tables", self.missing.where(F.col("object_type") == "TABLE")),
            counted("missing_procedures", self.missing.where(F.col("object_type") == "PROCEDURE")),
            counted("changed_tables", self.changed),
            counted("obsolete_tables", self.obsolete.where(F.col("object_type") == "TABLE")),
            counted("obsolete_procedures", self.obsolete.where(F.col("object_type") == "PROCEDURE")),
            counted("cyclic_tables", self.cycles),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# --------------------------------------------------------------------------- job entry points


def missing_dev_objects(spark: SparkSession, base: str) -> DataFrame:
    """Tables and procedures in development but not in production."""
    return SchemaDiff.load(spark, base).missing


def obsolete_prod_objects(spark: SparkSession, base: str) -> DataFrame:
    """Tables and procedures in production but no longer in development."""
    return SchemaDiff.load(spark, base).obsolete


def changed_tables(spark: SparkSession, base: str) -> DataFrame:
    """Tables in both schemas whose column count or sorted name:type list differs."""
    return SchemaDiff.load(spark, base).changed


def foreign_key_edges(spark: SparkSession, base: str, schema: str = DEFAULT_DEV) -> DataFrame:
    """Distinct child -> parent dependencies given by foreign keys within one schema."""
    return SchemaDiff.load(spark, base).edges(schema)


def dependency_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Development tables on a foreign-key cycle, grouped by strongly connected component."""
    return SchemaDiff.load(spark, base).cycles


def dependency_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every development table's direct and indirect parents with the shortest distance."""
    return transitive_closure(SchemaDiff.load(spark, base).edges())


def dependency_order(spark: SparkSession, base: str) -> DataFrame:
    """Tables to create and their ancestors, with levels; parents before children."""
    return SchemaDiff.load(spark, base).order


def create_table_ddl(spark: SparkSession, base: str) -> DataFrame:
    """``CREATE TABLE`` statements for production, from the development catalog."""
    return SchemaDiff.load(spark, base).create_statements


def procedure_ddl(spark: SparkSession, base: str) -> DataFrame:
    """``CREATE OR REPLACE`` statements for procedures only in development."""
    return SchemaDiff.load(spark, base).procedure_statements


def changed_procedures(spark: SparkSession, base: str) -> DataFrame:
    """Procedures whose source differs, by how many lines, with the statement that updates production."""
    return SchemaDiff.load(spark, base).procedure_changes()


def alter_table_ddl(spark: SparkSession, base: str) -> DataFrame:
    """``ALTER TABLE`` statements that bring production tables to their development structure and keep their data."""
    return SchemaDiff.load(spark, base).alterations()


def migration_impact(spark: SparkSession, base: str) -> DataFrame:
    """Production procedures to check before a migration, as they use a table that it changes or drops."""
    return SchemaDiff.load(spark, base).impact()


def drop_ddl(spark: SparkSession, base: str) -> DataFrame:
    """``DROP`` statements for production objects gone from development."""
    return SchemaDiff.load(spark, base).drop_statements


def migration_plan(spark: SparkSession, base: str, script_path: str | None = None) -> DataFrame:
    """The ordered migration script; also written as an ordered text folder."""
    plan = SchemaDiff.load(spark, base).plan()
    script_path = script_path or store_path(spark, "migrations", f"{DEFAULT_DEV}_to_{DEFAULT_PROD}")
    plan.orderBy("seq").select("statement").write.mode("overwrite").text(script_path)
    return plan


def schema_diff_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts of missing, changed, obsolete and cyclic objects."""
    return SchemaDiff.load(spark, base).summary()
