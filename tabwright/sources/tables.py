"""Reading source tables and keeping versioned copies of the tables jobs change.

Parquet tables cannot be updated in place, so every job that changes a table
writes a *new version* under the store root and then records it in a commit
log.  A commit is one small Parquet file written by a single task, so a set of
tables (for example the three shop tables after a rollback) switches together
or not at all: readers resolve a table through the newest commit that names it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.session import store_path
from tabwright.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version_path", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)


class CommitConflict(RuntimeError):
    """Another commit came in between reading a store and committing to it."""


class TableStore:
    """Versioned tables below one folder, switched by an append-only commit log.

    A version is one or more Parquet folders, so appending to a table writes only the new rows.
    Commits are numbered files; a number can be taken once, which needs a file system that
    renames without replacing, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_path(spark, "tables")).rstrip("/")

    def _commit_log(self) -> str:
        return f"{self.root}/_commits"

    def _path(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def folder_names(self, path: str) -> list[str]:
        """Names of the files and folders directly below ``path``."""
        folder, files = self._path(path)
        return sorted(f.getPath().getName() for f in files.listStatus(folder))

    def _commits(self) -> DataFrame | None:
        path, files = self._path(self._commit_log())
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commit_log()) if files.exists(path) else None

    def last_commit(self) -> int:
        """Number of the newest commit, 0 before the first."""
        path, files = self._path(self._commit_log())
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return max((int(n[1:].split(".")[0]) for n in names if n.startswith("v")), default=0)

    def write_version(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet visible version of ``table`` and return its path."""
        path = f"{self.root}/{table}/v-{dt.datetime.now(dt.UTC).strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, versions: Mapping[str, str | Sequence[str]], note: dict | None = None, based_on: int | None = None) -> int:
        """Make all ``versions`` current at once by adding one file to the commit log; return its number.

        ``note`` (for example ``{"rows_affected": 12}``) is stored with the
        commit as JSON, so what a change did stays next to what it wrote.
        ``based_on`` is the ``last_commit`` that the versions were computed from: if another commit
        came in since, nothing changes and CommitConflict is raised.
        """
        now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        text = json.dumps(note, sort_keys=True) if note else None
        while True:
            number = (self.last_commit() if based_on is None else based_on) + 1
            commit_id = f"v{number:012d}"
            rows = [(commit_id, now, table, path, text) for table, paths in sorted(versions.items()) for path in ([paths] if isinstance(paths, str) else paths)]
            staged = f"{self.root}/_staged/{uuid.uuid4().hex}"
            self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.parquet(staged)
            if self._publish(staged, f"{commit_id}.parquet"):
                return number
            if based_on is not None:
                raise CommitConflict(f"commit {number} of {self.root} was made by someone else")

    def _publish(self, staged: str, name: str) -> bool:
        """Move the staged file into the commit log; False if the name is taken."""
        source, files = self._path(staged)
        log, _ = self._path(self._commit_log())
        files.mkdirs(log)
        jvm, gateway = self.spark._jvm, self.spark.sparkContext._gateway
        part = next(f.getPath() for f in files.listStatus(source) if f.getPath().getName().startswith("part-"))
        keep_existing = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        target = jvm.org.apache.hadoop.fs.Path(log, name)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), self.spark._jsc.hadoopConfiguration())
        try:
            context.rename(files.makeQualified(part), files.makeQualified(target), keep_existing)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def _last(self, table: str) -> list[Row]:
        """Rows of the newest commit that names ``table``."""
        log = self._commits()
        if log is None:
            return []
        own = log.where(F.col("table_name") == table)
        return own.join(own.agg(F.max("commit_id").alias("commit_id")), "commit_id").collect()  # one row per part of the version

    def last_note(self, table: str) -> dict | None:
        """The note stored with the newest commit of ``table``."""
        rows = self._last(table)
        return json.loads(rows[0].note) if rows and rows[0].note else None

    def current_paths(self, table: str) -> list[str]:
        """Folders of the newest committed version of ``table``; empty if there is none."""
        return sorted(r.version_path for r in self._last(table))

    def current_path(self, table: str) -> str | None:
        """As ``current_paths``, for tables that are written whole and so are one folder."""
        paths = self.current_paths(table)
        if len(paths) > 1:
            raise ValueError(f"{table} has {len(paths)} folders")
        return paths[0] if paths else None

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        paths = self.current_paths(table)
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write and commit a single table version; return the stored rows."""
        path = self.write_version(df, table, partition_by)
        self.commit({table: path})
        return self.spark.read.schema(df.schema).parquet(path) if not partition_by else self.spark.read.parquet(path)


def current_paths(base: str, name: str, store: TableStore | None) -> list[str]:
    """Folders of a table's newest version in ``store``, or its file in ``base`` while it has none."""
    return (store.current_paths(name) if store else []) or [f"{base.rstrip('/')}/{name}.parquet"]


def read_current(spark: SparkSession, base: str, name: str, store: TableStore | None = None) -> DataFrame:
    """A table as the last commit to ``store`` left it, or as ``base`` holds it if no commit changed it."""
    return spark.read.schema(SCHEMAS[name]).parquet(*current_paths(base, name, store))
