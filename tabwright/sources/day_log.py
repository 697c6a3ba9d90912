"""A change log kept as one folder per day, so that a purge touches only the days it changes.

The log's current version is a list of day folders in the commit log of its store.
Dropping later entries takes their days off the list and writes the target's own day anew;
the folders of earlier days stay as they are.  Readers see the old list until the new one is
committed, so a purge that fails leaves the log readable.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.functions.time import ts_lit
from tabwright.sources.tables import TableStore

DAY = "_day"
#: Folder of the entries without a time, which no purge removes.
NO_DAY = "none"


class DayLog:
    """The table ``name`` of a store, held by days of its column ``time``."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType, time: str = "change_time"):
        self.store, self.name, self.schema, self.time = store, name, schema, time

    def folders(self) -> dict[str, list[str]]:
        """Current folders per day."""
        found: dict[str, list[str]] = {}
        for path in self.store.current_paths(self.name):
            found.setdefault(re.search(f"{DAY}=([^/]+)", path)[1], []).append(path)
        return found

    def read(self) -> DataFrame:
        """The current log; an empty one if nothing was stored."""
        return self._read(self.store.current_paths(self.name))

    def _read(self, paths: list[str]) -> DataFrame:
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _write_day(self, rows: DataFrame, day: str) -> str:
        return self.store.write_version(rows.select(*self.schema.fieldNames()), f"{self.name}/{DAY}={day}")

    def load(self, log: DataFrame) -> None:
        """Store ``log`` as the new current version; a busy day is written by several tasks."""
        begun = self.store.last_commit()
        day = F.coalesce(F.to_date(self.time).cast("string"), F.lit(NO_DAY))
        laid_out = log.select(*self.schema.fieldNames(), day.alias(DAY)).repartitionByRange(DAY, self.schema.fieldNames()[0])
        root = self.store.write_version(laid_out, self.name, [DAY])
        folders = [f"{root}/{name}" for name in self.store.folder_names(root) if name.startswith(f"{DAY}=")]
        self.store.commit({self.name: folders or [self._write_day(log.limit(0), NO_DAY)]}, based_on=begun)

    def purge_after(self, t: str | dt.datetime) -> list[str]:
        """Drop entries later than ``t``; returns the days that were written anew (the target's own)."""
        begun, folders = self.store.last_commit(), self.folders()
        moment = t if isinstance(t, dt.datetime) else dt.datetime.fromisoformat(t)
        last = moment.date().isoformat()
        kept = [path for day, paths in folders.items() if day == NO_DAY or day < last for path in paths]
        kept.append(self._write_day(self._read(folders.get(last, [])).where(F.col(self.time) <= ts_lit(t)), last))
        self.store.commit({self.name: kept}, {"purged_after": moment.isoformat(sep=" ")}, based_on=begun)
        return [last]
