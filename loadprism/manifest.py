"""The current files of a table that changes part by part.

A table is a set of named parts, each in one or more folders of its own.  A change writes new
folders and then commits their names in one small file, so a reader sees all of it or
none, parts that no change touches keep their files, and a change that stopped half-way
leaves only folders that nothing names.  One writer at a time may commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadprism.sinks import path_exists

SCHEMA = "number long, batch string, parts array<struct<name: string, folder: string>>"


class Manifest:
    """Parts and finished batches of the table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._log = f"{self.root}/_manifest"
        rows = spark.read.schema(SCHEMA).json(self._log).collect() if path_exists(spark, self._log) else []
        self._number = 0
        self.batches: dict[str, None] = {}  # in the order they finished
        self.parts: dict[str, tuple[str, ...]] = {}
        for row in sorted(rows, key=lambda r: r.number):  # one short row a batch
            self._apply(row.batch, [(p.name, p.folder) for p in row.parts])

    def _apply(self, batch: str, changes: Iterable[tuple[str, str | None]]) -> None:
        self._number += 1
        self.batches[batch] = None
        changed: dict[str, tuple[str, ...]] = {}
        for name, folder in changes:
            changed[name] = (*changed.get(name, ()), *([folder] if folder else []))
        self.parts = {name: folders for name, folders in (self.parts | changed).items() if folders}

    def new_folder(self) -> str:
        """A folder name, relative to the table, that no part has used."""
        return f"data/{uuid.uuid4().hex}"

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def commit(self, batch: str | Sequence[str], changes: Mapping[str, str | Sequence[str] | None]) -> None:
        """Record that ``batch`` (or each of several) is finished and where the parts it changed
        now lie; a part without a folder is gone."""
        names = [batch] if isinstance(batch, str) else list(batch)
        folders = [
            (name, folder)
            for name, value in sorted(changes.items())
            for folder in ([value] if value is None or isinstance(value, str) else value)
        ]
        # All in one file, so that the batches count together.
        rows = [(self._number + i, name, [] if i else folders) for i, name in enumerate(names)]
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").json(self._log)
        for _, name, moved in rows:
            self._apply(name, moved)

    def read(self, schema: str | T.StructType | None = None, names: Iterable[str] | None = None) -> DataFrame:
        """The rows of the named parts (default: of all); without a part, ``schema`` is needed."""
        wanted = self.parts if names is None else names
        folders = sorted({self.path(folder) for name in wanted for folder in self.parts[name]})
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*folders)
