"""Versioned Parquet tables: each write is a new version, readers see the
newest complete one.

A version is a folder ``<root>/v=<NNNNNNNNNN>``. It becomes current only after
Spark has committed every file (its ``_SUCCESS`` marker exists) and the store
has written its own ``_COMMITTED`` marker with the version's metadata. A write
that fails or stops part way leaves the previous version current, and readers
never see a half-written table.

Assumes one writer per table at a time, as a scheduled job gives.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from apilens.sinks import fs

_PREFIX = "v="
_COMMITTED = "_COMMITTED"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:010d}"

    def _folders(self) -> list[int]:
        """Numbers of all version folders, committed or not, newest first."""
        names = fs.list_names(self.spark, self.root)
        found = [n[len(_PREFIX):] for n in names if n.startswith(_PREFIX)]
        return sorted((int(n) for n in found if n.isdigit()), reverse=True)

    def _is_committed(self, version: int) -> bool:
        return fs.exists(self.spark, f"{self._dir(version)}/{_COMMITTED}")

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v in reversed(self._folders()) if self._is_committed(v)]

    def current(self) -> int | None:
        """The newest committed version. Older ones are not looked at."""
        return next((v for v in self._folders() if self._is_committed(v)), None)

    def metadata(self, version: int | None = None) -> dict:
        version = self.current() if version is None else version
        if version is None:
            return {}
        text = fs.read_text(self.spark, f"{self._dir(version)}/{_COMMITTED}")
        return json.loads(text) if text else {}

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._dir(version))

    def stage(self, df: DataFrame) -> int:
        """Write ``df`` as a new, not yet current version; returns its number.

        The new folder number is above every folder present, committed or
        not, so a retry never writes into the leftovers of a failed attempt.
        """
        version = max(self._folders(), default=0) + 1
        df.write.mode("errorifexists").parquet(self._dir(version))
        return version

    def read_staged(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._dir(version))

    def commit(self, version: int, metadata: dict | None = None) -> None:
        """Make a staged version current."""
        fs.write_text(self.spark, f"{self._dir(version)}/{_COMMITTED}", json.dumps(metadata or {}))

    def write(self, df: DataFrame, metadata: dict | None = None) -> int:
        """Write ``df`` as a new version and make it current; returns its number."""
        version = self.stage(df)
        self.commit(version, metadata)
        return version
