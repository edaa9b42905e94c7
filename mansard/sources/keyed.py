"""A versioned, merge-on-read Parquet table with crash-safe upserts.

Rewriting Parquet in place could lose data if the write is interrupted. Each upsert therefore writes only the
changed rows to a new version folder, and readers take the latest version of each key. A version is committed
once Spark has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from mansard.sources import filesystem

_VERSION = "version"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path``, with ``keys`` as its primary key.

    A full snapshot is written every ``snapshot_every`` versions, which bounds the number of folders a reader
    opens. Folders older than the latest snapshot are no longer read and may be expired by the operator.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    snapshot_every: int = 32

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        folders = filesystem.list_folder(self.spark, self.path, f"{_VERSION}=*")
        for version in sorted(
            (int(folder.name.partition("=")[2]) for folder in folders), reverse=True
        ):
            if filesystem.exists(self.spark, f"{self._folder(version)}/_SUCCESS"):
                return version
        return None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current table, or the table as of an earlier ``version``."""
        latest = self.latest_version()
        if latest is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        version = latest if version is None else version
        if not 0 <= version <= latest:
            raise FileNotFoundError(
                f"{self.path} has no version {version}; its latest is {latest}"
            )
        return (
            self._latest_per_key(self._history(version))
            if version % self.snapshot_every
            else self._stored(version)
        )

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert rows by key, writing the given ``version`` or, by default, the next one.

        Writing the latest version again overwrites it, so a stream can pass its batch ID and safely replay a batch.
        """
        latest = self.latest_version()
        next_version = 0 if latest is None else latest + 1
        version = next_version if version is None else version
        if version not in (latest, next_version):
            raise ValueError(
                f"Version {version} does not continue {self.path}, whose latest is {latest}"
            )
        if version > 0 and version % self.snapshot_every == 0:
            history = self._history(version - 1).unionByName(
                changes.withColumn(_VERSION, lit(version))
            )
            changes = self._latest_per_key(history)
        changes.write.parquet(self._folder(version), mode="overwrite")

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION}={version}"

    def _stored(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._folder(version))

    def _history(self, end_version: int) -> DataFrame:
        """Read all versions from the last snapshot through ``end_version``, including the version column."""
        versions = range(
            end_version - end_version % self.snapshot_every, end_version + 1
        )
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )

    def _latest_per_key(self, history: DataFrame) -> DataFrame:
        columns = [name for name in history.columns if name != _VERSION]
        latest = history.groupBy(*self.keys).agg(
            max_by(struct(*columns), _VERSION).alias("_row")
        )
        return latest.select("_row.*")
