"""A fact table partitioned by year and its dimension tables, stored as Parquet and loaded atomically.

::

    <dimension>/load=<n>/          dimension members inserted by load n
    facts/load=<n>/annee=<year>/   facts written by load n
    columns/load=<n>/              fact schema, needed even when the table is empty
    log/                           commit log with the load that last replaced each year

A load never modifies earlier files and commits by writing its log entry last. Readers use the log, so they see a
consistent snapshot of all tables. An interrupted load has no entry; the next reuses its number and overwrites its files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from mansard.operators.differences import net_changes
from mansard.plans.concurrency import run_concurrently
from mansard.sources.keyed import KeyedTable
from mansard.warehouse.dimensions import Dimension
from mansard.workspace import ScratchSpace


class YearPartitionStats(NamedTuple):
    """Metadata for one year partition: the load that wrote it, its row count and an order-independent digest."""

    annee: int
    load_no: int
    n_facts: int
    digest: str


@dataclass(frozen=True)
class StarSchema:
    """A star schema stored under ``path``. Concurrent loads are not supported."""

    spark: SparkSession
    path: str
    dimensions: Sequence[Dimension]

    def load(self, facts: DataFrame, years: Iterable[int] = ()) -> list[int]:
        """Replace each ``annee`` partition present in ``facts``, and empty those in ``years`` that have no facts.

        Dimensions are append-only and surrogate keys never change. Unchanged partitions are skipped, so repeating a
        load writes nothing. Returns the years that were replaced.
        """
        stored_stats = self.years()
        is_initial_load = self._log().latest_version() is None
        load_no = 1 if is_initial_load else self.latest_load() + 1
        with ScratchSpace(self.spark, "star") as scratch:
            facts = scratch.table(facts)
            incoming_stats = {
                year: YearPartitionStats(year, load_no, 0, "0") for year in years
            } | _compute_year_stats(facts, load_no)
            changed_stats = [
                stats
                for year, stats in incoming_stats.items()
                if year not in stored_stats or stored_stats[year][2:] != stats[2:]
            ]
            replaced_years = sorted(stats.annee for stats in changed_stats)
            if changed_stats or is_initial_load:
                self._store(facts.filter(col("annee").isin(replaced_years)), load_no)
                log_entry = self.spark.createDataFrame(
                    changed_stats,
                    "annee long, load_no long, n_facts long, digest string",
                )
                self._log().upsert(log_entry.coalesce(1), version=load_no - 1)
        return replaced_years

    def years(self, as_of: int | None = None) -> dict[int, YearPartitionStats]:
        """Return the logged stats per year as of load ``as_of`` (default: latest). Load 0 is the empty warehouse."""
        if as_of == 0 or self._log().latest_version() is None:
            return {}
        entries = self._log().read(None if as_of is None else as_of - 1).collect()
        return {entry.annee: YearPartitionStats(*entry) for entry in entries}

    def latest_load(self) -> int:
        """Return the number of the latest committed load."""
        version = self._log().latest_version()
        if version is None:
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
        return version + 1

    def tables(self, as_of: int | None = None) -> dict[str, DataFrame]:
        """Return a snapshot of ``facts`` and each dimension table, keyed by name, as of load ``as_of`` (default: latest)."""
        load_no = self.latest_load() if as_of is None else as_of
        facts = self._facts(self.years(load_no).values(), load_no)
        return {"facts": facts} | {
            dimension.name: self._members(dimension, load_no)
            for dimension in self.dimensions
        }

    def changes(self, since: int, until: int | None = None) -> dict[str, DataFrame]:
        """Return each table's incremental changes from load ``since`` to load ``until`` (default: latest).

        Each dimension holds the members to append. ``facts`` holds each changed fact with ``n_change``, the number of
        rows to insert (positive) or delete (negative). Only year partitions replaced between the two loads are read.
        """
        until = self.latest_load() if until is None else until
        if not 0 <= since <= until:
            raise FileNotFoundError(
                f"{self.path} has no load {since} at or before load {until}"
            )
        new_partitions = {
            year: stats
            for year, stats in self.years(until).items()
            if stats.load_no > since
        }
        old_partitions = [
            stats for year, stats in self.years(since).items() if year in new_partitions
        ]
        facts = net_changes(
            self._facts(old_partitions, until),
            self._facts(new_partitions.values(), until),
        )
        new_members = {
            dim.name: self._members(dim, until).filter(col(dim.load) > since)
            for dim in self.dimensions
        }
        return {"facts": facts} | new_members

    def flattened(self, facts: DataFrame | None = None) -> DataFrame:
        """Check referential integrity, then denormalize ``facts`` (default: all facts) by joining every dimension."""
        tables = self.tables()
        facts = tables["facts"] if facts is None else facts
        self._require_integrity(facts, tables)
        for dimension in self.dimensions:
            facts = dimension.with_values(facts, tables[dimension.name])
        return facts

    def _store(self, facts: DataFrame, load_no: int) -> None:
        """Write a load's new dimension members and facts, then check the referential integrity of the output."""

        def append_new_members(dimension: Dimension) -> tuple[str, DataFrame]:
            existing_members = (
                self._members(dimension, load_no - 1) if load_no > 1 else None
            )
            self._write(
                dimension.new_members(facts, existing_members, load_no),
                dimension.name,
                load_no,
            )
            return dimension.name, self._members(dimension, load_no)

        members = dict(
            run_concurrently(self.spark, append_new_members, self.dimensions)
        )
        keyed_facts = facts
        for dimension in self.dimensions:
            keyed_facts = dimension.with_key(keyed_facts, members[dimension.name])
        self._write(keyed_facts.limit(0), "columns", load_no)
        self._write(keyed_facts, "facts", load_no, "annee")
        self._require_integrity(
            self.spark.read.schema(keyed_facts.schema).parquet(
                self._folder("facts", load_no)
            ),
            members,
        )

    def _write(
        self, table: DataFrame, name: str, load_no: int, *partition_columns: str
    ) -> None:
        writer = table.write.partitionBy(*partition_columns).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self._folder(name, load_no), mode="overwrite")

    def _require_integrity(
        self, facts: DataFrame, members: Mapping[str, DataFrame]
    ) -> None:
        run_concurrently(
            self.spark,
            lambda dim: dim.require_integrity(facts, members[dim.name]),
            self.dimensions,
        )

    def _facts(
        self, partitions: Iterable[YearPartitionStats], load_no: int
    ) -> DataFrame:
        paths = [
            f"{self._folder('facts', stats.load_no)}/annee={stats.annee}"
            for stats in partitions
            if stats.n_facts
        ]
        schema_df = self.spark.read.parquet(self._folder("columns", load_no))
        facts = (
            self.spark.read.schema(schema_df.schema)
            .option("basePath", f"{self.path}/facts")
            .parquet(*paths)
        )
        return facts.select(*schema_df.columns)

    def _members(self, dimension: Dimension, load_no: int) -> DataFrame:
        return self.spark.read.parquet(
            *(self._folder(dimension.name, n) for n in range(1, load_no + 1))
        )

    def _folder(self, table: str, load_no: int) -> str:
        return f"{self.path}/{table}/load={load_no}"

    def _log(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/log", ["annee"])


def _compute_year_stats(
    facts: DataFrame, load_no: int
) -> dict[int, YearPartitionStats]:
    # xxhash64 skips nulls, so hash the null flags too to detect a value that moves to an adjacent column.
    row_hash = xxhash64(*facts.columns, *map(isnull, facts.columns)).cast(
        "decimal(38, 0)"
    )
    year_stats = facts.groupBy("annee").agg(
        lit(load_no), count("*"), F.sum(row_hash).cast("string")
    )
    return {row.annee: YearPartitionStats(*row) for row in year_stats.collect()}
