"""Accessors for the raw tables in a data directory and the clean tables derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mansard.cleaning.boundaries import clean_boundaries
from mansard.cleaning.income import clean_income
from mansard.cleaning.population import clean_population
from mansard.cleaning.rents import clean_rents
from mansard.cleaning.sales import clean_sales
from mansard.cleaning.social_housing import clean_social_housing
from mansard.operators.scoping import filter_yearly_files
from mansard.register.transactions import single_dwelling_sales
from mansard.sources import filesystem
from mansard.sources.geojson import explode_features, parse_documents
from mansard.sources.replacing import sink_parquet
from mansard.sources.tables import read_table, table_path

# Typed tables that can be materialized alongside the raw ones, mapped to functions that build them from the register.
_PREPARED_TABLE_BUILDERS = {
    "clean_sales": lambda lines: clean_sales(filter_yearly_files(lines)),
    "dwelling_sales": single_dwelling_sales,
}


@dataclass(frozen=True)
class Datasets:
    """Lazy views over a directory of raw tables. Cleaning runs in the scan stage of the job that uses a view.

    After :meth:`prepare`, sales are read from materialized tables until the register changes.
    """

    spark: SparkSession
    folder: str

    def raw(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.folder, name)

    def lines(self) -> DataFrame:
        """Return the raw sales register lines."""
        return self.raw("mutation_lines")

    def reissued_lines(self) -> DataFrame:
        """Return the raw lines from a later download of the register."""
        return self.raw("mutation_reissue")

    def features(self) -> DataFrame:
        """The raw features of every boundary document that is a FeatureCollection."""
        return explode_features(parse_documents(self.raw("boundary_files")))

    def sales(self) -> DataFrame:
        """Return the clean sales, one row per valid register line."""
        return self._prepared("clean_sales")

    def reissued_sales(self) -> DataFrame:
        """Return the clean sales from the later download of the register."""
        return clean_sales(filter_yearly_files(self.reissued_lines()))

    def dwelling_sales(self) -> DataFrame:
        """Return the transactions that sold exactly one dwelling."""
        return self._prepared("dwelling_sales")

    def rents(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return the clean reference rents, passing through any extra raw columns listed in ``carry``."""
        return clean_rents(self.raw("rent_grid"), carry=carry)

    def social_housing(self) -> DataFrame:
        """Return the clean social housing programmes."""
        return clean_social_housing(self.raw("social_programmes"))

    def population(self) -> DataFrame:
        """Return the clean population figures."""
        return clean_population(self.raw("commune_populations"))

    def income(self) -> DataFrame:
        """Return the clean census block incomes."""
        return clean_income(self.raw("block_incomes"))

    def boundaries(self) -> DataFrame:
        """Return the clean boundary features."""
        return clean_boundaries(self.features())

    def prepare(self) -> None:
        """Materialize the clean and single-dwelling sales, partitioned by register version and year.

        Downstream jobs can then skip parsing and grouping the raw lines, and filters on year, district or price
        are pushed down to the scan.
        """
        version = lit(self._register_version())
        for name, build_table in _PREPARED_TABLE_BUILDERS.items():
            df = build_table(self.lines()).withColumn("register", version)
            sink_parquet(df, self._prepared_path(name), by=("register", "annee"))

    def _prepared(self, name: str) -> DataFrame:
        """Read the materialized table if it is complete and matches the register version, else return a lazy view."""
        view = _PREPARED_TABLE_BUILDERS[name](self.lines())
        path = self._prepared_path(name)
        if filesystem.exists(self.spark, f"{path}/_SUCCESS"):
            partition_path = f"{path}/register={self._register_version()}"
            if filesystem.exists(self.spark, partition_path):
                return (
                    self.spark.read.schema(view.schema)
                    .parquet(partition_path)
                    .select(*view.columns)
                )
        return view

    def _prepared_path(self, name: str) -> str:
        return f"{self.folder}/prepared/{name}"

    def _register_version(self) -> str:
        return filesystem.version(self.spark, table_path(self.folder, "mutation_lines"))
