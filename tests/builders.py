"""Builders for synthetic test rows and files. Tests override only the fields that differ from a valid row."""

from __future__ import annotations

import csv
import gzip
import io
import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from mansard.sources.tables import text_schema

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_DWELLING_SALES_SCHEMA = """
    id_mutation string, sale_date date, annee long, district string, id_parcelle string, lot1_numero string,
    type_local string, valeur_fonciere double, surface_reelle_bati double, nombre_pieces_principales long,
    prix_m2 double, longitude double, latitude double
"""


def frame(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def make_text_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return frame(spark, rows, text_schema(rows[0]))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each text and return a mapping of input to result."""
    input_df = frame(spark, [(text,) for text in texts], "text string")
    return dict(input_df.select("text", function(col("text"))).collect())


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def omit_keys(row: dict, *keys: str) -> dict:
    return {key: value for key, value in row.items() if key not in keys}


def line(year: int | str = 2022, **changes: str | None) -> dict:
    """Build a raw row of the sales register."""
    return {
        "id_mutation": "m1",
        "date_mutation": "2022-03-04",
        "nature_mutation": "Vente",
        "valeur_fonciere": "500000",
        "adresse_numero": "12",
        "adresse_nom_voie": "RUE DES ESSAIS",
        "code_postal": "75011",
        "code_commune": "75111",
        "nom_commune": "Onzième",
        "id_parcelle": "p1",
        "lot1_numero": "7",
        "type_local": "Appartement",
        "surface_reelle_bati": "50",
        "nombre_pieces_principales": "2",
        "surface_terrain": None,
        "longitude": "2.38",
        "latitude": "48.86",
        "source_file": f"dvf_paris_{year}.csv.gz",
    } | changes


def record(**changes: str | None) -> dict:
    """Build a record of a yearly sales extract."""
    return omit_keys(line(**changes), "source_file")


def rent(**changes: str | None) -> dict:
    return {
        "annee": "2022",
        "id_zone": "1",
        "id_quartier": "41",
        "nom_quartier": "Essais",
        "piece": "2",
        "epoque": "Avant 1946",
        "meuble_txt": "non meublé",
        "ref": "25",
        "max": "30",
        "min": "17",
        "ville": "PARIS",
        "code_grand_quartier": "7511141",
        "geo_shape": json.dumps(make_polygon(make_square(2.3, 48.8, 0.1))),
        "geo_point_2d": "48.85, 2.35",
    } | changes


def programme(**changes: str | None) -> dict:
    return {
        "id_livraison": "s1",
        "adresse_programme": "12, rue des Essais",
        "code_postal": "75011",
        "ville": "Paris",
        "annee": "2020",
        "bs": "Bailleur",
        "nb_logmt_total": "10",
        "nb_plai": "1",
        "nb_plus": "2",
        "nb_pluscd": "3",
        "nb_pls": "4",
        "mode_real": "neuf",
        "commentaires": None,
        "arrdt": "11",
        "nature_programme": "familial",
        "geo_point_2d": "48.86, 2.38",
    } | changes


def place(**changes: str | None) -> dict:
    return {
        "com_arm_code": "75111",
        "com_arm_name": "Onzième",
        "com_arm_pop_mun": "140000",
        "geo_year": "2021",
        "dep_code": "75",
        "com_arm_pop_tot": "141000",
    } | changes


def block(**changes: str | None) -> dict:
    return {
        "iris": "751119901",
        "dec_pimp21": "70",
        "dec_tp6021": "12,5",
        "dec_q121": "20000",
        "dec_med21": "31000",
        "dec_q321": "45000",
        "dec_d121": "11000",
        "dec_d921": "70000",
    } | changes


def make_source_block(**changes: str | None) -> dict:
    return {name.upper(): value for name, value in block(**changes).items()}


def dwelling_sales(spark: SparkSession, changes: Iterable[dict]) -> DataFrame:
    """Build typed single-dwelling sales with IDs s0, s1, etc., deriving year and price from the other fields."""
    defaults = {
        "sale_date": date(2022, 3, 4),
        "district": "75111",
        "type_local": "Appartement",
        "surface_reelle_bati": 50.0,
        "nombre_pieces_principales": 2,
        "prix_m2": 10_000.0,
        "longitude": 2.38,
        "latitude": 48.86,
    }
    sales = [
        {"id_mutation": f"s{index}"} | defaults | overrides
        for index, overrides in enumerate(changes)
    ]
    for sale in sales:
        sale.update(
            annee=sale["sale_date"].year,
            valeur_fonciere=sale["prix_m2"] * sale["surface_reelle_bati"],
        )
    return frame(spark, sales, _DWELLING_SALES_SCHEMA)


def make_square(west: float, south: float, side: float) -> list[list[float]]:
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_polygon(*rings: list) -> dict:
    return {"type": "Polygon", "coordinates": list(rings)}


def feature(geometry: dict | None, **properties: object) -> dict:
    return {"type": "Feature", "geometry": geometry, "properties": properties}


def make_feature_collection(*features: dict) -> str:
    return json.dumps(
        {"type": "FeatureCollection", "features": list(features)}, indent=1
    )


def documents(spark: SparkSession, texts: dict[str, str]) -> DataFrame:
    return frame(spark, texts.items(), "file_name string, file_text string")


def to_csv_text(rows: Sequence[dict], sep: str = ",", newline: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(rows[0]), delimiter=sep, lineterminator=newline
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_file(path: Path, text: str | bytes) -> str:
    """Write bytes or UTF-8 text, gzipped if the file name has a ``.gz`` suffix, and return the path."""
    content = text.encode() if isinstance(text, str) else text
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if ".gz" in path.suffixes else content)
    return str(path)


def write_export(path: Path, rows: Sequence[dict]) -> str:
    return write_file(path, BYTE_ORDER_MARK + to_csv_text(rows, ";"))


def write_extract(directory: Path, year: int | str, records: Sequence[dict]) -> str:
    return write_file(directory / f"dvf_paris_{year}.csv.gz", to_csv_text(records))


def write_sources(source_dir: Path) -> str:
    """Write a source directory with one valid and one invalid row per dataset and per year of sales."""
    for year in range(2021, 2025):
        write_extract(
            source_dir / "sales",
            year,
            [record(id_mutation=f"{year}-1"), record(nature_mutation="Echange")],
        )
    write_export(source_dir / "rents.csv", [rent(), rent(ville="Lyon")])
    write_export(
        source_dir / "social_housing.csv", [programme(), programme(code_postal="92100")]
    )
    write_export(source_dir / "population.csv", [place(), place(com_arm_code="01001")])
    write_file(
        source_dir / "income.csv",
        to_csv_text([make_source_block(), make_source_block(iris="920129904")], ";"),
    )
    districts = make_feature_collection(
        feature(make_polygon(make_square(2.3, 48.8, 0.1)), c_arinsee=75111),
        feature(None),
    )
    write_file(source_dir / "boundaries" / "districts.geojson", districts)
    write_file(source_dir / "boundaries" / "cut_off.geojson", districts[:40])
    return str(source_dir)


def read_stored_records(directory: Path) -> list[dict]:
    """Read the records from a directory of CSV part files in order, without Spark."""
    texts = (part.read_bytes().decode() for part in sorted(directory.glob("part-*")))
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def read_stored_documents(directory: Path) -> dict[str, str]:
    """Read stored documents into a mapping of file name to text, without Spark."""
    parts = list(directory.glob("file_name=*/part-*"))
    texts = {
        part.parent.name.removeprefix("file_name="): part.read_text(encoding="utf-8")
        for part in parts
    }
    assert len(texts) == len(parts)
    return texts


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each part file under a directory."""
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*")}
