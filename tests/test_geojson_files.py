"""Reading, landing, cleaning and publishing GeoJSON. The broken documents are made up for the tests."""

import json
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from mansard.cleaning.boundaries import BOUNDARY_PROPERTY_KEYS
from mansard.cleaning.queries import boundary_collections
from mansard.cleaning.sales import clean_sales
from mansard.datasets import Datasets
from mansard.functions.geojson import build_point_geometry
from mansard.indicators.queries import district_indicators
from mansard.operators.scoping import filter_yearly_files
from mansard.plans import cleaning, landing, publishing
from mansard.sources.documents import read_documents, read_whole_files, write_documents
from mansard.sources.geojson import read_geojson, write_geojson
from mansard.sources.tables import read_table
from tests import builders
from tests.builders import (
    make_feature_collection,
    documents,
    feature,
    line,
    read_stored_documents,
    write_file,
)
from tests.compare import assert_same_rows

SHAPE = builders.make_polygon(builders.make_square(2.25, 48.75, 0.125))
GEOJSON_TEXTS = {
    "city.geojson": make_feature_collection(
        feature(SHAPE, c_arinsee=75102, l_ar="Deuxième", surface=None),
        feature(None, c_ar=9),
        {"geometry": {}, "properties": None},
    ),
    "bare.geojson": make_feature_collection(feature(None)),
    "error.geojson": '{"erreur": "retiré"}',
    "cut_off.geojson": '{"features": [',
    "empty.geojson": "",
}


@pytest.fixture
def source(tmp_path):
    for name, text in GEOJSON_TEXTS.items():
        write_file(tmp_path / "source" / name, text)
    return str(tmp_path / "source")


def read_feature_collections(folder):
    collections = [
        json.loads(part.read_text(encoding="utf-8")) for part in folder.rglob("part-*")
    ]
    assert all(collection["type"] == "FeatureCollection" for collection in collections)
    return [collection["features"] for collection in collections]


def test_write_documents_preserves_names_and_overwrites_existing_output(
    spark, tmp_path
):
    names = ["_hidden", ".dot", "a/b:c", "50% + é.geojson", "a%20b"]
    text = ' [\r\n"a,\\"b\\\\", "#é",\t1\n] '
    write_documents(documents(spark, {"stale": "0"}), str(tmp_path))
    write_documents(documents(spark, dict.fromkeys(names, text)), str(tmp_path))
    one_line = "".join(text.strip().splitlines()) + "\n"
    assert dict(read_documents(spark, str(tmp_path)).collect()) == dict.fromkeys(
        names, one_line
    )
    assert [json.loads(file.read_bytes()) for file in tmp_path.glob("*/*.geojson")] == [
        json.loads(text)
    ] * len(names)


def test_read_geojson_returns_features_in_order(spark, source):
    features = read_geojson(spark, f"{source}/city.geojson").collect()
    assert [
        (row.feature_no, row.geometry and json.loads(row.geometry)) for row in features
    ] == [
        (1, SHAPE),
        (2, None),
        (3, {}),
    ]
    assert features[0].properties == {
        "c_arinsee": "75102",
        "l_ar": "Deuxième",
        "surface": None,
    }


@pytest.mark.parametrize("name", ["error.geojson", "cut_off.geojson", "empty.geojson"])
def test_read_geojson_raises_if_not_a_feature_collection(spark, source, name):
    with pytest.raises(Exception, match=f"{name} is not a FeatureCollection"):
        read_geojson(spark, f"{source}/{name}").count()


def test_landing_stores_valid_documents_unescaped(spark, tmp_path, source, caplog):
    report = landing.land_boundaries(spark, source, str(tmp_path / "raw"))
    stored = read_stored_documents(tmp_path / "raw")
    assert set(stored) == {"city.geojson", "bare.geojson", "error.geojson"}
    assert all(
        json.loads(text) == json.loads(GEOJSON_TEXTS[name])
        for name, text in stored.items()
    )
    assert "Deuxième" in stored["city.geojson"]
    assert "refused cut_off.geojson (invalid_json)" in caplog.text
    assert_same_rows(
        landing.describe_landed_boundaries(report).drop("stored_text"),
        [
            ("city.geojson", True, 3, 4),
            ("bare.geojson", True, 1, 0),
            ("error.geojson", True, None, None),
            ("cut_off.geojson", False, None, None),
            ("empty.geojson", False, None, None),
        ],
    )


def test_landing_rejects_non_utf8_document(spark, tmp_path):
    write_file(
        tmp_path / "source" / "latin.geojson", '{"name": "Élysée"}'.encode("latin-1")
    )
    report = landing.land_boundaries(spark, f"{tmp_path}/source", f"{tmp_path}/raw")
    assert (report.n_rows, report.refused.collect()) == (
        0,
        [("latin.geojson", "invalid_json")],
    )


def test_landing_and_cleaning_preserve_sample_boundaries(spark, tmp_path, small_tables):
    files_df = read_table(spark, small_tables, "boundary_files")
    texts = dict(files_df.collect())
    report = landing.land_boundary_documents(files_df, str(tmp_path / "raw"))
    stored = {name: json.loads(text) for name, text in report.table.collect()}
    assert stored == {name: json.loads(texts[name]) for name in stored}
    for name in texts.keys() - stored.keys():
        with pytest.raises(json.JSONDecodeError):
            json.loads(texts[name])

    cleaned_df = cleaning.clean_boundary_files(
        spark, str(tmp_path / "raw"), str(tmp_path / "clean")
    ).table
    assert {
        (row.file_name, row.feature_no): json.loads(row.geometry)
        for row in cleaned_df.collect()
    } == {
        (name, feature_no): feat["geometry"]
        for name, document in stored.items()
        for feature_no, feat in enumerate(document.get("features", []), start=1)
        if feat.get("geometry") is not None
    }


def test_cleaning_writes_one_collection_per_accepted_file(spark, tmp_path, source):
    report = cleaning.clean_boundary_files(spark, source, str(tmp_path / "clean"))
    stored = read_stored_documents(tmp_path / "clean")
    assert {name: json.loads(text)["features"] for name, text in stored.items()} == {
        "city.geojson": [
            feature(
                SHAPE,
                code_arrondissement="75102",
                nom_arrondissement="Deuxième",
                numero_arrondissement=None,
            ),
            feature(
                {},
                code_arrondissement="",
                nom_arrondissement="",
                numero_arrondissement=None,
            ),
        ],
        "bare.geojson": [],
    }
    assert "Deuxième" in stored["city.geojson"]
    assert report.n_rows == 2
    rejections = {
        "error.geojson": "no_features",
        "cut_off.geojson": "invalid_json",
        "empty.geojson": "invalid_json",
    }
    assert dict(report.refused.collect()) == rejections


def test_boundary_collections_contain_cleaned_features_in_order(spark, small_tables):
    expected = defaultdict(list)
    for row in sorted(Datasets(spark, small_tables).boundaries().collect()):
        properties = {name: row[name] for name in BOUNDARY_PROPERTY_KEYS}
        expected[row.file_name].append(feature(json.loads(row.geometry), **properties))
    rendered = boundary_collections(spark, small_tables).collect()
    assert {name: json.loads(text)["features"] for name, text in rendered} == expected


@pytest.mark.parametrize("partitions", [1, 12])
def test_sharding_minimizes_files_per_group_with_duplicate_rows(
    spark, tmp_path, any_size, partitions
):
    point = build_point_geometry(lit(2.0), lit(48.0)).alias("geometry")
    skewed_key = when(col("id") % 21 > 0, True).alias("busy")
    df = spark.range(0, 105, 1, partitions).select(
        point, skewed_key, lit("same").alias("name")
    )
    write_geojson(df, str(tmp_path), shard_by=["busy"], max_features=30)
    assert sorted(map(len, read_feature_collections(tmp_path / "busy=true"))) == [
        10,
        30,
        30,
        30,
    ]
    assert len(list(tmp_path.rglob("*.geojson"))) == 5
    assert read_geojson(spark, str(tmp_path)).count() == 105


def test_read_whole_files_includes_empty_files_across_many_directories(spark, tmp_path):
    for i in range(2000):
        folder = tmp_path / f"batch {i % 10}" / f"{i % 100}%" / str(i)
        write_file(folder / "é.json", "1" * (i % 500))
    files = read_whole_files(spark, str(tmp_path)).collect()
    assert len(files) == 2000
    assert sorted(int(path.split("/")[-2]) for path, text in files if not text) == [
        0,
        500,
        1000,
        1500,
    ]


def test_empty_dataframe_is_written_as_empty_collection(spark, tmp_path):
    write_geojson(
        builders.frame(spark, [], "geometry string, name string"), str(tmp_path)
    )
    assert read_feature_collections(tmp_path) == [[]]


def test_sales_are_exported_as_points_with_null_and_accented_properties(
    spark, tmp_path
):
    rows = [
        line(adresse_nom_voie="ALLÉE", id_mutation=None),
        line(latitude="91"),
        line(code_postal="92100"),
    ]
    publishing.export_sales_geojson(
        clean_sales(filter_yearly_files(builders.make_text_df(spark, rows))),
        str(tmp_path),
    )
    point = {"type": "Point", "coordinates": [2.38, 48.86]}
    sale = feature(
        point,
        id_mutation=None,
        adresse_nom_voie="ALLÉE",
        type_local="Appartement",
        prix_m2=10000.0,
    )
    assert read_feature_collections(tmp_path) == [[sale]]
    assert "ALLÉE" in next(tmp_path.glob("annee=2022/district=75111/part-*")).read_text(
        encoding="utf-8"
    )


def test_indicators_are_published_as_one_layer_per_year(spark, tmp_path, small_tables):
    indicators_df = district_indicators(spark, small_tables, str(tmp_path))
    layers = {
        name: json.loads(text)
        for name, text in read_stored_documents(tmp_path / "indicator_maps").items()
    }
    assert sorted(layers) == [
        f"indicators_{year}.geojson" for year in range(2021, 2025)
    ]
    features = [feat for layer in layers.values() for feat in layer["features"]]
    assert_same_rows(
        indicators_df, [tuple(feat["properties"].values()) for feat in features]
    )
    assert {feat["geometry"]["type"] for feat in features} <= {
        "Polygon",
        "MultiPolygon",
    }
