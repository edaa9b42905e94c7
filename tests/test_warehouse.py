"""Round-trip tests for the star schema and the nested JSON documents."""

import json
from datetime import date

import pytest

from mansard.sources.json_lines import write_nested_json
from mansard.sources.keyed import KeyedTable
from mansard.warehouse.dimensions import IntegrityError
from mansard.warehouse.documents import (
    explode_document_items,
    export_mutation_documents,
    read_mutation_documents,
)
from mansard.warehouse.queries import load_sales_warehouse
from mansard.warehouse.sales import (
    DIM_ADDRESS,
    DIM_DAY,
    DIM_KIND,
    STORED_SALES_SQL,
    load_download,
    sales_warehouse,
    read_sales_facts,
)
from mansard.warehouse.star import StarSchema
from tests.builders import get_file_mtimes, frame, line, make_text_df
from tests.compare import DuckDBClient, assert_same_rows

NULL_ADDRESS = dict.fromkeys(DIM_ADDRESS.columns)
INITIAL_LINES = [
    line(2022, id_mutation="kept"),
    line(2022, id_mutation="kept"),
    line(
        2022,
        id_mutation="blank",
        **NULL_ADDRESS,
        date_mutation="2022-02-30",
        nombre_pieces_principales=None,
    ),
    line(2023, id_mutation="emptied"),
    line(2024, id_mutation="withdrawn", adresse_nom_voie="rue des essais"),
]
INCREMENTAL_LINES = [
    line(2023, nature_mutation="Echange"),
    line(
        2024,
        id_mutation="blank too",
        **NULL_ADDRESS,
        date_mutation=None,
        nombre_pieces_principales="x",
    ),
    line(
        2025,
        id_mutation="new",
        adresse_numero=None,
        date_mutation="2025-01-02",
        type_local="Maison",
    ),
]
EXPECTED_FACTS = [
    *[("kept", 2022, 1, 2, date(2022, 3, 4))] * 2,
    ("blank", 2022, 1, None, None),
    ("blank too", 2024, 1, None, None),
    ("new", 2025, 2, 2, date(2025, 1, 2)),
]


def summary(warehouse):
    return read_sales_facts(warehouse).select(
        "id_mutation", "annee", DIM_ADDRESS.load, DIM_KIND.columns[1], *DIM_DAY.columns
    )


def collect_tables(warehouse):
    return {
        name: sorted(df.collect(), key=repr) for name, df in warehouse.tables().items()
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    star_schema = sales_warehouse(spark, str(tmp_path))
    assert load_download(make_text_df(spark, INITIAL_LINES), star_schema) == [
        2022,
        2023,
        2024,
    ]
    return star_schema


def test_incremental_load_adds_members_preserves_surrogate_keys_and_is_idempotent(
    spark, tmp_path, warehouse
):
    before = collect_tables(warehouse)
    mtimes = get_file_mtimes(tmp_path)
    assert load_download(make_text_df(spark, INCREMENTAL_LINES), warehouse) == [
        2023,
        2024,
        2025,
    ]
    after = collect_tables(warehouse)
    assert_same_rows(summary(warehouse), EXPECTED_FACTS)
    assert mtimes.items() <= get_file_mtimes(tmp_path).items()
    for dimension, n_members in ((DIM_ADDRESS, 4), (DIM_KIND, 3), (DIM_DAY, 3)):
        assert set(before[dimension.name]) < set(after[dimension.name])
        assert sorted(
            member[dimension.key] for member in after[dimension.name]
        ) == list(range(1, n_members + 1))
        assert not set(dimension.columns) & set(after["facts"][0].asDict())

    mtimes = get_file_mtimes(tmp_path)
    assert load_download(make_text_df(spark, INCREMENTAL_LINES[::-1]), warehouse) == []
    assert get_file_mtimes(tmp_path) == mtimes


def test_interrupted_load_is_not_visible_and_next_load_recovers(
    spark, warehouse, monkeypatch
):
    def make_write_interrupt_patch(table_name):
        def write_or_interrupt(self, rows, name, *args):
            if name == table_name:
                raise KeyboardInterrupt
            original_write(self, rows, name, *args)

        return StarSchema, "_write", write_or_interrupt

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    before = collect_tables(warehouse)
    original_write = StarSchema._write
    aborted_df = make_text_df(
        spark, [*INCREMENTAL_LINES, line(2026, adresse_nom_voie="NEVER LOADED")]
    )
    for patch_args in (
        make_write_interrupt_patch("kind"),
        make_write_interrupt_patch("facts"),
        (KeyedTable, "upsert", raise_interrupt),
    ):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(*patch_args)
            load_download(aborted_df, warehouse)
        assert collect_tables(warehouse) == before
    load_download(make_text_df(spark, INCREMENTAL_LINES), warehouse)
    assert_same_rows(summary(warehouse), EXPECTED_FACTS)
    assert warehouse.tables()["address"].count() == 4


@pytest.mark.parametrize(
    ("mode", "complaint"),
    [("append", "matches 2 members"), ("overwrite", "matches 0 members")],
)
def test_foreign_key_must_match_exactly_one_dimension_member(
    spark, tmp_path, warehouse, mode, complaint
):
    kind_df = warehouse.tables()["kind"]
    # Simulate a corrupted dimension table.
    frame(spark, [(1, "Cave", 0, 1)], kind_df.schema).write.parquet(
        f"{tmp_path}/kind/load=1", mode=mode
    )
    with pytest.raises(IntegrityError, match=complaint):
        read_sales_facts(warehouse)
    if mode == "append":
        with pytest.raises(IntegrityError, match=complaint):
            load_download(make_text_df(spark, INCREMENTAL_LINES), warehouse)
        assert set(warehouse.years()) == {2022, 2023, 2024}


def test_loaded_sample_matches_refreshed_clean_sales(spark, odd_tables, as_if_huge):
    facts_df = load_sales_warehouse(spark, odd_tables).cache()
    DuckDBClient(odd_tables).assert_matches(
        facts_df.drop(DIM_ADDRESS.key, DIM_KIND.key, DIM_DAY.key), STORED_SALES_SQL
    )
    for dimension in (DIM_ADDRESS, DIM_KIND, DIM_DAY):
        pairs = {
            (row[0], row[1:])
            for row in facts_df.select(dimension.key, *dimension.columns).collect()
        }
        assert (
            len(pairs)
            == len(dict(pairs).keys() - {None})
            == len(set(dict(pairs).values()))
        )
    facts_df.unpersist()


def read_stored_lines(folder):
    return [
        text
        for part_file in folder.glob("part-*")
        for text in part_file.read_bytes().decode().split("\n")
        if text
    ]


def test_transaction_is_exported_as_one_nested_json_line(spark, tmp_path):
    lines = [
        line(
            id_parcelle=None,
            type_local=None,
            lot1_numero="NA",
            surface_terrain="1,5",
            date_mutation="2021-12-31",
        ),
        line(id_parcelle="é", lot1_numero='}"\n😀', valeur_fonciere="12000000"),
        line(lot1_numero=None, surface_reelle_bati="ns"),
        *[line()] * 2,
        line(adresse_numero="looks alike"),
        line("old", lot1_numero="not in a yearly file"),
        line(id_mutation="NA"),
    ]
    for _ in range(2):
        export_mutation_documents(make_text_df(spark, lines), f"{tmp_path}/out")
    base_item = {
        "lot1_numero": "7",
        "type_local": "Appartement",
        "surface_reelle_bati": 50.0,
        "surface_terrain": None,
        "nombre_pieces_principales": 2,
    }
    (text,) = read_stored_lines(tmp_path / "out")
    assert "é" in text and "😀" in text
    assert json.loads(text) == {
        "id_mutation": "m1",
        "sale_date": "2021-12-31",
        "valeur_fonciere": 12_000_000,
        "parcels": [
            {
                "id_parcelle": "p1",
                "items": [
                    base_item,
                    base_item,
                    base_item | {"lot1_numero": None, "surface_reelle_bati": None},
                ],
            },
            {"id_parcelle": "é", "items": [base_item | {"lot1_numero": '}"\n😀'}]},
            {
                "id_parcelle": None,
                "items": [
                    base_item
                    | {"lot1_numero": None, "type_local": None, "surface_terrain": 1.5}
                ],
            },
        ],
    }


def test_large_transaction_is_complete_and_sorted_despite_max_records_per_file(
    spark, tmp_path, several_tasks
):
    large_transaction = [
        line(id_parcelle=f"p{n % 7}", lot1_numero=str(n)) for n in range(60_000)
    ]
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 100)
    try:
        export_mutation_documents(
            make_text_df(
                spark, large_transaction + [line(id_mutation=n) for n in "abcdef"]
            ),
            f"{tmp_path}/out",
        )
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted(
        json.loads(text)["id_mutation"] for text in read_stored_lines(tmp_path / "out")
    ) == [*"abcdef", "m1"]
    items_df = explode_document_items(
        read_mutation_documents(spark, f"{tmp_path}/out")
    ).filter("id_mutation = 'm1'")
    ordered_items = (
        items_df.orderBy("parcel_no", "item_no")
        .select("id_parcelle", "lot1_numero")
        .collect()
    )
    assert ordered_items == sorted(
        (row["id_parcelle"], row["lot1_numero"]) for row in large_transaction
    )


def test_write_nested_json_supports_arbitrary_depth(spark, tmp_path):
    df = frame(
        spark,
        [(None, 1, None, 2), (None, 1, None, 1), (None, 2, None, 3)],
        "a int, b int, c int, d int",
    )
    write_nested_json(
        df, f"{tmp_path}/out", ["a"], {"bs": ["b"], "cs": ["c"], "ds": ["d"]}
    )
    expected_nested = [
        {"b": b, "cs": [{"c": None, "ds": [{"d": d} for d in ds]}]}
        for b, ds in ((1, [1, 2]), (2, [3]))
    ]
    assert list(map(json.loads, read_stored_lines(tmp_path / "out"))) == [
        {"a": None, "bs": expected_nested}
    ]
