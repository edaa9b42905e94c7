"""Test that applying a change feed to an earlier export reproduces the current export."""

from collections import Counter

import pytest

from mansard.operators.differences import net_changes
from mansard.warehouse import documents
from mansard.warehouse.sales import load_download, sales_warehouse
from tests.builders import frame, line, make_text_df
from tests.compare import assert_same_rows


def test_net_changes_counts_duplicates_and_is_null_safe(spark):
    before, after = (
        frame(spark, [(value,) for value in values], "`a.b` int")
        for values in ([1, 1, 2, None], [None, 2, 2, 3])
    )
    assert_same_rows(net_changes(before, after), [(1, -2), (2, 1), (3, 1)])


def test_change_feed_updates_any_snapshot_and_reads_only_replaced_years(
    spark, tmp_path
):
    def to_row_counters(tables):
        return {
            name: Counter(map(tuple, table.collect())) for name, table in tables.items()
        }

    warehouse = sales_warehouse(spark, str(tmp_path))
    load_download(
        make_text_df(
            spark, [line(2022), *[line(2023)] * 3, line(2024, date_mutation=None)]
        ),
        warehouse,
    )
    first_snapshot = to_row_counters(warehouse.tables())
    new_lines = [
        line(2023),
        line(2024, nature_mutation="Echange"),
        line(2025, type_local="Maison"),
    ]
    load_download(make_text_df(spark, new_lines), warehouse)
    second_snapshot = to_row_counters(warehouse.tables())
    assert (
        to_row_counters(warehouse.tables(as_of=1)) == first_snapshot != second_snapshot
    )

    for since, snapshot in enumerate(
        [{name: Counter() for name in first_snapshot}, first_snapshot, second_snapshot]
    ):
        changes = to_row_counters(warehouse.changes(since))
        changes["facts"] = Counter({fact[:-1]: fact[-1] for fact in changes["facts"]})
        assert {
            name: snapshot[name] + changes[name] for name in snapshot
        } == second_snapshot
    input_files = warehouse.changes(1)["facts"].inputFiles()
    assert input_files and not any("annee=2022" in file for file in input_files)
    with pytest.raises(FileNotFoundError, match="no load 3"):
        warehouse.changes(3)


def test_empty_first_load_keeps_its_load_number(spark, tmp_path):
    warehouse = sales_warehouse(spark, str(tmp_path))
    lines = make_text_df(spark, [line()])
    for download in (lines.limit(0), lines):
        load_download(download, warehouse)
    assert warehouse.changes(since=1)["facts"].select("n_change").collect() == [(1,)]


def test_document_feed_contains_only_deletes_and_full_upserts_of_changed_documents(
    spark, tmp_path, any_size
):
    def export_and_read(lines):
        documents.export_mutation_documents(
            make_text_df(spark, lines), f"{tmp_path}/whole"
        )
        return documents.read_mutation_documents(spark, f"{tmp_path}/whole")

    retained_lines = [
        line(2022, id_mutation=name)
        for name in ("other year", "loses a line", "gains a line")
    ]
    old_lines = [
        line(2024, id_mutation=name)
        for name in ("same", "street", "price", "withdrawn", "loses a line")
    ]
    new_lines = [
        *[line(2024, id_mutation="same")] * 2,
        line(2024, id_mutation="street", adresse_nom_voie="CORRECTED"),
        line(2024, id_mutation="price", valeur_fonciere=None),
        line(2024, id_mutation=None),
        line(2025, id_mutation="gains a line", id_parcelle=None),
        line(2025, id_mutation="new"),
    ]
    documents.export_document_changes(
        make_text_df(spark, retained_lines + old_lines),
        make_text_df(spark, new_lines),
        f"{tmp_path}/feed",
    )
    feed = documents.read_document_changes(spark, f"{tmp_path}/feed")
    assert feed.filter("operation = 'delete'").select(
        "id_mutation", "parcels"
    ).collect() == [("withdrawn", None)]
    expected = export_and_read(retained_lines + new_lines).filter(
        "id_mutation IN ('price', 'new', 'gains a line', 'loses a line')"
    )
    assert_same_rows(feed.filter("operation = 'upsert'").drop("operation"), expected)
