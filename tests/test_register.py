"""Tests for transactions, parcels, addresses and reissued extracts, using synthetic register lines."""

from datetime import date

from mansard.plans import reissue
from mansard.plans.publishing import quarantine_rejected_lines
from mansard.quality.repairs import recover_rejected_sales
from mansard.register import addresses, parcels, transactions
from tests.builders import (
    column,
    dwelling_sales,
    get_file_mtimes,
    frame,
    line,
    make_text_df,
)
from tests.compare import assert_same_rows


def test_consolidation_counts_price_once_over_total_dwelling_area(spark):
    lines = [
        line(),
        line(surface_terrain="NA"),
        line(
            2023,
            id_parcelle="p2",
            surface_reelle_bati="50,0",
            date_mutation="2022-01-01",
        ),
        line(type_local="Dépendance", id_parcelle=None, surface_reelle_bati="9"),
        line(year="old", valeur_fonciere="900000"),
        line(id_mutation="gap", date_mutation="2022-02-30"),
        line(id_mutation="gap", date_mutation=None, surface_reelle_bati=None),
        line(id_mutation="NA"),
    ]
    assert_same_rows(
        transactions.consolidate_mutations(make_text_df(spark, lines)),
        [
            ("m1", date(2022, 1, 1), 500000.0, 3, 2, 2, 100.0, 5000.0),
            ("gap", None, 500000.0, 2, 1, 2, None, None),
        ],
    )


def test_single_dwelling_sales_allow_duplicate_lines_and_outbuildings(spark):
    lines = [
        *[line(id_mutation="copies")] * 3,
        line(id_mutation="copies", surface_terrain="NULL"),
        line(id_mutation="copies", type_local="Dépendance"),
        line(id_mutation="copies", year="old", lot1_numero="8"),
        line(id_mutation="two"),
        line(id_mutation="two", surface_reelle_bati="0"),
        line(2021, id_mutation="two files"),
        line(2022, id_mutation="two files"),
        line(id_mutation="undated", date_mutation="04/03/2022"),
        line(id_mutation="elsewhere", code_postal="92100"),
        line(id_mutation=None),
    ]
    assert column(
        transactions.single_dwelling_sales(make_text_df(spark, lines)), "id_mutation"
    ) == ["copies"]


def test_same_day_resales_are_ordered_by_id(spark):
    flat = {"id_parcelle": "p", "lot1_numero": "1"}
    sales = [
        flat,
        flat | {"prix_m2": 15_000.0},
        flat | {"sale_date": date(2022, 3, 1)},
        *[{"id_parcelle": "p"}] * 2,
    ]
    pairs_df = transactions.repeat_sales(dwelling_sales(spark, sales))
    result = pairs_df.select("previous_id", "id_mutation", "days_held", "price_ratio")
    assert_same_rows(result, [("s2", "s0", 3, 1.0), ("s0", "s1", 0, 1.5)])


def test_release_diff_counts_duplicates_and_compares_only_reissued_files(spark):
    old = [
        line(id_mutation=sale_id)
        for sale_id in ("same", "gone", "fewer", "fewer", None)
    ] + [line(2021)]
    new = [line(id_mutation=sale_id) for sale_id in ("same", "new", "fewer")] + [
        line(id_mutation="NA", latitude="1")
    ]
    new += [line(source_file="NA")]
    assert_same_rows(
        transactions.sales_release_diff(
            make_text_df(spark, old), make_text_df(spark, new)
        ).drop("source_file"),
        [
            ("gone", "removed", 1, 0, 0, 1),
            ("new", "added", 0, 1, 1, 0),
            ("fewer", "changed", 2, 1, 0, 1),
            (None, "changed", 1, 1, 1, 1),
        ],
    )


def test_parcel_groups_are_transitive_and_do_not_link_on_missing_ids(spark, any_size):
    parcels_by_sale = {
        "1": "cd",
        "2": "dde",
        "3": "eB",
        "4": "f",
        None: "gh",
        "NA": "hi",
    }
    lines = [
        line(id_mutation=sale, id_parcelle=parcel)
        for sale, ids in parcels_by_sale.items()
        for parcel in ids
    ]
    lines += [line(id_mutation=sale, id_parcelle="NA") for sale in "34"]
    expected = [(parcel, "B", 4) for parcel in "Bcde"] + [
        (parcel, parcel, 1) for parcel in "fghi"
    ]
    assert_same_rows(parcels.parcel_groups(make_text_df(spark, lines)), expected)


def test_fuzzy_match_picks_closest_address_with_same_number_and_district(spark):
    raw_addresses = [
        "12, avenue des Essais",
        "12 av. des Esais",
        "13 av des Essais",
        None,
    ]
    programmes_df = frame(
        spark,
        [("75011", text, 1) for text in raw_addresses],
        "code_postal string, adresse string, nb_logements_total long",
    )
    streets = [
        ("75011", street) for street in ("AV DES ESSAIS", "AV DES ETAIS", "AV DE ETAIS")
    ]
    streets += [("75012", "AV DES ESAIS")]
    sales_df = frame(
        spark,
        [(code, "12", street, 9000.0) for code, street in streets * 2],
        "code_postal string, adresse_numero string, adresse_nom_voie string, prix_m2 double",
    )
    assert_same_rows(
        addresses.link_addresses_fuzzy(programmes_df, sales_df),
        [
            ("75111", "12 AV DES ESAIS", "12 AV DES ESSAIS", 1, 3),
            ("75111", "13 AV DES ESSAIS", None, None, 0),
        ],
    )


def test_rejected_lines_are_quarantined_unchanged(spark, tmp_path):
    rejected = line(id_mutation="NA", valeur_fonciere=" 300 000")
    for _ in range(2):
        quarantine_rejected_lines(
            make_text_df(spark, [line(), rejected]), str(tmp_path)
        )
    stored = spark.read.parquet(str(tmp_path)).collect()
    assert [row.asDict() for row in stored] == [
        rejected | {"annee": 2022, "outcome": "no_price"}
    ]


def test_only_unambiguous_formats_are_recovered(spark):
    recoverable = [
        line(nature_mutation="vente ", type_local="MAISON"),
        line(valeur_fonciere="1\N{NO-BREAK SPACE}000 000,00 €"),
        line(valeur_fonciere="250.000,0", surface_reelle_bati="50 m²"),
    ]
    others = [
        line(),
        line(valeur_fonciere="50 0000"),
        line(valeur_fonciere="500.000"),
        line(valeur_fonciere="1 000"),
    ]
    recovered_df = recover_rejected_sales(
        make_text_df(spark, recoverable + others)
    ).select("rejected_as", "prix_m2")
    assert recovered_df.collect() == [
        ("not_sale", 10_000.0),
        ("no_price", 20_000.0),
        ("no_price", 5000.0),
    ]


def test_refresh_overwrites_or_clears_only_reissued_year_partitions(spark, tmp_path):
    reissue.refresh_clean_sales(
        make_text_df(spark, [line(year) for year in (2022, 2023, 2024)]), str(tmp_path)
    )
    mtimes_before = get_file_mtimes(tmp_path / "annee=2022")
    reissued = [
        line(2023, type_local=None),
        *(line(year, id_mutation="new") for year in (2024, 2025, 2025, "old")),
    ]
    for _ in range(2):
        df = reissue.refresh_clean_sales(
            make_text_df(spark, reissued), str(tmp_path)
        ).select("annee", "id_mutation")
        assert_same_rows(
            df, [(2022, "m1"), (2024, "new"), (2025, "new"), (2025, "new")]
        )
    assert get_file_mtimes(tmp_path / "annee=2022") == mtimes_before


def test_upsert_is_idempotent_and_restores_withdrawn_sales(spark, tmp_path):
    def upsert(lines):
        reissue.upsert_sales_reissue(make_text_df(spark, lines), table)
        return {
            row.id_mutation: (row.merge_state, row.latitude)
            for row in table.read().collect()
        }

    table = reissue.dwelling_sales_table(spark, str(tmp_path))
    initial = [
        line(2021, id_mutation="earlier"),
        *(line(id_mutation=sale_id) for sale_id in ("same", "fixed", "gone")),
    ]
    reissue.store_dwelling_sales(make_text_df(spark, initial), table)
    reissued = [
        line(id_mutation="same"),
        line(id_mutation="fixed", latitude=None),
        line(2025, id_mutation="new"),
    ]
    expected = {
        "earlier": ("unchanged", 48.86),
        "same": ("unchanged", 48.86),
        "fixed": ("updated", None),
        "gone": ("withdrawn", 48.86),
        "new": ("inserted", 48.86),
    }
    assert upsert(reissued) == expected
    assert upsert(reissued) == expected
    for _ in range(2):
        assert upsert([*reissued, line(id_mutation="gone")]) == expected | {
            "gone": ("updated", 48.86)
        }
