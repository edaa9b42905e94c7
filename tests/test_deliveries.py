"""Many small CSV deliveries, checked against a plain parser. The broken files are made up for the tests."""

import random
import re

import pyarrow.parquet as pq
import pytest

from mansard.cleaning.sales import SALES_FIELDS, clean_sales, create_empty_sales
from mansard.cleaning.social_housing import PROGRAMME_FIELDS
from mansard.functions.text import NULL_TOKENS
from mansard.operators.columns import MissingColumnsError
from mansard.plans import deliveries
from mansard.quality import files as reports
from mansard.quality import queries
from mansard.quality.extracts import audit_sales_extracts
from mansard.sources.csv_text import parse_files, read_raw_files
from mansard.sources.tables import text_schema, write_table
from tests import brute_force, builders
from tests.builders import (
    BYTE_ORDER_MARK,
    to_csv_text,
    frame,
    programme,
    record,
    read_stored_records,
    omit_keys,
    write_file,
)
from tests.compare import assert_same_rows

SCHEMA = "file_path string, sep string, file_text string"
EXTRACT_FILE_NAME = "dvf_paris_2022.csv.gz"


@pytest.fixture(scope="module")
def delivered(medium_tables):
    """Return the sample deliveries, edge-case files, and fuzzed text built from tokens significant to a CSV parser."""
    rng = random.Random(5)
    tokens = [*'1a ,,;"\n\n\r\\', ".5", "NA", '""', '","', "\r\n", BYTE_ORDER_MARK]
    fuzzed_texts = [
        "".join(rng.choices(tokens, k=rng.randrange(10))) for _ in range(1500)
    ]
    sample_files = pq.read_table(f"{medium_tables}/csv_files.parquet").to_pylist()
    return [
        *((file["file_path"], file["sep"], file["file_text"]) for file in sample_files),
        *(
            (f"noise/{i}", rng.choice(",,;"), text)
            for i, text in enumerate(fuzzed_texts)
        ),
        (f"tabs/{EXTRACT_FILE_NAME}", "\t", "a\tb\n"),
        (f"twice/{EXTRACT_FILE_NAME}", ",", "latitude,latitude,LONGITUDE\n1,2,3\n4"),
        ("yearless/dvf_paris_old.csv.gz", ",", to_csv_text([record()])),
        (
            "long/export.csv",
            ";",
            to_csv_text([programme(commentaires='a;"b"\n' * 20_000)] * 2, ";"),
        ),
        (
            "lacking/export.csv",
            ";",
            to_csv_text([omit_keys(programme(), "ville", "arrdt")], ";"),
        ),
    ]


@pytest.fixture(scope="module")
def sound(delivered):
    parsed = [
        (path, sep, *brute_force.parse_csv(text, sep)) for path, sep, text in delivered
    ]
    return [
        (path, sep, header, records)
        for path, sep, error, header, records in parsed
        if error is None
    ]


def value_at(fields, position):
    return (
        fields[position]
        if position < len(fields) and fields[position] not in NULL_TOKENS
        else None
    )


def expected_aligned_rows(path, header, records, column_names):
    return [
        (
            path,
            record_number,
            *(
                value_at(fields, header.index(name)) if name in header else None
                for name in column_names
            ),
        )
        for record_number, fields in enumerate(records, start=1)
    ]


def expected_sales_records(valid_files):
    year_matches = [
        re.search(r"/dvf_paris_(\d{4})\.csv\.gz$", path) for path, *_ in valid_files
    ]
    return [
        (*row, int(year_match[1]))
        for year_match, (path, _, header, records) in zip(
            year_matches, valid_files, strict=True
        )
        if year_match
        for row in expected_aligned_rows(path, header, records, SALES_FIELDS)
    ]


def clean(spark, tmp_path, *files):
    files_df = frame(
        spark,
        [
            (f"{n}/{EXTRACT_FILE_NAME}", ",", to_csv_text(records))
            for n, records in enumerate(files)
        ],
        SCHEMA,
    )
    return deliveries.clean_sales_deliveries(
        files_df, str(tmp_path / "clean"), str(tmp_path / "refused")
    )


def test_parsing_matches_reference_parser(spark, delivered):
    expected = [
        (path, sep, *brute_force.parse_csv(text, sep)) for path, sep, text in delivered
    ]
    assert {row[2] for row in expected} == {
        None,
        "bad_sep",
        "no_header",
        "bad_quote",
        "long_record",
    }
    assert_same_rows(parse_files(frame(spark, delivered, SCHEMA)), expected)


def test_file_shapes_match_reference_parser(spark, delivered):
    expected = []
    for path, sep, text in delivered:
        error, header, records = brute_force.parse_csv(text, sep)
        if error:
            expected.append((path, error, None, None, None))
        else:
            expected.append(
                (
                    path,
                    None,
                    len(records),
                    len(header),
                    sum(len(row) < len(header) for row in records),
                )
            )
    assert_same_rows(reports.file_shapes(frame(spark, delivered, SCHEMA)), expected)


def test_columns_are_compared_among_files_with_the_same_separator(
    spark, delivered, sound
):
    expected = [
        (
            path,
            column_number,
            name,
            sum(
                name not in other_header
                for _, other_sep, other_header, _ in sound
                if other_sep == sep
            ),
        )
        for path, sep, header, _ in sound
        for column_number, name in enumerate(header, start=1)
    ]
    assert_same_rows(
        reports.list_file_columns(frame(spark, delivered, SCHEMA)), expected
    )


def test_types_are_inferred_from_all_values(spark, delivered, sound):
    def infer_type(values):
        if not values:
            return "string"
        if all(
            value
            and re.fullmatch("[+-]?[0-9]{1,18}", value.strip(brute_force.ASCII_SPACE))
            for value in values
        ):
            return "long"
        return (
            "double"
            if all(
                brute_force.number(value) is not None for value in filter(None, values)
            )
            else "string"
        )

    expected = []
    for path, _, header, records in sound:
        for position, name in enumerate(header):
            values = [value_at(fields, position) for fields in records]
            null_count = values.count(None)
            expected.append(
                (
                    path,
                    position + 1,
                    name,
                    infer_type(values),
                    len(values) - null_count,
                    null_count,
                )
            )
    assert_same_rows(
        reports.infer_column_types(frame(spark, delivered, SCHEMA)), expected
    )


def test_sales_extracts_are_unioned_by_name_and_rejections_recorded(
    spark, tmp_path, delivered, sound
):
    union_df = deliveries.union_sales_files(
        frame(spark, delivered, SCHEMA), str(tmp_path)
    )
    assert_same_rows(union_df, expected_sales_records(sound))
    rejections = {
        row["file_path"]: row["problem"] for row in read_stored_records(tmp_path)
    }
    assert (
        rejections.items()
        >= {
            f"tabs/{EXTRACT_FILE_NAME}": "bad_sep",
            "yearless/dvf_paris_old.csv.gz": "no_year",
        }.items()
    )


def test_exports_missing_required_columns_are_rejected(
    spark, tmp_path, delivered, sound
):
    expected = [
        row
        for path, sep, header, records in sound
        if sep == ";" and set(PROGRAMME_FIELDS) <= set(header)
        for row in expected_aligned_rows(
            path, header, records, [*PROGRAMME_FIELDS, "commentaires"]
        )
    ]
    assert_same_rows(
        deliveries.read_semicolon_exports(
            frame(spark, delivered, SCHEMA), str(tmp_path)
        ),
        expected,
    )
    assert {
        "file_path": "lacking/export.csv",
        "problem": "missing_columns: ville, arrdt",
    } in read_stored_records(tmp_path)


def test_delivery_cleaning_matches_clean_sales(spark, tmp_path, delivered, sound):
    files = frame(spark, delivered, SCHEMA)
    report = deliveries.clean_sales_deliveries(
        files, str(tmp_path / "clean"), str(tmp_path / "refused")
    )
    lines = frame(
        spark,
        [row[2:] for row in expected_sales_records(sound)],
        text_schema(SALES_FIELDS).add("annee", "long"),
    )
    assert report.n_rows > 0
    assert_same_rows(report.table, clean_sales(lines))


def test_filter_is_skipped_only_if_no_file_has_its_column(spark, tmp_path):
    untyped_records = [omit_keys(record(id_mutation="untyped"), "type_local")]
    untyped_df = clean(spark, tmp_path, untyped_records).table
    assert untyped_df.dtypes == create_empty_sales(spark).dtypes
    assert untyped_df.select("id_mutation", "type_local").collect() == [
        ("untyped", None)
    ]
    mixed_df = clean(
        spark,
        tmp_path,
        untyped_records,
        [omit_keys(record(id_mutation="typed"), "code_postal")],
    ).table
    assert mixed_df.select("id_mutation", "code_postal").collect() == [("typed", None)]


def test_cleaning_fails_if_no_file_has_a_price_column(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="valeur_fonciere"):
        clean(spark, tmp_path, [omit_keys(record(), "valeur_fonciere")])


def test_run_without_files_clears_previous_rejections(spark, tmp_path):
    files = frame(spark, [(EXTRACT_FILE_NAME, ",", "")], SCHEMA)
    for input_df, n_rejected in ((files, 1), (files.limit(0), 0)):
        deliveries.union_sales_files(input_df, str(tmp_path / "refused"))
        assert len(read_stored_records(tmp_path / "refused")) == n_rejected


def test_cleaning_without_files_writes_nothing(spark, tmp_path):
    assert clean(spark, tmp_path).table.isEmpty()
    assert not list(tmp_path.iterdir())


def test_duplicate_deliveries_are_detected_regardless_of_layout(spark):
    files = [
        ("a", ",", "x,y\n1,2\n3,\n"),
        ("b", ";", f'{BYTE_ORDER_MARK}y;x\r\n;3\r\n"2";1'),
        ("c", ",", "x,y\n3\n1,2\n"),
        ("swapped", ",", "y,x\n1,2\n3,\n"),
        ("repeated", ",", "x,y\n1,2\n1,2\n3,\n"),
        *((f"header {n}", ",", "x,y\n") for n in range(2)),
        *((f"broken {n}", ",", 'x,y\n"1') for n in range(2)),
    ]
    assert_same_rows(
        reports.resent_deliveries(frame(spark, files, SCHEMA)),
        [("b", "a", 2, 3), ("c", "a", 2, 3)],
    )


def test_deliveries_are_read_recursively_including_empty_files(spark, tmp_path):
    write_file(tmp_path / "envoi 1" / EXTRACT_FILE_NAME, "a,b\r\n1,2\r\n")
    write_file(tmp_path / "envoi 1" / "notes.txt", "not a delivery")
    (tmp_path / "empty.csv.gz").touch()
    files = read_raw_files(spark, str(tmp_path), "*.csv.gz", ",").collect()
    texts = {
        file.file_path.partition(str(tmp_path))[2]: file.file_text for file in files
    }
    assert texts == {
        f"/envoi 1/{EXTRACT_FILE_NAME}": "a,b\r\n1,2\r\n",
        "/empty.csv.gz": "",
    }


def test_audit_reports_status_per_extract_and_is_overwritten_on_rerun(spark, tmp_path):
    def run_audit(lines, files):
        write_table(
            builders.make_text_df(spark, lines), f"{tmp_path}/tables", "mutation_lines"
        )
        write_table(frame(spark, files, SCHEMA), f"{tmp_path}/tables", "csv_files")
        return queries.audit_sales_extracts(
            spark, f"{tmp_path}/tables", f"{tmp_path}/store"
        )

    line = builders.line
    renamed_record = omit_keys(record(TYPE_LOCAL="Maison"), "type_local", "latitude")
    lines = [
        line(),
        line(),
        line(type_local=None),
        line(2023, valeur_fonciere="1"),
        line("old"),
        line(source_file="x"),
    ]
    texts = {
        "ok": to_csv_text([record()] * 2),
        "lost": to_csv_text([renamed_record]),
        "empty": "a,a\n",
        "broken": 'a\n"',
    }
    files = [(f"{name}/{EXTRACT_FILE_NAME}", ",", text) for name, text in texts.items()]
    files += [("x/dvf_paris_.csv.gz", ",", '"'), ("x/export.csv", ";", "a\n")]
    header = ",".join(record())
    null_fields = (None,) * 4
    expected = [
        ("mutation_lines", EXTRACT_FILE_NAME, 2022, "ok", header, "", 3, 2),
        ("mutation_lines", "dvf_paris_2023.csv.gz", 2023, "all_lost", header, "", 1, 0),
        ("mutation_lines", "dvf_paris_old.csv.gz", None, "no_year", *null_fields),
        ("csv_files", f"ok/{EXTRACT_FILE_NAME}", 2022, "ok", header, "", 2, 2),
        (
            "csv_files",
            f"lost/{EXTRACT_FILE_NAME}",
            2022,
            "all_lost",
            ",".join(renamed_record),
            "type_local,latitude",
            1,
            0,
        ),
        (
            "csv_files",
            f"empty/{EXTRACT_FILE_NAME}",
            2022,
            "empty",
            "a,a",
            ",".join(SALES_FIELDS),
            0,
            0,
        ),
        ("csv_files", f"broken/{EXTRACT_FILE_NAME}", 2022, "broken", *null_fields),
        ("csv_files", "x/dvf_paris_.csv.gz", None, "no_year", *null_fields),
    ]
    assert_same_rows(run_audit(lines, files), expected)
    assert run_audit(lines[-1:], files[-1:]).isEmpty()


@pytest.mark.parametrize("untyped", [False, True])
def test_audit_row_count_matches_cleaned_row_count(spark, tmp_path, delivered, untyped):
    untyped_files = [
        (EXTRACT_FILE_NAME, ",", to_csv_text([omit_keys(record(), "type_local")]))
    ]
    files = frame(spark, untyped_files if untyped else delivered, SCHEMA)
    audit_df = audit_sales_extracts(
        builders.make_text_df(spark, [builders.line("old")]), files
    )
    report = deliveries.clean_sales_deliveries(
        files, f"{tmp_path}/clean", f"{tmp_path}/refused"
    )
    assert audit_df.groupBy().sum("clean_rows").first()[0] == report.n_rows > 0
