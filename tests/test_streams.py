"""Streaming jobs must not lose or duplicate rows when restarted between deliveries or when a batch is replayed."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mansard.cleaning.sales import clean_sales
from mansard.operators.scoping import filter_yearly_files
from mansard.plans.cleaning import clean_sales_extracts
from mansard.sources.keyed import KeyedTable
from mansard.sources.tables import REGISTER_COLUMNS
from mansard.streaming import arrivals, jobs
from mansard.streaming.arrivals import run_inbox_stream
from tests.builders import (
    to_csv_text,
    frame,
    line,
    record,
    make_text_df,
    omit_keys,
    write_extract,
    write_file,
)
from tests.compare import assert_same_rows

INITIAL_LINES = [
    line(),
    line(),
    line(id_mutation="m2", id_parcelle="p2", valeur_fonciere="200000"),
    line(type_local=None),
]
LATE_LINES = [
    line(surface_terrain="NA"),
    line(2023, id_mutation="m9", date_mutation="2022-03-01", valeur_fonciere="1100000"),
    line(
        id_mutation=None,
        id_parcelle="p2",
        valeur_fonciere="250000",
        adresse_nom_voie='A,\r\n"B"',
    ),
    line(id_mutation="undated", date_mutation="2022-02-30", valeur_fonciere="1000000"),
    line(year="old"),
]


@pytest.fixture(params=["parquet", "csv"])
def deliver(spark, tmp_path, request):
    """Run a job after each delivery, then replay the last batch to simulate a crash before its checkpoint commit."""
    schema = pa.schema([(name, pa.string()) for name in REGISTER_COLUMNS])
    inbox = tmp_path / "inbox"
    table_path = tmp_path / "table"
    checkpoint_dir = tmp_path / "progress"
    inbox.mkdir()

    def write_batch(batch_id, lines):
        if request.param == "parquet":
            pq.write_table(
                pa.Table.from_pylist(lines, schema), inbox / f"{batch_id}.parquet"
            )
            return
        for name in {row["source_file"] for row in lines}:
            records = [
                omit_keys(row, "source_file")
                for row in lines
                if row["source_file"] == name
            ]
            write_file(
                inbox / name / f"part-{batch_id}.csv.gz",
                to_csv_text(records, newline="\r\n"),
            )

    def run_with_replay(job, **options):
        def process_available_files():
            conf_before = spark.conf.getAll
            bound_job = partial(job, table=str(table_path), **options)
            run_inbox_stream(
                spark,
                str(inbox),
                bound_job,
                str(checkpoint_dir),
                file_format=request.param,
            )
            assert spark.conf.getAll == conf_before

        for batch_id, lines in enumerate([INITIAL_LINES, LATE_LINES]):
            write_batch(batch_id, lines)
            process_available_files()
        for commit_file in [
            *checkpoint_dir.rglob("commits/1"),
            *checkpoint_dir.rglob("commits/.1.crc"),
        ]:
            commit_file.unlink()
        process_available_files()
        assert (checkpoint_dir / "commits" / "1").exists()
        return str(table_path)

    return run_with_replay


def test_streamed_sales_match_batch_cleaning(spark, deliver):
    table_path = deliver(jobs.stream_clean_sales)
    assert_same_rows(
        spark.read.parquet(table_path),
        clean_sales(
            filter_yearly_files(make_text_df(spark, INITIAL_LINES + LATE_LINES))
        ),
    )


def test_late_lines_update_monthly_aggregates(spark, deliver):
    table = KeyedTable(spark, deliver(jobs.stream_monthly_prices), jobs.MONTH_KEY)
    assert_same_rows(
        table.read(),
        [("75111", date(2022, 3, 1), 6, 300.0, 61_000 / 6, 4000.0, 22_000.0)],
    )


def test_late_line_is_counted_without_overwriting_newer_record(spark, deliver):
    table = KeyedTable(spark, deliver(jobs.stream_parcel_latest), jobs.PARCEL_KEY)
    earlier_date = date(2022, 3, 1)
    latest_date = date(2022, 3, 4)
    assert_same_rows(
        table.read(),
        [
            ("p1", 4, earlier_date, latest_date, "m1", 10_000.0),
            ("p2", 2, latest_date, latest_date, "m2", 4000.0),
        ],
    )


def test_archive_deduplicates_lines(spark, deliver, any_size):
    archive_df = jobs.read_archive(spark, deliver(jobs.stream_distinct_lines))
    assert_same_rows(
        archive_df, [tuple(row.values()) for row in INITIAL_LINES[1:] + LATE_LINES[1:]]
    )


def test_alerts_fire_strictly_below_half_or_above_double_baseline(
    spark, tmp_path, deliver
):
    baseline_path = str(tmp_path / "baseline")
    jobs.write_price_baseline(
        clean_sales(filter_yearly_files(make_text_df(spark, [line()]))), baseline_path
    )
    alerts_df = spark.read.parquet(
        deliver(jobs.stream_price_alerts, baseline=baseline_path)
    )
    assert_same_rows(
        alerts_df.select("id_mutation", "price_ratio", "alert"),
        [("m2", 0.4, "low"), ("m9", 2.2, "high")],
    )


def stream_csv_sales(spark, folder, **options):
    job = partial(jobs.stream_clean_sales, table=f"{folder}/table")
    run_inbox_stream(
        spark,
        f"{folder}/inbox",
        job,
        f"{folder}/progress",
        file_format="csv",
        **options,
    )


def test_stream_reads_gzip_csv_extracts(spark, tmp_path):
    for folder, year in (("monday", 2021), ("tuesday", 2022), ("tuesday", "old")):
        write_extract(
            tmp_path / "inbox" / folder, year, [record(adresse_nom_voie='A,\n"B"')]
        )
    stream_csv_sales(spark, tmp_path, files_per_batch=2)
    sales_df = spark.read.parquet(f"{tmp_path}/table").select(
        "annee", "adresse_nom_voie"
    )
    assert_same_rows(sales_df, [(2021, 'A,\n"B"'), (2022, 'A,\n"B"')])


def test_stream_matches_batch_job_on_same_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    multiline_record = record(adresse_nom_voie='5" A,\r\nB', surface_terrain="NA")
    write_extract(inbox, 2021, [dict(reversed(multiline_record.items()))])
    write_extract(inbox, "old", [multiline_record])
    for part in range(2):
        write_file(
            inbox / "dvf_paris_2022.csv.gz" / f"part-{part}.csv.gz",
            to_csv_text([multiline_record] * 5, newline="\r\n"),
        )
    write_file(
        inbox / "dvf_paris_2023.csv.gz",
        to_csv_text([multiline_record] * 2).replace("48.86\n", "48.86\r\n", 1),
    )
    stream_csv_sales(spark, tmp_path)
    batch_result = clean_sales_extracts(spark, str(inbox), f"{tmp_path}/clean")
    assert batch_result.n_rows == 13
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table"), batch_result.table)


def test_stream_handles_special_characters_in_folder_name(spark, tmp_path):
    write_extract(
        tmp_path / "inbox" / "week [1] 50%",
        2022,
        [record(id_mutation=f"m{n}") for n in range(1000)],
    )
    stream_csv_sales(spark, tmp_path)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table").select("id_mutation"),
        [(f"m{n}",) for n in range(1000)],
    )


def test_read_extracts_handles_mixed_and_uniform_line_endings_together(spark, tmp_path):
    file_contents = {
        "mixed.csv": "id_mutation\r\nm1\nm2\r\n",
        "plain.csv": "id_mutation\nm3\n",
    }
    lines_df = arrivals.read_extracts(
        spark,
        [write_file(tmp_path / name, text) for name, text in file_contents.items()],
    )
    expected = [("m1", "mixed.csv"), ("m2", "mixed.csv"), ("m3", "plain.csv")]
    assert_same_rows(lines_df.select("id_mutation", "source_file"), expected)


def test_malformed_extract_fails_stream(spark, tmp_path):
    # Synthetic extract with an unclosed quote in the last field.
    write_file(
        tmp_path / "inbox" / "dvf_paris_2022.csv.gz",
        to_csv_text([record()]) + "," * 16 + '"48.8\nm2\n',
    )
    with pytest.raises(Exception, match="is broken: bad_quote"):
        stream_csv_sales(spark, tmp_path)


def test_running_queries_pick_up_new_files_and_all_stop_on_failure(spark, tmp_path):
    write_extract(tmp_path / "inbox", 2022, [record()])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_csv_sales, spark, tmp_path, interval="200 milliseconds"
        )
        while (
            not future.done()
            and not (tmp_path / "progress" / "job" / "commits" / "0").exists()
        ):
            time.sleep(0.1)
        # Synthetic Latin-1 file.
        write_file(tmp_path / "upload", b"type_local\nD\xe9pendance\n")
        (tmp_path / "upload").rename(tmp_path / "inbox" / "late.csv")
        with pytest.raises(Exception, match="late.csv is broken: not_utf8"):
            future.result()
    assert (
        not spark.streams.active
        and spark.read.parquet(f"{tmp_path}/table").count() == 1
    )


def test_keyed_table_reads_latest_committed_version_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    expected = {}
    with pytest.raises(FileNotFoundError):
        table.read()
    for version, changes in enumerate(
        [{"a": 1, "b": 1}, {"b": None, "c": 2}, {}, {"a": 4}, {"c": 5}]
    ):
        table.upsert(frame(spark, changes.items(), "key string, value long"))
        expected |= changes
        # Simulate the partial file left by an interrupted write.
        write_file(tmp_path / f"version={version + 1}" / "part-0.parquet", "half a fi")
        assert_same_rows(table.read(), expected.items())
    with pytest.raises(ValueError, match="does not continue"):
        table.upsert(table.read(), version=2)
