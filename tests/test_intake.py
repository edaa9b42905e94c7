"""Deliveries are landed from their bytes, against Python's decoder. The broken files are made up for the tests."""

import random
from urllib.parse import unquote

from mansard.plans.intake import land_deliveries, read_inbox, read_landed
from tests import brute_force
from tests.builders import BYTE_ORDER_MARK, get_file_mtimes, frame, write_file
from tests.compare import assert_same_rows

SCHEMA = "file_path string, sep string, content binary"
# Latin-1 byte, lone continuation byte, truncated sequence, overlong encoding, surrogate and out-of-range code point.
INVALID_UTF8_SEQUENCES = [
    b"\xe9",
    b"\x80",
    b"\xf0\x9f\x98",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
]


def test_random_bytes_are_landed_unchanged_or_quarantined_byte_for_byte(
    spark, tmp_path
):
    rng = random.Random(0)
    tokens = [
        *'aé😀\N{REPLACEMENT CHARACTER},;"\n\n\r',
        "NA",
        '""',
        '"x\r\ny\r"',
        "\r\n",
        BYTE_ORDER_MARK,
    ]
    choices = [token.encode() for token in tokens] * 5 + INVALID_UTF8_SEQUENCES
    files = [
        (f"in box/{n} %é", rng.choice(",;"), b"".join(rng.choices(choices, k=n % 12)))
        for n in range(300)
    ]
    report = land_deliveries(
        frame(spark, files, SCHEMA), f"{tmp_path}/landed", f"{tmp_path}/refused"
    ).collect()
    assert_same_rows(
        report,
        [
            (path, *brute_force.expected_landing_result(content, sep))
            for path, sep, content in files
        ],
    )
    assert {row.outcome for row in report} == {"landed", "broken", "not_utf8"}

    parts = (tmp_path / "landed").glob("*/part-*")
    stored = {
        unquote(part.parent.name.removeprefix("file_path=")): part.read_bytes().decode()
        for part in parts
    }
    quarantined = dict(
        spark.read.parquet(f"{tmp_path}/refused")
        .select("file_path", "content")
        .collect()
    )
    assert quarantined == {
        path: content for path, _, content in files if path not in stored
    }
    for path, sep, content in files:
        if path in stored:
            _, header, records = brute_force.parse_csv(content.decode(), sep)
            padded = [record + [""] * (len(header) - len(record)) for record in records]
            assert brute_force.parse_csv(stored[path], ",") == (None, header, padded)


def test_rerun_overwrites_accepted_files_and_keeps_previous_version_of_rejected_files(
    spark, tmp_path
):
    def run_landing():
        report = land_deliveries(
            read_inbox(spark, str(inbox)), str(landed_dir), f"{tmp_path}/refused"
        ).collect()
        return {row[0]: row[1:] for row in report}, spark.read.parquet(
            f"{tmp_path}/refused"
        ).collect()

    inbox = tmp_path / "inbox"
    landed_dir = tmp_path / "landed"
    latin1_bytes = "a,b\nDépendance".encode("latin-1")
    write_file(inbox / "monday" / "sales.csv.gz", "a,b\r\n1,é\n")
    write_file(inbox / "export.csv", "")
    outcomes, quarantined = run_landing()
    assert outcomes == {
        "monday/sales.csv.gz": ("landed", None, 1, 2),
        "export.csv": ("broken", None, None, None),
    }
    assert quarantined == [("export.csv", "no_header", None, b"")]

    mtimes_before = get_file_mtimes(landed_dir)
    write_file(inbox / "monday" / "sales.csv.gz", latin1_bytes)
    write_file(inbox / "export.csv", BYTE_ORDER_MARK + "c;d\n1,5;NA\r\n")
    for _ in range(2):
        outcomes, quarantined = run_landing()
        assert outcomes == {
            "monday/sales.csv.gz": ("not_utf8", 5, None, None),
            "export.csv": ("landed", None, 1, 3),
        }
        assert quarantined == [("monday/sales.csv.gz", "not_utf8", 5, latin1_bytes)]
    assert mtimes_before.items() < get_file_mtimes(landed_dir).items()
    expected = [(["a", "b"], [["1", "é"]]), (["c", "d"], [["1,5", "NA"]])]
    assert_same_rows(
        read_landed(spark, str(landed_dir)).select("header", "records"), expected
    )


def test_landing_returns_report_when_all_files_are_rejected(spark, tmp_path):
    report = land_deliveries(
        frame(spark, [("a", ",", b"\xff")], SCHEMA),
        f"{tmp_path}/landed",
        f"{tmp_path}/refused",
    )
    assert report.collect() == [("a", "not_utf8", 0, None, None)]
