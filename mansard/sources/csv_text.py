"""Strict parsing of CSV files loaded as one row of text per file.

Spark's file reader matches columns by position and tolerates malformed quoting. Small files from many senders
need the opposite: each file has its own header and is accepted or rejected as a whole. Each file is parsed in
the task that reads it, using built-in functions and no shuffle.

Records end in LF or CRLF, and empty lines are skipped. A field that starts with a quote extends to its closing
quote and may contain separators, line breaks and doubled quotes. Backslashes are literal characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    col,
    concat,
    expr,
    is_valid_utf8,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_like,
    repeat,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from mansard.functions.text import nullify_missing_sql
from mansard.operators.columns import with_columns_evaluated_once, quoted
from mansard.sources.documents import read_whole_files

SEPARATORS = (",", ";")

# The comma is a placeholder for the separator. Possessive quantifiers avoid regex stack overflows on long inputs.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")(?:[^,\r\n]+|\r(?!\n))*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_VALID_CSV_TEXT = rf"\A\uFEFF?+(?:{_RECORD}\r?\n)*+{_RECORD}\z"
_BLANK_TEXT = r"\A\uFEFF?+(?:\r?\n)*+\z"
_NEXT_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_RECORD})(?:\r?\n|\z)"
_NEXT_FIELD = rf"\G({_FIELD}),"


def read_raw_files(
    spark: SparkSession, folder: str, pattern: str, sep: str
) -> DataFrame:
    """Read and decompress the matching files under a folder as ``file_path``, ``sep`` and ``file_text``."""
    return read_whole_files(spark, folder, pattern).select(
        "file_path", lit(sep).alias("sep"), "file_text"
    )


def is_valid_record(text: Column, sep: str) -> Column:
    """Check whether a string, given without its line ending, is a single correctly quoted record."""
    return regexp_like(text, _with_separator(rf"\A{_RECORD}\z", lit(sep)))


def ends_inside_quotes(line: Column, sep: str) -> Column:
    """Check whether a line that starts a record ends inside a quoted field."""
    return regexp_like(
        line, _with_separator(rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z', lit(sep))
    )


def has_unquoted_cr(line: Column, sep: str) -> Column:
    """Check whether a line that starts a record has a carriage return in an unquoted field."""
    unquoted_field = r'(?!")[^,\r]*+'
    return regexp_like(
        line,
        _with_separator(
            rf'\A(?:(?:"{_INSIDE_QUOTES}"|{unquoted_field}),)*+{unquoted_field}\r',
            lit(sep),
        ),
    )


def split_record(record: Column, sep: Column) -> Column:
    """Split a correctly quoted record into fields and unquote them."""
    raw_fields = regexp_extract_all(
        concat(record, sep), _with_separator(_NEXT_FIELD, sep), 1
    )
    simple_split = split(record, _with_separator(",", sep), -1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        simple_split
    )


def render_csv(header: Column, records: Column) -> Column:
    """Serialize a file as comma-delimited CSV with LF line endings. Short records are padded; all values round-trip."""

    def format_field(value: Column) -> Column:
        quoted_value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n\uFEFF]'), quoted_value).otherwise(value)

    def format_record(values: Column) -> Column:
        padding = repeat(lit(","), size(header) - size(values))
        is_single_empty_field = (size(header) == 1) & (values[0] == "")
        return when(is_single_empty_field, '""').otherwise(
            concat(array_join(transform(values, format_field), ","), padding)
        )

    return array_join(transform(array_prepend(records, header), format_record), "\n")


def valid_utf8_length(text: Column) -> Column:
    """Return the byte length of the longest valid UTF-8 prefix of a string."""
    replacement = "\N{REPLACEMENT CHARACTER}"
    # Mask existing replacement characters with the same number of bytes, so any that appear below mark invalid input.
    masked = replace(text, lit(replacement), lit("?" * len(replacement.encode())))
    return octet_length(substring_index(make_valid_utf8(masked), replacement, 1)).cast(
        "long"
    )


def has_extra_fields(record: Column, count: int, sep: str) -> Column:
    """Check whether a raw record has more than ``count`` fields, including empty ones."""
    return regexp_like(
        record, _with_separator(rf"\A[\r\n]*+(?:{_FIELD},){{{count}}}+", lit(sep))
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse ``file_text`` by ``sep`` into a ``header`` and an array of ``records``, reporting errors in ``problem``.

    ``problem`` is the first applicable of 'not_utf8', 'bad_sep', 'no_header', 'bad_quote' (a quoted field is
    unclosed or followed by more text) and 'long_record' (more fields than the header). The header and records of
    a malformed file are null.
    """
    text, sep = col("file_text"), col("sep")
    problem = (
        when(~is_valid_utf8(text), "not_utf8")
        .when(~sep.isin(*SEPARATORS), "bad_sep")
        .when(text.rlike(_BLANK_TEXT), "no_header")
        .when(~regexp_like(text, _with_separator(_VALID_CSV_TEXT, sep)), "bad_quote")
    )
    raw_records = regexp_extract_all(text, _with_separator(_NEXT_RECORD, sep), 1)
    rows = when(
        isnull("problem"),
        transform(raw_records, lambda record: split_record(record, sep)),
    )
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(files, problem=problem), rows=rows
    )
    has_long_record = (
        "array_max(transform(rows, fields -> size(fields))) > size(get(rows, 0))"
    )
    validated = parsed.withColumn(
        "problem", expr(f"if({has_long_record}, 'long_record', problem)")
    )
    return validated.selectExpr(
        *(quoted(name) for name in files.columns if name != "file_text"),
        "problem",
        "if(problem IS NULL, get(rows, 0), NULL) AS header",
        "if(problem IS NULL, slice(rows, 2, size(rows)), NULL) AS records",
    )


def align_records(
    parsed: DataFrame, column_names: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Explode valid files into one row per record, numbered from 1, selecting columns by exact header name.

    For duplicate header names, the first occurrence is used. Missing columns, missing fields in short records
    and null markers all become null. ``carry`` lists file-level columns to append.
    """
    positions = transform(
        lit(list(column_names)),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    records = parsed.withColumn("_at", positions).select(
        "file_path", *carry, "_at", posexplode("records").alias("_index", "_fields")
    )
    select_exprs = [
        f"{nullify_missing_sql(f'get(_fields, _at[{i}])')} AS {quoted(name)}"
        for i, name in enumerate(column_names)
    ]
    return records.selectExpr(
        "file_path", "bigint(_index + 1) AS record_no", *select_exprs, *carry
    )


def _with_separator(pattern: str, sep: Column) -> Column:
    return replace(lit(pattern), lit(","), concat(lit("\\"), sep))


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
