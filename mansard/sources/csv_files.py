"""Read and write CSV datasets of any size. A dataset is a single file or a folder of part files sharing a header.

Spark's defaults would silently lose data here: it matches columns across files by position, splits records at
quoted line breaks, drops extra fields and trims values on write.

The same rules apply to every dataset regardless of size, in batch and streaming reads. A dataset with invalid UTF-8 or
an unclosed quote is rejected when it is opened. An extra field fails the job that reads it, but existing output is
preserved because outputs are replaced only after a write completes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import StructType

from mansard.functions.numbers import is_integer_string, to_number
from mansard.operators.columns import (
    with_columns_evaluated_once,
    null_missing_words,
    quoted,
    select_existing,
    union_by_name,
)
from mansard.operators.filters import require_rows
from mansard.sources import filesystem
from mansard.sources.csv_checks import (
    ANY_LINE_END,
    MalformedCsvError,
    CsvFile,
    inspect_datasets,
    require_valid_files,
)
from mansard.sources.csv_lines import assemble_records, read_lines
from mansard.sources.csv_text import has_extra_fields, is_valid_record, split_record
from mansard.sources.documents import decode_path, get_path_segment
from mansard.sources.replacing import replacing
from mansard.sources.tables import text_schema

RECORDS_PER_PART = 1_000_000

READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # The default is the NUL character, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "unescapedQuoteHandling": "RAISE_ERROR",
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_IRREGULAR_RECORD_COL = "_irregular_record"
_LONG_RECORD_ERROR = "%s is broken: long_record, the one starting '%.40s' has more fields than the header"
_BAD_QUOTE_ERROR = "%s is broken: bad_quote, text follows a closing quote in the record starting '%.40s'"


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    *,
    verbatim: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read a dataset with all columns as strings. Null markers such as 'NA' become null unless ``verbatim`` is set.

    Short records are padded. Each record may end in LF or CRLF. Invalid UTF-8, extra fields, unclosed quotes and
    text after a closing quote raise errors that name the file.

    A large uncompressed file is read in parallel: directly if every line is a complete record, or otherwise, above
    ``MAX_SINGLE_TASK_BYTES``, at the cost of two shuffles. With ``multiline=False``, a quoted line break is an error
    and whitespace-only lines are treated as empty.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No CSV file or folder at {path}")
    files = inspect_datasets(spark, [path], sep, multiline)
    df = read_csv_files(spark, files, sep).drop("_file")
    return df if verbatim else null_missing_words(df)


def scan_csv_semicolon(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read a semicolon-delimited export, with an optional byte-order mark, as string columns."""
    return read_csv(spark, path, ";", multiline=multiline)


def read_csv_gzip(
    spark: SparkSession, path: str, *, verbatim: bool = False
) -> DataFrame:
    """Read a gzipped, comma-delimited CSV as strings. Spark picks the codec by extension, so '.gz' is required."""
    if not path.rstrip("/").endswith(".gz"):
        raise ValueError(
            f"{path} would not be decompressed: its name does not end in .gz"
        )
    return read_csv(spark, path, verbatim=verbatim)


def scan_csv_inferred(
    spark: SparkSession, path: str, sep: str = ";", *, multiline: bool = True
) -> DataFrame:
    """Read a dataset and cast all-numeric columns to ``bigint`` or ``double``, at the cost of a second pass.

    Spark's schema inference would treat 'NA' as a string and '1d' as a number. Either approach strips leading zeros
    from codes, which is why the jobs ingest strings by default.
    """
    df = read_csv(spark, path, sep, multiline=multiline)
    columns = [col(quoted(name)) for name in df.columns]
    dtypes = df.select(*map(_infer_column_type, columns)).first()
    return df.select(
        *(column.cast(dtype) for column, dtype in zip(columns, dtypes, strict=True))
    )


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any header or value that does not match the schema."""
    return spark.read.csv(
        path, schema=schema, mode="FAILFAST", enforceSchema=False, **READ_OPTIONS
    )


def read_csv_files(
    spark: SparkSession,
    files: Sequence[CsvFile],
    sep: str = ",",
    *,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read inspected files verbatim, using each dataset's own header, and add each row's file URI as ``_file``.

    Columns are aligned by name and limited to ``columns`` if given. Files with the same header and line ending share
    one scan, so the query plan grows with the number of distinct headers rather than the number of files.
    """
    require_valid_files(files)
    headers, groups = {}, defaultdict(list)
    for file in files:
        if headers.setdefault(file.dataset, file.header) != file.header:
            raise MalformedCsvError(
                f"{file.path} is broken: its header does not conform to that of the other parts"
            )
        groups[file.header, file.line_end, file.multiline].append(file)

    groups_per_dataset = Counter(
        dataset
        for group in groups.values()
        for dataset in {file.dataset for file in group}
    )
    scans = []
    for (header, line_end, multiline), group in groups.items():
        # Spark lists a folder much faster than it looks up its part files individually.
        paths = sorted(
            {
                file.dataset if groups_per_dataset[file.dataset] == 1 else file.path
                for file in group
            }
        )
        if line_end is None:
            scan = _read_with_line_assembly(spark, paths, header, sep)
        else:
            scan = _read_with_native_reader(
                spark, paths, header, sep, line_end, multiline
            )
        scans.append(
            scan if columns is None else select_existing(scan, [*columns, "_file"])
        )
    return union_by_name(scans)


def read_csv_with_source_file(
    spark: SparkSession,
    files: Sequence[CsvFile],
    sep: str = ",",
    *,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read one folder's datasets like :func:`read_csv_files`, adding each row's dataset name as ``source_file``."""
    # A row's file is either the dataset itself or a part file under it, so extract the name by path depth.
    source_file = decode_path(
        get_path_segment(
            col("_file"), filesystem.normalize_path(spark, files[0].dataset).count("/")
        )
    )
    return (
        read_csv_files(spark, files, sep, columns=columns)
        .withColumn("source_file", source_file)
        .drop("_file")
    )


def read_csv_glob(
    spark: SparkSession, folder: str, pattern: str, sep: str = ","
) -> DataFrame:
    """Read the datasets in a folder whose names match a glob pattern. Return an empty DataFrame if none match."""
    paths = [entry.path for entry in filesystem.list_folder(spark, folder, pattern)]
    if not paths:
        return spark.createDataFrame([], text_schema(["source_file"]))
    return null_missing_words(
        read_csv_with_source_file(spark, inspect_datasets(spark, paths, sep), sep)
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a folder with UTF-8, comma-delimited part files, each with a header and unmodified values.

    Existing output stays in place until the write completes; see :mod:`mansard.sources.replacing`.
    Part file size is capped, so downstream jobs can read in parallel even if one task wrote all the files.
    ``single_file`` coalesces the output to one part file, for small tables that will be opened by hand.
    """
    writer = (
        df.coalesce(1).write
        if single_file
        else df.write.option("maxRecordsPerFile", RECORDS_PER_PART)
    )
    with replacing(df.sparkSession, path) as staging_path:
        writer.csv(staging_path, mode="append", **WRITE_OPTIONS)


def _read_with_native_reader(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    sep: str,
    line_end: str,
    multiline: bool,
) -> DataFrame:
    """Read files that share a line separator setting with Spark's built-in CSV reader."""
    escaped_paths = [filesystem.escape_glob(path) for path in paths]
    names = _deduplicate_column_names(header)
    reader = spark.read.options(**READ_OPTIONS).options(
        sep=sep,
        multiLine=multiline,
        enforceSchema=names != list(header),
        columnNameOfCorruptRecord=_IRREGULAR_RECORD_COL,
        columnPruning=False,
    )
    # When auto-detecting line endings, Spark would also alter or split on carriage returns inside quotes.
    if line_end != ANY_LINE_END:
        reader = reader.option("lineSep", line_end)
    records = reader.csv(
        escaped_paths, schema=text_schema([*names, _IRREGULAR_RECORD_COL])
    )
    records = records.withColumn("_file", col("_metadata.file_path"))
    # Spark flags both short and long records as corrupt, so check the raw text to allow only the short ones.
    is_long = has_extra_fields(col(_IRREGULAR_RECORD_COL), len(names), sep).eqNullSafe(
        True
    )
    return require_rows(
        records, ~is_long, format_string(_LONG_RECORD_ERROR, "_file", quoted(names[0]))
    ).drop(_IRREGULAR_RECORD_COL)


def _read_with_line_assembly(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str], sep: str
) -> DataFrame:
    """Read files of any size or line ending by assembling records from lines, at the cost of two shuffles."""
    records = assemble_records(read_lines(spark, paths, sep)).filter("record_no > 0")
    record = col("record")
    records = with_columns_evaluated_once(
        records,
        fields=when(is_valid_record(record, sep), split_record(record, lit(sep))),
    )
    records = require_rows(
        records, isnotnull("fields"), format_string(_BAD_QUOTE_ERROR, "file", record)
    )
    records = require_rows(
        records,
        size("fields") <= len(header),
        format_string(_LONG_RECORD_ERROR, "file", record),
    )
    select_exprs = [
        f"nullif(get(fields, {i}), '') AS {quoted(name)}"
        for i, name in enumerate(_deduplicate_column_names(header))
    ]
    return records.selectExpr(*select_exprs, "file AS _file")


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Suffix duplicate or empty column names with their position so that Spark accepts them."""
    names: list[str] = []
    for position, name in enumerate(header, start=1):
        needs_suffix = not name or name.lower() in (
            existing.lower() for existing in names
        )
        names.append(f"{name}_{position}" if needs_suffix else name)
    return names


def _infer_column_type(texts: Column) -> Column:
    non_null_count = count(texts)
    return (
        when(non_null_count == 0, "string")
        .when(count_if(is_integer_string(texts)) == non_null_count, "bigint")
        .when(count(to_number(texts)) == non_null_count, "double")
        .otherwise("string")
    )
