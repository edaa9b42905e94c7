"""Audit of the sales extracts, comparing each file's contents before and after cleaning.

A renamed or missing column silently drops all rows of a file. The audit reports this as 'all_lost'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from mansard.cleaning.deliveries import (
    is_sales_extract_filename,
    validate_sales_extracts,
)
from mansard.cleaning.sales import (
    OUTCOME_KEPT,
    REQUIRED_SALES_FIELDS,
    SALES_FIELDS,
    clean_sales,
    with_cleaning_outcome,
)
from mansard.sources.csv_text import align_records
from mansard.workspace import checkpoint_with_metrics

_OUTCOME_SQL = """
    CASE WHEN annee IS NULL THEN 'no_year'
         WHEN header IS NULL THEN 'broken'
         WHEN raw_rows = 0 THEN 'empty'
         WHEN clean_rows = 0 THEN 'all_lost'
         ELSE 'ok' END
"""


def audit_sales_extracts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return one audit row per register file or delivered file that is named like a sales extract.

    Each row has the file's ``annee`` and ``outcome``. Unless the outcome is 'no_year' or 'broken', it also has the
    ``header``, the ``absent_columns`` of the clean sales schema, the ``raw_rows`` count, and the ``clean_rows`` count
    after applying its table's cleaning rules.
    """
    return _with_audit_outcome(
        "mutation_lines", _summarize_register_extracts(lines)
    ).union(_with_audit_outcome("csv_files", _summarize_delivered_extracts(files)))


def _summarize_register_extracts(lines: DataFrame) -> DataFrame:
    header = lit([name for name in lines.columns if name != "source_file"])
    count_exprs = count("*").alias("raw_rows"), count_if(
        col("outcome") == OUTCOME_KEPT
    ).alias("clean_rows")
    with_outcome = with_cleaning_outcome(
        lines.filter(is_sales_extract_filename(col("source_file")))
    )
    return (
        with_outcome.groupBy(col("source_file").alias("file_path"), "annee")
        .agg(*count_exprs)
        .withColumn("header", header)
    )


def _summarize_delivered_extracts(files: DataFrame) -> DataFrame:
    """Return the header and the raw and clean row counts of each delivered extract.

    As in the cleaning job, a field is validated if any valid file has it. Required fields are always included.
    """
    presence_exprs = {
        field: bool_or(array_contains("header", field)) for field in SALES_FIELDS
    }
    parsed, is_present = checkpoint_with_metrics(
        validate_sales_extracts(files), **presence_exprs
    )
    fields = [
        field
        for field in SALES_FIELDS
        if is_present[field] or field in REQUIRED_SALES_FIELDS
    ]
    clean_counts = (
        clean_sales(align_records(parsed, fields, carry=["annee"]), carry=["file_path"])
        .groupBy("file_path")
        .count()
    )
    raw_stats = parsed.selectExpr(
        "file_path", "annee", "header", "bigint(array_size(records)) AS raw_rows"
    )
    return raw_stats.join(clean_counts.hint("merge"), "file_path", "left").withColumn(
        "clean_rows", zeroifnull("count")
    )


def _with_audit_outcome(table_name: str, extracts: DataFrame) -> DataFrame:
    detail_columns = {
        "header": array_join("header", ","),
        "absent_columns": array_join(
            array_except(lit(list(SALES_FIELDS)), "header"), ","
        ),
        "raw_rows": col("raw_rows"),
        "clean_rows": col("clean_rows"),
    }
    has_year_and_header = isnotnull("annee") & isnotnull("header")
    return extracts.select(
        lit(table_name).alias("table_name"),
        "file_path",
        "annee",
        expr(_OUTCOME_SQL).alias("outcome"),
        *(
            when(has_year_and_header, column).alias(name)
            for name, column in detail_columns.items()
        ),
    )
