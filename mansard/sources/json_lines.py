"""Write flat rows as nested JSON Lines documents, the import format used by document stores.

Nesting with ``collect_list`` would hold several copies of a whole document in memory. Instead, the rows are sorted and
each is serialized to its own JSON fragment: the objects it opens, its own fields, and the arrays it closes. Fragments
are streamed to the file, so a task needs memory for only one row regardless of document size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    concat,
    concat_ws,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    struct,
    to_json,
    when,
)

from mansard.functions.geojson import STRICT_JSON_OPTIONS
from mansard.sources.replacing import replacing

_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
# The lower 33 bits of monotonically_increasing_id() hold the row index within a task.
_MAX_ROWS_PER_TASK = 2**33


def write_nested_json(
    df: DataFrame,
    path: str,
    root_fields: Sequence[str],
    arrays: Mapping[str, Sequence[str]],
) -> None:
    """Overwrite a folder with UTF-8 part files containing one document per distinct combination of ``root_fields``.

    ``arrays`` maps the name of each nested array, outermost first, to the fields of its objects. The innermost array has
    one object per row, including duplicates; the others have one per distinct combination. Arrays are sorted by their
    fields in order, with nulls last. Null fields are written, and strings are escaped only as far as JSON requires.
    Part files have no trailing newline.
    """
    if not arrays:
        raise ValueError("A nested document needs at least one list.")
    *outer_levels, leaf_fields = root_fields, *arrays.values()
    window = Window.partitionBy(*root_fields).orderBy(
        *(asc_nulls_last(c) for fields in arrays.values() for c in fields)
    )

    prefixes, suffixes, key_cols = [], [], []
    for fields, name in zip(outer_levels, arrays, strict=True):
        key_cols += fields
        group_key = struct(*key_cols)
        is_first, is_last = (
            ~offset_fn(group_key).over(window).eqNullSafe(group_key)
            for offset_fn in (lag, lead)
        )
        prefixes.append(
            when(is_first, concat(_to_unclosed_json(fields), lit(f',"{name}":[')))
        )
        suffixes.append(when(is_last, "}]"))
    fragments = df.select(
        (row_number().over(window) == 1).alias("starts"),
        concat_ws("", *prefixes, _to_unclosed_json(leaf_fields), *suffixes).alias(
            "piece"
        ),
    )
    indexed = fragments.withColumn(
        "row_of_task", monotonically_increasing_id() % _MAX_ROWS_PER_TASK
    )
    separator = expr(
        r"CASE WHEN NOT starts THEN ',' WHEN row_of_task > 0 THEN '\n' ELSE '' END"
    )
    # Every fragment ends with a closing brace, which the writer emits as its line separator.
    writer = indexed.select(concat(separator, "piece")).write.options(
        lineSep="}", maxRecordsPerFile=0
    )
    with replacing(df.sparkSession, path) as staging_path:
        writer.mode("append").text(staging_path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one row per document, failing on any line that is not strict JSON matching the schema."""
    return spark.read.options(**STRICT_JSON_OPTIONS, **_JSON_OPTIONS).json(
        path, schema=schema, mode="FAILFAST", lineSep="\n"
    )


def _to_unclosed_json(fields: Sequence[str]) -> Column:
    """Serialize the fields as a JSON object without its closing brace."""
    return regexp_replace(to_json(struct(*fields), _JSON_OPTIONS), r"\}\z", "")
