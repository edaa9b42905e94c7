"""Transaction-level views of the register.

The register has one line per dwelling, outbuilding or plot, and each line repeats the full transaction price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    when,
)

from mansard.cleaning.sales import (
    DWELLING_TYPES,
    OUTCOME_KEPT,
    SALES_NUMERIC_COLUMNS,
    get_cleaning_outcome,
)
from mansard.functions.dates import to_day
from mansard.functions.districts import district_of_postal_code
from mansard.functions.keys import DIGEST_COLUMNS, row_digest
from mansard.functions.numbers import comma_number, unit_price
from mansard.operators.columns import null_missing_words, parse_numbers
from mansard.operators.filters import drop_missing, filter_in
from mansard.operators.joins import join_lookup
from mansard.operators.running import with_previous
from mansard.operators.scoping import filter_yearly_files
from mansard.sources.tables import REGISTER_COLUMNS

DWELLING_KEY = ("id_parcelle", "lot1_numero")
DWELLING_SALE_COLUMNS = (
    "id_mutation",
    "sale_date",
    "annee",
    "district",
    *DWELLING_KEY,
    "type_local",
    "valeur_fonciere",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "prix_m2",
    "longitude",
    "latitude",
)


def consolidate_mutations(lines: DataFrame) -> DataFrame:
    """Return one row per transaction of any nature, with its price counted once over its total dwelling area.

    Lines are deduplicated first. The area is null unless every dwelling has one. All steps use partial
    aggregation, so a transaction of any size is reduced before it reaches a single task.
    """
    is_dwelling = col("type_local").isin(*DWELLING_TYPES)
    parsed = filter_lines_with_transaction_id(lines).select(
        "id_mutation",
        "id_parcelle",
        to_day(col("date_mutation")).alias("day"),
        comma_number(col("valeur_fonciere")).alias("price"),
        when(
            is_dwelling, coalesce(comma_number(col("surface_reelle_bati")), lit(0.0))
        ).alias("area"),
        *row_digest(REGISTER_COLUMNS),
    )
    deduplicated = parsed.distinct()
    transactions = deduplicated.groupBy("id_mutation").agg(
        F.min("day").alias("sale_date"),
        F.max("price").alias("valeur_fonciere"),
        count("*").alias("n_lines"),
        count_distinct("id_parcelle").alias("n_parcels"),
        count("area").alias("n_dwellings"),
        when(F.min("area") > 0, F.sum("area")).alias("dwelling_area"),
    )
    return transactions.withColumn(
        "prix_m2", unit_price(col("valeur_fonciere"), col("dwelling_area"))
    )


def single_dwelling_sales(lines: DataFrame) -> DataFrame:
    """Return the clean sales with a date and district whose transaction has exactly one distinct dwelling line.

    Only for these does the price per square metre describe a dwelling. Duplicate lines count once: a
    transaction qualifies when the minimum and maximum 64-bit fingerprints of its dwelling lines are equal. This
    takes a single shuffle with map-side aggregation, and two lines collide with a probability of 2^-64.
    Lines are validated and parsed before the shuffle, so a rejected line sends only its id and fingerprint.
    """
    fingerprint_sql = "xxhash64({})".format(
        ", ".join(f"coalesce({name}, '')" for name in REGISTER_COLUMNS)
    )
    dwellings = filter_lines_with_transaction_id(
        filter_in(lines, "type_local", DWELLING_TYPES)
    )
    parsed = parse_numbers(
        dwellings.withColumn("fingerprint", expr(fingerprint_sql)),
        SALES_NUMERIC_COLUMNS,
    ).withColumns(
        {
            "sale_date": to_day(col("date_mutation")),
            "district": district_of_postal_code(col("code_postal")),
        }
    )
    price = col("valeur_fonciere")
    area = col("surface_reelle_bati")
    is_valid = (
        (get_cleaning_outcome(price, area) == OUTCOME_KEPT)
        & isnotnull("sale_date")
        & isnotnull("district")
    )
    value_columns = [
        name for name in DWELLING_SALE_COLUMNS if name not in ("id_mutation", "prix_m2")
    ]
    transactions = (
        parsed.withColumn("usable", is_valid)
        .groupBy("id_mutation")
        .agg(
            expr("min(fingerprint) = max(fingerprint) AND every(usable) AS qualifies"),
            *(
                expr(f"first(if(usable, {name}, NULL)) AS {name}")
                for name in value_columns
            ),
        )
    )
    return (
        transactions.filter("qualifies")
        .withColumn("prix_m2", unit_price(price, area))
        .select(*DWELLING_SALE_COLUMNS)
    )


def repeat_sales(dwelling_sales: DataFrame) -> DataFrame:
    """Pair each resale of a dwelling, keyed by parcel and lot, with the immediately preceding sale."""
    sales = drop_missing(dwelling_sales, DWELLING_KEY).select(
        *DWELLING_KEY, "id_mutation", "district", "sale_date", "valeur_fonciere"
    )
    lag_columns = {
        "previous_id": "id_mutation",
        "previous_date": "sale_date",
        "previous_price": "valeur_fonciere",
    }
    pairs = with_previous(
        sales, DWELLING_KEY, ["sale_date", "id_mutation"], lag_columns
    )
    return pairs.filter("previous_id IS NOT NULL").selectExpr(
        "id_mutation",
        "previous_id",
        *DWELLING_KEY,
        "district",
        "previous_date",
        "sale_date",
        "bigint(datediff(sale_date, previous_date)) AS days_held",
        "valeur_fonciere / previous_price AS price_ratio",
    )


def sales_release_diff(old_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Return the transactions that a later release adds, removes or changes, limited to the files it contains.

    Lines are compared as multisets, so a different number of duplicates is also a change. Lines without a file name
    cannot be compared and are excluded.
    """

    def hash_lines(lines: DataFrame, **release_flags: int) -> DataFrame:
        with_source_file = null_missing_words(lines).filter("source_file IS NOT NULL")
        flag_columns = [lit(flag).alias(name) for name, flag in release_flags.items()]
        return with_source_file.select(
            "source_file", "id_mutation", *row_digest(REGISTER_COLUMNS), *flag_columns
        )

    new_digests = hash_lines(new_lines, old=0, new=1)
    old_digests = join_lookup(
        hash_lines(old_lines, old=1, new=0),
        new_digests.select("source_file").distinct(),
        ["source_file"],
    )
    line_counts = (
        old_digests.unionByName(new_digests)
        .groupBy("source_file", "id_mutation", *DIGEST_COLUMNS)
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    transactions = line_counts.groupBy("source_file", "id_mutation").agg(
        F.sum("old").alias("n_old"),
        F.sum("new").alias("n_new"),
        expr("sum(greatest(new - old, 0)) AS n_added"),
        expr("sum(greatest(old - new, 0)) AS n_removed"),
    )
    return transactions.filter("n_added > 0 OR n_removed > 0").selectExpr(
        "source_file",
        "id_mutation",
        "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change_kind",
        "n_old",
        "n_new",
        "n_added",
        "n_removed",
    )


def filter_lines_with_transaction_id(lines: DataFrame) -> DataFrame:
    """Return the lines of yearly files that have a transaction id, with missing values converted to null."""
    return filter_yearly_files(null_missing_words(lines)).filter(
        "id_mutation IS NOT NULL"
    )
