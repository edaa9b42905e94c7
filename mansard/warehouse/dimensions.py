"""Dimension tables with stable surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnotnull,
    lit,
    struct,
    to_json,
)

from mansard.functions.keys import null_safe_key
from mansard.operators.filters import require_rows
from mansard.operators.joins import join_wide
from mansard.operators.running import with_group_row_number


class IntegrityError(ValueError):
    """Raised when a surrogate key does not match exactly one dimension member, or members share a natural key."""


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one member per distinct value of the natural key ``columns``.

    Comparisons are exact and null-safe, so every fact matches a member. Each member also has a surrogate ``key``,
    starting at 1, and the number of the ``load`` that inserted it.
    """

    name: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def load(self) -> str:
        """The name of the column that records which load inserted a member."""
        return f"{self.name}_load"

    def new_members(
        self, facts: DataFrame, members: DataFrame | None, load_no: int
    ) -> DataFrame:
        """Return the members in ``facts`` missing from ``members``, with surrogate keys following the current maximum.

        Map-side deduplication handles skew (a third of the facts may share a member), and key assignment is distributed.
        """
        candidates = facts.select(*self.columns).distinct()
        max_key = 0
        if members is not None:
            existing_keys = members.select(self._values()).hint("merge")
            candidates = candidates.select("*", self._values()).join(
                existing_keys, "_values", "left_anti"
            )
            max_key = members.agg(F.max(self.key)).first()[0] or 0
        key_col = col("_number") + max_key + 1
        load_col = lit(load_no).cast("long")
        return with_group_row_number(candidates, ()).select(
            key_col.alias(self.key), *self.columns, load_col.alias(self.load)
        )

    def with_key(self, facts: DataFrame, members: DataFrame) -> DataFrame:
        """Replace the natural key columns in ``facts`` with the surrogate key."""
        key_lookup = members.select(self._values(), self.key)
        return join_wide(
            facts.select("*", self._values()), key_lookup, ["_values"]
        ).drop("_values", *self.columns)

    def with_values(self, facts: DataFrame, members: DataFrame) -> DataFrame:
        """Join all dimension columns onto ``facts``. An unmatched fact fails the job instead of being dropped."""
        error_message = format_string(
            f"The {self.key} %d of a fact matches no member", self.key
        )
        return require_rows(
            join_wide(facts, members, [self.key]), isnotnull(self.load), error_message
        )

    def require_integrity(self, facts: DataFrame, members: DataFrame) -> None:
        """Raise :class:`IntegrityError` unless surrogate and natural keys are unique and every fact has a member."""
        all_keys = facts.select(self.key, lit(0).alias("n")).union(
            members.select(self.key, lit(1))
        )
        surrogate_key_counts = all_keys.groupBy(struct(self.key).alias("fault")).agg(
            F.sum("n").alias("n")
        )
        natural_key_counts = members.groupBy(struct(*self.columns).alias("fault")).agg(
            count("*").alias("n")
        )
        violations = [
            counts.filter("n != 1").select(to_json("fault"), "n")
            for counts in (surrogate_key_counts, natural_key_counts)
        ]
        if violation := violations[0].union(violations[1]).first():
            raise IntegrityError(
                f"{violation[0]} matches {violation.n} members of the dimension {self.name} instead of one"
            )

    def _values(self) -> Column:
        return null_safe_key(self.columns).alias("_values")
