"""An interpretable text quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics, and each path from a root becomes a conjunctive rule.
Lasso logistic regression selects a small subset of the rules, which is compiled into a single column expression.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, expr, lit, when

from mansard.llm.documents import wrap_with_result, apply_text_udf, unwrap_rows
from mansard.llm.kernels.text_statistics import STATISTIC_NAMES, text_statistics
from mansard.llm.training import SampleLimits, labelled_sample
from mansard.workspace import ScratchSpace, cached

DEFAULT_ACCEPT_THRESHOLD = 0.3


class Condition(NamedTuple):
    """A comparison of a text statistic against a threshold."""

    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble. The log-odds that a text is high quality are the intercept plus the matching rules' weights."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, statistics_col: str) -> Column:
        """Return the predicted probability as a column expression over the struct column ``statistics_col``."""
        terms = (
            when(_rule_predicate(rule, statistics_col), weight).otherwise(0.0)
            for rule, weight in self.rules
        )
        return 1 / (1 + exp(-reduce(operator.add, terms, lit(self.intercept))))

    def describe(self) -> list[str]:
        """Format the rules with their weights, largest absolute weight first."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{name} {op} {threshold:.4g}" for name, op, threshold in rule
            )
            for rule, weight in self.rules
        ]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    *,
    n_trees: int = 24,
    depth: int = 4,
    penalty: float = 5e-4,
) -> QualityModel:
    """Fit rules of up to ``depth`` conditions on a bounded sample.

    ``labels`` has ``doc_id`` and ``label``, where 1 means high quality. If the sample is empty or has only one class,
    return an intercept-only model that predicts the smoothed positive rate.
    """
    with ScratchSpace(docs.sparkSession, "quality") as scratch:
        sample = labelled_sample(
            docs,
            labels.withColumn("label", col("label").cast("double")),
            limits,
            scratch,
        )
        featurized = sample.select(
            "label", "weight", "draw", _text_statistics_column().alias("statistics")
        )
        featurized, metrics = scratch.measured(
            featurized, good=count_if(col("label") == 1)
        )
        n_positive = metrics["good"]
        n_negative = metrics["rows"] - metrics["good"]
        if not n_positive or not n_negative:
            return QualityModel(math.log((n_positive + 1) / (n_negative + 1)))

        # Sort the bounded sample deterministically so that the model does not depend on the input partitioning.
        with cached(featurized.coalesce(1).sortWithinPartitions("draw")) as examples:
            rules = _generate_candidate_rules(examples, n_trees, depth)
            return (
                _select_rules(examples, rules, penalty)
                if rules
                else QualityModel(math.log(n_positive / n_negative))
            )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_ACCEPT_THRESHOLD
) -> DataFrame:
    """Add a ``score`` for each row's full text, and ``predicted``, which is 1 if the score is at least ``threshold``.

    Null or empty texts are scored with all statistics set to 0. Rows are scored independently without a shuffle, so
    duplicates get the same score and empty input produces empty output. Other columns pass through.
    """
    scored = wrap_with_result(docs, _text_statistics_column()).withColumn(
        "score", model.probability("result")
    )
    return unwrap_rows(
        scored,
        {"score": col("score"), "predicted": (col("score") >= threshold).cast("int")},
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_ACCEPT_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` accepts, with only their original columns."""
    return unwrap_rows(
        wrap_with_result(docs, _text_statistics_column()).filter(
            model.probability("result") >= threshold
        )
    )


def _text_statistics_column() -> Column:
    return apply_text_udf(
        text_statistics, ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    )


def _rule_predicate(rule: Rule, statistics_col: str) -> Column:
    return expr(
        " AND ".join(
            f"{statistics_col}.{name} {op} {threshold!r}D"
            for name, op, threshold in rule
        )
    )


def _with_features(examples: DataFrame, feature_cols: Sequence[Column]) -> DataFrame:
    return examples.select(
        "label",
        "weight",
        array_to_vector(array(*feature_cols).cast("array<double>")).alias("features"),
    )


def _generate_candidate_rules(
    examples: DataFrame, n_trees: int, depth: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        weightCol="weight",
        seed=0,
    ).fit(
        _with_features(examples, [col("statistics")[name] for name in STATISTIC_NAMES])
    )
    return sorted(
        {
            rule
            for tree in forest.trees
            for rule in _extract_rules(tree._call_java("rootNode"), ())
        }
    )


def _extract_rules(node: JavaObject, parent_rule: Rule) -> Iterator[Rule]:
    """Yield a rule for each descendant of ``node``. PySpark does not expose tree nodes, so read them from the JVM."""
    if not node.numDescendants():
        return
    split = node.split()
    statistic = STATISTIC_NAMES[split.featureIndex()]
    threshold = split.threshold()
    for comparison, child in (("<=", node.leftChild()), (">", node.rightChild())):
        # A later condition on the same statistic and operator is stricter, so it replaces the earlier one.
        other_conditions = (
            condition
            for condition in parent_rule
            if condition[:2] != (statistic, comparison)
        )
        rule = tuple(
            sorted([*other_conditions, Condition(statistic, comparison, threshold)])
        )
        yield rule
        yield from _extract_rules(child, rule)


def _select_rules(
    examples: DataFrame, rules: Sequence[Rule], penalty: float
) -> QualityModel:
    """Select rules with lasso. Features are not standardized, so low-support rules need more evidence to be kept."""
    lasso = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-5,
        weightCol="weight",
    ).fit(
        _with_features(
            examples, [_rule_predicate(rule, "statistics") for rule in rules]
        )
    )
    weighted_rules = [
        pair
        for pair in zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
        if pair[1]
    ]
    return QualityModel(
        lasso.intercept, tuple(sorted(weighted_rules, key=lambda pair: -abs(pair[1])))
    )
