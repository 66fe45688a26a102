"""Text quality classifier based on a sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and each decision path becomes a conjunctive rule. A logistic regression
with a lasso penalty selects a few of those rules, which are compiled into a single Spark column expression.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import limit_arrow_batch_size
from holdfast.llm.lasso import fit_lasso_logistic
from holdfast.llm.scratch import materialize_lookup, stored_briefly
from holdfast.llm.text_statistics import STATISTICS, text_statistics
from holdfast.llm.tree_rules import Condition, iter_decision_paths, parse_trees

# Dropping a good document costs more than keeping a borderline one, so the threshold is below 0.5.
KEEP_THRESHOLD = 0.3

Rule = tuple[Condition, ...]


def _rule_indicator_sql(rule: Rule) -> str:
    """Build SQL that evaluates to 1 if the ``statistics`` column satisfies the rule, and 0 otherwise."""
    predicates = (
        f"statistics.{name} {'>' if above else '<='} {threshold!r}D"
        for name, above, threshold in rule
    )
    return f"double({' AND '.join(predicates)})"


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the probability of good quality as an expression over the ``statistics`` column."""
        terms = [
            f"{self.intercept!r}D",
            *(
                f"{weight!r}D * {_rule_indicator_sql(rule)}"
                for rule, weight in self.weights.items()
            ),
        ]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""
        rules = sorted(self.weights, key=lambda rule: -abs(self.weights[rule]))
        descriptions = (
            " and ".join(
                f"{name} {'>' if above else '<='} {threshold:.4g}"
                for name, above, threshold in rule
            )
            for rule in rules
        )
        return [
            f"{self.weights[rule]:+.2f} if {text}"
            for rule, text in zip(rules, descriptions, strict=True)
        ]


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_fit_rows: int, seed: int
) -> DataFrame:
    """Return a deterministically ordered hash sample of labelled documents, selected before any text is read."""
    valid_labels_df = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    matched_df = valid_labels_df.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label"]
    sample_df = materialize_lookup(
        matched_df.orderBy(*sort_keys).limit(max_fit_rows), "quality-labels"
    )
    features_df = (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .withColumn("statistics", text_statistics("text"))
    )
    return (
        features_df.drop("text").orderBy(*sort_keys, "statistics").limit(max_fit_rows)
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_fit_rows: int = 20_000,
    n_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 0.004,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a rule ensemble on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), where 1 is good and 0 is bad.

    Training uses a seeded hash sample of at most ``max_fit_rows`` labelled documents. Null ids, other label values and
    duplicate labels are ignored, and a document with both labels counts towards both classes. If either class is
    missing, the model has no rules and predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with stored_briefly(
        _sample_training_rows(docs, labels, max_fit_rows, seed), "quality-sample"
    ) as sample_df:
        train_table = sample_df.select("label", "statistics.*").toArrow()
        y = np.asarray(train_table["label"])
        if y.all() or not y.any():
            return RuleEnsemble(math.log((y.sum() + 1) / (len(y) - y.sum() + 1)), {})
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, maxBins=128, seed=seed
        )
        model = forest.fit(
            sample_df.select(
                "label",
                array_to_vector(F.expr("array(statistics.*)")).alias("features"),
            )
        )

    paths = {
        path
        for tree in parse_trees(model.toDebugString, STATISTICS)
        for path in iter_decision_paths(tree)
    }
    rules = sorted(paths, key=lambda rule: (len(rule), rule))
    rule_matrix = np.ones((len(y), len(rules)), bool)
    for rule_mask, rule in zip(rule_matrix.T, rules, strict=True):
        for name, above, threshold in rule:
            rule_mask &= (np.asarray(train_table[name]) > threshold) == above
    intercept, coefficients = fit_lasso_logistic(rule_matrix, y, penalty)
    weights = zip(rules, coefficients.tolist(), strict=True)
    return RuleEnsemble(intercept, {rule: weight for rule, weight in weights if weight})


def _score_rows(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    features_df = docs.select(
        F.struct("*").alias("row"), text_statistics("text").alias("statistics")
    )
    return features_df.select("row", model.probability().alias("score"))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``), using only ``text`` and without a shuffle.

    Existing columns with those names are replaced, and all others pass through.
    """
    scored_df = _score_rows(docs.drop("score", "predicted"), model)
    return scored_df.select(
        "row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, leaving the columns unchanged."""
    return _score_rows(docs, model).filter(F.col("score") >= threshold).select("row.*")
