"""An interpretable rule-based text quality classifier (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics. The decision path to each node becomes a candidate rule, such as
"symbol_share > 0.05 and distinct_word_share <= 0.4". Lasso logistic regression shrinks most rule weights to 0, and
the remaining rules are compiled into a single column expression, so scoring needs neither the trees nor MLlib.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, xxhash64

from shelfcast.execution import cached
from shelfcast.llm.batches import Columns, count_characters, with_arrow_columns
from shelfcast.llm.expressions import text_or_empty
from shelfcast.llm.line_rules import SENTENCE_END, SYMBOLS
from shelfcast.llm.words import split_lines, split_words

STATISTICS = (
    "word_count",
    "mean_word_length",
    "words_per_line",
    "short_word_share",
    "letterless_word_share",
    "upper_word_share",
    "distinct_word_share",
    "repeated_phrase_share",
    "symbol_share",
    "digit_share",
    "exclamation_share",
    "sentence_line_share",
    "duplicate_line_share",
)
SHORT_WORD_LENGTH = 3
PHRASE_WORDS = 4


def _compute_statistics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = words.each(pc.utf8_length(words.distinct))
    is_non_blank = lines.each(
        pc.not_equal(pc.ascii_trim_whitespace(lines.distinct), "")
    )
    has_sentence_end = lines.each(
        pc.match_substring_regex(lines.distinct, SENTENCE_END)
    )
    n_words, n_characters, n_lines = (
        np.maximum(total, 1)
        for total in (
            words.total(),
            words.total(word_lengths),
            lines.total(is_non_blank),
        )
    )
    return {
        "word_count": words.total().astype(float),
        "mean_word_length": words.total(word_lengths) / n_words,
        "words_per_line": words.total() / n_lines,
        "short_word_share": words.total(word_lengths <= SHORT_WORD_LENGTH) / n_words,
        "letterless_word_share": words.total(
            ~words.each(pc.match_substring_regex(words.distinct, r"\pL"))
        )
        / n_words,
        "upper_word_share": words.total(words.each(pc.utf8_is_upper(words.distinct)))
        / n_words,
        "distinct_word_share": words.total(~words.seen_before()) / n_words,
        "repeated_phrase_share": words.total(words.in_repeated_window(PHRASE_WORDS))
        / n_words,
        "symbol_share": count_characters(texts, SYMBOLS) / n_characters,
        "digit_share": count_characters(texts, string.digits) / n_characters,
        "exclamation_share": count_characters(texts, "!?") / n_characters,
        "sentence_line_share": lines.total(has_sentence_end) / n_lines,
        "duplicate_line_share": lines.total(lines.seen_before() & is_non_blank)
        / n_lines,
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text`` without a shuffle.

    All statistics are 0 if the text is null or has no words. All rows, including duplicates, are preserved along
    with their other columns. Existing columns with the same name as a statistic are overwritten.
    """
    return with_arrow_columns(
        docs,
        text_or_empty(),
        ", ".join(f"{name} double" for name in STATISTICS),
        lambda: _compute_statistics,
    )


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    limit: float


# A rule matches when all of its conditions are true.
Rule = tuple[Condition, ...]


def rule_sql(rule: Rule) -> str:
    return " AND ".join(
        f"{name} {'>' if is_above else '<='} {threshold!r}D"
        for name, is_above, threshold in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the ``intercept`` plus the ``weights`` of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality as an expression over the ``STATISTICS`` columns."""
        terms = [f"{self.intercept!r}D"]
        terms += [
            f"if({rule_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-expr(terms[0])))


@dataclass(frozen=True)
class RuleFitSettings:
    """RuleFit hyperparameters: forest size, lasso ``penalty`` and the maximum number of training rows."""

    n_trees: int = 20
    max_depth: int = 3
    min_leaf_rows: int = 3
    penalty: float = 0.002
    max_iterations: int = 60
    max_rows: int = 50_000
    seed: int = 0


def _extract_rules(node, bounds: dict[tuple[str, bool], float]) -> Iterator[Rule]:
    """Yield a rule for each descendant of an MLlib tree ``node``.

    A deeper split replaces an earlier bound with the same feature and direction.
    """
    if node.numDescendants():
        split = node.split()
        for child, is_above in ((node.leftChild(), False), (node.rightChild(), True)):
            child_bounds = bounds | {
                (STATISTICS[split.featureIndex()], is_above): split.threshold()
            }
            yield tuple(
                sorted(
                    Condition(*key, threshold)
                    for key, threshold in child_bounds.items()
                )
            )
            yield from _extract_rules(child, child_bounds)


def _generate_candidate_rules(
    sample_df: DataFrame, settings: RuleFitSettings
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=128,
        seed=settings.seed,
    ).fit(
        sample_df.select("label", array_to_vector(array(*STATISTICS)).alias("features"))
    )
    return sorted(
        {
            rule
            for tree in forest.trees
            for rule in _extract_rules(tree._java_obj.rootNode(), {})
        }
    )


def fit_rule_ensemble(
    labelled_df: DataFrame, settings: RuleFitSettings = RuleFitSettings()
) -> RuleEnsemble:
    """Fit a model that predicts ``label`` (1 = good, 0 = bad) from the ``STATISTICS`` of :func:`with_statistics`.

    Inputs larger than ``max_rows`` are sampled by lowest ``doc_id`` hash, so the model is deterministic across
    partitionings and machines. Rows with a null or invalid label are dropped; duplicate and conflicting rows all
    count. If there is only one class, or no rule separates the classes, the model has no rules and predicts the
    smoothed positive rate for every text (0.5 for empty input).
    """
    valid_df = labelled_df.select(
        "doc_id", col("label").cast("double"), *STATISTICS
    ).filter("label IN (0, 1)")
    limited_df = valid_df.orderBy(
        xxhash64(lit(settings.seed), "doc_id"), *valid_df.columns
    ).limit(settings.max_rows)
    with cached(limited_df) as sample_df:
        n_positive, n_negative = sample_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        rules = (
            _generate_candidate_rules(sample_df, settings)
            if n_positive and n_negative
            else []
        )
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})

        # Aggregate rows with the same rule matches and label into one weighted row to speed up each lasso iteration.
        rule_matches = expr(f"array({', '.join(map(rule_sql, rules))})").alias("holds")
        pattern_counts = (
            sample_df.select(rule_matches, "label").groupBy("holds", "label").count()
        )
        weighted_df = pattern_counts.repartition(1).sortWithinPartitions(
            "holds", "label"
        )
        lasso = LogisticRegression(
            elasticNetParam=1.0,
            regParam=settings.penalty,
            maxIter=settings.max_iterations,
            standardization=False,
            weightCol="count",
        ).fit(
            weighted_df.withColumn(
                "features", array_to_vector(col("holds").cast("array<double>"))
            )
        )
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )
