"""A document quality classifier built from a small ensemble of weighted rules over text statistics.

Rules and weights are fitted on a bounded sample. The statistics and the rules are native column
expressions, so scoring a corpus takes one scan inside the JVM, and each prediction can be explained
by the rules that fired.
"""

import json
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    exp,
    expr,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from lotwatch.llm.arrays.rule_fit import (
    Condition,
    Rule,
    fit_lasso_logistic,
    evaluate_rule,
    extract_tree_rules,
)
from lotwatch.llm.training import sample_labelled_documents
from lotwatch.sources.files import HadoopFolder

# Minimum score (inclusive) for a document to pass the quality filter.
MIN_QUALITY_SCORE = 0.7

# Count distinct words per chunk of this many words. Otherwise any long text would look repetitive.
_CHUNK_WORDS = 256

_RULES_FILE = "rules.json"

# SQL expression for each statistic, over the raw counts computed in ``with_statistics``.
STATISTICS = {
    "log_words": "ln(1 + words)",
    "word_length": "characters / greatest(words, 1)",
    "distinct_word_share": "distinct_words / greatest(words, 1)",
    "vocabulary_growth": "ln(1 + distinct_words) / ln(2 + words)",
    "words_per_line": "words / greatest(lines, 1)",
    "distinct_line_share": "distinct_lines / greatest(lines, 1)",
    "marked_share": "marked / greatest(characters, 1)",
    "capital_share": "(marked - uncased) / greatest(characters, 1)",
    "digit_share": "(uncased - signs) / greatest(characters, 1)",
    "punctuation_share": "(signs - symbols) / greatest(characters, 1)",
    "symbol_share": "symbols / greatest(characters, 1)",
}


def with_statistics(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the ``STATISTICS`` of the full ``text``. Null text yields all zeros."""
    text = coalesce("text", lit(""))
    tokenized_df = df.select(
        *passthrough_cols,
        length(text).alias("characters"),
        array_remove(split(text, r"\s"), "").alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        # Stripping lowercase letters and whitespace removes most of a prose text, so later regex passes are cheap.
        regexp_replace(text, r"[\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marked"),
    )
    chunk_starts = sequence(lit(1), size("words") + 1, lit(_CHUNK_WORDS))
    distinct_per_chunk = transform(
        chunk_starts,
        lambda start: size(array_distinct(F.slice("words", start, _CHUNK_WORDS))),
    )
    counts = struct(
        "characters",
        size("words").alias("words"),
        aggregate(distinct_per_chunk, lit(0), lambda acc, x: acc + x).alias(
            "distinct_words"
        ),
        size("lines").alias("lines"),
        size(array_distinct("lines")).alias("distinct_lines"),
        length("marked").alias("marked"),
        length(regexp_replace("marked", r"\p{L}+", "")).alias("uncased"),
        length(regexp_replace("marked", r"[\p{L}\p{N}]+", "")).alias("signs"),
        length(regexp_replace("marked", r"""[\p{L}\p{N}.,;:'"()?-]+""", "")).alias(
            "symbols"
        ),
    )
    # The generator blocks predicate pushdown, which would recompute the counts for every rule condition.
    counts_df = tokenized_df.select(*passthrough_cols, inline(array(counts)))
    return counts_df.select(
        *passthrough_cols, *(expr(sql).alias(name) for name, sql in STATISTICS.items())
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality as an expression over the ``with_statistics`` columns."""
        terms = (
            when(_compile_rule(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""
        names, lines = list(STATISTICS), []
        for rule, weight in sorted(
            self.weights.items(), key=lambda entry: -abs(entry[1])
        ):
            conditions = (
                f"{names[index]} {'>' if above else '<='} {threshold:.4g}"
                for index, above, threshold in rule
            )
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return lines

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the rules as readable JSON in the directory ``path``. An existing model is never overwritten."""
        names = list(STATISTICS)
        rules = [
            {
                "weight": weight,
                "if": [
                    [names[index], bool(above), float(threshold)]
                    for index, above, threshold in rule
                ],
            }
            for rule, weight in self.weights.items()
        ]
        HadoopFolder(spark, path).write_text(
            _RULES_FILE, json.dumps({"intercept": self.intercept, "rules": rules})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RuleEnsemble":
        """Load the model that ``save`` wrote to ``path``. It can score any corpus without labels."""
        payload = json.loads(HadoopFolder(spark, path).read_text(_RULES_FILE))
        names = list(STATISTICS)
        weights = {
            tuple(
                Condition(names.index(name), *comparison)
                for name, *comparison in rule["if"]
            ): rule["weight"]
            for rule in payload["rules"]
        }
        return cls(payload["intercept"], weights)


def _compile_rule(rule: Rule) -> Column:
    columns = list(map(col, STATISTICS))
    conditions = (
        columns[index] > threshold if above else columns[index] <= threshold
        for index, above, threshold in rule
    )
    return reduce(operator.and_, conditions)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    num_trees: int = 60,
    max_depth: int = 3,
    l1_penalty: float = 0.02,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules to labels from ``get_binary_labels`` (1 is good), on a sample of at most ``max_documents``.

    The fit uses only the sample's statistics, reweighted to the true class proportions. A higher
    ``l1_penalty`` keeps fewer rules, and longer rules are penalized more. With no negative examples
    every text scores near 1; with only negative examples, near 0.
    """
    sample = sample_labelled_documents(docs, labels, max_documents).repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    table = (
        with_statistics(sample, "draw", "label", "class_size").toArrow().sort_by("draw")
    )
    targets = table["label"].to_numpy()
    if targets.all() or not targets.any():
        return RuleEnsemble(10.0 if targets.all() else -10.0, {})

    statistics = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    rules = extract_tree_rules(statistics, targets, num_trees, max_depth, seed)
    sample_weights = table["class_size"].to_numpy() / np.bincount(targets)[targets]
    features = np.array([evaluate_rule(rule, statistics) for rule in rules], bool)
    penalties = l1_penalty * np.array(list(map(len, rules))) / np.sqrt(len(targets))
    intercept, coefficients = fit_lasso_logistic(
        features, targets, sample_weights / sample_weights.sum(), penalties
    )
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, coefficients.tolist()) if weight},
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs``. Scores depend only on the text; null is treated as empty."""
    return with_statistics(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id", model.score().alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``min_score``, preserving all columns, without a shuffle."""
    stats_df = with_statistics(docs.select(struct("*").alias("row"), "text"), "row")
    return stats_df.filter(model.score() >= min_score).select("row.*")
