"""Logistic regression training, persistence, scoring and evaluation for the risk and churn models."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import create_local_dataframe
from ledgerlake.sources.tables import Table

# Feature hashing maps every category to a weight. The number of buckets per column bounds the model size.
NUM_HASH_BUCKETS = 1 << 16

# Precision of the Gaussian prior on the weights (L2 penalty), which shrinks rare categories' weights towards zero.
PRIOR_PRECISION = 1.0

# Number of histogram bins for ROC AUC. Probabilities in the same bin count as ties.
_SCORE_BINS = 10_000

_SCORECARD_SCHEMA = "column string, category string, slot int, weight double"


class Term(NamedTuple):
    """A numeric column, a categorical hash bucket (``slot``) with a sample ``category``, or the intercept (no column)."""

    column: str | None
    category: str | None = None
    slot: int | None = None


@dataclass(frozen=True)
class Scorecard:
    """A fitted model with one log-odds weight per term, stored as a small, human-readable table."""

    weights: dict[Term, float]

    @classmethod
    def load(cls, table: Table) -> Scorecard:
        return cls({Term(*term): weight for *term, weight in table.read().collect()})

    def store(self, table: Table) -> None:
        rows = [(*term, weight) for term, weight in self.weights.items()]
        table.replace(
            create_local_dataframe(table.spark, rows, _SCORECARD_SCHEMA).coalesce(1)
        )

    def probability(self) -> Column:
        """Return P(label = 1) as a native Spark expression. Null and unseen categories have zero weight."""
        logit_terms = []
        entries_by_column = defaultdict(list)
        for term, weight in self.weights.items():
            if term.slot is None:
                logit_terms.append(
                    F.col(term.column) * weight if term.column else F.lit(weight)
                )
            else:
                entries_by_column[term.column].append(f"{term.slot}, {weight}D")
        for column, entries in entries_by_column.items():
            logit_terms.append(
                F.expr(
                    f"coalesce(try_element_at(map({', '.join(entries)}), {_hash_bucket_sql(column)}), 0)"
                )
            )
        return 1 / (1 + F.exp(-sum(logit_terms)))


@dataclass(frozen=True)
class ClassificationMetrics:
    """Binary classification metrics. They are None for empty input, and ROC AUC also requires both classes."""

    rows: int
    log_loss: float | None
    mean_squared_error: float | None
    area_under_roc: float | None


def fit(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> Scorecard:
    """Fit a model to a 0/1 label. With a single class it always predicts that class, and with no rows it predicts 0.

    All rows and all their categories are used for training, encoded as sparse vectors.
    """
    row_count, positives = df.selectExpr("count(*)", f"sum({label_col})").first()
    if not positives or positives == row_count:
        return Scorecard({Term(None): math.inf if positives else -math.inf})
    terms = list(map(Term, numeric_cols))
    input_cols = list(numeric_cols)
    if category_terms := _category_terms(df, categorical_cols):
        tokens = F.array_compact(
            F.array(
                *(
                    F.expr(f"'{column}=' || {_hash_bucket_sql(column)}")
                    for column in categorical_cols
                )
            )
        )
        vocabulary = [f"{term.column}={term.slot}" for term in category_terms]
        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "names", "flags")
        df = encoder.transform(df.withColumn("names", tokens))
        terms = terms + category_terms
        input_cols = [*input_cols, "flags"]
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        df
    )
    estimator = LogisticRegression(
        labelCol=label_col,
        regParam=PRIOR_PRECISION / row_count,
        standardization=False,
        tol=1e-5,
    )
    model = estimator.fit(assembled)
    weights = dict(zip(terms, model.coefficients.toArray().tolist(), strict=True))
    return Scorecard({Term(None): model.intercept, **weights})


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> ClassificationMetrics:
    """Compute log loss, mean squared error and ROC AUC in a single pass by aggregating scores into a histogram."""
    true_class_probability = f"greatest(IF({label_col} = 1, {probability_col}, 1 - {probability_col}), 1e-15)"
    bins = predictions.groupBy(
        F.expr(f"floor({probability_col} * {_SCORE_BINS}) AS bin")
    ).agg(
        F.expr(f"sum({label_col}) AS positives"),
        F.expr(f"sum(1 - {label_col}) AS negatives"),
        F.expr(f"-sum(ln({true_class_probability})) AS loss"),
        F.expr(f"sum(pow({probability_col} - {label_col}, 2)) AS squared_error"),
    )
    ranked = bins.withColumn(
        "outranked", F.expr("sum(negatives) OVER (ORDER BY bin) - negatives / 2")
    )
    row_count = "sum(positives + negatives)"
    metrics = ranked.selectExpr(
        f"coalesce({row_count}, 0)",
        f"sum(loss) / {row_count}",
        f"sum(squared_error) / {row_count}",
        "try_divide(sum(positives * outranked), DOUBLE(sum(positives)) * sum(negatives))",
    )
    return ClassificationMetrics(*metrics.first())


def _hash_bucket_sql(column: str) -> str:
    return (
        f"IF({column} IS NULL, NULL, INT(pmod(xxhash64({column}), {NUM_HASH_BUCKETS})))"
    )


def _category_terms(df: DataFrame, columns: Sequence[str]) -> list[Term]:
    """Return one term per non-empty hash bucket, most frequent first because Spark map lookups are linear scans."""
    if not columns:
        return []
    category_counts = (
        df.unpivot([], list(columns), "column", "category")
        .dropna()
        .groupBy("column", "category")
        .count()
    )
    by_bucket = category_counts.groupBy(
        "column", F.expr(f"{_hash_bucket_sql('category')} AS slot")
    )
    bucket_stats = by_bucket.agg(
        F.expr("-sum(count) AS rarity"), F.expr("min(category) AS category")
    )
    return [
        Term(*term)
        for _, *term in sorted(bucket_stats.select("rarity", *Term._fields).collect())
    ]
