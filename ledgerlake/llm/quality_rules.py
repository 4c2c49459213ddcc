"""Quality rules with cutoffs certified to bound the false rejection rate in every stratum.

Fixed base rules reject documents that are too short or too repetitive. The other rules share a
sequence of increasingly strict levels. Each stratum's level is calibrated on labelled holdout
documents: a level is certified if an exact binomial test shows that it rejects at most
``max_false_rejection`` of the stratum's good documents. The levels are nested, so fixed-sequence
testing needs no correction across levels, while a Bonferroni correction is applied across strata
(Angelopoulos et al., "Learn then Test", 2021). All logic is implemented as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import binomial
from ledgerlake.llm.documents import (
    with_pushdown_barrier,
    typed_literal,
    clean_quality_labels,
)
from ledgerlake.operators.lookup import fits_broadcast, lookup_join
from ledgerlake.sources.scratch import materialize, materialize_with_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
NUM_LEVELS = 20

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Repetition is measured on sliding windows of 2 ** 3 words, hashed by doubling the window size at each step.
_WINDOW_DOUBLINGS = 3
_WINDOW_WORDS = 2**_WINDOW_DOUBLINGS


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``signal``, a SQL expression over its counts, exceeds a cutoff.

    The cutoff is interpolated linearly from ``lenient`` to ``strict`` across the levels.
    """

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: int) -> float:
        return round(
            self.lenient + (self.strict - self.lenient) * level / (NUM_LEVELS - 1), 6
        )


RULES = (
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", 1.0, 0.05),
    QualityRule("capital_share", "try_divide(n_capitals, word_chars)", 0.8, 0.2),
    QualityRule("non_letter_share", "try_divide(n_non_letters, word_chars)", 0.8, 0.25),
    QualityRule("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    QualityRule(
        "repeated_word_share", "try_divide(n_repeat_words, n_words)", 0.5, 0.15
    ),
    QualityRule("stutter_share", "try_divide(n_stutters, n_words)", 0.7, 0.1),
    QualityRule("mean_word_length", "try_divide(word_chars, n_words)", 30.0, 12.0),
)


@dataclass(frozen=True)
class RiskPolicy:
    """The statistical guarantee that the cutoffs must satisfy.

    With probability ``confidence``, simultaneously in all ``strata``, the combined ``rules`` reject at
    most ``max_false_rejection`` of the good documents that pass the base rules. This assumes that the
    labelled documents are a random sample of each stratum.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    strata: Sequence[str] = ("lang",)
    rules: Sequence[QualityRule] = RULES

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )
        if any(rule.strict > rule.lenient for rule in self.rules):
            raise ValueError(
                "a rule's strict cutoff can't be above its lenient one; negate its signal instead"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return each document's counts and verdict, using cutoffs calibrated on ``labels``. Text is read once.

    Each row is evaluated independently on its full text, including duplicate rows and null ids. Null
    or empty text is rejected, and a signal equal to its cutoff passes. Null or conflicting labels
    and extra columns are ignored. Empty input returns no rows.
    """
    counts = materialize(count_signals(docs, policy))
    return apply_cutoffs(counts, calibrate(counts, labels, policy), policy)


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged. No text is shuffled.

    If the labels are small enough to broadcast, calibration computes counts only for labelled documents.
    Otherwise it computes them for all documents and matches them to the labels with a shuffle join.
    """
    labelled_ids = labels.select("doc_id")
    holdout = (
        docs.join(F.broadcast(labelled_ids), "doc_id", "left_semi")
        if fits_broadcast(labels)
        else docs
    )
    cutoffs = calibrate(materialize(count_signals(holdout, policy)), labels, policy)
    verdicts = apply_cutoffs(
        count_signals(docs, policy, key="struct(*) AS row"), cutoffs, policy
    )
    return verdicts.filter("kept").select("row.*")


def count_signals(
    docs: DataFrame, policy: RiskPolicy = RiskPolicy(), key: str = "doc_id"
) -> DataFrame:
    """Return each row's ``key`` (a SQL expression), ``stratum``, signal counts and ``base_failed`` flag.

    Words are split on ASCII whitespace. Null or empty text has no words and fails the base rules.
    Null is a valid stratum value.
    """
    stratum = F.to_json(F.struct(*policy.strata)).alias("stratum")
    texts = docs.select(
        F.struct(F.expr(key), stratum).alias("head"),
        F.expr("coalesce(text, '') AS text"),
    )
    tokenized = texts.selectExpr(
        "head",
        r"regexp_extract_all(text, r'\S+', 0) AS words",
        r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines",
        r"regexp_replace(text, r'[\p{Ll}\s]+', '') AS marks",
    )
    counts = _with_window_hashes(tokenized).selectExpr(
        "head.*",
        "BIGINT(size(words)) AS n_words",
        "BIGINT(length(concat_ws('', words))) AS word_chars",
        "BIGINT(length(regexp_replace(marks, '[^#*$%&|<>]+', ''))) AS n_symbols",
        "BIGINT(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"BIGINT({_repeated_word_count_sql('windows')}) AS n_repeat_words",
        "BIGINT(size(lines)) AS n_lines",
        "BIGINT(size(filter(words, (word, at) -> word = get(words, at - 1)))) AS n_stutters",
        r"BIGINT(length(regexp_replace(marks, r'\P{Lu}+', ''))) AS n_capitals",
        r"BIGINT(length(regexp_replace(marks, r'[\p{L}\p{M}]+', ''))) AS n_non_letters",
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_pushdown_barrier(counts).withColumn(
        "base_failed", F.expr(base_failed_sql)
    )


def calibrate(
    counts: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the ``level``, ``cutoffs``, holdout counts and ``false_rejection_bound`` per certified ``stratum``.

    Selects the certified level with the fewest holdout errors, breaking ties by the most lenient.
    Strata with too few good labels to certify any level are omitted.
    """
    level_stats, n_strata = materialize_with_metrics(
        _rejections_by_level(counts, labels, policy), ["count_if(level = 0)"]
    )
    alpha = (1 - policy.confidence) / max(n_strata, 1)
    n_rejected = F.col("good_rejected")
    n_good = F.col("n_good")
    max_rate = F.lit(policy.max_false_rejection)
    # Rejections and p-values are monotonic in the level, so filtering is equivalent to stopping at the first failure.
    p_value = F.when(
        n_rejected <= n_good * max_rate,
        binomial.binomial_cdf(n_rejected, n_good, max_rate),
    ).otherwise(1.0)
    best_sql = "min_by(struct(level, n_good, good_rejected, bad_rejected), (good_rejected - bad_rejected, level)) AS best"
    best_levels = (
        level_stats.filter(p_value <= alpha)
        .groupBy("stratum")
        .agg(F.expr(best_sql))
        .select("stratum", "best.*")
    )
    cutoffs = [
        {rule.name: rule.cutoff(level) for rule in policy.rules}
        for level in range(NUM_LEVELS)
    ]
    certified = best_levels.withColumn(
        "cutoffs", typed_literal(cutoffs, "array<map<string, double>>")[F.col("level")]
    )
    return materialize(
        certified.withColumn(
            "false_rejection_bound",
            binomial.upper_confidence_bound(n_rejected, n_good, alpha),
        )
    )


def apply_cutoffs(
    counts: DataFrame, cutoffs: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Add ``kept``, ``failed_rules`` and the stratum's bound. Without cutoffs, only the base rules apply."""
    joined = lookup_join(
        counts,
        cutoffs.select("stratum", "cutoffs", "false_rejection_bound"),
        ["stratum"],
    )
    failures = [
        F.when(F.expr(rule.signal) > F.col("cutoffs")[rule.name], rule.name)
        for rule in policy.rules
    ]
    evaluated = joined.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    ).drop("cutoffs")
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _rejections_by_level(
    counts: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Count the good and bad holdout documents rejected at each level, for every stratum with good documents."""
    passing = counts.filter("NOT base_failed").select(
        "doc_id", "stratum", _first_rejecting_level(policy.rules).alias("first")
    )
    holdout = passing.join(clean_quality_labels(labels), "doc_id").distinct()
    label_counts = holdout.groupBy("stratum", "first").agg(
        F.expr("count_if(quality = 1) AS good"), F.expr("count_if(quality = 0) AS bad")
    )
    by_level = label_counts.withColumn(
        "level", F.expr(f"explode(sequence(0, {NUM_LEVELS - 1}))")
    ).groupBy("stratum", "level")
    return by_level.agg(
        F.expr("sum(good) AS n_good"),
        F.expr("sum(IF(first <= level, good, 0)) AS good_rejected"),
        F.expr("sum(IF(first <= level, bad, 0)) AS bad_rejected"),
    ).filter("n_good > 0")


def _first_rejecting_level(rules: Sequence[QualityRule]) -> Column:
    """Return the most lenient level that rejects a document, or ``NUM_LEVELS`` if none does."""

    def find_first_level(rule: QualityRule) -> Column:
        cutoffs = typed_literal(
            [rule.cutoff(level) for level in range(NUM_LEVELS)], "array<double>"
        )
        return NUM_LEVELS - F.size(
            F.filter(cutoffs, lambda cutoff: F.expr(rule.signal) > cutoff)
        )

    return F.least(F.lit(NUM_LEVELS), *map(find_first_level, rules))


def _with_window_hashes(df: DataFrame) -> DataFrame:
    """Add ``windows``, the 64-bit hashes of all sliding windows of size ``_WINDOW_WORDS`` over ``words``."""
    df = df.withColumn("windows", F.col("words"))
    for step in range(_WINDOW_DOUBLINGS):
        left, right = (
            f"slice(windows, {start}, greatest(size(windows) - {2**step}, 0))"
            for start in (1, 1 + 2**step)
        )
        df = df.withColumn(
            "windows", F.expr(f"zip_with({left}, {right}, (a, b) -> xxhash64(a, b))")
        )
    return df


def _repeated_word_count_sql(windows: str) -> str:
    """Build SQL that counts the words covered by duplicate windows. Sorting makes equal hashes adjacent."""
    sorted_sql = f"sort_array(transform({windows}, (hash, start) -> named_struct('hash', hash, 'start', start)))"
    duplicates_sql = "filter(ordered, (each, i) -> each.hash IN (get(ordered, i - 1).hash, get(ordered, i + 1).hash))"
    starts_sql = f"transform(array({sorted_sql}), ordered -> sort_array({duplicates_sql}.start))[0]"
    covered_words_sql = (
        f"aggregate({starts_sql}, named_struct('words', 0, 'last', -{_WINDOW_WORDS}), (seen, start) -> "
        f"named_struct('words', seen.words + least(start - seen.last, {_WINDOW_WORDS}), 'last', start)).words"
    )
    return (
        f"IF(size(array_distinct({windows})) = size({windows}), 0, {covered_words_sql})"
    )
