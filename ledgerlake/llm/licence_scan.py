"""Detect the licence families declared in documents, at paragraph level.

A multinomial logistic regression on binary unigram and bigram features assigns each paragraph a
family or the class ``unknown``. Positive examples are augmented licence templates, both standalone
and combined with corpus paragraphs; negative examples are paragraphs without a notice. A holdout
set calibrates the probabilities and the odds of ``unknown`` to the corpus's base rate of notices. A
prediction is confirmed only if the paragraph also contains most of one of that family's templates.

The model's size is fixed by the templates, so it is embedded in the query plan as a literal. The
scan is a single pass of Spark expressions over all paragraphs, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.documents import (
    with_pushdown_barrier,
    typed_literal,
    sample_by_hash,
)
from ledgerlake.llm.licence_templates import NOTICE_PREFIXES, HARD_NEGATIVES, TEMPLATES
from ledgerlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_folder,
)

UNKNOWN = "unknown"
MAX_TRAINING_PARAGRAPHS = 2000
EMPTY_BACKGROUND_EXAMPLES = 2000
MIN_TEMPLATE_OVERLAP = 0.6

# A paragraph ends at a blank line, or at a line break after a full sentence. Wrapped lines stay together.
PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_WORD_DROPOUT_PERCENT = 8
_TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
_UNKNOWN_SHIFTS = tuple(step / 2 for step in range(-4, 17))


@dataclass(frozen=True)
class LicenceModel:
    """A fitted classifier. Class 0 is ``unknown``; ``templates`` holds each class's templates as bigrams."""

    classes: Sequence[str]
    grams: Sequence[str]
    templates: Sequence[Sequence[Sequence[str]]]
    weights: Sequence[Sequence[float]] = ()
    intercepts: Sequence[float] = ()
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def grams_in(self, words: Column) -> Column:
        """Extract the in-vocabulary unigrams and bigrams from an array of words."""
        unigrams, bigrams = (
            [gram for gram in self.grams if (" " in gram) == is_bigram]
            for is_bigram in (False, True)
        )
        known_words = F.transform(words, lambda word: F.when(word.isin(unigrams), word))
        return _evaluate_once(
            known_words,
            lambda tokens: F.array_union(
                F.array_compact(tokens),
                F.filter(_bigrams(tokens), lambda gram: gram.isin(bigrams)),
            ),
        )

    def logits(self, grams: Column) -> Column:
        """Compute the uncalibrated logit of each class."""
        weights = typed_literal(
            dict(zip(self.grams, self.weights, strict=True)),
            "map<string, array<double>>",
        )
        intercepts = typed_literal(self.intercepts, "array<double>")
        return F.aggregate(
            grams,
            intercepts,
            lambda acc, gram: F.zip_with(acc, weights[gram], lambda a, b: a + b),
        )

    def overlap(self, grams: Column, class_index: Column | None = None) -> Column:
        """Return the largest fraction of a template's bigrams found in ``grams``, for one class or across all."""
        templates = typed_literal(self.templates, "array<array<array<string>>>")
        candidates = (
            F.flatten(templates) if class_index is None else templates[class_index]
        )
        return F.array_max(
            F.transform(
                candidates,
                lambda bigrams: F.size(F.array_intersect(grams, bigrams))
                / F.size(bigrams),
            )
        )


def train(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_paragraphs: int = MAX_TRAINING_PARAGRAPHS,
) -> LicenceModel:
    """Fit and calibrate the classifier, with at most ``max_paragraphs`` corpus paragraphs as background.

    Each template must have at least two words. If the corpus is empty, the model trains on ``templates`` alone.
    """
    model = _init_model(docs.sparkSession, templates)
    with temporary_folder(docs.sparkSession) as temp_dir:
        background, n_notices, n_non_notices = materialize_with_metrics(
            _sample_background(docs, model, max_paragraphs),
            ["count_if(is_notice)", "count_if(NOT is_notice)"],
            temp_dir,
        )
        examples = materialize(
            _build_training_examples(
                background.filter("NOT is_notice"), model, templates
            ),
            temp_dir,
        )
        model = _fit(model, examples.filter("NOT held_out"))
        return _calibrate(
            model,
            examples.filter("held_out"),
            unknown_odds=(n_non_notices + 1) / (n_notices + 1),
        )


def scan(
    docs: DataFrame, model: LicenceModel, min_overlap: float = MIN_TEMPLATE_OVERLAP
) -> DataFrame:
    """Classify paragraphs and return ``doc_id``, ``n_paragraphs`` and ``findings`` for each input row.

    Each paragraph not classified as ``unknown`` yields a finding with the zero-based ``paragraph``
    index, the ``family``, its ``probability``, the template ``overlap`` and a ``confirmed`` flag, set
    when the overlap reaches ``min_overlap``. Ties resolve to the first class. Null or empty text
    counts as one paragraph with no finding. Duplicate rows and null ids each produce a result, extra
    columns are ignored, and empty input returns no rows.
    """

    def build_finding(index: Column, grams: Column, probabilities: Column) -> Column:
        best_class = (
            F.array_position(probabilities, F.array_max(probabilities)).cast("int") - 1
        )
        finding = F.struct(
            index.alias("paragraph"),
            typed_literal(model.classes, "array<string>")[best_class].alias("family"),
            F.array_max(probabilities).alias("probability"),
            model.overlap(grams, best_class).alias("overlap"),
        )
        return F.when(best_class > 0, finding)

    def classify(index: Column, grams: Column) -> Column:
        calibrated = _calibrated_softmax(
            model.logits(grams), F.lit(model.temperature), F.lit(model.unknown_shift)
        )
        return _evaluate_once(
            calibrated, lambda probabilities: build_finding(index, grams, probabilities)
        )

    split_docs = docs.select("doc_id", _split_paragraphs().alias("paragraphs"))
    grams = F.transform(
        "paragraphs", lambda paragraph: model.grams_in(_tokenize(paragraph))
    )
    candidates = F.array_compact(
        F.transform(
            grams, lambda paragraph_grams, index: classify(index, paragraph_grams)
        )
    )
    findings = F.transform(
        candidates,
        lambda finding: finding.withField(
            "confirmed", finding["overlap"] >= min_overlap
        ),
    )
    n_paragraphs = F.size("paragraphs").cast("long")
    return with_pushdown_barrier(
        split_docs.select(
            "doc_id", n_paragraphs.alias("n_paragraphs"), findings.alias("findings")
        )
    )


def _init_model(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> LicenceModel:
    """Build the classes and vocabulary. Templates are tokenized in Spark to match the corpus tokenization."""
    text_groups = typed_literal(
        [[*NOTICE_PREFIXES, *HARD_NEGATIVES], *templates.values()],
        "array<array<string>>",
    )
    bigrams = F.transform(
        text_groups,
        lambda texts: F.transform(
            texts, lambda text: F.array_compact(_bigrams(_tokenize(text)))
        ),
    )
    bigrams_by_class = [
        [sorted(set(template)) for template in group]
        for group in spark.range(1).select(bigrams).first()[0]
    ]
    bigram_vocab = {
        bigram
        for group in bigrams_by_class
        for template in group
        for bigram in template
    }
    grams = sorted(bigram_vocab.union(*map(str.split, bigram_vocab)))
    return LicenceModel([UNKNOWN, *templates], grams, [[], *bigrams_by_class[1:]])


def _sample_background(docs: DataFrame, model: LicenceModel, limit: int) -> DataFrame:
    """Return the ``grams`` of one paragraph per sampled document, with ``is_notice`` set on template matches."""
    seeded_docs = docs.select(F.xxhash64("doc_id", "text").alias("seed"), "text")
    sample = sample_by_hash(seeded_docs, limit, F.col("seed"))
    featurized = sample.select(
        "seed",
        model.grams_in(
            _tokenize(_random_choice(_split_paragraphs(), "paragraph"))
        ).alias("grams"),
    )
    return with_pushdown_barrier(featurized).withColumn(
        "is_notice", model.overlap(F.col("grams")) >= MIN_TEMPLATE_OVERLAP
    )


def _build_training_examples(
    background: DataFrame, model: LicenceModel, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Emit each background paragraph, plus some empty ones, once with an augmented notice and once without."""
    empty_contexts = background.sparkSession.range(
        EMPTY_BACKGROUND_EXAMPLES, numPartitions=1
    ).selectExpr("id AS seed", "array() AS grams")
    contexts = background.select("seed", "grams").unionByName(empty_contexts)
    family_index = _draw("family", len(templates))
    template = _random_choice(
        typed_literal(list(templates.values()), "array<array<string>>")[family_index],
        "wording",
    )
    notice = _tokenize(
        F.concat_ws(
            " ",
            _random_choice(typed_literal(NOTICE_PREFIXES, "array<string>"), "lead-in"),
            template,
        )
    )
    augmented = F.filter(
        notice, lambda _, index: _draw(index, 100) >= _WORD_DROPOUT_PERCENT
    )
    hard_negative = _tokenize(
        _random_choice(
            typed_literal(
                [*HARD_NEGATIVES, *[""] * len(HARD_NEGATIVES)], "array<string>"
            ),
            "lookalike",
        )
    )
    example_pair = F.stack(
        F.lit(2), family_index + 1, augmented, F.lit(0), hard_negative
    ).alias("label", "words")
    return contexts.select("seed", "grams", example_pair).select(
        "label",
        F.array_union("grams", model.grams_in(F.col("words"))).alias("grams"),
        (_draw("fold", 4) == 0).alias("held_out"),
    )


def _fit(model: LicenceModel, examples: DataFrame) -> LicenceModel:
    # Spark map lookups are linear scans, so put the most frequent n-grams first.
    counts = dict(examples.select(F.explode("grams")).groupBy("col").count().collect())
    grams = sorted(model.grams, key=lambda gram: -counts.get(gram, 0))
    vectors = CountVectorizerModel.from_vocabulary(
        grams, "grams", "features"
    ).transform(examples)
    fitted = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(vectors)
    weights = [
        [round(weight, 4) for weight in row]
        for row in fitted.coefficientMatrix.toArray().T.tolist()
    ]
    return replace(
        model,
        grams=grams,
        weights=weights,
        intercepts=[round(bias, 4) for bias in fitted.interceptVector],
    )


def _calibrate(
    model: LicenceModel, holdout: DataFrame, unknown_odds: float
) -> LicenceModel:
    """Grid-search the temperature and ``unknown`` logit shift to minimize log loss, weighted by the corpus odds."""
    grid = [
        {"temperature": temperature, "shift": shift}
        for temperature in _TEMPERATURES
        for shift in _UNKNOWN_SHIFTS
    ]
    scored = holdout.select("label", model.logits(F.col("grams")).alias("logits"))
    trials = scored.select(
        "*",
        F.inline(
            typed_literal(grid, "array<struct<temperature double, shift double>>")
        ),
    )
    likelihood = _calibrated_softmax(
        F.col("logits"), F.col("temperature"), F.col("shift")
    )[F.col("label")]
    loss = -F.log(likelihood + 1e-300) * F.when(
        F.col("label") == 0, unknown_odds
    ).otherwise(1.0)
    losses = trials.groupBy("temperature", "shift").agg(F.sum(loss).alias("loss"))
    best = losses.orderBy("loss", "temperature", "shift").first()
    return replace(model, temperature=best.temperature, unknown_shift=best.shift)


def _calibrated_softmax(
    logits: Column, temperature: Column, unknown_shift: Column
) -> Column:
    """Compute the softmax after temperature scaling and shifting the ``unknown`` logit."""

    def log_add_exp(acc: Column, logit: Column) -> Column:
        return F.greatest(acc, logit) + F.log1p(F.exp(-F.abs(acc - logit)))

    def softmax(scaled: Column) -> Column:
        log_sum_exp = F.aggregate(scaled, F.lit(float("-inf")), log_add_exp)
        return _evaluate_once(
            log_sum_exp,
            lambda log_norm: F.transform(scaled, lambda logit: F.exp(logit - log_norm)),
        )

    calibrated = F.transform(
        logits,
        lambda logit, index: logit / temperature
        + (index == 0).cast("int") * unknown_shift,
    )
    return _evaluate_once(calibrated, softmax)


def _split_paragraphs() -> Column:
    return F.split(F.coalesce("text", F.lit("")), PARAGRAPH_BREAK_PATTERN)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        F.lit(_WORD_PATTERN),
        0,
    )


def _bigrams(words: Column) -> Column:
    """Return the bigram starting at each word; null at the last position or if either word is null."""
    return F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )


def _draw(salt: str | Column, upper_bound: int | Column) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``, determined by the row's ``seed`` and ``salt``."""
    return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(upper_bound)).cast("int")


def _random_choice(options: Column, salt: str) -> Column:
    return _evaluate_once(options, lambda values: values[_draw(salt, F.size(values))])


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
