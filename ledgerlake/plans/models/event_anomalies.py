"""Anomaly scoring of streaming events against each customer's behaviour profile."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.dates import utc_hour
from ledgerlake.functions.parsing import read_event_time
from ledgerlake.lake import Lake
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.session import map_concurrently
from ledgerlake.sources.stream_tables import start_foreach_batch

# Maps each behaviour feature to its column.
BEHAVIOUR_FEATURES = {
    "hour": "time_of_day",
    "device": "device_id",
    "country": "ip_country",
}

# Pseudo-count that shrinks a customer's amount statistics towards the global mean and variance.
AMOUNT_PRIOR = 3

# Minimum score for an event to be flagged as anomalous.
ANOMALY_THRESHOLD = 8.0

# Salt for skewed customer keys. It also spreads out events with no id and exact duplicates.
_SALT_COLUMNS = "event_id, event_ts, input_partition"


@dataclass(frozen=True)
class BehaviourProfiles:
    """Profiles fitted on events before ``until``. They use only counts and sums, so hot customer keys cause no skew."""

    until: date
    customers: DataFrame
    values: DataFrame
    log_amount_mean: float
    log_amount_variance: float


def _extract_event_features(events: DataFrame, cutoff: date) -> DataFrame:
    with_event_time = events.withColumn("event_time", read_event_time("event_ts"))
    return with_event_time.withColumns(
        {
            "time_of_day": F.floor(utc_hour("event_time") / 6).cast("string"),
            "log_amount": F.expr("ln(1 + abs(amount_usd))"),
            "learned": F.expr(
                f"IF(customer_id IS NOT NULL AND event_time < TIMESTAMP'{cutoff} 00:00:00Z', 1, 0)"
            ),
        }
    )


def fit_behaviour_profiles(
    lake: Lake, events: DataFrame, cutoff: date
) -> BehaviourProfiles:
    """Compute and store each customer's amount statistics and event counts by time of day, device and country."""
    history = (
        _extract_event_features(events, cutoff)
        .filter("learned = 1")
        .select("customer_id", "log_amount", *BEHAVIOUR_FEATURES.values())
    )
    customer_stats = history.groupBy("customer_id").agg(
        F.expr("count(log_amount) AS amounts"),
        F.expr("sum(log_amount) AS amount_sum"),
        F.expr("sum(log_amount * log_amount) AS amount_squares"),
        *(
            F.expr(f"count({column}) AS {feature}_events")
            for feature, column in BEHAVIOUR_FEATURES.items()
        ),
    )
    unpivoted = history.unpivot(
        "customer_id", list(BEHAVIOUR_FEATURES.values()), "habit", "value"
    ).filter("value IS NOT NULL")
    stats_table = lake.table("gold_customer_habits")
    values_table = lake.table("gold_customer_habit_values")
    outputs = {
        stats_table: customer_stats,
        values_table: unpivoted.groupBy(*unpivoted.columns).count(),
    }
    map_concurrently(lake.spark, lambda table: table.replace(outputs[table]), outputs)

    moments = (
        "try_divide(sum(amount_sum), sum(amounts))",
        "try_divide(sum(amount_squares), sum(amounts))",
    )
    mean, mean_square = (
        moment or 0.0 for moment in stats_table.read().selectExpr(*moments).first()
    )
    return BehaviourProfiles(
        cutoff,
        stats_table.read(),
        values_table.read(),
        mean,
        max(mean_square - mean**2, 0.01),
    )


def score_anomalies(events: DataFrame, profiles: BehaviourProfiles) -> DataFrame:
    """Compute each event's surprisal per feature, their sum (``anomaly_score``) and the top feature (``main_reason``).

    Surprisal is the negative log-likelihood: half the squared z-score for the amount, and the log
    inverse frequency of the value for that customer otherwise. Missing values and customers without
    history score 0. A training event is excluded from its own customer's profile (leave-one-out).
    """
    features = _extract_event_features(events, profiles.until).withColumn(
        "input_partition", F.spark_partition_id()
    )
    enriched = lookup_join(features, profiles.customers, ["customer_id"], _SALT_COLUMNS)
    surprisals = {"amount": _amount_surprisal_sql(profiles)}
    for feature, column in BEHAVIOUR_FEATURES.items():
        value_counts = profiles.values.filter(f"habit = '{column}'")
        value_counts = value_counts.selectExpr(
            "customer_id", f"value AS {column}", f"count AS {feature}_uses"
        )
        enriched = lookup_join(
            enriched,
            value_counts,
            ["customer_id", column],
            _SALT_COLUMNS,
            traffic=features,
        )
        inverse_frequency = f"({feature}_events - learned + 1) / (coalesce({feature}_uses - learned, 0) + 1)"
        surprisals[feature] = f"IF({column} IS NULL, 0, ln({inverse_frequency}))"

    surprisal_exprs = [
        f"coalesce({surprisal}, 0) AS {feature}_surprise"
        for feature, surprisal in surprisals.items()
    ]
    score = " + ".join(f"{feature}_surprise" for feature in surprisals)
    reasons = ", ".join(
        f"struct({feature}_surprise AS surprise, '{feature}' AS reason)"
        for feature in surprisals
    )
    return enriched.selectExpr(
        "event_id", "customer_id", "event_time", "amount_usd", *surprisal_exprs
    ).selectExpr(
        "*",
        f"{score} AS anomaly_score",
        f"INT({score} >= {ANOMALY_THRESHOLD}) AS is_anomalous",
        f"IF({score} > 0, greatest({reasons}).reason, NULL) AS main_reason",
    )


def start_scoring(
    lake: Lake,
    stream: DataFrame,
    profiles: BehaviourProfiles,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that scores each micro-batch and appends it to ``gold_event_anomalies``."""
    table = lake.table("gold_event_anomalies")

    def write_scores(events: DataFrame, batch_id: int) -> None:
        table.append(score_anomalies(events, profiles), batch_id)

    return start_foreach_batch(stream, table, write_scores, trigger_interval)


def _amount_surprisal_sql(profiles: BehaviourProfiles) -> str:
    prior_mean = profiles.log_amount_mean
    prior_variance = profiles.log_amount_variance
    count = f"(amounts - learned + {AMOUNT_PRIOR})"
    mean = (
        f"(amount_sum - learned * log_amount + {AMOUNT_PRIOR * prior_mean}D) / {count}"
    )
    sum_squares = f"amount_squares - learned * log_amount * log_amount + {AMOUNT_PRIOR * (prior_variance + prior_mean**2)}D"
    return f"IF(amounts > learned, pow(log_amount - {mean}, 2) / 2 / (({sum_squares}) / {count} - pow({mean}, 2)), 0)"
