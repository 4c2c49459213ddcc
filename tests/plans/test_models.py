"""Evaluate each model on held-out data against a simple baseline that it must match."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlake.defaults import (
    BATCH_DATE,
    CHURN_CUTOFF_DATE,
    FORECAST_ORIGIN,
    RISK_MODEL_SPLIT_DATE,
)
from ledgerlake.plans.gold.aggregates import customer_value
from ledgerlake.plans.models import (
    churn,
    classifier,
    event_anomalies,
    queries,
    risk_flags,
)
from ledgerlake.plans.models.forecast import forecast_daily_counts
from ledgerlake.plans.models.value_clusters import cluster_customers
from ledgerlake.sources.scratch import create_local_dataframe
from tests.builders import DAY, event, make_fact, make_raw_input, transaction
from tests.comparison import collect_rows, collect_values

CUSTOMER_VALUE_SCHEMA = (
    "customer_id string, days_inactive int, total_txns int, lifetime_value_usd double"
)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        (
            scores.rank(na_option="top")[labels == 1].sum()
            - positives * (positives + 1) / 2
        )
        / positives
        / negatives
    )


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels == 1, probability, 1 - probability)).mean()


def test_risk_model_learns_synthetic_rule_and_scores_rows_with_null_features(
    spark, lake
):
    def make_payment(index: int, day: str) -> dict:
        is_flagged = index % 4 == 0
        overrides = {
            "channel": "Kiosk" if is_flagged else "Branch",
            "risk_flag": str(int(is_flagged)),
            "transaction_date": day,
        }
        return transaction(f"{day} {index}", amount_usd=str(index), **overrides)

    rows = [
        make_payment(i, day) for i in range(200) for day in ("2023-09-30", "2023-10-01")
    ]
    edge_case_rows = [
        transaction("bare", amount_usd="?", transaction_ts=None),
        transaction("unlabelled", risk_flag="7"),
    ]
    risk_flags.train_and_test(
        lake, make_fact(spark, *rows, *edge_case_rows), RISK_MODEL_SPLIT_DATE
    )

    scores_pdf = (
        lake.table("gold_risk_flag_scores")
        .read()
        .toPandas()
        .set_index("transaction_id")
    )
    assert 0 < scores_pdf.flag_probability["bare"] < 1
    complete_pdf = scores_pdf.drop("bare")
    assert len(complete_pdf) == 200
    assert (complete_pdf.flag_probability - complete_pdf.risk_flag).abs().max() < 0.1


@pytest.mark.parametrize(("labels", "expected"), [([], 0.0), ([0, 0], 0.0), ([1], 1.0)])
def test_classifier_predicts_constant_with_fewer_than_two_classes(
    spark, labels, expected
):
    train_df = create_local_dataframe(
        spark, [(label, 1.0) for label in labels], "label int, x double"
    )
    model = classifier.fit(train_df, "label", ["x"])
    assert spark.range(1).select(model.probability()).first()[0] == expected


def test_classifier_learns_rare_categories_and_small_feature_differences(spark):
    rare_rows = [(1, 0.0, "fraud prone"), (0, 0.0, "safe")] * 20
    common_rows = [(i % 2, 0.05 * (i % 2), "usual") for i in range(20_000)]
    train_df = create_local_dataframe(
        spark, rare_rows + common_rows, "label int, x double, kind string"
    )
    model = classifier.fit(train_df, "label", ["x"], ["kind"])
    scores = collect_rows(
        train_df.select("kind", "label", model.probability()).distinct()
    )
    fraud_score, safe_score, common_negative_score, common_positive_score = (
        score for *_, score in scores
    )
    assert (
        fraud_score > 5 * safe_score
        and common_positive_score > common_negative_score + 0.3
    )


def test_inactive_customers_are_predicted_to_churn(spark, lake):
    weeks = [str(date(2023, 1, 1) + timedelta(weeks=week)) for week in range(54)]
    active_weeks = {f"leaver {count}": weeks[:count] for count in range(5, 35)}
    active_weeks |= {f"stayer {start}": weeks[start:] for start in range(30)}
    active_weeks |= {"undated": ["soon"], "newcomer": weeks[-1:]}
    rows = [
        transaction(
            f"{customer_id} {day}", customer_id=customer_id, transaction_date=day
        )
        for customer_id, days in active_weeks.items()
        for day in days
    ]
    churn.train_and_evaluate(lake, make_fact(spark, *rows), CHURN_CUTOFF_DATE)
    scores_df = lake.table("gold_churn_scores").read()
    predictions = collect_rows(
        scores_df, "left(customer_id, 6)", "churned", "rint(churn_probability)"
    )
    assert predictions == [("leaver", 1, 1)] * 30 + [("stayer", 0, 0)] * 30


def test_recovers_five_synthetic_clusters(spark):
    rfm_profiles = [
        (1, 500, 1e7),
        (1, 5, 1e2),
        (300, 5, 1e2),
        (300, 5, 1e7),
        (300, 500, -1.0),
    ]
    rows = [
        (f"{profile_id} {i}", days_inactive, txn_count + i % 2, lifetime_value + i)
        for profile_id, (days_inactive, txn_count, lifetime_value) in enumerate(
            rfm_profiles
        )
        for i in range(20)
    ]
    assignments = set(
        collect_rows(
            cluster_customers(
                create_local_dataframe(spark, rows, CUSTOMER_VALUE_SCHEMA)
            ),
            "left(customer_id, 1)",
            "cluster_id",
        )
    )
    assert sorted(cluster_id for _, cluster_id in assignments) == [0, 1, 2, 3, 4]


def test_clustering_converges_to_five_compact_clusters(fact):
    clustered_pdf = cluster_customers(customer_value(fact, BATCH_DATE)).toPandas()
    features = clustered_pdf[["recency", "frequency", "monetary"]]
    assert np.allclose(features.mean(), 0) and np.allclose(features.std(ddof=0), 1)
    centroids = features.groupby(clustered_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clustered_pdf.cluster_id).mean() >= 0.97
    assert (
        squared_distances[clustered_pdf.index, clustered_pdf.cluster_id].sum()
        <= (features**2).to_numpy().sum() / 2
    )


def test_customers_with_identical_features_share_cluster(spark):
    customer_value_df = create_local_dataframe(
        spark,
        [("A", 3, 1, -5.0), ("B", 3, 1, 0.0), ("undated", None, 9, 9.0)],
        CUSTOMER_VALUE_SCHEMA,
    )
    assert collect_rows(cluster_customers(customer_value_df)) == [
        ("A", 0, 0, 0, 0),
        ("B", 0, 0, 0, 0),
    ]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(fact):
    forecast_df = forecast_daily_counts(fact, FORECAST_ORIGIN)
    error_exprs = (
        f"sum(abs({column} - actual_txns))"
        for column in ("forecast_txns", "baseline_txns")
    )
    model_error, baseline_error = forecast_df.selectExpr(*error_exprs).first()
    assert model_error < baseline_error

    history_only_forecast_df = forecast_daily_counts(
        fact.where(F.col("transaction_date") <= FORECAST_ORIGIN), FORECAST_ORIGIN
    )
    assert collect_values(history_only_forecast_df, "forecast_txns") == pytest.approx(
        collect_values(forecast_df, "forecast_txns")
    )


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    days = [date(2023, 10, 3) + timedelta(days=offset) for offset in range(105)]
    rows = [("Cards", day) for day in days for _ in range(day.weekday())]
    seasonal_df = create_local_dataframe(
        spark, rows, "product_category string, transaction_date date"
    )
    forecast_df = forecast_daily_counts(seasonal_df, days[90])
    counts = collect_rows(
        forecast_df,
        "weekday(forecast_date)",
        "actual_txns",
        "baseline_txns",
        "round(forecast_txns, 6)",
    )
    assert counts == [(weekday,) * 4 for weekday in range(7) for _ in range(2)]


def test_forecast_uses_oldest_week_of_one_year_history(spark):
    days = [FORECAST_ORIGIN - timedelta(days=offset) for offset in range(360)]

    def run_forecast(dates: list[date]) -> list[float]:
        fact_df = create_local_dataframe(
            spark,
            [("Cards", day) for day in dates],
            "product_category string, transaction_date date",
        )
        return collect_values(
            forecast_daily_counts(fact_df, FORECAST_ORIGIN), "forecast_txns"
        )

    assert run_forecast(days) == pytest.approx([1.0] * 14)
    assert all(0.9 < value < 0.999 for value in run_forecast(days + days[-3:] * 3))


def test_account_takeover_is_flagged_as_anomalous(spark, lake):
    rng = random.Random(5)

    def make_normal_event(
        customer_index: int, day: int, event_id: str = "usual"
    ) -> dict:
        amount = (10 + customer_index) * rng.uniform(0.5, 2)
        attributes = {
            "customer_id": f"C{customer_index}",
            "device_id": f"D{customer_index}",
            "ip_country": "XA",
            "amount_usd": amount,
        }
        return event(
            event_id, f"2024-01-{day:02}T{rng.randint(12, 17)}:00:00", **attributes
        )

    normal_events = [
        make_normal_event(customer_index, day)
        for customer_index in range(30)
        for day in range(1, 16)
        for _ in range(2)
    ]
    deviations = {
        "amount": {"amount_usd": 9000.0},
        "country": {"ip_country": "XZ"},
        "device": {"device_id": "D2"},
        "hour": {"event_ts": "2024-01-15T03:00:00"},
    }
    takeover_event = (
        make_normal_event(1, 15, "takeover")
        | deviations["country"]
        | deviations["device"]
        | deviations["hour"]
    )
    deviating_events = [
        make_normal_event(1, 15, event_id) | overrides
        for event_id, overrides in deviations.items()
    ]
    events_df = make_raw_input(
        spark,
        "txn_events",
        *normal_events,
        *deviating_events,
        takeover_event,
        event("stranger", customer_id="new"),
        {},
    )

    scores_pdf = event_anomalies.score_anomalies(
        events_df, event_anomalies.fit_behaviour_profiles(lake, events_df, DAY)
    ).toPandas()

    assert len(scores_pdf) == scores_pdf.anomaly_score.count() == events_df.count()
    assert set(scores_pdf.event_id[scores_pdf.is_anomalous == 1]) == {
        "amount",
        "takeover",
    }
    single_deviation_pdf = scores_pdf[scores_pdf.event_id.isin(deviations)]
    assert list(single_deviation_pdf.main_reason) == list(single_deviation_pdf.event_id)
    assert single_deviation_pdf.anomaly_score.min() > scores_pdf.anomaly_score[
        scores_pdf.event_id == "usual"
    ].quantile(0.99)


@pytest.mark.parametrize(
    ("query", "valid"),
    [
        (queries.risk_flag_model, "flag_probability BETWEEN 0 AND 1"),
        (queries.churn_model, "churn_probability BETWEEN 0 AND 1"),
        (queries.customer_value_clusters, "cluster_id BETWEEN 0 AND 4"),
        (queries.daily_transactions_forecast, "forecast_txns BETWEEN 0 AND 1000"),
        (queries.event_anomaly_model, "anomaly_score BETWEEN 0 AND 1000"),
    ],
)
def test_all_predictions_are_valid_on_malformed_input(spark, odd_data, query, valid):
    assert set(collect_values(query(spark, odd_data), valid)) == {True}
