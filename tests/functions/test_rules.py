from ledgerlake.functions import rules
from ledgerlake.streaming.scoring import score
from tests.builders import evaluate_expression, event, make_raw_input
from tests.comparison import collect_rows


def test_amount_band_lower_bounds_are_inclusive(spark):
    bands = {
        -5.0: "micro",
        999.99: "micro",
        1e3: "small",
        1e4: "medium",
        99999.99: "medium",
    }
    bands |= {1e5: "large", None: "large"}
    assert evaluate_expression(
        spark, rules.amount_band("usd"), "usd double", [(usd,) for usd in bands]
    ) == list(bands.values())


def test_level_upper_bounds_are_inclusive(spark):
    levels = {None: "LOW", 5.0: "LOW", 5.01: "HIGH", 10.0: "HIGH", 10.01: "CRITICAL"}
    actual = evaluate_expression(
        spark,
        rules.level("rate", rules.FLAG_RATE_LEVELS),
        "rate double",
        [(rate,) for rate in levels],
    )
    assert actual == list(levels.values())


def test_reversed_status_is_ledger_only_and_padded_status_is_unknown(spark):
    statuses = [("fAiLeD",), ("Reversed",), (" Failed",), (None,)]
    ledger_results, live_results = (
        evaluate_expression(
            spark,
            rules.normalize_status("status", valid_statuses),
            "status string",
            statuses,
        )
        for valid_statuses in (rules.LEDGER_STATUSES, rules.LIVE_STATUSES)
    )
    assert ledger_results == ["FAILED", "REVERSED", "UNKNOWN", "UNKNOWN"]
    assert live_results == ["FAILED", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_ledger_anomaly_score_requires_non_null_risk_flag(spark):
    cases = [(0, "micro"), (0, "large"), (1, "large"), (None, "large")]
    scores = evaluate_expression(
        spark,
        rules.ledger_anomaly_score("flag", "band"),
        "flag int, band string",
        cases,
    )
    assert scores == [0.0, 0.4, 0.9, None]


def test_score_adds_anomaly_score_alert_flag_and_severity(spark):
    expected = {
        (None, None, None): (0.0, 0, "LOW"),
        (1, None, 0): (0.5, 1, "MEDIUM"),
        (0, 50000.0, 1): (0.1, 0, "LOW"),
        (0, 50000.01, 1): (0.5, 1, "HIGH"),
        (0, 70000.0, 0): (0.4, 0, "HIGH"),
        (1, 70000.01, 1): (1.0, 1, "CRITICAL"),
    }
    input_columns = ("risk_flag", "amount_usd", "is_international")
    events = make_raw_input(
        spark,
        "txn_events",
        *(
            event("E", **dict(zip(input_columns, case, strict=True)))
            for case in expected
        )
    )
    scored_rows = collect_rows(
        score(events),
        *input_columns,
        "anomaly_score",
        "is_suspicious",
        "alert_severity"
    )
    assert {row[:3]: row[3:] for row in scored_rows} == expected
