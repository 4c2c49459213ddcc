"""Property-based tests. Each example is a whole batch to amortize Spark job startup time."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from ledgerlake.plans.quality.reconciliation import reconcile
from ledgerlake.plans.silver.transactions import get_latest_versions
from ledgerlake.sources.landing import QUOTED_CSV
from ledgerlake.sources.scratch import new_scratch_path, create_local_dataframe
from ledgerlake.sources.tables import Table
from tests.builders import make_raw_input, transaction
from tests.comparison import sort_rows, collect_rows

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

transactions = st.builds(
    transaction,
    st.sampled_from(["T1", "T2", "T3", "", None]),
    amount_usd=st.sampled_from(["9", "10", "-0.01", "?", None]),
    status=st.sampled_from(["Completed", "failed", "lost", None]),
    ingestion_ts=st.sampled_from(
        ["2024-01-10 10:00:00", "2024-01-11 10:00:00", "later", None]
    ),
)
edge_case_text = st.none() | st.text(' ,"\\\n\r\t#é𝒜a', max_size=6)


@few_examples
@given(st.lists(transactions, min_size=20, max_size=40))
def test_deduplication_ignores_order_and_duplicates_and_row_counts_reconcile(
    spark, rows
):
    raw = make_raw_input(spark, "transactions_raw", *rows)
    latest = collect_rows(get_latest_versions(raw))
    assert (
        collect_rows(
            get_latest_versions(
                make_raw_input(spark, "transactions_raw", *rows[::-1], *rows[::2])
            )
        )
        == latest
    )

    outcomes = dict(collect_rows(reconcile(raw), "outcome", "row_count"))
    assert sum(outcomes.values()) == len(rows)
    assert outcomes.get("in_fact", 0) + outcomes.get("unknown_status", 0) == len(latest)


@few_examples
@given(
    st.lists(
        st.tuples(edge_case_text, edge_case_text, edge_case_text),
        min_size=100,
        max_size=150,
    )
)
def test_quoted_csv_round_trip_preserves_values_except_empty_strings(spark, rows):
    table = Table(spark, new_scratch_path(spark), file_format=QUOTED_CSV)
    table.replace(create_local_dataframe(spark, rows, "a string, b string, c string"))
    assert collect_rows(table.read()) == sort_rows(
        [value or None for value in row] for row in rows
    )
