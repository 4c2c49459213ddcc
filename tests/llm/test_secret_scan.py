"""Test the trigram-indexed secret scan against a full regex scan. All credentials are fake."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import queries
from ledgerlake.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    build_index,
    find_candidates,
    find_secrets,
    search,
)
from ledgerlake.llm.trigram_query import Clause, build_trigram_query
from ledgerlake.sources.scratch import materialize
from tests.comparison import sort_rows, get_query_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_sample_rows

HEX = "0123456789abcdef" * 2
SPANS_SQL = "transform(spans, span -> concat_ws(':', span.kind, span.start, span.end))"

PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "abc",
            "cab",
            "é",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\d",
            r"\b",
            "(?=a)",
            "(?i:ca)",
        ]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{4,5}", "+?"]),
        ),
    ),
    max_leaves=8,
)


def matches_trigram_query(query, text: str) -> bool:
    if isinstance(query, Clause):
        return (all if query.needs_all else any)(
            matches_trigram_query(part, text) for part in query.parts
        )
    return query is None or query.to_bytes(3) in text.encode().lower()


def format_expected_spans(text: str | None) -> list[str]:
    return [":".join(map(str, span)) for span in brute_force.find_base_secrets(text)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "B", "abc", "cab", "CA", "é", "1", " "]),
            max_size=7,
        )
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(
        matches_trigram_query(query, text)
        for text in map("".join, texts)
        if re.search(pattern, text, re.ASCII)
    )


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{32,}", "ab", "abc|x", "(abc)*", r"\w+@\w+"]
)
def test_pattern_without_required_trigrams_has_no_prefilter(pattern):
    assert build_trigram_query(pattern) is None


def test_spans_match_full_scan(spark):
    texts = [
        f'😀 é TOKEN = "{HEX}" and Api_Key:abcdefgh, apikey\'=abcdefg',
        "token=secret = abcdefgh",
        "paſſword=abcdefgh toKen=abcdefgh",
        f"AKIA{'A' * 11} AKIA{'B1' * 6} akia{'C' * 12} {HEX[1:]} {HEX.upper()} x{HEX}{HEX}x",
        "ends with tok",
        "en=abcdefghij",
        prose(1, 30_000) + " passwd: 12345678",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    result_df = find_secrets(documents(spark, rows, partitions=1), BASE_RULES)
    assert collect_rows(result_df, "doc_id", SPANS_SQL) == sort_rows(
        (doc_id, format_expected_spans(text)) for doc_id, text in rows
    )


def test_index_selects_candidate_rules_per_document(spark):
    docs_df = documents(
        spark,
        [(1, "nothing here"), (2, "my TOKEN"), (3, "tok oke ken"), (4, "tok ken AKIA")],
    )
    candidates_df = find_candidates(build_index(docs_df), BASE_RULES)
    assert collect_rows(candidates_df, "doc_id", "rule_numbers") == [
        (1, [2]),
        (2, [0, 2]),
        (3, [0, 2]),
        (4, [1, 2]),
    ]


def test_materialized_index_supports_new_rules(spark):
    rows = [
        (n, f"{prose(n)} pin={n}" if n % 10 == 0 else prose(n))
        for n in range(1000, 1040)
    ]
    index_df = materialize(build_index(documents(spark, rows), segment_bytes=2000))
    result_df = search(index_df, [SecretRule("pin", r"pin=(\d+)", 1, 4)])
    assert index_df.count() > 6 and "Exchange" not in get_query_plan(result_df)
    lengths = collect_rows(
        result_df.selectExpr("doc_id", "inline(spans)"),
        "doc_id",
        "end - start",
        "secret_end - secret_start",
    )
    assert lengths == [(n, 8, 4) for n in range(1000, 1040, 10)]


def test_each_additional_rule_detects_its_secret_format(spark):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 12,
        "google_key": "AIza" + "x" * 35,
        "stripe_key": "sk_live_" + "x" * 20,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "bearer": "Authorization: Bearer " + "x" * 20,
        "url_password": "ftp://user:xxxx@host.example",
    }
    assert list(examples) == [rule.kind for rule in RULES[len(BASE_RULES) :]]
    result_df = find_secrets(documents(spark, enumerate(examples.values())))
    assert collect_rows(result_df, "doc_id", "spans.kind") == [
        (n, [kind]) for n, kind in enumerate(examples)
    ]


def test_secret_spans_report_matches_brute_force(spark, sample):
    spans = [
        (doc_id, ",".join(format_expected_spans(text)))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    expected = [
        (
            n,
            *map(text.count, ("assign", "access", "hex")),
            brute_force.sha256(text),
            text,
        )
        for n, text in spans
    ]
    assert collect_rows(queries.secret_spans(spark, sample)) == sort_rows(expected)
