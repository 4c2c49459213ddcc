"""Tests for PII masking. All email addresses, phone numbers and birth dates are synthetic."""

from hashlib import sha256

from ledgerlake.functions.masking import (
    tokenize_birth_date,
    fingerprint,
    mask_email,
    mask_phone,
)
from tests.builders import evaluate_expression


def test_mask_email_keeps_first_character_of_local_part_and_domain(spark):
    expected = {
        "Robin@example.org": "R***@e***.com",
        "𝒜da@b@c.example": "𝒜***@b***.com",
        "@": "***@***.com",
        "no-at-sign": None,
        None: None,
    }
    assert evaluate_expression(
        spark, mask_email("email"), "email string", [(email,) for email in expected]
    ) == list(expected.values())


def test_mask_phone_keeps_last_four_characters(spark):
    expected = {"+1 555 0100": "****0100", "12": "****12", "": "****", None: None}
    assert evaluate_expression(
        spark, mask_phone("phone"), "phone string", [(phone,) for phone in expected]
    ) == list(expected.values())


def test_birth_date_token_omits_null_and_its_separator(spark):
    rows = [("1980-02-29", "C1"), (None, "C1")]
    tokens = evaluate_expression(
        spark, tokenize_birth_date("born", "id"), "born string, id string", rows
    )
    assert tokens == [sha256(b"1980-02-29|C1").hexdigest(), sha256(b"C1").hexdigest()]


def test_fingerprint_is_deterministic_and_unique_per_input(spark):
    pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("x|", "y"),
        ("x", "|y"),
        (None, None),
        ("null", None),
    ]
    assert len(
        set(
            evaluate_expression(
                spark, fingerprint("a", "b"), "a string, b string", pairs * 2
            )
        )
    ) == len(pairs)
