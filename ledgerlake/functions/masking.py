"""PII masking, applied before customer rows are written to silver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_email(email: str) -> Column:
    """Mask as ``a***@b***.com``, keeping the first character of the local part and domain; null if there is no ``@``."""
    parts = f"split({email}, '@', 3)"
    return F.expr(
        f"left(get({parts}, 0), 1) || '***@' || left(get({parts}, 1), 1) || '***.com'"
    )


def mask_phone(phone: str) -> Column:
    """Mask a phone number as ``****`` followed by its last four characters."""
    return F.expr(f"'****' || right({phone}, 4)")


def tokenize_birth_date(date_of_birth: str, customer_id: str) -> Column:
    """Pseudonymize a birth date as the SHA-256 hash of the date and customer id."""
    return F.expr(f"sha2(concat_ws('|', {date_of_birth}, {customer_id}), 256)")


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 hex digest that distinguishes nulls, empty strings and column boundaries."""
    return F.expr(f"sha2(to_json(struct({', '.join(columns)})), 256)")
