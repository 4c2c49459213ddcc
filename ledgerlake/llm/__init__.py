"""Text corpus preparation for language model training: filtering, scanning, deduplication and tokenization.

All operators take documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Each input row produces one output row, even if it is a duplicate or its ``doc_id`` is null or not unique.
- An empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of name. Functions that filter or edit documents preserve them.
"""
