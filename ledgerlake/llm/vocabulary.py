"""Tokenizer file lookup and pretokenization for byte-level tokenizers."""

from __future__ import annotations

import os
import re
from pathlib import Path

import regex

# The GPT-2 family's pretokenization pattern. BPE merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task cache limit, in total bytes of distinct pieces. The cache is cleared once it is exceeded.
REMEMBERED_BYTES = 6 << 20

# Letters and digits added after Unicode 16. The regex package recognizes them; tiktoken and tokenizers don't.
_NEW_UNICODE_LETTERS = re.compile(
    r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a\U00011db0-\U00011df1"
    r"\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    r"\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    r"\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_NEW_UNICODE_PREFILTER = re.compile(r"[^\x00-\u0557]")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, defaulting to ``$TOKENIZER_DIR``. Only the driver reads the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def pretokenize(pattern: regex.Pattern, text: str) -> list[str]:
    """Split text into pieces, treating post-Unicode 16 letters and digits as symbols, like tiktoken and tokenizers."""
    if not (_NEW_UNICODE_PREFILTER.search(text) and _NEW_UNICODE_LETTERS.search(text)):
        return pattern.findall(text)
    return [
        text[match.start() : match.end()]
        for match in pattern.finditer(_NEW_UNICODE_LETTERS.sub("\ufffd", text))
    ]
