"""Chat template that serializes each conversation turn as ``<|turn|>role<|text|>text</s>``.

Control strings in a role or text are escaped with a backslash after their first character, so message
content cannot be mistaken for a turn delimiter. If backslashes are already present at that position,
one more is added, which makes the escaping reversible. All other text is unchanged.
"""

from __future__ import annotations

import re

TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "</s>")

# This template's markers, plus the special tokens of common chat models and tokenizers.
CONTROL_STRINGS = (
    *MARKERS,
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


def _compile_control_pattern(suffix: str) -> re.Pattern:
    """Compile a regex that matches a control string's first character followed by ``suffix``.

    A lookahead requires the rest of the control string, optionally preceded by backslashes.
    """
    patterns = (
        rf"{re.escape(token[0] + suffix)}(?=\\*{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )
    return re.compile("|".join(patterns))


_TO_ESCAPE = _compile_control_pattern("")
_ESCAPED = _compile_control_pattern("\\")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda match: match[0][0], text)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) turns."""
    turns = (turn.removeprefix(TURN).split(TEXT) for turn in formatted.split(END)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]
