"""Loader for the DuckDB reference queries, which define expected results independently of the Spark code."""

from __future__ import annotations

import re
from pathlib import Path


class SqlStatements:
    """Registry of the ``.sql`` files in this package and any extra folders, keyed by file stem.

    Each file contains one SELECT over the raw inputs and can reference another file's query as ``${name}``.
    """

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._texts = {
            path.stem: path.read_text("utf-8")
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Return the named statement with its references recursively inlined as subqueries."""
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{self.statement(match[1])})",
            self._texts[name],
        )
