import random

import pytest
from ledgerlake.sources import keyed_tables
from ledgerlake.sources.scratch import create_local_dataframe
from ledgerlake.sources.tables import Table
from tests.comparison import collect_rows

SCHEMA = "key string, at int, month int"


@pytest.fixture
def table(lake):
    return Table(lake.spark, lake.path("merged"), ["month"])


def test_upsert_preserves_unmatched_rows_across_compaction(lake, monkeypatch):
    monkeypatch.setattr(keyed_tables, "UPDATES_PER_COMPACTION", 2)
    table = keyed_tables.KeyedTable(
        lake.spark, lake.path("keyed"), ["key"], lake.register
    )
    for batch in (
        [("a", 1, 1), ("b", 1, 1), ("c", 1, 2)],
        [("a", 0, 1), ("d", 0, 3)],
        [],
    ):
        assert table.upsert(
            create_local_dataframe(table.spark, batch, SCHEMA)
        ).row_count == len(batch)
    assert (
        collect_rows(table.read())
        == collect_rows(lake.view("keyed"))
        == [("a", 0, 1), ("b", 1, 1), ("c", 1, 2), ("d", 0, 3)]
    )

    table.upsert(create_local_dataframe(table.spark, [("b", 9, 9)], SCHEMA))
    assert len(table.version().folders) == 1
    assert collect_rows(lake.view("keyed")) == [
        ("a", 0, 1),
        ("b", 9, 9),
        ("c", 1, 2),
        ("d", 0, 3),
    ]
