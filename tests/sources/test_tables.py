import pytest
from pyspark.errors import PySparkException

from ledgerlake.lake import Lake
from ledgerlake.sources.filesystem import Folder
from ledgerlake.sources.scratch import create_local_dataframe
from ledgerlake.sources.tables import Table, TableVersion
from tests.comparison import sort_rows, collect_rows, collect_values


@pytest.fixture
def table(lake):
    return Table(lake.spark, lake.path("notes"), ["topic"])


def notes(spark, *rows):
    return create_local_dataframe(spark, rows, "topic string, n int")


def test_table_exists_only_after_first_publish(spark, table):
    draft = table.draft(notes(spark))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(draft)
    assert (table.read().columns, table.read().count()) == (["topic", "n"], 0)


def test_replace_partitions_preserves_other_partitions(spark, table):
    table.replace(notes(spark, ("a", 1), ("b/c=*, {d}", 2), (None, 3), ("007", 4)))
    table.replace_partitions(notes(spark, ("b/c=*, {d}", 5)))
    table.replace_partitions(notes(spark), [(None,)])
    table.append(notes(spark, ("a", 6)))
    assert collect_rows(table.read()) == sort_rows(
        [("a", 1), ("a", 6), ("b/c=*, {d}", 5), ("007", 4)]
    )
    assert len(table.superseded_folders()) == 2


def test_compaction_includes_inactive_partitions_and_skips_unfragmented_ones(
    spark, table
):
    table.replace(notes(spark, ("quiet", 1), ("busy", 2), ("whole", 3)))
    unfragmented_files = table.read([("whole",)]).inputFiles()
    for topic, expected_folder_count in (("quiet", 4), ("busy", 3)):
        table.append(notes(spark, (topic, 4)), delivery=7)
        table.consolidate(max_appends=1)
        assert len(table.version().folders) == expected_folder_count
    assert (table.read([("whole",)]).inputFiles(), table.version().delivery) == (
        unfragmented_files,
        7,
    )
    assert collect_rows(table.read()) == sort_rows(
        [("quiet", 1), ("quiet", 4), ("busy", 2), ("busy", 4), ("whole", 3)]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(notes(spark, ("a", 1)))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(8).selectExpr(
                "'a' AS topic", "INT(IF(id < 7, id, raise_error('disk full'))) AS n"
            )
        )
    assert collect_rows(table.read()) == [("a", 1)]


def test_table_can_be_replaced_by_a_query_on_itself(spark, table):
    table.replace(notes(spark, ("a", 1)))
    snapshot = table.read()
    table.replace(snapshot.selectExpr("topic", "STRING(n + 1) AS text"))
    assert (collect_rows(snapshot), collect_rows(table.read())) == (
        [("a", 1)],
        [("a", "2")],
    )


def test_second_concurrent_writer_is_rejected(spark, table):
    first = table.draft(notes(spark, ("a", 1)))
    second = table.draft(notes(spark, ("a", 2)))
    table.publish(first)
    with pytest.raises(FileExistsError):
        table.publish(second)
    assert collect_rows(table.read()) == [("a", 1)]


def test_current_version_is_resolved_without_listing_files(spark, table, monkeypatch):
    monkeypatch.delattr(Folder, "_matches")
    for number in range(20):
        assert table.version().number == number
        TableVersion(number + 1).publish(Folder(spark, table.path))


def test_append_allows_new_columns_but_rejects_type_changes(spark, lake, table):
    table.replace(notes(spark, ("a", 1)))
    table.append(notes(spark, ("b", 2)).selectExpr("*", "'new' AS remark"))
    with pytest.raises(TypeError, match="n is stored as"):
        table.append(notes(spark, ("c", 3)).selectExpr("topic", "STRING(n) AS n"))
    lake.register(table)
    assert (
        collect_rows(table.read())
        == collect_rows(lake.view("notes"))
        == [("a", 1, None), ("b", 2, "new")]
    )


def test_register_all_adds_existing_tables_to_new_namespace(spark, lake, table):
    table.replace(notes(spark, ("a", 1), ("b, {c}", 2)))
    lake.table("nothing").replace(notes(spark))
    reopened = Lake(spark, lake.root, f"{lake.namespace}_again")
    reopened.register_all()
    assert collect_values(
        spark.sql(f"SELECT * FROM {reopened.namespace}.notes"), "topic"
    ) == ["a", "b, {c}"]
    assert reopened.view("nothing").count() == 0


@pytest.mark.parametrize("name", ["../elsewhere", "/etc", "a//b", ""])
def test_table_name_must_be_a_path_inside_the_lake(lake, name):
    with pytest.raises(ValueError, match="inside the lake"):
        lake.table(name)
