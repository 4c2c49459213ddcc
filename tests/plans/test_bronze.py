"""Test bronze loading and staging. The malformed lines are synthetic test data."""

from datetime import date

from ledgerlake.plans.bronze.entities import read_current_products, load_entities
from ledgerlake.plans.bronze.staging import stage_files
from tests.builders import DAY, write_landing_csv, write_landing_lines, make_product
from tests.comparison import collect_rows, collect_values

PREVIOUS_DATE = date(2024, 1, 14)


def test_load_is_idempotent_and_current_products_use_latest_export(lake, tmp_path):
    write_landing_csv(
        tmp_path / "products" / f"products_{PREVIOUS_DATE}.csv",
        make_product("P1", category="Old"),
        make_product("P2"),
    )
    write_landing_csv(
        tmp_path / "products" / f"products_{DAY}.csv",
        make_product("P1", category='"New,\nimproved"'),
    )
    for _ in range(2):
        assert load_entities(lake, str(tmp_path), DAY) == {
            "customers": 0,
            "products": 3,
            "fx_rates": 0,
        }
    assert lake.table("bronze_products").read().count() == 3
    assert collect_rows(read_current_products(lake), "product_id", "category") == [
        ("P1", "New,\nimproved"),
        ("P2", "Payments"),
    ]


def test_new_export_for_same_date_appends_and_reloaded_export_overwrites_its_rows(
    lake, tmp_path
):
    for batch_id, (file_prefix, product_id) in enumerate(
        [("cards", "P1"), ("loans", "P2"), ("cards", "P3")]
    ):
        write_landing_csv(
            tmp_path / str(batch_id) / "products" / f"{file_prefix}_{DAY}.csv",
            make_product(product_id),
        )
        load_entities(lake, str(tmp_path / str(batch_id)), DAY, multi_line=False)
    assert collect_values(lake.view("bronze_products"), "product_id") == ["P2", "P3"]


def test_staging_reports_entities_without_files_as_missing(lake, tmp_path):
    write_landing_lines(tmp_path / "events" / "one.json", "{}", "", "é")
    (tmp_path / "products").mkdir()
    assert collect_rows(
        stage_files(lake, str(tmp_path), ["customers", "events", "products"], DAY)
    ) == [
        ("customers", None, "MISSING", None, None),
        ("events", "one.json", "STAGED", 3, 7),
        ("products", None, "MISSING", None, None),
    ]
