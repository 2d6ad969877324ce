"""Tests for batch job outputs and idempotency."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import isnotnull

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.conftest import LARGE_DATA_CONF
from tests.made_up import make_order, make_product, read_rows, write_tables
from tillstar import Folder, Star
from tillstar.cleaning.tables import clean_users
from tillstar.plans import sql
from tillstar.plans.building import (
    build_star,
    quarantine_rejected_rows,
    refresh_star_from_sources,
)
from tillstar.plans.merging import upsert_cards, upsert_products
from tillstar.plans.previewing import preview_star_refresh
from tillstar.plans.reporting import run_business_reports
from tillstar.plans.restating import restate_monthly_revenue
from tillstar.reports import business
from tillstar.schemas import INPUT_SCHEMAS, LANDED_SCHEMAS
from tillstar.streaming.orders import stream_load_orders


def copy_tables_with_overrides(
    source: Path, target_dir: Path, **changed: list[dict]
) -> Path:
    return write_tables(
        target_dir,
        **{name: read_rows(source, name) for name in INPUT_SCHEMAS} | changed,
    )


def test_failed_rename_preserves_staged_rows(spark, tmp_path, monkeypatch):
    def fail_rename(path, target):
        raise OSError("no room")

    folder = Folder(spark, str(tmp_path))
    folder.replace(spark.range(3), "numbers")
    monkeypatch.setattr("tillstar.paths.StoragePath.rename_to", fail_rename)
    with pytest.raises(OSError, match="are kept in"):
        folder.replace(spark.range(5), "numbers")
    [staging_dir] = tmp_path.glob("_staging-*")
    assert Folder(spark, str(staging_dir)).read("numbers").count() == 5


def test_missing_required_column_fails_build_before_writing(spark, small, tmp_path):
    source = Folder(spark, str(small))
    landing_folder = Folder(spark, str(tmp_path / "landed"))
    for name in LANDED_SCHEMAS:
        landing_folder.replace(
            source.read(name).drop("weight", "unnamed_0", "column_1"), name
        )
    with pytest.raises(
        ValueError, match="legacy_products lacks required columns: weight$"
    ):
        build_star(spark, landing_folder, tmp_path / "star")
    assert not (tmp_path / "star").exists()


def test_refresh_uses_price_from_latest_product_file(
    spark, medium, tmp_path, configure
):
    latest_df = (
        upsert_products(spark, medium)
        .filter(isnotnull("file_id"))
        .select("product_code", "product_price")
    )
    reports = []
    for partitions in ("3", "11"):
        configure({"spark.sql.shuffle.partitions": partitions, **LARGE_DATA_CONF})
        refresh_star_from_sources(spark, medium, tmp_path)
        assert_same_rows(
            collect_rows(
                Star.open(spark, tmp_path).current("dim_products", "product_price")
            ),
            collect_rows(latest_df),
        )
        reports.append(collect_rows(business.revenue_by_store_type(spark, tmp_path)))
    assert reports[0] == reports[1] != []


def test_preview_reports_changes_without_writing(spark, tmp_path):
    old_products = [
        make_product("same", weight="0.3kg"),
        make_product("dearer"),
        make_product("gone"),
    ]
    new_products = [
        make_product("same", weight="3 x 0.1kg"),
        make_product("dearer", product_price="£11", ean="2"),
        make_product("new"),
    ]
    csv_text = "\n".join(
        ["header", *[",".join(["0", *record.values()]) for record in new_products]]
    )
    landing_dir = write_tables(
        tmp_path / "landed",
        legacy_products=old_products,
        legacy_orders=[make_order(1, "S", "gone", 1)] * 2,
        product_files=[
            {
                "delivered_at": datetime(2024, 1, 1),
                "object_key": "sample",
                "file_text": csv_text,
            }
        ],
    )
    build_star(spark, landing_dir, tmp_path / "star")
    files_before = set(tmp_path.rglob("*"))
    assert sorted(
        collect_rows(preview_star_refresh(spark, tmp_path / "star", landing_dir))
    ) == [
        ("dim_products", "dearer", "changed", "ean,product_price", 0),
        ("dim_products", "gone", "removed", None, 2),
        ("dim_products", "new", "added", None, 0),
    ]
    assert set(tmp_path.rglob("*")) == files_before


def test_quarantined_rows_preserve_raw_values(spark, tmp_path):
    landing_dir = write_tables(
        tmp_path / "landed",
        legacy_products=[make_product("P", weight="2lb", ean="N/A")],
    )
    for _ in range(2):
        quarantine_rejected_rows(spark, landing_dir, tmp_path)
    rejected_df = Folder(spark, str(tmp_path)).read("rejected_legacy_products")
    assert collect_rows(rejected_df.select("weight", "ean", "reason")) == [
        ("2lb", "N/A", "bad_weight")
    ]


def test_rerun_fully_overwrites_every_report(spark, small, tiny_shop, tmp_path):
    target = Folder(spark, str(tmp_path / "reports"))
    run_business_reports(spark, small, target)
    run_business_reports(spark, tiny_shop, target)
    report_names = [path.stem for path in Path(target.path).iterdir()]
    assert len(report_names) == 9
    for name in report_names:
        assert collect_rows(target.read(name)) == collect_rows(
            getattr(business, name)(spark, tiny_shop)
        )


@pytest.mark.parametrize(
    ("job", "statement", "deliveries"),
    [
        (upsert_products, sql.MERGED_PRODUCTS, "product_files"),
        (restate_monthly_revenue, sql.RESTATED_MONTHLY_REVENUE, "date_files"),
    ],
    ids=["products", "months"],
)
def test_incremental_loads_are_order_independent_and_idempotent(
    spark, medium, tmp_path, job, statement, deliveries
):
    files = read_rows(medium, deliveries)
    for batch_id, batch in enumerate([files[15:], files[:15], files[5:10]]):
        result_df = job(
            spark,
            copy_tables_with_overrides(
                medium, tmp_path / f"source-{batch_id}", **{deliveries: batch}
            ),
            tmp_path / "target",
        )
    assert_matches_sql(result_df, statement, medium)


def test_upsert_cards_is_idempotent(spark, small, tmp_path):
    assert_same_rows(
        collect_rows(upsert_cards(spark, small, tmp_path)),
        collect_rows(upsert_cards(spark, small, tmp_path)),
    )


@pytest.mark.parametrize("documents", [(1, 2), (2, 1)], ids=["in order", "late"])
def test_upsert_cards_keeps_record_from_latest_document_across_runs(
    spark, tmp_path, documents
):
    header = "card_number  expiry_date  card_provider  date_payment_confirmed"
    format_line = "{:<13}{:<13}Sample Pay     2020-01-01".format
    pages = {
        1: [header, format_line("8002", "01/25"), format_line("8001", "01/25")],
        2: [header, format_line("8001", "01/30")],
    }
    for document_id in documents:
        page = {
            "document_id": document_id,
            "page_no": 1,
            "page_text": "\n".join(pages[document_id]),
        }
        cards_df = upsert_cards(
            spark,
            write_tables(tmp_path / f"run-{document_id}", card_pages=[page]),
            tmp_path / "target",
        )
    assert sorted(collect_rows(cards_df.select("card_number", "expiry_date"))) == [
        ("8001", "01/30"),
        ("8002", "01/25"),
    ]
