"""Tests for the command-line interface and its settings files."""

import pytest

from tests.comparing import collect_rows
from tests.made_up import make_user, write_tables
from tillstar import Folder
from tillstar.cli import main
from tillstar.settings import resolve_location

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_jobs_and_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in ("refresh_star_from_sources", "top_months", "stream_load_orders")
    )


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["top_months", "anywhere", "--set", "kk=3"])
    assert "unexpected keyword argument 'kk'" in capsys.readouterr().err


def test_report_is_printed_and_written_to_target(spark, tiny_shop, tmp_path, capsys):
    main(
        [
            "country_store_revenue",
            str(tiny_shop),
            "--set",
            "country_code=GB",
            "--target",
            str(tmp_path),
        ]
    )
    assert "Web Portal" in capsys.readouterr().out
    assert Folder(spark, str(tmp_path)).read("country_store_revenue").count() == 2


def test_job_accepts_options_and_writes_to_database(database, tmp_path):
    landing_dir = write_tables(
        tmp_path / "landed", legacy_users=[make_user(phone_number="12345")]
    )
    (settings_path := tmp_path / "warehouse.toml").write_text(
        f'[database]\nurl = "{database.address}"'
    )
    main(
        [
            "build_star",
            str(landing_dir),
            "--target",
            str(settings_path),
            "--set",
            "options={validate_phones=true}",
        ]
    )
    assert collect_rows(
        database.read("dim_users").select("first_name", "phone_number")
    ) == [("Ada", None)]


def test_resolves_secrets_from_environment_variables(spark, tmp_path, monkeypatch):
    (settings_path := tmp_path / "sources.toml").write_text("""
        [sources]
        product_csv_path = "catalogue/*.csv"
        [sources.store_service]
        count_url = "https://stores.example/count"
        details_url = "https://stores.example/{store_no}"
        client.headers.x-key = "${SAMPLE_KEY}"
        """)
    with pytest.raises(ValueError, match="SAMPLE_KEY is not set"):
        resolve_location(spark, str(settings_path))
    # Dummy API key for this test.
    monkeypatch.setenv("SAMPLE_KEY", "sample")
    sources = resolve_location(spark, str(settings_path))
    assert sources.store_service.client.headers == {"x-key": "sample"}
    assert sources.product_csv_path == "catalogue/*.csv"
