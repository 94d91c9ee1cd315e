"""Tests for the CLI, using the example settings."""

from pathlib import Path

import pytest
from tidestar.cli import main
from tidestar.settings import Settings, SettingsError
from tidestar.sources.csv_files import read_export

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "examples" / "warehouse.toml")


@pytest.fixture
def environment(spark, monkeypatch, tmp_path, data_root):
    """Set the example's env vars and keep its Spark settings out of the shared test session."""
    monkeypatch.setattr("tidestar.cli.build_session", lambda settings: spark)
    monkeypatch.setenv("WAREHOUSE_ROOT", str(tmp_path))
    monkeypatch.setenv("EXTRACTS", str(data_root / "sf0.001"))


def test_failed_load_returns_nonzero_exit_code(environment, tmp_path, capsys):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        Path(EXAMPLE_CONFIG_PATH).read_text().replace('"sales_snap2"', '"department"')
    )
    assert main(["load", str(config_path), "watermark"]) == 1
    assert "PATH_NOT_FOUND" in capsys.readouterr().out


def test_invalid_settings_fail_fast(monkeypatch):
    with pytest.raises(SettingsError, match="warehouse.name"):
        Settings({"warehouse": {"root": "somewhere"}})
    with pytest.raises(SettingsError, match="tables.sales.key"):
        Settings(
            {
                "warehouse": {"root": "somewhere", "name": "shop"},
                "tables": {"sales": {}},
            }
        )
    base_config = {"warehouse": {"root": "somewhere", "name": "shop"}}
    with pytest.raises(SettingsError, match="2 tables would be stored as sales"):
        Settings(
            base_config
            | {"tables": {"a.sales": {"key": "id"}, "b.Sales": {"key": "id"}}}
        )
    with pytest.raises(SettingsError, match="unknown kind"):
        Settings(base_config | {"checks": {"sales": {"id": ["positive"]}}})
    monkeypatch.delenv("WAREHOUSE_ROOT", raising=False)
    with pytest.raises(SystemExit):
        main(["refresh", EXAMPLE_CONFIG_PATH])
