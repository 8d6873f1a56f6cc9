import pytest
from pyspark.sql.functions import lit

from tallyhouse.cli import JOBS, main
from tests.support import make_crm_object, day, read_documented_columns, erp_row, values


def test_every_job_has_help_text(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_every_job_is_documented():
    assert list(read_documented_columns()) == list(JOBS)


def test_build_applies_cli_options_and_output_is_queryable(site, tmp_path, capsys):
    properties = {
        "type": "Gold",
        "start_date": "2031-01-01",
        "expiration_date": "2031-12-31",
    }
    site.land(make_crm_object("licences", "running-licence", properties))
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('recurring_types = ["Gold"]')
    path_args = ["--data-dir", site.data_dir, "--store-dir", site.store_dir]
    build_args = [
        "--select",
        "licence_register",
        "--settings",
        str(settings_path),
        "--now",
        "2031-06-01",
    ]
    assert main(["daily_warehouse_build", *path_args, *build_args]) == 0
    assert site.store.names() == ["build_results", "licence_register"]
    assert (
        main(
            [
                "sql",
                *path_args[2:],
                "SELECT licence_id FROM licence_register WHERE in_scope AND is_running",
            ]
        )
        == 0
    )
    assert "running-licence" in capsys.readouterr().out


def test_fail_on_rows_exits_nonzero_when_check_finds_violations(site, tmp_path):
    check_args = ["check_column_rules", "--data-dir", site.data_dir, "--fail-on-rows"]
    assert main(check_args) == 0
    site.land(erp_row("variant", 7))
    assert main([*check_args, "--output", str(tmp_path / "findings")]) == 1
    assert values(site.spark.read.parquet(str(tmp_path / "findings")), "id") == [7]


def test_only_superseded_writes_are_listed_as_unused(site, tmp_path):
    snapshot_date = day("2026-07-06")
    input_df = site.spark.range(1).withColumn("d", lit(snapshot_date))
    superseded_dfs, _ = (
        [
            site.store.replace("plain", input_df),
            site.store.replace_snapshot("dated", input_df, "d", snapshot_date),
        ]
        for _ in range(2)
    )
    assert (
        main(
            [
                "unused_folders",
                "--store-dir",
                site.store_dir,
                "--output",
                str(tmp_path / "unused"),
            ]
        )
        == 0
    )
    unused_folders = values(site.spark.read.parquet(str(tmp_path / "unused")), "folder")
    assert [f"file://{folder}" for folder in unused_folders] == sorted(
        df.inputFiles()[0].rpartition("/")[0] for df in superseded_dfs
    )
