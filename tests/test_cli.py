"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from crashlake.cli import COMMANDS, main
from crashlake.plans.lake import silver, star
from crashlake.plans.lake.layout import read_raw_tables
from crashlake.plans.models import benchmark
from crashlake.plans.models.families import Boosting, Forest, Logistic
from crashlake.plans.models.registry import Registry
from tests.support import collect_sorted_rows, list_parquet_files
from tests.yearly_files import write_yearly_files


@pytest.fixture
def command(spark, capsys):
    """Run a CLI command, assert its exit status and return the captured stdout."""

    def run(command_line, status=0):
        assert main(command_line.split()) == status
        return capsys.readouterr().out

    return run


def test_readme_documents_all_commands():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in (command.__name__.replace("_", "-") for command in COMMANDS)
        if name not in readme
    ] == []


def test_lake_and_traffic_commands(command, tmp_path):
    write_yearly_files(tmp_path, 2023)
    lake_args = f"--lake {tmp_path}/lake --years 2023"
    assert "missing_file" in command(
        f"run --source {tmp_path} {lake_args} 2024", status=1
    )
    command(f"check {lake_args}")
    command(f"load {lake_args}")

    (tmp_path / "sensors.csv").write_text("iu_ac;geo_point_2d\n1;48.85, 2.35\n")
    (tmp_path / "weeks").mkdir()
    (tmp_path / "weeks/1.txt").write_text(
        "iu_ac;t_1h;q;k;etat_trafic\n1;2023-03-05 08:00:00;432;5;1\n"
    )
    traffic_args = f"--sensors {tmp_path}/sensors.csv --readings {tmp_path}/weeks --out {tmp_path}/out"
    assert "432.0" in command(f"match-traffic {lake_args} {traffic_args}")

    (tmp_path / "sections.csv").write_text("route;prD;prF;depPrD;TMJA;ratio_PL\n")
    assert "eligible_share" in command(
        f"match-sections {lake_args} --sections {tmp_path}/sections.csv"
    )
    (tmp_path / "weeks/feed.xml").write_text("<siteMeasurements/>")
    assert "Inconnu" in command(
        f"feed-coverage --snapshots {tmp_path}/weeks --sites {tmp_path}/sections.csv"
    )


def test_model_lifecycle_commands(spark, command, small_dir, tmp_path, monkeypatch):
    lake = f"{tmp_path}/lake"
    registry = Registry(spark, f"{tmp_path}/registry")
    silver.write_silver(
        spark,
        {table: [df] for table, df in read_raw_tables(spark, small_dir).items()},
        lake,
    )
    star.load(spark, lake, range(2019, 2024))
    fast_recipes = {
        Logistic: Logistic(0.1),
        Forest: Forest(trees=2, max_depth=2),
        Boosting: Boosting(trees=2),
    }
    monkeypatch.setattr(
        benchmark, "draw_recipes", lambda family, draws: [fast_recipes[family]] * draws
    )

    path_args = f"--lake {lake} --registry {registry.root}"
    assert (
        command(f"benchmark {path_args} --draws 1 --compare-only").count("not_selected")
        == 2
    )
    registry.promote(registry.runs().filter("family = 'boosted_trees'").first().run_id)
    assert "prediction_psi" in command(f"drift {path_args}")
    assert "Femme" in command(f"fairness {path_args}")
    command(f"stage --registry {registry.root} --version 1")
    command(f"backtest {path_args} --years 2022 2023 --reports {tmp_path}/reports")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports/backtest"), "millesime"
    ) == [(2022,), (2023,)]
    command(
        f"score --tables {small_dir} --registry {registry.root} --out {tmp_path}/scoring"
    )
    assert list(tmp_path.glob("scoring/prediction_log/*/*.json"))


@pytest.mark.parametrize(
    "name", ["monitor", "follow-feed", "follow-readings", "archive-requests"]
)
def test_raw_table_commands_write_parquet_output(
    command, configure, small_dir, tmp_path, name
):
    configure({"spark.sql.parquet.columnarReaderBatchSize": 4096})
    command(f"{name} --tables {small_dir} --out {tmp_path}")
    assert list_parquet_files(tmp_path)
