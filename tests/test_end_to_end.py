import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FAST_BOOSTING_PARAMS,
    assert_same_rows,
    run_sql_definition,
    append_to_table,
    stopping,
    write_tables,
)
from wardcast import cli
from wardcast.catalog import discover_jobs
from wardcast.ml.registry import ModelRegistry
from wardcast.plans.end_to_end import STAGES, PipelineRun, run_all_stages
from wardcast.sources.warehouse import Warehouse


def count_published_versions(warehouse_dir: Path, name: str) -> int:
    return len(list((warehouse_dir / name).glob("v*.json")))


def test_interrupted_run_resumes_from_unfinished_stage(spark, tiny_dir, tmp_path):
    run = PipelineRun(tiny_dir, Warehouse(spark, str(tmp_path)), FAST_BOOSTING_PARAMS)

    def get_finished_stages() -> list[str]:
        return [stage for stage in STAGES if run.is_finished(stage)]

    with stopping(after_writes=12):
        run_all_stages(spark, tiny_dir, str(tmp_path), FAST_BOOSTING_PARAMS)
    assert get_finished_stages() == ["load"]

    resumed_df = run_all_stages(spark, tiny_dir, str(tmp_path), FAST_BOOSTING_PARAMS)
    assert_same_rows(resumed_df, run_sql_definition("run_all_stages", tiny_dir))
    assert get_finished_stages() == list(STAGES)

    run.execute("score")
    assert_same_rows(
        run_all_stages(spark, tiny_dir, str(tmp_path), FAST_BOOSTING_PARAMS), resumed_df
    )
    outputs = ["patients", "models", "reports/monthly_risk_summary"]
    assert [count_published_versions(tmp_path, name) for name in outputs] == [1, 1, 2]


def test_new_export_file_invalidates_load_stage(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    run = PipelineRun(data_dir, Warehouse(spark, str(tmp_path / "out")))
    run.execute("load")
    assert run.is_finished("load")
    append_to_table(data_dir, "export_lines", [])
    assert not run.is_finished("load")


def test_csv_pipeline_runs_end_to_end_and_retrains_when_boosting_params_change(
    spark, sample_dir, tmp_path
):
    lines = pq.read_table(f"{sample_dir}/export_lines.parquet").to_pandas().dropna()
    balanced_quote_lines = lines[
        lines["line_text"].str.count('"') % 2 == 0
    ].sort_values("line_id")
    for name, texts in balanced_quote_lines.groupby("target_table")["line_text"]:
        (tmp_path / f"{name}.csv").write_text("\n".join(texts))
    output_dir = tmp_path / "out"

    def run_and_count_trees(*command: str, rounds: int) -> int:
        boosting_args = ["--set", "boosting", json.dumps({"rounds": rounds})]
        cli.main(
            [
                *command,
                "--input",
                str(tmp_path),
                "--output",
                str(output_dir),
                *boosting_args,
            ]
        )
        model = ModelRegistry(Warehouse(spark, str(output_dir)).home).load(
            "boosted_trees"
        )
        return len(model.classifier.trees)

    assert run_and_count_trees("run", "run_all_stages", rounds=2) == 2
    assert run_and_count_trees("stage", "train", rounds=1) == 1
    assert run_and_count_trees("run", "run_all_stages", rounds=3) == 3
    assert [
        count_published_versions(output_dir, name) for name in ("patients", "models")
    ] == [1, 3]
    assert (output_dir / "models" / "metrics.json").exists()
    assert (output_dir / "reports" / "monthly_risk_summary.csv").exists()


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize("name", ["risk_buckets", "stream_rolling_risk"])
def test_cli_runs_job_and_saves_result(spark, odd_dir, tmp_path, name):
    cli.main(
        ["run", name, "--input", odd_dir, "--output", str(tmp_path), "--save", "csv"]
    )
    saved_df = Warehouse(spark, str(tmp_path)).report(name).read()
    assert_same_rows(saved_df, run_sql_definition(name, odd_dir))


def test_cli_passes_parameters_to_job(spark, odd_dir, capsys):
    job_args = ["--set", "recall_percents", "[85]"]
    cli.main(["run", "operating_thresholds", "--input", odd_dir, *job_args])
    stdout = capsys.readouterr().out
    assert "|85 " in stdout and "|95 " not in stdout


def test_cli_runs_sql_over_tables_and_views(spark, odd_dir, tmp_path):
    query = "select m.* from ml_feature_matrix m join encounters using (encounter_id)"
    save_args = ["--output", str(tmp_path), "--save", "table", "--name", "answer"]
    cli.main(["sql", query, "--input", odd_dir, *save_args])
    saved_df = Warehouse(spark, str(tmp_path)).read("answer")
    assert_same_rows(saved_df, run_sql_definition("ml_feature_matrix", odd_dir))
