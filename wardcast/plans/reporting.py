"""Risk reports for care teams and managers."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.catalog import job
from wardcast.clinical import risk
from wardcast.ml import evaluation
from wardcast.ml.validation import HOLDOUT_METRICS
from wardcast.plans.evaluation import actual_vs_predicted
from wardcast.session import run_concurrently, create_small_dataframe
from wardcast.sources.reports import CSV_FORMAT, read_report, publish_report_files
from wardcast.sources.warehouse import Warehouse, read_table, read_tables

_PREDICTIONS = "readmission_predictions"
_METRICS_FILE = "metrics.json"

# The job that computes a report, and its prediction count column (None if one row per prediction).
_ReportSpec = tuple[Callable[[SparkSession, str], DataFrame], str | None]


@job
def high_risk_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List predictions of 0.80 or more with stay and patient details, highest risk first."""
    tables = read_tables(spark, data_dir, _PREDICTIONS, "encounters", "patients")
    return risk.high_risk_roster(*tables)


@job
def risk_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction count and mean score for the high, medium and low risk buckets."""
    return risk.risk_buckets(read_table(spark, data_dir, _PREDICTIONS))


@job
def monthly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted risk by discharge month."""
    return risk.compute_monthly_trend(read_table(spark, data_dir, _PREDICTIONS))


@job
def risk_by_encounter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted risk by encounter class."""
    return risk.risk_by_encounter_class(
        *read_tables(spark, data_dir, _PREDICTIONS, "encounters")
    )


@job
def risk_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted risk by reason code, for codes with ten or more predictions."""
    return risk.risk_by_reason(
        *read_tables(spark, data_dir, _PREDICTIONS, "encounters")
    )


@job
def risk_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted risk by patient county."""
    return risk.risk_by_county(*read_tables(spark, data_dir, _PREDICTIONS, "patients"))


@job
def follow_up_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hospital's 20 highest-risk living patients to prioritize for follow-up calls."""
    tables = read_tables(spark, data_dir, _PREDICTIONS, "encounters", "patients")
    return risk.follow_up_worklist(*tables)


_MAIN_REPORTS: dict[str, _ReportSpec] = {
    "high_risk_patients": (high_risk_roster, None),
    "monthly_risk_summary": (monthly_risk_trend, "total_encounters"),
    "encounter_class_risk_summary": (risk_by_encounter_class, "total_encounters"),
}
_ADDITIONAL_SUMMARIES: dict[str, _ReportSpec] = {
    "risk_buckets": (risk_buckets, "encounter_count"),
    "county_risk_summary": (risk_by_county, "total_encounters"),
    "reasoncode_risk_summary": (risk_by_reason, "total_encounters"),
    "actual_vs_pred_summary": (actual_vs_predicted, "total_records"),
}


@job
def publish_risk_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the roster, monthly and class CSV reports and return their control totals."""
    return _publish_reports(spark, data_dir, output_dir, _MAIN_REPORTS)


@job
def publish_risk_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the bucket, county, reason and confusion CSVs and return their control totals."""
    return _publish_reports(spark, data_dir, output_dir, _ADDITIONAL_SUMMARIES)


@job
def publish_dashboard_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Show all seven reports as ``<name>.csv/`` and each version's metrics as ``metrics.json``.

    The whole edition is drafted from one state of the tables before any of it is shown, and it
    takes the place of the edition before. If the tables change meanwhile, it fails and shows none.
    """
    source = Warehouse(spark, data_dir)
    output_root = Warehouse.for_output(spark, output_dir).home
    reports = _MAIN_REPORTS | _ADDITIONAL_SUMMARIES
    input_tables = (_PREDICTIONS, "encounters", "patients")
    fingerprint = source.fingerprint(*input_tables)
    report_dfs = {
        name: build_report(spark, data_dir)
        for name, (build_report, _) in reports.items()
    }
    labeled_scores = evaluation.get_labeled_scores(*map(source.read, input_tables[:2]))
    if source.fingerprint(*input_tables) != fingerprint:
        raise RuntimeError(
            f"the tables in {data_dir} changed while their files were listed"
        )

    metric_rows = (
        evaluation.compute_version_metrics(labeled_scores)
        .orderBy("model_version")
        .collect()
    )
    metrics = {
        row.model_version: {name: row[name] for name in HOLDOUT_METRICS}
        for row in metric_rows
    }
    with output_root.temporary_folder("_draft") as staging_dir:
        writers = {
            name: df.write.options(**CSV_FORMAT) for name, df in report_dfs.items()
        }
        run_concurrently(
            spark,
            [partial(writers[name].csv, (staging_dir / name).path) for name in reports],
        )
        (staging_dir / _METRICS_FILE).create_json(metrics)
        for name, df in report_dfs.items():
            publish_report_files(
                staging_dir / name, output_root / f"{name}.csv", df.columns
            )
        (staging_dir / _METRICS_FILE).move_onto(output_root / _METRICS_FILE)

    report_totals = [
        _compute_report_totals(
            f"{name}.csv",
            read_report(output_root / f"{name}.csv", report_dfs[name].schema),
            count_column,
        )
        for name, (_, count_column) in reports.items()
    ]
    metrics_file_row = (
        _METRICS_FILE,
        len((output_root / _METRICS_FILE).read_json()),
        None,
    )
    metrics_file_totals = create_small_dataframe(
        spark,
        [metrics_file_row],
        "path string, data_rows long, predictions_covered long",
    )
    return reduce(DataFrame.union, report_totals, metrics_file_totals)


def _publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    reports: Mapping[str, _ReportSpec],
) -> DataFrame:
    output = Warehouse.for_output(spark, output_dir)

    def write_and_compute_totals(name: str) -> DataFrame:
        build_report, count_column = reports[name]
        report = output.report(name)
        report.replace(
            build_report(spark, data_dir), is_summary=count_column is not None
        )
        return _compute_report_totals(name, report.read(), count_column)

    report_totals = run_concurrently(
        spark, [partial(write_and_compute_totals, name) for name in reports]
    )
    return reduce(DataFrame.unionByName, report_totals)


def _compute_report_totals(
    name: str, report_df: DataFrame, count_column: str | None
) -> DataFrame:
    return report_df.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("data_rows"),
        F.coalesce(F.sum(count_column or F.lit(1)), F.lit(0)).alias(
            "predictions_covered"
        ),
    )
