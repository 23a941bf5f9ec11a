"""Tests for the data that first-day scoring materializes for reuse across passes over the stays."""

from tests.support import collect_by_key, make_stay, write_tables
from wardcast.plans.first_day import score_before_discharge


def test_folds_are_assigned_from_buckets_materialized_with_stays(
    spark, tmp_path, capsys
):
    stays = [make_stay(f"e{n}", "a", 100 * n, 100 * n + 1) for n in range(10)]
    stays.append(make_stay("open", "a", 2_000, None))
    data_dir = write_tables(tmp_path, patients=[{"patient_id": "a"}], encounters=stays)
    scored_df = score_before_discharge(spark, data_dir)

    fold_sizes = collect_by_key(scored_df.groupBy("fold").count(), "fold", "count")
    assert fold_sizes == {"train": 8, "test": 2, "open": 1}
    scored_df.explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert any("bucket_of_seed_42" in scan for scan in scans)
