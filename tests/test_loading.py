"""Tests for ingestion and validation. All records, including malformed ones, are synthetic."""

import gzip
import re
from datetime import date
from itertools import product

import pytest

from tests.support import (
    assert_same_rows,
    collect_by_key,
    table,
    collect_tuples,
    write_tables,
)
from wardcast.clinical.integrity import with_rejection_reason
from wardcast.operators import joins
from wardcast.plans.audits import foreign_key_orphans
from wardcast.plans.loading import (
    QUARANTINE_TABLE,
    import_csv_files,
    load_clinical_exports,
    load_conditions_export,
    load_csv_files,
    load_patients_export,
    load_tables,
)
from wardcast.session import settings
from wardcast.sources.csv_files import read_csv_files
from wardcast.sources.export_lines import LAYOUTS, records, parse_typed_rows
from wardcast.sources.schemas import EXPORT_LINES
from wardcast.sources.warehouse import Warehouse


def make_export_df(spark, *lines: tuple[str, str | None]):
    rows = [
        (line_id, f"{target}.csv", target, text)
        for line_id, (target, text) in enumerate(lines)
    ]
    return table(spark, EXPORT_LINES.toDDL(), *rows)


def patient(
    name: str, born: str = "1980-01-01", county: str = "Vale", spent: str = "1.5"
):
    return "patients", f"{name},{born},,R-1,white,hispanic,F,Town,{county},{spent},0"


def make_encounter_line(name: str, patient_id: str):
    return (
        "encounters",
        f"{name},2021-03-09T14:05:00Z,,{patient_id},o,d,i,inpatient,1,Stay,1,2,3,7.0,",
    )


def make_medication_line(dispenses: str):
    return "medications", f",,,,,1,Tablet,1,1,{dispenses},1,,"


def well_formed(spark, *lines) -> list[bool]:
    return list(
        collect_by_key(
            records(make_export_df(spark, *lines)), "line_id", "well_formed"
        ).values()
    )


def test_rejection_reason_is_first_failed_check(spark):
    cases = [
        (patient("a", spent="$1"), "malformed"),
        (patient("a"), None),
        (patient('"a"'), "duplicate_key"),
        (patient("A"), None),
        (patient("NaN"), "missing_key"),
        (patient("broken", born="1980-02-30"), "malformed"),
        (make_encounter_line("first-is-orphan", "broken"), "orphan"),
        (make_encounter_line("first-is-orphan", "a"), "duplicate_key"),
        (make_encounter_line("anonymous", ""), None),
        (make_encounter_line("", "nobody"), "missing_key"),
        (("conditions", ",,a,first-is-orphan,1,Cold"), "orphan"),
        (("conditions", ",,a ,anonymous,1,Cold"), "orphan"),
        (("conditions", ",,A,anonymous,1,Cold"), None),
        (("conditions", ",,,,,"), None),
    ]
    ignored = [
        ("patients", None),
        ("patients", ""),
        ("patients", LAYOUTS["patients"].header),
    ]
    lines_df = make_export_df(
        spark, *[line for line, _ in cases], *ignored, ("allergies", "a,b")
    )
    validated_df = with_rejection_reason(lines_df)
    assert collect_by_key(validated_df, "line_id", "reason") == dict(
        enumerate(reason for _, reason in cases)
    )


def test_quoting_and_numeric_formats_are_strictly_validated(spark):
    valid = [patient("a", county=text) for text in ('"a,b"', '""""', '""', " x ")]
    valid += [patient("a", spent=text) for text in ("-007", '"1.50"', '"NaN"')]
    valid += [make_medication_line(text) for text in ("", "-9223372036854775808")]
    malformed = [
        patient("a", county=text)
        for text in ('a"b', '"a"b', ' "a"', '"a', '"""', "a,b")
    ]
    malformed += [
        patient("a", spent=text) for text in ("1e3", "+1", "1.", ".5", " 1", "nan", "١")
    ]
    malformed += [make_medication_line(text) for text in ("1.0", "9223372036854775808")]
    assert well_formed(spark, *valid, *malformed) == [True] * len(valid) + [
        False
    ] * len(malformed)


def test_date_validation_matches_calendar(spark):
    def is_valid_date(*parts: int) -> bool:
        try:
            return bool(date(*parts))
        except ValueError:
            return False

    candidates = [
        *product([2023], range(14), range(33)),
        *product(range(2_401), [2], [29]),
    ]
    lines = [
        patient("a", born="{:04d}-{:02d}-{:02d}".format(*parts)) for parts in candidates
    ]
    assert well_formed(spark, *lines) == [is_valid_date(*parts) for parts in candidates]


def test_long_quoted_field_is_parsed_losslessly(spark):
    note = ' "Dizzy", 37.2 °C\n\\' * 20_000
    escaped = note.replace('"', '""')
    records_df = records(
        make_export_df(spark, ("observations", f',,,,"NaN",Note,"{escaped}", ,text'))
    )
    parsed_df = parse_typed_rows(records_df.filter("well_formed"), "observations")
    assert collect_tuples(parsed_df.select("code", "value_text", "units")) == [
        (None, note, " ")
    ]


def test_load_is_idempotent_and_leaves_no_orphans(spark, odd_dir, tmp_path):
    first_run_df = load_clinical_exports(spark, odd_dir, str(tmp_path))
    assert_same_rows(load_clinical_exports(spark, odd_dir, str(tmp_path)), first_run_df)
    assert foreign_key_orphans(spark, str(tmp_path)).filter("orphan_rows > 0").isEmpty()


def test_load_preserves_input_and_unrelated_files(spark, tmp_path):
    write_tables(tmp_path)
    (tmp_path / "patients").mkdir()
    (tmp_path / "patients" / "notes.txt").write_text("keep me")
    paths_before = set(tmp_path.rglob("*"))
    load_clinical_exports(spark, str(tmp_path), str(tmp_path))
    assert paths_before < set(tmp_path.rglob("*"))


def test_single_table_load_preserves_quarantine_and_referential_integrity(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    load_clinical_exports(spark, odd_dir, warehouse.home.path)
    quarantine = warehouse.read(QUARANTINE_TABLE).toArrow()
    condition_count = warehouse.read("conditions").count()
    load_patients_export(spark, odd_dir, warehouse.home.path)
    assert_same_rows(warehouse.read(QUARANTINE_TABLE), quarantine)

    load_patients_export(
        spark, write_tables(tmp_path / "no patients"), warehouse.home.path
    )
    assert (
        foreign_key_orphans(spark, warehouse.home.path)
        .filter("orphan_rows > 0")
        .isEmpty()
    )
    quarantined_df = warehouse.read(QUARANTINE_TABLE).filter(
        "line_id is null and target_table = 'conditions'"
    )
    assert (
        0
        < quarantined_df.count()
        == condition_count - warehouse.read("conditions").count()
    )


@pytest.fixture
def csv_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("csv")
    for name, layout in LAYOUTS.items():
        (directory / f"{name}.csv").write_text(layout.header + "\n")
    return directory


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_columns_are_mapped_by_header(spark, csv_dir, tmp_path, multi_line):
    county = 'The "Lakes",\nNorth' if multi_line else ' The "Lakes", \\North '
    escaped = county.replace('"', '""')
    (csv_dir / "patients.csv").write_text(
        "SEX,Id,NICK.NAME,BIRTHDATE,DEATHDATE,RACE,ETHNICITY,COUNTY,"
        "HEALTHCARE_EXPENSES,HEALTHCARE_COVERAGE\n"
        f'F,a,"Al, junior",1980-01-01,,NaN,,"{escaped}",1.5,2\n'
        "M,too-short,Bo\n"
        "M,too-long,Cy,,,,,,,,\n"
    )
    import_csv_files(spark, str(csv_dir), str(tmp_path), {"SEX": "GENDER"}, multi_line)
    load_clinical_exports(spark, str(tmp_path), str(tmp_path))

    warehouse = Warehouse(spark, str(tmp_path))
    expected_row = ("a", date(1980, 1, 1), None, "F", None, None, county, 1.5, 2.0)
    assert collect_tuples(warehouse.read("patients")) == [expected_row]
    rejected_df = warehouse.read(QUARANTINE_TABLE).select("file_name", "reason")
    assert collect_tuples(rejected_df) == [("patients.csv", "malformed")] * 2


def test_csv_missing_required_column_raises(spark, csv_dir, tmp_path):
    (csv_dir / "conditions.csv").write_text("START,STOP,PATIENT,ENCOUNTER,CODE\n")
    with pytest.raises(ValueError, match="DESCRIPTION"):
        import_csv_files(spark, str(csv_dir), str(tmp_path))


def write_csv(path, *lines: tuple[str, str]) -> None:
    path.write_text(
        "\n".join([LAYOUTS[lines[0][0]].header, *(text for _, text in lines), ""])
    )


@pytest.mark.parametrize("multi_line", [False, True])
def test_line_ids_follow_file_name_and_position_regardless_of_file_size(
    spark, csv_dir, multi_line
):
    patient_ids = [f"p{i}" for i in range(300)]
    write_csv(csv_dir / "patients_1.csv", *map(patient, patient_ids[:3]))
    write_csv(csv_dir / "patients_2.csv", *map(patient, patient_ids[3:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        lines_df = read_csv_files(
            Warehouse(spark, str(csv_dir)).home, multi_line=multi_line
        )
    ids_df = lines_df.selectExpr("line_id", "split(line_text, ',')[0] as name")
    assert collect_by_key(ids_df, "line_id", "name") == dict(enumerate(patient_ids))


def test_multiline_record_is_loaded_intact_or_quarantined(spark, csv_dir, tmp_path):
    write_csv(
        csv_dir / "conditions.csv", ("conditions", ',,,,1,"Chronic\nheart failure"')
    )
    loaded_df = load_conditions_export(spark, str(csv_dir))
    assert collect_tuples(loaded_df.select("description")) == [
        ("Chronic\nheart failure",)
    ]

    import_csv_files(spark, str(csv_dir), str(tmp_path), multi_line=False)
    assert load_conditions_export(spark, str(tmp_path), str(tmp_path)).isEmpty()
    assert Warehouse(spark, str(tmp_path)).read(QUARANTINE_TABLE).count() == 2


@pytest.mark.parametrize("multi_line", [False, True])
def test_headers_are_resolved_per_file(spark, csv_dir, multi_line):
    reversed_columns = "DESCRIPTION,CODE,ENCOUNTER,PATIENT,STOP,START\nCold,1,,,,"
    (csv_dir / "conditions [2].csv").write_text(reversed_columns)
    lines_df = read_csv_files(
        Warehouse(spark, str(csv_dir)).home, multi_line=multi_line
    )
    assert collect_tuples(lines_df) == [
        (0, "conditions [2].csv", "conditions", ",,,,1,Cold")
    ]


def test_load_deduplicates_by_file_order_and_reports_totals(spark, csv_dir):
    write_csv(csv_dir / "patients_1.csv", patient("a", county="Añasco"))
    write_csv(
        csv_dir / "patients_2.csv",
        patient("b", county=""),
        *[patient("a", county="x")] * 50,
    )
    totals_df = load_csv_files(spark, str(csv_dir))
    assert totals_df.count() == 49
    assert collect_tuples(totals_df.filter("column_name = 'county'")) == [
        ("patients", "county", 2, 50, 1, 6)
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_gzip_file_is_read_unless_uncompressed_copy_exists(spark, csv_dir, multi_line):
    text = f"{LAYOUTS['conditions'].header}\r\n,,,,1,Cold\r\n"
    (csv_dir / "conditions 1+%.csv.gz").write_bytes(
        gzip.compress(text.encode("utf-8-sig"))
    )
    (csv_dir / "conditions 2.csv.gz").write_bytes(gzip.compress(text.encode()))
    (csv_dir / "conditions 2.csv").write_text(text)
    (csv_dir / "conditions 3.csv").touch()
    lines_df = read_csv_files(
        Warehouse(spark, str(csv_dir)).home, multi_line=multi_line
    )
    assert collect_by_key(lines_df, "line_id", "file_name", "line_text") == {
        0: ("conditions 1+%.csv.gz", ",,,,1,Cold"),
        1: ("conditions 2.csv", ",,,,1,Cold"),
    }


def test_assigning_line_ids_does_not_shuffle(spark, csv_dir, as_at_scale, capsys):
    write_csv(csv_dir / "patients.csv", patient("a"))
    read_csv_files(Warehouse(spark, str(csv_dir)).home).explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)


def test_valid_lines_load_despite_bitmap_collisions_with_rejected_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BITMAP_WORDS", 1)
    patient_ids = [f"p{i:03d}" for i in range(200)]
    warehouse = Warehouse(spark, str(tmp_path))
    load_tables(
        make_export_df(spark, *map(patient, patient_ids + patient_ids[:20])),
        warehouse,
        ["patients"],
    )
    assert (
        sorted(collect_by_key(warehouse.read("patients"), "patient_id", "county"))
        == patient_ids
    )
    rejection_reasons = collect_by_key(
        warehouse.read(QUARANTINE_TABLE), "line_id", "reason"
    )
    assert rejection_reasons == dict.fromkeys(range(200, 220), "duplicate_key")
