"""Small tables of edge cases: nulls, ties, duplicates, orphan records and one skewed patient key.

All records, including the deliberately corrupted export lines, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.support import day
from wardcast.sources.export_lines import LAYOUTS

SKEWED_PATIENT_ID = "p-unidentified"

_ENCOUNTER_CLASSES = [
    *["inpatient", "emergency"] * 5,
    "urgentcare",
    "wellness",
    "Inpatient",
    "",
    None,
]
_STAY_DAYS = [0, 0.25, 1, 1, 3, 10, 45, -2]
_GAP_DAYS = [
    -1,
    -0.5,
    0,
    0,
    0.5,
    7,
    30,
    30 + 1 / 86_400,
    30.4,
    31,
    90,
    91,
    200,
    200,
    400,
]
_DAYS_INTO_STAY = [0, 0.5, 0.5, 0.99999, 1, 4, -0.01]
_COUNTIES = ["Añasco, East", 'The "Lakes"', " Vale", "Vale"]
_DIAGNOSES = [
    "Diabetes",
    "Prediabetes, watched",
    "HYPERTENSION with heart failure",
    "Heart  Failure",
    "DİABETES",
    'Sprain, "mild"',
    None,
]
_OBSERVATION_DESCRIPTIONS = [
    "Systolic Blood Pressure",
    "standing SYSTOLIC blood pressure",
    "Body Mass Index",
    "Body Mass Index",
    "Body Mass Index ",
    "body mass index",
    "Pulse",
    None,
]
_OBSERVATION_VALUES = [
    *[
        "120",
        "97.5",
        "120/80",
        " 118",
        "\t31",
        "27,5",
        ">140",
        "1.3E2",
        "1e",
        "+33",
        "-4",
        ".5",
    ],
    *[
        "5.",
        "1.2.3",
        "0x1F",
        "12d",
        "NaN",
        "Infinity",
        "١٢",
        "\u00a07",
        "refused",
        "",
        None,
    ],
]
_SCORES = [0.0, 0.1, 0.3, 0.49999, 0.5, 0.7, 0.79999, 0.8, 0.80005, 0.93, 1.0, None]
_MALFORMED_FIELDS = [
    *[
        "",
        "$120.50",
        "1e3",
        " 12",
        "12.",
        "+5",
        "9" * 30,
        '"open',
        'mid"dle',
        '"closed"x',
        "a,b",
    ],
    *["2021-02-30", "2021-3-9", "2021-03-09T24:00:00Z", "2021-03-09 14:05:00"],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    patients = [
        _make_patient(rng, patient_id)
        for patient_id in [SKEWED_PATIENT_ID, "", *_make_ids("p", 38)]
    ]
    patient_ids = [patient["patient_id"] for patient in patients[:-2]] + [
        "p-unknown",
        "P-1",
        None,
    ]

    encounter_ids = _make_ids("e", 1_000)
    rng.shuffle(encounter_ids)
    encounters = [
        _make_encounter(rng, encounter_ids.pop(), patient_id, *interval)
        for patient_id in patient_ids
        for interval in _make_stay_intervals(
            rng, 130 if patient_id == SKEWED_PATIENT_ID else rng.randint(1, 12)
        )
    ]

    def sample_encounter_ref() -> dict:
        encounter = encounters[0] if rng.random() < 0.25 else rng.choice(encounters)
        return {
            "patient_id": rng.choice(
                [encounter["patient_id"]] * 9 + [rng.choice(patient_ids)]
            ),
            "encounter_id": rng.choice(
                [encounter["encounter_id"]] * 12 + ["e-unknown", None]
            ),
            "near": ((encounter["start_time"] or day(0)) - day(0)) / timedelta(days=1),
        }

    tables = {
        "patients": patients,
        "encounters": encounters,
        "conditions": _with_duplicates(
            rng, [_make_condition(rng, **sample_encounter_ref()) for _ in range(300)]
        ),
        "observations": _with_duplicates(
            rng, [_make_observation(rng, **sample_encounter_ref()) for _ in range(900)]
        ),
        "medications": _with_duplicates(
            rng, [_make_medication(rng, **sample_encounter_ref()) for _ in range(300)]
        ),
    }
    changed_ids = [
        encounter["encounter_id"] for encounter in rng.sample(encounters, 40)
    ] + encounter_ids[:25]
    messages = [
        _make_update_message(
            rng, message_id, rng.choice(changed_ids), rng.choice(patient_ids)
        )
        for message_id in range(150)
    ]
    return tables | {
        "readmission_predictions": [
            _make_prediction(rng, n, **sample_encounter_ref()) for n in range(500)
        ],
        "encounter_updates": _with_duplicates(rng, messages),
        "export_lines": _make_export_lines(rng, tables),
    }


def _make_ids(prefix: str, count: int) -> list[str]:
    # The last two separators sort in opposite order by code point and by UTF-16 code unit.
    separators = ["-", "-", "_", "～", "\U0001f3e5"]
    return [
        f"{prefix}{separators[index % len(separators)]}{index}"
        for index in range(count)
    ]


def _maybe_null(rng: Random, value, missing: float = 0.08):
    return None if rng.random() < missing else value


def _random_amount(rng: Random) -> float | None:
    return _maybe_null(rng, rng.randint(-5_000, 900_000) / 100)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows


def _make_patient(rng: Random, patient_id: str) -> dict:
    return {
        "patient_id": patient_id,
        "birthdate": _maybe_null(rng, day(rng.randint(-30_000, 600)).date()),
        "deathdate": _maybe_null(rng, day(rng.randint(0, 900)).date(), missing=0.7),
        "gender": rng.choice(["F", "M", "F", "M", "f", None]),
        "race": rng.choice(["white", "White", "asian ", "", None]),
        "ethnicity": rng.choice(["hispanic", "nonhispanic", None]),
        "county": rng.choice([*_COUNTIES, f"Only {patient_id}", None]),
        "healthcare_expenses": _random_amount(rng),
        "healthcare_coverage": _random_amount(rng),
    }


def _make_stay_intervals(rng: Random, count: int) -> list[tuple[float, float]]:
    intervals = []
    stop = rng.choice([-18_300, -400, 0, 0.75])
    for _ in range(count):
        start = stop + rng.choice(_GAP_DAYS)
        stop = start + rng.choice(_STAY_DAYS)
        intervals.append((start, stop))
    return intervals


def _make_encounter(
    rng: Random, encounter_id: str, patient_id: str | None, start: float, stop: float
) -> dict:
    return {
        "encounter_id": encounter_id,
        "start_time": _maybe_null(rng, day(start), missing=0.05),
        "stop_time": _maybe_null(rng, day(stop)),
        "patient_id": patient_id,
        "organization": rng.choice(["north", "north", "north", "south", "South", None]),
        "provider": rng.choice(["dr-1", "dr-2", "dr-3", None]),
        "payer": rng.choice(["state", "private", None]),
        "encounterclass": rng.choice(_ENCOUNTER_CLASSES),
        "code": "1001",
        "description": rng.choice(["Visit", 'Visit, "urgent"', None]),
        "base_encounter_cost": _random_amount(rng),
        "total_claim_cost": _random_amount(rng),
        "payer_coverage": _random_amount(rng),
        "reasoncode": rng.choice(
            ["123", "123", "123.0", "77", "", f"rare {encounter_id}", None, None]
        ),
    }


def _make_condition(rng: Random, near: float, **foreign_keys) -> dict:
    return foreign_keys | {
        "start_date": _maybe_null(
            rng, day(near - rng.choice([0, 0, 1, 50, -1])).date()
        ),
        "stop_date": _maybe_null(
            rng, day(near + rng.choice([0, 1, 300, -60])).date(), 0.3
        ),
        "code": rng.choice(["a", "a", "b", "b", "c", "d", "A", "é", "", None]),
        "description": rng.choice(_DIAGNOSES),
    }


def _make_observation(rng: Random, near: float, **foreign_keys) -> dict:
    return foreign_keys | {
        "observed_at": _maybe_null(rng, day(near + rng.choice(_DAYS_INTO_STAY))),
        "code": "8000",
        "description": rng.choice(_OBSERVATION_DESCRIPTIONS),
        "value_text": rng.choice(_OBSERVATION_VALUES),
        "units": rng.choice(["mm[Hg]", None]),
        "value_type": "numeric",
    }


def _make_medication(rng: Random, near: float, **foreign_keys) -> dict:
    return foreign_keys | {
        "start_date": _maybe_null(rng, day(near + rng.choice([0, 0, 1, -20])).date()),
        "stop_date": _maybe_null(
            rng, day(near + rng.choice([0, 3, 90, -30])).date(), 0.3
        ),
        "payer": "state",
        "code": rng.choice(["m1", "m2", "m3", "M1", "m1 ", "", None]),
        "description": "Tablet, 5 µg",
        "base_cost": _random_amount(rng),
        "payer_coverage": _random_amount(rng),
        "dispenses": _maybe_null(rng, rng.randint(-1, 12)),
        "totalcost": _random_amount(rng),
        "reasoncode": rng.choice(["123", None]),
    }


def _make_prediction(rng: Random, index: int, near: float, **foreign_keys) -> dict:
    return foreign_keys | {
        "prediction_id": index - 20,
        "discharge_date": _maybe_null(rng, day(near + rng.choice([0, 1, 5]))),
        "predicted_readmission_class": rng.choice([0, 0, 1, 1, None]),
        "readmission_risk_score": rng.choice([rng.choice(_SCORES), rng.random()]),
        "model_version": (
            "single" if index == 3 else rng.choice(["a", "a", "A", "b, final"])
        ),
        "scored_at": day(rng.randint(500, 505)),
    }


def _make_update_message(
    rng: Random, message_id: int, encounter_id: str, patient_id: str | None
) -> dict:
    start = rng.choice([0, 0.5, 1, 30, 100])
    return _make_encounter(
        rng, encounter_id, patient_id, start, start + rng.choice(_STAY_DAYS)
    ) | {
        "message_id": message_id,
        "sent_at": day(rng.choice([0.5, 1, 1.5, 2, 31])),
        "voided": rng.choice([False, False, False, True, None]),
    }


def _make_export_lines(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    lines = [("allergies", "a,b,c")]
    for table, rows in tables.items():
        layout = LAYOUTS[table]
        column_by_position = {
            position: column for column, position in layout.positions.items()
        }
        lines += [
            (table, text) for text in (layout.header, None, "", layout.header, " ")
        ]
        for row in _with_duplicates(rng, rows):
            fields = [
                _format_csv_field(rng, row.get(column_by_position.get(n)))
                for n in range(len(layout.fields))
            ]
            should_corrupt = rng.random() < 0.08 and row is not tables["patients"][0]
            lines.append(
                (
                    table,
                    ",".join(
                        _corrupt_fields(rng, fields) if should_corrupt else fields
                    ),
                )
            )
    return [
        dict(
            line_id=3 * n,
            file_name=f"{table}_{n % 2}.csv",
            target_table=table,
            line_text=text,
        )
        for n, (table, text) in enumerate(lines)
    ]


def _format_csv_field(rng: Random, value) -> str:
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%dT%H:%M:%SZ")
    elif isinstance(value, date):
        text = value.isoformat()
    else:
        text = rng.choice(["", "NaN"]) if value is None else str(value)
    needs_quotes = "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.05
        else text
    )


def _corrupt_fields(rng: Random, fields: list[str]) -> list[str]:
    index = rng.randrange(len(fields))
    malformed_rows = [
        [*fields[:index], text, *fields[index + 1 :]] for text in _MALFORMED_FIELDS
    ]
    return rng.choice([fields[:-1], ["", *fields[1:]], *malformed_rows])
