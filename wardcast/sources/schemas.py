"""Schema, primary key and foreign key definitions for all tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PATIENTS = _table(
    patient_id=StringType(),
    birthdate=DateType(),
    deathdate=DateType(),
    gender=StringType(),
    race=StringType(),
    ethnicity=StringType(),
    county=StringType(),
    healthcare_expenses=DoubleType(),
    healthcare_coverage=DoubleType(),
)

ENCOUNTERS = _table(
    encounter_id=StringType(),
    start_time=TimestampType(),
    stop_time=TimestampType(),
    patient_id=StringType(),
    organization=StringType(),
    provider=StringType(),
    payer=StringType(),
    encounterclass=StringType(),
    code=StringType(),
    description=StringType(),
    base_encounter_cost=DoubleType(),
    total_claim_cost=DoubleType(),
    payer_coverage=DoubleType(),
    reasoncode=StringType(),
)

CONDITIONS = _table(
    start_date=DateType(),
    stop_date=DateType(),
    patient_id=StringType(),
    encounter_id=StringType(),
    code=StringType(),
    description=StringType(),
)

OBSERVATIONS = _table(
    observed_at=TimestampType(),
    patient_id=StringType(),
    encounter_id=StringType(),
    code=StringType(),
    description=StringType(),
    value_text=StringType(),
    units=StringType(),
    value_type=StringType(),
)

MEDICATIONS = _table(
    start_date=DateType(),
    stop_date=DateType(),
    patient_id=StringType(),
    payer=StringType(),
    encounter_id=StringType(),
    code=StringType(),
    description=StringType(),
    base_cost=DoubleType(),
    payer_coverage=DoubleType(),
    dispenses=LongType(),
    totalcost=DoubleType(),
    reasoncode=StringType(),
)

READMISSION_PREDICTIONS = _table(
    prediction_id=LongType(),
    encounter_id=StringType(),
    patient_id=StringType(),
    discharge_date=TimestampType(),
    predicted_readmission_class=IntegerType(),
    readmission_risk_score=DoubleType(),
    model_version=StringType(),
    scored_at=TimestampType(),
)

ENCOUNTER_UPDATES = StructType(
    [
        *_table(message_id=LongType(), sent_at=TimestampType(), voided=BooleanType()),
        *ENCOUNTERS,
    ]
)

EXPORT_LINES = _table(
    line_id=LongType(),
    file_name=StringType(),
    target_table=StringType(),
    line_text=StringType(),
)

SCHEMAS = {
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "conditions": CONDITIONS,
    "observations": OBSERVATIONS,
    "medications": MEDICATIONS,
    "readmission_predictions": READMISSION_PREDICTIONS,
    "encounter_updates": ENCOUNTER_UPDATES,
    "export_lines": EXPORT_LINES,
}

# Listed in dependency order: parent tables precede the tables that reference them.
CLINICAL_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "observations",
    "medications",
)
STORED_TABLES = (*CLINICAL_TABLES, "readmission_predictions")

PRIMARY_KEYS = {
    "patients": "patient_id",
    "encounters": "encounter_id",
    "readmission_predictions": "prediction_id",
}

# Each foreign key column has the same name as the parent table's primary key.
PARENTS = {
    "patients": (),
    "encounters": ("patients",),
    "conditions": ("patients", "encounters"),
    "observations": ("patients", "encounters"),
    "medications": ("patients", "encounters"),
    "readmission_predictions": ("patients", "encounters"),
}
