"""Build feature matrix rows for a subset of patients without full scans of the clinical tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from wardcast.clinical.cohort import STAY_COLUMNS, acute
from wardcast.clinical.diagnoses import burden_changes
from wardcast.clinical.matrix import (
    MATRIX_COLUMNS,
    CareSummaries,
    feature_matrix,
    filter_by_patients,
)
from wardcast.clinical.prescriptions import (
    drugs_prescribed,
    count_medications_by_encounter,
)
from wardcast.clinical.vitals import vital_totals, merge_vital_totals
from wardcast.session import run_concurrently
from wardcast.sources.lookups import LookupTable
from wardcast.sources.scratch import materialize
from wardcast.sources.warehouse import Warehouse

PATIENTS = LookupTable("patients", "patient_id", lambda df: df)
_LOOKUPS = (
    PATIENTS,
    LookupTable("conditions", "patient_id", burden_changes),
    LookupTable("observations", "encounter_id", vital_totals),
    LookupTable("medications", "encounter_id", drugs_prescribed),
)
RECORD_TABLES = tuple(lookup.table for lookup in _LOOKUPS)


class PatientRecords:
    """Lookup tables for every feature matrix input except encounters, refreshed from ``source``."""

    def __init__(self, source: Warehouse, output: Warehouse, owner: str):
        refresh_tasks = [
            partial(lookup.up_to_date, source, output, owner) for lookup in _LOOKUPS
        ]
        lookup_tables = run_concurrently(source.spark, refresh_tasks)
        self._patients, self._burden, self._vitals, self._drugs = lookup_tables

    def matrix(self, encounters: DataFrame) -> DataFrame:
        return feature_matrix(self._patients.read(), encounters, self._care(None))

    def matrix_of(
        self,
        patient_ids: DataFrame,
        encounters: DataFrame,
        columns: Sequence[str] = MATRIX_COLUMNS,
    ) -> DataFrame:
        """Build matrix rows for ``patient_ids``. ``encounters`` must hold all their acute stays."""
        stays = materialize(
            filter_by_patients(acute(encounters), patient_ids).select(*STAY_COLUMNS),
            "stays",
        )
        care_summaries = self._care(stays).limited_to(stays)
        return feature_matrix(
            self._patients.near(patient_ids), stays, care_summaries, columns
        )

    def _care(self, stays: DataFrame | None) -> CareSummaries:
        return CareSummaries(
            self._burden.near(stays),
            merge_vital_totals(self._vitals.near(stays)),
            count_medications_by_encounter(self._drugs.near(stays)),
        )
