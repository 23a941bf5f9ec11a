select
    encounter_id, patient_id, start_time as admission_date, stop_time as discharge_date,
    lead(start_time) over timeline as next_admission_date,
    trunc((epoch(next_admission_date) - epoch(stop_time)) / 86400)::int as days_to_readmission
from encounters
where encounterclass in ('inpatient', 'emergency', 'urgentcare')
window timeline as (partition by patient_id order by start_time nulls first, encounter_id)
