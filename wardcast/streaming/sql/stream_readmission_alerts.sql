-- uses: acute_timeline
select
    encounter_id as index_encounter_id, patient_id, stop_time as discharge_date,
    next_id as readmission_encounter_id, next_start as readmission_date,
    trunc(gap_days)::int as days_to_readmission
from acute_timeline
where readmitted = 1 and patient_id is not null
