select
    encounter_id, patient_id, start_time as encounter_date, birthdate,
    trunc((epoch(start_time) - epoch(birthdate)) / 86400 / 365.25)::int as age_at_encounter
from encounters join patients using (patient_id)
