-- uses: acute_timeline
select
    encounter_id, patient_id, trunc(gap_days)::int as days_to_readmission,
    readmitted as is_30_day_readmit
from acute_timeline
