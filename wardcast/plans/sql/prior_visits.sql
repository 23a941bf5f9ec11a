-- uses: acute_timeline
select encounter_id, patient_id, start_time, earlier_stays as prior_inpatient_visits
from acute_timeline
