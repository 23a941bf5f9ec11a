-- uses: acute_timeline
select
    encounter_id, patient_id, start_time, stop_time, encounterclass, reasoncode, total_claim_cost,
    earlier_stays as prior_visits, next_start as next_admission_date,
    (epoch(stop_time) - epoch(start_time)) / 86400 as length_of_stay,
    trunc(gap_days)::int as days_to_readmission, readmitted as target_readmitted_30d
from acute_timeline
where stop_time is not null
