-- uses: readmission_base
with visits as (
    select patient_id as visitor, start_time as follow_up_date
    from encounters
    where encounterclass in ('ambulatory', 'outpatient', 'wellness', 'home', 'virtual')
),
matched as (
    select *, (epoch(follow_up_date) - epoch(stop_time)) / 86400 as waited
    from readmission_base
    asof left join visits on visitor = patient_id and stop_time < follow_up_date
)
select
    encounter_id, patient_id, stop_time as discharge_date, follow_up_date,
    trunc(waited)::int as days_to_follow_up,
    ((waited <= 14) is true and (next_admission_date <= follow_up_date) is not true)::int
        as followed_up,
    target_readmitted_30d
from matched
