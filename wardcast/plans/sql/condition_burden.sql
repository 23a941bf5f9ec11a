-- The conditions that are active when each encounter begins.
-- uses: flagged_conditions
with admissions as (
    select encounter_id, patient_id, (start_time at time zone 'UTC')::date as admitted
    from encounters
)
select
    encounter_id, count(code) as active_conditions_count,
    coalesce(bool_or(diabetes), false)::int as has_diabetes,
    coalesce(bool_or(hypertension), false)::int as has_hypertension,
    coalesce(bool_or(heart_failure), false)::int as has_heart_failure
from admissions
left join flagged_conditions
    on flagged_conditions.patient_id = admissions.patient_id
    and start_date <= admitted and admitted < coalesce(stop_date, 'infinity')
group by encounter_id
