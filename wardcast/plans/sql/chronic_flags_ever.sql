-- uses: flagged_conditions
select
    encounter_id,
    coalesce(bool_or(diabetes), false)::int as has_diabetes,
    coalesce(bool_or(hypertension), false)::int as has_hypertension,
    coalesce(bool_or(heart_failure), false)::int as has_heart_failure
from encounters left join flagged_conditions using (patient_id)
group by encounter_id
