-- uses: upsert_current_predictions
with latest as (
    select organization, patient_id, encounter_id, stop_time, readmission_risk_score
    from encounters
    join patients using (patient_id)
    join (select encounter_id, readmission_risk_score from upsert_current_predictions)
        using (encounter_id)
    where stop_time is not null and deathdate is null
    qualify
        row_number() over (partition by patient_id order by stop_time desc, encounter_id desc) = 1
)
select
    organization,
    row_number() over (
        partition by organization order by readmission_risk_score desc, patient_id
    )::int as list_rank,
    patient_id, encounter_id, stop_time as discharge_date, readmission_risk_score
from latest
where organization is not null
qualify list_rank <= 20
