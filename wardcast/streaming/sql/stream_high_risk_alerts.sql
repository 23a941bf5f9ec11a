with alerts as (
    select encounter_id, prediction_id, patient_id, readmission_risk_score, scored_at
    from readmission_predictions
    where encounter_id is not null and readmission_risk_score >= 0.8
    qualify row_number() over (partition by encounter_id order by scored_at, prediction_id) = 1
)
select alerts.*, organization, encounterclass, county
from alerts
left join (select encounter_id, organization, encounterclass from encounters) using (encounter_id)
left join patients using (patient_id)
