with stays as (select encounter_id, encounterclass, reasoncode from encounters),
risky as (from readmission_predictions where readmission_risk_score >= 0.8)
select
    encounter_id, patient_id, discharge_date, predicted_readmission_class,
    round(readmission_risk_score::varchar::decimal(38, 20), 4)::double as readmission_risk_score,
    model_version, encounterclass, reasoncode, gender, race, county
from risky left join stays using (encounter_id) left join patients using (patient_id)
