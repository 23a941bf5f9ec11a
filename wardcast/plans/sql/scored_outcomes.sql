-- Each scored prediction of a finished acute stay, with the stay's label.
-- uses: readmission_base
select
    prediction_id, model_version, p.patient_id, readmission_risk_score as score,
    target_readmitted_30d as label
from readmission_predictions as p join readmission_base using (encounter_id)
where score is not null
