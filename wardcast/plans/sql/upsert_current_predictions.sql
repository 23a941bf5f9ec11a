select encounter_id, * exclude (encounter_id)
from readmission_predictions
where encounter_id is not null and readmission_risk_score is not null
qualify
    row_number() over (partition by encounter_id order by scored_at desc, prediction_id desc) = 1
