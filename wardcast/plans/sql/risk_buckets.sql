select
    case
        when readmission_risk_score >= 0.8 then 'High Risk'
        when readmission_risk_score >= 0.5 then 'Medium Risk'
        else 'Low Risk'
    end as risk_bucket,
    count(*) as encounter_count,
    round(avg(readmission_risk_score)::decimal(38, 12), 4)::double as avg_risk_score
from readmission_predictions
group by all
