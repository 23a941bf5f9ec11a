with placed as (
    select
        model_version, readmission_risk_score as score,
        date_trunc('week', discharge_date at time zone 'UTC')::timestamp as monday,
        unnest(range(4)) as weeks_back
    from readmission_predictions
    where discharge_date is not null and score is not null
)
select
    model_version, (monday - to_weeks(weeks_back::int)) at time zone 'UTC' as period_start,
    count(*) as scored_rows, count(*) filter (score >= 0.8) as high_risk_rows,
    avg(score) as avg_risk_score
from placed
group by all
