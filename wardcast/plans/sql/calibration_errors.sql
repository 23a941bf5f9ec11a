-- uses: scored_outcomes
with binned as (
    select
        *,
        avg(score - label) over (partition by model_version, least(floor(10 * score), 9)) as excess
    from scored_outcomes
)
select
    model_version, count(*) as scored_rows, avg(score) as avg_risk_score,
    avg(label) as observed_rate, avg((score - label) ** 2) as brier_score,
    avg(abs(excess)) as calibration_error
from binned
group by all
