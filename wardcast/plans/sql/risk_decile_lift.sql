-- uses: scored_outcomes
with placed as (
    select
        *,
        1 + 10 * (row_number() over (whole order by score desc, prediction_id) - 1)
            // count(*) over whole as decile,
        avg(label) over whole as base_rate,
        sum(label) over whole as all_readmissions
    from scored_outcomes
    window whole as (partition by model_version)
)
select
    model_version, decile::int as decile, count(*) as scored_rows,
    sum(label)::bigint as readmissions, avg(score) as avg_risk_score, avg(label) as observed_rate,
    observed_rate / nullif(base_rate, 0) as lift,
    sum(readmissions) over (partition by model_version order by decile)
        / nullif(all_readmissions, 0) as captured_share
from placed
group by model_version, decile, base_rate, all_readmissions
