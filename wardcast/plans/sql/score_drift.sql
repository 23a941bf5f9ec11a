with years as (
    select
        model_version, year(discharge_date at time zone 'UTC')::int as discharge_year,
        count(*) as scored_rows, avg(readmission_risk_score) as avg_risk_score,
        histogram(least(floor(10 * readmission_risk_score), 9)::bigint) as bins
    from readmission_predictions
    where readmission_risk_score is not null and discharge_date is not null
    group by all
),
spread as (
    select *, [(coalesce(bins[bin], 0) + 0.5) / (scored_rows + 5) for bin in range(10)] as shares
    from years
)
select
    a.model_version, a.discharge_year, a.scored_rows, a.avg_risk_score,
    list_sum([(a.shares[i] - b.shares[i]) * ln(a.shares[i] / b.shares[i]) for i in range(1, 11)])
        as stability_index
from spread as a
left join spread as b
    on b.model_version = a.model_version and b.discharge_year = a.discharge_year - 1
